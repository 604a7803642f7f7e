"""Toxic texts, scored by a linear classifier that learns from a label model's posteriors."""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fieldcast.llm.tables import stored

#: First letters of a word, so that inflected forms count as one; three letters at every place behind the sixth, for
#: compounds and scripts without spaces. Each with its capture group.
STEMS = [*((r"(?<![\p{L}\p{N}])[\p{L}\p{N}]{1,%d}" % letters, 0) for letters in (5, 8)),
         (r"(?<=[\p{L}\p{N}]{6})(?=([\p{L}\p{N}]{3}))", 1)]
#: Stems of common English insults.
INSULTS = ["clown", "disgusti", "dumb", "filthy", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "ugly",
           "worthles"]
#: Habits of heated writing.
PATTERNS = [r"[!?]{3,}", r"\b\p{Lu}{4,}\s+\p{Lu}{4,}\b", r"(?i)\byou\s+(are|re|all)\b"]
LEXICONS, LEXICON_STEMS, LEAST_TEXTS = 6, 16, 5
#: Stems that the classifier may use: at most so many, so many standard errors from chance.
VOCABULARY, SURPRISE = 4096, 4.5
RELATED = 0.3


def stems(text: Column) -> Column:
    """The distinct stems of a text: of up to five and up to eight letters, and from the rest of longer words."""
    lower = F.lower(F.coalesce(text, F.lit("")))
    return F.array_distinct(F.concat(*(F.regexp_extract_all(lower, F.lit(stem), F.lit(group)) for stem, group in STEMS)))


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents that nothing is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def label_posteriors(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each pattern of 0/1 votes belongs to a toxic text.

    A two-class latent model, fitted by expectation-maximisation without any true
    label: in each class every voter fires at a rate of its own. Voters that
    still correlate within a class are then joined and modelled by their joint
    votes, so that near copies of one voter don't count twice.
    """
    groups = [[i] for i in range(votes.shape[1])]
    toxic = np.clip((votes.sum(axis=1) >= 2) * 0.9, 0.05, 0.95)
    for joined in (False, True):
        codes = [np.unique(votes[:, g], axis=0, return_inverse=True)[1].ravel() for g in groups]
        for _ in range(rounds):
            odds = np.log((toxic @ counts + 1) / ((1 - toxic) @ counts + 1)) * np.ones(len(votes))
            for code in codes:
                fires = np.bincount(code, toxic * counts) + 0.5
                rests = np.bincount(code, (1 - toxic) * counts) + 0.5
                odds += np.log(fires / fires.sum() / (rests / rests.sum()))[code]
            toxic = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if not joined:
            groups = _related(votes, counts, toxic)
    return toxic


def _related(votes: np.ndarray, counts: np.ndarray, toxic: np.ndarray) -> list[list[int]]:
    """Voters in groups of up to three that correlate within one of the classes."""
    strongest = np.zeros((votes.shape[1],) * 2)
    for weight in (toxic * counts, (1 - toxic) * counts):
        if weight.sum() > 1:
            centred = votes - np.average(votes, axis=0, weights=weight)
            cov = (centred * weight[:, None]).T @ centred / weight.sum()
            spread = np.sqrt(np.maximum(np.diag(cov), 1e-12))
            strongest = np.maximum(strongest, np.abs(cov) / np.outer(spread, spread) * (np.diag(cov) > 1e-4))
    groups: list[list[int]] = []
    for voter in range(votes.shape[1]):
        home = next((g for g in groups if len(g) < 3 and strongest[voter, g].min() > RELATED), None)
        home.append(voter) if home else groups.append([voter])
    return groups


def telling_stems(sample: DataFrame) -> list[Row]:
    """The stems whose share of toxic texts is far from chance, with their toxic and other texts."""
    toxic, clean = sample.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    counted = (sample.select("toxic", F.explode("stems").alias("stem")).groupBy("stem")
               .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))
    share = (F.col("toxic") + F.col("clean")) / (toxic + clean)
    error = F.sqrt(share * (1 - share) * (1 / toxic + 1 / clean))
    surprise = F.abs(F.col("toxic") / toxic - F.col("clean") / clean) / error
    return (counted.where((share < 1) & (surprise >= SURPRISE)).orderBy(F.desc(surprise), "stem")
            .limit(VOCABULARY).collect())


def _lexicons(telling: list[Row]) -> list[list[str]]:
    """Stems that labelled toxic texts use far more than others, dealt out to several lexicons."""
    found = [r.stem for r in telling if r.toxic >= LEAST_TEXTS and r.toxic > 2 * r.clean][:LEXICONS * LEXICON_STEMS]
    return [INSULTS, *(found[i::LEXICONS] for i in range(LEXICONS) if found[i::LEXICONS])]


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 sample_rows: int = 20_000) -> PipelineModel | None:
    """Train on at most ``sample_rows`` labelled texts outside the held-out fifth.

    Lexicon and pattern voters, and the given label as one more voter, vote on
    each text. The classifier learns from the label model's posteriors, not
    from the labels themselves. None if there are no labelled texts of both kinds.
    """
    known = (labels.where("toxic is not null").groupBy(F.col("doc_id").alias("known_id"))
             .agg(F.max("toxic").alias("toxic")).where(~held_out(F.col("known_id")))
             .orderBy(F.xxhash64("known_id"), "known_id").limit(sample_rows))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    votes = [F.coalesce(F.col("text").rlike(p), F.lit(False)).cast("int").alias(f"pattern{i}") for i, p in enumerate(PATTERNS)]
    sample = stored(texts.join(F.broadcast(known), texts.id == known.known_id).select(
        stems(F.col("text")).alias("stems"), "toxic", *votes), "labelled")
    if sample.select("toxic").distinct().count() < 2:
        return None

    telling = telling_stems(sample)
    lexicons = _lexicons(telling)
    voters = ["toxic", *(f"pattern{i}" for i in range(len(PATTERNS))), *(f"lexicon{i}" for i in range(len(lexicons)))]
    voted = sample.withColumns({f"lexicon{i}": F.arrays_overlap("stems", F.array(*map(F.lit, words))).cast("int")
                                for i, words in enumerate(lexicons)})
    patterns = voted.groupBy(*voters).count().collect()
    table = np.array([r[:-1] for r in patterns], float)
    posterior = label_posteriors(table, np.array([r[-1] for r in patterns], float))
    posteriors = docs.sparkSession.createDataFrame(
        [(*map(int, r[:-1]), float(p)) for r, p in zip(patterns, posterior)],
        ", ".join(f"{v} int" for v in voters) + ", posterior double")
    weighted = voted.join(posteriors, voters).select("stems", F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("posterior").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (1 - F.col("posterior")).alias("weight")))).alias("x")).select("stems", "x.*")
    counter = CountVectorizerModel.from_vocabulary([r.stem for r in telling], inputCol="stems", outputCol="features")
    counter.setBinary(True)
    regression = LogisticRegression(weightCol="weight", maxIter=25, regParam=0.001)
    # The sample is small by its limit: with one partition, an iteration is one short task.
    rows = stored(weighted.where("weight > 0.001"), "weighted").coalesce(1)
    return PipelineModel([counter, regression.fit(counter.transform(rows))])


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   sample_rows: int = 20_000) -> DataFrame:
    """Toxicity of every whole text: id, ``held_out``, ``score`` (0 to 1) and ``predicted``.

    Only the text enters the score. Null texts are empty. Without labelled texts
    of both kinds nothing can be learned, and every score is 0.
    """
    model = fit_toxicity(docs, labels, id_col, text_col, sample_rows)
    rows = docs.select(F.col(id_col).alias("id"), stems(F.col(text_col)).alias("stems"))
    if model is None:
        scored = rows.withColumn("score", F.lit(0.0))
    else:
        scored = model.transform(rows).withColumn("score", vector_to_array("probability")[1])
    return scored.select(F.col("id").alias(id_col), held_out(F.col("id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
