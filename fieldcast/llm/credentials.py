"""Secrets in texts, told apart from copied examples by how many owners share them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldcast.llm.tables import stored

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds in report order: name, pattern, capture group that holds the secret, its least length.
KINDS = [("assign", ASSIGNED, 2, 8), ("access", "AKIA[A-Z0-9]{12,}", 0, 16), ("hex", "[0-9a-f]{32,}", 0, 32)]
#: Unlabelled tokens: long runs with digits and letters. They count only if the corpus shows one owner.
BARE = ("bare", "(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}", 0, 20)


def matches(text: Column, rank: int, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches of a kind: characters since the last one, length and the secret's hash.

    The hash is null where the secret is too short.
    """
    match = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gap = F.slice(F.split(text, pattern, -1), 1, F.size(match))

    def described(pair: Column) -> Column:
        secret = F.regexp_extract(pair["match"], pattern, group) if group else pair["match"]
        return F.struct(F.lit(rank).alias("rank"), F.length(pair["gap"]).alias("gap"), F.length(pair["match"]).alias("length"),
                        F.when(F.length(secret) >= least, F.sha2(secret, 256)).alias("hash"))

    return F.transform(F.arrays_zip(gap.alias("gap"), match.alias("match")), described)


def placed(scanned: DataFrame) -> DataFrame:
    """(row, owner, repository, rank, start, end, hash) of every match; unlabelled tokens only outside labelled secrets.

    Places are prefix sums, and a token meets a labelled secret if the furthest end before it or
    the next start after it lies within. So a text with many secrets costs one sort.
    """
    each = (scanned.select("row", "owner", "repository", F.posexplode("matches").alias("at", "match"))
            .select("row", "owner", "repository", "at", "match.*").repartition("row"))
    in_kind = Window.partitionBy("row", "rank").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = (each.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(in_kind).cast("int"))
             .withColumn("start", F.col("end") - F.col("length")).where("hash is not null"))
    rows, labelled = Window.partitionBy("row"), F.col("rank") < len(KINDS)
    before = rows.orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, -1)
    after = rows.orderBy(F.desc("start"), F.desc("rank")).rowsBetween(Window.unboundedPreceding, -1)
    covered = (F.coalesce(F.max(F.when(labelled, F.col("end"))).over(before), F.lit(0)) > F.col("start")) | F.coalesce(
        F.min(F.when(labelled, F.col("start"))).over(after) < F.col("end"), F.lit(False))
    return (spans.withColumn("covered", covered).where(labelled | ~F.col("covered"))
            .select("row", "owner", "repository", "rank", "start", "end", "hash"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each (start, rank, end), comma-joined by start and kind."""
    names = F.array(*(F.lit(kind[0]) for kind in [*KINDS, BARE]))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.element_at(names, s["rank"] + 1), s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
                 repository_col: str = "doc_id", example_owners: int = 3) -> DataFrame:
    """Secrets of every text, with their ownership across the corpus.

    A value that ``example_owners`` or more owners share is a copied example;
    any other looks live. Labelled secrets are always reported. Long tokens
    without a label are added only where they look live.

    Returns, per row of ``docs``: the id, the number of spans of each labelled
    kind, ``base_sha256`` of the labelled spans, ``spans`` (all as
    ``kind:start:end``), ``n_live``, ``n_example`` and the repositories of the
    most widely copied one, ``max_repositories``.

    Null texts are empty; null owners or repositories count as one owner or repository.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    scanned = stored(docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository_col).cast("string"), F.lit("")).alias("repository"),
        F.concat(*(matches(text, rank, *kind[1:]) for rank, kind in enumerate([*KINDS, BARE]))).alias("matches"))
        .withColumn("row", F.monotonically_increasing_id()), "matches")
    spans = stored(placed(scanned), "secrets")

    # Stored before the join, so that the many uses of one example can be split between tasks.
    shared = stored(spans.groupBy("hash", "owner", "repository").agg(F.lit(1).alias("one"))
                    .groupBy("hash", "owner").agg(F.count("*").alias("repositories"))
                    .groupBy("hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")), "secret-owners")
    live = F.col("owners") < example_owners
    graded = spans.join(shared, "hash").where((F.col("rank") < len(KINDS)) | live).groupBy("row").agg(
        F.collect_list(F.struct("start", "rank", "end")).alias("all"),
        *(F.count_if(F.col("rank") == rank).alias(f"n_{kind[0]}") for rank, kind in enumerate(KINDS)),
        F.count_if(live).alias("n_live"), F.count_if(~live).alias("n_example"),
        F.max("repositories").alias("max_repositories"))

    def count(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("bigint").alias(name)

    every = F.coalesce("all", F.array().cast("array<struct<start:int,rank:int,end:int>>"))
    base = F.filter(every, lambda s: s["rank"] < len(KINDS))
    return scanned.select("row", "id").join(graded, "row", "left").select(
        F.col("id").alias(id_col), *(count(f"n_{kind[0]}") for kind in KINDS), F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(every).alias("spans"), *map(count, ("n_live", "n_example", "max_repositories")))
