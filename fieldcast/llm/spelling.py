"""Spelling variants: words one edit apart, found by their rare bigrams, and the form each variant stands for."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldcast.llm.tables import stored
from fieldcast.session import ship_package

LETTER, OTHER = "[A-Za-zÀ-ÿ]", re.compile("[^A-Za-zÀ-ÿ]")
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
BLOCK_CHARS, TABLE_WORDS = 1 << 20, 200_000
#: One run in so many gets a typing error.
DAMAGED = 97
#: Grams that hold two disjoint ones whatever their places, and how far an edit moves a surviving gram back among them.
RARE, ADDED = 3, 2


def damaged(word: str, start: int) -> str:
    """The word, without one of its letters where its checksum, continued from ``start``, says so."""
    checksum = zlib.crc32(word.encode(), start)
    if checksum % DAMAGED:
        return word
    gap = checksum % len(word)
    return word[:gap] + word[gap + 1:]


def words(text: str | None, shortest: int = 1) -> Iterator[list[str]]:
    """The runs of at least so many letters of a whole text, in blocks that end between runs."""
    start, text, runs = 0, text or "", re.compile(f"{LETTER}{{{shortest},}}")
    while start < len(text):
        cut = OTHER.search(text, start + BLOCK_CHARS) if len(text) - start > BLOCK_CHARS else None
        end = cut.start() if cut else len(text)
        yield runs.findall(text, start, end)
        start = end


def word_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = 5, fewest: int = 3) -> DataFrame:
    """(word, n) for every word of all texts with enough letters and occurrences; tasks count before they shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                doc_id = doc_id.as_py()
                start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                for block in words(text.as_py(), shortest):  # an error only shortens a word
                    lowered: Counter[str] = Counter()
                    for run, n in Counter(block).items():
                        lowered[run.lower() if run.isascii() else run.translate(LOWER)] += n
                    for word, n in lowered.items():
                        word = damaged(word, start)
                        if len(word) >= shortest:
                            total[word] += n
                    if len(total) > TABLE_WORDS:
                        yield _counts(total)
                        total.clear()
        yield _counts(total)

    ship_package(docs.sparkSession)
    counted = docs.select(F.col(id_col), F.col(text_col)).mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def _counts(total: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])


def disjoint_pair(places: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The two bigrams, given as (rank, position), that share no letter and have the least sum of ranks.

    Dynamic programming in order of position: the best pair ending at a gram
    joins it to the best single gram that ends before it.
    """
    places = sorted(places, key=lambda gram: gram[1])
    best_single: list[tuple[int, int]] = []
    best_pair: list[tuple[int, int]] = []
    for i, gram in enumerate(places):
        before = [best_single[j] for j in range(i) if places[j][1] <= gram[1] - 2]
        if before and (not best_pair or before[-1][0] + gram[0] < sum(g[0] for g in best_pair)):
            best_pair = [before[-1], gram]
        best_single.append(min(best_single[-1], gram) if best_single else gram)
    return best_pair


def odd_letters(word: str) -> int:
    """Letters that occur an odd number of times, as bits that some of them share."""
    bits = 0
    for letter in word:
        bits ^= 1 << ord(letter) % 63
    return bits


def signature(word: str, ranks: dict[str, int]) -> tuple[int, list[tuple[int, int]], list[tuple[int, int]]]:
    """(reach, pivots, prefix) of a word of four letters or more; grams are (rank, position), the rarest first.

    One edit can't touch both of two disjoint pivots, so one of them survives in
    the other word. ``reach`` is the rank of the third-rarest gram: if the other word
    reaches as far, the survivor is among its first grams, of which an edit adds
    at most two.
    """
    grams = sorted((ranks[word[i:i + 2]], i) for i in range(len(word) - 1))
    reach = grams[RARE - 1][0]
    return reach, disjoint_pair(grams[:RARE]), [gram for gram in grams[:RARE + ADDED] if gram[0] <= reach]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, other, other_n) both ways for every two words that one inserted, deleted or replaced letter tells apart.

    ``vocabulary`` has distinct words of at least four letters and their counts.
    """
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([
                {"word": word, "n": n, "letters": odd_letters(word), "length": len(word), "reach": reach,
                 "pivots": [{"gram": g, "at": at} for g, at in pivots], "prefix": [{"gram": g, "at": at} for g, at in prefix]}
                for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                for reach, pivots, prefix in [signature(word, ranks)]], fields)

    gram = pa.list_(pa.struct([("gram", pa.int32()), ("at", pa.int32())]))
    fields = pa.schema([("word", pa.string()), ("n", pa.int64()), ("letters", pa.int64()), ("length", pa.int32()), ("reach", pa.int32()),
                        ("pivots", gram), ("prefix", gram)])
    # The letters allowed make some 8,000 bigrams at most, however many words there are.
    bigrams = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, 2))
    grams = vocabulary.select(F.explode(F.array_distinct(bigrams)).alias("gram")).groupBy("gram").count().orderBy("count", "gram").collect()
    ranks = {row.gram: rank for rank, row in enumerate(grams)}
    spans = "array<struct<gram: int, at: int>>"
    signatures = stored(vocabulary.select("word", "n").mapInArrow(
        signed, f"word string, n bigint, letters bigint, length int, reach int, pivots {spans}, prefix {spans}"), "word-signatures")

    # Where lengths differ by one, a gram before the edit keeps its place and one behind it moves by one.
    moves = F.array(*(F.struct(F.lit(a).alias("longer"), F.lit(b).alias("later")) for a, b in ((0, 0), (1, 0), (1, 1), (-1, 0), (-1, -1))))
    probes = (signatures.select("word", "n", "letters", "length", "reach", F.explode("pivots").alias("pivot")).select("*", F.explode(moves).alias("move"))
              .select("word", "n", "letters", "reach", F.col("pivot.gram").alias("gram"), (F.col("length") + F.col("move.longer")).alias("length"),
                      (F.col("pivot.at") + F.col("move.later")).alias("at")))
    others = [F.col(c).alias(name) for c, name in (("word", "other"), ("n", "other_n"), ("letters", "other_letters"), ("reach", "other_reach"))]
    index = signatures.select(*others, "length", F.explode("prefix").alias("place")).select("*", "place.*").drop("place")
    # One edit changes how often two letters occur at most, which is quicker to see than the edit.
    similar = F.bit_count(F.col("letters").bitwiseXOR(F.col("other_letters"))) <= 2
    found = (probes.join(index, ["gram", "length", "at"]).where((F.col("reach") <= F.col("other_reach")) & similar)
             .where(F.levenshtein("word", "other", 1) == 1))
    # Both pivots may lead to a word, and words that reach equally far find each other.
    swapped = F.col("word") > F.col("other")
    pair = [F.struct("word", "n"), F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"))]
    pairs = found.select(F.when(swapped, pair[1]).otherwise(pair[0]).alias("a"), F.when(swapped, pair[0]).otherwise(pair[1]).alias("b")).distinct()
    return pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("x")).select(
        F.col("x.a.word").alias("word"), F.col("x.b.word").alias("other"), F.col("x.b.n").alias("other_n"))


def variant_roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): the last word that forms lead to, found by doubling the steps taken.

    Forms mustn't lead in a circle. Each pass halves the way left.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "variant-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        stepped = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                                    F.col("further").isNotNull().alias("moved")), "variant-roots")
        roots = stepped.drop("moved")
        if stepped.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = 5, fewest: int = 3,
                      ratio: int = 2) -> DataFrame:
    """Frequent words of all texts with the more frequent word that each is a variant of.

    Words are runs of Latin letters; A-Z count as a-z, and a repeatable share of
    them gets a typing error on purpose. Returns ``word``, ``n``, ``n_near`` (other
    words one edit away), ``form`` (the most frequent of these, ties to the
    first in code-point order, if it is at least ``ratio`` times as frequent),
    ``form_n`` and ``root`` (where forms lead in the end, or the word itself).

    Null and empty texts have no words. Repeated rows count each time.
    """
    if shortest < 4 or ratio < 2:
        raise ValueError("words need at least four letters, and forms twice the count")
    vocabulary = stored(word_counts(docs, id_col, text_col, shortest, fewest), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), "other"))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.rank") >= ratio * F.col("n")
    formed = stored(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(frequent, F.col("best.other")).alias("form"),
        F.when(frequent, -F.col("best.rank")).alias("form_n")), "variants")
    return (formed.join(variant_roots(formed.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
