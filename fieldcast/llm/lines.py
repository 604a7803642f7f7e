"""Repeated runs of lines across a corpus, found with a suffix array and cut from later copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldcast.llm.tables import free_name, numbered, stored


def _words(line: Column) -> Column:
    return F.regexp_count(line, F.lit(r"(?U)\S+"))


def _stripped(line: Column) -> Column:
    """The line from its first to its last character that isn't white space."""
    return F.regexp_extract(line, r"(?Us)\S(?:.*\S)?", 0)


def line_positions(docs: DataFrame, id_col: str, text_col: str, min_words: int) -> DataFrame:
    """One row per line with words, in corpus order, plus an end mark after each document.

    ``at`` increases by one from line to line. ``ahead`` is the end of the
    shortest run of ``min_words`` words that starts with the line, ``back`` the
    start of the shortest one that ends before it.
    """
    lines = F.split(F.coalesce(F.col(text_col), F.lit("")), "\n")
    content = F.transform(lines, lambda line, i: F.struct(
        i.alias("line"), F.unhex(F.md5(_stripped(line))).alias("content"), _words(line).alias("words")))
    end = F.array(F.struct(F.lit(None).cast("int").alias("line"), F.lit(None).cast("binary").alias("content"),
                           F.lit(0).alias("words")))
    parsed = stored(docs.select(F.col(id_col).alias("id"), F.md5(F.coalesce(F.col(text_col), F.lit(""))).alias("digest"),
                                F.concat(F.filter(content, lambda x: x["words"] > 0), end).alias("lines")), "lines")
    document = Window.partitionBy("id", "digest")
    once = (parsed.repartitionByRange("id", "digest")
            .withColumn("copy", F.row_number().over(document.orderBy("id"))).where("copy = 1"))
    each = once.select("id", "digest", F.inline("lines")).withColumn("at", F.monotonically_increasing_id())
    before = F.sum("words").over(document.orderBy("at").rowsBetween(Window.unboundedPreceding, -1))
    reach = (Window.unboundedPreceding, -min_words)
    return stored(each.withColumn("before", F.coalesce(before, F.lit(0)))
                  .withColumn("back", F.last("at").over(document.orderBy("before").rangeBetween(*reach)))
                  .withColumn("ahead", F.last("at").over(document.orderBy(F.desc("before")).rangeBetween(*reach)))
                  .drop("before", "words"), "positions")


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """(id, digest, lines): line numbers that belong to a later copy of a repeated run.

    A run is a sequence of whole lines with at least ``min_words`` words that
    occurs more than once, in one document or several. Prefix doubling ranks the
    suffixes of the line sequence by their first 1, 2, 4 ... lines. Suffixes that
    share their first n lines form an interval of the suffix array: there the
    ranks of the first and of the last power of two within n lines agree. The
    intervals looked at are those of the shortest runs with ``min_words`` words at
    every line; together they cover every longer run. No run of so many words has
    more lines than words, which ends the doubling.
    """
    lines = line_positions(docs, id_col, text_col, min_words)
    names = numbered(lines.where("content is not null").groupBy("content").count().where("count > 1"),
                     ["content"], "rank", "ranks")
    ranks = stored(lines.join(names, "content").select("at", "rank"), "ranked")
    runs = (lines.where("ahead is not null").select(F.col("at").alias("start"), (F.col("ahead") - F.col("at")).alias("n"))
            .union(lines.where("back is not null").select("back", F.col("at") - F.col("back"))).distinct())
    runs = stored(runs.join(ranks, runs.start == ranks["at"], "left_semi"), "runs")
    longest = runs.agg(F.max("n")).first()[0] or 0

    size, later = 1, None
    while size <= max(1, longest):
        first = ranks.select(F.col("at").alias("start"), F.col("rank").alias("head"))
        last = ranks.select(F.col("at").alias("tail_at"), F.col("rank").alias("tail"))
        named = (runs.where(F.col("n").between(size, 2 * size - 1)).join(first, "start")
                 .join(last, F.col("start") + F.col("n") - size == F.col("tail_at")))
        interval = ["n", "head", "tail"]
        earliest = named.groupBy(*interval).agg(F.min("start").alias("earliest"))
        copies = stored(named.join(earliest, interval).where("start > earliest").select("start", "n"), "copies")
        later = copies if later is None else later.union(copies)
        if 2 * size <= longest:
            pairs = ranks.join(ranks.select((F.col("at") - size).alias("at"), F.col("rank").alias("next")), "at")
            names = numbered(pairs.groupBy("rank", "next").count().where("count > 1"), ["rank", "next"], "both", "ranks")
            ranks = stored(pairs.join(names, ["rank", "next"]).select("at", F.col("both").alias("rank")), "ranked")
        size *= 2

    covered = later.select(F.explode(F.sequence("start", F.col("start") + F.col("n") - 1)).alias("at")).distinct()
    return lines.join(covered, "at").groupBy("id", "digest").agg(F.collect_list("line").alias("lines"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_words: int = 50) -> DataFrame:
    """``docs`` with later copies of repeated line runs cut from the text, and the count of cut lines.

    The first copy, by id and line, stays. Lines compare without surrounding
    white space; lines without words are never cut and don't interrupt a run.
    The count is the last column, ``cut_lines``. Null texts stay null. Rows
    repeated with the same id and text count as one document and stay equal;
    rows without an id come before all others.
    """
    cut = repeated_lines(docs, id_col, text_col, min_words)
    lines, count = free_name(docs, "repeated"), free_name(docs, "cut_lines")
    cut = cut.withColumnRenamed("lines", lines)
    joined = docs.join(cut, docs[id_col].eqNullSafe(cut["id"])
                       & (F.md5(F.coalesce(docs[text_col], F.lit(""))) == cut["digest"]), "left")
    own = F.split(docs[text_col], "\n")
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size(own) - 1), cut[lines]), lambda i: F.get(own, i))
    text = F.when(cut[lines].isNull(), docs[text_col]).otherwise(F.array_join(kept, "\n"))
    return joined.select(*(text.alias(c) if c == text_col else docs[c] for c in docs.columns),
                         F.greatest(F.size(cut[lines]), F.lit(0)).alias(count))
