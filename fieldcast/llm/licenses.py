"""License phrases and notices in texts, found by votes on alignment diagonals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldcast.llm.tables import stored

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM_WORDS = 3
#: Diagonals this close belong to one occurrence with words put in or left out.
SLACK = 3
#: Phrases that count wherever their words stand together: label, phrase.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
#: Opening words of common license notices, which texts often reword a little: label, notice.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("apache-2", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                 "compliance with the License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("gpl", "is licensed under the GNU General Public License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike License"),
]


def words_of(text: Column) -> Column:
    """Lower-case words: runs of ASCII letters, digits and non-ASCII characters."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def gram_hashes(words: Column) -> Column:
    """A hash of every run of three words."""
    starts = F.when(F.size(words) >= GRAM_WORDS, F.sequence(F.lit(1), F.size(words) - GRAM_WORDS + 1)).otherwise(
        F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*(F.element_at(words, i + n) for n in range(GRAM_WORDS))))


def license_templates(spark: SparkSession) -> DataFrame:
    """The built-in templates: label, text, and whether all words must stand together."""
    return spark.createDataFrame([(*p, True) for p in PHRASES] + [(*n, False) for n in NOTICES],
                                 "label string, text string, exact boolean")


def aligned_spans(docs: DataFrame, templates: DataFrame, coverage: float) -> DataFrame:
    """(id, digest, spans): places where enough word triples of a template line up in a text."""
    grams = docs.select("id", F.md5("text").alias("digest"), words_of(F.col("text")).alias("words")).select(
        "id", "digest", F.posexplode(gram_hashes(F.col("words"))).alias("at", "gram"))
    # As a stored table its size is known: below the broadcast threshold the triples of the texts stay where they are.
    known = stored(templates.select("template", F.posexplode(gram_hashes(F.col("words"))).alias("place", "gram")),
                   "license_triples")
    hits = grams.join(known, "gram").select("id", "digest", "template", "at", "place").distinct()
    diagonal = (hits.groupBy("id", "digest", "template", (F.col("at") - F.col("place")).alias("offset"))
                .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.collect_set("place").alias("places"))
                .join(templates, "template"))
    order = Window.partitionBy("id", "digest", "template").orderBy("offset")
    apart = F.col("exact") | (F.col("offset") - F.lag("offset", 1, -1 << 30).over(order) > SLACK)
    spans = (diagonal.withColumn("apart", apart.cast("int")).withColumn("group", F.sum("apart").over(order))
             .groupBy("id", "digest", "template", "group")
             .agg(F.min("first").alias("first"), F.max("last").alias("last"),
                  F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("votes")))
    share = F.col("votes") / (F.size("words") - GRAM_WORDS + 1)
    return (spans.join(templates, "template").where(F.when(F.col("exact"), share == 1).otherwise(share >= coverage))
            .groupBy("id", "digest").agg(F.collect_list(F.struct(
                "label", "exact", "first", (F.col("last") + GRAM_WORDS - F.col("first")).alias("length"),
                F.col("words").alias("template"), share.alias("share"))).alias("spans")))


def scan_licenses(docs: DataFrame, templates: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text",
                  coverage: float = 0.6) -> DataFrame:
    """License phrases and reworded notices of every text.

    All word triples of the texts are joined with those of the templates. Each
    match votes for the offset between text and template; close offsets are merged
    and the words of each span compared with the template. An exact template
    counts only where all its words stand together; any other where the span has
    ``coverage`` of its triples and 80 % of its words.

    Returns, per row of ``docs``: the id, ``n_words``, ``n_base`` (places of exact
    templates), ``first_word`` and ``last_word`` (smallest and largest start of
    those, null without any), ``base_labels``, ``labels`` (of both kinds) and
    ``score`` (1 with an exact place, else the best share of triples found).
    Null texts are empty. Templates need three words or more.
    """
    templates = license_templates(docs.sparkSession) if templates is None else templates
    templates = templates.select("label", "exact", words_of(F.col("text")).alias("words")).withColumn(
        "template", F.xxhash64("label", "exact", "words"))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    spans = aligned_spans(texts, templates, coverage).withColumnRenamed("id", "span_id")
    found = (texts.join(spans, F.col("id").eqNullSafe(F.col("span_id")) & (F.md5("text") == F.col("digest")), "left")
             .select("id", words_of(F.col("text")).alias("words"), "spans"))

    def confirmed(s: Column) -> Column:
        own = F.slice("words", s["first"] + 1, s["length"])
        common = F.size(F.array_intersect(own, s["template"])) / F.size(F.array_distinct(s["template"]))
        return F.when(s["exact"], own == s["template"]).otherwise(common >= 0.8)

    none = F.array().cast(spans.schema["spans"].dataType)
    checked = found.select("id", F.size("words").cast("bigint").alias("n_words"),
                           F.coalesce(F.filter("spans", confirmed), none).alias("spans"))
    exact = F.filter("spans", lambda s: s["exact"])
    starts = F.transform(exact, lambda s: s["first"].cast("bigint"))

    def labels(chosen: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(chosen, lambda s: s["label"]))), ",")

    return checked.select(
        F.col("id").alias(id_col), "n_words", F.size(exact).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(exact).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"))
