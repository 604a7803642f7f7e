"""Near-duplicate texts through probability MinHash, banding and exact verification."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcast.llm.components import components
from fieldcast.llm.tables import numbered, stored
from fieldcast.llm.words import joined_hashes, mix, word_hashes
from fieldcast.session import ship_package

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 30, 6
SKETCHED_AT_ONCE = 200_000
#: Shingles that one part of a band holds on average; a text counts as at least LEAST_LOAD of them.
PART_LOAD, LEAST_LOAD = 500_000, 1_000


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of five words; a shorter text is one shingle, one without words none."""
    return joined_hashes(words, min(SHINGLE_WORDS, words.size)) if words.size else words


def probability_minhash(elements: np.ndarray, owner: np.ndarray, n_sets: int, registers: int) -> np.ndarray:
    """Signatures whose registers agree with the Jaccard similarity of sets.

    Each element of a set arrives again and again after exponential waiting
    times, and each arrival falls into a random register (ProbMinHash, Ertl
    2020, with equal weights: the similarity of two texts counts each distinct
    shingle once, however often it occurs). A register keeps its earliest element. An
    element stops once it arrives later than all registers of its set were filled.
    """
    earliest = np.full(n_sets * registers, np.inf)
    chosen = np.zeros(n_sets * registers, np.uint64)
    time = np.zeros(elements.size)
    step = np.uint64(0)
    while elements.size:
        step += np.uint64(1)
        bits = mix(elements ^ mix(np.full(1, step)))
        time = time - np.log(((bits >> np.uint64(11)) + 0.5) * 2.0 ** -53)
        register = owner * registers + (mix(bits) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(earliest, register, time)
        won = earliest[register] == time
        chosen[register[won]] = elements[won]
        live = time < earliest.reshape(n_sets, registers).max(axis=1)[owner]
        elements, owner, time = elements[live], owner[live], time[live]
    return chosen.reshape(n_sets, registers)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of a signature; the band's number is part of its key."""
    rows = signatures.reshape(len(signatures), BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for i in range(BAND_ROWS):
        keys = mix(keys) + rows[:, :, i]
    return mix(keys).view(np.int64)


def _digest(words: np.ndarray) -> bytes:
    return hashlib.blake2b(words.tobytes(), digest_size=16).digest()


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) to (id, digest of the word sequence, band keys)."""
    for batch in batches:
        texts, start = batch.column(1).cast(pa.binary()), 0
        while start < len(batch):
            digests, sets, size, end = [], [], 0, start
            while end < len(batch) and size < SKETCHED_AT_ONCE:
                words = word_hashes(texts[end].as_py())
                if words.size:
                    sets.append((len(digests), np.unique(shingles(words))))
                digests.append(_digest(words) if words.size else None)
                size, end = size + words.size, end + 1
            keys, lengths = np.empty(0, np.int64), np.zeros(len(digests), np.int64)
            if sets:
                at, elements = zip(*sets)
                owner = np.repeat(np.arange(len(sets)), [e.size for e in elements])
                keys = band_keys(probability_minhash(np.concatenate(elements), owner, len(sets), BANDS * BAND_ROWS)).ravel()
                lengths[list(at)] = BANDS
            offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, end - start), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys))], ["id", "digest", "bands"])
            start = end


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, digest, text) to (node, its distinct shingles), where the text has that digest."""
    for batch in batches:
        nodes, sets = [], []
        for node, digest, text in zip(*(c.to_pylist() for c in (
                batch.column(0), batch.column(1), batch.column(2).cast(pa.binary())))):
            words = word_hashes(text)
            if words.size and _digest(words) == digest:
                nodes.append(node)
                sets.append(np.unique((shingles(words) >> np.uint64(32)).astype(np.uint32).view(np.int32)))
        offsets = np.concatenate(([0], np.cumsum([s.size for s in sets]))).astype(np.int32)
        values = np.concatenate(sets) if sets else np.empty(0, np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))],
            ["node", "shingles"])


def _similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The (node, hub) pairs that share at least ``similarity`` of their distinct shingles."""
    ours = sets.select("node", F.col("shingles").alias("ours"))
    theirs = sets.select(F.col("node").alias("hub"), F.col("shingles").alias("theirs"))
    shared = F.size(F.array_intersect("ours", "theirs"))
    either = F.size("ours") + F.size("theirs") - shared
    return (pairs.join(ours, "node").join(theirs, "hub")
            .where(shared >= similarity * either).select("node", "hub"))


def links_across(table: pa.Table, similarity: float) -> pa.Table:
    """Links between the first and the second part of a band, one for each two groups that they join."""
    table = table.combine_chunks()
    ours = table.column("ours").to_numpy()
    node, root = table.column("node").to_numpy(), table.column("root").to_numpy()
    first, second = np.flatnonzero(ours), np.flatnonzero(~ours)
    found: dict[tuple[int, int], tuple[int, int]] = {}
    if first.size and second.size:
        sets = table.column("shingles").chunk(0)
        theirs = sets.take(pa.array(second))
        starts = theirs.offsets.to_numpy()[:-1] - theirs.offsets[0].as_py()
        known, at = np.unique(theirs.flatten().to_numpy(), return_inverse=True)
        sizes = np.diff(theirs.offsets.to_numpy())
        for i in first:
            own = sets[i].values.to_numpy()
            shared = np.add.reduceat(np.isin(known, own)[at], starts, dtype=np.int64)
            close = (shared >= similarity * (own.size + sizes - shared)) & (root[second] != root[i])
            for j in second[close]:
                found.setdefault((min(root[i], root[j]), max(root[i], root[j])), (node[i], node[j]))
    links = np.array(list(found.values()), np.int64).reshape(-1, 2)
    return pa.table({"node": links[:, 0], "hub": links[:, 1]})


def _missed_links(member: DataFrame, sets: DataFrame, group: DataFrame, similarity: float) -> DataFrame:
    """Links between groups that share a band of more than three nodes.

    Nodes outside the largest group of a band meet all its nodes. Both sides
    are dealt into parts of bounded size, and each task compares two parts.
    """
    load = F.greatest(F.size("shingles"), F.lit(LEAST_LOAD)).cast("long")
    state = (sets.select("node", load.alias("load")).join(group, "node", "left")
             .withColumn("root", F.coalesce("root", "node")))
    member = member.join(state, "node")
    mixed = (member.groupBy("band", "root").agg(F.count("*").alias("n"), F.sum("load").alias("load"))
             .groupBy("band").agg(F.max_by("root", F.struct("load", "root")).alias("largest"), F.count("*").alias("roots"),
                                  F.sum("n").alias("n"), F.sum("load").alias("all"), F.max("load").alias("most"))
             .where("roots > 1 and n > 3")
             .select("band", "largest", F.ceil((F.col("all") - F.col("most")) / PART_LOAD).cast("int").alias("parts"),
                     F.ceil(F.col("all") / PART_LOAD).cast("int").alias("other_parts")))
    member = member.join(mixed, "band").select("band", "node", "root", "largest", "parts", "other_parts")

    def dealt(parts: str) -> F.Column:
        return F.pmod(F.xxhash64("node"), parts).cast("int")

    def every(parts: str) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))

    smaller = (member.where("root <> largest").withColumn("part", dealt("parts"))
               .withColumn("other", every("other_parts")).withColumn("ours", F.lit(True)))
    whole = (member.withColumn("other", dealt("other_parts"))
             .withColumn("part", every("parts")).withColumn("ours", F.lit(False)))
    return (smaller.unionByName(whole).join(sets, "node").select("band", "part", "other", "ours", "node", "root", "shingles")
            .groupBy("band", "part", "other")
            .applyInArrow(lambda table: links_across(table, similarity), "node bigint, hub bigint"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity: float = 0.8) -> DataFrame:
    """Groups of texts that share most of their five-word shingles.

    Returns one row per row of ``docs``: the id, ``class_id`` (smallest id of
    its group) and ``kept`` (true for the row that stands for the group).

    Texts with the same words are one node. Nodes that share a band key are
    candidates. Each node first meets the smallest and the largest node of each
    of its bands: the smallest of all, then those that are not yet in its group.
    That joins nearly all copies. Only where a band still holds several groups
    are their members compared with each other, in parts of bounded size.
    Groups are the connected components.

    Texts without words, null ones included, stand alone. Rows without an id
    only join exact copies. Rows repeated with one id count as one document.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    sketched = stored(texts.mapInArrow(_sketch, f"id {id_type}, digest binary, bands array<bigint>"), "sketches")
    nodes = numbered(sketched.where("digest is not null").groupBy("digest")
                     .agg(F.min("id").alias("first"), F.any_value("bands").alias("bands")),
                     ["first", "digest"], "node", "texts")

    member = nodes.select("node", F.explode("bands").alias("band"))
    ends = member.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    met = stored(member.join(ends, "band")
                 .select(F.explode(F.array(F.struct("node", F.col("low").alias("hub")),
                                           F.struct(F.col("high").alias("node"), F.col("node").alias("hub")))).alias("p"))
                 .select("p.*").where("node > hub").distinct(), "candidates")

    wanted = met.select("node").union(met.select("hub")).distinct()
    wanted = nodes.join(wanted, "node", "left_semi").select("node", "digest", "first")
    sets = stored(texts.join(wanted, texts["id"] == wanted["first"]).select("node", "digest", "text")
                  .mapInArrow(_shingle_sets, "node bigint, shingles array<int>").dropDuplicates(["node"]), "shingles")

    nearest = met.groupBy("node").agg(F.min("hub").alias("hub"))
    links = stored(_similar(nearest, sets, similarity), "similar")
    group = components(links, "node", "hub")
    rest = (met.join(group, "node", "left").withColumnRenamed("root", "node_root")
            .join(group.select(F.col("node").alias("hub"), F.col("root").alias("hub_root")), "hub", "left")
            .where(F.coalesce("node_root", "node") != F.coalesce("hub_root", "hub"))
            .join(nearest, ["node", "hub"], "left_anti").select("node", "hub"))
    group = components(links.union(_similar(rest, sets, similarity)), "node", "hub")
    missed = _missed_links(member, sets, group, similarity)
    group = components(group.select("node", F.col("root").alias("hub")).union(missed), "node", "hub")

    roots = nodes.select(F.col("node").alias("root"), F.col("first").alias("class_id"))
    classes = (nodes.join(group, "node", "left").select("digest", F.coalesce("root", "node").alias("root"))
               .join(roots, "root").select("digest", "class_id"))
    return (sketched.join(classes, "digest", "left")
            .select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("class_id"))))
