"""Nearly parallel vectors, found by sorting them along random projections."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from fieldcast.llm.components import components
from fieldcast.llm.tables import numbered
from fieldcast.session import ship_package

#: Random hashes of one bit each that make up a sort key.
BITS = 48
#: Places up to which sorted vectors are always compared, and places that one task holds.
WINDOW, BLOCK = 512, 4096
#: Sampled vectors that the hashes are centred with, and how many of them share a centre.
SAMPLED, SHARED = 16_384, 32
#: Vectors of a group that one task compares with as many others.
PART = 4096


def directions(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1, in double precision; scaled first so that squares stay finite."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.ListArray) -> np.ndarray:
    return directions(column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64))


def projections(size: int, number: int) -> np.ndarray:
    """The random directions of one pass: one for each bit of its keys and one that orders equal keys."""
    return np.random.default_rng([size, number]).standard_normal((size, BITS + 1))


def centres(sample: np.ndarray, number: int) -> np.ndarray:
    """Where each hash of a pass divides the vectors, by the bits before it.

    A hash divides the vectors that share the first bits of a key at their own
    mean, so those of one crowded topic are told apart like any others.
    """
    along = sample @ projections(sample.shape[1], number)
    levels = max(0, int(np.log2(max(1, len(sample)) / SHARED)))
    cell, at = np.zeros(len(sample), np.int64), np.zeros((BITS, 1 << levels))
    for bit in range(BITS):
        members = np.bincount(cell, minlength=1 << levels)
        total = np.bincount(cell, along[:, bit], minlength=1 << levels)
        at[bit] = np.where(members > 0, total / np.maximum(members, 1), along[:, bit].mean())
        if bit < levels:
            cell = 2 * cell + (along[:, bit] > at[bit, cell])
    return at


def sort_keys(unit: np.ndarray, at: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The concatenated hashes of each vector in one pass, and its place among equal keys."""
    along = unit @ projections(unit.shape[1], number)
    levels = at.shape[1].bit_length() - 1
    key, cell = np.zeros(len(unit), np.int64), np.zeros(len(unit), np.int64)
    for bit in range(BITS):
        above = along[:, bit] > at[bit, cell]
        key = 2 * key + above
        if bit < levels:
            cell = key
    return key, along[:, BITS]


def _keys(batches: Iterator[pa.RecordBatch], passes: dict[int, dict[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """(node, vector) to (node, size, pass, key, along), one row for each pass.

    Lengths that no more than ``WINDOW`` vectors have need a single pass.
    """
    for batch in batches:
        sizes = np.diff(batch.column(1).offsets.to_numpy())
        for size in np.unique(sizes):
            rows = batch.filter(pa.array(sizes == size))
            unit = _matrix(rows.column(1))
            for number, at in passes.get(size, {0: np.zeros((BITS, 1))}).items():
                key, along = sort_keys(unit, at, number)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(np.full(len(rows), size, np.int32)), pa.array(np.full(len(rows), number, np.int32)),
                     pa.array(key), pa.array(along)], ["node", "size", "pass", "key", "along"])


def group_starts(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row that its links lead to."""
    start, waiting = np.arange(len(linked)), linked.sum(axis=1) > 1
    for row in np.flatnonzero(waiting):
        reached = np.array([row] if waiting[row] else [], np.int64)
        while reached.size:
            start[reached], waiting[reached] = row, False
            reached = np.flatnonzero(linked[reached].any(axis=0) & waiting)
    return start


def neighbour_links(table: pa.Table, cosine: float) -> pa.Table:
    """Compare the vectors of a sorted block with their next neighbours and join what is linked."""
    table = table.sort_by("at").combine_chunks()
    unit, node = _matrix(table.column("vector").chunk(0)), table.column("node").to_numpy()
    linked = np.zeros((len(unit), len(unit)), bool)
    for start in range(0, len(unit), WINDOW):
        ours, near = slice(start, start + WINDOW), slice(start, start + 2 * WINDOW)
        linked[ours, near] = unit[ours] @ unit[near].T >= cosine
        linked[near, ours] = linked[ours, near].T
    start = group_starts(linked)
    joined = np.flatnonzero(start != np.arange(len(unit)))
    return pa.table({"a": pa.array(node[joined], pa.int64()), "b": pa.array(node[start[joined]], pa.int64())})


def _pass_links(distinct: DataFrame, passes: dict[int, dict[int, np.ndarray]], cosine: float) -> DataFrame:
    """Sort all vectors once for each pass and link near ones that are at most ``WINDOW`` places apart."""
    keys = distinct.select("node", "vector").mapInArrow(
        partial(_keys, passes=passes), "node bigint, size int, pass int, key bigint, along double")
    ranked = numbered(keys, ["size", "pass", "key", "along"], "number", "passes")
    piece, within = F.shiftright("number", 33), F.col("number").bitwiseAND((1 << 33) - 1)
    lengths = ranked.groupBy(piece.alias("piece")).agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1))
    lengths = lengths.select("piece", F.coalesce(before, F.lit(0)).alias("before"))
    block = F.floor(F.col("at") / BLOCK)
    blocks = F.when(F.col("at") % BLOCK < WINDOW, F.array(block - 1, block)).otherwise(F.array(block))
    return (ranked.join(lengths, piece == lengths.piece)
            .select("node", "size", "pass", (F.col("before") + within).alias("at"))
            .withColumn("block", F.explode(blocks))
            .join(distinct.select("node", "vector"), "node")
            .groupBy("size", "pass", "block")
            .applyInArrow(lambda table: neighbour_links(table, cosine), "a bigint, b bigint"))


def passes_for(vectors: int) -> int:
    """Passes of one round: more where more vectors can come between a pair.

    A pair within a crowded topic keeps about 0.79 of its chance to stay
    together with each further bit, and twice the vectors need one more bit.
    """
    return int(np.ceil(3 * max(1.0, vectors / WINDOW) ** 0.35))


def links_per_vector(table: pa.Table, cosine: float) -> pa.Table:
    """How many vectors of the other part each vector of the first part links with, copies included."""
    table = table.combine_chunks()
    unit, node = _matrix(table.column("vector").chunk(0)), table.column("node").to_numpy()
    copies, ours = table.column("copies").to_numpy(), table.column("ours").to_numpy(zero_copy_only=False)
    theirs = np.flatnonzero(~ours)
    counts = np.zeros(ours.sum(), np.int64)
    for start in range(0, len(theirs), BLOCK // 2):
        part = theirs[start:start + BLOCK // 2]
        linked = (unit[ours] @ unit[part].T >= cosine) & (node[ours][:, None] != node[part])
        counts += linked @ copies[part]
    return pa.table({"node": pa.array(node[ours], pa.int64()), "links": pa.array(counts)})


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 cosine: float = 0.95) -> DataFrame:
    """Vectors linked by a cosine of at least ``cosine``, and the groups they form.

    Each pass sorts the distinct vectors by the concatenated bits of random
    hashes and compares every vector with its next neighbours; the verified
    pairs of all passes are joined to groups. The hashes are centred with a
    sample of fixed size. Rounds of passes go on until a whole round joins no
    more groups. Within a group all vectors are then compared, in parts of
    bounded size, so links beyond a window's reach count too.

    Returns, per row: the id, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id that links lead to) and ``kept`` (it is the
    row's own). Vectors that are null or zero, or have null or non-finite
    components, link with nothing; nor do vectors of different lengths.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    if not isinstance(rows.schema["vector"].dataType.elementType, FloatType):
        rows = rows.withColumn("vector", F.col("vector").cast("array<double>"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    distinct = numbered(rows.where(usable).groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("copies")),
                        ["first", "vector"], "node", "vectors")

    size = F.size("vector")
    large = dict(distinct.groupBy(size).count().where(F.col("count") > WINDOW).collect())
    samples = {length: _matrix(distinct.where(size == length).select("vector").sample(min(1.0, SAMPLED / n), seed=length)
                               .toArrow().column("vector").combine_chunks()) for length, n in large.items()}
    step = passes_for(max(large.values(), default=0))
    group, joined = None, None
    for first in count(0, step):
        passes = {length: {number: centres(sample, number) for number in range(first, first + step)}
                  for length, sample in samples.items()}
        links = _pass_links(distinct, passes, cosine)
        group = components(links if group is None else links.union(group), "a", "b")
        before, joined = joined, group.where("node <> root").count()
        if joined == before:
            break

    sizes = group.groupBy("root").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    member = (group.join(sizes, "root").join(distinct.select("node", "vector", "copies"), "node")
              .withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int")))
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    sides = (member.withColumn("other", F.explode(every)).withColumn("ours", F.lit(True))
             .unionByName(member.withColumnRenamed("part", "other").withColumn("part", F.explode(every)).withColumn("ours", F.lit(False))))
    counted = (sides.groupBy("root", "part", "other")
               .applyInArrow(lambda table: links_per_vector(table, cosine), "node bigint, links bigint")
               .groupBy("node").agg(F.sum("links").alias("links")))

    roots = distinct.select(F.col("node").alias("root"), F.col("first").alias("component_id"))
    found = (distinct.join(group, "node", "left").join(counted, "node", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("root"))
             .join(roots, "root").select("vector", "n_links", "component_id"))
    return rows.join(found, "vector", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.col("id").eqNullSafe(F.coalesce("component_id", "id")).alias("kept"))
