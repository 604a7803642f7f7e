"""Benchmark passages in documents, found by a multi-pattern search that skips ahead.

The patterns are windows of ten consecutive words of benchmark texts. The search
follows Wu and Manber (1994) with words in place of characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcast.llm.tables import stored
from fieldcast.llm.words import BASE, joined_hashes, mix, word_hashes
from fieldcast.session import ship_package

WINDOW_WORDS = 10
#: Characters of benchmark texts searched for in one pass over the documents.
ITEM_CHARS = 16_000_000
SHIFT_BITS = 20
SUFFIX_WORDS = 4
#: Positions that one cursor walks through; the cursors of a batch advance together.
STRETCH = 1024
SEARCHED_AT_ONCE = 1_000_000


@dataclass
class Windows:
    """Distinct windows of one length, ready for the search; each is a place in the words of the items."""

    length: int
    words: np.ndarray
    start: np.ndarray
    shift: np.ndarray
    suffix: np.ndarray
    item_start: np.ndarray
    items: np.ndarray


def _slot(words: np.ndarray, last: np.ndarray, size: int) -> np.ndarray:
    """Shift-table slots of the blocks of ``size`` (1 or 2) words that end at ``last``."""
    key = words[last] if size == 1 else words[last - 1] * BASE + words[last]
    return ((key * BASE) >> np.uint64(64 - SHIFT_BITS)).astype(np.int64)


def build_windows(length: int, texts: list[np.ndarray], items: list[int]) -> Windows:
    """Tables for all windows of the texts, given as word hashes with the item of each.

    ``shift`` says how far a window can move on when its last block is
    known; 0 means that some pattern ends with that block. Patterns are sorted
    by the hash of their last words, which selects those to compare.
    """
    words, windows = np.concatenate(texts), np.array([t.size - length + 1 for t in texts])
    start = np.arange(windows.sum()) + np.repeat(np.arange(len(texts)) * (length - 1), windows)
    item = np.repeat(np.array(items), windows)
    _, first, row = np.unique(joined_hashes(words, length)[start], return_index=True, return_inverse=True)
    start, tail = start[first], min(SUFFIX_WORDS, length)
    suffix = joined_hashes(words, tail)[start + length - tail]
    order = np.argsort(suffix, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    window, item = np.divmod(np.unique(place[row] * (max(items) + 1) + item), max(items) + 1)
    block = min(2, length)
    shift = np.full(1 << SHIFT_BITS, length - block + 1, np.uint8)
    for last in range(block - 1, length):
        np.minimum.at(shift, _slot(words, start + last, block), np.uint8(length - 1 - last))
    return Windows(length, words, start[order], shift, suffix[order],
                   np.searchsorted(window, np.arange(len(order) + 1)), item)


def build_search(texts: list[str | None]) -> list[Windows]:
    """Search tables for the windows of the texts, one set for each window length."""
    by_length: dict[int, tuple[list, list]] = {}
    for item, text in enumerate(texts):
        words = word_hashes((text or "").encode())
        if words.size:
            same, items = by_length.setdefault(min(WINDOW_WORDS, words.size), ([], []))
            same.append(words)
            items.append(item)
    return [build_windows(length, *found) for length, found in by_length.items()]


def occurrences(windows: Windows, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first word, window) of every occurrence within the texts that ``bounds`` separates in ``words``."""
    size, block = windows.length, min(2, windows.length)
    last = [np.arange(a + size - 1, b, STRETCH) for a, b in zip(bounds[:-1], bounds[1:]) if b - a >= size]
    if not last:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    text_end = np.repeat([b for a, b in zip(bounds[:-1], bounds[1:]) if b - a >= size], [len(x) for x in last])
    last = np.concatenate(last)
    stop = np.minimum(last + STRETCH, text_end)
    reached = []
    while last.size:
        shift = windows.shift[_slot(words, last, block)]
        reached.append(last[shift == 0])
        last = last + np.maximum(shift, 1)
        live = last < stop
        last, stop = last[live], stop[live]
    start = np.concatenate(reached) - size + 1

    tail = min(SUFFIX_WORDS, size)
    if not start.size:
        return start, start
    suffix = np.zeros(start.size, np.uint64)
    for i in range(size - tail, size):
        suffix = suffix * BASE + words[start + i]
    suffix = mix(suffix)
    low = np.searchsorted(windows.suffix, suffix)
    count = np.searchsorted(windows.suffix, suffix, side="right") - low
    start, window = np.repeat(start, count), np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
    for i in range(size):
        same = words[start + i] == windows.words[windows.start[window] + i]
        start, window = start[same], window[same]
    return start, window


def _groups(texts: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The words of the texts, in groups that are searched together; with the group's first row."""
    first, group, size = 0, [], 0
    for row in range(len(texts)):
        group.append(word_hashes(texts[row].as_py()))
        size += group[-1].size
        if size >= SEARCHED_AT_ONCE:
            yield first, group
            first, group, size = row + 1, [], 0
    if group:
        yield first, group


def benchmark_overlap(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Words of each document that lie in a passage of a benchmark text.

    A passage is a window of ten consecutive words of an item; an item of
    fewer words is one window, one without words none. Returns, per row of
    ``docs``: the id, ``n_words``, ``hits`` (positions of words within any
    occurrence of a window, from 0) and ``items`` (ids, as sorted strings, of the
    items with occurring windows). Null texts have no words. An item without an
    id marks words but isn't listed.

    Benchmark texts are searched for in blocks of a fixed size, each block in
    one pass over the documents, so neither the driver nor a task holds more
    than one block.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(0).cast("bigint").alias("n_words"),
                       F.array().cast("array<bigint>").alias("hits"), F.array().cast("array<string>").alias("items"))
    wanted = items.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).distinct()
    total = wanted.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // ITEM_CHARS + 1
    for block in range(blocks):
        part = wanted.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast((build_search([r.text for r in part]), [r.item for r in part]))
        if block:
            rows = stored(rows, "searched")
        rows = rows.mapInArrow(_search(shared), rows.schema)
    return rows.drop("text").withColumnRenamed("id", id_col)


def _search(shared):
    """A function that adds the occurrences of one block's windows to the rows of ``benchmark_overlap``."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, names = shared.value
        for batch in batches:
            n_words, hits, items = [], batch.column(3).to_pylist(), batch.column(4).to_pylist()
            for first, group in _groups(batch.column(1).cast(pa.binary())):
                bounds = np.concatenate(([0], np.cumsum([g.size for g in group])))
                n_words += np.diff(bounds).tolist()
                words = np.concatenate(group)
                for windows in tables:
                    start, window = occurrences(windows, words, bounds)
                    text = np.searchsorted(bounds, start, side="right") - 1
                    order = np.argsort(text, kind="stable")
                    for at in np.split(order, np.flatnonzero(np.diff(text[order])) + 1) if start.size else []:
                        row = first + text[at[0]]
                        hit = (start[at, None] + np.arange(windows.length)).ravel() - bounds[text[at[0]]]
                        hits[row] = np.union1d(hits[row], hit).astype(np.int64).tolist()
                        found = {i for w in set(window[at].tolist())
                                 for i in windows.items[windows.item_start[w]:windows.item_start[w + 1]].tolist()}
                        items[row] = sorted({*items[row], *(names[i] for i in found if names[i] is not None)})
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(n_words, pa.int64()), pa.array(hits, pa.list_(pa.int64())),
                 pa.array(items, pa.list_(pa.string()))], ["id", "text", "n_words", "hits", "items"])

    return search


def overlap_digests(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document, how many of its words and which benchmark items it shares."""
    return benchmark_overlap(docs, items).select(
        "doc_id", "n_words", F.size("hits").cast("bigint").alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"), "items")
