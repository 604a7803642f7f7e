"""SentencePiece ids of texts, with every distinct marked word segmented once."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldcast.session import ship_package

#: A run of spaces with the characters up to the next one. No piece goes beyond such a chunk.
CHUNK = re.compile(" +[^ ]*")
CUT = re.compile("(?<! ) ")
TEXT_CHARS = 2_000_000
TABLE_CHUNKS = 400_000


def load(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """A processor for the model, once checked that none of its pieces crosses a space mark."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    crossing = [p for p in map(processor.id_to_piece, range(processor.get_piece_size())) if re.search("[^▁]▁", p)]
    if crossing:
        raise ValueError(f"pieces such as {crossing[0]!r} cross a space mark, so words can't be segmented alone")
    return processor


class ChunkTable:
    """Distinct chunks with their ids, filled as texts come and emptied at a fixed size."""

    def __init__(self, model: bytes):
        self.processor = load(model)
        self.clear()

    def clear(self) -> None:
        self.row: dict[str, int] = {}
        self.ids = np.empty(0, np.int32)
        self.start = np.zeros(1, np.int64)

    def _add(self, chunks: list[str]) -> None:
        # The processor puts a space mark before each text; the chunk brings its own.
        ids = self.processor.encode([c[1:] for c in chunks], num_threads=1)
        for i, chunk in enumerate(chunks):
            if chunk == " ":
                ids[i] = [self.processor.piece_to_id("▁")]
        self.row.update(zip(chunks, range(len(self.row), len(self.row) + len(chunks))))
        self.start = np.concatenate((self.start, self.start[-1] + np.cumsum([len(x) for x in ids])))
        self.ids = np.concatenate((self.ids, np.fromiter((i for x in ids for i in x), np.int32)))

    def _ids(self, chunks: list[str]) -> np.ndarray:
        row = np.fromiter(map(self.row.__getitem__, chunks), np.int64, len(chunks))
        length = self.start[row + 1] - self.start[row]
        before = np.cumsum(length) - length
        return self.ids[np.repeat(self.start[row] - before, length) + np.arange(length.sum())]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each whole text. The new chunks of many texts are segmented in one call."""
        found: list[list[np.ndarray]] = [[np.empty(0, np.int32)] for _ in texts]
        for parts in text_parts(texts):
            chunks = [(i, CHUNK.findall(part)) for i, part in parts]
            if len(self.row) > TABLE_CHUNKS:
                self.clear()
            if new := set().union(*(c for _, c in chunks)).difference(self.row):
                self._add(list(new))
            for i, c in chunks:
                found[i].append(self._ids(c))
        return [np.concatenate(ids) for ids in found]


def text_parts(texts: list[str | None]) -> Iterator[list[tuple[int, str]]]:
    """Texts with their numbers, in lists of about ``TEXT_CHARS`` characters; longer ones are cut before a space."""
    parts, size = [], 0
    for i, text in enumerate(texts):
        text, start = " " + text.replace("▁", " ") if text else "", 0  # the library marks spaces with this character
        while start < len(text):
            cut = CUT.search(text, start + TEXT_CHARS)
            end = cut.start() if cut else len(text)
            parts.append((i, text[start:end]))
            size += end - start
            start = end
            if size >= TEXT_CHARS:
                yield parts
                parts, size = [], 0
    yield parts


def encode_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids): what the library gives for each whole text, followed by the end id.

    Null and empty texts have the end id only. Texts are split into chunks at
    spaces; each task segments a distinct chunk once and looks the others up
    by position.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ChunkTable(shared.value)
        end = np.array([table.processor.eos_id()], np.int32)
        for batch in batches:
            for part in slices(batch, 500):
                ids = [np.append(found, end) for found in table.encode(part.column(1).to_pylist())]
                offsets = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))],
                    ["id", "ids"])

    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {id_type}, ids array<int>").withColumnRenamed("id", id_col)


def slices(batch: pa.RecordBatch, rows: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with few rows, so that Python objects of only some texts exist at once."""
    for start in range(0, len(batch), rows):
        yield batch.slice(start, rows)


def decode_ids(encoded: DataFrame, model: bytes, id_col: str = "doc_id") -> DataFrame:
    """Add ``decoded``, the library's text for each row's ``ids``; control ids give no text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        for batch in batches:
            for part in slices(batch, 100):
                texts = [processor.decode(ids) if ids else "" for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["id", "ids", "decoded"])

    shared = encoded.sparkSession.sparkContext.broadcast(model)
    rows = encoded.select(F.col(id_col).alias("id"), "ids")
    id_type = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(decode, f"id {id_type}, ids array<int>, decoded string").withColumnRenamed("id", id_col))


def token_counts(df: DataFrame, model: bytes) -> Callable[[str], Column]:
    """A function from a text column's name to the column of its token counts."""
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = ChunkTable(shared.value)
        for texts in batches:
            yield pd.Series([len(ids) for ids in table.encode(texts.tolist())], dtype="int64")

    return count


def piece_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Per document, its token count and digests of its ids and of the text decoded from them."""
    decoded = decode_ids(encode_texts(docs, model), model)
    return decoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
