"""Conversations formatted as training texts that fit a token budget."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldcast.llm.pieces import token_counts
from fieldcast.session import ship_package

WINDOWS = "conv_id {id}, window int, text string, tokens bigint, repeated int, loss array<struct<start:int,end:int>>"
ROWS = 200


def escaped(text: Column) -> Column:
    """Put a backslash before backslashes and into ``<s>`` and ``</s>``, which then can't end a turn."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), "<(/?s>)", r"<\\$1")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _head(role: Column) -> Column:
    """``<s>role`` and a line end; line ends within a role are escaped."""
    return F.concat(F.lit("<s>"), F.replace(escaped(role), F.lit("\n"), F.lit("\\\n")), F.lit("\n"))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[dict]]]:
    """(conversation, its rows) of batches sorted by ``conv_id``, without holding a whole conversation."""
    rows = (row for batch in batches for start in range(0, len(batch), ROWS) for row in batch.slice(start, ROWS).to_pylist())
    return groupby(rows, key=lambda row: row["conv_id"])


def _windows(turns: Iterator[dict], budget: int, history: int) -> Iterator[dict]:
    """Turn-aligned spans of one conversation. ``total`` of a turn is the prefix sum of tokens up to its end."""
    system, span, repeated, number = None, [], 0, 0

    def closed() -> dict:
        text, loss = "", []
        for i, turn in enumerate(([system] if system else []) + span):
            start = len(text) + len(turn["head"])
            text += turn["head"] + turn["body"] + "</s>"
            if turn["role"] == "assistant" and i >= kept:
                loss.append({"start": start, "end": start + len(turn["body"])})
        tokens = sum(t["tokens"] for t in ([system] if system else []) + span)
        return {"window": number, "text": text, "tokens": tokens, "repeated": kept if number else 0, "loss": loss}

    for turn in turns:
        if system is None and not span and turn["role"] == "system":
            system = turn
            continue
        room = budget - (system["tokens"] if system else 0)
        if len(span) > repeated and turn["total"] - span[0]["total"] + span[0]["tokens"] > room:
            kept = repeated + bool(system)
            yield closed()
            number, last = number + 1, span[-1]["total"]
            span = [t for t in span if last - t["total"] + t["tokens"] <= history
                    and turn["total"] - t["total"] + t["tokens"] <= room]
            repeated = len(span)
        span.append(turn)
    if span or system:
        kept = repeated + bool(system)
        yield closed()


def format_conversations(turns: DataFrame, count_tokens: Callable[[str], Column], budget: int = 1024,
                         history: int = 256) -> DataFrame:
    """Conversations (conv_id, turn, role, text) as texts of at most ``budget`` tokens.

    Each turn becomes ``<s>role``, a line end, its text and ``</s>``. Prefix sums of
    the turns' tokens decide where a window ends, always between turns. Every window
    starts with the system turn and the last turns before it, as far as they fit
    into ``history`` tokens. ``loss`` has the spans to train on: each assistant
    text once, never where it is repeated. ``repeated`` counts the turns at the
    start of a window that earlier windows have too.

    A turn beyond the budget gets a window of its own and stays whole. Null roles
    and texts are empty. Turns with equal numbers are ordered by role and text,
    null numbers come first, and rows without a conv_id are one conversation.
    """
    ship_package(turns.sparkSession)
    so_far = (Window.partitionBy("conv_id").orderBy("turn", "role", "body")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         escaped(F.coalesce("text", F.lit(""))).alias("body"))
            .withColumn("head", _head(F.col("role"))).withColumn("whole", F.concat("head", "body", F.lit("</s>")))
            .withColumn("tokens", count_tokens("whole")).withColumn("total", F.sum("tokens").over(so_far))
            .sortWithinPartitions("conv_id", "turn", "role", "body", "total")
            .select("conv_id", "role", "head", "body", "tokens", "total"))
    schema = WINDOWS.format(id=turns.schema["conv_id"].dataType.simpleString())

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = []
        for conversation, own in _conversations(batches):
            for window in _windows(own, budget, history):
                ready.append({"conv_id": conversation, **window})
                if len(ready) == ROWS:
                    yield pa.RecordBatch.from_pylist(ready, out)
                    ready = []
        yield pa.RecordBatch.from_pylist(ready, out)

    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    out = pa.schema([("conv_id", arrow_type(turns, "conv_id")), ("window", pa.int32()), ("text", pa.string()),
                     ("tokens", pa.int64()), ("repeated", pa.int32()), ("loss", pa.list_(span))])
    return rows.mapInArrow(build, schema)


def arrow_type(df: DataFrame, column: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(df.schema[column].dataType)


def read_windows(windows: DataFrame) -> DataFrame:
    """Turns and trained texts read back from formatted windows.

    Per window: conv_id, window, ``turns`` (role and text of those that no earlier
    window has), ``trained`` (the unescaped texts under the loss mask) and ``chars``.
    """
    # Possessive repeats don't go back, so a long role needs no stack.
    turn = r"(?s)<s>([^\\\n]*+(?:\\.[^\\\n]*+)*+)\n(.*?)</s>"
    roles, texts = (F.regexp_extract_all("text", F.lit(turn), F.lit(i)) for i in (1, 2))
    turns = F.transform(F.arrays_zip(roles.alias("role"), texts.alias("text")),
                        lambda t: F.struct(unescaped(t["role"]).alias("role"), unescaped(t["text"]).alias("text")))
    return windows.select(
        "conv_id", "window", F.slice(turns, F.col("repeated") + 1, F.greatest(F.size(turns) - F.col("repeated"), F.lit(0)))
        .alias("turns"), F.transform("loss", lambda s: unescaped(F.substring(
            F.col("text"), s["start"] + 1, s["end"] - s["start"]))).alias("trained"), F.length("text").alias("chars"))


def conversation_digests(turns: DataFrame, model: bytes) -> DataFrame:
    """Per conversation, digests of what its formatted windows hold."""
    ship_package(turns.sparkSession)
    windows = read_windows(format_conversations(turns, token_counts(turns, model)))
    id_type = turns.schema["conv_id"].dataType.simpleString()
    out = pa.schema([("conv_id", arrow_type(turns, "conv_id")), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                     ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
                     ("n_windows", pa.int64())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = []
        for conversation, own in _conversations(batches):
            turns_sha, loss_sha, n_turns, loss_chars, chars, n = hashlib.sha256(), hashlib.sha256(), 0, 0, 0, 0
            for window in own:
                for turn in window["turns"]:
                    turns_sha.update(f"{turn['role']}\n{turn['text']}\n".encode())
                for text in window["trained"]:
                    loss_sha.update(text.encode())
                    loss_chars += len(text)
                n_turns, chars, n = n_turns + len(window["turns"]), chars + window["chars"], n + 1
            done.append((conversation, n_turns, turns_sha.hexdigest(), loss_chars, loss_sha.hexdigest(), chars, n))
        yield pa.RecordBatch.from_pylist([dict(zip(out.names, row)) for row in done], out)

    return (windows.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(
        digest, f"conv_id {id_type}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
                "formatted_chars bigint, n_windows bigint"))
