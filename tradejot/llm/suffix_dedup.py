"""Find and remove long byte strings that a corpus repeats.

A string of ``window`` bytes that starts at two places of the corpus marks the
bytes it covers at both. This is what a suffix array sorted only to depth
``window`` shows as groups of equal suffixes, and the groups are found the same
way, by passes over digits of growing length, most significant first. Suffixes
that are alone after a pass drop out of the next:

1. The first digit of the suffixes in a stretch of text is the ``anchor`` they
   share: the smallest-hashed substring of that length within each window.
   Equal windows have equal anchors, so stretches with an unrepeated anchor are
   done: they hold nothing repeated. Most text ends here, at one row for about
   fifty bytes.
2. The second digit is the whole stretch. Equal stretches are repeated as a whole.
3. What is left lies around the edges of repeats and is compared window by window.

Memory is bounded by one text and one Arrow batch; no step gathers the rows of
one repeated string in a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradejot.llm.tables import stored
from tradejot.llm.text_hash import Prefixes, mix, small_batches, texts
from tradejot.llm.workers import tidy

_BLOCK = 1 << 20
_WIDTH = 256  # a stretch is stored as first window * _WIDTH + number of windows


def _stretches(text: np.ndarray, window: int, anchor: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(anchor hash, stretch hash, first window and count) of the windows that share an anchor."""
    reach = window - anchor + 1
    for at in range(0, len(text) - window + 1, _BLOCK):
        block = text[at : at + _BLOCK + window - 1]
        prefixes = Prefixes(block)
        hashes = prefixes.windows(anchor)
        # The upper half orders the anchors, the lower half prefers the leftmost among equals.
        least = (hashes * np.uint64(0xD6E8FEB86659FD93)) & np.uint64(0xFFFFFFFF00000000)
        least |= np.arange(len(least), dtype=np.uint64)
        span = 1
        while span * 2 <= reach:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < reach:
            least = np.minimum(least[: span - reach], least[reach - span :])
        first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        last = np.append(first[1:], len(least)) - 1
        place = (least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        yield mix(hashes[place]), prefixes.hashes(first, last + window), (first + at) * _WIDTH + last - first + 1


def _column(parts: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate(parts).view(kind) if parts else np.zeros(0, kind)


def _anchor_rows(window: int, anchor: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found: tuple[list, ...] = ([], [], [])
            counts = np.zeros(len(batch), np.int64)
            for i, text in enumerate(texts(batch["text"])):
                for parts in _stretches(text, window, anchor):
                    counts[i] += len(parts[0])
                    for column, part in zip(found, parts, strict=True):
                        column.append(part)
            row = np.repeat(np.arange(len(batch)), counts)
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(row)), batch["ver"].take(pa.array(row))]
                + [pa.array(_column(x, np.int64)) for x in found],
                ["id", "ver", "anchor", "stretch", "place"],
            )

    return tidy(rows)


def _window_rows(window: int):
    """(id, ver, hash, start) of every window in the stretches of the column ``unsure``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            places = batch["unsure"].to_pylist()
            hashes, starts, counts = [], [], np.zeros(len(batch), np.int64)
            for i, text in enumerate(texts(batch["text"])):
                at = np.array(sorted(places[i]), np.int64)
                for block in np.unique(at // _WIDTH // _BLOCK * _BLOCK).tolist():
                    own = at[(at // _WIDTH >= block) & (at // _WIDTH < block + _BLOCK)]
                    first, n = own // _WIDTH - block, own % _WIDTH
                    start = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
                    hashes.append(Prefixes(text[block : block + _BLOCK + window + _WIDTH]).hashes(start, start + window))
                    starts.append(start + block)
                    counts[i] += len(start)
            row = pa.array(np.repeat(np.arange(len(batch)), counts))
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(row), batch["ver"].take(row), pa.array(_column(hashes, np.int64)), pa.array(_column(starts, np.int64))],
                ["id", "ver", "hash", "start"],
            )

    return tidy(rows)


def merged(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join intervals that overlap or touch."""
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order]) if len(end) else end
    new = np.flatnonzero(np.concatenate(([True], start[1:] > end[:-1]))) if len(start) else np.zeros(0, np.int64)
    return start[new], end[np.append(new[1:], len(end)) - 1] if len(new) else end


def _cut(text_col: str, window: int):
    """Turn the found places of each text into merged spans and the bytes outside them."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            spans, kept = [], []
            found = zip(texts(batch["doc"].field(text_col)), batch["whole"].to_pylist(), batch["single"].to_pylist(), strict=True)
            for text, whole, single in found:
                whole, single = np.array(whole or [], np.int64), np.array(single or [], np.int64)
                start = np.concatenate((whole // _WIDTH, single))
                end = np.concatenate((whole // _WIDTH + whole % _WIDTH - 1, single)) + window
                start, end = merged(start, end)
                spans.append([{"start": a, "end": b} for a, b in zip(start.tolist(), end.tolist(), strict=True)])
                edges = [0, *np.column_stack((start, end)).ravel().tolist(), len(text)]
                kept.append(b"".join(text[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2], strict=True)))
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], pa.array(spans, pa.list_(span)), pa.array(kept, pa.binary())], ["doc", "spans", "kept"]
            )

    return tidy(rows)


def remove_repeats(
    docs: DataFrame, window: int = 200, id_col: str = "doc_id", text_col: str = "text", anchor: int | None = None
) -> DataFrame:
    """Add ``spans`` and ``kept`` to every row of ``docs``.

    ``spans`` are the maximal runs of UTF-8 bytes (start, end) covered by a
    string of ``window`` bytes that also starts elsewhere in the corpus, in the
    same text or another; ``kept`` is the binary rest. Matches never cross
    texts. A null text counts as empty and gives no span and an empty rest. Of
    repeated rows each repeats the other, so long ones lose all their text;
    rows that share an id but not a text are separate texts. Columns other than
    the id (a whole number, may be null) and the text pass through.
    """
    anchor = anchor or window // 2
    if not 0 < window - anchor < _WIDTH - 1:
        raise ValueError("window - anchor must lie between 1 and 254")
    keyed = docs.select(
        F.col(id_col).cast("bigint").alias("id"), F.xxhash64(text_col).alias("ver"), F.struct("*").alias("doc")
    )
    long_texts = keyed.select("id", "ver", F.col(f"doc.{text_col}").alias("text")).filter(F.octet_length("text") >= window)

    # First digit: the anchor. Stretches whose anchor is found once are done.
    rows = long_texts.mapInArrow(
        _anchor_rows(window, anchor), "id bigint, ver bigint, anchor bigint, stretch bigint, place bigint"
    )
    repeated = rows.groupBy("anchor").count().filter("count > 1").select("anchor")
    rows = stored(rows.join(repeated.hint("shuffle_hash"), "anchor"), "repeated-anchors")

    # Second digit: the whole stretch. Of those that differ, one of each kind goes on.
    kinds = rows.groupBy("anchor", "stretch").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "ver", "place")).alias("first")
    )
    several = kinds.groupBy("anchor").count().filter("count > 1").select("anchor")
    whole = rows.join(kinds.filter("n > 1").select("anchor", "stretch"), ["anchor", "stretch"])
    unsure = kinds.join(several, "anchor").select("first.*")
    nothing = F.lit(None).cast("bigint")
    places = stored(
        whole.select("id", "ver", F.col("place").alias("whole"), nothing.alias("unsure"))
        .union(unsure.select("id", "ver", nothing, "place"))
        .groupBy("id", "ver")
        .agg(F.collect_set("whole").alias("whole"), F.collect_set("unsure").alias("unsure")),
        "repeated-stretches",
    )

    # Last digit: single windows around the edges of repeats.
    windows = _with_places(long_texts, places.filter(F.size("unsure") > 0).select("id", "ver", "unsure"), "inner").mapInArrow(
        _window_rows(window), "id bigint, ver bigint, hash bigint, start bigint"
    )
    repeated = stored(windows.groupBy("hash").count().filter("count > 1").select("hash"), "repeated-windows")
    single = stored(
        windows.join(repeated.hint("shuffle_hash"), "hash").groupBy("id", "ver").agg(F.collect_set("start").alias("single")),
        "repeated-starts",
    )

    empty = F.array().cast("array<bigint>")
    found = (
        places.select("id", "ver", "whole", empty.alias("single"))
        .union(single.select("id", "ver", empty, "single"))
        .groupBy("id", "ver")
        .agg(F.flatten(F.collect_list("whole")).alias("whole"), F.flatten(F.collect_list("single")).alias("single"))
    )
    cut = _with_places(keyed, found, "left").select("doc", "whole", "single").mapInArrow(
        _cut(text_col, window),
        T.StructType([keyed.schema["doc"], *T.StructType.fromDDL("spans array<struct<start:bigint,end:bigint>>, kept binary")]),
    )
    return cut.select(*(F.col("doc")[c].alias(c) for c in docs.columns if c not in ("spans", "kept")), "spans", "kept")


def _with_places(rows: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join what was found in a text to the text, hashing the small side."""
    found = found.withColumnsRenamed({"id": "_id", "ver": "_ver"}).hint("shuffle_hash")
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("ver") == F.col("_ver"))
    return rows.join(found, same, how).drop("_id", "_ver")


def removed_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What removing strings of 200 bytes that ``documents`` repeats does to each text.

    One row per document: sizes in bytes, the number of spans removed, and the
    SHA-256 of the bytes that stay.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return remove_repeats(docs).select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
