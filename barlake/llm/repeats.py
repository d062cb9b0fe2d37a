"""Finding every window of a fixed number of tokens that occurs more than once in a table of texts.

Tokens are bytes or words. The search works on *blocks*: neighbouring windows
whose rarest-looking run (the smallest hashed name of a shorter run inside the
window) is the same one. Equal windows always pick the same run at the same
distance, so a window can repeat only where that run repeats too.

Blocks are then refined in passes. Blocks that share a bucket and have the
same content are repeated as a whole. Buckets that hold different contents are
cut finer, at fixed distances from the shared run, and sorted again into
buckets named by the tokens that all windows of the smaller block have in
common, down to single windows. Each pass keeps one block of
every distinct content, so a passage that a third of all texts share costs one
row per text and no comparison between texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.scratch import Scratch, join_spread
from barlake.llm.sequences import (
    byte_names, joined, leftmost_smallest, name_at, run_names, text_slices, windows_inside, words)

#: Columns that tell texts apart; a hash alone would mix up some of billions of texts.
TEXT_KEY = ["doc", "row_key"]

_BLOCK = "bucket long, content long, doc long, row_key long, start int, windows int, anchor int, open boolean"
_PIECE = "struct<start:int,windows:int,anchor:int,bucket:bigint,open:boolean>"


class Windows:
    """Names of the windows of ``length`` tokens (``unit`` is ``bytes`` or ``words``) of a slice of texts."""

    def __init__(self, unit: str, length: int):
        self.unit, self.length = unit, length
        self.short = max(1, length // 3)  # tokens in the run that names a bucket

    def names(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Names of all short runs, the token offsets of the texts, and the number of tokens."""
        if self.unit == "words":
            codes, _, _, bounds = words(data, offsets, lower=False)
            return run_names(codes, self.short), bounds, len(codes)
        if self.short < 8:
            return run_names(data, self.short), offsets, len(data)
        names, span = byte_names(data), 8
        while span < self.short:
            step = min(span, self.short - span)
            names = joined(names[: max(0, len(names) - step)], names[step:])
            span += step
        return names, offsets, len(data)

    def at(self, names: np.ndarray, positions: np.ndarray, less: int = 0) -> np.ndarray:
        """Names of the whole windows at ``positions``, or of runs ``less`` tokens shorter."""
        return name_at(names, self.short, self.length - less, positions)


def _keys(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([batch.column(name).to_numpy(zero_copy_only=False) for name in TEXT_KEY])


def _blocks(kind: Windows):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _keys(batch)
            for row, data, offsets in text_slices(batch.column("text")):
                names, bounds, total = kind.names(data, offsets)
                at = np.flatnonzero(windows_inside(bounds, kind.length, total))
                if not len(at):
                    continue
                anchors = leftmost_smallest(names, kind.length - kind.short + 1)[at]
                first = np.flatnonzero(np.append(True, (anchors[1:] != anchors[:-1]) | (at[1:] != at[:-1] + 1)))
                last = np.append(first[1:], len(at)) - 1
                text = np.searchsorted(bounds, at[first], side="right") - 1
                text_start = bounds[text]
                content = joined(joined(kind.at(names, at[first]), kind.at(names, at[last])), (last - first).astype(np.uint64))
                yield _batch(names[anchors[first]], content, keys[:, row + text], at[first] - text_start, last - first + 1,
                             anchors[first] - text_start, np.ones(len(first), bool))
    return cut


def _batch(bucket, content, keys, start, windows, anchor, is_open) -> pa.RecordBatch:
    ints = [pa.array(column.astype(np.int32)) for column in (start, windows, anchor)]
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket.view(np.int64)), pa.array(content.view(np.int64)), *map(pa.array, keys), *ints, pa.array(is_open)],
        names=["bucket", "content", *TEXT_KEY, "start", "windows", "anchor", "open"])


def _finer(kind: Windows, size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _keys(batch)
            pieces = batch.column("pieces")
            for row, data, offsets in text_slices(batch.column("text")):
                names, bounds, _ = kind.names(data, offsets)
                mine = pieces.slice(row, len(offsets) - 1)
                text = np.repeat(np.arange(len(mine)), mine.value_lengths().to_numpy(zero_copy_only=False))
                start, windows, anchor, bucket, is_open = (
                    field.to_numpy(zero_copy_only=False) for field in mine.flatten().flatten())
                piece = np.repeat(np.arange(len(start)), windows)
                ahead = np.arange(len(piece)) - np.repeat(np.cumsum(windows) - windows, windows)
                at = start[piece] + ahead
                chunk = (at - anchor[piece]) // size
                first = np.flatnonzero(np.append(True, (piece[1:] != piece[:-1]) | (chunk[1:] != chunk[:-1])))
                last = np.append(first[1:], len(at)) - 1
                piece, text = piece[first], text[piece[first]]
                ends = [kind.at(names, bounds[text] + at[edge]) for edge in (first, last)]
                content = joined(joined(*ends), (last - first).astype(np.uint64))
                shared_part = bounds[text] + anchor[piece] + (chunk[first] + 1) * size - 1  # lies in every window of the chunk
                core = kind.at(names, shared_part, less=size - 1)
                yield _batch(joined(bucket[piece].view(np.uint64), core), content,
                             keys[:, row + text], at[first], last - first + 1, anchor[piece], is_open[piece])
    return cut


def repeated_windows(scratch: Scratch, texts: DataFrame, unit: str, length: int, cuts: tuple[int, ...]) -> DataFrame:
    """Spans of repeated windows: ``TEXT_KEY``, ``spans`` (an array of ``start``, ``windows``).

    ``texts`` has the columns of ``TEXT_KEY`` (all equal only for rows with equal text) and
    ``text``. A span covers the windows that start at ``start`` and the next
    ``windows - 1`` positions, counted in tokens from the text's beginning; spans may
    touch or repeat. ``cuts`` gives the windows per block of each finer pass
    and ends with 1. Texts without a repeated window are absent.
    """
    kind = Windows(unit, length)
    blocks = scratch.store("blocks", texts.mapInArrow(_blocks(kind), _BLOCK))
    spans = []
    for turn, size in enumerate((*[min(cut, kind.short) for cut in cuts], 0)):
        buckets = blocks.groupBy("bucket").agg(
            F.count(F.lit(1)).alias("members"), (F.min("content") != F.max("content")).alias("mixed"))
        buckets = scratch.store("buckets", buckets.where("members > 1"))
        shared = scratch.store("shared", join_spread(blocks, buckets, ["bucket"]))
        whole = shared.where("not mixed and open").select(*TEXT_KEY, "start", "windows")
        contents = shared.where("mixed").groupBy("bucket", "content").agg(
            F.count(F.lit(1)).alias("members"),
            F.min(F.struct(*TEXT_KEY, "start", "windows", "anchor", "open")).alias("one"))
        contents = scratch.store("contents", contents)
        repeated = contents.where("members > 1").select("bucket", "content", "members")
        more = join_spread(shared.where("mixed and open"), repeated, ["bucket", "content"])
        spans.append(scratch.store(f"spans-{turn}", whole.unionByName(more.select(*TEXT_KEY, "start", "windows"))))
        if not size:
            break
        pieces = contents.select(*[f"one.{name}" for name in TEXT_KEY], F.struct(
            "one.start", "one.windows", "one.anchor", "bucket",
            (F.col("one.open") & (F.col("members") == 1)).alias("open")).cast(_PIECE).alias("piece"))
        pieces = pieces.groupBy(*TEXT_KEY).agg(F.collect_list("piece").alias("pieces"))
        blocks = scratch.store("blocks", texts.join(pieces, TEXT_KEY).mapInArrow(_finer(kind, size), _BLOCK))
    scratch.drop("blocks", "buckets", "shared", "contents")
    every = spans[0]
    for more in spans[1:]:
        every = every.unionByName(more)
    return every.groupBy(*TEXT_KEY).agg(F.collect_set(F.struct("start", "windows")).alias("spans"))


def covered(spans: pa.Array, bounds: np.ndarray, total: int, length: int) -> np.ndarray:
    """Which of a slice's tokens lie in a span; ``spans`` has one list (or null) per text."""
    text = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    start, windows = (field.to_numpy(zero_copy_only=False) for field in spans.flatten().flatten())
    marks = np.zeros(total + 1, dtype=np.int64)
    np.add.at(marks, bounds[text] + start, 1)
    np.add.at(marks, bounds[text] + start + windows + length - 1, -1)
    return np.cumsum(marks)[:total] > 0


def keyed_texts(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the columns of ``TEXT_KEY``, which rows share only when both are equal."""
    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return source.withColumns({"doc": F.coalesce("doc_id", F.lit(0)), "row_key": F.xxhash64("doc_id", "text")})
