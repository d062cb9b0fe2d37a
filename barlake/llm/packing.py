"""Packing token sequences of a fixed size with as little padding as possible.

Documents become pieces of at most ``capacity`` ids; only longer documents are
cut. Pieces are packed in a tree: random groups of bounded size pack best-fit
locally and emit their nearly full sequences. Each group hands on its emptiest
sequences, which the next level packs again as items, with fewer groups at
every level until one is left. Two sequences that are at most half full never
stay apart within a group, so what is handed on is enough to join what fits.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.scratch import Scratch
from barlake.llm.token_ids import encoder_for, read_vocabulary

#: Items that one task packs at a time, and the sequences that it hands on to the next level.
GROUP_ITEMS, HANDED_ON = 20_000, 16

#: Groups whose handed-on sequences meet in one group of the next level.
FAN_IN = 8

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _pieces(vocabulary: bytes, capacity: int, end_id: int):
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.encode(text.as_py() or "") + end
                start, total = 0, len(ids) // 4
                stop = total % capacity or capacity
                for piece in range(-(-total // capacity)):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start: 4 * stop])))
                    start, stop = stop, stop + capacity
            columns = list(zip(*rows)) or [()] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return cut


def document_pieces(documents: DataFrame, vocabulary: bytes, capacity: int, end_id: int) -> DataFrame:
    """Pieces of every document's ids with ``end_id`` after the last; the first piece takes what is left over."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_pieces(vocabulary, capacity, end_id), _PIECE)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit-decreasing packing: each item's bin and offset, and each bin's filled length.

    Bins are kept by the room they have left; one integer has a bit for every
    amount of room that some bin offers, so the tightest fit is its lowest
    bit at or above the item's length.
    """
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    offered = 0
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    filled: list[int] = []
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = offered >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                offered ^= 1 << room
        else:
            room, chosen = capacity, len(filled)
            filled.append(0)
        bins[item], offsets[item] = chosen, filled[chosen]
        filled[chosen] += length
        left = room - length
        if left:
            by_room[left].append(chosen)
            offered |= 1 << left
    return bins, offsets, np.array(filled, dtype=np.int64)


def _pack(capacity: int, level: int):
    def pack(key: tuple[pa.Scalar, ...], items: pa.Table) -> pa.Table:
        bins, offsets, filled = best_fit(items.column("length").to_numpy(), capacity)
        handed_on = np.zeros(len(filled), dtype=bool)
        handed_on[np.argsort(filled, kind="stable")[:HANDED_ON]] = True
        names = (np.int64(level) << 56) + (np.int64(key[0].as_py()) << 24) + bins
        return (items.append_column("sequence", pa.array(names)).append_column("offset", pa.array(offsets))
                .append_column("filled", pa.array(filled[bins])).append_column("handed_on", pa.array(handed_on[bins])))
    return pack


def pack_pieces(scratch: Scratch, pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, packed by their ``length`` (1 to ``capacity``)."""
    added = "sequence long, offset long, filled long, handed_on boolean"
    stored = scratch.store("pieces", pieces)
    groups = -(-stored.count() // GROUP_ITEMS) or 1
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in stored.schema)
    chance = F.pmod(F.xxhash64(*stored.columns, F.monotonically_increasing_id()), F.lit(groups)).cast("int")
    placed = stored.withColumn("group", chance).groupBy("group").applyInArrow(
        _pack(capacity, 0), f"{columns}, group int, {added}")
    placed = scratch.store("placed", placed.drop("group"))
    scratch.drop("pieces")
    level, moves = 0, None
    open_bins = placed.where("handed_on").select(F.col("sequence").alias("item"), F.col("filled").alias("length")).distinct()
    while groups > 1:
        level, groups = level + 1, -(-groups // FAN_IN)
        again = open_bins.withColumn("group", F.pmod(F.xxhash64("item"), F.lit(groups)).cast("int"))
        merged = scratch.store(f"merged-{level}", again.groupBy("group").applyInArrow(
            _pack(capacity, level), f"item long, length long, group int, {added}"))
        step = merged.select("item", F.col("sequence").alias("next"), F.col("offset").alias("further"))
        if moves is None:
            moves = step
        else:
            later = step.withColumnsRenamed({"item": "reached", "next": "then", "further": "more"})
            moves = moves.join(later, F.col("next") == F.col("reached"), "left").select(
                "item", F.coalesce("then", "next").alias("next"), (F.col("further") + F.coalesce("more", F.lit(0))).alias("further"))
        open_bins = merged.where("handed_on").select(
            F.col("sequence").alias("item"), F.col("filled").alias("length")).distinct()
    if moves is not None:
        placed = placed.join(moves, F.col("sequence") == F.col("item"), "left").withColumns({
            "offset": F.col("offset") + F.coalesce("further", F.lit(0)), "sequence": F.coalesce("next", "sequence")})
    return placed.select(*stored.columns, F.col("sequence").alias("sequence_id"), "offset")


def pack_documents(spark: SparkSession, documents: DataFrame, vocabulary_path: str, capacity: int = 2048,
                   end_id: int = 0) -> DataFrame:
    """Where every piece of every document lies in packed sequences of at most ``capacity`` ids.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``ids_crc32`` (of the ids as little-endian
    unsigned 32-bit integers), ``sequence_id`` and ``offset``. A null or empty
    text has the end id alone. Repeated rows are packed like any other, ids
    may be null, and other columns are ignored. An empty table gives an empty result.
    """
    pieces = document_pieces(documents, read_vocabulary(vocabulary_path), capacity, end_id)
    return pack_pieces(Scratch(spark, "packing"), pieces, capacity)
