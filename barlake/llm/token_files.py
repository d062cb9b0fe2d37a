"""Token ids in raw binary shards, with a minimal perfect hash index for keyed access.

Layout of a data set folder:

- ``ids/``: one file per shard, nothing but the ids of its documents one after
  the other, little-endian, two bytes each when the vocabulary allows and four
  otherwise. Shards follow the order of ``doc_id``.
- ``documents``: a Parquet table with the place of each document.
- ``index``: a Parquet table with one row per part of the index. A part maps a
  document's key to one of exactly as many slots as it has keys, in a constant
  number of steps, and the slot holds a fingerprint of the key beside the place of the
  document's ids, so a key that was never stored is recognised.

Files that a failed or repeated task left behind are in no table and never read.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm.scratch import Scratch
from barlake.llm.sequences import mix
from barlake.llm.token_ids import encoder_for, read_vocabulary

#: Keys per part of the index, on average.
PART_KEYS = 50_000

#: Levels after which two keys must have the same code; distinct codes need about ten.
MOST_LEVELS = 64

_PLACE = "doc_id long, copy long, shard string, first long, n_tokens long"
_SLOT = np.dtype([("fingerprint", "<u4"), ("shard", "<i4"), ("first", "<i8"), ("n_tokens", "<i8")])


def _write_shards(vocabulary: bytes, folder: str, end_id: int, width: int):
    end = np.array([end_id], dtype="<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(vocabulary)
        store, root = fs.FileSystem.from_uri(folder)
        name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}.ids"
        first, out, last, copy = 0, None, object(), 0
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.encode(text.as_py() or "") + end
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}")
                out.write(np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes())
                copy = copy + 1 if doc_id == last else 0
                last = doc_id
                rows.append((doc_id, copy, name, first, len(ids) // 4))
                first += len(ids) // 4
            if rows:
                types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 names=["doc_id", "copy", "shard", "first", "n_tokens"])
        if out is not None:
            out.close()
    return write


def key_codes(doc_ids: pa.Array, copies: pa.Array) -> np.ndarray:
    """64-bit codes of the keys ``(doc_id, copy)``; a null id differs from every number."""
    ids = pc.fill_null(doc_ids, -1).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    nulls = pc.is_null(doc_ids).to_numpy(zero_copy_only=False)
    copies = copies.to_numpy(zero_copy_only=False).astype(np.uint64)
    return mix(mix(ids + np.uint64(0x51ED2701)) + copies * np.uint64(2) + nulls.astype(np.uint64))


def build_levels(codes: np.ndarray) -> list[np.ndarray]:
    """A minimal perfect hash of distinct codes: bit arrays, one per level.

    At each level every remaining code picks a bit; codes alone on their bit
    set it, the others go on to the next level.
    """
    levels = []
    while len(codes):
        if len(levels) == MOST_LEVELS:
            raise ValueError(f"{len(codes)} keys share their code with another key")
        places = _places(codes, len(levels), 2 * len(codes) + 1)
        alone = np.bincount(places, minlength=2 * len(codes) + 1) == 1
        levels.append(alone)
        codes = codes[~alone[places]]
    return levels


def _places(codes: np.ndarray, level: int, width: int) -> np.ndarray:
    return (mix(codes + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(width)).astype(np.int64)


def find_slots(levels: list[np.ndarray], codes: np.ndarray) -> np.ndarray:
    """Slot of each code; a code that was not indexed gets -1 or some other code's slot."""
    slots, waiting, before = np.full(len(codes), -1), np.arange(len(codes)), 0
    for level, bits in enumerate(levels):
        places = _places(codes[waiting], level, len(bits))
        hit = bits[places]
        slots[waiting[hit]] = before + np.cumsum(bits)[places[hit]] - 1
        waiting, before = waiting[~hit], before + int(bits.sum())
    return slots


def _fingerprints(codes: np.ndarray) -> np.ndarray:
    return (mix(codes ^ np.uint64(0xA5A5A5A5A5A5A5A5)) >> np.uint64(32)).astype(np.uint32)


def _index_part(key: tuple[pa.Scalar, ...], places: pa.Table) -> pa.Table:
    places = places.combine_chunks()
    codes = key_codes(places["doc_id"].combine_chunks(), places["copy"].combine_chunks())
    levels = build_levels(codes)
    shards = places["shard"].combine_chunks().dictionary_encode()
    slots = np.zeros(len(codes), dtype=_SLOT)
    at = find_slots(levels, codes)
    slots["fingerprint"][at] = _fingerprints(codes)
    slots["shard"][at] = shards.indices.to_numpy()
    slots["first"][at], slots["n_tokens"][at] = places["first"].to_numpy(), places["n_tokens"].to_numpy()
    return pa.table({
        "part": pa.array([key[0].as_py()], pa.int64()), "widths": pa.array([[len(b) for b in levels]], pa.list_(pa.int64())),
        "bits": pa.array([[np.packbits(b).tobytes() for b in levels]], pa.list_(pa.binary())),
        "slots": pa.array([slots.tobytes()], pa.binary()), "shards": pa.array([shards.dictionary.to_pylist()], pa.list_(pa.string()))})


def _look_up(key: tuple[pa.Scalar, ...], wanted: pa.Table, index: pa.Table) -> pa.Table:
    names = ["doc_id", "copy", "shard", "first", "n_tokens"]
    if not len(wanted) or not len(index):
        return wanted.select(["doc_id", "copy"]).slice(0, 0).append_column("shard", pa.array([], pa.string())).append_column(
            "first", pa.array([], pa.int64())).append_column("n_tokens", pa.array([], pa.int64()))
    part = index.to_pylist()[0]
    levels = [np.unpackbits(np.frombuffer(bits, np.uint8), count=width).astype(bool)
              for bits, width in zip(part["bits"], part["widths"])]
    codes = key_codes(wanted["doc_id"].combine_chunks(), wanted["copy"].combine_chunks())
    at = find_slots(levels, codes)
    slots = np.frombuffer(part["slots"], _SLOT)[np.maximum(at, 0)]
    found = pa.array((at >= 0) & (slots["fingerprint"] == _fingerprints(codes)))
    shards = pa.array(part["shards"]).take(pa.array(slots["shard"]))
    return pa.table([wanted["doc_id"], wanted["copy"], shards, pa.array(slots["first"]), pa.array(slots["n_tokens"])],
                    names=names).filter(found)


def _part(parts: int):
    return F.pmod(F.xxhash64("doc_id", "copy"), F.lit(parts)).alias("part")


class TokenFiles:
    """A written data set: shards of ids, the documents' places, the ids before each shard, and the index."""

    def __init__(self, folder: str, documents: DataFrame, shards: DataFrame, index: DataFrame, parts: int, width: int):
        self.folder, self.documents, self.shards, self.index = folder, documents, shards, index
        self.parts, self.width = parts, width

    def look_up(self, keys: DataFrame) -> DataFrame:
        """Places of the documents named by ``doc_id`` and ``copy`` (0 for the first row of an id); unknown keys are left out."""
        wanted = keys.select("doc_id", F.col("copy").cast("long").alias("copy"), _part(self.parts))
        return wanted.groupBy("part").cogroup(self.index.groupBy("part")).applyInArrow(_look_up, _PLACE)

    def read(self, places: DataFrame) -> DataFrame:
        """``places`` with ``ids``: the ids as packed little-endian unsigned 32-bit integers."""
        return self._visit(places, "ids binary", lambda ids: ids, pa.binary())

    def checksums(self, places: DataFrame) -> DataFrame:
        """``places`` with ``ids_crc32``: the unsigned checksum of those ids."""
        return self._visit(places, "ids_crc32 long", zlib.crc32, pa.int64())

    def _visit(self, places: DataFrame, column: str, value, kind: pa.DataType) -> DataFrame:
        folder, width = self.folder, self.width

        def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            store, root = fs.FileSystem.from_uri(folder)
            name, file = None, None
            for batch in batches:
                values = []
                for shard, first, count in zip(*[batch.column(c).to_pylist() for c in ("shard", "first", "n_tokens")]):
                    if shard != name:
                        name, file = shard, store.open_input_file(f"{root}/{shard}")
                    file.seek(first * width)
                    ids = np.frombuffer(file.read(count * width), f"<u{width}")
                    values.append(value(ids.astype("<u4").tobytes()))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, kind)],
                                                 names=[*batch.schema.names, column.split()[0]])
        ordered = places.select("doc_id", "copy", "shard", "first", "n_tokens").repartition("shard").sortWithinPartitions("shard", "first")
        return ordered.mapInArrow(visit, f"{_PLACE}, {column}")


def write_token_files(spark: SparkSession, documents: DataFrame, vocabulary_path: str, end_id: int = 2) -> TokenFiles:
    """Encode every whole text, ``end_id`` after each, and write shards in ascending ``doc_id`` order with their index.

    A null or empty text has the end id alone. Null ids come first; rows that
    share an id lie side by side and are told apart by ``copy`` (from 0).
    Other columns are ignored. An empty table gives an empty data set.
    """
    scratch = Scratch(spark, "token-files")
    vocabulary = read_vocabulary(vocabulary_path)
    width = 2 if max(encoder_for(vocabulary).size, end_id + 1) <= 1 << 16 else 4
    folder = scratch.qualified("ids")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    places = scratch.store("documents", ordered.mapInArrow(_write_shards(vocabulary, folder, end_id, width), _PLACE))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    shards = places.groupBy("shard").agg(F.sum("n_tokens").alias("ids"))
    starts = shards.select("shard", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("shard_start"))
    parts = -(-places.count() // PART_KEYS) or 1
    index = scratch.store("index", places.withColumn("part", _part(parts)).groupBy("part").applyInArrow(
        _index_part, "part long, widths array<long>, bits array<binary>, slots binary, shards array<string>"))
    return TokenFiles(folder, places, starts, index, parts, width)
