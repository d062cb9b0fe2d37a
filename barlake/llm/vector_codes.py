"""Compressing vectors to a few bytes each with learned codebooks.

Vectors are scaled to integers and cut into equal parts; each part is replaced
by the number of the nearest entry in its codebook. The integers of a dimension
repeat a lot, so blocks of vectors are stored as codes into a dictionary of the
distinct integers of each dimension. For a codebook, the squared difference
of every distinct integer to every entry is tabulated once per block, and the
distance of a part to all entries is then a sum of table rows, without any
multiplication per vector.

Codebooks have a fixed size and travel to the tasks; each round brings back one
sum and count per entry and dimension, whatever the number of vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.scratch import Scratch

#: Vectors that share a dictionary (codes have 16 bits), and vectors whose distances are held at once.
BLOCK, STRIDE = 4096, 256

#: Scaled components must lie below this, so that distances and sums fit 64 bits.
LARGEST = 1 << 26

_BLOCK = "ids array<long>, labels array<string>, sizes binary, values binary, codes binary"


@dataclass
class VectorCodes:
    """``vectors`` has ``vec_id``, ``label``, ``code`` (one byte per part) and ``error``; ``codebooks`` is part x entry x position."""

    vectors: DataFrame
    codebooks: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all entries' components as decimal text, in order, separated by commas."""
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()


def _codable(scale: int):
    """Whether a vector has components, all of them finite and small enough once scaled."""
    return F.coalesce(F.size("embedding") > 0, F.lit(False)) & F.coalesce(F.forall("embedding", lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST), F.lit(False))), F.lit(False))


def _scaled(flat: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(flat.astype(np.float64) * scale).astype(np.int64)


def _blocks(width: int, scale: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), BLOCK):
                batch = whole.slice(start, BLOCK)
                rows = len(batch)
                numbers = _scaled(batch.column("embedding").flatten().to_numpy(zero_copy_only=False), scale).reshape(rows, width)
                found = [np.unique(column, return_inverse=True) for column in numbers.T]
                packed = [np.array([len(values) for values, _ in found], np.int64), np.concatenate([values for values, _ in found]),
                          np.concatenate([codes for _, codes in found]).astype(np.uint16)]
                lists = [pa.ListArray.from_arrays(pa.array([0, rows], pa.int32()), batch.column(name)) for name in ("vec_id", "label")]
                yield pa.RecordBatch.from_arrays([*lists, *[pa.array([part.tobytes()], pa.binary()) for part in packed]],
                                                 names=["ids", "labels", "sizes", "values", "codes"])
    return encode


class Block:
    """One stored block: per dimension, its distinct integers and every vector's code into them."""

    def __init__(self, sizes: bytes, values: bytes, codes: bytes):
        sizes = np.frombuffer(sizes, np.int64)
        self.values = np.split(np.frombuffer(values, np.int64), np.cumsum(sizes)[:-1])
        self.codes = np.frombuffer(codes, np.uint16).reshape(len(sizes), -1)

    def nearest(self, codebook: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry (the first of equals) and squared distance of the part that begins at dimension ``first``."""
        tables = [(self.values[first + at][:, None] - codebook[:, at]) ** 2 for at in range(codebook.shape[1])]
        if sum(int(table.max()) for table in tables) < 1 << 31:
            tables = [table.astype(np.int32) for table in tables]
        codes = self.codes[first: first + codebook.shape[1]]
        entry, error = np.zeros(codes.shape[1], np.int64), np.zeros(codes.shape[1], np.int64)
        for at in range(0, codes.shape[1], STRIDE):
            some = slice(at, at + STRIDE)
            total = tables[0][codes[0, some]]
            for table, column in zip(tables[1:], codes[1:, some]):
                total += table[column]
            entry[some] = total.argmin(axis=1)
            error[some] = np.take_along_axis(total, entry[some, None], axis=1)[:, 0]
        return entry, error


def _read(batch: pa.RecordBatch) -> Iterator[Block]:
    for packed in zip(*[batch.column(name).to_pylist() for name in ("sizes", "values", "codes")]):
        yield Block(*packed)


def _sums(codebooks: np.ndarray):
    """Component sums and, in the last place, the number of parts of every entry, as numbered cells."""
    parts, entries, width = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for block in _read(batch):
                for part in range(parts):
                    entry, _ = block.nearest(codebooks[part], part * width)
                    cells[part, :, width] += np.bincount(entry, minlength=entries)
                    for at in range(width):
                        numbers = block.values[part * width + at][block.codes[part * width + at]]
                        cells[part, :, at] += np.bincount(entry, numbers, entries).astype(np.int64)
        used = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(cells.ravel()[used])], names=["cell", "total"])
    return add


def _codes(codebooks: np.ndarray):
    parts, _, width = codebooks.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in enumerate(_read(batch)):
                found = [block.nearest(codebooks[part], part * width) for part in range(parts)]
                code = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids")[row].values, batch.column("labels")[row].values,
                     pa.array([line.tobytes() for line in code], pa.binary()), pa.array(sum(error for _, error in found))],
                    names=["vec_id", "label", "code", "error"])
    return assign


def compress_vectors(spark: SparkSession, vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4,
                     scale: int = 1024) -> VectorCodes:
    """Codes of all ``vectors`` (``vec_id``, ``embedding``, ``label``) and the codebooks they refer to.

    Components become ``floor(scale * x)``. Codebooks start as the parts of the
    ``entries`` vectors with the smallest ids and move to the mean of their
    parts (rounded down) in each of ``rounds`` rounds; entries without parts stay.
    ``label`` is carried along as text. Left out are vectors that are null or empty,
    hold a null, non-finite or huge component (2^26 or more once scaled), or
    differ in length from the vector with the smallest id, whose length ``parts`` must divide.
    Repeated ids each get a row; null ids come last. With fewer vectors than
    ``entries`` the codebooks are smaller; without any, the result is empty.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte for each part")
    scratch = Scratch(spark, "vector-codes")
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.col("label").cast("string").alias("label")).where(_codable(scale))
    by_id = [F.col("vec_id").asc_nulls_last(), "embedding", "label"]
    first = usable.orderBy(*by_id).limit(1).collect()
    if not first:
        none = spark.createDataFrame([], "vec_id long, label string, code binary, error long")
        return VectorCodes(none, np.zeros((parts, 0, 0), np.int64))
    length = len(first[0]["embedding"])
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    width, usable = length // parts, usable.where(F.size("embedding") == length)
    start = usable.orderBy(*by_id).limit(entries).select("embedding").collect()
    start = _scaled(np.array([row[0] for row in start]), scale)
    codebooks = np.ascontiguousarray(start.reshape(len(start), parts, width).transpose(1, 0, 2))
    blocks = scratch.store("blocks", usable.mapInArrow(_blocks(length, scale), _BLOCK))
    for _ in range(rounds):
        cells = blocks.mapInArrow(_sums(codebooks), "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
        sums = np.zeros(parts * len(start) * (width + 1), np.int64)
        sums[cells["cell"].to_numpy()] = cells["total"].to_numpy()
        sums = sums.reshape(parts, len(start), width + 1)
        counts = sums[:, :, width:]
        codebooks = np.where(counts > 0, sums[:, :, :width] // np.maximum(counts, 1), codebooks)
    coded = scratch.store("codes", blocks.mapInArrow(_codes(codebooks), "vec_id long, label string, code binary, error long"))
    scratch.drop("blocks")
    return VectorCodes(coded, codebooks)
