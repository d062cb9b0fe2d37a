"""Vectorised helpers over the texts of an Arrow batch: words, run names and winnowed anchors.

Everything here works on a *slice*: the UTF-8 bytes of several texts laid end
to end, with the offsets where each text begins. A slice holds a few hundred
kilobytes (or one longer text), so the working arrays stay small whatever the
batch size. All arithmetic is on unsigned 64-bit integers and wraps.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text per slice; a longer text forms a slice of its own.
SLICE_BYTES = 1 << 19

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"

#: White space and ASCII punctuation, for comparisons that look at letters and digits alone.
PUNCTUATION = WHITE_SPACE + b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that near inputs give unrelated outputs (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


@lru_cache(maxsize=2)
def _byte_codes(lower: bool) -> np.ndarray:
    """A random 64-bit code per byte; with ``lower``, A-Z share the codes of a-z."""
    codes = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    if lower:
        codes[65:91] = codes[97:123]
    return codes


@lru_cache(maxsize=4)
def _word_bytes(separators: bytes) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


@lru_cache(maxsize=4)
def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _power_table(base: np.uint64, length: int) -> np.ndarray:
    """At least ``length`` powers; table sizes are powers of two so that few are ever built."""
    return _powers(int(base), 1 << max(20, int(length).bit_length()))


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that what a task derives from a batch stays small."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut an Arrow string column into slices ``(first row, bytes, offsets)``; null counts as empty.

    A slice holds at most ``most`` bytes, or one longer text.

    ``offsets`` has one more entry than the slice has texts, starts at 0 and ends at the slice's length.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1
        last = min(max(last, row + 1), len(texts))
        yield row, data[offsets[row]: offsets[last]], offsets[row: last + 1] - offsets[row]
        row = last


def words(data: np.ndarray, offsets: np.ndarray, lower: bool,
          separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a slice: ``(codes, starts, ends, word offsets per text)``.

    A word is a maximal run of bytes other than ``separators`` within one text. Equal words have equal 64-bit codes; with ``lower`` A-Z are read as a-z.
    """
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = _word_bytes(separators)[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside[:-1]
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_byte_codes(lower)[data] * _power_table(_BASE, len(data))[: len(data)], out=sums[1:])
    codes = mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(data))[starts])
    return codes, starts, ends, np.searchsorted(starts, offsets)


def joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One name for each ordered pair of names."""
    return mix(first * np.uint64(0xA24BAED4963EE407) + second)


def run_names(codes: np.ndarray, length: int) -> np.ndarray:
    """Name of every run of ``length`` consecutive codes, built by doubling.

    The name of a run of 2q codes joins the names of its two halves, which sit
    at offsets 0 and q; a length that is no power of two joins two overlapping runs.
    """
    names, span = codes.astype(np.uint64, copy=False), 1
    while span < length:
        step = min(span, length - span)
        names = joined(names[: max(0, len(names) - step)], names[step:])
        span += step
    return names


def leftmost_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` values, the position of its smallest value (the leftmost of equals)."""
    best, where, span = values, np.arange(len(values), dtype=np.int32), 1
    while span < width:
        step = min(span, width - span)
        keep = max(0, len(best) - step)
        later = best[step:] < best[:keep]
        where = np.where(later, where[step:], where[:keep])
        best = np.where(later, best[step:], best[:keep])
        span += step
    return where


def windows_inside(offsets: np.ndarray, length: int, total: int) -> np.ndarray:
    """Whether the window of ``length`` items that starts at each position ends within the same text."""
    room = np.zeros(max(0, total - length + 1), dtype=bool)
    sizes = np.diff(offsets)
    marks = np.zeros(total + 1, dtype=np.int32)
    fits = sizes >= length
    np.add.at(marks, offsets[:-1][fits], 1)
    np.add.at(marks, offsets[1:][fits] - length + 1, -1)
    room[:] = np.cumsum(marks)[: len(room)] > 0
    return room


def name_at(names: np.ndarray, span: int, length: int, at: np.ndarray) -> np.ndarray:
    """Names of the runs of ``length`` codes starting at ``at``, from the names of all runs of ``span`` codes."""
    if length == span:
        return names[at]
    half = span
    while 2 * half < length:
        half *= 2
    return joined(name_at(names, span, half, at), name_at(names, span, half, at + (length - half)))


def byte_names(data: np.ndarray) -> np.ndarray:
    """Names of all runs of eight bytes."""
    count = max(0, len(data) - 7)
    return mix(np.ndarray((count,), dtype="<u8", buffer=np.ascontiguousarray(data), strides=(1,)).astype(np.uint64))
