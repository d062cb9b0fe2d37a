"""Removing byte strings that occur more than once.

``barlake.llm.repeats`` finds every window of ``length`` bytes that occurs
elsewhere: neighbouring windows around a shared run of bytes form blocks, blocks
are grouped by content, and those that differ are cut finer down to single
windows. Here the bytes that such windows cover are cut from each text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barlake.llm.repeats import TEXT_KEY, covered, keyed_texts, repeated_windows
from barlake.llm.scratch import Scratch
from barlake.llm.sequences import text_slices


def _without_repeats(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                count = len(offsets) - 1
                gone = covered(batch.column("spans").slice(row, count), offsets, len(data), length)
                removed = np.append(0, np.cumsum(gone))[offsets]
                starts = gone & ~np.append(False, gone[:-1])
                edge = offsets[:-1][offsets[:-1] < len(data)]
                starts[edge] = gone[edge]
                spans = np.append(0, np.cumsum(starts))[offsets]
                kept_ends = offsets - removed
                kept = pa.Array.from_buffers(pa.large_binary(), count, [
                    None, pa.py_buffer(kept_ends.astype(np.int64).tobytes()), pa.py_buffer(data[~gone].tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, count), kept.cast(pa.binary()), pa.array(np.diff(offsets)),
                     pa.array(np.diff(removed)), pa.array(np.diff(spans))],
                    names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])
    return cut


def remove_repeated_bytes(spark: SparkSession, documents: DataFrame, length: int = 200) -> DataFrame:
    """Each row of ``documents`` without the bytes of strings of ``length`` bytes that start elsewhere too.

    Returns ``doc_id``, ``kept`` (the remaining UTF-8 bytes, which may begin or
    end inside a character), ``n_bytes``, ``n_removed`` and ``n_spans``
    (maximal removed runs). Strings are judged on the input, within the same
    text as well; a match never crosses texts. A null text is empty, repeated
    rows repeat each other's strings, ids may be null or repeated, and other
    columns are ignored. An empty table gives an empty result.
    """
    texts = keyed_texts(documents)
    spans = repeated_windows(Scratch(spark, "repeated-bytes"), texts, "bytes", length, cuts=(16, 1))
    return texts.join(spans, TEXT_KEY, "left").select("doc_id", "text", "spans").mapInArrow(
        _without_repeats(length), "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
