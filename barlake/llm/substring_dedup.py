"""Removing passages of words that occur more than once.

``barlake.llm.repeats`` finds every window of ``length`` words that occurs
elsewhere: neighbouring windows around a shared run of words form blocks, blocks
are grouped by content, and those that differ are cut finer down to single
windows. Here the words that such windows cover are cut from each text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barlake.llm.repeats import TEXT_KEY, covered, keyed_texts, repeated_windows
from barlake.llm.scratch import Scratch
from barlake.llm.sequences import text_slices, words


def _without_passages(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                count = len(offsets) - 1
                codes, starts, ends, bounds = words(data, offsets, lower=False)
                gone = covered(batch.column("spans").slice(row, count), bounds, len(codes), length)
                kept = []
                for k in range(count):
                    raw, base = data[offsets[k]: offsets[k + 1]].tobytes(), int(offsets[k])
                    mine = slice(bounds[k], bounds[k + 1])
                    left = ~gone[mine]
                    places = zip((starts[mine][left] - base).tolist(), (ends[mine][left] - base).tolist())
                    kept.append(b" ".join([raw[a:b] for a, b in places]))
                removed = np.append(0, np.cumsum(gone))[bounds]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, count), pa.array(kept, pa.binary()).cast(pa.string()),
                     pa.array(np.diff(bounds).astype(np.int64)), pa.array(np.diff(removed).astype(np.int64))],
                    names=["doc_id", "kept", "n_words", "n_removed"])
    return cut


def remove_repeated_passages(spark: SparkSession, documents: DataFrame, length: int = 35) -> DataFrame:
    """Each row of ``documents`` without the words of passages of ``length`` words that start elsewhere too.

    Returns ``doc_id``, ``kept`` (the remaining words joined by single spaces),
    ``n_words`` and ``n_removed``. Words are runs of anything but ASCII white
    space, compared as they stand. Passages are judged on the input, within
    the same text as well; none crosses texts. A null text has no words,
    repeated rows repeat each other's passages, ids may be null or repeated,
    and other columns are ignored. An empty table gives an empty result.
    """
    texts = keyed_texts(documents)
    spans = repeated_windows(Scratch(spark, "repeated-passages"), texts, "words", length, cuts=(1,))
    return texts.join(spans, TEXT_KEY, "left").select("doc_id", "text", "spans").mapInArrow(
        _without_passages(length), "doc_id long, kept string, n_words long, n_removed long")
