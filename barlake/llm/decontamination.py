"""Finding benchmark items inside documents, whole or slightly edited.

1. Every item gives its word shingles, weighted by how rare they are among all
   items. A text that holds enough of an item by weight must hold at least one of
   its rarest shingles: without them, the rest cannot reach the share asked for.
2. One pass over the documents drops nearly every shingle that is none of those,
   with a table of bits of bounded size; what is left is joined with them. So
   no item that passes the last step is ever missed.
3. Each candidate is settled exactly: the weighted share of the item's shingles
   that the aligned stretch of the document holds.

Items and their weights are tables that Spark derives and joins; nothing of the
benchmark but the table of bits passes through the driver. Only texts with a
candidate are fetched again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm.scratch import Scratch
from barlake.llm.sequences import PUNCTUATION, run_names, text_slices, words

#: The table of bits has at most 2 to this power bits (16 MB), however large the benchmark.
MOST_BITS = 27

#: Two 64-bit hashes that stand for a whole text.
TEXT_KEY = ["text_key", "text_key_2"]


def _with_key(documents: DataFrame, *columns: str) -> DataFrame:
    text = F.col("text").cast("string")
    keys = [F.when(text.isNotNull(), F.xxhash64(*seed, text)).alias(name) for name, seed in zip(TEXT_KEY, ((), (F.lit(1),)))]
    return documents.select(*columns, *keys, text.alias("text"))


def _word_codes(texts: pa.Array) -> Iterator[np.ndarray]:
    """Codes of the words of each text, in lower case."""
    for _, data, offsets in text_slices(pc.utf8_lower(texts)):
        codes, _, _, bounds = words(data, offsets, lower=False, separators=PUNCTUATION)
        for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
            yield codes[start:end]


def _item_shingles(shingle_words: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = list(_word_codes(batch.column("text")))
            sizes = [min(shingle_words, len(codes)) for codes in texts]
            names = [run_names(codes, size).view(np.int64) if size else [] for codes, size in zip(texts, sizes)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id"), pa.array(sizes, pa.int32()), pa.array(names, pa.list_(pa.int64()))], names=["item_id", "size", "names"])
    return cut


class Items:
    """The benchmark as tables: ``items`` with their shingles and weights, and ``rare`` ones to look up."""

    def __init__(self, scratch: Scratch, benchmark: DataFrame, shingle_words: int, percent: int):
        known = benchmark.where("text is not null").select(
            F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).distinct()
        cut = known.mapInArrow(_item_shingles(shingle_words), "item_id long, size int, names array<long>").where("size > 0")
        items = scratch.store("items", cut.withColumn("item", F.monotonically_increasing_id()))
        single = items.select("item", "size", F.explode(F.array_distinct("names")).alias("name"))
        held = single.groupBy("name").agg(F.count(F.lit(1)).alias("held"))
        weighed = single.join(held, "name").withColumn("weight", F.log1p(F.lit(items.count()) / F.col("held")))
        whole = Window.partitionBy("item")
        rarest = whole.orderBy(F.desc("weight"), "name")
        before = F.coalesce(F.sum("weight").over(rarest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        shares = scratch.store("shares", weighed.select(
            "item", "size", "name", (F.col("weight") / F.sum("weight").over(whole)).alias("share"),
            (before / F.sum("weight").over(whole)).alias("before")))
        self.items = items.join(shares.groupBy("item").agg(F.sort_array(F.collect_list(F.struct("name", "share"))).alias("known")), "item")
        self.rare = shares.where(F.col("before") <= 1 - percent / 100 + 1e-9).select("size", "name", "item")

    def bits(self) -> tuple[np.ndarray, np.uint64]:
        """A table of bits that is set at the leading bits of every rare name, and how far to shift a name to get there."""
        power = min(MOST_BITS, max(16, (32 * self.rare.count()).bit_length()))
        places = self.rare.select(F.shiftrightunsigned("name", 64 - power).alias("place"))
        octets = places.groupBy(F.shiftright("place", 3).alias("at")).agg(
            F.expr("bit_or(shiftleft(1, cast(place % 8 as int)))").alias("octet")).toArrow()
        table = np.zeros(1 << (power - 3), dtype=np.uint8)
        table[octets["at"].to_numpy()] = octets["octet"].to_numpy()
        return table, np.uint64(64 - power)


def _hits(table: np.ndarray, shift: np.uint64, sizes: list[int]):
    """Shingles of whole texts that may be rare ones: text key, ``size``, ``name``."""
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(pc.utf8_lower(batch.column("text"))):
                codes, _, _, bounds = words(data, offsets, lower=False, separators=PUNCTUATION)
                for size in sizes:
                    names = run_names(codes, size)
                    place = names >> shift
                    at = np.flatnonzero((table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1)
                    text = np.searchsorted(bounds, at, side="right") - 1
                    inside = at + size <= bounds[text + 1]
                    at, text = at[inside], pa.array(row + text[inside])
                    if len(at):
                        yield pa.RecordBatch.from_arrays(
                            [*[batch.column(key).take(text) for key in TEXT_KEY], pa.array(np.full(len(at), size, np.int32)),
                             pa.array(names[at].view(np.int64))], names=[*TEXT_KEY, "size", "name"])
    return look_up


def best_match(text: np.ndarray, item: np.ndarray, known: np.ndarray, shares: np.ndarray, size: int) -> tuple[float, int]:
    """Largest share of an item's shingles in an aligned stretch of a text, and where the item begins there.

    ``text`` and ``item`` are all shingles in order; ``known`` are the item's
    distinct ones, sorted, with their ``shares``. Of equal shares, the one on which most shingles agree counts.
    """
    length = len(item) + size - 1
    at = np.flatnonzero(np.isin(text, known))
    if not len(at):
        return 0.0, 0
    which = np.searchsorted(known, text[at])
    order = np.argsort(item, kind="stable")
    places = item[order]
    low, high = np.searchsorted(places, text[at], side="left"), np.searchsorted(places, text[at], side="right")
    begins = np.repeat(at, high - low) - order[_ranges(low, high)]
    begins, votes = np.unique(begins, return_counts=True)
    slack = length // 10 + 1
    first = np.searchsorted(at, begins - slack)
    last = np.searchsorted(at, begins + length + slack - size, side="right")
    found = [shares[np.unique(which[a:b])].sum() for a, b in zip(first.tolist(), last.tolist())]
    share, _, place = max(zip(np.round(found, 12).tolist(), votes.tolist(), (-begins).tolist()))
    return share, max(0, -place)


def _ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The numbers from each ``low`` up to before its ``high``, end to end."""
    counts = high - low
    return np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)


def _settled(percent: int):
    """Candidates (a text beside an item) whose share reaches ``percent``."""
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, shares, places = [], [], []
            last, codes = None, None
            for row, (key, size) in enumerate(zip(batch.column(TEXT_KEY[0]).to_pylist(), batch.column("size").to_pylist())):
                if key != last:
                    last, codes = key, next(_word_codes(batch.column("text").slice(row, 1)))
                known = batch.column("known")[row].values
                share, place = best_match(
                    run_names(codes, size).view(np.int64), batch.column("names")[row].values.to_numpy(),
                    known.field("name").to_numpy(), known.field("share").to_numpy(), size)
                if 100 * share >= percent - 1e-9:
                    kept, shares, places = [*kept, row], [*shares, share], [*places, place]
            columns = [batch.column(name).take(pa.array(kept, pa.int64())) for name in (*TEXT_KEY, "item_id")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(shares, pa.float64()), pa.array(places, pa.int64())],
                                             names=[*TEXT_KEY, "item_id", "similarity", "first_word"])
    return settle


def _found(spark: SparkSession, documents: DataFrame, benchmark: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Distinct texts that hold an item: text key, ``item_id``, ``similarity``, ``first_word``."""
    scratch, texts = Scratch(spark, "benchmark"), _with_key(documents)
    items = Items(scratch, benchmark, shingle_words, percent)
    sizes = [row[0] for row in items.rare.select("size").distinct().collect()]
    hits = texts.where("text is not null").mapInArrow(_hits(*items.bits(), sizes), "text_key long, text_key_2 long, size int, name long").distinct()
    candidates = scratch.store("candidates", hits.join(items.rare, ["size", "name"]).select(*TEXT_KEY, "item").distinct())
    again = texts.join(candidates.select(*TEXT_KEY).distinct(), TEXT_KEY, "left_semi").dropDuplicates(TEXT_KEY)
    beside = again.join(candidates, TEXT_KEY).join(items.items, "item").select(*TEXT_KEY, "text", "item_id", "size", "names", "known")
    schema = "text_key long, text_key_2 long, item_id long, similarity double, first_word long"
    return scratch.store("found", beside.mapInArrow(_settled(percent), schema))


def benchmark_passages(spark: SparkSession, documents: DataFrame, benchmark: DataFrame, shingle_words: int = 5,
                       percent: int = 80) -> DataFrame:
    """Benchmark items found in documents: ``doc_id``, ``item_id``, ``similarity``, ``first_word``.

    One row per row of ``documents`` and item whose weighted share of
    shingles reaches ``percent`` per cent; ``first_word`` is where the best
    match begins, in words from 0. Words are runs of anything but ASCII white
    space and punctuation, in lower case. An item shorter than a shingle
    counts as one shingle. Null and wordless items and texts match nothing,
    repeated documents are each reported, and other columns are ignored.
    Empty tables give an empty result.
    """
    found = _found(spark, documents, benchmark, shingle_words, percent)
    keyed = _with_key(documents, "doc_id").select(F.col("doc_id").cast("long").alias("doc_id"), *TEXT_KEY)
    return keyed.join(found, TEXT_KEY).select("doc_id", "item_id", "similarity", "first_word")


def without_benchmark(spark: SparkSession, documents: DataFrame, benchmark: DataFrame, shingle_words: int = 5,
                      percent: int = 80) -> DataFrame:
    """The rows of ``documents`` in which ``benchmark_passages`` finds nothing, with all their columns."""
    found = _found(spark, documents, benchmark, shingle_words, percent)
    leaks = found.select(*[F.col(key).alias(f"_found_{key}") for key in TEXT_KEY]).distinct()
    text = F.col("text").cast("string")
    same = (F.xxhash64(text) == F.col("_found_text_key")) & (F.xxhash64(F.lit(1), text) == F.col("_found_text_key_2")) & text.isNotNull()
    return documents.join(leaks, same, "left_anti")
