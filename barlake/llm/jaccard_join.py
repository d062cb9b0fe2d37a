"""Near-duplicate documents by Jaccard similarity of their word shingles.

Two documents link when the shared shingles are at least ``percent`` per cent
of all shingles of both. Documents with the same set of shingles form one
class from the start; classes are then compared within *tiles*:

1. A tile holds classes of one size band that agree on a small hashed sample
   of their shingles. Each class enters many tiles, so a pair that should
   link misses all of them with a probability below one in ten million.
2. In a tile, hashed bitmaps bound the overlap from above: a bit set in only
   one of two bitmaps proves a shingle that only one of the sets has.
3. Pairs that the bound admits are settled exactly, by intersecting the
   sorted arrays of shingle hashes.

First every class of a tile is compared with one representative, which connects
most of a hot group of copies at one comparison a member. Tiles that still hold
several components are then compared as a whole, block by block, each within one
task: only classes of different components are compared, a pair only in the
first tile that both share, and only links leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.repeats import keyed_texts
from barlake.llm.scratch import Scratch, connected_components
from barlake.llm.sequences import joined, run_names, small_batches, text_slices, words

#: Tiles that a class enters per size band, and hashed minima that name one tile.
TILES, MINIMA = 32, 4

#: Rounds that compare each class of a tile with one representative before the tile is compared as a whole.
LEADER_ROUNDS = 2

#: Classes per block of a tile; one task compares two blocks.
BLOCK = 512

_ORDERS = np.random.default_rng(11).integers(0, 1 << 63, TILES * MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text: runs of ``size`` words, A-Z read as a-z.

    A text with fewer words has its whole sequence as one shingle; one without words has none.
    """
    for _, data, offsets in text_slices(texts):
        codes, _, _, bounds = words(data, offsets, lower=True)
        names = run_names(codes, size)
        for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
            if end - start >= size:
                yield np.unique(names[start: end - size + 1])
            else:
                yield run_names(codes[start:end], end - start) if end > start else codes[:0]


def _tiles(sets: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """Tile names of each set, empty for an empty set."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    filled = np.flatnonzero(sizes)
    result = [np.zeros(0, np.int64)] * len(sets)
    if not len(filled):
        return result
    everything = np.concatenate([sets[i] for i in filled])
    starts = np.concatenate([[0], np.cumsum(sizes[filled])[:-1]])
    minima = np.stack([np.minimum.reduceat(everything * order, starts) for order in _ORDERS])
    names = np.tile(np.arange(TILES, dtype=np.uint64)[:, None], (1, len(filled)))
    for k in range(MINIMA):
        names = joined(names, minima[k::MINIMA])
    band = np.frexp(sizes[filled].astype(np.float64))[1].astype(np.uint64)
    next_band = sizes[filled] * 100 >= percent * (np.int64(1) << band.astype(np.int64))  # partners may be in the next band
    own, upper = joined(names, band).view(np.int64), joined(names, band + np.uint64(1)).view(np.int64)
    for k, i in enumerate(filled.tolist()):
        result[i] = np.concatenate([own[:, k], upper[:, k]]) if next_band[k] else own[:, k]
    return result


def _profiles(size: int, percent: int):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = list(shingle_sets(batch.column("text"), size))
            keys = [int(joined(s.sum(keepdims=True), np.bitwise_xor.reduce(s, keepdims=True)).view(np.int64)[0])
                    if len(s) else None for s in sets]
            tiles = []
            for i in range(0, len(sets), 256):
                tiles += _tiles(sets[i: i + 256], percent)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_key"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(keys, pa.int64()), pa.array(tiles, pa.list_(pa.int64()))],
                names=["doc_id", "row_key", "n_shingles", "set_key", "tiles"])
    return profile


def _bitmap(shingles: np.ndarray) -> bytes:
    """One bit per hashed shingle, in a bitmap of at least two bits a shingle and at least 64 bits."""
    width = 1 << max(6, int(2 * len(shingles) - 1).bit_length())
    bits = np.zeros(width, dtype=bool)
    bits[(shingles % np.uint64(width)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def _sets(size: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = list(shingle_sets(batch.column("text"), size))
            yield pa.RecordBatch.from_arrays(
                [batch.column("set_key"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_bitmap(s) for s in sets], pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())],
                names=["set_key", "n", "bitmap", "shingles"])
    return build


def most_shared(n_a: int, n_b: int, bitmap_a: bytes, bitmap_b: bytes) -> int:
    """An upper bound on the shared shingles of two sets, from their bitmaps alone."""
    a, b = np.frombuffer(bitmap_a, np.uint8), np.frombuffer(bitmap_b, np.uint8)
    while len(a) > len(b):
        a = a[: len(a) // 2] | a[len(a) // 2:]
    while len(b) > len(a):
        b = b[: len(b) // 2] | b[len(b) // 2:]
    return min(n_a - int(np.bitwise_count(a & ~b).sum()), n_b - int(np.bitwise_count(b & ~a).sum()))


def links(shared: int, n_a: int, n_b: int, percent: int) -> bool:
    """Whether ``shared`` common shingles make two sets of these sizes link."""
    return 100 * shared >= percent * (n_a + n_b - shared)


def _bounded(percent: int):
    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = zip(*[batch.column(c).to_pylist() for c in ("n_a", "n_b", "bitmap_a", "bitmap_b")])
            keep = [links(most_shared(*row), row[0], row[1], percent) for row in rows]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return bound


def _exact(percent: int):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            keep = []
            for raw_a, raw_b in zip(batch.column("shingles_a"), batch.column("shingles_b")):
                a, b = (np.frombuffer(raw.as_buffer(), np.uint64) for raw in (raw_a, raw_b))
                keep.append(links(_shared(a, b), len(a), len(b), percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return check


def _linked_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of classes that link: first by bitmap bound, then exactly."""
    def side(end: str, *columns: str) -> DataFrame:
        return sets.select(F.col("set_key").alias(end), *[F.col(c).alias(f"{c}_{end}") for c in columns])

    marked = pairs.join(side("a", "n", "bitmap"), "a").join(side("b", "n", "bitmap"), "b")
    possible = marked.mapInArrow(_bounded(percent), "a long, b long")
    full = possible.join(side("a", "shingles"), "a").join(side("b", "shingles"), "b")
    return full.mapInArrow(_exact(percent), "a long, b long")


def _open_tiles(tiles: DataFrame, classes: DataFrame) -> DataFrame:
    """``tile``, ``set_key`` and ``component`` of the tiles that hold several components."""
    placed = tiles.select("tile", "set_key").join(classes.withColumnRenamed("node", "set_key"), "set_key", "left").select(
        "tile", "set_key", F.coalesce("component", "set_key").alias("component"))
    several = placed.groupBy("tile").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    return placed.join(several.select("tile"), "tile", "left_semi")


def _whole_tiles(tiles: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between classes of different components that share a tile."""
    blocks = tiles.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    spread = tiles.join(blocks, "tile").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    spread = spread.select("tile", "set_key", "component", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    entered = tiles.groupBy("set_key").agg(F.sort_array(F.collect_set("tile")).alias("tiles"))
    full = spread.join(sets.select("set_key", "shingles").join(entered, "set_key"), "set_key")
    return full.groupBy("tile", "low", "high").applyInArrow(_compare_tile(percent), "a long, b long")


def _compare_tile(percent: int):
    def compare(key: tuple[pa.Scalar, ...], members: pa.Table) -> pa.Table:
        tile, low, high = (k.as_py() for k in key)
        names, groups = members["set_key"].to_numpy(), members["component"].to_numpy().copy()
        side = members["own"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in members["shingles"].to_pylist()]
        entered = [np.array(t) for t in members["tiles"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        width = 1 << max(6, int(8 * sizes.max() - 1).bit_length())
        bits = np.zeros((len(sets), width // 64), dtype=np.uint64)
        for row, shingles in enumerate(sets):
            filled = np.zeros(width, dtype=bool)
            filled[(shingles % np.uint64(width)).astype(np.int64)] = True
            bits[row] = np.packbits(filled).view(np.uint64)
        filled, found = np.bitwise_count(bits).sum(axis=1, dtype=np.int64), []
        for row in range(len(sets) - 1):
            apart = groups[row + 1:] != groups[row]
            if low != high:  # pairs inside a block are compared by the task that has this block alone
                apart &= side[row + 1:] != side[row]
            others = row + 1 + np.flatnonzero(apart)
            both = np.bitwise_count(bits[others] & bits[row]).sum(axis=1, dtype=np.int64)
            most = np.minimum(sizes[row] - filled[row] + both, sizes[others] - filled[others] + both)
            for other in others[100 * most >= percent * (sizes[row] + sizes[others] - most)].tolist():
                if groups[other] == groups[row] or np.intersect1d(entered[row], entered[other])[0] != tile:
                    continue
                if links(_shared(sets[row], sets[other]), sizes[row], sizes[other], percent):
                    found.append((names[row], names[other]))
                    groups[groups == groups[other]] = groups[row]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})
    return compare


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    """Common values of two sorted arrays without repeats."""
    places = np.minimum(np.searchsorted(a, b), len(a) - 1)
    return int(np.count_nonzero(a[places] == b))


def _labelled(spark: SparkSession, source: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``doc_id``, ``row_key``, ``n_shingles`` and ``class`` (null without shingles) of keyed texts."""
    scratch = Scratch(spark, "similar-documents")
    profiles = scratch.store("profiles", source.mapInArrow(
        _profiles(shingle_words, percent),
        "doc_id long, row_key long, n_shingles long, set_key long, tiles array<long>"))
    entries = profiles.where("set_key is not null").select("set_key", F.explode("tiles").alias("tile"))
    shared = entries.groupBy("tile").agg(F.min("set_key").alias("low"), F.max("set_key").alias("high")).where("low <> high")
    tiles = scratch.store("tiles", entries.join(shared.select("tile"), "tile", "left_semi").distinct())
    chosen = profiles.join(tiles.select("set_key").distinct(), "set_key", "left_semi").groupBy("set_key").agg(
        F.min("row_key").alias("row_key"))
    texts = source.select("row_key", "text").join(chosen, "row_key").select("set_key", "text")
    sets = scratch.store("sets", texts.mapInArrow(
        _sets(shingle_words), "set_key long, n long, bitmap binary, shingles binary").dropDuplicates(["set_key"]))

    found = spark.createDataFrame([], "a long, b long")
    classes = spark.createDataFrame([], "node long, component long")
    for turn in range(LEADER_ROUNDS):
        current = _open_tiles(tiles, classes)
        leader = F.min_by(F.struct("set_key", "component"), F.xxhash64("set_key", F.lit(turn))).alias("leader")
        pairs = current.join(current.groupBy("tile").agg(leader), "tile").where("component <> leader.component").select(
            F.least("set_key", "leader.set_key").alias("a"), F.greatest("set_key", "leader.set_key").alias("b"))
        found = scratch.store(f"found-{turn}", found.unionByName(_linked_pairs(pairs.distinct(), sets, percent)))
        classes = connected_components(scratch, f"classes-{turn}", found)
        tiles = scratch.store(f"tiles-{turn}", _open_tiles(tiles, classes))
    rest = _whole_tiles(tiles, sets, percent)
    found = scratch.store("found", found.unionByName(rest))
    classes = connected_components(scratch, "classes", found)
    scratch.drop("sets", "tiles", *[f"{name}-{turn}" for name in ("found", "classes", "tiles") for turn in range(LEADER_ROUNDS)])

    return profiles.join(classes.withColumnRenamed("node", "set_key"), "set_key", "left").select(
        "doc_id", "row_key", "n_shingles", F.coalesce("component", "set_key").alias("class"))


def similar_documents(spark: SparkSession, documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``documents``: ``doc_id``, ``n_shingles``, ``component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document itself included. A null or blank text has no shingles, links
    with nothing and is its own component. Repeated rows and repeated ids
    count as documents like any other; a null ``doc_id`` gets the component of
    its copies and, alone, a null component. Columns other than ``doc_id`` and
    ``text`` are ignored. An empty table gives an empty result.
    """
    labelled = _labelled(spark, keyed_texts(documents), shingle_words, percent)
    smallest = labelled.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(smallest, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(spark: SparkSession, documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``documents`` with one row, of the smallest ``doc_id``, left of each component.

    Components are those of ``similar_documents``. All columns stay as they
    are; rows with a null or blank text belong to no component and all stay.
    """
    labelled = _labelled(spark, keyed_texts(documents), shingle_words, percent)
    first = F.min(F.struct(F.coalesce("doc_id", F.lit((1 << 63) - 1)), "row_key")).getField("row_key")
    stay = labelled.where("class is not null").groupBy("class").agg(first.alias("_row_key")).select("_row_key", F.lit(0).alias("_blank"))
    blank = labelled.where("class is null").select(F.col("row_key").alias("_row_key"), F.lit(1).alias("_blank")).distinct()
    keys = stay.unionByName(blank)
    names = {name: f"c{place}" for place, name in enumerate(documents.columns)}
    keyed = documents.toDF(*names.values()).withColumn("_row_key", F.xxhash64(
        F.col(names["doc_id"]).cast("long"), F.col(names["text"]).cast("string")))
    kept = keyed.join(keys, "_row_key").withColumn(
        "_copy", F.when(F.col("_blank") == 1, F.monotonically_increasing_id()).otherwise(F.lit(0)))
    return kept.dropDuplicates(["_row_key", "_copy"]).select(*names.values()).toDF(*names)
