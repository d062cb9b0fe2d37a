"""Near-duplicate vectors by cosine, found in passes over buckets of random projections.

Each pass names a vector's bucket by a few bits, the signs of its products with
random directions; similar vectors tend to share all of them. All vectors of a
bucket are compared exactly, in double precision, however many there are. More
passes follow with new directions; their number follows from the bits per
bucket, so that a pair right at the threshold is missed with a probability of
about one in a hundred, however the vectors are spread. How many bits are
cheapest is read off a sample.

Vectors sorted by bucket are cut into blocks of bounded size, and each task
compares two blocks that share a bucket, or one with itself. Two blocks that lay
in one bucket of an earlier pass are not compared again, so a dense group is
gone through about once.

Equal vectors are compared once. A pair is counted in the first pass that
compares it, and a task reports each vector's links and one member of its local
component, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.scratch import Scratch, connected_components, ranked
from barlake.llm.sequences import joined, mix

#: Vectors per block of the sorted order, and the accepted chance to miss a pair at the threshold.
BLOCK, MISSED = 4096, 0.01

#: Comparisons that take about as long as bringing one vector to its block.
MOVE = 4096

#: Vectors from which the spread is estimated, rows compared at a time, and most bits that name a bucket.
_SAMPLE, _ROWS, _MOST_BITS = 500, 256, 40

#: First passes whose buckets order the vectors within a bucket; blocks are rarely uniform in more of them.
_LEADING = 4


def _classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Key of each usable vector's values, and the values as packed doubles; null for vectors that link with nothing."""
    for batch in batches:
        keys, packed = [], []
        for values in batch.column("embedding").to_pylist():
            vector = np.array([math.nan if v is None else v for v in values or []], dtype=np.float64) + 0.0
            with np.errstate(over="ignore"):
                usable = len(vector) and np.isfinite(vector).all() and vector.any()
            if usable:
                vector = vector / np.abs(vector).max()
                codes = mix(vector.view(np.uint64) + np.arange(len(vector), dtype=np.uint64))
                keys.append(int(joined(codes.sum(keepdims=True), np.bitwise_xor.reduce(codes, keepdims=True)).view(np.int64)[0]))
                packed.append(vector.tobytes())
            else:
                keys.append(None)
                packed.append(None)
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(keys, pa.int64()), pa.array(packed, pa.binary())],
                                         names=["vec_id", "class", "vector"])


def _named(vectors: np.ndarray, turn: int, bits: int) -> np.ndarray:
    """Bucket of each row of ``vectors`` in pass ``turn``."""
    directions = np.random.default_rng((turn, vectors.shape[1])).standard_normal((vectors.shape[1], bits))
    return ((vectors @ directions > 0) << np.arange(bits)).sum(axis=1)


def _buckets(passes: int, bits: int):
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [np.frombuffer(v, np.float64) for v in batch.column("vector").to_pylist()]
            sizes = np.array([len(v) for v in vectors])
            buckets = np.zeros((len(vectors), passes), np.int64)
            for size in np.unique(sizes):
                mine = np.flatnonzero(sizes == size)
                stacked = np.stack([vectors[i] for i in mine])
                for turn in range(passes):
                    buckets[mine, turn] = _named(stacked, turn, bits)
            lists = pa.ListArray.from_arrays(np.arange(len(vectors) + 1, dtype=np.int32) * passes, pa.array(buckets.ravel()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("class", "copies", "vector")), lists],
                                             names=["class", "copies", "vector", "buckets"])
    return project


def _merged(root: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """``root``, a member of each vector's component, after linking ``first`` with ``second``."""
    first, second = root[first], root[second]
    label = np.arange(len(root))
    while len(apart := np.flatnonzero(label[first] != label[second])):
        low = np.minimum(label[first[apart]], label[second[apart]])
        np.minimum.at(label, label[first[apart]], low)
        np.minimum.at(label, label[second[apart]], low)
        while (label[label] != label).any():
            label = label[label]
    return label[root]


def _compare(threshold: float, bits: int):
    def compare(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        turn, left, right = (k.as_py() for k in key)
        rows = rows.sort_by([("block", "ascending"), ("class", "ascending")])
        classes, copies = rows["class"].to_numpy(), rows["copies"].to_numpy()
        vectors = [np.frombuffer(v, np.float64) for v in rows["vector"].to_pylist()]
        sizes, own = np.array([len(v) for v in vectors]), rows["block"].to_numpy() == left
        links, root = np.zeros(len(rows)), np.arange(len(rows))
        earlier = np.zeros((turn, len(rows)), np.int64)  # made anew from the vectors, which is cheaper than moving them
        for size in np.unique(sizes):
            mine = np.flatnonzero(sizes == size)
            stacked = np.stack([vectors[i] for i in mine])
            for before in range(turn):
                earlier[before, mine] = _named(stacked, before, bits)
        groups, member = np.unique(np.stack([rows["bucket"].to_numpy(), sizes]), axis=1, return_inverse=True)
        order = np.argsort(member, kind="stable")
        for mine in np.split(order, np.cumsum(np.bincount(member.ravel()))[:-1]):
            ones, others = mine[own[mine]], mine if left == right else mine[~own[mine]]
            if not len(ones) or not len(others):
                continue
            unit = np.stack([vectors[i] for i in others])
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            for start in range(0, len(ones), _ROWS):
                part = ones[start: start + _ROWS]
                some = np.stack([vectors[i] for i in part])
                some /= np.linalg.norm(some, axis=1, keepdims=True)
                first, second = np.nonzero(some @ unit.T >= threshold)
                first, second = part[first], others[second]
                new = first < second
                for buckets in earlier:  # pairs that an earlier pass has compared were counted there
                    first, second = first[new], second[new]
                    new = buckets[first] != buckets[second]
                first, second = first[new], second[new]
                links += np.bincount(first, copies[second], len(rows)) + np.bincount(second, copies[first], len(rows))
                root = _merged(root, first, second)
        found = np.flatnonzero(links)
        return pa.table({"class": classes[found], "links": links[found].astype(np.int64), "other": classes[root[found]]})
    return compare


def _agreement(cosines: np.ndarray | float) -> np.ndarray:
    """Chance that a random direction gives two vectors the same sign."""
    return 1 - np.arccos(np.clip(cosines, -1, 1)) / math.pi


def _passes(threshold: float, bits: int) -> int:
    together = float(_agreement(threshold)) ** bits
    return 1 if together >= 1 - MISSED else math.ceil(math.log(MISSED) / math.log1p(-together))


def bits_needed(vectors: int, threshold: float, cosines: np.ndarray | float = 0.0) -> int:
    """Bits per bucket with the least work; ``cosines`` are those of random pairs of the vectors."""
    apart = np.where(np.asarray(cosines) < threshold, _agreement(cosines), 0)  # similar pairs are compared once in any case
    return min(range(_MOST_BITS + 1), key=lambda bits: _passes(threshold, bits) * (vectors * np.mean(apart ** bits) + MOVE))


def passes_needed(vectors: int, threshold: float, cosines: np.ndarray | float = 0.0) -> int:
    """Passes after which a pair at the threshold is missed with a chance of about ``MISSED``."""
    return _passes(threshold, bits_needed(vectors, threshold, cosines))


def _sampled_cosines(classes: DataFrame) -> np.ndarray:
    """Cosines of all pairs of a few vectors; classes are named by hashes, so the smallest names are a random choice."""
    vectors = [np.frombuffer(row.vector, np.float64) for row in classes.select("class", "vector").orderBy("class").limit(_SAMPLE).collect()]
    if len(vectors) < 2:
        return np.zeros(1)
    unit = np.zeros((len(vectors), max(map(len, vectors))))
    for row, vector in zip(unit, vectors):
        row[: len(vector)] = vector / np.linalg.norm(vector)
    return (unit @ unit.T)[np.triu_indices(len(unit), 1)]


def _block_pairs(order: DataFrame, passes: int) -> DataFrame:
    """Blocks to compare, ``turn``, ``left``, ``right``: those that share a bucket, unless a leading pass before had both in one."""
    earlier = [F.when((F.col("turn") > turn) & (F.min(F.col("leading")[turn]) == F.max(F.col("leading")[turn])),
                      F.min(F.col("leading")[turn]) * passes + turn) for turn in range(min(passes, _LEADING))]
    blocks = order.groupBy("turn", "block").agg(
        F.min("bucket").alias("low"), F.max("bucket").alias("high"), F.array_compact(F.array(*earlier)).alias("known"))
    right = blocks.select("turn", F.col("block").alias("right"), F.col("low").alias("high"), F.col("known").alias("other"))
    pairs = blocks.withColumnRenamed("block", "left").join(right, ["turn", "high"]).where("left < right and not arrays_overlap(known, other)")
    alone = blocks.where(F.size("known") == 0).select("turn", F.col("block").alias("left"), F.col("block").alias("right"))
    return alone.unionByName(pairs.select("turn", "left", "right"))


def similar_vectors(spark: SparkSession, embeddings: DataFrame, threshold: float = 0.9) -> DataFrame:
    """One row per row of ``embeddings``: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    ``n_links`` counts the other rows found with a cosine of at least
    ``threshold``, ``component_id`` is the smallest ``vec_id`` reachable over
    such links, and ``kept`` marks that row. Vectors that are null, empty, all
    zero or hold a null or non-finite value link with nothing; vectors of different
    lengths never link. Repeated rows link with each other. Other columns are
    ignored. An empty table gives an empty result.
    """
    scratch = Scratch(spark, "similar-vectors")
    source = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    rows = scratch.store("rows", source.mapInArrow(_classes, "vec_id long, class long, vector binary"))
    classes = scratch.store("classes", rows.where("class is not null").groupBy("class").agg(
        F.count(F.lit(1)).alias("copies"), F.min("vector").alias("vector")))
    count, cosines = classes.count(), _sampled_cosines(classes)
    passes, bits = passes_needed(count, threshold, cosines), bits_needed(count, threshold, cosines)
    placed = scratch.store("placed", classes.mapInArrow(
        _buckets(passes, bits), "class long, copies long, vector binary, buckets array<long>"))
    turns = placed.select("class", F.slice("buckets", 1, _LEADING).alias("leading"), F.posexplode("buckets").alias("turn", "bucket"))
    order = ranked(scratch, "order", turns, ["turn", "bucket", "leading", "class"])
    order = order.withColumn("block", F.expr(f"(rank % {max(count, 1)}) div {BLOCK}"))
    pairs = scratch.store("pairs", _block_pairs(order, passes))
    sides = pairs.select("*", F.explode(F.array_distinct(F.array("left", "right"))).alias("block"))
    entries = order.select("class", "turn", "bucket", "block").join(sides, ["turn", "block"]).join(placed.drop("buckets"), "class")
    found = scratch.store("found", entries.groupBy("turn", "left", "right").applyInArrow(
        _compare(threshold, bits), "class long, links long, other long"))
    component = connected_components(scratch, "components", found.select(F.col("class").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("class").agg(F.sum("links").alias("links"))
    known = classes.select("class", "copies").join(links, "class", "left").join(
        component.withColumnRenamed("node", "class"), "class", "left").select(
        "class", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "class").alias("group"))
    labelled = rows.select("vec_id", "class").join(known, "class", "left")
    smallest = labelled.where("group is not null").groupBy("group").agg(F.min("vec_id").alias("smallest"))
    result = labelled.join(smallest, "group", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("smallest", "vec_id").alias("component_id"))
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
