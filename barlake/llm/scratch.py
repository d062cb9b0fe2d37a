"""Intermediate tables, global ranks and connected components for multi-step jobs.

Each step's rows are written as Parquet under the shared folder (see
``barlake.session``), so a lost executor never makes Spark repeat earlier
steps, and shuffle files go as soon as a step has been written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.session import new_work_dir, scoped_conf
from barlake.sources.files import remove_tree


class Scratch:
    """Named Parquet tables of one job, in a folder made for that job alone."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self._path = new_work_dir(spark, label)
        self._names: dict[str, str] = {}

    def folder(self, name: str) -> str:
        """A fresh folder name within this job's folder."""
        return f"{self._path}/{name}-{uuid.uuid4().hex[:8]}"

    def qualified(self, name: str) -> str:
        """A fresh folder name with its scheme, for tasks that open files without Spark.

        Without a scheme a path means the cluster's file system to Spark, but a worker's own disk to others.
        """
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder(name))
        full = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
        return full.replace("file:/", "file:///", 1) if full.startswith("file:/") and not full.startswith("file://") else full

    def store(self, name: str, frame: DataFrame) -> DataFrame:
        """Write ``frame`` and return it read back; an earlier table of that name is removed afterwards."""
        path = self.folder(name)
        with scoped_conf(self.spark, spark__sql__classic__shuffleDependency__fileCleanup__enabled="true"):
            frame.write.parquet(path)
        self.drop(name)
        self._names[name] = path
        return self.spark.read.schema(frame.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that no later step and no returned DataFrame reads."""
        for name in names:
            path = self._names.pop(name, None)
            if path:
                remove_tree(self.spark, path)


def join_spread(rows: DataFrame, keys: DataFrame, on: list[str], most: int = 1000) -> DataFrame:
    """``rows`` joined to ``keys``, which has one row per key and the number of rows with it, ``members``.

    All rows of a key would meet in one task. Fewer than ``most`` keys can each hold more than
    one in ``most`` rows, so these are broadcast and their rows stay where they are; the rest is shuffled.
    """
    total = keys.agg(F.sum("members")).first()[0] or 0
    frequent = F.col("members") * most > total
    few = keys.where(frequent)
    others = rows.join(F.broadcast(few.select(*on)), on, "left_anti").join(keys.where(~frequent), on)
    return rows.join(F.broadcast(few), on).unionByName(others).drop("members")


def ranked(scratch: Scratch, name: str, frame: DataFrame, order: list[str], size: str | None = None) -> DataFrame:
    """``frame`` sorted by ``order`` over all partitions, with ``rank``: the number of rows before each row.

    With ``size`` a column name, also ``start``: the sum of that column over
    all earlier rows. Rows are range-partitioned and numbered within their
    partition; one total per partition then gives each partition's offset.
    The columns ``part`` and ``pos`` hold a row's partition and place there.
    """
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    placed = frame.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = scratch.store(name, placed.withColumns({"part": F.spark_partition_id(), "pos": position}))
    total = F.sum(size).cast("long") if size else F.lit(0).cast("long")
    totals = stored.groupBy("part").agg(F.count(F.lit(1)).alias("rows"), total.alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    offsets = totals.select(
        "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("_rows"),
        F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("_total"))
    result = stored.join(F.broadcast(offsets), "part").withColumn("rank", F.col("_rows") + F.col("pos"))
    if size:
        within = Window.partitionBy("part").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
        result = result.withColumn("start", F.col("_total") + F.coalesce(F.sum(size).over(within), F.lit(0)))
    return result.drop("_rows", "_total")


def connected_components(scratch: Scratch, name: str, links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: columns ``node``, ``component``.

    ``links`` has long columns ``a`` and ``b``. Rounds of large-star and
    small-star rewiring point every node at smaller and smaller nodes until
    each hangs directly off the smallest of its component. Links never leave
    the executors, and a node with very many links is reduced map-side.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges = scratch.store(name, edges)
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = scratch.store(f"{name}-large", large.where("a <> b").distinct())
        smallest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = small.unionByName(smallest.select("a", F.col("low").alias("b"))).where("a <> b").distinct()
        edges = scratch.store(name, small)
        state = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
    scratch.drop(f"{name}-large")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
