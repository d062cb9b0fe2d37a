"""Small file-system helpers that go through Hadoop, so they work on any cluster storage."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from barlake.session import new_work_dir, work_made


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hadoop_path).isDirectory())


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder and file-name filter for streaming ``path``.

    File stream sources watch a folder; a single file is watched through its
    folder with a file-name filter.
    """
    if is_dir(spark, path):
        return path, None
    folder, _, name = path.rstrip("/").rpartition("/")
    return folder or "/", name


def remove_tree(spark: SparkSession, path: str) -> None:
    """Delete ``path`` and everything under it; used only for folders a job made itself."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


def kept(spark: SparkSession, frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` as Parquet under the shared folder and return it read back.

    Unlike :func:`staged`, the files stay, for results that are evaluated later.
    """
    path = new_work_dir(spark, label)
    frame.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def staged(spark: SparkSession, frame: DataFrame, label: str):
    """Write ``frame`` as Parquet under the shared folder and yield it read back.

    Cuts lineage (a lost executor does not recompute what came before), fixes
    row order for later numbering, and lets several steps read one compact
    copy. The folder is made fresh for this call and removed afterwards.
    """
    path = new_work_dir(spark, label)
    frame.write.parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        remove_tree(spark, path)


@contextmanager
def temporary_work(spark: SparkSession):
    """Remove what jobs run in this block made for themselves, once the block ends.

    These are the work folders under the shared folder and the catalog tables
    and databases with generated names. A job's result often reads them, so
    write or collect it inside the block. Tables and folders that the caller
    named stay, and so does the work of other threads.
    """
    folders, names = [], []
    token = work_made.set((folders, names))
    try:
        yield
    finally:
        work_made.reset(token)
        database = f"{spark.catalog.currentCatalog()}.{spark.catalog.currentDatabase()}"
        for name in names:
            spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
            spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")
        for path in folders:
            remove_tree(spark, path)
