"""Spark session settings and the shared working folder.

Jobs that must cut lineage or keep state (the stored bar table, stream
progress, reject folders) write under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be shared storage visible to every
executor; on a local-mode session without it, a fresh temporary folder is
used instead.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

#: Settings every job here is written for.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


#: Folders and catalog names handed out since ``sources.files.temporary_work`` began; None outside of it.
work_made: ContextVar[tuple[list[str], list[str]] | None] = ContextVar("work_made", default=None)


def build_session(master: str | None = None, app_name: str = "barlake", shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the bar jobs expect.

    Without ``master`` or ``shuffle_partitions`` those of ``spark-submit`` or the cluster stay.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for tables, checkpoints and stream progress.

    Read from ``spark.checkpoint.dir``. When it is unset on a local-mode
    session a temporary folder is created and registered; on a cluster the
    setting is required, since a machine-local folder is not visible to
    executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running bar jobs")
        base = tempfile.mkdtemp(prefix="barlake-")
        spark.conf.set("spark.checkpoint.dir", base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base.rstrip("/") + "/rdd-checkpoints")
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder name under the shared folder for one job run."""
    path = f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    if made := work_made.get():
        made[0].append(path)
    return path


def new_table_name(label: str) -> str:
    """A fresh catalog table name, so concurrent runs never collide."""
    name = f"{label}_{uuid.uuid4().hex[:12]}"
    if made := work_made.get():
        made[1].append(name)
    return name


@contextmanager
def scoped_conf(spark: SparkSession, **settings: str):
    """Apply SQL settings (dots written as ``__``) for the duration of one step, then restore them."""
    keys = {name.replace("__", "."): str(value) for name, value in settings.items()}
    saved = {key: spark.conf.get(key, None) for key in keys}
    for key, value in keys.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def dynamic_partition_overwrite(spark: SparkSession):
    """Overwrite only the partitions a write produces, whatever the session default is."""
    with scoped_conf(spark, spark__sql__sources__partitionOverwriteMode="dynamic"):
        yield
