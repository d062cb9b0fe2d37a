"""A lasting bar store: one catalog database with the table ``bars`` and the stored view ``ohlcv`` over it.

Any session that shares the catalog can open the store, load into it and read
it. What an earlier session wrote is found as it was left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake.plans import load, views
from barlake.sources import bar_table


def open_store(spark: SparkSession, name: str, location: str, first_bars: DataFrame | None = None) -> None:
    """Create the store ``name`` under ``location`` where it is absent; an existing one stays untouched.

    A new table starts with ``first_bars`` (stored rows, ids included), if given.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    bars = f"{name}.bars"
    if not spark.catalog.tableExists(bars):
        bar_table.ensure_bar_table(spark, bars, f"{location.rstrip('/')}/bars")
        if first_bars is not None:
            bar_table.append_rows(bar_table.to_table_rows(first_bars), bars)
    views.publish_ohlcv_view(spark, bars, f"{name}.ohlcv", lasting=True)


def load_archive(spark: SparkSession, name: str, files: DataFrame, reject_path: str) -> load.LoadReport:
    """Load the bars of archive ``files``; the report says how many of those offered were new."""
    return load.load_archive_documents(spark, files, f"{name}.bars", reject_path=reject_path)


def load_log(spark: SparkSession, name: str, log: DataFrame, reject_path: str) -> load.LoadReport:
    """Load the bars of logged answers; the report says how many of those offered were new."""
    return load.load_bars(spark, log, f"{name}.bars", reject_path=reject_path)


def read_daily(spark: SparkSession, name: str) -> DataFrame:
    """The store's daily bars, as its view defines them now."""
    return spark.table(f"{name}.ohlcv")
