"""Read the Parquet tables of a bar store folder.

A folder holds one Parquet file (or folder) per table, named ``<table>.parquet``:
``job_specs``, ``job_runs``, ``api_responses``, ``archive_files`` and
``intraday_prices``. Reads are lazy; Catalyst prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

JOB_SPECS = "job_specs"
JOB_RUNS = "job_runs"
API_RESPONSES = "api_responses"
ARCHIVE_FILES = "archive_files"
INTRADAY_PRICES = "intraday_prices"


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def stored_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored bar table ``intraday_prices``."""
    return read_table(spark, base_dir, INTRADAY_PRICES)


def api_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log of answers from the price service, raw as received."""
    return read_table(spark, base_dir, API_RESPONSES)


def job_specs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetch job specifications."""
    return read_table(spark, base_dir, JOB_SPECS)


def job_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Executions of fetch jobs."""
    return read_table(spark, base_dir, JOB_RUNS)


def archive_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved answers of an older file archive: path, file time and content."""
    return read_table(spark, base_dir, ARCHIVE_FILES)
