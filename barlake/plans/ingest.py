"""The batch ingest job for one run: plan, answers, archive, validate, load.

Steps, in order: ensure the bar table exists; plan the run's requests from
its job spec; take the run's answers (recorded answers, or live ones from
:func:`barlake.sources.rest.fetch_responses`); archive every answer with its
outcome; read the run back from the archive; validate answers and records;
if anything is rejected write nothing, otherwise append the unseen keys with
fresh ids; report the load audit.

Answers are archived once and the load reads the archive, so the price
service is never called twice for one run, however often Spark re-evaluates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.plans.load import LoadReport, load_bars
from barlake.sources import archive, bar_table, jobs


@dataclass
class IngestResult:
    """Outcome of one run: its planned requests and the load report."""

    run_id: int
    requests: int
    report: LoadReport


def ingest_run(spark: SparkSession, specs: DataFrame, runs: DataFrame, answers: DataFrame, table: str,
               archive_path: str, run_id: int, base: str | None = None) -> IngestResult:
    """Run the whole batch job for run ``run_id``; any reject loads nothing. ``base``: see ``load_bars``."""
    bar_table.ensure_bar_table(spark, table)
    run = runs.where(F.col("run_id") == F.lit(run_id))
    planned = jobs.request_plan(specs, run).count()
    batch = answers.where(F.col("run_id") == F.lit(run_id))
    archive.archive_responses(batch, archive_path)
    archived = archive.read_archive(spark, archive_path).where(F.col("run_id") == F.lit(run_id))
    report = load_bars(spark, archived.drop("status"), table, all_or_nothing=True, base=base)
    return IngestResult(run_id, planned, report)
