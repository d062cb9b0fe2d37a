"""Whether each job's latest run worked, and since when it has not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OK = "ok"


def run_results(runs: DataFrame, invalid: DataFrame, failed: DataFrame, unanswered: DataFrame) -> DataFrame:
    """``runs`` with ``outcome``: ``invalid_job``, ``rejected``, ``unanswered`` or ``ok``, the first that applies.

    The other tables name runs in ``run_id``: those that could not be planned,
    those whose load is rejected, and those with requests left unanswered.
    """
    marked = runs.select("job_id", "run_id", "started_at")
    for name, listed in (("invalid_job", invalid), ("rejected", failed), ("unanswered", unanswered)):
        marked = marked.join(listed.select("run_id", F.lit(name).alias(name)).distinct(), "run_id", "left")
    return marked.select("job_id", "run_id", "started_at", F.coalesce("invalid_job", "rejected", "unanswered", F.lit(OK)).alias("outcome"))


def job_status(results: DataFrame) -> DataFrame:
    """One row per job: runs, failures, the latest outcome, the last good run and the failures since.

    ``results`` come from :func:`run_results` and are read twice, so they should
    be stored. Both passes merge map-side: a job with very many runs sends one row per task.
    """
    at = F.struct("started_at", "run_id")
    jobs = results.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("outcome") != OK).alias("failed"),
        F.max_by("outcome", at).alias("last_outcome"), F.max(F.when(F.col("outcome") == OK, at)).alias("last_ok"))
    later = F.col("last_ok").isNull() | (at > F.col("last_ok"))
    since = results.where(F.col("outcome") != OK).join(jobs.select("job_id", "last_ok"), "job_id").where(later).groupBy("job_id").agg(
        F.count(F.lit(1)).alias("failures_in_row"), F.min("started_at").alias("failing_since"))
    return jobs.join(since, "job_id", "left").select(
        "job_id", "runs", "failed", "last_outcome", F.col("last_ok.started_at").alias("last_ok_at"),
        F.coalesce("failures_in_row", F.lit(0)).alias("failures_in_row"), "failing_since")
