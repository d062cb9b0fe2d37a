"""Replay of recorded runs in start order, each an all-or-nothing load.

Run after run, each loadable batch inserts exactly the keys that are neither
stored nor taken by an earlier run or an earlier record of its own batch, and
whether a batch loads depends only on the batch (any reject, or no records,
loads nothing). So the whole ordered replay is one set-based job: keep the
records of loadable runs, order them by (run start, run id, fetch time,
answer id, position), keep each key's first record, and drop stored keys.
No driver loop over runs is needed, however many runs there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.operators import keys, responses
from barlake.operators.running import running_total_before
from barlake.plans.load import EMPTY, LOADED, REJECTED, candidates_from, parsed_once

BAR_OUT = ["ticker", "timestamp", "open", "high", "low", "close", "volume", "ext_hours"]


def run_outcomes(runs: DataFrame, batch: DataFrame) -> DataFrame:
    """Per run: ``status`` (loaded, empty or rejected) and ``records`` in its staged ``batch``."""
    per_run = responses.summary_from(batch).groupBy("run_id").agg(
        F.sum("records").alias("records"),
        F.count_if(F.col("reason").isNotNull()).alias("bad_responses"),
        F.sum("bad_records").alias("bad_records"),
    )
    joined = runs.select("run_id", "started_at").join(per_run, "run_id", "left")
    status = (
        F.when((F.coalesce("bad_responses", F.lit(0)) > 0) | (F.coalesce("bad_records", F.lit(0)) > 0),
               F.lit(REJECTED))
        .when(F.coalesce("records", F.lit(0)) == 0, F.lit(EMPTY))
        .otherwise(F.lit(LOADED))
    )
    return joined.select("run_id", "started_at", status.alias("status"),
                         F.coalesce("records", F.lit(0)).cast("long").alias("records"))


def replay_all_runs(runs: DataFrame, log: DataFrame, stored: DataFrame) -> DataFrame:
    """Bars each run inserts when all runs are replayed in start order: ``run_id`` and the bar's values."""
    batch = parsed_once(log)
    return _inserted(batch, run_outcomes(runs, batch), stored)


def _inserted(batch: DataFrame, outcomes: DataFrame, stored: DataFrame) -> DataFrame:
    loadable = outcomes.where(F.col("status") == LOADED).select("run_id", "started_at")
    cands = candidates_from(batch).join(loadable, "run_id")
    cands = cands.withColumn("replay_order", F.struct("started_at", "run_id", "fetched_at", "response_id", "pos"))
    first = keys.dedupe_bars(cands, order="replay_order", carry=["run_id"])
    return keys.new_bars(first, stored, keys.day_list(candidates_from(batch))).select("run_id", *BAR_OUT)


def run_audits(runs: DataFrame, log: DataFrame, stored: DataFrame, stored_rows: int) -> DataFrame:
    """The load report of every run during the ordered replay.

    ``rows_before`` is ``stored_rows`` plus the rows inserted by earlier
    runs; ``offered`` counts the batch's records (0 unless loaded).
    """
    batch = parsed_once(log)
    outcomes = run_outcomes(runs, batch)
    inserted = _inserted(batch, outcomes, stored).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("inserted")
    )
    per_run = outcomes.join(inserted, "run_id", "left").select(
        "run_id", "started_at", "status",
        F.when(F.col("status") == LOADED, F.col("records")).otherwise(F.lit(0)).cast("long").alias("offered"),
        F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted"),
        F.to_date("started_at").alias("start_day"),
    )
    with_before = running_total_before(per_run, "inserted", ["started_at", "run_id"], "start_day")
    return with_before.select(
        "run_id", "status", (F.lit(int(stored_rows)) + F.col("before")).cast("long").alias("rows_before"),
        "offered", "inserted",
        (F.lit(int(stored_rows)) + F.col("before") + F.col("inserted")).cast("long").alias("rows_after"),
    )
