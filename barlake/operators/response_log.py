"""Reports on the log of answers: batches, repeats, empty answers, rejects.

Most reports work on :func:`barlake.operators.responses.response_summary`,
one narrow row per distinct answer, so bodies are parsed once, map-side, and
never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.calendar import utc_text
from barlake.operators.responses import RECORD_REASONS, REQUEST_PARAMS, parse_responses, response_summary
from barlake.operators.running import running_total_before


def combine_batches(responses: DataFrame) -> DataFrame:
    """Each run's answers as one ordered batch, repeated requests kept.

    ``batch_pos`` is the 0-based rank of the answer within its run by
    ``fetched_at``, then ``response_id``. Ranks are running counts over
    narrow rows (run, time, id), computed per minute of fetch time and then
    offset by the earlier minutes of the run, so even a run holding a large
    share of all answers is ranked by many tasks. Bodies only move once, to
    drop copies, and meet their rank in a join on the same partitioning.
    """
    narrow = responses.select("run_id", "fetched_at", "response_id").distinct().select(
        "run_id", "fetched_at", "response_id", F.date_trunc("minute", "fetched_at").alias("minute"),
        F.lit(1).alias("one"),
    )
    ranks = running_total_before(narrow, "one", ["fetched_at", "response_id"], "minute", ["run_id"]).select(
        "response_id", F.col("before").cast("int").alias("batch_pos")
    )
    wide = responses.select("response_id", "run_id", "request_seq", "body", "transport_error").dropDuplicates(
        ["response_id"]
    )
    return wide.join(ranks, "response_id").select(
        "response_id", "run_id", "request_seq", "batch_pos", "body", "transport_error"
    )


def empty_responses(responses: DataFrame) -> DataFrame:
    """Well-formed answers whose ``data`` array is empty, with their logged request."""
    parsed = parse_responses(responses)
    empty = parsed.where(F.col("reason").isNull() & (F.col("elements") == 0))
    return empty.select("response_id", "run_id", "request_seq", *REQUEST_PARAMS).dropDuplicates(["response_id"])


def duplicate_responses(responses: DataFrame) -> DataFrame:
    """Requests answered more than once, and how those answers ended.

    Per ``(run_id, request_seq)`` with two or more distinct answers: their
    count, how many pass, distinct non-null bodies, and whether the latest
    (by ``fetched_at``, then ``response_id``) passes.
    """
    parsed = parse_responses(responses).select(
        "response_id", "run_id", "request_seq", "fetched_at",
        F.col("reason").isNull().alias("ok"), F.sha2(F.col("body"), 256).alias("body_hash"),
    ).dropDuplicates(["response_id"])
    grouped = parsed.groupBy("run_id", "request_seq").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if("ok").alias("ok"),
        F.count_distinct("body_hash").alias("distinct_bodies"),
        F.max_by("ok", F.struct("fetched_at", "response_id")).alias("last_ok"),
    )
    return grouped.where(F.col("responses") >= 2)


def archive_name(fetched_at) -> F.Column:
    """Per-second archive file name of an answer: ``data_<UTC time>.json``."""
    return F.concat(F.lit("data_"), utc_text(fetched_at, "yyyy-MM-dd_HH-mm-ss"), F.lit(".json"))


def archive_name_collisions(responses: DataFrame) -> DataFrame:
    """Names a per-second archive would give to several passing answers; the last write is kept."""
    ok = response_summary(responses).where(F.col("reason").isNull())
    named = ok.select("response_id", "fetched_at", archive_name(F.col("fetched_at")).alias("name"))
    grouped = named.groupBy("name").agg(
        F.count(F.lit(1)).alias("responses"),
        F.max_by("response_id", F.struct("fetched_at", "response_id")).alias("kept"),
    )
    return grouped.where(F.col("responses") >= 2)


def reject_summary(responses: DataFrame) -> DataFrame:
    """Rejected answers and records per run and reason."""
    summary = response_summary(responses)
    per_response = summary.where(F.col("reason").isNotNull()).select("run_id", "reason", F.lit(1).alias("n"))
    per_record = summary.select(
        "run_id",
        F.explode(F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).alias("n")) for r in RECORD_REASONS])).alias(
            "r"
        ),
    ).select("run_id", "r.reason", "r.n")
    rejects = per_response.unionByName(per_record).groupBy("run_id", "reason").agg(
        F.sum("n").cast("long").alias("rejects")
    )
    return rejects.where(F.col("rejects") > 0)


def failed_runs(responses: DataFrame) -> DataFrame:
    """Runs whose all-or-nothing load fails: answers, bad answers and bad records."""
    per_run = response_summary(responses).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("reason").isNotNull()).alias("bad_responses"),
        F.sum("bad_records").cast("long").alias("bad_records"),
    )
    return per_run.where((F.col("bad_responses") > 0) | (F.col("bad_records") > 0))


def fetch_lag(candidates: DataFrame) -> DataFrame:
    """Per answer with valid bars: fetch day (UTC), newest and oldest bar day, and the lag in days.

    ``lag_days`` is the fetch day minus the newest bar day; ``latest`` jobs
    ask for the day four days back, so their lag is four or more.
    ``candidates`` are valid records with ``response_id``, ``run_id`` and
    ``fetched_at`` (see :func:`barlake.operators.responses.candidate_bars`).
    Copies of a log row carry the same bars and cannot change the result.
    """
    per_answer = candidates.groupBy("response_id").agg(
        F.first("run_id").alias("run_id"),
        F.first("fetched_at").alias("fetched_at"),
        F.max(F.col("timestamp").cast("date")).alias("newest_bar_day"),
        F.min(F.col("timestamp").cast("date")).alias("oldest_bar_day"),
    )
    fetched_day = utc_text(F.col("fetched_at"), "yyyy-MM-dd").cast("date")
    return per_answer.select(
        "response_id", "run_id", fetched_day.alias("fetched_day"), "newest_bar_day", "oldest_bar_day",
        F.datediff(fetched_day, F.col("newest_bar_day")).alias("lag_days"),
    )
