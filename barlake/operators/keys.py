"""Key handling for loads: first-arrival deduplication, anti-join, ids, and key reports.

The stored table is unique on ``(ticker, timestamp)`` and the first write
wins: a record whose key is already stored is dropped even if its prices
differ, and within a batch the earliest record of a key wins.

Every operator here shuffles on the full key ``(ticker, timestamp)``, which
cannot be skewed by a hot ticker: each key holds at most one bar per source
record. Where a report must first drop copies of log rows, it hash-partitions
on the key once and does both the copy removal and the report on that
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.calendar import bar_day, near_dates
from barlake.functions.text import canonical_ticker
from barlake.schema import BAR_KEY, BAR_VALUES

#: Columns of a deduplicated candidate: the bar plus the record that supplied it.
CANDIDATE_COLUMNS = ["ticker", "timestamp", *BAR_VALUES, "response_id", "pos"]


def dedupe_bars(candidates: DataFrame, order: str = "arrival", carry: list[str] | None = None) -> DataFrame:
    """Keep the first arrival of each ``(ticker, timestamp)``.

    ``order`` names a sortable column (default: ``arrival``); copies of the
    same record have equal order values and identical contents, so they
    collapse too. ``min_by`` merges map-side, so only one row per key and map
    task is shuffled.
    """
    carry = carry if carry is not None else ["response_id", "pos"]
    payload = F.struct(*BAR_VALUES, *carry)
    winners = candidates.groupBy(*BAR_KEY).agg(F.min_by(payload, F.col(order)).alias("w"))
    return winners.select(*BAR_KEY, *[F.col(f"w.{c}").alias(c) for c in [*BAR_VALUES, *carry]])


def batch_days(candidates: DataFrame) -> DataFrame:
    """Distinct calendar days of the candidates' bar times (column ``day``)."""
    return candidates.select(bar_day(F.col("timestamp")).alias("day")).distinct()


def day_list(candidates: DataFrame) -> list:
    """The distinct calendar days of the candidates, for filters that reach the scan of the stored table.

    One value per calendar date comes to the driver, however many bars there are.
    """
    return [row["day"] for row in batch_days(candidates).collect()]


def on_days(stored: DataFrame, days: DataFrame | list) -> DataFrame:
    """Stored rows whose calendar day is among ``days``, filtered before any shuffle.

    A list of dates becomes a partition filter, or bounds on ``timestamp`` that
    let a scan skip row groups; these may let in a few dates between the days.
    As a DataFrame, ``days`` holds one row per calendar date, so its size is bounded by the
    calendar (a few thousand rows for decades of bars), not by the data; it
    is broadcast. On a table partitioned by ``day`` the broadcast semi-join
    also prunes partitions at run time.
    """
    if isinstance(days, list):
        return stored.where(F.col("day").isin(days) if "day" in stored.columns else near_dates(F.col("timestamp"), days))
    if "day" in stored.columns:
        return stored.join(F.broadcast(days), "day", "left_semi")
    keyed = stored.withColumn("_day", bar_day(F.col("timestamp")))
    return keyed.join(F.broadcast(days.withColumnRenamed("day", "_day")), "_day", "left_semi").drop("_day")


def stored_keys(stored: DataFrame, days=None) -> DataFrame:
    """The key columns of the stored table, optionally only of the given days.

    The day list prunes partitions or row groups, so a load reads only the keys around the days it touches.
    """
    return (stored if days is None else on_days(stored, list(days))).select(*BAR_KEY)


def new_bars(candidates: DataFrame, stored: DataFrame, days=None) -> DataFrame:
    """Candidates whose ``(ticker, timestamp)`` is not stored yet, whatever the stored values.

    ``days`` (a list of dates) prunes the stored side statically; without it
    the stored side is cut to the candidates' days by :func:`on_days`.
    """
    if days is None:
        return candidates.join(stored_keys(on_days(stored, batch_days(candidates))), BAR_KEY, "left_anti")
    return candidates.join(stored_keys(stored, days), BAR_KEY, "left_anti")


def assign_ids(bars: DataFrame, max_id: int) -> DataFrame:
    """Give each row a distinct 64-bit id above ``max_id``.

    Uses ``monotonically_increasing_id`` (partition index in the upper bits,
    position in the partition in the lower bits), so no rows move and no
    single task numbers the whole batch. Ids are unique and above every stored
    id but not consecutive.
    """
    return bars.withColumn("id", F.lit(int(max_id) + 1) + F.monotonically_increasing_id())


def number_consecutively(frame: DataFrame, first_id: int) -> DataFrame:
    """Add ``id``: consecutive numbers from ``first_id`` over a frame with stable partitions.

    ``frame`` must be a scan of written files (its partitions and their row
    order are the same on every evaluation). Each row's id is its place in its
    partition plus the number of rows in earlier partitions, which comes from
    a small table of one row per partition. No data row moves.
    """
    tagged = frame.withColumn("_part", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id())
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).select(
        "_part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + F.lit(int(first_id))).alias("_start"))
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return tagged.join(F.broadcast(starts), "_part").withColumn("id", F.col("_start") + position).drop("_part", "_mono", "_start")


def _one_per_record(records: DataFrame) -> DataFrame:
    """Drop copies of log rows, keeping records hash-partitioned on the bar key."""
    return records.repartition(*BAR_KEY).dropDuplicates([*BAR_KEY, "response_id", "pos"])


def batch_key_conflicts(candidates: DataFrame) -> DataFrame:
    """Keys that several valid records share: record count, distinct versions, winner.

    ``versions`` counts distinct (open, high, low, close, volume, ext_hours)
    tuples, NaN equal to NaN and null equal to null; the winner is the
    earliest record by ``arrival``.
    """
    records = _one_per_record(candidates)
    grouped = records.groupBy(*BAR_KEY).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(F.struct(*BAR_VALUES)).alias("versions"),
        F.min_by(F.struct("response_id", "pos"), F.col("arrival")).alias("w"),
    )
    return grouped.where(F.col("records") >= 2).select(
        *BAR_KEY, "records", "versions",
        F.col("w.response_id").alias("winner_response_id"), F.col("w.pos").alias("winner_pos"),
    )


def interval_collisions(candidates: DataFrame) -> DataFrame:
    """Keys receiving both minute and hour records (by the request's exact ``interval``)."""
    records = _one_per_record(candidates)
    grouped = records.groupBy(*BAR_KEY).agg(
        F.count_if(F.col("interval") == "minute").alias("minute_records"),
        F.count_if(F.col("interval") == "hour").alias("hour_records"),
    )
    return grouped.where((F.col("minute_records") > 0) & (F.col("hour_records") > 0))


def conflicting_revisions(candidates: DataFrame, stored: DataFrame, days: list | None = None) -> DataFrame:
    """Valid records whose key is stored with any differing value, and which fields differ.

    Doubles compare exactly with NaN equal to NaN; null equals null and
    differs from a boolean. ``changed`` lists fields in the order open, high,
    low, close, volume, ext_hours. ``days`` lists the candidates' days, if known.
    """
    records = _one_per_record(candidates).alias("r")
    kept = on_days(stored, batch_days(candidates) if days is None else days).select(
        *BAR_KEY, *[F.col(c).alias(f"s_{c}") for c in BAR_VALUES]
    )
    joined = records.join(kept, BAR_KEY)
    changed = F.array_compact(F.array(
        *[F.when(~F.col(c).eqNullSafe(F.col(f"s_{c}")), F.lit(c)) for c in BAR_VALUES]
    ))
    return joined.select("response_id", "pos", *BAR_KEY, changed.alias("changed")).where(F.size("changed") > 0)


def _date_bound(text):
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text.try_cast("date"))


def off_request_bars(candidates: DataFrame) -> DataFrame:
    """Valid records that do not match their request: another ticker, or outside the window.

    ``wrong_ticker``: ticker and requested symbol differ after trimming white
    space and upper-casing (a null symbol differs). ``outside_window``: the
    bar's date is before ``date_from`` or after ``date_to``; a null or
    unreadable bound is open.
    """
    day = bar_day(F.col("timestamp"))
    wrong = F.coalesce(canonical_ticker(F.col("ticker")) != canonical_ticker(F.col("symbols")), F.lit(True))
    outside = F.coalesce(day < _date_bound(F.col("date_from")), F.lit(False)) | F.coalesce(
        day > _date_bound(F.col("date_to")), F.lit(False)
    )
    flagged = candidates.select(
        "response_id", "pos", "symbols", *BAR_KEY, wrong.alias("wrong_ticker"), outside.alias("outside_window")
    )
    return flagged.where(F.col("wrong_ticker") | F.col("outside_window")).dropDuplicates(["response_id", "pos"])


def affected_ticker_days(new: DataFrame, stored: DataFrame, days: list | None = None) -> DataFrame:
    """Ticker-days a load would change: new bar count and whether the day already had bars.

    ``days`` lists days that hold all new bars, if known.
    """
    touched = new.groupBy("ticker", bar_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("new_bars")
    )
    had = on_days(stored, touched.select("day").distinct() if days is None else days).select("ticker", bar_day(F.col("timestamp")).alias("day")).distinct()
    had = had.withColumn("had_bars", F.lit(True))
    joined = touched.join(had, ["ticker", "day"], "left")
    return joined.select("ticker", "day", "new_bars", F.coalesce(F.col("had_bars"), F.lit(False)).alias("had_bars"))
