"""What the service said about a bar over time, and how that compares with what is stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.calendar import bar_day
from barlake.operators.keys import dedupe_bars
from barlake.schema import BAR_KEY, BAR_VALUES, PRICE_VALUES

#: Bars are told apart by the interval they were asked for: a minute and an hour bar can share a time.
SERIES = ["interval", *BAR_KEY]


def bar_history(candidates: DataFrame) -> DataFrame:
    """Every version of every bar with the time span in which it was the latest known.

    ``candidates`` are valid records with ``arrival`` and ``interval``. A record
    opens a version when any value differs from the record just before it (NaN
    equals NaN, null equals null), so a value that returns is a new version.
    ``known_to`` is null for the current one. A copy of a log row follows the
    row it copies with the same values and therefore changes nothing. Windows
    hold the records of one bar, never those of a whole ticker.
    """
    arrivals = Window.partitionBy(*SERIES).orderBy("arrival")
    values = F.struct(*BAR_VALUES)
    changed = candidates.withColumn("same", F.lag(values).over(arrivals).eqNullSafe(values)).where(~F.col("same"))
    return changed.select(
        *SERIES, F.row_number().over(arrivals).alias("version"), *BAR_VALUES, "response_id",
        F.col("fetched_at").alias("known_from"), F.lead("fetched_at").over(arrivals).alias("known_to"))


def revisions(stored: DataFrame, received: DataFrame) -> DataFrame:
    """Stored bars that the service has since corrected: ``id``, values ``held`` and ``latest``, and ``revised_by``.

    ``received`` are valid records with ``arrival`` and the ``interval`` of their
    request. A bar belongs to the minute or hour records of its key if one of
    them has its values; where both do, it can't be told which to follow, and
    the bar is left out. ``revised_by`` is the answer with the latest values.
    Answers hold many more records than their files let Spark expect, so the join
    asks for a merge join: a broadcast would pass them through the driver.
    """
    held = stored.select("id", *BAR_KEY, F.struct(*PRICE_VALUES).alias("held"))
    sent = received.where(F.col("interval").isin("minute", "hour")).select(
        *BAR_KEY, "interval", "arrival", F.struct(F.struct(*PRICE_VALUES).alias("values"), "response_id").alias("sent"))
    series = sent.hint("merge").join(held, BAR_KEY).groupBy("id", "interval").agg(
        F.first("held").alias("held"), F.max_by("sent", "arrival").alias("last"),
        F.bool_or(F.col("sent.values").eqNullSafe(F.col("held"))).alias("known"))
    single = series.where("known").groupBy("id").agg(
        F.count(F.lit(1)).alias("series"), F.first("held").alias("held"), F.first("last").alias("last"))
    changed = (F.col("series") == 1) & ~F.col("last.values").eqNullSafe(F.col("held"))
    return single.where(changed).select("id", "held", F.col("last.values").alias("latest"), F.col("last.response_id").alias("revised_by"))


def first_received(archived: DataFrame, logged: DataFrame) -> DataFrame:
    """The bars that the archive and then the log would give an empty table: first record of each key.

    ``archived`` are valid records with ``modified_at``, ``path`` and ``pos``,
    ``logged`` valid records with ``fetched_at``, ``response_id`` and ``pos``.
    """
    def placed(records: DataFrame, source: int, time: str, path, number) -> DataFrame:
        order = F.struct(F.lit(source).alias("source"), F.col(time).alias("time"), path.cast("string").alias("path"),
                         number.cast("long").alias("number"), F.col("pos").cast("int").alias("pos"))
        return records.select(*BAR_KEY, *BAR_VALUES, order.alias("arrival"))

    older = placed(archived, 0, "modified_at", F.col("path"), F.lit(0))
    newer = placed(logged, 1, "fetched_at", F.lit(""), F.col("response_id"))
    return dedupe_bars(older.unionByName(newer), carry=[])


def compare_with_stored(rebuilt: DataFrame, stored: DataFrame) -> DataFrame:
    """Per ticker-day: bars that are the same, changed, only stored, or only received.

    Both sides meet on the full key, so a hot ticker is spread over all tasks,
    and reach the ticker-day as counts.
    """
    old = stored.select(*BAR_KEY, F.struct(*BAR_VALUES).alias("kept"))
    new = rebuilt.select(*BAR_KEY, F.struct(*BAR_VALUES).alias("received"))
    both = F.col("kept").isNotNull() & F.col("received").isNotNull()
    equal = F.col("kept").eqNullSafe(F.col("received"))
    return old.join(new, BAR_KEY, "full").groupBy("ticker", bar_day(F.col("timestamp")).alias("day")).agg(
        F.count_if(both & equal).alias("same"), F.count_if(both & ~equal).alias("changed"),
        F.count_if(F.col("received").isNull()).alias("only_stored"), F.count_if(F.col("kept").isNull()).alias("only_received"))
