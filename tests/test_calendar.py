"""Calendar expressions against day-by-day Python counts."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from barlake.functions.calendar import hour_start, utc_text, weekdays_between
from barlake.session import scoped_conf


def test_weekdays_between_matches_counting_each_day(spark):
    rng = random.Random(7)
    pairs = [(dt.date(2024, 1, 5), dt.date(2024, 1, 8)), (dt.date(2024, 1, 8), dt.date(2024, 1, 8)),
             (dt.date(1969, 12, 26), dt.date(1970, 1, 9)), (dt.date(2004, 1, 1), dt.date(2025, 12, 31))]
    for _ in range(300):
        start = dt.date(1960, 1, 1) + dt.timedelta(days=rng.randrange(30000))
        pairs.append((start, start + dt.timedelta(days=rng.randrange(40))))
    frame = spark.createDataFrame(pairs, "a date, b date")
    got = [r.n for r in frame.select(weekdays_between(F.col("a"), F.col("b")).alias("n")).collect()]
    expected = [sum((a + dt.timedelta(days=k)).weekday() < 5 for k in range(1, (b - a).days)) for a, b in pairs]
    assert got == expected


def test_hour_start_ignores_daylight_saving_gaps(spark):
    with scoped_conf(spark, spark__sql__session__timeZone="America/New_York"):
        ts = spark.createDataFrame([(dt.datetime(2025, 3, 9, 2, 30),)], "ts timestamp_ntz")
        assert ts.select(hour_start(F.col("ts"))).first()[0] == dt.datetime(2025, 3, 9, 2, 0)


def test_utc_text_does_not_depend_on_the_session_zone(spark):
    instant = dt.datetime(2025, 1, 3, 0, 2, 12, tzinfo=dt.timezone.utc)
    with scoped_conf(spark, spark__sql__session__timeZone="Asia/Tokyo"):
        frame = spark.createDataFrame([(instant,)], "t timestamp")
        assert frame.select(utc_text(F.col("t"), "yyyy-MM-dd_HH-mm-ss")).first()[0] == "2025-01-03_00-02-12"
