"""Each analytic job equals its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from barlake import queries as q
from barlake.operators import analytics, daily, quality, select
from barlake.sources import jobs
from tests.frames import assert_same_rows, duck_rows, rows_of

CASES = [
    (q.daily_ohlcv, daily.DAILY_OHLCV_SQL, False),
    (q.daily_open, daily.DAILY_OPEN_SQL, False),
    (q.daily_close, daily.DAILY_CLOSE_SQL, False),
    (q.daily_extremes, daily.DAILY_EXTREMES_SQL, False),
    (q.join_daily_parts, daily.DAILY_FROM_PARTS_SQL, False),
    (q.sort_daily, daily.SORTED_DAILY_OHLCV_SQL, True),
    (q.bars_at_interval, daily.HOUR_BARS_SQL, False),
    (q.hourly_daily_ohlcv, daily.DAILY_OHLCV_SQL, False),
    (q.session_ohlcv, daily.SESSION_OHLCV_SQL, False),
    (q.daily_vwap, daily.DAILY_VWAP_SQL, False),
    (q.daily_bar_counts, daily.DAILY_BAR_COUNTS_SQL, False),
    (q.ticker_coverage, daily.TICKER_COVERAGE_SQL, False),
    (q.select_range, select.RANGE_BARS_SQL, False),
    (q.select_latest, select.LATEST_BARS_SQL, False),
    (q.range_daily_ohlcv, select.RANGE_DAILY_OHLCV_SQL, True),
    (q.latest_daily_ohlcv, select.LATEST_DAILY_OHLCV_SQL, False),
    (q.top_volume_tickers, analytics.TOP_VOLUME_TICKERS_SQL, False),
    (q.daily_returns, analytics.DAILY_RETURNS_SQL, False),
    (q.bar_day_gaps, analytics.BAR_DAY_GAPS_SQL, False),
    (q.stale_tickers, analytics.STALE_TICKERS_SQL, False),
    (q.ticker_case_variants, quality.TICKER_CASE_VARIANTS_SQL, False),
    (q.implausible_bars, quality.IMPLAUSIBLE_BARS_SQL, False),
    (q.request_plan, jobs.REQUEST_PLAN_SQL, False),
    (q.invalid_jobs, jobs.INVALID_JOBS_SQL, False),
    (q.unanswered_requests, jobs.UNANSWERED_REQUESTS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, medium, job, sql, ordered):
    assert_same_rows(rows_of(job(spark, medium)), duck_rows(medium, sql), ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, job, sql, ordered):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows folder in the test data")
    assert_same_rows(rows_of(job(spark, odd)), duck_rows(odd, sql), ordered=ordered)
