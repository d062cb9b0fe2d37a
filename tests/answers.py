"""Builders for small answer logs used by the tests; every value they produce is made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from barlake.schema import RESPONSE_SCHEMA

T0 = dt.datetime(2026, 3, 25, 0, 0, tzinfo=dt.timezone.utc)


def record(ticker, date, open_, high, low, close, volume, ext):
    return {"ticker": ticker, "date": date, "data": {
        "open": open_, "high": high, "low": low, "close": close, "volume": volume, "is_extended_hours": ext}}


def good_body(records) -> str:
    return json.dumps({"meta": {}, "data": records})


def log_rows(bodies, run_id=1, start=T0, errors=None):
    """One log row per body, fetched a second apart; ``errors`` maps index -> transport error."""
    errors = errors or {}
    rows = []
    for i, body in enumerate(bodies):
        rows.append((1000 + i, run_id, i, "AAA", "minute", "2026-03-20", "2026-03-22",
                     start + dt.timedelta(seconds=i), 200, body, errors.get(i)))
    return rows


def log_frame(spark, rows):
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)
