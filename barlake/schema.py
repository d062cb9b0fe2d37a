"""Schemas and key columns of the bar store and its inputs.

A *bar* is the prices and volume of one ticker over one minute or one hour.
The stored bar table is unique on ``(ticker, timestamp)``; the timestamp is a
wall-clock time without zone, and ``day`` is its calendar date.
"""

from __future__ import annotations

from pyspark.sql import types as T

#: Key of the stored bar table. Tickers compare exactly (case and spaces matter).
BAR_KEY = ["ticker", "timestamp"]

#: Value columns of a bar, in stored order.
BAR_VALUES = ["open", "high", "low", "close", "volume", "ext_hours"]

#: The numbers among them, which every valid record has.
PRICE_VALUES = ["open", "high", "low", "close", "volume"]

#: Columns of the stored bar table, in order (without the ``day`` partition column).
BAR_COLUMNS = ["id", "ticker", "timestamp", "open", "high", "low", "close", "volume", "ext_hours"]

#: Columns of the daily roll-up, in published order: close follows open and the
#: extremes are named ``max`` and ``min``.
DAILY_COLUMNS = ["ticker", "day", "open", "close", "max", "min", "volume"]

BAR_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("ticker", T.StringType(), False),
        T.StructField("timestamp", T.TimestampNTZType(), False),
        T.StructField("open", T.DoubleType(), False),
        T.StructField("high", T.DoubleType(), False),
        T.StructField("low", T.DoubleType(), False),
        T.StructField("close", T.DoubleType(), False),
        T.StructField("volume", T.DoubleType(), False),
        T.StructField("ext_hours", T.BooleanType(), True),
    ]
)

#: DDL of the stored bar table; ``day`` is the partition column.
BAR_TABLE_DDL = (
    "id BIGINT NOT NULL, ticker STRING NOT NULL, timestamp TIMESTAMP_NTZ NOT NULL, "
    "open DOUBLE NOT NULL, high DOUBLE NOT NULL, low DOUBLE NOT NULL, "
    "close DOUBLE NOT NULL, volume DOUBLE NOT NULL, ext_hours BOOLEAN, day DATE"
)

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType(), False),
        T.StructField("day", T.DateType(), False),
        T.StructField("open", T.DoubleType(), True),
        T.StructField("close", T.DoubleType(), True),
        T.StructField("max", T.DoubleType(), True),
        T.StructField("min", T.DoubleType(), True),
        T.StructField("volume", T.DoubleType(), True),
    ]
)

#: One logged HTTP call to the price service, raw as received.
RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType(), True),
        T.StructField("run_id", T.LongType(), True),
        T.StructField("request_seq", T.IntegerType(), True),
        T.StructField("symbols", T.StringType(), True),
        T.StructField("interval", T.StringType(), True),
        T.StructField("date_from", T.StringType(), True),
        T.StructField("date_to", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("transport_error", T.StringType(), True),
    ]
)

#: A rejected response (``pos`` and ``field`` null) or record (``code`` and ``detail`` null).
REJECT_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType(), True),
        T.StructField("run_id", T.LongType(), True),
        T.StructField("pos", T.IntegerType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("field", T.StringType(), True),
        T.StructField("code", T.StringType(), True),
        T.StructField("detail", T.StringType(), True),
    ]
)

#: A load report: rows before, records offered, rows inserted, rows after.
AUDIT_COLUMNS = ["rows_before", "offered", "inserted", "rows_after"]
