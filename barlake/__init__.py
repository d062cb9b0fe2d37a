"""Intraday price bars on Spark: ingest logged price-service answers, load them
first-write-wins into a bar table, and roll them up into daily OHLCV bars."""

__version__ = "0.1.0"
