"""Learned and approximate jobs, checked against held-out labels and exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from barlake import queries as q
from barlake.operators import imputation
from barlake.sources import tables


def test_session_flag_model_on_held_out_fifth(spark, medium):
    bars = tables.stored_bars(spark, medium)
    labelled = bars.where(F.col("ext_hours").isNotNull())
    fold = F.pmod(F.xxhash64("id"), F.lit(5)) == 0
    model = imputation.fit_session_model(labelled.where(~fold))
    held_out = imputation.predict_session(labelled.where(fold), model)
    agree = held_out.agg(F.avg((F.col("ext_hours_pred") == F.col("ext_hours")).cast("double"))).first()[0]
    assert agree >= 0.99


def test_session_flag_predictions_follow_trading_hours(spark, medium):
    preds = q.ext_hours_imputation(spark, medium).join(tables.stored_bars(spark, medium), "id")
    minute = F.hour("timestamp") * 60 + F.minute("timestamp")
    outside = (minute < 570) | (minute > 959)
    assert preds.count() == tables.stored_bars(spark, medium).where(F.col("ext_hours").isNull()).count()
    share = preds.agg(F.avg((F.col("ext_hours_pred") == outside).cast("double"))).first()[0]
    assert share >= 0.99


def test_distinct_ticker_estimates_within_five_percent(spark, medium):
    est = {r.day: r.tickers_est for r in q.approx_distinct_tickers_daily(spark, medium).collect()}
    bars = tables.stored_bars(spark, medium)
    exact = {r.day: r.n for r in bars.groupBy(F.col("timestamp").cast("date").alias("day"))
             .agg(F.count_distinct("ticker").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_volume_quantiles_land_within_rank_tolerance(spark, medium):
    got = {r.ticker: r for r in q.approx_volume_quantiles(spark, medium).collect()}
    frame = tables.stored_bars(spark, medium).select("ticker", "volume").toPandas()
    for ticker, group in frame.groupby("ticker"):
        values = sorted(group["volume"], key=lambda v: (math.isnan(v), v))
        n = len(values)
        row = got[ticker]
        assert row.bars == n
        for q_, est in ((0.5, row.p50), (0.99, row.p99)):
            target = math.ceil(q_ * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est or (math.isnan(v) and math.isnan(est))]
            assert any(abs(rank - target) <= 0.01 * n + 1 for rank in ranks), (ticker, q_, est)
