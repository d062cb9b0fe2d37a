"""Indicators and trading rules that follow a ticker day by day.

Each value depends on the one before, which no window function can express,
so a ticker's days are handled together in one pandas call. They are daily
rows, at most one per calendar date, however many bars the ticker has.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame

from barlake.operators.watchlists import priced_days

#: Days over which gains and losses are smoothed.
_RSI_DAYS = 14

_INDICATORS = ("ticker string, day date, close double, ema_12 double, ema_26 double, macd double, macd_signal double, "
               "rsi_14 double")
_TRADES = "ticker string, buy_day date, buy_price double, sell_day date, sell_price double, ret double"


def _average(series: pd.Series, days: int) -> pd.Series:
    """Exponential moving average that starts as the first value."""
    return series.ewm(span=days, adjust=False).mean()


def _smoothed(moves: pd.Series) -> pd.Series:
    """Moves smoothed from their plain mean over the first days on; ``moves`` starts with the day that has none."""
    later = moves.iloc[_RSI_DAYS:].copy()
    if len(later):
        later.iloc[0] = moves.iloc[1:_RSI_DAYS + 1].mean()
    return later.ewm(alpha=1 / _RSI_DAYS, adjust=False).mean().reindex(moves.index)


def _indicators(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day", ignore_index=True)
    close, change = days["close"], days["close"].diff()
    short, long = _average(close, 12), _average(close, 26)
    gain, loss = _smoothed(change.clip(lower=0)), _smoothed(-change.clip(upper=0))
    moved = (gain + loss).where(gain + loss > 0)
    return days.assign(ema_12=short, ema_26=long, macd=short - long, macd_signal=_average(short - long, 9), rsi_14=100 * gain / moved)


def daily_indicators(daily: DataFrame) -> DataFrame:
    """Moving averages over 12 and 26 days, MACD with its signal, and RSI over 14 days for each ticker-day.

    Only closes that are finite numbers above 0 count, and gaps are not
    filled. ``rsi_14`` is null on a ticker's first 14 days and while its close
    has never moved. Later days never change earlier rows.
    """
    return priced_days(daily).groupBy("ticker").applyInPandas(_indicators, _INDICATORS)


def _breakouts(lookback: int, stop: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def trade(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        ceilings = days["close"].rolling(lookback).max().shift(1)  # no number, so never passed, on the first days
        trades, holding, peak = [], False, 0.0
        for day, close, ceiling in zip(days["day"], days["close"], ceilings):
            if holding and close < stop * peak:
                trades[-1][2:] = [day, close, close / trades[-1][1] - 1]
                holding = False
            elif holding:
                peak = max(peak, close)
            elif close > ceiling:
                trades.append([day, close, None, None, None])
                holding, peak = True, close
        found = pd.DataFrame(trades, columns=["buy_day", "buy_price", "sell_day", "sell_price", "ret"])
        found.insert(0, "ticker", days["ticker"].iloc[0])
        return found
    return trade


def breakout_trades(daily: DataFrame, lookback: int = 5, stop: float = 0.95) -> DataFrame:
    """The trades of a breakout rule with a trailing stop over each ticker's history.

    Buys at a close above those of the ``lookback`` days before it, and sells at the
    first later close below ``stop`` times the highest close since. The sale is
    null for a trade still open at the end. Only closes that are finite numbers above 0 count.
    """
    return priced_days(daily).groupBy("ticker").applyInPandas(_breakouts(lookback, stop), _TRADES)
