"""Corrected copies of the bars, minute grids, indexes, indicators and trades, re-derived row by row in plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from barlake import queries as q
from barlake.operators import history, intervals, trading
from barlake.operators.responses import candidate_bars
from barlake.schema import BAR_COLUMNS, BAR_SCHEMA
from barlake.sources import tables
from tests.answers import good_body, log_frame, log_rows, record
from tests.frames import assert_same_rows, rows_of
from tests.test_new_reports import base, received, same, table

DAY = dt.date(2026, 3, 2)


def stored_bars(base):
    return [tuple(row[c] for c in BAR_COLUMNS) for row in table(base, tables.INTRADAY_PRICES)]


def records_by_series(base):
    """Minute and hour records of each (ticker, time): interval -> [(arrival, prices)]."""
    found = defaultdict(lambda: defaultdict(list))
    for arrival, interval, ticker, when, values in received(base):
        if interval in ("minute", "hour"):
            found[ticker, when][interval].append((arrival, values[:5]))
    return found


def revised(bar, series):
    mine = [records for records in series.values() if any(same(values, bar[3:8]) for _, values in records)]
    if len(mine) == 1:
        arrival, latest = max(mine[0], key=lambda r: r[0])
        if not same(latest, bar[3:8]):
            return (*bar[:3], *latest, bar[8], arrival[1])
    return (*bar, None)


def test_apply_revisions(spark, base):
    sent = records_by_series(base)
    expected = [revised(bar, sent.get(bar[1:3], {})) for bar in stored_bars(base)]
    found = q.apply_revisions(spark, base)
    assert_same_rows(rows_of(found), expected)
    again = history.revisions(found.drop("revised_by"), candidate_bars(tables.api_responses(spark, base), ["interval"]))
    assert again.isEmpty()


def expected_intervals(base):
    bars, sent = stored_bars(base), records_by_series(base)
    minute_days = {(b[1], b[2].date()) for b in bars if (b[2].minute, b[2].second, b[2].microsecond) != (0, 0, 0)}
    for bar in bars:
        asked = {name for name, records in sent.get(bar[1:3], {}).items() if any(same(values, bar[3:8]) for _, values in records)}
        if (bar[2].minute, bar[2].second, bar[2].microsecond) != (0, 0, 0):
            asked = {"minute"}
        by_day = "minute" if (bar[1], bar[2].date()) in minute_days else "hour"
        yield bar[0], asked.pop() if len(asked) == 1 else by_day, *bar[1:]


def test_split_by_interval(spark, base):
    assert_same_rows(rows_of(q.split_by_interval(spark, base)), list(expected_intervals(base)))


def least(values):
    numbers = [v for v in values if not math.isnan(v)]
    return min(numbers) if numbers else math.nan


def expected_grid(bars):
    """``bars`` are (id, ticker, timestamp, open, high, low, close, volume, ...)."""
    days = defaultdict(lambda: defaultdict(list))
    for bar in sorted(bars, key=lambda b: (b[2], b[0])):
        days[bar[1], bar[2].date()][bar[2].replace(second=0, microsecond=0)].append(bar)
    for (ticker, _), minutes in days.items():
        now = min(minutes)
        while now <= max(minutes):
            held = minutes.get(now)
            if held:
                highs, close = [b[4] for b in held], held[-1][6]
                high = math.nan if any(map(math.isnan, highs)) else max(highs)
                yield ticker, now, held[0][3], high, least([b[5] for b in held]), close, sum(b[7] for b in held), False
            else:
                yield ticker, now, close, close, close, close, 0.0, True
            now += dt.timedelta(minutes=1)


def test_minute_grid(spark, base):
    minute_bars = [(row[0], *row[2:]) for row in expected_intervals(base) if row[1] == "minute"]
    assert_same_rows(rows_of(q.minute_grid(spark, base)), list(expected_grid(minute_bars)))


def made_up_bars(spark, rows):
    """Stored bars out of (ticker, time, close), made up for a test."""
    start = dt.datetime.combine(DAY, dt.time())
    return spark.createDataFrame([(i, t, start + when, c, c, c, c, 1.0, None) for i, (t, when, c) in enumerate(rows)], BAR_SCHEMA)


def test_grid_of_odd_minutes(spark):
    at = dt.timedelta
    bars = made_up_bars(spark, [
        ("A", at(hours=23, minutes=57, seconds=59), 1.0), ("A", at(hours=23, minutes=57, seconds=1), 2.0), ("A", at(hours=23, minutes=59), 3.0),
        ("A", at(days=1), math.nan), ("A", at(days=1, minutes=2), 4.0), ("a", at(hours=1), 5.0)])
    found = rows_of(intervals.minute_grid(bars))
    assert len(found) == 7 and sum(row[-1] for row in found) == 2
    assert_same_rows(found, list(expected_grid(rows_of(bars))))
    assert intervals.minute_grid(bars.limit(0)).isEmpty()


def test_rules_that_tell_intervals_apart(spark):
    hour = dt.timedelta(hours=1)
    bars = made_up_bars(spark, [("A", 10 * hour, 1.0), ("A", 11 * hour, 2.0), ("A", 11.5 * hour, 2.0), ("B", 10 * hour, 1.0), ("B", 11 * hour, 1.0)])
    sent = spark.createDataFrame([("A", dt.datetime.combine(DAY, dt.time(10)), "hour", *[1.0] * 5), ("B", dt.datetime.combine(DAY, dt.time(10)), "minute", *[1.0] * 5),
                                  ("B", dt.datetime.combine(DAY, dt.time(11)), "Minute", *[1.0] * 5)],
                                 "ticker string, timestamp timestamp_ntz, interval string, open double, high double, low double, close double, volume double")
    found = {row.id: row.interval for row in intervals.with_interval(bars, sent).collect()}
    assert found == {0: "hour", 1: "minute", 2: "minute", 3: "minute", 4: "hour"}


def test_revisions_follow_the_records_that_hold_the_bar(spark):
    def sent(*closes):
        return good_body([record(t, "2026-03-02T10:00:00Z", 1, 1, 1, c, 1, None) for t, c in zip("AB", closes)])
    rows = log_rows([sent(1, 1), sent(2, 2), sent(3, 1)])
    answers = candidate_bars(log_frame(spark, [*rows, rows[0]]), ["interval"])
    bars = made_up_bars(spark, [("A", dt.timedelta(hours=10), 1.0), ("B", dt.timedelta(hours=10), 1.0), ("C", dt.timedelta(hours=10), 1.0)])
    assert [(r.id, r.held.close, r.latest.close, r.revised_by) for r in history.revisions(bars, answers).collect()] == [(0, 1.0, 3.0, rows[2][0])]


def closes_by_ticker(daily):
    found = defaultdict(dict)
    for row in daily.collect():
        if math.isfinite(row.close) and row.close > 0:
            found[row.ticker][row.day] = row.close
    return {ticker: dict(sorted(days.items())) for ticker, days in found.items()}


def expected_index(lists, closes):
    for job, names in lists:
        members = [closes[name] for name in {n for n in names or [] if n} if name in closes]
        start = max((min(days) for days in members), default=None)
        for day in sorted({day for days in members for day in days if day >= start}):
            def price(days, until):
                return days[max(d for d in days if d <= until)]
            level = 100 * sum(price(days, day) / price(days, start) for days in members) / len(members)
            yield job, day, level, len(members), sum(day in days for days in members)


def made_up_days(spark, closes):
    """Daily closes made up for a test: ticker -> {days after the first: close}."""
    rows = [(t, DAY + dt.timedelta(days=i), float(c)) for t, series in closes.items() for i, c in series.items()]
    return spark.createDataFrame(rows, "ticker string, day date, close double")


def averages(series, days):
    found = series[:1]
    for value in series[1:]:
        found.append(found[-1] + (value - found[-1]) * 2 / (days + 1))
    return found


def expected_indicators(closes):
    for ticker, days in closes.items():
        prices = list(days.values())
        short, long = averages(prices, 12), averages(prices, 26)
        macd = [a - b for a, b in zip(short, long)]
        moves = [b - a for a, b in zip(prices, prices[1:])]
        gains, losses = [max(m, 0) for m in moves], [max(-m, 0) for m in moves]
        gain = loss = None
        for i, row in enumerate(zip(days, prices, short, long, macd, averages(macd, 9))):
            if i == 14:
                gain, loss = sum(gains[:14]) / 14, sum(losses[:14]) / 14
            elif i > 14:
                gain, loss = (13 * gain + gains[i - 1]) / 14, (13 * loss + losses[i - 1]) / 14
            yield ticker, *row, 100 * gain / (gain + loss) if gain or loss else None


def expected_trades(closes):
    for ticker, days in closes.items():
        series, i = list(days.items()), 5
        while i < len(series):
            day, price = series[i]
            if all(price > close for _, close in series[i - 5:i]):
                sale = next((j for j in range(i + 1, len(series)) if series[j][1] < 0.95 * max(c for _, c in series[i:j + 1])), None)
                if sale is None:
                    yield ticker, day, price, None, None, None
                    break
                yield ticker, day, price, *series[sale], series[sale][1] / price - 1
                i = sale
            i += 1


def test_indicators_and_trades(spark, base):
    closes = closes_by_ticker(q.daily_ohlcv(spark, base))
    assert_same_rows(rows_of(q.daily_indicators(spark, base)), list(expected_indicators(closes)))
    assert_same_rows(rows_of(q.breakout_backtest(spark, base)), list(expected_trades(closes)))


def test_indicators_and_trades_of_made_up_prices(spark):
    wave = {i: 100 + 20 * math.sin(i / 4) + i % 3 for i in range(0, 160, 2)}
    daily = made_up_days(spark, {"WAVE": wave, "FLAT": dict.fromkeys(range(20), 7), "UP": {i: 1 + i for i in range(16)}, "ONE": {0: 3},
                                 "BAD": {0: math.nan, 1: 0}})
    closes = closes_by_ticker(daily)
    trades = list(expected_trades(closes))
    assert len(trades) > 3 and any(trade[3] is None for trade in trades)
    assert_same_rows(rows_of(trading.breakout_trades(daily)), trades)
    assert_same_rows(rows_of(trading.daily_indicators(daily)), list(expected_indicators(closes)))
    assert trading.breakout_trades(daily.limit(0)).isEmpty() and trading.daily_indicators(daily.limit(0)).isEmpty()
