"""Data-quality reports on stored bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.text import canonical_ticker


def bar_problems() -> Column:
    """What is wrong with a bar's values, as an array of names; empty for a plausible bar.

    It lists, in order: ``nan`` (a price or volume is NaN),
    ``high_below_low``, ``open_outside`` (below low or above high),
    ``close_outside`` and ``negative_volume``. A comparison with a NaN operand
    raises only ``nan``; the bar's other comparisons still count.
    """
    def less(a, b):
        return ~F.isnan(a) & ~F.isnan(b) & (F.col(a) < F.col(b))

    any_nan = F.isnan("open") | F.isnan("high") | F.isnan("low") | F.isnan("close") | F.isnan("volume")
    return F.array_compact(F.array(
        F.when(any_nan, F.lit("nan")),
        F.when(less("high", "low"), F.lit("high_below_low")),
        F.when(less("open", "low") | less("high", "open"), F.lit("open_outside")),
        F.when(less("close", "low") | less("high", "close"), F.lit("close_outside")),
        F.when(~F.isnan("volume") & (F.col("volume") < 0), F.lit("negative_volume")),
    ))


def implausible_bars(bars: DataFrame) -> DataFrame:
    """Stored bars whose values cannot describe a real bar, with their ``problems`` (see :func:`bar_problems`)."""
    flagged = bars.select("id", "ticker", "timestamp", bar_problems().alias("problems"))
    return flagged.where(F.size("problems") > 0)


def ticker_case_variants(bars: DataFrame) -> DataFrame:
    """Stored tickers that differ only by case or surrounding white space.

    Bars are first counted per exact ticker text (map-side partial counts), so
    the grouping by canonical form sees one row per distinct text.
    """
    texts = bars.groupBy("ticker").agg(F.count(F.lit(1)).alias("n"))
    grouped = texts.groupBy(canonical_ticker(F.col("ticker")).alias("canonical")).agg(
        F.sort_array(F.collect_list("ticker")).alias("variants"), F.sum("n").alias("bars")
    )
    return grouped.where(F.size("variants") >= 2)


# Reference SQL (DuckDB); tests compare the jobs with these.

#: Problems of each stored bar, in reporting order.
IMPLAUSIBLE_BARS_SQL = """
SELECT id, ticker, "timestamp", problems FROM (
  SELECT id, ticker, "timestamp", list_filter([
    CASE WHEN o_nan OR h_nan OR l_nan OR c_nan OR v_nan THEN 'nan' END,
    CASE WHEN NOT h_nan AND NOT l_nan AND high < low THEN 'high_below_low' END,
    CASE WHEN NOT o_nan AND (NOT l_nan AND open < low OR NOT h_nan AND open > high) THEN 'open_outside' END,
    CASE WHEN NOT c_nan AND (NOT l_nan AND close < low OR NOT h_nan AND close > high) THEN 'close_outside' END,
    CASE WHEN NOT v_nan AND volume < 0 THEN 'negative_volume' END], lambda x: x IS NOT NULL) AS problems
  FROM (SELECT *, lower(CAST(open AS VARCHAR)) LIKE '%nan' AS o_nan, lower(CAST(high AS VARCHAR)) LIKE '%nan' AS h_nan,
               lower(CAST(low AS VARCHAR)) LIKE '%nan' AS l_nan, lower(CAST(close AS VARCHAR)) LIKE '%nan' AS c_nan,
               lower(CAST(volume AS VARCHAR)) LIKE '%nan' AS v_nan
        FROM intraday_prices)) WHERE len(problems) > 0
"""

#: Ticker texts grouped by trimmed, upper-cased form.
TICKER_CASE_VARIANTS_SQL = """
SELECT canonical, list_sort(list(DISTINCT ticker)) AS variants, count(*) AS bars
FROM (SELECT ticker, upper(regexp_replace(ticker, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS canonical FROM intraday_prices)
GROUP BY canonical HAVING count(DISTINCT ticker) >= 2
"""
