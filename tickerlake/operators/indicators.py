"""Per-ticker time-series measures: returns, moving averages, volatility, trend.

Every measure is evaluated over one window specification, partitioned by
ticker and ordered by session date, so Spark shuffles the staged prices once
by ticker and sorts each ticker's history once; returns and running totals,
then the averages and the trailing volatility frame, are computed in passes
over that same sorted partition. A ticker's history holds at most one row per
trading session, so no single window partition grows with the number of
extracts or of tickers.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickerlake.functions.columns import (
    PRICE_TYPE,
    SESSIONS_PER_YEAR,
    WEEKS_PER_YEAR,
    days_between,
    simple_return,
)

AVERAGE_WINDOWS = (7, 30, 50)
# Running totals of decimal(28,9) closes; 37 digits leave room to subtract
# two totals without Spark dropping the ninth decimal place.
_CUM_TYPE = "decimal(37,9)"
VOLATILITY_WINDOW = 30
SHORT_AVERAGE, LONG_AVERAGE = 30, 50


def by_ticker(partition: str = "ticker", order: str = "trade_date") -> WindowSpec:
    """The one window every per-ticker measure uses."""
    return Window.partitionBy(partition).orderBy(order)


def trailing(rows: int, partition: str = "ticker", order: str = "trade_date") -> WindowSpec:
    """This row and the ``rows - 1`` before it, counted in rows, not days."""
    return by_ticker(partition, order).rowsBetween(-(rows - 1), Window.currentRow)


def daily_returns(staged: DataFrame) -> DataFrame:
    """Previous session's date and close, the calendar gap and the simple return.

    The previous values never cross from one ticker to another; a ticker's
    first row has NULLs.
    """
    w = by_ticker()
    with_prev = staged.select(
        "*",
        F.lag("close_price").over(w).alias("prev_close_price"),
        F.lag("trade_date").over(w).alias("prev_trade_date"),
    )
    return with_prev.select(
        "ticker",
        "trade_date",
        "prev_trade_date",
        days_between(F.col("trade_date"), F.col("prev_trade_date")).alias("days_since_prev_session"),
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "prev_close_price",
        simple_return().alias("daily_return"),
        "volume",
        "_extracted_at",
    )


def moving_average(rows: int, index: str = "session_index") -> F.Column:
    """Mean of the non-NULL closes in a full ``rows`` frame, rounded half away from zero to 9 places.

    NULL until the ticker has ``rows`` rows. Computed as the difference of
    two running totals (``_cum_sum``, ``_cum_count``) ``rows`` apart, which
    is exact in decimal arithmetic and costs one step per row, where a
    sliding frame would re-add all ``rows`` values at every row.
    """
    w = by_ticker()
    total = F.col("_cum_sum") - F.coalesce(F.lag("_cum_sum", rows).over(w), F.lit(0).cast(_CUM_TYPE))
    count = F.col("_cum_count") - F.coalesce(F.lag("_cum_count", rows).over(w), F.lit(0))
    mean = F.when(count > 0, total / count.cast("decimal(10,0)"))
    return F.when(F.col(index) >= rows, F.round(mean, 9).cast(PRICE_TYPE))


def annualized_volatility(value: str, rows: int, periods: int, index: str = "session_index") -> F.Column:
    """Sample deviation of a ``rows`` frame of returns, annualised by ``sqrt(periods)``.

    NULL until index ``rows + 1`` (the first return is always NULL) and
    whenever the frame holds fewer than two returns.
    """
    frame = trailing(rows)
    deviation = F.stddev_samp(value).over(frame)
    enough = (F.col(index) >= rows + 1) & (F.count(value).over(frame) >= 2)
    return F.when(enough, deviation * F.lit(math.sqrt(periods)))


def _rolling(returns: DataFrame, return_col: str, unit: str, periods: int) -> DataFrame:
    running = by_ticker().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    indexed = returns.select(
        "*",
        F.row_number().over(by_ticker()).cast("bigint").alias("session_index"),
        F.sum("close_price").over(running).cast(_CUM_TYPE).alias("_cum_sum"),
        F.count("close_price").over(running).alias("_cum_count"),
    )
    measures = [moving_average(n).alias(f"close_ma_{n}_{unit}") for n in AVERAGE_WINDOWS]
    vol_name = f"volatility_{VOLATILITY_WINDOW}_{unit}_annualized"
    measured = indexed.select(
        "*", *measures, annualized_volatility(return_col, VOLATILITY_WINDOW, periods).alias(vol_name)
    ).drop("_cum_sum", "_cum_count")
    short, long = f"close_ma_{SHORT_AVERAGE}_{unit}", f"close_ma_{LONG_AVERAGE}_{unit}"
    # A state, not a crossing: the short average strictly above the long one.
    return measured.withColumn("golden_cross_flag", F.col(short) > F.col(long))


def rolling_metrics(returns: DataFrame) -> DataFrame:
    """Session index, 7/30/50-session averages, 30-session volatility and the trend flag."""
    out = _rolling(returns, "daily_return", "session", SESSIONS_PER_YEAR)
    return out.select(
        "ticker",
        "trade_date",
        "session_index",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "prev_close_price",
        "daily_return",
        "days_since_prev_session",
        "close_ma_7_session",
        "close_ma_30_session",
        "close_ma_50_session",
        "volatility_30_session_annualized",
        "golden_cross_flag",
        "volume",
        "_extracted_at",
    )


def weekly_rolling_metrics(staged_weekly: DataFrame) -> DataFrame:
    """The daily measures applied to weekly bars, annualised over 52 weeks."""
    returns = daily_returns(staged_weekly).withColumnRenamed("daily_return", "weekly_return")
    out = _rolling(returns, "weekly_return", "week", WEEKS_PER_YEAR)
    return out.select(
        "ticker",
        "trade_date",
        "session_index",
        "close_price",
        "prev_close_price",
        "weekly_return",
        "close_ma_7_week",
        "close_ma_30_week",
        "close_ma_50_week",
        "volatility_30_week_annualized",
        "golden_cross_flag",
    )
