"""Published tables: company dimension, price fact, performance fact, report."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.columns import days_between, surrogate_key, trend_label

PRICE_FACT_COLUMNS = [
    "daily_price_key", "ticker", "trade_date", "open_price", "high_price", "low_price", "close_price",
    "volume", "_extracted_at", "_loaded_at",
]
PERFORMANCE_COLUMNS = [
    "ticker", "trade_date", "open_price", "high_price", "low_price", "close_price", "daily_return",
    "close_ma_7_session", "close_ma_30_session", "close_ma_50_session", "volatility_30_session_annualized",
    "golden_cross_flag", "volume", "_extracted_at", "_loaded_at",
]
REPORT_COLUMNS = [
    "ticker", "company_name", "sector", "industry", "exchange", "currency", "market_cap", "trade_date",
    "open_price", "high_price", "low_price", "close_price", "volume", "daily_return", "close_ma_7_session",
    "close_ma_30_session", "close_ma_50_session", "volatility_30_session_annualized", "golden_cross_flag",
    "trend_label", "is_latest_session", "days_from_latest",
]


def load_time(loaded_at: datetime | str | Column | None) -> Column:
    """The run's load time as one literal for every row (now when not given)."""
    if loaded_at is None:
        return F.lit(datetime.now().astimezone()).cast("timestamp")
    if isinstance(loaded_at, Column):
        return loaded_at
    return F.lit(loaded_at).cast("timestamp")


def company_dimension(staged_companies: DataFrame, loaded_at=None) -> DataFrame:
    """The current profile of each ticker, stamped with the load time."""
    return staged_companies.withColumn("_loaded_at", load_time(loaded_at))


def price_fact(staged: DataFrame, loaded_at=None) -> DataFrame:
    """Staged prices keyed by the session's merge key, with a load time."""
    return staged.select(
        surrogate_key().alias("daily_price_key"),
        "ticker", "trade_date", "open_price", "high_price", "low_price", "close_price", "volume",
        "_extracted_at",
        load_time(loaded_at).alias("_loaded_at"),
    )


def performance_fact(rolling: DataFrame, loaded_at=None) -> DataFrame:
    """Headline per-ticker daily table: prices, return, averages, volatility and trend."""
    return rolling.withColumn("_loaded_at", load_time(loaded_at)).select(*PERFORMANCE_COLUMNS)


def latest_session(df: DataFrame) -> Column:
    """The table-wide latest session as a scalar subquery, evaluated once."""
    return df.select(F.max("trade_date")).scalar()


def ticker_report(performance: DataFrame, companies: DataFrame) -> DataFrame:
    """Flat dashboard table of every profiled ticker's sessions.

    The latest session is taken over the whole fact before the join, so a
    ticker without a profile can still set it. Tickers without a profile
    leave the report; the dimension is one row per ticker and Spark
    broadcasts it when its measured size allows.
    """
    latest = latest_session(performance)
    company_cols = companies.select("ticker", "company_name", "sector", "industry", "exchange", "currency",
                                    "market_cap")
    joined = performance.join(company_cols, "ticker", "inner")
    return joined.select(
        *[c for c in REPORT_COLUMNS[:19]],
        trend_label().alias("trend_label"),
        (F.col("trade_date") == latest).alias("is_latest_session"),
        days_between(latest, F.col("trade_date")).alias("days_from_latest"),
    )
