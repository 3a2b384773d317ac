"""Staging: type the raw logs and keep the newest observation of each key.

The raw logs hold every extract, so one session arrives once per run and a
frequently fetched symbol can dominate the table. Deduplication is therefore
an aggregation with a map-side partial step: each task first reduces its own
rows per key, and only one candidate per key and task crosses the shuffle,
however hot the key. The winner is the greatest struct of (extract time,
tie-break values, remaining columns); Spark orders NULL lowest inside a
struct, which is the tie rule wanted, and identical rows collapse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.columns import MARKET_CAP_TYPE, parse_date, parse_decimal, parse_long

PRICE_COLUMNS = ["open_price", "high_price", "low_price", "close_price"]
STAGED_PRICE_COLUMNS = ["ticker", "trade_date", *PRICE_COLUMNS, "volume", "_extracted_at"]
STAGED_COMPANY_COLUMNS = [
    "ticker", "company_name", "sector", "industry", "exchange", "currency", "market_cap", "_extracted_at",
]
# Order of preference among rows of one key: newest extract, then the
# greatest close, open, high, low and volume.
PRICE_PREFERENCE = ["_extracted_at", "close_price", "open_price", "high_price", "low_price", "volume"]
# Among profiles of one ticker: newest extract, greatest market cap, then the
# greatest name, sector, industry, exchange and currency by code point.
COMPANY_PREFERENCE = ["_extracted_at", "market_cap", "company_name", "sector", "industry", "exchange", "currency"]


def keep_latest(df: DataFrame, keys: Sequence[str], preference: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest on ``preference`` (NULL lowest).

    Columns not named in ``preference`` break any remaining tie, so the
    result is deterministic and identical rows collapse to one.
    """
    rest = [c for c in df.columns if c not in keys and c not in preference]
    best = F.max(F.struct(*[F.col(c) for c in [*preference, *rest]])).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in df.columns if c not in keys]).select(
        *df.columns
    )


def type_prices(raw: DataFrame) -> DataFrame:
    """Rename and strictly cast a raw price log; ``_source_series`` is dropped."""
    return raw.select(
        F.col("symbol").alias("ticker"),
        parse_date("trade_date").alias("trade_date"),
        parse_decimal("open").alias("open_price"),
        parse_decimal("high").alias("high_price"),
        parse_decimal("low").alias("low_price"),
        parse_decimal("close").alias("close_price"),
        parse_long("volume").alias("volume"),
        F.col("_extracted_at"),
    )


def stage_prices(raw: DataFrame) -> DataFrame:
    """Typed prices with one row per (ticker, trade_date), the newest extract winning."""
    return keep_latest(type_prices(raw), ["ticker", "trade_date"], PRICE_PREFERENCE)


def stage_prices_as_of(raw: DataFrame, as_of: Column | str) -> DataFrame:
    """Prices as known at ``as_of``: extracts taken later are ignored.

    The filter sits on the raw timestamp, so it reaches the Parquet reader
    before any row is parsed.
    """
    cutoff = F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else as_of
    return stage_prices(raw.where(F.col("_extracted_at") <= cutoff))


def type_companies(raw: DataFrame) -> DataFrame:
    """Keep and rename the six profile fields; market cap is cast strictly."""
    return raw.select(
        F.col("symbol").alias("ticker"),
        F.col("Name").alias("company_name"),
        F.col("Sector").alias("sector"),
        F.col("Industry").alias("industry"),
        F.col("Exchange").alias("exchange"),
        F.col("Currency").alias("currency"),
        parse_decimal("MarketCapitalization", MARKET_CAP_TYPE).alias("market_cap"),
        F.col("_extracted_at"),
    )


def stage_companies(raw: DataFrame) -> DataFrame:
    """Newest profile per ticker; an older extract never overrides a newer one."""
    return keep_latest(type_companies(raw), ["ticker"], COMPANY_PREFERENCE)
