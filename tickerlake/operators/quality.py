"""Data checks. Each returns the offending rows; no rows means the check passes.

A predicate that evaluates to NULL is not a violation. Row-level checks of
one table are evaluated together: the table is scanned once and each row
yields one output row per failed check, so adding checks adds no scans. The
summary report folds every table's checks into a single aggregate per table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.columns import DOWNTREND, INSUFFICIENT, UPTREND
from tickerlake.session import spread

ERROR, WARN, PASS = "error", "warn", "pass"

# Sector names a profile may carry, exactly as the vendor spells them.
ACCEPTED_SECTORS = [
    "TECHNOLOGY", "COMMUNICATION SERVICES", "CONSUMER CYCLICAL", "CONSUMER DEFENSIVE", "FINANCIAL SERVICES",
    "HEALTHCARE", "ENERGY", "INDUSTRIALS", "UTILITIES", "REAL ESTATE", "BASIC MATERIALS",
]
TREND_LABELS = [UPTREND, DOWNTREND, INSUFFICIENT]

# Freshness thresholds (warn after, error after) of each raw source.
FRESHNESS = {
    "raw_daily_prices": (timedelta(hours=36), timedelta(hours=72)),
    "raw_weekly_prices": (timedelta(days=8), timedelta(days=14)),
    "raw_company_overview": (timedelta(days=35), timedelta(days=60)),
}


@dataclass(frozen=True)
class Check:
    """One declared row-level check: rows where ``failed`` is true violate it.

    A summary lists it under ``model``, by default the checked table.
    """

    name: str
    failed: Column
    severity: str = ERROR
    model: str | None = None


def fails(predicate: Column) -> Column:
    """True only where the predicate is definitely false (NULL passes)."""
    return F.coalesce(~predicate, F.lit(False))


def not_null(column: str, severity: str = ERROR) -> Check:
    return Check(f"not_null_{column}", F.col(column).isNull(), severity)


def expression_holds(name: str, predicate: Column, where: Column | None = None, severity: str = ERROR) -> Check:
    """Rows in scope where ``predicate`` is false."""
    failed = fails(predicate)
    if where is not None:
        failed = F.coalesce(where, F.lit(False)) & failed
    return Check(name, failed, severity)


def accepted_values(name: str, column: str, values: Sequence[str], severity: str = ERROR) -> Check:
    return expression_holds(name, F.col(column).isin(list(values)), severity=severity)


def violations(df: DataFrame, keys: Sequence[str], checks: Sequence[Check], extra: Sequence[str] = (),
               with_severity: bool = False) -> DataFrame:
    """One row per input row and failed check, from a single pass over ``df``."""
    entries = [
        F.when(c.failed, F.struct(F.lit(c.name).alias("check_name"), F.lit(c.severity).alias("severity")))
        for c in checks
    ]
    failed = F.filter(F.array(*entries), lambda e: e.isNotNull())
    exploded = df.select(*keys, *extra, F.explode(failed).alias("_f"))
    cols = [*keys, F.col("_f.check_name").alias("check_name")]
    if with_severity:
        cols.append(F.col("_f.severity").alias("severity"))
    return exploded.select(*cols, *extra)


def unique_keys(df: DataFrame, keys: Sequence[str], name: str, out: Sequence[str]) -> DataFrame:
    """Rows whose non-NULL key occurs more than once."""
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    nonnull = df.where(present)
    counted = nonnull.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return nonnull.join(counted.select(*keys), list(keys), "left_semi").select(
        *out, F.lit(name).alias("check_name")
    )


# --- staged prices ---------------------------------------------------------

def staged_price_checks() -> list[Check]:
    cols = ["ticker", "trade_date", "open_price", "high_price", "low_price", "close_price", "volume",
            "_extracted_at"]
    return [
        *[not_null(c) for c in cols],
        expression_holds("high_ge_low", F.col("high_price") >= F.col("low_price")),
        expression_holds("close_in_range", F.col("close_price").between(F.col("low_price"), F.col("high_price"))),
        expression_holds("volume_non_negative", F.col("volume") >= 0),
    ]


def check_staged_prices(staged: DataFrame) -> DataFrame:
    return violations(staged, ["ticker", "trade_date"], staged_price_checks())


# --- staged companies / dimension -------------------------------------------

def company_checks() -> list[Check]:
    cols = ["ticker", "company_name", "sector", "exchange", "currency", "market_cap", "_extracted_at"]
    return [
        *[not_null(c) for c in cols],
        accepted_values("accepted_sector", "sector", ACCEPTED_SECTORS, WARN),
        expression_holds("market_cap_positive", F.col("market_cap") > 0),
    ]


def check_staged_companies(companies: DataFrame) -> DataFrame:
    return violations(companies, ["ticker"], company_checks(), with_severity=True)


# --- returns and rolling metrics ---------------------------------------------

def return_checks() -> list[Check]:
    return [
        expression_holds("return_outlier", F.abs(F.col("daily_return")) < 0.5, severity=WARN),
        expression_holds("prev_date_before", F.col("prev_trade_date") < F.col("trade_date"), severity=WARN),
    ]


def check_returns(returns: DataFrame) -> DataFrame:
    return violations(returns, ["ticker", "trade_date"], return_checks(), extra=["daily_return"])


def long_gap(max_days: int = 5) -> Column:
    return F.col("days_since_prev_session") > max_days


def check_session_gaps(returns: DataFrame, max_days: int = 5) -> DataFrame:
    """Consecutive sessions more than ``max_days`` calendar days apart (a warning)."""
    return returns.where(long_gap(max_days)).select(
        "ticker", "trade_date", "days_since_prev_session"
    )


def check_ma_within_bounds(rolling: DataFrame) -> DataFrame:
    """30-session averages outside the range of every close in the table.

    The bounds are two scalar subqueries evaluated once, not a join.
    """
    bounds = rolling.agg(F.min("close_price").alias("lo"), F.max("close_price").alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    ma = F.col("close_ma_30_session")
    return rolling.where((ma < lo) | (ma > hi)).select("ticker", "trade_date", "close_ma_30_session")


def volatility_checks() -> list[Check]:
    vol = F.col("volatility_30_session_annualized")
    return [
        expression_holds("volatility_non_negative", vol >= 0),
        expression_holds("volatility_below_2", vol < 2.0, severity=WARN),
    ]


def check_volatility_range(rolling: DataFrame) -> DataFrame:
    return violations(rolling, ["ticker", "trade_date"], volatility_checks(),
                      extra=["volatility_30_session_annualized"], with_severity=True)


def warmup_checks() -> list[Check]:
    idx = F.col("session_index")
    return [
        Check("ma_30_warmup", (idx < 30) & F.col("close_ma_30_session").isNotNull()),
        Check("ma_50_warmup", (idx < 50) & F.col("close_ma_50_session").isNotNull()),
    ]


def check_warmup_nulls(rolling: DataFrame) -> DataFrame:
    out = violations(rolling, ["ticker", "trade_date"], warmup_checks(), extra=["session_index"])
    return out.select("ticker", "trade_date", "session_index", "check_name")


def volatility_missing(warmup: int = 31) -> Column:
    return (F.col("session_index") >= warmup) & F.col("volatility_30_session_annualized").isNull()


def check_volatility_after_warmup(rolling: DataFrame, warmup: int = 31) -> DataFrame:
    return rolling.where(volatility_missing(warmup)).select("ticker", "trade_date", "session_index")


# --- facts, dimension and report -------------------------------------------------

def price_fact_checks(as_of: Column) -> list[Check]:
    cols = ["daily_price_key", "ticker", "trade_date", "open_price", "high_price", "low_price", "close_price",
            "volume"]
    return [
        *[not_null(c) for c in cols],
        expression_holds("high_ge_low", F.col("high_price") >= F.col("low_price")),
        expression_holds("close_in_range", F.col("close_price").between(F.col("low_price"), F.col("high_price"))),
        expression_holds("open_in_range", F.col("open_price").between(F.col("low_price"), F.col("high_price"))),
        expression_holds("not_future", F.col("trade_date") <= as_of),
    ]


def as_of_date(as_of: str | Column | None) -> Column:
    if as_of is None:
        return F.current_date()
    return as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")


def check_price_fact_rows(fact: DataFrame, as_of=None) -> DataFrame:
    keys = ["daily_price_key", "ticker", "trade_date"]
    rows = violations(fact, keys, price_fact_checks(as_of_date(as_of)))
    dup_key = unique_keys(fact, ["daily_price_key"], "unique_key", keys)
    dup_session = unique_keys(fact, ["ticker", "trade_date"], "unique_session", keys)
    return rows.unionByName(dup_key).unionByName(dup_session)


def performance_checks() -> list[Check]:
    ma30, ma50, flag = F.col("close_ma_30_session"), F.col("close_ma_50_session"), F.col("golden_cross_flag")
    both = ma30.isNotNull() & ma50.isNotNull()
    return [
        Check("flag_matches_averages", both & ~F.coalesce(flag == (ma30 > ma50), F.lit(False))),
        Check("flag_null_without_ma50", ma50.isNull() & flag.isNotNull()),
        expression_holds("close_in_range", F.col("close_price").between(F.col("low_price"), F.col("high_price"))),
    ]


def check_performance_flags(performance: DataFrame) -> DataFrame:
    return violations(performance, ["ticker", "trade_date"], performance_checks())


def report_checks() -> list[Check]:
    cols = ["ticker", "trade_date", "company_name", "sector", "close_price", "trend_label", "is_latest_session",
            "days_from_latest"]
    return [
        *[not_null(c) for c in cols],
        accepted_values("accepted_label", "trend_label", TREND_LABELS),
        Check("latest_is_zero_days",
              F.coalesce(F.col("is_latest_session"), F.lit(False)) & fails(F.col("days_from_latest") == 0)),
        Check("null_flag_insufficient",
              F.col("golden_cross_flag").isNull() & fails(F.col("trend_label") == INSUFFICIENT)),
    ]


def check_report_rows(report: DataFrame) -> DataFrame:
    return violations(report, ["ticker", "trade_date"], report_checks(), with_severity=True)


def check_orphan_tickers(named_facts: dict[str, DataFrame], dimension: DataFrame) -> DataFrame:
    """Distinct fact tickers with no exactly equal ticker in the dimension."""
    parents = dimension.select("ticker").where(F.col("ticker").isNotNull())
    out = None
    for model, fact in named_facts.items():
        tickers = fact.select("ticker").where(F.col("ticker").isNotNull()).distinct()
        orphans = tickers.join(parents, "ticker", "left_anti").select(
            F.lit(model).alias("source_model"), "ticker"
        )
        out = orphans if out is None else out.unionByName(orphans)
    return out


def check_future_dates(named_facts: dict[str, DataFrame], as_of=None) -> DataFrame:
    """Sessions after ``as_of`` (default today) in any of the facts, labelled by model."""
    cutoff = as_of_date(as_of)
    out = None
    for model, fact in named_facts.items():
        rows = fact.where(F.col("trade_date") > cutoff).select("ticker", "trade_date",
                                                                 F.lit(model).alias("source_model"))
        out = rows if out is None else out.unionByName(rows)
    return out


def check_marts_close_agree(price_fact: DataFrame, performance: DataFrame) -> DataFrame:
    """Shared sessions whose closes differ between the two facts.

    Both sides are keyed by (ticker, trade_date); Spark joins them with a
    shuffle on that key, or a broadcast when one side is measured small.
    """
    left = price_fact.select("ticker", "trade_date", F.col("close_price").alias("close_from_daily_prices"))
    right = performance.select("ticker", "trade_date", F.col("close_price").alias("close_from_performance"))
    joined = left.join(right, ["ticker", "trade_date"], "inner")
    return joined.where(F.col("close_from_daily_prices") != F.col("close_from_performance"))


def check_raw_required(named_raw: dict[str, DataFrame]) -> DataFrame:
    """Raw rows missing a required column, one row per row and column."""
    out = None
    for source, raw in named_raw.items():
        required = [c for c in ("symbol", "trade_date", "_extracted_at") if c in raw.columns]
        checks = [Check(c, F.col(c).isNull()) for c in required]
        rows = violations(raw, [], checks, extra=["symbol", "_extracted_at"]).select(
            F.lit(source).alias("source_name"), F.col("check_name").alias("column_name"), "symbol",
            "_extracted_at",
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def source_freshness(named_raw: dict[str, DataFrame], as_of: datetime | str | Column | None = None) -> DataFrame:
    """Grade each raw source by the age of its newest extract.

    An empty source has no newest extract and is an error.
    """
    now = F.current_timestamp() if as_of is None else (
        as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp"))
    out = None
    for source, raw in named_raw.items():
        warn_after, error_after = FRESHNESS[source]
        newest = raw.agg(F.max("_extracted_at").alias("max_extracted_at"))
        age_s = F.unix_micros(now) - F.unix_micros(F.col("max_extracted_at"))
        status = (
            F.when(F.col("max_extracted_at").isNull(), ERROR)
            .when(age_s > int(error_after.total_seconds() * 1e6), ERROR)
            .when(age_s > int(warn_after.total_seconds() * 1e6), WARN)
            .otherwise(PASS)
        )
        rows = newest.select(F.lit(source).alias("source_name"), "max_extracted_at", status.alias("status"))
        out = rows if out is None else out.unionByName(rows)
    return out


# --- summary report ---------------------------------------------------------------

def _counted(counts: DataFrame, found: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Summary rows from a row of counts; ``found`` names model, check, severity and column."""
    stack = F.array(*[
        F.struct(F.lit(model).alias("model"), F.lit(name).alias("check_name"), F.lit(severity).alias("severity"),
                 F.coalesce(F.col(column), F.lit(0)).cast("bigint").alias("failures"))
        for model, name, severity, column in found
    ])
    return counts.select(F.inline(stack))


def fold_checks(model: str, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Failure count of every check of one table from a single aggregate."""
    counts = df.agg(*[F.count_if(c.failed).alias(f"c{i}") for i, c in enumerate(checks)])
    return _counted(counts, [(c.model or model, c.name, c.severity, f"c{i}") for i, c in enumerate(checks)])


def duplicate_key_count(model: str, name: str, df: DataFrame, keys: Sequence[str], extra: Sequence[Check] = ()) -> DataFrame:
    """Summary row of a uniqueness check: rows whose non-NULL key occurs more than once.

    One grouped count per key (partially aggregated before the shuffle),
    summed over the repeated keys. ``extra`` row checks are counted on the way,
    so the table is scanned once.
    """
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    counts = [F.count_if(c.failed).alias(f"c{i}") for i, c in enumerate(extra)]
    per_key = df.groupBy(*keys).agg(F.count_if(present).alias("_n"), *counts)
    total = per_key.agg(F.sum(F.when(F.col("_n") > 1, F.col("_n"))).alias("_n"),
                        *[F.sum(f"c{i}").alias(f"c{i}") for i in range(len(extra))])
    return _counted(total, [(model, name, ERROR, "_n"), *((c.model or model, c.name, c.severity, f"c{i}") for i, c in enumerate(extra))])


def fact_summary(price_model: str, price_fact: DataFrame, performance_model: str, performance: DataFrame,
                 dimension: DataFrame) -> DataFrame:
    """Summary rows of all checks on keys and between tables, from one scan of each fact.

    Covers unique keys, tickers without a company, and sessions whose closes
    differ between the facts. Everything is dealt out by ticker once, where a
    ticker has one row per session.
    """
    def rows(source: int, *columns: str) -> Column:
        names = ("key", "trade_date", "close_price")
        given = [F.col(c) if c else F.lit(None) for c in columns]
        kinds = ("string", "date", "decimal(28,9)")
        return F.struct(F.lit(source).alias("source"), *[c.cast(t).alias(n) for c, t, n in zip(given, kinds, names)])

    session = ("ticker", "trade_date", "close_price")
    both = spread(price_fact.select(F.inline(F.array(rows(0, *session), rows(2, "daily_price_key", "", "")))).union(
        performance.select(F.inline(F.array(rows(1, *session))))).where("key is not null"), "key",
        count=2 * price_fact.count() + performance.count())
    counts = [F.count_if(F.col("source") == i).alias(f"n{i}") for i in range(3)]
    priced = F.col("close_price").isNotNull()
    per_close = both.groupBy("key", "trade_date", "close_price").agg(*counts)
    per_session = per_close.groupBy("key", "trade_date").agg(
        *[F.sum(f"n{i}").alias(f"n{i}") for i in range(3)],
        (F.sum(F.when(priced, F.col("n0"))) * F.sum(F.when(priced, F.col("n1")))
         - F.sum(F.when(priced, F.col("n0") * F.col("n1")))).alias("differ"))
    dated = F.col("trade_date").isNotNull()
    per_ticker = per_session.groupBy("key").agg(
        F.sum("n0").alias("n0"), F.sum("n1").alias("n1"), F.sum(F.when(dated, F.col("differ"))).alias("differ"),
        *[F.sum(F.when((F.col(f"n{i}") > 1) & (dated if i < 2 else ~dated), F.col(f"n{i}"))).alias(f"twice{i}") for i in range(3)])
    known = dimension.select(F.col("ticker").alias("key"), F.lit(True).alias("known")).distinct()
    total = per_ticker.join(known, "key", "left").agg(
        F.sum("differ").alias("differ"), *[F.sum(f"twice{i}").alias(f"twice{i}") for i in range(3)],
        *[F.count_if(F.col("known").isNull() & (F.col(f"n{i}") > 0)).alias(f"orphans{i}") for i in (0, 1)])
    return _counted(total, [
        (price_model, "unique_daily_price_key", ERROR, "twice2"), (price_model, "unique_ticker_trade_date", ERROR, "twice0"),
        (price_model, "relationship_dim_companies", ERROR, "orphans0"),
        (performance_model, "unique_ticker_trade_date", ERROR, "twice1"),
        (performance_model, "relationship_dim_companies", ERROR, "orphans1"),
        ("tests", "marts_agree_on_close_price", ERROR, "differ"),
    ])


def graded(summary: DataFrame) -> DataFrame:
    """Adds pass, warn or error: a failing check takes its severity."""
    return summary.withColumn("status", F.when(F.col("failures") > 0, F.col("severity")).otherwise(PASS))


def enforce(report_rows: list) -> list[str]:
    """Names of error-level checks that failed; empty means publication may go ahead."""
    return [f"{r['model']}.{r['check_name']}" for r in report_rows if r["status"] == ERROR]
