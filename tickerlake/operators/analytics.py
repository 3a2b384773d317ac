"""Market and data-health analytics over the staged, fact and report tables.

Per-ticker measures reuse the ticker window of the indicators; per-session
measures group or rank by trade date, where a partition holds at most one row
per ticker. Aggregations run partial aggregation before their shuffle, and
every lookup of a small table is a join that Spark may broadcast when it
measures the table small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.columns import PRICE_TYPE, parse_date, parse_decimal, ratio_minus_one, simple_return, utc_date
from tickerlake.operators.indicators import by_ticker, trailing
from tickerlake.operators.staging import COMPANY_PREFERENCE, keep_latest, type_companies

# --- raw-log audits ---------------------------------------------------------------


def restatement_audit(raw: DataFrame) -> DataFrame:
    """Sessions whose close took more than one value across extracts.

    First reduces to one row per (session, close value), so identical repeats
    and repeated extracts collapse before the per-session aggregate.
    """
    typed = raw.where(F.col("close").isNotNull()).select(
        F.col("symbol").alias("ticker"),
        parse_date("trade_date").alias("trade_date"),
        parse_decimal("close").alias("close"),
        "_extracted_at",
    )
    per_value = typed.groupBy("ticker", "trade_date", "close").agg(
        F.min("_extracted_at").alias("first_at"), F.max("_extracted_at").alias("last_at")
    )
    per_session = per_value.groupBy("ticker", "trade_date").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(F.struct(F.col("first_at"), F.col("close"))).alias("first"),
        F.max(F.struct(F.col("last_at"), F.col("close"))).alias("latest"),
    ).where(F.col("versions") > 1)
    first, latest = F.col("first.close"), F.col("latest.close")
    return per_session.select(
        "ticker",
        "trade_date",
        "versions",
        first.cast(PRICE_TYPE).alias("first_close"),
        F.col("first.first_at").alias("first_extracted_at"),
        latest.cast(PRICE_TYPE).alias("latest_close"),
        F.col("latest.last_at").alias("latest_extracted_at"),
        simple_return("latest.close", "first.close").alias("change_pct"),
    )


def duplicate_sessions_raw(raw: DataFrame) -> DataFrame:
    """How often each (symbol, trade_date) text was extracted and whether values disagree."""
    close = parse_decimal("close")
    volume = parse_decimal("volume", "decimal(38,0)")
    return raw.groupBy("symbol", "trade_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("_extracted_at").alias("extract_count"),
        F.count_distinct(close).alias("distinct_closes"),
        F.count_distinct(volume).alias("distinct_volumes"),
    ).where(F.col("row_count") > 1)


def profile_field_coverage(raw_overview: DataFrame, placeholders: Sequence[str] = ("None", "-", "")) -> DataFrame:
    """Fill rate, placeholder count and distinct values of every profile field.

    The wide table is unpivoted to (field, value) so all fields share one
    aggregate; distinct counts need one shuffle on (field, value).
    """
    fields = [c for c in raw_overview.columns if c not in ("symbol", "_extracted_at", "_source_series")]
    total = raw_overview.agg(F.count(F.lit(1)).alias("total"))
    if not fields:
        return total.where(F.lit(False)).select(F.lit(None).cast("string").alias("field_name"), "total")
    long = raw_overview.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("field_name"), F.col(c).cast("string").alias("value")) for c in fields
    ])))
    per_field = long.groupBy("field_name").agg(
        F.count("value").alias("filled"),
        F.count_if(F.col("value").isin(list(placeholders))).alias("placeholder"),
        F.count_distinct("value").alias("distinct_values"),
    )
    # One literal row per field so that fields of an empty table still appear.
    names = raw_overview.sparkSession.createDataFrame([(c,) for c in fields], "field_name string")
    out = names.join(per_field, "field_name", "left")
    total_value = total.select("total").scalar()
    return out.select(
        "field_name",
        total_value.alias("total"),
        F.coalesce("filled", F.lit(0)).cast("bigint").alias("filled"),
        F.coalesce("placeholder", F.lit(0)).cast("bigint").alias("placeholder"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
    )


def distinct_symbols_approx(named_raw: dict[str, DataFrame], lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct symbols per raw source and extract month.

    Uses mergeable HLL sketches, so each task sketches its own rows and only
    sketches cross the shuffle. At 2^14 buckets the relative error is under
    one percent, and small sets are counted exactly.
    """
    out = None
    for source, raw in named_raw.items():
        month = F.date_format(utc_date(F.col("_extracted_at")), "yyyy-MM")
        rows = raw.groupBy(month.alias("extract_month")).agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("symbol", lg_config_k)).alias("approx_symbols")
        ).select(F.lit(source).alias("source_name"), "extract_month", "approx_symbols")
        out = rows if out is None else out.unionByName(rows)
    return out


# --- company history -------------------------------------------------------------

TRACKED = ["company_name", "sector", "industry", "exchange", "currency"]


def company_history(raw_overview: DataFrame) -> DataFrame:
    """Validity intervals of each company's descriptive attributes.

    One profile per (ticker, extract time) by the staging tie rule; a new
    version starts wherever the tracked attributes differ from the previous
    extract's (NULL equals NULL), reverts included.
    """
    per_extract = keep_latest(type_companies(raw_overview), ["ticker", "_extracted_at"], COMPANY_PREFERENCE)
    w = by_ticker("ticker", "_extracted_at")
    attrs = F.struct(*[F.col(c) for c in TRACKED])
    prev = F.lag(attrs).over(w)
    marked = per_extract.select("ticker", *TRACKED, "_extracted_at",
                                (prev.isNull() | ~attrs.eqNullSafe(prev)).alias("_starts"))
    versions = marked.where("_starts")
    valid_to = F.lead("_extracted_at").over(by_ticker("ticker", "_extracted_at"))
    return versions.select(
        "ticker", *TRACKED,
        F.col("_extracted_at").alias("valid_from"),
        valid_to.alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


# --- per-ticker history measures ---------------------------------------------------


def ticker_coverage(returns: DataFrame, raw: DataFrame, companies: DataFrame) -> DataFrame:
    """Span, density, long gaps, extract count and profile presence per ticker."""
    spans = returns.groupBy("ticker").agg(
        F.min("trade_date").alias("first_trade_date"),
        F.max("trade_date").alias("last_trade_date"),
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("days_since_prev_session") > 5).alias("long_gaps"),
    )
    extracts = raw.groupBy(F.col("symbol").alias("ticker")).agg(
        F.count_distinct("_extracted_at").alias("extracts"),
        F.max("_extracted_at").alias("last_extracted_at"),
    )
    profiled = companies.select("ticker", F.lit(True).alias("_p"))
    joined = spans.join(extracts, "ticker", "left").join(profiled, "ticker", "left")
    return joined.select(
        "ticker", "first_trade_date", "last_trade_date", "sessions", "long_gaps",
        F.coalesce("extracts", F.lit(0)).cast("bigint").alias("extracts"),
        "last_extracted_at",
        F.coalesce("_p", F.lit(False)).alias("has_profile"),
    )


def golden_cross_events(rolling: DataFrame) -> DataFrame:
    """Sessions where the trend flag flips between false and true."""
    prev = F.lag("golden_cross_flag").over(by_ticker())
    flagged = rolling.select("ticker", "trade_date", "golden_cross_flag", "close_ma_30_session",
                             "close_ma_50_session", prev.alias("_prev"))
    event = (F.when(F.col("golden_cross_flag") & ~F.col("_prev"), "golden_cross")
             .when(~F.col("golden_cross_flag") & F.col("_prev"), "death_cross"))
    return flagged.select("ticker", "trade_date", event.alias("event"), "close_ma_30_session",
                          "close_ma_50_session").where(F.col("event").isNotNull())


def max_drawdown(staged: DataFrame) -> DataFrame:
    """Deepest fall of the close from its running peak, per ticker.

    One pass of the ticker window finds the running peak (earliest session
    among equal peaks) and the drawdown; a partial aggregate on the same
    partitioning picks the deepest, earliest trough.
    """
    w = by_ticker().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    day = F.datediff(F.col("trade_date"), F.lit("1970-01-01").cast("date"))
    closes = staged.where(F.col("close_price").isNotNull()).select("ticker", "trade_date", "close_price")
    peaked = closes.select(
        "ticker", "trade_date", "close_price",
        F.max(F.struct(F.col("close_price").alias("peak"), (-day).alias("neg_day"))).over(w).alias("_peak"),
    )
    peak = F.col("_peak.peak")
    dd = F.when(peak == 0, F.lit(0.0)).otherwise(1.0 - F.col("close_price").cast("double") / peak.cast("double"))
    scored = peaked.select(
        "ticker", "trade_date", dd.alias("dd"),
        F.date_add(F.lit("1970-01-01").cast("date"), (-F.col("_peak.neg_day")).cast("int")).alias("peak_date"),
    )
    best = scored.groupBy("ticker").agg(
        F.max(F.struct(F.col("dd"), (-F.datediff("trade_date", F.lit("1970-01-01").cast("date"))).alias("nd"),
                       F.col("trade_date"), F.col("peak_date"))).alias("b")
    )
    has_dd = F.col("b.dd") > 0
    return best.select(
        "ticker",
        F.col("b.dd").alias("max_drawdown"),
        F.when(has_dd, F.col("b.peak_date")).alias("peak_date"),
        F.when(has_dd, F.col("b.trade_date")).alias("trough_date"),
    )


def range_252_session(staged: DataFrame, rows: int = 252) -> DataFrame:
    """Trailing 252-session high and low and the close's distance below the high."""
    frame = trailing(rows)
    ranged = staged.select(
        "ticker", "trade_date", "close_price",
        F.max("high_price").over(frame).alias("high_252_session"),
        F.min("low_price").over(frame).alias("low_252_session"),
    )
    return ranged.select(
        "ticker", "trade_date", "high_252_session", "low_252_session",
        ratio_minus_one(F.col("close_price"), F.col("high_252_session")).alias("pct_from_high"),
    )


def monthly_returns(staged: DataFrame) -> DataFrame:
    """Month-end close per ticker and month, and the return from the previous month-end."""
    month = F.date_format("trade_date", "yyyy-MM")
    last_close_day = F.when(F.col("close_price").isNotNull(), F.col("trade_date"))
    months = staged.groupBy("ticker", month.alias("month")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.max_by("close_price", last_close_day).alias("month_close"),
    )
    prev = F.lag("month_close").over(by_ticker("ticker", "month"))
    return months.select(
        "ticker", "month", "sessions", "month_close",
        ratio_minus_one(F.col("month_close"), prev).alias("monthly_return"),
    )


def return_quantiles_approx(returns: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 1st, 5th, 50th, 95th and 99th percentiles of each ticker's returns.

    Mergeable quantile sketches with rank error at most 1/accuracy of the
    count, well inside one percent.
    """
    qs = [0.01, 0.05, 0.5, 0.95, 0.99]
    agg = returns.where(F.col("daily_return").isNotNull()).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("daily_return", qs, accuracy).alias("q"),
    )
    names = ["p01", "p05", "p50", "p95", "p99"]
    return agg.select("ticker", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def weekly_daily_reconcile(staged_weekly: DataFrame, staged_daily: DataFrame) -> DataFrame:
    """Each vendor weekly bar against the bar rebuilt from that week's daily sessions.

    Weeks run Monday to Sunday. The daily side is aggregated per (ticker,
    week) first, so the join is one row to one row.
    """
    week = F.date_trunc("week", F.col("trade_date")).cast("date")
    daily = staged_daily.groupBy("ticker", week.alias("_week")).agg(
        F.min_by("open_price", "trade_date").alias("daily_open"),
        F.max("high_price").alias("daily_high"),
        F.min("low_price").alias("daily_low"),
        F.max_by("close_price", "trade_date").alias("daily_close"),
        F.sum("volume").alias("daily_volume"),
    )
    weekly = staged_weekly.select(
        "ticker", "trade_date", week.alias("_week"),
        F.col("open_price").alias("weekly_open"), F.col("high_price").alias("weekly_high"),
        F.col("low_price").alias("weekly_low"), F.col("close_price").alias("weekly_close"),
        F.col("volume").alias("weekly_volume"),
    )
    joined = weekly.join(daily, ["ticker", "_week"], "inner")
    pairs = [("weekly_open", "daily_open"), ("weekly_high", "daily_high"), ("weekly_low", "daily_low"),
             ("weekly_close", "daily_close"), ("weekly_volume", "daily_volume")]
    agrees = F.lit(True)
    for a, b in pairs:
        agrees = agrees & F.coalesce(F.col(a) == F.col(b), F.lit(False))
    return joined.select(
        "ticker", "trade_date", "weekly_open", "daily_open", "weekly_high", "daily_high", "weekly_low",
        "daily_low", "weekly_close", "daily_close", "weekly_volume",
        F.col("daily_volume").cast("bigint").alias("daily_volume"),
        agrees.alias("agrees"),
    )


# --- cross-sectional, per session ---------------------------------------------------


def market_breadth(performance: DataFrame) -> DataFrame:
    """Advancers, decliners and trend counts per session."""
    r, flag = F.col("daily_return"), F.col("golden_cross_flag")
    agg = performance.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("tickers"),
        F.count_if(r > 0).alias("advancing"),
        F.count_if(r < 0).alias("declining"),
        F.count_if(r == 0).alias("unchanged"),
        F.count_if(flag).alias("uptrend"),
        F.count_if(~flag).alias("downtrend"),
        F.count_if(flag.isNull()).alias("insufficient"),
    )
    both = F.col("uptrend") + F.col("downtrend")
    return agg.withColumn("pct_uptrend", F.when(both > 0, F.col("uptrend").cast("double") / both))


def sector_daily_summary(report: DataFrame) -> DataFrame:
    """Tickers, mean return, uptrend count and total volume per sector and session."""
    return report.groupBy("sector", "trade_date").agg(
        F.count(F.lit(1)).alias("tickers"),
        F.avg("daily_return").alias("avg_daily_return"),
        F.count_if(F.col("trend_label") == "Uptrend").alias("uptrend_tickers"),
        F.sum("volume").cast("bigint").alias("total_volume"),
    )


def top_movers_daily(performance: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` biggest gainers and losers of every session.

    A row-number filter per (date, direction); Spark applies the limit
    before the shuffle as well, so at most ``k`` rows per date and task move.
    """
    base = performance.where(F.col("daily_return").isNotNull()).select("trade_date", "ticker", "daily_return")
    out = None
    for direction, order in (("gainer", F.col("daily_return").desc()), ("loser", F.col("daily_return").asc())):
        w = Window.partitionBy("trade_date").orderBy(order, F.col("ticker").asc())
        ranked = base.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
            "trade_date", F.lit(direction).alias("direction"), "rank", "ticker", "daily_return"
        )
        out = ranked if out is None else out.unionByName(ranked)
    return out


def volatility_rank_daily(performance: DataFrame) -> DataFrame:
    """Rank and percentile of each ticker's volatility within its session."""
    vol = "volatility_30_session_annualized"
    base = performance.where(F.col(vol).isNotNull()).select("trade_date", "ticker", vol)
    by_date = Window.partitionBy("trade_date")
    desc = by_date.orderBy(F.col(vol).desc())
    asc = by_date.orderBy(F.col(vol).asc())
    n = F.count(F.lit(1)).over(by_date)
    smaller = (F.rank().over(asc) - 1).cast("double")
    return base.select(
        "trade_date", "ticker", vol,
        F.rank().over(desc).cast("bigint").alias("vol_rank"),
        F.when(n > 1, smaller / (n - 1)).otherwise(F.lit(0.0)).alias("vol_percentile"),
    )


def latest_ticker_scorecard(report: DataFrame) -> DataFrame:
    """Each ticker's own most recent report row."""
    cols = ["company_name", "sector", "trade_date", "close_price", "daily_return",
            "volatility_30_session_annualized", "trend_label", "days_from_latest"]
    best = report.groupBy("ticker").agg(F.max_by(F.struct(*cols), "trade_date").alias("r"))
    return best.select("ticker", *[F.col(f"r.{c}").alias(c) for c in cols])
