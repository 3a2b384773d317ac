"""Follow-up analyses: sector co-movement, holes in the extracts, repairs, restatements, history and signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.columns import parse_date, parse_decimal, simple_return, utc_date
from tickerlake.operators.indicators import by_ticker
from tickerlake.operators.staging import COMPANY_PREFERENCE, PRICE_PREFERENCE, keep_latest, type_companies, type_prices
from tickerlake.session import spread

PRICE_COLUMNS = ["open_price", "high_price", "low_price", "close_price", "volume"]


def sector_index_correlation(returns: DataFrame, companies: DataFrame) -> DataFrame:
    """Correlation of each ticker's returns with the mean return of its sector on the same sessions.

    The sector mean is one row per sector and session, so the work is linear
    in the returns. NULL when either series is constant or has one session.
    """
    known = returns.where("daily_return is not null").select("ticker", "trade_date", "daily_return").join(
        companies.where("sector is not null").select("ticker", "sector"), "ticker")
    index = known.groupBy("sector", "trade_date").agg(F.avg("daily_return").alias("index_return"))
    spread = F.stddev_pop("daily_return") * F.stddev_pop("index_return")
    return known.join(index, ["sector", "trade_date"]).groupBy("ticker", "sector").agg(
        F.count("*").alias("sessions"),
        F.when(spread > 0, F.covar_pop("daily_return", "index_return") / spread).alias("correlation"))


def missing_sessions(staged: DataFrame) -> DataFrame:
    """Runs of market sessions that a ticker lacks between its first and last session.

    A date is a market session when at least half of the tickers that span it
    traded. Sessions are numbered, and a run is a jump in a ticker's numbers.
    """
    rows = staged.where(F.col("trade_date") <= utc_date(F.col("_extracted_at"))).select("ticker", "trade_date")
    spans = rows.groupBy("ticker").agg(F.min("trade_date").alias("first"), F.max("trade_date").alias("last"))
    # One row per date: few enough for one task.
    upto = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0).alias("n")
    events = (
        rows.groupBy("trade_date").agg(F.count("*").alias("traded"))
        .join(spans.groupBy(F.col("first").alias("trade_date")).agg(F.count("*").alias("begun")), "trade_date", "left")
        .join(spans.groupBy(F.col("last").alias("trade_date")).agg(F.count("*").alias("ended")), "trade_date", "left")
        .fillna(0)
    )
    spanning = F.sum("begun").over(upto) - F.sum("ended").over(upto) + F.col("ended")
    calendar = events.withColumn("market", 2 * F.col("traded") >= spanning).withColumn(
        "number", F.sum(F.when(F.col("market"), 1).otherwise(zero)).over(upto))
    # A span may begin or end on a date that is no session; the run then starts after it or ends before it.
    place = (
        F.when(F.col("market") | (F.col("trade_date") == F.col("first")), F.col("number"))
        .when(F.col("trade_date") == F.col("last"), F.col("number") + 1)
    )
    placed = rows.join(calendar.select("trade_date", "market", "number"), "trade_date").join(spans, "ticker").select(
        "ticker", "trade_date", place.alias("number")).where("number is not null")
    before = F.lag("number").over(Window.partitionBy("ticker").orderBy("trade_date"))
    gaps = placed.withColumn("before", before).where("number > before + 1").select(
        "ticker", (F.col("before") + 1).alias("from"), (F.col("number") - 1).alias("to"))
    sessions = calendar.where("market")
    return gaps.join(sessions.select(F.col("number").alias("from"), F.col("trade_date").alias("first_missing")), "from").join(
        sessions.select(F.col("number").alias("to"), F.col("trade_date").alias("last_missing")), "to").select(
        "ticker", "first_missing", "last_missing", (F.col("to") - F.col("from") + 1).alias("missing_sessions"))


def repair_failed_sessions(raw: DataFrame) -> DataFrame:
    """Staged bars that fail a check, each with the newest sound bar the vendor sent for its session."""
    sound = F.expr(
        "open_price is not null and close_price is not null and high_price >= low_price and volume >= 0 and "
        "open_price between low_price and high_price and close_price between low_price and high_price")
    bar = F.struct(*PRICE_PREFERENCE)
    newest = type_prices(raw).groupBy("ticker", "trade_date").agg(
        F.max(F.struct(*PRICE_PREFERENCE, F.coalesce(sound, F.lit(False)).alias("sound"))).alias("staged"),
        F.max(F.when(sound, bar)).alias("repair"))
    return newest.where("not staged.sound").select(
        "ticker", "trade_date", F.col("staged._extracted_at").alias("failed_extracted_at"),
        F.col("repair._extracted_at").alias("repair_extracted_at"), *[F.col(f"repair.{c}").alias(c) for c in PRICE_COLUMNS])


def price_change_log(raw: DataFrame) -> DataFrame:
    """The raw daily log without rows that repeat the extract before them; the newest row of a session stays."""
    texts = ["close", "open", "high", "low", "volume"]
    numbers = [F.col(c).cast("decimal(28,9)").alias(f"_{c}") for c in texts]
    single = raw.groupBy("symbol", "trade_date", "_extracted_at").agg(
        F.max(F.struct(*numbers, *texts, "_source_series")).alias("bar"))
    extracts = Window.partitionBy("symbol", "trade_date").orderBy("_extracted_at")
    values = F.struct(*[F.col(f"bar._{c}") for c in texts])
    kept = single.select(
        "*", F.lag(values).over(extracts).eqNullSafe(values).alias("same"),
        F.lead("_extracted_at").over(extracts).isNull().alias("newest")).where("newest or not same")
    return kept.select("symbol", "trade_date", "_extracted_at", "bar._source_series",
                       *[f"bar.{c}" for c in ("open", "high", "low", "close", "volume")])


def profile_as_of_session(performance: DataFrame, raw_overview: DataFrame) -> DataFrame:
    """Each session with the newest company profile extracted on or before its day."""
    typed = type_companies(raw_overview).withColumn("trade_date", utc_date(F.col("_extracted_at")))
    daily = keep_latest(typed, ["ticker", "trade_date"], COMPANY_PREFERENCE)
    profile = F.struct("company_name", "sector", "industry", "market_cap", F.col("_extracted_at").alias("profile_extracted_at"))
    known = daily.select("ticker", "trade_date", F.lit(None).cast("struct<close_price:decimal(28,9),daily_return:double>")
                         .alias("session"), profile.alias("profile"))
    sessions = performance.select("ticker", "trade_date", F.struct("close_price", "daily_return").alias("session"))
    order = Window.partitionBy("ticker").orderBy("trade_date", F.col("session").isNotNull()).rowsBetween(
        Window.unboundedPreceding, 0)
    return sessions.unionByName(known, allowMissingColumns=True).withColumn(
        "profile", F.last("profile", ignorenulls=True).over(order)).where("session is not null").select(
        "ticker", "trade_date", "session.*", "profile.*")


def trend_backtest(metrics: DataFrame) -> DataFrame:
    """Return of holding each ticker only while the previous session was in uptrend, and of holding it throughout."""
    order = by_ticker()
    growth = F.ln(F.col("close_price").cast("double") / F.lag("close_price").over(order).cast("double"))
    traded = metrics.where("close_price > 0").select(
        "ticker", growth.alias("growth"), F.lag("golden_cross_flag").over(order).alias("held")).where(
        "growth is not null and held is not null")
    return traded.groupBy("ticker").agg(
        F.count("*").alias("sessions"), F.count_if("held").alias("held_sessions"),
        F.expm1(F.sum(F.when(F.col("held"), F.col("growth")).otherwise(0.0))).alias("strategy_return"),
        F.expm1(F.sum("growth")).alias("buy_hold_return"))


def split_adjusted_prices(staged: DataFrame, raw_actions: DataFrame) -> DataFrame:
    """Prices, volumes and returns as if past splits and dividends had not moved the price.

    Of the extracts of an action the newest counts, which may withdraw it. An
    action scales every session before its ex-date: a split by its ratio, a
    dividend by its share of the last close before it. Actions without an
    extracted session on or after the ex-date are not in the prices yet and
    change nothing; nor do dividends that are no part of a known close.
    """
    actions = keep_latest(
        raw_actions.select(
            F.col("symbol").alias("ticker"), parse_date("ex_date").alias("trade_date"), "_extracted_at",
            parse_decimal("split_ratio").alias("ratio"), parse_decimal("dividend_per_share").alias("dividend")),
        ["ticker", "trade_date"], ["_extracted_at", "ratio", "dividend"],
    ).where("ratio > 0 or dividend > 0").drop("_extracted_at")
    # An action stands between the sessions before its ex-date and those from it on.
    events = spread(staged.withColumn("session", F.lit(True)).unionByName(
        actions.withColumn("session", F.lit(False)), allowMissingColumns=True), "ticker")
    ticker = Window.partitionBy("ticker")
    forwards = ticker.orderBy("trade_date", "session")
    backwards = ticker.orderBy(F.desc("trade_date"), F.desc("session"))
    traded = F.col("session") & (F.col("trade_date") <= utc_date(F.col("_extracted_at")))
    before = F.last("close_price", ignorenulls=True).over(forwards).cast("double")
    events = events.select(
        "*", before.alias("before"), F.coalesce(F.max(traded).over(backwards), F.lit(False)).alias("reached"))
    counts = ~F.col("session") & F.col("reached")
    split = F.when(counts & (F.col("ratio") > 0), F.col("ratio").cast("double")).otherwise(1.0)
    paid = F.col("dividend").cast("double")
    left = F.when(counts & (paid > 0) & (paid < F.col("before")), 1 - paid / F.col("before")).otherwise(1.0)
    scaled = events.select(
        "*", F.product(left / split).over(backwards).alias("price_factor"),
        F.product(split).over(backwards).alias("volume_factor")).where("session")
    adjusted = scaled.select(
        "ticker", "trade_date", "close_price", "price_factor",
        *[(F.col(c).cast("double") * F.col("price_factor")).alias(f"adjusted_{c}") for c in PRICE_COLUMNS[:4]],
        (F.col("volume") * F.col("volume_factor")).alias("adjusted_volume"))
    previous = F.lag("adjusted_close_price").over(ticker.orderBy("trade_date"))
    return adjusted.withColumn("previous", previous).withColumn(
        "adjusted_return", simple_return("adjusted_close_price", "previous")).drop("previous")
