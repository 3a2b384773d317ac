"""The full build: stage, measure, publish, check, and gate the report.

Every layer is written once to the run's folder and read back, so the checks
scan stored tables instead of recomputing the windows, and a lost executor
repeats only the step it was in. The check report reads each stored table
twice at most: once for its rows and once for its keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import incremental as inc
from tickerlake.operators import quality as q
from tickerlake.operators.indicators import daily_returns, rolling_metrics
from tickerlake.operators.marts import company_dimension, performance_fact, ticker_report
from tickerlake.operators.staging import stage_companies, stage_prices
from tickerlake.session import small_tasks
from tickerlake.sources.tables import RAW_DAILY, RAW_OVERVIEW, RAW_WEEKLY, publish

PRICE_FACT_MODEL = "fct_daily_prices"
PERFORMANCE_MODEL = "fct_ticker_performance_daily"
# The report as it is checked; only a passed report is published under its own name.
UNCHECKED_REPORT = "_report_to_check"
FUTURE = "no_future_trade_dates"


@dataclass
class LayerTables:
    """Stored tables of one build."""

    spark: SparkSession
    workspace: str
    raw: dict[str, DataFrame]
    staged_prices: DataFrame
    staged_companies: DataFrame
    returns: DataFrame
    rolling: DataFrame
    dimension: DataFrame
    price_fact: DataFrame
    performance: DataFrame
    close_range: tuple
    as_of: object = None


def build_layers(spark: SparkSession, raw: dict[str, DataFrame], snapshot: DataFrame | None, workspace: str,
                 loaded_at=None, fact_path: str | None = None) -> LayerTables:
    """Stage, measure and publish every layer into ``workspace``.

    The price fact is refreshed incrementally in ``fact_path``, by default a
    folder of the workspace. It builds on ``snapshot``, which is not copied, or
    starts from scratch when there is none.
    """
    with small_tasks(spark, raw[RAW_DAILY].count()):
        return _build_layers(spark, raw, snapshot, workspace, loaded_at, fact_path)


def _build_layers(spark: SparkSession, raw: dict[str, DataFrame], snapshot: DataFrame | None, workspace: str,
                  loaded_at, fact_path: str | None) -> LayerTables:
    closes = Observation("closes")
    # Dealt out evenly first, since staging sorts what a task reads, and a file may hold any number of rows in one piece.
    daily = raw[RAW_DAILY].repartition("symbol", "trade_date", "_extracted_at")
    staged = publish(
        stage_prices(daily).observe(closes, F.min("close_price").alias("low"), F.max("close_price").alias("high")),
        f"{workspace}/stg_daily_prices")
    companies = publish(stage_companies(raw[RAW_OVERVIEW]), f"{workspace}/stg_companies")
    returns = publish(daily_returns(staged), f"{workspace}/int_daily_returns")
    rolling = publish(rolling_metrics(returns), f"{workspace}/int_rolling_windows")
    dimension = publish(company_dimension(companies, loaded_at), f"{workspace}/dim_companies")
    fact_path = fact_path or f"{workspace}/{PRICE_FACT_MODEL}"
    fact = inc.refresh_fact(staged, fact_path, f"{workspace}/_merge", loaded_at, snapshot=snapshot)
    performance = publish(performance_fact(rolling, loaded_at), f"{workspace}/fct_ticker_performance_daily")
    return LayerTables(spark, workspace, raw, staged, companies, returns, rolling, dimension, fact, performance,
                       (closes.get["low"], closes.get["high"]))


def _summaries(t: LayerTables) -> list[DataFrame]:
    keys = ["ticker", "trade_date"]
    price_cols = ["open_price", "high_price", "low_price", "close_price"]
    out: list[DataFrame] = []

    for name in (RAW_DAILY, RAW_WEEKLY, RAW_OVERVIEW):
        raw = t.raw[name]
        required = [c for c in ("symbol", "trade_date", "_extracted_at") if c in raw.columns]
        out.append(q.fold_checks(name, raw, [q.not_null(c) for c in required]))

    out.append(q.fold_checks("stg_daily_prices", t.staged_prices, q.staged_price_checks()))
    out.append(q.duplicate_key_count("stg_daily_prices", "unique_ticker_trade_date", t.staged_prices, keys))

    out.append(q.fold_checks("stg_companies", t.staged_companies, q.company_checks()))
    out.append(q.duplicate_key_count("stg_companies", "unique_ticker", t.staged_companies, ["ticker"]))

    returns_checks = [q.not_null(c) for c in [*keys, *price_cols, "volume", "_extracted_at"]] + q.return_checks()
    returns_checks.append(q.Check("no_long_session_gaps", q.long_gap(), q.WARN, "tests"))
    out.append(q.fold_checks("int_daily_returns", t.returns, returns_checks))
    out.append(q.duplicate_key_count("int_daily_returns", "unique_ticker_trade_date", t.returns, keys))

    rolling_checks = ([q.not_null(c) for c in [*keys, *price_cols, "volume", "_extracted_at", "session_index"]]
                      + q.volatility_checks() + q.warmup_checks())
    rolling_checks.append(q.Check("volatility_present_after_warmup", q.volatility_missing(), model="tests"))
    out.append(q.fold_checks("int_rolling_windows", t.rolling, rolling_checks))
    average, (lowest, highest) = F.col("close_ma_30_session"), t.close_range
    outside = q.Check("ma_30_within_close_bounds", (average < F.lit(lowest)) | (average > F.lit(highest)))
    out.append(q.duplicate_key_count("int_rolling_windows", "unique_ticker_trade_date", t.rolling, keys, [outside]))

    future = F.col("trade_date") > q.as_of_date(t.as_of)
    out.append(q.fold_checks(PRICE_FACT_MODEL, t.price_fact, [
        *q.price_fact_checks(q.as_of_date(t.as_of)), q.Check(FUTURE, future, model="tests")]))
    out.append(q.fact_summary(PRICE_FACT_MODEL, t.price_fact, PERFORMANCE_MODEL, t.performance, t.dimension))

    dim_checks = [q.not_null(c) for c in ["ticker", "company_name", "sector", "exchange", "currency", "market_cap",
                                          "_extracted_at", "_loaded_at"]]
    dim_checks += [c for c in q.company_checks() if not c.name.startswith("not_null_")]
    out.append(q.fold_checks("dim_companies", t.dimension, dim_checks))
    out.append(q.duplicate_key_count("dim_companies", "unique_ticker", t.dimension, ["ticker"]))

    perf_checks = ([q.not_null(c) for c in [*keys, *price_cols, "volume", "_extracted_at", "_loaded_at"]]
                   + q.performance_checks() + [c for c in q.volatility_checks() if c.severity == q.ERROR])
    out.append(q.fold_checks(PERFORMANCE_MODEL, t.performance, [*perf_checks, q.Check(FUTURE, future, model="tests")]))

    report = publish(ticker_report(t.performance, t.dimension), f"{t.workspace}/{UNCHECKED_REPORT}")
    out.append(q.fold_checks("rpt_ticker_dashboard", report, q.report_checks()))
    out.append(q.duplicate_key_count("rpt_ticker_dashboard", "unique_ticker_trade_date", report, keys))
    return out


def check_report(t: LayerTables) -> DataFrame:
    """One row per declared check: model, check, severity, failures and status."""
    with small_tasks(t.spark, t.staged_prices.count()):
        parts = _summaries(t)
        summary = parts[0]
        for p in parts[1:]:
            summary = summary.unionByName(p)
        # A check that spans tables has a part from each.
        whole = summary.groupBy("model", "check_name", "severity").agg(F.sum("failures").alias("failures"))
        return publish(q.graded(whole), f"{t.workspace}/check_report")


def report_to_check(t: LayerTables) -> DataFrame:
    """The report that the checks of this build have read, published or not."""
    return t.spark.read.parquet(f"{t.workspace}/{UNCHECKED_REPORT}")


def gated_build(t: LayerTables) -> DataFrame:
    """Runs every check and publishes the report only when no error-level check failed.

    Returns the check report with ``report_published`` on every row.
    """
    report_rows = check_report(t)
    blocking = q.enforce([r.asDict() for r in report_rows.where(F.col("status") == q.ERROR).collect()])
    published = not blocking
    if published:
        publish(report_to_check(t), f"{t.workspace}/rpt_ticker_dashboard")
    return report_rows.withColumn("report_published", F.lit(published))
