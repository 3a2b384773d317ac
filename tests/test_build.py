"""The gated build publishes the report only when no error-level check fails."""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import functions as F

from tests.factories import EXTRACT, series
from tickerlake import session
from tickerlake.operators.indicators import daily_returns, rolling_metrics
from tickerlake.operators.marts import company_dimension, performance_fact, ticker_report
from tickerlake.operators.staging import stage_companies, stage_prices
from tickerlake.plans import build, jobs
from tickerlake.plans.build import build_layers, check_report, gated_build

COMPANY_SCHEMA = ("symbol string, _extracted_at timestamp, _source_series string, Name string, Sector string, "
                  "Industry string, Exchange string, Currency string, MarketCapitalization string")


def _raw(spark, with_orphan: bool):
    daily = series(spark, "AAA", range(1, 61))
    if with_orphan:
        daily = daily.unionByName(series(spark, "ZZZ", range(1, 10)))
    weekly = series(spark, "AAA", range(1, 5)).withColumn("_source_series", F.lit("Weekly Time Series"))
    overview = spark.createDataFrame([("AAA", EXTRACT, "OVERVIEW", "A", "ENERGY", "Oil", "NYSE", "USD", "5")],
                                     COMPANY_SCHEMA)
    return {"raw_daily_prices": daily, "raw_weekly_prices": weekly, "raw_company_overview": overview}


def test_clean_build_publishes(spark, tmp_path):
    layers = build_layers(spark, _raw(spark, False), None, str(tmp_path / "ws"), dt.datetime(2026, 6, 1))
    out = gated_build(layers)
    rows = out.collect()
    assert len(rows) == 113
    assert all(r.report_published for r in rows)
    # Closes climbing from 1 give 100% moves and high volatility: both only warn.
    assert {(r.check_name, r.status) for r in rows if r.status != "pass"} == {
        ("return_outlier", "warn"), ("volatility_below_2", "warn")}
    assert spark.read.parquet(str(tmp_path / "ws" / "rpt_ticker_dashboard")).count() == 60


def test_orphan_blocks_the_report(spark, tmp_path):
    layers = build_layers(spark, _raw(spark, True), None, str(tmp_path / "ws"), dt.datetime(2026, 6, 1))
    report = {(r.model, r.check_name): r for r in check_report(layers).collect()}
    assert report[("fct_daily_prices", "relationship_dim_companies")].failures == 1
    assert report[("fct_daily_prices", "relationship_dim_companies")].status == "error"
    out = gated_build(layers).collect()
    assert not any(r.report_published for r in out)
    assert not (tmp_path / "ws" / "rpt_ticker_dashboard").exists()


def test_report_counts_faults_across_tables(spark, tmp_path):
    """A clean build whose facts then get a repeated session, another close, a future session and an unknown ticker."""
    t = build_layers(spark, _raw(spark, False), None, str(tmp_path / "ws"), dt.datetime(2026, 6, 1))
    one = t.price_fact.orderBy("trade_date").limit(1)
    future = one.withColumns({"trade_date": F.lit(dt.date(2999, 1, 1)), "daily_price_key": F.lit("x")})
    stranger = one.withColumns({"ticker": F.lit("ZZZ"), "daily_price_key": F.lit("y")})
    performance = t.performance.withColumn(
        "close_price", F.when(F.col("trade_date") == "2026-01-05", F.lit(1).cast("decimal(28,9)")).otherwise(F.col("close_price")))
    spoiled = dataclasses.replace(t, price_fact=t.price_fact.union(one).union(future).union(stranger), performance=performance)
    found = {(r.model, r.check_name): r.failures for r in check_report(spoiled).collect() if r.status == "error"}
    assert found == {
        ("fct_daily_prices", "unique_daily_price_key"): 2, ("fct_daily_prices", "unique_ticker_trade_date"): 2,
        ("fct_daily_prices", "relationship_dim_companies"): 1, ("fct_daily_prices", "not_future"): 1,
        ("tests", "marts_agree_on_close_price"): 1, ("tests", "no_future_trade_dates"): 1,
        ("fct_ticker_performance_daily", "close_in_range"): 1}


def test_daily_run_reports_landed_sessions(spark, data_dir):
    """The report equals one over the raw logs joined with the new bars and profiles, built without storing anything."""
    root = f"{data_dir}/sf0.001"
    prices = spark.read.parquet(f"{root}/raw_daily_prices.parquet").unionByName(
        jobs.run_flatten_daily_responses(spark, root), allowMissingColumns=True)
    profiles = spark.read.parquet(f"{root}/raw_company_overview.parquet").unionByName(
        jobs.run_flatten_overview_responses(spark, root), allowMissingColumns=True)
    performance = performance_fact(rolling_metrics(daily_returns(stage_prices(prices))))
    expected = ticker_report(performance, company_dimension(stage_companies(profiles)))
    got = jobs.run_daily_run(spark, root)
    assert got.columns == expected.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))


def test_build_in_many_small_tasks_publishes(spark, tmp_path, monkeypatch):
    """The keys of large facts are counted in more tasks, with the same outcome."""
    monkeypatch.setattr(session, "TASK_ROWS", 10)
    layers = build_layers(spark, _raw(spark, False), None, str(tmp_path / "ws"), dt.datetime(2026, 6, 1))
    rows = gated_build(layers).collect()
    assert len(rows) == 113
    assert all(r.report_published for r in rows)


def test_all_steps_of_a_large_build_run_in_small_tasks(spark, tmp_path, monkeypatch):
    """Every stored layer is computed in as many tasks as its rows need; the session keeps its own settings."""
    names = ["spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"]
    own, used = [spark.conf.get(n) for n in names], {}

    def publish(df, path):
        used[path.rpartition("/")[2]] = int(spark.conf.get(names[0]))
        return plain(df, path)

    plain = build.publish
    monkeypatch.setattr(build, "publish", publish)
    monkeypatch.setattr(session, "TASK_ROWS", 10)
    layers = build_layers(spark, _raw(spark, False), None, str(tmp_path / "ws"), dt.datetime(2026, 6, 1))
    check_report(layers)
    assert {"stg_daily_prices", "int_daily_returns", "int_rolling_windows", "check_report"} <= set(used)
    assert set(used.values()) == {6}
    assert [spark.conf.get(n) for n in names] == own
