"""Every check finds its violation on a small made-up input, and NULL comparisons pass."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from tests.factories import EXTRACT, raw_rows, series
from tickerlake import session
from tickerlake.operators import quality as q
from tickerlake.operators.indicators import daily_returns, rolling_metrics
from tickerlake.operators.marts import company_dimension, performance_fact, price_fact, ticker_report
from tickerlake.operators.staging import stage_companies, stage_prices

COMPANY_SCHEMA = ("symbol string, _extracted_at timestamp, _source_series string, Name string, Sector string, "
                  "Industry string, Exchange string, Currency string, MarketCapitalization string")


def _names(df, col="check_name"):
    return sorted(r[col] for r in df.collect())


def test_staged_price_checks(spark):
    raw = raw_rows(spark, [
        ("AAA", "2026-01-02", EXTRACT, "5", "4", "6", "7", "-1"),
        ("AAA", "2026-01-05", EXTRACT, "5", None, "4", "4.5", "10"),
    ])
    got = _names(q.check_staged_prices(stage_prices(raw)))
    assert got == ["close_in_range", "high_ge_low", "not_null_high_price", "volume_non_negative"]


def test_company_checks(spark):
    raw = spark.createDataFrame([
        ("AAA", EXTRACT, "OVERVIEW", "A", " ENERGY", None, "NYSE", "USD", "0"),
        ("BBB", EXTRACT, "OVERVIEW", None, None, None, "NYSE", "USD", "5"),
    ], COMPANY_SCHEMA)
    got = {(r.ticker, r.check_name, r.severity) for r in q.check_staged_companies(stage_companies(raw)).collect()}
    assert got == {("AAA", "accepted_sector", "warn"), ("AAA", "market_cap_positive", "error"),
                   ("BBB", "not_null_company_name", "error"), ("BBB", "not_null_sector", "error")}


def test_gaps_and_return_outliers(spark):
    raw = raw_rows(spark, [
        ("AAA", "2026-01-02", EXTRACT, "1", "1", "1", "10", "1"),
        ("AAA", "2026-01-07", EXTRACT, "1", "1", "1", "15", "1"),
        ("AAA", "2026-01-13", EXTRACT, "1", "1", "1", "15", "1"),
    ])
    returns = daily_returns(stage_prices(raw))
    gaps = q.check_session_gaps(returns).collect()
    assert [(r.trade_date, r.days_since_prev_session) for r in gaps] == [(dt.date(2026, 1, 13), 6)]
    assert _names(q.check_returns(returns)) == ["return_outlier"]


def test_rolling_checks_pass_on_clean_data_and_bounds_fail_when_widened(spark):
    rolling = rolling_metrics(daily_returns(stage_prices(series(spark, "AAA", range(1, 61)))))
    assert q.check_warmup_nulls(rolling).count() == 0
    assert q.check_volatility_after_warmup(rolling).count() == 0
    assert q.check_ma_within_bounds(rolling).count() == 0
    volatile = rolling_metrics(daily_returns(stage_prices(series(spark, "VOL", [1, 10] * 30))))
    assert {r.check_name for r in q.check_volatility_range(volatile).collect()} == {"volatility_below_2"}


def test_fact_report_and_orphan_checks(spark):
    raw = series(spark, "AAA", range(1, 61)).unionByName(series(spark, "ORF", range(1, 5)))
    staged = stage_prices(raw)
    fact = price_fact(staged, EXTRACT).unionByName(price_fact(staged.limit(1), EXTRACT))
    names = _names(q.check_price_fact_rows(fact, "2026-02-01"))
    assert "unique_key" in names and "unique_session" in names and "not_future" in names
    companies = spark.createDataFrame([("AAA", EXTRACT, "OVERVIEW", "A", "ENERGY", "Oil", "NYSE", "USD", "5")],
                                      COMPANY_SCHEMA)
    dim = company_dimension(stage_companies(companies), EXTRACT)
    perf = performance_fact(rolling_metrics(daily_returns(staged)), EXTRACT)
    orphans = q.check_orphan_tickers({"fct_daily_prices": fact, "fct_ticker_performance_daily": perf}, dim)
    assert {(r.source_model, r.ticker) for r in orphans.collect()} == {
        ("fct_daily_prices", "ORF"), ("fct_ticker_performance_daily", "ORF")}
    report = ticker_report(perf, dim)
    assert report.count() == 60 and q.check_report_rows(report).count() == 0
    assert q.check_performance_flags(perf).count() == 0


def test_freshness_grades(spark):
    now = dt.datetime(2026, 1, 10, 12)
    tables = {
        name: spark.createDataFrame([(now - age,)], "_extracted_at timestamp")
        for name, age in (("raw_daily_prices", dt.timedelta(hours=35)),
                          ("raw_weekly_prices", dt.timedelta(days=9)),
                          ("raw_company_overview", dt.timedelta(days=61)))
    }
    got = {r.source_name: r.status for r in q.source_freshness(tables, now).collect()}
    assert got == {"raw_daily_prices": "pass", "raw_weekly_prices": "warn", "raw_company_overview": "error"}
    empty = {"raw_daily_prices": spark.createDataFrame([], "_extracted_at timestamp")}
    assert q.source_freshness(empty, now).first().status == "error"


@pytest.fixture(scope="module")
def rolling(spark):
    """Sixty sound sessions of one ticker, stored so that a test can spoil single ones."""
    return rolling_metrics(daily_returns(stage_prices(series(spark, "AAA", range(1, 61))))).cache()


def spoiled(df, index, **columns):
    """``df`` with other values in the session with this index."""
    return df.withColumns({
        name: F.when(F.col("session_index") == index, F.lit(value).cast(df.schema[name].dataType)).otherwise(F.col(name))
        for name, value in columns.items()})


@pytest.mark.parametrize("check, index, column, value, name", [
    (q.check_warmup_nulls, 29, "close_ma_30_session", 5, "ma_30_warmup"),
    (q.check_warmup_nulls, 49, "close_ma_50_session", 5, "ma_50_warmup"),
    (q.check_ma_within_bounds, 40, "close_ma_30_session", 0.5, None),
    (q.check_ma_within_bounds, 40, "close_ma_30_session", 60.5, None),
    (q.check_volatility_after_warmup, 31, "volatility_30_session_annualized", None, None),
    (q.check_volatility_range, 40, "volatility_30_session_annualized", -0.1, "volatility_non_negative"),
    (q.check_performance_flags, 55, "golden_cross_flag", False, "flag_matches_averages"),
    (q.check_performance_flags, 45, "golden_cross_flag", True, "flag_null_without_ma50"),
])
def test_each_metric_check_finds_its_spoiled_session(rolling, check, index, column, value, name):
    day = rolling.where(F.col("session_index") == index).first().trade_date
    before = {tuple(r) for r in check(rolling).collect()}
    (found,) = [r for r in check(spoiled(rolling, index, **{column: value})).collect() if tuple(r) not in before]
    assert found.trade_date == day and (name is None or found.check_name == name)


def test_facts_that_disagree_and_future_sessions_are_found(rolling):
    fact = price_fact(rolling, EXTRACT)
    changed = spoiled(rolling, 7, close_price=99)
    (differs,) = q.check_marts_close_agree(fact, changed).collect()
    assert (differs.close_from_daily_prices, differs.close_from_performance) == (7, 99)
    future = spoiled(rolling, 60, trade_date=dt.date(2999, 1, 1))
    facts = {"fct_daily_prices": fact, "fct_ticker_performance_daily": future}
    assert [tuple(r) for r in q.check_future_dates(facts, "2030-01-01").collect()] == [
        ("AAA", dt.date(2999, 1, 1), "fct_ticker_performance_daily")]


def test_merge_key_is_the_hash_of_ticker_and_date(rolling):
    key = price_fact(rolling, EXTRACT).where("trade_date = '2026-01-02'").first().daily_price_key
    assert key == hashlib.md5(b"AAA-2026-01-02").hexdigest() == "24f03e98421d28c6736a760e610b056e"


def test_keys_of_the_facts_are_counted_in_small_tasks(rolling):
    """Counting keys takes far more memory than shuffling them, so small partitions are not merged."""
    performance = performance_fact(rolling, EXTRACT)
    summary = q.fact_summary("prices", price_fact(rolling, EXTRACT), "performance", performance, performance.select("ticker"))
    plan = summary._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan and "REPARTITION_BY_COL" not in plan


def test_more_rows_of_the_facts_make_more_tasks(rolling, monkeypatch):
    """Memory for counting keys grows with the rows of a task, so their number is bounded."""
    monkeypatch.setattr(session, "TASK_ROWS", 10)
    prices, performance = price_fact(rolling, EXTRACT), performance_fact(rolling, EXTRACT)
    summary = q.fact_summary("prices", prices, "performance", performance, performance.select("ticker"))
    tasks = -(-3 * prices.count() // 10)
    assert tasks > 4
    assert f"{tasks}), REPARTITION_BY_NUM" in summary._jdf.queryExecution().executedPlan().toString()
    assert {r.failures for r in summary.collect()} == {0}
