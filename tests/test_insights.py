"""Follow-up analyses on small hand-worked tables. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

from tests.factories import raw_rows, series
from tickerlake.operators import insights
from tickerlake.operators.indicators import daily_returns
from tickerlake.operators.staging import stage_prices

D = dt.datetime


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_correlation_with_the_sector_mean(spark):
    staged = stage_prices(series(spark, "A", [10, 11, 9.9]).union(series(spark, "B", [10, 9, 9.9])).union(
        series(spark, "C", [10, 12, 13])).union(series(spark, "D", [5, 6])))
    companies = spark.createDataFrame([("A", "x"), ("B", "x"), ("C", "y"), ("D", None)], "ticker string, sector string")
    got = {r.ticker: r for r in insights.sector_index_correlation(daily_returns(staged), companies).collect()}
    # A moves by +10 % and -10 %, B by the reverse, so their mean does not move; C is alone in its sector.
    assert set(got) == {"A", "B", "C"} and got["A"].sessions == 2
    assert math.isclose(got["C"].correlation, 1.0)


def test_missing_sessions_ignore_closed_days(spark):
    at, one = D(2026, 2, 1), ("1", "1", "1", "1", "1")
    days = {"A": [1, 2, 5, 6, 7, 8], "B": [1, 2, 5, 6, 7, 8], "C": [1, 5, 8], "D": [2, 3, 8]}
    raw = raw_rows(spark, [(t, f"2026-01-{d:02d}", at, *one) for t, ds in days.items() for d in ds])
    got = _rows(insights.missing_sessions(stage_prices(raw)))
    day = lambda d: dt.date(2026, 1, d)
    # Only D traded on the third, so it is no session and breaks no run.
    assert got == [("C", day(2), day(2), 1), ("C", day(6), day(7), 2), ("D", day(5), day(7), 3)]


def test_repair_takes_the_newest_sound_bar(spark):
    raw = raw_rows(spark, [
        ("A", "2026-01-02", D(2026, 1, 3), "2", "3", "1", "2", "5"),
        ("A", "2026-01-02", D(2026, 1, 4), "2", "3", "1", "2.5", "5"),
        ("A", "2026-01-02", D(2026, 1, 5), "2", "1", "3", "2", "5"),
        ("B", "2026-01-02", D(2026, 1, 5), "2", "3", "1", None, "5"),
        ("C", "2026-01-02", D(2026, 1, 5), "2", "3", "1", "2", "5"),
    ])
    got = {r.ticker: r for r in insights.repair_failed_sessions(raw).collect()}
    assert set(got) == {"A", "B"}
    assert got["A"].repair_extracted_at == D(2026, 1, 4) and float(got["A"].close_price) == 2.5
    assert got["B"].repair_extracted_at is None and got["B"].volume is None


def test_change_log_keeps_first_changed_and_newest_rows(spark):
    bars = [(3, "2"), (4, "2.0"), (5, "9"), (6, "2"), (7, "2"), (8, "2")]
    raw = raw_rows(spark, [("A", "2026-01-02", D(2026, 1, d), "1", "1", "1", c, None) for d, c in bars])
    log = insights.price_change_log(raw.union(raw))
    assert [r[2].day for r in _rows(log)] == [3, 5, 6, 8]
    assert log.columns == raw.select("symbol", "trade_date", "_extracted_at", "_source_series", "open", "high", "low",
                                     "close", "volume").columns
    assert _rows(insights.price_change_log(log)) == _rows(log)


def test_profile_known_on_the_day(spark):
    sessions = spark.createDataFrame(
        [("A", dt.date(2026, 1, d), None, None) for d in (1, 2, 5)] + [("B", dt.date(2026, 1, 1), None, None)],
        "ticker string, trade_date date, close_price decimal(28,9), daily_return double")
    profiles = spark.createDataFrame(
        [("A", D(2026, 1, 2, 23), "old", "x"), ("A", D(2026, 1, 4), "new", None)],
        "symbol string, _extracted_at timestamp, Name string, Sector string").selectExpr(
        "*", "'i' as Industry", "'e' as Exchange", "'c' as Currency", "'5' as MarketCapitalization")
    got = {(r.ticker, r.trade_date.day): (r.company_name, r.sector)
           for r in insights.profile_as_of_session(sessions, profiles).collect()}
    assert got == {("A", 1): (None, None), ("A", 2): ("old", "x"), ("A", 5): ("new", None), ("B", 1): (None, None)}


def test_backtest_trades_on_the_previous_flag(spark):
    rows = [("A", 1, 10, None), ("A", 2, 10, True), ("A", 3, 12, False), ("A", 4, 6, True), ("A", 5, 0, True), ("A", 6, 9, True)]
    metrics = spark.createDataFrame(
        [(t, dt.date(2026, 1, d), float(c), f) for t, d, c, f in rows],
        "ticker string, trade_date date, close_price double, golden_cross_flag boolean")
    (got,) = insights.trend_backtest(metrics).collect()
    assert (got.sessions, got.held_sessions) == (3, 2)
    assert math.isclose(got.strategy_return, 1.2 * 1.5 - 1) and math.isclose(got.buy_hold_return, 1.2 * 0.5 * 1.5 - 1)


def test_splits_and_dividends_are_taken_out(spark):
    day = lambda d: f"2026-01-{d:02d}"
    old, new = D(2026, 1, 6), D(2026, 1, 7)
    # Sessions on 1, 2, 5 and 6 January; the split falls on a Sunday.
    staged = stage_prices(series(spark, "A", [10, 10, 5.5, 5]).union(series(spark, "B", [3, 3])))
    actions = spark.createDataFrame([
        ("A", day(4), new, "2.0000", None), ("A", day(4), new, "2.0000", None), ("A", day(6), old, None, "4.0"),
        ("A", day(6), new, "1.0000", "0.5"), ("A", day(2), new, None, None), ("A", day(2), old, "3.0000", None),
        ("A", day(7), new, "5.0000", None), ("A", "2025-12-01", new, "7.0000", "1"), ("B", day(2), new, None, "3"),
        ("C", day(2), new, "2.0000", None),
    ], "symbol string, ex_date string, _extracted_at timestamp, split_ratio string, dividend_per_share string")
    rows = insights.split_adjusted_prices(staged, actions).orderBy("ticker", "trade_date").collect()
    close = 10 / 2 * (1 - 0.5 / 5.5)
    wanted = [(close, 200, None), (close, 200, 0), (5, 100, 0.1), (5, 100, 0), (3, 100, None), (3, 100, 0)]
    assert len(rows) == len(wanted)
    for row, (price, volume, change) in zip(rows, wanted):
        assert math.isclose(row.adjusted_close_price, price) and math.isclose(row.adjusted_volume, volume)
        assert row.adjusted_return is None if change is None else math.isclose(row.adjusted_return, change, abs_tol=1e-12)


def test_adjusted_prices_stay_dealt_out(spark):
    """Histories take far more memory in a window than in a shuffle, so small partitions are not merged."""
    staged = stage_prices(series(spark, "A", [10, 10]))
    actions = spark.createDataFrame([], "symbol string, ex_date string, _extracted_at timestamp, split_ratio string, dividend_per_share string")
    adjusted = insights.split_adjusted_prices(staged, actions)
    assert adjusted.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
