"""Fetch plan, withdrawn extracts, volatility forecast and silent tickers on small made-up tables."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
from pyspark.sql import functions as F

from tests.factories import raw_rows, series, weekdays
from tickerlake.operators import upkeep
from tickerlake.operators.forecast import volatility_forecast
from tickerlake.operators.indicators import daily_returns, rolling_metrics
from tickerlake.operators.marts import price_fact
from tickerlake.operators.staging import stage_prices
from tickerlake.sources.tables import RAW_DAILY
from tickerlake.streaming.jobs import stream_source
from tickerlake.streaming.silences import joined_periods, silences_stream

NOW = dt.datetime(2026, 3, 1)
HOUR = dt.timedelta(hours=1)


def extracts(spark, rows):
    return spark.createDataFrame(rows, "symbol string, _extracted_at timestamp")


def test_withdrawn_extracts_leave_log_and_fact(spark, tmp_path):
    old, bad = dt.datetime(2026, 1, 6), dt.datetime(2026, 1, 7)
    raw = raw_rows(spark, [
        ("AAA", "2026-01-02", old, "1", "1", "1", "1", "1"), ("AAA", "2026-01-02", bad, "9", "9", "9", "9", "9"),
        ("AAA", "2026-01-02", bad, "9", "9", "9", "9", "9"), ("AAA", "2026-01-05", bad, "8", "8", "8", "8", "8"),
        ("BBB", "2026-01-02", bad, "7", "7", "7", "7", "7"), ("BBB", "2026-01-02", bad + HOUR, "6", "6", "6", "6", "6"),
        ("CCC", "2026-01-01", old, "5", "5", "5", "5", "5"), ("CCC", "2026-01-01", None, "4", "4", "4", "4", "4"),
    ])
    wrong = upkeep.extracted_between(F.lit(bad), F.lit(bad))
    effects = {(r.ticker, str(r.trade_date)): (r.outcome, r.withdrawn_close_price, r.close_price)
               for r in upkeep.withdrawal_effects(raw, wrong).collect()}
    assert effects == {("AAA", "2026-01-02"): ("reverted", 9, 1), ("AAA", "2026-01-05"): ("removed", 8, None)}

    rest = upkeep.without_withdrawn(raw, raw.where(wrong))
    assert rest.columns == raw.columns and rest.count() == 4
    assert upkeep.withdrawal_effects(rest, wrong).count() == 0

    # The fact was loaded before BBB's last extract, and 5 January holds nothing but a withdrawn row.
    fact = price_fact(stage_prices(raw.where(F.col("_extracted_at") <= F.lit(bad))), F.lit(old))
    after = upkeep.withdraw_from_fact(fact, rest, wrong, str(tmp_path / "fact"), F.lit(NOW))
    assert {(r.ticker, str(r.trade_date), int(r.close_price), r._loaded_at) for r in after.collect()} == {
        ("AAA", "2026-01-02", 1, NOW), ("BBB", "2026-01-02", 6, NOW), ("CCC", "2026-01-01", 5, old)}
    assert after.columns == fact.columns
    only = fact.where("trade_date = '2026-01-05'")
    assert upkeep.withdraw_from_fact(only, rest, wrong, str(tmp_path / "none"), F.lit(NOW)).count() == 0


def test_forecast_learns_and_never_looks_ahead(spark):
    """Returns of a constant spread: their usual size tells more than the last thirty."""
    rng = np.random.default_rng(5)
    holdout = dt.date(2026, 9, 1)
    days, rows = weekdays(dt.date(2026, 1, 1), 300), []
    for i in range(50):
        closes = 100 * np.exp(np.cumsum(rng.standard_normal(300) * rng.uniform(0.01, 0.05)))
        rows += [(f"T{i:02d}", d.isoformat(), NOW, *[f"{c:.6f}"] * 4, "1") for d, c in zip(days, closes)]
    raw = raw_rows(spark, rows)
    raw = raw.union(series(spark, "FLAT", [5] * 200))
    made = [volatility_forecast(rolling_metrics(daily_returns(stage_prices(r))), holdout) for r in (
        raw, raw.withColumn("close", F.when(F.col("trade_date") > "2026-10-01", "77").otherwise(F.col("close"))))]
    rows, changed = ({(r.ticker, r.trade_date): r for r in m.collect()} for m in made)
    assert all(r.forecast_volatility >= 0 for r in rows.values()) and min(d for _, d in rows) == holdout
    for key, r in rows.items():
        if key[1] <= dt.date(2026, 10, 1):
            assert abs(r.forecast_volatility - changed[key].forecast_volatility) < 1e-12
    known = [r for r in rows.values() if r.actual_volatility is not None and r.ticker != "FLAT"]
    errors = [np.median([abs(r[c] - r.actual_volatility) for r in known]) for c in ("forecast_volatility", "current_volatility")]
    assert errors[0] < errors[1]
    untaught = volatility_forecast(rolling_metrics(daily_returns(stage_prices(raw))), dt.date(2026, 1, 1))
    assert untaught.where("forecast_volatility <> current_volatility").count() == 0 < untaught.count()


def test_periods_do_not_depend_on_order():
    times = [0, 2, 3, 9, 12, 20]
    for order in itertools.permutations(times):
        periods = []
        for at in [*order, order[0]]:
            periods = joined_periods([*periods, (at, at)], 3)
        assert periods == [(0, 3), (9, 12), (20, 20)]


def test_late_extracts_correct_silences_across_restarts(spark, tmp_path):
    """The log arrives in three parts; the stream stops after each and goes on from its checkpoint."""
    folder = tmp_path / "raw"

    def arrived(*hours, symbol="AAA"):
        extracts(spark, [(symbol, NOW + h * HOUR) for h in hours]).coalesce(1).write.mode("append").parquet(str(folder))
        raw = stream_source(spark, str(folder), spark.read.parquet(str(folder)).schema, max_files=1)
        found = silences_stream({RAW_DAILY: raw}, str(tmp_path / "ws")).collect()
        return {(r.symbol, (r.silent_from - NOW) / HOUR, r.resumed_at and (r.resumed_at - NOW) / HOUR, r.status) for r in found}

    assert arrived(0, 100, 100) == {("AAA", 0, 100, "error")}
    assert arrived(0, 136, symbol="BBB") == {("AAA", 0, 100, "error"), ("BBB", 0, 136, "error")}
    # 36 hours are no silence yet; the late extract splits one.
    assert arrived(50, 0) == {("AAA", 0, 50, "warn"), ("AAA", 50, 100, "warn"), ("BBB", 0, 136, "error")}
    assert arrived(25, 75) == {("BBB", 0, 136, "error")}
