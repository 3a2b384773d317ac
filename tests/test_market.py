"""Peers, regimes, report changes and fact repairs on small made-up histories."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.factories import series
from tickerlake.operators import incremental as inc
from tickerlake.operators import market
from tickerlake.operators.indicators import daily_returns, rolling_metrics
from tickerlake.operators.marts import company_dimension, performance_fact, price_fact, ticker_report
from tickerlake.operators.quality import check_marts_close_agree
from tickerlake.operators.staging import stage_companies, stage_prices

DAY = dt.date(2024, 1, 1)
L0, L1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)


def returns_table(spark, histories):
    rows = [(t, DAY + dt.timedelta(days=i), None if r is None else float(r)) for t, rs in histories.items() for i, r in enumerate(rs)]
    return spark.createDataFrame(rows, "ticker string, trade_date date, daily_return double")


def test_peers_equal_all_pairs(spark, monkeypatch):
    """Over several blocks, with gaps, a constant series, a copy and a series too short to compare."""
    monkeypatch.setattr(market, "PEER_BLOCK", 4)
    rng = np.random.default_rng(3)
    base = rng.standard_normal(60)
    made = {f"T{i:02d}": [None if rng.random() < 0.2 else x for x in base * rng.random() + rng.standard_normal(60)] for i in range(12)}
    made |= {"COPY": made["T03"], "FLAT": [0.01] * 60, "NEW": [0.1, 0.2, 0.3]}
    found = {(r.ticker, r["rank"]): r for r in market.closest_peers(returns_table(spark, made), 3, 20).collect()}
    for ticker, mine in made.items():
        scored = []
        for peer, other in made.items():
            both = np.array([(a, b) for a, b in zip(mine, other) if a is not None and b is not None])
            if peer != ticker and len(both) >= 20 and np.ptp(both, axis=0).min() > 0:
                scored.append((-np.corrcoef(both.T)[0, 1], peer, len(both)))
        for i, (low, peer, shared) in enumerate(sorted(scored)[:3], 1):
            r = found.pop((ticker, i))
            assert r.correlation == pytest.approx(-low) and r.common_sessions == shared
            assert r.peer == peer or {r.peer, peer} == {"COPY", "T03"}
    assert not found


def test_returns_of_peers_are_computed_once(spark, monkeypatch):
    """Also when each task compares its blocks in several tiles."""
    rng = np.random.default_rng(5)
    made = returns_table(spark, {f"T{i}": rng.standard_normal(30) for i in range(9)})
    whole = {tuple(r)[:4] for r in market.closest_peers(made, 3, 20).collect()}
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(market, "PEER_TILE", 2)
    assert {tuple(r)[:4] for r in market.closest_peers(made.mapInArrow(counted, made.schema), 3, 20).collect()} == whole
    assert computed.value == 9 * 30


def split_cost(large, starts):
    total = 0.0
    for a, b in itertools.pairwise([*starts, len(large)]):
        k, m = sum(large[a:b]), b - a
        total += -2 * sum(n * math.log(n / m) for n in (k, m - k) if n) + 3 * math.log(len(large))
    return total


def test_regimes_have_the_least_cost():
    rng = np.random.default_rng(4)
    for size in (3, 7, 8, 11, 14):
        for _ in range(20):
            large = rng.random(size) < np.where(np.arange(size) < size // 2, 0.1, 0.9)
            inner = [s for n in range(4) for s in itertools.combinations(range(size), n)]
            splits = [[0, *s] for s in inner if all(b - a >= 4 for a, b in itertools.pairwise([0, *s, size]))] or [[0]]
            best = min(splits, key=lambda s: (round(split_cost(large, s), 9), len(s), s))
            assert market.regime_starts(large, 4) == best


def test_volatility_change_is_found_and_a_bad_price_is_not(spark):
    made = {"TWO": [0.01, -0.01] * 50 + [0.03, -0.03] * 50, "CALM": [0.0] * 200, "JUMP": [0.01, -0.01] * 99 + [5.0, -0.9], "NEW": [0.1]}
    found = market.volatility_regimes(returns_table(spark, made)).orderBy("ticker", "regime").collect()
    assert [(r.ticker, r.regime, r.sessions) for r in found] == [("CALM", 1, 200), ("JUMP", 1, 200), ("NEW", 1, 1), ("TWO", 1, 100), ("TWO", 2, 100)]
    assert found[2].volatility_annualized is None and found[0].volatility_annualized == 0
    assert found[4].first_date == DAY + dt.timedelta(days=100) and found[4].volatility_annualized == pytest.approx(0.03 * 252**0.5, rel=0.01)


def test_report_changes_name_the_columns(spark):
    company = spark.createDataFrame(
        [("AAA", L0, "OVERVIEW", "A", "ENERGY", None, "NYSE", "USD", "5")],
        "symbol string, _extracted_at timestamp, _source_series string, Name string, Sector string, Industry string, "
        "Exchange string, Currency string, MarketCapitalization string")
    dimension = company_dimension(stage_companies(company), L0)

    def report(closes):
        return ticker_report(performance_fact(rolling_metrics(daily_returns(stage_prices(series(spark, "AAA", closes)))), L0), dimension)

    old, new = report([1, 2, 3, 4, 5, 6, 7, 8, 9]), report([1, 2, 3, 4, 5, 6, 7, 8, 10, 11])
    found = market.report_changes(old, new).orderBy("trade_date").collect()
    assert [(r.change, r.old_close_price, r.close_price) for r in found] == [("changed", 9, 10), ("added", None, 11)]
    assert found[0].changed_columns == "open_price,high_price,low_price,close_price,daily_return,close_ma_7_session"
    assert market.report_changes(new, new).count() == 0


def test_repair_brings_the_fact_in_line(spark, tmp_path):
    staged = stage_prices(series(spark, "AAA", range(1, 21)))
    early, late = F.col("trade_date") < "2026-01-07", F.col("trade_date") >= "2026-01-09"
    drifted = staged.where(early | late).withColumn("close_price", F.when(early, F.col("close_price")).otherwise(F.lit(7)).cast("decimal(28,9)"))
    other = stage_prices(series(spark, "GONE", [5]))
    snapshot = price_fact(drifted.union(other), L0).cache()
    repairs = inc.repair_fact(snapshot, staged, str(tmp_path / "fact"), str(tmp_path / "s"), L1).collect()
    assert sorted({(r.action, r.stored_close_price) for r in repairs}, key=str) == [("added", None), ("corrected", 7)]
    fact = inc.read_fact(spark, str(tmp_path / "fact"), snapshot)
    assert fact.count() == 21 and inc.fact_repairs(fact, staged).count() == 0 and check_marts_close_agree(fact, staged).count() == 0
    assert fact.where(F.col("_loaded_at") == F.lit(L1)).count() == len(repairs) and fact.where("ticker = 'GONE'").count() == 1
