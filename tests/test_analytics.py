"""Profiles and estimates over whole raw tables against plain Python."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tickerlake.plans import jobs


def table(root, name, columns=None):
    return pq.read_table(f"{root}/{name}.parquet", columns=columns)


@pytest.fixture
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_profile_field_coverage(spark, root):
    profiles = table(root, "raw_company_overview")
    wanted = []
    for name in sorted(set(profiles.column_names) - {"symbol", "_extracted_at", "_source_series"}):
        values = [v for v in profiles[name].to_pylist() if v is not None]
        wanted.append((name, len(profiles), len(values), sum(v in ("None", "-", "") for v in values), len(set(values))))
    assert sorted(map(tuple, jobs.run_profile_field_coverage(spark, root).collect())) == wanted


def test_return_quantiles_lie_near_their_ranks(spark, root):
    returns = defaultdict(list)
    for r in jobs.run_daily_returns(spark, root).where("daily_return is not null").collect():
        returns[r.ticker].append(r.daily_return)
    found = jobs.run_return_quantiles_approx(spark, root).collect()
    assert {r.ticker: r.n for r in found} == {ticker: len(values) for ticker, values in returns.items()}
    for r in found:
        values = sorted(returns[r.ticker])
        for share, value in zip((0.01, 0.05, 0.5, 0.95, 0.99), (r.p01, r.p05, r.p50, r.p95, r.p99)):
            low, high = bisect_left(values, value) + 1, bisect_right(values, value)
            rank = min(max(share * r.n, 1), r.n)
            assert low <= high and low - 0.01 * r.n <= rank <= high + 0.01 * r.n


def test_distinct_symbols_by_source_and_month(spark, root):
    symbols = defaultdict(set)
    for name in ("raw_daily_prices", "raw_weekly_prices", "raw_company_overview"):
        rows = table(root, name, ["symbol", "_extracted_at"])
        for symbol, moment in zip(rows["symbol"].to_pylist(), rows["_extracted_at"].to_pylist()):
            symbols[name, f"{moment:%Y-%m}"].add(symbol)
    found = {(r.source_name, r.extract_month): r.approx_symbols for r in jobs.run_distinct_symbols_approx(spark, root).collect()}
    assert found.keys() == symbols.keys()
    for key, exact in symbols.items():
        count = len(exact - {None})
        assert abs(found[key] - count) <= (0 if count <= 100 else 0.05 * count)
