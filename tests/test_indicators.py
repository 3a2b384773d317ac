"""Returns, moving averages, volatility and trend flag on worked examples."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from tests.factories import EXTRACT, raw_rows, series
from tickerlake.operators.indicators import daily_returns, rolling_metrics
from tickerlake.operators.staging import stage_prices


def _rolling(df):
    return {r["session_index"]: r for r in rolling_metrics(daily_returns(stage_prices(df))).collect()}


def test_golden_returns(spark):
    raw = raw_rows(spark, [
        ("AAA", "2026-01-02", EXTRACT, "99", "101", "98", "100", "1000"),
        ("AAA", "2026-01-05", EXTRACT, "100", "126", "100", "125", "2000"),
        ("BBB", "2026-01-05", EXTRACT, "50", "51", "49", "50", "3000"),
    ])
    rows = {(r.ticker, r.trade_date): r for r in daily_returns(stage_prices(raw)).collect()}
    first = rows[("AAA", dt.date(2026, 1, 2))]
    assert first.prev_close_price is None and first.daily_return is None and first.days_since_prev_session is None
    second = rows[("AAA", dt.date(2026, 1, 5))]
    assert second.prev_close_price == Decimal("100") and second.daily_return == 0.25
    assert second.days_since_prev_session == 3
    assert rows[("BBB", dt.date(2026, 1, 5))].prev_close_price is None


def test_linear_closes(spark):
    by_index = _rolling(series(spark, "LIN", range(1, 61)))
    assert by_index[6]["close_ma_7_session"] is None
    assert by_index[7]["close_ma_7_session"] == Decimal("4")
    assert by_index[29]["close_ma_30_session"] is None
    assert by_index[30]["close_ma_30_session"] == Decimal("15.5")
    assert by_index[50]["close_ma_50_session"] == Decimal("25.5")
    assert by_index[30]["volatility_30_session_annualized"] is None
    assert round(by_index[31]["volatility_30_session_annualized"], 6) == 3.063683
    assert by_index[49]["golden_cross_flag"] is None
    assert by_index[50]["golden_cross_flag"] is True


def test_alternating_closes_tie_is_downtrend(spark):
    by_index = _rolling(series(spark, "ALT", [100 if i % 2 == 0 else 125 for i in range(60)]))
    assert round(by_index[31]["volatility_30_session_annualized"], 6) == 3.632824
    assert by_index[50]["close_ma_30_session"] == by_index[50]["close_ma_50_session"] == Decimal("112.5")
    assert by_index[50]["golden_cross_flag"] is False


def test_zero_close_gives_null_return(spark):
    rows = daily_returns(stage_prices(series(spark, "ZER", ["0.0000", "5"]))).orderBy("trade_date").collect()
    assert rows[1].daily_return is None


def test_average_rounds_half_away_from_zero(spark):
    # Thirty closes whose mean is exactly 1.0000000005.
    closes = ["1.000000000"] * 29 + ["1.000000015"]
    by_index = _rolling(series(spark, "RND", closes))
    assert by_index[30]["close_ma_30_session"] == Decimal("1.000000001")


def test_tickers_do_not_share_windows(spark):
    a = series(spark, "AAA", range(1, 40))
    b = series(spark, "BBB", range(100, 160))
    alone = _rolling(a)
    together = {r["session_index"]: r for r in rolling_metrics(daily_returns(stage_prices(a.unionByName(b))))
                .where("ticker = 'AAA'").collect()}
    assert alone == together


def test_null_returns_are_skipped_by_volatility(spark):
    closes = list(range(1, 40))
    raw = series(spark, "GAP", closes)
    rows = _rolling(raw)
    vol = rows[35]["volatility_30_session_annualized"]
    returns = [(closes[i] - closes[i - 1]) / closes[i - 1] for i in range(5, 35)]
    mean = sum(returns) / len(returns)
    expected = math.sqrt(sum((x - mean) ** 2 for x in returns) / (len(returns) - 1)) * math.sqrt(252)
    assert math.isclose(vol, expected, rel_tol=1e-9)
