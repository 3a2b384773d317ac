"""Every job with a SQL statement of its result agrees with DuckDB running that SQL."""

from __future__ import annotations

import pytest
from pyspark.sql.types import DoubleType, FloatType

from tests.helpers import assert_same_rows, duckdb_rows
from tickerlake.plans import jobs
from tickerlake.plans.result_sql import BY_QUERY

JOBS = {
    "stage_prices": jobs.run_stage_prices,
    "stage_weekly_prices": jobs.run_stage_weekly_prices,
    "stage_prices_as_of": jobs.run_stage_prices_as_of,
    "stage_companies": jobs.run_stage_companies,
    "daily_returns": jobs.run_daily_returns,
    "rolling_metrics": jobs.run_rolling_metrics,
    "weekly_rolling_metrics": jobs.run_weekly_rolling_metrics,
    "ticker_report": jobs.run_ticker_report,
    "check_session_gaps": jobs.run_check_session_gaps,
    "check_staged_prices": jobs.run_check_staged_prices,
    "check_returns": jobs.run_check_returns,
    "check_warmup_nulls": jobs.run_check_warmup_nulls,
    "check_volatility_after_warmup": jobs.run_check_volatility_after_warmup,
    "check_volatility_range": jobs.run_check_volatility_range,
    "check_ma_within_bounds": jobs.run_check_ma_within_bounds,
    "check_raw_required": jobs.run_check_raw_required,
    "check_staged_companies": jobs.run_check_staged_companies,
    "restatement_audit": jobs.run_restatement_audit,
    "duplicate_sessions_raw": jobs.run_duplicate_sessions_raw,
    "market_breadth": jobs.run_market_breadth,
    "golden_cross_events": jobs.run_golden_cross_events,
    "monthly_returns": jobs.run_monthly_returns,
    "range_252_session": jobs.run_range_252_session,
    "max_drawdown": jobs.run_max_drawdown,
    "top_movers_daily": jobs.run_top_movers_daily,
    "volatility_rank_daily": jobs.run_volatility_rank_daily,
    "weekly_daily_reconcile": jobs.run_weekly_daily_reconcile,
    "sector_daily_summary": jobs.run_sector_daily_summary,
    "latest_ticker_scorecard": jobs.run_latest_ticker_scorecard,
    "ticker_coverage": jobs.run_ticker_coverage,
    "company_history": jobs.run_company_history,
    "price_fact_repair": jobs.run_price_fact_repair,
    "market_totals": jobs.run_market_totals,
    "closest_peers": jobs.run_closest_peers,
    "withdraw_extracts": jobs.run_withdraw_extracts,
    "stream_ticker_silences": jobs.run_stream_ticker_silences,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    df = JOBS[name](spark, root)
    cols, expected = duckdb_rows(root, BY_QUERY[name])
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns]
    floats = {i for i, f in enumerate(df.schema.fields) if isinstance(f.dataType, (DoubleType, FloatType))}
    # Sample deviations are summed in a different order by the two engines.
    rel = 1e-6 if any("volatility" in df.columns[i] for i in floats) else 1e-9
    assert_same_rows([tuple(r) for r in df.collect()], expected, floats, rel)
