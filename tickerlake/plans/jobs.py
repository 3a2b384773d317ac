"""Jobs over a folder of tables: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds the landed ``responses``, the three raw logs and the stored
``price_fact_snapshot``. Jobs that publish a table write it under a fresh
folder in the cluster's shared directory and return the stored result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.columns import utc_date, utc_midnight
from tickerlake.operators import analytics as an
from tickerlake.operators import incremental as inc
from tickerlake.operators import forecast, insights, market, upkeep
from tickerlake.operators import quality as q
from tickerlake.operators.indicators import daily_returns, rolling_metrics, weekly_rolling_metrics
from tickerlake.operators.marts import company_dimension, performance_fact, ticker_report
from tickerlake.operators.staging import stage_companies, stage_prices, stage_prices_as_of
from tickerlake.plans.build import LayerTables, build_layers, check_report, gated_build, report_to_check
from tickerlake.session import new_workspace
from tickerlake.sources import raw_store
from tickerlake.streaming import jobs as streams
from tickerlake.streaming.silences import silences_stream
from tickerlake.sources import responses as resp
from tickerlake.sources.tables import (
    PRICE_FACT_SNAPSHOT,
    RAW_ACTIONS,
    RAW_DAILY,
    RAW_OVERVIEW,
    RAW_WEEKLY,
    RESPONSES,
    publish,
    read_table,
    table_path,
)

# Point in time used by the point-in-time staging job.
AS_OF_DEFAULT = "2025-01-01 00:00:00"
# Sessions from this day on test the volatility forecast instead of teaching it.
HOLDOUT_DEFAULT = dt.date(2026, 1, 1)
PRICE_FACT_MODEL = "fct_daily_prices"
PERFORMANCE_MODEL = "fct_ticker_performance_daily"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def _raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# --- staging and indicators ----------------------------------------------------------

def run_stage_prices(spark: SparkSession, root: str) -> DataFrame:
    return stage_prices(_raw(spark, root, RAW_DAILY))


def run_stage_companies(spark: SparkSession, root: str) -> DataFrame:
    return stage_companies(_raw(spark, root, RAW_OVERVIEW))


def run_stage_weekly_prices(spark: SparkSession, root: str) -> DataFrame:
    return stage_prices(_raw(spark, root, RAW_WEEKLY))


def run_stage_prices_as_of(spark: SparkSession, root: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return stage_prices_as_of(_raw(spark, root, RAW_DAILY), as_of)


def run_daily_returns(spark: SparkSession, root: str) -> DataFrame:
    return daily_returns(run_stage_prices(spark, root))


def run_rolling_metrics(spark: SparkSession, root: str) -> DataFrame:
    return rolling_metrics(run_daily_returns(spark, root))


def run_weekly_rolling_metrics(spark: SparkSession, root: str) -> DataFrame:
    return weekly_rolling_metrics(run_stage_weekly_prices(spark, root))


def _performance(spark: SparkSession, root: str, loaded_at=None) -> DataFrame:
    return performance_fact(run_rolling_metrics(spark, root), loaded_at)


def _dimension(spark: SparkSession, root: str, loaded_at=None) -> DataFrame:
    return company_dimension(run_stage_companies(spark, root), loaded_at)


def _report(spark: SparkSession, root: str) -> DataFrame:
    return ticker_report(_performance(spark, root), _dimension(spark, root))


# --- published marts -----------------------------------------------------------------

def run_company_dimension(spark: SparkSession, root: str, loaded_at=None) -> DataFrame:
    ws = new_workspace(spark, "company_dimension")
    return publish(_dimension(spark, root, loaded_at or _now()), f"{ws}/dim_companies")


def run_performance_fact(spark: SparkSession, root: str, loaded_at=None) -> DataFrame:
    ws = new_workspace(spark, "performance_fact")
    return publish(_performance(spark, root, loaded_at or _now()), f"{ws}/fct_ticker_performance_daily")


def run_ticker_report(spark: SparkSession, root: str) -> DataFrame:
    ws = new_workspace(spark, "ticker_report")
    return publish(_report(spark, root), f"{ws}/rpt_ticker_dashboard")


def run_price_fact_build(spark: SparkSession, root: str, loaded_at=None) -> DataFrame:
    ws = new_workspace(spark, "price_fact_build")
    return inc.build_fact(run_stage_prices(spark, root), f"{ws}/fct_daily_prices", loaded_at or _now())


# --- incremental fact ---------------------------------------------------------------------

def _refresh_snapshot(spark: SparkSession, root: str, ws: str, loads: list, new_columns: dict | None = None) -> DataFrame:
    """The stored snapshot after one refresh per load time; only the dates that change are written."""
    snapshot, path, fact = _raw(spark, root, PRICE_FACT_SNAPSHOT), f"{ws}/{PRICE_FACT_MODEL}", None
    for i, loaded_at in enumerate(loads):
        cutoff = inc.cutoff_date(snapshot if fact is None else fact)
        recent = stage_prices(inc.recent(_raw(spark, root, RAW_DAILY), cutoff))
        fact = inc.refresh_fact(recent, path, f"{ws}/_merge{i}", loaded_at, extra_columns=new_columns, snapshot=snapshot)
    return fact


def run_price_fact_incremental(spark: SparkSession, root: str, loaded_at=None) -> DataFrame:
    return _refresh_snapshot(spark, root, new_workspace(spark, "price_fact_incremental"), [loaded_at or _now()])


def run_fact_schema_evolution(spark: SparkSession, root: str, loaded_at=None,
                              new_columns: dict | None = None) -> DataFrame:
    """Incremental refresh whose batch carries columns the fact lacks."""
    ws = new_workspace(spark, "fact_schema_evolution")
    return _refresh_snapshot(spark, root, ws, [loaded_at or _now()], new_columns)


def run_price_fact_rerun(spark: SparkSession, root: str, first_load=None, second_load=None) -> DataFrame:
    """The incremental refresh twice on the same inputs, as after a restart."""
    second_load = second_load or _now()
    first_load = first_load or second_load - dt.timedelta(minutes=1)
    return _refresh_snapshot(spark, root, new_workspace(spark, "price_fact_rerun"), [first_load, second_load])


def run_price_fact_repair(spark: SparkSession, root: str, loaded_at=None) -> DataFrame:
    """Sessions of the stored fact that had to be added or corrected."""
    ws = new_workspace(spark, "price_fact_repair")
    return inc.repair_fact(_raw(spark, root, PRICE_FACT_SNAPSHOT), run_stage_prices(spark, root), f"{ws}/{PRICE_FACT_MODEL}",
                           f"{ws}/_staging", loaded_at or _now())


def run_price_fact_replay(spark: SparkSession, root: str) -> DataFrame:
    return inc.replay_fact(_raw(spark, root, RAW_DAILY))


def merged_price_fact(spark: SparkSession, root: str, loaded_at=None) -> DataFrame:
    """The price fact after the incremental refresh, computed without writing."""
    return inc.merged_fact(_raw(spark, root, PRICE_FACT_SNAPSHOT), run_stage_prices(spark, root),
                           loaded_at or _now())


# --- checks ---------------------------------------------------------------------------

def run_check_staged_prices(spark: SparkSession, root: str) -> DataFrame:
    return q.check_staged_prices(run_stage_prices(spark, root))


def run_check_staged_companies(spark: SparkSession, root: str) -> DataFrame:
    return q.check_staged_companies(run_stage_companies(spark, root))


def run_check_returns(spark: SparkSession, root: str) -> DataFrame:
    return q.check_returns(run_daily_returns(spark, root))


def run_check_session_gaps(spark: SparkSession, root: str) -> DataFrame:
    return q.check_session_gaps(run_daily_returns(spark, root))


def run_check_ma_within_bounds(spark: SparkSession, root: str) -> DataFrame:
    return q.check_ma_within_bounds(run_rolling_metrics(spark, root))


def run_check_volatility_range(spark: SparkSession, root: str) -> DataFrame:
    return q.check_volatility_range(run_rolling_metrics(spark, root))


def run_check_warmup_nulls(spark: SparkSession, root: str) -> DataFrame:
    return q.check_warmup_nulls(run_rolling_metrics(spark, root))


def run_check_volatility_after_warmup(spark: SparkSession, root: str) -> DataFrame:
    return q.check_volatility_after_warmup(run_rolling_metrics(spark, root))


def run_check_performance_flags(spark: SparkSession, root: str) -> DataFrame:
    return q.check_performance_flags(_performance(spark, root))


def run_check_report_rows(spark: SparkSession, root: str) -> DataFrame:
    return q.check_report_rows(_report(spark, root))


def run_check_price_fact_rows(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return q.check_price_fact_rows(merged_price_fact(spark, root), as_of)


def run_check_future_dates(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    facts = {PRICE_FACT_MODEL: merged_price_fact(spark, root), PERFORMANCE_MODEL: _performance(spark, root)}
    return q.check_future_dates(facts, as_of)


def run_check_marts_close_agree(spark: SparkSession, root: str) -> DataFrame:
    return q.check_marts_close_agree(merged_price_fact(spark, root), _performance(spark, root))


def run_check_orphan_tickers(spark: SparkSession, root: str) -> DataFrame:
    facts = {PRICE_FACT_MODEL: merged_price_fact(spark, root), PERFORMANCE_MODEL: _performance(spark, root)}
    return q.check_orphan_tickers(facts, _dimension(spark, root))


def _raw_logs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: _raw(spark, root, name) for name in (RAW_DAILY, RAW_WEEKLY, RAW_OVERVIEW)}


def run_check_raw_required(spark: SparkSession, root: str) -> DataFrame:
    return q.check_raw_required(_raw_logs(spark, root))


def run_source_freshness(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return q.source_freshness(_raw_logs(spark, root), as_of)


def _layers(spark: SparkSession, root: str, name: str) -> LayerTables:
    ws = new_workspace(spark, name)
    return build_layers(
        spark,
        raw=_raw_logs(spark, root),
        snapshot=_raw(spark, root, PRICE_FACT_SNAPSHOT),
        workspace=ws,
        loaded_at=_now(),
    )


def run_check_report(spark: SparkSession, root: str) -> DataFrame:
    return check_report(_layers(spark, root, "check_report"))


def run_gated_build(spark: SparkSession, root: str) -> DataFrame:
    return gated_build(_layers(spark, root, "gated_build"))


# --- responses and raw logs --------------------------------------------------------

def _responses(spark: SparkSession, root: str) -> DataFrame:
    return resp.read_responses(spark, table_path(root, RESPONSES))


def run_classify_responses(spark: SparkSession, root: str) -> DataFrame:
    return resp.classify_only(_responses(spark, root))


def run_quarantine_responses(spark: SparkSession, root: str) -> DataFrame:
    ws = new_workspace(spark, "quarantine_responses")
    return publish(resp.quarantine_responses(_responses(spark, root)), f"{ws}/quarantine")


def run_ingest_status_summary(spark: SparkSession, root: str) -> DataFrame:
    return resp.ingest_status_summary(_responses(spark, root))


def run_safe_field_names(spark: SparkSession, root: str) -> DataFrame:
    return resp.field_name_map(_responses(spark, root))


def run_flatten_daily_responses(spark: SparkSession, root: str) -> DataFrame:
    return resp.flatten_daily(_responses(spark, root))


def run_flatten_weekly_responses(spark: SparkSession, root: str) -> DataFrame:
    return resp.flatten_weekly(_responses(spark, root))


def run_flatten_overview_responses(spark: SparkSession, root: str) -> DataFrame:
    return resp.flatten_overview(_responses(spark, root))


def run_ingest_preview(spark: SparkSession, root: str) -> DataFrame:
    return resp.preview(_responses(spark, root), raw_store.FUNCTIONS)


def raw_paths(folder: str) -> raw_store.RawPaths:
    """Where a run appends its batches; the given raw logs stay as they are and are read together with these."""
    return raw_store.RawPaths(f"{folder}/{RAW_DAILY}", f"{folder}/{RAW_WEEKLY}", f"{folder}/{RAW_OVERVIEW}",
                              f"{folder}/quarantine")


def run_raw_append_widen(spark: SparkSession, root: str) -> DataFrame:
    paths = raw_paths(new_workspace(spark, "raw_append_widen"))
    raw_store.append_widen(resp.flatten_overview(_responses(spark, root)), paths.overview)
    return raw_store.with_appended(_raw(spark, root, RAW_OVERVIEW), paths.overview)


def run_raw_overwrite(spark: SparkSession, root: str) -> DataFrame:
    ws = new_workspace(spark, "raw_overwrite")
    replaced = raw_store.overwrite_daily(_responses(spark, root), raw_paths(ws).daily, f"{ws}/_staging")
    return _raw(spark, root, RAW_DAILY) if replaced is None else replaced


def run_ingest_responses(spark: SparkSession, root: str) -> DataFrame:
    ws = new_workspace(spark, "ingest_responses")
    return raw_store.ingest_responses(_responses(spark, root), raw_paths(ws), f"{ws}/_staging")


def run_daily_run(spark: SparkSession, root: str) -> DataFrame:
    """Land new daily and profile responses, refresh and check every table, and return the report.

    A response that could not be typed is set aside whole, so that it stops
    nothing else. The stored report is replaced only when no error-level check
    fails; the returned rows are the new ones either way.
    """
    ws = new_workspace(spark, "daily_run")
    paths = raw_paths(f"{ws}/landed")
    new = _responses(spark, root).where(F.col("function").isin(resp.DAILY, resp.OVERVIEW))
    raw_store.ingest_responses(new, paths, f"{ws}/_staging", (RAW_DAILY, RAW_OVERVIEW), typed=True)
    raw = {name: raw_store.with_appended(stored, paths.by_table()[name])
           for name, stored in _raw_logs(spark, root).items()}
    layers = build_layers(spark, raw, _raw(spark, root, PRICE_FACT_SNAPSHOT), ws, _now())
    gated_build(layers)
    return report_to_check(layers)


# --- analytics -----------------------------------------------------------------------

def run_restatement_audit(spark: SparkSession, root: str) -> DataFrame:
    return an.restatement_audit(_raw(spark, root, RAW_DAILY))


def run_duplicate_sessions_raw(spark: SparkSession, root: str) -> DataFrame:
    return an.duplicate_sessions_raw(_raw(spark, root, RAW_DAILY))


def run_ticker_coverage(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root, RAW_DAILY)
    return an.ticker_coverage(daily_returns(stage_prices(raw)), raw, run_stage_companies(spark, root))


def run_company_history(spark: SparkSession, root: str) -> DataFrame:
    return an.company_history(_raw(spark, root, RAW_OVERVIEW))


def run_weekly_daily_reconcile(spark: SparkSession, root: str) -> DataFrame:
    return an.weekly_daily_reconcile(run_stage_weekly_prices(spark, root), run_stage_prices(spark, root))


def run_golden_cross_events(spark: SparkSession, root: str) -> DataFrame:
    return an.golden_cross_events(run_rolling_metrics(spark, root))


def run_market_breadth(spark: SparkSession, root: str) -> DataFrame:
    return an.market_breadth(_performance(spark, root))


def run_sector_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return an.sector_daily_summary(_report(spark, root))


def run_top_movers_daily(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return an.top_movers_daily(_performance(spark, root), k)


def run_max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    return an.max_drawdown(run_stage_prices(spark, root))


def run_latest_ticker_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return an.latest_ticker_scorecard(_report(spark, root))


def run_volatility_rank_daily(spark: SparkSession, root: str) -> DataFrame:
    return an.volatility_rank_daily(_performance(spark, root))


def run_range_252_session(spark: SparkSession, root: str) -> DataFrame:
    return an.range_252_session(run_stage_prices(spark, root))


def run_monthly_returns(spark: SparkSession, root: str) -> DataFrame:
    return an.monthly_returns(run_stage_prices(spark, root))


def run_profile_field_coverage(spark: SparkSession, root: str) -> DataFrame:
    return an.profile_field_coverage(_raw(spark, root, RAW_OVERVIEW))


def run_return_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return an.return_quantiles_approx(run_daily_returns(spark, root))


def run_distinct_symbols_approx(spark: SparkSession, root: str) -> DataFrame:
    return an.distinct_symbols_approx(_raw_logs(spark, root))


def run_sector_index_correlation(spark: SparkSession, root: str) -> DataFrame:
    return insights.sector_index_correlation(run_daily_returns(spark, root), run_stage_companies(spark, root))


def run_missing_sessions(spark: SparkSession, root: str) -> DataFrame:
    return insights.missing_sessions(run_stage_prices(spark, root))


def run_repair_failed_sessions(spark: SparkSession, root: str) -> DataFrame:
    return insights.repair_failed_sessions(_raw(spark, root, RAW_DAILY))


def run_price_change_log(spark: SparkSession, root: str) -> DataFrame:
    ws = new_workspace(spark, "price_change_log")
    return publish(insights.price_change_log(_raw(spark, root, RAW_DAILY)), f"{ws}/daily_price_changes")


def run_profile_as_of_session(spark: SparkSession, root: str) -> DataFrame:
    return insights.profile_as_of_session(_performance(spark, root), _raw(spark, root, RAW_OVERVIEW))


def run_trend_backtest(spark: SparkSession, root: str) -> DataFrame:
    return insights.trend_backtest(run_rolling_metrics(spark, root))


def run_split_adjusted_prices(spark: SparkSession, root: str) -> DataFrame:
    return insights.split_adjusted_prices(run_stage_prices(spark, root), _raw(spark, root, RAW_ACTIONS))


def run_closest_peers(spark: SparkSession, root: str) -> DataFrame:
    return market.closest_peers(run_daily_returns(spark, root))


def run_market_totals(spark: SparkSession, root: str) -> DataFrame:
    return market.market_totals(_report(spark, root))


def run_volatility_regimes(spark: SparkSession, root: str) -> DataFrame:
    return market.volatility_regimes(run_daily_returns(spark, root))


def run_volatility_forecast(spark: SparkSession, root: str, holdout_from: dt.date = HOLDOUT_DEFAULT) -> DataFrame:
    return forecast.volatility_forecast(run_rolling_metrics(spark, root), holdout_from)


def run_report_changes(spark: SparkSession, root: str, since: dt.datetime | str | None = None) -> DataFrame:
    """Report rows that are new or differ since a moment, by default a week before the newest price extract."""
    prices, profiles = _raw(spark, root, RAW_DAILY), _raw(spark, root, RAW_OVERVIEW)
    moment = prices.select(F.max("_extracted_at") - F.expr("interval 7 days")).scalar() if since is None else F.lit(since).cast("timestamp")
    known = F.col("_extracted_at") <= moment
    old, new = (
        ticker_report(performance_fact(rolling_metrics(daily_returns(stage_prices(p)))), company_dimension(stage_companies(c)))
        for p, c in ((prices.where(known), profiles.where(known)), (prices, profiles)))
    return market.report_changes(old, new)


# --- upkeep --------------------------------------------------------------------------

def run_fetch_plan(spark: SparkSession, root: str) -> DataFrame:
    return upkeep.fetch_plan(_responses(spark, root), _raw_logs(spark, root))


def run_withdraw_extracts(spark: SparkSession, root: str, from_time: dt.datetime | str | None = None,
                          to_time: dt.datetime | str | None = None, loaded_at=None) -> DataFrame:
    """Take the price extracts of a period back, by default those of the newest extract's day (UTC).

    Their raw rows go to a table of their own, which readers of the log leave
    out, and the stored fact falls back to what the other extracts say.
    Returns the sessions that changed.
    """
    ws, raw = new_workspace(spark, "withdraw_extracts"), _raw(spark, root, RAW_DAILY)
    newest = F.lit(raw.select(F.max(utc_date(F.col("_extracted_at")))).first()[0]).cast("date")
    start = utc_midnight(newest) if from_time is None else F.lit(from_time).cast("timestamp")
    end = utc_midnight(F.date_add(newest, 1)) - F.expr("interval 1 microsecond") if to_time is None else F.lit(to_time).cast("timestamp")
    wrong = upkeep.extracted_between(start, end)
    effects = publish(upkeep.withdrawal_effects(raw, wrong), f"{ws}/effects")
    withdrawn = publish(raw.where(wrong), f"{ws}/{RAW_DAILY}_withdrawn")
    upkeep.withdraw_from_fact(_raw(spark, root, PRICE_FACT_SNAPSHOT), upkeep.without_withdrawn(raw, withdrawn), wrong,
                              f"{ws}/{PRICE_FACT_MODEL}", loaded_at or _now())
    return effects


# --- streaming -----------------------------------------------------------------------

def _stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    path = table_path(root, name)
    return streams.stream_source(spark, path, spark.read.parquet(path).schema)


def run_stream_ingest_responses(spark: SparkSession, root: str) -> DataFrame:
    ws = new_workspace(spark, "stream_ingest_responses")
    return streams.ingest_stream(_stream(spark, root, RESPONSES), raw_paths(ws), ws)


def run_stream_price_fact_upsert(spark: SparkSession, root: str) -> DataFrame:
    ws = new_workspace(spark, "stream_price_fact_upsert")
    return streams.upsert_stream(_stream(spark, root, RAW_DAILY), f"{ws}/fct_daily_prices", ws)


def run_stream_rolling_metrics(spark: SparkSession, root: str) -> DataFrame:
    ws = new_workspace(spark, "stream_rolling_metrics")
    return streams.metrics_stream(_stream(spark, root, RAW_DAILY), ws)


def run_stream_ticker_silences(spark: SparkSession, root: str) -> DataFrame:
    logs = {name: _stream(spark, root, name) for name in (RAW_DAILY, RAW_WEEKLY, RAW_OVERVIEW)}
    return silences_stream(logs, new_workspace(spark, "stream_ticker_silences"))
