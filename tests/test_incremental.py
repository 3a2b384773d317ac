"""Incremental merge of the price fact, its replay, and its streaming form."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tests.factories import raw_rows
from tickerlake.operators import incremental as inc
from tickerlake.operators.marts import PRICE_FACT_COLUMNS, price_fact
from tickerlake.operators.staging import stage_prices
from tickerlake.streaming import jobs as streams

L0, L1, L2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1), dt.datetime(2026, 3, 1)
E1, E2 = dt.datetime(2026, 1, 10), dt.datetime(2026, 1, 13)


def _target(spark, path):
    raw = raw_rows(spark, [
        ("AAA", d, E1, "1", "1", "1", c, "1")
        for d, c in [("2026-01-02", "10"), ("2026-01-05", "11"), ("2026-01-06", "12"), ("2026-01-09", "13")]
    ] + [("BBB", "2026-01-09", E1, "1", "1", "1", "50", "1")])
    inc.write_fact(price_fact(stage_prices(raw), L0), path)


def _source(spark):
    return stage_prices(raw_rows(spark, [
        ("AAA", "2026-01-05", E2, "1", "1", "1", "21", "1"),
        ("AAA", "2026-01-06", E2, "1", "1", "1", "22", "1"),
        ("AAA", "2026-01-09", E2, "1", "1", "1", "13", "1"),
        ("AAA", "2026-01-12", E2, "1", "1", "1", "24", "1"),
    ]))


def _closes(df):
    return {(r.ticker, r.trade_date.isoformat()): (r.close_price, r._loaded_at) for r in df.collect()}


def test_refresh_updates_tail_inserts_new_and_keeps_the_rest(spark, tmp_path):
    path = str(tmp_path / "fact")
    _target(spark, path)
    out = _closes(inc.refresh_fact(_source(spark), path, str(tmp_path / "m"), L1))
    assert out[("AAA", "2026-01-05")] == (Decimal("11"), L0)
    assert out[("AAA", "2026-01-06")] == (Decimal("22"), L1)
    assert out[("AAA", "2026-01-12")] == (Decimal("24"), L1)
    assert out[("BBB", "2026-01-09")] == (Decimal("50"), L0)
    assert len(out) == 6


def test_rerun_changes_only_load_times(spark, tmp_path):
    path = str(tmp_path / "fact")
    _target(spark, path)
    first = _closes(inc.refresh_fact(_source(spark), path, str(tmp_path / "m1"), L1))
    second = _closes(inc.refresh_fact(_source(spark), path, str(tmp_path / "m2"), L2))
    assert {k: v[0] for k, v in first.items()} == {k: v[0] for k, v in second.items()}
    assert second[("AAA", "2026-01-12")][1] == L2 and second[("AAA", "2026-01-06")][1] == L1
    assert second[("AAA", "2026-01-05")][1] == L0


def test_refreshes_over_a_snapshot_write_only_touched_dates(spark, tmp_path):
    _target(spark, str(tmp_path / "old"))
    snapshot, path = inc.read_fact(spark, str(tmp_path / "old")), str(tmp_path / "fact")
    for i, load in enumerate((L1, L2)):
        out = _closes(inc.refresh_fact(_source(spark), path, str(tmp_path / f"m{i}"), load, snapshot=snapshot))
    assert {p.name for p in (tmp_path / "fact").glob("trade*")} == {f"trade_date=2026-01-{d}" for d in ("06", "09", "12")}
    assert len(out) == 6 and out[("AAA", "2026-01-05")] == (Decimal("11"), L0)
    assert out[("AAA", "2026-01-06")] == (Decimal("22"), L1) and out[("AAA", "2026-01-12")] == (Decimal("24"), L2)
    assert out[("BBB", "2026-01-09")] == (Decimal("50"), L0)


def test_empty_target_is_a_first_run(spark, tmp_path):
    out = inc.refresh_fact(_source(spark), str(tmp_path / "none"), str(tmp_path / "m"), L1)
    assert out.count() == 4 and out.columns == PRICE_FACT_COLUMNS


def test_new_columns_widen_the_fact(spark, tmp_path):
    path = str(tmp_path / "fact")
    _target(spark, path)
    out = inc.refresh_fact(_source(spark), path, str(tmp_path / "m"), L1,
                           extra_columns={"split_coefficient": F.lit(1.0)})
    assert out.columns == [*PRICE_FACT_COLUMNS, "split_coefficient"]
    got = {(r.ticker, r.trade_date.isoformat()): r.split_coefficient for r in out.collect()}
    assert got[("AAA", "2026-01-12")] == 1.0 and got[("AAA", "2026-01-02")] is None


def _replay_by_loop(spark, raw, tmp_path):
    """The schedule run literally: one refresh per extract date."""
    days = sorted({r[0] for r in raw.select(F.to_date("_extracted_at")).distinct().collect()})
    path = str(tmp_path / "loop")
    for i, day in enumerate(days):
        visible = raw.where(F.to_date("_extracted_at") <= F.lit(day))
        loaded = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        inc.refresh_fact(stage_prices(visible), path, str(tmp_path / f"m{i}"), loaded)
    return inc.read_fact(spark, path)


def test_replay_equals_running_the_schedule(spark, tmp_path):
    d = dt.datetime
    raw = raw_rows(spark, [
        ("AAA", "2026-01-02", d(2026, 1, 3, 1), "1", "1", "1", "10", "1"),
        ("AAA", "2026-01-05", d(2026, 1, 6, 1), "1", "1", "1", "11", "1"),
        ("AAA", "2026-01-02", d(2026, 1, 6, 2), "1", "1", "1", "15", "1"),
        ("AAA", "2026-01-06", d(2026, 1, 7, 1), "1", "1", "1", "12", "1"),
        ("AAA", "2026-01-07", d(2026, 1, 8, 1), "1", "1", "1", "13", "1"),
        ("BBB", "2026-01-02", d(2026, 1, 8, 5), "1", "1", "1", "20", "1"),
        ("BBB", "2026-01-07", d(2026, 1, 8, 5), "1", "1", "1", "21", "1"),
        ("AAA", "2026-01-05", d(2026, 1, 12, 1), "1", "1", "1", "99", "1"),
        ("AAA", "2026-01-09", d(2026, 1, 12, 1), "1", "1", "1", "14", "1"),
        ("AAA", "2026-01-09", d(2026, 1, 12, 1), "1", "1", "1", "14", "1"),
        ("CCC", "2026-01-30", d(2026, 1, 12, 3), "1", "1", "1", None, "1"),
        ("AAA", "2026-01-09", d(2026, 1, 13, 1), "1", "1", "1", "16", "1"),
        # The run before holds older sessions only; this session still lies before the cutoff.
        ("DDD", "2026-01-08", d(2026, 1, 14, 1), "1", "1", "1", "17", "1"),
    ])
    expected = {tuple(r) for r in _replay_by_loop(spark, raw, tmp_path).collect()}
    got = {tuple(r) for r in inc.replay_fact(raw).collect()}
    assert got == expected


def test_stream_upsert_matches_build_when_older_extracts_arrive_late(spark, tmp_path):
    d = dt.datetime
    batches = [
        [("AAA", "2026-01-02", d(2026, 1, 9), "1", "1", "1", "12", "1")],
        [("AAA", "2026-01-02", d(2026, 1, 3), "1", "1", "1", "10", "1"),
         ("AAA", "2026-01-05", d(2026, 1, 3), "1", "1", "1", "11", "1")],
        [("AAA", "2026-01-05", d(2026, 1, 3), "1", "1", "1", "11.5", "1"),
         ("BBB", "2026-01-05", d(2026, 1, 4), "1", "1", "1", None, "1")],
    ]
    src = tmp_path / "raw"
    for i, rows in enumerate(batches):
        raw_rows(spark, rows).coalesce(1).write.parquet(str(src / f"part{i}"))
    files = sorted(str(p) for p in src.glob("part*/*.parquet"))
    flat = tmp_path / "flat"
    flat.mkdir()
    for i, f in enumerate(files):
        (flat / f"{i:03d}.parquet").write_bytes(open(f, "rb").read())
    schema = spark.read.parquet(str(flat)).schema
    stream = streams.stream_source(spark, str(flat), schema, max_files=1)
    out = streams.upsert_stream(stream, str(tmp_path / "fact"), str(tmp_path / "ws"))
    built = price_fact(stage_prices(spark.read.parquet(str(flat))), L0)
    cols = [c for c in PRICE_FACT_COLUMNS if c != "_loaded_at"]
    assert {tuple(r) for r in out.select(*cols).collect()} == {tuple(r) for r in built.select(*cols).collect()}
