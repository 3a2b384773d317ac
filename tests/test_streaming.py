"""Streaming jobs end equal to their batch forms, whatever the micro-batch split and order."""

from __future__ import annotations

import datetime as dt
import json
import shutil

from tests.factories import raw_rows, series
from tickerlake.operators.indicators import daily_returns, rolling_metrics
from tickerlake.operators.staging import stage_prices
from tickerlake.streaming import jobs as streams


def _as_files(spark, frames, folder):
    """Write each frame as one numbered Parquet file in ``folder``."""
    folder.mkdir()
    for i, df in enumerate(frames):
        tmp = folder.parent / f"_tmp{i}"
        df.coalesce(1).write.parquet(str(tmp))
        part = next(tmp.glob("*.parquet"))
        shutil.copyfile(part, folder / f"{i:03d}.parquet")
    return str(folder)


def test_metrics_stream_equals_batch_with_late_and_restated_sessions(spark, tmp_path):
    d = dt.datetime
    late = raw_rows(spark, [
        ("AAA", "2026-01-01", d(2026, 5, 1), "1", "1", "1", "0.5", "1"),   # a session older than all others
        ("AAA", "2026-02-02", d(2026, 5, 1), "1", "1", "1", "99", "1"),    # a restatement
    ])
    frames = [series(spark, "AAA", range(40, 100), start=dt.date(2026, 1, 2)), late,
              series(spark, "BBB", range(1, 45))]
    src = _as_files(spark, frames, tmp_path / "raw")
    schema = spark.read.parquet(src).schema
    out = streams.metrics_stream(streams.stream_source(spark, src, schema, max_files=1), str(tmp_path / "ws"),
                                 buckets=4)
    expected = rolling_metrics(daily_returns(stage_prices(spark.read.parquet(src))))
    assert out.columns == expected.columns
    assert {tuple(r) for r in out.collect()} == {tuple(r) for r in expected.collect()}
