"""Tickers that stop arriving while their source as a whole looks fresh, noticed from streams of the raw logs.

The stream keeps, for each ticker of a source, the periods in which it was
never silent for longer than the source's warning threshold. That is all a
later extract can change: it falls into a period, prolongs one, joins two or
begins a new one. The state therefore grows with a ticker's silences, not with
its extracts, and comes out the same in any order of arrival.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickerlake.operators.quality import ERROR, FRESHNESS, WARN

PERIODS = "source_name string, symbol string, begins array<bigint>, ends array<bigint>"


def joined_periods(periods: Iterable[tuple[int, int]], longest_gap: int) -> list[tuple[int, int]]:
    """Periods in time order, with those at most ``longest_gap`` apart made one."""
    joined: list[tuple[int, int]] = []
    for begin, end in sorted(periods):
        if joined and begin - joined[-1][1] <= longest_gap:
            joined[-1] = (joined[-1][0], max(joined[-1][1], end))
        else:
            joined.append((begin, end))
    return joined


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per extract and ticker of a batch: an extract repeats its time on every session."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        yield from table.group_by(table.column_names).aggregate([]).to_batches()


def _update_periods(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take a ticker's new extract times into its periods; returns them all."""
    longest_gap = _micros(FRESHNESS[key[0]][0])
    periods = list(zip(*state.get)) if state.exists else []
    for chunk in chunks:
        periods = joined_periods([*periods, *((at, at) for at in chunk["at"].unique().tolist())], longest_gap)
    begins, ends = map(list, zip(*periods))
    state.update((begins, ends))
    yield pd.DataFrame({"source_name": [key[0]], "symbol": [key[1]], "begins": [begins], "ends": [ends]})


def _micros(threshold) -> int:
    return int(threshold.total_seconds()) * 1_000_000


def silences_stream(raw: dict[str, DataFrame], workspace: str) -> DataFrame:
    """Silences of every ticker after all that has arrived in the streamed raw logs.

    Each micro-batch writes the periods of the tickers it changed to a folder
    of its own, which a repeated batch replaces; the newest of a ticker count.
    """
    extracts = reduce(DataFrame.unionByName, [
        rows.where("symbol is not null and _extracted_at is not null").select(
            F.lit(name).alias("source_name"), "symbol", F.unix_micros("_extracted_at").alias("at"))
        for name, rows in raw.items()])
    changed = extracts.mapInArrow(_distinct, extracts.schema).groupBy("source_name", "symbol").applyInPandasWithState(
        _update_periods, PERIODS, "begins array<bigint>, ends array<bigint>", "update", GroupStateTimeout.NoTimeout)
    path = f"{workspace}/periods"

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/stream_batch={batch_id}")

    changed.writeStream.outputMode("update").foreachBatch(store).option(
        "checkpointLocation", f"{workspace}/_checkpoint").trigger(availableNow=True).start().awaitTermination()
    return silences(extracts.sparkSession.read.schema(f"{PERIODS}, stream_batch bigint").parquet(path))


def silences(periods: DataFrame) -> DataFrame:
    """The gaps between a ticker's periods, and the one since its last if the source has gone on for long enough."""
    latest = periods.groupBy("source_name", "symbol").agg(F.max_by(F.struct("begins", "ends"), "stream_batch").alias("p")).select(
        "source_name", "symbol", "p.*")
    newest = latest.groupBy("source_name").agg(F.max(F.element_at("ends", -1)).alias("newest"))
    gaps = latest.select("source_name", "symbol", "begins", F.posexplode("ends").alias("i", "silent_from")).select(
        "source_name", "symbol", "silent_from", F.get("begins", F.col("i") + 1).alias("resumed_at"))
    limits = [F.create_map(*[F.lit(x) for name, pair in FRESHNESS.items() for x in (name, _micros(pair[i]))])[F.col("source_name")]
              for i in (0, 1)]
    # One row for each source.
    graded = gaps.join(F.broadcast(newest), "source_name").withColumn(
        "silence", F.coalesce("resumed_at", "newest") - F.col("silent_from")).where(F.col("silence") > limits[0])
    return graded.select(
        "source_name", "symbol", F.timestamp_micros("silent_from").alias("silent_from"),
        F.timestamp_micros("resumed_at").alias("resumed_at"), F.when(F.col("silence") > limits[1], ERROR).otherwise(WARN).alias("status"))
