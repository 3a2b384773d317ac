"""Append-only raw logs: widening appends, overwrites and the all-or-nothing ingest.

A raw table is a Parquet folder whose files may carry different column
sets; it is read with schema merging. Each append writes the batch with the
table's columns in their stored order followed by the new names, so the
merged schema keeps that order.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlake.session import spread
from tickerlake.sources import responses as resp
from tickerlake.sources.tables import RAW_DAILY, RAW_OVERVIEW, RAW_TABLES, RAW_WEEKLY, publish


# The function whose responses feed each raw table.
FUNCTIONS = {RAW_DAILY: resp.DAILY, RAW_WEEKLY: resp.WEEKLY, RAW_OVERVIEW: resp.OVERVIEW}


def tell_case_apart(spark: SparkSession, names: Sequence[str]) -> None:
    """Make the session read column names exactly if some of ``names`` differ in case only.

    The setting stays on, because the returned table can only be read with it.
    """
    if len({n.lower() for n in names}) < len(names):
        spark.conf.set("spark.sql.caseSensitive", "true")


def read_raw(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored raw table with every column any file carries, or None if it does not exist."""
    try:
        return spark.read.option("mergeSchema", "true").parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "COLUMN_ALREADY_EXISTS":
            spark.conf.set("spark.sql.caseSensitive", "true")
            return read_raw(spark, path)
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def widened_schema(existing: StructType | None, batch: DataFrame) -> list[tuple[str, str]]:
    """Stored columns in their order, then the batch's new names in first-seen order."""
    cols: list[tuple[str, str]] = []
    seen = set()
    if existing is not None:
        for f in existing.fields:
            cols.append((f.name, f.dataType.simpleString()))
            seen.add(f.name)
    for f in batch.schema.fields:
        if f.name not in seen:
            cols.append((f.name, f.dataType.simpleString()))
            seen.add(f.name)
    return cols


def align(batch: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """The batch projected onto ``columns``; absent ones are typed NULLs."""
    have = set(batch.columns)
    return batch.select(*[
        (F.col(name) if name in have else F.lit(None)).cast(dtype).alias(name) for name, dtype in columns
    ])


def append_widen(batch: DataFrame, path: str) -> int:
    """Append ``batch`` to the raw table at ``path``, adding columns it has not seen.

    Returns the number of rows appended, observed during the write itself.
    """
    spark = batch.sparkSession
    existing = read_raw(spark, path)
    columns = widened_schema(existing.schema if existing is not None else None, batch)
    tell_case_apart(spark, [name for name, _ in columns])
    aligned = align(batch, columns)
    obs = Observation("append")
    aligned.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(path)
    return int(obs.get["rows"])


def with_appended(stored: DataFrame, path: str) -> DataFrame:
    """A stored raw table together with the batches appended at ``path``, new columns last."""
    appended = read_raw(stored.sparkSession, path)
    tell_case_apart(stored.sparkSession, list({*stored.columns, *(appended.columns if appended is not None else [])}))
    return stored if appended is None else stored.unionByName(appended, allowMissingColumns=True)


def keep_rejected(rejected: DataFrame, path: str) -> int:
    """Add rejected responses to the quarantine table, except those that an earlier try has put there."""
    stored = read_raw(rejected.sparkSession, path)
    if stored is not None:
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in rejected.columns]
        rejected = rejected.alias("new").join(stored.alias("old"), same, "left_anti")
    return append_widen(rejected, path)


def overwrite(batch: DataFrame, path: str) -> int:
    """Replace the raw table with ``batch``; returns the rows written."""
    obs = Observation("overwrite")
    batch.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(obs.get["rows"])


@dataclass(frozen=True)
class RawPaths:
    """Where the three raw logs and the quarantine table live."""

    daily: str
    weekly: str
    overview: str
    quarantine: str

    def by_table(self) -> dict[str, str]:
        return {RAW_DAILY: self.daily, RAW_WEEKLY: self.weekly, RAW_OVERVIEW: self.overview}


def flatten_batches(responses: DataFrame, tables: Sequence[str] = RAW_TABLES) -> dict[str, DataFrame]:
    """The raw batches a response table yields for ``tables``."""
    flatten = {
        RAW_DAILY: lambda: resp.flatten_prices(responses, resp.DAILY, extra_fields=True),
        RAW_WEEKLY: lambda: resp.flatten_prices(responses, resp.WEEKLY, extra_fields=True),
        RAW_OVERVIEW: lambda: resp.flatten_overview(responses),
    }
    return {name: flatten[name]() for name in tables}


def stage_batches(batches: dict[str, DataFrame], staging: str) -> dict[str, DataFrame]:
    """Write each batch once to a staging folder and read it back.

    Later steps (the emptiness test and the appends) then reuse the written
    rows instead of parsing every body again, and a lost executor only
    repeats the step it was running.
    """
    spark = next(iter(batches.values())).sparkSession
    staged = {}
    for name, batch in batches.items():
        tell_case_apart(spark, batch.columns)
        location = f"{staging}/{name}"
        if "trade_date" in batch.columns:
            # Each task's bars land ordered by symbol and session, as the vendor series are read.
            batch = batch.sortWithinPartitions("symbol", "trade_date")
        batch.write.mode("overwrite").parquet(location)
        staged[name] = spark.read.parquet(location)
    return staged


def store_parsed(responses: DataFrame, path: str, typed: bool = False) -> DataFrame:
    """Parse the bodies once and store the result.

    Bodies are long but compress so well that a single task would read them
    all, so they are first dealt out evenly.
    """
    responses = spread(responses)
    parsed = resp.reject_unreadable(responses) if typed else resp.parse_responses(responses)
    return publish(parsed.withColumn("body", F.when(F.col("status") != resp.OK, F.col("body"))), path)


def ingest_responses(
    responses: DataFrame, paths: RawPaths, staging: str, tables: Sequence[str] = RAW_TABLES, typed: bool = False
) -> DataFrame:
    """Land one response batch into the raw logs; returns rows appended per table.

    Rejected responses go to the quarantine table with their reason. If any
    of the flattened batches is empty, a warning names it and nothing is appended.
    A rerun after a stop appends the batch again; staging keeps the newest
    observation of each key, so repeated rows never change staged results.
    With ``typed``, responses that the raw logs' typing could not read are
    rejected too. Bodies are parsed once, into the staging folder.
    """
    spark = responses.sparkSession
    responses = store_parsed(responses, f"{staging}/parsed", typed)
    _, rejected = resp.split_responses(responses)
    keep_rejected(rejected, paths.quarantine)
    staged = stage_batches(flatten_batches(responses, tables), staging)
    counts = {name: df.count() for name, df in staged.items()}
    appended = {name: 0 for name in staged}
    if empty := [name for name, n in counts.items() if n == 0]:
        logging.getLogger(__name__).warning("No rows for %s; nothing is appended", ", ".join(empty))
    else:
        for name, df in staged.items():
            appended[name] = append_widen(df, paths.by_table()[name])
    return spark.createDataFrame(list(appended.items()), "table_name string, rows_appended bigint")


def overwrite_daily(responses: DataFrame, path: str, staging: str) -> DataFrame | None:
    """Replace the raw daily table with the flattened daily batch.

    An empty batch leaves the table as it was and is logged as a warning.
    Returns the stored table, or None if there is none.
    """
    spark = responses.sparkSession
    staged = stage_batches({RAW_DAILY: resp.flatten_prices(responses, resp.DAILY, extra_fields=True)}, staging)
    batch = staged[RAW_DAILY]
    if not batch.isEmpty():
        overwrite(batch, path)
    else:
        logging.getLogger(__name__).warning("The batch has no daily prices; %s is left unchanged", path)
    return read_raw(spark, path)
