"""The incrementally merged price fact.

The fact is a Parquet folder partitioned by session date. A refresh reads
the fact's latest date (one scalar), takes the staged rows from a look-back
cutoff on, and rewrites only the date partitions those rows touch: each
touched partition becomes its surviving old rows plus the batch rows. The
merged partitions are first written to a staging folder, so the rewrite
reads finished files rather than the folder it replaces, and a lost executor
repeats only its own task. A refresh may also start from a snapshot that it
does not own: the snapshot stays as it is, and the fact folder holds only the
dates that refreshes have rewritten since.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.functions.columns import utc_date, utc_midnight
from tickerlake.operators.marts import PRICE_FACT_COLUMNS, price_fact
from tickerlake.operators.staging import PRICE_PREFERENCE, keep_latest, type_prices
from tickerlake.sources.tables import publish

LOOKBACK_DAYS = 3


def write_fact(df: DataFrame, path: str, replace_all: bool = True) -> None:
    """Write fact rows partitioned by trade_date, ordered by ticker within each partition.

    Rows of one date go to one task, so each date is one file sorted by
    ticker, which lets Parquet statistics skip row groups on ticker filters.
    The partition count is fixed to the session's shuffle parallelism so that
    adaptive execution does not fold many dates into one writing task.
    ``replace_all`` replaces the whole fact; otherwise only the dates present
    in ``df`` are replaced.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(parts, "trade_date")
       .sortWithinPartitions("trade_date", "ticker")
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
       .partitionBy("trade_date")
       .parquet(path))


def read_fact(spark: SparkSession, path: str, snapshot: DataFrame | None = None) -> DataFrame | None:
    """The stored fact in its column order (new columns last), or None if absent.

    With a ``snapshot``, dates that ``path`` lacks come from there.
    """
    if snapshot is not None:
        rewritten = read_fact(spark, path)
        if rewritten is None:
            return snapshot
        # At most the calendar's dates; as literals they prune both scans.
        dates = [r[0] for r in rewritten.select("trade_date").distinct().collect()]
        untouched = snapshot.where(F.coalesce(~F.col("trade_date").isin(dates), F.lit(True)))
        return rewritten.unionByName(untouched, allowMissingColumns=True)
    try:
        df = spark.read.option("mergeSchema", "true").parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    df = df.withColumn("trade_date", F.col("trade_date").cast("date"))
    extra = [c for c in df.columns if c not in PRICE_FACT_COLUMNS]
    return df.select(*PRICE_FACT_COLUMNS, *extra)


def build_fact(staged: DataFrame, path: str, loaded_at=None) -> DataFrame:
    """First build or full refresh: every staged row, keyed; earlier content replaced."""
    write_fact(price_fact(staged, loaded_at), path)
    return read_fact(staged.sparkSession, path)


def cutoff_date(fact: DataFrame | None, lookback_days: int = LOOKBACK_DAYS) -> dt.date | None:
    """Latest stored session minus the look-back, one value for all tickers; None for an empty fact."""
    if fact is None:
        return None
    latest = fact.agg(F.max("trade_date")).first()[0]
    return None if latest is None else latest - dt.timedelta(days=lookback_days)


def tail(staged: DataFrame, cutoff: dt.date | None) -> DataFrame:
    """Staged rows on or after the cutoff (all of them on a first run)."""
    return staged if cutoff is None else staged.where(F.col("trade_date") >= F.lit(cutoff))


def recent(raw: DataFrame, cutoff: dt.date | None) -> DataFrame:
    """Raw rows on or after the cutoff. ISO dates sort as text, so Parquet can skip row groups."""
    return raw if cutoff is None else raw.where(F.col("trade_date") >= cutoff.isoformat())


def merge_rows(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch rows replace target rows with the same key; other rows of both are kept."""
    kept = target.join(batch.select("daily_price_key"), "daily_price_key", "left_anti")
    return kept.unionByName(batch, allowMissingColumns=True)


def merged_fact(target: DataFrame | None, staged: DataFrame, loaded_at=None,
                lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The fact as a refresh would leave it, without writing anything."""
    cutoff = cutoff_date(target, lookback_days)
    batch = price_fact(tail(staged, cutoff), loaded_at)
    return batch if target is None or cutoff is None else merge_rows(target, batch)


def refresh_fact(staged: DataFrame, path: str, staging: str, loaded_at=None,
                 lookback_days: int = LOOKBACK_DAYS, extra_columns: dict | None = None,
                 snapshot: DataFrame | None = None) -> DataFrame:
    """Merge the look-back tail of ``staged`` into the stored fact at ``path``, which may build on a ``snapshot``.

    ``extra_columns`` (name to column) are added to the batch; the stored
    schema widens to carry them and older rows read NULL there.
    Returns the stored fact after the merge.
    """
    spark = staged.sparkSession
    target = read_fact(spark, path, snapshot)
    cutoff = cutoff_date(target, lookback_days)
    batch = price_fact(tail(staged, cutoff), loaded_at)
    for name, column in (extra_columns or {}).items():
        batch = batch.withColumn(name, column)
    # Written once, because the merge reads the batch several times.
    batch = publish(batch, f"{staging}/batch")
    if cutoff is None:
        write_fact(batch, path)
        return read_fact(spark, path)
    # The literal cutoff prunes the scan to the tail partitions.
    _rewrite_dates(target.where(F.col("trade_date") >= F.lit(cutoff)), batch, path, staging)
    return read_fact(spark, path, snapshot)


def _rewrite_dates(target: DataFrame, batch: DataFrame, path: str, staging: str) -> None:
    """Write the dates of ``batch`` anew, each with the rows of ``target`` that the batch does not replace."""
    old = target.join(batch.select("trade_date").distinct(), "trade_date", "left_semi")
    write_fact(publish(merge_rows(old, batch), f"{staging}/merged"), path, replace_all=False)


# --- repairing a fact that has drifted -------------------------------------------------

FACT_VALUES = ["open_price", "high_price", "low_price", "close_price", "volume"]


def fact_repairs(fact: DataFrame, staged: DataFrame) -> DataFrame:
    """Staged sessions that the fact lacks (``added``) or holds with another price or volume (``corrected``)."""
    stored = fact.select("daily_price_key", F.struct(*FACT_VALUES).alias("stored"))
    differs = F.lit(False)
    for c in FACT_VALUES:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"stored.{c}"))
    action = F.when(F.col("stored").isNull(), "added").when(differs, "corrected")
    return price_fact(staged).drop("_loaded_at").join(stored, "daily_price_key", "left").withColumn(
        "action", action).where("action is not null").select(
        "ticker", "trade_date", "action", F.col("stored.close_price").alias("stored_close_price"), *FACT_VALUES, "_extracted_at")


def repair_fact(snapshot: DataFrame, staged: DataFrame, path: str, staging: str, loaded_at=None) -> DataFrame:
    """Bring the fact in line with all staged sessions and return what was repaired.

    Rows that need no repair stay as they are, load time included. Only the
    dates with repairs are written, to ``path``; ``read_fact`` puts them and the
    snapshot together.
    """
    repairs = publish(fact_repairs(snapshot, staged), f"{staging}/repairs")
    _rewrite_dates(snapshot, price_fact(repairs, loaded_at), path, staging)
    return repairs


# --- replaying a daily schedule ------------------------------------------------------


def replay_fact(raw: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The fact a daily schedule of refreshes over the raw log would have left.

    Run k happens on extract date d_k (ascending), stages the raw rows
    extracted on or before d_k and loads at d_k + 1 day. After run k the
    fact's latest session is M_k, the latest session of any run so far, so
    run k's cutoff is M_{k-1} - look-back (none for the first run). As the
    cutoffs never decrease, a session s is last written by the latest run
    whose cutoff is on or before s, with the values staged at that run.

    The per-date tables (one row per extract date and per session date) are
    bounded by the calendar, so the as-of lookup over them is a small sort;
    the raw rows themselves are only filtered, deduplicated by key and
    joined to that lookup.
    """
    typed = type_prices(raw).withColumn("_run_date", utc_date(F.col("_extracted_at")))
    runs = typed.groupBy("_run_date").agg(F.max("trade_date").alias("_m"))
    order = Window.orderBy("_run_date")
    runs = runs.select(
        "_run_date",
        F.row_number().over(order).alias("_k"),
        F.date_sub(F.max("_m").over(order.rowsBetween(Window.unboundedPreceding, -1)), lookback_days).alias("_cutoff"),
    )
    sessions = typed.select("trade_date").distinct()
    # As-of lookup: union run cutoffs and session dates, order by date with a
    # run before a session of the same date, and carry the latest run forward.
    events = runs.select(F.col("_cutoff").alias("_at"), F.lit(0).alias("_kind"),
                         "_k", "_run_date").unionByName(
        sessions.select(F.col("trade_date").alias("_at"), F.lit(1).alias("_kind"),
                        F.lit(None).cast("int").alias("_k"), F.lit(None).cast("date").alias("_run_date")))
    # The first run has no cutoff: a NULL date sorts first and covers every session.
    carry = Window.orderBy(F.col("_at").asc_nulls_first(), "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_run = events.select(
        "_at", "_kind",
        F.max(F.struct("_k", "_run_date")).over(carry).alias("_last"),
    ).where(F.col("_kind") == 1).select(
        F.col("_at").alias("trade_date"), F.col("_last._run_date").alias("_final_run"),
    )
    visible = typed.join(last_run, "trade_date", "inner").where(F.col("_run_date") <= F.col("_final_run"))
    staged = keep_latest(visible.drop("_run_date"), ["ticker", "trade_date"], [*PRICE_PREFERENCE, "_final_run"])
    return price_fact(staged, utc_midnight(F.date_add("_final_run", 1))).select(*PRICE_FACT_COLUMNS)
