"""Continuous forms of the ingest, the price-fact upsert and the rolling metrics.

Each reads its input with Structured Streaming and handles every
micro-batch in ``foreachBatch`` with the same DataFrame code as the batch
jobs. Progress lives in the stream's checkpoint, and every per-batch write
is idempotent, so a restart neither loses nor repeats a batch:

* the ingest writes each (batch, table) to a folder of its own, which a
  repeated batch replaces;
* the fact upsert keeps, per key, the greatest of the stored and incoming
  rows, so replaying a batch changes nothing;
* the metrics refresh recomputes whole ticker buckets from the stored
  staged prices, so replaying it gives the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlake.operators.incremental import read_fact, write_fact
from tickerlake.operators.indicators import daily_returns, rolling_metrics
from tickerlake.operators.marts import PRICE_FACT_COLUMNS, price_fact
from tickerlake.operators.staging import PRICE_PREFERENCE, STAGED_PRICE_COLUMNS, keep_latest, type_prices
from tickerlake.sources import raw_store
from tickerlake.sources import responses as resp

# Tickers are spread over this many buckets; a refresh recomputes the whole
# buckets of the tickers a micro-batch touched.
TICKER_BUCKETS = 64


def stream_source(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Stream a Parquet table stored either as a folder or as one file."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A stream takes folders only. Spark tells whether the path is a file in any store it can read.
    folder, _, name = path.rstrip("/").rpartition("/")
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}"):
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


# --- ingest -------------------------------------------------------------------------------


def ingest_stream(responses: DataFrame, paths: raw_store.RawPaths, workspace: str) -> DataFrame:
    """Land every valid streamed response in the raw logs exactly once.

    Each micro-batch has a folder of its own in each table of ``paths``, which
    only this stream writes; a batch that is repeated after a stop replaces
    it. Returns rows appended per raw table over the whole stream.
    """
    spark = responses.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        parts = {paths.by_table()[name]: rows for name, rows in raw_store.flatten_batches(batch).items()}
        parts[paths.quarantine] = resp.quarantine_responses(batch)
        for path, rows in parts.items():
            rows.write.mode("overwrite").parquet(f"{path}/stream_batch={batch_id}")

    _run(responses, handle, f"{workspace}/_checkpoint")
    landed = {name: raw_store.read_raw(spark, path) for name, path in paths.by_table().items()}
    counts = [(name, 0 if rows is None else rows.count()) for name, rows in landed.items()]
    return spark.createDataFrame(counts, "table_name string, rows_appended bigint")


# --- price fact upsert ------------------------------------------------------------------


def newest_wins(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Per key, the greatest of the stored and incoming fact rows by the staging tie rule.

    A full tie keeps the stored row, so its load time stays that of the
    batch that last changed it.
    """
    rows = incoming.withColumn("_stored", F.lit(0))
    if stored is not None:
        rows = stored.select(*PRICE_FACT_COLUMNS).withColumn("_stored", F.lit(1)).unionByName(rows)
    best = keep_latest(rows, ["daily_price_key"], [*PRICE_PREFERENCE, "_stored"])
    return best.drop("_stored").select(*PRICE_FACT_COLUMNS)


def upsert_stream(raw: DataFrame, fact_path: str, workspace: str) -> DataFrame:
    """Keep the price fact current from a stream of raw daily extracts."""
    spark = raw.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        loaded = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
        incoming = price_fact(keep_latest(type_prices(batch), ["ticker", "trade_date"], PRICE_PREFERENCE), loaded)
        staging = f"{workspace}/_staging/{batch_id}"
        incoming.write.mode("overwrite").parquet(f"{staging}/incoming")
        incoming = spark.read.parquet(f"{staging}/incoming")
        stored = read_fact(spark, fact_path)
        if stored is None:
            write_fact(incoming, fact_path)
            return
        # At most the calendar's dates; as literals they prune the scan to the touched partitions.
        touched = [r[0] for r in incoming.select("trade_date").distinct().collect()]
        old = stored.where(F.col("trade_date").isin(touched))
        newest_wins(old, incoming).write.mode("overwrite").parquet(f"{staging}/merged")
        write_fact(spark.read.parquet(f"{staging}/merged"), fact_path, replace_all=False)

    _run(raw, handle, f"{workspace}/_checkpoint")
    return read_fact(spark, fact_path)


# --- rolling metrics ----------------------------------------------------------------------


def ticker_bucket(buckets: int = TICKER_BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64("ticker"), F.lit(buckets)).cast("int")


def metrics_stream(raw: DataFrame, workspace: str, buckets: int = TICKER_BUCKETS) -> DataFrame:
    """Maintain rolling metrics as raw extracts stream in.

    The staged prices are stored by ticker bucket. Each batch merges its
    newest observations into the touched buckets and recomputes the metrics
    of every ticker in them, since a late session shifts every window after it.
    """
    spark = raw.sparkSession
    staged_path, metrics_path = f"{workspace}/staged", f"{workspace}/metrics"

    def handle(batch: DataFrame, batch_id: int) -> None:
        staging = f"{workspace}/_staging/{batch_id}"
        incoming = type_prices(batch).withColumn("_bucket", ticker_bucket(buckets))
        incoming.write.mode("overwrite").parquet(f"{staging}/incoming")
        incoming = spark.read.parquet(f"{staging}/incoming")
        touched = incoming.select("_bucket").distinct()
        try:
            stored = spark.read.parquet(staged_path).join(touched, "_bucket", "left_semi")
            rows = stored.select(*STAGED_PRICE_COLUMNS, "_bucket").unionByName(incoming)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = incoming
        merged = keep_latest(rows, ["ticker", "trade_date"], PRICE_PREFERENCE)
        merged.write.mode("overwrite").parquet(f"{staging}/staged")
        merged = spark.read.parquet(f"{staging}/staged")
        _write_buckets(merged, staged_path)
        metrics = rolling_metrics(daily_returns(merged.drop("_bucket"))).withColumn("_bucket", ticker_bucket(buckets))
        metrics.write.mode("overwrite").parquet(f"{staging}/metrics")
        _write_buckets(spark.read.parquet(f"{staging}/metrics"), metrics_path)

    _run(raw, handle, f"{workspace}/_checkpoint")
    return spark.read.parquet(metrics_path).drop("_bucket")


def _write_buckets(df: DataFrame, path: str) -> None:
    (df.repartition("_bucket", "ticker").sortWithinPartitions("_bucket", "ticker", "trade_date")
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("_bucket").parquet(path))
