"""Reading and writing the stored tables.

Every table is a Parquet folder. Raw logs are append-only and may widen as
the vendor adds fields; marts are rebuilt in full; the price fact is
partitioned by session date and merged in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_DAILY = "raw_daily_prices"
RAW_WEEKLY = "raw_weekly_prices"
RAW_OVERVIEW = "raw_company_overview"
RAW_ACTIONS = "raw_corporate_actions"
RESPONSES = "responses"
PRICE_FACT_SNAPSHOT = "price_fact_snapshot"

RAW_TABLES = (RAW_DAILY, RAW_WEEKLY, RAW_OVERVIEW)


def table_path(root: str, name: str) -> str:
    """Location of a table under a root folder."""
    root = root.rstrip("/")
    return f"{root}/{name}" if name.endswith(".parquet") else f"{root}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table. Filters and projections reach the Parquet reader."""
    return spark.read.parquet(table_path(root, name))


def read_folder(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    """Scan a Parquet folder written by this library; ``merge_schema`` for widened raw logs."""
    return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(path)


def write_overwrite(df: DataFrame, path: str) -> int:
    """Replace a table with ``df`` and return how many rows it now holds."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path).count()


def publish(df: DataFrame, path: str) -> DataFrame:
    """Rebuild a mart in full and hand back the stored table.

    Reading the written files back cuts the lineage, so later steps and
    retries start from the stored result instead of recomputing it.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
