"""Contiguous shards of nearly equal byte size.

Documents keep the order of their ids. Range partitions are summed first; the
prefix sums of those few totals give every partition its place in the whole, so
each row learns where its bytes begin without any global sort in one task. The
cuts lie at equal parts of the total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.session import new_workspace
from tickerlake.sources.tables import publish

ORDER = ("doc_id", "text_crc32", "size")


def shard_by_bytes(docs: DataFrame, shards: int) -> DataFrame:
    """Shard and place of every document.

    Returns ``doc_id``, ``size`` (bytes of the text and one more),
    ``text_crc32``, ``shard`` from 0 to ``shards`` - 1 and ``slot``, the row's
    place in its shard from 0. A document belongs where its middle byte falls,
    so a shard misses its target by half a document at each end. Rows without
    an id come first; rows that repeat an id follow each other; null texts
    count one byte. An empty table gives an empty result.
    """
    rows = docs.select(
        "doc_id",
        (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("bigint").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
    )
    rows = publish(rows.repartitionByRange(*ORDER).withColumn("part", F.spark_partition_id()),
                   f"{new_workspace(docs.sparkSession, 'sharding')}/sizes")
    # One row per partition: few enough for one task and for every other one to hold.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    parts = (
        rows.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        .select("part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
                F.sum("bytes").over(everything).alias("total"))
    )
    within = Window.partitionBy("part").orderBy(*ORDER)
    upto = within.rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        rows.withColumn("end", F.sum("size").over(upto)).withColumn("number", F.row_number().over(within))
        .join(F.broadcast(parts), "part")
        .withColumn("number", F.col("rows_before") + F.col("number") - 1)
        .withColumn("shard", F.expr(f"int((2 * (bytes_before + end) - size) * {shards} div (2 * total))"))
    )
    firsts = placed.groupBy("shard").agg(F.min("number").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("number") - F.col("first")).alias("slot"))


def write_shards(docs: DataFrame, placed: DataFrame, path: str) -> None:
    """Write the documents to one folder per shard, in the order of their slots within each file.

    Rows that share an id, or have none, go to the first of their shards.
    """
    spots = placed.groupBy("doc_id").agg(F.min(F.struct("shard", "slot")).alias("_spot"))
    docs.join(spots, docs.doc_id.eqNullSafe(spots.doc_id)).select(*[docs[c] for c in docs.columns], F.col("_spot.shard").alias("shard"), F.col("_spot.slot").alias("_slot")) \
        .repartitionByRange("shard", "_slot").sortWithinPartitions("shard", "_slot").drop("_slot") \
        .write.partitionBy("shard").parquet(path)
