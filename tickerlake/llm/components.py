"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.session import shared_root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder, so that later steps survive lost executors."""
    context = df.sparkSession.sparkContext
    root = shared_root(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{root}/checkpoints")
    return df.checkpoint()


def _to_least(links: DataFrame) -> DataFrame:
    """Pairs (u, v) together with the least v of each u."""
    return links.join(links.groupBy("u").agg(F.min("v").alias("least")), "u")


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Give each node that has a link the smallest node it can reach.

    ``links`` holds two long columns. Returns ``node`` and ``component``; the
    smallest node of a component may be absent. Every round hangs each node's
    larger neighbours, then the node itself, on its smallest neighbour, until
    all components are stars. Links stay as many as the nodes at most, and
    the number of rounds grows with the logarithm of the longest path.
    """
    a, b = (F.col(c) for c in links.columns)
    links = cut_lineage(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    before = _signature(links)
    while True:
        both = links.union(links.select("v", "u"))
        larger = (
            _to_least(both).where("v > u")
            .select(F.col("v").alias("u"), F.least("u", "least").alias("v")).distinct()
        )
        smaller = _to_least(larger)
        links = cut_lineage(
            smaller.where("v != least").select(F.col("v").alias("u"), F.col("least").alias("v"))
            .union(smaller.select("u", "least")).distinct()
        )
        now = _signature(links)
        if now == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
