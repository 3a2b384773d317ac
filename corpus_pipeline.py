"""From raw documents to packed training windows.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame that is stored
and read back for the next one. Documents of poor quality go, one document of
each near-duplicate group stays, secrets are blanked out, the mix drops and
repeats documents to meet the source weights, and the rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import mixing, packing, quality, queries, secrets
from tickerlake.llm.near_duplicates import near_duplicate_groups
from tickerlake.session import new_workspace
from tickerlake.sources.tables import publish, read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules; the classifier learns from the labelled ones among them."""
    model = quality.train_quality(docs, read_table(spark, root, "labels"))
    return docs.where(quality.quality_of(model)(F.col("text"))["kept"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.

    Of rows that repeat an id, those that copy another document go, and the
    least of the others stays. Rows without an id cannot be told apart and all
    stay.
    """
    groups, key = near_duplicate_groups(docs), ["doc_id", "text_hash"]
    others = groups.where("doc_id != component_id").select(*key).distinct()
    kept = docs.withColumn("text_hash", F.xxhash64("text")).join(others, key, "left_anti").select(docs.columns)
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    single = kept.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct(*docs.columns)).alias("row"))
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).union(single.select("row.*"))


def blank_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with a marker in place of each secret and the length counted anew."""
    return docs.withColumn("text", secrets.redacted(F.col("text"))).withColumn(
        "n_chars", F.length("text").cast("bigint")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as often as the mix takes it, which may be not at all."""
    return mixing.take_documents(docs, F.array("source"), queries.cycled_weights)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training windows: pieces of documents with their tokens."""
    return packing.pack_documents(docs, packing.read_ranks(queries.rank_file()))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", blank_secrets),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root`` and return the packed windows."""
    folder = new_workspace(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = publish(stage(spark, docs, root), f"{folder}/{name.replace(' ', '-')}")
    return docs
