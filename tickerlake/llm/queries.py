"""Operators of this package applied to a folder of tables.

Every function takes ``(spark, root)``, reads whole tables under ``root`` and
returns one row per document, piece or pair.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import licenses, mixing, packing, personal_data, quality, secrets, token_counts, whitening
from tickerlake.llm.collocations import collocations
from tickerlake.llm.near_duplicates import near_duplicate_groups
from tickerlake.llm.repeated_passages import without_repeats
from tickerlake.llm.sharding import shard_by_bytes
from tickerlake.llm.vector_search import top_inner_products
from tickerlake.session import new_workspace
from tickerlake.sources.tables import publish, read_table

SOURCE_WEIGHTS = (5, 2, 1)
WHITENED = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
            "identity_error double")


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def rank_file(folder: str | None = None) -> str:
    """The byte-level BPE ranks in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def joined_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts, calibrated quality and verdict of every document."""
    docs = documents(spark, root)
    model = quality.train_quality(docs, read_table(spark, root, "labels"))
    return docs.select("doc_id", quality.quality_of(model)(F.col("text")).alias("q")).select("doc_id", "q.*")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and group of every document."""
    groups = near_duplicate_groups(documents(spark, root))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    found = documents(spark, root).select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))
    base = secrets.KINDS[:3]
    return found.select(
        "doc_id", *[F.size(of_kind(F.col("found"), k)).cast("bigint").alias(f"n_{k}") for k in base],
        F.sha2(joined_spans(of_kind(F.col("found"), *base)), 256).alias("base_sha256"),
        joined_spans(F.col("found")).alias("spans"),
        F.size(of_kind(F.col("found"), "literal")).cast("bigint").alias("n_literal"),
    )


def cycled_weights(sources: list) -> dict:
    return {s: SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i, s in enumerate(sources)}


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of the sources takes from every document."""
    docs = documents(spark, root).select("doc_id", "text", F.array("source").alias("sources"))
    return mixing.mix_documents(docs, cycled_weights).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every token of every document lies in training windows, with a checksum of each piece."""
    pieces = packing.pack_documents(documents(spark, root), packing.read_ranks(rank_file()))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "context", "step_id")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For every fiftieth vector, the five others with the highest inner product in steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.when(
        F.abs(x) < float("inf"), F.floor(256 * x.cast("double")).cast("double")))
    vectors = read_table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), steps.alias("vector"))
    found = top_inner_products(vectors, vectors.where("id % 50 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("bigint").alias("score"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The first four whitened components of every vector in steps of 1/256, learned from the distinct ones."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(256 * x.cast("double"))))
    vectors = read_table(spark, root, "embeddings").where("embedding is not null").where(finite).select(
        "vec_id", steps.alias("x"))
    distinct = publish(vectors.select(F.col("x").alias("vector")).distinct(), f"{new_workspace(spark, 'whitening')}/distinct")
    model = whitening.fit_whitening(distinct, 4)
    if model is None:
        return spark.createDataFrame([], WHITENED)
    sums = F.lit([int(x) for x in model.sums])
    apart = F.zip_with("x", sums, lambda x, s: (F.coalesce(x, F.lit(0)) * model.count - s).cast("decimal(19,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    explained = F.lit([float(v / model.total_variance) for v in model.variances])
    return vectors.select(
        "vec_id", deviation.try_cast("bigint").alias("deviation"),
        F.posexplode(whitening.whitened(F.col("x"), model)).alias("place", "whitened"),
    ).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("bigint").alias("n"), "deviation", "whitened",
        explained[F.col("place")].alias("explained"), F.lit(whitening.identity_error(distinct, model)).alias("identity_error"))


def repeats_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes that occur more than once."""
    return without_repeats(documents(spark, root), 400).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stick together most."""
    return collocations(documents(spark, root), least=10, longest=3, best=2000)


def byte_shards(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen contiguous shards of nearly equal byte size."""
    return shard_by_bytes(documents(spark, root), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def personal_data_scan(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.personal_data_spans(documents(spark, root))
    base = tuple(personal_data.PATTERNS)
    return found.select(
        "doc_id", *[F.size(of_kind(F.col("spans"), k)).cast("bigint").alias(f"n_{k}") for k in base],
        F.sha2(joined_spans(of_kind(F.col("spans"), *base)), 256).alias("base_sha256"),
        joined_spans(F.col("spans")).alias("spans"),
        F.size(of_kind(F.col("spans"), "context")).cast("bigint").alias("n_context"),
    )


def token_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer after inserts, deletions, revisions and a repeated commit.

    A fifth of the documents is deleted or cut in half, then restored, so the totals cover the whole table.
    """
    ranks = packing.read_ranks(rank_file())
    store = new_workspace(spark, "token-counts")
    docs = documents(spark, root).withColumn("deleted", F.lit(False))
    tenth = F.pmod(F.xxhash64("doc_id"), F.lit(10))
    share = docs.where(F.col("doc_id").isNotNull() & (tenth < 2))
    changed = share.withColumn("deleted", tenth == 0).withColumn("text", F.expr("left(text, length(text) div 2)"))
    for batch, changes in ((1, docs), (2, changed), (3, share), (3, share)):
        token_counts.commit_batch(store, batch, changes, ranks, token_counts.tokenizer_version("byte_bpe_50k", ranks))
    return token_counts.token_totals(spark, store)


def licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document, with the families they name."""
    docs = documents(spark, root)
    found = docs.select("doc_id", licenses.licence_notices(F.col("text"), licenses.train_licences(docs)).alias("notices"))
    return found.select(
        "doc_id", F.array_join(F.array_sort(F.array_distinct("notices.family")), ",").alias("families"),
        F.size("notices").cast("bigint").alias("n_notices"), "notices")
