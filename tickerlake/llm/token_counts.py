"""Token totals that follow inserts, deletions and revisions.

The store keeps the counts of all documents in buckets by id, and a log of what
each batch added to the totals. A batch first writes the buckets that hold its
documents anew, in a folder of its own, with old and new counts side by side. It
then adds its differences to the log in one small file, which also names that
folder. Only what the log names counts, so a batch that stops half way leaves
no trace, and a batch that is committed again changes nothing.
"""

from __future__ import annotations

import hashlib
import uuid

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.packing import load_encoder
from tickerlake.sources.tables import publish

KEYS = ("source", "lang", "tokenizer")
COUNTS = "doc_id bigint, source string, lang string, tokenizer string, tokens bigint"
LOG = ("source string, lang string, tokenizer string, documents bigint, tokens bigint, folder string, "
       "buckets array<int>, batch bigint")


def token_count(text: Column, ranks: bytes) -> Column:
    """Tokens of each whole text; none for a null or empty one."""

    @F.arrow_udf("bigint")
    def counted(texts: pa.Array) -> pa.Array:
        encoder = load_encoder(ranks)
        return pa.array([len(encoder.encode(x.as_py())) for x in texts], pa.int64())

    return counted(text)


def tokenizer_version(name: str, ranks: bytes) -> str:
    """A name that changes with the content of the rank file."""
    return f"{name}-{hashlib.sha256(ranks).hexdigest()[:12]}"


def _log(spark: SparkSession, store: str) -> DataFrame:
    try:
        return spark.read.schema(LOG).parquet(f"{store}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG)


def _stored_counts(log: DataFrame, buckets: list[int]) -> DataFrame | None:
    """Counts of the documents in some buckets, each from the last batch that wrote it."""
    latest = log.where("folder is not null").select("batch", "folder", F.explode("buckets").alias("bucket")).groupBy(
        "bucket").agg(F.max_by("folder", "batch").alias("folder"))
    paths = [f"{r.folder}/bucket={r.bucket}" for r in latest.collect() if r.bucket in set(buckets)]
    return log.sparkSession.read.schema(COUNTS).parquet(*paths).where("doc_id is not null") if paths else None


def commit_batch(store: str, batch: int, changes: DataFrame, ranks: bytes, tokenizer: str, buckets: int = 64) -> None:
    """Count a batch of changed documents and add its difference to the totals.

    ``changes`` holds ``doc_id``, ``text``, ``source``, ``lang`` and
    ``deleted``; a document that is known already is revised. Of rows that
    repeat an id within a batch one stands, a deletion before others, then the
    one with most tokens. Rows without an id all count and cannot be revised.
    Null sources and languages are groups of their own. Each tokenizer has its
    own counts. Batches are numbered upwards: one that the log holds already is
    left as it is, and one that was never committed cannot follow a later one.
    A commit reads and writes only the buckets of its documents; their number
    belongs to the store and must not change.
    """
    spark, log = changes.sparkSession, _log(changes.sparkSession, store)
    done = {r.batch for r in log.where("folder is not null").select("batch").collect()}
    if batch in done:
        return
    if done and batch < max(done):
        raise ValueError(f"batch {batch} comes after batch {max(done)}, which is committed; give it a new number")
    counted = changes.select(
        "doc_id", "source", "lang", F.lit(tokenizer).alias("tokenizer"),
        F.when(F.coalesce("deleted", F.lit(False)), F.lit(None)).otherwise(token_count(F.col("text"), ranks)).alias("tokens"))
    nameless = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    folder = f"{store}/counts/{uuid.uuid4().hex}"
    new = publish(
        counted.groupBy("doc_id", nameless.alias("nameless")).agg(
            F.max(F.struct(F.col("tokens").isNull().alias("gone"), "tokens", "source", "lang", "tokenizer")).alias("row"))
        .select("doc_id", "row.source", "row.lang", "row.tokenizer", "row.tokens",
                F.pmod(F.xxhash64("doc_id", "nameless"), F.lit(buckets)).cast("int").alias("bucket")), f"{folder}-new")
    touched = [r.bucket for r in new.select("bucket").distinct().collect()]
    old = _stored_counts(log, touched)
    old = spark.createDataFrame([], COUNTS) if old is None else old
    counts = F.struct("source", "lang", "tokens")
    both = new.select("doc_id", "tokenizer", "bucket", counts.alias("now")).join(
        old.select("doc_id", "tokenizer", counts.alias("before")), ["doc_id", "tokenizer"], "full")
    changed = F.col("now").isNotNull()
    merged = both.select(
        "doc_id", "tokenizer", *[F.when(changed, F.col(f"now.{c}")).otherwise(F.col(f"before.{c}")).alias(c) for c in ("source", "lang", "tokens")],
        changed.alias("changed"), F.when(changed, F.col("before")).alias("before"),
        F.coalesce("bucket", F.pmod(F.xxhash64("doc_id", F.lit(None).cast("bigint")), F.lit(buckets)).cast("int")).alias("bucket"))
    merged.repartition("bucket").write.partitionBy("bucket").parquet(folder)
    written = spark.read.schema(merged.schema).parquet(folder).where("changed")
    signed = written.select(*KEYS, "tokens", F.lit(1).alias("sign")).union(
        written.select("before.source", "before.lang", "tokenizer", "before.tokens", F.lit(-1))).where("tokens is not null")
    difference = signed.groupBy(*KEYS).agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
    entry = spark.createDataFrame([(folder, touched)], "folder string, buckets array<int>")
    difference.unionByName(entry, allowMissingColumns=True).coalesce(1).write.mode("overwrite").parquet(f"{store}/log/batch={batch}")


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer over all committed batches."""
    totals = _log(spark, store).where("documents is not null").groupBy(*KEYS).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return totals.where("documents != 0")
