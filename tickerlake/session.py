"""Session defaults and the shared folder that jobs write into."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC clocks so dates and timestamps agree with
# the vendor's, adaptive execution to coalesce small shuffles and split skewed
# ones at run time, and the legacy Parquet timestamp rebase turned off because
# all data is modern.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.mergeSchema": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# On one machine, listing a date-partitioned table serially beats starting a
# distributed listing job; a cluster keeps Spark's default.
LOCAL_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
}

# Rows that one task takes of a table whose size is known.
TASK_ROWS = 500_000
# Stored or shuffled bytes that make up one task; prices take about 20 bytes a row there and ten times that in memory.
TASK_BYTES = 8 << 20

WAREHOUSE_CONF = "spark.tickerlake.warehouse.dir"


def build_session(master: str | None = None, app: str = "tickerlake", **conf: str) -> SparkSession:
    """Create or reuse a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app)
    settings = dict(DEFAULT_CONF)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            settings.update(LOCAL_CONF)
    for key, value in {**settings, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """Folder shared by all executors where jobs keep their tables.

    Taken from ``spark.tickerlake.warehouse.dir`` or else from the cluster's
    ``spark.checkpoint.dir``. Only a local session with neither set gets a
    fresh folder of its own, because there the local disk is the shared disk.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir (or spark.tickerlake.warehouse.dir) to a folder all executors share"
            )
        root = tempfile.mkdtemp(prefix="tickerlake-")
        spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A folder for one run of one job, unique so runs never overwrite each other."""
    return f"{shared_root(spark)}/tickerlake/{name}-{uuid.uuid4().hex[:12]}"


def spread(rows: DataFrame, *keys: str, count: int = 0) -> DataFrame:
    """Rows dealt out by ``keys``, or evenly without any, to as many partitions as the session shuffles into.

    Adaptive execution does not merge these. That keeps tasks small where rows
    take far more memory or time than their stored size tells. With a ``count``
    of the rows there are more partitions where these would hold over
    ``TASK_ROWS`` on average, so that tasks stay small however many rows come.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(partitions, -(-count // TASK_ROWS)), *keys)


@contextmanager
def small_tasks(spark: SparkSession, count: int) -> Iterator[None]:
    """Keep the tasks of all steps run inside small, for tables of up to ``count`` rows.

    Sorts, windows and joins hold the rows of a task in memory. Shuffles get
    more partitions where these would hold over ``TASK_ROWS`` on average, and
    neither these nor parts of files are merged beyond ``TASK_BYTES``. The
    session has its own settings again afterwards.
    """
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    settings = {"spark.sql.shuffle.partitions": str(max(partitions, -(-count // TASK_ROWS)))}
    if count > TASK_ROWS:
        settings |= dict.fromkeys(
            ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"), f"{TASK_BYTES}b")
    own = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in own.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
