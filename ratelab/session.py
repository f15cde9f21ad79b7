"""Session settings and shared-storage helpers.

Jobs in this package cut long lineages with ``DataFrame.checkpoint`` and write
intermediate tables to a shared folder.  Both use the folder the cluster names
in ``spark.checkpoint.dir``; nothing is written to a machine-local temporary
folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs are designed for.  Adaptive execution re-plans joins at
# run time (broadcasting a side only once its real size is known), splits
# skewed shuffle partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "ratelab",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a job must not guess a local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/ratelab-work/{label}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably and drop its lineage.

    Used inside iterative jobs so that a lost executor costs one step, not
    a recomputation from the source tables.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, label: str = "rounds") -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back, with its real size.

    A checkpoint keeps the size that was estimated for its plan, which for a join is
    the product of both sides.  In a loop that joins a table with itself the digits
    of that number double every round, until it fills the memory of Spark's driver.
    Such loops store their rounds instead.
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage_by_key(df: DataFrame, *keys: str, partitions: int | None = None) -> DataFrame:
    """Hash-partition ``df`` by ``keys``, materialise it and drop its lineage.

    The checkpoint remembers the partitioning, so later joins on ``keys``
    shuffle only the other side.  An adaptive plan reports its partitioning
    as unknown, so the final repartition is planned with adaptive execution
    off (restored afterwards; it affects only queries planned meanwhile in
    this session).  ``df`` itself is materialised first with the session's
    settings, so its own aggregations keep adaptive sizing.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = cut_lineage(df)
    key = "spark.sql.adaptive.enabled"
    previous = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        return cut_lineage(staged.repartition(n, *keys))
    finally:
        spark.conf.set(key, previous)


# Rows for one task of a job whose memory grows with its rows.
ROWS_PER_TASK = 250_000


def tasks_for(table: DataFrame) -> int:
    """Tasks among which the rows of a stored table are dealt: more for a larger table.

    Counting a stored table reads only its file footers.
    """
    return max(table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // ROWS_PER_TASK))


# A table is broadcast only when it has at most this many rows.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it is small.

    Costs one bounded count of ``df``; meant for reference tables and
    other sides whose size is not known in advance.  Larger tables are
    returned unmarked and joined by shuffle.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
