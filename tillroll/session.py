"""Session-level helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Session settings for large loads: adaptive execution re-plans joins and partition
# counts at run time, splits skewed join partitions and sizes shuffle partitions to about
# 256 MB; scans read 256 MB splits; files are written with zstd; streaming state lives in
# RocksDB; all times are UTC.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
}


def apply_scale_settings(spark: SparkSession, shuffle_partitions: int | None = None) -> None:
    """Apply :data:`SCALE_SETTINGS` where the session has no explicit value yet.

    ``shuffle_partitions`` should be a few times the cluster's cores; adaptive execution
    coalesces the partitions that turn out small.
    """
    explicit = dict(spark.sparkContext.getConf().getAll())
    for key, value in SCALE_SETTINGS.items():
        if key not in explicit:
            spark.conf.set(key, value)
    if shuffle_partitions is not None:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))


# Dimension tables (country codes, configured brands) are broadcast only when they have
# at most this many rows and bytes; beyond it Spark plans an ordinary shuffle join.
BROADCAST_MAX_ROWS = 100_000
BROADCAST_MAX_BYTES = 32 << 20


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and keep their own scratch tables there, because every executor and
    the driver can reach it. A machine-local temporary folder would not survive the loss
    of that machine.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run's scratch output."""
    return f"{shared_dir(spark)}/tillroll-{purpose}-{uuid.uuid4().hex}"


def is_small(df: DataFrame, max_rows: int | None = None) -> bool:
    """Whether ``df`` is proven to hold at most ``max_rows`` rows (default
    :data:`BROADCAST_MAX_ROWS`) and :data:`BROADCAST_MAX_BYTES` bytes of values, written as
    JSON; looks at ``max_rows + 1`` rows at most to decide."""
    limit = BROADCAST_MAX_ROWS if max_rows is None else max_rows
    size = F.octet_length(F.to_json(F.struct("*")))
    rows, stored = df.limit(limit + 1).agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    return rows <= limit and stored <= BROADCAST_MAX_BYTES


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only if :func:`is_small` proves its size.

    The count is an explicit action on a table expected to be tiny. A larger table is
    returned unchanged, so the join falls back to a shuffle join that scales.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through the Hadoop file system so object stores work."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


@contextmanager
def shared_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """List the folders of a table opened in this block with a few tasks for each core.

    Spark's default is a task for each folder, up to 10,000, and starting one takes far
    longer than listing a folder. The session's own setting returns afterwards."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    This cuts the lineage (a lost executor re-reads files instead of recomputing the
    plan) and, unlike an eager ``checkpoint()``, computes the plan only once.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each query in this block as soon as it ends.

    Otherwise they stay until the driver happens to collect its garbage. The session's own
    setting returns afterwards."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def materialize_in_turn(parts: Iterable[DataFrame], purpose: str) -> DataFrame:
    """The rows of all ``parts``, written like :func:`materialize` does it, but one part after
    the other, so that only the shuffle files of one part take up disk at a time."""
    for i, part in enumerate(parts):
        if not i:
            spark, path = part.sparkSession, new_work_dir(part.sparkSession, purpose)
        with short_lived_shuffles(spark):
            part.write.mode("append").parquet(path)
    return spark.read.parquet(path)
