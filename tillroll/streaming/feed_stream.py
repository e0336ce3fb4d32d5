"""The delivered feed as a stream.

Delivered files land in a folder as Parquet files of feed rows
(``file_name, line_no, line, arrived_at``). The file source picks new files up in
modification order, bounded per micro-batch by ``max_files_per_trigger``; the query's
checkpoint records which files were consumed, so a restart neither loses nor repeats a
file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schemas import FEED_LINES
from tillroll.sources.feed import sales_lines, whole_file_lines

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# A batch saves only its own changes, not files of the whole store, and new keys aren't looked up
# once more just to count all rows of the state.
ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, logged to the checkpoint)
    unless the session already chose a provider; deduplication state grows with the
    number of distinct lines and must not live on the JVM heap. Settings in
    :data:`ROCKSDB_SETTINGS` that the session chose itself stay too."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)
    for key, value in ROCKSDB_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def read_landing(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of feed rows from the landing folder, oldest files first."""
    reader = spark.readStream.schema(FEED_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def read_delivered_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of feed rows from the delivered text files themselves, oldest first. Each
    file is read whole by one task, which gives its lines their numbers."""
    reader = spark.readStream.option("pathGlobFilter", "sales_data*.csv")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return whole_file_lines(reader.text(folder, wholetext=True))


def distinct_sales_lines(stream: DataFrame) -> DataFrame:
    """Sales data lines whose text was not seen before anywhere in the stream.

    The set of seen texts is streaming state, so identical lines count once over the
    whole stream whatever the micro-batch boundaries. It holds a digest of fixed size for
    each text, not the text.
    """
    return sales_lines(stream).withColumn("_digest", F.unhex(F.sha2("line", 256))).dropDuplicates(["_digest"]).drop("_digest")


def checkpoint_location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/_checkpoints/{name}"
