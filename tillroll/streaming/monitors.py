"""Streaming monitors of the feed: running brand counts, hourly arrivals and daily
revenue that late sales correct."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.files import is_sales_file
from tillroll.operators import validate as V
from tillroll.streaming.feed_stream import checkpoint_location, distinct_sales_lines, use_rocksdb_state


def _start(df: DataFrame, mode: str, root: str, name: str, sink: str, available_now: bool) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch replaces its own folder.
        folder = sink if mode == "complete" else f"{sink}/_number={batch_id}"
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(folder)

    writer = (
        df.writeStream.outputMode(mode)
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_location(root, name))
        .queryName(name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def cleaned_stream(stream: DataFrame, lookup: DataFrame) -> DataFrame:
    """Cleaned rows of a stream; identical lines count once over the whole stream."""
    checked = V.check_lines(distinct_sales_lines(stream).select("line"), lookup)
    return checked.filter(F.col("verdict") == V.ACCEPTED).select(*V.CLEANED_COLUMNS)


def start_brand_counts(stream: DataFrame, lookup: DataFrame, root: str, name: str = "streaming_brand_counts", available_now: bool = True) -> StreamingQuery:
    """Running cleaned rows per brand; the sink always holds the latest full counts."""
    use_rocksdb_state(stream.sparkSession)
    counts = cleaned_stream(stream, lookup).groupBy("brand").agg(F.count(F.lit(1)).alias("rows"))
    return _start(counts, "complete", root, name, f"{root}/{name}", available_now)


def read_brand_counts(spark: SparkSession, root: str, name: str = "streaming_brand_counts") -> DataFrame:
    return spark.read.parquet(f"{root}/{name}").select("brand", "rows")


def start_arrival_counts(stream: DataFrame, root: str, name: str = "arrival_window_counts", available_now: bool = True) -> StreamingQuery:
    """Per hourly arrival window and file, the file's data lines so far.

    Files are kept as keys so each is counted once however its lines are spread over
    micro-batches; no line is dropped as late. State grows with files, not lines.
    """
    use_rocksdb_state(stream.sparkSession)
    files = stream.filter(is_sales_file("file_name"))
    per_file = files.groupBy(F.window("arrived_at", "1 hour").alias("w"), "file_name").agg(
        F.count_if((F.col("line_no") != 1) & (F.col("line") != "")).alias("data_lines")
    )
    return _start(per_file, "update", root, name, f"{root}/{name}", available_now)


def read_arrival_counts(spark: SparkSession, root: str, name: str = "arrival_window_counts") -> DataFrame:
    """Hourly windows with their files and data lines, from the latest state per file."""
    updates = spark.read.parquet(f"{root}/{name}")
    latest = updates.groupBy("w", "file_name").agg(F.max_by("data_lines", "_batch").alias("data_lines"))
    return latest.groupBy(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"), F.col("w.end").cast("timestamp_ntz").alias("window_end")
    ).agg(F.count(F.lit(1)).alias("files"), F.sum("data_lines").alias("data_lines"))


def start_daily_revenue(stream: DataFrame, lookup: DataFrame, root: str, name: str = "daily_revenue_stream", available_now: bool = True) -> StreamingQuery:
    """Running revenue per transaction date, brand and currency.

    Sales reach the feed up to a year late, and misread dates may lie months ahead, so no
    watermark on the date could close a day without losing sales. Every day stays open: a
    late sale corrects its day in the next batch. The state grows with days, brands and
    currencies, not with sales; the sink always holds the latest figures of all days.
    """
    use_rocksdb_state(stream.sparkSession)
    dated = cleaned_stream(stream, lookup).filter(F.col("transation_date").isNotNull())
    daily = dated.groupBy("transation_date", "brand", "currency").agg(F.count(F.lit(1)).alias("rows"), F.sum("price").alias("revenue"))
    return _start(daily, "complete", root, name, f"{root}/{name}", available_now)


def read_daily_revenue(spark: SparkSession, root: str, name: str = "daily_revenue_stream") -> DataFrame:
    return spark.read.parquet(f"{root}/{name}").select("transation_date", "brand", "currency", "rows", "revenue")
