"""Sales that arrive after their day's revenue was closed, and what they add to that day.

A day closes a fixed number of days after its sales. The stream keeps, for each distinct
line text, its earliest arrival, and every micro-batch writes the sales it touched to one
of two tables: ``on_time`` or ``late``. Readers take each sale's earliest arrival from both,
so neither the batch boundaries nor the order of the files changes a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators import validate as V
from tillroll.session import path_exists
from tillroll.sources.feed import sales_lines
from tillroll.streaming.feed_stream import checkpoint_location, use_rocksdb_state

CLOSE_AFTER_DAYS = 30
DAY = ["brand", "transation_date", "currency"]
_FIGURES = [*DAY, "price"]
_DETAILS = [c for c in V.CLEANED_COLUMNS if c not in _FIGURES]


def earliest_sales(stream: DataFrame, lookup: DataFrame, close_after_days: int = CLOSE_AFTER_DAYS) -> DataFrame:
    """Dated sales, one row for each distinct line text, with its earliest ``arrived_at``.

    ``details`` holds the other cleaned columns of late sales. It is NULL for the rest, so
    the state kept for them is a digest, the day's figures and a time.
    """
    lines = sales_lines(stream).select("line", "arrived_at", F.unhex(F.sha2("line", 256)).alias("digest"))
    # As a condition of its own, the date would be parsed once more for every line at the scan.
    sale_date = F.when(F.col("verdict") == V.ACCEPTED, F.col("transation_date"))
    sales = V.check_lines(lines, lookup).filter(sale_date.isNotNull())
    late = F.date_diff(F.to_date("arrived_at"), "transation_date") > close_after_days
    marked = sales.select("digest", *_FIGURES, "arrived_at", F.when(late, F.struct(*_DETAILS)).alias("details"))
    return marked.groupBy("digest", *_FIGURES).agg(F.min_by("details", "arrived_at").alias("details"), F.min("arrived_at").alias("arrived_at"))


def start_late_sales(
    stream: DataFrame,
    lookup: DataFrame,
    root: str,
    close_after_days: int = CLOSE_AFTER_DAYS,
    name: str = "late_sales",
    available_now: bool = True,
) -> StreamingQuery:
    """Watch a stream of feed rows for late sales. A replayed batch replaces what it wrote."""
    use_rocksdb_state(stream.sparkSession)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        is_late = F.col("details").isNotNull()
        batch.filter(~is_late).drop("details").write.mode("overwrite").parquet(f"{root}/{name}/on_time/batch={batch_id}")
        batch.filter(is_late).select("*", "details.*").drop("details").write.mode("overwrite").parquet(f"{root}/{name}/late/batch={batch_id}")
        batch.unpersist()

    writer = (
        earliest_sales(stream, lookup, close_after_days)
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_location(root, name))
        .queryName(name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _sales(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Every sale once, at its earliest arrival; ``late`` tells which table that came from."""
    tables = [
        spark.read.parquet(f"{root}/{name}/{table}").withColumn("late", F.lit(table == "late"))
        for table in ("late", "on_time")
        if path_exists(spark, f"{root}/{name}/{table}")
    ]
    both = tables[0].unionByName(tables[-1], allowMissingColumns=True).drop("batch")
    first = both.groupBy("digest").agg(F.min_by(F.struct(*[c for c in both.columns if c != "digest"]), "arrived_at").alias("sale"))
    return first.select("sale.*")


def read_late_sales(spark: SparkSession, root: str, name: str = "late_sales") -> DataFrame:
    """The late sales themselves: cleaned rows with the time of their first arrival."""
    return _sales(spark, root, name).filter("late").select(*V.CLEANED_COLUMNS, "arrived_at")


def read_corrections(spark: SparkSession, root: str, name: str = "late_sales") -> DataFrame:
    """Days of a brand and currency that late sales change: what the day closed with, and
    the rows and revenue to add."""
    late, price = F.col("late"), F.col("price")
    days = _sales(spark, root, name).groupBy(*DAY).agg(
        F.count_if(~late).alias("closed_rows"),
        F.sum(F.when(late, 0.0).otherwise(price)).alias("closed_revenue"),
        F.count_if(late).alias("late_rows"),
        F.sum(F.when(late, price).otherwise(0.0)).alias("correction"),
        F.max(F.when(late, F.col("arrived_at"))).alias("last_arrival"),
    )
    return days.filter("late_rows > 0")


# DuckDB statement of the corrections over the whole feed.
LATE_SALES_CORRECTIONS_SQL = f"""WITH {V.SALES_LINES_CTE}, {V.COUNTRY_LOOKUP_CTE},
check_input AS (SELECT line, min(arrived_at) AS arrived_at FROM sales_lines GROUP BY line),
{V.CHECKED_LINES_CTE},
sales AS (
  SELECT *, CAST(arrived_at AS DATE) - transation_date > {CLOSE_AFTER_DAYS} AS late
  FROM checked WHERE verdict = 'accepted' AND transation_date IS NOT NULL
)
SELECT brand, transation_date, currency,
  count(*) FILTER (NOT late) AS closed_rows, coalesce(sum(price) FILTER (NOT late), 0) AS closed_revenue,
  count(*) FILTER (late) AS late_rows, sum(price) FILTER (late) AS correction,
  max(arrived_at) FILTER (late) AS last_arrival
FROM sales GROUP BY ALL HAVING count(*) FILTER (late) > 0"""
