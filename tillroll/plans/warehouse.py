"""Layout of the output warehouse and the writes that keep it consistent.

All tables are Parquet folders under one warehouse root on shared storage:

- ``brand_sales``: every brand table, partitioned by ``brand``, ``_ingest_date`` and
  ``_process_id``. Folder ``brand=<name>`` is that brand's table; partitions of one run
  are written with dynamic partition overwrite, so a new run appends and a retry of the
  same run replaces only its own partitions.
- ``dropped_partitions``: a log of partitions removed from the brand tables by a purge,
  a retry or a compaction, and of dropped partitions written again later. Readers leave
  out partitions whose latest entry is a drop; the files stay until an operator clears
  them.
- ``customer_data/snapshot=<n>``: numbered snapshots of the customer table. A refresh
  writes snapshot n+1 and readers take the highest complete one, so the table that is
  being read is never overwritten.
- ``run_ledger``, ``processed_files``: append-only logs.
- ``begun_runs``: the files that each incremental run set out to load.
- ``quarantine``: rejected lines, one partition for each run, replaced by its retries.
- ``kept_lines``: delivered lines kept after loading, by month of arrival.
- ``reports/processed_rows`` and ``status``: text outputs replaced on every run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.schemas import RunContext
from tillroll.session import broadcast_if_small, path_exists, shared_listing_tasks

DROPPED = "dropped_partitions"
DROPPED_ACTION = "dropped"
RESTORED = "restored"
PARTITION_KEYS = ["brand", "_ingest_date", "_process_id"]


class Warehouse:
    """Paths and table operations of one warehouse root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    # -- brand tables --------------------------------------------------------------

    def read_stored_sales(self) -> DataFrame:
        """All rows in the files of the brand tables, those of dropped partitions included."""
        path = self.path("brand_sales")
        if not self.exists("brand_sales"):
            return self.spark.createDataFrame([], schemas.LOADED_SALES)
        with shared_listing_tasks(self.spark):
            stored = self.spark.read.schema(schemas.LOADED_SALES).option("basePath", path).parquet(path)
        return stored.select(*schemas.LOADED_COLUMNS)

    def read_brand_sales(self) -> DataFrame:
        """All brand tables' rows, without dropped partitions."""
        rows = self.read_stored_sales()
        dropped = self.read_dropped()
        if dropped is None:
            return rows
        return rows.join(broadcast_if_small(dropped), PARTITION_KEYS, "left_anti").select(*schemas.LOADED_COLUMNS)

    def read_brand_table(self, brand: str) -> DataFrame:
        """One brand's table; partition pruning reads only its folder."""
        return self.read_brand_sales().filter(F.col("brand") == brand)

    def write_brand_partitions(self, rows: DataFrame, restore: bool = True) -> None:
        """Write rows into their (brand, ingestion day, run) partitions, replacing those
        partitions only; the run id in the key keeps different runs apart.

        Rows are rebalanced by partition key before the write: adaptive execution
        clusters each partition's rows into few files and splits a dominant brand over
        several tasks instead of handing it to one. A rewritten partition that had been
        dropped before is visible again, unless ``restore`` is false.
        """
        rows = rows.select(*schemas.LOADED_COLUMNS)
        (
            rows.hint("rebalance", *PARTITION_KEYS)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*PARTITION_KEYS)
            .parquet(self.path("brand_sales"))
        )
        dropped = self.read_dropped() if restore else None
        if dropped is not None:
            # The partitions just written are those of the input rows (callers pass
            # staged data), so the brand tables themselves are not read again.
            revived = dropped.join(rows.select(*PARTITION_KEYS).distinct(), PARTITION_KEYS, "left_semi")
            if revived.limit(1).count() > 0:
                self._log_partitions(revived, RESTORED, "rewritten", _utc_now())

    def ensure_brand_tables(self, brands: list[str]) -> None:
        """Create the table folder of every configured brand, rows or not."""
        for brand in brands:
            p, fs = self._fs(self.path(f"brand_sales/brand={brand}"))
            fs.mkdirs(p)

    def brand_table_exists(self, brand: str) -> bool:
        return self.exists(f"brand_sales/brand={brand}")

    def read_dropped(self) -> DataFrame | None:
        """Partitions whose latest entry in the drop log is a drop."""
        if not self.exists(DROPPED):
            return None
        log = self.spark.read.parquet(self.path(DROPPED))
        latest = log.groupBy(*PARTITION_KEYS).agg(F.max_by("action", "entry").alias("action"))
        return latest.filter(F.col("action") == DROPPED_ACTION).select(*PARTITION_KEYS)

    def _log_partitions(self, partitions: DataFrame, action: str, reason: str, when: dt.datetime) -> None:
        """Append entries that share a number above all earlier ones; clock times may run
        backwards and don't decide which entry is the latest."""
        last = self.spark.read.parquet(self.path(DROPPED)).agg(F.max("entry")).first()[0] if self.exists(DROPPED) else 0
        partitions.select(*PARTITION_KEYS).distinct().withColumns(
            {
                "entry": F.lit(last + 1).cast("bigint"),
                "action": F.lit(action),
                "recorded_at": F.lit(when.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz"),
                "reason": F.lit(reason),
            }
        ).write.mode("append").parquet(self.path(DROPPED))

    def drop_partitions(self, partitions: DataFrame, reason: str, when: dt.datetime | None = None) -> None:
        """Record partitions as removed from the brand tables; readers skip them."""
        self._log_partitions(partitions, DROPPED_ACTION, reason, when or _utc_now())

    # -- customers -----------------------------------------------------------------

    def _customer_snapshots(self) -> list[int]:
        p, fs = self._fs(self.path("customer_data"))
        if not fs.exists(p):
            return []
        numbers = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if name.startswith("snapshot=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
                numbers.append(int(name.split("=", 1)[1]))
        return sorted(numbers)

    def read_customers(self) -> DataFrame | None:
        """The latest complete customer snapshot, or None before the first load."""
        snaps = self._customer_snapshots()
        if not snaps:
            return None
        return self.spark.read.schema(schemas.CUSTOMERS).parquet(self.path(f"customer_data/snapshot={snaps[-1]}"))

    def write_customers(self, customers: DataFrame) -> None:
        """Write a new customer snapshot; the previous one stays readable until then."""
        snaps = self._customer_snapshots()
        n = snaps[-1] + 1 if snaps else 0
        customers.select(*[f.name for f in schemas.CUSTOMERS.fields]).write.parquet(
            self.path(f"customer_data/snapshot={n}")
        )

    # -- logs and reports ----------------------------------------------------------

    def read_ledger(self) -> DataFrame:
        if not self.exists("run_ledger"):
            return self.spark.createDataFrame([], schemas.RUN_LEDGER)
        return self.spark.read.schema(schemas.RUN_LEDGER).parquet(self.path("run_ledger"))

    def append_ledger(self, entries: DataFrame) -> None:
        """Append ledger entries, numbering them after the largest existing entry id."""
        last = self.read_ledger().agg(F.max("entry_id")).first()[0] or 0
        numbered = entries.withColumn(
            "entry_id", (F.lit(last) + F.row_number().over(_entry_order())).cast("bigint")
        )
        numbered.select(*[f.name for f in schemas.RUN_LEDGER.fields]).write.mode("append").parquet(self.path("run_ledger"))

    def read_processed_files(self) -> DataFrame:
        if not self.exists("processed_files"):
            return self.spark.createDataFrame([], schemas.PROCESSED_FILES)
        return self.spark.read.schema(schemas.PROCESSED_FILES).parquet(self.path("processed_files"))

    def append_processed_files(self, files: DataFrame) -> None:
        files.select(*[f.name for f in schemas.PROCESSED_FILES.fields]).write.mode("append").parquet(
            self.path("processed_files")
        )

    def knows_run(self, run_id: str) -> bool:
        """Whether some run with this id consumed files or is in the ledger."""
        known = self.read_processed_files().select("process_id").union(self.read_ledger().select("process_id"))
        return not known.filter(F.col("process_id") == run_id).isEmpty()

    def begin_run(self, run: RunContext, files: DataFrame) -> DataFrame:
        """Record the files that a run sets out to load; returns them as recorded."""
        path = self.path(f"begun_runs/{run.run_id}")
        files.select("file_name", F.lit(run.run_time).cast("timestamp_ntz").alias("run_time")).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path).select("file_name")

    def begun_runs(self) -> list[tuple[RunContext, DataFrame]]:
        """Runs that stopped before their files were recorded as consumed, with the files,
        oldest first."""
        if not self.exists("begun_runs"):
            return []
        p, fs = self._fs(self.path("begun_runs"))
        done = {r[0] for r in self.read_processed_files().select("process_id").distinct().collect()}
        found = []
        for status in fs.listStatus(p):
            run_id = status.getPath().getName()
            if run_id in done or not fs.exists(status.getPath().suffix("/_SUCCESS")):
                continue
            files = self.spark.read.parquet(self.path(f"begun_runs/{run_id}"))
            first = files.first()
            if first is not None:
                found.append((RunContext(run_id=run_id, run_time=first["run_time"]), files.select("file_name")))
        return sorted(found, key=lambda x: (x[0].run_time, x[0].run_id))

    def has_quarantine(self, run_id: str) -> bool:
        return self.exists(f"quarantine/_process_id={run_id}")

    def write_quarantine(self, rejected: DataFrame, run_id: str) -> None:
        """Write a run's rejected lines in place of those of its earlier attempts."""
        rejected.write.mode("overwrite").parquet(self.path(f"quarantine/_process_id={run_id}"))

    def read_quarantine(self) -> DataFrame:
        """Rejected lines of all runs, with the run that rejected them."""
        if not self.exists("quarantine"):
            return self.spark.createDataFrame([], schemas.QUARANTINE)
        path = self.path("quarantine")
        return self.spark.read.schema(schemas.QUARANTINE).parquet(path).filter(F.col("line").isNotNull())

    def release_from_quarantine(self, lines: DataFrame, stage: str) -> None:
        """Take every occurrence of the texts in ``lines`` out of the quarantine. What is
        left is complete in the new folder ``stage`` before it replaces anything.

        All affected runs are replaced in one write. Each of them keeps an empty row, so
        a run of which nothing is left is replaced too."""
        held = self.read_quarantine()
        released = lines.select("line").distinct()
        runs = held.join(released, "line", "left_semi").select("_process_id").distinct()
        rest = held.join(runs, "_process_id", "left_semi").join(released, "line", "left_anti")
        rest.unionByName(runs, allowMissingColumns=True).write.parquet(stage)
        self.replace_partitions("quarantine", self.spark.read.parquet(stage), "_process_id")

    def replace_partitions(self, table: str, rows: DataFrame, key: str) -> None:
        """Write rows in place of all that a table holds in their partitions of ``key``."""
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(key).parquet(self.path(table))

    def keep_lines(self, feed: DataFrame) -> None:
        """Keep delivered lines after loading, in place of those of the same months."""
        self.replace_partitions("kept_lines", feed.withColumn("_arrived", F.date_format("arrived_at", "yyyy-MM")), "_arrived")

    def read_kept_lines(self) -> DataFrame:
        return self.spark.read.parquet(self.path("kept_lines")).select(*schemas.FEED_LINES.names)

    def write_report(self, lines: DataFrame) -> None:
        """Replace the row-count report; it is a handful of lines, written as one file."""
        lines.coalesce(1).write.mode("overwrite").text(self.path("reports/processed_rows"))

    def read_report(self) -> DataFrame:
        return self.spark.read.text(self.path("reports/processed_rows")).withColumnRenamed("value", "line")

    def write_status(self, message: str) -> None:
        """Replace the status file that operators read after a run."""
        self.spark.createDataFrame([(message,)], "value string").coalesce(1).write.mode("overwrite").text(
            self.path("status")
        )


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _entry_order():
    from pyspark.sql import Window

    return Window.orderBy("recorded_at", "kind", "brand")
