"""One load run: clean the delivered files and write every output of the run.

The run checks each distinct line once and stages the result in the warehouse, so the
brand tables, the customer merge, the report and the ledger all read one materialised
set instead of repeating the scan and the shuffle, and a lost executor costs a re-read
of staged files rather than a recomputation from the raw feed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.dates import DATE_FORMATS
from tillroll.functions.files import SALES_FILE_PREFIX, SALES_FILE_SUFFIX, is_sales_file
from tillroll.operators import customers as customer_ops
from tillroll.operators import report
from tillroll.operators import validate as V
from tillroll.operators.routing import route_to_brands
from tillroll.operators.runs import FAILED, STATUS_MESSAGES, SUCCEEDED
from tillroll.plans.warehouse import PARTITION_KEYS, Warehouse
from tillroll.schemas import RunContext
from tillroll.session import broadcast_if_small
from tillroll.sources.feed import list_files, sales_lines, scan_sales_files
from tillroll.sources.lookup import country_lookup, read_country_text

FAIL = "fail"
QUARANTINE = "quarantine"


class LoadRejected(Exception):
    """Raised when a run with ``on_error='fail'`` meets a line that fails validation."""


@dataclass
class LoadInputs:
    """Inputs of a load: the feed, the country code text and the configured brands.

    ``stored_customers`` seeds the customer merge when the warehouse has no customer
    table yet (for example, the table left by a previous system).
    """

    feed: DataFrame
    country_lines: DataFrame
    brand_list: DataFrame
    stored_customers: DataFrame | None = None


def configured_brands(brand_list: DataFrame) -> list[str]:
    """Configured brand names, case kept. The list is configuration and has a table folder
    for each name, so it is read once on the driver."""
    names = [r["brand"] for r in brand_list.select("brand").distinct().collect()]
    for name in names:
        if "/" in name or name.startswith(".") or name != name.strip():
            raise ValueError(f"brand name unsafe as a table folder: {name!r}")
    return sorted(names)


def _ledger_entries(spark, run: RunContext, kind: str, rows: list[tuple]) -> DataFrame:
    at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)  # a retry's outcome is newer than the first one
    data = [(run.run_id, at, kind, brand, expected, outcome) for brand, expected, outcome in rows]
    return spark.createDataFrame(
        data, "process_id string, recorded_at timestamp_ntz, kind string, brand string, expected_rows bigint, outcome string"
    )


def attempt_dir(wh: Warehouse, run: RunContext) -> str:
    """A staging folder of its own for every attempt of a run; attempts never share one."""
    return wh.path(f"_staging/{run.run_id}/{uuid.uuid4().hex}")


def stage_checked_lines(lines: DataFrame, lookup: DataFrame, stage: str, date_formats=DATE_FORMATS) -> DataFrame:
    """Check the distinct texts of ``lines`` once and stage the cleaned values and verdicts,
    without the texts, in ``stage``."""
    checked = V.check_lines(lines.select("line").distinct(), lookup, date_formats)
    checked.drop("line").write.parquet(f"{stage}/checked")
    return lines.sparkSession.read.parquet(f"{stage}/checked")


def _staged_counts(checked: DataFrame, stage: str) -> DataFrame:
    """Staged lines per verdict and brand, counted once for every step that needs a count."""
    checked.groupBy("verdict", "brand").agg(F.count(F.lit(1)).alias("rows")).write.parquet(f"{stage}/counts")
    return checked.sparkSession.read.parquet(f"{stage}/counts")


def _rejected_occurrences(lines: DataFrame, lookup: DataFrame, date_formats) -> DataFrame:
    """Every occurrence of a rejected text with its location and reason. The lines are
    checked again in place, which costs CPU but no shuffle of the feed."""
    checked = V.check_lines(lines.select("file_name", "line_no", "line"), lookup, date_formats)
    found = checked.filter(F.col("verdict").isin(*V.REJECT_REASONS)).withColumnRenamed("verdict", "reject_reason")
    return found.select("file_name", "line_no", "line", "reject_reason")


def set_rejects_aside(inputs: LoadInputs, wh: Warehouse, run: RunContext, on_error: str = FAIL) -> DataFrame:
    """Write every rejected line of the feed into the run's quarantine and return it.

    By default any rejected line fails the run before something is written."""
    rejected = _rejected_occurrences(sales_lines(inputs.feed), country_lookup(inputs.country_lines), DATE_FORMATS)
    if on_error == FAIL and not rejected.isEmpty():
        raise LoadRejected("rejected lines found; nothing was written (use on_error='quarantine')")
    wh.write_quarantine(rejected, run.run_id)
    return wh.read_quarantine().filter(F.col("_process_id") == run.run_id).drop("_process_id")


def _new_expectations(wh: Warehouse, run: RunContext, brands: list[str], counts: dict[str, int]) -> list[tuple]:
    """Ledger rows that bring the run's recorded expectations to ``counts``. A retry or a
    replay adds only the difference to what earlier attempts recorded."""
    mine = wh.read_ledger().filter((F.col("process_id") == run.run_id) & (F.col("kind") == "expected"))
    recorded = {r["brand"]: r["rows"] for r in mine.groupBy("brand").agg(F.sum("expected_rows").alias("rows")).collect()}
    wanted = {b: counts.get(b, 0) for b in brands}
    changed = [b for b in sorted({*wanted, *recorded}) if b not in recorded or wanted.get(b, 0) != recorded[b]]
    return [(b, wanted.get(b, 0) - recorded.get(b, 0), None) for b in changed]


@contextmanager
def recorded_run(
    wh: Warehouse, run: RunContext, brands: list[str], routed: DataFrame, brand_counts: DataFrame | None = None
) -> Iterator[None]:
    """Record how many rows per brand a run is about to append, and after the writes of
    the block its outcome and status. A failure is recorded and re-raised. Without
    ``brand_counts`` the routed rows are counted here."""
    spark = wh.spark
    if brand_counts is None:
        brand_counts = report.count_by_brand(routed)
    counts = {r["brand"]: r["rows"] for r in brand_counts.collect()}
    expectations = _new_expectations(wh, run, brands, counts)
    if expectations:
        wh.append_ledger(_ledger_entries(spark, run, "expected", expectations))
    try:
        yield
    except Exception:
        wh.append_ledger(_ledger_entries(spark, run, "outcome", [(None, None, FAILED)]))
        wh.write_status(STATUS_MESSAGES[FAILED])
        raise
    wh.append_ledger(_ledger_entries(spark, run, "outcome", [(None, None, SUCCEEDED)]))
    wh.write_status(STATUS_MESSAGES[SUCCEEDED])


def run_rows(wh: Warehouse, run: RunContext) -> DataFrame:
    """What a run put into the brand tables."""
    return wh.read_brand_sales().filter(F.col("_process_id") == run.run_id).select(*schemas.SALES_COLUMNS, "brand")


def merge_customers(wh: Warehouse, cleaned: DataFrame, stored_before: DataFrame | None = None) -> None:
    """Replace the customer table with its distinct union with the customers of cleaned
    rows. ``stored_before`` stands in for a customer table that doesn't exist yet."""
    stored = wh.read_customers()
    if stored is None:
        stored = stored_before if stored_before is not None else wh.spark.createDataFrame([], schemas.CUSTOMERS)
    wh.write_customers(customer_ops.refresh_customers(stored, cleaned))


def load_lines(
    lines: DataFrame,
    inputs: LoadInputs,
    wh: Warehouse,
    run: RunContext,
    on_error: str = FAIL,
    date_formats=DATE_FORMATS,
    replaces: DataFrame | None = None,
    set_aside: bool = True,
) -> DataFrame:
    """Load the given sales data lines as one run and return the routed rows.

    Steps: check and stage; fail (default) or quarantine rejected lines; record expected
    rows per configured brand; append the brand tables; replace the customer table with
    the merged customers; replace the row-count report; record the outcome and status.
    A failure after the checks is recorded in the ledger and re-raised. Partitions in
    ``replaces`` that the run doesn't write are dropped before its outcome is recorded.
    Without ``set_aside`` the caller writes the quarantine.
    """
    if on_error not in (FAIL, QUARANTINE):
        raise ValueError("on_error must be 'fail' or 'quarantine'")
    spark = wh.spark
    brands = configured_brands(inputs.brand_list)
    lookup = country_lookup(inputs.country_lines)
    stage = attempt_dir(wh, run)
    checked = stage_checked_lines(lines, lookup, stage, date_formats)
    counts = _staged_counts(checked, stage)
    rejected = not counts.filter(F.col("verdict").isin(*V.REJECT_REASONS)).isEmpty()
    if rejected and on_error == FAIL:
        raise LoadRejected("rejected lines found; nothing was written (use on_error='quarantine')")
    if set_aside and (rejected or wh.has_quarantine(run.run_id)):
        wh.write_quarantine(_rejected_occurrences(lines, lookup, date_formats), run.run_id)

    cleaned = V.stamp(checked.filter(F.col("verdict") == V.ACCEPTED).select(*V.CLEANED_COLUMNS), run)
    configured = broadcast_if_small(spark.createDataFrame([(b,) for b in brands], "brand string"))
    routed = route_to_brands(cleaned, configured, run.ingest_date)
    brand_counts = counts.filter(F.col("verdict") == V.ACCEPTED).select("brand", "rows")
    routed_counts = brand_counts.join(configured, "brand", "left_semi")
    with recorded_run(wh, run, brands, routed, routed_counts):
        wh.write_brand_partitions(routed)
        if replaces is not None:
            # The run has one partition for each brand that it counted rows of.
            written = routed_counts.select("brand", F.lit(run.ingest_date).alias("_ingest_date"), F.lit(run.run_id).alias("_process_id"))
            stale = replaces.join(written, PARTITION_KEYS, "left_anti")
            if not stale.isEmpty():
                wh.drop_partitions(stale, "retried")
        wh.ensure_brand_tables(brands)
        merge_customers(wh, cleaned, inputs.stored_customers)
        wh.write_report(report.count_report(cleaned, brand_counts))
    return run_rows(wh, run)


def sales_load(inputs: LoadInputs, warehouse: str, run: RunContext | None = None, on_error: str = FAIL) -> DataFrame:
    """One batch load over every delivered ``sales_data*.csv`` file."""
    run = run or RunContext()
    wh = Warehouse(inputs.feed.sparkSession, warehouse)
    return load_lines(sales_lines(inputs.feed), inputs, wh, run, on_error)


def new_files(feed: DataFrame, processed: DataFrame) -> DataFrame:
    """Names of delivered sales files never recorded as consumed."""
    delivered = feed.filter(is_sales_file("file_name")).select("file_name").distinct()
    return delivered.join(broadcast_if_small(processed.select("file_name").distinct()), "file_name", "left_anti")


def incremental_load(inputs: LoadInputs, warehouse: str, run: RunContext | None = None, on_error: str = FAIL) -> DataFrame:
    """Load only the files not consumed before, then record them as consumed.

    Before anything is loaded, the run and its files are recorded as begun. If a load
    stopped before its files were recorded as consumed, the next call first finishes it
    under its own run id, so its rows are replaced and not doubled, and then loads what
    has arrived since. Returns the rows of the runs that this call completed.

    Without new files nothing is written. A run id names one set of files: an id that has
    finished before is refused when new files wait, so repeating a finished job never
    touches what it stored. A call that finishes its own stopped run leaves files that
    arrived since to the next run.
    """
    run = run or RunContext()
    wh = Warehouse(inputs.feed.sparkSession, warehouse)
    completed = finish_stopped_runs(inputs, wh, on_error)
    if run.run_id not in completed:
        pending = new_files(inputs.feed, wh.read_processed_files())
        if load_files_as_run(inputs, wh, run, pending, on_error):
            completed.append(run.run_id)
    return wh.read_brand_sales().filter(F.col("_process_id").isin(completed)).select(*schemas.SALES_COLUMNS, "brand")


def finish_stopped_runs(inputs: LoadInputs, wh: Warehouse, on_error: str = FAIL) -> list[str]:
    """Load the files of runs that stopped before these were recorded as consumed, each under
    its own run id. Returns the ids."""
    stopped = wh.begun_runs()
    for run, files in stopped:
        _load_files(inputs, wh, run, files, on_error)
    return [run.run_id for run, _ in stopped]


def load_files_as_run(inputs: LoadInputs, wh: Warehouse, run: RunContext, files: DataFrame, on_error: str = FAIL) -> bool:
    """Load the named files of the feed as a new run and record them as consumed. Without
    files nothing is written, and the result is false. An id that has finished before is
    refused."""
    if files.isEmpty():
        return False
    if wh.knows_run(run.run_id):
        raise ValueError(f"run {run.run_id} has finished before; these files need a run id of their own")
    _load_files(inputs, wh, run, wh.begin_run(run, files), on_error)
    return True


def load_files(
    spark: SparkSession,
    folder: str,
    country_text: str,
    brand_list: DataFrame,
    warehouse: str,
    run: RunContext | None = None,
    on_error: str = FAIL,
    stored_customers: DataFrame | None = None,
) -> DataFrame:
    """Load the delivered ``sales_data*.csv`` files of a folder that no earlier load took.

    ``country_text`` is the path of the country code text. The files stay where they are:
    the folder is listed, and only files missing from the log of consumed files are read.
    Their lines are staged in the warehouse, as the load goes over them several times.
    """
    pattern = f"{folder.rstrip('/')}/{SALES_FILE_PREFIX}*{SALES_FILE_SUFFIX}"
    wh = Warehouse(spark, warehouse)
    consumed = wh.read_processed_files().select("file_name").distinct()
    listed = list_files(spark, pattern)
    waiting = [r["file_name"] for r in listed.join(broadcast_if_small(consumed), "file_name", "left_anti").collect()]
    feed = scan_sales_files(spark, pattern, None if len(waiting) == listed.count() else waiting)
    if waiting:
        stage = wh.path(f"_staging/files-{uuid.uuid4().hex}")
        feed.write.parquet(stage)
        feed = spark.read.parquet(stage)
    inputs = LoadInputs(feed, read_country_text(spark, country_text), brand_list, stored_customers)
    return incremental_load(inputs, warehouse, run, on_error)


def _load_files(inputs: LoadInputs, wh: Warehouse, run: RunContext, files: DataFrame, on_error: str) -> DataFrame:
    """Load the sales files named in ``files`` as one run and record them as consumed."""
    lines = sales_lines(inputs.feed).join(broadcast_if_small(files), "file_name", "left_semi")
    loaded = _replace_run(lines, inputs, wh, run, on_error)
    wh.append_processed_files(
        files.select(
            "file_name",
            F.lit(run.run_time_text).cast("timestamp_ntz").alias("processed_at"),
            F.lit(run.run_id).alias("process_id"),
        )
    )
    return loaded


def _replace_run(lines: DataFrame, inputs: LoadInputs, wh: Warehouse, run: RunContext, on_error: str) -> DataFrame:
    """Load lines under a run id that may hold rows of an earlier attempt. Partitions that
    the new attempt doesn't write are dropped."""
    own = lambda: wh.read_brand_sales().filter(F.col("_process_id") == run.run_id).select(*PARTITION_KEYS).distinct()
    before_path = f"{attempt_dir(wh, run)}/partitions-before"
    own().write.parquet(before_path)
    before = wh.spark.read.parquet(before_path)
    if before.isEmpty():
        return load_lines(lines, inputs, wh, run, on_error)
    written = load_lines(lines, inputs, wh, run, on_error, replaces=before)
    return written


def retry_load(inputs: LoadInputs, warehouse: str, run: RunContext, on_error: str = FAIL) -> DataFrame:
    """Re-run a failed or stopped load under its original run id and time.

    Its brand partitions carry the same (brand, ingestion day, run id) keys and replace
    the earlier attempt's; any partition of that run the retry does not rewrite is
    recorded as dropped. Returns the brand tables' full content afterwards.
    """
    spark = inputs.feed.sparkSession
    wh = Warehouse(spark, warehouse)
    _replace_run(sales_lines(inputs.feed), inputs, wh, run, on_error)
    return wh.read_brand_sales()


# DuckDB statement of the rows a load routes to brand tables, over CTEs ending in
# ``cleaned``.
ROUTED_ROWS_SQL = """SELECT client_id, birthday, nationality, sex, source, transaction_id, transation_date,
  item_id, price, currency, _created_at, _process_id, brand
FROM cleaned WHERE brand IN (SELECT brand FROM brand_list)"""

# DuckDB statement of the sales_load result with the reproducible stamps.
SALES_LOAD_SQL = f"WITH {V.CLEANED_ROWS_CTE}\n{ROUTED_ROWS_SQL}"
