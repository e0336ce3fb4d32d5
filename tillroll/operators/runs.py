"""Load runs: audit status, purge of unsuccessful runs, repeated loads and compaction.

A run is identified by its process id. The run ledger holds what each run meant to load
(``expected`` entries per brand) and how it ended (``outcome`` entries); the brand tables
hold what it really loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.schemas import LOADED_COLUMNS
from tillroll.session import broadcast_if_small

SUCCEEDED = "succeeded"
FAILED = "failed"
UNKNOWN = "unknown"

# Status messages of a run, as operators read them.
STATUS_MESSAGES = {
    SUCCEEDED: "Pipeline has completed successfully.",
    FAILED: "Pipeline has failed.",
    UNKNOWN: "Pipeline in unknown state.",
}

# Columns that make up a loaded row's content; the rest are the run's stamps.
STAMP_COLUMNS = ("_created_at", "_process_id", "_ingest_date")
CONTENT_COLUMNS = tuple(c for c in LOADED_COLUMNS if c not in STAMP_COLUMNS)


def run_audit(ledger: DataFrame, sales: DataFrame) -> DataFrame:
    """Status of every run found in the ledger or the brand tables.

    ``unknown`` without an outcome entry; ``failed`` if the latest outcome is failed or
    any brand's loaded rows differ from its expected rows (a missing side counts 0);
    otherwise ``succeeded``. Runs and brands are few next to rows, so everything after the
    first aggregate of the brand tables is small.
    """
    loaded = sales.groupBy(F.col("_process_id").alias("process_id"), "brand").agg(F.count(F.lit(1)).alias("loaded"))
    expected = (
        ledger.filter(F.col("kind") == "expected")
        .groupBy("process_id", "brand")
        .agg(F.sum("expected_rows").alias("expected"), F.count(F.lit(1)).alias("_entries"))
    )
    per_brand = loaded.join(expected, ["process_id", "brand"], "full_outer")
    per_run = per_brand.groupBy("process_id").agg(
        F.sum("loaded").alias("loaded_rows"),
        F.sum("expected").alias("expected_sum"),
        F.sum("_entries").alias("expected_entries"),
        F.max(F.coalesce("loaded", F.lit(0)) != F.coalesce("expected", F.lit(0))).alias("mismatch"),
    )
    outcomes = (
        ledger.filter(F.col("kind") == "outcome")
        .groupBy("process_id")
        .agg(F.max_by("outcome", F.struct("recorded_at", "entry_id")).alias("outcome"))
    )
    runs = ledger.select("process_id").union(sales.select(F.col("_process_id").alias("process_id"))).distinct()
    joined = runs.join(per_run, "process_id", "left").join(outcomes, "process_id", "left")
    status = (
        F.when(F.col("outcome").isNull(), F.lit(UNKNOWN))
        .when((F.col("outcome") == FAILED) | F.coalesce(F.col("mismatch"), F.lit(False)), F.lit(FAILED))
        .otherwise(F.lit(SUCCEEDED))
    )
    message = F.create_map(*[F.lit(x) for kv in STATUS_MESSAGES.items() for x in kv])[F.col("status")]
    return joined.select(
        "process_id",
        F.when(F.col("expected_entries") > 0, F.col("expected_sum")).cast("bigint").alias("expected_rows"),
        F.coalesce("loaded_rows", F.lit(0)).cast("bigint").alias("loaded_rows"),
        "outcome",
        status.alias("status"),
    ).withColumn("message", message)


def succeeded_rows(sales: DataFrame, audit: DataFrame) -> DataFrame:
    """Brand-table rows of runs whose audit status is succeeded, with their multiplicity."""
    ok = audit.filter(F.col("status") == SUCCEEDED).select(F.col("process_id").alias("_process_id"))
    return sales.join(ok, "_process_id", "left_semi").select(*LOADED_COLUMNS)


def dropped_partition_files(log: DataFrame) -> DataFrame:
    """Stored files of dropped brand-table partitions, which an operator may remove.

    ``log`` holds what happened to the partitions, in the order of ``entry_id``. A file
    belongs to the partition that wrote it last; it is listed if that partition was
    dropped after this and not restored since.
    """
    partition = ["brand", "_ingest_date", "_process_id"]
    named = log.filter(F.col("action").isin("written", "removed")).select("entry_id", "action", *partition, F.explode("files").alias("file"))
    last_named = named.filter(F.col("file").isNotNull()).groupBy("file").agg(F.max(F.struct("entry_id", "action", *partition)).alias("_last"))
    stored = last_named.select("file", "_last.*").filter("action = 'written'").withColumnRenamed("entry_id", "_written").drop("action")
    drops = log.filter(F.col("action").isin("dropped", "restored")).groupBy(*partition).agg(
        F.max(F.struct("entry_id", "action", "reason", F.col("recorded_at").alias("dropped_at"))).alias("_drop")
    )
    found = stored.join(drops.select(*partition, "_drop.*").filter("action = 'dropped'"), partition)
    return found.filter("entry_id > _written").select("file", *partition, "reason", "dropped_at")


def _content_hashes(df: DataFrame) -> list[F.Column]:
    """Two independent 64-bit hashes of a row's content; NULL is told apart from any
    value by hashing NULL flags alongside the values."""
    cols = [F.col(c) for c in CONTENT_COLUMNS]
    flags = [F.col(c).isNull() for c in CONTENT_COLUMNS]
    return [F.xxhash64(*cols, *flags), F.xxhash64(F.lit("second"), *flags, *cols)]


def rerun_duplicate_loads(sales: DataFrame) -> DataFrame:
    """Runs whose loaded rows, stamps aside, equal another run's as multisets.

    Each run gets an order-free fingerprint (row count and two sums of 64-bit row
    hashes) in one partially aggregated pass. Only runs sharing a fingerprint are then
    read again and checked exactly against the group's first run, content by content,
    so a hash collision cannot merge different runs.
    """
    h1, h2 = _content_hashes(sales)
    runs = sales.groupBy("_process_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("_created_at").alias("_created"),
        F.sum(h1.cast("decimal(38,0)")).alias("_f1"),
        F.sum(h2.cast("decimal(38,0)")).alias("_f2"),
    )
    fp = ["rows", "_f1", "_f2"]
    first_order = Window.partitionBy(*fp).orderBy("_created", "_process_id")
    grouped = runs.withColumn("group_first", F.first("_process_id").over(first_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    grouped = grouped.withColumn("_size", F.count(F.lit(1)).over(Window.partitionBy(*fp)))
    candidates = grouped.filter(F.col("_size") >= 2)

    # Exact check: a run equals its group's first run when every distinct content holds
    # the same number of copies in both.
    candidate_runs = candidates.select("_process_id")
    contents = (
        sales.join(broadcast_if_small(candidate_runs), "_process_id", "left_semi")
        .groupBy("_process_id", *CONTENT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    mine = contents.join(candidates.select("_process_id", "group_first"), "_process_id")
    theirs = contents.select(
        F.col("_process_id").alias("group_first"), *CONTENT_COLUMNS, F.col("_copies").alias("_their_copies")
    )
    cond = [mine["group_first"] == theirs["group_first"]] + [mine[c].eqNullSafe(theirs[c]) for c in CONTENT_COLUMNS]
    matched = (
        mine.join(theirs, cond, "left")
        .groupBy(mine["_process_id"])
        .agg(F.count(F.lit(1)).alias("_distinct"), F.count_if(F.col("_copies") == F.col("_their_copies")).alias("_same"))
    )
    verified = candidates.join(matched, "_process_id").filter(F.col("_distinct") == F.col("_same"))
    group = Window.partitionBy("group_first")
    return verified.select(
        F.col("_process_id").alias("process_id"),
        "group_first",
        F.count(F.lit(1)).over(group).alias("runs_in_group"),
        "rows",
    ).filter(F.col("runs_in_group") >= 2)


def dedup_loaded_sales(sales: DataFrame) -> DataFrame:
    """Keep each content as many times as the run holding most copies of it, with the
    stamps of the earliest such run; genuine repeats within a run survive.

    The result is a sub-multiset of the input, and applying it again changes nothing.
    """
    per_run = sales.groupBy(*CONTENT_COLUMNS, *STAMP_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    best = Window.partitionBy(*CONTENT_COLUMNS).orderBy(
        F.col("_copies").desc(), F.col("_created_at").asc(), F.col("_process_id").asc(), F.col("_ingest_date").asc()
    )
    chosen = per_run.withColumn("_pick", F.row_number().over(best)).filter(F.col("_pick") == 1)
    return chosen.select(*LOADED_COLUMNS, F.explode(F.array_repeat(F.lit(0), F.col("_copies").cast("int"))).alias("_")).select(
        *LOADED_COLUMNS
    )


# ---------------------------------------------------------------------------------------
# DuckDB statements over tables ``run_ledger`` and ``loaded_sales``.

RUN_STATUS_CTE = """loaded AS (
  SELECT _process_id AS process_id, brand, count(*) AS loaded FROM loaded_sales GROUP BY ALL
), expected AS (
  SELECT process_id, brand, sum(expected_rows) AS expected, count(*) AS entries
  FROM run_ledger WHERE kind = 'expected' GROUP BY ALL
), per_run AS (
  SELECT coalesce(l.process_id, e.process_id) AS process_id, sum(l.loaded) AS loaded_rows,
    sum(e.expected) AS expected_sum, sum(e.entries) AS entries,
    bool_or(coalesce(l.loaded, 0) <> coalesce(e.expected, 0)) AS mismatch
  FROM loaded l FULL OUTER JOIN expected e ON l.process_id = e.process_id AND l.brand = e.brand
  GROUP BY 1
), outcomes AS (
  SELECT process_id, arg_max(outcome, (recorded_at, entry_id)) AS outcome
  FROM run_ledger WHERE kind = 'outcome' GROUP BY process_id
), runs AS (
  SELECT process_id FROM run_ledger UNION SELECT _process_id FROM loaded_sales
), run_status AS (
  SELECT r.process_id,
    CAST(CASE WHEN p.entries > 0 THEN p.expected_sum END AS BIGINT) AS expected_rows,
    CAST(coalesce(p.loaded_rows, 0) AS BIGINT) AS loaded_rows, o.outcome,
    CASE WHEN o.outcome IS NULL THEN 'unknown'
         WHEN o.outcome = 'failed' OR coalesce(p.mismatch, false) THEN 'failed'
         ELSE 'succeeded' END AS status
  FROM runs r LEFT JOIN per_run p USING (process_id) LEFT JOIN outcomes o USING (process_id)
)"""

RUN_AUDIT_SQL = f"""WITH {RUN_STATUS_CTE}
SELECT *, CASE status WHEN 'succeeded' THEN 'Pipeline has completed successfully.'
  WHEN 'failed' THEN 'Pipeline has failed.' ELSE 'Pipeline in unknown state.' END AS message
FROM run_status"""

PURGE_FAILED_RUNS_SQL = f"""WITH {RUN_STATUS_CTE}
SELECT client_id, birthday, nationality, sex, source, transaction_id, transation_date, item_id,
  price, currency, _created_at, _process_id, brand, _ingest_date
FROM loaded_sales WHERE _process_id IN (SELECT process_id FROM run_status WHERE status = 'succeeded')"""

_CONTENT = ", ".join(CONTENT_COLUMNS)

RERUN_DUPLICATE_LOADS_SQL = f"""WITH c AS (
  SELECT _process_id, list(({_CONTENT}, n) ORDER BY ({_CONTENT}, n)) AS content
  FROM (SELECT _process_id, {_CONTENT}, count(*) AS n FROM loaded_sales GROUP BY ALL)
  GROUP BY _process_id
), r AS (
  SELECT _process_id, count(*) AS rows, min(_created_at) AS created FROM loaded_sales GROUP BY _process_id
), g AS (
  SELECT r._process_id, r.rows,
    first(r._process_id ORDER BY r.created, r._process_id) OVER (PARTITION BY c.content) AS group_first,
    count(*) OVER (PARTITION BY c.content) AS runs_in_group
  FROM r JOIN c USING (_process_id)
)
SELECT _process_id AS process_id, group_first, runs_in_group, rows FROM g WHERE runs_in_group >= 2"""

LOADED_SALES_DEDUP_SQL = f"""WITH p AS (
  SELECT {_CONTENT}, _created_at, _process_id, _ingest_date, count(*) AS n
  FROM loaded_sales GROUP BY ALL
), b AS (
  SELECT *, row_number() OVER (PARTITION BY {_CONTENT}
    ORDER BY n DESC, _created_at, _process_id, _ingest_date) AS k FROM p
)
SELECT client_id, birthday, nationality, sex, source, transaction_id, transation_date, item_id,
  price, currency, _created_at, _process_id, brand, _ingest_date
FROM (SELECT *, unnest(range(n)) AS copy_no FROM b WHERE k = 1)"""

DROPPED_PARTITION_FILES_SQL = """WITH named AS (
  SELECT unnest(files) AS file, entry_id, action, brand, _ingest_date, _process_id
  FROM partition_log WHERE action IN ('written', 'removed')
), stored AS (
  SELECT * FROM named WHERE file IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY file ORDER BY entry_id DESC) = 1
), dropped AS (
  SELECT * FROM partition_log WHERE action IN ('dropped', 'restored')
  QUALIFY row_number() OVER (PARTITION BY brand, _ingest_date, _process_id ORDER BY entry_id DESC) = 1
)
SELECT s.file, s.brand, s._ingest_date, s._process_id, d.reason, d.recorded_at AS dropped_at
FROM stored s JOIN dropped d USING (brand, _ingest_date, _process_id)
WHERE s.action = 'written' AND d.action = 'dropped' AND d.entry_id > s.entry_id"""
