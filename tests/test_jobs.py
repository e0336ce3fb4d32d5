"""Whole load runs on small invented feeds written to a temporary warehouse."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import EDGE_LINES, brand_frame, country_frame, edge_feed, feed_frame
from tillroll import schemas
from tillroll.operators import runs
from tillroll.plans import load
from tillroll.plans.load import LoadInputs, LoadRejected
from tillroll.plans.warehouse import Warehouse
from tillroll.schemas import RunContext

T0 = dt.datetime(2024, 3, 1, 10, 0, 0)


def run(n: int, day: int = 1) -> RunContext:
    return RunContext(run_id=f"00000000-0000-4000-8000-00000000000{n}", run_time=T0.replace(day=day))


def inputs(spark, feed=None, brands=None):
    return LoadInputs(
        feed=feed if feed is not None else edge_feed(spark),
        country_lines=country_frame(spark),
        brand_list=brand_frame(spark, brands) if brands else brand_frame(spark),
    )


def content(df):
    cols = [c for c in df.columns if c not in ("_created_at", "_process_id", "_ingest_date")]
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_first_run_writes_every_output(spark, work_dir):
    rows = load.sales_load(inputs(spark), work_dir, run(1))
    assert rows.count() == 5  # Alder 3 + Birch 2; Cedar is not configured
    wh = Warehouse(spark, work_dir)
    per_brand = {r["brand"]: r["count"] for r in wh.read_brand_sales().groupBy("brand").count().collect()}
    assert per_brand == {"Alder": 3, "Birch": 2}
    assert all(wh.brand_table_exists(b) for b in ("Alder", "Birch", "Elm"))
    assert wh.read_brand_table("Elm").count() == 0
    assert wh.read_customers().count() == 5
    report = sorted(r[0] for r in spark.read.text(wh.path("reports/processed_rows")).collect())
    assert report == sorted(["Total rows: 6", "Alder rows: 3", "Birch rows: 2", "Cedar rows: 1"])
    assert spark.read.text(wh.path("status")).first()[0] == "Pipeline has completed successfully."
    audit = runs.run_audit(wh.read_ledger(), wh.read_brand_sales()).collect()
    assert [(r["process_id"], r["status"], r["expected_rows"], r["loaded_rows"]) for r in audit] == [(run(1).run_id, "succeeded", 5, 5)]
    assert {r["_ingest_date"] for r in wh.read_brand_sales().collect()} == {dt.date(2024, 3, 1)}


def test_second_run_doubles_facts_and_keeps_customers(spark, work_dir):
    load.sales_load(inputs(spark), work_dir, run(1))
    load.sales_load(inputs(spark), work_dir, run(2, day=2))
    wh = Warehouse(spark, work_dir)
    assert wh.read_brand_sales().count() == 10
    assert wh.read_customers().count() == 5


def test_retry_with_same_run_replaces_its_rows(spark, work_dir):
    load.sales_load(inputs(spark), work_dir, run(1))
    after = content(load.retry_load(inputs(spark), work_dir, run(1)))
    assert len(after) == 5
    again = content(load.retry_load(inputs(spark), work_dir, run(1)))
    assert again == after


def test_a_retry_finds_stale_partitions_without_reading_its_rows_again(spark, work_dir, monkeypatch):
    load.sales_load(inputs(spark), work_dir, run(1))
    sources, drop = [], Warehouse.drop_partitions

    def noted(wh, partitions, *reason):
        sources.extend(partitions.inputFiles())
        drop(wh, partitions, *reason)

    monkeypatch.setattr(Warehouse, "drop_partitions", noted)
    only_alder = feed_frame(spark, {"sales_data_1.csv": [EDGE_LINES[0], EDGE_LINES[0]]})
    after = load.retry_load(inputs(spark, only_alder), work_dir, run(1))
    assert [r["brand"] for r in after.collect()] == ["Alder"]  # the partition of Birch is dropped
    assert sources and not any("/checked/" in path for path in sources)


def test_fail_mode_writes_nothing(spark, work_dir):
    bad = EDGE_LINES[0].replace("AA", "ZZ")
    feed = feed_frame(spark, {"sales_data_1.csv": [EDGE_LINES[0], bad]})
    with pytest.raises(LoadRejected):
        load.sales_load(inputs(spark, feed), work_dir, run(1))
    wh = Warehouse(spark, work_dir)
    assert not wh.exists("brand_sales") and not wh.exists("run_ledger") and not wh.exists("customer_data")


def test_quarantine_mode_sets_bad_lines_aside(spark, work_dir):
    bad = EDGE_LINES[0].replace("AA", "ZZ")
    feed = feed_frame(spark, {"sales_data_1.csv": [EDGE_LINES[0], bad, bad]})
    rows = load.sales_load(inputs(spark, feed), work_dir, run(1), on_error=load.QUARANTINE)
    assert rows.count() == 1
    q = spark.read.parquet(os.path.join(work_dir, "quarantine")).collect()
    assert sorted((r["line_no"], r["reject_reason"]) for r in q) == [(3, "unknown_country"), (4, "unknown_country")]


def test_a_load_counts_its_lines_once(spark, work_dir, monkeypatch):
    no_brand, lower = EDGE_LINES[0].replace("Alder", ""), EDGE_LINES[0].replace("Alder", "alder")
    feed = feed_frame(spark, {"sales_data_1.csv": [EDGE_LINES[0], EDGE_LINES[0], no_brand, lower, "too;few"]})
    sources, write = [], Warehouse.write_report

    def noted(wh, lines):
        sources.extend(lines.inputFiles())
        write(wh, lines)

    monkeypatch.setattr(Warehouse, "write_report", noted)
    assert load.sales_load(inputs(spark, feed), work_dir, run(1), on_error=load.QUARANTINE).count() == 1
    assert sources and all("/counts/" in path for path in sources)
    wh = Warehouse(spark, work_dir)
    assert sorted(r["line"] for r in wh.read_report().collect()) == [" rows: 1", "Alder rows: 1", "Total rows: 3", "alder rows: 1"]
    expected = wh.read_ledger().filter("kind = 'expected'").collect()
    assert sorted((r["brand"], r["expected_rows"]) for r in expected) == [("Alder", 1), ("Birch", 0), ("Elm", 0)]


def test_header_only_input_loads_nothing_but_reports_zero(spark, work_dir):
    feed = feed_frame(spark, {"sales_data_1.csv": []})
    assert load.sales_load(inputs(spark, feed), work_dir, run(1)).count() == 0
    wh = Warehouse(spark, work_dir)
    assert [r[0] for r in spark.read.text(wh.path("reports/processed_rows")).collect()] == ["Total rows: 0"]


def test_new_brand_needs_only_configuration(spark, work_dir):
    rows = load.sales_load(inputs(spark, brands=["Alder", "Birch", "Cedar"]), work_dir, run(1))
    assert rows.filter(F.col("brand") == "Cedar").count() == 1


def test_incremental_runs_load_each_file_once(spark, work_dir):
    first = feed_frame(spark, {"sales_data_1.csv": EDGE_LINES[:8]})
    both = feed_frame(spark, {"sales_data_1.csv": EDGE_LINES[:8], "sales_data_2.csv": EDGE_LINES[9:]})
    assert load.incremental_load(inputs(spark, first), work_dir, run(1)).count() == 4
    assert load.incremental_load(inputs(spark, first), work_dir, run(2)).count() == 0
    assert load.incremental_load(inputs(spark, both), work_dir, run(3)).count() == 1
    logged = Warehouse(spark, work_dir).read_processed_files()
    assert sorted((r["file_name"], r["process_id"]) for r in logged.collect()) == [
        ("sales_data_1.csv", run(1).run_id), ("sales_data_2.csv", run(3).run_id)
    ]


def test_repeating_a_finished_incremental_run_keeps_its_rows(spark, work_dir):
    first = feed_frame(spark, {"sales_data_1.csv": EDGE_LINES[:8]})
    both = feed_frame(spark, {"sales_data_1.csv": EDGE_LINES[:8], "sales_data_2.csv": EDGE_LINES[9:]})
    load.incremental_load(inputs(spark, first), work_dir, run(1))
    wh = Warehouse(spark, work_dir)
    stored, ledger = content(wh.read_brand_sales()), wh.read_ledger().count()
    assert load.incremental_load(inputs(spark, first), work_dir, run(1)).count() == 0
    assert (content(wh.read_brand_sales()), wh.read_ledger().count()) == (stored, ledger)
    with pytest.raises(ValueError):
        load.incremental_load(inputs(spark, both), work_dir, run(1))
    assert content(wh.read_brand_sales()) == stored
    assert load.incremental_load(inputs(spark, both), work_dir, run(2)).count() == 1


def test_an_incremental_run_never_takes_the_id_of_a_whole_load(spark, work_dir):
    load.sales_load(inputs(spark), work_dir, run(1))
    with pytest.raises(ValueError):
        load.incremental_load(inputs(spark), work_dir, run(1))
    assert Warehouse(spark, work_dir).read_brand_sales().count() == 5


def test_a_stopped_run_resumed_under_its_own_id_leaves_newer_files_to_the_next(spark, work_dir, monkeypatch):
    first = feed_frame(spark, {"sales_data_1.csv": EDGE_LINES[:8]})
    both = feed_frame(spark, {"sales_data_1.csv": EDGE_LINES[:8], "sales_data_2.csv": EDGE_LINES[9:]})

    def stop(self, files):
        raise RuntimeError("stopped (simulated)")

    with monkeypatch.context() as patched:
        patched.setattr(Warehouse, "append_processed_files", stop)
        with pytest.raises(RuntimeError):
            load.incremental_load(inputs(spark, first), work_dir, run(1))
    assert load.incremental_load(inputs(spark, both), work_dir, run(1)).count() == 4
    assert load.incremental_load(inputs(spark, both), work_dir, run(2)).count() == 1


def test_rejects_fail_by_default_before_the_quarantine_is_written(spark, work_dir):
    feed = feed_frame(spark, {"sales_data_1.csv": [EDGE_LINES[0], "too;few"]})
    wh = Warehouse(spark, work_dir)
    with pytest.raises(LoadRejected):
        load.set_rejects_aside(inputs(spark, feed), wh, run(1))
    assert not wh.exists("quarantine")
    held = load.set_rejects_aside(inputs(spark, feed), wh, run(1), load.QUARANTINE)
    assert [(r["line_no"], r["reject_reason"]) for r in held.collect()] == [(3, "field_count")]


def test_retry_revives_a_purged_run(spark, work_dir):
    load.sales_load(inputs(spark), work_dir, run(1))
    wh = Warehouse(spark, work_dir)
    partitions = wh.read_brand_sales().select("brand", "_ingest_date", "_process_id").distinct()
    wh.drop_partitions(spark.createDataFrame(partitions.collect(), partitions.schema), "purged", T0)
    assert wh.read_brand_sales().count() == 0
    assert load.retry_load(inputs(spark), work_dir, run(1)).count() == 5


def test_failure_between_sinks_is_recorded_and_raised(spark, work_dir, monkeypatch):
    def broken(self, customers):
        raise OSError("storage unavailable (simulated)")

    monkeypatch.setattr(Warehouse, "write_customers", broken)
    with pytest.raises(OSError):
        load.sales_load(inputs(spark), work_dir, run(1))
    wh = Warehouse(spark, work_dir)
    audit = runs.run_audit(wh.read_ledger(), wh.read_brand_sales()).collect()
    assert [(r["status"], r["outcome"]) for r in audit] == [("failed", "failed")]
    assert spark.read.text(wh.path("status")).first()[0] == "Pipeline has failed."


def test_quarantine_without_broadcast_finds_the_same_lines(spark, work_dir, monkeypatch):
    from tillroll import session

    bad = EDGE_LINES[0].replace("AA", "ZZ")
    feed = feed_frame(spark, {"sales_data_1.csv": [EDGE_LINES[0], bad, bad]})
    monkeypatch.setattr(session, "BROADCAST_MAX_ROWS", 0)
    load.sales_load(inputs(spark, feed), work_dir, run(1), on_error=load.QUARANTINE)
    q = spark.read.parquet(os.path.join(work_dir, "quarantine")).collect()
    assert sorted((r["line_no"], r["reject_reason"]) for r in q) == [(3, "unknown_country"), (4, "unknown_country")]


def test_reading_one_brand_table_prunes_partitions(spark, work_dir):
    load.sales_load(inputs(spark), work_dir, run(1))
    wh = Warehouse(spark, work_dir)
    jvm = spark._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = wh.read_brand_table("Birch")._jdf.queryExecution().explainString(mode)
    assert "PartitionFilters: [isnotnull(brand" in plan and "(brand#" in plan
    assert wh.read_brand_table("Birch").count() == 2


def status_of(wh, run_id):
    audit = runs.run_audit(wh.read_ledger(), wh.read_brand_sales())
    return audit.filter(F.col("process_id") == run_id).first()["status"]


@pytest.mark.parametrize("step", ["write_brand_partitions", "write_customers", "append_processed_files"])
def test_stopped_incremental_load_resumes_without_doubling(spark, work_dir, monkeypatch, step):
    original = getattr(Warehouse, step)

    def stop(self, *args):
        original(self, *args) if step != "append_processed_files" else None
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(Warehouse, step, stop)
        with pytest.raises(RuntimeError):
            load.incremental_load(inputs(spark), work_dir, run(1))
    load.incremental_load(inputs(spark), work_dir, run(2, day=2))
    wh = Warehouse(spark, work_dir)
    assert wh.read_brand_sales().count() == 5
    assert status_of(wh, run(1).run_id) == "succeeded"


def test_retries_replace_the_quarantine(spark, work_dir):
    broken = feed_frame(spark, {"sales_data_1.csv": [*EDGE_LINES[:2], "too;few", "too;few"]})
    load.sales_load(inputs(spark, broken), work_dir, run(1), load.QUARANTINE)
    load.retry_load(inputs(spark, broken), work_dir, run(1), load.QUARANTINE)
    assert spark.read.parquet(Warehouse(spark, work_dir).path("quarantine")).count() == 2


def test_brands_that_differ_in_case_have_tables_of_their_own(spark, work_dir):
    lines = [EDGE_LINES[0], EDGE_LINES[0].replace(";Alder", ";alder")]
    load.sales_load(inputs(spark, feed_frame(spark, {"sales_data_1.csv": lines}), ["Alder", "alder"]), work_dir, run(1))
    wh = Warehouse(spark, work_dir)
    assert [wh.read_brand_table(b).count() for b in ("Alder", "alder")] == [1, 1]


def test_listing_many_partitions_takes_few_tasks(spark, work_dir):
    wh, context = Warehouse(spark, work_dir), spark.sparkContext
    days = spark.range(50).select(F.lit("Brisella").alias("brand"), F.expr("date_add(DATE '2024-01-01', int(id))").alias("_ingest_date"), F.lit("r").alias("_process_id"))
    missing = [f for f in schemas.LOADED_SALES if f.name not in days.columns]
    wh.write_brand_partitions(days.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing]))
    context.setJobGroup("listing", "opens the brand tables")
    try:
        stored = wh.read_stored_sales()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(s.numTasks for s in stages) <= 4 * context.defaultParallelism
    assert stored.count() == 50
