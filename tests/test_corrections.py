"""Jobs that correct the brand tables, on small invented tables with expected rows
worked out by hand."""

from __future__ import annotations

import datetime as dt

from tests.conftest import brand_frame, country_frame, feed_frame
from tillroll.operators import brand_metrics, customers, runs
from tillroll.plans import load
from tillroll.plans.load import LoadInputs
from tillroll.plans.warehouse import Warehouse
from tillroll.schemas import RunContext

FIRST = RunContext(run_id="run-1", run_time=dt.datetime(2024, 3, 1, 6))
LATER = RunContext(run_id="run-2", run_time=dt.datetime(2024, 4, 1, 6))


def sale(client="c1", birth="1990-01-02", code="AA", date="05.02.2024", item="10", price="2,50PLN", brand="Alder", receipt="0001"):
    """An invented sales line."""
    return f"{client};ann;;lee;{birth};{code};f;123;web;{receipt};{date};{item};{price};{brand}"


def loaded(spark, work_dir, files, brands=("Alder",), run=FIRST):
    inputs = LoadInputs(feed=feed_frame(spark, files), country_lines=country_frame(spark), brand_list=brand_frame(spark, brands))
    wh = Warehouse(spark, work_dir)
    load.incremental_load(inputs, work_dir, run, on_error=load.QUARANTINE)
    return inputs, wh


def test_snapshot_diff_treats_nulls_as_equal_and_repeats_as_one(spark):
    a, b, c = (dt.datetime(2024, m, 1) for m in (1, 2, 3))
    rows = [(a, "1", None, "5"), (a, "2", "Ann", "6"), (b, "1", None, "5"), (b, "1", None, "5"), (b, "2", "Ann", "7"), (c, "2", "Ann", "7")]
    snapshots = spark.createDataFrame(rows, "snapshot_at timestamp_ntz, client_id string, name string, phone_number string")
    got = {tuple(r) for r in customers.customer_snapshot_diff(snapshots).collect()}
    assert got == {(b, a, "added", "2", "Ann", "7"), (b, a, "removed", "2", "Ann", "6"), (c, b, "removed", "1", None, "5")}


def test_files_written_after_the_last_drop_are_not_listed(spark):
    day, at = dt.date(2024, 1, 1), dt.datetime(2024, 1, 2)
    log = [
        (1, "written", None, ["a", "b", None]),
        (2, "dropped", "retry", None),
        (3, "written", None, ["b"]),
        (4, "removed", None, []),
    ]
    table = spark.createDataFrame(
        [(n, at, "Alder", day, "run-1", action, reason, files) for n, action, reason, files in log],
        "entry_id bigint, recorded_at timestamp_ntz, brand string, _ingest_date date, _process_id string, action string, reason string, files array<string>",
    )
    assert [tuple(r) for r in runs.dropped_partition_files(table).collect()] == [("a", "Alder", day, "run-1", "retry", at)]


def test_revenue_takes_the_latest_earlier_rate(spark):
    sales = spark.createDataFrame(
        [("Alder", dt.date(2024, 1, d), 2.0, c) for d, c in ((1, "EUR"), (5, "eur"), (9, "EUR"), (9, "XXX"))] + [("Alder", None, 9.0, "EUR")],
        "brand string, transation_date date, price double, currency string",
    )
    rates = spark.createDataFrame([("EUR", dt.date(2024, 1, 2), 4.0), ("EUR", dt.date(2024, 1, 9), 5.0)], "currency string, day date, rate double")
    assert [tuple(r) for r in brand_metrics.reporting_currency_revenue(sales, rates).collect()] == [("Alder", dt.date(2024, 1, 1), 4, 2, 18.0)]
