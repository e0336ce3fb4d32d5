"""Streams over a landing folder end where one batch load ends, whatever the
micro-batch boundaries, and resume from their checkpoints."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from tests.conftest import EDGE_LINES, country_frame, feed_frame
from tillroll.operators import validate
from tillroll.plans import load
from tillroll.schemas import RunContext
from tillroll.sources.lookup import country_lookup
from tillroll.streaming import late_sales, monitors
from tillroll.streaming.feed_stream import ROCKSDB_SETTINGS, read_landing, use_rocksdb_state


def without_stamps(df) -> Counter:
    return Counter(tuple(r) for r in df.drop("_created_at", "_process_id").collect())


def land(feed, landing: str, parts: int) -> None:
    feed.repartitionByRange(parts, "arrived_at", "file_name").write.mode("append").parquet(landing)


def files(spark):
    return feed_frame(
        spark,
        {"sales_data_1.csv": EDGE_LINES[:4], "sales_data_2.csv": EDGE_LINES[4:8], "sales_data_3.csv": EDGE_LINES[8:], "x.csv.tmp": EDGE_LINES[:2]},
        arrived=dt.datetime(2024, 2, 1, 8, 30),
    )


def test_arrival_windows_count_files_once(spark, work_dir):
    feed = files(spark)
    landing = os.path.join(work_dir, "landing")
    land(feed, landing, 4)
    monitors.start_arrival_counts(read_landing(spark, landing, 1), work_dir).awaitTermination()
    got = sorted((r["window_start"], r["files"], r["data_lines"]) for r in monitors.read_arrival_counts(spark, work_dir).collect())
    assert got == [
        (dt.datetime(2024, 2, 1, 8), 1, 4),
        (dt.datetime(2024, 2, 1, 9), 1, 4),
        (dt.datetime(2024, 2, 1, 10), 1, 2),
    ]


def test_daily_revenue_days_do_not_depend_on_time_zone(spark, work_dir):
    feed = files(spark)
    landing = os.path.join(work_dir, "landing")
    land(feed, landing, 1)
    lookup = country_lookup(country_frame(spark))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        monitors.start_daily_revenue(read_landing(spark, landing, 1), lookup, work_dir).awaitTermination()
        days = {r["transation_date"] for r in monitors.read_daily_revenue(spark, work_dir).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    cleaned = {r["transation_date"] for r in validate.clean_sales_rows(feed, lookup, RunContext()).collect()}
    assert days == cleaned - {None}


def late_line(item: str, date: str = "2024-01-05", price: str = "2.50PLN") -> str:
    """An invented sales line."""
    return f"u1;ann;;lee;1990-01-02;AA;f;123;web;0001;{date};{item};{price};Alder"


def test_late_sales_correct_their_closed_day(spark, work_dir):
    # Files arrive a day apart from 3 February; a sale of 5 January is late from the 5th on.
    days = {
        "sales_data_1.csv": [late_line("1"), late_line("2")],
        "sales_data_2.csv": [late_line("1"), late_line("3", date="2024-02-01")],
        "sales_data_3.csv": [late_line("1"), late_line("4", price="4PLN"), late_line("4", price="4PLN"), late_line("5", date="")],
    }
    rows = [feed_frame(spark, {name: lines}, arrived=dt.datetime(2024, 2, 3 + n)) for n, (name, lines) in enumerate(days.items())]
    lookup = country_lookup(country_frame(spark))
    expected = [("Alder", dt.date(2024, 1, 5), "PLN", 2, 5.0, 1, 4.0, dt.datetime(2024, 2, 5))]
    for n, order in enumerate([[0, 1, 2], [2, 1, 0]]):  # with a restart after each file
        root = os.path.join(work_dir, str(n))
        for i in order:
            rows[i].coalesce(1).write.mode("append").parquet(f"{root}/landing")
            late_sales.start_late_sales(read_landing(spark, f"{root}/landing", 1), lookup, root).awaitTermination()
        assert [tuple(r) for r in late_sales.read_corrections(spark, root).collect()] == expected
        assert [(r["item_id"], r["client_id"]) for r in late_sales.read_late_sales(spark, root).collect()] == [("4", "u1")]


def test_stream_state_saves_changes_unless_the_session_chose_otherwise(spark):
    changes, rows = ROCKSDB_SETTINGS
    session = spark.newSession()
    session.conf.set(rows, "true")
    use_rocksdb_state(session)
    assert (session.conf.get(changes), session.conf.get(rows)) == ("true", "true")
