"""Raw sales files read from disk: byte-order marks, CRLF and a last line without a
line break; the same rows as the feed table form."""

from __future__ import annotations

import os

from tests.conftest import EDGE_LINES, HEADER
from tillroll.sources.feed import BYTE_ORDER_MARK, sales_lines, scan_sales_files, scan_whole_sales_files
from tillroll.sources.lookup import country_lookup, read_country_text


def write_files(work_dir: str) -> str:
    first = BYTE_ORDER_MARK + HEADER + "\r\n" + "\r\n".join(EDGE_LINES[:8]) + "\r\n"
    second = HEADER + "\n" + "\n".join(EDGE_LINES[8:]) + "\n\n"
    third = HEADER + "\n" + "\n".join(EDGE_LINES * 30)
    for name, text in (("sales_data_1.csv", first), ("sales_data_2.csv", second), ("sales_data_3.csv", third)):
        with open(os.path.join(work_dir, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    return os.path.join(work_dir, "sales_data*.csv")


def test_line_reader_keeps_exact_line_numbers_across_splits(spark, work_dir):
    pattern = write_files(work_dir)
    whole = sorted(tuple(r) for r in scan_whole_sales_files(spark, pattern).select("file_name", "line_no", "line").collect())
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
        by_line = scan_sales_files(spark, pattern)
        assert by_line.rdd.getNumPartitions() > 3
        split = sorted(tuple(r) for r in by_line.select("file_name", "line_no", "line").collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    without_mark = [(f, n, line.removeprefix(BYTE_ORDER_MARK) if n == 1 else line) for f, n, line in whole]
    assert split == without_mark
    assert len(whole) == (1 + 8) + (1 + 2 + 1) + (1 + 300)


def test_scan_sales_files_round_trip(spark, work_dir):
    first = BYTE_ORDER_MARK + HEADER + "\r\n" + "\r\n".join(EDGE_LINES[:8]) + "\r\n"
    second = HEADER + "\n" + "\n".join(EDGE_LINES[8:]) + "\n\n"
    with open(os.path.join(work_dir, "sales_data_1.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(first)
    with open(os.path.join(work_dir, "sales_data_2.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(second)
    feed = scan_whole_sales_files(spark, os.path.join(work_dir, "sales_data*.csv"))
    rows = sorted((r["file_name"], r["line_no"], r["line"]) for r in feed.collect())
    assert rows[0] == ("sales_data_1.csv", 1, BYTE_ORDER_MARK + HEADER)
    assert len(rows) == 1 + 8 + 1 + 2 + 1  # the second file ends in a blank line
    data = sorted((r["file_name"], r["line_no"], r["line"]) for r in sales_lines(feed).collect())
    expected = [("sales_data_1.csv", i + 2, line) for i, line in enumerate(EDGE_LINES[:8])]
    expected += [("sales_data_2.csv", i + 2, line) for i, line in enumerate(EDGE_LINES[8:])]
    assert data == sorted(expected)


def test_many_files_are_listed_without_a_task_for_each(spark, work_dir):
    for i in range(40):
        with open(os.path.join(work_dir, f"sales_data_{i}.csv"), "w", encoding="utf-8") as f:
            f.write(HEADER + "\n" + EDGE_LINES[0])
    spark.sparkContext.setJobGroup("listing", "listing of delivered files")
    try:
        lines = scan_sales_files(spark, os.path.join(work_dir, "sales_data*.csv"))
        assert not list(spark.sparkContext.statusTracker().getJobIdsForGroup("listing"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(lines.groupBy("file_name").count().collect()) == sorted((f"sales_data_{i}.csv", 2) for i in range(40))


def test_country_text_file(spark, work_dir):
    path = os.path.join(work_dir, "country_codes.txt")
    with open(path, "w", encoding="utf-8") as f:
        f.write("(PL;Poland),(DE;Germany)\n(OS;Østervik),(PL;Poland)")
    got = sorted(tuple(r) for r in country_lookup(read_country_text(spark, path)).collect())
    assert got == [("DE", "Germany"), ("OS", "Østervik"), ("PL", "Poland")]
