"""The physical plans are the ones wanted at scale: filters and column pruning reach the
Parquet scan, the country lookup is broadcast, aggregation is partial before the
shuffle, and nothing runs in Python."""

from __future__ import annotations

import re

from tillroll import queries as Q
from tillroll.sources.lookup import country_lookup
from tillroll.sources.tables import read_table
from tillroll.streaming.late_sales import earliest_sales


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_cleaning_plan(spark, small_dir):
    plan = plan_text(Q.clean_sales_rows(spark, small_dir))
    assert (
        "PushedFilters: [IsNotNull(file_name), IsNotNull(line_no), IsNotNull(line), "
        "StringStartsWith(file_name,sales_data), StringEndsWith(file_name,.csv), "
        "Not(EqualTo(line_no,1)), Not(EqualTo(line,))]"
    ) in plan
    assert "ReadSchema: struct<file_name:string,line_no:int,line:string>" in plan
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    feed_side = plan.split("BroadcastExchange")[0]
    assert re.findall(r"Exchange \(\d+\)", feed_side.split("\n\n")[0]) == ["Exchange (5)"]
    assert "hashpartitioning(line#" in plan


def test_brand_aggregates_are_partial_before_the_shuffle(spark, small_dir):
    plan = plan_text(Q.sales_by_channel(spark, small_dir))
    assert "partial_count" in plan and "hashpartitioning(source#" in plan
    schema = [l for l in plan.splitlines() if l.startswith("ReadSchema")][0]
    for unused in ("birthday", "item_id", "_ingest_date"):
        assert unused not in schema


def test_date_filter_is_pushed_to_the_scan(spark, small_dir):
    plan = plan_text(Q.daily_brand_revenue(spark, small_dir))
    assert "IsNotNull(transation_date)" in plan


def test_top_items_keep_a_partial_top_k_before_the_shuffle(spark, small_dir):
    tree = plan_text(Q.top_items_per_brand(spark, small_dir)).split("\n\n")[0]
    lines = tree.splitlines()
    limits = [i for i, l in enumerate(lines) if "WindowGroupLimit" in l]
    exchanges = [i for i, l in enumerate(lines) if "Exchange" in l]
    assert len(limits) == 2 and limits[0] < exchanges[0] < limits[1]


def test_dates_are_read_in_compiled_code(spark, small_dir):
    """Neither a pattern parser nor an array function, which Spark interprets line by line."""
    text = plan_text(Q.clean_sales_rows(spark, small_dir)).lower()
    assert "as date)" in text
    assert "gettimestamp" not in text and "lambdafunction" not in text


def test_late_sales_split_each_line_once(spark, small_dir):
    lookup = country_lookup(read_table(spark, small_dir, "country_lines"))
    plan = plan_text(earliest_sales(read_table(spark, small_dir, "feed_lines"), lookup))
    assert plan.count("split(line#") == 2  # a sales line, and the country text
