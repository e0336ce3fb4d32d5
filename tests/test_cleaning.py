"""Cleaning rules and the validated cleaning chain on small hand-checked feeds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import EDGE_LINES, country_frame, edge_feed, feed_frame
from tillroll.functions import cleaning as C
from tillroll.functions.dates import DAY_FIRST_DATE_FORMATS, is_bad_date, parse_mixed_date
from tillroll.operators import validate
from tillroll.schemas import RunContext
from tillroll.sources.lookup import country_lookup

RUN = RunContext(run_id="11111111-1111-4111-8111-111111111111", run_time=dt.datetime(2024, 3, 1, 12, 30, 15))


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_strip_symbols_removes_only_the_six(spark):
    got = one_column(spark, ["a#b$c%d&e.f?g", "ok", "", "ä.ö"]).select(C.strip_symbols("v")).collect()
    assert [r[0] for r in got] == ["abcdefg", "ok", "", "äö"]


def test_merge_names_capitalises_each_field_only(spark):
    # Made-up names for the test.
    df = spark.createDataFrame([("mARY jANE", "", "o'NEIL"), ("", "", ""), ("PIOTR", "jan", "nowak")], "a string, b string, c string")
    got = [r[0] for r in df.select(C.merge_names("a", "b", "c")).collect()]
    assert got == ["Mary jane O'neil", "", "Piotr Jan Nowak"]


def test_mixed_dates_month_first_then_day_first(spark):
    values = ["2023-1-5", "2023.11.05", "12.10.2024", "13.10.2024", "31.02.2023", "04.03.23", "", "n/a", " 2023-01-05"]
    got = [r[0] for r in one_column(spark, values).select(parse_mixed_date("v")).collect()]
    assert got == [
        dt.date(2023, 1, 5), dt.date(2023, 11, 5), dt.date(2024, 12, 10), dt.date(2024, 10, 13),
        None, None, None, None, None,
    ]


def test_bad_date_flags_only_non_empty_non_dates(spark):
    got = [r[0] for r in one_column(spark, ["31.02.2023", "", "2023-02-28", "n/a"]).select(is_bad_date("v")).collect()]
    assert got == [True, False, False, True]


def test_day_first_option_swaps_the_dotted_layouts(spark):
    got = one_column(spark, ["12.10.2024"]).select(parse_mixed_date("v", DAY_FIRST_DATE_FORMATS)).first()[0]
    assert got == dt.date(2024, 10, 12)


def test_sex_phone_and_price(spark):
    df = one_column(spark, ["f", "m", "F", "-", ""])
    assert [r[0] for r in df.select(C.map_sex("v")).collect()] == ["Female", "Male", "Unknown", "Unknown", "Unknown"]
    phones = one_column(spark, ["+48 (0) 12-34", "１２３", "ext 12", ""]).select(C.phone_digits("v")).collect()
    assert [r[0] for r in phones] == ["4801234", "", "12", ""]
    prices = one_column(spark, ["5,99PLN", "10.89EUR", "-4usd", "1 200PLN", "10 PLN", "$10", "USD10", "1,234.50GBP", ""])
    got = [tuple(r) for r in prices.select(C.price_amount("v"), C.price_currency("v")).collect()]
    assert got == [
        (5.99, "PLN"), (10.89, "EUR"), (4.0, "usd"), (200.0, "PLN"), (None, ""), (None, ""), (None, ""), (None, "GBP"), (None, ""),
    ]


def test_edge_feed_gives_six_hand_worked_rows(spark):
    cleaned = validate.clean_sales_rows(edge_feed(spark), country_lookup(country_frame(spark)), RUN)
    cols = ["client_id", "name", "birthday", "nationality", "sex", "phone_number", "source", "transaction_id",
            "transation_date", "item_id", "price", "currency", "brand"]
    got = sorted(tuple(r) for r in cleaned.select(*cols).collect())
    d = dt.date
    expected = sorted([
        ("u01", "Mary jane O'neil", d(1991, 7, 9), "Alphaland", "Female", "4801234", "web", "0001", d(2023, 12, 3), "007", 7.25, "PLN", "Alder"),
        ("u02", "Piotr Jan Nowak", d(1987, 11, 5), "Beta Isles", "Male", "007123", "", "0002", d(2023, 3, 13), "42", 12.5, "EUR", "Birch"),
        ("u02", "Piotr Jan Nowak", d(1987, 11, 5), "Beta Isles", "Male", "007123", "", "0002", d(2023, 3, 13), "42", 12.5, "EUR", "Birch"),
        ("u04", "", None, "Alphaland", "Unknown", "", "shop", "0004", d(2023, 5, 6), "43", 4.0, "usd", "Cedar"),
        ("", "Li Wu", d(1970, 12, 25), "Beta Isles", "Unknown", "5", "shop", "0005", d(2023, 5, 5), "44", 200.0, "PLN", "Alder"),
        ("u01", "Mary jane O'neil", d(1991, 7, 9), "Alphaland", "Female", "999", "web", "0006", d(2023, 3, 4), "45", 3.0, "EUR", "Alder"),
    ])
    assert got == expected
    stamps = cleaned.select("_created_at", "_process_id").distinct().collect()
    assert [tuple(r) for r in stamps] == [(dt.datetime(2024, 3, 1, 12, 30, 15), RUN.run_id)]
    assert dict(cleaned.dtypes)["_created_at"] == "timestamp_ntz"


VALID = EDGE_LINES[0]


@pytest.mark.parametrize(
    "change, reason",
    [
        (lambda f: f[:13], "field_count"),
        (lambda f: f + ["x"], "field_count"),
        (lambda f: f[:10] + ["31.02.2023"] + f[11:], "bad_date"),
        (lambda f: f[:4] + ["junk"] + f[5:], "bad_date"),
        (lambda f: f[:12] + [""] + f[13:], "bad_price"),
        (lambda f: f[:12] + ["10 PLN"] + f[13:], "bad_price"),
        (lambda f: f[:12] + ["$10"] + f[13:], "bad_price"),
        (lambda f: f[:12] + ["USD10"] + f[13:], "bad_price"),
        (lambda f: f[:12] + ["1,234.50USD"] + f[13:], "bad_price"),
        (lambda f: f[:5] + ["ZZ"] + f[6:], "unknown_country"),
        (lambda f: f[:5] + ["aa"] + f[6:], "unknown_country"),
        (lambda f: f[:5] + [""] + f[6:], "unknown_country"),
    ],
)
def test_each_rule_rejects_with_its_reason(spark, change, reason):
    line = ";".join(change(VALID.split(";")))
    feed = feed_frame(spark, {"sales_data_r.csv": [line]})
    lookup = country_lookup(country_frame(spark))
    rejected = validate.rejected_lines(feed, lookup).collect()
    assert [(r["line_no"], r["reject_reason"]) for r in rejected] == [(2, reason)]
    assert validate.clean_sales_rows(feed, lookup, RUN).count() == 0


def test_missing_ids_are_dropped_not_rejected(spark):
    feed = feed_frame(spark, {"sales_data_m.csv": [EDGE_LINES[4], EDGE_LINES[5]]})
    lookup = country_lookup(country_frame(spark))
    assert validate.rejected_lines(feed, lookup).count() == 0
    assert validate.clean_sales_rows(feed, lookup, RUN).count() == 0


def test_repeated_rejected_lines_each_listed(spark):
    bad = VALID.replace("AA", "ZZ")
    feed = feed_frame(spark, {"sales_data_a.csv": [bad, bad], "sales_data_b.csv": [bad]})
    got = sorted((r["file_name"], r["line_no"]) for r in validate.rejected_lines(feed, country_lookup(country_frame(spark))).collect())
    assert got == [("sales_data_a.csv", 2), ("sales_data_a.csv", 3), ("sales_data_b.csv", 2)]


def test_only_sales_files_and_no_headers_or_blank_lines(spark):
    feed = feed_frame(spark, {"sales_data_1.csv": [VALID, ""], "sales_data_2.csv.tmp": [VALID], "other.csv": [VALID]})
    cleaned = validate.clean_sales_rows(feed, country_lookup(country_frame(spark)), RUN)
    assert cleaned.count() == 1


def test_country_lookup_collapses_copies_and_fails_on_conflicts(spark):
    lookup = country_lookup(spark.createDataFrame([(1, "(AA;Alpha),(BB;Beta Isles)"), (2, "(AA;Alpha),(cc;Small)")], "line_no int, line string"))
    assert sorted(tuple(r) for r in lookup.collect()) == [("AA", "Alpha"), ("BB", "Beta Isles"), ("cc", "Small")]
    conflicting = country_lookup(spark.createDataFrame([(1, "(AA;Alpha),(AA;Other)")], "line_no int, line string"))
    with pytest.raises(Exception, match="conflicting"):
        conflicting.collect()


def test_checked_verdicts_cover_every_line(spark):
    feed = edge_feed(spark)
    checked = validate.check_lines(feed.filter(F.col("line_no") != 1), country_lookup(country_frame(spark)))
    counts = {r["verdict"]: r["count"] for r in checked.groupBy("verdict").count().collect()}
    assert counts == {"accepted": 8, "missing_id": 2}


def test_generated_code_of_a_line_is_short_enough_to_compile(spark):
    lines = spark.range(1).selectExpr("cast(id AS string) AS line")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        checked = validate.check_lines(lines, country_lookup(country_frame(spark)))
        stages = checked._jdf.queryExecution().debug().codegenToSeq()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    assert max(sizes) < 8000, sizes  # the JVM interprets longer methods
