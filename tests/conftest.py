"""Shared fixtures: one local Spark session, the test table folders and small feeds."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

from tillroll import schemas


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tillroll-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tillroll-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture()
def work_dir(tmp_path) -> str:
    return str(tmp_path)


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duckdb_rows(sql: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{tables_dir}/{f}'")
    return con.sql(sql).fetchall()


def assert_same_rows(df, sql: str, tables_dir: str) -> None:
    got = as_multiset(df.collect())
    expected = as_multiset(duckdb_rows(sql, tables_dir))
    assert got == expected, (
        f"only in Spark: {list((got - expected).items())[:3]}; only in DuckDB: {list((expected - got).items())[:3]}"
    )


HEADER = "client_id;name;second_name;lastname;birthdate;nationality;sex;phone_number;source;transaction_id;transation_date;item_id;price;brand"
BOM = "\ufeff"

# Invented sales lines covering noise, mixed dates, phones, prices and missing ids.
EDGE_LINES = [
    "u01;mARY jANE;;o'NE#IL;1991-07-09;AA;f;+48 (0) 12-34;we?b;0001;12.03.2023;00.7;7,25PLN;Alder",
    "u02;PIo$tr;jan;no&wak;1987.11.05;BB;m;007.123;;0002;13.03.2023;42;12.50EUR;Birch",
    "u02;PIo$tr;jan;no&wak;1987.11.05;BB;m;007.123;;0002;13.03.2023;42;12.50EUR;Birch",
    "u02;PIotr;jan;nowak;1987.11.05;BB;m;007.123;;0002;13.03.2023;42;12.50EUR;Birch",
    ";;;;;AA;;;web;0003;01.02.2023;42;1USD;Alder",
    "u03;ida;;berg;;AA;f;1;web;;01.02.2023;42;1USD;Alder",
    "u04;;;;;A.A;F;none;shop;0004;2023-05-06;43;-4usd;Ce%dar",
    "#;li;;wu;25.12.1970;BB;-;5;shop;0005;05.05.2023;44;1 200PLN;Alder",
    "u01;mARY jANE;;o'NE#IL;1991-07-09;AA;f;+48 (0) 12-34;we?b;0001;12.03.2023;00.7;7,25PLN;Alder",
    "u01;mary jane;;o'neil;1991-07-09;AA;f;999;web;0006;3.4.2023;45;3EUR;Alder",
]

EDGE_COUNTRIES = "(AA;Alphaland),(BB;Beta Isles)"
EDGE_BRANDS = ["Alder", "Birch", "Elm"]


def feed_frame(spark, files: dict[str, list[str]], arrived: dt.datetime | None = None, bom: bool = True):
    """A feed table from file name to data lines; every file gets a header first."""
    arrived = arrived or dt.datetime(2024, 2, 1, 8, 0, 0)
    rows = []
    for i, (name, lines) in enumerate(files.items()):
        at = arrived + dt.timedelta(hours=i)
        rows.append((name, 1, (BOM if bom else "") + HEADER, at))
        rows.extend((name, n + 2, line, at) for n, line in enumerate(lines))
    return spark.createDataFrame(rows, schemas.FEED_LINES)


def edge_feed(spark):
    return feed_frame(spark, {"sales_data_1.csv": EDGE_LINES[:8], "sales_data_2.csv": EDGE_LINES[8:]})


def country_frame(spark, text: str = EDGE_COUNTRIES):
    return spark.createDataFrame([(1, text)], schemas.COUNTRY_LINES)


def brand_frame(spark, brands=EDGE_BRANDS):
    return spark.createDataFrame([(b, dt.date(2023, 1, 1)) for b in brands], schemas.BRAND_LIST)
