"""Laws of the load checked on generated feeds."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tillroll.functions import cleaning as C
from tillroll.operators import customers
from tillroll.schemas import RunContext
from tillroll.sources.lookup import country_lookup

RUN = RunContext(run_id="22222222-2222-4222-8222-222222222222", run_time=dt.datetime(2024, 5, 5, 5, 5, 5))

# Made-up field values for the test, including noise, empties and values that break
# the rules.
ids = st.sampled_from(["c1", "c2", "#", "", " ", "c$3"])
names = st.sampled_from(["ann", "BO&B", "", "$$", "Ünal", "o'neil"])
dates = st.sampled_from(["2023-01-05", "1.2.2023", "13.02.2023", "31.02.2023", "", "n/a", "2023.12.1"])
codes = st.sampled_from(["AA", "BB", "A.A", "aa", "ZZ", ""])
sexes = st.sampled_from(["f", "m", "F", "-", ""])
phones = st.sampled_from(["+48 (0) 12-34", "007.123", "", "１２", "ext 12"])
prices = st.sampled_from(["7,25PLN", "12.50EUR", "-4usd", "1 200PLN", "$10", "1,234.50GBP", ""])
brands = st.sampled_from(["Alder", "Bi#rch", "alder", "Elm"])


@st.composite
def lines(draw):
    fields = [draw(ids), draw(names), draw(names), draw(names), draw(dates), draw(codes), draw(sexes), draw(phones),
              draw(st.sampled_from(["web", "s?hop", ""])), draw(ids), draw(dates), draw(st.sampled_from(["01", "1.2", "3"])),
              draw(prices), draw(brands)]
    extra = draw(st.sampled_from([0, 0, 0, -1, 1]))
    fields = fields[:13] if extra < 0 else fields + ["x"] * extra
    return ";".join(fields)


settings.register_profile("spark", max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
settings.load_profile("spark")


@given(st.lists(st.text(alphabet="ab#$%&.?1 +()", max_size=8), min_size=1, max_size=10))
def test_symbol_and_phone_rules_are_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(C.strip_symbols("v").alias("v"))
    assert once.collect() == once.select(C.strip_symbols("v").alias("v")).collect()
    digits = df.select(C.phone_digits("v").alias("v"))
    assert digits.collect() == digits.select(C.phone_digits("v").alias("v")).collect()


@given(st.lists(st.tuples(st.sampled_from(["c1", "c2", ""]), st.sampled_from(["Ann", None, "None"]), st.sampled_from(["1", None])), max_size=12))
def test_customer_merge_is_idempotent(spark, rows):
    schema = "client_id string, name string, phone_number string"
    stored = spark.createDataFrame(rows[: len(rows) // 2], schema)
    new = spark.createDataFrame(rows[len(rows) // 2:], schema)
    once = customers.refresh_customers(stored, new)
    twice = customers.refresh_customers(once, new)
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, twice.collect()))
    assert len(once.collect()) == len(set(map(tuple, once.collect())))


def python_date(text: str):
    """The accepted layouts, evaluated in plain Python: year-first with '-' or '.',
    then month-first and day-first dotted, four-digit years only."""
    import re

    def make(y, m, d):
        try:
            return dt.date(int(y), int(m), int(d))
        except ValueError:
            return None

    if re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", text):
        return make(*text.split("-"))
    if re.fullmatch(r"[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2}", text):
        return make(*text.split("."))
    if re.fullmatch(r"[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}", text):
        a, b, y = text.split(".")
        return make(y, a, b) or make(y, b, a)
    return None


date_texts = st.one_of(
    st.builds(lambda y, m, d, sep: f"{y:04d}{sep}{m}{sep}{d}", st.integers(1900, 2030), st.integers(0, 14), st.integers(0, 32), st.sampled_from(["-", "."])),
    st.builds(lambda a, b, y: f"{a}.{b}.{y}", st.integers(0, 35), st.integers(0, 35), st.integers(1900, 2030)),
    st.builds(lambda a, b, y: f"{a:02d}.{b:02d}.{y:02d}", st.integers(1, 31), st.integers(1, 12), st.integers(0, 99)),
    st.text(alphabet="0123456789.-/ ", max_size=11),
)


@given(st.lists(date_texts, min_size=1, max_size=30))
def test_mixed_dates_match_a_plain_python_reading(spark, texts):
    from tillroll.functions.dates import parse_mixed_date

    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(parse_mixed_date("v")).collect()]
    assert got == [python_date(t) for t in texts]


def python_price(text: str):
    """Amount and currency read in plain Python: the first run of digits, dots and
    commas directly followed by ASCII letters; commas become dots."""
    import re

    found = re.search(r"([0-9.,]+)([a-zA-Z]+)", text)
    if not found:
        return None, ""
    try:
        return float(found.group(1).replace(",", ".")), found.group(2)
    except ValueError:
        return None, found.group(2)


@given(st.lists(st.text(alphabet="0123456789.,$- PLNusdEUR", max_size=10), min_size=1, max_size=30))
def test_price_split_matches_a_plain_python_reading(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [tuple(r) for r in df.select(C.price_amount("v"), C.price_currency("v")).collect()]
    assert got == [python_price(t) for t in texts]


def python_name(*parts: str) -> str:
    """Names merged in plain Python: symbols deleted, each non-empty part with its first
    character upper and the rest lower, joined by one space."""
    cleaned = ["".join(ch for ch in p if ch not in "#$%&.?") for p in parts]
    return " ".join(p[0].upper() + p[1:].lower() for p in cleaned if p)


name_parts = st.text(alphabet="aBcXyzÖöłŁé $&#.?'-", max_size=8)


@given(st.lists(st.tuples(name_parts, name_parts, name_parts), min_size=1, max_size=20))
def test_name_merge_matches_a_plain_python_reading(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string, c string")
    merged = C.merge_names(*(C.strip_symbols(c) for c in ("a", "b", "c")))
    got = [r[0] for r in df.select(merged).collect()]
    assert got == [python_name(*r) for r in rows]
