"""Queries whose result no SQL statement states: checked against brute force, error
bounds or held-out accuracy on small invented rows, including odd ones."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tillroll import queries as Q
from tillroll import schemas
from tillroll.operators import approx, feed_profiles, forecast, identity, items, runs
from tillroll.operators.stats import lower_median


def cleaned_frame(spark, rows):
    """Cleaned rows from (client_id, name, birthday, phone, sex) tuples; the rest fixed."""
    data = [
        (c, n, b, "Valdoria", s, p, "web", f"t{i}", dt.date(2024, 1, 1), "1", 1.0, "PLN", "Velaro", dt.datetime(2024, 1, 1), "r")
        for i, (c, n, b, p, s) in enumerate(rows)
    ]
    return spark.createDataFrame(data, schemas.CLEAN_SALES)


def brute_components(edges: dict[str, set[str]]) -> dict[str, str]:
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for ids in edges.values():
        ids = sorted(ids)
        for other in ids[1:]:
            ra, rb = find(ids[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    return {x: min(g) for g in groups.values() if len(g) > 1 for x in g}


def test_identity_clusters_match_union_find(spark):
    # Made-up clients, names and phone numbers for the test.
    rng = random.Random(7)
    b = dt.date(1990, 1, 1)
    rows = []
    for i in range(300):
        cid = f"c{rng.randrange(120):04d}"
        phone = rng.choice(["", "123", f"{rng.randrange(40):07d}"])
        name = rng.choice(["", "Ann Lee", "ann lee ", "Bo Wu", f"X{rng.randrange(50)}"])
        birthday = rng.choice([None, b, b + dt.timedelta(days=rng.randrange(3))])
        rows.append((cid, name, birthday, phone, "Unknown"))
    rows.append(("", "Ann Lee", b, "1111111", "Unknown"))  # empty ids never join a cluster
    got = {r["client_id"]: (r["cluster_id"], r["size"]) for r in identity.customer_identity_clusters(cleaned_frame(spark, rows)).collect()}
    keys = defaultdict(set)
    for cid, name, birthday, phone, _ in rows:
        if not cid:
            continue
        if len(phone) >= 6:
            keys["p" + phone].add(cid)
        if name.strip().lower() and birthday is not None:
            keys[f"n{birthday}{name.strip().lower()}"].add(cid)
    expected = brute_components(keys)
    sizes = Counter(expected.values())
    assert got == {c: (l, sizes[l]) for c, l in expected.items()}


def test_item_pairs_with_heavy_receipts_match_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for t in range(60):
        size = 12 if t < 5 else rng.randrange(1, 4)
        for item in rng.sample(range(15), size):
            rows.append((f"t{t}", f"i{item:02d}"))
    rows += rows[:5]  # repeated lines of a receipt count once
    sales = spark.createDataFrame(rows, "transaction_id string, item_id string")
    got = {(r["item_a"], r["item_b"]): (r["together"], round(r["lift"], 9)) for r in items.item_pair_affinity(sales, 3, block_items=4).collect()}
    baskets = defaultdict(set)
    for t, i in rows:
        baskets[t].add(i)
    support, pairs = Counter(), Counter()
    for its in baskets.values():
        support.update(its)
        s = sorted(its)
        pairs.update((a, b) for k, a in enumerate(s) for b in s[k + 1:])
    n = len(baskets)
    expected = {p: (c, round(c * n / (support[p[0]] * support[p[1]]), 9)) for p, c in pairs.items() if c >= 3}
    assert got == expected


def test_lower_median_is_position_ceil_half(spark):
    rows = [("a", 3.0), ("a", 1.0), ("a", 2.0), ("a", 4.0), ("b", 5.0), ("b", None), ("c", 2.0), ("c", 2.0), ("c", 9.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: r["median"] for r in lower_median(df, ["k"], "v").collect()}
    assert got == {"a": 2.0, "b": 5.0, "c": 2.0}


def test_sample_size_within_bound_and_reproducible(spark, small_dir):
    lines = Q.read_sales_lines(spark, small_dir)
    n = lines.count()
    f = 0.1
    first = feed_profiles.sample_lines(lines, f, seed=5)
    size = first.count()
    assert abs(size - n * f) <= 4 * math.sqrt(n * f * (1 - f))
    assert sorted(first.collect()) == sorted(feed_profiles.sample_lines(lines.repartition(3), f, seed=5).collect())
    assert first.subtract(lines).count() == 0


def test_approximations_within_their_bounds(spark, small_dir):
    sales = Q._sales(spark, small_dir)
    exact = {r["brand"]: r["n"] for r in sales.groupBy("brand").agg(F.count_distinct(F.when(F.col("client_id") != "", F.col("client_id"))).alias("n")).collect()}
    est = {r["brand"]: r["clients"] for r in approx.approx_distinct_clients_by_brand(sales).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[b] - exact[b]) <= 0.05 * exact[b] for b in exact)
    prices = defaultdict(list)
    for r in sales.select("currency", "price").collect():
        prices[r["currency"]].append(r["price"])
    for r in approx.approx_price_quantiles(sales).collect():
        values = prices[r["currency"]]
        assert r["rows"] == len(values)
        for q, v in zip((0.25, 0.5, 0.75, 0.99), (r["p25"], r["p50"], r["p75"], r["p99"])):
            assert v in values
            assert sum(x < v for x in values) / len(values) <= q + 0.01
            assert sum(x <= v for x in values) / len(values) >= q - 0.01


def test_sex_inference_learns_first_names(spark):
    # Made-up clients and names for the test.
    rows = []
    for i in range(40):
        rows.append((f"f{i}", "Anna Kowal", None, "", "Female"))
        rows.append((f"m{i}", "Piotr Nowak", None, "", "Male"))
    rows.append(("g0000000", "guest", None, "", "Female"))
    rows += [("u1", "anna Bell", None, "", "Unknown"), ("u2", "PIOTR Zed", None, "", "Unknown"),
             ("u3", "Zyx", None, "", "Unknown"), ("u4", "", None, "", "Unknown"), ("k1", "Anna X", None, "", "Male")]
    got = {r["client_id"]: r["predicted_sex"] for r in identity.sex_inference(cleaned_frame(spark, rows)).collect()}
    assert got["u1"] == "Female" and got["u2"] == "Male"
    assert set(got) == {"u1", "u2", "u3"}


def test_forecast_beats_flat_mean_on_held_out_weeks(spark):
    start = dt.date(2024, 1, 1)
    rows = []
    for d in range(140):
        day = start + dt.timedelta(days=d)
        for _ in range(20 if day.weekday() >= 5 else 5):
            rows.append(("Velaro", day))
    sales = spark.createDataFrame(rows, "brand string, transation_date date")
    cut = start + dt.timedelta(days=111)
    fc = {r["forecast_date"]: r["predicted_rows"] for r in forecast.brand_demand_forecast(sales, 28, 8, as_of=cut).collect()}
    actual = Counter(day for _, day in rows if day > cut)
    flat = sum(1 for _, day in rows if day <= cut) / 112
    err = sum(abs(fc[d] - actual[d]) for d in actual) / len(actual)
    flat_err = sum(abs(flat - actual[d]) for d in actual) / len(actual)
    assert len(fc) == 28 and err < flat_err / 2


def test_rerun_detection_and_dedup_laws(spark, odd_dir):
    sales = Q._sales(spark, odd_dir)
    kept = runs.dedup_loaded_sales(sales)
    assert kept.subtract(sales).count() == 0
    assert Counter(map(tuple, runs.dedup_loaded_sales(kept).collect())) == Counter(map(tuple, kept.collect()))
    # Two runs with identical content and one with a row more.
    base = sales.limit(20).cache()
    a = base.withColumn("_process_id", F.lit("run-a")).withColumn("_created_at", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
    b = base.withColumn("_process_id", F.lit("run-b")).withColumn("_created_at", F.lit("2024-01-02 00:00:00").cast("timestamp_ntz"))
    c = b.withColumn("_process_id", F.lit("run-c")).unionByName(b.limit(1).withColumn("_process_id", F.lit("run-c")))
    got = sorted(tuple(r) for r in runs.rerun_duplicate_loads(a.unionByName(b).unionByName(c)).collect())
    assert got == [("run-a", "run-a", 2, 20), ("run-b", "run-a", 2, 20)]


def test_data_line_positions_across_blocks(spark):
    rows = [("a", n, "x" if n % 3 else "") for n in range(2, 40)] + [("b", 7, "y"), ("b", 100, "z")]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string").filter("line <> ''")
    got = {(r["file_name"], r["line_no"]): r["pos"] for r in feed_profiles.data_line_positions(lines, block_lines=4).collect()}
    expected = {}
    for f in ("a", "b"):
        numbers = sorted(n for g, n, line in rows if g == f and line)
        expected.update({(f, n): i + 1 for i, n in enumerate(numbers)})
    assert got == expected


def test_duplicate_files_same_with_small_blocks(spark, odd_dir):
    feed = Q._feed(spark, odd_dir)
    big = sorted(tuple(r) for r in feed_profiles.duplicate_file_detection(feed).collect())
    small = sorted(tuple(r) for r in feed_profiles.duplicate_file_detection(feed, block_lines=3).collect())
    assert big == small and len(big) > 0


def test_latest_customers_rules(spark):
    # Made-up customers for the test.
    seen = "struct<arrived_at:timestamp_ntz,file_name:string,line_no:int>"
    t = dt.datetime(2024, 1, 1)
    feed_rows = spark.createDataFrame(
        [
            ("c1", "Ann Old", "111111", (t, "f1.csv", 2)),
            ("c1", "Ann New", "", (t + dt.timedelta(days=1), "f2.csv", 5)),
            ("c1", "None", None, (t + dt.timedelta(days=2), "f3.csv", 2)),
            ("c2", "", "", (t, "f1.csv", 3)),
            ("", "Nobody", "9", (t, "f1.csv", 4)),
        ],
        f"client_id string, name string, phone_number string, _seen {seen}",
    )
    stored = spark.createDataFrame(
        [("c2", "Bo", "5"), ("c2", "Bz", "4"), ("c3", None, "None"), ("c1", "Zed", "999")],
        "client_id string, name string, phone_number string",
    )
    from tillroll.operators import customers

    got = {r["client_id"]: (r["name"], r["phone_number"]) for r in customers.latest_customers(stored, feed_rows).collect()}
    assert got == {"c1": ("Ann New", "111111"), "c2": ("Bz", "5"), "c3": (None, None)}
