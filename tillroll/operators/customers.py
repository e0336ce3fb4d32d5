"""The customer table: merge of newly seen customers with the stored ones.

A customer row is ``(client_id, name, phone_number)``. The table is a distinct union, not
an upsert: a client whose phone or spelling changed gets another row. NULL equals NULL
for distinctness and the text ``None`` is an ordinary value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.validate import CLEANED_ROWS_CTE, CHECKED_LINES_CTE
from tillroll.session import broadcast_if_small
from tillroll.sources.feed import SALES_LINES_CTE
from tillroll.sources.lookup import COUNTRY_LOOKUP_CTE

CUSTOMER_COLUMNS = ["client_id", "name", "phone_number"]


def new_customers(cleaned: DataFrame) -> DataFrame:
    """Customer rows of every cleaned row, whatever its brand."""
    return cleaned.select(*CUSTOMER_COLUMNS)


def refresh_customers(stored: DataFrame, cleaned: DataFrame) -> DataFrame:
    """The distinct union of stored and new customer rows.

    Running it again on its own output and the same feed changes nothing.
    """
    return new_customers(cleaned).unionByName(stored.select(*CUSTOMER_COLUMNS)).distinct()


def customer_new_rows(stored: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Distinct customer rows of the load that the stored table lacks (NULL-safe), with
    ``new_client`` true when the client id has no stored row at all."""
    fresh = new_customers(cleaned).distinct()
    old = stored.select(*[F.col(c).alias(f"_s_{c}") for c in CUSTOMER_COLUMNS]).distinct()
    cond = [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in CUSTOMER_COLUMNS]
    added = fresh.join(old, cond, "left_anti")
    known = stored.select(F.col("client_id").alias("_known")).distinct().withColumn("_seen", F.lit(True))
    return added.join(known, F.col("client_id") == F.col("_known"), "left").select(
        *CUSTOMER_COLUMNS, F.col("_seen").isNull().alias("new_client")
    )


def customer_phone_conflicts(customers: DataFrame) -> DataFrame:
    """Clients holding several customer rows, with what differs between them."""
    agg = customers.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("phone_number").alias("phones"),
        F.count_distinct("name").alias("names"),
    )
    phones, names = F.col("phones") > 1, F.col("names") > 1
    conflict = F.when(phones & names, "both").when(phones, "phone").when(names, "name").otherwise("nulls_only")
    return agg.filter(F.col("rows") > 1).withColumn("conflict", conflict)


def customer_snapshot_diff(snapshots: DataFrame) -> DataFrame:
    """Customer rows that each snapshot added to or removed from the one before it.

    Every row is counted for its own snapshot and for the next one's comparison, so one
    aggregation compares all snapshots at once; repeats collapse before the shuffle.
    """
    columns = ["client_id", "name", "phone_number"]
    times = snapshots.select("snapshot_at").distinct()
    in_order = Window.orderBy("snapshot_at")  # one row for each load
    order = times.select("snapshot_at", F.lag("snapshot_at").over(in_order).alias("_before"), F.lead("snapshot_at").over(in_order).alias("_next"))
    sides = F.array(
        F.struct(F.col("snapshot_at").alias("at"), F.col("_before").alias("previous_at"), F.lit(True).alias("later")),
        F.struct(F.col("_next").alias("at"), F.col("snapshot_at").alias("previous_at"), F.lit(False).alias("later")),
    )
    held = snapshots.join(broadcast_if_small(order), "snapshot_at").select(*columns, F.explode(sides).alias("side")).select(*columns, "side.*")
    compared = (
        held.filter(F.col("at").isNotNull() & F.col("previous_at").isNotNull())
        .groupBy("at", "previous_at", *columns)
        .agg(F.bool_or("later").alias("_in_later"), F.bool_and("later").alias("_only_later"))
        .filter(F.col("_only_later") | ~F.col("_in_later"))
    )
    change = F.when(F.col("_only_later"), F.lit("added")).otherwise(F.lit("removed"))
    return compared.select(F.col("at").alias("snapshot_at"), "previous_at", change.alias("change"), *columns)


def erased_clients(snapshots: DataFrame) -> DataFrame:
    """Ids of clients that some snapshot of the customer table holds, but not the latest."""
    latest = snapshots.agg(F.max("snapshot_at")).first()[0]
    seen = snapshots.filter("client_id != ''").groupBy("client_id").agg(F.max("snapshot_at").alias("_seen"))
    return seen.filter(F.col("_seen") < F.lit(latest)).select("client_id")


def _usable(c: str) -> F.Column:
    return F.col(c).isNotNull() & (F.col(c) != "") & (F.col(c) != "None")


def latest_customers(stored: DataFrame, cleaned_with_time: DataFrame) -> DataFrame:
    """One row per non-empty client id with its newest known name and phone.

    ``cleaned_with_time`` carries each cleaned row's time as ``_seen`` (a struct that
    orders chronologically). For name and phone separately the newest usable value wins
    (not NULL, not empty, not the text ``None``); stored rows are older than every cleaned
    row and among themselves the greatest value wins. Each attribute is a ``max`` over an
    ordering struct, so a client with many rows is merged by partial aggregation.
    """
    feed_rows = cleaned_with_time.select(
        *CUSTOMER_COLUMNS, F.struct(F.lit(1).alias("fresh"), F.col("_seen").alias("seen")).alias("_order")
    )
    seen_type = cleaned_with_time.schema["_seen"].dataType.simpleString()
    stored_rows = stored.select(
        *CUSTOMER_COLUMNS,
        F.struct(F.lit(0).alias("fresh"), F.lit(None).cast(seen_type).alias("seen")).alias("_order"),
    )
    rows = feed_rows.unionByName(stored_rows).filter(F.col("client_id") != "")

    def newest(c: str) -> F.Column:
        return F.max(F.when(_usable(c), F.struct(F.col("_order"), F.col(c).alias("v"))))["v"].alias(c)

    return rows.groupBy("client_id").agg(newest("name"), newest("phone_number"))


# ---------------------------------------------------------------------------------------
# DuckDB statements; ``cleaned`` comes from the cleaned-rows CTEs.

CUSTOMER_TABLE_REFRESH_CTE = f"""{CLEANED_ROWS_CTE},
refreshed AS (
  SELECT DISTINCT * FROM (
    SELECT client_id, name, phone_number FROM cleaned
    UNION ALL SELECT client_id, name, phone_number FROM customer_store)
)"""

CUSTOMER_TABLE_REFRESH_SQL = f"WITH {CUSTOMER_TABLE_REFRESH_CTE}\nSELECT * FROM refreshed"

CUSTOMER_NEW_ROWS_SQL = f"""WITH {CLEANED_ROWS_CTE},
fresh AS (SELECT DISTINCT client_id, name, phone_number FROM cleaned)
SELECT f.*, f.client_id NOT IN (SELECT client_id FROM customer_store) AS new_client
FROM fresh f
WHERE NOT EXISTS (
  SELECT 1 FROM customer_store s WHERE s.client_id IS NOT DISTINCT FROM f.client_id
    AND s.name IS NOT DISTINCT FROM f.name AND s.phone_number IS NOT DISTINCT FROM f.phone_number)"""

CUSTOMER_PHONE_CONFLICTS_SQL = f"""WITH {CUSTOMER_TABLE_REFRESH_CTE},
a AS (
  SELECT client_id, count(*) AS rows, count(DISTINCT phone_number) AS phones,
    count(DISTINCT name) AS names FROM refreshed GROUP BY client_id HAVING count(*) > 1
)
SELECT *, CASE WHEN phones > 1 AND names > 1 THEN 'both' WHEN phones > 1 THEN 'phone'
  WHEN names > 1 THEN 'name' ELSE 'nulls_only' END AS conflict
FROM a"""

CUSTOMER_LATEST_UPSERT_SQL = f"""WITH {SALES_LINES_CTE}, {COUNTRY_LOOKUP_CTE},
check_input AS (
  SELECT line, max((arrived_at, file_name, line_no)) AS seen FROM sales_lines GROUP BY line
),
{CHECKED_LINES_CTE},
rows AS (
  SELECT client_id, name, phone_number, 1 AS fresh, seen FROM checked WHERE verdict = 'accepted'
  UNION ALL
  SELECT client_id, name, phone_number, 0, NULL FROM customer_store
)
SELECT client_id,
  arg_max(name, (fresh, seen, name)) FILTER (WHERE name IS NOT NULL AND name <> '' AND name <> 'None') AS name,
  arg_max(phone_number, (fresh, seen, phone_number))
    FILTER (WHERE phone_number IS NOT NULL AND phone_number <> '' AND phone_number <> 'None') AS phone_number
FROM rows WHERE client_id <> '' GROUP BY client_id"""

CUSTOMER_SNAPSHOT_DIFF_SQL = """WITH t AS (
  SELECT snapshot_at, lag(snapshot_at) OVER (ORDER BY snapshot_at) AS previous_at
  FROM (SELECT DISTINCT snapshot_at FROM customer_snapshots)
), later AS (
  SELECT t.snapshot_at, previous_at, client_id, name, phone_number
  FROM t JOIN customer_snapshots c ON c.snapshot_at = t.snapshot_at WHERE previous_at IS NOT NULL
), earlier AS (
  SELECT t.snapshot_at, previous_at, client_id, name, phone_number
  FROM t JOIN customer_snapshots c ON c.snapshot_at = t.previous_at
)
SELECT snapshot_at, previous_at, 'added' AS change, client_id, name, phone_number FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
UNION ALL
SELECT snapshot_at, previous_at, 'removed', client_id, name, phone_number FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later)"""
