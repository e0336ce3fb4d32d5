"""Client-level analyses of the brand tables: purchase summaries, RFM, sessions, cohorts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.brand_metrics import month_of

# The shared loyalty card used for anonymous purchases. It is not one person, so
# retention and sex prediction leave it out.
GUEST_CARD = "g0000000"


def _dated_clients(sales: DataFrame) -> DataFrame:
    return sales.filter((F.col("client_id") != "") & F.col("transation_date").isNotNull())


def client_purchase_summary(sales: DataFrame) -> DataFrame:
    """Per client id (the empty one and the guest card included): rows, transactions,
    brands, first and last purchase date and the sorted distinct currencies."""
    return sales.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("transaction_id").alias("transactions"),
        F.count_distinct("brand").alias("brands"),
        F.min("transation_date").alias("first_date"),
        F.max("transation_date").alias("last_date"),
        F.array_sort(F.collect_set("currency")).alias("currencies"),
    )


def client_rfm(sales: DataFrame, as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Recency in days before ``as_of``, frequency (distinct transactions) and monetary
    value per client and currency; amounts are never converted."""
    return (
        _dated_clients(sales)
        .groupBy("client_id", "currency")
        .agg(
            F.datediff(F.lit(as_of), F.max("transation_date")).alias("recency_days"),
            F.count_distinct("transaction_id").alias("frequency"),
            F.sum("price").alias("monetary"),
        )
    )


def client_purchase_sessions(sales: DataFrame, gap_days: int = 30) -> DataFrame:
    """Each client's purchase days cut into sessions wherever a gap exceeds ``gap_days``.

    Rows are first reduced to one per client and day, so even the guest card holds at
    most one row per calendar day when the window sorts its days.
    """
    days = _dated_clients(sales).groupBy("client_id", "transation_date").agg(F.count(F.lit(1)).alias("rows"))
    by_day = Window.partitionBy("client_id").orderBy("transation_date")
    gap = F.datediff("transation_date", F.lag("transation_date").over(by_day))
    starts = days.withColumn("_start", F.when(gap.isNull() | (gap > gap_days), 1).otherwise(0))
    numbered = starts.withColumn(
        "session_no", F.sum("_start").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")
    )
    return numbered.groupBy("client_id", "session_no").agg(
        F.min("transation_date").alias("start_date"),
        F.max("transation_date").alias("end_date"),
        F.count(F.lit(1)).alias("days"),
        F.sum("rows").alias("rows"),
    )


def new_vs_returning_by_month(sales: DataFrame) -> DataFrame:
    """Per brand and month: active clients, those buying for the first time (over all
    brands) and the returning rest."""
    dated = _dated_clients(sales)
    first = dated.groupBy("client_id").agg(F.trunc(F.min("transation_date"), "month").alias("first_month"))
    active = dated.select("brand", month_of().alias("month"), "client_id").distinct()
    joined = active.join(first, "client_id")
    agg = joined.groupBy("brand", "month").agg(
        F.count(F.lit(1)).alias("active_clients"),
        F.count_if(F.col("first_month") == F.col("month")).alias("new_clients"),
    )
    return agg.select("brand", "month", "active_clients", "new_clients", (F.col("active_clients") - F.col("new_clients")).alias("returning_clients"))


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Share of each first-purchase-month cohort active 0, 1, 2, ... months later.

    The guest card and the empty client id are not clients of a cohort.
    """
    dated = _dated_clients(sales).filter(F.col("client_id") != GUEST_CARD)
    active = dated.select("client_id", month_of().alias("month")).distinct()
    cohorts = active.groupBy("client_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = active.join(cohorts, "client_id").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
    )
    agg = since.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_clients"))
    return agg.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active_clients", "cohort_size",
        (F.col("active_clients") / F.col("cohort_size")).alias("retention"),
    )


def _purchase_days(sales: DataFrame) -> DataFrame:
    """The distinct days on which each client, guests aside, bought from each brand."""
    known = _dated_clients(sales).filter(F.col("client_id") != GUEST_CARD)
    return known.select("brand", "client_id", F.col("transation_date").alias("day")).distinct()


def rolling_active_clients(sales: DataFrame, days: int = 30) -> DataFrame:
    """How many clients of each brand bought on a day or in the ``days - 1`` before it.

    A purchase keeps its client active for ``days`` days, or until the next purchase. These
    stretches never overlap, so adding up their starts and ends gives distinct clients, and
    no client is copied to every day of a stretch.
    """
    bought = _purchase_days(sales)
    following = F.lead("day").over(Window.partitionBy("brand", "client_id").orderBy("day"))
    ends = F.least(F.date_add("day", days), following)
    starts, stops = (F.struct(day.alias("day"), F.lit(n).alias("change")) for day, n in ((F.col("day"), 1), (F.col("ends"), -1)))
    changes = bought.withColumn("ends", ends).select("brand", F.explode(F.array(starts, stops)).alias("x"))
    daily = changes.groupBy("brand", "x.day").agg(F.sum("x.change").alias("change"))
    by_day = Window.partitionBy("brand").orderBy("day")
    last = bought.groupBy("brand").agg(F.max("day").alias("last"))
    levels = daily.select("brand", "day", F.sum("change").over(by_day).alias("active_clients"), F.lead("day").over(by_day).alias("next")).join(last, "brand")
    held = levels.filter((F.col("active_clients") > 0) & (F.col("day") <= F.col("last")))
    until = F.least(F.date_sub("next", 1), "last")
    return held.select("brand", F.explode(F.sequence("day", until)).alias("day"), "active_clients")


def repurchase_curve(sales: DataFrame) -> DataFrame:
    """Share of a brand's first-time buyers who bought again within so many days.

    Clients who haven't returned count only for the days on which they could be observed, up
    to the last sale of the whole table (the product-limit estimate).
    """
    bought = _purchase_days(sales)
    end = bought.agg(F.max("day")).first()[0]
    by_day = Window.partitionBy("brand", "client_id").orderBy("day")
    ordered = bought.select("brand", "day", F.lead("day").over(by_day).alias("again"), F.row_number().over(by_day).alias("n"))
    waits = ordered.filter("n = 1").select("brand", F.date_diff(F.coalesce("again", F.lit(end)), "day").alias("days"), F.col("again").isNotNull().alias("back"))
    counts = waits.groupBy("brand", "days").agg(F.count(F.lit(1)).alias("clients"), F.count_if("back").alias("returned"))
    at_risk = counts.withColumn("at_risk", F.sum("clients").over(Window.partitionBy("brand").orderBy(F.desc("days"))))
    stayed_away = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.partitionBy("brand").orderBy("days"))
    return at_risk.filter("returned > 0").select("brand", "days", "at_risk", "returned", (1 - stayed_away).alias("returned_share"))


# ---------------------------------------------------------------------------------------
# DuckDB statements of the same analyses over a table ``loaded_sales``.

CLIENT_PURCHASE_SUMMARY_SQL = """SELECT client_id, count(*) AS rows,
  count(DISTINCT transaction_id) AS transactions, count(DISTINCT brand) AS brands,
  min(transation_date) AS first_date, max(transation_date) AS last_date,
  list_sort(list_distinct(list(currency))) AS currencies
FROM loaded_sales GROUP BY client_id"""

CLIENT_RFM_SQL = """SELECT client_id, currency,
  CAST(DATE '2026-01-01' - max(transation_date) AS INTEGER) AS recency_days,
  count(DISTINCT transaction_id) AS frequency, sum(price) AS monetary
FROM loaded_sales WHERE client_id <> '' AND transation_date IS NOT NULL GROUP BY ALL"""

CLIENT_PURCHASE_SESSIONS_SQL = """WITH d AS (
  SELECT client_id, transation_date, count(*) AS rows FROM loaded_sales
  WHERE client_id <> '' AND transation_date IS NOT NULL GROUP BY ALL
), s AS (
  SELECT *, CASE WHEN lag(transation_date) OVER w IS NULL
      OR transation_date - lag(transation_date) OVER w > 30 THEN 1 ELSE 0 END AS st
  FROM d WINDOW w AS (PARTITION BY client_id ORDER BY transation_date)
), n AS (
  SELECT *, sum(st) OVER (PARTITION BY client_id ORDER BY transation_date) AS session_no FROM s
)
SELECT client_id, CAST(session_no AS INTEGER) AS session_no, min(transation_date) AS start_date,
  max(transation_date) AS end_date, count(*) AS days, sum(rows) AS rows
FROM n GROUP BY client_id, session_no"""

NEW_VS_RETURNING_BY_MONTH_SQL = """WITH d AS (
  SELECT * FROM loaded_sales WHERE client_id <> '' AND transation_date IS NOT NULL
), f AS (
  SELECT client_id, CAST(date_trunc('month', min(transation_date)) AS DATE) AS fm FROM d GROUP BY client_id
), a AS (
  SELECT DISTINCT brand, CAST(date_trunc('month', transation_date) AS DATE) AS month, client_id FROM d
)
SELECT brand, month, count(*) AS active_clients, count(*) FILTER (WHERE fm = month) AS new_clients,
  count(*) - count(*) FILTER (WHERE fm = month) AS returning_clients
FROM a JOIN f USING (client_id) GROUP BY brand, month"""

COHORT_RETENTION_SQL = """WITH a AS (
  SELECT DISTINCT client_id, CAST(date_trunc('month', transation_date) AS DATE) AS month
  FROM loaded_sales
  WHERE client_id <> '' AND client_id <> 'g0000000' AND transation_date IS NOT NULL
), c AS (SELECT client_id, min(month) AS cohort_month FROM a GROUP BY client_id),
z AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
  count(*) AS active_clients, any_value(z.cohort_size) AS cohort_size,
  count(*) / any_value(z.cohort_size) AS retention
FROM a JOIN c USING (client_id) JOIN z USING (cohort_month)
GROUP BY ALL"""

_PURCHASE_DAYS_CTE = f"""bought AS (
  SELECT DISTINCT brand, client_id, transation_date AS day FROM loaded_sales
  WHERE transation_date IS NOT NULL AND client_id NOT IN ('', '{GUEST_CARD}')
)"""

ROLLING_ACTIVE_CLIENTS_SQL = f"""WITH {_PURCHASE_DAYS_CTE},
days AS (SELECT brand, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM bought GROUP BY brand)
SELECT d.brand, d.day, count(DISTINCT client_id) AS active_clients
FROM days d JOIN bought b ON b.brand = d.brand AND b.day BETWEEN d.day - 29 AND d.day GROUP BY ALL"""

REPURCHASE_CURVE_SQL = f"""WITH {_PURCHASE_DAYS_CTE},
firsts AS (SELECT brand, client_id, min(day) AS first FROM bought GROUP BY ALL),
waits AS (
  SELECT f.brand, min(b.day) IS NOT NULL AS back, coalesce(min(b.day), (SELECT max(day) FROM bought)) - first AS days
  FROM firsts f LEFT JOIN bought b ON b.brand = f.brand AND b.client_id = f.client_id AND b.day > first
  GROUP BY f.brand, f.client_id, first
),
returns AS (SELECT brand, days, count(*) AS returned FROM waits WHERE back GROUP BY ALL),
risks AS (
  SELECT r.*, (SELECT count(*) FROM waits w WHERE w.brand = r.brand AND w.days >= r.days) AS at_risk FROM returns r
)
SELECT brand, CAST(days AS INTEGER) AS days, at_risk, returned,
  1 - product(1 - returned / at_risk) OVER (PARTITION BY brand ORDER BY days) AS returned_share
FROM risks"""
