"""Analyses of the brand tables: volumes, shares, revenue and freshness per brand.

Every function takes the brand tables' rows (``loaded_sales`` shape) as they are stored;
rows loaded twice by a rerun count twice. Only
``reporting_currency_revenue`` converts between currencies.
All are grouped aggregates with map-side partial aggregation, so a dominant brand or
client costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import broadcast_if_small


def _rows() -> F.Column:
    return F.count(F.lit(1))


def known_clients(c: str = "client_id") -> F.Column:
    """Distinct non-empty client ids."""
    return F.count_distinct(F.when(F.col(c) != "", F.col(c)))


def _share_of(partition: list[str]) -> F.Column:
    return F.col("rows") / F.sum("rows").over(Window.partitionBy(*partition))


def currency_mix_by_brand(sales: DataFrame) -> DataFrame:
    """Rows, share of the brand's rows and revenue per brand and currency."""
    agg = sales.groupBy("brand", "currency").agg(_rows().alias("rows"), F.sum("price").alias("revenue"))
    return agg.select("brand", "currency", "rows", _share_of(["brand"]).alias("share"), "revenue")


def sex_mix_by_brand(sales: DataFrame) -> DataFrame:
    """Rows, distinct clients and share of the brand's rows per brand and recorded sex."""
    agg = sales.groupBy("brand", "sex").agg(_rows().alias("rows"), known_clients().alias("clients"))
    return agg.select("brand", "sex", "rows", "clients", _share_of(["brand"]).alias("share"))


def age_on(birthday: str, day: str) -> F.Column:
    """Whole years completed between two dates; a 29 February birthday counts on 1 March."""
    b, d = F.col(birthday), F.col(day)
    before_birthday = (F.month(d) * 100 + F.dayofmonth(d)) < (F.month(b) * 100 + F.dayofmonth(b))
    return F.year(d) - F.year(b) - F.when(before_birthday, 1).otherwise(0)


def age_band_sales(sales: DataFrame) -> DataFrame:
    """Rows and clients per brand and ten-year age band on the day of purchase.

    The band is NULL when a date is missing or the age is negative.
    """
    age = age_on("birthday", "transation_date")
    band = F.when(age >= 0, (F.floor(age / 10) * 10).cast("int"))
    return sales.groupBy("brand", band.alias("age_band")).agg(
        _rows().alias("rows"), known_clients().alias("clients")
    )


def month_of(c: str = "transation_date") -> F.Column:
    return F.trunc(F.col(c), "month")


def brand_share_by_month(sales: DataFrame) -> DataFrame:
    """Each brand's share of all rows per calendar month of the transaction date."""
    agg = (
        sales.filter(F.col("transation_date").isNotNull())
        .groupBy(month_of().alias("month"), "brand")
        .agg(_rows().alias("rows"))
    )
    return agg.select("month", "brand", "rows", _share_of(["month"]).alias("share"))


def running_brand_totals(sales: DataFrame) -> DataFrame:
    """Rows per brand and day, with the brand's running total up to that day.

    The window runs over the daily aggregate, at most one row per brand and day.
    """
    daily = (
        sales.filter(F.col("transation_date").isNotNull())
        .groupBy("brand", "transation_date")
        .agg(_rows().alias("day_rows"))
    )
    upto = Window.partitionBy("brand").orderBy("transation_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select("brand", "transation_date", "day_rows", F.sum("day_rows").over(upto).alias("cumulative_rows"))


def brand_freshness(sales: DataFrame, brands: DataFrame) -> DataFrame:
    """For every configured brand: rows, latest transaction date, latest ingestion day and
    the lag between them in days. Brands without rows report 0 rows and NULL dates."""
    per_brand = sales.groupBy("brand").agg(
        _rows().alias("rows"),
        F.max("transation_date").alias("last_transaction_date"),
        F.max("_ingest_date").alias("last_ingest_date"),
    )
    configured = broadcast_if_small(brands.select("brand").distinct())
    return configured.join(per_brand, "brand", "left").select(
        "brand",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        "last_transaction_date",
        "last_ingest_date",
        F.datediff("last_ingest_date", "last_transaction_date").alias("lag_days"),
    )


def run_load_counts(sales: DataFrame) -> DataFrame:
    """What each run put into the brand tables: load time, rows, brands, clients and the
    covered transaction dates."""
    return sales.groupBy(F.col("_process_id").alias("process_id")).agg(
        F.min("_created_at").alias("created_at"),
        _rows().alias("rows"),
        F.count_distinct("brand").alias("brands"),
        known_clients().alias("clients"),
        F.min("transation_date").alias("min_date"),
        F.max("transation_date").alias("max_date"),
    )


def partition_inventory(sales: DataFrame) -> DataFrame:
    """One row per stored partition (brand, ingestion day, run) with its rows, load time,
    covered transaction dates and rows without a transaction date."""
    return sales.groupBy("brand", "_ingest_date", "_process_id").agg(
        _rows().alias("rows"),
        F.min("_created_at").alias("created_at"),
        F.min("transation_date").alias("min_date"),
        F.max("transation_date").alias("max_date"),
        F.count_if(F.col("transation_date").isNull()).alias("null_dates"),
    )


def daily_brand_revenue(sales: DataFrame) -> DataFrame:
    """Rows, distinct transactions and revenue per brand, transaction day and currency."""
    return (
        sales.filter(F.col("transation_date").isNotNull())
        .groupBy("brand", "transation_date", "currency")
        .agg(
            _rows().alias("rows"),
            F.count_distinct("transaction_id").alias("transactions"),
            F.sum("price").alias("revenue"),
        )
    )


def monthly_currency_revenue(sales: DataFrame) -> DataFrame:
    """Revenue, rows, brands and mean price per calendar month and currency."""
    agg = (
        sales.filter(F.col("transation_date").isNotNull())
        .groupBy(month_of().alias("month"), "currency")
        .agg(_rows().alias("rows"), F.count_distinct("brand").alias("brands"), F.sum("price").alias("revenue"))
    )
    return agg.select("month", "currency", "rows", "brands", "revenue", (F.col("revenue") / F.col("rows")).alias("mean_price"))


def reporting_currency_revenue(sales: DataFrame, rates: DataFrame) -> DataFrame:
    """Monthly revenue per brand in the currency that ``rates`` convert to.

    A sale takes its currency's latest rate on or before its day. Sales are summed per
    brand, day and currency first, so only those sums meet the rates.
    """
    daily = (
        sales.filter(F.col("transation_date").isNotNull())
        .groupBy("brand", F.col("transation_date").alias("day"), F.upper("currency").alias("currency"))
        .agg(_rows().alias("rows"), F.sum("price").alias("amount"))
    )
    known = rates.select("currency", "day", "rate").distinct()
    latest = F.last("rate", ignorenulls=True).over(Window.partitionBy("currency").orderBy("day"))
    rated = daily.unionByName(known, allowMissingColumns=True).withColumn("rate", latest).filter(F.col("rows").isNotNull())
    return rated.groupBy("brand", month_of("day").alias("month")).agg(
        F.sum("rows").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("rate").isNull(), F.col("rows"))), F.lit(0)).alias("unconverted_rows"),
        F.sum(F.col("amount") * F.col("rate")).alias("revenue"),
    )


def sales_by_channel(sales: DataFrame) -> DataFrame:
    """Rows, clients and revenue per sales channel (the empty source included), brand and
    currency."""
    return sales.groupBy("source", "brand", "currency").agg(
        _rows().alias("rows"), known_clients().alias("clients"), F.sum("price").alias("revenue")
    )


def sales_by_country(sales: DataFrame) -> DataFrame:
    """Rows, clients and transactions per client country and brand."""
    return sales.groupBy("nationality", "brand").agg(
        _rows().alias("rows"),
        known_clients().alias("clients"),
        F.count_distinct("transaction_id").alias("transactions"),
    )


# ---------------------------------------------------------------------------------------
# DuckDB statements of the same analyses over a table ``loaded_sales``.

_CLIENTS = "count(DISTINCT CASE WHEN client_id <> '' THEN client_id END)"

CURRENCY_MIX_BY_BRAND_SQL = """SELECT brand, currency, count(*) AS rows,
  count(*) / sum(count(*)) OVER (PARTITION BY brand) AS share, sum(price) AS revenue
FROM loaded_sales GROUP BY brand, currency"""

SEX_MIX_BY_BRAND_SQL = f"""SELECT brand, sex, count(*) AS rows, {_CLIENTS} AS clients,
  count(*) / sum(count(*)) OVER (PARTITION BY brand) AS share
FROM loaded_sales GROUP BY brand, sex"""

AGE_BAND_SALES_SQL = f"""WITH a AS (
  SELECT *, year(transation_date) - year(birthday)
    - CASE WHEN month(transation_date) * 100 + day(transation_date)
             < month(birthday) * 100 + day(birthday) THEN 1 ELSE 0 END AS age
  FROM loaded_sales
)
SELECT brand, CAST(CASE WHEN age >= 0 THEN floor(age / 10) * 10 END AS INTEGER) AS age_band,
  count(*) AS rows, {_CLIENTS} AS clients
FROM a GROUP BY ALL"""

BRAND_SHARE_BY_MONTH_SQL = """WITH m AS (
  SELECT CAST(date_trunc('month', transation_date) AS DATE) AS month, brand, count(*) AS rows
  FROM loaded_sales WHERE transation_date IS NOT NULL GROUP BY ALL
)
SELECT month, brand, rows, rows / sum(rows) OVER (PARTITION BY month) AS share FROM m"""

RUNNING_BRAND_TOTALS_SQL = """WITH d AS (
  SELECT brand, transation_date, count(*) AS day_rows
  FROM loaded_sales WHERE transation_date IS NOT NULL GROUP BY ALL
)
SELECT brand, transation_date, day_rows,
  sum(day_rows) OVER (PARTITION BY brand ORDER BY transation_date) AS cumulative_rows
FROM d"""

BRAND_FRESHNESS_SQL = """WITH s AS (
  SELECT brand, count(*) AS rows, max(transation_date) AS t, max(_ingest_date) AS i
  FROM loaded_sales GROUP BY brand
)
SELECT b.brand, coalesce(s.rows, 0) AS rows, s.t AS last_transaction_date,
  s.i AS last_ingest_date, CAST(s.i - s.t AS INTEGER) AS lag_days
FROM (SELECT DISTINCT brand FROM brand_list) b LEFT JOIN s ON b.brand = s.brand"""

RUN_LOAD_COUNTS_SQL = f"""SELECT _process_id AS process_id, min(_created_at) AS created_at,
  count(*) AS rows, count(DISTINCT brand) AS brands, {_CLIENTS} AS clients,
  min(transation_date) AS min_date, max(transation_date) AS max_date
FROM loaded_sales GROUP BY _process_id"""

PARTITION_INVENTORY_SQL = """SELECT brand, _ingest_date, _process_id, count(*) AS rows,
  min(_created_at) AS created_at, min(transation_date) AS min_date,
  max(transation_date) AS max_date, count(*) FILTER (WHERE transation_date IS NULL) AS null_dates
FROM loaded_sales GROUP BY ALL"""

DAILY_BRAND_REVENUE_SQL = """SELECT brand, transation_date, currency, count(*) AS rows,
  count(DISTINCT transaction_id) AS transactions, sum(price) AS revenue
FROM loaded_sales WHERE transation_date IS NOT NULL GROUP BY ALL"""

MONTHLY_CURRENCY_REVENUE_SQL = """SELECT CAST(date_trunc('month', transation_date) AS DATE) AS month,
  currency, count(*) AS rows, count(DISTINCT brand) AS brands, sum(price) AS revenue,
  sum(price) / count(*) AS mean_price
FROM loaded_sales WHERE transation_date IS NOT NULL GROUP BY ALL"""

SALES_BY_CHANNEL_SQL = f"""SELECT source, brand, currency, count(*) AS rows, {_CLIENTS} AS clients,
  sum(price) AS revenue
FROM loaded_sales GROUP BY ALL"""

SALES_BY_COUNTRY_SQL = f"""SELECT nationality, brand, count(*) AS rows, {_CLIENTS} AS clients,
  count(DISTINCT transaction_id) AS transactions
FROM loaded_sales GROUP BY ALL"""

REPORTING_CURRENCY_REVENUE_SQL = """SELECT brand, CAST(date_trunc('month', transation_date) AS DATE) AS month, count(*) AS rows,
  count(*) FILTER (WHERE rate IS NULL) AS unconverted_rows, sum(price * rate) AS revenue
FROM (SELECT *, upper(currency) AS code FROM loaded_sales WHERE transation_date IS NOT NULL) s
ASOF LEFT JOIN (SELECT DISTINCT currency, day, rate FROM exchange_rates) r
  ON s.code = r.currency AND s.transation_date >= r.day
GROUP BY 1, 2"""
