"""Item-level analyses of the brand tables: best sellers, prices, receipts and pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.brand_metrics import known_clients
from tillroll.operators.stats import lower_median
from tillroll.session import broadcast_if_small, materialize


def top_items_per_brand(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items of each brand with the most rows; ties go to the smaller item id.

    Items are counted first, then ranked; the ``rank <= k`` filter lets Spark keep a
    partial top-k per task before the window's exchange.
    """
    per_item = sales.groupBy("brand", "item_id").agg(F.count(F.lit(1)).alias("rows"), known_clients().alias("clients"))
    order = Window.partitionBy("brand").orderBy(F.col("rows").desc(), F.col("item_id").asc())
    ranked = per_item.withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select("brand", F.col("rank").cast("int"), "item_id", "rows", "clients")


def item_price_stats(sales: DataFrame) -> DataFrame:
    """Count, minimum, maximum, mean and lower median of price per item and currency.

    Count, bounds and mean are one partially aggregated pass over the rows (the mean is
    a plain average of the prices, so it rounds like any other average). The median
    comes from per-price counts, so a popular item is never gathered whole.
    """
    keys = ["item_id", "currency"]
    stats = sales.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("mean_price"),
    )
    medians = lower_median(sales, keys, "price", "median_price")
    return stats.join(medians, keys, "left").select(*keys, "rows", "min_price", "max_price", "mean_price", "median_price")


def price_outliers(sales: DataFrame, min_rows: int = 5, factor: float = 3.0) -> DataFrame:
    """Rows priced above ``factor`` times or below 1/``factor`` of the lower median price
    of the same item and currency, for groups of at least ``min_rows`` rows.

    Group sizes and medians come from one per-price count table; the medians are then
    joined back on (item, currency). A popular item is a skewed join key, which
    adaptive execution splits.
    """
    keys = ["item_id", "currency"]
    counts = sales.groupBy(*keys, "price").agg(F.count(F.lit(1)).alias("_n"))
    sizes = counts.groupBy(*keys).agg(F.sum("_n").alias("_size")).filter(F.col("_size") >= min_rows)
    medians = lower_median(None, keys, "price", "median_price", counts=counts.filter(F.col("price").isNotNull()))
    medians = medians.join(sizes.select(*keys), keys, "left_semi").filter(F.col("median_price") != 0)
    flagged = sales.join(medians, keys, "inner").filter(
        (F.col("price") > F.col("median_price") * factor) | (F.col("price") < F.col("median_price") / factor)
    )
    return flagged.select(
        "_process_id",
        "brand",
        "transaction_id",
        "item_id",
        "currency",
        "price",
        "median_price",
        (F.col("price") / F.col("median_price")).alias("ratio"),
    )


def transaction_baskets(sales: DataFrame) -> DataFrame:
    """Per receipt: lines, distinct items, clients, brands and currencies, and the total
    when a single currency is used."""
    agg = sales.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("item_id").alias("items"),
        F.count_distinct("client_id").alias("clients"),
        F.count_distinct("brand").alias("brands"),
        F.count_distinct("currency").alias("currencies"),
        F.sum("price").alias("_sum"),
    )
    return agg.select(
        "transaction_id", "lines", "items", "clients", "brands", "currencies",
        F.when(F.col("currencies") == 1, F.col("_sum")).alias("total"),
    )


def approx_top_items(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Items holding at least ``share`` of their brand's rows, with their row counts.

    One scan: item counts are combined per task before the shuffle, and each brand's
    total comes from the same aggregate (one row per brand, joined back), so no task
    ever holds all items of a brand. The counts are exact, which is within any allowed
    error of a heavy-hitter estimate.
    """
    per_item = sales.groupBy("brand", "item_id").agg(F.count(F.lit(1)).alias("est_rows"))
    totals = per_item.groupBy("brand").agg(F.sum("est_rows").alias("_n"))
    return (
        per_item.join(broadcast_if_small(totals), "brand")
        .filter(F.col("est_rows") >= F.col("_n") * share)
        .select("brand", "item_id", "est_rows")
    )


# ---------------------------------------------------------------------------------------
# DuckDB statements of the same analyses over a table ``loaded_sales``.

TOP_ITEMS_PER_BRAND_SQL = """WITH i AS (
  SELECT brand, item_id, count(*) AS rows,
    count(DISTINCT CASE WHEN client_id <> '' THEN client_id END) AS clients
  FROM loaded_sales GROUP BY brand, item_id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY brand ORDER BY rows DESC, item_id) AS rank FROM i
)
SELECT brand, CAST(rank AS INTEGER) AS rank, item_id, rows, clients FROM r WHERE rank <= 10"""

_MEDIANS = """m AS (
  SELECT item_id, currency, price AS median_price FROM (
    SELECT item_id, currency, price,
      row_number() OVER (PARTITION BY item_id, currency ORDER BY price) AS pos,
      count(*) OVER (PARTITION BY item_id, currency) AS n
    FROM loaded_sales WHERE price IS NOT NULL)
  WHERE pos = CAST(ceil(n / 2) AS BIGINT)
)"""

ITEM_PRICE_STATS_SQL = f"""WITH {_MEDIANS}
SELECT s.item_id, s.currency, count(*) AS rows, min(price) AS min_price, max(price) AS max_price,
  avg(price) AS mean_price, any_value(m.median_price) AS median_price
FROM loaded_sales s LEFT JOIN m USING (item_id, currency)
GROUP BY s.item_id, s.currency"""

PRICE_OUTLIERS_SQL = f"""WITH {_MEDIANS}, g AS (
  SELECT item_id, currency FROM loaded_sales GROUP BY ALL HAVING count(*) >= 5
)
SELECT s._process_id, s.brand, s.transaction_id, s.item_id, s.currency, s.price, m.median_price,
  s.price / m.median_price AS ratio
FROM loaded_sales s JOIN g USING (item_id, currency) JOIN m USING (item_id, currency)
WHERE m.median_price <> 0 AND (s.price > m.median_price * 3 OR s.price < m.median_price / 3)"""

TRANSACTION_BASKETS_SQL = """SELECT transaction_id, count(*) AS lines, count(DISTINCT item_id) AS items,
  count(DISTINCT client_id) AS clients, count(DISTINCT brand) AS brands,
  count(DISTINCT currency) AS currencies,
  CASE WHEN count(DISTINCT currency) = 1 THEN sum(price) END AS total
FROM loaded_sales GROUP BY transaction_id"""

APPROX_TOP_ITEMS_SQL = """WITH i AS (SELECT brand, item_id, count(*) AS est_rows FROM loaded_sales GROUP BY ALL)
SELECT brand, item_id, est_rows
FROM (SELECT *, sum(est_rows) OVER (PARTITION BY brand) AS n FROM i)
WHERE est_rows >= n * 0.01"""


def item_pair_affinity(sales: DataFrame, min_together: int = 3, block_items: int = 1000) -> DataFrame:
    """Item pairs contained together in at least ``min_together`` receipts.

    Receipts are ordered by size. Of a pair's common receipts, the smallest is never among
    the ``min_together - 1`` largest receipts of either item. So items are paired only on
    receipts outside these few, and the pairs found are then looked up on them. A receipt
    that is the largest one of all its items lists no pair, however many items it holds.

    The pairs of a receipt are dealt over tasks in blocks of about ``block_items`` items.
    """
    baskets = sales.select("transaction_id", "item_id").distinct()
    total = baskets.select("transaction_id").distinct().count()
    support = baskets.groupBy("item_id").agg(F.count(F.lit(1)).alias("support"))
    frequent = support.filter(F.col("support") >= min_together)
    kept = baskets.join(frequent.select("item_id"), "item_id", "left_semi")
    sizes = kept.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_size"))
    held = materialize(kept.join(sizes, "transaction_id"), "baskets")

    by_size = Window.partitionBy("item_id").orderBy(F.desc("_size"), F.desc("transaction_id"))
    largest = held.withColumn("_rank", F.row_number().over(by_size)).filter(F.col("_rank") < min_together).select("item_id", "transaction_id")
    others = held.join(largest, ["item_id", "transaction_id"], "left_anti")

    blocks = F.ceil(F.col("_size") / block_items).cast("int")
    a = others.select("transaction_id", F.col("item_id").alias("item_a"), F.pmod(F.hash("item_id"), blocks).alias("_block"))
    b = others.select("transaction_id", F.col("item_id").alias("item_b"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("_block"))
    listed = a.join(b, ["transaction_id", "_block"]).filter(F.col("item_a") < F.col("item_b"))
    pairs = materialize(listed.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("_listed")), "pairs")

    def on_largest(lead: str, other: str, receipts: DataFrame) -> DataFrame:
        """Occurrences of pairs on the largest receipts of ``lead`` that are in ``receipts``
        for the other item."""
        found = pairs.join(largest.withColumnRenamed("item_id", lead), lead)
        return found.join(receipts.select("transaction_id", F.col("item_id").alias(other)), ["transaction_id", other], "left_semi").select("item_a", "item_b")

    # A receipt may be among the largest of both items; the second part leaves those out.
    looked_up = on_largest("item_a", "item_b", held).union(on_largest("item_b", "item_a", others))
    extra = looked_up.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("_extra"))
    counted = pairs.join(extra, ["item_a", "item_b"], "left").select(
        "item_a", "item_b", (F.col("_listed") + F.coalesce("_extra", F.lit(0))).alias("together")
    )
    together = counted.filter(F.col("together") >= min_together)
    sa = support.select(F.col("item_id").alias("item_a"), F.col("support").alias("_sa"))
    sb = support.select(F.col("item_id").alias("item_b"), F.col("support").alias("_sb"))
    return together.join(sa, "item_a").join(sb, "item_b").select(
        "item_a",
        "item_b",
        "together",
        (F.col("together") / F.col("_sa")).alias("confidence_a_b"),
        (F.col("together") / F.col("_sb")).alias("confidence_b_a"),
        (F.col("together").cast("double") * F.lit(float(total)) / (F.col("_sa").cast("double") * F.col("_sb"))).alias("lift"),
    )


ITEM_PAIR_AFFINITY_SQL = """WITH b AS (SELECT DISTINCT transaction_id, item_id FROM loaded_sales),
t AS (SELECT count(DISTINCT transaction_id) AS n FROM b),
s AS (SELECT item_id, count(*) AS support FROM b GROUP BY item_id),
p AS (
  SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS together
  FROM b x JOIN b y ON x.transaction_id = y.transaction_id AND x.item_id < y.item_id
  GROUP BY 1, 2 HAVING count(*) >= 3
)
SELECT p.item_a, p.item_b, p.together, p.together / sa.support AS confidence_a_b,
  p.together / sb.support AS confidence_b_a, p.together * t.n / (sa.support * sb.support) AS lift
FROM p JOIN s sa ON sa.item_id = p.item_a JOIN s sb ON sb.item_id = p.item_b, t"""
