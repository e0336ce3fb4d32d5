"""Approximate aggregates over the brand tables: sketches instead of exact state.

Both are single grouped aggregates whose per-task state is a fixed-size sketch
(HyperLogLog++ and Greenwald-Khanna), merged after the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch; 1% keeps the estimates well
# inside a 5% error band.
DISTINCT_RSD = 0.01

# Accuracy of the quantile sketch: the rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.25, 0.5, 0.75, 0.99)


def approx_distinct_clients_by_brand(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-empty client ids per brand."""
    client = F.when(F.col("client_id") != "", F.col("client_id"))
    return sales.groupBy("brand").agg(F.approx_count_distinct(client, rsd).alias("clients"))


def approx_price_quantiles(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact rows and estimated price quartiles and 99th percentile per currency.

    Each estimate is a price that occurs in the data, within a rank error of 1/accuracy.
    """
    q = F.percentile_approx("price", list(QUANTILES), accuracy)
    agg = sales.groupBy("currency").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return agg.select(
        "currency",
        "rows",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75", "p99"))],
    )
