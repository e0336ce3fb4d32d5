"""Exact order statistics computed without gathering a group's rows in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Rows per group and distinct non-NULL value, as ``_n``; combined map-side, so a
    hot group shrinks to its distinct values before the shuffle."""
    return df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))


def lower_median(df: DataFrame, keys: list[str], value: str, alias: str = "median", counts: DataFrame | None = None) -> DataFrame:
    """Per group of ``keys``, the value at position ceil(n/2) of the ascending values.

    Works on per-value counts (``counts`` if already computed by :func:`value_counts`),
    and the window walks the cumulative count in value order. NULL values are ignored.
    """
    counts = counts if counts is not None else value_counts(df, keys, value)
    by_value = Window.partitionBy(*keys).orderBy(value)
    whole = Window.partitionBy(*keys)
    ranked = counts.select(
        *keys,
        value,
        F.sum("_n").over(by_value.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_upto"),
        F.sum("_n").over(whole).alias("_total"),
    )
    return (
        ranked.filter(F.col("_upto") >= F.ceil(F.col("_total") / 2))
        .groupBy(*keys)
        .agg(F.min(value).alias(alias))
    )
