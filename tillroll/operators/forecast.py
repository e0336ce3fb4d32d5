"""Demand forecast of daily sales rows per brand from the brand tables' history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Days ahead to forecast and weeks of history the weekday profile is averaged over.
HORIZON_DAYS = 28
HISTORY_WEEKS = 8


def daily_rows(sales: DataFrame) -> DataFrame:
    """Rows per brand and transaction day (days without sales are absent)."""
    return (
        sales.filter(F.col("transation_date").isNotNull())
        .groupBy("brand", F.col("transation_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def brand_demand_forecast(sales: DataFrame, horizon_days: int = HORIZON_DAYS, history_weeks: int = HISTORY_WEEKS, as_of=None) -> DataFrame:
    """Forecast rows per brand for each of the ``horizon_days`` days after the brand's
    last sale (or after ``as_of``), as a seasonal average: the mean of the same weekday
    over the last ``history_weeks`` weeks, days without sales counting as zero, scaled by
    the ratio of the last four weeks to the whole window to follow the trend.

    The per-brand calendars are generated from each brand's own last date and hold
    ``7 * history_weeks + horizon_days`` days per brand, whatever the data size.
    """
    daily = daily_rows(sales)
    ends = daily.groupBy("brand").agg(F.max("day").alias("last_day"))
    if as_of is not None:
        ends = ends.withColumn("last_day", F.lit(as_of).cast("date"))
        daily = daily.filter(F.col("day") <= F.lit(as_of).cast("date"))
    span = 7 * history_weeks
    calendar = ends.select(
        "brand",
        "last_day",
        F.explode(F.sequence(F.date_sub("last_day", span - 1), F.col("last_day"))).alias("day"),
    )
    history = calendar.join(daily, ["brand", "day"], "left").select(
        "brand", "day", "last_day", F.coalesce("rows", F.lit(0)).alias("rows")
    )
    recent = F.col("day") > F.date_sub("last_day", 28)
    trend = history.groupBy("brand").agg(
        (F.avg(F.when(recent, F.col("rows"))) / F.avg("rows")).alias("_trend")
    )
    profile = history.groupBy("brand", F.dayofweek("day").alias("_dow")).agg(F.avg("rows").alias("_mean"))
    future = ends.select(
        "brand", F.explode(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon_days))).alias("forecast_date")
    )
    return (
        future.withColumn("_dow", F.dayofweek("forecast_date"))
        .join(profile, ["brand", "_dow"], "left")
        .join(trend, "brand", "left")
        .select(
            "brand",
            "forecast_date",
            (F.coalesce("_mean", F.lit(0.0)) * F.coalesce("_trend", F.lit(1.0))).alias("predicted_rows"),
        )
    )
