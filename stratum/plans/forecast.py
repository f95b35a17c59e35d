"""Forecasts of daily cases."""

from __future__ import annotations

import datetime
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Forecasts at most double or halve within a week.
STEEPEST = math.log(2) / 7


def case_forecast(
    epidemiology: DataFrame, cutoff: datetime.date, *, horizon: int = 14, history: int = 28, least_days: int = 14
) -> DataFrame:
    """New cases expected of each location on each of the ``horizon`` days after ``cutoff``, beside those reported.

    ``epidemiology`` has one row for each location and date. The counts of the ``history`` days up to the cut-off
    give each location's level and its steady rate of growth or decline, which is carried on. A location with
    fewer than ``least_days`` values in that time gets no forecast. Negative counts, which correct earlier days,
    lower the level and count as zero for the rate. Later rows only fill ``actual``.

    The rate is found by a window and the level by an aggregation over the same location, so rows are shuffled once.
    """
    day = F.date_diff("date", F.lit(cutoff))
    counts = epidemiology.select("location_key", "date", "new_confirmed", day.alias("day"))
    recent = counts.where((F.col("day") > -history) & (F.col("day") <= 0) & F.col("new_confirmed").isNotNull())
    rate = F.regr_slope(F.log1p(F.greatest(F.col("new_confirmed"), F.lit(0)).cast("double")), F.col("day").cast("double"))
    rate = F.coalesce(rate.over(Window.partitionBy("location_key")), F.lit(0.0))
    fitted = recent.withColumn("rate", F.greatest(F.lit(-STEEPEST), F.least(F.lit(STEEPEST), rate))).groupBy("location_key").agg(
        F.count(F.lit(1)).alias("days"),
        F.first("rate").alias("rate"),
        (F.sum(F.col("new_confirmed").cast("double")) / F.sum(F.exp(F.col("rate") * F.col("day")))).alias("level"),
    )
    ahead = fitted.where(F.col("days") >= least_days).withColumn("day", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    reported = counts.where((F.col("day") > 0) & (F.col("day") <= horizon)).select("location_key", "day", "new_confirmed")
    return ahead.join(reported, ["location_key", "day"], "left").select(
        "location_key",
        F.date_add(F.lit(cutoff), F.col("day")).alias("date"),
        (F.greatest(F.col("level"), F.lit(0.0)) * F.exp(F.col("rate") * F.col("day"))).alias("forecast"),
        F.col("new_confirmed").alias("actual"),
    )
