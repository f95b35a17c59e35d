"""What was known of past dates after each day of deliveries, to study delays and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..feeds import EPIDEMIOLOGY
from ..functions.columns import delivery_order, utc_date
from ..operators.resolve import normalized, settle_files
from .indicators import country_of, level_of

COUNTS = ("new_confirmed", "new_deceased")


def case_count_vintages(rows: DataFrame) -> DataFrame:
    """Cases and deaths of each country, level and date, as known at the end of each delivery day.

    ``rows`` are delivered epidemiology rows of both editions. A result row holds from ``known_on`` until the
    next one with its country, level and date; days that change no figure have none. Counts are NULL as long
    as no location has a value.

    A location's change against the day before is worked out first. Changes are then summed up for each
    country and day, and added up over the days, so no state is built once for every day, and a window
    holds one row for each delivery day at most.
    """
    keys = EPIDEMIOLOGY.key_names
    applied, _ = settle_files(normalized(rows, EPIDEMIOLOGY), keys, EPIDEMIOLOGY.measure_names)
    held = applied.groupBy(*keys, utc_date(F.col("delivered_at")).alias("known_on")).agg(
        F.max_by(F.struct(*COUNTS), delivery_order()).alias("now")
    )
    held = held.withColumn("before", F.lag("now").over(Window.partitionBy(*keys).orderBy("known_on")))

    value = lambda side, c: F.coalesce(F.col(f"{side}.{c}"), F.lit(0))
    filled = lambda side, c: F.col(f"{side}.{c}").isNotNull().cast("int")
    changes = {"locations": F.col("before").isNull().cast("int")}
    for c in COUNTS:
        changes |= {c: value("now", c) - value("before", c), f"_values_{c}": filled("now", c) - filled("before", c)}
    series = [country_of(F.col("location_key")).alias("country"), level_of(F.col("location_key")).alias("level"), "date"]
    days = held.groupBy(*series, "known_on").agg(*[F.sum(change).alias(name) for name, change in changes.items()])

    ordered = Window.partitionBy("country", "level", "date").orderBy("known_on")
    so_far = days.select("country", "level", "date", "known_on", *[
        F.sum(name).over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias(name) for name in changes
    ])
    known = so_far.select("country", "level", "date", "known_on", F.struct(
        "locations", *[F.when(F.col(f"_values_{c}") > 0, F.col(c)).alias(c) for c in COUNTS]
    ).alias("known"))
    told = known.withColumn("earlier", F.lag("known").over(ordered)).where(~F.col("known").eqNullSafe(F.col("earlier")))
    return told.select("country", "level", "date", "known_on", "known.*")
