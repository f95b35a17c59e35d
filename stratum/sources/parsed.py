"""Parsed feed tables: typed rows of delivered files, one Parquet table per feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..feeds import DAILY_FEEDS, DIMENSION_FEEDS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a data folder (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_feeds(spark: SparkSession, folder: str, feeds: list[str] | None = None) -> dict[str, DataFrame]:
    """The parsed rows of each feed, lazily; nothing is read until an action."""
    feeds = feeds or DAILY_FEEDS + DIMENSION_FEEDS
    return {f: read_table(spark, folder, f) for f in feeds}
