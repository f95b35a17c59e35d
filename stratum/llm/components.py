"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import written


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of an edge reaches: ``node``, ``component``.

    ``edges`` has the columns ``a`` and ``b``. Each round first ties the larger neighbours of every
    node to its smallest neighbour, then the node and its smaller neighbours. The number of
    rounds grows with the logarithm of the longest path; no round needs a node's neighbours together:
    the smallest neighbours are written before edges are joined with them, so Spark can share out a large node.
    """
    ends = F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    edges, before = written(edges.where("a <> b").select(*ends).distinct(), "edges"), None
    while True:
        both = edges.unionByName(edges.select(F.col("high").alias("low"), F.col("low").alias("high")))
        least = both.groupBy(F.col("low").alias("node")).agg(F.min("high").alias("least")).select("node", F.least("node", "least").alias("least"))
        least = written(least, "smallest-neighbours")
        edges = both.where("high > low").join(least, F.col("low") == F.col("node")).select(F.col("least").alias("low"), "high").distinct()
        least = edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        tied = edges.join(least, F.col("high") == F.col("node")).select(F.col("least").alias("to"), F.explode(F.array("low", "high")).alias("end"))
        edges = written(tied.where("end <> to").select(F.col("to").alias("low"), F.col("end").alias("high")).distinct(), "edges")
        now = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("low", "high").cast("decimal(38)"))).first())
        if now == before:
            break
        before = now
    labels = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return labels.unionByName(labels.select(F.col("component").alias("node"), "component").distinct())
