"""Connected components of a table of links, by joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) for each node in ``links`` (a, b); root is the smallest node it reaches.

    In turn, each node passes the smallest node it sees to its larger and to its
    smaller neighbours, until every node points at its root. The number of turns
    grows with the logarithm of the longest path. Minima are pre-aggregated, so a
    node with very many links costs each task one row.
    """
    now = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        wide = stored(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        near = wide.join(least, "a").select("b", "a", "m")
        near = near.filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(near.select("a", F.col("m").alias("b")))
        near = stored(near.distinct())
        if not near.exceptAll(now).limit(1).count() and not now.exceptAll(near).limit(1).count():
            break
        now = near
    return near.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        near.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
