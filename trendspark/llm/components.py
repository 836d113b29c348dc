"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.workspace import materialize


def _summary(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node.

    ``links`` holds integer columns ``a`` and ``b``; repeated links and links of
    a node with itself do no harm. Returns ``node`` and ``component``, the
    smallest node that links lead to. Nodes without links to others are absent.

    Each pass hangs every node's greater neighbours on its smallest one, then
    its smaller neighbours and itself, until only stars are left: a few passes
    whatever the size. Each pass is cut by a reliable checkpoint.
    """
    stars = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).filter("node <> root").distinct()
    stars = materialize(stars)
    seen = _summary(stars)
    while seen[0]:
        both = stars.union(stars.select("root", "node"))
        least = both.groupBy(F.col("node").alias("n")).agg(F.least("n", F.min("root")).alias("least"))
        above = both.filter("root > node").join(least, F.col("node") == F.col("n")).select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        lowest = above.groupBy(F.col("node").alias("n")).agg(F.min("root").alias("least"))
        below = above.join(lowest, F.col("node") == F.col("n")).filter("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        stars = materialize(below.union(lowest.select("n", "least")).distinct())
        now = _summary(stars)
        if now == seen:
            break
        seen = now
    return stars.select("node", F.col("root").alias("component"))
