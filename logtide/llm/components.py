"""Connected components of a graph of any size, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.session import cut_lineage


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Move links to the smallest neighbour: those of larger nodes, or else those of smaller ones.

    ``edges`` has ``a > b``, and so has the result.
    """
    if large:
        near = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = near.groupBy("a").agg(F.min("b").alias("_low")).withColumn("_low", F.least("a", "_low"))
        moved = near.join(least, "a").filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("_low").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("_low"))
        moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("_low").alias("b"))
        moved = moved.unionAll(least.select("a", F.col("_low").alias("b"))).filter(F.col("a") != F.col("b"))
    return moved.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b``, integers): the root is the smallest node it is linked with.

    Alternates between the two kinds of star until nothing moves, which takes
    a number of rounds that grows with the logarithm of the nodes. Each round
    is written to the shared work folder.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = cut_lineage(links.filter(F.col("a") != F.col("b")).distinct())

    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    before = state(links)
    while True:
        links = cut_lineage(_star(_star(links, large=True), large=False))
        now = state(links)
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("root", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(roots)
