"""Connected components of a link table, computed as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.llm.frames import store


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Each pass hangs every node's neighbours on the smallest node it knows of
    (the large-star and small-star steps), so that the depth of the trees
    shrinks by a factor per pass, until all nodes of a component hang on its
    smallest.  No links give no rows.
    """
    def star(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.union(edges.select(F.col("b"), F.col("a"))) if larger else edges
        # a > b in ``edges``: small-star looks at smaller neighbours only.
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        hung = both.join(least, "a")
        if larger:
            moved = hung.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            moved = hung.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
                hung.select("a", F.col("least").alias("b")))
        return moved.where("a != b").distinct()

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    while True:
        edges = store(star(star(edges, larger=True), larger=False), "components")
        # Done when every node hangs on one other that hangs on none.
        roles = (edges.select(F.col("a").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds"))
                 .union(edges.select("b", F.lit(0), F.lit(1))).groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds")))
        if roles.where("hangs > 1 or hangs = 1 and holds = 1").isEmpty():
            break
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
