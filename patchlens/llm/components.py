"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchlens.plans.checkpoints import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `root`, the smallest node that it is linked with over any number of `links` (`a`, `b`).

    Every round links each node's neighbours to the smallest of them, first the
    larger neighbours and then the smaller ones, until all hang on their root.
    Only nodes with links appear. A node with very many links is aggregated in
    part before shuffling, and its joins are left to adaptive skew handling.
    """
    links = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    while True:
        both = links.union(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        links = (both.join(least, "node").where("root > node")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        least = links.groupBy("node").agg(F.min("root").alias("least"))
        hung = links.join(least, "node")
        links = cut_lineage(hung.where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
                            .union(least).distinct())
        if links.join(links.select(F.col("node").alias("root")), "root", "left_semi").isEmpty():
            roots = links.select(F.col("root").alias("node"), "root").distinct()
            return links.union(roots)
