"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import write_stage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for the edges (a, b); the component is its smallest node.

    Alternates two steps until nothing changes: every node links its larger neighbours,
    then its smaller ones, to the smallest node it knows. Paths shrink to stars in a
    number of rounds that grows with the logarithm of their length.
    """
    spark = edges.sparkSession
    links = write_stage(spark, edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a > b").distinct())
    before = None
    while True:
        # large star
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # small star
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = write_stage(spark, links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                            .where("a > b").union(least).distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = state
