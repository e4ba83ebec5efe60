"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.tables import checkpointed


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every node that has an edge with the smallest node it reaches.

    Two alternating steps hang neighbours on the smallest node in sight until
    every component is a star, which takes a logarithmic number of passes.
    Nothing but one checksum per pass reaches the driver. Edges with a null
    end and loops are ignored. Returns (node, component), one row per node.
    """
    edges = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u <> v")
    stars = checkpointed(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    checksum = (F.count("*"), F.expr("bit_xor(xxhash64(u, v))"))
    before = stars.agg(*checksum).first()
    while before[0]:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        # every node keeps its own smallest neighbour as well
        large = large.unionByName(lowest.select("u", F.col("low").alias("v")).where("u <> v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).where("u <> v")
        stars = checkpointed(small.unionByName(lowest.select("u", F.col("low").alias("v"))).distinct())
        now = stars.agg(*checksum).first()
        if now == before:
            break
        before = now
    lows = stars.select(F.col("v").alias("node")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        lows.select("node", F.col("node").alias("component"))
    )
