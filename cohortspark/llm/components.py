"""Connected components of a graph held in a DataFrame, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cohortspark.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``edges`` (columns a and b); a component is named by its smallest node.

    Each round links every node's larger neighbours, then its smaller ones, to the smallest node near it, which
    takes a number of rounds about logarithmic in the longest path.  Rounds are checkpointed.  Edges with
    a null end and loops are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    mark = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = (links.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
                 .select("e.*").where("a <> b").distinct().checkpoint())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
