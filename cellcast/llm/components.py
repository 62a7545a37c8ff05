"""Connected components of a link table, without gathering any group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.session import fresh_subdir


def settled(df: DataFrame) -> DataFrame:
    """``df`` written to a new table in the shared work folder and read back, so that later steps
    neither repeat its work nor depend on the executors that did it."""
    path = fresh_subdir(df.sparkSession, "settled")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every node that has a link and
    isn't the smallest of its component.

    ``links`` has columns ``a`` and ``b``. Each round ties every node's larger neighbours, then its
    smaller ones, to the smallest node nearby. Links never become more, and the number of rounds
    grows with the logarithm of the largest component."""
    links = settled(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        around = links.union(links.select("b", "a"))
        lowest = around.groupBy("a").agg(F.min("b").alias("low"))
        larger = (around.join(lowest, "a").where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = settled(smaller.union(lowest.select("a", F.col("low").alias("b"))).distinct())
        # Finished when every node hangs on one node, and that one on none.
        ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
            links.select("b", F.lit(0), F.lit(1)))
        open_nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1")
        if open_nodes.isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
