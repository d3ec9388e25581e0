"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgermend.session import fresh_dir


def stored(frame: DataFrame, label: str) -> DataFrame:
    """The frame written to the cluster's shared folder and read back, which cuts its lineage."""
    path = fresh_dir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def to_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Hang each node's neighbours on the smallest node among them and itself.

    ``edges`` run from a larger ``a`` to a smaller ``b``. With ``both_ways`` only larger
    neighbours move, otherwise the smaller ones and the node itself do.
    """
    if both_ways:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = stored(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "least")
    near = edges.join(least, "a")
    if both_ways:
        moved = near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = near.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
    return stored(moved.where("a > b").distinct(), "edges")


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node that its links reach, for linked nodes that are not smallest.

    ``links`` holds pairs of long columns ``a`` and ``b``. Every step is a grouped minimum and a
    join, so a node with many links is combined before the shuffle or split by the skewed join.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "edges")
    before = None
    while True:
        now = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
        edges = to_smallest(to_smallest(edges, True), False)
