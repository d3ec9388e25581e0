"""Exact top-k search by inner product with MaxScore pruning.

Vectors are integers per dimension, and a dimension acts as a query term whose postings are the
candidates' components. In each shard of candidates the terms of a query are ordered by how much they
can add. The essential ones are traversed for all candidates; the others are then probed one by
one, only for candidates whose score plus all remaining bounds still reaches the k-th best. Top
lists of the shards are merged.

Shards and query blocks have bounded sizes, and each task joins one of each. Vectors that are
null or hold a null or non-finite component take no part. Shorter vectors count as padded with 0.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from ledgermend.llm.batches import prepare_workers

K = 5
SCALE = 256
SHARD_ROWS = 4096
QUERY_ROWS = 4096
#: Candidates scored in full to get a first threshold for each query.
FIRST = 64


def quantised(vectors: DataFrame, key: str = "vec_id", values: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``key`` and ``vector``: each component x as floor(scale * x)."""
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(key).isNotNull() & F.col(values).isNotNull()).where(finite).select(
        F.col(key).cast("long").alias("vec_id"),
        F.transform(values, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))


def matrix(rows: pd.Series, width: int) -> np.ndarray:
    if all(len(r) == width for r in rows):
        return np.stack(list(rows)) if len(rows) else np.zeros((0, width), np.int64)
    return np.stack([np.pad(np.asarray(r, np.int64), (0, width - len(r))) for r in rows])


class Shard:
    """Candidates by ascending id, their components stored by dimension, with the range of each."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.postings = ids[order], np.ascontiguousarray(vectors[order].T)
        self.low, self.high = self.postings.min(axis=1), self.postings.max(axis=1)
        self.first = np.unique(np.linspace(0, len(ids) - 1, FIRST).astype(int))
        self.sample = np.ascontiguousarray(self.postings[:, self.first])

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best candidates, best first, ties to the smaller id."""
        most, least = np.maximum(query * self.low, query * self.high), np.minimum(query * self.low, query * self.high)
        terms = np.argsort(least - most, kind="stable")
        remaining = np.append(np.cumsum(most[terms][::-1])[::-1], 0)
        scores = np.sort((query @ self.sample)[self.ids[self.first] != own])
        threshold = scores[-k] if len(scores) >= k else None
        # Terms are essential as long as what follows could lift an average candidate to the threshold.
        essential = len(terms)
        if threshold is not None:
            typical = np.cumsum((most + least)[terms] / 2)
            essential = int(np.argmax(np.append(typical + remaining[1:] < threshold, True))) + 1
        total = query[terms[:essential]] @ self.postings[terms[:essential]] if essential < 3 else np.zeros(len(self.ids), np.int64)
        if essential >= 3:
            for t in terms[:essential]:
                total += query[t] * self.postings[t]
        alive = np.flatnonzero(self.ids != own)
        total = total[alive]
        for n in range(min(essential, len(terms)), len(terms)):
            if threshold is not None:
                kept = total + remaining[n] >= threshold
                alive, total = alive[kept], total[kept]
            total = total + query[terms[n]] * self.postings[terms[n], alive]
        order = np.argsort(-total, kind="stable")[:k]
        return self.ids[alive[order]], total[order]


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` best of ``vectors`` for each of ``queries``.

    Both hold vec_id and an integer vector; a query's own id is no candidate for it. Repeated rows of
    a query are searched once.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    spread = max(2 * spark.sparkContext.defaultParallelism, 1)
    n_shards = max(-(-vectors.count() // SHARD_ROWS), spread)
    n_blocks = max(-(-queries.count() // QUERY_ROWS), 1)

    def part(count: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def every(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    candidates = vectors.select("vec_id", "vector", part(n_shards).alias("shard"), every(n_blocks).alias("block"))
    asked = queries.select("vec_id", "vector", part(n_blocks).alias("block"), every(n_shards).alias("shard"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            width = max(left["vector"].map(len).max(), right["vector"].map(len).max())
            shard = Shard(left["vec_id"].to_numpy(), matrix(left["vector"], width))
            for own, query in zip(right["vec_id"].to_numpy(), matrix(right["vector"], width)):
                ids, scores = shard.search(own, query, k)
                found.append(pd.DataFrame({"query_id": own, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    best = candidates.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
