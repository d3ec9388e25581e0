"""Mix sources to target weights, as whole documents drawn over one or more passes.

Every source has a weight; together the sources share the words of the corpus. A source short of
words is repeated, at most ``MAX_PASSES`` times, and what it cannot use is shared out again by
weight. A source's last, partial pass takes a random part of its documents.

The draw works on blocks: a source's documents are dealt by hash into blocks of about equal size,
and permuted within them. A splitting tree hands each source's exact block quota down to the
output shards: every node splits its quota over its two halves by a multivariate hypergeometric
draw, so that any shard can work out its own blocks from the seed alone. Draws are seeded, so a
rerun gives the same mix. Null and empty texts have no words and are never taken.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from ledgermend.llm.batches import map_texts
from ledgermend.session import fresh_dir

MAX_PASSES = 3
WEIGHTS = (1, 2, 3)
SEED = 20_240_229
#: Blocks over all sources, at most (besides one for each source); the plan holds a row for each.
MAX_BLOCKS = 50_000
BLOCK_WORDS = 5_000
SHARD_WORDS = 2_000_000
MAX_SHARDS = 20_000


class Mix(NamedTuple):
    """sources: source, source_id, source_size, target, n_blocks. blocks: source_id, block, copies,
    shards. extras: doc_id, extra_shard of documents taken once more from a partly drawn block."""
    sources: DataFrame
    blocks: DataFrame
    extras: DataFrame
    n_shards: int


def share_out(sizes: list[int], weights: list[float], most: float = MAX_PASSES) -> list[float]:
    """Targets that add up to the sizes' total, by weight, none above ``most`` times its size."""
    targets, left, open_ = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] >= most * sizes[i]]
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= set(full)
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Exact quotas per (shard, source): each node draws its left half's part without replacement."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    part = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate([split_quotas(part, left, rng), split_quotas(quotas - part, shards - left, rng)])


def first_fit(sizes, room: float) -> list[bool]:
    """Take each size that still fits; one more if that comes nearer. What is left is under any size passed over."""
    taken = []
    for size in sizes:
        taken.append(0 < size <= room)
        room -= size if taken[-1] else 0
    smallest = min((s, i) for i, s in enumerate([*sizes, float("inf")]) if s == float("inf") or s > 0 and not taken[i])
    if smallest[0] < 2 * room:
        taken[smallest[1]] = True
    return taken


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and the number of words of each text, stored so that texts are read once."""
    spark = docs.sparkSession
    path = fresh_dir(spark, "mix-sizes")
    map_texts(docs, "text", "size long", lambda texts: [(len(t.encode().split()),) for t in texts],
              ["doc_id", "source"]).write.parquet(path)
    return spark.read.parquet(path)


def located(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Rows with their source's figures and the block that the document falls in."""
    known = F.broadcast(sources.withColumnRenamed("source", "__source"))
    joined = rows.join(known, rows["source"].eqNullSafe(known["__source"]), "left").drop("__source")
    return joined.withColumn("block", F.pmod(F.xxhash64(F.col("doc_id"), F.lit(SEED)), F.col("n_blocks")))


def plan_mix(sizes: DataFrame, weights: dict[str | None, float] | None = None) -> Mix:
    """Decide the mix for a table of doc_id, source and size.

    Without ``weights`` sources in code point order, null last, weigh 1, 2, 3, 1 and so on.
    """
    spark = sizes.sparkSession
    totals = {r.source: int(r.words or 0) for r in sizes.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    words = [totals[s] for s in names]
    shares = [weights[s] if weights else WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(names)]
    targets = share_out(words, shares)
    total = sum(words)
    block_words = max(BLOCK_WORDS, total / MAX_BLOCKS)
    sources = spark.createDataFrame(
        [(s, i, words[i], targets[i], int(words[i] // block_words) + 1) for i, s in enumerate(names)],
        "source string, source_id int, source_size long, target double, n_blocks long")

    rows = located(sizes, sources).groupBy("source_id", "block").agg(F.sum("size").alias("words")).toPandas()
    rows = rows.sort_values(["source_id", "block"])
    n_shards = int(min(MAX_SHARDS, total // SHARD_WORDS + 1))
    draws, partly = [], []
    for i, own in rows.groupby("source_id"):
        passes, rng = targets[i] / max(words[i], 1), np.random.default_rng([SEED, int(i)])
        full = int(passes + 1e-9)
        blocks, block_sizes = own["block"].to_numpy(), own["words"].to_numpy()
        for _ in range(full):
            draws += [(int(i), int(b)) for b in rng.permutation(blocks)]
        room, order = targets[i] - full * words[i], rng.permutation(len(blocks))
        for k in order:
            if block_sizes[k] <= room:
                room -= int(block_sizes[k])
                draws.append((int(i), int(blocks[k])))
            elif room >= 1 and not (partly and partly[-1][0] == i):
                partly.append((int(i), int(blocks[k]), 0.0))
        if partly and partly[-1][0] == i:
            partly[-1] = (*partly[-1][:2], float(room))

    quotas = np.bincount([s for s, _ in draws], minlength=max(len(names), 1)).astype(np.int64)
    rng = np.random.default_rng(SEED)
    ends = np.cumsum(split_quotas(quotas, n_shards, rng), axis=0)
    seen, shards = [0] * len(names), {}
    for s, block in draws:
        shards.setdefault((s, block), []).append(int(np.searchsorted(ends[:, s], seen[s], side="right")))
        seen[s] += 1
    blocks = spark.createDataFrame([(s, b, len(x), x) for (s, b), x in shards.items()],
                                   "source_id int, block long, copies int, shards array<int>")

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["turn", "doc_id"]).drop_duplicates("doc_id")
        group = group[first_fit(group["size"].tolist(), group["room"].iloc[0])] if len(group) else group
        return pd.DataFrame({"doc_id": group["doc_id"], "extra_shard": group["turn"] % n_shards})

    rest = F.broadcast(spark.createDataFrame(partly, "source_id int, block long, room double"))
    extras = (located(sizes, sources).where("doc_id IS NOT NULL").join(rest, ["source_id", "block"])
              .select("source_id", "doc_id", "size", "room", F.xxhash64("doc_id", F.lit(SEED + 1)).alias("turn"))
              .groupBy("source_id").applyInPandas(choose, "doc_id long, extra_shard int"))
    path = fresh_dir(spark, "mix-extras")
    extras.write.parquet(path)
    return Mix(sources, blocks, spark.read.parquet(path), n_shards)


def with_copies(rows: DataFrame, mix: Mix) -> DataFrame:
    """Rows with ``shards``: one entry for each time that the mix takes the document.

    The three plan tables are bounded by the number of sources and ``MAX_BLOCKS``.
    """
    found = (located(rows, mix.sources).join(F.broadcast(mix.blocks), ["source_id", "block"], "left")
             .join(F.broadcast(mix.extras), "doc_id", "left"))
    extra = F.when(F.col("extra_shard").isNotNull(), F.array("extra_shard")).otherwise(F.array().cast("array<int>"))
    return found.withColumn("shards", F.concat(F.coalesce("shards", F.array().cast("array<int>")), extra))


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document its size, its source's size and target, and the words that the mix takes."""
    sizes = document_sizes(docs)
    return with_copies(sizes, plan_mix(sizes)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")


def mixed(docs: DataFrame) -> DataFrame:
    """The mix itself: the rows of ``docs``, repeated or left out, dealt to shards and shuffled there."""
    mix = plan_mix(document_sizes(docs))
    rows = docs.select("doc_id", "source", F.struct(*docs.columns).alias("__row"))
    drawn = with_copies(rows, mix).select("__row", F.posexplode("shards").alias("__pass", "__shard"))
    return (drawn.repartition(mix.n_shards, "__shard")
            .sortWithinPartitions("__shard", F.xxhash64("__row.doc_id", "__pass"))
            .select("__row.*"))
