"""Near-duplicate documents: an exact join on the Jaccard similarity of five-word shingles.

1. Documents with equal shingle sets form a class, and only its smallest id goes on.
2. Under any common order of tokens, two similar sets share a tenth of their tokens or more among
   the first 35 percent of each. Frequent tokens come last in that order, so passages that many
   documents hold do not bring those together. Documents of like size sharing a token join the
   group of that token's first document, and documents with too few shared tokens leave again.
   Large groups are dealt into blocks.
3. A signature tree finds the similar pairs within each block, from the whole texts.
4. Where a dealt group still falls into several components, documents outside its largest
   component are also compared with all its other blocks.
5. Components of all links give each document the smallest doc_id it reaches.

No step drops a pair, and none lists all pairs of a group. Null and empty texts have no shingles
and are linked with nothing; shorter texts are one shingle. Rows without a doc_id are left alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, functions as F

from ledgermend.llm.batches import map_texts, prepare_workers, text_slices
from ledgermend.llm.components import components, stored
from ledgermend.llm.signature_tree import grouped
from ledgermend.llm.words import scramble, window_hashes, word_hashes

SHINGLE = 5
PERCENT = 75
BLOCK_ROWS = 512
COUNTERS = 1 << 20
#: Slots of the filter that keeps most other texts out of the third step's shuffle.
SLOTS = 1 << 21
#: Tokens matched in one task of the second step.
TOKENS_PER_TASK = 4_000_000


def shingles(text: str) -> np.ndarray:
    """Ascending distinct hashes of the text's shingles; only A to Z are lower-cased."""
    hashes = word_hashes(text.encode().lower().split())
    if len(hashes) >= SHINGLE:
        return np.unique(window_hashes(hashes, SHINGLE))
    return scramble(window_hashes(hashes, len(hashes)) + np.uint64(len(hashes))) if len(hashes) else hashes


def shingle_sets(docs: DataFrame) -> DataFrame:
    """doc_id, number of shingles, and a 128-bit digest of the set in two columns."""
    def profile(texts: list[str]) -> list[tuple]:
        sets = map(shingles, texts)
        return [(len(s), *np.frombuffer(xxhash.xxh3_128_digest(s.tobytes()), np.int64).tolist()) for s in sets]

    return map_texts(docs, "text", "n_shingles long, set_a long, set_b long", profile, ["doc_id"])


def token_counts(docs: DataFrame) -> np.ndarray:
    """How often tokens of each counter occur, for counters that stand out in some part of the corpus.

    The counts only order tokens: any order gives the same result, a good one saves comparisons.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, texts in text_slices(batch.column(0)):
                tokens = np.concatenate([shingles(t) for t in texts])
                totals += np.bincount((tokens >> np.uint64(44)).astype(np.int64), minlength=COUNTERS)
        usual = totals.mean()
        high = np.flatnonzero(totals > usual + 6 * usual ** 0.5 + 6)
        yield pa.RecordBatch.from_arrays([pa.array(high), pa.array(totals[high])], names=["counter", "tokens"])

    counts = np.zeros(COUNTERS, np.int64)
    rows = docs.select(F.col("text").cast("string")).mapInArrow(count, "counter long, tokens long")
    found = rows.groupBy("counter").agg(F.sum("tokens").alias("tokens")).toPandas()
    counts[found["counter"].to_numpy(np.int64)] = found["tokens"].to_numpy(np.int64)
    return counts.astype(np.uint32)


def packed_texts(docs: DataFrame) -> DataFrame:
    """doc_id and the compressed text: a text travels once for each group that it is in."""
    def pack(texts: list[str]) -> list[tuple]:
        compress = zstandard.ZstdCompressor().compress
        return [(compress(t.encode()),) for t in texts]

    return map_texts(docs, "text", "packed binary", pack, ["doc_id"])


def least_shared(size: int) -> int:
    """Deciding tokens that a set of this size shares with any similar one of at least this size."""
    return 1 + size // 10


def shared_tokens(docs: DataFrame, counts: np.ndarray, parts: int) -> DataFrame:
    """(leader, doc_id, size, tokens): how many deciding tokens a document shares, by their first document.

    With n tokens and o = ceil(n * PERCENT / 100), a similar set shares o tokens or more. So the
    first k shared ones lie among the first n - o + k tokens of either set.

    Of documents with equal sets a task hands on the first and any with a smaller id than those before
    it, so a large group of copies brings each task of the second pass a few postings for each of the first.
    """
    def deciding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = {}
        for batch in batches:
            for start, texts in text_slices(batch.column(1)):
                keys, tokens, sizes = [], [], []
                for i, text in enumerate(texts, start):
                    found, key = shingles(text), batch.column(0)[i].as_py()
                    same = xxhash.xxh3_128_digest(found.tobytes())
                    if len(found) and key < least.get(same, key + 1):
                        least[same] = key
                        size = len(found) - -(-PERCENT * len(found) // 100) + least_shared(len(found))
                        order = np.lexsort((found, counts[(found >> np.uint64(44)).astype(np.int64)]))
                        tokens.append(found[order[:size]])
                        keys.append(np.full(len(tokens[-1]), key, np.int64))
                        sizes.append(np.full(len(tokens[-1]), len(found), np.uint32))
                if not keys:
                    continue
                keys, tokens, sizes = np.concatenate(keys), np.concatenate(tokens), np.concatenate(sizes)
                part = (tokens % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                ends = np.cumsum(np.bincount(part, minlength=parts))
                cuts = [order[a:b] for a, b in zip([0, *ends[:-1]], ends)]
                used = [p for p in range(parts) if len(cuts[p])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(used, pa.int32())] + [pa.array([x[cuts[p]].tobytes() for p in used], pa.binary())
                                                    for x in (tokens, keys, sizes)],
                    names=["part", "tokens", "keys", "sizes"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = [[np.frombuffer(x.as_py(), kind) for x in batch.column(i)]
                for batch in batches for i, kind in enumerate((np.uint64, np.int64, np.uint32))]
        if not read:
            return
        tokens, keys, sizes = (np.concatenate([x for part in read[i::3] for x in part]) for i in range(3))
        order = np.lexsort((sizes, tokens))
        tokens, keys, sizes = tokens[order], keys[order], sizes[order].astype(np.int64)
        # A group ends with its token, or where the next larger set is too large to be similar.
        first = np.append(True, (tokens[1:] != tokens[:-1]) | (100 * sizes[:-1] < PERCENT * sizes[1:]))
        starts, group = np.flatnonzero(first), np.cumsum(first) - 1
        leaders = np.minimum.reduceat(keys, starts)[group]
        several = np.bincount(group)[group] > 1
        leaders, keys, sizes = leaders[several], keys[several], sizes[several]
        order = np.lexsort((keys, leaders))
        leaders, keys, sizes = leaders[order], keys[order], sizes[order]
        starts = np.flatnonzero(np.append(True, (leaders[1:] != leaders[:-1]) | (keys[1:] != keys[:-1]))[:len(keys)])
        columns = [leaders[starts], keys[starts], sizes[starts], np.diff(np.append(starts, len(keys)))]
        for at in range(0, len(starts), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(c[at:at + 100_000]) for c in columns],
                                             names=["leader", "doc_id", "size", "tokens"])

    packed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        deciding, "part int, tokens binary, keys binary, sizes binary")
    return packed.repartition(parts, "part").select("tokens", "keys", "sizes").mapInArrow(
        match, "leader long, doc_id long, size long, tokens long")


def linked(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) found in each block of ``members`` (block columns, doc_id, known); ``docs`` has packed texts."""
    keys = [c for c in members.columns if c not in ("doc_id", "known")]
    rows = members.join(docs, "doc_id").repartition(*keys).sortWithinPartitions(*keys).select(
        F.xxhash64(*keys).alias("block"), "doc_id", "known", "packed")

    def join(ids: list[int], known: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        start = np.unique(known, return_inverse=True)[1]
        groups = grouped(sets, PERCENT, start)
        ids = np.array(ids)
        least = {g: ids[groups == g].min() for g in np.unique(groups)}
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array([least[g] for g in groups], pa.int64())],
                                          names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        block, ids, known, sets = None, [], [], []
        for batch in batches:
            for now, key, group, packed in zip(*(batch.column(i).to_pylist() for i in range(3)), batch.column(3)):
                if now != block:
                    if len(ids) > 1:
                        yield join(ids, known, sets)
                    block, ids, known, sets = now, [], [], []
                ids.append(key)
                known.append(group)
                sets.append(shingles(unpack(packed.as_py()).decode()))
        if len(ids) > 1:
            yield join(ids, known, sets)

    return rows.mapInArrow(run, "a long, b long").where("a <> b")


def similar_links(docs: DataFrame, copies: DataFrame, n_tokens: int) -> DataFrame:
    """Links that connect all similar documents of ``docs``, apart from those in ``copies``.

    A token's first document is never a copy, since the smallest id of its class has the token too.
    """
    prepare_workers(docs.sparkSession)
    parts = max(24, -(-n_tokens // (4 * TOKENS_PER_TASK)))
    tokens = stored(shared_tokens(docs, token_counts(docs), parts), "tokens")
    # A similar set may be smaller, down to PERCENT of this one, and then shares fewer.
    enough = tokens.groupBy("doc_id", "size").agg(F.sum("tokens").alias("tokens")).where(
        F.col("tokens") >= 1 + F.floor(F.col("size") * PERCENT / 1000))
    candidates = stored(enough.select("doc_id").join(copies, "doc_id", "left_anti"), "candidates")
    shared = stored(tokens.select("leader", "doc_id").distinct().join(candidates, "doc_id"), "shared")
    # Different leaders often have the same group; one of them is enough.
    groups = shared.groupBy("leader").agg(F.count("doc_id").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("x"),
                                          F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("y")).where("n > 1")
    sizes = stored(groups.groupBy("n", "x", "y").agg(F.min("leader").alias("leader")).select(
        "leader", F.ceil(F.col("n") / BLOCK_ROWS).alias("blocks")), "groups")
    many = stored(sizes.where("blocks > 1"), "large")
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).alias("slot")
    slots = F.broadcast(candidates.select(slot).distinct())
    docs = stored(packed_texts(docs.select("doc_id", "text", slot).join(slots, "slot", "left_semi")), "texts")

    def dealt():
        return F.pmod(F.xxhash64("doc_id"), "blocks")

    # The leader goes to every block of its group, which mostly connects the blocks.
    everywhere = F.when(F.col("leader") == F.col("doc_id"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    members = shared.join(sizes, "leader").select(
        "leader", "doc_id", F.explode(F.coalesce(everywhere, F.array(dealt()))).alias("block"),
        F.col("doc_id").alias("known"))
    first = stored(linked(members, docs), "links")
    if many.isEmpty():
        return first

    # Large groups that are not one component yet: compare what is outside the largest one with every block.
    found = components(first)
    inside = shared.join(many, "leader").join(found, F.col("doc_id") == F.col("node"), "left").select(
        "leader", "doc_id", "blocks", F.coalesce("component", "doc_id").alias("known"))
    inside = stored(inside, "inside")
    per_part = inside.groupBy("leader", "known").agg(F.count("doc_id").alias("n"))
    largest = per_part.groupBy("leader").agg(F.max_by("known", F.struct("n", "known")).alias("largest"),
                                             (F.sum("n") - F.max("n")).alias("others")).where("others > 0")
    largest = stored(largest.withColumn("strips", F.ceil(F.col("others") / BLOCK_ROWS)), "largest")
    if largest.isEmpty():
        return first
    open_ = inside.join(largest, "leader")
    every = open_.select("leader", dealt().alias("block"), F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("strips") - 1)).alias("strip"), "doc_id", "known")
    others = open_.where("known <> largest").select("leader", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
        F.pmod(F.xxhash64("doc_id", F.lit(1)), "strips").alias("strip"), "doc_id", "known")
    return first.union(linked(every.union(others).distinct(), docs))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links) of each document."""
    sets = stored(shingle_sets(docs), "sets")
    classes = sets.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("least"), F.count("doc_id").alias("copies"))
    classes = stored(classes, "classes")
    tokens = sets.agg(F.sum("n_shingles")).first()[0] or 0
    copies = sets.join(classes.where("copies > 1"), ["set_a", "set_b"]).where("doc_id > least").select("doc_id")
    found = components(similar_links(docs.where("doc_id IS NOT NULL"), stored(copies, "copies"), tokens))
    placed = classes.join(found, F.col("least") == F.col("node"), "left").where("copies > 1 OR node IS NOT NULL")
    placed = stored(placed.select("set_a", "set_b", F.coalesce("component", "least").alias("component")), "placed")
    return sets.join(placed, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def keep_first(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those that are near-duplicates of one with a smaller doc_id.

    Of rows with the same doc_id, and so the same place in a group, all stay or go together.
    """
    later = near_duplicates(docs).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)
