"""Ranked search of all documents, with the terms of the queries spread over a pipeline of stages.

Each query term has one owning stage: rare terms the first, frequent ones the last. Documents are
dealt into small blocks. For every block, a bundle of queries travels through the stages with one
sparse row of scores for each query. A stage meets it with the postings of its own terms, adds their
contributions, all whole numbers, and sends on what can still reach the best results. The last stage
selects each block's best documents, from which the overall best ones are taken.

A document is left behind once its score plus all that later terms could add is below a score that
enough other documents already have. The best results are therefore exact, and the many documents
that share only frequent words with a query never leave their block.

Terms are runs of letters and digits, where every character outside ASCII counts as one; only A to Z
are lower-cased. Null texts have no terms. A query whose row is repeated is one query with the
terms of all its rows; queries without an id or terms have no results. A document whose row is repeated
counts each time in the corpus figures and is found once.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from ledgermend.llm.batches import map_texts
from ledgermend.llm.components import stored
from ledgermend.llm.words import word_hashes

RESULTS = 10
#: Documents in a block and queries in a bundle, about. Together they bound the memory of a task.
BLOCK_DOCUMENTS, BUNDLE_QUERIES = 2_048, 256
#: Least weight of the terms that each stage owns: up to about 1 and 10 percent of documents hold them, and more.
STAGE_WEIGHTS = (4_600, 2_300, 0)
#: Bits of the filter that leaves out words of documents that no query has. Its size never changes.
FILTER_BITS = 22
#: All ASCII characters but letters and digits end a term.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: A term contributes less than its weight times this.
UNIT = 1_000_000


def terms_of(text: str) -> list[bytes]:
    return text.encode().translate(TERM_BYTES).split()


def query_terms(queries: DataFrame) -> DataFrame:
    """``item_id`` and each ``word`` of its texts, once."""
    found = map_texts(queries, "text", "terms array<string>", lambda texts: ((sorted(set(terms_of(t))),) for t in texts),
                      ["item_id"])
    return found.where("item_id IS NOT NULL").select("item_id", F.explode("terms").alias("word")).distinct()


def term_filter(terms: DataFrame) -> np.ndarray:
    """A table of ``FILTER_BITS`` bits, one set for the hash of each term, made from the bits that are in use."""
    slots = map_texts(terms, "word", "slot long", lambda words: ((int(h),) for h in slots_of([w.encode() for w in words])), [])
    used = np.zeros(1 << FILTER_BITS, bool)
    used[[r.slot for r in slots.distinct().collect()]] = True
    return np.packbits(used)


def slots_of(words: list[bytes]) -> np.ndarray:
    return word_hashes(words) >> np.uint64(64 - FILTER_BITS)


def postings(docs: DataFrame, used: np.ndarray) -> DataFrame:
    """Per document its number of terms ``n``, and the ``terms`` that pass the filter with their ``counts``."""
    def count(texts: list[str]) -> list[tuple]:
        wanted, rows = np.unpackbits(used).view(bool), []
        for text in texts:
            found = terms_of(text)
            counts = Counter(found)
            words = list(counts)
            kept = [words[i] for i in np.flatnonzero(wanted[slots_of(words)])] if words else []
            rows.append((len(found), kept, [counts[w] for w in kept]))
        return rows

    return map_texts(docs, "text", "n long, terms array<string>, counts array<long>", count, ["doc_id"]).where("n > 0")


def add_terms(scores: np.ndarray, holders: dict[int, list[int]], term: np.ndarray, doc: np.ndarray, gain: np.ndarray) -> None:
    """Add each posting's gain to the document's score in every query that holds the term."""
    order = np.argsort(term, kind="stable")
    names, starts = np.unique(term[order], return_index=True)
    for name, rows in zip(names.tolist(), np.split(order, starts[1:])):
        # A repeated document has equal gains, which this adds once.
        scores[np.ix_(holders[name], doc[rows])] += gain[rows]


def best_places(scores: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` highest scores above 0 of one query, the first of equal ones winning."""
    found = np.flatnonzero(scores)
    return found[np.argsort(-scores[found], kind="stable")[:count]]


STATE = "bundle int, block long, query array<long>, doc array<long>, score array<long>, least array<long>"


def advance(bundles: DataFrame, owned: DataFrame, results: int, last: bool) -> DataFrame:
    """Take the bundles through one stage, which owns the terms of the postings ``owned``.

    ``queries`` of a bundle holds, for each of its queries, the stage's terms in it and what ``later``
    stages can add at most. ``query``, ``doc`` and ``score`` are the sparse scores so far, and ``least``
    is a score that enough documents are known to have.
    """
    def stage(bundle: pa.Table, hits: pa.Table) -> pa.Table:
        if not bundle.num_rows:
            return schema.empty_table()
        query, doc, score, least = (bundle[c][0].values.to_numpy() for c in ("query", "doc", "score", "least"))
        queries = bundle["queries"][0].as_py()
        holders: dict[int, list[int]] = {}
        for i, one in enumerate(queries):
            for term in one["terms"]:
                holders.setdefault(term, []).append(i)

        docs, places = np.unique(np.concatenate([doc, hits["doc_id"].to_numpy()]), return_inverse=True)
        scores = np.zeros((len(queries), len(docs)), np.int64)
        scores[query, places[:len(doc)]] = score
        add_terms(scores, holders, hits["term"].to_numpy(), places[len(doc):], hits["gain"].to_numpy())

        least, kept = least.copy(), []
        for i, line in enumerate(scores):
            best = best_places(line, results)
            if len(best) == results:
                least[i] = max(least[i], line[best[-1]])
            kept.append(best if last else np.flatnonzero((line > 0) & (line + queries[i]["later"] >= least[i])))
        query, doc = np.repeat(np.arange(len(kept)), [len(k) for k in kept]), np.concatenate(kept)
        return pa.Table.from_arrays([bundle["bundle"], bundle["block"]] + [
            pa.array([values], pa.list_(pa.int64())) for values in (query, docs[doc], scores[query, doc], least)], schema=schema)

    schema = pa.schema([("bundle", pa.int32()), ("block", pa.int64())]
                       + [(c, pa.list_(pa.int64())) for c in ("query", "doc", "score", "least")])
    return bundles.groupBy("bundle", "block").cogroup(owned.groupBy("bundle", "block")).applyInArrow(stage, STATE)


def in_bundles(terms: DataFrame) -> DataFrame:
    """Query terms with the ``bundle`` and the place in it, from 0 without gaps, of their query."""
    items = terms.select("item_id").distinct()
    bundles = -(-items.count() // BUNDLE_QUERIES)
    bundle = F.pmod(F.xxhash64("item_id"), F.lit(max(bundles, 1))).cast("int")
    members = items.groupBy(bundle.alias("bundle")).agg(F.sort_array(F.collect_list("item_id")).alias("items"))
    return terms.join(members.select("bundle", F.posexplode("items").alias("query", "item_id")), "item_id")


def ranked_documents(docs: DataFrame, queries: DataFrame, results: int = RESULTS) -> DataFrame:
    """The best documents of each query by ``rank`` from 1, equal scores by ascending ``doc_id``."""
    asked = stored(query_terms(queries), "query-terms")
    found = stored(postings(docs, term_filter(asked.select("word").distinct())), "postings")
    documents, length = found.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()

    hits = found.select("doc_id", "n", F.explode(F.arrays_zip("terms", "counts")).alias("hit")).select(
        F.col("doc_id").cast("long"), "n", "hit.*").withColumnsRenamed({"terms": "word", "counts": "count"})
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2 * F.count("*") + 1)))
    weights = hits.groupBy("word").agg(weight.alias("weight"))
    stage = reduce(lambda rest, s: F.when(F.col("weight") >= STAGE_WEIGHTS[s], s).otherwise(rest),
                   reversed(range(len(STAGE_WEIGHTS))), F.lit(len(STAGE_WEIGHTS) - 1))
    known = stored(asked.join(weights, "word"), "known-terms")
    owned_terms = stored(in_bundles(known).select(
        "bundle", "query", "item_id", "word", F.xxhash64("word").alias("term"), "weight", stage.alias("stage")), "owned-terms")

    blocks = max(-(-documents // BLOCK_DOCUMENTS), 1)
    owners = owned_terms.groupBy("word", "term", "weight", "stage").agg(F.collect_set("bundle").alias("bundles"))
    size_factor = f"(10 + (90 * n * {documents}) div {length})"
    gain = F.expr(f"weight * ((1000000000 * count) div (1000 * count + 8 * {size_factor}))")
    gains = stored(hits.join(owners, "word").select(
        F.explode("bundles").alias("bundle"), F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"), "stage", "term",
        "doc_id", gain.alias("gain")), "gains")

    stages = range(len(STAGE_WEIGHTS))
    per_query = owned_terms.groupBy("bundle", "query").agg(*[c for s in stages for c in (
        F.collect_list(F.when(F.col("stage") == s, F.col("term"))).alias(f"terms{s}"),
        F.sum(F.when(F.col("stage") > s, UNIT * F.col("weight")).otherwise(0)).alias(f"later{s}"))])
    bundles = stored(per_query.groupBy("bundle").agg(*[F.sort_array(F.collect_list(F.struct(
        "query", F.col(f"terms{s}").alias("terms"), F.col(f"later{s}").alias("later")))).alias(f"queries{s}") for s in stages]), "bundles")

    nothing = F.array().cast("array<long>")
    state = bundles.select("bundle", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block"),
                           nothing.alias("query"), nothing.alias("doc"), nothing.alias("score"),
                           F.transform("queries0", lambda _: F.lit(0).cast("long")).alias("least"))
    for s in stages:
        if s:
            # The highest score that enough documents of any one block have.
            reached = state.select("bundle", F.posexplode("least").alias("query", "least")).groupBy("bundle", "query").agg(
                F.max("least").alias("least")).groupBy("bundle").agg(F.transform(
                    F.sort_array(F.collect_list(F.struct("query", "least"))), lambda x: x["least"]).alias("least"))
            state = state.drop("least").join(reached, "bundle")
        travelling = state.join(bundles.select("bundle", F.col(f"queries{s}").alias("queries")), "bundle")
        owned = gains.where(F.col("stage") == s).select("bundle", "block", "term", "doc_id", "gain")
        state = stored(advance(travelling, owned, results, s == stages[-1]), f"stage-{s}")

    best = state.select("bundle", F.explode(F.arrays_zip("query", "doc", "score")).alias("hit")).select("bundle", "hit.*")
    order = Window.partitionBy("bundle", "query").orderBy(F.desc("score"), "doc")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= results)
    return ranked.join(owned_terms.select("bundle", "query", "item_id").distinct(), ["bundle", "query"]).select(
        "item_id", "rank", F.col("doc").alias("doc_id"), "score")
