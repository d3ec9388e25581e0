"""Ranked search against scoring every document for every query, on words made up here."""

from __future__ import annotations

import math
import random
import re

import pytest

from ledgermend.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plain_ranks(docs, queries):
    held = {i: terms(t) for i, t in docs}
    held = {i: t for i, t in held.items() if t}
    documents, length, asked = len(held), sum(map(len, held.values())), {}
    for item, text in queries:
        asked.setdefault(item, set()).update(terms(text))
    found = {}
    for item, wanted in asked.items():
        scores = []
        for i, own in held.items():
            m, score = 10 + 90 * len(own) * documents // length, 0
            for term in wanted & set(own):
                df = sum(term in x for x in held.values())
                tf = own.count(term)
                score += math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scores.append((-score, i))
        found |= {(item, rank): (i, -s) for rank, (s, i) in enumerate(sorted(scores)[:10], 1)}
    return found


def made_up_rows():
    rng = random.Random(13)
    # A few words are in most documents, most words in a few.
    words = [f"w{int(300 ** rng.random())}" for _ in range(20_000)]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 40)))) for i in range(400)]
    docs += [(1000 + i, docs[3][1]) for i in range(15)] + [(2000, None), (2001, ""), (2002, "?! -"), (2003, "Straße É日本 W1,w1;W299")]
    queries = [(i, " ".join(rng.choices(words, k=12))) for i in range(30)]
    return docs, queries + [(100, docs[3][1]), (101, None), (102, "unknown word"), (103, "É日本"), (4, "w1 w299")]


@pytest.mark.parametrize("block, bundle", [(2048, 256), (40, 7)])
def test_ranks_equal_scoring_every_document(spark, monkeypatch, block, bundle):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(lexical_search, "BUNDLE_QUERIES", bundle)
    docs, queries = made_up_rows()
    # Extra columns named like those of the index change nothing.
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, n long, terms string")
    rows = lexical_search.ranked_documents(frame, spark.createDataFrame(queries, "item_id long, text string")).collect()
    found = {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in rows}
    assert len(found) == len(rows) and found == plain_ranks(docs, queries)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "red fox"), (1, "red fox"), (2, "fox"), (3, "owl")], "doc_id long, text string")
    queries = spark.createDataFrame([(7, "fox"), (None, "owl")], "item_id long, text string")
    found = lexical_search.ranked_documents(docs, queries).orderBy("rank").collect()
    assert [(r.item_id, r["rank"], r.doc_id) for r in found] == [(7, 1, 2), (7, 2, 1)]
    assert lexical_search.ranked_documents(docs.limit(0), queries).count() == 0
    assert lexical_search.ranked_documents(docs, queries.limit(0)).count() == 0
