"""Rule-based quality scores: held-out accuracy, the compiled expression, and odd rows, all made up here."""

from __future__ import annotations

import math
import random
import zlib

import pytest

from ledgermend.llm import rule_quality
from ledgermend.llm.rule_quality import Limit

DOCUMENTS = "doc_id long, text string, words int, label string"
LABELS = "doc_id long, quality int, toxic int"


def made_up_text(rng, good):
    words = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(rng.randrange(20, 80))]
    if good:
        return " ".join(words) + "."
    return rng.choice([" | ".join(words), "!! ".join(words).upper(), " ".join(w for w in words[:9] for _ in range(9))])


@pytest.fixture(scope="module")
def scored(spark):
    rng = random.Random(12)
    good = [rng.random() < 0.7 for _ in range(900)]
    texts = [made_up_text(rng, g) for g in good] + [None, "", " \n", "x" * 100_000, "| " * 50_000]
    # Two of the columns are named like a statistic and like the learned label.
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], DOCUMENTS)
    labels = spark.createDataFrame([(i, int(g), 0) for i, g in enumerate(good)] + [(5, None, 0), (None, 1, 1)], LABELS)
    return good, rule_quality.quality_report(docs, labels).orderBy("doc_id").collect()


def test_held_out_documents_are_told_apart(scored):
    good, rows = scored
    kept_back = [r for r in rows if r.held_out and r.doc_id < len(good)]
    assert len(kept_back) > 120
    assert sum(r.predicted == good[r.doc_id] for r in kept_back) >= 0.97 * len(kept_back)


def test_every_document_has_a_score(scored):
    good, rows = scored
    assert [r.doc_id for r in rows] == list(range(len(good) + 5))
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)


def test_compiled_rules_equal_their_plain_sum(spark):
    model = rule_quality.RuleModel(0.5, {
        frozenset([Limit("a", 1.0, True), Limit("b", 2.0, False)]): 1.5, frozenset([Limit("a", 2.0, False)]): -4.0})
    rows = [(a / 2, b / 2) for a in range(7) for b in range(7)]
    for r in spark.createDataFrame(rows, "a double, b double").select("a", "b", model.score().alias("score")).collect():
        odds = 0.5 + 1.5 * (r.a > 1 and r.b <= 2) - 4 * (r.a <= 2)
        assert r.score == pytest.approx(1 / (1 + math.exp(-odds)))


def test_limits_on_one_statistic_are_joined():
    path = [Limit("a", 5.0, False), Limit("a", 3.0, False), Limit("a", 1.0, True), Limit("a", 2.0, True), Limit("b", 1.0, True)]
    assert rule_quality.tightened(path) == {Limit("a", 3.0, False), Limit("a", 2.0, True), Limit("b", 1.0, True)}


def test_without_labels_of_both_kinds_all_score_alike(spark):
    docs = spark.createDataFrame([(i, "some text", 1, "x") for i in range(8)], DOCUMENTS)
    none = spark.createDataFrame([], LABELS)
    assert {r.score for r in rule_quality.quality_report(docs, none).collect()} == {0.5}
    bad = spark.createDataFrame([(i, 0, 0) for i in range(8)], LABELS)
    assert {r.predicted for r in rule_quality.quality_report(docs, bad).collect()} == {0}
    assert rule_quality.quality_report(docs.limit(0), none).count() == 0
