"""The filter audit against running the filters one after another, on documents made up here."""

from __future__ import annotations

import random
import re
from itertools import permutations

from ledgermend.llm import filter_audit

LABELS = "doc_id long, quality int, toxic int"
NUMBERS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def made_up_rows():
    rng = random.Random(11)
    texts = [None, "", " \n", "Ä" * 40, "a|b", "A " * 250, "ab " * 250]
    for _ in range(150):
        size, kinds = rng.choice([20, 199, 200, 260]), rng.choice([60, 99, 100, 400])
        words = [f"w{i % kinds}" for i in range(size)]
        words[0] = rng.choice(["x", "#", "SHOUT" * 12, "é"])
        texts.append(rng.choice([" ", "\n", "\x0b "]).join(words))
    texts += rng.choices(texts, k=60)
    rng.shuffle(texts)
    docs = [(i, t, rng.choice(["en", "de", None])) for i, t in enumerate(texts)]
    return docs, [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, len(docs), 2)]


def failures(docs):
    first = {}
    for i, text, _ in docs:
        first.setdefault(text or "", i)
    for i, text, part in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                  "E": first[text] < i}
        yield i, part or "", {f for f, x in failed.items() if x}


def plain_audit(docs, labels):
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    all_rows, out = list(failures(docs)), {}
    for part in {p for _, p, _ in all_rows}:
        rows, shares = [(i, f) for i, p, f in all_rows if p == part], dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                shares[name] += len(gone)
                out[part, order, step] = [len(left), len(gone), sum(name in f for _, f in rows) - len(gone),
                                          sum(f == {name} for _, f in rows), len(good & set(gone)), len(toxic & set(gone))]
        for (p, order, step), values in out.items():
            if p == part:
                values.append(shares[order[step - 1]])
    return out


def test_every_order_equals_running_the_filters(spark):
    docs, labels = made_up_rows()
    # Extra columns named like those that the audit works with change nothing.
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, lang string, part string, mask int")
    found = filter_audit.filter_interactions(frame.repartition(5), spark.createDataFrame(labels, LABELS)).collect()
    assert len(found) == 3 * 120 * 5
    assert {(r.part, r.filter_order, r.step): [r[n] for n in NUMBERS] for r in found} == plain_audit(docs, labels)


def test_an_empty_table_has_no_parts_and_repeated_rows_are_copies(spark):
    docs = spark.createDataFrame([(1, "a b", "en")] * 3, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, None)], LABELS)
    assert filter_audit.filter_interactions(docs.limit(0), labels).count() == 0
    last = filter_audit.filter_interactions(docs, labels).where("filter_order = 'EABCD' and step < 3").orderBy("step").collect()
    assert [(r.removed, r.good_lost) for r in last] == [(2, 2), (1, 1)]


def test_exchanges_reach_every_order():
    for size, orders in ((1, 1), (2, 2), (3, 6), (5, 120), (6, 720)):
        order, seen = list(range(size)), {tuple(range(size))}
        for place in filter_audit.exchanges(size):
            order[place:place + 2] = order[place + 1], order[place]
            seen.add(tuple(order))
        assert len(seen) == orders == len(filter_audit.exchanges(size)) + 1
