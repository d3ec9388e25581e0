"""How document filters overlap, and what each one removes in every order that they could run in.

Each document's failures form a mask with one bit for each filter. Per part of the corpus the masks
are counted and arranged in a decision diagram: a level for each filter, a branch for passing and one
for failing, and below them the documents that get there. Exchanging two neighbouring levels gives
the diagram of another order, and exchanges one after another reach all of them. In each order, the path on
which every filter passes tells what a filter gets to see, removes and leaves.

A null text counts as an empty one, and a null language as the part ''. Copies are documents whose
whole text equals that of a smaller ``doc_id``, or of an earlier row where a ``doc_id`` is repeated.
Documents without labels are neither good nor toxic, and one with several labels is each that any of
them says. An empty table has no parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from ledgermend.llm.batches import prepare_workers
from ledgermend.llm.components import stored

SPACES = r"[\x20\x09-\x0D]+"
#: The filters in their usual order. The last one is decided over the whole table.
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
SYMBOLS = "[#$%&*|]"
COUNTS = ("documents", "good", "toxic")

#: Documents of one diagram branch: how many there are, and how many of them are good and toxic.
Weight = tuple[int, int, int]


def text_failures(text: Column) -> Column:
    """Bits of the filters that look at one text alone: short, repetitive, shouting, symbols."""
    words = F.filter(F.split(text, SPACES), lambda w: w != "")

    def failures(words: Column) -> list[Column]:
        return [F.size(words) < MIN_WORDS,
                100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
                100 * F.regexp_count(text, F.lit("[A-Z]")) > MAX_CAPITALS_PERCENT * F.length(text),
                text.rlike(SYMBOLS)]

    # The array is built once and looked at by all of them.
    return F.get(F.transform(F.array(words), lambda w: sum(
        failed.cast("int") * (1 << i) for i, failed in enumerate(failures(w)))), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good and toxic ones for each ``part`` and ``mask`` of failed filters that occurs.

    Copies are found without bringing them together: the first document of each text is one
    aggregate, all documents are another, and the difference is the copies.
    """
    marks = labels.where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").alias("__id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    looked_at = docs.select(F.col("doc_id").alias("__id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
                            text_failures(text).alias("mask"), F.unhex(F.sha2(text, 256)).alias("digest"))
    rows = stored(looked_at.join(marks, "__id", "left").fillna(0, ["good", "toxic"]), "failures")
    firsts = rows.groupBy("digest").agg(F.min("__id").alias("__id"), F.min_by(
        F.struct("part", "mask", "good", "toxic"), "__id").alias("first")).select("first.*")

    def counted(frame: DataFrame, sign: int, mask: Column) -> DataFrame:
        return frame.groupBy("part", mask.alias("mask")).agg(
            *[(sign * total).alias(c) for c, total in zip(COUNTS, (F.count("*"), F.sum("good"), F.sum("toxic")))])

    copied = F.col("mask") + (1 << FILTERS.index("E"))
    first_counts = stored(counted(firsts, 1, F.col("mask")), "first-texts")
    return counted(rows, 1, copied).union(first_counts).union(
        first_counts.select("part", copied, *[-F.col(c) for c in COUNTS])).groupBy("part", "mask").agg(
        *[F.sum(c).alias(c) for c in COUNTS])


class Diagram:
    """A decision diagram over failure masks whose nodes know the weight of the documents below them.

    A node is a number. Equal branches are one node, so an exchange of levels works on each once.
    """

    def __init__(self, levels: int, weights: dict[int, Weight]):
        self.nodes: list[tuple] = []
        self.weights: list[Weight] = []
        self.known: dict[tuple, int] = {}
        self.root = self.built(levels, 0, weights)

    def node(self, key: tuple, weight: Weight) -> int:
        if key not in self.known:
            self.known[key] = len(self.nodes)
            self.nodes.append(key)
            self.weights.append(weight)
        return self.known[key]

    def branch(self, passing: int, failing: int) -> int:
        both = tuple(map(sum, zip(self.weights[passing], self.weights[failing])))
        return self.node((passing, failing), both)

    def built(self, levels: int, mask: int, weights: dict[int, Weight], level: int = 0) -> int:
        if level == levels:
            weight = weights.get(mask, (0, 0, 0))
            return self.node(("end", weight), weight)
        return self.branch(self.built(levels, mask, weights, level + 1),
                           self.built(levels, mask | 1 << level, weights, level + 1))

    def exchange(self, level: int) -> None:
        """Let the filters of ``level`` and the next one change places."""
        done: dict[tuple[int, int], int] = {}

        def changed(node: int, above: int) -> int:
            if (node, above) not in done:
                passing, failing = self.nodes[node]
                if above:
                    done[node, above] = self.branch(changed(passing, above - 1), changed(failing, above - 1))
                else:
                    (both, second), (first, neither) = self.nodes[passing], self.nodes[failing]
                    done[node, above] = self.branch(self.branch(both, first), self.branch(second, neither))
            return done[node, above]

        self.root = changed(self.root, level)

    def steps(self, levels: int) -> Iterator[tuple[Weight, Weight]]:
        """What each level removes and what it leaves, on the path where every filter passes."""
        node = self.root
        for _ in range(levels):
            node, failing = self.nodes[node]
            yield self.weights[failing], self.weights[node]


def exchanges(size: int) -> list[int]:
    """Places to exchange with their neighbours, one after another, that lead through all orders of ``size`` things.

    The last thing wanders from end to end; each time it stands at one, the others take one step.
    """
    if size < 2:
        return []
    down, places = list(range(size - 2, -1, -1)), []
    for i, place in enumerate([*exchanges(size - 1), None]):
        places += down if i % 2 == 0 else down[::-1]
        if place is not None:
            places.append(place + (i % 2 == 0))
    return places


def order_steps(weights: dict[int, Weight], filters: str = FILTERS) -> list[dict]:
    """A row for each order of the filters and each of its steps, from the counts of failure masks."""
    levels, order, rows = len(filters), list(filters), []
    diagram = Diagram(levels, weights)
    failing = {f: sum(w[0] for mask, w in weights.items() if mask >> i & 1) for i, f in enumerate(filters)}
    only = {f: weights.get(1 << i, (0,))[0] for i, f in enumerate(filters)}
    for place in [None, *exchanges(levels)]:
        if place is not None:
            diagram.exchange(place)
            order[place:place + 2] = order[place + 1], order[place]
        for step, (name, (removed, kept)) in enumerate(zip(order, diagram.steps(levels)), 1):
            rows.append({"filter_order": "".join(order), "step": step, "kept": kept[0], "removed": removed[0],
                         "redundant": failing[name] - removed[0], "unique_fails": only[name],
                         "good_lost": removed[1], "toxic_lost": removed[2]})
    shares = dict.fromkeys(filters, 0)
    for row in rows:
        shares[row["filter_order"][row["step"] - 1]] += row["removed"]
    return [row | {"shapley": shares[row["filter_order"][row["step"] - 1]]} for row in rows]


STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter keeps and removes per part, in every order and at every step.

    Each part brings one row for each mask that occurs, 32 at most, to its diagram.
    """
    prepare_workers(docs.sparkSession)

    def audit(counts: pd.DataFrame) -> pd.DataFrame:
        weights = {int(row.mask): (int(row.documents), int(row.good), int(row.toxic)) for row in counts.itertuples()}
        return pd.DataFrame(order_steps(weights)).assign(part=counts["part"].iloc[0])[[c.split()[0] for c in STEPS.split(", ")]]

    return failure_counts(docs, labels).groupBy("part").applyInPandas(audit, STEPS)
