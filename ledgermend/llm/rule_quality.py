"""Quality scores from a sparse ensemble of rules over text statistics.

A forest of shallow trees is fitted on labelled documents. Each path from a root to a node is a rule:
a conjunction of limits on statistics, such as "many capitals and short lines". A logistic regression
with a lasso penalty gives most rules no weight. The rules that are left become one Spark column
expression, so scoring needs neither the trees nor Python.

Labels are learned from a bounded number of documents, those of smallest id hash. A null text counts
as an empty one, and empty texts get a score like any other. A document with several labels counts as
good if any says so. Where labels of only one
kind are known, every document gets about their share of good ones, and 0.5 without any labels.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log
from operator import add, and_, eq
from string import ascii_uppercase, digits, punctuation

from pyspark.ml.classification import LogisticRegression, RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, functions as F

from ledgermend.llm.batches import map_texts
from ledgermend.llm.components import stored

#: Labelled documents that the rules are learned from, at most.
LABELLED_DOCUMENTS = 50_000
TREES, DEPTH, SEED = 20, 3, 5
#: Weight of the lasso penalty. A larger one leaves fewer rules.
PENALTY = 0.002
MIN_SCORE = 0.3
#: Numbers of a text: words, characters a word, shares of words that are distinct, repeat the word before or
#: hold marks only, shares of capitals and digits in all characters, and symbols, stops and line ends a word.
STATISTICS = ("words", "word_length", "distinct_words", "stutter", "capitals", "digits", "symbols", "stops", "bare_marks",
              "lines")
CAPITALS, DIGITS, STOPS = ascii_uppercase.encode(), digits.encode(), b".,;:"
MARKS = bytes(set(punctuation.encode()) - set(STOPS + b"'-"))


def count_of(data: bytes, kind: bytes) -> int:
    return len(data) - len(data.translate(None, kind))


def statistics(text: str) -> tuple[float, ...]:
    """The values of ``STATISTICS``: numbers that do not depend on a text's language."""
    data = text.encode()
    words = data.split()
    size, chars, marks = max(len(words), 1), max(len(text), 1), count_of(data, MARKS)
    return (float(len(words)), len(text) / size, len(set(words)) / size, sum(map(eq, words, words[1:])) / size,
            count_of(data, CAPITALS) / chars, count_of(data, DIGITS) / chars, marks / size,
            count_of(data, STOPS) / size, sum(not w.strip(MARKS) for w in words) / size if marks else 0.0,
            data.count(b"\n") / size)


@dataclass(frozen=True)
class Limit:
    """A statistic lies at most at a value, or above it."""

    statistic: str
    value: float
    above: bool

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value > self.value if self.above else value <= self.value


Rule = frozenset[Limit]


def holds(rule: Rule) -> Column:
    return reduce(and_, [limit.column() for limit in sorted(rule, key=lambda x: (x.statistic, x.value, x.above))])


def tightened(limits: list[Limit]) -> Rule:
    """The same conjunction with at most one limit from each side for a statistic."""
    tightest: dict[tuple[str, bool], Limit] = {}
    for limit in limits:
        known = tightest.get((limit.statistic, limit.above))
        if known is None or (limit.value > known.value) == limit.above:
            tightest[limit.statistic, limit.above] = limit
    return frozenset(tightest.values())


def tree_rules(forest: RandomForestClassificationModel, names: list[str]) -> list[Rule]:
    """The conjunction on the path to each node of each tree, once each and in a fixed order."""
    found: dict[Rule, None] = {}

    def walk(node, path: list[Limit]) -> None:
        if path:
            found.setdefault(tightened(path))
        if node.numDescendants():
            split = node.split()
            name, value = names[split.featureIndex()], float(split.threshold())
            walk(node.leftChild(), [*path, Limit(name, value, False)])
            walk(node.rightChild(), [*path, Limit(name, value, True)])

    for tree in forest.trees:
        walk(tree._call_java("rootNode"), [])
    return list(found)


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules whose sum is the log odds of a good document."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """The probability of a good document, as an expression over columns of statistics."""
        odds = reduce(add, [F.when(holds(rule), F.lit(weight)).otherwise(F.lit(0.0)) for rule, weight in self.weights.items()],
                      F.lit(self.intercept))
        return 1 / (1 + F.exp(-odds))


def fit_rules(labelled: DataFrame, names: list[str]) -> RuleModel:
    """Learn from rows with the named statistics and a ``label`` of 0 or 1."""
    total, good = labelled.agg(F.count("*"), F.sum("label")).first()
    if not total or good in (0, total):
        # Nothing to tell apart: the share of good ones, with one more of each kind to keep it off 0 and 1.
        return RuleModel(log(((good or 0) + 1) / (total - (good or 0) + 1)), {})
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(labelled)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED, minInstancesPerNode=5,
                                    featureSubsetStrategy="onethird").fit(rows)
    rules = tree_rules(forest, names)
    if not rules:
        return RuleModel(log(good / (total - good)), {})
    # The rows are few, so each of the many steps of the regression is one small task.
    kept = labelled.coalesce(1).select("label", F.array(*[holds(rule).cast("double") for rule in rules]).alias("rules"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=60, tol=1e-4, standardization=False).fit(
        kept.select("label", array_to_vector("rules").alias("features")))
    return RuleModel(lasso.intercept, {rule: float(w) for rule, w in zip(rules, lasso.coefficients) if w})


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a fifth of them, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Each document's ``score`` and prediction; those ``held_out`` were not learned from."""
    measured = stored(map_texts(docs, "text", ", ".join(f"{name} double" for name in STATISTICS),
                                lambda texts: map(statistics, texts), ["doc_id"]), "statistics")
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).groupBy(
        "doc_id").agg(F.max((F.col("quality") == 1).cast("double")).alias("label")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(LABELLED_DOCUMENTS)
    labelled = stored(measured.join(known, "doc_id").orderBy("doc_id"), "labelled")
    model = fit_rules(labelled, list(STATISTICS))
    return measured.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= MIN_SCORE).cast("int"))
