"""Quality rules: fixed base rules, then likeness to trusted text by hashed n-gram ratios.

Words and word pairs of every document are hashed into counters, whose number grows with the text
so that rare n-grams do not blur into one another. One set of counters covers the whole corpus, the other a bounded number of trusted documents. A document's score is
the sum, over its n-grams, of the log ratio of the two smoothed frequencies, divided by the sum of
their weights: about 0 for text like the trusted one, clearly negative for lists of keywords,
shouting, symbol noise and looping words. Documents below ``MIN_SCORE`` go, as do those failing
the base rules.

Smoothing pulls a ratio towards 0, the more so the fewer occurrences it rests on. An n-gram's weight
is the share of the ratio that smoothing leaves, so a text scores alike on small and large corpora.
Rare n-grams that trusted text lacks weigh next to nothing and are left out of the ratios sent to the
tasks. The others can't outgrow the trusted documents: there are at most as many as these hold, and
sqrt(t) / (PRIOR * LEAST_RATIO) more for t occurrences in them, however large the corpus is. The workers
of a machine map the files together.

A null text has no words and fails the base rules. Without trusted documents all ratios are 0,
so only the base rules decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import SparkFiles
from pyspark.sql import DataFrame, functions as F

from ledgermend.llm.batches import map_texts, prepare_workers, text_slices
from ledgermend.llm.components import stored
from ledgermend.llm.words import window_hashes, word_hashes
from ledgermend.session import fresh_dir

#: Counters of a small corpus. Larger ones have one for 64 to 128 bytes of text, or some 20 to 40 n-grams.
BUCKETS = 1 << 15
BUCKET_BYTES = 64
#: Counters are summed in parts of at most this many, 32 parts at least.
PART_BUCKETS = 1 << 20
#: N-grams that a task counts before it hands the counts on.
HELD_GRAMS = 1 << 22
#: Trusted documents that the target frequencies are fitted on, at most.
TRUSTED_DOCUMENTS = 50_000
#: Each counter is smoothed with this many occurrences for the square root of all trusted ones, 1 at least.
PRIOR = 0.04
#: Smallest log ratio that is sent to the tasks for an n-gram that trusted text lacks.
LEAST_RATIO = 0.001
#: Weight that each n-gram has besides its own, so that a text of unknown words scores near 0.
LEAST_WEIGHT = 0.1
MIN_SCORE = -0.16
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"


def bucket_count(text_bytes: int) -> int:
    """Counters for a corpus of this size, a power of two."""
    return max(BUCKETS, 1 << (max(text_bytes // BUCKET_BYTES, 1).bit_length() - 1))


def gram_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The counters, out of ``buckets``, of a text's words and word pairs."""
    shift = np.uint64(64 - buckets.bit_length() + 1)
    return np.concatenate([hashes >> shift, window_hashes(hashes, 2) >> shift]).astype(np.int64)


def repeated_words(hashes: np.ndarray) -> int:
    """Words inside a run of ``WINDOW`` words that the text holds twice or more."""
    windows = window_hashes(hashes, WINDOW)
    if not len(windows):
        return 0
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    edges = np.zeros(len(hashes) + 1, np.int64)
    again = np.zeros(len(windows), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    starts = np.flatnonzero(again)
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def duplicate_lines(text: str) -> int:
    """Lines holding a word that equal an earlier line."""
    if "\n" not in text:
        return 0
    seen, again = set(), 0
    for line in text.split("\n"):
        if line.strip(SPACES):
            again += line in seen
            seen.add(line)
    return again


def trusted_ids(labels: DataFrame, limit: int = TRUSTED_DOCUMENTS) -> list[int]:
    """Ids of documents labelled good and not toxic; beyond ``limit``, those of smallest hash."""
    good = labels.where((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0) & F.col("doc_id").isNotNull())
    return [r.doc_id for r in good.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit).collect()]


def weighted_ratios(corpus: np.ndarray, target: np.ndarray, all_corpus: int, all_target: int) -> np.ndarray:
    """Log ratio of trusted to corpus frequency and its weight, a row for each counter."""
    prior = max(PRIOR * all_target ** 0.5, 1)
    expected = corpus * (all_target / max(all_corpus, 1))
    return np.stack([np.log((target + prior) / (expected + prior)), expected / (expected + prior)], axis=1)


def squeezed(values: np.ndarray) -> bytes:
    """Small numbers compressed, with their low bytes first and the mostly empty high ones last."""
    return zstandard.compress(values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def unsqueezed(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def gram_counts(docs: DataFrame, trusted: list[int], buckets: int, part_buckets: int) -> DataFrame:
    """(part, corpus, target, counts): sums, and the corpus and target count of each of the part's counters."""
    wanted = np.sort(np.array(trusted, np.int64))

    def handed_on(held: list[np.ndarray]) -> pa.RecordBatch:
        # Twice the counter, plus one for occurrences in trusted text.
        keys, counts = np.unique(np.concatenate(held), return_counts=True)
        parts, starts = np.unique(keys // (2 * part_buckets), return_index=True)
        cuts = list(zip(starts, [*starts[1:], len(keys)]))
        return pa.RecordBatch.from_arrays(
            [pa.array(parts, pa.int32()),
             pa.array([squeezed(np.diff(keys[a:b], prepend=p * 2 * part_buckets)) for p, (a, b) in zip(parts, cuts)]),
             pa.array([squeezed(counts[a:b]) for a, b in cuts])], names=["part", "steps", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            known = np.isin(batch.column(0).fill_null(-1).to_numpy(zero_copy_only=False), wanted)
            for start, texts in text_slices(batch.column(1)):
                for i, text in enumerate(texts, start):
                    grams = 2 * gram_buckets(word_hashes(text.encode().split()), buckets)
                    held.append(grams)
                    if known[i]:
                        held.append(grams + 1)
                    size += len(grams)
                if size >= HELD_GRAMS:
                    yield handed_on(held)
                    held, size = [], 0
        if size:
            yield handed_on(held)

    def summed(part: int, totals: np.ndarray) -> pa.RecordBatch:
        corpus, target = totals.reshape(-1, 2).sum(axis=0).tolist()
        return pa.RecordBatch.from_pylist([{"part": part, "corpus": corpus, "target": target,
                                            "counts": totals.astype(np.float32).tobytes()}], schema)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, totals = None, None
        for batch in batches:
            for part, steps, counts in zip(*(column.to_pylist() for column in batch.columns)):
                if part != now:
                    if now is not None:
                        yield summed(now, totals)
                    now, totals = part, np.zeros(2 * part_buckets, np.int64)
                totals[np.cumsum(unsqueezed(steps))] += unsqueezed(counts)
        if now is not None:
            yield summed(now, totals)

    schema = pa.schema([("part", pa.int32()), ("corpus", pa.int64()), ("target", pa.int64()), ("counts", pa.binary())])
    counted = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        count, "part int, steps binary, counts binary")
    return counted.repartition("part").sortWithinPartitions("part").mapInArrow(
        add_up, "part int, corpus long, target long, counts binary")


class Ratios:
    """Log ratio and weight by counter, out of ``buckets``: both are 0 for those that ``keys`` lacks.

    ``keys`` are ascending and end with one that is no counter.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray, buckets: int):
        self.keys, self.values, self.buckets = keys, values.reshape(-1, 2), buckets

    def __len__(self) -> int:
        return self.buckets

    def __getitem__(self, wanted: np.ndarray) -> np.ndarray:
        wanted = wanted.astype(self.keys.dtype)
        at = np.searchsorted(self.keys, wanted)
        found = self.values[at]
        found[self.keys[at] != wanted] = 0
        return found


def key_type(buckets: int) -> str:
    return "<u4" if buckets < 1 << 32 else "<u8"


def telling(ratios: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The counters whose ratio can change a score; ``target`` counts their occurrences in trusted text."""
    return np.flatnonzero((target > 0) | (np.abs(ratios[:, 0]) >= LEAST_RATIO))


def log_ratios(docs: DataFrame, trusted: list[int]) -> tuple[str, int]:
    """Name of the files, sent to all machines, with the weighted ratios, and the number of counters.

    The counts behind them cover every document.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    buckets = bucket_count(docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0)
    part_buckets = min(PART_BUCKETS, buckets // 32)
    counts = stored(gram_counts(docs, trusted, buckets, part_buckets), "grams")
    corpus, target = (n or 0 for n in counts.agg(F.sum("corpus"), F.sum("target")).first())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                both = np.frombuffer(data.as_py(), np.float32).astype(float).reshape(-1, 2)
                ratios = weighted_ratios(both[:, 0], both[:, 1], corpus, target)
                kept = telling(ratios, both[:, 1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), pa.array([(kept + part * part_buckets).astype(key_type(buckets)).tobytes()]),
                     pa.array([ratios[kept].astype(np.float16).tobytes()])], names=["part", "keys", "ratios"])

    path = fresh_dir(spark, "ratios")
    paths = [spark._jvm.org.apache.hadoop.fs.Path(path + kind) for kind in (".keys", ".values")]
    files = [p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p, False) for p in paths]
    try:
        for row in counts.select("part", "counts").mapInArrow(
                compare, "part int, keys binary, ratios binary").orderBy("part").toLocalIterator():
            files[0].write(bytearray(row["keys"]))
            files[1].write(bytearray(row["ratios"]))
        files[0].write(bytearray(np.array([buckets], key_type(buckets)).tobytes()))
        files[1].write(bytearray(np.zeros(2, np.float16).tobytes()))
    finally:
        for file in files:
            file.close()
    for kind in (".keys", ".values"):
        spark.sparkContext.addFile(path + kind)
    return path.rsplit("/", 1)[-1], buckets


@lru_cache(maxsize=2)
def read_ratios(name: str, buckets: int) -> Ratios:
    keys = np.memmap(SparkFiles.get(name + ".keys"), key_type(buckets), "r")
    values = np.memmap(SparkFiles.get(name + ".values"), np.float16, "r")
    return Ratios(np.asarray(keys), np.asarray(values), buckets)


def likeness(buckets: np.ndarray, ratios: np.ndarray | Ratios) -> float:
    """Score of a text with these counters: 0 where it is like the trusted ones, or has no words."""
    # In ascending order, the search for each begins where the last one ended.
    ratio, weight = ratios[np.sort(buckets)].sum(axis=0, dtype=np.float64)
    return float(ratio / (weight + LEAST_WEIGHT * max(len(buckets), 1)))


def verdict(text: str, ratios: np.ndarray | Ratios) -> tuple:
    words = text.encode().split()
    hashes = word_hashes(words)
    repeated = repeated_words(hashes)
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
    score = likeness(gram_buckets(hashes, len(ratios)), ratios)
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            duplicate_lines(text), repeated, failed, score, not failed and score >= MIN_SCORE)


VERDICT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, score double, kept boolean")


def judge(docs: DataFrame, labels: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each document's measures, score and verdict beside its ``keep`` columns (``doc_id``)."""
    ratios = log_ratios(docs, trusted_ids(labels))
    return map_texts(docs, "text", VERDICT, lambda texts: [verdict(t, read_ratios(*ratios)) for t in texts], keep or ["doc_id"])


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("__row"))
    return judge(rows, labels, ["__row"]).where("kept").select("__row.*")
