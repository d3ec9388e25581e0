"""Language identification by the nearest of several centroids per language.

A text becomes a vector of its letter trigrams, hashed into ``BUCKETS`` and weighted by TF-IDF.
Document frequencies come from every labelled document; up to about ``SAMPLE`` documents of each
language are clustered into ``CENTROIDS`` unit vectors. A text takes the language of the centroid
with the highest cosine. It is marked as rejected, while still naming that language, where it is
farther from the centroid than nearly all of the centroid's own documents.

Texts that are null or hold no letter are ``und`` with score 0, as is everything when no document
carries a language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ledgermend.llm.batches import map_texts, prepare_workers, text_slices
from ledgermend.llm.words import MIX, scramble

BUCKETS = 1 << 13
CENTROIDS = 3
SAMPLE = 400
ROUNDS = 8
SLICE = 1 << 20
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    owners: np.ndarray
    radii: np.ndarray


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 where it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for start, end in ((0, 0xD800), (0xE000, 0x32400)):
        for i in range(start, end):
            c = chr(i)
            if c.isalpha():
                table[i] = ord(c.lower()[0])
    return table


def trigrams(text: str) -> np.ndarray:
    """Counts of the hashed letter trigrams, with word edges, of a whole text."""
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(text), SLICE):
        codes = np.frombuffer(text[max(at - 2, 0):at + SLICE].encode("utf-32-le", "replace"), np.uint32)
        codes = np.pad(letters()[codes].astype(np.uint64), (int(at == 0), int(at + SLICE >= len(text))))
        middle = codes[1:-1]
        grams = (codes[:-2] * MIX + middle) * MIX + codes[2:]
        counts += np.bincount((scramble(grams[middle > 0]) >> np.uint64(51)).astype(np.int64), minlength=BUCKETS)
    return counts


def weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit vectors of damped counts times inverse document frequency, along the last axis."""
    vectors = np.log1p(counts) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def document_frequencies(labelled: DataFrame) -> tuple[np.ndarray, int]:
    """In how many documents each trigram bucket occurs, over all rows, and the number of rows."""
    prepare_workers(labelled.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, rows = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for _, texts in text_slices(batch.column(0)):
                for text in texts:
                    totals += trigrams(text) > 0
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, BUCKETS)), pa.array(np.append(rows, totals))],
                                         names=["bucket", "documents"])

    totals = np.zeros(BUCKETS + 1, np.int64)
    for row in labelled.select("text").mapInArrow(count, "bucket long, documents long").groupBy("bucket").agg(
            F.sum("documents").alias("documents")).collect():
        totals[row.bucket + 1] = row.documents
    return totals[1:], int(totals[0])


def cluster(vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from well-separated first vectors: unit centroids, and each one's radius."""
    chosen = [int(np.argmax(vectors @ vectors.mean(axis=0)))]
    while len(chosen) < min(count, len(vectors)):
        chosen.append(int(np.argmin((vectors @ vectors[chosen].T).max(axis=1))))
    centroids = vectors[chosen]
    for _ in range(ROUNDS):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        centroids = np.stack([vectors[nearest == k].sum(axis=0) if (nearest == k).any() else centroids[k]
                              for k in range(len(centroids))])
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
    near = vectors @ centroids.T
    nearest = near.argmax(axis=1)
    return centroids, np.array([np.quantile(near[nearest == k, k], 0.01) if (nearest == k).any() else 1.0
                                for k in range(len(centroids))])


def fit(documents: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from the rows of ``documents`` (doc_id, text, lang) that have a language."""
    labelled = documents.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    frequencies, rows = document_frequencies(labelled)
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.ones(BUCKETS), np.zeros((0, BUCKETS)), np.zeros(0, int), np.zeros(0))
    idf = np.log((1 + rows) / (1 + frequencies)) + 0.1
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample / n))])
    turn = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    drawn = labelled.where(turn < shares[F.col("lang")])

    def sparse(texts: list[str]) -> list[tuple]:
        return [(np.flatnonzero(c), c[c > 0]) for c in map(trigrams, texts)]

    examples = map_texts(drawn, "text", "buckets array<int>, counts array<int>", sparse, ["doc_id", "lang"]).collect()
    languages, centroids, owners, radii = sorted(counts), [], [], []
    for i, lang in enumerate(languages):
        own = sorted((r for r in examples if r.lang == lang and r.buckets), key=lambda r: r.doc_id)
        if own:
            vectors = np.zeros((len(own), BUCKETS), np.float32)
            for vector, row in zip(vectors, own):
                vector[row.buckets] = row.counts
            found, reach = cluster(weighted(vectors, idf), CENTROIDS)
            centroids.append(found)
            radii.append(reach)
            owners += [i] * len(found)
    return LanguageModel(languages, idf, np.concatenate(centroids) if centroids else np.zeros((0, BUCKETS)),
                         np.array(owners, int), np.concatenate(radii) if radii else np.zeros(0))


def predict(documents: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (``doc_id``) with lang_pred, score and rejected for each whole text."""
    centroids = np.ascontiguousarray(model.centroids.T, np.float32)
    idf = model.idf.astype(np.float32)

    def nearest(text: str) -> tuple:
        counts = trigrams(text)
        used = np.flatnonzero(counts)
        if not len(used) or not centroids.size:
            return UNKNOWN, 0.0, True
        near = weighted(counts[used], idf[used]) @ centroids[used]
        best = int(near.argmax())
        return (model.languages[model.owners[best]], float(min(max(near[best], 0.0), 1.0)),
                bool(near[best] < model.radii[best]))

    return map_texts(documents, "text", "lang_pred string, score double, rejected boolean",
                     lambda texts: [nearest(t) for t in texts], keep or ["doc_id"])


def is_held_out(doc_id: Column) -> Column:
    """The fixed quarter of documents that a model is tested on."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def language_report(documents: DataFrame) -> DataFrame:
    """Predict every document's language with a model that has not seen the held-out quarter."""
    held_out = is_held_out(F.col("doc_id"))
    return predict(documents, fit(documents.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
