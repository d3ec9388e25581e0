"""Byte-level BPE encoding and decoding from a table of encoded words.

A word is an array of bytes, written as hexadecimal text. ``aggregate`` folds over it and in each
step joins the adjacent pair of lowest rank, found in a literal rank map. The distinct words of a
bounded sample of documents are encoded this way, once each, inside Spark's own expressions. Tasks
look words up in that table; the few that it lacks are merged by the same ranks where they occur, so
the sample only decides the speed. Decoding joins the byte pieces of the ids.

Null and empty texts have no tokens and decode to nothing.
"""

from __future__ import annotations

import base64
import json
import pickle
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, functions as F

from ledgermend.llm.batches import map_texts, prepare_workers

#: White space, letters and digits by their Unicode properties; Java's \s would only take ASCII.
SPACE = r"\x09-\x0D\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
SPLIT = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|"
         rf"[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Documents that the encoded words are taken from, about, and how many words are kept at most.
SAMPLE_DOCUMENTS = 4_000
ENCODED_WORDS = 50_000
#: Longer words, in characters, are merged each time they occur: few repeat, and they would fill the memory.
KEPT_LENGTH = 60
#: Words of more bytes are merged with a heap.
SEARCHED_BYTES = 50
NO_RANK = 1 << 31
#: Further words remembered by a Python worker; the memory starts afresh beyond it.
MEMORY = 200_000


def literal_map(entries: dict[str, int]) -> tuple[Column, int]:
    """A constant hash table: an array of small maps, since Spark searches a map from end to end."""
    slots = 1 << max(len(entries) // 2, 1).bit_length()
    table: list[dict[str, int]] = [{} for _ in range(slots)]
    for key, entry in entries.items():
        table[zlib.crc32(key.encode()) % slots][key] = entry
    return F.from_json(F.lit(json.dumps(table)), "array<map<string,int>>"), slots


def find(table: tuple[Column, int], key: Column) -> Column:
    entries, slots = table
    return F.try_element_at(F.get(entries, (F.crc32(key) % slots).cast("int")), key)


def read_ranks(path: str) -> dict[str, int]:
    """Hexadecimal bytes of each token to its rank, which is its id, from a tiktoken rank file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token).hex(): int(rank) for token, rank in map(bytes.split, file)}


def let(value: Column, use) -> Column:
    """``use`` of a value that is computed once; Spark would repeat a plain expression at each mention."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def merged(word: Column, ranks: tuple[Column, int]) -> Column:
    """The tokens, as hexadecimal bytes, of a word given as hexadecimal text."""
    def join(parts: Column, at: Column) -> Column:
        return F.concat(F.slice(parts, F.lit(1), at - 1), F.array(F.concat(F.get(parts, at - 1), F.get(parts, at))),
                        F.slice(parts, at + 2, F.size(parts)))

    def step(state: Column, _: Column) -> Column:
        parts = state["parts"]
        pairs = F.zip_with(F.slice(parts, F.lit(1), F.size(parts) - 1), F.slice(parts, F.lit(2), F.size(parts) - 1),
                           lambda left, right: F.concat(left, right))
        at = let(F.transform(pairs, lambda pair: find(ranks, pair)),
                 lambda found: F.coalesce(F.array_position(found, F.array_min(found)), F.lit(0)).cast("int"))
        return F.when(state["done"], state).otherwise(let(at, lambda at: F.struct(
            F.when(at > 0, join(parts, at)).otherwise(parts).alias("parts"), (at == 0).alias("done"))))

    def fold(letters: Column) -> Column:
        start = F.struct(letters.alias("parts"), F.lit(False).alias("done"))
        return F.aggregate(F.slice(letters, F.lit(2), F.size(letters)), start, step)["parts"]

    return let(F.regexp_extract_all(word, F.lit(".."), F.lit(0)), fold)


def encoded_words(docs: DataFrame, ranks: dict[str, int]) -> dict[str, bytes]:
    """The most frequent words of a sample of documents with their ids, unsigned 32-bit little-endian."""
    share = min(1.0, SAMPLE_DOCUMENTS / max(docs.count(), 1))
    drawn = docs.where(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 30)) < int(share * (1 << 30)))
    words = drawn.select(F.explode(F.regexp_extract_all(F.col("text").cast("string"), F.lit(SPLIT), F.lit(0))).alias(
        "word")).where(F.length("word") <= KEPT_LENGTH).groupBy("word").count().orderBy(F.desc("count"), "word").limit(ENCODED_WORDS)
    tokens = merged(F.lower(F.hex(F.encode("word", "UTF-8"))), literal_map(ranks))
    return {r.word: np.array([ranks[t] for t in r.tokens], "<u4").tobytes()
            for r in words.select("word", tokens.alias("tokens")).collect()}


def merged_by_search(word: bytes, rank_of: dict[bytes, int]) -> list[int]:
    """The ids of a short word: the lowest rank is looked for again after each merge."""
    pieces = [word[i:i + 1] for i in range(len(word))]
    found = [rank_of.get(a + b, NO_RANK) for a, b in zip(pieces, pieces[1:])]
    while found and (lowest := min(found)) != NO_RANK:
        i = found.index(lowest)
        pieces[i:i + 2] = [pieces[i] + pieces[i + 1]]
        del found[i]
        if i < len(found):
            found[i] = rank_of.get(pieces[i] + pieces[i + 1], NO_RANK)
        if i:
            found[i - 1] = rank_of.get(pieces[i - 1] + pieces[i], NO_RANK)
    return [rank_of[p] for p in pieces]


def merged_by_heap(word: bytes, rank_of: dict[bytes, int]) -> list[int]:
    """The ids of a long word: a heap gives the pair of lowest rank, and links between the pieces join it.

    Each byte takes little more time than in a short word.
    """
    pieces: list[bytes | None] = [word[i:i + 1] for i in range(len(word))]
    end = len(pieces)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    pairs = [(rank, i, 2) for i in range(end - 1) if (rank := rank_of.get(word[i:i + 2])) is not None]
    heapify(pairs)
    while pairs:
        _, i, size = heappop(pairs)
        left, j = pieces[i], after[i]
        # The pair is out of date if one of its pieces has been joined to another since.
        if left is None or j == end or len(left) + len(pieces[j]) != size:
            continue
        joined = left + pieces[j]
        pieces[i], pieces[j] = joined, None
        after[i] = k = after[j]
        if k < end:
            before[k] = i
            if (rank := rank_of.get(joined + pieces[k])) is not None:
                heappush(pairs, (rank, i, size + len(pieces[k])))
        if (h := before[i]) >= 0 and (rank := rank_of.get(pieces[h] + joined)) is not None:
            heappush(pairs, (rank, h, len(pieces[h]) + size))
    return [rank_of[p] for p in pieces if p is not None]


class Words(dict):
    """Ids of words: the encoded ones, and others merged on first use."""

    def __init__(self, known: dict[str, bytes], ranks: dict[str, int]):
        super().__init__(known)
        self.known, self.ranks = known, {bytes.fromhex(t): rank for t, rank in ranks.items()}
        self.pieces = {rank: piece for piece, rank in self.ranks.items()}
        self.split = regex.compile(SPLIT.replace(SPACE, r"\p{White_Space}")).findall

    def __missing__(self, word: str) -> bytes:
        data = word.encode()
        merged = merged_by_search if len(data) <= SEARCHED_BYTES else merged_by_heap
        ids = np.array(merged(data, self.ranks), "<u4").tobytes()
        if len(word) <= KEPT_LENGTH:
            if len(self) > len(self.known) + MEMORY:
                self.clear()
                self.update(self.known)
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def worker_words(name: str) -> list[Words]:
    """A place that keeps the words of one encoding between the tasks of a Python worker."""
    return []


def encode(docs: DataFrame, ranks_path: str, keep: list[str] | None = None, decoded: bool = False) -> DataFrame:
    """``keep`` columns (``doc_id``) and ``ids``: each whole text's token ids, unsigned 32-bit little-endian.

    With ``decoded``, a column of that name holds the bytes that the ids stand for, so that one worker
    does both.
    """
    ranks = read_ranks(ranks_path)
    # Tasks get one block of bytes, which a worker reads when it sees it first.
    packed, name = pickle.dumps((encoded_words(docs, ranks), ranks)), uuid.uuid4().hex

    def compute(texts: list[str]) -> Iterator[tuple]:
        place = worker_words(name)
        if not place:
            place.append(Words(*pickle.loads(packed)))
        for text in texts:
            ids = place[0].encode(text)
            yield (ids, place[0].decode(ids)) if decoded else (ids,)

    return map_texts(docs, "text", "ids binary, decoded binary" if decoded else "ids binary", compute, keep or ["doc_id"])


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The same rows with the bytes that ``ids`` stand for in a further column ``decoded``."""
    prepare_workers(encoded.sparkSession)
    pieces = {rank: bytes.fromhex(t) for t, rank in read_ranks(ranks_path).items()}
    columns = [c for c in encoded.columns if c != "decoded"]
    at = columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [b"".join(map(pieces.__getitem__, np.frombuffer(x.as_py(), "<u4").tolist())) for x in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[*columns, "decoded"])

    rows = encoded.select(*columns)
    return rows.mapInArrow(run, rows.withColumn("decoded", F.lit(b"")).schema)


def round_trip_report(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document the number of tokens and the digests of its ids and of the decoded bytes."""
    return encode(docs, ranks_path, decoded=True).select(
        "doc_id", F.expr("length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
