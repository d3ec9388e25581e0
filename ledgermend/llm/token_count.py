"""Token counts by byte-pair merging, without producing the tokens.

A word starts as one symbol per byte, the last one marked as word end. A heap gives the adjacent
pair of lowest rank, a linked list joins it, and the count is the number of symbols less the
number of merges. Counts of words are remembered, since few words make up most of a text.

Null and empty texts have no tokens. Special strings inside a text count as one token each.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache
from heapq import heapify, heappop, heappush

import regex
from pyspark.sql import DataFrame

from ledgermend.llm.batches import map_texts

#: Remembered words per Python worker; the memory starts afresh beyond it.
MEMORY = 400_000
MAX_TOKENS = 2048
BITS = 20


def merged_length(symbols: list[int], merges: dict[int, int]) -> int:
    """How many symbols remain when pairs are merged by rank, leftmost first among equals.

    ``merges`` maps ``left << BITS | right`` to ``rank << BITS | merged symbol``.
    """
    last = len(symbols) - 1
    after = list(range(1, last + 2))
    before = list(range(-1, last))
    heap = []
    for i in range(last):
        merge = merges.get(symbols[i] << BITS | symbols[i + 1])
        if merge is not None:
            heap.append((merge, i))
    heapify(heap)
    symbols, remaining = list(symbols), last + 1
    while heap:
        merge, i = heappop(heap)
        j = after[i]
        if symbols[i] < 0 or j > last or merges.get(symbols[i] << BITS | symbols[j]) != merge:
            continue
        symbols[i], symbols[j] = merge & (1 << BITS) - 1, -1
        after[i] = k = after[j]
        remaining -= 1
        if k <= last:
            before[k] = i
            merge = merges.get(symbols[i] << BITS | symbols[k])
            if merge is not None:
                heappush(heap, (merge, i))
        h = before[i]
        if h >= 0:
            merge = merges.get(symbols[h] << BITS | symbols[i])
            if merge is not None:
                heappush(heap, (merge, h))
    return remaining


def byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordCounter(dict):
    """Tokens of a white-space-free piece of text, looked up or counted on first use."""

    def __init__(self, tokenizer: str):
        model = json.loads(tokenizer)
        vocabulary, suffix = model["model"]["vocab"], model["model"]["end_of_word_suffix"] or ""
        self.merges = {}
        for rank, merge in enumerate(model["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges[vocabulary[left] << BITS | vocabulary[right]] = rank << BITS | vocabulary[left + right]
        letters = byte_characters()
        self.inner = [vocabulary[letters[b]] for b in range(256)]
        self.final = [vocabulary[letters[b] + suffix] for b in range(256)]
        self.words: dict[str, int] = {}
        split = model["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.find_words = regex.compile(split.replace(r"\s", r"\p{White_Space}")).findall
        special = [re.escape(t["content"]) for t in model["added_tokens"]]
        self.special = re.compile("|".join(special) or r"(?!)")

    def __missing__(self, piece: str) -> int:
        if len(self) > MEMORY:
            self.clear()
        # Letters are lowered one by one, so a sigma never takes its word-final form.
        lowered = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
        total = 0
        for word in self.find_words(lowered):
            count = self.words.get(word)
            if count is None:
                if len(self.words) > MEMORY:
                    self.words.clear()
                data = word.encode()
                count = merged_length([*map(self.inner.__getitem__, data[:-1]), self.final[data[-1]]], self.merges)
                self.words[word] = count
            total += count
        self[piece] = total
        return total

    def count(self, text: str) -> int:
        if "<" in text and (found := self.special.findall(text)):
            return len(found) + sum(self.count(part) for part in self.special.split(text) if part)
        return sum(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def word_counter(tokenizer: str) -> WordCounter:
    return WordCounter(tokenizer)


def token_counts(docs: DataFrame, tokenizer_path: str, max_tokens: int = MAX_TOKENS,
                 keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (``doc_id``) with n_bytes, n_tokens and over_limit of each whole text.

    ``tokenizer_path`` is a JSON tokenizer file with lower-cased words and word-end symbols. The
    driver reads it, and Spark sends it to the executors.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()

    def compute(texts: list[str]) -> list[tuple]:
        counter = word_counter(tokenizer)
        counts = [counter.count(t) for t in texts]
        return [(len(t.encode()), n, n > max_tokens) for t, n in zip(texts, counts)]

    return map_texts(docs, "text", "n_bytes long, n_tokens long, over_limit boolean", compute, keep or ["doc_id"])
