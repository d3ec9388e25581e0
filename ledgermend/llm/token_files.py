"""Tokenised corpora as files: ids in document order, packed in indexed blocks.

Documents are ranged by id over shards. Each row of the written Parquet files is a segment: the
ids of consecutive whole documents, packed by ``ledgermend.llm.packing``, with the documents' ids and
lengths, the byte where each block starts, and the segment's first token within its shard. Null
and empty texts consist of the end id alone.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgermend.llm.batches import prepare_workers
from ledgermend.llm.packing import pack, unpack
from ledgermend.llm.token_count import byte_characters

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_ID = 2
SEGMENT_TOKENS = 262_144


class Encoder:
    """Ids of byte-level BPE texts by the vocabulary of a JSON tokenizer file.

    The merges run in tiktoken, which gives the same ids as that file's own library in a fraction
    of the time.
    """

    def __init__(self, tokenizer: str):
        model = json.loads(tokenizer)
        data = {c: b for b, c in byte_characters().items()}
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        ranks = {bytes(map(data.__getitem__, token)): i for token, i in model["model"]["vocab"].items()
                 if token not in special}
        self.encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all")


@lru_cache(maxsize=2)
def encoder(tokenizer: str) -> Encoder:
    return Encoder(tokenizer)


SEGMENT = ("shard int, first_token long, doc_ids array<long>, lengths array<long>, block_starts array<int>, "
           "ids binary")


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Encode every whole text, add ``end_id``, and write all ids to ``path`` by ascending doc_id."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    prepare_workers(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    schema = to_arrow_schema(StructType.fromDDL(SEGMENT))
    end = np.array([end_id], np.uint32)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, shard, position = encoder(tokenizer), TaskContext.get().partitionId(), 0
        keys, parts, size = [], [], 0

        def segment() -> pa.RecordBatch:
            lengths = [len(ids) + 1 for ids in parts[::2]]
            data, starts = pack(np.concatenate(parts))
            row = [shard, position, keys, lengths, starts, data]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)

        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys.append(key)
                parts += [words.encode(text.as_py() or ""), end]
                size += len(parts[-2]) + 1
                if size >= SEGMENT_TOKENS:
                    yield segment()
                    position, keys, parts, size = position + size, [], [], 0
        if keys:
            yield segment()

    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text")))
    ordered.mapInArrow(encode, SEGMENT).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document, decoded from the files at ``path``."""
    prepare_workers(spark)
    segments = spark.read.parquet(path)
    lengths = segments.select("shard", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    starts, total = {}, 0
    for row in sorted(lengths.groupBy("shard").agg(F.sum("n").alias("n")).collect()):
        starts[row.shard], total = total, total + row.n

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, at, keys, sizes, blocks, data in zip(*(batch.column(i) for i in range(6))):
                sizes = np.array(sizes.as_py(), np.int64)
                ends = np.cumsum(sizes)
                ids = memoryview(unpack(data.as_py(), blocks.as_py()).astype("<u4").tobytes())
                sums = [zlib.crc32(ids[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.as_py(), pa.int64()), pa.array(starts[shard.as_py()] + at.as_py() + ends - sizes),
                     pa.array(sizes), pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return segments.select("shard", "first_token", "doc_ids", "lengths", "block_starts", "ids").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids_crc32 long")
