"""Prepare a training corpus: filter, de-duplicate, redact, mix and tokenise documents.

Every stage takes (spark, docs, data_dir) and returns a table; ``run`` writes each result to the
cluster's shared folder and hands what it reads back to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermend.llm.byte_pairs import encode
from ledgermend.llm.components import stored
from ledgermend.llm.jobs import tokenizer_file
from ledgermend.llm.mixing import mixed
from ledgermend.llm.near_duplicates import keep_first
from ledgermend.llm.pii import redact
from ledgermend.llm.quality import keep_good
from ledgermend.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that fail the quality rules."""
    return keep_good(docs, read_table(spark, data_dir, "labels"))


def deduplication(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that near-duplicates connect."""
    return keep_first(docs)


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return redact(docs)


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of words."""
    return mixed(docs)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts and decode the ids; a document that the mix repeats has one row for each time."""
    return encode(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"), ["doc_id", "source"], decoded=True)


STAGES = [("quality", quality), ("near-duplicates", deduplication), ("personal data", personal_data),
          ("mixing", mixing), ("tokens", tokens)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus-" + name.replace(" ", "-"))
    return docs
