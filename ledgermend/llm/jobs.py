"""Corpus jobs over a folder of tables: each takes (spark, data_dir) and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgermend.session import fresh_dir
from ledgermend.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in every document."""
    from ledgermend.llm.pii import span_report

    return span_report(read_table(spark, data_dir, "documents"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text of every web page."""
    from ledgermend.llm.html_text import page_texts

    return page_texts(read_table(spark, data_dir, "pages"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document and decide whether it is good enough to train on."""
    from ledgermend.llm.quality import judge

    return judge(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources of all documents to their target weights."""
    from ledgermend.llm.mixing import mix_report

    return mix_report(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five best matches of every fiftieth embedding among all others."""
    from ledgermend.llm.top_k import quantised, top_matches

    vectors = quantised(read_table(spark, data_dir, "embeddings"))
    return top_matches(vectors, vectors.where("vec_id % 50 = 0"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document."""
    from ledgermend.llm.language import language_report

    return language_report(read_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of every document and mark those over the model's limit."""
    from ledgermend.llm.token_count import token_counts

    return token_counts(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def token_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token ids and list each document's place, read back from the files."""
    from ledgermend.llm.token_files import read_documents, write_tokens

    path = fresh_dir(spark, "tokens")
    write_tokens(read_table(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_documents(spark, path)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that near-duplicates connect."""
    from ledgermend.llm.near_duplicates import near_duplicates

    return near_duplicates(read_table(spark, data_dir, "documents"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to token ids and decode them again."""
    from ledgermend.llm.byte_pairs import round_trip_report

    return round_trip_report(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def filter_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show what five filters keep, remove and lose per language, in every order they could run in."""
    from ledgermend.llm.filter_audit import filter_interactions

    return filter_interactions(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with rules learned from labelled ones."""
    from ledgermend.llm.rule_quality import quality_report

    return quality_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all documents for every benchmark item."""
    from ledgermend.llm.lexical_search import ranked_documents

    return ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
