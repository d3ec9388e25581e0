"""Every corpus operator on empty tables and on columns named like its own; the pipeline on small rows made up here."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from ledgermend.llm import byte_pairs, html_text, language, mixing, near_duplicates, pii, quality, token_count, token_files
from ledgermend.session import fresh_dir

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
#: Names that operators give to their own columns.
CLASHING = ["n_tokens", "ids", "decoded", "score", "kept", "spans", "size", "taken", "target", "component_id", "n_shingles",
            "lang_pred", "held_out", "part", "block", "a", "b", "start", "n_words"]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archived(docs):
    path = fresh_dir(docs.sparkSession, "odd-tokens")
    token_files.write_tokens(docs, path, tokenizer("byte_bpe_50k.json"))
    return token_files.read_documents(docs.sparkSession, path)


def judged(docs):
    return quality.judge(docs, docs.sparkSession.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int"))


OPERATORS = {
    "languages": language.language_report, "personal data": pii.span_report, "near-duplicates": near_duplicates.near_duplicates,
    "byte pairs": lambda docs: byte_pairs.round_trip_report(docs, tokenizer("byte_bpe_multi_50k.tiktoken")),
    "token counts": lambda docs: token_count.token_counts(docs, tokenizer("word_bpe_49k.json")), "quality": judged,
    "mix": mixing.mix_report, "token files": archived}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(6)
    words = [f"word{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(30)]
    texts += [texts[0], texts[1] + " more", None, "", "call +1 (212) 555-0100 " + " ".join(rng.choices(words, k=60)), "a b"]
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)], COLUMNS)


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_clashing_columns_and_empty_tables(docs, name):
    operator = OPERATORS[name]
    plain = sorted(map(str, operator(docs).collect()))
    clashing = docs.selectExpr("*", *[f"'x' AS {c}" for c in CLASHING])
    assert sorted(map(str, operator(clashing).collect())) == plain and len(plain) == docs.count()
    assert operator(clashing.limit(0)).count() == 0


def test_empty_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string, text string")
    assert html_text.page_texts(pages).count() == 0


def test_pipeline_on_small_rows(spark, docs, tmp_path):
    docs.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int")
    labels.coalesce(1).write.parquet(f"{tmp_path}/labels.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    texts = {r.doc_id: bytes(r.decoded).decode() for r in rows}
    # Copies, near copies and documents of too few words are gone, and the mix may leave out more.
    assert texts and texts.keys() <= {*range(30), 34}
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert all(text == kept[i] or i == 34 and "[PHONE]" in text for i, text in texts.items())
