"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from ledgermend.llm import byte_pairs, html_text, language, mixing, near_duplicates, packing, pii, quality
from ledgermend.llm import token_count, token_files, top_k
from ledgermend.session import fresh_dir

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [None, "", " ", "\n\n", "a", "a  b \n\n c\n", "It's 3 o'clock, they'll  say: NO!!", "été Ünïcode 日本語 ١٢٣ 😀😀",
       "x<|endoftext|>y <|startoftext|>", "a b​c\x1cd\te", "Σίσυφος ΣΑΣ", "word " * 3000, "z" * 5000, "a b c d e"]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, texts, **columns):
    rows = [(i, t, columns.get("lang", [None] * len(texts))[i], columns.get("source", ["s"] * len(texts))[i], 0)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, ODD)


def test_top_matches_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.normal(size=8).tolist() for i in range(300)}
    vectors |= {300 + i: vectors[7] for i in range(20)}
    rows = list(vectors.items()) + [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [float("inf")] * 8)]
    stored = top_k.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = top_k.top_matches(stored, stored.where("vec_id % 50 = 0")).collect()
    exact = {i: np.floor(256 * np.float32(v).astype(float)).astype(int) for i, v in vectors.items()}
    expected = {(q, rank, -score, i) for q in exact if q % 50 == 0 for rank, (score, i) in enumerate(
        sorted((-int(exact[q] @ exact[i]), i) for i in exact if i != q)[:5], 1)}
    assert {(r.query_id, r["rank"], r.score, r.vec_id) for r in found} == expected
    assert top_k.top_matches(stored.limit(0), stored.limit(0)).count() == 0
    asked = stored.where("vec_id % 50 = 0")
    again = top_k.top_matches(stored, asked.union(asked)).collect()
    assert {(r.query_id, r["rank"], r.score, r.vec_id) for r in again} == expected and len(again) == len(expected)


def test_languages_of_held_out_texts(spark, odd):
    words = {"en": "the of and water house there with".split(), "de": "der und nicht schön über das haus".split()}
    rng = random.Random(2)
    langs = [rng.choice(["en", "de"]) for _ in range(240)]
    texts = [" ".join(rng.choices(words[x], k=12)) for x in langs]
    found = language.language_report(documents(spark, texts, lang=langs)).where("held_out").collect()
    assert len(found) > 30 and all(r.lang_pred == langs[r.doc_id] and 0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in language.language_report(odd).collect()} == {"und"}


def test_personal_data(spark):
    text = "Mail a.b@c-d.org, host 10.0.0.256 or 10.0.0.1; card 4111 1111 1111 1111, call +1 (212) 555-0100 now"
    found = [(s.kind, text[s.start:s.end]) for s in pii.find_spans(text)]
    assert found == [("email", "a.b@c-d.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+1 (212) 555-0100")]
    # Made-up account and phone numbers that only a checksum or a nearby word confirms.
    assert [s.kind for s in pii.find_spans("IBAN GB82 WEST 1234 5698 7654 32")] == ["iban"]
    assert not pii.find_spans("IBAN GB83 WEST 1234 5698 7654 32") and not pii.find_spans("order 212-555-0100")
    assert [s.kind for s in pii.find_spans("phone 212-555-0100")] == ["phone"]
    rows = documents(spark, [None, "", text])
    assert [r.text for r in pii.redact(rows).orderBy("doc_id").collect()] == [
        None, "", "Mail [EMAIL], host 10.0.0.256 or [IP]; card [CARD], call [PHONE] now"]
    assert [r.n_email for r in pii.span_report(rows).orderBy("doc_id").collect()] == [0, 0, 1]


def test_emails_equal_the_plain_pattern():
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices("ab.@- ", k=14))
        assert pii.emails(text) == [m.span() for m in plain.finditer(text)]


def test_strict_spans_equal_their_plain_patterns():
    patterns = {"ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
                "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def holds(kind, found):
        digits = re.sub("[^0-9]", "", found)
        if kind == "ip":
            return all(int(p) <= 255 for p in found.split("."))
        if kind == "phone":
            return 8 <= len(digits) <= 15
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0

    rng = random.Random(8)
    for letters, weights in (("0129.", None), ("0123456789 -", [4] * 10 + [1, 1]), ("+05 ()-.", [1, 9, 9, 1, 1, 1, 1, 1])):
        for _ in range(4000):
            text = "".join(rng.choices(letters, weights, k=rng.randrange(8, 40)))
            for kind, pattern in patterns.items():
                expected = [m.span() for m in re.finditer(pattern, text) if holds(kind, m[0])]
                assert [(s.start, s.end) for s in pii.find_spans(text) if s.kind == kind and s.strict] == expected, text


def test_long_runs_of_personal_data():
    assert [s.kind for s in pii.find_spans("0" * 50_000 + ".1.2.3")] == ["ip"]
    # Made-up numbers.
    assert len(pii.find_spans("phone 212-555-0100, " * 40_000)) == 40_000


def test_page_text(spark):
    page = ("<html><body><nav><ul><li><a href=x>Home</a></ul></nav><div class='cookie-notice'>We use cookies</div>"
            "<article><h1>A &amp; B</h1><p>First,  long\n paragraph, with <b>bold<br>words</b>.<p>Second one.</article>"
            "<div id=comments><p>Nice, very nice, thanks</p></div><aside>More</aside><footer>c</footer></body></html>")
    rows = spark.createDataFrame([(1, "u", page), (2, "u", None), (3, "u", "<p>"), (4, "u", "plain &lt;text")],
                                 "page_id long, url string, html string")
    assert {r.page_id: r.text for r in html_text.page_texts(rows).collect()} == {
        1: "A & B\nFirst, long paragraph, with bold words.\nSecond one.", 2: "", 3: "", 4: "plain <text"}


def test_page_text_keeps_short_sections():
    long = "<p>" + "Some long text, with commas, in it. " * 12 + "</p>"
    page = (f"<body><ul><li><a href=x>Home</a></ul><div><section><div>{long * 10}</div><p>Note.</p></section>"
            "<section><p>A short section.</p></section></div></body>")
    lines = html_text.main_text(page).split("\n")
    assert len(lines) == 12 and lines[10:] == ["Note.", "A short section."]


def test_page_text_keeps_sections_named_after_their_headings():
    page = ("<body><article><h1>Title</h1><p>Text, more text.</p><section id=related-work><h2 id=search-results>Found</h2>"
            "<p>Others.</p></section><h2 id=response-time>Time</h2><ul><li><a href=a>Source one</a><li><a href=b>Two</a></ul>"
            "<div class='box share-buttons'>Share this</div><ul class=menu><li><a href=c>Home</a></ul></article></body>")
    expected = ["Title", "Text, more text.", "Found", "Others.", "Time", "Source one", "Two"]
    assert html_text.main_text(page).split("\n") == expected


@pytest.mark.parametrize("left_out", [
    "<article class=comment><p>Nice, very nice.</p></article>",
    "<div class=reader-comments><p>Nice, very nice.</p></div>", "<div class=comment id=comment-12><p>Nice, very nice.</p></div>",
    "<div class=ad-banner><p>Buy now, buy more.</p></div>", "<div class='box cookie-bar'><p>We use cookies.</p></div>"])
def test_page_text_leaves_out_comments_adverts_and_notices(left_out):
    article = "<h1>Title</h1><p>Text, more text, and more.</p>"
    for page in (f"<body><article>{article}{left_out}</article></body>", f"<body><article>{article}</article>{left_out}</body>"):
        assert html_text.main_text(page) == "Title\nText, more text, and more."


def test_page_text_keeps_sections_rich_in_links():
    text, sources = "Some long text, with commas, in it. " * 9, "<li>Made-up paper, <a href=a>its whole title</a>" * 3
    page = f"<body><ul><li><a href=x>Home</a></ul><div><section><p>{text}</p></section><section><ol>{sources}</ol></section></div>"
    assert html_text.main_text(page).split("\n") == [text.strip()] + ["Made-up paper, its whole title"] * 3


def test_page_text_of_deeply_nested_elements():
    page = "<article>" + "<div><p>a</x>" * 50_000 + "<p>The end"
    assert html_text.main_text(page).count("\n") == 50_000


def near_copies(rng):
    base = [[rng.choice("abcdefghijklmnopqrstuvwxyz") + str(rng.randrange(40)) for _ in range(80)] for _ in range(12)]
    texts = [" ".join(b) for b in base]
    for b in base[:6]:
        for changes in (0, 1, 2, 3, 5):
            words = list(b)
            for _ in range(changes):
                words[rng.randrange(len(words))] = "new"
            texts.append(" ".join(words).upper())
    return texts + ["a b", "A  B", "a", None, "", "same passage of text here " * 9]


@pytest.mark.parametrize("block_rows", [512, 4])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", block_rows)
    texts = near_copies(random.Random(4))
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for t in texts]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = near_duplicates.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_byte_pairs_round_trip(spark, odd):
    import tiktoken

    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    ranks = {bytes.fromhex(t): i for t, i in byte_pairs.read_ranks(path).items()}
    plain = tiktoken.Encoding("plain", pat_str=token_files.SPLIT, mergeable_ranks=ranks, special_tokens={})
    for row in byte_pairs.round_trip_report(odd, path).collect():
        text = ODD[row.doc_id] or ""
        ids = np.array(plain.encode_ordinary(text), "<u4")
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_long_words_equal_the_library():
    import tiktoken

    path, rng = tokenizer("byte_bpe_multi_50k.tiktoken"), random.Random(9)
    ranks = byte_pairs.read_ranks(path)
    words = byte_pairs.Words({}, ranks)
    plain = tiktoken.Encoding("plain", pat_str=token_files.SPLIT, mergeable_ranks=words.ranks, special_tokens={})
    for letters in ("ab", "etaoinshr", "日本語中文字"):
        for size in (2, 30, 20_000):
            text = "".join(rng.choices(letters, k=size))
            assert np.frombuffer(words.encode(text), "<u4").tolist() == plain.encode_ordinary(text)
    assert words.decode(words.encode("x" * 200_000)) == b"x" * 200_000


def test_stored_ids_decode(spark, odd):
    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    rows = byte_pairs.decode(byte_pairs.encode(odd, path), path).collect()
    assert all(bytes(r.decoded) == (ODD[r.doc_id] or "").encode() for r in rows) and len(rows) == len(ODD)


def test_last_stage_decodes_its_ids(spark, odd):
    rows = corpus_pipeline.tokens(spark, odd, "").collect()
    assert len(rows) == len(ODD) and all(bytes(r.decoded) == (ODD[r.doc_id] or "").encode() for r in rows)


def test_token_counts_equal_the_library(spark, odd):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for row in token_count.token_counts(odd, path).collect():
        text = ODD[row.doc_id] or ""
        expected = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), expected, expected > 2048)


def test_quality_measures(spark):
    text = "one two # line\none two # line\n" + "p q r s t u v w " * 2 + "end & more words to reach twenty of them here"
    n, chars, symbols, lines, repeated, failed, _, kept = quality.verdict(text, np.zeros((quality.BUCKETS, 2), np.float32))
    assert (symbols, lines, repeated) == (3, 1, 24 - 8) and chars == len("".join(text.split())) and failed and not kept
    assert n == len(text.split())
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = quality.judge(documents(spark, [None, "", " ".join(map(str, range(30)))]), labels).orderBy("doc_id").collect()
    assert [(r.n_words, r.kept) for r in found] == [(0, False), (0, False), (30, True)]


@pytest.mark.parametrize("size", [1, 10, 100, 1000])
def test_quality_verdict_holds_as_the_corpus_grows(size):
    # Words of three kinds: as frequent in trusted text as elsewhere, nine tenths, and half as frequent.
    corpus = size * np.repeat([6, 6, 6], 10_000)
    target = size * np.repeat([2.3, 1.8, 1.0], 10_000)
    ratios = quality.weighted_ratios(corpus, target, corpus.sum(), 2 * corpus.sum() / 6)
    scores = [quality.likeness(np.arange(i, i + 10_000), ratios) for i in (0, 10_000, 20_000)]
    assert [s >= quality.MIN_SCORE for s in scores] == [True, True, False]


def test_quality_ratios_stay_bounded_as_the_corpus_grows():
    # The same trusted text beside ever more other words, each about as frequent as the one before.
    rng = np.random.default_rng(3)
    kept = []
    for size in (1 << 14, 1 << 20, 1 << 24):
        corpus, target = rng.poisson(30, size), np.zeros(size)
        target[:3000] = rng.poisson(30, 3000)
        ratios = quality.weighted_ratios(corpus, target, corpus.sum(), target.sum())
        keys = quality.telling(ratios, target)
        kept.append(len(keys))
        table = quality.Ratios(np.append(keys, size).astype("<u4"), np.append(ratios[keys], [[0, 0]], axis=0), size)
        for grams in (np.arange(2000), np.arange(2000, 5000), np.array([size - 1]), np.arange(0)):
            assert abs(quality.likeness(grams, table) - quality.likeness(grams, ratios)) < 0.02
        assert len(keys) <= 3000 + target.sum() ** 0.5 / quality.PRIOR / quality.LEAST_RATIO
    assert kept[0] == 1 << 14 and kept[2] < 4000


def test_repeated_words_and_lines_equal_plain_counts():
    rng = random.Random(11)
    for _ in range(300):
        text = "".join(rng.choice(["a", "b", "a b a b a b a b", "\u00a0"]) + rng.choice(" \n\t") for _ in range(rng.randrange(60)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        lines = text.split("\n")
        again = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines))
        assert quality.repeated_words(quality.word_hashes(text.encode().split())) == len(repeated)
        assert quality.duplicate_lines(text) == again


def test_quality_tells_rare_junk_apart_in_a_large_corpus(spark):
    # Made-up words: each is rare, and junk has its own ones.
    rng = random.Random(7)
    texts = [" ".join(f"{kind}{rng.randrange(size)}" for _ in range(400))
             for kind, size, n in (("good", 200_000, 3000), ("junk", 3_000, 100)) for _ in range(n)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 3000, 2)], "doc_id long, quality int, toxic int")
    found = quality.judge(documents(spark, texts), labels).collect()
    assert len(found) == len(texts) and all(r.kept == (r.doc_id < 3000) for r in found)


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(5)
    sources = [rng.choice(["a", "a", "a", "b", None]) for _ in range(400)]
    texts = ["w " * rng.randrange(60) for _ in sources]
    docs = documents(spark, texts, source=sources)
    found = mixing.mix_report(docs).orderBy("doc_id").collect()
    assert found == mixing.mix_report(docs).orderBy("doc_id").collect()
    assert all(0 <= r.taken <= 3 * r["size"] for r in found)
    for name in ("a", "b", None):
        own = [r for r in found if sources[r.doc_id] == name]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 60
    assert mixing.mixed(docs).columns == docs.columns
    assert mixing.share_out([10, 100, 0], [5, 1, 1]) == [30.0, 80.0, 0.0]


def test_packed_ids_round_trip():
    rng = np.random.default_rng(6)
    for ids in (np.empty(0, np.uint32), np.array([7], np.uint32), rng.integers(0, 300, 5000).astype(np.uint32),
                np.where(rng.random(3000) < 0.05, 4_000_000_000, rng.integers(0, 9, 3000)).astype(np.uint32)):
        data, starts = packing.pack(ids)
        assert (packing.unpack(data, starts) == ids).all() and (packing.unpack(data, starts, 1500, 2600) == ids[1500:2600]).all()


def test_token_files_read_back(spark, odd):
    from tokenizers import Tokenizer

    library, path = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), fresh_dir(spark, "test-tokens")
    token_files.write_tokens(odd, path, tokenizer("byte_bpe_50k.json"))
    start = 0
    for row in token_files.read_documents(spark, path).orderBy("doc_id").collect():
        ids = np.array([*library.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
