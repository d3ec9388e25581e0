"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Strict patterns (e-mail, IPv4, payment card, international phone) always count once their own
check holds: octets up to 255, the Luhn sum, 8 to 15 digits. Further proposals (cards and phones
inside longer digit runs, IBANs, national phone and social security numbers) start from a lower
score; a valid checksum and words such as "card" or "phone" nearby raise it, words such as
"order" or "invoice" lower it, and spans at ``MIN_SCORE`` or more are reported.

Null and empty texts have no spans. Offsets count code points and exclude the end.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, functions as F

from ledgermend.llm.batches import map_texts

KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
MIN_SCORE = 0.6
CONTEXT_CHARS = 40

EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Proposals beyond the strict patterns: kind, pattern, score before checks and context.
PROPOSALS = (
    ("card", re.compile(r"(?<![0-9])(?:[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[47][0-9]{13})(?![0-9])"), 0.3),
    ("phone", re.compile(r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])"), 0.7),
    ("phone", re.compile(r"(?<![0-9+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])"), 0.4),
    ("iban", re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"), 0.3),
    ("ssn", re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"), 0.4),
)
HELPS = {
    "card": re.compile(r"card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta", re.I),
    "phone": re.compile(r"phone|call|tel\b|tel[.:]|mobile|cell|fax|telefon|téléphone|teléfono", re.I),
    "iban": re.compile(r"iban|account|bank|konto|compte|cuenta", re.I),
    "ssn": re.compile(r"ssn|social security|tax id", re.I),
}
HURTS = re.compile(r"order|invoice|tracking|serial|version|isbn|sku", re.I)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float
    strict: bool


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) << (i & 1)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def iban_valid(text: str) -> bool:
    """The mod-97 check: country and check digits last, letters as 10 to 35, remainder 1."""
    plain = text.replace(" ", "")
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost matches, found from each @ backwards so that long words cost nothing."""
    found, end = [], 0
    for m in EMAIL_DOMAIN.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < m.start():
            end = m.end()
            found.append((start, end))
    return found


def strict_spans(text: str) -> list[Span]:
    found = [("email", s, e) for s, e in emails(text)] if "@" in text else []
    if "." in text:
        found += [("ip", *m.span()) for m in IP.finditer(text)
                  if all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[0].split(".")))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(d := digits_of(m[0])) <= 19 and luhn(d):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits_of(m[0])) <= 15]
    return [Span(k, s, e, 1.0, True) for k, s, e in found]


def scored_spans(text: str, taken: list[Span]) -> list[Span]:
    """Proposals that reach ``MIN_SCORE`` and overlap nothing found before."""
    busy, found = bytearray(len(text)), []
    for span in taken:
        busy[span.start:span.end] = b"x" * (span.end - span.start)
    for kind, pattern, score in PROPOSALS:
        for m in pattern.finditer(text):
            start, end = m.span()
            if kind == "card":
                score_now = score + (0.4 if luhn(digits_of(m[0])) else -1)
            elif kind == "iban":
                score_now = score + (0.6 if iban_valid(m[0]) else -1)
            else:
                score_now = score
            if score_now < 0:
                continue
            around = text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]
            score_now += 0.3 * bool(HELPS[kind].search(around)) - 0.2 * bool(HURTS.search(around))
            if score_now >= MIN_SCORE and not any(busy[start:end]):
                busy[start:end] = b"x" * (end - start)
                found.append(Span(kind, start, end, round(min(score_now, 1.0), 2), False))
    return found


HAS_CANDIDATE = re.compile(r"[0-9@]")


def find_spans(text: str | None) -> list[Span]:
    """All spans of a text, by kind in the order of ``KINDS``, then by start."""
    if not text or not HAS_CANDIDATE.search(text):
        return []
    strict = strict_spans(text)
    return sorted(strict + scored_spans(text, strict), key=lambda s: (KINDS.index(s.kind), s.start))


SPANS = "spans array<struct<kind:string,start:int,end:int,score:double,strict:boolean>>"


def personal_data(frame: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the spans of personal data in each text; texts are read whole."""
    return map_texts(frame, text, SPANS, lambda texts: [([s._asdict() for s in find_spans(t)],) for t in texts], [key])


def redact_text(text: str) -> str:
    """The text with each span replaced by its kind, such as [EMAIL]; overlaps become one mark."""
    parts, end = [], 0
    for span in sorted(find_spans(text), key=lambda s: (s.start, -s.end)):
        if span.start >= end:
            parts += [text[end:span.start], f"[{span.kind.upper()}]"]
        end = max(end, span.end)
    return "".join(parts) + text[end:] if parts else text


def redact(frame: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns with personal data in ``text`` replaced; null texts stay null.

    A column ``n_chars`` gets the new length.
    """
    others = [c for c in frame.columns if c != text]
    marked = frame.select(*others, text, F.col(text).isNull().alias("__null"))
    done = map_texts(marked, text, f"`{text}` string", lambda texts: [(redact_text(t),) for t in texts],
                     others + ["__null"])
    done = done.withColumn(text, F.when(~F.col("__null"), F.col(text)))
    if "n_chars" in frame.columns:
        done = done.withColumn("n_chars", F.when(F.col(text).isNotNull(), F.length(text)).otherwise(
            F.col("n_chars")).cast(frame.schema["n_chars"].dataType))
    return done.select(*frame.columns)


def span_report(frame: DataFrame) -> DataFrame:
    """Per document the strict spans counted by kind and digested, and all spans as one string."""
    found = personal_data(frame)

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    strict = F.filter("spans", lambda s: s["strict"])
    kinds = F.transform(strict, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(joined(strict), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
