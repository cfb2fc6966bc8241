"""Personal data in text: patterns propose spans, checksums confirm them, context decides.

Emails, IP addresses, card numbers and international phone numbers are found by their form
alone. Bank accounts need a right mod-97 checksum. Digits that could be many things, such as
a local phone number or a social security number, start with a low score and count only
when a word nearby speaks for them.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.llm.secrets import joined_spans, span_count
from ledgerlint.sources.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn", "local_phone")
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where no digit precedes it, which keeps long runs of digits cheap.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9]){15,}")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}\b", re.ASCII)
_SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9-])")
#: Starting score of each uncertain kind, and the words that raise it when they are near.
_UNCERTAIN = {
    "ssn": (_SSN, 0.4, re.compile(r"\b(?:ssn|social security|taxpayer|tax id)\b", re.IGNORECASE)),
    "local_phone": (_LOCAL_PHONE, 0.4, re.compile(r"\b(?:phone|call|tel|telephone|mobile|cell|fax|contact)\b", re.IGNORECASE)),
}
#: Words that speak against personal data: numbers of goods, orders and the like.
_AGAINST = re.compile(r"\b(?:order|invoice|part|model|serial|version|isbn|example)\b", re.IGNORECASE)
_NEAR = 40
_STEP = 0.3
ACCEPT = 0.6

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit of a card number fits the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether the check digits of an international bank account number fit the rest."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> list[Span]:
    """Leftmost emails, found from each ``@`` so that text without one costs nothing."""
    found, done = [], 0
    m = _DOMAIN.search(text)
    while m:
        start = m.start()
        while start > done and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < m.start():
            found.append(("email", start, m.end()))
            done = m.end()
            m = _DOMAIN.search(text, done)
        else:
            m = _DOMAIN.search(text, m.start() + 1)
    return found


def base_spans(text: str) -> list[Span]:
    """Spans that their form alone decides, by kind, then start. Ends are exclusive."""
    found = _emails(text) if "@" in text else []
    found += [("ip", m.start(), m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if len(digits) <= 19 and luhn(digits):
            found.append(("card", m.start(), m.end()))
    found += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def _context_score(text: str, start: int, end: int, score: float, words: re.Pattern) -> float:
    near = text[max(0, start - _NEAR) : start] + " " + text[end : end + _NEAR]
    return score + _STEP * bool(words.search(near)) - _STEP * bool(_AGAINST.search(near))


def personal_spans(text: str | None) -> list[Span]:
    """All personal data of a text by kind, then start. Null text has none."""
    if not text:
        return []
    found = base_spans(text)

    def free(start: int, end: int) -> bool:
        return not any(a < end and start < b for _, a, b in found)

    for m in _IBAN.finditer(text):
        account = m[0]
        while " " in account and not mod97(account.replace(" ", "")):  # a word in capitals may follow
            account = account[: account.rindex(" ")]
        if len(account) >= 15 and mod97(account.replace(" ", "")) and free(m.start(), m.start() + len(account)):
            found.append(("iban", m.start(), m.start() + len(account)))
    for kind, (pattern, score, words) in _UNCERTAIN.items():
        for m in pattern.finditer(text):
            if free(m.start(), m.end()) and _context_score(text, m.start(), m.end(), score, words) >= ACCEPT:
                found.append((kind, m.start(), m.end()))
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


def find_personal_data(text: Column | str) -> Column:
    """All personal data of a text column: array of ``kind``, ``start``, ``end`` in code points."""

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in personal_spans(t)] for t in texts], dtype=object)

    return find(text)


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in each document: counts by form, a digest of those spans, and all spans."""
    found = read_table(spark, base, "documents").select("doc_id", find_personal_data("text").alias("found"))
    counts = [span_count("found", kind) for kind in KINDS]
    fixed = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *counts[:4], F.sha2(joined_spans(fixed), 256).alias("base_sha256"), joined_spans(F.col("found")).alias("spans"), *counts[4:])
