"""Secrets in text: fixed patterns, and strings that look random to a pair of Markov models.

One character model is trained on random strings, one on ordinary identifiers. A token is a
secret when the first explains it much better than the second, measured by the
log-likelihood ratio per character.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.llm.rows import row_hash
from ledgerlint.session import store_table
from ledgerlint.sources.tables import read_table

KINDS = ("assign", "access", "hex", "random")
BASE_KINDS = KINDS[:3]
REPLACEMENT = "[secret]"
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
#: Tokens that the models judge, and the shorter ones that ordinary identifiers are learned from.
_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_WORD = re.compile(r"[A-Za-z0-9+/_=-]{5,}")
#: The models are trained on about this many documents.
SAMPLE_DOCUMENTS = 2000
#: Nats per character by which the random model must win.
MARGIN = 1.0
_SYMBOLS = 128

Span = tuple[str, int, int]


def base_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns by start, then kind. Ends are exclusive."""
    found = [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _cut(text: str, spans: list[Span], replacement: str) -> str:
    """Replace spans, given by start; overlapping ones are replaced once."""
    parts, done = [], 0
    for _, start, end in spans:
        if start >= done:
            parts += [text[done:start], replacement]
        done = max(done, end)
    return "".join(parts) + text[done:]


def _codes(token: str) -> np.ndarray:
    return np.frombuffer(token.encode("ascii"), np.uint8).astype(np.int64)


class RandomnessModel:
    """Two first-order Markov models over ASCII characters."""

    def __init__(self, samples: Iterable[tuple[str, bool]]):
        """``samples`` are tokens, each with whether it is random."""
        counts = np.zeros((2, _SYMBOLS, _SYMBOLS))
        for token, is_random in samples:
            # Identifiers come in capitals, too, though seldom enough to be missing from a sample.
            for codes in (_codes(token),) if is_random else (_codes(token), _codes(token.upper())):
                np.add.at(counts[int(is_random)], (codes[:-1], codes[1:]), 1)
        allowed = np.array([bool(_TOKEN.fullmatch(chr(i) * 20)) for i in range(_SYMBOLS)])
        even = allowed / allowed.sum()
        ordinary = (counts[0] + 0.5 * even) / (counts[0].sum(1, keepdims=True) + 0.5)
        learned = (counts[1] + even) / (counts[1].sum(1, keepdims=True) + 1)
        # Half of the random model is a fair draw, for alphabets that the samples lack.
        with np.errstate(all="ignore"):
            self.ratio = np.where(allowed[:, None] & allowed, np.log((learned + even) / 2) - np.log(ordinary), 0).astype(np.float32)

    def score(self, token: str) -> float:
        """Log-likelihood ratio per character; above zero means rather random."""
        codes = _codes(token)
        return float(self.ratio[codes[:-1], codes[1:]].mean()) if len(codes) > 1 else 0.0

    def spans(self, text: str | None) -> list[Span]:
        """All secrets of a text: the fixed patterns' and random tokens that none of them covers."""
        if not text:
            return []
        found = base_spans(text)
        for m in _TOKEN.finditer(text):
            if self.score(m[0]) >= MARGIN and not any(start < m.end() and m.start() < end for _, start, end in found):
                found.append(("random", m.start(), m.end()))
        return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))

    def redact(self, text: str | None) -> str | None:
        """The text with each secret, or run of overlapping ones, replaced."""
        return text and _cut(text, self.spans(text), REPLACEMENT)


def labelled_tokens(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Training samples (``token``, ``is_random``) from about ``documents`` documents.

    Values that a fixed pattern caught are random; other tokens of the same texts are
    ordinary. Documents are picked by a hash of their row.
    """
    share = min(1.0, documents / max(1, docs.count()))
    picked = docs.filter(F.pmod(row_hash(docs), F.lit(1 << 30)) < share * (1 << 30)).select("text")

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = set()
            for text in batch["text"].dropna():
                taken = base_spans(text)
                rows.update((text[a:b], True) for kind, a, b in taken if kind != "assign")
                rows.update((m[1], True) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12)
                rows.update((m[0], False) for m in _WORD.finditer(_cut(text, taken, " ")))
            yield pd.DataFrame(sorted(rows), columns=["token", "is_random"])

    return picked.mapInPandas(label, "token string, is_random boolean")


def train(samples: DataFrame, limit: int = 50_000) -> RandomnessModel:
    """Fit both models on at most ``limit`` distinct samples of each kind, picked by hash."""
    distinct = store_table(samples.filter(F.length("token").between(2, 200)).distinct(), "tokens")
    rows = []
    for is_random in (False, True):
        own = distinct.filter(F.col("is_random") == is_random).orderBy(F.xxhash64("token"), "token").limit(limit)
        rows += [(r["token"], is_random) for r in own.collect() if r["token"].isascii()]
    return RandomnessModel(rows)


def find_secrets(model: RandomnessModel, text: Column | str) -> Column:
    """All secrets of a text column: array of ``kind``, ``start``, ``end`` in code points."""

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in model.spans(t)] for t in texts], dtype=object)

    return spans(text)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """Replace the secrets in ``text``; every document and every column stays."""
    model = train(labelled_tokens(docs))

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return texts.map(model.redact, na_action="ignore")

    return docs.withColumn("text", redacted("text"))


def joined_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_count(spans: Column | str, kind: str) -> Column:
    """How many of the spans are of a kind, named ``n_<kind>``."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets found in each document: counts by pattern, a digest of those, and all spans."""
    docs = read_table(spark, base, "documents")
    model = train(labelled_tokens(docs))
    found = docs.select("doc_id", find_secrets(model, "text").alias("found"))
    counts = [span_count("found", kind) for kind in KINDS]
    fixed = F.filter("found", lambda s: s["kind"] != "random")
    return found.select("doc_id", *counts[:3], F.sha2(joined_spans(fixed), 256).alias("base_sha256"), joined_spans(F.col("found")).alias("spans"), counts[3])
