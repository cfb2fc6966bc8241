"""Language identification by the nearest of several centroids for each language.

Texts become TF-IDF vectors of hashed letter trigrams, scaled to length one. The training
texts of each language are clustered, so that one language may have several kinds of text.
A text gets the language of the centroid with the highest cosine; it is rejected when even
that one is much farther away than training texts of its length were.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.sources.tables import read_table

UNDETERMINED = "und"
#: The classifier is fitted on about this many texts of each language.
SAMPLE_PER_LANGUAGE = 500
CENTROIDS = 4
DIMENSIONS = 1 << 13
#: A text is rejected below this share of the similarity usual for its length.
REJECT_BELOW = 0.4
_LENGTHS = 24


@lru_cache(1)
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def trigram_counts(text: str | None) -> np.ndarray | None:
    """Hashed counts of letter trigrams; other characters act as a blank. None without letters."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[points]
    if not letter.any():
        return None
    padded = np.zeros(len(points) + 2, np.uint32)
    padded[1:-1] = np.where(letter, points, 0)
    a, b, c = padded[:-2], padded[1:-1], padded[2:]
    worded = b > 0
    codes = a[worded] * np.uint32(0x9E3779B1) + b[worded] * np.uint32(0x85EBCA77) + c[worded] * np.uint32(0xC2B2AE3D)
    return np.bincount((codes ^ (codes >> np.uint32(15))) % np.uint32(DIMENSIONS), minlength=DIMENSIONS)


def _length_class(total: float) -> int:
    return min(_LENGTHS - 1, int(np.log2(total + 1)))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    owner: np.ndarray
    usual: np.ndarray

    def vector(self, counts: np.ndarray) -> np.ndarray:
        weighted = (np.log1p(counts) * self.idf).astype(np.float32)
        return weighted / max(float(np.linalg.norm(weighted)), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine with its nearest centroid, and whether the text is accepted."""
        counts = trigram_counts(text)
        if counts is None or not self.languages:
            return UNDETERMINED, 0.0, False
        similar = self.centroids @ self.vector(counts)
        best = int(similar.argmax())
        score = min(1.0, max(0.0, float(similar[best])))
        return self.languages[self.owner[best]], score, score >= REJECT_BELOW * self.usual[_length_class(counts.sum())]


def _clusters(vectors: np.ndarray, count: int) -> np.ndarray:
    """Spherical k-means, started from vectors far from each other."""
    chosen = [vectors.mean(axis=0)]
    while len(chosen) < min(count, len(vectors)):
        chosen.append(vectors[(vectors @ np.array(chosen).T).max(axis=1).argmin()])
    centers = np.array(chosen)
    for _ in range(10):
        nearest = (vectors @ centers.T).argmax(axis=1)
        centers = np.array([vectors[nearest == i].sum(axis=0) if (nearest == i).any() else c for i, c in enumerate(centers)])
        centers /= np.maximum(np.linalg.norm(centers, axis=1, keepdims=True), 1e-12)
    return centers


def fit(texts_counts: list[np.ndarray], labels: list[str]) -> LanguageModel:
    """A model from trigram counts and their languages."""
    languages = sorted(set(labels))
    seen = np.zeros(DIMENSIONS)
    for counts in texts_counts:
        seen += counts > 0
    model = LanguageModel(languages, np.log((1 + len(labels)) / (1 + seen)) + 1, np.zeros((0, DIMENSIONS)), np.zeros(0, int), np.zeros(_LENGTHS))
    centroids, owner = [], []
    similar, lengths = [], []
    for i, language in enumerate(languages):
        own = [c for c, x in zip(texts_counts, labels) if x == language]
        vectors = np.array([model.vector(c) for c in own])
        centers = _clusters(vectors, CENTROIDS)
        centroids.append(centers)
        owner += [i] * len(centers)
        similar += list((vectors @ centers.T).max(axis=1))
        lengths += [_length_class(c.sum()) for c in own]
    if not languages:
        return model
    # What is usual for a length: a low quantile, never above that of longer texts.
    usual, last = np.zeros(_LENGTHS), 1.0
    for k in reversed(range(_LENGTHS)):
        own = [s for s, n in zip(similar, lengths) if n == k]
        last = min(last, float(np.quantile(own, 0.05))) if own else last
        usual[k] = last
    return LanguageModel(languages, model.idf, np.concatenate(centroids).astype(np.float32), np.array(owner), usual)


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on rows with ``doc_id``, ``text`` and ``lang``.

    About ``per_language`` texts of each language are used, picked by a hash of their id;
    fewer rows than that are all used. Rows without language or letters teach nothing.
    """
    labelled = labelled.filter(F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return fit([], [])
    share = F.lit(0.0)
    for language, size in sizes.items():
        share = F.when(F.col("lang") == language, F.lit(per_language / size)).otherwise(share)
    sample = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))

    @F.pandas_udf("array<int>")
    def sparse(texts: pd.Series) -> pd.Series:
        def pairs(text):
            counts = trigram_counts(text)
            return None if counts is None else np.concatenate([np.flatnonzero(counts), counts[counts > 0]]).astype(np.int32)

        return texts.map(pairs, na_action=None)

    rows = sample.select("lang", sparse("text").alias("pairs")).filter(F.col("pairs").isNotNull()).collect()
    dense = []
    for row in rows:
        pairs = np.array(row["pairs"])
        counts = np.zeros(DIMENSIONS, np.int32)
        counts[pairs[: len(pairs) // 2]] = pairs[len(pairs) // 2 :]
        dense.append(counts)
    return fit(dense, [r["lang"] for r in rows])


def identify(model: LanguageModel, text: Column | str) -> Column:
    """A struct of ``language``, ``score`` and ``accepted`` for a text column."""

    @F.pandas_udf("language string, score double, accepted boolean")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["language", "score", "accepted"])

    return predicted(text)


def held_out() -> Column:
    """One document in five, by a checksum of its id, is never learned from."""
    checksum = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    return checksum % 5 == 0


def accepted_documents(docs: DataFrame) -> DataFrame:
    """Documents in a language the labelled ones are in; texts far from all of them go.

    All columns are returned. Texts that are null or have no letter go as well. When no row
    has a language, there is nothing to judge by, and all documents stay.
    """
    model = train(docs.filter(~held_out()))
    return docs.filter(identify(model, "text")["accepted"]) if model.languages else docs


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The predicted language of each document, by a model that saw none of the held-out ones.

    ``lang_pred`` is ``und`` with score 0 for texts that are null or have no letter.
    """
    docs = read_table(spark, base, "documents")
    model = train(docs.filter(~held_out()))
    found = identify(model, "text")
    out = docs.select("doc_id", held_out().alias("held_out"), found.alias("found"))
    return out.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.accepted")
