"""Toxicity of texts by a support vector machine with a subsequence string kernel.

Two words are alike when they share subsequences of four characters; one skipped character
makes a match weaker, not impossible, so an insult is found with characters put in or between.
The kernel is taken at a few hundred landmark words (Nyström), which turns the machine into one
weight for each subsequence and lets whole texts be scored in a single pass. A text is as toxic
as its most toxic word. Labels are for texts, so training also finds out which words earn them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.llm.language import held_out
from ledgerlint.sources.tables import read_table

#: The model is fitted on about this many texts of each label.
SAMPLE_PER_LABEL = 1000
LANDMARKS = 400
#: Which characters make up a subsequence, and the weight of its match.
SHAPES = (((0, 1, 2, 3), 1.0), ((0, 2, 3, 4), 0.5), ((0, 1, 3, 4), 0.5), ((0, 1, 2, 4), 0.5))
#: Subsequences are told apart by a hash of this many bits.
BITS = 20
ROUNDS = 4
#: Words of each kind that the machine is shown in a round.
EXAMPLES = 3000
#: A word stands for a toxic text if it scores at least this share of the text's highest score.
NEARLY = 0.7
#: A harmless text called toxic counts as so many toxic ones missed, of as many texts each.
WRONGLY_ACCUSED = 3
#: How much a mistake counts against a simple machine.
IMPORTANCE = 1000.0
_FACTORS = tuple(np.uint32(f) for f in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F))


@lru_cache(1)
def _classes() -> np.ndarray:
    """For each code point: 2 for letters, 1 for white space, 0 for others."""
    return np.fromiter((2 * c.isalpha() + c.isspace() for c in map(chr, range(0x110000))), np.uint8, 0x110000)


def spelled(text: str | None) -> np.ndarray:
    """The lower-case letters of a text, with a 0 before, between and after words.

    Other characters inside words are left out, and letters that stand alone in a row are joined,
    so that marks or blanks put between letters hide nothing.
    """
    points = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "replace"), np.uint32)
    kind = _classes().take(points)
    blank = kind == 1
    letters = np.where(blank, np.uint32(0), points)[kind > 0]
    blank = letters == 0
    letters = letters[np.concatenate([[True], ~(blank[1:] & blank[:-1])])]
    blank = letters == 0
    lone = blank[2:-2] & blank[:-4] & blank[4:]
    return np.concatenate([letters[:2], letters[2:-2][~lone], letters[-2:]]) if lone.any() else letters


def subsequences(letters: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """For each shape, hashes of the subsequences from each place on, which are valid, and their weight.

    A subsequence may take in the 0 before its word and the one after it, but no other.
    """
    inside = letters != 0
    mixed = [letters * factor for factor in _FACTORS]
    found = []
    for offsets, weight in SHAPES:
        size = max(0, len(letters) - offsets[-1])
        valid = inside[1 : 1 + size]
        for i in range(2, offsets[-1]):
            valid = valid & inside[i : i + size]
        code = mixed[0][:size] + mixed[1][offsets[1] : offsets[1] + size]
        code += mixed[2][offsets[2] : offsets[2] + size]
        code += mixed[3][offsets[3] : offsets[3] + size]
        code ^= code >> np.uint32(15)
        code *= np.uint32(0xD6E8FEB9)
        code >>= np.uint32(32 - BITS)
        found.append((code, valid, weight))
    return found


def word_scores(letters: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The weights of each word's subsequences, over the length of the word's own vector."""
    total, norm = np.zeros(len(letters), np.float32), np.zeros(len(letters), np.float32)
    for code, valid, weight in subsequences(letters):
        total[: len(code)] += weights.take(code, mode="wrap") * (valid * np.float32(weight))
        norm[: len(code)] += valid * np.float32(weight * weight)
    starts = np.flatnonzero(letters[:-1] == 0)
    if not len(starts):
        return np.zeros(0, np.float32)
    return np.add.reduceat(total, starts) / np.sqrt(np.maximum(np.add.reduceat(norm, starts), 1))


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    middle: float
    steepness: float

    def score(self, text: str | None) -> float:
        """From 0 to 1; texts without letters have no toxic word."""
        found = word_scores(spelled(text), self.weights)
        most = found.max() if len(found) else self.middle - 5 / self.steepness
        return float(1 / (1 + np.exp(-np.clip(self.steepness * (most - self.middle), -30, 30))))


class _Words:
    """Distinct words with their normalised subsequence vectors in sparse form."""

    def __init__(self, words: list[str]):
        letters = np.frombuffer(("\0" + "\0".join(words) + "\0").encode("utf-32-le", "replace"), np.uint32)
        owner = np.cumsum(letters == 0) - 1
        parts = subsequences(letters)
        self.row = np.concatenate([owner[: len(code)][valid] for code, valid, _ in parts])
        self.code = np.concatenate([code[valid] for code, valid, _ in parts])
        weight = np.concatenate([np.full(valid.sum(), w, np.float32) for _, valid, w in parts])
        norm = np.sqrt(np.maximum(np.bincount(self.row, weight**2, len(words)), 1))
        self.weight, self.count = (weight / norm[self.row]).astype(np.float32), len(words)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.weight * weights[self.code], self.count)

    def dense(self, codes: np.ndarray) -> np.ndarray:
        """The words' vectors with these subsequences only, given in ascending order."""
        column = np.minimum(np.searchsorted(codes, self.code), len(codes) - 1)
        hit = codes[column] == self.code
        place = self.row[hit] * len(codes) + column[hit]
        return np.bincount(place, self.weight[hit], self.count * len(codes)).reshape(self.count, -1).astype(np.float32)


def kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """How alike words are to landmarks, from 0 to about 1."""
    base = _Words(landmarks)
    codes = np.unique(base.code)
    table = base.dense(codes).T
    parts = [_Words(words[i : i + 500]).dense(codes) @ table for i in range(0, len(words), 500)]
    return np.concatenate(parts)


def _machine(kernel: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton steps; last comes the bias."""
    x = np.hstack([kernel, np.ones((len(kernel), 1), kernel.dtype)])
    weights = np.zeros(x.shape[1])
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(20):
        wrong = labels * (x @ weights) < 1
        part = x[wrong] * importance[wrong, None]
        new = np.linalg.solve(ridge + part.T @ x[wrong], part.T @ labels[wrong])
        if np.allclose(new, weights, atol=1e-6):
            break
        weights = new
    return weights


def fit(texts: list[list[str]], labels: list[int]) -> ToxicityModel:
    """A model from the distinct words of texts and the texts' labels, 1 for toxic ones.

    At first the words most peculiar to toxic texts stand for them; from then on, those that the
    machine of the round before finds most toxic. All words of other texts are counterexamples.
    """
    if not any(labels) or all(labels):
        return ToxicityModel(np.zeros(1 << BITS, np.float32), 1.0, 5.0)
    vocabulary = {w: i for i, w in enumerate(sorted({w for words in texts for w in words}))}
    words = _Words(list(vocabulary))
    members = [np.array([vocabulary[w] for w in own], int) for own in texts]
    toxic = [m for m, y in zip(members, labels) if y and len(m)]
    clean = [m for m, y in zip(members, labels) if not y and len(m)]
    seen_toxic, seen_clean = (np.bincount(np.concatenate([*group, np.zeros(0, int)]), minlength=words.count) for group in (toxic, clean))
    harmless = np.flatnonzero(seen_clean)

    # In how many texts of each kind a subsequence occurs, judged by the words that hold it.
    rates = [np.bincount(words.code, seen[words.row], 1 << BITS) / max(len(group), 1) for seen, group in ((seen_toxic, toxic), (seen_clean, clean))]
    weights = np.maximum(np.log((rates[0] + 1 / len(toxic)) / (rates[1] + 1 / len(toxic))), 0)
    random = np.random.default_rng(0)
    names = np.array(list(vocabulary), object)
    for _ in range(ROUNDS):
        scores = words.dot(weights)
        guilty = np.unique(np.concatenate([m[scores[m] >= NEARLY * scores[m].max()] for m in toxic]))
        guilty = guilty[(seen_clean[guilty] == 0) & (scores[guilty] > 0)]
        guilty = guilty[np.argsort(-seen_toxic[guilty], kind="stable")][:EXAMPLES]
        if not len(guilty):
            break
        hardest = harmless[np.argsort(-scores[harmless])[:EXAMPLES]]
        others = np.union1d(hardest, random.choice(harmless, min(len(harmless), EXAMPLES), replace=False))
        landmarks = [*names[guilty[: LANDMARKS // 2]], *names[hardest[: LANDMARKS // 2]]]
        # Each toxic word is also shown with a letter put in.
        letters = sorted({c for w in names[guilty] for c in w})
        altered = [w[:i] + random.choice(letters) + w[i:] for w in names[guilty] for i in [random.integers(1, max(2, len(w)))]]
        # The kernel's inverse root between landmarks makes their values coordinates of one space.
        values, vectors = np.linalg.eigh(kernel(landmarks, landmarks).astype(float))
        kept = values > 1e-4
        root = vectors[:, kept] / np.sqrt(values[kept])
        y = np.repeat([1.0, -1.0], [2 * len(guilty), len(others)])
        texts_with = np.concatenate([seen_toxic[guilty]] * 2) / seen_toxic[guilty].sum()
        importance = np.concatenate([texts_with, np.full(len(others), 2 / len(others))])
        normal = _machine(kernel([*names[guilty], *altered, *names[others]], landmarks) @ root, y, importance * IMPORTANCE)
        base = _Words(landmarks)
        weights = np.bincount(base.code, base.weight * (root @ normal[:-1])[base.row], 1 << BITS)
    scores = words.dot(weights)
    high, low = np.array([scores[m].max() for m in toxic]), np.array([scores[m].max() for m in clean])
    middle = _threshold(high, low)
    return ToxicityModel(weights.astype(np.float32), middle, 5 / max(np.median(high) - middle, 1e-3))


def _threshold(high: np.ndarray, low: np.ndarray) -> float:
    """Between both kinds of texts, where the fewest are on the wrong side; the middle of a gap."""
    cuts = np.unique(np.concatenate([high, low]))
    cuts = np.concatenate([cuts[:1] - 1, (cuts[1:] + cuts[:-1]) / 2, cuts[-1:] + 1])
    high, low = np.sort(high), np.sort(low)
    missed, accused = np.searchsorted(high, cuts) / len(high), 1 - np.searchsorted(low, cuts) / max(len(low), 1)
    errors = missed + WRONGLY_ACCUSED * accused
    return float(cuts[errors.argmin()])


def train(labelled: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Fit a model on texts (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    About ``per_label`` texts of each label are used, picked by a hash of their id; if there are
    fewer, all. Rows without a label, an id or a text teach nothing. Without both kinds of texts
    no word counts as toxic.
    """
    known = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, F.lit(per_label / sizes.get(1, 1))).otherwise(F.lit(per_label / sizes.get(0, 1)))
    sample = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))

    @F.pandas_udf("array<string>")
    def distinct_words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted({*spelled(t).tobytes().decode("utf-32-le", "replace").split("\0")} - {""}))

    # The sample is bounded by ``per_label`` and so small enough for every task.
    texts = labelled.filter(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = texts.select("toxic", distinct_words("text").alias("words")).collect()
    return fit([r["words"] for r in rows], [r["toxic"] for r in rows])


def toxicity(model: ToxicityModel, text: Column | str) -> Column:
    """The toxicity of a text column, from 0 to 1; null and empty texts get a low score."""
    scored = F.pandas_udf(lambda texts: texts.map(model.score, na_action=None).astype(float), "double")
    return scored(text)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity of each document, by a model that saw none of the held-out ones."""
    docs = read_table(spark, base, "documents")
    model = train(docs.filter(~held_out()), read_table(spark, base, "labels"))
    out = docs.select("doc_id", held_out().alias("held_out"), toxicity(model, "text").alias("score"))
    return out.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
