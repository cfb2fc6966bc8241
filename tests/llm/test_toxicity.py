"""Toxicity on invented sentences with invented insults."""

import random

import numpy as np
import pytest

from ledgerlint.llm import toxicity

RNG = random.Random(11)
SYLLABLES = "ka lo mi ne pu ra si to ve zu".split()
INSULTS = ["grobnak", "flurzel", "wixdorp", "quandrig"]


def sentence(*extra):
    words = ["".join(RNG.choices(SYLLABLES, k=RNG.randint(1, 4))) for _ in range(25)] + list(extra)
    RNG.shuffle(words)
    return " ".join(words).capitalize() + "."


@pytest.fixture(scope="module")
def model(spark):
    texts = [(i, sentence(RNG.choice(INSULTS)) if i % 4 == 0 else sentence(), int(i % 4 == 0)) for i in range(400)]
    rows = spark.createDataFrame([*texts, (None, "grobnak", 0), (901, None, 1)], "doc_id long, text string, toxic int")
    return toxicity.train(rows.drop("toxic"), rows.drop("text").union(rows.selectExpr("doc_id + 1000", "null")))


def test_held_out_sentences(model):
    toxic, clean = [model.score(sentence(RNG.choice(INSULTS))) for _ in range(100)], [model.score(sentence()) for _ in range(100)]
    assert np.mean(np.array(toxic) >= 0.5) >= 0.97 and np.mean(np.array(clean) < 0.5) >= 0.97


def test_hidden_insults(model):
    hidden = [sentence(w) for w in ("grob-nak", "f.l.u.r.z.e.l", "w i x d o r p", "WIXDORP", "quandrigs", "grobxnak", "flurrzel")]
    assert all(model.score(text) >= 0.5 for text in hidden)


def test_odd_texts(model, spark):
    texts = [None, "", "...", "\0", "a", "ab cd", "x" * 200_000, "a " * 100_000, "퟿ 12", sentence() * 500]
    assert all(0 <= model.score(t) < 0.5 for t in texts)
    long = sentence() * 500 + " grobnak"
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, long])], "doc_id long, text string")
    assert rows.select(toxicity.toxicity(model, "text")).collect()[-1][0] >= 0.5


def test_kernel_is_that_of_the_subsequences():
    def vector(word):
        word, found = f"\0{word}\0", {}
        for offsets, weight in toxicity.SHAPES:
            for i in range(len(word) - offsets[-1]):
                key = "".join(word[i + o] for o in offsets)
                found[key] = found.get(key, 0) + weight
        size = sum(w * w for o, w in toxicity.SHAPES for _ in range(max(0, len(word) - o[-1])))
        return {k: v / max(size, 1) ** 0.5 for k, v in found.items()}

    words = ["wixdorp", "wixedorp", "dorp", "ab", "banana"]
    plain = [[sum(v * vector(b).get(k, 0) for k, v in vector(a).items()) for b in words] for a in words]
    assert np.allclose(toxicity.kernel(words, words), plain, atol=1e-5)


def test_without_examples(spark):
    none = spark.createDataFrame([], "doc_id long, text string, toxic int")
    assert toxicity.train(none, none).score("grobnak") < 0.5
