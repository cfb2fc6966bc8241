"""Corresponding names against a comparison of all pairs. Names are made up."""

import random

import pytest

from ledgerlint.operators import names

RNG = random.Random(9)
COMMON = "bridge creek stone ridge paving field harbor point".split()


def tokens_of(name):
    parts = "".join(c if c.isalnum() else " " for c in name.lower()).split()
    core = {t for t in parts if len(t) > 1 and t not in names.SUFFIX_TOKENS + names.MARKER_TOKENS}
    return core, {"".join(parts), "".join(t for t in parts if t not in names.SUFFIX_TOKENS)} - {""}


def plain_score(a, b):
    (core_a, squash_a), (core_b, squash_b) = tokens_of(a), tokens_of(b)
    return 1.0 if squash_a & squash_b else len(core_a & core_b) / len(core_a | core_b) if core_a | core_b else 0.0


@pytest.mark.parametrize("threshold", [0.5, 0.6, 0.8])
def test_pairs_are_those_of_a_full_comparison(spark, threshold):
    words = COMMON + [f"word{i}" for i in range(12)]
    made = {" ".join(RNG.sample(words, RNG.choice([1, 2, 3, 3, 4, 5, 9, 16]))) + RNG.choice(["", " LLC", " Inc."]) for _ in range(150)} | {"", "LLC", "A B", "a b co"}
    left, right = sorted(made)[::2], sorted(made)[1::2] + ["Stone-Bridge", "STONEBRIDGE"]
    frame = lambda rows: spark.createDataFrame([(r,) for r in rows], "name string")
    found = {(r.left_name, r.right_name): r.score for r in names.similar_pairs(frame(left), frame(right), threshold).collect()}
    assert found == pytest.approx({(a, b): plain_score(a, b) for a in left for b in right if plain_score(a, b) >= threshold})
    own = {(r.left_name, r.right_name) for r in names.similar_pairs(frame(right), None, threshold).collect()}
    assert own == {(a, b) for a in right for b in right if a < b and plain_score(a, b) >= threshold}


def test_common_words_do_not_bring_all_names_together(spark):
    """Sets of four out of forty common words: few of the pairs that share a word are looked at."""
    words = [f"common{i:02}" for i in range(40)]
    sets = sorted({tuple(sorted(RNG.sample(words, 4))) for _ in range(1500)})
    frame = spark.createDataFrame([(list(s), 4, list(s)) for s in sets], "core array<string>, size int, tokens array<string>")
    left, right = (names._indexed(frame, 0.6, side) for side in ("left", "right"))
    compared = left.join(right, ["left", "right", "key"]).filter("left_core < right_core").count()
    sharing = sum(bool(set(a) & set(b)) for i, a in enumerate(sets) for b in sets[i + 1 :])
    assert compared < sharing / 10


def test_spellings_of_a_name_share_one_token_set(spark):
    """Sets are paired once however many spellings they have and however many words they share."""
    spelled = [f"{first} {second} Stone Harbor{end}" for first in ("Red", "RED") for second in ("Oak", "oak", "Elm") for end in ("", " LLC", " Inc", " Co")]
    named = names.with_features(spark.createDataFrame([(s,) for s in spelled], "name string"))
    sets = names.token_sets(named)
    assert sets.count() == 2
    pairs = names.similar_sets(sets, 0.6).filter("left_id < right_id").collect()
    assert [round(p.score, 2) for p in pairs] == [0.6]
