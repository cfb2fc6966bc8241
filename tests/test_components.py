"""Components of small graphs against a plain union-find."""

import random

import pytest

from ledgerlint.operators.components import connected_components


def expected(edges):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = root(a), root(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {x: root(x) for x in parent}


CHAIN = list(range(201))
random.Random(3).shuffle(CHAIN)
CASES = {
    "chain": list(zip(CHAIN, CHAIN[1:])),
    "random": [(random.Random(i).randrange(300), random.Random(i + 999).randrange(300)) for i in range(200)],
    "loops": [(1, 1), (2, 2), (2, 3), (3, 2), (2, 3)],
}


@pytest.mark.parametrize("case", CASES)
def test_components(spark, case):
    edges = spark.createDataFrame(CASES[case], "src long, dst long")
    rows = connected_components(edges).collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == expected(CASES[case])


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([(None, 1)], "src long, dst long")).count() == 0
