"""Manifests against trees built by hand. All records are made up."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerlint.llm.manifest import build_manifest, fold, proof_digest, proofs, record_digest


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(leaves):
    """The root, and for each leaf its siblings level by level."""
    level, proof, place = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(level) > 1:
        for i, p in enumerate(place):
            run = p // 3 * 3
            proof[i] += [level[k] for k in range(run, min(run + 3, len(level))) if k != p]
        place = [p // 3 for p in place]
        level = [digest("".join(level[i : i + 3])) for i in range(0, len(level), 3)]
    return level[0], proof


@pytest.mark.parametrize("sizes", [{None: 1}, {"a": 2, "b": 1}, {None: 4, "": 28, "b": 30, "é": 3, "z": 82, "a b": 9, "c": 27}, {f"s{i:02}": 1 + i % 3 for i in range(31)}])
def test_all_proofs(spark, sizes):
    rows = [(i * 7 % 1000 + 1000 * k, s, None if i % 4 else "", "x") for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    records = spark.createDataFrame(rows, "doc_id long, source string, text string, root string").withColumn("leaf", record_digest("doc_id", "text"))
    found = proofs(build_manifest(records)).withColumn("folded", fold("leaf", "steps")).withColumn("other", fold(F.lit("0"), "steps"))
    found = {r.doc_id: r for r in found.withColumn("proof", proof_digest("steps")).collect()}
    leaf = lambda doc_id, text: digest(f"{len(str(doc_id))}:{doc_id}" + ("-" if text is None else f"{len(text)}:{text}"))
    subtrees = {}
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted((r[0], leaf(r[0], r[2])) for r in rows if r[1] == source)
        subtrees[source] = own, *tree([x for _, x in own])
    root, above = tree([t[1] for t in subtrees.values()])
    assert len(found) == len(rows)
    for (own, subroot, below), upper in zip(subtrees.values(), above):
        for (doc_id, x), siblings in zip(own, below):
            row = found[doc_id]
            assert (row.leaf, row.subroot, row.root, row.folded) == (x, subroot, root, root)
            assert row.proof == digest("".join(siblings + upper)) and (row.other != root or len(rows) == 1)


def test_repeated_and_missing_records(spark):
    records = spark.createDataFrame([(1, "a", "f0"), (1, "a", "f0"), (None, "a", "f1"), (None, None, "f2")], "doc_id long, source string, leaf string")
    found = proofs(build_manifest(records)).withColumn("folded", fold("leaf", "steps"))
    assert found.count() == 4 and found.filter("folded = root").count() == 4
    assert proofs(build_manifest(records.limit(0))).count() == 0
