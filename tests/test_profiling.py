"""Frequent values against exact counts. The table is made up."""

import random
from collections import Counter

from ledgerlint.plans.profiling import frequent_values


def test_frequent_values_keep_their_limits(spark):
    rng = random.Random(4)
    pick = lambda: rng.choice(["=", "-", None, "", "é"] if rng.random() < 0.3 else [f"rare{rng.randrange(40_000)}"] * 4 + [f"near{rng.randrange(95)}"])
    rows = [(pick(), "same", i) for i in range(60_000)]
    found = {(r.column, r.value): r.approx_count for r in frequent_values(spark.createDataFrame(rows, "a string, b string, n long").repartition(7), ["a", "b"]).collect()}
    exact = {("a", v): n for v, n in Counter(r[0] for r in rows).items()} | {("b", "same"): len(rows)}
    assert {k for k, n in exact.items() if n >= 0.01 * len(rows)} <= set(found)
    assert all(exact[k] >= 0.009 * len(rows) and abs(n - exact[k]) <= 0.001 * len(rows) for k, n in found.items())
