"""Plans for packing, compared with an exhaustive search."""

from functools import lru_cache

import numpy as np

from ledgerlint.llm import packing


def size(plan):
    return sum(times for _, times in plan)


def held(plan, width):
    counts = np.zeros(width, np.int64)
    for parts, times in plan:
        counts += times * np.bincount(parts, minlength=width)
    return counts


def fewest(pieces, capacity):
    """The optimum: each piece goes into each open sequence or a new one."""

    @lru_cache(None)
    def place(i, rooms):
        if i == len(pieces):
            return len(rooms)
        options = [place(i + 1, tuple(sorted((*rooms, capacity - pieces[i]))))]
        for r in set(rooms):
            if r >= pieces[i]:
                left = list(rooms)
                left.remove(r)
                options.append(place(i + 1, tuple(sorted((*left, r - pieces[i])))))
        return min(options)

    return place(0, ())


def test_proven_plans_are_optimal():
    rng = np.random.default_rng(3)
    better = 0
    for _ in range(150):
        pieces = rng.integers(2, 16, rng.integers(1, 11)).tolist()
        counts = np.bincount(pieces, minlength=21)
        plan = packing.plan_sequences(counts, 20, steps=None)
        assert size(plan) == fewest(tuple(sorted(pieces, reverse=True)), 20), pieces
        assert (held(plan, 21) == counts).all() and max(sum(p) for p, _ in plan) <= 20
        better += size(plan) < size(packing.best_fit(counts, 20))
    assert better


def test_fillings_are_complete_and_ordered():
    stock = np.bincount([2, 2, 3, 5, 7], minlength=11)
    found = list(packing.fillings(stock, 10))
    every = {(a * (2,) + b * (3,) + c * (5,) + d * (7,))[::-1] for a in range(3) for b in range(2) for c in range(2) for d in range(2)}
    assert len(found) == len(set(found)) and set(found) == {f for f in every if sum(f) <= 10}
    assert [sum(f) for f in found] == sorted(map(sum, found), reverse=True)
    assert [f for f in found if not packing.dominated(stock, f, 10 - sum(f))] == [(7, 3)]


def test_search_is_never_worse_than_best_fit_and_sometimes_better():
    gained = []
    for seed in range(10):
        rng = np.random.default_rng(seed)
        counts = np.bincount([*rng.integers(513, 1024, 300), *rng.integers(1, 513, 700)], minlength=1025)
        plan = packing.plan_sequences(counts, steps=4000)
        assert (held(plan, 1025) == counts).all()
        gained.append(size(packing.best_fit(counts, 1024)) - size(plan))
    assert min(gained) == 0 < max(gained)


def test_nothing_to_pack():
    assert packing.plan_sequences(np.zeros(1025, np.int64)) == []
