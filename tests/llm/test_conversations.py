"""Conversation repair against a search over all ways to edit. All turns here are made up."""

import hashlib
import random
import re
from itertools import product

import pytest

from ledgerlint.llm import conversation_repair as cr

RNG = random.Random(5)
SOUND = re.compile("(s?(ua)+)?")
TEXTS = ["Fine.", "Well?", "No end", "", " \n", "Yes!", None, "Fine."]


def faults_of(turns):
    seen, found = set(), []
    for _, role, text in turns:
        bare = text.strip(" \t\n\x0b\x0c\r")
        found.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(turns):
    """Cost, edits and repaired turns, from all edits with up to two new turns at each place."""
    faults, best = faults_of(turns), None
    new = [[], ["u"], ["a"], ["u", "a"], ["a", "u"]]
    steps = []
    for (_, role, text), fault in zip(turns, faults):
        extra = fault == "truncated"
        own = [("D", 3, [])]
        if fault not in ("blank", "duplicate"):
            own += [("K", extra, [(role, text)])] + [("R", 2 + extra, [(r, text)]) for r in ("user", "assistant")]
        steps += [[("I" * len(n), 2 * len(n), [({"u": "user", "a": "assistant"}[r], "") for r in n]) for n in new], own]
    steps.append(steps[0] if steps else [("", 0, [])])
    for way in product(*steps):
        result = [t for _, _, rows in way for t in rows]
        if SOUND.fullmatch("".join(r[:1] for r, _ in result)):
            key = (sum(c for _, c, _ in way), "".join(e for e, _, _ in way))
            if best is None or key < best[0]:
                best = key, result
    return *best[0], hashlib.sha256("\n".join(f"{r}:{t}" for r, t in best[1]).encode()).hexdigest()


def searched(turns):
    search, out = cr.Repair(), []
    for turn, fault in zip(turns, faults_of(turns)):
        out += search.add(*turn, fault)
    return [*out, *search.finish()]


@pytest.mark.parametrize("size", range(4))
def test_search_finds_the_cheapest_repair(size):
    for _ in range(30):
        turns = [(i, RNG.choice(["system", "user", "assistant", "user", "assistant", "tool"]), RNG.choice(["a.", "b.", "c", "d!", ""])) for i in range(size)]
        edits = searched(turns)
        digest = hashlib.sha256("\n".join(f"{e[4]}:{e[5]}" for e in edits if e[1] != "D").encode()).hexdigest()
        assert (sum(e[6] for e in edits), "".join(e[1] for e in edits), digest) == cheapest(turns), turns


def test_long_conversations_match_whole_paths():
    """The best path to each state, kept whole, gives the same edits."""
    follow = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}
    for _ in range(150):
        turns = [(i, RNG.choice(["user", "assistant", "user", "system"]), RNG.choice(["a.", "b.", "c", "d!", "", "e", "f?"]) + RNG.choice(["", "."])) for i in range(40)]
        paths = {"": (0, "")}
        for (_, role, _), fault in zip(turns, faults_of(turns)):
            for _ in range(3):
                for (a, r), b in follow.items():
                    if r != "s" and a in paths:
                        path = (paths[a][0] + 2, paths[a][1] + "I")
                        paths[b] = min(path, paths.get(b, path))
            found = []
            for a, (c, p) in paths.items():
                found.append((a, (c + 3, p + "D")))
                if fault not in ("blank", "duplicate"):
                    c += fault == "truncated"
                    found += [(follow[a, role[0]], (c, p + "K"))] if (a, role[0]) in follow else []
                    found += [(follow[a, r], (c + 2, p + "R")) for r in "ua" if (a, r) in follow]
            paths = {}
            for b, path in found:
                paths[b] = min(path, paths.get(b, path))
        more = {"": 0, "s": 2, "u": 1, "a": 0}
        best = min((c + 2 * more[a], p + "I" * more[a]) for a, (c, p) in paths.items())
        edits = searched(turns)
        assert (sum(e[6] for e in edits), "".join(e[1] for e in edits)) == best


def test_settled_edits_leave_memory():
    search, most, out = cr.Repair(), 0, []
    for i in range(3000):
        out += search.add(i, ("user", "assistant")[i % 2] if i % 7 else "user", f"{i}.", None)
        most = max(most, i + 1 - sum(e[1] != "I" for e in out))
    assert most < 20


def test_repaired_table(spark):
    rows = []
    for conv in [*range(8), None]:
        for turn in RNG.sample(range(6), 2):
            rows.append((conv, turn, RNG.choice(["user", "assistant", "system"]), RNG.choice(TEXTS), "x"))
        rows.append((conv, None, None, "No role.", "x"))
    rows += rows[:2]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")
    found = {r.conv_id: r for r in cr.repair_summaries(cr.repair_turns(turns)).collect()}
    assert len(found) == 9
    for conv, row in found.items():
        own = [(t, " " if r is None else r, " " if x is None else x) for c, t, r, x, _ in rows if c == conv]
        own.sort(key=lambda t: (t[0] is not None, t))
        numbers, faults = {t for t, _, _ in own if t is not None}, faults_of(own)
        initials = "".join(r[:1] for _, r, _ in own)
        illegal = sum(initials[i : i + 2] not in ("su", "ua", "au") for i in range(len(own) - 1))
        counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert tuple(row)[1:6] == (max(numbers) - min(numbers) + 1 - len(numbers), *counts, illegal)
        if len(own) < 4:
            assert tuple(row)[6:] == cheapest(own)
    assert cr.repair_summaries(cr.repair_turns(turns.limit(0))).count() == 0
