"""Repair of conversations whose turns were lost, emptied, repeated or given a wrong role.

A conversation is sound when it may start with one system turn and then alternates user and
assistant turns, ending with an assistant turn. The cheapest edits that make it sound are found
by a Viterbi search. Its paths form a tree of back pointers that counts how many children each
node has: a path that loses is cut back to the last fork, and as soon as all surviving paths
share their first edits, those are handed out. Memory thus follows the unresolved part of one
conversation and not its length.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: What the turns kept so far end with: nothing, a system, a user or an assistant turn.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_AFTER = {"s": {_NOTHING: _SYSTEM}, "u": {_NOTHING: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "a": {_USER: _ASSISTANT}}
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_ALTERNATE = {_NOTHING: _USER, _SYSTEM: _USER, _ASSISTANT: _USER, _USER: _ASSISTANT}
_LEGAL = {"su", "ua", "au"}
EDITS = "turn long, edit string, fault string, old_role string, role string, text string, cost long"


class _Node:
    """An edit in the tree of surviving paths."""

    __slots__ = ("parent", "children", "edits")

    def __init__(self, parent: _Node | None, edits: list[tuple]):
        self.parent, self.edits, self.children = parent, edits, set()
        if parent is not None:
            parent.children.add(self)


def _moves(initial: str, forced: bool) -> dict[int, list[tuple[int, str, int, int]]]:
    """What can be done with a turn: by state, the next state, edits, cost and turns inserted."""
    moves = {}
    for start in range(4):
        found, state = [], start
        for inserted in range(2):
            spent, before = inserted * INSERT_COST, INSERT * inserted
            found.append((state, before + DELETE, spent + DELETE_COST, inserted))
            if not forced:
                if state in _AFTER.get(initial, ()):
                    found.append((_AFTER[initial][state], before + KEEP, spent, inserted))
                found.append((_ALTERNATE[state], before + REROLE, spent + REROLE_COST, inserted))
            state = _ALTERNATE[state]
        moves[start] = found
    return moves


_MOVES = {(initial, forced): _moves(initial, forced) for initial in ("s", "u", "a", "") for forced in (False, True)}


class Repair:
    """The search over one conversation, turn by turn."""

    def __init__(self):
        self.root = _Node(None, [])
        #: By state: cost, place among the survivors' edits in ASCII order, and the last node.
        self.alive = {_NOTHING: (0, 0, self.root)}

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> Iterator[tuple]:
        """Take the next turn and hand out the edits that are settled by it."""
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        moves = _MOVES[role[:1] if role[:1] in _AFTER else "", fault in (BLANK, DUPLICATE)]
        best = {}
        for state, (cost, place, _) in self.alive.items():
            for after, edits, spent, inserted in moves[state]:
                # Survivors before this turn differ in their edits, none of which starts another's,
                # so their places compare whole paths; only then do the new edits count.
                key = (cost + spent + (extra if edits[-1] != DELETE else 0), place, edits, state, inserted)
                if after not in best or key < best[after]:
                    best[after] = key
        order = {key[1:3]: i for i, key in enumerate(sorted(best.values(), key=lambda k: k[1:3]))}
        ranked = {after: (key[0], order[key[1:3]]) for after, key in best.items()}
        before, alive = self.alive, {}
        for after, (cost, place) in ranked.items():
            if any(_outdone(after, (cost, place), state, other) for state, other in ranked.items() if state != after):
                continue
            _, _, edits, state, inserted = best[after]
            done = [_inserted(state)] if inserted else []
            kept = edits[-1] != DELETE
            new_role = _ROLES[after] if edits[-1] == REROLE else role
            spent = {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST}[edits[-1]] + (extra if kept else 0)
            done.append((turn, edits[-1], fault, role, new_role if kept else None, text if kept else None, spent))
            alive[after] = (cost, place, _Node(before[state][2], done))
        self.alive = alive
        for _, _, node in before.values():
            while not node.children and node.parent is not None:
                node.parent.children.discard(node)
                node = node.parent
        while len(self.root.children) == 1:
            self.root = self.root.children.pop()
            self.root.parent = None
            yield from self.root.edits
            self.root.edits = []

    def finish(self) -> Iterator[tuple]:
        """The edits that are left once there are no more turns."""
        ends = []
        for state, (cost, place, node) in self.alive.items():
            added = []
            while state in (_SYSTEM, _USER):
                added.append(_inserted(state))
                state = _ALTERNATE[state]
            ends.append((cost + INSERT_COST * len(added), place, len(added), added, node))
        *_, added, node = min(ends, key=lambda e: e[:3])
        path = []
        while node is not None:
            path.append(node.edits)
            node = node.parent
        for edits in reversed(path):
            yield from edits
        yield from added


def _inserted(state: int) -> tuple:
    return None, INSERT, None, None, _ROLES[_ALTERNATE[state]], "", INSERT_COST


def _outdone(state: int, own: tuple[int, int], by: int, other: tuple[int, int]) -> bool:
    """Whether a survivor can go because another one reaches all it can, at no more cost.

    Inserting turns leads from one state to another. An assistant turn allows all that a system
    turn does. Only an empty start can keep a system turn, which others delete instead.
    """
    steps = 0
    while by != state and steps < 2:
        if state == _SYSTEM and by == _ASSISTANT:
            break
        if state == _NOTHING and by == _ASSISTANT:
            return other[0] + INSERT_COST * steps + DELETE_COST < own[0]
        by, steps = _ALTERNATE[by], steps + 1
    if by != state and not (state == _SYSTEM and by == _ASSISTANT):
        return False
    return (other[0] + INSERT_COST * steps, other[1]) < own


def repair_turns(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make each conversation sound, in order, with the repaired turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Each turn becomes one row with
    ``edit`` K (keep), R (other role) or D (delete); I rows are inserted turns without text.
    Blank turns and repetitions of a role and text are always deleted. Of equally cheap repairs,
    the one whose edits come first in ASCII order is taken. ``role`` and ``text`` are null for
    deleted turns.

    Turns are taken by ``turn``, nulls first, then by role and text, so repeated rows follow each
    other. Null roles and texts count as one space. Other columns are not read; an empty table
    gives no rows. A conversation's rows come out together and in order, which
    ``repair_summaries`` relies on. One task reads one conversation, as a stream: its turns depend
    on each other, and Spark sorts them on disk if need be.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text"))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text).repartition("conv_id")
    # Equal texts meet by their hash, so that long ones are seldom compared.
    same = Window.partitionBy("conv_id", F.xxhash64("role", "text"), "role", "text").orderBy(F.asc_nulls_first("turn"))
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(last == "", BLANK).when(F.row_number().over(same) > 1, DUPLICATE).when(~last.isin(".", "!", "?"), TRUNCATED)
    ordered = rows.withColumn("fault", fault).sortWithinPartitions(F.asc_nulls_first("conv_id"), F.asc_nulls_first("turn"), "role", "text")

    def repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["conv_id", *re.findall(r"(\w+) \w+", EDITS)]
        current, search = None, None
        for batch in batches:
            out = []
            columns = (batch[c].astype(object).where(batch[c].notna(), None) for c in ("conv_id", "turn", "role", "text", "fault"))
            for conv_id, turn, role, text, fault in zip(*columns):
                if search is None or conv_id != current:
                    out += [(current, *edit) for edit in search.finish()] if search else []
                    current, search = conv_id, Repair()
                out += [(conv_id, *edit) for edit in search.add(turn, role, text, fault)]
            yield _frame(out, names)
        if search:
            yield _frame([(current, *edit) for edit in search.finish()], names)

    return ordered.mapInPandas(repaired, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {EDITS}")


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=names, dtype=object)
    return frame.astype({"turn": "Int64", "cost": "int64"})


class _Summary:
    """Counts and digests of one conversation, from its edits in order."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.first = self.last = self.before = None
        self.distinct = self.illegal = self.cost = self.kept = 0
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.audit, self.digest = [], hashlib.sha256()

    def add(self, turn, edit, fault, old_role, role, text, cost):
        self.cost += cost
        self.audit.append(edit)
        if edit != DELETE:
            self.digest.update((("\n" if self.kept else "") + f"{role}:{text}").encode("utf-8", "replace"))
            self.kept += 1
        if edit == INSERT:
            return
        if fault:
            self.faults[fault] += 1
        if self.before is not None:
            self.illegal += self.before[:1] + old_role[:1] not in _LEGAL
        self.before = old_role
        if turn is not None:
            self.distinct += turn != self.last
            self.first, self.last = turn if self.first is None else self.first, turn

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def repair_summaries(edits: DataFrame) -> DataFrame:
    """One row for each conversation that ``repair_turns`` returned, read as it comes from there.

    ``gaps`` is the number of turn numbers missing between the first and the last; ``blank``,
    ``duplicate`` and ``truncated`` count faults; ``illegal`` counts neighbours whose roles may
    not follow each other; ``audit`` lists the edits and ``repaired_sha256`` covers the result.
    """
    names = ["conv_id", "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "audit", "repaired_sha256"]

    def summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        for batch in batches:
            out = []
            for conv_id, *edit in zip(*(batch[c].astype(object).where(batch[c].notna(), None) for c in batch)):
                if current is None or current.conv_id != conv_id:
                    out += [current.row()] if current else []
                    current = _Summary(conv_id)
                current.add(*edit)
            yield pd.DataFrame(out, columns=names)
        if current:
            yield pd.DataFrame([current.row()], columns=names)

    kind = edits.schema["conv_id"].dataType.simpleString()
    return edits.mapInPandas(summaries, f"conv_id {kind}, " + ", ".join(f"{n} long" for n in names[1:7]) + ", audit string, repaired_sha256 string")
