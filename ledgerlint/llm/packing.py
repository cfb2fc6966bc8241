"""Packing of tokenized documents into sequences of fixed length, by bin completion.

Only the number of pieces of each length matters for the plan, so the search runs on that
short table: take the longest piece left, go through the fillings of the space beside it that no
other filling dominates, and follow the best one; go back while a better plan is possible.
The plan is then applied to all pieces in parallel.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlint.session import store_table
from ledgerlint.sources.tables import read_table

CAPACITY = 1024
END_OF_TEXT = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
#: Steps after which the search settles for the best plan found so far.
SEARCH_STEPS = 20_000
_GROUPS = 512
#: ``tiktoken`` runs out of stack on much longer runs of white space.
_LONG_BLANK = 100_000

#: A filling used several times: lengths, longest first, and how often it is used.
Filling = tuple[tuple[int, ...], int]


def fillings(stock: np.ndarray, space: int) -> Iterator[tuple[int, ...]]:
    """All ways to fill a space from stock, least waste first, then longest pieces first."""
    lengths = np.flatnonzero(stock[: space + 1]).tolist()
    # Bit s of reach[i] tells whether the i shortest lengths have pieces that add up to s.
    reach = [1]
    for length in lengths:
        sums, left, pieces = reach[-1], min(int(stock[length]), space // length), 1
        while left:
            pieces = min(pieces, left)
            sums |= (sums << pieces * length) & ((2 << space) - 1)
            left -= pieces
            pieces *= 2
        reach.append(sums)

    def exact(shortest: int, target: int) -> Iterator[tuple[int, ...]]:
        """Fillings of exactly ``target`` by pieces of the ``shortest`` first lengths."""
        if target == 0:
            yield ()
        while target and reach[shortest] >> target & 1:
            shortest -= 1
            length = lengths[shortest]
            for pieces in range(min(int(stock[length]), target // length), 0, -1):
                if reach[shortest] >> (target - pieces * length) & 1:
                    for rest in exact(shortest, target - pieces * length):
                        yield (length,) * pieces + rest

    for target in range(space, -1, -1):
        yield from exact(len(lengths), target)


def dominated(stock: np.ndarray, parts: tuple[int, ...], room: int) -> bool:
    """Whether a piece left in stock fits beside a filling, or in place of some of its pieces.

    ``room`` is what the filling leaves free. A piece that takes the place of others is at least
    as long as they are together, so they fit wherever it would have gone.
    """
    free = stock - np.bincount(np.array(parts, np.int64), minlength=len(stock))
    sums = {0}
    for part in parts:
        sums |= {s + part for s in sums}
    return any(free[s + (s == 0 or s in parts) : s + room + 1].any() for s in sums)


def best_fit(counts: np.ndarray, capacity: int) -> list[Filling]:
    """A plan in which each piece, longest first, goes where the least room is left after it."""
    open_at: dict[int, list[Filling]] = {}
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            room = min((r for r, rows in open_at.items() if r >= length and rows), default=None)
            parts, times = open_at[room].pop() if room is not None else ((), left)
            room = capacity if room is None else room
            each = min(room // length, left)
            used = min(times, left // each)
            left -= used * each
            open_at.setdefault(room - each * length, []).append((parts + (length,) * each, used))
            if parts and times > used:
                open_at[room].append((parts, times - used))
    return [filling for rows in open_at.values() for filling in rows]


def plan_sequences(counts: np.ndarray, capacity: int = CAPACITY, steps: int | None = SEARCH_STEPS) -> list[Filling]:
    """Fillings that hold all pieces in as few sequences as the search finds.

    ``counts[n]`` is the number of pieces of length n, from 0 to ``capacity``. A branch ends as
    soon as its waste rules out a better plan than the best one so far. The search ends when no
    plan can be better, or after ``steps`` steps; with None it goes on until that is proven,
    which can take very long.
    """
    counts = np.asarray(counts, np.int64)
    sizes = np.arange(len(counts))
    total = int(counts @ sizes)
    least = max(-(-total // capacity), int(counts[capacity // 2 + 1 :].sum()))
    best = best_fit(counts, capacity)
    best_size = sum(n for _, n in best)

    def allowed(waste: int) -> int:
        """What a better plan may still waste."""
        return (best_size - 1) * capacity - total - waste

    def branch(stock: np.ndarray, waste: int) -> Iterator[Filling | None]:
        """Undominated fillings with the longest piece in stock; None for each dominated one.

        A single piece comes first if it wastes no more than a sequence's share of what is
        allowed: this saves short pieces for the gaps that only they can fill.
        """
        longest = int(np.flatnonzero(stock)[-1])
        rest = stock.copy()
        rest[longest] -= 1
        space = capacity - longest
        single = tuple(np.flatnonzero(rest[: space + 1])[-1:].tolist())
        thrifty = (space - sum(single)) * -(-int(stock @ sizes) // capacity) <= allowed(waste)
        for parts in chain([single] if thrifty else [], (f for f in fillings(rest, space) if not thrifty or f != single)):
            room = space - sum(parts)
            if room > allowed(waste):
                return
            if dominated(rest, parts, room):
                yield None
                continue
            each = np.bincount([longest, *parts], minlength=len(stock))
            most = int((stock[each > 0] // each[each > 0]).min())
            yield from (((longest, *parts), times) for times in range(most, 0, -1))

    path: list[Filling] = []
    open_nodes = [(counts, 0, branch(counts, 0))] if total else []
    for step in count():
        if not open_nodes or best_size == least or step == steps:
            return best
        stock, waste, options = open_nodes[-1]
        try:
            filling = next(options)
        except StopIteration:
            open_nodes.pop()
            path = path[:-1]
            continue
        if filling is None:
            continue
        parts, times = filling
        waste += times * (capacity - sum(parts))
        if allowed(waste) < 0:
            continue
        left = stock - times * np.bincount(parts, minlength=len(stock))
        if left.any():
            path.append(filling)
            open_nodes.append((left, waste, branch(left, waste)))
        else:
            best = [*path, filling]
            best_size = sum(n for _, n in best)


class Places:
    """Where the pieces of each length go: the n-th one of a length has its own place."""

    def __init__(self, plan: list[Filling]):
        rows, taken, sequence = [], {}, 0
        for parts, times in plan:
            offset = 0
            for length in parts:
                rows.append((length, taken.get(length, 0), sequence, offset))
                taken[length] = taken.get(length, 0) + times
                offset += length
            sequence += times
        self.length, self.start, self.sequence, self.offset = np.array(sorted(rows), np.int64).reshape(-1, 4).T
        self.key = (self.length << 48) + self.start

    def of(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and ranks within a length."""
        row = np.searchsorted(self.key, (length.astype(np.int64) << 48) + rank, side="right") - 1
        return self.sequence[row] + rank - self.start[row], self.offset[row]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each piece (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset``.

    Lengths are from 1 to ``capacity``. All columns are returned. Sequences have no gaps from
    offset 0 on. ``pieces`` is read several times and must give the same rows each time.
    """
    sizes = pieces.groupBy("length").count().collect()  # at most ``capacity`` rows
    counts = np.zeros(capacity + 1, np.int64)
    for row in sizes:
        counts[row["length"]] = row["count"]
    places = Places(plan_sequences(counts, capacity))

    # Ranks within a length come from many small groups, so that no length is one task's work.
    key = ["length", "_group"]
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(_GROUPS)))
    sizes = grouped.groupBy(*key).agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.partitionBy("length").orderBy("_group")) - F.col("_size")
    within = F.row_number().over(Window.partitionBy(*key).orderBy("doc_id", "piece")) - 1
    ranked = grouped.withColumn("_within", within).join(sizes.select(*key, before.alias("_before")), key)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = places.of(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    placed = ranked.withColumn("_place", place("length", F.col("_before") + F.col("_within")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


@lru_cache(2)
def byte_encoder(path: str):
    """An encoder for a byte-level BPE file of the ``tokenizers`` library, with the same ids.

    ``tiktoken`` encodes several times faster. A special token written in a text gets its own id.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    # The file writes bytes as printable characters: those that are not printable are moved up.
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    moved = [b for b in range(256) if b not in set(plain)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): rank for token, rank in content["model"]["vocab"].items() if token not in special}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(2)
def _slow_encoder(path: str):
    """The file as the ``tokenizers`` library reads it, for texts that ``tiktoken`` cannot take."""
    return Tokenizer.from_file(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize whole texts and cut those longer than ``capacity``, the first piece taking the rest.

    Returns ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids_crc32``, a checksum
    of the ids. Each document ends with an end-of-text id; null text is that id alone.
    """

    def encode(text: str) -> list[int]:
        if len(text) > _LONG_BLANK and re.search(rf"\s{{{_LONG_BLANK}}}", text):
            return _slow_encoder(tokenizer).encode(text, add_special_tokens=False).ids
        return byte_encoder(tokenizer).encode(text, allowed_special="all")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*encode(text or ""), END_OF_TEXT], "<u4")
                starts = [0, *range((len(ids) - 1) % capacity + 1, len(ids), capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[a:b].tobytes())))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def packed_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """All documents in sequences of 1024 tokens: where each piece of each document goes.

    ``tokenizer`` is a file of the ``tokenizers`` library; the default one lies in the folder
    named by TOKENIZER_DIR. An empty table gives no rows.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(store_table(token_pieces(docs, path), "pieces"))


def packed_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Pack the whole document table."""
    return packed_documents(read_table(spark, base, "documents"))
