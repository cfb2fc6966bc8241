"""Exact best matches by inner product, found without random access to the vectors.

Each component of the vectors is a list sorted by value. For a query, the lists are read from
their better ends, those that matter most first. What has been read of a vector gives a lower
and an upper bound of its score; a vector leaves once its upper bound is below the k-th best
lower bound. When few are left, their scores are resolved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.session import store_table
from ledgerlint.sources.tables import read_table

#: Vectors in one task's lists, and queries that it answers at a time.
BLOCK, QUERIES = 8192, 4096
_PARTS = 4


class SortedLists:
    """The components of a block of integer vectors, each sorted by value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[by_id], vectors[by_id]
        self.order = np.argsort(self.vectors, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(self.vectors.T, self.order, axis=1)

    def best(self, query: np.ndarray, k: int, own_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors but the query's own; equal scores by smaller id."""
        count = len(self.ids)
        lists = np.flatnonzero(query)
        weight = query[lists]
        up = weight > 0
        worst = weight * np.where(up, self.values[lists, 0], self.values[lists, -1])
        gap = weight * np.where(up, self.values[lists, -1], self.values[lists, 0]) - worst
        lower = np.full(count, worst.sum())
        unread = np.ones((len(lists), count), np.float32)
        depth = np.zeros(len(lists), np.int64)
        step = max(1, -(-count // _PARTS))
        others = self.ids != own_id
        left = np.flatnonzero(others)
        while len(left) > max(4 * k, count // 100) and gap.any():
            for i in np.flatnonzero(2 * gap >= gap.max()):
                column = lists[i]
                start, end = depth[i], min(count, depth[i] + step)
                part = slice(count - end, count - start) if up[i] else slice(start, end)
                rows = self.order[column, part]
                lower[rows] += weight[i] * self.values[column, part] - worst[i]
                unread[i, rows] = 0
                depth[i] = end
                at = count - 1 - end if up[i] else end
                gap[i] = weight[i] * self.values[column, at] - worst[i] if end < count else 0
            # Single precision is enough for a bound once it is rounded up.
            upper = lower + 1.0001 * (gap.astype(np.float32) @ unread) + 1
            if len(left) > k:
                left = left[upper[left] >= np.partition(lower[left], len(left) - k)[len(left) - k]]
        scores = self.vectors[left] @ query
        top = np.lexsort((self.ids[left], -scores))[:k]
        return self.ids[left][top], scores[top]


def scaled_vectors(table: DataFrame, scale: int = 256) -> DataFrame:
    """Vectors (``vec_id``, ``embedding``) as integers floor(scale * x), in ``vector``.

    Vectors that are null or hold a null or non-finite component are left out, as are
    rows without an id. An empty vector scores 0 with all others. Of rows that repeat an id, the smallest vector counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = table.filter(F.col("vec_id").isNotNull() & finite)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return usable.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors are filled with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def best_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k vectors with the highest inner product for each query (``vec_id``, ``vector`` both).

    Returns ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``; fewer rows where there are
    fewer other vectors. A vector with the query's id is its own and never a match. Every
    block of vectors meets every block of queries, each pair of blocks in a task of its own.
    """
    blocks = max(1, -(-vectors.count() // BLOCK))
    parts = max(1, -(-queries.count() // QUERIES))

    def dealt(table: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        place = F.pmod(F.xxhash64("vec_id"), F.lit(own_count)).alias(own)
        return table.select("vec_id", "vector", place, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_count - 1).cast("long"))).alias(other))

    def search(mine: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(mine) and len(asked):
            width = max(1, *map(len, mine["vector"]), *map(len, asked["vector"]))
            lists = SortedLists(mine["vec_id"].to_numpy(), _matrix(mine["vector"], width))
            for query_id, query in zip(asked["vec_id"], _matrix(asked["vector"], width)):
                rows += [(query_id, v, s) for v, s in zip(*lists.best(query, k, query_id))]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    place = ["block", "part"]
    pairs = dealt(vectors, "block", blocks, "part", parts).groupBy(*place).cogroup(dealt(queries, "part", parts, "block", blocks).groupBy(*place))
    found = pairs.applyInPandas(search, "query_id long, vec_id long, score long")
    best = found.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id"))).alias("best"))
    ranked = best.select("query_id", F.posexplode(F.slice("best", 1, k)).alias("rank", "match"))
    return ranked.select("query_id", (F.col("rank") + 1).cast("int").alias("rank"), "match.vec_id", (-F.col("match.order")).alias("score"))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all the others."""
    vectors = store_table(scaled_vectors(read_table(spark, base, "embeddings")), "vectors")
    return best_matches(vectors, vectors.filter(F.col("vec_id") % 50 == 0))
