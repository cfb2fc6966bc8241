"""Removal of lines that many documents share, reversible document by document.

The state is an exact table of reference counts: line key -> number of documents holding
it. Sharded cuckoo filters over the keys at or above the limit let tasks skip nearly all
other lines before the exact table is consulted. Both take insertions and deletions, so a
document that is withdrawn leaves no trace: its lines' counts fall, and lines that fall
below the limit come back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.llm.rows import row_hash
from ledgerlint.session import store_table
from ledgerlint.sources.tables import read_table

#: A line found in this many documents is dropped everywhere.
MIN_DOCUMENTS = 10
SHARDS = 64
#: Filters are sent to the tasks up to this size; beyond it every line goes to the exact join.
MAX_FILTER_BYTES = 32 * 2**20
_SLOTS = 4
_KICKS = 500
_KEY = ["high", "low"]


class CuckooFilter:
    """A set of 64-bit hashes kept as 16-bit marks, with deletion and no false negatives.

    Each hash has two possible buckets of four marks. A full pair of buckets pushes an older
    mark to its other bucket. When that does not end, the filter reports it, and its owner
    builds a larger one from the exact keys.
    """

    def __init__(self, buckets: int, marks: np.ndarray | None = None):
        self.marks = np.zeros((buckets, _SLOTS), np.uint16) if marks is None else marks

    @classmethod
    def of(cls, hashes: np.ndarray) -> CuckooFilter:
        """The smallest filter that holds all of the hashes."""
        buckets = 1 << max(2, int(np.ceil(np.log2(max(1, len(hashes)) / _SLOTS / 0.8))))
        while True:
            built = cls(buckets)
            if all(built.insert(int(h)) for h in hashes.astype(np.uint64)):
                return built
            buckets *= 2

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(0, np.frombuffer(data, np.uint16).reshape(-1, _SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.marks.tobytes()

    def _places(self, hashes):
        """Marks and both buckets of hashes; either bucket leads to the other by the mark alone."""
        mark = (hashes >> 48) | (hashes >> 48 == 0)
        first = hashes & (len(self.marks) - 1)
        return mark, first, self._other(first, mark)

    def _other(self, bucket, mark):
        return bucket ^ ((mark * 0x5BD1E995) & (len(self.marks) - 1))

    def insert(self, value: int) -> bool:
        mark, here, there = self._places(value)
        for bucket in (here, there):
            free = np.flatnonzero(self.marks[bucket] == 0)
            if len(free):
                self.marks[bucket, free[0]] = mark
                return True
        for kick in range(_KICKS):
            slot = (mark + kick) % _SLOTS
            mark, self.marks[there, slot] = int(self.marks[there, slot]), mark
            there = self._other(there, mark)
            free = np.flatnonzero(self.marks[there] == 0)
            if len(free):
                self.marks[there, free[0]] = mark
                return True
        return False

    def delete(self, value: int) -> bool:
        """Take out one mark of a hash that was inserted before."""
        mark, here, there = self._places(value)
        for bucket in (here, there):
            found = np.flatnonzero(self.marks[bucket] == mark)
            if len(found):
                self.marks[bucket, found[0]] = 0
                return True
        return False

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        hashes = hashes.astype(np.uint64)
        top = hashes >> np.uint64(48)
        mark = np.where(top == 0, np.uint64(1), top)
        size = np.uint64(len(self.marks) - 1)
        first = hashes & size
        other = first ^ ((mark * np.uint64(0x5BD1E995)) & size)
        wanted = mark.astype(np.uint16)[:, None]
        return (self.marks[first.astype(np.int64)] == wanted).any(axis=1) | (self.marks[other.astype(np.int64)] == wanted).any(axis=1)


def line_keys(text: str | None) -> list[bytes]:
    """The key of each line: ASCII white space stripped at both ends, A-Z lower-cased."""
    return [line.strip().lower() for line in (text or "").encode("utf-8", "replace").split(b"\n")]


def _digests(keys: list[bytes]) -> np.ndarray:
    """128-bit digests as two signed columns."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), ">i8").reshape(-1, 2).astype(np.int64)


def _distinct_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            keys = [k for text in batch["text"].iloc[start : start + 256] for k in set(line_keys(text)) if k]
            if keys:
                rows = pd.DataFrame(_digests(keys), columns=_KEY)
                yield rows.groupby(_KEY, as_index=False).size().rename(columns={"size": "documents"})


def line_references(docs: DataFrame) -> DataFrame:
    """In how many documents each non-empty line occurs: ``high``, ``low``, ``documents``."""
    counted = docs.select("text").mapInPandas(_distinct_keys, "high long, low long, documents long")
    return counted.groupBy(*_KEY).agg(F.sum("documents").alias("documents"))


def add_documents(references: DataFrame, docs: DataFrame) -> DataFrame:
    """Reference counts after documents arrive."""
    return _merged(references, line_references(docs))


def remove_documents(references: DataFrame, docs: DataFrame) -> DataFrame:
    """Reference counts after documents that were added before are withdrawn."""
    return _merged(references, line_references(docs).withColumn("documents", -F.col("documents")))


def _merged(references: DataFrame, change: DataFrame) -> DataFrame:
    both = references.select(*_KEY, "documents").unionByName(change)
    return both.groupBy(*_KEY).agg(F.sum("documents").alias("documents")).filter(F.col("documents") > 0)


def _shard() -> Column:
    return F.pmod(F.col("high"), F.lit(SHARDS)).cast("int").alias("shard")


def build_filters(references: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """One cuckoo filter (``shard``, ``marks``) for each shard that has lines at the limit."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"shard": rows["shard"].iloc[:1], "marks": [CuckooFilter.of(rows["low"].to_numpy()).to_bytes()]})

    common = references.filter(F.col("documents") >= min_documents)
    return common.select(_shard(), "low").groupBy("shard").applyInPandas(build, "shard int, marks binary")


def update_filters(filters: DataFrame, before: DataFrame, after: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Filters after a change of the reference counts, touching only lines that crossed the limit.

    A shard that runs full is built anew from the exact counts ``after`` the change.
    """
    old = before.filter(F.col("documents") >= min_documents).select(*_KEY, F.lit(1).alias("was"))
    new = after.filter(F.col("documents") >= min_documents).select(*_KEY, F.lit(1).alias("is"))
    crossed = old.join(new, _KEY, "full").filter(F.col("was").isNull() | F.col("is").isNull()).select(_shard(), "low", F.col("is").isNotNull().alias("add"))

    def update(have: pd.DataFrame, change: pd.DataFrame) -> pd.DataFrame:
        shard = (have if len(have) else change)["shard"].iloc[:1]
        kept = CuckooFilter.from_bytes(have["marks"].iloc[0]) if len(have) else CuckooFilter.of(np.empty(0))
        hashes = change["low"].to_numpy().astype(np.uint64)
        for value in hashes[~change["add"].to_numpy(bool)]:
            kept.delete(int(value))
        fits = all(kept.insert(int(value)) for value in hashes[change["add"].to_numpy(bool)])
        return pd.DataFrame({"shard": shard, "marks": [kept.to_bytes() if fits else None]})

    grouped = filters.groupBy("shard").cogroup(crossed.groupBy("shard"))
    updated = store_table(grouped.applyInPandas(update, "shard int, marks binary"), "filters")
    full = updated.filter(F.col("marks").isNull()).select("shard")
    rebuilt = build_filters(after.join(full, F.pmod(F.col("high"), F.lit(SHARDS)) == F.col("shard"), "left_semi"), min_documents)
    return updated.filter(F.col("marks").isNotNull()).unionByName(rebuilt)


def _sent_filters(filters: DataFrame):
    """The filters as a broadcast, or None when they are larger than the limit."""
    size = filters.agg(F.sum(F.length("marks"))).first()[0] or 0
    if size > MAX_FILTER_BYTES:
        return None
    return filters.sparkSession.sparkContext.broadcast({r["shard"]: bytes(r["marks"]) for r in filters.collect()})


def drop_common_lines(docs: DataFrame, references: DataFrame | None = None, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Drop lines found in at least ``min_documents`` documents from every document.

    ``docs`` needs ``text``; all its columns are returned with the remaining lines in
    ``text``, ``n_lines`` (before) and ``n_dropped``; earlier columns of these two names are
    replaced. Null text stays null and counts as one empty line. Empty lines always stay.
    Repeated rows are documents of their own. ``references`` are the counts to apply, by
    default those of ``docs`` itself.
    """
    references = store_table(line_references(docs) if references is None else references, "lines")
    common = references.filter(F.col("documents") >= min_documents).select(*_KEY)
    sent = _sent_filters(store_table(build_filters(references, min_documents), "filters"))

    def hits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filters = None if sent is None else {k: CuckooFilter.from_bytes(v) for k, v in sent.value.items()}
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.iloc[start : start + 256]
                keys = [line_keys(t) for t in part["text"]]
                counts = [len(k) for k in keys]
                flat = [k for own in keys for k in own]
                digest = _digests(flat)
                found = np.array([bool(k) for k in flat])
                if filters is not None:
                    shard = digest[:, 0] % SHARDS
                    for s in np.unique(shard):
                        own = np.flatnonzero(shard == s)
                        found[own] &= filters[s].contains(digest[own, 1]) if s in filters else False
                owner = np.repeat(np.arange(len(part)), counts)[found]
                line = np.concatenate([np.arange(n) for n in counts])[found]
                yield pd.DataFrame({
                    "_id": part["_id"].to_numpy()[owner], "_text": part["_text"].to_numpy()[owner], "line": line,
                    "high": digest[found, 0], "low": digest[found, 1],
                })

    # A row is known by a hash of its columns and one of its text, so ids may repeat or be null.
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text", row_hash(docs).alias("_id"), F.xxhash64("text", F.lit(1)).alias("_text"))
    found = rows.select("text", "_id", "_text").mapInPandas(hits, "_id long, _text long, line int, high long, low long")
    dropped = found.join(common, _KEY).groupBy("_id", "_text").agg(F.collect_set("line").alias("drop"))

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def keep(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
        kept = []
        for text, drop in zip(texts, drops):
            lines = (text or "").split("\n")
            gone = set() if drop is None else set(drop)
            kept.append((text if not gone else "\n".join(x for i, x in enumerate(lines) if i not in gone), len(lines), len(gone)))
        return pd.DataFrame(kept, columns=["text", "n_lines", "n_dropped"])

    joined = rows.drop("text").join(dropped, ["_id", "_text"], "left").withColumn("kept", keep("row.text", "drop"))
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(*[F.col("kept.text") if c == "text" else F.col("row")[c].alias(c) for c in columns], "kept.n_lines", "kept.n_dropped")


def deduplicated_lines(spark: SparkSession, base: str) -> DataFrame:
    """What line removal leaves of each document: line counts and a digest of the kept text."""
    out = drop_common_lines(read_table(spark, base, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
