"""Fingerprints that stay similar when a text is edited (context-triggered piecewise hashing).

A rolling hash over the last seven bytes decides where chunks end, so an edit only moves the
boundaries around it. Each chunk adds one character to a signature. A fingerprint holds the
signatures at two chunk sizes, ``size:signature:signature``, and two fingerprints are
compared by edit distance at a size they share.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlint.llm.shingles import mix

#: The chunk size is the power of two that gives about so many chunks. It depends on the length
#: alone, unless a repetitive text would have very few or more than ``MAX_CHUNKS``.
USUAL_CHUNKS = 48
MAX_CHUNKS = 256
_WINDOW = 7
_ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


def _rolling(data: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the seven bytes that end at each position."""
    padded = np.zeros(len(data) + _WINDOW - 1, np.uint32)
    padded[_WINDOW - 1 :] = data
    rolled = np.zeros(len(data), np.uint32)
    for i in range(_WINDOW):
        rolled *= np.uint32(0x01000193)
        rolled += padded[i : i + len(data)]
    rolled ^= rolled >> np.uint32(15)
    rolled *= np.uint32(0x2C1B3C6D)
    return rolled ^ (rolled >> np.uint32(13))


def _ends(rolled: np.ndarray, size: int) -> np.ndarray:
    """Where chunks end that are 2 to the ``size`` bytes long on average."""
    return np.flatnonzero((rolled & np.uint32((1 << size) - 1)) == 0)


def _signature(totals: np.ndarray, weighted: np.ndarray, starts: np.ndarray) -> str:
    """One character for each chunk, from its bytes and their places in the chunk."""
    digest = mix(weighted - starts.astype(np.uint64) * totals)
    return _ALPHABET[(digest >> np.uint64(58)).astype(np.int64)].tobytes().decode()


def fingerprint(text: str | None) -> str:
    """The fingerprint of a whole text. Null counts as empty, which gives ``0::``."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    if not len(data):
        return "0::"
    rolled = _rolling(data)
    size = max(0, round(np.log2(len(data) / USUAL_CHUNKS)))
    ends = _ends(rolled, size)
    while size and len(ends) < USUAL_CHUNKS // 4:
        size -= 1
        ends = _ends(rolled, size)
    while len(ends) >= MAX_CHUNKS:
        size += 1
        ends = _ends(rolled, size)
    values = _BYTES[data]
    starts = np.concatenate([[0], ends[ends < len(data) - 1] + 1])
    totals = np.add.reduceat(values, starts)
    weighted = np.add.reduceat(values * np.arange(1, len(data) + 1, dtype=np.uint64), starts)
    fine = _signature(totals, weighted, starts)
    # The chunks at twice the size are runs of these.
    wide = np.concatenate([[0], np.flatnonzero((rolled[starts[1:] - 1] & np.uint32((2 << size) - 1)) == 0) + 1])
    return f"{size}:{fine}:{_signature(np.add.reduceat(totals, wide), np.add.reduceat(weighted, wide), starts[wide])}"


def fingerprints(text: Column | str) -> Column:
    """Fingerprints of a text column."""

    @F.pandas_udf("string")
    def printed(texts: pd.Series) -> pd.Series:
        return texts.map(fingerprint, na_action=None)

    return printed(text)


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are: 0 to 1, and 1 for equal ones.

    This is one minus the edit distance of the signatures at the finest size both have, as a
    share of the longer one. Fingerprints without a common size are not alike; null gives null.
    """
    a_part, b_part = F.split(a, ":"), F.split(b, ":")
    a_size, b_size = a_part[0].cast("int"), b_part[0].cast("int")

    def near(x: Column, y: Column) -> Column:
        longer = F.greatest(F.length(x), F.length(y))
        return F.when(longer == 0, 1.0).otherwise(1.0 - F.levenshtein(x, y) / longer)

    return (
        F.when(a == b, 1.0).when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
        .when(a_size == b_size, near(a_part[1], b_part[1]))
        .when(a_size + 1 == b_size, near(a_part[2], b_part[1]))
        .when(a_size == b_size + 1, near(a_part[1], b_part[2]))
        .otherwise(0.0)
    )
