"""Hashes of whole rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_hash(table: DataFrame) -> Column:
    """A 64-bit hash of all columns. Spark cannot hash maps; those are hashed as text."""
    return F.xxhash64(*[F.col(f"`{f.name}`").cast("string") if "map<" in f.dataType.simpleString() else F.col(f"`{f.name}`") for f in table.schema])
