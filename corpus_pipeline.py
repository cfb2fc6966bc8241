"""The corpus pipeline: from raw documents to packed training sequences.

Each stage reads what the stage before it kept, written as Parquet, so a stage can be run
again by itself and no stage repeats another's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.llm.language import accepted_documents
from ledgerlint.llm.line_dedup import drop_common_lines
from ledgerlint.llm.near_duplicates import keep_one_of_each
from ledgerlint.llm.packing import packed_documents
from ledgerlint.llm.secrets import redact_secrets
from ledgerlint.session import short_batches, store_table
from ledgerlint.sources.tables import read_table


def _measured(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` up to date with a text that has changed."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep documents in a known language; null and empty texts go with the rejected ones."""
    short_batches(spark)
    return accepted_documents(docs)


def lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop lines that many documents share; every document and column stays."""
    short_batches(spark)
    # The result also has counts, which must not replace columns that happen to have their names.
    names = {c: c if c == "text" else f"own_{c}" for c in docs.columns}
    kept = drop_common_lines(docs.withColumnsRenamed(names))
    return _measured(kept.select(*[F.col(own).alias(c) for c, own in names.items()]))


def near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near copies; documents without words are no copies."""
    short_batches(spark)
    return keep_one_of_each(docs)


def secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    short_batches(spark)
    return _measured(redact_secrets(docs))


def packing(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Place all documents in sequences of 1024 tokens; an empty one takes a single token."""
    short_batches(spark)
    return packed_documents(docs)


STAGES = [
    ("language identification", languages),
    ("line deduplication", lines),
    ("near-duplicate removal", near_duplicates),
    ("secret scan", secrets),
    ("sequence packing", packing),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the document table of a folder."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = store_table(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
