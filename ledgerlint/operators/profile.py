"""Values-free profiles of raw runs, computed with one grouped pass per question.

Counts are computed wide (one aggregate per column inside a single ``groupBy(run_id)``)
and unpivoted afterwards, so the table is scanned once and only per-run results are
shuffled. Personal ("red") columns only ever yield blank and filled counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def long_cells(df: DataFrame, ids: list[str], columns: list[str], value: Column | None = None) -> DataFrame:
    """(ids..., column, value) for every listed column; ``value`` maps a column name to a cell."""
    def cell(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit("")) if value is None else value(c)

    return df.select(*ids, F.inline(F.array(*[F.struct(F.lit(c).alias("column"), cell(c).alias("value")) for c in columns])))


def blank_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(run_id, column, blank, rows) with one wide aggregate."""
    aggs = [F.count_if(F.coalesce(F.col(c), F.lit("")) == "").alias(f"_b{i}") for i, c in enumerate(columns)]
    wide = df.groupBy("run_id").agg(F.count("*").alias("rows"), *aggs)
    return wide.select(
        "run_id", "rows",
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_b{i}").cast("long").alias("blank")) for i, c in enumerate(columns)])),
    )


def run_profile(df: DataFrame, columns: list[str], vocab: list[str], red: list[str]) -> DataFrame:
    """Sections records, blank, values (non-red vocabulary) and red (blank/filled only)."""
    blanks = blank_counts(df, columns)
    records = blanks.select("run_id", "rows").distinct().select(
        "run_id", F.lit("records").alias("section"), F.lit("").alias("column"), F.lit("").alias("value"), F.col("rows").cast("long").alias("count"), F.lit(0).cast("long").alias("first")
    )
    blank = blanks.select("run_id", F.lit("blank").alias("section"), "column", F.lit("").alias("value"), F.col("blank").alias("count"), F.lit(0).cast("long").alias("first"))
    red_set = set(red)
    first_of = lambda cell, is_blank: F.min(F.when((cell == "") == is_blank, F.col("record_pos")))
    red_rows = (
        long_cells(df, ["run_id", "record_pos"], red)
        .groupBy("run_id", "column")
        .agg(*[F.struct(F.lit(name).alias("value"), F.count_if((F.col("value") == "") == is_blank).alias("count"), first_of(F.col("value"), is_blank).alias("first")).alias(name) for name, is_blank in (("blank", True), ("filled", False))])
        .select("run_id", F.lit("red").alias("section"), "column", F.inline(F.array("blank", "filled")))
    )
    vocab_cols = [c for c in vocab if c not in red_set]
    parts = [records, blank, *([red_rows] if red else [])]
    if vocab_cols:
        values = (
            long_cells(df, ["run_id", "record_pos"], vocab_cols)
            .groupBy("run_id", "column", "value")
            .agg(F.count("*").alias("count"), F.min("record_pos").alias("first"))
            .select("run_id", F.lit("values").alias("section"), "column", "value", F.col("count").cast("long"), F.col("first").cast("long"))
        )
        parts.append(values)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    w = Window.partitionBy("run_id", "section", "column").orderBy(F.desc("count"), F.asc("first"), F.asc("value"))
    return out.withColumn("rank", F.row_number().over(w).cast("int")).drop("first")


def missingness(df: DataFrame, columns: list[str], table: str, missing: Column | None = None) -> DataFrame:
    """Per run and column: missing count and share, rank by share, and the table average."""
    blanks = blank_counts(df, columns)
    w = Window.partitionBy("run_id")
    out = blanks.withColumn("share", F.col("blank") / F.col("rows"))
    return out.select(
        F.lit(table).alias("source_table"), "run_id", "column", F.col("blank").alias("missing"), "share",
        F.rank().over(w.orderBy(F.desc("share"))).cast("int").alias("rank"),
        F.avg("share").over(w).alias("table_avg"),
    )
