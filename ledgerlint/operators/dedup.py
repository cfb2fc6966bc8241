"""Survivor-based deduplication that keeps track of every dropped row.

Within a run and dedup key, the survivor is the row with the most non-blank cells, the
earliest ordinal on a tie. A blank key part matches nothing, so such rows always survive.

The best row per key is found with a grouped ``min`` over (−fill, ordinal), which Spark
pre-aggregates on the map side, so a key that holds a large share of the rows is reduced
before the shuffle. Rows then meet their key's best through an equi-join; rows with a
blank key part get a unique join key (their ordinal) so they spread over all partitions
instead of piling into one, and adaptive skew-join handling splits any remaining hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint.operators.cleaning import FILL

SURVIVOR = "_survivor"
SURVIVING_KEY = "_surviving_row_key"
DEDUP_VALUE = "_dedup_value"


def mark_survivors(annotated: DataFrame, key: list[str], run_col: str = "run_id") -> DataFrame:
    """Add survivor flag, the survivor's row_key and the dedup value to every row."""
    blank = None
    for k in key:
        cond = F.col(k) == ""
        blank = cond if blank is None else (blank | cond)
    guard = F.when(blank, F.col("ordinal")).otherwise(F.lit(-1)).cast("long")
    staged = annotated.withColumn("_guard", guard)
    best = (
        staged.filter(F.col("_guard") == -1)
        .groupBy(run_col, *key, "_guard")
        .agg(F.min(F.struct((-F.col(FILL)).alias("neg_fill"), F.col("ordinal").alias("ordinal"), F.col("row_key").alias("row_key"))).alias("_best"))
    )
    joined = staged.join(best, [run_col, *key, "_guard"], "left")
    survivor = F.col("_best").isNull() | (F.col("_best.ordinal") == F.col("ordinal"))
    return (
        joined.withColumn(SURVIVOR, survivor)
        .withColumn(SURVIVING_KEY, F.coalesce(F.col("_best.row_key"), F.col("row_key")))
        .withColumn(DEDUP_VALUE, F.concat_ws(" | ", *[F.col(k) for k in key]))
        .drop("_guard", "_best")
    )


def survivors(marked: DataFrame) -> DataFrame:
    return marked.filter(F.col(SURVIVOR))


def drops(marked: DataFrame, run_col: str = "run_id") -> DataFrame:
    return marked.filter(~F.col(SURVIVOR)).select(
        run_col,
        F.col("row_key").alias("dropped_row_key"),
        F.col(SURVIVING_KEY).alias("surviving_row_key"),
        F.col(DEDUP_VALUE).alias("dedup_value"),
    )
