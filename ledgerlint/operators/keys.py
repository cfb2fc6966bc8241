"""Dense per-run row keys in source order, without a single-partition window.

A global ``row_number`` over a run would funnel the whole run through one task. Instead
positions are cut into fixed-width buckets: each bucket is numbered by its own window
(bounded by the bucket width), and each bucket's start offset is the running sum of the
row counts of the buckets before it. The offsets table holds one row per non-empty bucket,
far smaller than the data; Spark's adaptive execution broadcasts it once its measured size
is under the broadcast threshold and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_WIDTH = 1 << 12


def keyed(df: DataFrame, run_col: str = "run_id", pos_col: str = "record_pos", bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Drop repeated (run, position) copies and add ``ordinal`` and zero-padded ``row_key``.

    Copies are removed in the same shuffle that numbers the rows: rows are clustered by
    (run, bucket) and sorted by position, so a copy directly follows its twin.
    """
    bucket = F.floor(F.col(pos_col) / F.lit(bucket_width))
    staged = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(run_col, "_bucket").orderBy(pos_col)
    numbered = (
        staged.withColumn("_prev", F.lag(pos_col).over(w))
        .withColumn("_local", F.dense_rank().over(w) - 1)
        .filter(F.col("_prev").isNull() | (F.col("_prev") != F.col(pos_col)))
        .drop("_prev")
    )
    counts = staged.groupBy(run_col, "_bucket").agg(F.count_distinct(pos_col).alias("_n"))
    run_w = Window.partitionBy(run_col).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        run_col,
        "_bucket",
        F.coalesce(F.sum("_n").over(run_w), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(run_col)).alias("_run_rows"),
    )
    out = numbered.join(offsets, [run_col, "_bucket"], "inner")
    ordinal = (F.col("_offset") + F.col("_local")).cast("long")
    width = F.greatest(F.length((F.col("_run_rows") - 1).cast("string")), F.lit(1))
    return (
        out.withColumn("ordinal", ordinal)
        .withColumn("row_key", F.lpad(ordinal.cast("string"), width, "0"))
        .withColumn("run_rows", F.col("_run_rows").cast("long"))
        .drop("_bucket", "_local", "_offset", "_run_rows")
    )
