"""Drift alarms kept current while vendor result pages stream in.

Each micro-batch first lands its raw pages (append, partitioned by run), then recomputes
the verdict of every run the batch touched from all landed pages of those runs (a page
landed twice counts once), and overwrites those runs' verdict partitions. The alarm table
is read off the verdicts, so an alarm that stops firing disappears. The stream's
checkpoint records which input was consumed, so a restart neither loses nor repeats work,
and replayed batches only rewrite the same run partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.operators import drift, extract
from ledgerlint.plans.cleaning_runs import contract_for
from ledgerlint.session import few_pages, output_dir
from ledgerlint.sources.tables import read_table, single_file_glob, table_path, write_runs


def evaluate_runs(landed: DataFrame, contract_columns: list[str]) -> DataFrame:
    pages = landed.dropDuplicates(["page_id"])
    text = extract.page_text(pages)
    summary = extract.page_summary(text).join(text.select("page_id", "fetched_at"), "page_id")
    decoded = extract.decoded_data(text).select("page_id", "has_data", "records")
    return drift.run_verdicts(drift.page_facts(summary, decoded, contract_columns)).drop("alarms")


def run_stream(spark: SparkSession, source: str, out: str, contract_columns: list[str], files_per_batch: int = 64) -> None:
    """Take in all page files that have come since the last call with the same ``out``."""
    few_pages(spark)
    schema = spark.read.parquet(source).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    stream = stream.filter((F.col("source") == "evp") & (F.col("kind") == "results"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").partitionBy("run_id").parquet(f"{out}/landed")
        touched = [r.run_id for r in batch.select("run_id").distinct().collect()]
        landed = batch.sparkSession.read.schema(schema).parquet(f"{out}/landed").filter(F.col("run_id").isin(touched))
        write_runs(evaluate_runs(landed, contract_columns), f"{out}/verdicts")

    query = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()


def current_alarms(spark: SparkSession, out: str) -> DataFrame:
    return drift.alarm_rows(spark.read.parquet(f"{out}/verdicts"))


def stream_drift_alarms(spark: SparkSession, base: str) -> DataFrame:
    """The current drift alarms of every vendor run after streaming all landed pages."""
    out = output_dir("stream-drift-alarms", read_table(spark, base, "landed_pages"))
    run_stream(spark, single_file_glob(table_path(base, "landed_pages")), out, contract_for(spark, base, "vendor").source_names)
    return current_alarms(spark, out)
