"""Refresh of the vendor register from landed pages, from raw page to published run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

import ledgerlint
from ledgerlint.contract import TableContract
from ledgerlint.operators import dedup, resolve
from ledgerlint.plans import cleaning_runs, history, linking, page_jobs
from ledgerlint.session import output_dir, store_table
from ledgerlint.sources.tables import read_table, write_runs

#: Verdicts after which nothing more is read from a run.
STOPPED = ("template-miss", "shape-change")
CHANGES = ("added", "removed", "changed")


def page_records(records: DataFrame, pages: DataFrame, columns: list[str]) -> DataFrame:
    """Decoded records as a record table: one row per record, pages in the order of their fetch.

    ``records`` has ``page_id``, ``run_id``, ``record_pos`` (within the page) and ``record``, a
    map; ``pages`` has ``page_id`` and ``fetched_at``.
    """
    sizes = records.groupBy("run_id", "page_id").agg(F.count("*").alias("size")).join(pages.select("page_id", "fetched_at"), "page_id")
    earlier = Window.partitionBy("run_id").orderBy("fetched_at", "page_id").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("page_id", "fetched_at", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    return records.join(starts, "page_id").select(
        "run_id", (F.col("start") + F.col("record_pos")).alias("record_pos"), F.col("fetched_at").alias("landed_at"), *[F.col("record")[c].alias(c) for c in columns]
    )


def run_envelopes(manifest: DataFrame, contract: TableContract) -> DataFrame:
    """What each run was made from and with: fetch window, checksums, engine and contract versions."""
    rules = F.sha2(F.lit(repr(contract)), 256)
    return manifest.withColumns({"engine_version": F.lit(ledgerlint.__version__), "spark_version": F.lit(manifest.sparkSession.version), "contract_version": rules})


def matched_counts(records: DataFrame, registry: DataFrame, registry_runs: DataFrame) -> DataFrame:
    """Per vendor run, how many records have a confirmed license or a company of their name.

    ``registry`` holds the rebuilt license records; the run that was current at the vendor run counts.
    """
    vendors = linking.vendor_keys_of(records)
    vendors = vendors.join(resolve.registry_as_of(vendors.select("run_id").distinct(), registry_runs), "run_id")
    found = resolve.confirmed(vendors, resolve.registry_rows(registry.withColumn("record_pos", F.col("key"))))
    return found.groupBy("run_id").agg(F.count_if(F.col("status") != resolve.UNRESOLVED).alias("matched"))


def refresh_from_pages(spark: SparkSession, base: str) -> DataFrame:
    """Take every landed vendor run from raw page to checked, cleaned and matched records.

    Raw pages, run envelopes and drift alarms are stored before a run can stop. A run whose pages
    or records have an unknown shape stops there. All others are cleaned, logged and compared with
    the run before; only those without alarms are published. A rerun replaces what it wrote.
    """
    pages = read_table(spark, base, "landed_pages")
    out = output_dir("refresh-from-pages", pages)
    contract = cleaning_runs.contract_for(spark, base, "vendor")
    verdicts = page_jobs.acquire(spark, base, f"{out}/acquired").select("run_id", "verdict")
    run_envelopes(spark.read.parquet(f"{out}/acquired/manifest"), contract).write.mode("overwrite").parquet(f"{out}/envelopes")

    judged = verdicts.collect()  # One row for each run.
    stopped = [r.run_id for r in judged if r.verdict in STOPPED]
    going = verdicts.filter(~F.col("verdict").isin(*STOPPED)).select("run_id")
    decoded = spark.read.schema("page_id long, record_pos long, record map<string,string>, run_id string").parquet(f"{out}/acquired/records")
    records = store_table(page_records(decoded.join(going, "run_id", "left_semi"), pages, contract.source_names), "page-records")

    cleaned = cleaning_runs.annotated_run(records, contract, with_dedup=False)
    report = cleaning_runs.publish(dedup.mark_survivors(cleaned, contract.dedup_key), contract, out, [r.run_id for r in judged if r.verdict == "drift"], stopped)
    differences = store_table(history.run_differences(cleaned, contract.source_names, going), "differences")
    differing = {r.run_id for r in differences.select("run_id").distinct().collect()}
    write_runs(differences, f"{out}/differences", {r.run_id for r in judged} - differing)

    registry, _ = page_jobs.registry_from_pages(spark, base)
    registry = store_table(registry.select("run_id", "key", *[F.col(k).alias(v) for k, v in page_jobs.REGISTRY_FIELDS.items()]), "page-registry")
    matched = matched_counts(records, registry, pages.filter(F.col("source") == "nclbgc").select("run_id").distinct())

    changes = differences.groupBy("run_id").agg(*[F.count_if(F.col("change") == c).alias(c) for c in CHANGES])
    counts = ["rows_in", "rows_out", "corrections", "violations", "matched"]
    rows = going.join(report, "run_id", "left").join(matched, "run_id", "left").join(changes, "run_id", "left").na.fill(0, [*counts, *CHANGES])
    has_previous = F.lag("run_id").over(Window.orderBy("run_id")).isNotNull()
    rows = rows.withColumn("_previous", has_previous).select("run_id", *counts, *[F.when(F.col("_previous"), F.col(c)).alias(c) for c in CHANGES])
    verdicts.join(rows, "run_id", "left").write.mode("overwrite").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")
