"""Reproducible audit samples and the category values a sample fails to cover."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlint.contract import TableContract
from ledgerlint.operators import dedup
from ledgerlint.plans import privacy
from ledgerlint.plans.cleaning_runs import annotated_run, contract_for, public_table
from ledgerlint.session import output_dir, store_table
from ledgerlint.sources.tables import distinct_records, read_table


class PersonalDataError(RuntimeError):
    """A table that is about to be published still holds an email or a phone number."""


def proportion_size(population: int, confidence_z: float = 1.96, p: float = 0.5, margin: float = 0.05) -> int:
    """Sample size for estimating a proportion, with the finite-population correction."""
    n0 = confidence_z * confidence_z * p * (1 - p) / (margin * margin)
    return math.ceil(n0 / (1 + (n0 - 1) / population))


def acceptance_size(confidence: float = 0.95, defect_rate: float = 0.05) -> int:
    """Zero-defect acceptance sample size: ceil(ln(1 - confidence) / ln(1 - defect rate))."""
    return math.ceil(math.log(1 - confidence) / math.log(1 - defect_rate))


N0 = 1.96 * 1.96 * 0.25 / (0.05 * 0.05)
MAX_PROPORTION = math.ceil(N0)


def sample_rows(records: DataFrame) -> DataFrame:
    """Both sample modes for every run: (mode, run_id, record_pos, sample_size).

    Rows are ranked per run by a hash of (run_id, record_pos), so the choice depends on the
    row alone. The rank filter uses a literal bound (the largest possible sample), which
    lets Spark keep only that many rows per run in each partition before the shuffle.
    """
    rows = records.select("run_id", "record_pos").distinct()
    sizes = rows.groupBy("run_id").agg(F.count("*").alias("n"))
    prop = F.ceil(F.lit(N0) / (1 + (F.lit(N0) - 1) / F.col("n"))).cast("long")
    acc = F.least(F.lit(acceptance_size()), F.col("n")).cast("long")
    sizes = sizes.select("run_id", F.inline(F.array(
        F.struct(F.lit("proportion").alias("mode"), prop.alias("sample_size")),
        F.struct(F.lit("acceptance").alias("mode"), acc.alias("sample_size")),
    )))
    w = Window.partitionBy("run_id").orderBy(F.xxhash64("run_id", "record_pos"), "record_pos")
    ranked = rows.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= MAX_PROPORTION)
    return ranked.join(sizes, "run_id").filter(F.col("_rank") <= F.col("sample_size")).select("mode", "run_id", "record_pos", "sample_size")


def audit_sample(spark: SparkSession, base: str) -> DataFrame:
    """Proportion and acceptance audit samples of every vendor run."""
    return sample_rows(read_table(spark, base, "vendor_records"))


def coverage_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Vocabulary and flag values that a run has but its proportion sample lacks."""
    contract = contract_for(spark, base, "vendor")
    cols = [c.source_name for c in contract.columns if c.role in ("vocab", "flag")]
    df = distinct_records(read_table(spark, base, "vendor_records"))
    sample = sample_rows(df).filter(F.col("mode") == "proportion").select("run_id", "record_pos")
    long = df.select("run_id", "record_pos", F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.coalesce(F.col(c), F.lit("")).alias("value")) for c in cols])))
    full = long.select("run_id", "column", "value").distinct()
    sampled = long.join(sample, ["run_id", "record_pos"], "left_semi").select("run_id", "column", "value").distinct()
    return full.join(sampled, ["run_id", "column", "value"], "left_anti")


def public_sample(records: DataFrame, contract: TableContract) -> DataFrame:
    """A random sample of one cleaned run without its personal columns, contacts in texts masked.

    It is large enough to estimate any proportion within 5 points at 95 % confidence. Rows are
    drawn by a hash of their run and position, so the same run always gives the same rows. An
    empty run gives an empty sample.
    """
    survivors = dedup.survivors(annotated_run(records, contract, columns=contract.source_names))
    population = survivors.count()
    drawn = survivors.orderBy(F.xxhash64("run_id", "record_pos"), "record_pos").limit(proportion_size(population) if population else 0)
    public = public_table(drawn, contract)
    return public.select("run_id", "row_key", *[privacy.redact(F.coalesce(F.col(c), F.lit(""))).alias(c) for c in public.columns[2:]])


def assert_no_contacts(table: DataFrame, columns: list[str]) -> None:
    """Stop if an email or phone number is left in any of the columns; the error names no values."""
    found = privacy.scan_counts(table, "sample", columns).select("column").distinct().collect()
    if found:
        raise PersonalDataError(f"emails or phone numbers left in columns {sorted(r.column for r in found)}")


def publish_public_sample(spark: SparkSession, base: str) -> DataFrame:
    """Publish a sample of the newest vendor run that names no person; returns its cells.

    The sample is checked before it is written, as a table with one column per public column.
    """
    source = read_table(spark, base, "vendor_records")
    newest = source.agg(F.max("run_id")).first()[0]
    sample = store_table(public_sample(source.filter(F.col("run_id") == newest), contract_for(spark, base, "vendor")), "sample")
    columns = sample.columns[2:]
    assert_no_contacts(sample, columns)
    path = f"{output_dir('public-sample', source)}/sample"
    sample.write.mode("overwrite").parquet(path)
    stored = spark.read.schema(sample.schema).parquet(path)
    return stored.select("row_key", F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])))
