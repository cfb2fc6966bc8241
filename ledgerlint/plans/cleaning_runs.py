"""Cleaning jobs over whole registers: keys, cleaned cells, audit logs, dedup and reports.

Vendor and license runs share one pipeline: key each run's rows in source order, clean
every cell under the table contract (one annotated frame), pick dedup survivors, then read
the logs, counts and published tables off that frame.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlint.contract import TableContract, load_contract
from ledgerlint.operators import cleaning, dedup
from ledgerlint.operators.keys import keyed
from ledgerlint.session import output_dir, store_table
from ledgerlint.sources.csv_text import read_csv_text, write_csv_text
from ledgerlint.sources.tables import RECORD_META, gather_runs, read_table, table_path, write_runs

RUN_IDS = ["run_id", "row_key"]
META = ["run_id", "record_pos", "ordinal", "row_key", "run_rows"]


class ConservationError(RuntimeError):
    """Rows in differ from rows out plus dedup drops for some run."""


def contract_for(spark: SparkSession, base: str, table: str) -> TableContract:
    return load_contract(spark, table_path(base, "column_rules"), table)


def keyed_records(spark: SparkSession, base: str, table: str) -> DataFrame:
    """A record table with copies removed and each row's ordinal and row_key."""
    return keyed(read_table(spark, base, table))


def cleaned_run(records: DataFrame, contract: TableContract, columns: list[str] | None = None) -> DataFrame:
    """Check the shape, key and clean every run of a record table; nothing is stored.

    Read it once: each further result that is read off it cleans all cells again. ``columns`` names
    the cleaned and audit columns that are needed besides the keys, by default all. Rows are then
    cleaned before they are keyed, so only these columns are shuffled, and audit events come
    without values.
    """
    contract.check_columns(records.columns, allowed_extra=RECORD_META)
    if columns is None:
        return cleaning.annotate(keyed(records), contract, keep=META)
    rows = cleaning.annotate(records, contract, keep=["run_id", "record_pos"], with_values=False)
    wanted = [c for c in rows.columns if c in columns and c not in META]
    return keyed(rows.select("run_id", "record_pos", *wanted)).select(*META, *wanted)


def annotated_run(records: DataFrame, contract: TableContract, with_dedup: bool = True, columns: list[str] | None = None) -> DataFrame:
    """A cleaned table, stored so that several results can be read off it, with survivors marked.

    ``columns`` is that of ``cleaned_run``; what survivors are chosen by is added to it.
    """
    if columns is not None:
        columns = [*columns, *(contract.dedup_key if with_dedup else ()), cleaning.FILL]
    annotated = store_table(cleaned_run(records, contract, columns), "cleaned")
    return dedup.mark_survivors(annotated, contract.dedup_key) if with_dedup else annotated


def annotated_vendors(spark: SparkSession, base: str, with_dedup: bool = True, columns: list[str] | None = None) -> tuple[DataFrame, TableContract]:
    contract = contract_for(spark, base, "vendor")
    return annotated_run(read_table(spark, base, "vendor_records"), contract, with_dedup, columns), contract


def annotated_licenses(spark: SparkSession, base: str) -> tuple[DataFrame, TableContract]:
    contract = contract_for(spark, base, "license")
    return annotated_run(read_table(spark, base, "license_records"), contract), contract


def cleaned_vendors(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    """All cleaned vendor rows, for a single result."""
    return cleaned_run(read_table(spark, base, "vendor_records"), contract_for(spark, base, "vendor"), columns)


# ---------------------------------------------------------------- views of the annotated frame


def run_report(annotated: DataFrame) -> DataFrame:
    """Per run: rows in and out, drops, corrections, violations and the conservation check.

    ``rows_in`` is counted independently (all distinct rows of the run) so that the
    conservation identity can actually fail if survivors or drops were lost.
    """
    return (
        annotated.groupBy("run_id")
        .agg(
            F.max("run_rows").alias("rows_in"),
            F.count_if(F.col(dedup.SURVIVOR)).alias("rows_out"),
            F.count_if(~F.col(dedup.SURVIVOR)).alias("dedup_drops"),
            F.sum(cleaning.N_CORRECTIONS).cast("long").alias("corrections"),
            F.sum(cleaning.N_VIOLATIONS).cast("long").alias("violations"),
        )
        .withColumn("conserved", F.col("rows_in") == F.col("rows_out") + F.col("dedup_drops"))
        .select("run_id", F.col("rows_in").cast("long"), F.col("rows_out").cast("long"), F.col("dedup_drops").cast("long"), "corrections", "violations", "conserved")
    )


def count_rules(annotated: DataFrame) -> DataFrame:
    """Corrections and violations per (run, kind, column, rule), ranked within (run, kind)."""

    def events_of(kind: str, events: str) -> Column:
        return F.transform(events, lambda e: F.struct(F.lit(kind).alias("kind"), e["column"].alias("column"), e["rule"].alias("rule")))

    events = cleaning.events(annotated, ["run_id"], F.concat(events_of("correction", cleaning.CORRECTIONS), events_of("violation", cleaning.VIOLATIONS)))
    counts = events.groupBy("run_id", "kind", "column", "rule").agg(F.count("*").alias("count"))
    w = Window.partitionBy("run_id", "kind").orderBy(F.desc("count"))
    return counts.withColumn("rank", F.rank().over(w).cast("int"))


def public_table(survivors: DataFrame, contract: TableContract) -> DataFrame:
    """row_key then every non-red column under its output name, in contract order."""
    contract.check_renames()
    return survivors.select("run_id", "row_key", *[F.col(c.source_name).alias(c.output_name) for c in contract.public_columns])


def sensitive_table(survivors: DataFrame, contract: TableContract) -> DataFrame:
    """row_key and the red columns under their output names."""
    return survivors.select("run_id", "row_key", *[F.col(c.source_name).alias(c.output_name) for c in contract.columns if c.red])


def publish(annotated: DataFrame, contract: TableContract, out: str, withheld: Iterable[str] = (), stopped: Iterable[str] = ()) -> DataFrame:
    """Write every output of a cleaning run and return the reports of its runs, read back.

    The frame is stored in the cluster's shared folder, so the several sinks read one copy
    and a lost executor does not recompute the cleaning lineage. The report is written before
    the tables; a run that is not conserved is reported, and nothing of it stays published.
    Outputs are partitioned by run_id and replaced per run, so a rerun leaves one copy.
    Runs in ``withheld`` are reported and logged, but not published. Runs in ``stopped`` have no
    rows in the frame; what earlier calls stored of them goes.
    """
    stopped = list(stopped)
    frame = store_table(gather_runs(annotated), "annotated")
    stored = write_runs(run_report(frame), f"{out}/report", stopped)
    runs = frame.select("run_id").distinct()
    report = stored.join(runs, "run_id", "left_semi")
    counts = report.collect()  # One row for each run.

    def without(column: str) -> list[str]:
        return [r.run_id for r in counts if not r[column] and r.run_id is not None] + stopped

    unsound = [*without("conserved"), *withheld]
    kept = dedup.survivors(frame).filter(~F.col("run_id").isin(unsound)) if unsound else dedup.survivors(frame)
    write_runs(public_table(kept, contract), f"{out}/public", unsound)
    write_runs(sensitive_table(kept, contract), f"{out}/contacts", unsound)
    write_runs(cleaning.correction_rows(frame, RUN_IDS), f"{out}/corrections", without("corrections"))
    write_runs(cleaning.violation_rows(frame, RUN_IDS), f"{out}/violations", without("violations"))
    write_runs(dedup.drops(frame), f"{out}/dedup_drops", without("dedup_drops"))
    return report


def assert_conserved(report: DataFrame) -> None:
    bad = report.filter(~F.col("conserved")).select("run_id").limit(20).collect()
    if bad:
        raise ConservationError(f"rows not conserved in runs {[r.run_id for r in bad]}")


# ---------------------------------------------------------------- jobs


def row_keys(spark: SparkSession, base: str) -> DataFrame:
    """Dense zero-padded ordinal key of every record of every vendor run, in source order."""
    return keyed_records(spark, base, "vendor_records").select("run_id", "record_pos", "ordinal", "row_key")


def correction_log(spark: SparkSession, base: str) -> DataFrame:
    """Every changed cleaning step of every vendor cell (dropped duplicates included)."""
    return cleaning.correction_rows(cleaned_vendors(spark, base), RUN_IDS)


def violation_log(spark: SparkSession, base: str) -> DataFrame:
    """Every vendor cell that breaks its column contract, with the value the table keeps."""
    return cleaning.violation_rows(cleaned_vendors(spark, base), RUN_IDS)


def dedup_survivors(spark: SparkSession, base: str) -> DataFrame:
    """The surviving record of every vendor run and dedup key."""
    annotated, _ = annotated_vendors(spark, base, columns=["Name", "GeneralContractorLicenseNumber"])
    return dedup.survivors(annotated).select(
        "run_id", "row_key", F.col("Name").alias("name"), F.col("GeneralContractorLicenseNumber").alias("license_number"), F.col(cleaning.FILL).alias("fill")
    )


def dedup_log(spark: SparkSession, base: str) -> DataFrame:
    """Every record dropped by vendor dedup, with its survivor and key value."""
    annotated, _ = annotated_vendors(spark, base, columns=[])
    return dedup.drops(annotated)


def rule_counts(spark: SparkSession, base: str) -> DataFrame:
    """Corrections and violations per vendor run, column and rule, most frequent first."""
    return count_rules(cleaned_vendors(spark, base))


def correction_trend(annotated: DataFrame) -> DataFrame:
    """Corrections per run, column and rule, as a share of the run's records and its change.

    Each kind of correction that occurs at all has a row in every run. The kinds are few: the
    rules of the contract's columns.
    """
    counts = store_table(cleaning.correction_rows(annotated, ["run_id"]).groupBy("run_id", "column", "rule").agg(F.count("*").alias("count")), "correction-counts")
    kinds = [F.struct(F.lit(k.column).alias("column"), F.lit(k.rule).alias("rule")) for k in counts.select("column", "rule").distinct().collect()]
    kinds = F.array(*kinds) if kinds else F.array().cast("array<struct<column:string,rule:string>>")
    runs = annotated.groupBy("run_id").agg(F.count("*").alias("records"))
    rows = runs.select("run_id", "records", F.inline(kinds)).join(counts, ["run_id", "column", "rule"], "left").na.fill(0, ["count"])
    before = F.lag("rate").over(Window.partitionBy("column", "rule").orderBy("run_id"))
    return rows.withColumn("rate", F.col("count") / F.col("records")).select("run_id", "column", "rule", "count", "rate", (F.col("rate") - before).alias("rate_change"))


def correction_volume_trend(spark: SparkSession, base: str) -> DataFrame:
    """How the volume of each kind of correction changes from vendor run to vendor run."""
    annotated, _ = annotated_vendors(spark, base, with_dedup=False, columns=[cleaning.CORRECTIONS])
    return correction_trend(annotated)


def split_sensitive(spark: SparkSession, base: str) -> DataFrame:
    """The personal-data side of the cleaned vendor survivors; the public side is written beside it."""
    annotated, contract = annotated_vendors(spark, base, columns=contract_for(spark, base, "vendor").source_names)
    survivors = dedup.survivors(annotated)
    out = output_dir("vendor-split", read_table(spark, base, "vendor_records"))
    write_runs(gather_runs(public_table(survivors, contract)), f"{out}/public")
    sensitive = sensitive_table(survivors, contract)
    write_runs(gather_runs(sensitive), f"{out}/contacts")
    return sensitive


def export_public_csv(spark: SparkSession, base: str) -> DataFrame:
    """Write the public vendor table as text CSV per run and read it back in long form."""
    annotated, contract = annotated_vendors(spark, base, columns=contract_for(spark, base, "vendor").source_names)
    public = gather_runs(public_table(dedup.survivors(annotated), contract))
    columns = ["row_key", *[c.output_name for c in contract.public_columns]]
    path = output_dir("public-csv", read_table(spark, base, "vendor_records"))
    write_csv_text(public, path, columns, partition_by=["run_id"])
    back = read_csv_text(spark, path, columns, partition_cols=["run_id"])
    value_cols = columns[1:]
    return back.select(
        "run_id",
        "row_key",
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in value_cols])),
    )


def clean_vendor_run(spark: SparkSession, base: str) -> DataFrame:
    """Clean, deduplicate and publish every vendor run; returns the per-run report."""
    annotated, contract = annotated_vendors(spark, base)
    return publish(annotated, contract, output_dir("clean-vendor-run", read_table(spark, base, "vendor_records")))


def clean_license_run(spark: SparkSession, base: str) -> DataFrame:
    """Clean, deduplicate by license number and publish every registry run; returns the report."""
    annotated, contract = annotated_licenses(spark, base)
    return publish(annotated, contract, output_dir("clean-license-run", read_table(spark, base, "license_records")))
