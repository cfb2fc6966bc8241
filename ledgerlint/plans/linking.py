"""Linking vendors to the license registry, confirming matches, and gating promotion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlint.contract import TableContract
from ledgerlint.functions.text import clean_whitespace
from ledgerlint.operators import cleaning, dedup, names, resolve
from ledgerlint.operators.keys import keyed
from ledgerlint.plans import cleaning_runs
from ledgerlint.session import output_dir, store_table
from ledgerlint.sources.tables import distinct_records, read_table


class NoVendorRunError(RuntimeError):
    """The vendor register holds no run."""


def _ws(c: str):
    return clean_whitespace(F.coalesce(F.col(c), F.lit("")))


def vendor_keys_of(records: DataFrame) -> DataFrame:
    """Every vendor row with row_key, cleaned name and general license."""
    return keyed(records).select("run_id", "record_pos", "row_key", _ws("Name").alias("name"), _ws("GeneralContractorLicenseNumber").alias("license_number"))


def vendor_keys(spark: SparkSession, base: str) -> DataFrame:
    return vendor_keys_of(read_table(spark, base, "vendor_records"))


def registry_of_run(licenses: DataFrame, run: str) -> DataFrame:
    """The registry rows of one run."""
    return resolve.registry_rows(distinct_records(licenses.filter(F.col("run_id") == run)))


def registry_of(spark: SparkSession, base: str) -> DataFrame:
    return resolve.registry_rows(distinct_records(read_table(spark, base, "license_records")))


def as_of(spark: SparkSession, base: str, vendors: DataFrame) -> DataFrame:
    lic_runs = read_table(spark, base, "license_records").select("run_id").distinct()
    mapping = resolve.registry_as_of(read_table(spark, base, "vendor_records").select("run_id").distinct(), lic_runs)
    return vendors.join(mapping, "run_id")


def cascade_all(spark: SparkSession, base: str) -> DataFrame:
    vendors = as_of(spark, base, vendor_keys(spark, base))
    return resolve.cascade(vendors, registry_of(spark, base))


def resolve_cascade(spark: SparkSession, base: str) -> DataFrame:
    """Every vendor of every run: matched by license, by name, or unresolved."""
    return cascade_all(spark, base).select("run_id", "row_key", "name", "license_number", "status", "discovered_license", "registry_run")


def summarize_resolutions(res: DataFrame) -> DataFrame:
    return res.groupBy("run_id").agg(
        F.count("*").alias("vendors"),
        F.count_if(F.col("status") != resolve.UNRESOLVED).alias("matched"),
        F.count_if(F.col("status") == resolve.MATCHED_BY_LICENSE).alias("by_license"),
        F.count_if(F.col("status") == resolve.MATCHED_BY_NAME).alias("by_name"),
        F.count_if(F.col("status") == resolve.UNRESOLVED).alias("unresolved"),
        F.count_distinct(F.when(F.col("discovered_license") != "", F.col("discovered_license"))).alias("licenses_fetched"),
    )


def resolution_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per vendor run: vendors, matched vendors by kind, and distinct licenses fetched."""
    return summarize_resolutions(resolve_cascade(spark, base))


def match_vendors_to_registry(spark: SparkSession, base: str) -> DataFrame:
    """Resolve the newest vendor run against the newest registry run; matched rows with records.

    Writes one resolution row per vendor and a summary before returning the matches.
    """
    vendor_runs = read_table(spark, base, "vendor_records").agg(F.max("run_id").alias("run_id")).collect()[0]["run_id"]
    if vendor_runs is None:
        raise NoVendorRunError("no vendor run to resolve")
    licenses = read_table(spark, base, "license_records")
    newest_license = licenses.agg(F.max("run_id")).collect()[0][0]
    vendors = vendor_keys(spark, base).filter(F.col("run_id") == vendor_runs).withColumn("registry_run", F.lit(newest_license))
    registry = resolve.registry_rows(distinct_records(licenses.filter(F.col("run_id") == newest_license)))
    res = resolve.cascade(vendors, registry)
    out = output_dir("match-vendors", read_table(spark, base, "vendor_records"))
    res.write.mode("overwrite").parquet(f"{out}/resolutions")
    stored = spark.read.parquet(f"{out}/resolutions")
    summary = stored.agg(
        F.count("*").alias("vendors"),
        F.count_if(F.col("status") != resolve.UNRESOLVED).alias("matched"),
        F.count_distinct(F.when(F.col("discovered_license") != "", F.col("discovered_license"))).alias("licenses_fetched"),
    )
    summary.write.mode("overwrite").parquet(f"{out}/summary")
    return stored.filter(F.col("status") != resolve.UNRESOLVED).select(
        "record_pos", "name", "license_number", "status", "discovered_license",
        F.col("registry_company").alias("company_name"), F.col("registry_status").alias("registry_status"),
    )


def candidate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct digit run of each vendor license, with and without leading zeros."""
    df = distinct_records(read_table(spark, base, "vendor_records")).select(
        "run_id", "record_pos", F.coalesce(F.col("GeneralContractorLicenseNumber"), F.lit("")).alias("lic")
    )
    runs = F.regexp_extract_all(F.col("lic"), F.lit("[0-9]+"), 0)
    both = F.flatten(F.transform(runs, lambda r: F.array(r, F.regexp_replace(r, "^0+", ""))))
    cands = F.array_distinct(F.filter(both, lambda c: c != ""))
    return df.select("run_id", "record_pos", F.posexplode(cands).alias("pos", "candidate")).withColumn("pos", F.col("pos").cast("int"))


def _distinct_names(spark: SparkSession, base: str, table: str, column: str) -> DataFrame:
    return read_table(spark, base, table).select(_ws(column).alias("name")).filter(F.col("name") != "").distinct()


def name_match(spark: SparkSession, base: str) -> DataFrame:
    """Vendor and registry company names that correspond."""
    pairs = names.similar_pairs(
        _distinct_names(spark, base, "vendor_records", "Name"), _distinct_names(spark, base, "license_records", "Company_Name"), names.NAME_MATCH_THRESHOLD
    )
    return pairs.select(F.col("left_name").alias("vendor_name"), F.col("right_name").alias("registry_name"), "score")


def confirmed_all(spark: SparkSession, base: str) -> DataFrame:
    vendors = as_of(spark, base, vendor_keys(spark, base))
    return resolve.confirmed(vendors, registry_of(spark, base))


def resolve_confirmed(spark: SparkSession, base: str) -> DataFrame:
    """Number hits accepted only with corresponding names; else a corresponding name."""
    return confirmed_all(spark, base).select("run_id", "row_key", "status", "confirmed_license", "number_conflict")


def retrofit_rule() -> F.Column:
    """Why a vendor's license is rewritten; null where it stays."""
    changed = (F.col("confirmed_license") != "") & (F.col("confirmed_license") != F.col("license_number"))
    why = F.when(F.col("license_number") == "", "reconcile-fill").when(F.col("number_conflict"), "reconcile-wrong-company").otherwise("reconcile-overwrite")
    return F.when(changed, why)


def retrofit_rows(conf: DataFrame) -> DataFrame:
    rows = conf.select("run_id", "row_key", F.col("license_number").alias("before"), F.col("confirmed_license").alias("after"), retrofit_rule().alias("rule"))
    return rows.filter(F.col("rule").isNotNull())


def retrofit_keys(spark: SparkSession, base: str) -> DataFrame:
    """Corrections that write confirmed licenses back onto vendor rows."""
    return retrofit_rows(confirmed_all(spark, base))


def metrics_of(conf: DataFrame) -> DataFrame:
    m = conf.withColumn("rule", retrofit_rule()).groupBy("run_id").agg(
        F.count("*").alias("vendors"),
        F.count_if(F.col("status") == resolve.CONFIRMED_BY_LICENSE).alias("confirmed"),
        F.count_if(F.col("status") == resolve.MATCHED_BY_NAME).alias("by_name"),
        F.count_if(F.col("status") == resolve.UNRESOLVED).alias("unresolved"),
        F.count_if(F.col("rule") == "reconcile-fill").alias("fills"),
        F.count_if(F.col("rule") == "reconcile-overwrite").alias("overwrites"),
        F.count_if(F.col("rule") == "reconcile-wrong-company").alias("wrong_company"),
    )
    m = m.withColumn("match_rate", (F.col("confirmed") + F.col("by_name")) / F.col("vendors"))
    w = Window.orderBy("run_id")
    return m.withColumn("rate_change", F.col("match_rate") - F.lag("match_rate").over(w)).select(
        "run_id", *[F.col(c).cast("long") for c in ("vendors", "confirmed", "by_name", "unresolved", "fills", "overwrites", "wrong_company")], "match_rate", "rate_change"
    )


def reconcile_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Per vendor run: match rate, status and retrofit counts, and the change in match rate."""
    return metrics_of(confirmed_all(spark, base))


def orphans_of(vendors: DataFrame, registry: DataFrame) -> DataFrame:
    numbers = registry.filter(F.col("number") != "").select("registry_run", F.col("number").alias("license_number")).distinct()
    return vendors.filter(F.col("license_number") != "").join(numbers, ["registry_run", "license_number"], "left_anti").select("run_id", "row_key", "license_number")


def orphan_keys(spark: SparkSession, base: str) -> DataFrame:
    """Vendor license references that the registry current at the run does not hold."""
    vendors = as_of(spark, base, vendor_keys(spark, base))
    return orphans_of(vendors, registry_of(spark, base))


def _baselines(spark: SparkSession, base: str, table: str) -> list[tuple[str, str, int]]:
    """The fixed reviewed baseline per (column, rule); a small fixed table, read once."""
    rows = read_table(spark, base, "rule_baselines").filter(F.col("table_name") == table).select("column_name", "rule", "baseline").distinct().collect()
    return [(r.column_name, r.rule, int(r.baseline)) for r in rows]


def limits_of(counts: DataFrame, baselines: list[tuple[str, str, int]], runs: DataFrame) -> DataFrame:
    """Counts per (run, column, rule) against x + 1.645·√x limits, plus a '*' total row.

    Every run of ``runs`` gets its rows, also one in which no rule fired.
    """
    per_rule = counts.groupBy("run_id", "column", "rule").agg(F.sum("count").cast("long").alias("count"))
    runs = runs.select("run_id").distinct()
    base_arr = F.array(*[F.struct(F.lit(c).alias("column"), F.lit(r).alias("rule"), F.lit(b).cast("long").alias("baseline")) for c, r, b in baselines]) if baselines else F.array().cast("array<struct<column:string,rule:string,baseline:bigint>>")
    expected = runs.select("run_id", F.inline(base_arr))
    rows = per_rule.join(expected, ["run_id", "column", "rule"], "full").withColumn("count", F.coalesce("count", F.lit(0)).cast("long"))
    totals = rows.groupBy("run_id").agg(F.sum("count").cast("long").alias("count"), F.sum("baseline").cast("long").alias("baseline")).select(
        "run_id", F.lit("*").alias("column"), F.lit("*").alias("rule"), "count", "baseline"
    )
    allrows = rows.select("run_id", "column", "rule", "count", "baseline").unionByName(totals)
    limit = F.when(F.col("baseline").isNull(), F.lit(0.0)).otherwise(F.col("baseline") + F.lit(1.645) * F.sqrt(F.col("baseline")))
    verdict = F.when(F.col("count") > F.col("limit"), F.lit("over")).when((F.col("count") == 0) & (F.col("baseline") >= 10), F.lit("zero-warning")).otherwise(F.lit("ok"))
    return allrows.withColumn("limit", limit).withColumn("verdict", verdict)


def violation_limits(spark: SparkSession, base: str) -> DataFrame:
    """Each rule's count in a vendor run against its baseline limit, plus a total backstop."""
    annotated = cleaning_runs.cleaned_vendors(spark, base, AUDIT_COLUMNS[:2])
    return limits_of(cleaning_runs.count_rules(annotated), _baselines(spark, base, "vendor"), annotated)


def gate(report: DataFrame, conf: DataFrame, limits: DataFrame, registry: DataFrame) -> DataFrame:
    """PROMOTE or HALT per vendor run from conservation, limits, orphans and match rate."""
    fixes = retrofit_rows(conf).select("run_id", "row_key", "after")
    retro = conf.join(fixes, ["run_id", "row_key"], "left").withColumn("license_number", F.coalesce("after", "license_number"))
    retro_counts = retro.groupBy("run_id").agg(F.count("*").alias("after_rows"))
    orphan_runs = orphans_of(retro, registry).select("run_id").distinct().withColumn("has_orphans", F.lit(True))
    over_runs = limits.groupBy("run_id").agg(F.bool_or(F.col("verdict") == "over").alias("over"))
    metrics = metrics_of(conf).select("run_id", "vendors", "match_rate")
    j = (
        report.select("run_id", "conserved")
        .join(metrics, "run_id", "left")
        .join(retro_counts, "run_id", "left")
        .join(orphan_runs, "run_id", "left")
        .join(over_runs, "run_id", "left")
    )
    reasons = F.array(
        F.when(~F.col("conserved"), F.lit("not-conserved")),
        F.when(F.coalesce(F.col("after_rows"), F.lit(0)) != F.coalesce(F.col("vendors"), F.lit(0)), F.lit("retrofit-not-conserved")),
        F.when(F.coalesce(F.col("over"), F.lit(False)), F.lit("limit-exceeded")),
        F.when(F.coalesce(F.col("has_orphans"), F.lit(False)), F.lit("orphans")),
        F.when(F.coalesce(F.col("match_rate"), F.lit(0.0)) < 0.05, F.lit("low-match-rate")),
    )
    reasons = F.array_sort(F.array_distinct(F.filter(reasons, lambda r: r.isNotNull())))
    return j.select("run_id", F.when(F.size(reasons) == 0, F.lit("PROMOTE")).otherwise(F.lit("HALT")).alias("decision"), reasons.alias("reasons"))


def decide(spark: SparkSession, base: str, annotated: DataFrame, conf: DataFrame, registry: DataFrame) -> DataFrame:
    """The gate's decision on the runs of a cleaned frame, which may be some of all runs."""
    limits = limits_of(cleaning_runs.count_rules(annotated), _baselines(spark, base, "vendor"), annotated)
    return gate(cleaning_runs.run_report(annotated), conf, limits, registry)


AUDIT_COLUMNS = [cleaning.CORRECTIONS, cleaning.VIOLATIONS, cleaning.N_CORRECTIONS, cleaning.N_VIOLATIONS]


def _gate_inputs(spark: SparkSession, base: str):
    """What the gate reads; of the cleaned table these are the dedup key and the audit columns."""
    contract = cleaning_runs.contract_for(spark, base, "vendor")
    cleaned, _ = cleaning_runs.annotated_vendors(spark, base, with_dedup=False, columns=[*contract.dedup_key, *AUDIT_COLUMNS])
    annotated = dedup.mark_survivors(cleaned, contract.dedup_key)
    report = cleaning_runs.run_report(annotated)
    limits = limits_of(cleaning_runs.count_rules(cleaned), _baselines(spark, base, "vendor"), cleaned)
    vendors = as_of(spark, base, vendor_keys(spark, base))
    registry = registry_of(spark, base)
    conf = store_table(resolve.confirmed(vendors, registry), "confirmed")
    return annotated, contract, report, limits, conf, registry


def promotion_gate(spark: SparkSession, base: str) -> DataFrame:
    """PROMOTE or HALT for every vendor run, written before anything is published."""
    _, _, report, limits, conf, registry = _gate_inputs(spark, base)
    out = output_dir("promotion-gate", read_table(spark, base, "vendor_records"))
    gate(report, conf, limits, registry).write.mode("overwrite").parquet(f"{out}/decisions")
    return spark.read.parquet(f"{out}/decisions")


def promoted_rows(records: DataFrame, retro: DataFrame, contract: TableContract) -> DataFrame:
    """The public table of the surviving rows in ``retro``, with the license in ``after`` where there is one.

    Cells are cleaned here, for the runs that are published, so the others are never shuffled whole.
    """
    cells = cleaning.annotate(distinct_records(records), contract, keep=["run_id", "record_pos"], with_values=False)
    rows = cells.join(retro, ["run_id", "record_pos"]).withColumn("GeneralContractorLicenseNumber", F.coalesce("after", "GeneralContractorLicenseNumber"))
    return cleaning_runs.public_table(rows, contract)


def reconcile_and_promote(spark: SparkSession, base: str) -> DataFrame:
    """Confirm, retrofit, measure, limit, check orphans, decide, then publish PROMOTE runs.

    Returns one row per vendor run with its decision, reasons and metrics.
    """
    annotated, contract, report, limits, conf, registry = _gate_inputs(spark, base)
    out = output_dir("reconcile-and-promote", read_table(spark, base, "vendor_records"))
    decisions = gate(report, conf, limits, registry)
    decisions.write.mode("overwrite").parquet(f"{out}/decisions")
    decided = spark.read.parquet(f"{out}/decisions")
    promoted = decided.filter(F.col("decision") == "PROMOTE").select("run_id")
    fixes = retrofit_rows(conf)
    fixes.write.mode("overwrite").partitionBy("run_id").parquet(f"{out}/retrofit_corrections")
    survivors = annotated.filter(F.col("_survivor")).join(promoted, "run_id", "left_semi")
    retro = survivors.select("run_id", "record_pos", "row_key").join(fixes.select("run_id", "row_key", "after"), ["run_id", "row_key"], "left")
    published = promoted_rows(read_table(spark, base, "vendor_records").join(promoted, "run_id", "left_semi"), retro, contract)
    published.write.mode("overwrite").partitionBy("run_id").parquet(f"{out}/public")
    return decided.join(metrics_of(conf), "run_id", "left")


def run_quality_trend(spark: SparkSession, base: str) -> DataFrame:
    """Per vendor run: cleaning ratios and match rate with their change from the previous run."""
    annotated, _ = cleaning_runs.annotated_vendors(spark, base, columns=AUDIT_COLUMNS[2:])
    report = cleaning_runs.run_report(annotated)
    metrics = reconcile_metrics(spark, base).select("run_id", "match_rate")
    landed = read_table(spark, base, "vendor_records").groupBy("run_id").agg(F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"))
    w = Window.orderBy("run_id")
    landed = landed.withColumn("late", F.coalesce(F.col("last_landed") > F.lead("first_landed").over(w), F.lit(False)))
    j = report.join(metrics, "run_id", "left").join(landed.select("run_id", "late"), "run_id", "left")
    j = j.withColumn("corrections_per_row", F.col("corrections") / F.col("rows_in")).withColumn("violations_per_row", F.col("violations") / F.col("rows_in"))
    return j.select(
        "run_id", "rows_in", "corrections_per_row", "violations_per_row", "match_rate",
        (F.col("corrections_per_row") - F.lag("corrections_per_row").over(w)).alias("corrections_change"),
        (F.col("violations_per_row") - F.lag("violations_per_row").over(w)).alias("violations_change"),
        (F.col("match_rate") - F.lag("match_rate").over(w)).alias("match_rate_change"),
        "late",
    )


def outreach_list(spark: SparkSession, base: str) -> DataFrame:
    """Newest-run vendors explicitly not certified in either program, with license status."""
    annotated, _ = cleaning_runs.annotated_vendors(spark, base, columns=["Name", "GeneralContractorLicenseNumber", "HUB", "NCSBE"])
    newest = read_table(spark, base, "vendor_records").agg(F.max("run_id")).collect()[0][0]
    surv = annotated.filter(F.col("_survivor") & (F.col("run_id") == newest))
    qual = surv.filter((F.col("HUB") == "Not Certified") | (F.col("NCSBE") == "Not Certified")).select(
        "row_key", F.col("Name").alias("name"), F.col("GeneralContractorLicenseNumber").alias("license_number"), F.col("HUB").alias("hub"), F.col("NCSBE").alias("ncsbe")
    )
    licenses = read_table(spark, base, "license_records")
    newest_lic = licenses.agg(F.max("run_id")).collect()[0][0]
    reg = resolve.registry_rows(distinct_records(licenses.filter(F.col("run_id") == newest_lic)))
    first = resolve.first_by(reg.filter(F.col("number") != ""), ["number"], ["status"], "hit")
    j = qual.withColumn("number", resolve.never_matching(F.col("license_number"), F.col("license_number") != "", F.col("row_key"))).join(first, "number", "left")
    return j.select("row_key", "name", "license_number", "hub", "ncsbe", F.coalesce(F.col("hit.status"), F.lit("")).alias("license_status"))
