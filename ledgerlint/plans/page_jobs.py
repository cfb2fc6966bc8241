"""Jobs over landed pages: extraction, run fingerprints, shape and drift checks, and the
registry records rebuilt from detail and qualifier pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.contract import ContractError
from ledgerlint.operators import drift, extract
from ledgerlint.plans.cleaning_runs import contract_for
from ledgerlint.session import few_pages, output_dir
from ledgerlint.sources.tables import read_table

REGISTRY_FIELDS = {
    "license_number": "License_Number",
    "company_name": "Company_Name",
    "address": "Address",
    "phone": "Phone",
    "issue_date": "Issue_Date",
    "expiration_date": "Expiration_Date",
    "status": "Status",
    "license_limitation": "License_Limitation",
    "classifications": "Classifications",
    "qualifier_number": "Qualifier_Number",
    "qualifier_name": "Qualifier_Name",
    "qualifier_status": "Qualifier_Status",
}


class ShapeChangeError(ContractError):
    """Some decoded record's columns differ from the contract."""


def pages_of(spark: SparkSession, base: str, kind: str, source: str | None = None) -> DataFrame:
    few_pages(spark)
    pages = read_table(spark, base, "landed_pages").filter(F.col("kind") == kind)
    if source is not None:
        pages = pages.filter(F.col("source") == source)
    return extract.page_text(pages)


def _write_rejects(spark: SparkSession, base: str, job: str, rejects: DataFrame) -> None:
    """Keep the pages that a job could not read, with the reason."""
    out = output_dir(job, read_table(spark, base, "landed_pages"))
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")


def embedded_records(spark: SparkSession, base: str) -> DataFrame:
    """Every record of the data variable of every results page, as all-text maps."""
    records, rejects = extract.embedded_records(pages_of(spark, base, "results"))
    _write_rejects(spark, base, "embedded-records", rejects)
    return records


def page_summary(spark: SparkSession, base: str) -> DataFrame:
    """Declared record count and filter clauses of every results page."""
    return extract.page_summary(pages_of(spark, base, "results"))


def link_keys(spark: SparkSession, base: str) -> DataFrame:
    """Distinct account keys linked from every registry search page."""
    return extract.link_keys(pages_of(spark, base, "search"))


def label_fields(spark: SparkSession, base: str) -> DataFrame:
    """The nine named fields of every registry detail page (template misses excluded)."""
    fields, rejects = extract.label_fields(pages_of(spark, base, "detail"))
    _write_rejects(spark, base, "label-fields", rejects)
    return fields.drop("run_id", "fetched_at")


def table_rows(spark: SparkSession, base: str) -> DataFrame:
    """Kept qualifier table rows of every qualifiers page."""
    return extract.table_rows(pages_of(spark, base, "qualifiers"))


def _latest(spark: SparkSession, base: str, kind: str) -> DataFrame:
    pages = read_table(spark, base, "landed_pages").filter((F.col("kind") == kind) & (F.col("source") == "nclbgc"))
    return extract.page_text(extract.latest_pages(pages))


def registry_from_pages(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """(records, rejects) rebuilt from the latest detail and qualifiers page of each key."""
    fields, rejects = extract.label_fields(_latest(spark, base, "detail"))
    quals = extract.qualifier_rows_array(_latest(spark, base, "qualifiers"))
    packed = extract.pack_children(fields.drop("page_id", "fetched_at"), quals)
    return packed, rejects


def pack_children(spark: SparkSession, base: str) -> DataFrame:
    """Qualifier rows attached to their detail record as three aligned packed cells."""
    packed, _ = registry_from_pages(spark, base)
    return packed.select("run_id", "key", "license_number", "qualifier_number", "qualifier_name", "qualifier_status")


def run_manifest_of(pages: DataFrame) -> DataFrame:
    """Per (source, run_id): page count, bytes, fetch window, sorted page digests, run digest.

    The run digest hashes the sorted page digests, so it depends on page bytes only and not
    on row order or partitioning.
    """
    digests = pages.select("source", "run_id", "fetched_at", F.octet_length("content").alias("bytes"), F.sha2("content", 256).alias("digest"))
    per_run = digests.groupBy("source", "run_id").agg(
        F.count("*").alias("pages"),
        F.sum("bytes").cast("long").alias("bytes"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
        F.array_sort(F.collect_list("digest")).alias("page_digests"),
    )
    return per_run.withColumn("run_digest", F.sha2(F.array_join("page_digests", "\n"), 256))


def run_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint of every landed run."""
    return run_manifest_of(read_table(spark, base, "landed_pages"))


def build_registry_from_pages(spark: SparkSession, base: str) -> DataFrame:
    """12-column registry records per (run_id, key), with rejects, records and manifest stored."""
    records, rejects = registry_from_pages(spark, base)
    out = output_dir("registry-from-pages", read_table(spark, base, "landed_pages"))
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    renamed = records.select("run_id", "key", *[F.col(k).alias(v) for k, v in REGISTRY_FIELDS.items()])
    renamed.write.mode("overwrite").partitionBy("run_id").parquet(f"{out}/records")
    stored = spark.read.parquet(f"{out}/records")
    counts = stored.groupBy("run_id").agg(F.count("*").alias("records"))
    pages = read_table(spark, base, "landed_pages").filter(F.col("source") == "nclbgc")
    run_manifest_of(pages).join(counts, "run_id", "left").write.mode("overwrite").parquet(f"{out}/manifest")
    return stored.select("run_id", "key", *REGISTRY_FIELDS.values())


def manifest_shapes(records: DataFrame, contract_columns: list[str]) -> DataFrame:
    """Per run and record shape: missing and unexpected columns, record count, first position."""
    expected = F.array(*[F.lit(c) for c in contract_columns])
    keys = F.map_keys("record")
    shaped = records.select(
        "run_id", "record_pos",
        F.array_sort(F.array_except(expected, keys)).alias("missing"),
        F.array_sort(F.array_except(keys, expected)).alias("unexpected"),
    ).filter((F.size("missing") > 0) | (F.size("unexpected") > 0))
    return shaped.groupBy("run_id", "missing", "unexpected").agg(
        F.count("*").alias("records"), F.min("record_pos").cast("long").alias("first_record_pos")
    )


def manifest_check(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    """Record shapes that differ from the 41-column vendor contract, per run.

    The rows are written first; with ``strict``, any such shape then stops the job.
    """
    contract = contract_for(spark, base, "vendor")
    records, _ = extract.embedded_records(pages_of(spark, base, "results"))
    out = output_dir("manifest-check", read_table(spark, base, "landed_pages"))
    shapes = manifest_shapes(records, contract.source_names)
    shapes.write.mode("overwrite").parquet(f"{out}/shapes")
    shapes = spark.read.schema(shapes.schema).parquet(f"{out}/shapes")
    if strict:
        assert_shapes(shapes)
    return shapes


def assert_shapes(shapes: DataFrame) -> None:
    bad = shapes.select("run_id").distinct().limit(20).collect()
    if bad:
        raise ShapeChangeError(f"shape change in runs {[r.run_id for r in bad]}")


def _vendor_run_verdicts(spark: SparkSession, base: str) -> DataFrame:
    contract = contract_for(spark, base, "vendor")
    results = pages_of(spark, base, "results", source="evp")
    summary = extract.page_summary(results).join(results.select("page_id", "fetched_at"), "page_id")
    decoded = extract.decoded_data(results).select("page_id", "has_data", "records")
    return drift.run_verdicts(drift.page_facts(summary, decoded, contract.source_names))


def drift_gate_history(spark: SparkSession, base: str) -> DataFrame:
    """Every drift alarm that fires for every landed vendor run."""
    return drift.alarm_rows(_vendor_run_verdicts(spark, base))


def lookup_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per registry run: lookups, hits, misses and linked keys lacking usable pages."""
    pages = extract.page_text(read_table(spark, base, "landed_pages").filter(F.col("source") == "nclbgc"))
    search = pages.filter(F.col("kind") == "search")
    links = extract.link_keys(search)
    per_search = links.groupBy("page_id").agg(F.count("*").alias("n"))
    searches = search.select("run_id", "page_id").join(per_search, "page_id", "left").groupBy("run_id").agg(
        F.count("*").alias("lookups"), F.count_if(F.col("n") > 0).alias("hits")
    )
    linked = links.select("run_id", F.col("account_key").alias("key")).distinct()
    others = pages.filter(F.col("kind").isin("detail", "qualifiers")).select(
        "run_id", "kind", "key", (extract.strip_whitespace(F.col("text")) == "").alias("empty")
    )
    per_key = others.groupBy("run_id", "key").agg(
        F.count_if(F.col("kind") == "detail").alias("details"),
        F.bool_and(F.when(F.col("kind") == "detail", F.col("empty"))).alias("all_empty"),
        F.count_if(F.col("kind") == "qualifiers").alias("quals"),
    )
    key_facts = linked.join(per_key, ["run_id", "key"], "left").groupBy("run_id").agg(
        F.count("*").alias("keys"),
        F.count_if(F.coalesce(F.col("details"), F.lit(0)) == 0).alias("no_detail"),
        F.count_if((F.col("details") > 0) & F.col("all_empty")).alias("empty_detail"),
        F.count_if(F.coalesce(F.col("quals"), F.lit(0)) == 0).alias("no_qualifiers"),
    )
    refetched = pages.groupBy("run_id", "kind", "key").count().filter("count >= 2").groupBy("run_id").agg(F.count("*").alias("refetched"))
    runs = pages.select("run_id").distinct()
    out = runs.join(searches, "run_id", "left").join(key_facts, "run_id", "left").join(refetched, "run_id", "left")
    cols = ["lookups", "hits", "keys", "no_detail", "empty_detail", "no_qualifiers", "refetched"]
    out = out.select("run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])
    return out.withColumn("misses", F.col("lookups") - F.col("hits")).select(
        "run_id", "lookups", "hits", "misses", "keys", "no_detail", "empty_detail", "no_qualifiers", "refetched"
    )


def acquire_vendor_run(spark: SparkSession, base: str) -> DataFrame:
    """Land, decode, fingerprint and check every vendor run; one verdict per run."""
    out = output_dir("acquire-vendor-run", read_table(spark, base, "landed_pages"))
    return acquire(spark, base, out).select("run_id", "pages", "declared_count", "parsed_count", "alarms", "verdict")


def acquire(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Take in every landed vendor run below ``out`` and return the stored verdicts.

    Raw page bytes are stored by source and run before any check reads them; decoded
    records, the manifest, rejects and alarms are written next; then the verdicts. Only
    records of runs that pass are published.
    """
    raw = read_table(spark, base, "landed_pages").filter((F.col("source") == "evp") & (F.col("kind") == "results"))
    raw.write.mode("overwrite").partitionBy("source", "run_id").parquet(f"{out}/raw")
    landed = spark.read.parquet(f"{out}/raw").filter(F.col("kind") == "results")
    contract = contract_for(spark, base, "vendor")
    results = extract.page_text(landed)
    decoded = extract.decoded_data(results).select("page_id", "run_id", "has_data", "records").checkpoint(eager=True)
    records = decoded.filter("has_data").select("page_id", "run_id", F.posexplode("records").alias("record_pos", "record"))
    records.write.mode("overwrite").partitionBy("run_id").parquet(f"{out}/records")
    reason = F.when(F.col("has_data"), extract.MALFORMED_DATA).otherwise(extract.TEMPLATE_MISS)
    decoded.filter(~F.col("has_data") | F.col("records").isNull()).select("page_id", "run_id", reason.alias("reason")).write.mode("overwrite").parquet(f"{out}/rejects")
    manifest = run_manifest_of(landed).join(records.groupBy("run_id").agg(F.count("*").alias("records")), "run_id", "left")
    manifest.write.mode("overwrite").parquet(f"{out}/manifest")
    summary = extract.page_summary(results).join(results.select("page_id", "fetched_at"), "page_id")
    verdicts = drift.run_verdicts(drift.page_facts(summary, decoded.drop("run_id"), contract.source_names))
    verdicts.write.mode("overwrite").parquet(f"{out}/verdicts")
    stored = spark.read.parquet(f"{out}/verdicts")
    drift.alarm_rows(stored).write.mode("overwrite").parquet(f"{out}/alarms")
    passed = stored.filter(F.col("verdict") == "pass").select("run_id")
    records.join(passed, "run_id", "left_semi").write.mode("overwrite").partitionBy("run_id").parquet(f"{out}/published")
    return stored
