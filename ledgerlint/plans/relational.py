"""The register and its licenses as related tables that are published together.

A load writes all tables of a vendor run and its registry run into a folder of its own. Only
when everything is there and the run passes the promotion gate does one small row name that
folder as the current version. A load that stops halfway or is halted changes nothing for
readers.

Personal columns live in sibling tables only (``license_contact``, ``qualifier_name``,
``vendor_contact``), so the others can be passed on whole. Rows with a value outside its
vocabulary are kept apart inside each table, under ``refused=true``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.contract import TableContract
from ledgerlint.functions.roles import PACK_SEPARATOR, apply_scalar_role
from ledgerlint.operators import cleaning, dedup, resolve
from ledgerlint.plans import cleaning_runs, linking
from ledgerlint.plans.reshape import BLOCKS, QUALIFIER_COLUMNS, unpacked
from ledgerlint.session import output_dir, store_table
from ledgerlint.sources.tables import read_table

OUT_OF_VOCABULARY = "out-of-vocabulary"
PROGRAMS = {"hub": ("status", "category", "cert_start", "cert_end"), "ncsbe": ("status", "category", "cert_start", "cert_end")}
TRADE_FIELDS = ("held", "level", "detail", "trade_license")
#: In the order in which they are written: what a table refers to comes before it.
TABLES = ("license", "qualifier", "classification", "license_classification", "vendor", "vendor_trade", "vendor_certification")
VENDOR_LICENSE = "GeneralContractorLicenseNumber"


def _refused(columns: Iterable[str]) -> Column:
    """Whether one of these columns holds a value outside its vocabulary."""
    columns = list(columns)
    return F.exists(cleaning.VIOLATIONS, lambda v: (v["rule"] == OUT_OF_VOCABULARY) & v["column"].isin(columns))


def _renamed(contract: TableContract, columns: Iterable[str]) -> list[Column]:
    return [F.col(c).alias(contract.rule(c).output_name.lower()) for c in columns]


def license_tables(survivors: DataFrame, contract: TableContract) -> dict[str, DataFrame]:
    """License tables of cleaned, deduplicated registry rows.

    Rows without a number cannot be referred to; they go to ``license_without_number``.
    """
    known = survivors.filter(F.col("License_Number") != "")
    own = [c for c in contract.source_names if c not in (*QUALIFIER_COLUMNS, "Classifications")]
    stamp = ["run_id", "row_key"]
    status = apply_scalar_role(contract.rule("Qualifier_Status"), F.col("qualifier_status")).error
    qualifiers = unpacked(known).withColumn("refused", F.coalesce(status == OUT_OF_VOCABULARY, F.lit(False)))
    key = ["run_id", "license_number", "pos"]
    items = F.split("Classifications", PACK_SEPARATOR, -1)
    firsts = F.transform(F.array_distinct(items), lambda e: F.struct(e.alias("classification"), (F.array_position(items, e) - 1).cast("int").alias("pos")))
    bridge = known.filter(F.col("Classifications") != "").select("run_id", F.col("License_Number").alias("license_number"), F.inline(firsts))
    whole = F.lit(False).alias("refused")
    return {
        "license": known.select(*stamp, *_renamed(contract, (c for c in own if not contract.rule(c).red)), _refused(own).alias("refused")),
        "license_contact": known.select(*stamp, *_renamed(contract, (c for c in own if contract.rule(c).red)), whole),
        "license_without_number": survivors.filter(F.col("License_Number") == "").select(*stamp, *_renamed(contract, (c for c in own if not contract.rule(c).red)), F.lit(True).alias("refused")),
        "qualifier": qualifiers.select(*key, "qualifier_number", "qualifier_status", "aligned", "refused"),
        "qualifier_name": qualifiers.select(*key, "qualifier_name", whole),
        "classification": bridge.select("run_id", "classification", whole).distinct(),
        "license_classification": bridge.select("*", whole),
    }


def vendor_tables(survivors: DataFrame, contract: TableContract) -> dict[str, DataFrame]:
    """Vendor tables of cleaned, deduplicated vendor rows; ``license_number`` refers to a license."""
    in_blocks = {c for _, columns in BLOCKS for c in columns if c}
    own = [c for c in contract.source_names if c not in in_blocks]
    stamp = ["run_id", "row_key"]

    def blocks(names: dict[str, tuple[str, ...]], kind: str) -> DataFrame:
        """One row for each of these blocks, which answers for the block's own columns."""
        rows = []
        for name, columns in BLOCKS:
            if name in names:
                cells = [(F.lit("") if c is None else F.col(c)).alias(field) for c, field in zip(columns, names[name])]
                rows.append(F.struct(F.lit(name).alias(kind), *cells, _refused(c for c in columns if c).alias("refused")))
        return survivors.select(*stamp, F.inline(F.array(*rows)))

    return {
        "vendor": survivors.select(*stamp, F.col(VENDOR_LICENSE).alias("license_number"), *_renamed(contract, (c for c in own if not contract.rule(c).red)), _refused(own).alias("refused")),
        "vendor_contact": survivors.select(*stamp, *_renamed(contract, (c for c in own if contract.rule(c).red)), F.lit(False).alias("refused")),
        "vendor_trade": blocks({name: TRADE_FIELDS for name, _ in BLOCKS if name not in PROGRAMS}, "trade"),
        "vendor_certification": blocks(PROGRAMS, "program"),
    }


def write_table(table: DataFrame, path: str) -> DataFrame:
    """Write a table of a version, refused rows apart, and return all of it."""
    table.write.partitionBy("refused").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def license_parity(flat: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Cells of the flat license rows that differ when they are put together from the tables."""
    whole = tables["qualifier"].join(tables["qualifier_name"].drop("refused"), ["run_id", "license_number", "pos"])
    qualifiers = whole.groupBy("license_number").agg(F.array_sort(F.collect_list(F.struct("pos", *[c.lower() for c in QUALIFIER_COLUMNS]))).alias("q"))
    items = tables["license_classification"].groupBy("license_number").agg(F.array_sort(F.collect_list(F.struct("pos", "classification"))).alias("c"))
    rebuilt = {c: F.array_join(F.col("q")[c.lower()], PACK_SEPARATOR) for c in QUALIFIER_COLUMNS} | {"Classifications": F.array_join(F.col("c")["classification"], PACK_SEPARATOR)}
    known = flat.filter(F.col("License_Number") != "").select(F.col("License_Number").alias("license_number"), *rebuilt)
    joined = tables["license"].select("license_number").join(known, "license_number", "full").join(qualifiers, "license_number", "left").join(items, "license_number", "left")
    cells = [F.struct(F.lit(c).alias("column"), F.col(c).alias("flat"), F.coalesce(again, F.lit("")).alias("rebuilt")) for c, again in rebuilt.items()]
    return joined.select("license_number", F.inline(F.array(*cells))).filter(~F.col("flat").eqNullSafe(F.col("rebuilt")))


def current_version(spark: SparkSession, out: str) -> str | None:
    """The folder of the version that readers see; None before the first one."""
    try:
        versions = spark.read.schema("published_at timestamp, run_id string, folder string").parquet(f"{out}/published")
        newest = versions.orderBy(F.desc("published_at"), F.desc("folder")).first()
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error):
            return None
        raise
    return newest and newest["folder"]


def published_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A table of the current version, without refused rows."""
    folder = current_version(spark, out)
    if folder is None:
        raise FileNotFoundError(f"no version is published in {out}")
    return spark.read.parquet(f"{out}/{folder}/{name}").filter(~F.col("refused").cast("boolean")).drop("refused")


def publish_version(spark: SparkSession, out: str, folder: str, run_id: str) -> None:
    """Make a version current. The single row appears at once or not at all."""
    row = spark.range(1).select(F.current_timestamp().alias("published_at"), F.lit(run_id).alias("run_id"), F.lit(folder).alias("folder"))
    row.coalesce(1).write.mode("append").parquet(f"{out}/published")


def model_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, rows with a value outside its vocabulary, and references to no license."""
    numbers = tables["license"].select("license_number").distinct().withColumn("found", F.lit(True))
    counts = None
    for name in TABLES:
        rows = tables[name].select("refused", F.col("license_number") if name == "vendor" else F.lit("").alias("license_number"))
        if name == "vendor":
            rows = rows.join(numbers, "license_number", "left")
        lost = F.count_if((F.col("license_number") != "") & F.col("found").isNull()) if name == "vendor" else F.lit(0)
        one = rows.agg(F.count("*").alias("rows"), F.count_if("refused").alias("refused"), lost.cast("long").alias("dangling"))
        one = one.select(F.lit(name).alias("table_name"), "*")
        counts = one if counts is None else counts.unionAll(one)
    return counts


def load_relational_model(spark: SparkSession, base: str) -> DataFrame:
    """Load the newest vendor run with its registry run, and report what each table holds.

    Vendors get their confirmed license before they are deduplicated. The version is published
    only if the run passes the promotion gate; its tables and the gate's decision are written
    in any case.
    """
    records, licenses = read_table(spark, base, "vendor_records"), read_table(spark, base, "license_records")
    run = records.agg(F.max("run_id")).first()[0]
    if run is None:
        raise linking.NoVendorRunError("no vendor run to load")
    registry_run = resolve.registry_as_of(records.filter(F.col("run_id") == run).select("run_id").distinct(), licenses.select("run_id").distinct()).first()["registry_run"]
    out, folder = output_dir("relational-model", records), f"version-{uuid.uuid4().hex}"

    license_contract = cleaning_runs.contract_for(spark, base, "license")
    flat = cleaning_runs.annotated_run(licenses.filter(F.col("run_id") == registry_run), license_contract)
    flat = store_table(dedup.survivors(flat), "licenses")
    tables = {name: write_table(table, f"{out}/{folder}/{name}") for name, table in license_tables(flat, license_contract).items()}

    contract = cleaning_runs.contract_for(spark, base, "vendor")
    cleaned = cleaning_runs.annotated_run(records.filter(F.col("run_id") == run), contract, with_dedup=False)
    vendors = linking.vendor_keys_of(records.filter(F.col("run_id") == run)).withColumn("registry_run", F.lit(registry_run))
    registry = linking.registry_of_run(licenses, registry_run)
    confirmed = store_table(resolve.confirmed(vendors, registry), "confirmed")
    fixes = linking.retrofit_rows(confirmed).select("run_id", "row_key", "after")
    fixed = cleaned.join(fixes, ["run_id", "row_key"], "left").withColumn(VENDOR_LICENSE, F.coalesce("after", VENDOR_LICENSE)).drop("after")
    fixed = fixed.withColumn(cleaning.FILL, cleaning.fill_count(contract.source_names))
    survivors = store_table(dedup.survivors(dedup.mark_survivors(fixed, contract.dedup_key)), "vendors")
    tables |= {name: write_table(table, f"{out}/{folder}/{name}") for name, table in vendor_tables(survivors, contract).items()}

    license_parity(flat, tables).write.parquet(f"{out}/{folder}/license_differences")
    model_report(tables).write.parquet(f"{out}/{folder}/report")
    marked = dedup.mark_survivors(cleaned, contract.dedup_key)
    decision = linking.decide(spark, base, marked, confirmed, registry)
    decision.write.parquet(f"{out}/{folder}/decision")
    if spark.read.parquet(f"{out}/{folder}/decision").filter("decision = 'PROMOTE'").count():
        publish_version(spark, out, folder, run)
    return spark.read.parquet(f"{out}/{folder}/report")
