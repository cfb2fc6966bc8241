"""Normalised views of packed registry cells and of vendor trade blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlint.functions.roles import PACK_SEPARATOR, list_items
from ledgerlint.functions.text import clean_whitespace
from ledgerlint.session import output_dir, store_table
from ledgerlint.sources.tables import distinct_records, read_table, write_runs

QUALIFIER_COLUMNS = ["Qualifier_Number", "Qualifier_Name", "Qualifier_Status"]

# The seven trade blocks and two certification programs of a vendor record: four source
# columns each ('' where a block has no such field).
BLOCKS = [
    ("general", ["GeneralContractor", "GeneralContractorLimitation", "GeneralContractorWorkClassification", "GeneralContractorLicenseNumber"]),
    ("electrical", ["ElectricalContractor", "ElectricalLicenseLevel", "ElectricalLicenseSpecialties", "ElectricalLicenseNumber"]),
    ("plumbing", ["PlumbingFireSprinklerContractor", None, "PlumbingFireSprinklerLicenseClassifications", "PlumbingFireSprinklerLicenseNumber"]),
    ("mechanical", ["MechanicalHeating", None, "MechanicalHeatingLicenseClassifications", "MechanicalHeatingLicenseNumber"]),
    ("trades", ["TradesSubContractor", None, None, "TradesSubContractorLicenseNumber"]),
    ("architectural", ["ArchitecturalServices", None, None, None]),
    ("engineering", ["EngineeringServices", None, None, None]),
    ("hub", ["HUB", "HUBCategory", "HUBCertStartDate", "HUBCertEndDate"]),
    ("ncsbe", ["NCSBE", None, "NCSBECertStartDate", "NCSBECertEndDate"]),
]


def _elements(c: str) -> F.Column:
    cell = F.coalesce(F.col(c), F.lit(""))
    return F.when(cell == "", F.array().cast("array<string>")).otherwise(F.split(cell, PACK_SEPARATOR, -1))


def unpacked(licenses: DataFrame) -> DataFrame:
    lists = [_elements(c).alias(c) for c in QUALIFIER_COLUMNS]
    staged = licenses.select("run_id", "record_pos", F.coalesce(F.col("License_Number"), F.lit("")).alias("license_number"), *lists)
    zipped = F.arrays_zip(*[F.col(c) for c in QUALIFIER_COLUMNS])
    aligned = (F.size(QUALIFIER_COLUMNS[0]) == F.size(QUALIFIER_COLUMNS[1])) & (F.size(QUALIFIER_COLUMNS[1]) == F.size(QUALIFIER_COLUMNS[2]))
    return staged.select("run_id", "record_pos", "license_number", aligned.alias("aligned"), F.posexplode(zipped).alias("pos", "q")).select(
        "run_id", "record_pos", F.col("pos").cast("int"), "license_number",
        F.col("q.Qualifier_Number").alias("qualifier_number"), F.col("q.Qualifier_Name").alias("qualifier_name"), F.col("q.Qualifier_Status").alias("qualifier_status"),
        "aligned",
    )


def unpack_children(spark: SparkSession, base: str) -> DataFrame:
    """One row per qualifier of every registry record, flagged when its lists differ in length.

    For use outside, the rows are also written without names, with the names in a table of their
    own, and the rows of records whose lists differ in length in a third.
    """
    licenses = read_table(spark, base, "license_records")
    children = unpacked(distinct_records(licenses))
    public, names = public_children(children)
    out = output_dir("qualifiers", licenses)
    write_runs(public, f"{out}/public")
    write_runs(names, f"{out}/names")
    public.filter(~F.col("aligned")).write.mode("overwrite").parquet(f"{out}/misaligned")
    return children


def public_children(children: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(public, sensitive): qualifier rows without names, and names keyed the same way."""
    keys = ["run_id", "record_pos", "pos"]
    return children.drop("qualifier_name"), children.select(*keys, "qualifier_name")


def numbered(values: DataFrame, column: str, number: str) -> DataFrame:
    """Number distinct values from 0 in ascending order, sorted and counted range by range."""
    ranges = store_table(values.orderBy(column).withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(column)) - 1
    return ranges.withColumn("_place", place).join(starts, "_range").select(column, (F.col("_start") + F.col("_place")).cast("long").alias(number))


def lookup_bridge_tables(licenses: DataFrame) -> tuple[DataFrame, DataFrame]:
    cleaned = list_items(clean_whitespace(F.coalesce(F.col("Classifications"), F.lit("")))).value
    cells = licenses.select("run_id", "record_pos", cleaned.alias("cell")).filter(F.col("cell") != "")
    items = F.split(F.col("cell"), PACK_SEPARATOR, -1)
    firsts = F.transform(F.array_distinct(items), lambda e: F.struct(e.alias("classification"), (F.array_position(items, e) - 1).cast("int").alias("pos")))
    bridge = cells.select("run_id", "record_pos", F.inline(firsts))
    lookup = numbered(bridge.select("classification").distinct(), "classification", "class_id")
    return lookup, bridge.join(lookup, "classification").select("run_id", "record_pos", "classification", "class_id", "pos")


def lookup_bridge(spark: SparkSession, base: str) -> DataFrame:
    """License-to-classification bridge with dense classification ids (lookup in ascending text order)."""
    licenses = read_table(spark, base, "license_records")
    lookup, bridge = lookup_bridge_tables(distinct_records(licenses))
    lookup.write.mode("overwrite").parquet(f"{output_dir('classifications', licenses)}/lookup")
    return bridge


def unpivot_blocks(spark: SparkSession, base: str) -> DataFrame:
    """Nine rows per vendor record: seven trade blocks and two certification programs."""
    df = distinct_records(read_table(spark, base, "vendor_records"))

    def cell(c):
        return F.lit("") if c is None else F.coalesce(F.col(c), F.lit(""))

    structs = [F.struct(F.lit(name).alias("block"), *[cell(c).alias(f"field{i + 1}") for i, c in enumerate(cols)]) for name, cols in BLOCKS]
    return df.select("run_id", "record_pos", F.inline(F.array(*structs)))


def _join_field(arr: str, field: str) -> F.Column:
    """Join one field of an array of structs, skipping nulls, with '; '."""
    return F.array_join(F.filter(F.col(arr)[field], lambda x: x.isNotNull()), PACK_SEPARATOR)


def flat_parity(spark: SparkSession, base: str) -> DataFrame:
    """Differences between stored packed qualifier cells and cells rebuilt from unpacked rows."""
    lic = distinct_records(read_table(spark, base, "license_records"))
    rows = unpacked(lic)
    rebuilt = rows.groupBy("run_id", "record_pos").agg(F.array_sort(F.collect_list(F.struct("pos", "qualifier_number", "qualifier_name", "qualifier_status"))).alias("q"))
    rebuilt = rebuilt.select(
        "run_id", "record_pos",
        *[_join_field("q", c).alias(c) for c in ("qualifier_number", "qualifier_name", "qualifier_status")],
    )
    stored = lic.select("run_id", "record_pos", *[F.coalesce(F.col(c), F.lit("")).alias(c.lower()) for c in QUALIFIER_COLUMNS])
    j = stored.alias("s").join(rebuilt.alias("r"), ["run_id", "record_pos"], "left")
    diffs = j.select(
        "run_id", "record_pos",
        F.inline(F.array(*[
            F.struct(F.lit(src).alias("column"), F.col(f"s.{src.lower()}").alias("stored"), F.coalesce(F.col(f"r.{src.lower()}"), F.lit("")).alias("rebuilt"))
            for src in QUALIFIER_COLUMNS
        ])),
    )
    return diffs.filter(F.col("stored") != F.col("rebuilt"))
