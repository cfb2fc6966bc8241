"""Profiling and descriptive analytics of vendor and registry runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlint.functions.text import clean_whitespace, value_shape
from ledgerlint.operators import profile
from ledgerlint.plans import cleaning_runs
from ledgerlint.sources.tables import data_columns, distinct_records, read_table

CATEGORY_COLUMNS = ["HUB", "HUBCategory", "NCSBE", "EvpStatus", "NCeProcurement", "GeneralContractorLimitation"]
PLACE_COLUMNS = ["City", "County", "State"]


def _raw(spark: SparkSession, base: str, table: str) -> DataFrame:
    return distinct_records(read_table(spark, base, table))


def _profile(spark: SparkSession, base: str, table: str, contract_name: str) -> DataFrame:
    contract = cleaning_runs.contract_for(spark, base, contract_name)
    df = _raw(spark, base, table)
    vocab = [c.source_name for c in contract.columns if c.role in ("vocab", "flag")]
    return profile.run_profile(df, contract.source_names, vocab, contract.red_columns)


def profile_vendor_run(spark: SparkSession, base: str) -> DataFrame:
    """Records, blanks, vocabulary value counts and values-free red counts per vendor run."""
    return _profile(spark, base, "vendor_records", "vendor")


def profile_license_run(spark: SparkSession, base: str) -> DataFrame:
    """The same profile for every registry run."""
    return _profile(spark, base, "license_records", "license")


def missingness_rank(spark: SparkSession, base: str) -> DataFrame:
    """Columns ranked by missing share per run, with the table's average share."""
    parts = []
    for table in ("vendor_records", "license_records"):
        df = _raw(spark, base, table)
        cols = data_columns(df)
        cleaned = df.select("run_id", *[clean_whitespace(F.coalesce(F.col(c), F.lit(""))).alias(c) for c in cols])
        parts.append(profile.missingness(cleaned, cols, table))
    return parts[0].unionByName(parts[1])


def numeric_profile(spark: SparkSession, base: str) -> DataFrame:
    """Missing, non-numeric and zero counts and basic statistics of numeric-looking columns."""
    v = _raw(spark, base, "vendor_records")
    lic = _raw(spark, base, "license_records")

    def ws(c: str):
        return clean_whitespace(F.coalesce(F.col(c), F.lit("")))

    vl = profile.long_cells(v, ["run_id"], ["ZipCode", "GeneralContractorLicenseNumber"], ws).withColumn("source_table", F.lit("vendor_records"))
    ll = lic.select("run_id", F.lit("License_Number").alias("column"), F.regexp_replace(ws("License_Number"), r"^L\.", "").alias("value")).withColumn("source_table", F.lit("license_records"))
    cells = vl.unionByName(ll)
    numeric = F.col("value").rlike("^[0-9]+$")
    number = F.when(numeric, F.col("value").try_cast("double"))
    return cells.groupBy("source_table", "run_id", "column").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("value") == "").alias("missing"),
        F.count_if((F.col("value") != "") & ~numeric).alias("non_numeric"),
        F.count_if(number == 0).alias("zeros"),
        F.min(number).alias("min"),
        F.max(number).alias("max"),
        F.avg(number).alias("mean"),
        F.stddev_samp(number).alias("stddev"),
    ).select("source_table", "run_id", "column", *[F.col(c).cast("long") for c in ("rows", "missing", "non_numeric", "zeros")], "min", "max", "mean", "stddev")


def format_shapes(spark: SparkSession, base: str) -> DataFrame:
    """Value shapes (letters to A, digits to 9) per vendor run and column, with shares."""
    df = _raw(spark, base, "vendor_records")
    cols = data_columns(df)
    long = profile.long_cells(df, ["run_id"], cols, lambda c: value_shape(F.coalesce(F.col(c), F.lit(""))))
    counts = long.groupBy("run_id", "column", F.col("value").alias("shape")).agg(F.count("*").alias("count"))
    rows = df.groupBy("run_id").agg(F.count("*").alias("rows"))
    return counts.join(rows, "run_id").select("run_id", "column", "shape", F.col("count").cast("long"), (F.col("count") / F.col("rows")).alias("share"))


def category_shares(spark: SparkSession, base: str) -> DataFrame:
    """Count and percentage of each category value, missing included, overall and HUB-certified."""
    df = _raw(spark, base, "vendor_records")
    cleaned = df.select("run_id", *[clean_whitespace(F.coalesce(F.col(c), F.lit(""))).alias(c) for c in CATEGORY_COLUMNS])
    groups = F.array(F.lit("all"), F.when(F.col("HUB") == "Certified", F.lit("hub-certified")))
    tagged = cleaned.select("*", F.explode(F.filter(groups, lambda g: g.isNotNull())).alias("subgroup"))
    long = profile.long_cells(tagged, ["run_id", "subgroup"], CATEGORY_COLUMNS, lambda c: F.when(F.col(c) == "", F.lit("missing")).otherwise(F.col(c)))
    counts = long.groupBy("run_id", "subgroup", "column", "value").agg(F.count("*").alias("count"))
    total = F.sum("count").over(Window.partitionBy("run_id", "subgroup", "column"))
    return counts.select("run_id", "subgroup", "column", "value", F.col("count").cast("long"), (F.lit(100.0) * F.col("count") / total).alias("pct"))


def top_places(spark: SparkSession, base: str) -> DataFrame:
    """Top ten cities, counties and states by surviving vendors per run, ties kept."""
    annotated, _ = cleaning_runs.annotated_vendors(spark, base, columns=PLACE_COLUMNS)
    surv = annotated.filter(F.col("_survivor"))
    long = profile.long_cells(surv, ["run_id"], PLACE_COLUMNS).filter(F.col("value") != "")
    counts = long.groupBy("run_id", "column", "value").agg(F.count("*").alias("count"))
    w = Window.partitionBy("run_id", "column").orderBy(F.desc("count"))
    return counts.withColumn("rank", F.rank().over(w).cast("int")).filter(F.col("rank") <= 10).select("run_id", "column", "value", F.col("count").cast("long"), "rank")


def certification_status_summary(spark: SparkSession, base: str) -> DataFrame:
    """Certified, not certified and not evaluated vendors per run and program."""
    annotated, _ = cleaning_runs.annotated_vendors(spark, base, columns=["HUB", "NCSBE"])
    cells = profile.long_cells(annotated.filter(F.col("_survivor")), ["run_id"], ["HUB", "NCSBE"]).withColumn("value", F.coalesce("value", F.lit("")))
    known = {"certified": "Certified", "not_certified": "Not Certified", "missing": ""}
    return cells.groupBy("run_id", F.col("column").alias("program")).agg(
        F.count("*").alias("vendors"),
        *[F.count_if(F.col("value") == value).alias(name) for name, value in known.items()],
        F.count_if(~F.col("value").isin(*known.values())).alias("other"),
    )


def approx_distinct_profile(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct non-blank raw values and exact filled counts per run and column.

    HyperLogLog++ sketches (2% relative standard error) are built per (run, column) and
    merge on the map side, so only sketches are shuffled, never the values.
    """
    df = read_table(spark, base, "vendor_records")
    cols = data_columns(df)
    long = profile.long_cells(df, ["run_id"], cols, lambda c: F.col(c)).filter(F.col("value").isNotNull() & (F.col("value") != ""))
    return long.groupBy("run_id", "column").agg(
        F.count("*").cast("long").alias("filled"),
        F.approx_count_distinct("value", 0.02).cast("long").alias("approx_distinct"),
    )


TOP_SHARE = 0.01
#: Values that a sketch keeps count of. It errs by at most about 3.5 / 16,384 of all rows.
TRACKED_VALUES = 10_000


def frequent_values(table: DataFrame, columns: list[str], share: float = TOP_SHARE) -> DataFrame:
    """Values that hold at least a share of all rows, per column, with approximate counts.

    Each task keeps a frequent-items sketch of bounded size for each column, and only the
    sketches are merged. Counts are never too low, so no frequent value is missed.
    """
    # A sketch passes over nulls; as a text of their own they are counted, too.
    cells = profile.long_cells(table, [], columns, lambda c: F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("-")))
    most = int(1.1 / share) + 1
    top = cells.groupBy("column").agg(F.count("*").alias("rows"), F.expr(f"approx_top_k(value, {most}, {max(TRACKED_VALUES, most)})").alias("top"))
    found = top.select("column", "rows", F.inline("top")).filter(F.col("count") >= F.col("rows") * share)
    return found.select("column", F.when(F.col("item") != "-", F.substring("item", 2, 1 << 30)).alias("value"), F.col("count").cast("long").alias("approx_count"))


def approx_top_values(spark: SparkSession, base: str) -> DataFrame:
    """Values holding at least 1% of all vendor rows, per column, over the whole register."""
    df = read_table(spark, base, "vendor_records")
    return frequent_values(df, data_columns(df))
