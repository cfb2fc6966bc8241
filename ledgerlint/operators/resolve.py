"""Linking vendors to the contractor-license registry with equi-joins.

Vendor runs meet the registry run current at their time; the registry is cut to one row
per match key (lowest record position) with a pre-aggregated grouped ``min``, so a number
or name that recurs in the registry never fans out. Vendor rows whose key cannot match
(blank or non-digit licenses, blank names) get a unique, never-matching join key, so the
third of vendors with a blank license spread over all partitions instead of landing in
the null-key partition. Adaptive skew-join handling splits the hot franchise license.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlint.functions.roles import strip_sigil
from ledgerlint.functions.text import clean_whitespace
from ledgerlint.operators import names
from ledgerlint.session import store_table

MATCHED_BY_LICENSE = "matched-by-license"
MATCHED_BY_NAME = "matched-by-name"
CONFIRMED_BY_LICENSE = "confirmed-by-license"
UNRESOLVED = "unresolved"

DIGITS = "^[0-9]+$"


def never_matching(key: Column, usable: Column, *unique: Column) -> Column:
    """The key where usable, else a unique value no real key can equal."""
    return F.when(usable, key).otherwise(F.concat(F.lit("\u0000"), F.concat_ws("\u0000", *[u.cast("string") for u in unique])))


def registry_rows(licenses: DataFrame) -> DataFrame:
    """Registry rows with the sigil-stripped number and whitespace-cleaned company name."""
    ws_number = clean_whitespace(F.coalesce(F.col("License_Number"), F.lit("")))
    return licenses.select(
        F.col("run_id").alias("registry_run"),
        "record_pos",
        strip_sigil(ws_number).value.alias("number"),
        clean_whitespace(F.coalesce(F.col("Company_Name"), F.lit(""))).alias("company"),
        F.coalesce(F.col("License_Number"), F.lit("")).alias("stored_license"),
        F.coalesce(F.col("Status"), F.lit("")).alias("status"),
    )


def first_by(df: DataFrame, keys: list[str], payload: list[str], name: str) -> DataFrame:
    """One row per key: the payload of the lowest record_pos (map-side combined)."""
    return df.groupBy(*keys).agg(F.min(F.struct("record_pos", *payload)).alias(name))


def registry_as_of(vendor_runs: DataFrame, license_runs: DataFrame) -> DataFrame:
    """Map each vendor run to the license run current at its timestamp.

    That is the greatest license run whose 15-character timestamp is not later than the
    vendor run's, else the earliest license run. Both inputs hold one row per run, so the
    window below runs over run ids, not records.
    """
    lic = license_runs.select(F.col("run_id"), F.lit(0).alias("side"))
    ven = vendor_runs.select(F.col("run_id"), F.lit(1).alias("side"))
    timeline = lic.unionByName(ven).withColumn("ts", F.substring("run_id", 1, 15))
    w = Window.orderBy("ts", "side", "run_id").rowsBetween(Window.unboundedPreceding, 0)
    current = F.last(F.when(F.col("side") == 0, F.col("run_id")), ignorenulls=True).over(w)
    earliest = F.min(F.when(F.col("side") == 0, F.col("run_id"))).over(Window.partitionBy(F.lit(1)))
    marked = timeline.withColumn("registry_run", F.coalesce(current, earliest))
    return marked.filter(F.col("side") == 1).select("run_id", "registry_run")


def cascade(vendors: DataFrame, registry: DataFrame) -> DataFrame:
    """Number first, then name, else unresolved; the lowest registry record wins.

    ``vendors`` has run_id, row_key, name, license_number, registry_run; ``registry`` is
    ``registry_rows`` output.
    """
    by_number = first_by(registry.filter(F.col("number") != ""), ["registry_run", "number"], ["stored_license", "company", "status"], "hit_n")
    by_name = first_by(
        registry.filter(F.col("company") != "").withColumn("name_key", F.lower("company")),
        ["registry_run", "name_key"], ["stored_license", "company", "status"], "hit_m",
    )
    digits = F.col("license_number").rlike(DIGITS)
    v = vendors.withColumn("number", never_matching(F.col("license_number"), digits, F.col("run_id"), F.col("row_key")))
    v = v.join(by_number, ["registry_run", "number"], "left")
    has_name = (F.col("name") != "") & F.col("hit_n").isNull()
    v = v.withColumn("name_key", never_matching(F.lower("name"), has_name, F.col("run_id"), F.col("row_key")))
    v = v.join(by_name, ["registry_run", "name_key"], "left")
    hit = F.coalesce(F.col("hit_n"), F.col("hit_m"))
    status = F.when(F.col("hit_n").isNotNull(), F.lit(MATCHED_BY_LICENSE)).when(F.col("hit_m").isNotNull(), F.lit(MATCHED_BY_NAME)).otherwise(F.lit(UNRESOLVED))
    return v.select(
        *[c for c in vendors.columns],
        status.alias("status"),
        F.coalesce(hit["stored_license"], F.lit("")).alias("discovered_license"),
        hit["company"].alias("registry_company"),
        hit["status"].alias("registry_status"),
    )


def number_hits(vendors: DataFrame, registry: DataFrame, threshold: float = names.NAME_MATCH_THRESHOLD, ids: Sequence[str] = ("run_id", "row_key")) -> DataFrame:
    """Vendors with the registry row of their number in ``hit_n``, and whether the names agree.

    ``ids`` names the columns that tell the rows of ``vendors`` apart.
    """
    by_number = first_by(registry.filter(F.col("number") != ""), ["registry_run", "number"], ["company"], "hit_n")
    digits = F.col("license_number").rlike(DIGITS)
    v = vendors.withColumn("number_key", never_matching(F.col("license_number"), digits, *map(F.col, ids)))
    v = v.join(by_number.withColumnRenamed("number", "number_key"), ["registry_run", "number_key"], "left")
    agree = names.corresponds(names.features(F.col("name")), names.features(F.col("hit_n.company")), threshold)
    return v.withColumn("_num_ok", F.col("hit_n").isNotNull() & agree).withColumn("_conflict", F.col("hit_n").isNotNull() & ~agree)


def confirmed(vendors: DataFrame, registry: DataFrame, threshold: float = names.NAME_MATCH_THRESHOLD) -> DataFrame:
    """Accept a number hit only when names correspond; else the first corresponding name.

    ``registry_pos`` is the position of the chosen row in the registry run. The answer depends on
    the registry run, name and license only, so each of these is looked up once, and vendor rows
    are shuffled once to get their answer.
    """
    vendors = store_table(vendors, "vendor-keys")
    asked = ["registry_run", "name", "license_number"]
    v = vendors.select(*asked).filter(F.col("registry_run").isNotNull()).distinct()
    best = first_corresponding(v.select("registry_run", "name"), registry.select("registry_run", "company", "record_pos", "number"), threshold)
    v = number_hits(v, registry, threshold, ids=["name", "license_number"]).join(best, ["registry_run", "name"], "left")
    status = F.when(F.col("_num_ok"), F.lit(CONFIRMED_BY_LICENSE)).when(F.col("hit_m").isNotNull(), F.lit(MATCHED_BY_NAME)).otherwise(F.lit(UNRESOLVED))
    license_out = F.when(F.col("_num_ok"), F.col("number_key")).when(F.col("hit_m").isNotNull(), F.col("hit_m.number")).otherwise(F.lit(""))
    chosen = F.when(F.col("_num_ok"), F.col("hit_n.record_pos")).otherwise(F.col("hit_m.record_pos"))
    answers = v.select(*asked, status.alias("status"), license_out.alias("confirmed_license"), F.col("_conflict").alias("number_conflict"), chosen.alias("registry_pos"))
    # Without any registry run nothing is asked, and all vendors stay unresolved.
    unanswered = {"status": UNRESOLVED, "confirmed_license": "", "number_conflict": False}
    return vendors.join(answers, asked, "left").na.fill(unanswered).select(*vendors.columns, *unanswered, "registry_pos")


def first_corresponding(vendors: DataFrame, companies: DataFrame, threshold: float) -> DataFrame:
    """Per registry run and vendor name, the first registry row with a corresponding name, as ``hit_m``.

    Vendor names look up the first row of each key that they share with companies, so corresponding
    names are never listed in pairs, whose number outgrows the names. Only long names are paired.
    The result is stored.
    """
    mine = vendors.filter(F.col("name") != "").distinct()
    mine = store_table(names.with_features(mine), "vendor-names")
    theirs = companies.filter(F.col("company") != "").groupBy("registry_run", "company").agg(F.min(F.struct("record_pos", "number")).alias("first"))
    theirs = store_table(names.with_features(theirs, "company"), "company-names")

    def keys(side: str) -> Column:
        return F.explode(names.part_keys(F.col("core"), F.col("squash"), threshold, side)).alias("key")

    first_of_key = theirs.select("registry_run", keys("right"), "first").groupBy("registry_run", "key").agg(F.min("first").alias("first"))
    found = mine.select("registry_run", "name", keys("left")).join(first_of_key, ["registry_run", "key"]).select("registry_run", "name", "first")

    long = F.size("core") >= names.least_unparted(threshold)
    found = found.unionAll(_first_of_like_sets(mine.filter(long), theirs.filter(long), threshold))
    return store_table(found.groupBy("registry_run", "name").agg(F.min("first").alias("hit_m")), "name-hits")


def _first_of_like_sets(mine: DataFrame, theirs: DataFrame, threshold: float) -> DataFrame:
    """Vendor names with the first row of each like token set, by pairs of sets."""
    sets = names.token_sets(mine, theirs)
    first_of_set = theirs.join(sets, "core").groupBy("registry_run", F.col("id").alias("right_id")).agg(F.min("first").alias("first"))
    like = names.similar_sets(sets, threshold).select("left_id", "right_id")
    by_set = like.join(first_of_set, "right_id").groupBy("registry_run", F.col("left_id").alias("id")).agg(F.min("first").alias("first"))
    return mine.join(sets.select("core", "id"), "core").join(by_set, ["registry_run", "id"]).select("registry_run", "name", "first")
