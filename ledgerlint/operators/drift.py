"""Drift checks of vendor pulls, judged per run in one grouped aggregate.

Five alarms: the filter clauses differ from the expected set (filter-clause); the declared
count is under the floor (record-floor); the declared count differs from the records
parsed (count-mismatch); some record's status is not the required value
(non-active-status); an expected HUB state has no record (hub-tristate, the one alarm an
operator may override).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The saved search a vendor pull must come from, and the HUB states every pull must show.
EXPECTED_CLAUSES = ("Status: Active", "WorkLicense Classifications: Public Utilities")
EXPECTED_HUB_STATES = ("", "Certified", "Not Certified")
RECORD_FLOOR = 500
REQUIRED_STATUS = "Active"

ALARM_KINDS = ("filter-clause", "record-floor", "count-mismatch", "non-active-status", "hub-tristate")


def _lit_array(values) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def _bracket(arr: Column) -> Column:
    return F.concat(F.lit("["), F.array_join(F.array_sort(arr), ", "), F.lit("]"))


def page_facts(summary: DataFrame, decoded: DataFrame, contract_columns: list[str]) -> DataFrame:
    """Per results page: declared count, clauses, parsed records and record-level tallies.

    ``decoded`` holds (page_id, has_data, records); the tallies are computed inside each
    page's array, so no record is shuffled.
    """
    expected_keys = _lit_array(sorted(contract_columns))
    recs = F.coalesce(F.col("records"), F.array().cast("array<map<string,string>>"))

    def field(m: Column, name: str) -> Column:
        return F.coalesce(F.try_element_at(m, F.lit(name)), F.lit(""))

    facts = decoded.select(
        "page_id",
        "has_data",
        F.size(recs).cast("long").alias("parsed"),
        F.size(F.filter(recs, lambda m: field(m, "EvpStatus") != REQUIRED_STATUS)).cast("long").alias("non_active"),
        F.array_distinct(F.transform(recs, lambda m: field(m, "HUB"))).alias("hub_states"),
        F.exists(recs, lambda m: ~(F.array_sort(F.map_keys(m)) == expected_keys)).alias("shape_change"),
    )
    return summary.join(facts, "page_id")


def run_verdicts(facts: DataFrame, floor: int = RECORD_FLOOR) -> DataFrame:
    """One row per run: counts, fired alarm kinds with details, and the run's verdict."""
    first = F.min(F.struct("fetched_at", "page_id", "declared_count", "clauses"))
    per_run = facts.groupBy("run_id").agg(
        F.count("*").alias("pages"),
        first.alias("_first"),
        F.sum("parsed").cast("long").alias("parsed_count"),
        F.sum("non_active").cast("long").alias("non_active"),
        F.array_distinct(F.flatten(F.collect_list("hub_states"))).alias("hub_states"),
        F.bool_or(~F.col("has_data")).alias("template_miss"),
        F.bool_or(F.col("shape_change")).alias("shape_change"),
    )
    declared = F.col("_first.declared_count")
    clauses = F.array_distinct(F.col("_first.clauses"))
    expected = _lit_array(EXPECTED_CLAUSES)
    unexpected = F.array_except(clauses, expected)
    missing = F.array_except(expected, clauses)
    hub_missing = F.array_except(_lit_array(EXPECTED_HUB_STATES), F.col("hub_states"))
    alarm_structs = F.array(
        F.when((F.size(unexpected) > 0) | (F.size(missing) > 0), F.struct(F.lit("filter-clause").alias("kind"), F.concat(F.lit("unexpected="), _bracket(unexpected), F.lit(" missing="), _bracket(missing)).alias("detail"))),
        F.when(declared < floor, F.struct(F.lit("record-floor").alias("kind"), F.format_string("declared=%d parsed=%d", declared, F.col("parsed_count")).alias("detail"))),
        F.when((declared != -1) & (declared != F.col("parsed_count")), F.struct(F.lit("count-mismatch").alias("kind"), F.format_string("declared=%d parsed=%d", declared, F.col("parsed_count")).alias("detail"))),
        F.when(F.col("non_active") > 0, F.struct(F.lit("non-active-status").alias("kind"), F.format_string("n=%d", F.col("non_active")).alias("detail"))),
        F.when(F.size(hub_missing) > 0, F.struct(F.lit("hub-tristate").alias("kind"), F.array_join(F.array_sort(F.transform(hub_missing, lambda s: F.when(s == "", F.lit("<blank>")).otherwise(s))), ", ").alias("detail"))),
    )
    alarms = F.filter(alarm_structs, lambda a: a.isNotNull())
    out = per_run.select(
        "run_id", F.col("pages").cast("long"), declared.alias("declared_count"), "parsed_count", alarms.alias("alarm_rows"), "template_miss", "shape_change"
    )
    kinds = F.array_sort(F.transform("alarm_rows", lambda a: a["kind"]))
    verdict = (
        F.when(F.col("template_miss"), F.lit("template-miss"))
        .when(F.col("shape_change"), F.lit("shape-change"))
        .when(F.size(kinds) > 0, F.lit("drift"))
        .otherwise(F.lit("pass"))
    )
    return out.withColumn("alarms", kinds).withColumn("verdict", verdict)


def alarm_rows(verdicts: DataFrame) -> DataFrame:
    """One row per (run_id, kind) that fired, with detail and whether it may be overridden."""
    return verdicts.select("run_id", F.inline("alarm_rows")).withColumn("override_allowed", F.col("kind") == "hub-tristate")
