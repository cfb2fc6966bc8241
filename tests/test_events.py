"""Audit events of cleaned cells. Rows are made up."""

from pyspark.sql import functions as F

from ledgerlint.contract import ColumnRule, TableContract
from ledgerlint.operators import cleaning

CONTRACT = TableContract("made", (ColumnRule("mail", "mail", "email"), ColumnRule("day", "day", "date")))


def test_cells_are_cleaned_once_for_their_events(spark):
    """Whether a row has events is asked after cleaning, not by cleaning all of its cells before."""
    rows = spark.range(4).select("id", F.concat(F.lit(" A@B.org "), "id").alias("mail"), F.when(F.col("id") == 1, " 1/2/2024").otherwise("").alias("day"))
    annotated = cleaning.annotate(rows, CONTRACT)
    for found in (cleaning.correction_rows(annotated, ["id"]), cleaning.violation_rows(annotated, ["id"])):
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert not [line for line in plan.splitlines() if "Filter" in line and "size(" in line]
    assert {(r.id, r.column, r.rule) for r in cleaning.correction_rows(annotated, ["id"]).collect()} == {(i, "mail", "whitespace") for i in range(4)} | {(1, "day", "whitespace")}
    assert {(r.id, r.value, r.rule) for r in cleaning.violation_rows(annotated, ["id"]).collect()} == {(i, f"A@B.org {i}", "invalid-email") for i in range(4)}
