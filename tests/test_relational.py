"""The related tables of the newest vendor run, and how they are published."""

import re

import pytest
from pyspark.sql import functions as F

from ledgerlint.plans import linking, relational
from ledgerlint.session import output_dir
from ledgerlint.sources.tables import read_table

WHITE = "[\\s ​‌‍﻿⁠]+"


@pytest.fixture(scope="module")
def loaded(spark, small_base):
    """A load whose run passes the gate: its report and the folder that holds it."""
    patch = pytest.MonkeyPatch()
    patch.setattr(linking, "decide", lambda spark, base, marked, *rest: marked.select("run_id", F.lit("PROMOTE").alias("decision")).distinct())
    report = {r.table_name: r for r in relational.load_relational_model(spark, small_base).collect()}
    patch.undo()
    return report, output_dir("relational-model", read_table(spark, small_base, "vendor_records"))


def test_report_counts_all_rows(spark, small_base, loaded):
    report, out = loaded
    folder = relational.current_version(spark, out)
    assert tuple(report) == relational.TABLES
    tables = {name: spark.read.parquet(f"{out}/{folder}/{name}") for name in relational.TABLES}
    for name, table in tables.items():
        assert (table.count(), table.filter("refused = 'true'").count()) == (report[name].rows, report[name].refused)
    assert report["vendor_trade"].rows == 7 * report["vendor"].rows and report["vendor_certification"].rows == 2 * report["vendor"].rows
    # The registry's distinct numbers, taken from the stored records by other means.
    run = tables["license"].first().run_id
    stored = {r[0] for r in read_table(spark, small_base, "license_records").filter(F.col("run_id") == run).select("License_Number").collect()}
    numbers = {re.sub("^[A-Z][.]", "", re.sub(WHITE, " ", n or "").strip()) for n in stored} - {""}
    assert {r.license_number for r in tables["license"].collect()} == numbers and report["license"].rows == len(numbers)
    references = [r.license_number for r in tables["vendor"].collect()]
    assert report["vendor"].dangling == sum(n != "" and n not in numbers for n in references)


def test_tables_hold_all_of_the_flat_rows(spark, loaded):
    _, out = loaded
    assert spark.read.parquet(f"{out}/{relational.current_version(spark, out)}/license_differences").count() == 0


def test_personal_columns_are_apart(spark, loaded):
    _, out = loaded
    open_columns = {c for name in relational.TABLES for c in relational.published_table(spark, out, name).columns}
    closed = {c for name in ("license_contact", "vendor_contact", "qualifier_name") for c in relational.published_table(spark, out, name).columns}
    assert closed - open_columns and not any(re.search("phone|email|contact|qualifier_name", c) for c in open_columns)


def test_a_stop_halfway_leaves_the_old_version(spark, small_base, loaded, monkeypatch):
    _, out = loaded
    before, rows = relational.current_version(spark, out), relational.published_table(spark, out, "license").count()

    def stop(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(relational, "vendor_tables", stop)
    with pytest.raises(KeyboardInterrupt):
        relational.load_relational_model(spark, small_base)
    assert relational.current_version(spark, out) == before
    assert relational.published_table(spark, out, "license").count() == rows > 0


def test_without_a_version(spark, tmp_path):
    assert relational.current_version(spark, str(tmp_path)) is None
    with pytest.raises(FileNotFoundError):
        relational.published_table(spark, str(tmp_path), "vendor")
