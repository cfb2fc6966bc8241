"""Jobs over a small register that is made up here, with expected rows worked out by hand."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgerlint.operators import cleaning, profile
from ledgerlint.plans import cleaning_runs, linking, profiling
from ledgerlint.sources import json_records

FIRST, SECOND = "20240110T000000-evp", "20240210T000000-evp"
REGISTRY = "20240101T000000-nclbgc"
ODD_TEXT = ' "a\\b"\r\n é\t,{}'

VENDORS = [
    (FIRST, 0, {"Name": "Northgate Paving LLC", "GeneralContractorLicenseNumber": "11", "HUB": "Certified"}),
    (FIRST, 1, {"Name": "Riverbend Masonry", "GeneralContractorLicenseNumber": "11", "HUB": "Not Certified"}),
    (FIRST, 2, {"Name": "Quarry Electric", "GeneralContractorLicenseNumber": "", "HUB": ""}),
    (FIRST, 2, {"Name": "Quarry Electric", "GeneralContractorLicenseNumber": "", "HUB": ""}),
    (FIRST, 3, {"Name": "Zebulon Glassworks", "GeneralContractorLicenseNumber": "99", "HUB": None}),
    (SECOND, 0, {"Name": "Northgate  Paving", "GeneralContractorLicenseNumber": "11", "URL": ODD_TEXT}),
]
LICENSES = [
    (0, {"License_Number": "L.11", "Company_Name": "Northgate Paving", "Status": "Active", "Expiration_Date": "04/09/2024"}),
    (1, {"License_Number": "L.22", "Company_Name": "Quarry Electric Inc", "Status": "Invalid ", "Expiration_Date": "04/10/2024"}),
    (2, {"License_Number": "L.33", "Company_Name": "Riverbend Masonry", "Status": "Held", "Expiration_Date": "02/30/2024"}),
]


@pytest.fixture(scope="module")
def base(spark, small_base, tmp_path_factory):
    folder = tmp_path_factory.mktemp("register")
    rules = spark.read.parquet(f"{small_base}/column_rules.parquet")
    rules.write.parquet(f"{folder}/column_rules.parquet")
    tables = {"vendor": VENDORS, "license": [(REGISTRY, pos, cells) for pos, cells in LICENSES]}
    for table, rows in tables.items():
        columns = [r.source_name for r in rules.filter(F.col("table_name") == table).orderBy("position").collect()]
        schema = "run_id string, record_pos long, landed_at timestamp, " + ", ".join(f"{c} string" for c in columns)
        spark.createDataFrame([(run, pos, None, *[cells.get(c, "") for c in columns]) for run, pos, cells in rows], schema).write.parquet(f"{folder}/{table}_records.parquet")
    return str(folder)


def rows_of(frame, *columns):
    return sorted(tuple(r) for r in frame.select(*columns).collect())


def test_confirmed_licenses_and_retrofit(spark, base):
    assert rows_of(linking.resolve_confirmed(spark, base), "run_id", "row_key", "status", "confirmed_license", "number_conflict") == [
        (FIRST, "0", "confirmed-by-license", "11", False),
        (FIRST, "1", "matched-by-name", "33", True),
        (FIRST, "2", "matched-by-name", "22", False),
        (FIRST, "3", "unresolved", "", False),
        (SECOND, "0", "confirmed-by-license", "11", False),
    ]
    assert rows_of(linking.retrofit_keys(spark, base), "row_key", "before", "after", "rule") == [
        ("1", "11", "33", "reconcile-wrong-company"), ("2", "", "22", "reconcile-fill"),
    ]
    metrics = linking.reconcile_metrics(spark, base)
    counts = ["vendors", "confirmed", "by_name", "unresolved", "fills", "overwrites", "wrong_company", "match_rate", "rate_change"]
    assert {r[0]: tuple(r)[1:] for r in metrics.select("run_id", *counts).collect()} == {
        FIRST: (4, 1, 2, 1, 1, 0, 1, 0.75, None), SECOND: (1, 1, 0, 0, 0, 0, 0, 1.0, 0.25),
    }
    assert rows_of(linking.orphan_keys(spark, base), "run_id", "row_key", "license_number") == [(FIRST, "3", "99")]


def test_certifications(spark, base):
    found = profiling.certification_status_summary(spark, base).filter("program = 'HUB'")
    assert rows_of(found, "run_id", "vendors", "certified", "not_certified", "missing", "other") == [(FIRST, 4, 1, 1, 2, 0), (SECOND, 1, 0, 0, 1, 0)]


def test_correction_trend(spark, base):
    found = {(r.run_id, r.column): (r["count"], r.rate, r.rate_change) for r in cleaning_runs.correction_volume_trend(spark, base).filter("column = 'Name'").collect()}
    assert found == {(FIRST, "Name"): (0, 0.0, None), (SECOND, "Name"): (1, 1.0, 1.0)}


def test_json_exchange_keeps_every_cell(spark, base):
    for _ in range(2):
        rows = json_records.exchange_runs_json(spark, base).collect()
        assert len(rows) == 8
    cells = next(r.record for r in rows if r.run_id == SECOND)
    assert len(cells) == 41 and cells["URL"] == ODD_TEXT and cells["Name"] == "Northgate  Paving"
    assert sorted(r.ordinal for r in rows if r.run_id == FIRST) == [0, 1, 2, 3]


def test_json_files_are_smaller_than_their_text(spark, tmp_path):
    rows = spark.range(500).selectExpr("'r' AS run_id", "id AS record_pos", "current_timestamp() AS landed_at", "cast(id AS string) AS Name", "'' AS URL")
    json_records.write_json_records(rows, str(tmp_path / "json"))
    assert sum(f.stat().st_size for f in (tmp_path / "json").rglob("part-*")) < 500 * len('{"Name":"","URL":""}')
    assert {(r.ordinal, r.record["Name"], r.record["URL"]) for r in json_records.read_json_records(spark, str(tmp_path / "json")).collect()} == {(i, str(i), "") for i in range(500)}


def test_limits_are_counted_without_shuffling_cells(spark, base, monkeypatch):
    monkeypatch.setattr(linking, "_baselines", lambda *args: [])
    counted = []
    count = cleaning_runs.count_rules
    monkeypatch.setattr(cleaning_runs, "count_rules", lambda cleaned: counted.extend(cleaned.columns) or count(cleaned))
    # Without baselines, a run in which no rule fired has no rows.
    assert [r.run_id for r in linking.violation_limits(spark, base).filter("rule = '*'").collect()] == [SECOND]
    assert cleaning.CORRECTIONS in counted and "URL" not in counted


def test_profile_ranks_ties_by_first_record(spark):
    rows = spark.createDataFrame([("r", 0, "x", "ann"), ("r", 1, "", ""), ("r", 2, "x", "")], "run_id string, record_pos long, Flag string, Who string")
    found = {(r.section, r.column, r.value): (r["count"], r["rank"]) for r in profile.run_profile(rows.limit(2), ["Flag", "Who"], ["Flag"], ["Who"]).collect()}
    assert found["red", "Who", "filled"] == (1, 1) and found["red", "Who", "blank"] == (1, 2)
    assert found["records", "", ""] == (2, 1) and found["values", "Flag", "x"] == (1, 1) and found["blank", "Who", ""] == (1, 1)
