"""Samples for publication. All companies, addresses and numbers are made up."""

import pytest

from ledgerlint.contract import ColumnRule, TableContract
from ledgerlint.plans import sampling

CONTRACT = TableContract("small", (
    ColumnRule("Name", "name", "name", dedup_key=True), ColumnRule("Note", "note", "whitespace"), ColumnRule("Phone", "phone", "phone", red=True),
))
SCHEMA = "run_id string, record_pos long, landed_at timestamp, Name string, Note string, Phone string"


def run(spark, n):
    notes = ["write to ann@b.com", "a@(555)010-0199.com", "call 555 010 0199 now", None]
    return spark.createDataFrame([("r", i, None, f"Firm {i}", notes[i % 4], "555-010-0199") for i in range(n)], SCHEMA)


def test_sample_is_stable_and_names_nobody(spark):
    sample = sampling.public_sample(run(spark, 570), CONTRACT)
    rows = sample.collect()
    assert sample.columns == ["run_id", "row_key", "name", "note"]
    assert len({r.row_key for r in rows}) == len(rows) == 230
    # The pattern of phone numbers takes a space before the number with it.
    assert {r.note for r in rows} == {"write to redacted-email", "redacted-email", "callredacted-phone now", ""}
    assert all(r.name == f"Firm {int(r.row_key)}" for r in rows)
    sampling.assert_no_contacts(sample, ["name", "note"])
    again = sampling.public_sample(run(spark, 570).repartition(5), CONTRACT)
    assert sorted(again.collect()) == sorted(rows)
    # No part of the run is favoured: each quarter of 570 rows gives about a quarter of 230.
    quarters = [sum(int(r.row_key) * 4 // 570 == q for r in rows) for q in range(4)]
    assert min(quarters) > 35 and max(quarters) < 80


def test_small_and_empty_runs(spark):
    assert sampling.public_sample(run(spark, 3), CONTRACT).count() == 3
    assert sampling.public_sample(run(spark, 3).limit(0), CONTRACT).count() == 0


def test_contacts_stop_the_publication(spark):
    with pytest.raises(sampling.PersonalDataError, match="Note"):
        sampling.assert_no_contacts(run(spark, 4), ["Name", "Note"])
