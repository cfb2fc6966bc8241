"""Cell roles on hand-made examples, including blanks and malformed values."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgerlint.contract import ColumnRule
from ledgerlint.functions import roles
from ledgerlint.functions.text import clean_whitespace
from ledgerlint.sources.tables import read_table


def apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    res = fn(F.col("v"))
    return [(r.value, r.error) for r in df.select(res.value.alias("value"), res.error.alias("error")).collect()]


def test_whitespace(spark):
    df = spark.createDataFrame([(" x​y \tz ",), ("",), ("a \u0085b",), ("﻿A­B",)], "v string")
    got = [r[0] for r in df.select(clean_whitespace(F.col("v"))).collect()]
    assert got == ["xy z", "", "a b", "AB"]


def test_name_case(spark):
    got = apply(spark, roles.name_case, ["NORTH RIDGE llc", "7TH HVAC co", "O'DELL-RAY, INC.", "", "acme Co", "LLC, INC."])
    assert [g[0] for g in got] == ["North Ridge LLC", "7TH Hvac CO", "O'dell-ray, Inc.", "", "Acme CO", "Llc, Inc."]


def test_email(spark):
    got = apply(spark, roles.email, ["Desk@Example.ORG", "Desk@Example", "", "a@b.c"])
    assert got == [("desk@example.org", None), ("Desk@Example", "invalid-email"), ("", None), ("a@b.c", "invalid-email")]


def test_phone(spark):
    got = apply(spark, roles.phone, ["+1 (202) 555.0142", "555-0142", "202-555-0142 x7", "", "N/A"])
    assert got == [
        ("202-555-0142", None),
        ("555-0142", "invalid-phone"),
        ("202-555-0142 x7", "invalid-phone"),
        ("", None),
        ("N/A", "invalid-phone"),
    ]


def test_date(spark):
    values = ["02/29/2024", "1/5/2026", "02/30/2026", "1/5/26", "2026-03-09", "01/15/0000", "02/29/2100", "13/01/2020", ""]
    got = [e for _, e in apply(spark, roles.date, values)]
    assert got == [None, None, "invalid-date", "invalid-date", "invalid-date", "invalid-date", "invalid-date", "invalid-date", None]


def test_license(spark):
    got = [e for _, e in apply(spark, roles.license_number, ["00417", "TX00417", "L.417", "417; 418", ""])]
    assert got == [None, "non-standard-license", "non-standard-license", "non-standard-license", None]


def test_list(spark):
    got = [v for v, _ in apply(spark, roles.list_items, ["Roof,,Sewer ;Roof", "PU(Gas, Water)", "", " ; |"])]
    assert got == ["Roof; Sewer; Roof", "PU(Gas; Water)", "", ""]


def test_sigil(spark):
    got = [v for v, _ in apply(spark, roles.strip_sigil, ["L.417", "Z.417", "TX417", "l.417", "L.", "L.Q.5", "L. 5", "L.L.5"])]
    assert got == ["417", "417", "TX417", "l.417", "L.", "Q.5", " 5", "L.5"]


FLAG = ColumnRule("F", "f", "flag", ("Yes", "No"), (("true", "Yes"), ("false", "No")))
STATUS = ColumnRule("S", "s", "vocab", ("Active", "Inactive", "Expired"), (), packed=True)
QUALIFIER = ColumnRule("Q", "q", "sigil", (), (), packed=True)


def test_flag(spark):
    got = apply(spark, lambda c: roles.vocabulary(c, FLAG.allowed, FLAG.synonyms), ["tRuE", "Yes", "yes", "1", "FALSE", ""])
    assert got == [("Yes", None), ("Yes", None), ("yes", "out-of-vocabulary"), ("1", "out-of-vocabulary"), ("No", None), ("", None)]


@pytest.mark.parametrize(
    "rule,value,expected",
    [
        (QUALIFIER, "Q.11; Q.12", ("11; 12", None)),
        (QUALIFIER, "Q.11;Q.12", ("11;Q.12", None)),
        (STATUS, "Active;", ("Active;", "out-of-vocabulary")),
        (STATUS, "Active; Expired", ("Active; Expired", None)),
        (STATUS, "Active; maybe; Gone", ("Active; maybe; Gone", "out-of-vocabulary")),
        (STATUS, "", ("", None)),
    ],
)
def test_packed(spark, rule, value, expected):
    df = spark.createDataFrame([(value,)], "v string")
    res = roles.apply_role(rule, F.col("v"))
    row = df.select(roles.settled(F.col("v"), res).alias("value"), res.error.alias("error")).collect()[0]
    assert (row.value, row.error) == expected


def test_every_calendar_date(spark):
    def real(y, m, d):
        try:
            return bool(date(y, m, d))
        except ValueError:
            return False

    days = [(y, m, d) for y in (0, 4, 1900, 2000, 2023, 2024) for m in range(14) for d in range(33)]
    texts = [f"{m}/{d}/{y:04}" for y, m, d in days] + [f"{m:02}/{d:02}/{y:04}" for y, m, d in days]
    assert [error is None for _, error in apply(spark, roles.date, texts)] == [real(*day) for day in days] * 2


def test_wide_rows_are_compiled(spark, small_base):
    read_table(spark, small_base, "vendor_records")
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
