"""Finding and masking personal data. All addresses and numbers are made up."""

import re

from pyspark.sql import functions as F

from ledgerlint.plans import privacy

CELLS = ["", None, "ann@b.com", "call 555-010-0199 or (555) 010 0198", "ann@b.com@c.org", "x@y.co@@z.org.uk!", "12345", "a@b", "5550100199@site.com and 5550100197", "+1 555.010.0196x"]


def test_scan_counts_all_matches(spark):
    table = spark.createDataFrame([(c, "none") for c in CELLS], "cell string, other string")
    found = {(r.column, r.kind): (r.matches, r.rows) for r in privacy.scan_counts(table, "t", ["cell", "other"]).collect()}
    emails = [re.findall(privacy.EMAIL_PATTERN, c or "") for c in CELLS]
    phones = [re.findall(privacy.PHONE_PATTERN, re.sub(privacy.EMAIL_PATTERN, privacy.EMAIL_MASK, c or "")) for c in CELLS]
    count = lambda found: (sum(map(len, found)), sum(map(bool, found)))
    assert found == {("cell", "email"): count(emails), ("cell", "phone"): count(phones)}


def test_nothing_is_left_after_redaction(spark):
    table = spark.createDataFrame([(c,) for c in CELLS], "cell string").select(privacy.redact(F.col("cell")).alias("cell"))
    assert privacy.scan_counts(table, "t", ["cell"]).count() == 0
    assert table.filter(privacy.redact(F.col("cell")) != F.col("cell")).count() == 0
    assert [r.cell for r in table.collect()][4] == "redacted-email"
