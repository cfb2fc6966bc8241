"""Reading of landed pages. All pages here are made up for the tests."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlint.functions.html import embedded_json, read_detail, read_records
from ledgerlint.functions.roles import name_case
from ledgerlint.operators import extract
from ledgerlint.plans import page_jobs

LABEL, FIELD = '<div class="display-label">', '<div class="display-field">'


def test_detail_fields():
    page = (
        f"<fieldset><legend>Account</legend>{LABEL} License # </div>{FIELD} 12 <b>hidden</b>34 </div>"
        f"{LABEL}Address</div>{FIELD}1 Main St<br />  <br>Raleigh &amp; Co</div>"
        f"{LABEL}Status</div>{FIELD}Old</div>{LABEL}Status</div>{FIELD}Active</div>"
        f"{LABEL}Shoe size</div>{FIELD}9</div>{FIELD}no label</div>"
        f"</fieldset><fieldset><legend>Active <i>Classifications</i></legend>{FIELD}Building<br>Highway</div></fieldset>"
    )
    found = read_detail(page)
    assert found["has_field"]
    assert {k: v for k, v in found.items() if v and k != "has_field"} == {
        "license_number": "12 34", "address": "1 Main St Raleigh & Co", "status": "Active", "classifications": "Building; Highway",
    }


@pytest.mark.parametrize("page", [None, "", "<p>Not found</p>", f"{LABEL}Name</div>"])
def test_page_without_fields(page):
    assert not read_detail(page)["has_field"]


def test_unclosed_markup():
    assert read_detail(f"<table><tr><td>{LABEL}Name</div>{FIELD}Ann<span>x</div></table>")["company_name"] == "Ann"


def test_records_keep_numbers_as_written():
    data = "[{&quot;a&quot;: 1.50, &quot;b&quot;: 1e3, &quot;c&quot;: true, &quot;d&quot;: null, &quot;e&quot;: &quot;x &amp;amp; y&quot;}]"
    assert read_records(data) == [{"a": "1.50", "b": "1e3", "c": "True", "d": "", "e": "x &amp; y"}]
    assert read_records("[1]") is None and read_records("{") is None and read_records("{}") is None


def pages(spark, text):
    return spark.createDataFrame([(1, "r", "k", text)], "page_id long, run_id string, key string, text string").withColumn("fetched_at", F.lit(None).cast("timestamp"))


def test_embedded_records(spark):
    records, rejects = extract.embedded_records(pages(spark, 'var data= "[{&quot;n&quot;: 1.0}, {}]"'))
    assert [(r.record_pos, r.record) for r in records.orderBy("record_pos").collect()] == [(0, {"n": "1.0"}), (1, {})]
    assert rejects.count() == 0
    assert [r.reason for r in extract.embedded_records(pages(spark, 'var data = "[1"'))[1].collect()] == ["malformed-data"]


def test_table_rows_decode_before_folding(spark):
    head = "<thead><tr><th>Name</th><th>No</th><th>Status</th></tr></thead>"
    body = "<tr><td>Ann&nbsp;&nbsp;<b>Lee</b>&nbsp;</td><td>7</td><td>ok</td></tr><tr><td>Name&nbsp;</td><td>No</td><td>Status</td></tr><tr><td>short</td></tr>"
    for table in (head, ""):
        rows = extract.table_rows(pages(spark, f"{table}<tbody>{body}</tbody>")).orderBy("row_pos").collect()
        assert tuple(rows[0])[2:] == (0, "Ann Lee", "7", "ok")
        assert len(rows) == (1 if table else 2)


def test_every_call_of_an_anchor_links(spark):
    page = """<a onclick="ShowAccountDetails( 'A%2F1' ); ShowAccountDetails('b')">x</a><a onclick="ShowAccountDetails('b')">y</a>"""
    rows = extract.link_keys(pages(spark, page)).orderBy("pos").collect()
    assert [(r.pos, r.account_key) for r in rows] == [(0, "A%2F1"), (1, "b")]


def test_names_outside_ascii(spark):
    names = spark.createDataFrame([("ßeta llc",), ("ßeta",), ("NORTH ridge",), ("7TH co",)], "n string")
    assert [r[0] for r in names.select(name_case(F.col("n")).value).collect()] == ["SSeta LLC", "SSeta", "North Ridge", "7TH CO"]


def test_each_page_of_records_is_handed_back_by_itself():
    """Decoded pages are large, so a batch of them is not kept until its end."""
    encoded = ["[{&quot;Name&quot;: &quot;Made Up&quot;}]", None, "[]"]
    found = [list(part) for part in embedded_json.func(iter([pd.Series(encoded)]))]
    assert found == [[[{"Name": "Made Up"}]], [None], [[]]]


def test_python_gets_few_large_pages_at_a_time(spark, small_base):
    page_jobs.pages_of(spark, small_base, "results")
    pages = spark.range(0, 24, 1, 1).select(F.repeat(F.lit("page "), 400_000).alias("text"))

    @F.pandas_udf("long")
    def together(texts: pd.Series) -> pd.Series:
        return pd.Series([len(texts)] * len(texts))

    assert pages.select(together("text").alias("n")).agg(F.max("n")).first()[0] <= 5
