"""Refresh of the vendor register from landed pages. All pages, companies and people are made up."""

import datetime as dt
import html
import json

import pytest

from ledgerlint.plans import page_refresh
from ledgerlint.session import output_dir
from ledgerlint.sources.tables import read_table

FIRST, BROKEN, LAST = "20240101T000000-evp", "20240201T000000-evp", "20240301T000000-evp"
PAGES = "page_id long, source string, run_id string, kind string, key string, fetched_at timestamp, content binary"
CLAUSES = "filter criteria:<br>Status: Active<br>WorkLicense Classifications: Public Utilities</p>"
LABEL, FIELD = '<div class="display-label">', '<div class="display-field">'


def vendor(columns, n, **cells):
    hub = ("", "Certified", "Not Certified")[n % 3]
    return dict.fromkeys(columns, "") | {"Name": f"Company {n}", "GeneralContractorLicenseNumber": str(1000 + n), "EvpStatus": "Active", "HUB": hub} | cells


def results(page_id, run, declared, records):
    data = "" if records is None else f'<script>var data = "{html.escape(json.dumps(records))}"</script>'
    text = f"{CLAUSES}<strong>{declared} Records</strong>{data}"
    # Pages with higher ids were fetched earlier, so ids do not give the order.
    return page_id, "evp", run, "results", "", dt.datetime(2024, 1, 1) - dt.timedelta(minutes=page_id), bytearray(text.encode())


def detail(page_id, number, name):
    text = f"{LABEL}License #</div>{FIELD}{number}</div>{LABEL}Name</div>{FIELD}{name}</div>"
    return page_id, "nclbgc", "20231201T000000-nclbgc", "detail", f"k{page_id}", dt.datetime(2023, 12, 1), bytearray(text.encode())


@pytest.fixture(scope="module")
def landed(spark, small_base, tmp_path_factory):
    """A folder with three runs: one passes, one lacks its data, one drifts and differs from the first."""
    base = str(tmp_path_factory.mktemp("landed"))
    rules = read_table(spark, small_base, "column_rules")
    rules.write.parquet(f"{base}/column_rules.parquet")
    columns = [r.source_name for r in rules.filter("table_name = 'vendor'").select("source_name").distinct().collect()]
    first = [vendor(columns, n) for n in range(600)]
    first[7]["MainContactPhone"] = "5550100199"
    first[8]["MainContactEmail"] = "nobody"
    first.append(dict(first[0]))
    last = [vendor(columns, n) for n in range(2, 601)]
    last[0]["City"] = "Raleigh"
    rows = [
        results(1, FIRST, 601, first[300:]), results(2, FIRST, 601, first[:300]), results(3, BROKEN, 600, None), results(4, LAST, 700, last),
        detail(10, "L.1005", "Company 5"), detail(11, "L.1006", "Somebody Else"), detail(12, "L.77", "COMPANY 600"),
    ]
    spark.createDataFrame(rows, PAGES).coalesce(1).write.parquet(f"{base}/landed_pages.parquet")
    return base


def summary(spark, base):
    return {r.run_id: tuple(r)[1:] for r in page_refresh.refresh_from_pages(spark, base).collect()}


def test_refresh_and_rerun(spark, landed):
    expected = {
        # The registry knows company 5 by number and name, and company 600 by name only.
        FIRST: ("pass", 601, 600, 1, 1, 1, None, None, None),
        BROKEN: ("template-miss",) + (None,) * 8,
        # Companies 0 and 1 left, 600 came, 2 moved, and the two contacts were emptied.
        LAST: ("drift", 599, 599, 0, 0, 2, 1, 2, 3),
    }
    assert summary(spark, landed) == expected
    out = output_dir("refresh-from-pages", read_table(spark, landed, "landed_pages"))
    published = spark.read.parquet(f"{out}/public")
    assert {r.run_id: r["count"] for r in published.groupBy("run_id").count().collect()} == {FIRST: 600}
    # The page that was fetched first comes first.
    assert published.filter("name = 'Company 0'").first().row_key == "000"
    changes = {(r.change, r.name): r.changed_columns for r in spark.read.parquet(f"{out}/differences").collect()}
    assert changes == {
        ("removed", "Company 0"): [], ("removed", "Company 1"): [], ("added", "Company 600"): [],
        ("changed", "Company 2"): ["City"], ("changed", "Company 7"): ["MainContactPhone"], ("changed", "Company 8"): ["MainContactEmail"],
    }
    assert spark.read.parquet(f"{out}/envelopes").filter("size(page_digests) = pages and length(contract_version) = 64").count() == 3

    # A late page without data stops the run that was published before.
    late = spark.createDataFrame([results(20, FIRST, 601, None)], PAGES)
    late.write.mode("append").parquet(f"{landed}/landed_pages.parquet")
    assert summary(spark, landed) == expected | {FIRST: ("template-miss",) + (None,) * 8, LAST: ("drift", 599, 599, 0, 0, 2, None, None, None)}
    for table in ("public", "contacts", "corrections", "violations", "dedup_drops", "differences"):
        assert spark.read.schema("run_id string").parquet(f"{out}/{table}").count() == 0
    assert [r.run_id for r in spark.read.parquet(f"{out}/report").collect()] == [LAST]
