"""What jobs leave behind: one copy after a rerun, nothing of unsound runs, and streams that resume."""

import pytest
from pyspark.sql import functions as F

from ledgerlint import session
from ledgerlint.contract import ColumnRule, TableContract
from ledgerlint.plans import cleaning_runs, page_jobs, reshape
from ledgerlint.sources.tables import write_runs
from ledgerlint.streaming import drift_stream

CONTRACT = TableContract("small", (ColumnRule("Name", "name", "name", dedup_key=True), ColumnRule("Phone", "phone", "phone", red=True)))
SCHEMA = "run_id string, record_pos long, landed_at timestamp, Name string, Phone string"


def records(spark, rows):
    return spark.createDataFrame([(run, pos, None, name, "") for run, pos, name in rows], SCHEMA)


def names(spark, out):
    return sorted((r.run_id, r.name) for r in spark.read.parquet(f"{out}/public").collect())


def test_rerun_leaves_one_copy_and_unsound_runs_leave(spark, tmp_path):
    out = str(tmp_path)
    both = cleaning_runs.annotated_run(records(spark, [("a-1", 0, "ann"), ("a-1", 1, "ann"), ("b-1", 0, "bob")]), CONTRACT)
    for _ in range(2):
        report = cleaning_runs.publish(both, CONTRACT, out)
        assert sorted((r.run_id, r.rows_in, r.rows_out, r.dedup_drops) for r in report.collect()) == [("a-1", 2, 1, 1), ("b-1", 1, 1, 0)]
        assert names(spark, out) == [("a-1", "Ann"), ("b-1", "Bob")]
    # One row of run a-1 is said to be lost, and run b-1 is not part of this call.
    lost = both.filter("run_id = 'a-1'").withColumn("run_rows", F.col("run_rows") + 1)
    assert [r.conserved for r in cleaning_runs.publish(lost, CONTRACT, out).collect()] == [False]
    assert names(spark, out) == [("b-1", "Bob")]
    assert [r.run_id for r in spark.read.parquet(f"{out}/contacts").collect()] == ["b-1"]


def test_runs_are_published_in_one_file_each(spark, tmp_path):
    rows = records(spark, [(f"r-{run}", pos, f"n{pos}") for run in range(3) for pos in range(40)])
    cleaning_runs.publish(cleaning_runs.annotated_run(rows, CONTRACT).repartition(8), CONTRACT, str(tmp_path))
    assert [len(list((tmp_path / f"public/run_id=r-{run}").glob("*.parquet"))) for run in range(3)] == [1, 1, 1]


def test_emptied_runs(spark, tmp_path):
    rows = spark.createDataFrame([("a-1", 1), ("b-1", 2)], "run_id string, n long")
    write_runs(rows, f"{tmp_path}/t")
    left = write_runs(rows.filter("run_id = 'b-1'"), f"{tmp_path}/t", ["a-1", "never-seen"])
    assert [tuple(r) for r in left.collect()] == [("b-1", 2)]


def result_page(spark, page_id, run, count, records):
    """A made-up results page."""
    data = records.replace('"', "&quot;")
    text = f'filter criteria: Status: Active<br>WorkLicense Classifications: Public Utilities</p><strong>{count} Records</strong><script>var data= "{data}"</script>'
    row = (page_id, "evp", run, "results", "", None, bytearray(text.encode()))
    return spark.createDataFrame([row], "page_id long, source string, run_id string, kind string, key string, fetched_at timestamp, content binary")


def test_drift_alarms_resume_and_end(spark, tmp_path):
    source, out = f"{tmp_path}/in", f"{tmp_path}/out"
    one = '[{"EvpStatus": "Active", "HUB": ""}]'
    result_page(spark, 1, "a-1", 600, one).write.parquet(source)
    drift_stream.run_stream(spark, source, out, ["EvpStatus", "HUB"])
    fired = {r.kind: r for r in drift_stream.current_alarms(spark, out).collect()}
    assert {"count-mismatch", "hub-tristate"} <= set(fired) and fired["count-mismatch"].detail == "declared=600 parsed=1"
    assert fired["hub-tristate"].override_allowed and not fired["count-mismatch"].override_allowed
    rest = ", ".join(['{"EvpStatus": "Active", "HUB": "Certified"}'] * 598 + ['{"EvpStatus": "Active", "HUB": "Not Certified"}'])
    result_page(spark, 2, "a-1", 600, f"[{rest}]").write.mode("append").parquet(source)
    drift_stream.run_stream(spark, source, out, ["EvpStatus", "HUB"])
    assert not {"count-mismatch", "hub-tristate"} & {r.kind for r in drift_stream.current_alarms(spark, out).collect()}


def test_output_folder_stays_until_the_table_is_replaced(spark, tmp_path):
    path = f"{tmp_path}/t"
    spark.range(3).write.parquet(path)
    first = session.output_dir("job", spark.read.parquet(path))
    assert session.output_dir("job", spark.read.parquet(path)) == first != session.output_dir("other", spark.read.parquet(path))
    spark.range(4).write.mode("overwrite").parquet(path)
    assert session.output_dir("job", spark.read.parquet(path)) != first


def test_values_are_numbered_in_order(spark):
    values = [f"v{i:03}" for i in range(500)]
    found = reshape.numbered(spark.createDataFrame([(v,) for v in reversed(values)], "v string").repartition(7), "v", "n")
    assert {r.v: r.n for r in found.collect()} == {v: i for i, v in enumerate(values)}


def test_strict_shapes(spark, tmp_path, small_base):
    spark.read.parquet(f"{small_base}/column_rules.parquet").write.parquet(f"{tmp_path}/column_rules.parquet")
    result_page(spark, 1, "a-1", 1, '[{"Name": "x"}]').write.parquet(f"{tmp_path}/landed_pages.parquet")
    shapes = page_jobs.manifest_check(spark, str(tmp_path)).collect()
    assert len(shapes) == 1 and len(shapes[0].missing) == 40 and shapes[0].unexpected == []
    with pytest.raises(page_jobs.ShapeChangeError):
        page_jobs.manifest_check(spark, str(tmp_path), strict=True)
