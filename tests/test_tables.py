"""Table-level behaviour: keys, dedup, conservation, idempotency, splits and round trips."""

import itertools

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlint.contract import ColumnRule, ContractError, TableContract
from ledgerlint.operators import cleaning, dedup
from ledgerlint.operators.keys import keyed
from ledgerlint.plans import cleaning_runs, linking
from ledgerlint.plans.sampling import acceptance_size, proportion_size

FLAG = ColumnRule("Flag", "flag", "flag", ("Yes", "No"), (("true", "Yes"), ("false", "No")))
SMALL = TableContract(
    "small",
    (
        ColumnRule("Name", "name", "name", dedup_key=True),
        ColumnRule("Lic", "lic", "license", dedup_key=True),
        FLAG,
    ),
)
SCHEMA = "run_id string, record_pos long, landed_at timestamp, Name string, Lic string, Flag string"


def frame(spark, rows):
    return spark.createDataFrame([("r1", i, None, *r) for i, r in enumerate(rows)], SCHEMA)


def test_row_key_width(spark):
    for n, first, last in ((10, "0", "9"), (11, "00", "10"), (1, "0", "0")):
        df = spark.createDataFrame([("r", i) for i in range(n)], "run_id string, record_pos long")
        keys = [r.row_key for r in keyed(df).orderBy("ordinal").collect()]
        assert keys[0] == first and keys[-1] == last and len(keys) == n


def test_row_keys_across_buckets_match_a_global_rank(spark):
    # Sparse positions with repeated copies, cut into many tiny buckets.
    rows = [("a", p) for p in (0, 3, 3, 7, 8, 15, 16, 40, 41, 41, 99)] + [("b", p) for p in (5, 6, 1000)]
    df = spark.createDataFrame(rows, "run_id string, record_pos long")
    got = {(r.run_id, r.record_pos): r.ordinal for r in keyed(df, bucket_width=4).collect()}
    expected = {}
    for run in ("a", "b"):
        for i, p in enumerate(sorted({p for r, p in rows if r == run})):
            expected[(run, p)] = i
    assert got == expected


def run_clean(spark, rows, contract=SMALL):
    return cleaning_runs.annotated_run(frame(spark, rows), contract)


def test_blank_keys_never_match(spark):
    out = run_clean(spark, [("Acme", "", ""), ("Acme", "", "")])
    assert out.filter("_survivor").count() == 2


def test_fuller_row_survives(spark):
    out = run_clean(spark, [("Acme", "12", ""), ("Acme", "12", "true")])
    drops = dedup.drops(out).collect()
    assert [(d.dropped_row_key, d.surviving_row_key, d.dedup_value) for d in drops] == [("0", "1", "Acme | 12")]


def test_tie_keeps_earliest(spark):
    out = run_clean(spark, [("Acme", "12", "true"), ("ACME", "12", "false")])
    drops = dedup.drops(out).collect()
    assert [(d.dropped_row_key, d.surviving_row_key) for d in drops] == [("1", "0")]


def test_conservation_and_report(spark):
    out = run_clean(spark, [("Acme", "12", ""), ("Acme", "12", "x"), ("Other", "TX1", " true ")])
    rep = cleaning_runs.run_report(out).collect()[0]
    assert (rep.rows_in, rep.rows_out, rep.dedup_drops, rep.conserved) == (3, 2, 1, True)
    corr = {(c.row_key, c.column, c.rule) for c in cleaning.correction_rows(out, ["row_key"]).collect()}
    assert ("2", "Flag", "whitespace") in corr and ("2", "Flag", "flag") in corr
    viol = {(v.row_key, v.column, v.rule, v.value) for v in cleaning.violation_rows(out, ["row_key"]).collect()}
    assert viol == {("1", "Flag", "out-of-vocabulary", "x"), ("2", "Lic", "non-standard-license", "TX1")}


def test_only_needed_cells_are_shuffled(spark):
    rows = frame(spark, [("Acme", "12", " true "), ("Acme", "12", "x"), ("Other", "TX1", "")])
    rows = rows.unionAll(rows)
    few = cleaning_runs.cleaned_run(rows, SMALL, ["Lic", cleaning.FILL])
    plan = few._jdf.queryExecution().optimizedPlan().toString().splitlines()
    keying = "\n".join(itertools.takewhile(lambda step: "regexp_replace" not in step, plan))
    assert "Window" in keying and "Lic#" in keying and "Flag#" not in keying
    every = cleaning_runs.cleaned_run(rows, SMALL).select(few.columns)
    assert few.count() == 3 and few.exceptAll(every).count() == 0


def test_events_are_counted_without_their_values(spark):
    rows = frame(spark, [("Acme", "12", " true "), ("Acme", "TX1", "x"), ("Other", "TX1", "")])
    audit = [cleaning.CORRECTIONS, cleaning.VIOLATIONS]
    few = cleaning_runs.cleaned_run(rows, SMALL, audit)
    assert [set(few.schema[c].dataType.elementType.names) for c in audit] == [{"column", "rule"}] * 2
    counts = [sorted(cleaning_runs.count_rules(cleaned).collect()) for cleaned in (few, cleaning_runs.cleaned_run(rows, SMALL))]
    assert counts[0] == counts[1] and len(counts[0]) == 4


def test_missing_column_fails(spark):
    df = frame(spark, [("Acme", "1", "")]).drop("Flag")
    try:
        cleaning_runs.annotated_run(df, SMALL)
    except ContractError:
        return
    raise AssertionError("a missing configured column must fail")


def test_colliding_renames_fail():
    bad = TableContract("t", (ColumnRule("A", "x", "whitespace"), ColumnRule("B", "X", "whitespace")))
    try:
        bad.check_renames()
    except ContractError:
        return
    raise AssertionError("renames equal ignoring case must fail")


def test_cleaning_is_idempotent_on_survivors(spark, small_base, tmp_path):
    annotated, contract = cleaning_runs.annotated_vendors(spark, small_base)
    # The second pass starts from stored survivors, as a later run would.
    stored = str(tmp_path / "survivors")
    annotated.filter("_survivor").select("run_id", "record_pos", F.lit(None).cast("timestamp").alias("landed_at"), *contract.source_names).write.parquet(stored)
    surv = spark.read.parquet(stored)
    again = cleaning_runs.annotated_run(surv, contract)
    rep = cleaning_runs.run_report(again).agg(F.sum("corrections"), F.sum("dedup_drops")).collect()[0]
    assert tuple(rep) == (0, 0)
    first = cleaning.violation_rows(annotated.filter("_survivor"), ["run_id", "record_pos"]).select("run_id", "record_pos", "column", "rule")
    second = cleaning.violation_rows(again, ["run_id", "record_pos"]).select("run_id", "record_pos", "column", "rule")
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0


def test_correction_log_replays_to_cleaned_cells(spark, small_base):
    annotated, contract = cleaning_runs.annotated_vendors(spark, small_base, with_dedup=False)
    raw = keyed(spark.read.parquet(f"{small_base}/vendor_records.parquet"))
    long_raw = raw.select("run_id", "row_key", F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.coalesce(F.col(c), F.lit("")).alias("value")) for c in contract.source_names])))
    log = cleaning.correction_rows(annotated, ["run_id", "row_key"])
    last = log.groupBy("run_id", "row_key", "column").agg(F.max_by("after", F.when(F.col("rule") == "whitespace", 0).otherwise(1)).alias("after"))
    replayed = long_raw.join(last, ["run_id", "row_key", "column"], "left").select("run_id", "row_key", "column", F.coalesce("after", "value").alias("value"))
    cleaned = annotated.select("run_id", "row_key", F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in contract.source_names])))
    assert replayed.exceptAll(cleaned).count() == 0


def test_promoted_rows_are_cleaned_survivors_with_their_new_license(spark):
    columns = ["Name", "GeneralContractorLicenseNumber"]
    contract = TableContract("small", tuple(ColumnRule(c, c.lower(), "whitespace") for c in columns))
    rows = spark.createDataFrame([("r", 0, " Elm", "1"), ("r", 0, " Elm", "1"), ("r", 1, "Oak ", "2"), ("r", 2, "Ash", "3")], f"run_id string, record_pos long, {columns[0]} string, {columns[1]} string")
    retro = spark.createDataFrame([("r", 0, "0", "9"), ("r", 1, "1", None)], "run_id string, record_pos long, row_key string, after string")
    assert sorted(map(tuple, linking.promoted_rows(rows, retro, contract).collect())) == [("r", "0", "Elm", "9"), ("r", "1", "Oak", "2")]


def test_split_rejoins_losslessly(spark, small_base):
    annotated, contract = cleaning_runs.annotated_vendors(spark, small_base)
    surv = dedup.survivors(annotated)
    public = cleaning_runs.public_table(surv, contract)
    private = cleaning_runs.sensitive_table(surv, contract)
    assert not set(public.columns) & {"main_contact_name", "main_contact_email", "main_contact_phone"}
    joined = public.join(private, ["run_id", "row_key"])
    assert joined.count() == surv.count() == public.count() == private.count()


def test_sample_sizes():
    assert proportion_size(570) == 230
    assert acceptance_size() == 59


def test_same_result_with_other_partitioning(spark, small_base):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    a = cleaning_runs.dedup_log(spark, small_base).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "11")
    b = cleaning_runs.dedup_log(spark, small_base).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert sorted(a) == sorted(b)
