"""Registry rows found by a vendor's name, against a comparison of all names. Names are made up."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from ledgerlint.operators import names, resolve

from test_names import COMMON, plain_score


def test_first_corresponding_company_of_each_run(spark):
    vendors = [(run, name) for run in ("r1", "r2") for name in ("Red Oak Paving", "Site Works", "A B", "Elm", "")]
    companies = [
        ("r1", "SITEWORKS LLC", 4, "14"), ("r1", "Red Oak Stone Paving", 3, "13"), ("r1", "red oak paving inc", 5, "15"), ("r1", "", 0, "10"),
        ("r2", "Red Oak Paving", 9, "29"), ("r2", "Oak Paving", 7, "27"), ("r2", "ab", 8, "28"), ("r2", "Site Works", 6, "26"), ("r2", "Site Works", 2, ""),
    ]
    found = resolve.first_corresponding(
        spark.createDataFrame(vendors * 2, "registry_run string, name string"),
        spark.createDataFrame(companies, "registry_run string, company string, record_pos long, number string"), 0.6,
    )
    expected = {}
    for (run, name), (of, company, pos, number) in product(vendors, companies):
        if run == of and name and company and plain_score(name, company) >= 0.6:
            expected[run, name] = min(expected.get((run, name), (pos, number)), (pos, number))
    assert {(r.registry_run, r.name): tuple(r.hit_m) for r in found.collect()} == expected
    assert len(expected) == 5


@pytest.mark.parametrize("threshold", [0.5, 0.6, 0.8])
def test_names_of_all_lengths_find_the_first_company(spark, threshold):
    rng = random.Random(4)
    words = COMMON + [f"word{i}" for i in range(6)]
    made = [" ".join(rng.sample(words, rng.choice([1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 13]))) for _ in range(160)] + ["LLC", "A B", "Stone-Bridge", "STONEBRIDGE"]
    vendors, companies = sorted(set(made[::2])), [(name, pos) for pos, name in enumerate(made[1::2])]
    found = resolve.first_corresponding(
        spark.createDataFrame([("r", v) for v in vendors], "registry_run string, name string"),
        spark.createDataFrame([("r", c, pos, "") for c, pos in companies], "registry_run string, company string, record_pos long, number string"), threshold,
    )
    expected = {v: min(like) for v in vendors if (like := [pos for c, pos in companies if plain_score(v, c) >= threshold])}
    assert {r.name: r.hit_m.record_pos for r in found.collect()} == expected


def test_a_name_looks_up_few_keys_however_many_names_are_like_it(spark):
    named = names.with_features(spark.createDataFrame([(f"Oak word{i} Paving",) for i in range(300)] + [("Oak Paving",)], "name string"))
    keys = {side: named.select("name", F.explode(names.part_keys(F.col("core"), F.col("squash"), 0.6, side)).alias("key")) for side in ("left", "right")}
    assert max(k.groupBy("name").count().agg(F.max("count")).first()[0] for k in keys.values()) < 10
    assert keys["left"].filter("name = 'Oak Paving'").join(keys["right"].select("key", F.col("name").alias("other")), "key").select("other").distinct().count() == 301


def test_a_vendor_listed_in_many_runs_is_looked_up_once(spark, monkeypatch):
    rows = [(f"v{run}", str(pos), name, number, "r") for run in range(5) for pos, (name, number) in enumerate([("Red Oak Paving", "11"), ("Red Oak Paving", "12"), ("Elm", ""), ("", "")])]
    rows.append(("v9", "0", "Red Oak Paving", "11", None))
    vendors = spark.createDataFrame(rows, "run_id string, row_key string, name string, license_number string, registry_run string")
    registry = spark.createDataFrame([("r", 3, "11", "Red Oak Paving LLC"), ("r", 4, "12", "Site Works")], "registry_run string, record_pos long, number string, company string")
    asked = []
    hits = resolve.number_hits
    monkeypatch.setattr(resolve, "number_hits", lambda v, *args, **options: asked.append(v.count()) or hits(v, *args, **options))
    found = {(r.run_id, r.row_key): (r.status, r.confirmed_license, r.number_conflict, r.registry_pos) for r in resolve.confirmed(vendors, registry).collect()}
    nothing = ("unresolved", "", False, None)
    answers = [("confirmed-by-license", "11", False, 3), ("matched-by-name", "11", True, 3), nothing, nothing]
    assert found == {(f"v{run}", str(pos)): answer for run in range(5) for pos, answer in enumerate(answers)} | {("v9", "0"): nothing}
    assert asked == [4]
