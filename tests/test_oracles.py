"""Queries compared with their reference SQL (DuckDB over the same tables)."""

import math
from pathlib import Path

import duckdb
import pytest

from ledgerlint.plans import cell_roles, cleaning_runs, linking

SQL_DIR = Path(__file__).resolve().parent.parent / "ledgerlint" / "plans" / "sql"
TABLES = ["vendor_records", "license_records", "landed_pages", "match_reviews", "column_rules", "rule_baselines"]

JOBS = {
    "row_keys": cleaning_runs.row_keys,
    "clean_email": cell_roles.clean_email_job,
    "strip_sigil": cell_roles.strip_sigil_job,
    "check_identifier": cell_roles.check_identifier_job,
    "resolution_summary": linking.resolution_summary,
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_query_matches_reference_sql(spark, data_dir, name, scale):
    base = f"{data_dir}/{scale}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    expected_rel = con.sql((SQL_DIR / f"{name}.sql").read_text())
    columns = expected_rel.columns
    expected = _rows(expected_rel.fetchall())
    got = _rows(JOBS[name](spark, base).select(*columns).collect())
    assert len(got) == len(expected)
    assert got == expected
