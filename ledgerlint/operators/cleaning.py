"""Contract-driven table cleaning that yields one annotated frame.

Each configured cell passes two steps: whitespace cleaning, then its role. The annotated
frame carries the cleaned cells under their source names, plus two arrays of audit events
per row: corrections (every step that changed a value) and violations (every cell whose
role reported an error). The correction log, violation log, rule counts and run report are
all views of this one frame, so audit rows never travel through the driver and the table
is scanned once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlint.contract import TableContract
from ledgerlint.functions.roles import apply_role, settled
from ledgerlint.functions.text import clean_whitespace

CORRECTIONS = "_corrections"
VIOLATIONS = "_violations"
N_CORRECTIONS = "_n_corrections"
N_VIOLATIONS = "_n_violations"
FILL = "_fill"


def _ws_name(i: int) -> str:
    return f"_ws{i}"


def _val_name(i: int) -> str:
    return f"_v{i}"


def _err_name(i: int) -> str:
    return f"_e{i}"


def _no_events(fields: Iterable[str]) -> Column:
    return F.array().cast(f"array<struct<{','.join(f'{name}:string' for name in fields)}>>")


def _event(fired: Column, **fields: Column) -> Column:
    """An array of one event if it fired, else an empty one; Spark compiles the join of such arrays."""
    return F.when(fired, F.array(F.struct(*[value.alias(name) for name, value in fields.items()]))).otherwise(_no_events(fields))


def annotate(df: DataFrame, contract: TableContract, keep: list[str] | None = None, with_values: bool = True) -> DataFrame:
    """Clean every configured column and attach correction and violation arrays.

    ``keep`` lists pass-through columns (run metadata and keys). Unconfigured columns are
    not touched. Three stacked projections keep each intermediate value computed once.
    Without ``with_values`` audit events only tell column and rule, which is enough to count them.
    """
    keep = keep if keep is not None else [c for c in df.columns if c not in contract.source_names]
    rules = list(contract.columns)
    raw = [F.coalesce(F.col(r.source_name), F.lit("")) for r in rules]

    stage1 = df.select(
        *keep,
        *[raw[i].alias(r.source_name) for i, r in enumerate(rules)],
        *[clean_whitespace(raw[i]).alias(_ws_name(i)) for i, r in enumerate(rules)],
    )

    role_cols: list[Column] = []
    for i, r in enumerate(rules):
        res = apply_role(r, F.col(_ws_name(i)))
        role_cols.append(res.value.alias(_val_name(i)))
        role_cols.append(res.error.alias(_err_name(i)))
    stage2 = stage1.select(*stage1.columns, *role_cols)

    def event(fired: Column, column: str, rule: Column, **values: Column) -> Column:
        return _event(fired, column=F.lit(column), **(values if with_values else {}), rule=rule)

    corrections: list[Column] = []
    violations: list[Column] = []
    finals: list[Column] = []
    for i, r in enumerate(rules):
        before, ws, val, err = F.col(r.source_name), F.col(_ws_name(i)), F.col(_val_name(i)), F.col(_err_name(i))
        changed = before != ws
        corrections.append(event(changed, r.source_name, F.lit("whitespace"), before=before, after=ws))
        if r.role != "whitespace":
            role_changed = err.isNull() & (val != ws)
            corrections.append(event(role_changed, r.source_name, F.lit(r.role), before=ws, after=val))
            violations.append(event(err.isNotNull(), r.source_name, err, value=ws))
        finals.append(F.when(err.isNull(), val).otherwise(ws).alias(r.source_name))

    stage3 = stage2.select(
        *keep,
        *finals,
        F.concat(*corrections, _no_events(["column", *(["before", "after"] if with_values else []), "rule"])).alias(CORRECTIONS),
        F.concat(*violations, _no_events(["column", *(["value"] if with_values else []), "rule"])).alias(VIOLATIONS),
    )
    # The counts are columns of their own, so the run report never has to read the arrays.
    return stage3.withColumns({N_CORRECTIONS: F.size(CORRECTIONS), N_VIOLATIONS: F.size(VIOLATIONS), FILL: fill_count(contract.source_names)})


def fill_count(columns: list[str]) -> Column:
    """Number of non-blank cells among the given columns."""
    return F.size(F.array_remove(F.array(*[F.coalesce(F.col(c), F.lit("")) for c in columns]), ""))


def events(annotated: DataFrame, ids: list[str], found: str | Column) -> DataFrame:
    """One row per event of an array: ids and the event's fields.

    ``inline`` would let Spark test for empty arrays before the cells are cleaned, and so clean
    every cell once more for each use in that test. Rows without events are dropped afterwards.
    """
    return annotated.select(*ids, F.inline_outer(found)).filter(F.col("rule").isNotNull())


def correction_rows(annotated: DataFrame, ids: list[str]) -> DataFrame:
    """One row per changed step: ids, column, before, after, rule."""
    return events(annotated, ids, CORRECTIONS)


def violation_rows(annotated: DataFrame, ids: list[str]) -> DataFrame:
    """One row per violating cell: ids, column, value (whitespace-cleaned), rule."""
    return events(annotated, ids, VIOLATIONS)
