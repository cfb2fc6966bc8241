"""Declarative table contracts.

A contract is the ordered list of a table's columns with a cleaning role each, the closed
vocabulary of categorical columns, case-folded synonyms, whether a cell packs several
values, whether the column holds personal data ("red") and whether it is part of the
deduplication key. Contracts are read from the ``column_rules`` table: one row per column,
so a contract is bounded by the width of its table, never by its row count, and is turned
into Column expressions on the driver while building the plan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROLES = ("whitespace", "name", "email", "phone", "date", "license", "list", "sigil", "vocab", "flag")


class ContractError(ValueError):
    """A table does not fit its contract (missing, unexpected or colliding columns)."""


@dataclass(frozen=True)
class ColumnRule:
    source_name: str
    output_name: str
    role: str
    allowed: tuple[str, ...] = ()
    synonyms: tuple[tuple[str, str], ...] = ()
    packed: bool = False
    red: bool = False
    dedup_key: bool = False

    def __post_init__(self) -> None:
        if self.role not in ROLES:
            raise ContractError(f"unknown role {self.role!r} for column {self.source_name!r}")


@dataclass(frozen=True)
class TableContract:
    name: str
    columns: tuple[ColumnRule, ...] = field(default_factory=tuple)

    @property
    def source_names(self) -> list[str]:
        return [c.source_name for c in self.columns]

    @property
    def dedup_key(self) -> list[str]:
        return [c.source_name for c in self.columns if c.dedup_key]

    @property
    def red_columns(self) -> list[str]:
        return [c.source_name for c in self.columns if c.red]

    @property
    def public_columns(self) -> list[ColumnRule]:
        return [c for c in self.columns if not c.red]

    def rule(self, source_name: str) -> ColumnRule:
        for c in self.columns:
            if c.source_name == source_name:
                return c
        raise KeyError(source_name)

    def with_role(self, *roles: str, packed: bool | None = None) -> list[ColumnRule]:
        return [c for c in self.columns if c.role in roles and (packed is None or c.packed == packed)]

    def check_columns(self, present: list[str], allowed_extra: tuple[str, ...] = ()) -> None:
        """Fail on configured columns that are absent or present columns that are not configured."""
        expected = set(self.source_names)
        have = [c for c in present if c not in allowed_extra]
        missing = sorted(expected - set(have))
        unexpected = sorted(set(have) - expected)
        if missing or unexpected:
            raise ContractError(f"{self.name}: missing={missing} unexpected={unexpected}")

    def check_renames(self) -> None:
        """Fail when two output names are equal ignoring case."""
        seen: dict[str, str] = {}
        for c in self.columns:
            key = c.output_name.lower()
            if key in seen:
                raise ContractError(f"{self.name}: {seen[key]!r} and {c.source_name!r} both rename to {c.output_name!r}")
            seen[key] = c.source_name


def contracts_from_rules(rules: DataFrame) -> dict[str, TableContract]:
    """Build every table contract held in a ``column_rules`` DataFrame.

    The rules table has one row per configured column, so collecting it is bounded by
    the schema width.
    """
    rows = (
        rules.select(
            "table_name", "position", "source_name", "output_name", "role", "allowed",
            "synonyms", "packed", "red", "dedup_key",
        )
        .dropDuplicates(["table_name", "position"])
        .orderBy("table_name", "position")
        .collect()
    )
    grouped: dict[str, list[ColumnRule]] = {}
    for r in rows:
        grouped.setdefault(r["table_name"], []).append(
            ColumnRule(
                source_name=r["source_name"],
                output_name=r["output_name"],
                role=r["role"],
                allowed=tuple(r["allowed"] or ()),
                synonyms=tuple((s["raw"], s["value"]) for s in (r["synonyms"] or ())),
                packed=bool(r["packed"]),
                red=bool(r["red"]),
                dedup_key=bool(r["dedup_key"]),
            )
        )
    return {name: TableContract(name, tuple(cols)) for name, cols in grouped.items()}


def load_contract(spark: SparkSession, rules_path: str, table_name: str) -> TableContract:
    contracts = contracts_from_rules(spark.read.parquet(rules_path).filter(F.col("table_name") == table_name))
    if table_name not in contracts:
        raise ContractError(f"no rules for table {table_name!r}")
    return contracts[table_name]
