"""Per-role standardisation jobs over whole registers.

Each job applies one cleaning role to the columns that carry it and reports before and
after values (and the error code, where the role has one) in long form. They are the
building blocks of table cleaning, exposed one by one so a data team can audit a role in
isolation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.contract import ColumnRule
from ledgerlint.functions import roles
from ledgerlint.functions.text import clean_whitespace
from ledgerlint.plans.cleaning_runs import contract_for
from ledgerlint.sources.tables import data_columns, distinct_records, read_table

VENDOR_LICENSE_COLUMNS = [
    "GeneralContractorLicenseNumber",
    "ElectricalLicenseNumber",
    "PlumbingFireSprinklerLicenseNumber",
    "MechanicalHeatingLicenseNumber",
    "TradesSubContractorLicenseNumber",
]
VENDOR_LIST_COLUMNS = [
    "GeneralContractorWorkClassification",
    "ElectricalLicenseSpecialties",
    "PlumbingFireSprinklerLicenseClassifications",
    "MechanicalHeatingLicenseClassifications",
]
VENDOR_DATE_COLUMNS = ["HUBCertStartDate", "HUBCertEndDate", "NCSBECertStartDate", "NCSBECertEndDate"]
LICENSE_DATE_COLUMNS = ["Issue_Date", "Expiration_Date"]


def _records(spark: SparkSession, base: str, table: str) -> DataFrame:
    return distinct_records(read_table(spark, base, table))


def _ws(c: str) -> Column:
    return clean_whitespace(F.coalesce(F.col(c), F.lit("")))


def _long(df: DataFrame, ids: list[str], columns: list[str], value: str = "value") -> DataFrame:
    """Unpivot text columns to (ids..., column, value) with null read as ''."""
    return df.select(*ids, F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.coalesce(F.col(c), F.lit("")).alias(value)) for c in columns])))


def clean_whitespace_job(spark: SparkSession, base: str) -> DataFrame:
    """Every vendor cell that whitespace cleaning changes."""
    df = _records(spark, base, "vendor_records")
    long = _long(df, ["run_id", "record_pos"], data_columns(df), "before")
    return long.withColumn("value", clean_whitespace(F.col("before"))).filter(F.col("value") != F.col("before"))


def clean_name_job(spark: SparkSession, base: str) -> DataFrame:
    """Business-name casing of vendor names and registry company names."""
    parts = []
    for table, column in (("vendor_records", "Name"), ("license_records", "Company_Name")):
        df = _records(spark, base, table).select("run_id", "record_pos", _ws(column).alias("before"))
        parts.append(df.select(F.lit(table).alias("source_table"), "run_id", "record_pos", "before", roles.name_case(F.col("before")).value.alias("value")))
    out = parts[0].unionByName(parts[1])
    return out.withColumn("changed", F.col("value") != F.col("before"))


def clean_email_job(spark: SparkSession, base: str) -> DataFrame:
    df = _records(spark, base, "vendor_records").select("run_id", "record_pos", _ws("MainContactEmail").alias("before"))
    res = roles.email(F.col("before"))
    return df.select("run_id", "record_pos", "before", res.value.alias("value"), res.error.alias("error"))


def clean_phone_job(spark: SparkSession, base: str) -> DataFrame:
    parts = []
    for table, column in (("vendor_records", "MainContactPhone"), ("license_records", "Phone")):
        df = _records(spark, base, table).select("run_id", "record_pos", _ws(column).alias("before"))
        res = roles.phone(F.col("before"))
        parts.append(df.select(F.lit(table).alias("source_table"), "run_id", "record_pos", "before", res.value.alias("value"), res.error.alias("error")))
    return parts[0].unionByName(parts[1])


def check_date_job(spark: SparkSession, base: str) -> DataFrame:
    parts = []
    for table, columns in (("vendor_records", VENDOR_DATE_COLUMNS), ("license_records", LICENSE_DATE_COLUMNS)):
        df = _long(_records(spark, base, table), ["run_id", "record_pos"], columns).withColumn("value", clean_whitespace(F.col("value")))
        df = df.filter(F.col("value") != "")
        parts.append(df.select(F.lit(table).alias("source_table"), "run_id", "record_pos", "column", "value", roles.date(F.col("value")).error.alias("error")))
    return parts[0].unionByName(parts[1])


def check_identifier_job(spark: SparkSession, base: str) -> DataFrame:
    df = _long(_records(spark, base, "vendor_records"), ["run_id", "record_pos"], VENDOR_LICENSE_COLUMNS).withColumn("value", clean_whitespace(F.col("value")))
    return df.select("run_id", "record_pos", "column", "value", roles.license_number(F.col("value")).error.alias("rule")).filter(F.col("rule").isNotNull())


def clean_list_job(spark: SparkSession, base: str) -> DataFrame:
    parts = []
    for table, columns in (("license_records", ["Classifications"]), ("vendor_records", VENDOR_LIST_COLUMNS)):
        df = _long(_records(spark, base, table), ["run_id", "record_pos"], columns, "raw").withColumn("before", clean_whitespace(F.col("raw")))
        parts.append(df.select(F.lit(table).alias("source_table"), "run_id", "record_pos", "column", "before", roles.list_items(F.col("before")).value.alias("value")))
    return parts[0].unionByName(parts[1])


def strip_sigil_job(spark: SparkSession, base: str) -> DataFrame:
    df = _records(spark, base, "license_records").select("run_id", "record_pos", _ws("License_Number").alias("before"))
    return df.withColumn("value", roles.strip_sigil(F.col("before")).value).withColumn("changed", F.col("value") != F.col("before"))


def _vocab_rules(spark: SparkSession, base: str, table: str) -> list[ColumnRule]:
    return contract_for(spark, base, table).with_role("vocab", packed=False)


def check_vocabulary_job(spark: SparkSession, base: str) -> DataFrame:
    parts = []
    for table, contract in (("vendor_records", "vendor"), ("license_records", "license")):
        rules = _vocab_rules(spark, base, contract)
        df = _records(spark, base, table)
        checked = df.select(
            "run_id",
            "record_pos",
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(r.source_name).alias("column"),
                            _ws(r.source_name).alias("value"),
                            roles.vocabulary(_ws(r.source_name), r.allowed, r.synonyms).error.alias("rule"),
                        )
                        for r in rules
                    ]
                )
            ),
        )
        parts.append(checked.filter(F.col("rule").isNotNull()).select(F.lit(table).alias("source_table"), "run_id", "record_pos", "column", "value", "rule"))
    return parts[0].unionByName(parts[1])


def clean_flag_job(spark: SparkSession, base: str) -> DataFrame:
    rules = contract_for(spark, base, "vendor").with_role("flag")
    df = _records(spark, base, "vendor_records")
    out = df.select(
        "run_id",
        "record_pos",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(r.source_name).alias("column"),
                        _ws(r.source_name).alias("before"),
                        roles.vocabulary(_ws(r.source_name), r.allowed, r.synonyms).value.alias("value"),
                        roles.vocabulary(_ws(r.source_name), r.allowed, r.synonyms).error.alias("error"),
                    )
                    for r in rules
                ]
            )
        ),
    )
    return out.filter(F.col("before") != "")


def clean_packed_job(spark: SparkSession, base: str) -> DataFrame:
    rules = contract_for(spark, base, "license")
    packed_rules = [r for r in rules.columns if r.packed]
    df = _records(spark, base, "license_records")
    structs = []
    for r in packed_rules:
        ws = _ws(r.source_name)
        res = roles.packed(r, ws)
        structs.append(
            F.struct(
                F.lit(r.source_name).alias("column"),
                ws.alias("before"),
                roles.settled(ws, res).alias("value"),
                res.error.alias("error"),
            )
        )
    return df.select("run_id", "record_pos", F.inline(F.array(*structs))).filter(F.col("before") != "")
