"""Exchange of record tables as JSON: one folder for each table and run, one object a line."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.operators.keys import keyed
from ledgerlint.session import output_dir
from ledgerlint.sources.tables import data_columns, read_table, text

SCHEMA = "ordinal long, record map<string,string>, run_id string"


def write_json_records(records: DataFrame, path: str) -> None:
    """Write each record as its place in the run and its cells as text; runs are replaced whole.

    Every line repeats all column names, so the files are compressed with gzip.
    """
    cells = F.create_map(*[part for c in data_columns(records) for part in (F.lit(c), text(c))])
    rows = keyed(records).select("ordinal", cells.alias("record"), "run_id")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").json(path, compression="gzip")


def read_json_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMA).option("mode", "FAILFAST").json(path).select("run_id", "ordinal", "record")


def exchange_runs_json(spark: SparkSession, base: str) -> DataFrame:
    """Write all vendor and license runs as JSON for other tools, and read them back."""
    parts = []
    for name in ("vendor", "license"):
        records = read_table(spark, base, f"{name}_records")
        path = f"{output_dir('json-exchange', records)}/{name}"
        write_json_records(records, path)
        parts.append(read_json_records(spark, path).select(F.lit(name).alias("table_name"), "run_id", "ordinal", "record"))
    return reduce(DataFrame.unionByName, parts)
