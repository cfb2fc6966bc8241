"""Loading the register tables.

Record tables carry every data cell as text. A pull may deliver the same record twice
(identical rows sharing ``run_id`` and ``record_pos``); those copies count once. Missing
cells are ``''`` downstream, so nulls are replaced at the source.
"""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_META = ("run_id", "record_pos", "landed_at")


#: Java compiles no method of more bytes than this; a longer one is interpreted, many times slower.
COMPILED_BYTES = 8000


def compile_wide_rows(spark: SparkSession) -> None:
    """Let Spark split its code for wide rows into methods that Java compiles."""
    name = "spark.sql.codegen.hugeMethodLimit"
    if int(spark.conf.get(name)) > COMPILED_BYTES:
        spark.conf.set(name, COMPILED_BYTES)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def single_file_glob(path: str) -> str:
    """A glob matching exactly one file, so a file stream source can watch a single file.

    Landing folders are normally watched as directories; a table stored as one file is
    watched through a one-character class on its last character.
    """
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A table of the folder; sets the session up for rows as wide as those of the registers."""
    compile_wide_rows(spark)
    return spark.read.parquet(table_path(base, name))


def stored_runs(spark: SparkSession, path: str) -> set[str]:
    """The runs that a table partitioned by run_id holds; none where there is no such table."""
    files = spark.read.schema("run_id string").parquet(path).inputFiles()
    return {unquote(part[7:]) for f in files for part in f.split("/") if part.startswith("run_id=")}


def gather_runs(df: DataFrame) -> DataFrame:
    """Bring the rows of a run together, so that each run is written to few files.

    Else every task would write a file for every run. Spark splits a run that is too large for a task.
    """
    return df.hint("rebalance", F.col("run_id"))


def write_runs(df: DataFrame, path: str, emptied: Iterable[str] = ()) -> DataFrame:
    """Write a table partitioned by run_id and return all that is stored there.

    Runs that ``df`` holds replace what was stored of them. A run without rows leaves no trace
    in ``df``; name it in ``emptied`` to replace its earlier rows by none. Other runs stay.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(path)
    emptied = set(emptied)
    for run in sorted(emptied & stored_runs(df.sparkSession, path)) if emptied else ():
        df.drop("run_id").limit(0).write.mode("overwrite").parquet(f"{path}/run_id={run}")
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def data_columns(df: DataFrame) -> list[str]:
    """The record columns of a pull, in stored order, without run metadata."""
    return [c for c in df.columns if c not in RECORD_META]


def blank_nulls(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace null cells with ``''`` in the given text columns."""
    wanted = set(columns)
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) if c in wanted else F.col(c) for c in df.columns])


def distinct_records(df: DataFrame) -> DataFrame:
    """Keep one copy of each (run_id, record_pos).

    Copies are exact, so which one is kept does not matter; the aggregate is partial on the
    map side, so repeated deliveries are collapsed before the shuffle.
    """
    return df.dropDuplicates(["run_id", "record_pos"])


def load_records(spark: SparkSession, base: str, name: str, *, blank: bool = True) -> DataFrame:
    """A record table with copies removed and, by default, nulls read as ``''``."""
    df = distinct_records(read_table(spark, base, name))
    return blank_nulls(df, data_columns(df)) if blank else df


def text(c: str | Column) -> Column:
    """A text cell with null read as ``''``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit(""))
