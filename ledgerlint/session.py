"""Session helpers shared by jobs, tests and command-line runs."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "ledgerlint") -> SparkSession:
    """Create (or reuse) a session configured for the jobs in this package.

    AQE stays on so that small dimension sides are broadcast only after their measured size
    is known, skewed join partitions are split, and shuffle partitions are coalesced.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "2048")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


#: Texts that Python gets at a time.
TEXTS_PER_BATCH = 250


def short_batches(spark: SparkSession) -> None:
    """Hand texts to Python in small batches; long ones would fill an executor's memory."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= TEXTS_PER_BATCH:
        spark.conf.set(name, TEXTS_PER_BATCH)


#: How much text of landed pages Python gets at a time; a results page alone has megabytes.
PAGE_TEXT_PER_BATCH = "8m"


def few_pages(spark: SparkSession) -> None:
    """Hand landed pages to Python a few at a time, unless the session has a limit of its own."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, PAGE_TEXT_PER_BATCH)


def is_single_machine(spark: SparkSession) -> bool:
    """Whether driver and tasks share one machine's disk, as with ``local[8]``."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may go without the setting; it then gets a fresh local
    folder. On a cluster every executor would write to its own disk, so that raises.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not is_single_machine(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="ledgerlint-ckpt-")
        spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A per-call folder under the checkpoint root for job outputs that need a path."""
    root = ensure_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def output_dir(name: str, source: DataFrame) -> str:
    """The folder where a job keeps its outputs for a source table, the same on every call.

    A rerun thus replaces what an earlier one wrote, and a stream finds its checkpoint. A table
    is known by its folder and its oldest file, so that files may be added to it; a table that
    was replaced gets outputs of its own.
    """
    spark = source.sparkSession
    current = ensure_checkpoint_dir(spark)
    root = spark.conf.get("spark.checkpoint.dir", None) or current
    oldest = source.select(F.min(F.struct("_metadata.file_modification_time", "_metadata.file_path")).cast("string")).first()[0]
    return f"{root.rstrip('/')}/{name}-{hashlib.sha256((oldest or '').encode()).hexdigest()[:16]}"


def store_table(df: DataFrame, name: str) -> DataFrame:
    """Compute a frame once, as Parquet in the shared folder, and read it back.

    Cuts lineage like ``checkpoint()`` but computes the frame a single time, keeps it
    compressed, and gives later joins its real size.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
