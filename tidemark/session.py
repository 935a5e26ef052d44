"""Session helpers: a configured session for local runs and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def local_session(cores: int | str = "*", app_name: str = "tidemark") -> SparkSession:
    """A local session with the settings the jobs expect: UTC, adaptive execution, no web UI."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def find_package(spark: SparkSession) -> None:
    """Let Python workers import this package from where the driver has it.

    This serves local runs and folders that all machines share; otherwise submit the job with
    ``--py-files``, as for any package.
    """
    home = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if home not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([home, *filter(None, paths)])


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from the context or from ``spark.checkpoint.dir``. Only a local-mode session with
    neither set gets a fresh folder of its own; a cluster must name a shared one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="tidemark-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame reused by several later steps in the checkpoint folder.

    A reliable checkpoint survives the loss of executors, unlike a cache, and keeps later
    plans from re-running the scan and shuffle that produced it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def keep_table(df: DataFrame) -> DataFrame:
    """Write a large DataFrame that several later steps read as Parquet, and return what was written.

    It takes much less room than a checkpoint (see :func:`cut_lineage`), and each step reads only the columns it needs.
    """
    path = run_folder(df.sparkSession, "steps")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def output_root(spark: SparkSession) -> str:
    """Where jobs write their tables: ``tidemark.output.dir`` when that is set, else under the checkpoint folder."""
    root = spark.conf.get("tidemark.output.dir", None) or (checkpoint_dir(spark).rstrip("/") + "/tables")
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for the tables one run of a job writes.

    It lies under :func:`output_root`; each call gets its own folder, so no run ever overwrites
    another run's output.
    """
    import uuid

    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame) -> DataFrame:
    """Spread a table that arrives in fewer partitions than the session has cores.

    A handful of large files can give a scan only one or two tasks; dealing out the rows by their
    number then lets every core run the per-row work. (Without a key, the tasks that read the files would
    sort all of their rows first.) Inputs with enough splits (the normal case on a cluster) and streams
    are returned unchanged.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, F.monotonically_increasing_id())
