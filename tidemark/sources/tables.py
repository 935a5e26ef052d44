"""Reading input tables and writing result tables."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import spread


def read_table(spark: SparkSession, folder: str, name: str, spread_rows: bool = True) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or a folder of files).

    With ``spread_rows`` a table stored in fewer splits than the session has cores is spread
    over all of them (see :func:`tidemark.session.spread`).
    """
    df = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    return spread(df) if spread_rows else df


def read_sample(df: DataFrame, limit: int | None = 100_000, order_by: list[str] | None = None) -> DataFrame:
    """The profiling sample: up to ``limit`` rows, all columns, values unchanged.

    Without ``order_by`` the rows are the first the source returns, as a plain ``LIMIT``;
    give an order, or take :func:`repeatable_sample`, when two runs must see the same rows.
    ``limit=None`` keeps the whole table.
    """
    if order_by:
        df = df.orderBy(*order_by)
    if limit is None:
        return df
    return df.limit(int(limit))


def repeatable_sample(df: DataFrame, limit: int) -> DataFrame:
    """Exactly ``limit`` rows (all, if fewer), spread over the whole table and the same in every run.

    They are the rows with the smallest hashes. Counting hashes in 65,536 ranges shows which ranges are taken whole, by the
    tasks that read them; only the last one is sorted, about a 65,536th of the table unless one row is repeated very
    often. Reads the table twice. Columns that hold maps do not count in the hash, as Spark cannot hash them.
    """
    hashable = [f.name for f in df.schema.fields if not any(t in f.dataType.simpleString() for t in ("map<", "variant"))]
    key = F.xxhash64(F.lit(0), *[df[f"`{name.replace('`', '``')}`"] for name in hashable])
    part = F.shiftright(key, 48)
    counts = df.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    up_to = counts.withColumn("end", F.sum("n").over(Window.orderBy("part")))  # at most 65,536 rows
    last = up_to.filter(F.col("end") >= limit).orderBy("part").first()
    if last is None:
        return df
    return df.filter(part < last["part"]).union(df.filter(part == last["part"]).orderBy(key).limit(limit - last["end"] + last["n"]))


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write a result table as Parquet.

    With ``partition_by`` and mode ``overwrite`` only the partitions present in ``df`` are
    replaced (dynamic partition overwrite), so re-running one slice replaces its rows.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_version(df: DataFrame, path: str, key: str, value: int) -> None:
    """Write ``df`` as a new ``<key>=<value>`` folder under ``path``; nothing is replaced."""
    df.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/{key}={value}")


def latest_version(spark: SparkSession, path: str, key: str) -> int | None:
    """The largest ``<key>=`` folder under ``path`` (read from the file listing), or None."""
    try:
        return spark.read.parquet(path).agg(F.max(key)).first()[0]
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def read_latest(spark: SparkSession, path: str, key: str) -> DataFrame:
    """The rows of the latest ``<key>=`` folder under ``path``, without the key column."""
    v = latest_version(spark, path, key)
    return spark.read.parquet(path).filter(F.col(key) == v).drop(key)
