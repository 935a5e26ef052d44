"""Results that several later steps read, kept as tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tidemark.session import run_folder


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet and return what was written.

    Unlike a checkpoint, the table does not carry over the constraints that Spark infers about columns. These
    multiply when a loop derives each round's columns from the last round's, until planning takes minutes.
    """
    path = run_folder(df.sparkSession, "steps")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_counted(df: DataFrame, which: Column | None = None) -> tuple[DataFrame, int]:
    """:func:`store`, and how many of the rows meet ``which`` (all, without it), counted while they are written."""
    seen = Observation()
    written = store(df.observe(seen, F.count_if(F.lit(True) if which is None else which).alias("n")))
    return written, seen.get["n"]
