"""Streaming profile: keep a table's 32-statistic profile current while its files land.

The state is the raw frequency table ``(table_name, column_name, dtype, txt, long, n)`` of every micro-batch, kept
in the checkpoint folder. Every profile statistic, semantic types included, is a function of their sum, so after each
micro-batch the profile is derived from it with the batch profiler's own code. A type can therefore
change as rows arrive, and the final profile equals a batch profile of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.profile import COUNTED, profile_from_counts, value_counts
from tidemark.session import keep_table
from tidemark.streaming.state import start_stateful


def start_stream_profile(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    table_name: str,
    checkpoint: str,
    profiles: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start profiling the Parquet files landing in ``source``.

    After every micro-batch the current profile goes to a new ``batch_id=<n>`` folder under
    ``profiles``; read the latest with :func:`tidemark.sources.read_latest`.
    """

    def profile(state: DataFrame) -> DataFrame:
        counts = state.groupBy(*COUNTED).agg(F.sum("n").alias("n"))
        return profile_from_counts(keep_table(counts), small_keys=True)

    fold = lambda batch: value_counts(batch, table_name, whole_texts=False)
    return start_stateful(spark, source, schema, checkpoint, profiles, fold, profile, max_files_per_trigger, available_now)
