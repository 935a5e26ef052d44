"""State of the streaming jobs: what each micro-batch adds, kept as a table in the query's checkpoint folder.

Only offsets and these tables outlive a micro-batch, so the state takes no executor memory, and a micro-batch writes
only what it adds. A micro-batch that is run again after a stop replaces its own folder; no row counts twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.session import spread


def start_stateful(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    checkpoint: str,
    output: str,
    fold: Callable[[DataFrame], DataFrame],
    results: Callable[[DataFrame], DataFrame],
    max_files_per_trigger: int,
    available_now: bool,
) -> StreamingQuery:
    """Start a query over the Parquet files landing in ``source``.

    ``fold`` condenses the rows of one micro-batch into state. After each micro-batch, ``results`` of the state of all
    micro-batches so far go to a new ``batch_id=<n>`` folder under ``output``.
    """
    state = f"{checkpoint.rstrip('/')}/folded"

    def publish(batch: DataFrame, batch_id: int) -> None:
        added = fold(spread(batch))
        added.write.mode("overwrite").parquet(f"{state}/batch_id={batch_id}")
        so_far = batch.sparkSession.read.schema(f"{_ddl(added)}, batch_id bigint").parquet(state).filter(F.col("batch_id") <= batch_id)
        results(so_far.drop("batch_id")).write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch_id={batch_id}")

    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
