"""Streaming jobs: state on disk, and no row lost or counted twice over a stop."""

import os
from tidemark.operators.profile import profile
from tidemark.sources import read_latest
from tidemark.streaming.profile import start_stream_profile

DDL = "x double, name string"
FIRST = [(1.0, "a"), (2.0, "b"), (None, "a"), (float("nan"), None)]
REST = [(2.0, "c"), (7.0, "b"), (9.0, "Long " * 30)]


def _land(spark, rows, path):
    spark.createDataFrame(rows, DDL).repartition(2).write.mode("append").parquet(path)


def test_stream_profile_goes_on_after_a_stop(spark, tmp_path):
    source, checkpoint, out = (str(tmp_path / name) for name in ("source", "checkpoint", "out"))
    schema = spark.createDataFrame([], DDL).schema
    for rows in (FIRST, REST):
        _land(spark, rows, source)
        start_stream_profile(spark, source, schema, "t", checkpoint, out).awaitTermination()
    got = sorted(map(tuple, read_latest(spark, out, "batch_id").collect()))
    assert got == sorted(map(tuple, profile(spark.createDataFrame(FIRST + REST, DDL), "t").collect()))
    assert not os.path.exists(f"{checkpoint}/state")  # values seen so far are not held in executors
