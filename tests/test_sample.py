"""Samples of an exact size that do not depend on how the rows are stored."""

from collections import Counter

from pyspark.sql import functions as F

from tidemark.plans.profiling import read_sample
from tidemark.session import spread
from tidemark.sources import repeatable_sample


def test_sample_repeats_and_has_its_size(spark):
    rows = spark.range(5000).select((F.col("id") % 4000).alias("a.b c"), F.when(F.col("id") % 3 > 0, "x").alias("t"), F.create_map(F.lit("k"), F.lit(1)).alias("m"))
    as_counter = lambda df: Counter(tuple(r)[:2] for r in df.collect())
    whole = as_counter(rows)
    for n in (0, 1, 700, 4999, 5000, 9000):
        found = as_counter(repeatable_sample(rows.repartition(3), n))
        assert sum(found.values()) == min(n, 5000) and not found - whole
        assert found == as_counter(repeatable_sample(rows.repartition(7), n))
    same = spark.range(100).select(F.lit(1).alias("a"))
    assert repeatable_sample(same, 30).count() == 30 and repeatable_sample(same.limit(0), 5).count() == 0


def test_sample_of_the_landed_table(spark, tiny_dir):
    df = spark.read.parquet(f"{tiny_dir}/intake_records.parquet")
    sample = read_sample(spark, tiny_dir, 100)
    assert sample.count() == 100 and sample.schema == df.schema
    assert read_sample(spark, tiny_dir).count() == df.count()


def test_spreading_sorts_no_rows(spark):
    rows = spark.range(4000).select(F.lit("x").alias("same")).coalesce(1)
    dealt = spread(rows)
    sizes = [len(part) for part in dealt.rdd.glom().collect()]
    assert dealt.columns == ["same"] and sum(sizes) == 4000 and len(sizes) == 4 and min(sizes) > 500
    assert "RoundRobinPartitioning" not in dealt._jdf.queryExecution().executedPlan().toString()  # it sorts what a task reads
