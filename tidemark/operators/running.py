"""Rule results over a whole table as it stood after each load, kept up without rereading earlier rows.

Each call reads the rows of new loads only. It stores what later results need, in folders of their own:

* ``counts``: per load and rule the rows checked, the violations, and the sum, mean and squared deviations of aggregates;
* ``seen``: the load in which each value of a uniqueness rule first came;
* ``values`` and ``buckets``: how often each value of a median rule came in a load, singly and per bucket of values;
* ``results``: the results themselves.

Loads are added in ascending order and only once, with the same rules each time. NULL and NaN values are
ignored as in :mod:`tidemark.operators.validate`; a rule without any values yet still has its row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.catalog import Rule, band_error, measure_of, rules_frame, text_of
from tidemark.operators.median import bucketed, medians_so_far
from tidemark.operators.validate import check_rows
from tidemark.sources import latest_version, write_version

BATCH = "batch_id"
MEDIAN = "median_in_range"
LONG_TEXT = 64


def _each(rules: list[Rule], value) -> Column:
    """An array with a struct per rule: its id and what ``value`` gives for it."""
    return F.array(*[F.struct(F.lit(r.rule_id).cast("bigint").alias("rule_id"), value(r).alias("value")) for r in rules])


def _key(text: Column) -> Column:
    """Short texts as they are, long ones by their digest, so that no two texts share a key."""
    return F.when(F.length(text) > LONG_TEXT, F.concat(F.lit("#"), F.sha2(text, 256))).otherwise(text)


def _moments(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per load and rule: ``n`` values (rows, for row rules) and, for aggregates, their ``total``, ``mean`` and ``spread``."""
    aggs, items = [F.count(F.lit(1)).alias("rows")], []
    for r in rules:
        n, total, mean, spread = F.col("rows"), *[F.lit(None).cast("double")] * 3
        if r.kind != "row":
            aggs.append(F.count(text_of(r) if r.kind == "unique" else measure_of(r)).alias(f"n{r.rule_id}"))
            n = F.col(f"n{r.rule_id}")
        if r.kind == "aggregate":
            m = measure_of(r).cast("double")
            aggs += [F.sum(m).alias(f"t{r.rule_id}"), F.avg(m).alias(f"m{r.rule_id}"), F.var_pop(m).alias(f"v{r.rule_id}")]
            total, mean, spread = F.col(f"t{r.rule_id}"), F.col(f"m{r.rule_id}"), F.col(f"v{r.rule_id}") * n
        items.append(F.struct(F.lit(r.rule_id).cast("bigint").alias("rule_id"), n.alias("n"), total.alias("total"), mean.alias("mean"), spread.alias("spread")))
    return df.groupBy(BATCH).agg(*aggs).select(BATCH, F.inline(F.array(*items)))


def _so_far(counts: DataFrame) -> DataFrame:
    """Running sums over the loads of each rule. Deviations are taken from the first load's mean, to keep their digits."""
    up_to = Window.partitionBy("rule_id").orderBy(BATCH).rowsBetween(Window.unboundedPreceding, Window.currentRow)  # a row per load
    rows = counts.withColumn("_start", F.first("mean", ignorenulls=True).over(up_to)).withColumn("_off", F.col("mean") - F.col("_start"))
    total = lambda c: F.sum(c).over(up_to)
    n, off = total("n"), total(F.col("n") * F.col("_off"))
    spread = total("spread") + total(F.col("n") * F.col("_off") * F.col("_off")) - off * off / n
    return rows.select(
        BATCH, "rule_id", n.alias("n"), total("violations").alias("violations"), total("total").alias("sum_in_range"),
        F.when(n > 0, F.col("_start") + off / n).alias("avg_in_range"), F.when(n > 1, F.sqrt(F.greatest(spread, F.lit(0.0)) / (n - 1))).alias("std_dev_in_range"),
    )


def add_loads(df: DataFrame, rules: list[Rule], path: str, catalog: DataFrame | None = None) -> None:
    """Add the loads whose rows ``df`` holds to the results stored under ``path``, which starts out empty.

    Loads that are not newer than all stored ones are refused, and so are other rules than the stored ones.
    """
    spark = df.sparkSession
    batches = sorted(r[0] for r in df.select(BATCH).distinct().collect())  # a number per load
    if not batches or not rules:
        return
    last = latest_version(spark, f"{path}/counts", "step")
    step = 0 if last is None else last + 1
    if step:
        newest, known = spark.read.parquet(f"{path}/counts").agg(F.max(BATCH), F.collect_set("rule_id")).first()
        if batches[0] <= newest:
            raise ValueError(f"load {batches[0]} is not newer than load {newest}, which is stored already")
        if set(known) != {r.rule_id for r in rules}:
            raise ValueError("the stored results belong to other rules")

    def keep(rows: DataFrame, name: str) -> DataFrame:
        write_version(rows, f"{path}/{name}", "step", step)
        return spark.read.parquet(f"{path}/{name}")

    bad = check_rows(df, rules, [BATCH], catalog).select(BATCH, "rule_id", "violations")
    unique = [r for r in rules if r.kind == "unique"]
    if unique:
        texts = df.select(BATCH, F.inline(_each(unique, lambda r: _key(text_of(r))))).filter("value is not null")
        new = texts.groupBy("rule_id", "value").agg(F.min(BATCH).alias(BATCH))
        if step:
            new = new.join(spark.read.parquet(f"{path}/seen"), ["rule_id", "value"], "left_anti")
        first = keep(new, "seen").filter(F.col("step") == step).groupBy(BATCH, "rule_id").agg((-F.count(F.lit(1))).alias("violations"))
        bad = bad.unionByName(first)  # values that are not the first of their kind repeat one: n less the new ones
    is_unique = F.col("rule_id").isin([r.rule_id for r in unique])
    counts = _moments(df, rules).join(bad, [BATCH, "rule_id"], "left")
    counts = counts.withColumn("violations", F.coalesce("violations", F.lit(0)) + F.when(is_unique, F.col("n")).otherwise(0))
    medians = [r for r in rules if r.rule_type == MEDIAN]
    middle = spark.createDataFrame([], f"rule_id bigint, {BATCH} int, median double")
    if medians:
        numbers = df.select(BATCH, F.inline(_each(medians, lambda r: measure_of(r).cast("double"))))
        values = keep(bucketed(numbers, ["rule_id", BATCH], "value"), "values")
        sums = values.filter(F.col("step") == step).groupBy("rule_id", BATCH, "_c0", "_c1").agg(F.sum("n").alias("n"))
        middle = medians_so_far(keep(sums, "buckets").drop("step"), values.drop("step"), "rule_id", BATCH, batches)
    so_far = _so_far(keep(counts, "counts")).filter(F.col(BATCH) >= batches[0]).join(middle, ["rule_id", BATCH], "left")
    actual = F.lit(None).cast("double")
    for name, value in (("avg_in_range", "avg_in_range"), ("sum_in_range", "sum_in_range"), ("std_dev_in_range", "std_dev_in_range"), (MEDIAN, "median")):
        actual = F.when(F.col("rule_type") == name, F.col(value)).otherwise(actual)
    is_aggregate = F.col("rule_id").isin([r.rule_id for r in rules if r.kind == "aggregate"])
    error = F.when(is_aggregate, band_error(actual, F.col("rho_num"))).otherwise(F.when(F.col("n") > 0, F.col("violations") / F.col("n")))
    results = so_far.join(F.broadcast(rules_frame(spark, rules)), "rule_id").withColumn("error_rate", error)
    passed = F.coalesce("error_rate", F.lit(0.0)) <= F.col("error_tolerance")
    keep(results.select(BATCH, "rule_id", "column_name", "rule_type", "error_rate", passed.alias("passed")), "results")


def results_so_far(spark: SparkSession, path: str) -> DataFrame:
    """All results stored under ``path``; none, if no load has been added."""
    schema = f"{BATCH} int, rule_id bigint, column_name string, rule_type string, error_rate double, passed boolean"
    if latest_version(spark, f"{path}/results", "step") is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{path}/results").drop("step")
