"""Streaming validation: keep every rule's result current while files of the table land.

Each micro-batch is folded into a small state, which is kept in the checkpoint folder:

* per row rule the rows and the violations, and per mean, sum and deviation rule the moments of the measure;
* per uniqueness rule how often each text came, per median rule how often each number came, because
  both need every value seen so far.

After every micro-batch the results are derived from the state of all micro-batches exactly as batch validation
does and written as that micro-batch's folder of the results table. A stopped query resumes
without losing or recounting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.catalog import Rule, band_error, measure_of, rules_frame, text_of, violation
from tidemark.operators.median import exact_median
from tidemark.session import cut_lineage
from tidemark.streaming.state import start_stateful

STATE = "rule_id bigint, vtxt string, vnum double, n bigint, viol bigint, m_sum double, m_avg double, m_var double"
MEDIAN = "median_in_range"


def _rule_id(rule: Rule):
    return F.lit(rule.rule_id).cast("bigint").alias("rule_id")


def fold_rows(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """The state of some rows: see ``STATE``. ``n`` counts rows for row rules, else values."""
    spark = df.sparkSession
    aggs, items, values = [F.count(F.lit(1)).alias("rows")], [], []
    for r in rules:
        i = r.rule_id
        none = F.lit(None).cast("double")
        if r.kind == "row":
            aggs.append(F.count_if(violation(r)).alias(f"v{i}"))
            found = [F.col("rows"), F.col(f"v{i}"), none, none, none]
        elif r.kind == "aggregate" and r.rule_type != MEDIAN:
            m = measure_of(r).cast("double")
            aggs += [F.count(m).alias(f"n{i}"), F.sum(m).alias(f"s{i}"), F.avg(m).alias(f"a{i}"), F.var_pop(m).alias(f"d{i}")]
            found = [F.col(f"n{i}"), F.lit(0).cast("bigint"), *[F.col(f"{c}{i}") for c in "sad"]]
        else:
            text, number = (none, measure_of(r).cast("double")) if r.rule_type == MEDIAN else (text_of(r), none)
            values.append(F.struct(_rule_id(r), text.cast("string").alias("vtxt"), number.alias("vnum")))
            continue
        names = ["n", "viol", "m_sum", "m_avg", "m_var"]
        items.append(F.struct(_rule_id(r), *[c.alias(name) for name, c in zip(names, found)]))
    state = spark.createDataFrame([], STATE)
    if items:
        state = state.unionByName(df.agg(*aggs).select(F.inline(F.array(*items))), allowMissingColumns=True)
    if values:
        there = df.select(F.inline(F.array(*values))).filter("vtxt is not null or vnum is not null")
        state = state.unionByName(there.groupBy("rule_id", "vtxt", "vnum").agg(F.count(F.lit(1)).alias("n")), allowMissingColumns=True)
    return state


def _scalars(state: DataFrame) -> DataFrame:
    """Per row rule and per mean, sum and deviation rule its counts and moments over all micro-batches."""
    of_rule = Window.partitionBy("rule_id")  # a row per micro-batch
    mean = F.sum(F.col("n") * F.col("m_avg")).over(of_rule) / F.nullif(F.sum("n").over(of_rule), F.lit(0))
    off = F.col("m_avg") - F.col("mean")
    parts = state.filter("vtxt is null and vnum is null").withColumn("mean", mean)
    spread = F.sum(F.col("n") * (F.col("m_var") + off * off))
    return parts.groupBy("rule_id").agg(
        F.sum("n").alias("rows"),
        F.sum("viol").alias("viol"),
        F.sum("m_sum").alias("sum_in_range"),
        F.max("mean").alias("avg_in_range"),
        F.when(F.sum("n") > 1, F.sqrt(spread / (F.sum("n") - 1))).alias("std_dev_in_range"),
    )


def results_from_state(state: DataFrame, rules: list[Rule]) -> DataFrame:
    """``(rule_id, column_name, rule_type, error_rate, passed)`` from the state of all micro-batches."""
    spark = state.sparkSession
    ids = {kind: [r.rule_id for r in rules if r.kind == kind and r.rule_type != MEDIAN] for kind in ("row", "aggregate", "unique")}
    medians = [r.rule_id for r in rules if r.rule_type == MEDIAN]
    out = F.broadcast(rules_frame(spark, rules)).join(cut_lineage(_scalars(state)), "rule_id", "left")
    median = spark.createDataFrame([], "rule_id bigint, median double")
    if medians:
        median = exact_median(state.filter(F.col("rule_id").isin(medians)), ["rule_id"], "vnum", "n", small_keys=True)
    texts = state.filter(F.col("rule_id").isin(ids["unique"]) & F.col("vtxt").isNotNull()).groupBy("rule_id", "vtxt").agg(F.sum("n").alias("n"))
    unique = texts.groupBy("rule_id").agg(F.sum("n").alias("nn"), F.count(F.lit(1)).alias("d"))
    out = out.join(median, "rule_id", "left").join(unique, "rule_id", "left")
    actual = F.col("median")
    for name in ("avg_in_range", "sum_in_range", "std_dev_in_range"):
        actual = F.when(F.col("rule_type") == name, F.col(name)).otherwise(actual)
    error = (
        F.when(F.col("rule_id").isin(ids["row"]), F.when(F.col("rows") > 0, F.col("viol") / F.col("rows")))
        .when(F.col("rule_id").isin(ids["unique"]), F.when(F.col("nn") > 0, (F.col("nn") - F.col("d")) / F.col("nn")))
        .otherwise(band_error(actual, F.col("rho_num")))
    )
    return out.withColumn("error_rate", error.cast("double")).select(
        "rule_id",
        "column_name",
        "rule_type",
        "error_rate",
        (F.coalesce(F.col("error_rate"), F.lit(0.0)) <= F.col("error_tolerance")).alias("passed"),
    )


def start_stream_validation(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    rules: list[Rule],
    checkpoint: str,
    results: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming validation of Parquet files landing in ``source``.

    After every micro-batch the current results go to a new ``batch_id=<n>`` folder under
    ``results`` (read the latest with :func:`tidemark.sources.read_latest`); ``checkpoint``
    holds offsets and state.
    With ``available_now`` the query processes what has landed and stops by itself.
    """
    fold, derive = (lambda batch: fold_rows(batch, rules)), (lambda state: results_from_state(state, rules))
    return start_stateful(spark, source, schema, checkpoint, results, fold, derive, max_files_per_trigger, available_now)
