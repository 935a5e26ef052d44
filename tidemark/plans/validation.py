"""Validation jobs: check a landed table against its hand-written rule catalog.

Each job takes a session and the folder holding ``intake_records`` and ``rule_specs`` and
returns a DataFrame; jobs that keep a table write it under a fresh run folder first and
return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import columns as C
from tidemark.operators import validate as V
from tidemark.operators.catalog import CATALOG_DDL, band_error, usable_rules
from tidemark.operators.median import exact_median
from tidemark.operators.running import add_loads, results_so_far
from tidemark.session import cut_lineage, run_folder
from tidemark.sources import latest_version, read_latest, read_table, write_table, write_version

TABLE = "intake_records"
CATALOG = "rule_specs"
SAMPLE_ORDER = ["record_id", "loaded_at"]


def _inputs(spark: SparkSession, folder: str, inline_limit: int | None = 1000):
    df = read_table(spark, folder, TABLE)
    catalog = read_table(spark, folder, CATALOG)
    return df, catalog, usable_rules(df, catalog, TABLE, inline_limit)


def check_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Error rate of every row-level rule: violating rows over all rows."""
    df, catalog, rules = _inputs(spark, folder)
    return V.check_rows(df, rules, catalog=catalog)


def check_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Pass (0.0) or fail (1.0) of every aggregate rule, with the aggregate it saw."""
    df, _, rules = _inputs(spark, folder)
    return V.check_aggregate(df, rules)


def aggregate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Expected against actual value of every aggregate rule, for reviewing a failed check."""
    df, _, rules = _inputs(spark, folder)
    return V.aggregate_report(df, rules)


def violating_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten offending rows of every row-level rule, first by record id and load time."""
    df, catalog, rules = _inputs(spark, folder)
    return V.violating_rows(df, rules, SAMPLE_ORDER, limit=10, catalog=catalog)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Share of non-null values repeating an earlier one, for every uniqueness rule."""
    df, _, rules = _inputs(spark, folder)
    return V.check_unique(df, rules)


def duplicate_values(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten repeated values with their counts, for every uniqueness rule."""
    df, _, rules = _inputs(spark, folder)
    return V.duplicate_values(df, rules, limit=10)


def approx_median_check(spark: SparkSession, folder: str) -> DataFrame:
    """Median rules checked with an approximate (bounded-memory) median."""
    df, _, rules = _inputs(spark, folder)
    medians = [r for r in rules if r.rule_type == "median_in_range"]
    return V.check_aggregate(df, medians, approximate_median=True)


def validate_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable rule checked on the whole table; writes and returns the results table."""
    df, catalog, rules = _inputs(spark, folder)
    out = run_folder(spark, "results")
    write_table(V.validate(df, rules, catalog=catalog), out)
    return spark.read.parquet(out)


def results_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule checked on each load batch, kept as a history table partitioned by batch.

    All batches are checked in the same scans (``group_by``). The table is written with
    dynamic partition overwrite, so checking a batch again replaces its rows: the last batch
    is re-checked here to keep that path exercised.
    """
    df, catalog, rules = _inputs(spark, folder)
    out = run_folder(spark, "results_history")
    history = V.validate(df, rules, group_by=["batch_id"], catalog=catalog)
    write_table(history, out, partition_by=["batch_id"])
    last = spark.read.parquet(out).agg(F.max("batch_id")).first()[0]
    if last is not None:
        again = V.validate(df.filter(F.col("batch_id") == last), rules, group_by=["batch_id"], catalog=catalog)
        write_table(again, out, partition_by=["batch_id"])
    return spark.read.parquet(out).select("batch_id", "rule_id", "column_name", "rule_type", "error_rate", "passed")


def validate_as_of_each_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule's result over the whole table as it stood after each load.

    The latest load is added in a second step, from the results stored for all earlier ones, as a daily run does.
    """
    df, catalog, rules = _inputs(spark, folder)
    out = run_folder(spark, "results_so_far")
    last = df.agg(F.max("batch_id")).first()[0]
    for rows in (df.filter(F.col("batch_id") < last), df.filter(F.col("batch_id") == last)):
        add_loads(rows, rules, out, catalog)
    return results_so_far(spark, out)


def violation_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Which feeds, batches, countries, statuses and client devices the violations of each row rule come from."""
    df, catalog, rules = _inputs(spark, folder)
    names = ["feed_name", "batch_id", "country_code", "status", "device.os", "device.app_version"]
    return V.violations_by_segment(df, rules, {name: F.col(name) for name in names}, catalog)


def approx_distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate daily distinct counts of accounts and emails.

    DataSketches HLL sketches (lgConfigK 14, about 0.8% standard error) keep small sets as
    exact coupon lists and large ones in bounded memory; sketches of days can be merged.
    """
    df = read_table(spark, folder, TABLE)
    cols = ["account_ref", "email"]
    agg = df.groupBy("batch_id").agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(C.sketch_key(C.col(c)), 14)).alias(c) for c in cols])
    items = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("approx_distinct")) for c in cols]
    return agg.select("batch_id", F.inline(F.array(*items)))


def quarantine_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Split the table into clean rows and quarantined rows listing the rules each breaks.

    Both tables are written; the quarantine table is returned.
    """
    df, _, rules = _inputs(spark, folder, inline_limit=None)
    clean, bad = V.quarantine(df, rules)
    out = run_folder(spark, "quarantine")
    write_table(clean, f"{out}/clean")
    write_table(bad, f"{out}/quarantined")
    return spark.read.parquet(f"{out}/quarantined").select("record_id", "loaded_at", "rule_ids")


BATCH_RULES = ["min_in_range", "max_in_range", "avg_in_range", "median_in_range", "std_dev_in_range"]


def learn_and_check_batches(spark: SparkSession, folder: str, column: str = "amount") -> DataFrame:
    """Does each day's batch obey the rules learned on the day before?

    Bounds and aggregates of ``column`` are learned per batch in one grouped aggregation (plus
    one exact median per batch); batch b is checked against the rules of batch b-1 by joining
    the per-batch rule table, which has one row per batch, shifted by one. The results are
    appended to a results table.
    """
    df = read_table(spark, folder, TABLE)
    dt = df.schema[column].dataType
    m = C.clean(C.col(column), dt).cast("double")
    base = df.select(F.col("batch_id"), m.alias("m"))
    stats = base.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("m").alias("n"),
        F.min("m").alias("min_in_range"),
        F.max("m").alias("max_in_range"),
        F.avg("m").alias("avg_in_range"),
        F.stddev_samp("m").alias("std_dev_in_range"),
    )
    med = exact_median(base, ["batch_id"], "m").withColumnRenamed("median", "median_in_range")
    stats = cut_lineage(stats.join(med, "batch_id", "left"))
    learned = stats.filter(F.col("n") > 0).select(
        (F.col("batch_id") + 1).alias("batch_id"),
        F.inline(F.array(*[F.struct(F.lit(t).alias("rule_type"), F.col(t).alias("rho")) for t in BATCH_RULES])),
    ).filter(F.col("rho").isNotNull())
    current = stats.select(
        "batch_id",
        "rows",
        F.inline(F.array(*[F.struct(F.lit(t).alias("rule_type"), F.col(t).alias("actual")) for t in BATCH_RULES[2:]])),
    )
    bounds = learned.filter(F.col("rule_type").isin("min_in_range", "max_in_range"))
    below_above = (
        base.join(bounds.groupBy("batch_id").pivot("rule_type", ["min_in_range", "max_in_range"]).agg(F.first("rho")), "batch_id")
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_if(F.col("m") < F.col("min_in_range")).alias("min_in_range"),
            F.count_if(F.col("m") > F.col("max_in_range")).alias("max_in_range"),
        )
        .select(
            "batch_id",
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(t).alias("rule_type"), (F.col(t) / F.col("_rows")).alias("bound_error"))
                        for t in ("min_in_range", "max_in_range")
                    ]
                )
            ),
        )
    )
    result = (
        learned.join(stats.select("batch_id"), "batch_id")
        .join(current.select("batch_id", "rule_type", "actual"), ["batch_id", "rule_type"], "left")
        .join(below_above, ["batch_id", "rule_type"], "left")
    )
    is_bound = F.col("rule_type").isin("min_in_range", "max_in_range")
    error = F.when(is_bound, F.col("bound_error")).otherwise(band_error(F.col("actual"), F.col("rho")))
    out_df = result.select(
        F.col("batch_id").cast("int").alias("batch_id"),
        "rule_type",
        "rho",
        F.when(is_bound, F.lit(None).cast("double")).otherwise(F.col("actual")).alias("actual"),
        error.alias("error_rate"),
        (error <= 0).alias("passed"),
    )
    out = run_folder(spark, "batch_checks")
    write_table(out_df, out, mode="append")
    return spark.read.parquet(out)


def upsert_rule_catalog(spark: SparkSession, folder: str, columns: tuple[str, ...] = ("amount", "quantity")) -> DataFrame:
    """Merge bounds learned on the latest batch into the stored rule catalog.

    The catalog is copied into this run's folder and merged there in place: matching rules
    (same table, column and rule type) take the new ``rho_num``, unmatched learned rules are
    inserted with fresh ids, all other rules are kept. Merging twice changes nothing more.
    """
    df = read_table(spark, folder, TABLE)
    stored = run_folder(spark, "rule_catalog")
    write_version(read_table(spark, folder, CATALOG).select(*[F.col(c) for c in _catalog_columns()]), stored, "version", 0)
    merge_bounds(spark, df, stored, list(columns))
    return read_latest(spark, stored, "version")


def _catalog_columns() -> list[str]:
    return [part.strip().split(" ")[0] for part in CATALOG_DDL.split(",")]


def learned_bounds(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(table_name, column_name, rule_type, rho_num)``: min and max of each column on the latest batch."""
    last = df.agg(F.max("batch_id")).first()[0]
    latest = df.filter(F.col("batch_id") == last)
    aggs = []
    for c in columns:
        v = C.clean(C.col(c), df.schema[c].dataType).cast("double")
        aggs += [F.min(v).alias(f"{c}|min_in_range"), F.max(v).alias(f"{c}|max_in_range")]
    agg = latest.agg(*aggs)
    items = [
        F.struct(F.lit(TABLE).alias("table_name"), F.lit(c).alias("column_name"), F.lit(t).alias("rule_type"), C.col(f"{c}|{t}").alias("rho_num"))
        for c in columns
        for t in ("min_in_range", "max_in_range")
    ]
    return agg.select(F.inline(F.array(*items))).filter(F.col("rho_num").isNotNull())


def merge_bounds(spark: SparkSession, df: DataFrame, stored: str, columns: list[str]) -> None:
    """MERGE the learned bounds into the versioned Parquet catalog at ``stored``.

    The catalog keeps one ``version=<n>`` folder per merge; the merge reads the latest and
    adds the next, so earlier versions stay readable and no file is ever replaced.
    """
    version = latest_version(spark, stored, "version")
    if version is None:
        raise ValueError(f"no catalog version under {stored}")
    catalog = read_latest(spark, stored, "version")
    updates = F.broadcast(cut_lineage(learned_bounds(df, columns)))
    keys = ["table_name", "column_name", "rule_type"]
    matched = catalog.join(updates.withColumnRenamed("rho_num", "_new"), keys, "left").withColumn(
        "rho_num", F.coalesce(F.col("_new"), F.col("rho_num"))
    )
    next_id = catalog.agg(F.coalesce(F.max("rule_id"), F.lit(0))).first()[0]
    inserts = updates.join(catalog.select(*keys).distinct(), keys, "left_anti").select(
        (F.lit(next_id) + F.row_number().over(Window.orderBy("column_name", "rule_type"))).cast("bigint").alias("rule_id"),
        *keys,
        "rho_num",
        F.lit(None).cast("string").alias("rho_text"),
        F.lit(None).cast("array<string>").alias("rho_set"),
        F.lit(0.0).alias("error_tolerance"),
    )
    merged = matched.select(*_catalog_columns()).unionByName(inserts.select(*_catalog_columns()))
    write_version(merged, stored, "version", version + 1)
