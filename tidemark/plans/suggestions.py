"""Jobs that suggest rules, carry them into a catalog, and try them out before they go live."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tidemark.functions import columns as C
from tidemark.functions.vocabulary import PLACEHOLDERS, RULE_TYPES
from tidemark.operators import validate as V
from tidemark.operators.catalog import INLINE_SET_LIMIT, Rule, usable_rules
from tidemark.operators.learn import learn_rules, raw_counts, select_rules
from tidemark.operators.profile import profile
from tidemark.operators.sql_export import add_rule_sql
from tidemark.operators.stored_trees import score_with_leaves
from tidemark.plans.learning import learn_and_write_rules
from tidemark.plans.validation import CATALOG, SAMPLE_ORDER, TABLE
from tidemark.session import cut_lineage, keep_table, run_folder
from tidemark.sources import latest_version, read_latest, read_table, write_table, write_version

KEYS = ["table_name", "column_name", "rule_type"]
PARAMETERS = ["rho_num", "rho_text", "rho_set"]


def suggested_rules(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """The rules that the stored classifiers find likely, with their learned parameters."""
    df = read_table(spark, folder, TABLE)
    scores = score_with_leaves(profile(df, TABLE), read_table(spark, folder, "rule_classifiers"))
    return learn_and_write_rules(spark, df, select_rules(scores, threshold).drop("table_name"), TABLE)


def suggest_for_corpus(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """The likely rules of every column of a warehouse, from its stored profiles alone.

    A column profiled several times takes, for each rule, the highest confidence of its profiles.
    """
    scores = score_with_leaves(read_table(spark, folder, "column_profiles"), read_table(spark, folder, "rule_classifiers"))
    return scores.filter(F.col("confidence") > threshold).groupBy(*KEYS).agg(F.max("confidence").alias("confidence"))


def suggest_runnable_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Suggested rules, each with the SQL that checks it and shows what breaks it."""
    return add_rule_sql(read_table(spark, folder, TABLE), suggested_rules(spark, folder), TABLE, SAMPLE_ORDER)


def merge_suggestions(spark: SparkSession, df: DataFrame, stored: str, suggestions: DataFrame) -> None:
    """Merge suggestions into the versioned catalog at ``stored``, as its next version.

    Catalog rules with a usable parameter stay as they are, those without take the suggested one, and
    suggestions without a catalog rule are added under new ids.
    """
    catalog, version = read_latest(spark, stored, "version"), latest_version(spark, stored, "version")
    usable = [(r.rule_id,) for r in usable_rules(df, catalog, TABLE)]
    usable = spark.createDataFrame(usable, "rule_id bigint").withColumn("_usable", F.lit(True))
    new = suggestions.select(*KEYS, F.struct(*PARAMETERS).alias("_new"))
    merged = catalog.join(usable, "rule_id", "left").join(new, KEYS, "left")
    fill = F.col("_usable").isNull() & F.col("_new").isNotNull()
    merged = merged.withColumns({c: F.when(fill, F.col(f"_new.{c}")).otherwise(F.col(c)) for c in PARAMETERS}).select(*catalog.columns)
    last = catalog.agg(F.coalesce(F.max("rule_id"), F.lit(0))).first()[0]
    number = F.row_number().over(Window.orderBy("column_name", "rule_type"))  # at most 13 rules a column
    added = suggestions.join(catalog.select(*KEYS).distinct(), KEYS, "left_anti")
    added = added.withColumns({"rule_id": (F.lit(last) + number).cast("bigint"), "error_tolerance": F.lit(0.0)})
    write_version(merged.unionByName(added.select(*catalog.columns)), stored, "version", version + 1)


def rule_catalog_from_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """The stored rule catalog after the suggested rules are merged into it."""
    stored = run_folder(spark, "suggested_catalog")
    columns = ["rule_id", *KEYS, *PARAMETERS, "error_tolerance"]
    write_version(read_table(spark, folder, CATALOG).select(*columns), stored, "version", 0)
    merge_suggestions(spark, read_table(spark, folder, TABLE), stored, suggested_rules(spark, folder))
    return read_latest(spark, stored, "version")


def backtest(df: DataFrame, is_past: Column, batch: str, table_name: str) -> DataFrame:
    """Learn every rule on past rows and check it on each later batch by itself.

    Returns ``(column_name, rule_type, batches, failed_batches, max_error_rate)``. With the highest error rate
    as its tolerance, a rule would have passed every batch. Sums are left out, as they grow with the rows.
    Long value sets stay rows of a table, a value each, and are never gathered into one array.
    """
    spark, past = df.sparkSession, df.filter(is_past)
    types = {f.name: f.dataType for f in df.schema.fields if C.physical_class(f.dataType) != C.OTHER}
    counts = keep_table(raw_counts(past))
    sizes = counts.groupBy("column_name").count().filter(F.col("count") > INLINE_SET_LIMIT).collect()  # a number per column
    long = [Rule(i, c, "values_in_set", None, None, None, size, 0.0, types[c]) for i, (c, size) in enumerate(sizes, 1)]
    left_out = {(r.column_name, r.rule_type) for r in long}
    pairs = [(c, t, 1.0) for c in types for t in RULE_TYPES if t != "sum_in_range" and (c, t) not in left_out]
    learned = learn_rules(past, spark.createDataFrame(pairs, "column_name string, rule_type string, confidence double"), table_name, counts=counts)[0]
    number = F.row_number().over(Window.orderBy("column_name", "rule_type")).cast("bigint") + len(long)  # at most 13 rules a column
    catalog = cut_lineage(learned.withColumns({"rule_id": number, "error_tolerance": F.lit(0.0)}))
    ids = spark.createDataFrame([(r.column_name, r.rule_id) for r in long], "column_name string, rule_id bigint")
    sets = counts.join(F.broadcast(ids), "column_name").select("rule_id", F.array("txt").alias("rho_set"))
    later = df.filter(~is_past)
    checked = V.validate(later, long + usable_rules(df, catalog), group_by=[batch], catalog=sets)
    error = F.coalesce("error_rate", F.lit(0.0))
    return checked.groupBy("column_name", "rule_type").agg(F.count("*").alias("batches"), F.count_if(error > 0).alias("failed_batches"), F.max(error).alias("max_error_rate"))


def backtest_rules(spark: SparkSession, folder: str, last_past_batch: int = 90) -> DataFrame:
    """How often each rule learned on the first batches would have failed on the later ones."""
    result = backtest(read_table(spark, folder, TABLE), F.col("batch_id") <= last_past_batch, "batch_id", TABLE)
    path = run_folder(spark, "backtest")
    write_table(result, path)
    return spark.read.parquet(path)


def null_share(field: StructField) -> Column:
    """The share of rows without a value."""
    return F.avg(C.clean(C.col(field.name), field.dataType).isNull().cast("double"))


def placeholder_share(field: StructField) -> Column | None:
    """The share of a text column's values that only stand for a missing one."""
    if not isinstance(field.dataType, StringType):
        return None
    return F.avg(F.upper(C.col(field.name)).isin(PLACEHOLDERS).cast("double"))


def own_aggregate_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Two aggregate rules beyond the built-in ones, learned on earlier batches and checked on the latest."""
    df = read_table(spark, folder, TABLE)
    latest = df.agg(F.max("batch_id")).first()[0]
    rules = {"null_share_in_range": null_share, "placeholder_share_in_range": placeholder_share}
    return V.check_own_aggregates(df, rules, F.coalesce(F.col("batch_id") == F.lit(latest), F.lit(False)))
