"""Profiling jobs: types, coercions, shapes and the 32-statistic profiles of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import columns as C
from tidemark.functions.vocabulary import PROFILE_COLUMNS
from tidemark.operators import metrics as M
from tidemark.operators import profile as P
from tidemark.operators import types as TY
from tidemark.session import cut_lineage, keep_table, run_folder
from tidemark.sources import read_table, repeatable_sample, write_table

TABLE = "intake_records"
CORPUS = "column_profiles"


def _intake(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def _write_profiles(spark: SparkSession, profiles: DataFrame, name: str = "profiles") -> DataFrame:
    out = run_folder(spark, name)
    write_table(profiles, out)
    return spark.read.parquet(out)


def read_sample(spark: SparkSession, folder: str, limit: int | None = 100_000) -> DataFrame:
    """Up to ``limit`` rows of the landed table, all columns, values unchanged; the same rows in every run."""
    df = read_table(spark, folder, TABLE, spread_rows=False)
    return df if limit is None else repeatable_sample(df, limit)


def infer_types(spark: SparkSession, folder: str) -> DataFrame:
    """Semantic type of every column, from all of its non-null values (one scan)."""
    return TY.infer_types(_intake(spark, folder))


def coerce_boolean(spark: SparkSession, folder: str) -> DataFrame:
    """is_active read as a boolean, row by row."""
    df = _intake(spark, folder)
    return df.select("record_id", "is_active", C.boolean_value(F.col("is_active")).alias("is_active_value"))


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """amount_text read as a number, row by row, in plain decimal or exponent notation only."""
    df = _intake(spark, folder)
    return df.select("record_id", "amount_text", C.numeric_value(F.col("amount_text")).alias("amount_value"))


def coerce_datetime(spark: SparkSession, folder: str) -> DataFrame:
    """event_date read as a timestamp in the first of the seven formats its text matches."""
    df = _intake(spark, folder)
    fmt = C.datetime_format(F.col("event_date"))
    return df.select("record_id", "event_date", fmt.alias("datetime_format")).select(
        "record_id", "event_date", "datetime_format", C.datetime_value(F.col("event_date"), F.col("datetime_format")).alias("event_ts")
    )


def value_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Shape histogram of every column's raw non-null values."""
    rows = P.value_counts(_intake(spark, folder), TABLE, aggregate=False).filter(F.col("txt").isNotNull())
    return rows.groupBy("column_name", C.shape(F.col("txt")).alias("shape")).agg(F.count("*").alias("value_count"))


def coerce_table(spark: SparkSession, folder: str) -> DataFrame:
    """A typed copy of the landed table, each column converted to its semantic type; written."""
    typed = TY.coerce_table(_intake(spark, folder))
    out = run_folder(spark, "typed")
    write_table(typed, out)
    return spark.read.parquet(out)


def profile_table(spark: SparkSession, folder: str) -> DataFrame:
    """Types and 32 statistics of every column of the whole landed table; written."""
    return _write_profiles(spark, P.profile(_intake(spark, folder), TABLE))


def profile_many_tables(spark: SparkSession, folder: str, names: tuple[str, ...] = (TABLE, "orders", "customer", "lineitem")) -> DataFrame:
    """Several tables profiled in one job into one profiles table."""
    return _write_profiles(spark, P.profile_tables({n: read_table(spark, folder, n) for n in names}))


def profile_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed's rows profiled as a table of its own, all feeds in the same scans."""
    return _write_profiles(spark, P.profile(_intake(spark, folder), TABLE, group_by="feed_name", prefix=f"{TABLE}_"))


def batch_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Every load batch profiled separately: a daily time series of column statistics."""
    return _write_profiles(spark, P.profile(_intake(spark, folder), TABLE, group_by="batch_id", prefix=f"{TABLE}_b"))


def approx_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct counts and medians of every column, in one bounded-memory scan."""
    return M.approx_profile(_intake(spark, folder))


def completeness_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return M.completeness(_intake(spark, folder))


def numeric_moments(spark: SparkSession, folder: str) -> DataFrame:
    return M.numeric_moments(_intake(spark, folder))


def geometric_mean(spark: SparkSession, folder: str) -> DataFrame:
    return M.geometric_mean(_intake(spark, folder))


def string_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return M.string_statistics(_intake(spark, folder))


def datetime_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return M.datetime_bounds(_intake(spark, folder))


def _coerced_counts(spark: SparkSession, folder: str) -> DataFrame:
    counts = keep_table(P.value_counts(_intake(spark, folder), TABLE, whole_texts=False))
    return keep_table(P.coerce_counts(counts, cut_lineage(P.types_from_counts(counts)), small_keys=True))


def distinct_value_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct count, commonest and rarest frequencies and distinct share per column."""
    base = P._base_metrics(_coerced_counts(spark, folder))
    return base.select("column_name", "unique_values_count", "top_value_counts", "bottom_value_counts", "unique_values")


def value_entropy(spark: SparkSession, folder: str) -> DataFrame:
    """Shannon entropy in bits of each column's value distribution."""
    return P._base_metrics(_coerced_counts(spark, folder)).select("column_name", "discrete_entropy")


def shape_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct shapes and the frequencies of the commonest and rarest shape per column."""
    cf = _coerced_counts(spark, folder)
    keys = cf.select("table_name", "column_name").distinct()
    shapes = keys.join(P._shape_metrics(cf), P.KEY, "left")
    return shapes.select(
        "column_name",
        F.coalesce("unique_pattern_count", F.lit(0).cast("bigint")).alias("unique_pattern_count"),
        "top_pattern_counts",
        "bottom_pattern_counts",
    )


def median_mode_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median, mode and Pearson median skewness of every numeric column."""
    cf = _coerced_counts(spark, folder)
    keys = cf.filter(F.col("semantic_dtype") == "numeric").select(*P.KEY).distinct()
    metrics = keys.join(P._numeric_metrics(cf, small_keys=True), P.KEY, "left")
    return metrics.select("column_name", "median", "mode", "pearson_skewness")


def union_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The profile corpus stacked with a fresh profile of the landed table, matched by name."""
    corpus = read_table(spark, folder, CORPUS).select(*[F.col(n).cast(t).alias(n) for n, t in PROFILE_COLUMNS])
    fresh = P.profile(_intake(spark, folder), TABLE)
    return corpus.unionByName(fresh, allowMissingColumns=True)


def profile_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Day-over-day drift of null share, distinct share, mean and entropy of every column."""
    daily = P.profile(_intake(spark, folder), TABLE, group_by="batch_id", prefix=f"{TABLE}_b")
    order = F.regexp_extract(F.col("table_name"), r"_b(\d+)$", 1).cast("int")
    return P.profile_drift(daily, order).withColumnRenamed("slice", "batch_id")
