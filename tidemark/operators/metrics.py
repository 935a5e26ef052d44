"""Metric families that need no frequency table, computed in one scan of the coerced table.

Completeness, numeric moments, the geometric mean, string statistics and datetime bounds are
plain aggregates, so one ``agg`` over the coerced columns (partial aggregation per task, no
shuffle of rows) gives them for every column at once. Types are inferred first with the
single-scan :func:`tidemark.operators.types.infer_types`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import columns as C
from tidemark.functions.vocabulary import PLACEHOLDERS
from tidemark.operators.types import coerce_table, infer_type_rows


def _typed(df: DataFrame) -> tuple[DataFrame, list[dict]]:
    types = infer_type_rows(df)
    return coerce_table(df, types), types


def _reshape(agg: DataFrame, rows: list[Column]) -> DataFrame:
    return agg.select(F.inline(F.array(*rows)))


def completeness(df: DataFrame) -> DataFrame:
    """Row, non-null and null counts and shares of every coerced column."""
    typed, types = _typed(df)
    names = [t["column_name"] for t in types]
    agg = typed.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(C.col(n)).alias(f"c{i}") for i, n in enumerate(names)])
    rows = F.col("_rows")
    items = []
    for i, n in enumerate(names):
        pc = F.col(f"c{i}")
        items.append(
            F.struct(
                F.lit(n).alias("column_name"),
                rows.cast("bigint").alias("row_count"),
                pc.cast("bigint").alias("property_count"),
                (rows - pc).cast("bigint").alias("absent_property"),
                F.when(rows > 0, pc / rows).alias("value_present"),
                F.when(rows > 0, (rows - pc) / rows).alias("value_absent"),
            )
        )
    return _reshape(agg, items)


def numeric_moments(df: DataFrame) -> DataFrame:
    """Mean, sum, population deviation and variance, minimum and maximum of numeric columns."""
    typed, types = _typed(df)
    names = [t["column_name"] for t in types if t["semantic_dtype"] == C.NUMERIC]
    if not names:
        return df.sparkSession.createDataFrame([], "column_name string, mean double, sum double, std_dev double, variance double, min double, max double")
    aggs = []
    for i, n in enumerate(names):
        x = C.col(n).cast("double")
        aggs += [
            F.avg(x).alias(f"mean{i}"),
            F.coalesce(F.sum(x), F.lit(0.0)).alias(f"sum{i}"),
            F.stddev_pop(x).alias(f"sd{i}"),
            F.var_pop(x).alias(f"var{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    items = [
        F.struct(
            F.lit(n).alias("column_name"),
            F.col(f"mean{i}").alias("mean"),
            F.col(f"sum{i}").alias("sum"),
            F.col(f"sd{i}").alias("std_dev"),
            F.col(f"var{i}").alias("variance"),
            F.col(f"min{i}").alias("min"),
            F.col(f"max{i}").alias("max"),
        )
        for i, n in enumerate(names)
    ]
    return _reshape(typed.agg(*aggs), items)


def geometric_mean(df: DataFrame) -> DataFrame:
    """exp(mean(ln x)) over positive values; 0.0 when any value is 0; NULL without positives."""
    typed, types = _typed(df)
    names = [t["column_name"] for t in types if t["semantic_dtype"] == C.NUMERIC]
    if not names:
        return df.sparkSession.createDataFrame([], "column_name string, geometric_mean double")
    aggs = []
    for i, n in enumerate(names):
        x = C.col(n).cast("double")
        aggs += [F.bool_or(x == 0).alias(f"z{i}"), F.avg(F.when(x > 0, F.log(x))).alias(f"l{i}")]
    items = [
        F.struct(
            F.lit(n).alias("column_name"),
            F.when(F.col(f"z{i}"), F.lit(0.0)).otherwise(F.exp(F.col(f"l{i}"))).alias("geometric_mean"),
        )
        for i, n in enumerate(names)
    ]
    return _reshape(typed.agg(*aggs), items)


def string_statistics(df: DataFrame) -> DataFrame:
    """Empty count, lengths, case shares and placeholder share of string columns."""
    typed, types = _typed(df)
    names = [t["column_name"] for t in types if t["semantic_dtype"] == C.STRING]
    ddl = (
        "column_name string, empty_property bigint, average_string_length double, string_length_min bigint, "
        "string_length_max bigint, lower_case_strings double, upper_case_strings double, trivial_values double"
    )
    if not names:
        return df.sparkSession.createDataFrame([], ddl)
    aggs = []
    for i, n in enumerate(names):
        t = C.col(n)
        length = F.length(t)
        lower = t.rlike(r"\p{Ll}") & ~t.rlike(r"[\p{Lu}\p{Lt}]")
        upper = t.rlike(r"\p{Lu}") & ~t.rlike(r"[\p{Ll}\p{Lt}]")
        nn = t.isNotNull()
        aggs += [
            F.count_if(t == "").alias(f"e{i}"),
            F.avg(length).alias(f"a{i}"),
            F.min(length).alias(f"lo{i}"),
            F.max(length).alias(f"hi{i}"),
            F.avg(F.when(nn, lower.cast("double"))).alias(f"lc{i}"),
            F.avg(F.when(nn, upper.cast("double"))).alias(f"uc{i}"),
            F.avg(F.when(nn, F.upper(t).isin(PLACEHOLDERS).cast("double"))).alias(f"tv{i}"),
        ]
    items = [
        F.struct(
            F.lit(n).alias("column_name"),
            F.col(f"e{i}").cast("bigint").alias("empty_property"),
            F.col(f"a{i}").alias("average_string_length"),
            F.col(f"lo{i}").cast("bigint").alias("string_length_min"),
            F.col(f"hi{i}").cast("bigint").alias("string_length_max"),
            F.col(f"lc{i}").alias("lower_case_strings"),
            F.col(f"uc{i}").alias("upper_case_strings"),
            F.col(f"tv{i}").alias("trivial_values"),
        )
        for i, n in enumerate(names)
    ]
    return _reshape(typed.agg(*aggs), items)


def datetime_bounds(df: DataFrame) -> DataFrame:
    """Earliest and latest value of datetime columns, in epoch seconds (wall time read as UTC)."""
    typed, types = _typed(df)
    names = [t["column_name"] for t in types if t["semantic_dtype"] == C.DATETIME]
    if not names:
        return df.sparkSession.createDataFrame([], "column_name string, min_timestamp bigint, max_timestamp bigint")
    aggs = []
    for i, n in enumerate(names):
        ts = C.col(n).cast("timestamp_ntz")
        aggs += [F.min(ts).alias(f"lo{i}"), F.max(ts).alias(f"hi{i}")]
    items = [
        F.struct(
            F.lit(n).alias("column_name"),
            C.epoch_seconds(F.col(f"lo{i}")).alias("min_timestamp"),
            C.epoch_seconds(F.col(f"hi{i}")).alias("max_timestamp"),
        )
        for i, n in enumerate(names)
    ]
    return _reshape(typed.agg(*aggs), items)


def approx_profile(df: DataFrame, lg_config_k: int = 14, accuracy: int = 10000) -> DataFrame:
    """Cheap profile for very large inputs: HLL sketch distinct counts and approximate medians.

    One aggregation with bounded memory per task; no shuffle of rows. The sketches keep small
    sets exactly and have about 0.8% standard error at ``lg_config_k`` 14.
    """
    typed, types = _typed(df)
    aggs = []
    for i, t in enumerate(types):
        f = df.schema[t["column_name"]]
        c = C.col(t["column_name"])
        text = C.text_form(c, typed.schema[t["column_name"]].dataType) if C.physical_class(f.dataType) != C.OTHER else c.cast("string")
        aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(C.sketch_key(text), lg_config_k)).alias(f"d{i}"))
        if t["semantic_dtype"] == C.NUMERIC:
            aggs.append(F.percentile_approx(c.cast("double"), 0.5, accuracy).alias(f"m{i}"))
    items = [
        F.struct(
            F.lit(t["column_name"]).alias("column_name"),
            F.col(f"d{i}").cast("bigint").alias("unique_values_count"),
            (F.col(f"m{i}") if t["semantic_dtype"] == C.NUMERIC else F.lit(None).cast("double")).alias("median"),
        )
        for i, t in enumerate(types)
    ]
    return _reshape(typed.agg(*aggs), items)


def extra_metrics(df: DataFrame, registry: dict[str, dict[str, Callable[[Column], Column]]]) -> DataFrame:
    """``(column_name, metric, value)`` for caller-supplied aggregate metrics.

    ``registry`` maps a semantic type (``numeric``, ``string``, ``datetime``, ``boolean``,
    ``other`` or ``any``) to named functions from a coerced column to an aggregate Column,
    for example ``{"numeric": {"p90": lambda c: F.percentile_approx(c, 0.9)}}``. All of them
    run in one aggregation over the coerced table; results are cast to double.
    """
    typed, types = _typed(df)
    aggs, items = [], []
    for i, t in enumerate(types):
        fns = dict(registry.get("any", {}))
        fns.update(registry.get(t["semantic_dtype"], {}))
        for j, (name, fn) in enumerate(fns.items()):
            alias = f"x{i}_{j}"
            aggs.append(fn(C.col(t["column_name"])).cast("double").alias(alias))
            items.append(F.struct(F.lit(t["column_name"]).alias("column_name"), F.lit(name).alias("metric"), F.col(alias).alias("value")))
    if not aggs:
        return df.sparkSession.createDataFrame([], "column_name string, metric string, value double")
    return _reshape(typed.agg(*aggs), items)

