"""Column profiling: a semantic type and 32 statistics for every column of a table.

Every statistic is derived from one frequency table, ``counts``: how many rows of each
(table, column) hold each text form (NULL included). Building it is the only pass over the
data: one ``inline`` of (column, text) pairs and one aggregation with map-side combining, so
a value that holds a third of all rows collapses to one row per map task before the shuffle.
Long texts stay where they are read: a digest and the few features that the statistics need take their place.
Types are then inferred from the distinct texts, each text is coerced once, and all metrics
are aggregations of the (small per key) coerced frequency table.

The same code profiles one table, several tables in one job (``profile_tables``), slices of
a table (``group_by``), and a stream whose counts are kept as streaming state.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import columns as C
from tidemark.functions.vocabulary import (
    BASE_METRICS,
    DATETIME_METRICS,
    NUMERIC_METRICS,
    PLACEHOLDERS,
    PROFILE_COLUMNS,
    STRING_METRICS,
)
from tidemark.operators.median import exact_median
from tidemark.operators.types import ALL_BITS, physical_class_expr, semantic_from_flags, type_mask
from tidemark.session import cut_lineage, keep_table

KEY = ["table_name", "column_name"]
COUNTS_SCHEMA = "table_name string, column_name string, dtype string, txt string, n bigint"
LONG = "struct<digest: string, shape: string, length: int, lower: boolean, upper: boolean>"
COUNTED = ["table_name", "column_name", "dtype", "txt", "long"]  # what the rows of a frequency table are counted by

# Texts of more bytes are counted by digest, unless they stand for a number, date or boolean.
LONG_BYTES = 64

# A task counts the values of so many columns at once, which bounds its memory on wide tables.
COLUMNS_AT_ONCE = 6

# Largest number of (table, column) keys whose type table is broadcast to the frequency table.
BROADCAST_KEYS = 200_000


def _is_lower(text: Column) -> Column:
    return text.rlike(r"\p{Ll}") & ~text.rlike(r"[\p{Lu}\p{Lt}]")


def _is_upper(text: Column) -> Column:
    return text.rlike(r"\p{Lu}") & ~text.rlike(r"[\p{Ll}\p{Lt}]")


def digest_long_texts(rows: DataFrame) -> DataFrame:
    """``rows`` with ``long``: long texts in ``txt`` give way to their digest, shape digest, length and letter case."""
    text = F.col("txt")
    features = F.struct(F.md5(text).alias("digest"), F.md5(C.shape(text)).alias("shape"), F.length(text).alias("length"), _is_lower(text).alias("lower"), _is_upper(text).alias("upper"))
    is_long = F.when(F.octet_length(text) > LONG_BYTES, type_mask(text) == 0).otherwise(False)
    rows = rows.withColumn("long", F.when(is_long, features).cast(LONG))
    return rows.withColumn("txt", F.when(F.col("long").isNull(), text))


def value_counts(
    df: DataFrame,
    table_name: str | Column,
    columns: Iterable[str] | None = None,
    aggregate: bool = True,
    whole_texts: bool = True,
) -> DataFrame:
    """``(table_name, column_name, dtype, txt, n)``: rows per text form of every column.

    ``table_name`` is a literal name or an expression naming each row's slice. NaN counts as
    NULL. With ``aggregate=False`` the exploded rows (``n`` = 1) are returned, for callers that
    aggregate them themselves, such as a streaming query. Without ``whole_texts``, which profiles don't need,
    there is also ``long`` (see :func:`digest_long_texts`).
    """
    wanted = set(columns) if columns is not None else None
    fields = [f for f in df.schema.fields if wanted is None or f.name in wanted]
    name_col = (F.lit(table_name) if isinstance(table_name, str) else table_name).cast("string").alias("table_name")
    # Columns are counted by number, as their names and types would take more room than most texts.
    numbered = [F.struct(F.lit(i).alias("_field"), C.text_form(C.col(f.name), f.dataType).alias("txt")) for i, f in enumerate(fields)]
    names, dtypes = (F.array(*[F.lit(v) for v in values]) for values in ([f.name for f in fields], [f.dataType.simpleString() for f in fields]))
    named = [F.get(names, F.col("_field")).alias("column_name"), F.get(dtypes, F.col("_field")).alias("dtype")]

    def count(pairs: list[Column]) -> DataFrame:
        rows = df.select(name_col, F.inline(F.array(*pairs)))
        rows = rows if whole_texts else digest_long_texts(rows)
        counts = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n")) if aggregate else rows.withColumn("n", F.lit(1).cast("bigint"))
        return counts.select("table_name", *named, *[c for c in counts.columns if c not in ("table_name", "_field")])

    if not aggregate:
        return count(numbered)
    counts = count(numbered[:COLUMNS_AT_ONCE])
    for at in range(COLUMNS_AT_ONCE, len(numbered), COLUMNS_AT_ONCE):
        counts = counts.unionByName(count(numbered[at : at + COLUMNS_AT_ONCE]))
    if isinstance(table_name, str):
        # An empty table still gets one row per column.
        skeleton = df.sparkSession.createDataFrame(
            [(table_name, f.name, f.dataType.simpleString(), None, 0) for f in fields], COUNTS_SCHEMA
        )
        counts = counts.unionByName(skeleton, allowMissingColumns=True)
    return counts


def types_from_counts(counts: DataFrame) -> DataFrame:
    """``(table_name, column_name, dtype, physical_class, semantic_dtype, datetime_format)`` per key."""
    is_text = physical_class_expr(F.col("dtype")) == C.STRING
    mask = F.when(is_text, type_mask(F.col("txt"))).otherwise(type_mask(F.col("txt"), string_tests=False))
    mask = F.when(F.col("long").isNull(), mask).otherwise(0)
    flags = counts.groupBy("table_name", "column_name", "dtype").agg(F.coalesce(F.bit_and(mask), F.lit(ALL_BITS)).alias("type_mask"))
    physical = physical_class_expr(F.col("dtype"))
    semantic, fmt = semantic_from_flags(physical, F.col("type_mask"))
    return flags.select(
        "table_name",
        "column_name",
        "dtype",
        physical.alias("physical_class"),
        semantic.alias("semantic_dtype"),
        fmt.alias("datetime_format"),
    )


def coerce_counts(counts: DataFrame, types: DataFrame, small_keys: bool) -> DataFrame:
    """Frequency table of coerced values: ``(key, dtype, semantic_dtype, ctxt, long, cnum, cts, n)``.

    Different raw texts may coerce to one value (' T ' and 't', '007' and '7'), so counts are
    summed again per coerced text.
    """
    t = F.broadcast(types) if small_keys else types
    joined = counts.join(t, ["table_name", "column_name", "dtype"])
    sem, phys, txt = F.col("semantic_dtype"), F.col("physical_class"), F.col("txt")
    from_string = phys == C.STRING
    keys = ["table_name", "column_name", "dtype", "semantic_dtype"]
    # A column that keeps its class keeps its texts, so its counts pass through unchanged.
    same = (sem == phys) & (F.col("dtype") != "date")
    kept = joined.filter(same).select(*keys, txt.alias("ctxt"), "long", "n")
    # One small expression per kind of conversion keeps every generated method compact.
    branches = [
        ((sem == C.BOOLEAN) & (phys != C.BOOLEAN), C.boolean_value(txt).cast("string")),
        ((sem == C.NUMERIC) & from_string, (C.numeric_value(txt) + 0.0).cast("string")),  # so that -0 is 0
        ((sem == C.DATETIME) & from_string, C.timestamp_text(C.datetime_value(txt, F.col("datetime_format")))),
        ((sem == C.DATETIME) & (F.col("dtype") == "date"), C.timestamp_text(txt.try_cast("timestamp_ntz"))),
    ]
    parts = [joined.filter(~same & cond).select(*keys, value.alias("ctxt"), "n") for cond, value in branches]
    coerced = parts[0]
    for part in parts[1:]:
        coerced = coerced.unionAll(part)
    coerced = coerced.groupBy(*keys, "ctxt").agg(F.sum("n").alias("n"))
    summed = kept.unionAll(coerced.select(*keys, "ctxt", F.lit(None).cast(LONG).alias("long"), "n"))
    sem = F.col("semantic_dtype")
    return summed.select(
        "*",
        F.when(sem == C.NUMERIC, F.col("ctxt").try_cast("double")).alias("cnum"),
        F.when(sem == C.DATETIME, F.col("ctxt").try_cast("timestamp_ntz")).alias("cts"),
    )


def _base_metrics(cf: DataFrame) -> DataFrame:
    """The 13 base metrics of every key, shape counts aside."""
    return _key_metrics(cf).select(*KEY, *[name for name, _ in BASE_METRICS if "pattern" not in name])


def _shape_metrics(cf: DataFrame) -> DataFrame:
    shapes = (
        cf.filter((F.col("ctxt").isNotNull() | F.col("long").isNotNull()) & (F.col("n") > 0))
        .groupBy(*KEY, F.coalesce("long.shape", C.shape(F.col("ctxt"))).alias("shape"))
        .agg(F.sum("n").alias("m"))
    )
    return shapes.groupBy(*KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("unique_pattern_count"),
        F.max("m").cast("bigint").alias("top_pattern_counts"),
        F.min("m").cast("bigint").alias("bottom_pattern_counts"),
    )


def _key_metrics(cf: DataFrame) -> DataFrame:
    """All per-key aggregates of the coerced frequency table in one aggregation.

    Base counts apply to every key; numeric, string and datetime parts only see rows of
    their semantic type, so one pass over the table gives every family's first stage.
    """
    n, t, x, sem = F.col("n"), F.col("ctxt"), F.col("cnum"), F.col("semantic_dtype")
    there = t.isNotNull() | F.col("long").isNotNull()
    nn = there & (n > 0)
    is_num = nn & (sem == C.NUMERIC) & x.isNotNull()
    is_str = nn & (sem == C.STRING)
    is_dt = nn & (sem == C.DATETIME) & F.col("cts").isNotNull()
    length = F.coalesce("long.length", F.length(t))
    lower, upper = F.coalesce("long.lower", _is_lower(t)), F.coalesce("long.upper", _is_upper(t))
    agg = cf.groupBy(*KEY).agg(
        F.sum(n).alias("row_count"),
        F.coalesce(F.sum(F.when(there, n)), F.lit(0)).alias("property_count"),
        F.count(F.when(nn, F.lit(1))).alias("unique_values_count"),
        F.max(F.when(nn, n)).alias("top_value_counts"),
        F.min(F.when(nn, n)).alias("bottom_value_counts"),
        F.sum(F.when(nn, n * F.log2(n))).alias("_nlogn"),
        F.sum(F.when(is_num, n)).alias("_n"),
        F.sum(F.when(is_num, n * x)).alias("sum"),
        F.min(F.when(is_num, x)).alias("min"),
        F.max(F.when(is_num, x)).alias("max"),
        F.bool_or(F.when(is_num, x == 0)).alias("_zero"),
        F.sum(F.when(is_num & (x > 0), n * F.log(x))).alias("_ln"),
        F.sum(F.when(is_num & (x > 0), n)).alias("_pos"),
        F.max(F.when(is_num, n)).alias("_top"),
        F.sum(F.when(is_str, n)).alias("_sn"),
        F.sum(F.when(is_str & (t == ""), n)).alias("_empty"),
        F.sum(F.when(is_str, n * length)).alias("_len"),
        F.min(F.when(is_str, length)).alias("string_length_min"),
        F.max(F.when(is_str, length)).alias("string_length_max"),
        F.sum(F.when(is_str & lower, n)).alias("_lower"),
        F.sum(F.when(is_str & upper, n)).alias("_upper"),
        F.sum(F.when(is_str & F.upper(t).isin(PLACEHOLDERS), n)).alias("_trivial"),
        F.min(F.when(is_dt, F.col("cts"))).alias("_lo"),
        F.max(F.when(is_dt, F.col("cts"))).alias("_hi"),
    )
    rows, pc, sn = F.col("row_count"), F.col("property_count"), F.col("_sn")
    return agg.select(
        *KEY,
        rows.cast("bigint").alias("row_count"),
        pc.cast("bigint").alias("property_count"),
        (rows - pc).cast("bigint").alias("absent_property"),
        F.when(rows > 0, pc / rows).alias("value_present"),
        F.when(rows > 0, (rows - pc) / rows).alias("value_absent"),
        F.col("unique_values_count").cast("bigint").alias("unique_values_count"),
        F.col("top_value_counts").cast("bigint").alias("top_value_counts"),
        F.col("bottom_value_counts").cast("bigint").alias("bottom_value_counts"),
        F.when(pc > 0, F.greatest(F.lit(0.0), F.log2(pc) - F.col("_nlogn") / pc)).otherwise(F.lit(0.0)).alias("discrete_entropy"),
        F.when(pc > 0, F.col("unique_values_count") / pc).alias("unique_values"),
        "_n",
        "sum",
        (F.col("sum") / F.col("_n")).alias("mean"),
        "min",
        "max",
        "_top",
        F.when(F.col("_zero"), F.lit(0.0)).when(F.col("_pos") > 0, F.exp(F.col("_ln") / F.col("_pos"))).alias("geometric_mean"),
        F.coalesce(F.col("_empty"), F.lit(0)).cast("bigint").alias("empty_property"),
        (F.col("_len") / sn).alias("average_string_length"),
        F.col("string_length_min").cast("bigint").alias("string_length_min"),
        F.col("string_length_max").cast("bigint").alias("string_length_max"),
        (F.coalesce(F.col("_lower"), F.lit(0)) / sn).alias("lower_case_strings"),
        (F.coalesce(F.col("_upper"), F.lit(0)) / sn).alias("upper_case_strings"),
        (F.coalesce(F.col("_trivial"), F.lit(0)) / sn).alias("trivial_values"),
        C.epoch_seconds(F.col("_lo")).alias("min_timestamp"),
        C.epoch_seconds(F.col("_hi")).alias("max_timestamp"),
    )


def _spread_and_median(cf: DataFrame, km: DataFrame, small_keys: bool) -> DataFrame:
    """``(key, _ss, mode, median)`` of numeric keys: squared deviations from the mean, commonest value, exact median.

    ``km`` comes from :func:`_key_metrics`. The mode is the smallest of the values that are as frequent as the commonest one.
    """
    means = km.filter(F.col("_n") > 0).select(*KEY, "mean", "_top")
    num = cf.filter((F.col("semantic_dtype") == C.NUMERIC) & F.col("cnum").isNotNull() & (F.col("n") > 0))
    m = F.broadcast(means) if small_keys else means
    x, n = F.col("cnum"), F.col("n")
    squares = F.sum(n * (x - F.col("mean")) * (x - F.col("mean"))).alias("_ss")
    spread = num.join(m, KEY).groupBy(*KEY).agg(squares, F.min(F.when(n == F.col("_top"), x)).alias("mode"))
    medians = exact_median(num, KEY, "cnum", "n", small_keys=small_keys)
    return spread.join(medians, KEY)


def _numeric_metrics(cf: DataFrame, small_keys: bool) -> DataFrame:
    """``(key, mean, sum, median, std_dev, mode, min, max, pearson_skewness, geometric_mean, variance)``."""
    km = cut_lineage(_key_metrics(cf))
    out = km.join(_spread_and_median(cf, km, small_keys), KEY)
    return _finish_numeric(out).select(*KEY, *[name for name, _ in NUMERIC_METRICS])


def _finish_numeric(out: DataFrame) -> DataFrame:
    variance = F.when(F.col("min") == F.col("max"), F.lit(0.0)).otherwise(F.col("_ss") / F.col("_n"))
    out = out.withColumn("variance", variance).withColumn("std_dev", F.sqrt("variance"))
    return out.withColumn(
        "pearson_skewness",
        F.when(F.col("std_dev") > 0, F.lit(3.0) * (F.col("mean") - F.col("median")) / F.col("std_dev")),
    )


def profile_from_counts(counts: DataFrame, small_keys: bool | None = None) -> DataFrame:
    """The profiles table from a frequency table made by :func:`value_counts` without whole texts.

    ``counts`` should already be materialised (it is read several times). ``small_keys``
    says whether the per-key tables may be broadcast; when None it is decided by counting keys.
    """
    types = cut_lineage(types_from_counts(counts))
    if small_keys is None:
        small_keys = types.count() <= BROADCAST_KEYS
    cf = keep_table(coerce_counts(counts, types, small_keys))
    sem = F.col("semantic_dtype")
    km = cut_lineage(_key_metrics(cf))
    numeric = _spread_and_median(cf, km, small_keys)
    out = (
        types.select("table_name", "column_name", "dtype", "semantic_dtype")
        .join(km, KEY, "left")
        .join(_shape_metrics(cf), KEY, "left")
        .join(numeric, KEY, "left")
    )
    out = _finish_numeric(out)
    is_num, is_str, is_dt = sem == C.NUMERIC, sem == C.STRING, sem == C.DATETIME
    only = {name: is_num for name, _ in NUMERIC_METRICS}
    only.update({name: is_str for name, _ in STRING_METRICS})
    only.update({name: is_dt for name, _ in DATETIME_METRICS})
    fills = {
        "unique_pattern_count": F.coalesce(F.col("unique_pattern_count"), F.lit(0).cast("bigint")),
        "sum": F.coalesce(F.col("sum"), F.lit(0.0)),
    }
    cols = []
    for name, dtype in PROFILE_COLUMNS:
        value = fills.get(name, F.col(name))
        if name in only:
            value = F.when(only[name], value)
        cols.append(value.cast(dtype).alias(name))
    return cut_lineage(out.select(*cols))  # a row per column, which callers may read several times


def profile(
    df: DataFrame,
    table_name: str = "table",
    group_by: str | None = None,
    prefix: str | None = None,
    extra: dict | None = None,
) -> DataFrame:
    """Profile every column of ``df``: one row per column with its types and 32 statistics.

    With ``group_by``, every distinct value of that column is profiled as a table of its own,
    named ``prefix`` followed by the value, all slices in the same scans. ``extra`` is a
    metric registry (see :func:`tidemark.operators.metrics.extra_metrics`) whose results are
    added as further columns, NULL where a metric does not apply.
    """
    if group_by is None:
        name: str | Column = table_name
    else:
        name = F.concat(F.lit(prefix if prefix is not None else f"{table_name}_"), C.col(group_by).cast("string"))
    counts = keep_table(value_counts(df, name, whole_texts=False))
    profiles = profile_from_counts(counts)
    if extra and group_by is None:
        from tidemark.operators.metrics import extra_metrics

        names = sorted({n for fns in extra.values() for n in fns})
        wide = extra_metrics(df, extra).groupBy("column_name").pivot("metric", names).agg(F.first("value"))
        profiles = profiles.join(wide, "column_name", "left")
    return profiles


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Profile several tables in one job; each table's types come from its own rows."""
    counts = None
    for name, df in tables.items():
        c = value_counts(df, name, whole_texts=False)
        counts = c if counts is None else counts.unionByName(c)
    return profile_from_counts(keep_table(counts))


DRIFT_METRICS = {"value_absent": "absolute", "unique_values": "relative", "mean": "relative", "discrete_entropy": "relative"}


def profile_drift(profiles: DataFrame, order: Column, threshold: float = 0.5, absolute: float = 0.05) -> DataFrame:
    """Change of a few telling statistics of every column from one slice to the next.

    ``profiles`` holds one profile row per (slice, column); ``order`` gives each row's slice
    position. A relative metric drifts when it moves by more than ``threshold`` of its
    previous value, the null share when it moves by more than ``absolute``. The window holds
    one row per slice of one column, so it grows with the number of slices, not of rows.
    """
    from pyspark.sql import Window

    long = profiles.select(
        order.alias("_slice"),
        "column_name",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("current")) for m in DRIFT_METRICS])).alias("m"),
    ).select("_slice", "column_name", "m.metric", "m.current")
    w = Window.partitionBy("column_name", "metric").orderBy("_slice")
    with_prev = long.withColumn("previous", F.lag("current").over(w))
    relative = F.col("metric") != "value_absent"
    change = F.col("current") - F.col("previous")
    drifted = F.when(relative, F.abs(change) > F.lit(threshold) * F.abs(F.col("previous"))).otherwise(F.abs(change) > F.lit(absolute))
    return with_prev.filter(F.col("previous").isNotNull() & F.col("current").isNotNull()).select(
        F.col("_slice").alias("slice"), "column_name", "metric", "previous", "current", change.alias("change"), drifted.alias("drifted")
    )
