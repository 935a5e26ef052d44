"""Semantic type inference and coercion.

A column's semantic type is the first test that all of its non-null values pass: boolean-like
text (any column), numeric text (string columns), one of seven datetime formats (string
columns); otherwise its physical class. The tests are ``bool_and`` aggregates, so inferring
the types of every column of a table is one scan with map-side partial aggregation, and
all tests of one column fold into a single ``bit_and`` aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import columns as C
from tidemark.functions.vocabulary import DATETIME_PATTERNS


BOOLEAN_BIT = 1
NUMERIC_BIT = 2
ALL_BITS = (1 << (2 + len(DATETIME_PATTERNS))) - 1


def format_bit(fmt_id: int) -> int:
    return 1 << (1 + fmt_id)


def type_mask(text: Column, string_tests: bool = True) -> Column:
    """Bit mask of the type tests one text passes; NULL (no value) passes every test.

    ``bit_and`` of the masks over a column says which tests all of its values pass, so a
    column costs one aggregate however many tests there are. Numbers and dates begin with white space, a sign, a
    point or a digit, all of which sort before ':', so most other texts need no pattern.
    """
    boolean = F.when(C.is_boolean_token(text), F.lit(BOOLEAN_BIT)).otherwise(F.lit(0))
    mask = boolean
    if string_tests:
        mask = mask + F.when(C.is_numeric_text(text) | (text == ""), F.lit(NUMERIC_BIT)).otherwise(F.lit(0))
        dates = F.lit(0)
        for i, p in DATETIME_PATTERNS:
            dates = dates + F.when(text.rlike(p), F.lit(format_bit(i))).otherwise(F.lit(0))
        mask = mask + F.when(F.octet_length(text) >= 10, dates).otherwise(F.lit(0))
    word = F.substring(text, 1, 1).isin("t", "T", "f", "F")
    return F.when(text.isNull(), F.lit(ALL_BITS)).when(text < ":", mask).when(word, boolean).otherwise(F.lit(0))


def type_flag_aggregate(text: Column, string_tests: bool = True, name: str = "type_mask") -> Column:
    """One aggregate: the tests every non-null text of a column passes (all, for no values)."""
    return F.coalesce(F.bit_and(type_mask(text, string_tests)), F.lit(ALL_BITS)).alias(name)


def physical_class_expr(dtype: Column) -> Column:
    """Column form of :func:`tidemark.functions.columns.physical_class_of`."""
    return (
        F.when(dtype == "boolean", F.lit(C.BOOLEAN))
        .when(dtype.isin("tinyint", "smallint", "int", "bigint", "float", "double") | dtype.startswith("decimal"), F.lit(C.NUMERIC))
        .when((dtype == "string") | dtype.startswith("char") | dtype.startswith("varchar"), F.lit(C.STRING))
        .when(dtype.isin("timestamp", "timestamp_ntz", "date"), F.lit(C.DATETIME))
        .otherwise(F.lit(C.OTHER))
    )


def semantic_from_flags(physical: Column, mask: Column) -> tuple[Column, Column]:
    """(semantic_dtype, datetime_format) from a column's combined type mask."""

    def passes(bit: int) -> Column:
        return mask.bitwiseAND(F.lit(bit)) != 0

    fmt = F.lit(None).cast("int")
    for i, _ in reversed(DATETIME_PATTERNS):
        fmt = F.when(passes(format_bit(i)), F.lit(i)).otherwise(fmt)
    is_string = physical == C.STRING
    semantic = (
        F.when(passes(BOOLEAN_BIT), F.lit(C.BOOLEAN))
        .when(is_string & passes(NUMERIC_BIT), F.lit(C.NUMERIC))
        .when(is_string & fmt.isNotNull(), F.lit(C.DATETIME))
        .otherwise(physical)
    )
    datetime_format = F.when((semantic == C.DATETIME) & is_string, fmt)
    return semantic, datetime_format


TYPES_DDL = "column_name string, dtype string, physical_class string, semantic_dtype string, datetime_format int, changed boolean"


def semantic_of(physical: str, mask: int) -> tuple[str, int | None]:
    """Python twin of :func:`semantic_from_flags` for one column's collected mask."""
    fmt = next((i for i, _ in DATETIME_PATTERNS if mask & format_bit(i)), None)
    if mask & BOOLEAN_BIT:
        return C.BOOLEAN, None
    if physical == C.STRING and mask & NUMERIC_BIT:
        return C.NUMERIC, None
    if physical == C.STRING and fmt is not None:
        return C.DATETIME, fmt
    return physical, None


def infer_type_rows(df: DataFrame) -> list[dict]:
    """Types of every column as small dicts, from one aggregation over the table.

    The aggregation returns one row of one integer mask per column; the driver turns it into
    types, so only schema-sized metadata leaves the executors.
    """
    fields = df.schema.fields
    aggs = [
        type_flag_aggregate(C.text_form(C.col(f.name), f.dataType), C.physical_class(f.dataType) == C.STRING, f"m{i}")
        for i, f in enumerate(fields)
    ]
    masks = df.agg(*aggs).first()
    rows = []
    for i, f in enumerate(fields):
        physical = C.physical_class(f.dataType)
        semantic, fmt = semantic_of(physical, int(masks[f"m{i}"]))
        rows.append(
            {
                "column_name": f.name,
                "dtype": f.dataType.simpleString(),
                "physical_class": physical,
                "semantic_dtype": semantic,
                "datetime_format": fmt,
                "changed": semantic != physical,
            }
        )
    return rows


def infer_types(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name, dtype, physical_class, semantic_dtype, datetime_format, changed``."""
    rows = infer_type_rows(df)
    return df.sparkSession.createDataFrame([tuple(r.values()) for r in rows], TYPES_DDL)


def coerce_column(c: Column, data_type, semantic: str, fmt: int | None) -> Column:
    """One column converted to its semantic type, row by row; NaN becomes NULL."""
    physical = C.physical_class(data_type)
    if semantic == C.BOOLEAN and physical != C.BOOLEAN:
        return C.boolean_value(c.cast("string"))
    if semantic == C.NUMERIC and physical == C.STRING:
        return C.numeric_value(c)
    if semantic == C.DATETIME and physical == C.STRING:
        return C.datetime_value(c, F.lit(fmt))
    return C.clean(c, data_type)


def coerce_table(df: DataFrame, types: list[dict] | None = None) -> DataFrame:
    """A typed copy of ``df``: every column converted to its inferred semantic type.

    ``types`` is the collected result of :func:`infer_types` (one small row per column); it
    is inferred here when not given.
    """
    if types is None:
        types = infer_type_rows(df)
    by_name = {t["column_name"]: t for t in types}
    out = []
    for f in df.schema.fields:
        t = by_name[f.name]
        out.append(coerce_column(C.col(f.name), f.dataType, t["semantic_dtype"], t["datetime_format"]).alias(f.name))
    return df.select(*out)
