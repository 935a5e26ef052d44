"""Column expressions: physical classes, text forms, value shapes, rule measures and coercions.

Everything here builds a ``pyspark.sql.Column`` from built-in functions, so it runs inside
whole-stage codegen; nothing is evaluated in Python per row.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.vocabulary import (
    DATETIME_PATTERNS,
    FALSE_TOKENS,
    NUMERIC_PATTERN,
    TIMESTAMP_TEXT_FORMAT,
    TRUE_TOKENS,
)

NUMERIC = "numeric"
STRING = "string"
DATETIME = "datetime"
BOOLEAN = "boolean"
OTHER = "other"

# ASCII characters and, in the same places, what they become in a shape; the others stay.
_CONTROLS = "".join(map(chr, [*range(32), 127]))
_SHAPE_OF_ASCII = (
    string.ascii_lowercase + string.ascii_uppercase + string.digits + ";!?" + " \"#$%&'()*+,<=>[\\]^`{|}~" + _CONTROLS,
    "a" * 26 + "A" * 26 + "9" * 10 + "PPP" + "_" * (24 + len(_CONTROLS)),
)


def quote_name(name: str) -> str:
    """Backtick-quote a column name so names with spaces, dots or backticks resolve."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Reference a top-level column by its exact name, whatever characters it holds."""
    return F.col(quote_name(name))


def physical_class(data_type: T.DataType) -> str:
    """The class a Spark type belongs to before any value is inspected."""
    if isinstance(data_type, T.BooleanType):
        return BOOLEAN
    if isinstance(data_type, T.NumericType):
        return NUMERIC
    if isinstance(data_type, (T.StringType, T.CharType, T.VarcharType)):
        return STRING
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return DATETIME
    return OTHER


def physical_class_of(dtype: str) -> str:
    """The physical class of a lower-case Spark type name such as ``bigint`` or ``timestamp_ntz``."""
    if dtype == "boolean":
        return BOOLEAN
    if dtype in ("tinyint", "smallint", "int", "bigint", "float", "double") or dtype.startswith("decimal"):
        return NUMERIC
    if dtype == "string" or dtype.startswith("char") or dtype.startswith("varchar"):
        return STRING
    if dtype in ("timestamp", "timestamp_ntz", "date"):
        return DATETIME
    return OTHER


def is_floating(data_type: T.DataType) -> bool:
    return isinstance(data_type, (T.FloatType, T.DoubleType))


def clean(c: Column, data_type: T.DataType) -> Column:
    """The value with NaN turned into NULL and -0.0 into 0.0; every other value is unchanged."""
    if is_floating(data_type):
        return F.when(F.isnan(c), F.lit(None).cast(data_type)).otherwise(c + F.lit(0.0).cast(data_type))
    return c


def text_form(c: Column, data_type: T.DataType) -> Column:
    """Spark's cast to string, except timestamps, which keep all six fraction digits. NaN is NULL."""
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return timestamp_text(c)
    return clean(c, data_type).cast("string")


def shape(text: Column) -> Column:
    """Character-class shape of a text, keeping its length.

    a-z become 'a', A-Z 'A', Unicode decimal digits '9', ';!?' 'P'; the separators
    '@ . : / _ -' stay and every other character becomes '_'.
    """
    s = F.translate(text, *_SHAPE_OF_ASCII)
    others = F.regexp_replace(F.regexp_replace(s, r"[\p{Nd}&&[^9]]", "9"), "[^aA9P@.:/_-]", "_")
    return F.when(F.octet_length(text) == F.length(text), s).otherwise(others)  # only texts beyond ASCII need the slower patterns


def measure(c: Column, data_type: T.DataType) -> Column | None:
    """The quantity bound and aggregate rules look at: the number itself, 1/0 for booleans,
    or the length in code points of any other value. None for timestamps, which compare as
    timestamps instead."""
    cls = physical_class(data_type)
    if cls == NUMERIC:
        return clean(c, data_type).cast("double")
    if cls == BOOLEAN:
        return c.cast("int").cast("double")
    if cls == STRING:
        return F.length(c).cast("double")
    if cls == DATETIME:
        return None
    return F.length(c.cast("string")).cast("double")


def trimmed_lower(text: Column) -> Column:
    """Text with white space (spaces, tabs, newlines) stripped from both ends, lower-cased."""
    return F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))


def is_boolean_token(text: Column) -> Column:
    return text.rlike(rf"(?i)^\s*({'|'.join(TRUE_TOKENS + FALSE_TOKENS)})\s*$")


def boolean_value(text: Column) -> Column:
    """true / false for boolean-like text, NULL for NULL and any other text."""
    t = trimmed_lower(text)
    return F.when(t.isin(TRUE_TOKENS), F.lit(True)).when(t.isin(FALSE_TOKENS), F.lit(False))


def is_numeric_text(text: Column) -> Column:
    return text.rlike(NUMERIC_PATTERN)


def numeric_value(text: Column) -> Column:
    """The number written in plain decimal or exponent notation; NULL for any other text."""
    body = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(is_numeric_text(text), body.try_cast("double"))


def datetime_format(text: Column) -> Column:
    """Id (1 to 7) of the first accepted datetime format the whole text matches, else NULL."""
    expr = F.lit(None).cast("int")
    for fmt_id, pattern in reversed(DATETIME_PATTERNS):
        expr = F.when(text.rlike(pattern), F.lit(fmt_id)).otherwise(expr)
    return expr


def _date_at_midnight(iso_date: Column) -> Column:
    return iso_date.try_cast("date").cast("timestamp_ntz")


def datetime_value(text: Column, fmt: Column) -> Column:
    """The text read as a timestamp without time zone in the given format.

    Dates give midnight; fractions are cut to microseconds; an offset (format 6) is converted
    to UTC wall time and 'Z' (format 7) means UTC. Impossible dates and offsets give NULL. The result does
    not depend on the session time zone.
    """
    dmy = F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2))
    local6 = F.regexp_extract(text, r"^(.*\.\d+)[+-]\d{2}:?\d{2}$", 1)
    sign = F.when(F.regexp_extract(text, r"([+-])\d{2}:?\d{2}$", 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_h = F.regexp_extract(text, r"[+-](\d{2}):?\d{2}$", 1).cast("int")
    off_m = F.regexp_extract(text, r"[+-]\d{2}:?(\d{2})$", 1).cast("int")
    offset = F.make_dt_interval(F.lit(0), sign * off_h, sign * off_m, F.lit(0))
    possible = (off_m <= 59) & (off_h * 60 + off_m <= 18 * 60)
    utc6 = F.when(possible, local6.try_cast("timestamp_ntz") - offset)
    local7 = F.regexp_replace(F.regexp_replace(text, "Z$", ""), "T", " ").try_cast("timestamp_ntz")
    return (
        F.when(fmt == 1, _date_at_midnight(text))
        .when(fmt == 2, _date_at_midnight(dmy))
        .when(fmt == 3, _date_at_midnight(F.regexp_replace(text, "/", "-")))
        .when(fmt.isin(4, 5), text.try_cast("timestamp_ntz"))
        .when(fmt == 6, utc6)
        .when(fmt == 7, local7)
    )


def timestamp_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` with six fraction digits.

    The wall-clock time is written as it is: formatting functions would read it in the session's zone
    and move times that the zone skips.
    """
    text = ts.cast("timestamp_ntz").cast("string")
    fraction = F.when(F.contains(text, F.lit(".")), F.substring_index(text, ".", -1)).otherwise("")
    return F.concat(F.substring_index(text, ".", 1), F.lit("."), F.rpad(fraction, 6, "0"))


def epoch_seconds(ts_ntz: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a wall-clock timestamp read as UTC, rounded down."""
    wall = ts_ntz.cast("timestamp_ntz")
    days = F.datediff(wall.cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86_400 + F.hour(wall) * 3_600 + F.minute(wall) * 60 + F.second(wall)


def sketch_key(text: Column) -> Column:
    """A one-to-one, never empty key for distinct-count sketches, which skip empty strings."""
    return F.concat(F.lit("#"), text.cast("string"))
