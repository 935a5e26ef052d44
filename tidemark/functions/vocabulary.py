"""Fixed vocabularies shared by profiling, rule learning, validation and labeling."""

from __future__ import annotations

# The 13 data-quality rule types, in label order (a rule's index is its label position).
RULE_TYPES = [
    "min_in_range",
    "max_in_range",
    "avg_in_range",
    "sum_in_range",
    "median_in_range",
    "std_dev_in_range",
    "values_are_not_empty",
    "values_are_empty",
    "values_are_unique",
    "values_in_set",
    "top_N_values_in_set",
    "most_frequent_value_in_set",
    "matches_pattern",
]

# Rules checked row by row: error rate = violating rows / all rows.
ROW_RULES = [
    "min_in_range",
    "max_in_range",
    "values_are_not_empty",
    "values_are_empty",
    "values_in_set",
    "top_N_values_in_set",
    "most_frequent_value_in_set",
    "matches_pattern",
]

# Rules checked on one aggregate of the column: pass when it lies within 10% of rho.
AGGREGATE_RULES = ["avg_in_range", "sum_in_range", "median_in_range", "std_dev_in_range"]

# Rules whose parameter is a set of allowed text values.
SET_RULES = ["values_in_set", "top_N_values_in_set", "most_frequent_value_in_set"]

UNIQUE_RULE = "values_are_unique"

# Constant parameters of the rules that need none learned.
CONSTANT_RHO = {"values_are_not_empty": 1.0, "values_are_empty": 0.0, "values_are_unique": 1.0}

# Relative half-width of the band an aggregate must fall in.
AGGREGATE_TOLERANCE = 0.1

# Text tokens read as booleans after trimming and lower-casing.
TRUE_TOKENS = ["true", "t", "1"]
FALSE_TOKENS = ["false", "f", "0"]

# Upper-cased placeholder texts counted by the trivial_values metric.
PLACEHOLDERS = ["NA", "N/A", "NULL"]

# Plain decimal or exponent notation with ASCII digits, accepted as numeric text.
NUMERIC_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# The seven accepted datetime text formats, in the order they are tried (id, whole-text regex).
DATETIME_PATTERNS = [
    (1, r"^\d{4}-\d{2}-\d{2}\z"),
    (2, r"^\d{2}\.\d{2}\.\d{4}\z"),
    (3, r"^\d{4}/\d{2}/\d{2}\z"),
    (4, r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"),
    (5, r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d+\z"),
    (6, r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d+[+-]\d{2}:?\d{2}\z"),
    (7, r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d+Z\z"),
]

# Text layout of timestamps wherever they are turned into text.
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# The 32 profile metrics in registry (feature) order, with their category and Spark type.
BASE_METRICS = [
    ("row_count", "bigint"),
    ("property_count", "bigint"),
    ("absent_property", "bigint"),
    ("value_present", "double"),
    ("value_absent", "double"),
    ("unique_pattern_count", "bigint"),
    ("unique_values_count", "bigint"),
    ("top_value_counts", "bigint"),
    ("bottom_value_counts", "bigint"),
    ("top_pattern_counts", "bigint"),
    ("bottom_pattern_counts", "bigint"),
    ("discrete_entropy", "double"),
    ("unique_values", "double"),
]
NUMERIC_METRICS = [
    ("mean", "double"),
    ("sum", "double"),
    ("median", "double"),
    ("std_dev", "double"),
    ("mode", "double"),
    ("min", "double"),
    ("max", "double"),
    ("pearson_skewness", "double"),
    ("geometric_mean", "double"),
    ("variance", "double"),
]
STRING_METRICS = [
    ("empty_property", "bigint"),
    ("average_string_length", "double"),
    ("string_length_min", "bigint"),
    ("string_length_max", "bigint"),
    ("lower_case_strings", "double"),
    ("upper_case_strings", "double"),
    ("trivial_values", "double"),
]
DATETIME_METRICS = [("min_timestamp", "bigint"), ("max_timestamp", "bigint")]

ALL_METRICS = BASE_METRICS + NUMERIC_METRICS + STRING_METRICS + DATETIME_METRICS
METRIC_NAMES = [name for name, _ in ALL_METRICS]

PROFILE_KEYS = [("table_name", "string"), ("column_name", "string"), ("dtype", "string"), ("semantic_dtype", "string")]
PROFILE_COLUMNS = PROFILE_KEYS + ALL_METRICS
PROFILE_DDL = ", ".join(f"`{n}` {t}" for n, t in PROFILE_COLUMNS)
