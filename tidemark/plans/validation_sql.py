"""Oracle SQL (DuckDB dialect) stating what the validation and metric jobs return.

The landed table is unpivoted into cells ``(rid, column_name, kind, txt, m, ts)``: the text
form, the measure (number or length) and, for timestamps, the value. Rules join the cells of
their column, so one statement checks every rule of the catalog. Tests run these statements
over the same Parquet tables and compare them with the Spark jobs.
"""

from __future__ import annotations

# Columns of the landed table and their kind: n numeric, s string, t timestamp, o nested.
INTAKE_COLUMNS = [
    ("record_id", "n"),
    ("feed_name", "s"),
    ("account_ref", "s"),
    ("batch_id", "n"),
    ("loaded_at", "t"),
    ("event_time", "t"),
    ("amount", "n"),
    ("amount_text", "s"),
    ("quantity", "n"),
    ("is_active", "s"),
    ("opt_in", "n"),
    ("event_date", "s"),
    ("email", "s"),
    ("country_code", "s"),
    ("status", "s"),
    ("note", "s"),
    ("tags", "a"),
    ("device", "r"),
]

# Field names of the struct columns, in order (their text form lists the fields' values).
STRUCT_FIELDS = {"device": ["os", "app_version"]}


def _cell(name: str, kind: str) -> str:
    c = f'"{name}"'
    if kind == "n":
        v = f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"
        txt = f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS VARCHAR) END"
        return f"SELECT rid, '{name}' AS column_name, 'n' AS kind, {txt} AS txt, {v} AS m, NULL::TIMESTAMP AS ts FROM base"
    if kind == "s":
        return f"SELECT rid, '{name}' AS column_name, 's' AS kind, {c} AS txt, CAST(length({c}) AS DOUBLE) AS m, NULL::TIMESTAMP AS ts FROM base"
    if kind == "t":
        return (
            f"SELECT rid, '{name}' AS column_name, 't' AS kind, strftime({c}, '%Y-%m-%d %H:%M:%S.%f') AS txt, "
            f"NULL::DOUBLE AS m, CAST({c} AS TIMESTAMP) AS ts FROM base"
        )
    if kind == "a":
        txt = f"CASE WHEN {c} IS NULL THEN NULL ELSE '[' || array_to_string(list_transform({c}, lambda x: coalesce(x, 'null')), ', ') || ']' END"
    else:
        fields = " || ', ' || ".join(f"coalesce(CAST({c}.{f} AS VARCHAR), 'null')" for f in STRUCT_FIELDS[name])
        txt = f"CASE WHEN {c} IS NULL THEN NULL ELSE '{{' || {fields} || '}}' END"
    return f"SELECT rid, '{name}' AS column_name, 'o' AS kind, {txt} AS txt, NULL::DOUBLE AS m, NULL::TIMESTAMP AS ts FROM base"


_CELLS = "\n  UNION ALL ".join(_cell(n, k) for n, k in INTAKE_COLUMNS)

_SHAPE = (
    "regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(c.txt, '[a-z]', 'a', 'g'), "
    "'[A-Z]', 'A', 'g'), '\\p{Nd}', '9', 'g'), '[;!?]', 'P', 'g'), '[^aA9P@.:/_-]', '_', 'g')"
)

PREFIX = f"""
WITH base AS (SELECT row_number() OVER () AS rid, * FROM intake_records),
cells AS (
  {_CELLS}
),
total AS (SELECT count(*) AS n_rows FROM intake_records),
kinds AS (SELECT DISTINCT column_name, kind FROM cells),
rules AS (
  SELECT r.*, k.kind,
         CASE WHEN isnan(r.rho_num) THEN NULL ELSE r.rho_num END AS rho
  FROM rule_specs r JOIN kinds k ON r.column_name = k.column_name
  WHERE r.table_name = 'intake_records'
),
usable AS (
  SELECT * FROM rules WHERE
    (rule_type IN ('min_in_range', 'max_in_range') AND ((kind = 't' AND rho_text IS NOT NULL) OR (kind <> 't' AND rho IS NOT NULL)))
    OR (rule_type IN ('avg_in_range', 'sum_in_range', 'median_in_range', 'std_dev_in_range') AND kind <> 't' AND rho IS NOT NULL)
    OR (rule_type = 'matches_pattern' AND rho_text IS NOT NULL)
    OR (rule_type IN ('values_in_set', 'top_N_values_in_set', 'most_frequent_value_in_set') AND rho_set IS NOT NULL AND len(rho_set) > 0)
    OR rule_type IN ('values_are_not_empty', 'values_are_empty', 'values_are_unique')
),
row_checks AS (
  SELECT u.rule_id,
    CAST(count_if(CASE u.rule_type
      WHEN 'min_in_range' THEN CASE WHEN u.kind = 't' THEN c.ts < CAST(u.rho_text AS TIMESTAMP) ELSE c.m < u.rho END
      WHEN 'max_in_range' THEN CASE WHEN u.kind = 't' THEN c.ts > CAST(u.rho_text AS TIMESTAMP) ELSE c.m > u.rho END
      WHEN 'values_are_not_empty' THEN c.txt IS NULL
      WHEN 'values_are_empty' THEN c.txt IS NOT NULL
      WHEN 'matches_pattern' THEN c.txt IS NOT NULL AND {_SHAPE} <> u.rho_text
      ELSE c.txt IS NOT NULL AND NOT list_contains(u.rho_set, c.txt)
    END) AS BIGINT) AS violations,
    count(*) AS n
  FROM usable u JOIN cells c ON c.column_name = u.column_name
  WHERE u.rule_type IN ('min_in_range', 'max_in_range', 'values_are_not_empty', 'values_are_empty',
                        'values_in_set', 'top_N_values_in_set', 'most_frequent_value_in_set', 'matches_pattern')
  GROUP BY u.rule_id
),
agg_checks AS (
  SELECT u.rule_id, u.rho,
    CAST(CASE u.rule_type
      WHEN 'avg_in_range' THEN avg(c.m)
      WHEN 'sum_in_range' THEN sum(c.m)
      WHEN 'median_in_range' THEN median(c.m)
      ELSE stddev_samp(c.m) END AS DOUBLE) AS actual
  FROM usable u JOIN cells c ON c.column_name = u.column_name
  WHERE u.rule_type IN ('avg_in_range', 'sum_in_range', 'median_in_range', 'std_dev_in_range')
  GROUP BY u.rule_id, u.rule_type, u.rho
),
unique_checks AS (
  SELECT u.rule_id, CAST(count(c.txt) AS BIGINT) AS non_null, CAST(count(DISTINCT c.txt) AS BIGINT) AS "distinct"
  FROM usable u JOIN cells c ON c.column_name = u.column_name
  WHERE u.rule_type = 'values_are_unique'
  GROUP BY u.rule_id
)
"""

CHECK_ROWS_SQL = PREFIX + """
SELECT rule_id, violations, CAST(violations AS DOUBLE) / NULLIF(n, 0) AS error_rate FROM row_checks
"""

_BAND = """CASE WHEN actual IS NULL THEN 0.0
     WHEN actual BETWEEN least(rho * 0.9, rho * 1.1) AND greatest(rho * 0.9, rho * 1.1) THEN 0.0
     ELSE 1.0 END"""

CHECK_AGGREGATE_SQL = PREFIX + f"""
SELECT rule_id, actual, {_BAND} AS error_rate FROM agg_checks
"""

CHECK_UNIQUE_SQL = PREFIX + """
SELECT rule_id, non_null, "distinct", CAST(non_null - "distinct" AS DOUBLE) / NULLIF(non_null, 0) AS error_rate FROM unique_checks
"""

VALIDATE_RULES_SQL = PREFIX + f"""
, results AS (
  SELECT rule_id, CAST(violations AS DOUBLE) / NULLIF(n, 0) AS error_rate FROM row_checks
  UNION ALL SELECT rule_id, {_BAND} FROM agg_checks
  UNION ALL SELECT rule_id, CAST(non_null - "distinct" AS DOUBLE) / NULLIF(non_null, 0) FROM unique_checks
)
SELECT u.rule_id, u.column_name, u.rule_type, r.error_rate,
       coalesce(r.error_rate, 0) <= u.error_tolerance AS passed
FROM usable u JOIN results r ON u.rule_id = r.rule_id
"""

# Per-column completeness; only opt_in changes class (0/1 to boolean) and no value turns NULL.
COMPLETENESS_SQL = f"""
WITH base AS (SELECT row_number() OVER () AS rid, * FROM intake_records),
cells AS (
  {_CELLS}
)
SELECT column_name,
       CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(txt) AS BIGINT) AS property_count,
       CAST(count(*) - count(txt) AS BIGINT) AS absent_property,
       CAST(count(txt) AS DOUBLE) / count(*) AS value_present,
       CAST(count(*) - count(txt) AS DOUBLE) / count(*) AS value_absent
FROM cells GROUP BY column_name
"""

# Moments of the numeric columns (opt_in infers as boolean and has none).
NUMERIC_MOMENTS_SQL = f"""
WITH base AS (SELECT row_number() OVER () AS rid, * FROM intake_records),
cells AS (
  {_CELLS}
)
SELECT column_name, avg(m) AS mean, coalesce(sum(m), 0.0) AS sum, stddev_pop(m) AS std_dev,
       var_pop(m) AS variance, min(m) AS min, max(m) AS max
FROM cells WHERE kind = 'n' AND column_name <> 'opt_in' GROUP BY column_name
"""

DISTINCT_VALUES_SQL = f"""
WITH base AS (SELECT row_number() OVER () AS rid, * FROM intake_records),
cells AS (
  {_CELLS}
),
freq AS (SELECT column_name, txt, count(*) AS n FROM cells WHERE txt IS NOT NULL GROUP BY column_name, txt),
cols AS (SELECT DISTINCT column_name FROM cells)
SELECT c.column_name,
       CAST(coalesce(count(f.txt), 0) AS BIGINT) AS unique_values_count,
       CAST(max(f.n) AS BIGINT) AS top_value_counts,
       CAST(min(f.n) AS BIGINT) AS bottom_value_counts,
       CAST(count(f.txt) AS DOUBLE) / NULLIF(sum(f.n), 0) AS unique_values
FROM cols c LEFT JOIN freq f ON c.column_name = f.column_name
GROUP BY c.column_name
"""

LEARN_BOUNDS_SQL = f"""
WITH base AS (SELECT row_number() OVER () AS rid, * FROM intake_records),
cells AS (
  {_CELLS}
),
b AS (
  SELECT column_name, kind, min(m) AS lo, max(m) AS hi, min(ts) AS tlo, max(ts) AS thi
  FROM cells WHERE kind <> 'o' AND txt IS NOT NULL GROUP BY column_name, kind
)
SELECT column_name, 'min_in_range' AS rule_type, CASE WHEN kind = 't' THEN NULL ELSE lo END AS rho_num,
       CASE WHEN kind = 't' THEN strftime(tlo, '%Y-%m-%d %H:%M:%S.%f') END AS rho_text FROM b
UNION ALL
SELECT column_name, 'max_in_range', CASE WHEN kind = 't' THEN NULL ELSE hi END,
       CASE WHEN kind = 't' THEN strftime(thi, '%Y-%m-%d %H:%M:%S.%f') END FROM b
"""


_FREQ = f"""
WITH base AS (SELECT row_number() OVER () AS rid, * FROM intake_records),
cells AS (
  {_CELLS}
),
freq AS (
  SELECT column_name, kind, txt, CASE WHEN kind = 'n' THEN max(m) END AS num, count(*) AS n
  FROM cells WHERE txt IS NOT NULL AND kind <> 'o' GROUP BY column_name, kind, txt
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, num ASC NULLS LAST, txt ASC) AS rk FROM freq
)
"""

LEARN_VALUE_SET_SQL = _FREQ + "SELECT column_name, txt AS value FROM freq"

LEARN_TOP_VALUES_SQL = _FREQ + "SELECT column_name, CAST(rk AS INTEGER) AS rank, txt AS value, CAST(n AS BIGINT) AS value_count FROM ranked WHERE rk <= 5"

LEARN_COMMONEST_VALUE_SQL = _FREQ + "SELECT column_name, txt AS value, CAST(n AS BIGINT) AS value_count FROM ranked WHERE rk = 1"

_SHAPE_OF_TXT = _SHAPE.replace("c.txt", "txt")

VALUE_SHAPES_SQL = f"""
WITH base AS (SELECT row_number() OVER () AS rid, * FROM intake_records),
cells AS (
  {_CELLS}
)
SELECT column_name, {_SHAPE_OF_TXT} AS shape, CAST(count(*) AS BIGINT) AS value_count
FROM cells WHERE txt IS NOT NULL GROUP BY column_name, shape
"""

LEARN_SHAPE_RULE_SQL = f"""
WITH shapes AS ({VALUE_SHAPES_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY value_count DESC, shape ASC) AS rk FROM shapes)
SELECT column_name, shape, value_count FROM ranked WHERE rk = 1 AND column_name NOT IN ('tags', 'device')
"""


# Spark type names and inferred semantic types of the landed table's columns in this data set.
INTAKE_TYPES = {
    "record_id": ("bigint", "numeric"),
    "feed_name": ("string", "string"),
    "account_ref": ("string", "string"),
    "batch_id": ("int", "numeric"),
    "loaded_at": ("timestamp_ntz", "datetime"),
    "event_time": ("timestamp_ntz", "datetime"),
    "amount": ("double", "numeric"),
    "amount_text": ("string", "string"),
    "quantity": ("bigint", "numeric"),
    "is_active": ("string", "string"),
    "opt_in": ("int", "boolean"),
    "event_date": ("string", "string"),
    "email": ("string", "string"),
    "country_code": ("string", "string"),
    "status": ("string", "string"),
    "note": ("string", "string"),
    "tags": ("array<string>", "other"),
    "device": ("struct<os:string,app_version:string>", "other"),
}

_TYPES_VALUES = ", ".join(f"('{c}', '{d}', '{s}')" for c, (d, s) in INTAKE_TYPES.items())
_PROFILE_CELLS = _CELLS.replace(
    "SELECT rid, 'opt_in' AS column_name, 'n' AS kind, CASE WHEN isnan(CAST(\"opt_in\" AS DOUBLE)) THEN NULL ELSE CAST(\"opt_in\" AS VARCHAR) END AS txt",
    "SELECT rid, 'opt_in' AS column_name, 'b' AS kind, CASE WHEN \"opt_in\" = 1 THEN 'true' WHEN \"opt_in\" = 0 THEN 'false' END AS txt",
)

PROFILE_TABLE_SQL = f"""
WITH base AS (SELECT row_number() OVER () AS rid, * FROM intake_records),
cells AS (
  {_PROFILE_CELLS}
),
types(column_name, dtype, semantic_dtype) AS (VALUES {_TYPES_VALUES}),
freq AS (
  SELECT column_name, kind, txt, max(m) AS m, max(ts) AS ts, count(*) AS n
  FROM cells WHERE txt IS NOT NULL GROUP BY column_name, kind, txt
),
counts AS (SELECT column_name, count(*) AS row_count, count(txt) AS pc FROM cells GROUP BY column_name),
dist AS (
  SELECT column_name, count(*) AS uv, max(n) AS top, min(n) AS bottom, sum(n * log2(n)) AS nlogn
  FROM freq GROUP BY column_name
),
shapes AS (
  SELECT column_name, count(*) AS upc, max(s) AS tp, min(s) AS bp FROM (
    SELECT column_name, {_SHAPE_OF_TXT} AS shape, sum(n) AS s FROM freq GROUP BY column_name, shape
  ) GROUP BY column_name
),
num AS (
  SELECT column_name, avg(m) AS mean, sum(m) AS sum, median(m) AS median, stddev_pop(m) AS std_dev,
         var_pop(m) AS variance, min(m) AS min, max(m) AS max,
         CASE WHEN bool_or(m = 0) THEN 0.0 ELSE exp(avg(ln(m)) FILTER (WHERE m > 0)) END AS geometric_mean
  FROM cells WHERE kind = 'n' AND m IS NOT NULL GROUP BY column_name
),
modes AS (SELECT column_name, first(m ORDER BY n DESC, m ASC) AS mode FROM freq WHERE kind = 'n' GROUP BY column_name),
str AS (
  SELECT column_name, count_if(txt = '') AS empty_property, avg(length(txt)) AS average_string_length,
         min(length(txt)) AS string_length_min, max(length(txt)) AS string_length_max,
         avg(CASE WHEN regexp_matches(txt, '\\p{{Ll}}') AND NOT regexp_matches(txt, '[\\p{{Lu}}\\p{{Lt}}]') THEN 1.0 ELSE 0.0 END) AS lower_case_strings,
         avg(CASE WHEN regexp_matches(txt, '\\p{{Lu}}') AND NOT regexp_matches(txt, '[\\p{{Ll}}\\p{{Lt}}]') THEN 1.0 ELSE 0.0 END) AS upper_case_strings,
         avg(CASE WHEN upper(txt) IN ('NA', 'N/A', 'NULL') THEN 1.0 ELSE 0.0 END) AS trivial_values
  FROM cells WHERE kind = 's' AND txt IS NOT NULL GROUP BY column_name
),
dt AS (
  SELECT column_name, CAST(floor(epoch_us(min(ts)) / 1000000.0) AS BIGINT) AS min_timestamp,
         CAST(floor(epoch_us(max(ts)) / 1000000.0) AS BIGINT) AS max_timestamp
  FROM cells WHERE kind = 't' AND ts IS NOT NULL GROUP BY column_name
)
SELECT 'intake_records' AS table_name, t.column_name, t.dtype, t.semantic_dtype,
  CAST(c.row_count AS BIGINT) AS row_count, CAST(c.pc AS BIGINT) AS property_count,
  CAST(c.row_count - c.pc AS BIGINT) AS absent_property,
  CAST(c.pc AS DOUBLE) / c.row_count AS value_present, CAST(c.row_count - c.pc AS DOUBLE) / c.row_count AS value_absent,
  CAST(coalesce(s.upc, 0) AS BIGINT) AS unique_pattern_count, CAST(coalesce(d.uv, 0) AS BIGINT) AS unique_values_count,
  CAST(d.top AS BIGINT) AS top_value_counts, CAST(d.bottom AS BIGINT) AS bottom_value_counts,
  CAST(s.tp AS BIGINT) AS top_pattern_counts, CAST(s.bp AS BIGINT) AS bottom_pattern_counts,
  CASE WHEN c.pc > 0 THEN greatest(0.0, log2(c.pc) - d.nlogn / c.pc) ELSE 0.0 END AS discrete_entropy,
  CAST(d.uv AS DOUBLE) / NULLIF(c.pc, 0) AS unique_values,
  n.mean, CASE WHEN t.semantic_dtype = 'numeric' THEN coalesce(n.sum, 0.0) END AS sum, n.median, n.std_dev, mo.mode, n.min, n.max,
  CASE WHEN n.std_dev > 0 THEN 3 * (n.mean - n.median) / n.std_dev END AS pearson_skewness,
  n.geometric_mean, n.variance,
  CAST(st.empty_property AS BIGINT) AS empty_property, st.average_string_length,
  CAST(st.string_length_min AS BIGINT) AS string_length_min, CAST(st.string_length_max AS BIGINT) AS string_length_max,
  st.lower_case_strings, st.upper_case_strings, st.trivial_values,
  dt.min_timestamp, dt.max_timestamp
FROM types t
JOIN counts c ON c.column_name = t.column_name
LEFT JOIN dist d ON d.column_name = t.column_name
LEFT JOIN shapes s ON s.column_name = t.column_name
LEFT JOIN num n ON n.column_name = t.column_name
LEFT JOIN modes mo ON mo.column_name = t.column_name
LEFT JOIN str st ON st.column_name = t.column_name
LEFT JOIN dt ON dt.column_name = t.column_name
"""
