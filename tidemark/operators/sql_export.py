"""Render rules as Spark SQL text that a scheduler or a person can run against the table.

For every usable rule: ``validation_sql`` returns one row with its ``error_rate`` and
``sample_sql`` returns the offending rows (row rules), the repeated values (uniqueness) or
expected against actual value (aggregates). Names are backtick-quoted and every literal is an
escaped string cast to its type, so names with spaces or dots and values with quotes work and
numbers keep every digit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import columns as C
from tidemark.functions.vocabulary import AGGREGATE_TOLERANCE, RULE_TYPES, TIMESTAMP_TEXT_FORMAT
from tidemark.operators.catalog import Rule, usable_rules


def sql_string(value: str) -> str:
    """A Spark SQL string literal holding exactly ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_double(value: float) -> str:
    return f"CAST({sql_string(repr(float(value)))} AS DOUBLE)"


# Stands in the text of a rule whose value set is not on the driver, until Spark puts the values there.
SET_MARK = "\x01"


def _is_floating(rule: Rule) -> bool:
    return C.is_floating(rule.data_type)


def _value(rule: Rule) -> str:
    c = C.quote_name(rule.column_name)
    kind = rule.data_type.simpleString()
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} + CAST(0 AS {kind}) END" if _is_floating(rule) else c


def _text(rule: Rule) -> str:
    c = C.quote_name(rule.column_name)
    if rule.is_timestamp and rule.data_type.typeName() != "date":
        return f"date_format({c}, {sql_string(TIMESTAMP_TEXT_FORMAT)})"
    return f"CAST({_value(rule)} AS STRING)"


def _measure(rule: Rule) -> str:
    cls = C.physical_class(rule.data_type)
    c = C.quote_name(rule.column_name)
    if cls == C.NUMERIC:
        return f"CAST({_value(rule)} AS DOUBLE)"
    if cls == C.BOOLEAN:
        return f"CAST(CAST({c} AS INT) AS DOUBLE)"
    if cls == C.STRING:
        return f"CAST(length({c}) AS DOUBLE)"
    return f"CAST(length(CAST({c} AS STRING)) AS DOUBLE)"


def _shape(text: str) -> str:
    s = f"regexp_replace({text}, '[a-z]', 'a')"
    s = f"regexp_replace({s}, '[A-Z]', 'A')"
    s = f"regexp_replace({s}, {sql_string(chr(92) + 'p{Nd}')}, '9')"
    s = f"regexp_replace({s}, '[;!?]', 'P')"
    return f"regexp_replace({s}, '[^aA9P@.:/_-]', '_')"


def violation_sql(rule: Rule) -> str:
    """A boolean SQL expression, never NULL, true on a row breaking a row rule."""
    t = rule.rule_type
    if t in ("min_in_range", "max_in_range"):
        op = "<" if t == "min_in_range" else ">"
        if rule.is_timestamp:
            cond = f"{C.quote_name(rule.column_name)} {op} try_cast({sql_string(rule.rho_text)} AS {rule.data_type.simpleString()})"
        else:
            cond = f"{_measure(rule)} {op} {sql_double(rule.rho_num)}"
    elif t == "values_are_not_empty":
        cond = f"{_value(rule)} IS NULL"
    elif t == "values_are_empty":
        cond = f"{_value(rule)} IS NOT NULL"
    elif t == "matches_pattern":
        cond = f"{_text(rule)} IS NOT NULL AND {_shape(_text(rule))} <> {sql_string(rule.rho_text)}"
    else:
        values = SET_MARK if rule.rho_set is None else ", ".join(sql_string(v) for v in rule.rho_set if v is not None)
        cond = f"{_text(rule)} IS NOT NULL" + (f" AND NOT ({_text(rule)} IN ({values}))" if values else "")
    return f"coalesce({cond}, false)"


def _band(actual: str, rho: str) -> str:
    lo = f"least({rho} * {1.0 - AGGREGATE_TOLERANCE!r}D, {rho} * {1.0 + AGGREGATE_TOLERANCE!r}D)"
    hi = f"greatest({rho} * {1.0 - AGGREGATE_TOLERANCE!r}D, {rho} * {1.0 + AGGREGATE_TOLERANCE!r}D)"
    return f"CASE WHEN {actual} IS NULL THEN 0.0D WHEN {actual} BETWEEN {lo} AND {hi} THEN 0.0D ELSE 1.0D END"


AGGREGATE_SQL = {"avg_in_range": "avg", "sum_in_range": "sum", "median_in_range": "median", "std_dev_in_range": "stddev_samp"}


def rule_sql(rule: Rule, table: str, order_by: list[str], limit: int = 10, with_id: bool = True) -> tuple[str, str]:
    """(validation_sql, sample_sql) for one usable rule over a view named ``table``."""
    view = C.quote_name(table)
    rid = f"CAST({rule.rule_id} AS BIGINT) AS rule_id, " if with_id else ""
    if rule.kind == "row":
        bad = violation_sql(rule)
        validation = f"SELECT try_divide(CAST(count_if({bad}) AS DOUBLE), CAST(count(1) AS DOUBLE)) AS error_rate FROM {view}"
        keys = ", ".join(C.quote_name(c) for c in order_by)
        sample = f"SELECT {rid}{keys}, {_text(rule)} AS value FROM {view} WHERE {bad} ORDER BY {keys} LIMIT {limit}"
        return validation, sample
    if rule.kind == "aggregate":
        agg = f"SELECT CAST({AGGREGATE_SQL[rule.rule_type]}({_measure(rule)}) AS DOUBLE) AS actual FROM {view}"
        rho = sql_double(rule.rho_num)
        validation = f"SELECT {_band('actual', rho)} AS error_rate FROM ({agg}) a"
        sample = (
            f"SELECT {rid}{sql_string(rule.rule_type)} AS check_type, {rho} AS expected_value, actual AS actual_value FROM ({agg}) a"
        )
        return validation, sample
    text = _text(rule)
    sort = f"CAST({_value(rule)} AS DOUBLE)" if C.physical_class(rule.data_type) == C.NUMERIC else "CAST(NULL AS DOUBLE)"
    values = f"SELECT {text} AS v, {sort} AS s FROM {view} WHERE {text} IS NOT NULL"
    validation = f"SELECT try_divide(CAST(count(v) - count(DISTINCT v) AS DOUBLE), CAST(count(v) AS DOUBLE)) AS error_rate FROM ({values}) t"
    grouped = f"SELECT v, s, count(1) AS c FROM ({values}) t GROUP BY v, s HAVING count(1) > 1"
    ranked = f"SELECT v, c, row_number() OVER (ORDER BY c DESC, s ASC NULLS LAST, v ASC) AS rk FROM ({grouped}) g"
    sample = f"SELECT {rid}CAST(rk AS INT) AS rank, v AS value, CAST(c AS BIGINT) AS value_count FROM ({ranked}) r WHERE rk <= {limit}"
    return validation, sample


def export_rule_sql(spark: SparkSession, rules: list[Rule], table: str, order_by: list[str]) -> DataFrame:
    """``(rule_id, validation_sql, sample_sql)`` for every usable built-in rule.

    Rule types registered with a Column predicate have no SQL text and are left out.
    """
    rows = [(r.rule_id, *rule_sql(r, table, order_by)) for r in rules if r.rule_type in RULE_TYPES]
    return spark.createDataFrame(rows, "rule_id bigint, validation_sql string, sample_sql string")


def add_rule_sql(df: DataFrame, learned: DataFrame, table: str, order_by: list[str]) -> DataFrame:
    """Learned rules with ``violation_condition_sql``, ``validation_sql`` and ``sample_sql``.

    ``df`` is the table they were learned on. For rules about a whole column, the condition is a description.
    Value sets never reach the driver: Spark writes their values into the text.
    """
    number = F.row_number().over(Window.orderBy("column_name", "rule_type")).cast("bigint")  # at most 13 rules a column
    stand_in = F.when(F.col("rho_set").isNotNull(), F.array(F.lit("")))
    catalog = learned.withColumns({"rho_set": stand_in, "rule_id": number, "error_tolerance": F.lit(0.0)})
    texts = []
    for rule in usable_rules(df, catalog, inline_limit=0):
        broken = violation_sql(rule) if rule.kind == "row" else f"{rule.rule_type} looks at all values of {rule.column_name}"
        texts.append((rule.column_name, rule.rule_type, broken, *rule_sql(rule, table, order_by, with_id=False)))
    names = ["violation_condition_sql", "validation_sql", "sample_sql"]
    texts = df.sparkSession.createDataFrame(texts, ", ".join(f"{c} string" for c in ["column_name", "rule_type", *names]))
    escaped = lambda v: F.replace(F.replace(v, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("\\'"))
    values = F.array_join(F.transform("rho_set", lambda v: F.concat(F.lit("'"), escaped(v), F.lit("'"))), ", ")
    filled = {c: F.when(F.col("rho_set").isNull(), F.col(c)).otherwise(F.replace(F.col(c), F.lit(SET_MARK), values)) for c in names}
    return learned.join(texts, ["column_name", "rule_type"]).select(*learned.columns, *[e.alias(c) for c, e in filled.items()])
