"""Rule catalogs: which rules can run against a table, and the expressions that check them.

A catalog is a DataFrame with ``rule_id, table_name, column_name, rule_type, rho_num,
rho_text, rho_set, error_tolerance``. Checking turns each rule into Spark expressions, so the
catalog's scalar fields are read on the driver; it holds a handful of fields per rule, not
data. Value sets longer than ``INLINE_SET_LIMIT`` are never collected: they stay in a
DataFrame and are checked with an anti join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import columns as C
from tidemark.functions.vocabulary import AGGREGATE_RULES, AGGREGATE_TOLERANCE, ROW_RULES, SET_RULES, UNIQUE_RULE

# Value sets up to this size are inlined as IN lists; longer ones are joined.
INLINE_SET_LIMIT = 1000

CATALOG_DDL = (
    "rule_id bigint, table_name string, column_name string, rule_type string, rho_num double, "
    "rho_text string, rho_set array<string>, error_tolerance double"
)


@dataclass(frozen=True)
class Rule:
    rule_id: int
    column_name: str
    rule_type: str
    rho_num: float | None
    rho_text: str | None
    rho_set: tuple[str, ...] | None
    set_size: int | None
    error_tolerance: float
    data_type: T.DataType

    @property
    def is_timestamp(self) -> bool:
        return isinstance(self.data_type, (T.TimestampType, T.TimestampNTZType, T.DateType))

    @property
    def inline_set(self) -> bool:
        return self.rule_type in SET_RULES and self.rho_set is not None

    @property
    def kind(self) -> str:
        if self.rule_type in ROW_RULES or self.rule_type in CUSTOM_ROW_RULES:
            return "row"
        if self.rule_type in AGGREGATE_RULES:
            return "aggregate"
        return "unique"


def _num(v) -> float | None:
    if v is None:
        return None
    v = float(v)
    return None if math.isnan(v) else v


def usable_rules(
    df: DataFrame, catalog: DataFrame, table_name: str | None = None, inline_limit: int | None = INLINE_SET_LIMIT
) -> list[Rule]:
    """The rules of ``catalog`` that can be checked on ``df``.

    A rule is usable when its column exists and its parameter is there: ``rho_num`` for
    numeric bounds and aggregates (``rho_text`` for a timestamp bound), ``rho_text`` for
    ``matches_pattern``, a non-empty ``rho_set`` for the set rules. Aggregates on timestamps
    and unknown rule types are not usable. Sets longer than ``inline_limit`` are left out of
    the returned rules (``rho_set`` None) and must be checked against the catalog by a join.
    """
    if table_name is not None:
        catalog = catalog.filter(F.col("table_name") == table_name)
    types = {f.name: f.dataType for f in df.schema.fields}
    meta = catalog.select(
        "rule_id",
        "column_name",
        "rule_type",
        "rho_num",
        "rho_text",
        F.size("rho_set").alias("set_size"),
        (F.col("rho_set") if inline_limit is None else F.when(F.size("rho_set") <= inline_limit, F.col("rho_set"))).alias("rho_set"),
        "error_tolerance",
    ).collect()
    rules = []
    for r in meta:
        if r.column_name not in types:
            continue
        dt = types[r.column_name]
        rho_num = _num(r.rho_num)
        is_ts = isinstance(dt, (T.TimestampType, T.TimestampNTZType, T.DateType))
        t = r.rule_type
        if t in ("min_in_range", "max_in_range"):
            ok = (r.rho_text is not None) if is_ts else (rho_num is not None)
        elif t in AGGREGATE_RULES:
            ok = (not is_ts) and rho_num is not None
        elif t == "matches_pattern":
            ok = r.rho_text is not None
        elif t in SET_RULES:
            ok = r.set_size is not None and r.set_size > 0
        elif t in ("values_are_not_empty", "values_are_empty", UNIQUE_RULE) or t in CUSTOM_ROW_RULES:
            ok = True
        else:
            ok = False
        if not ok:
            continue
        rules.append(
            Rule(
                rule_id=int(r.rule_id),
                column_name=r.column_name,
                rule_type=t,
                rho_num=rho_num,
                rho_text=r.rho_text,
                rho_set=tuple(r.rho_set) if r.rho_set is not None else None,
                set_size=r.set_size if r.set_size is not None and r.set_size >= 0 else None,
                error_tolerance=float(r.error_tolerance),
                data_type=dt,
            )
        )
    return rules


def rules_frame(spark, rules: list[Rule]) -> DataFrame:
    """The usable rules as a small DataFrame of their identifying fields."""
    rows = [(r.rule_id, r.column_name, r.rule_type, r.rho_num, r.error_tolerance) for r in rules]
    return spark.createDataFrame(
        rows, "rule_id bigint, column_name string, rule_type string, rho_num double, error_tolerance double"
    )


def value_of(rule: Rule) -> Column:
    """The checked column with NaN as NULL."""
    return C.clean(C.col(rule.column_name), rule.data_type)


def measure_of(rule: Rule) -> Column:
    """What bounds and aggregates compare: number, 1/0, length, or the timestamp itself."""
    m = C.measure(C.col(rule.column_name), rule.data_type)
    return m if m is not None else C.col(rule.column_name)


def text_of(rule: Rule) -> Column:
    return C.text_form(C.col(rule.column_name), rule.data_type)


# Row-rule types added by callers: rule type -> function from a Rule to its violation predicate.
CUSTOM_ROW_RULES: dict = {}


def register_row_rule(rule_type: str, predicate) -> None:
    """Add a row-level rule type: ``predicate(rule)`` returns a Column true on violating rows.

    Registered types are usable whenever their column exists, and are checked, sampled and
    quarantined like the built-in row rules.
    """
    CUSTOM_ROW_RULES[rule_type] = predicate


def violation(rule: Rule) -> Column:
    """True on a row that breaks a row-level rule; never NULL."""
    t = rule.rule_type
    if t in CUSTOM_ROW_RULES:
        cond = CUSTOM_ROW_RULES[t](rule)
    elif t in ("min_in_range", "max_in_range"):
        if rule.is_timestamp:
            bound = F.lit(rule.rho_text).try_cast(rule.data_type)
        else:
            bound = F.lit(rule.rho_num)
        m = measure_of(rule)
        cond = m < bound if t == "min_in_range" else m > bound
    elif t == "values_are_not_empty":
        cond = value_of(rule).isNull()
    elif t == "values_are_empty":
        cond = value_of(rule).isNotNull()
    elif t in SET_RULES:
        if rule.rho_set is None:
            raise ValueError(f"rule {rule.rule_id}: its value set is checked by a join, not an expression")
        text = text_of(rule)
        allowed = [v for v in rule.rho_set if v is not None]  # a NULL member allows nothing, as in a join
        cond = text.isNotNull() & ~text.isin(allowed)
    elif t == "matches_pattern":
        text = text_of(rule)
        cond = text.isNotNull() & (C.shape(text) != F.lit(rule.rho_text))
    else:
        raise ValueError(f"rule {rule.rule_id} of type {t} is not a row rule")
    return F.coalesce(cond, F.lit(False))


def band_error(actual: Column, rho: Column) -> Column:
    """1.0 when an aggregate lies outside the closed band rho ± 10%, else 0.0 (NULL passes)."""
    lo = F.least(rho * F.lit(1.0 - AGGREGATE_TOLERANCE), rho * F.lit(1.0 + AGGREGATE_TOLERANCE))
    hi = F.greatest(rho * F.lit(1.0 - AGGREGATE_TOLERANCE), rho * F.lit(1.0 + AGGREGATE_TOLERANCE))
    return F.when(actual.isNull(), F.lit(0.0)).when(actual.between(lo, hi), F.lit(0.0)).otherwise(F.lit(1.0))
