"""Physical plans: no Python evaluation in the hot paths, and one scan for all scalar rules."""
from tidemark.operators.profile import value_counts


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_frequency_table_plan_is_jvm_only(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/intake_records.parquet")
    plan = _plan(value_counts(df, "intake_records"))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "HashAggregate" in plan


def _scans(plan: str) -> int:
    return plan.count("FileScan")
