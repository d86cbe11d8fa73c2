"""Column profiles of the raw tables, on a few made-up rows."""

import re

from eduspark.plans.quality import table_quality_profile


def test_odd_values_and_repeated_rows(spark, folder):
    log = lambda *values: dict(zip(("log_id", "container", "pod", "line"), values))
    base = folder(
        app_logs=[log(1, "a,b", "c", None), log(1, "a", "b,c", None), log(1, "a", None, "b,c"), log(1, "a", None, "b,c"),
                  log(1, "", None, None), log(1, None, "", None), log(1, None, None, None), log(1, None, None, None)],
        student_profiles=[{"gpa": x} for x in (0.0, -0.0, float("nan"), -float("nan"), 1.5, None)])
    found = {(r.table, r.column): tuple(r)[2:] for r in table_quality_profile(spark, base).collect()}
    assert found["app_logs", "container"] == (8, 3, 37.5, 3, 2, False)
    assert found["app_logs", "log_id"] == (8, 0, 0.0, 1, 2, True)
    assert found["app_logs", "received_at"] == (8, 8, 100.0, 0, 2, False)
    assert found["student_profiles", "gpa"] == (6, 1, 100 / 6, 3, 2, False)
    assert found["students", "email"] == (0, 0, None, 0, 0, True)


def test_repeated_values_are_removed_one_column_at_a_time(spark, folder):
    plan = table_quality_profile(spark, folder())._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"Aggregate\(keys=\[([^\]]*)\]", plan)
    assert keys and max(len(k.split(",")) for k in keys) <= 2
