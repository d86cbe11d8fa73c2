"""The monthly summary against a plain computation, load by load, on made-up results."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from eduspark.plans.dashboard import school_month_summary
from eduspark.plans.dashboard.school_months import RESULTS, SUMMARY, apply_loads, load_results
from eduspark.sources.tables import Tables


def made_results(rng, n=250):
    """Results recorded in six months, many of them corrected or moved later on."""
    day = lambda months: dt.date(2023, rng.randint(1, months), rng.randint(1, 28))
    return [{"assessment_result_id": str(rng.randint(0, n // 3)), "school_id": rng.choice(["S", "T", None]),
             "student_id": rng.choice(["a", "b", "c", None]), "assessment_date": rng.choice([day(3), day(3), None]),
             "marks_obtained": rng.choice([Decimal(rng.randint(-2, 60)), None]), "max_marks": rng.choice([50, 60, 0]),
             "recorded_at": dt.datetime.combine(day(6), dt.time(rng.randint(0, 2)))} for _ in range(n)]


def plain(rows):
    order = lambda r: [r["recorded_at"]] + [(r[c] is not None, r[c]) if r[c] is not None else (False,) for c in (
        "marks_obtained", "assessment_date", "school_id", "student_id", "max_marks")]
    half_up = lambda x: x.quantize(Decimal("0.01"), ROUND_HALF_UP)
    before, out = {}, {}
    for load in sorted({r["recorded_at"].replace(day=1).date() for r in rows}):
        current = {}
        for r in sorted((r for r in rows if r["recorded_at"].replace(day=1).date() <= load), key=order):
            current[r["assessment_result_id"]] = r
        groups = {}
        for r in current.values():
            date = r["assessment_date"]
            groups.setdefault((r["school_id"], date and date.replace(day=1)), []).append(r)
        figures = {}
        for key, group in groups.items():
            rated = [half_up(r["marks_obtained"] * 100 / r["max_marks"]) for r in group
                     if r["marks_obtained"] is not None and r["max_marks"]]
            figures[key] = (len({r["student_id"] for r in group} - {None}), len(group),
                            half_up(sum(rated) / Decimal(len(rated))) if rated else None, sum(p >= 33 for p in rated))
        out = {k: (*f, load if before.get(k) != f else out[k][-1]) for k, f in figures.items()}
        before = figures
    return out


def summary(df):
    return {(r.school_id, r.month): tuple(r)[2:] for r in df.collect()}


def test_loads_at_once_and_one_by_one(spark, folder, tmp_path):
    rows = made_results(random.Random(8))
    base = folder(assessment_results=rows)
    want = plain(rows)
    assert summary(school_month_summary(spark, base)) == want
    raw = Tables(spark, base).assessment_results
    for month in ("month(recorded_at) <= 2", "month(recorded_at) = 3", "month(recorded_at) = 3", "month(recorded_at) in (4, 5)",
                  "month(recorded_at) = 2", "month(recorded_at) = 6"):
        load_results(spark, f"{tmp_path}/kept", raw.where(month))
    assert summary(school_month_summary(spark, base, f"{tmp_path}/kept")) == want


def test_no_results(spark, folder):
    assert school_month_summary(spark, folder()).collect() == []


def test_results_without_id_or_time(spark, folder, tmp_path):
    made = lambda name, month, marks: {
        "assessment_result_id": name, "school_id": "S", "student_id": name or "x", "assessment_date": dt.date(2023, 1, 5),
        "marks_obtained": Decimal(marks), "max_marks": 100, "recorded_at": month and dt.datetime(2023, month, 9)}
    base = folder(assessment_results=[made("a", None, 10), made("a", 2, 40), made("a", None, 50), made("b", None, 20), made("b", None, 60),
                                      made(None, 1, 30), made(None, 2, 70), made(None, 2, 80)])
    raw = Tables(spark, base).assessment_results
    for part in ("recorded_at is null or month(recorded_at) = 1", "month(recorded_at) = 2", "recorded_at is null"):
        load_results(spark, f"{tmp_path}/kept", raw.where(part))
    held = spark.read.parquet(f"{tmp_path}/kept/results/v=00000003").select("assessment_result_id", "load", "hundredths")
    assert {tuple(r) for r in held.collect()} == {
        (None, dt.date(2023, 1, 1), 3000), (None, dt.date(2023, 2, 1), 8000), ("a", dt.date(2023, 2, 1), 4000), ("b", None, 6000)}


def test_a_first_load_deals_out_the_results_once(spark, folder):
    nothing = (spark.createDataFrame([], schema).where("false") for schema in (RESULTS, SUMMARY))
    results, _ = apply_loads(Tables(spark, folder()).assessment_results, *nothing)
    plan = results._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
