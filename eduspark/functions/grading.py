"""Scores, grades, performance levels, ages and bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letter grades on the national 80/70/60/50/40/33 percentage scale (33 is the pass mark).
LETTER_SCALE = [(80, "A+"), (70, "A"), (60, "A-"), (50, "B"), (40, "C"), (33, "D")]
LETTER_FAIL = "F"
PASS_MARK = 33

# Performance level by GPA (0-5).
GPA_LEVELS = [(4.0, "Excellent"), (3.5, "Good"), (3.0, "Satisfactory"), (2.0, "Needs Improvement")]
GPA_LEVEL_FLOOR = "Poor"

# Performance level by average percentage.
PERCENT_LEVELS = [(80, "Excellent"), (65, "Good"), (50, "Average"), (33, "Below Average")]
PERCENT_LEVEL_FLOOR = "Poor"

# Band by percentile rank (0-100).
PERCENTILE_BANDS = [(90, "Top 10%"), (75, "Top 25%"), (50, "Above Median"), (25, "Below Median")]
PERCENTILE_BAND_FLOOR = "Bottom 25%"

# Dashboard age groups: lower bound (inclusive) and label.
AGE_GROUPS = [(18, "18+"), (15, "15-17"), (12, "12-14"), (9, "9-11"), (6, "6-8")]
AGE_GROUP_FLOOR = "Under 6"


def step_label(value: Column, steps, floor: str) -> Column:
    """Label of the first (threshold, label) with value >= threshold, else the
    floor label; null value gives null."""
    expr = None
    for threshold, label in steps:
        cond = value >= F.lit(threshold)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(value.isNotNull(), expr.otherwise(F.lit(floor)))


def percentage(marks: Column, max_marks: Column) -> Column:
    """marks / max * 100 as decimal(7,2), rounded half away from zero; null
    when either side is null or max is 0."""
    raw = (marks.cast("decimal(12,4)") * F.lit(100)) / max_marks.cast("decimal(12,4)")
    return F.when(max_marks != 0, F.round(raw, 2).cast("decimal(7,2)"))


def normalized_score(marks: Column, max_marks: Column) -> Column:
    """marks / max as decimal(9,4); null when max is 0 or a side is null."""
    raw = marks.cast("decimal(12,4)") / max_marks.cast("decimal(12,4)")
    return F.when(max_marks != 0, F.round(raw, 4).cast("decimal(9,4)"))


def grade_letter(pct: Column) -> Column:
    return step_label(pct, LETTER_SCALE, LETTER_FAIL)


def is_passed(pct: Column) -> Column:
    return F.when(pct.isNotNull(), pct >= F.lit(PASS_MARK))


def gpa_level(gpa: Column) -> Column:
    return step_label(gpa, GPA_LEVELS, GPA_LEVEL_FLOOR)


def percent_level(pct: Column) -> Column:
    return step_label(pct, PERCENT_LEVELS, PERCENT_LEVEL_FLOOR)


def percentile_band(pct_rank: Column) -> Column:
    return step_label(pct_rank, PERCENTILE_BANDS, PERCENTILE_BAND_FLOOR)


def age_years(birth: Column, as_of: Column) -> Column:
    """Whole years of age on ``as_of`` (a birthday counts on its day)."""
    return F.floor(F.months_between(as_of, birth) / F.lit(12)).cast("int")


def age_group(age: Column) -> Column:
    return step_label(age, AGE_GROUPS, AGE_GROUP_FLOOR)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, null when den is 0 or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))
