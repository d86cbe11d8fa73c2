"""Dashboard queries: headline metrics, filter options, paged search,
per-student and per-class summaries, school rollups, heatmaps, box plots and
approximate distinct counts and quantiles."""

from .queries import (approx_distinct_students, approx_score_quantiles,
                      division_subject_heatmap, filter_options, performance_key_metrics,
                      school_performance_rollup, student_demographic_summary,
                      student_search)
from .regions import (division_attendance_months, division_score_grid, division_yearly_rollup, monthly_score_trend, regional_resources,
                      school_enrollment_capacity, transfer_flows)
from .school_months import school_month_summary
from .students import (class_school_ranks, nth_latest_results, performance_dashboard_rows, results_with_student_history,
                       student_performance_rollup)
from .text_search import student_text_search

__all__ = ["approx_distinct_students", "approx_score_quantiles", "division_subject_heatmap",
           "filter_options", "performance_key_metrics", "school_performance_rollup",
           "student_demographic_summary", "student_search",
           "division_attendance_months", "division_yearly_rollup", "monthly_score_trend", "regional_resources",
           "school_enrollment_capacity", "transfer_flows", "class_school_ranks", "performance_dashboard_rows",
           "results_with_student_history", "student_performance_rollup", "student_text_search",
           "school_month_summary", "division_score_grid", "nth_latest_results"]
