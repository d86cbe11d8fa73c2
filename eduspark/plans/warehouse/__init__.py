"""Warehouse layer: geography, school, student and teacher dimensions,
month-partitioned facts and the student-performance and equity marts."""

from .dims import (dim_geography, dim_schools, dim_students_scd2, dim_teachers_scd2,
                   merge_teacher_versions, teacher_dimension_rows)
from .facts import (fact_partition_retention, fct_assessment_results, fct_attendances,
                    fct_enrollments, attendance_fact_rows, assessment_fact_rows,
                    enrollment_fact_rows, load_fact, expire_fact)

__all__ = ["dim_geography", "dim_schools", "dim_students_scd2", "dim_teachers_scd2",
           "merge_teacher_versions", "teacher_dimension_rows", "fact_partition_retention",
           "fct_assessment_results", "fct_attendances", "fct_enrollments",
           "attendance_fact_rows", "assessment_fact_rows", "enrollment_fact_rows",
           "load_fact", "expire_fact"]
