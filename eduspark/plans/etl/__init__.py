"""Extract-transform-load jobs: student, school and enrollment loads with
validation and quarantine, upserts, the nightly incremental extract and the
assessment grading transform, record validation and PII pseudonymisation."""

from .identities import attendance_enrollment_link, duplicate_registrations
from .loads import (assessment_grading_transform, clean_enrollments, clean_schools, clean_students,
                    enrollment_etl_load, enrollment_quarantine, enrollment_rules, load_enrollment_batch,
                    load_report, nightly_incremental_extract, pii_pseudonymize, run_nightly_extract,
                    school_etl_load, student_etl_load, student_rule_validation, student_rules,
                    student_upsert_modes, upsert_into, upsert)

__all__ = ["assessment_grading_transform", "clean_enrollments", "clean_schools", "clean_students",
           "enrollment_etl_load", "enrollment_quarantine", "enrollment_rules", "load_enrollment_batch",
           "load_report", "nightly_incremental_extract", "pii_pseudonymize", "run_nightly_extract",
           "school_etl_load", "student_etl_load", "student_rule_validation", "student_rules",
           "student_upsert_modes", "upsert_into", "upsert",
           "attendance_enrollment_link", "duplicate_registrations"]
