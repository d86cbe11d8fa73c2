"""Declared schemas of the raw source tables.

Reading with a declared schema means a drifted export fails at read time
instead of producing silently wrong columns, and no inference pass is run.
"""

from __future__ import annotations

SCHEMAS: dict[str, str] = {
    "upazilas": "upazila_id BIGINT, upazila_name STRING, district_id BIGINT, district_name STRING, "
                "division_id BIGINT, division_name STRING, population BIGINT, area_sq_km DOUBLE",
    "subjects": "subject_id STRING, subject_name STRING, min_grade INT, max_grade INT, is_core BOOLEAN",
    "schools": "school_id STRING, name STRING, division STRING, district STRING, upazila STRING, "
               "upazila_id BIGINT, type STRING, education_level STRING, is_rural BOOLEAN, "
               "geo_location STRING, contact_info STRING, total_capacity INT, total_teachers INT, "
               "created_at TIMESTAMP_NTZ",
    "students": "student_id STRING, full_name STRING, gender STRING, date_of_birth STRING, division STRING, "
                "district STRING, upazila STRING, socioeconomic_status STRING, disability_status STRING, "
                "guardian_contact STRING, email STRING, school_id STRING, created_at TIMESTAMP_NTZ",
    "teachers": "teacher_id STRING, full_name STRING, gender STRING, date_of_birth DATE, qualification STRING, "
                "subject_specialization STRING, join_date DATE, email STRING, phone_number STRING, "
                "nid_number STRING, present_address STRING, permanent_address STRING, school_id STRING, "
                "is_active BOOLEAN, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ",
    "enrollments": "enrollment_id STRING, student_id STRING, school_id STRING, enrollment_year INT, "
                   "enrollment_date DATE, grade STRING, section STRING, status STRING, dropout_reason STRING, "
                   "transfer_school_id STRING, fee_amount DECIMAL(10,2), scholarship_amount DECIMAL(10,2), "
                   "waiver_percentage DECIMAL(5,2), created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ",
    "attendances": "attendance_id STRING, student_id STRING, school_id STRING, attendance_date DATE, "
                   "is_present BOOLEAN, is_excused BOOLEAN, reason_for_absence STRING, recorded_by STRING, "
                   "recorded_at TIMESTAMP_NTZ, academic_year STRING, term STRING, grade STRING, section STRING, "
                   "subject_id STRING",
    "assessment_results": "assessment_result_id STRING, student_id STRING, teacher_id STRING, school_id STRING, "
                          "assessment_id STRING, assessment_date DATE, academic_year STRING, term STRING, "
                          "subject_id STRING, grade STRING, section STRING, marks_obtained DECIMAL(6,2), "
                          "max_marks INT, recorded_at TIMESTAMP_NTZ, recorded_by STRING, assessment_type STRING, "
                          "assessment_category STRING, is_makeup_exam BOOLEAN, remarks STRING",
    "audit_events": "id BIGINT, event_id STRING, event_type STRING, action STRING, severity STRING, "
                    "user_id BIGINT, session_id STRING, ip_address STRING, user_agent STRING, request_id STRING, "
                    "endpoint STRING, http_method STRING, resource_type STRING, resource_id STRING, "
                    "details STRING, success BOOLEAN, error_message STRING, timestamp TIMESTAMP_NTZ, "
                    "correlation_id STRING, checksum STRING",
    "app_logs": "log_id BIGINT, received_at TIMESTAMP_NTZ, container STRING, pod STRING, line STRING",
    "student_profiles": "student_id STRING, academic_year INT, grade_level INT, division STRING, district STRING, "
                        "gender STRING, institution_type STRING, socioeconomic_status STRING, area_type STRING, "
                        "mother_education STRING, father_education STRING, family_income DOUBLE, "
                        "bangla DOUBLE, english DOUBLE, mathematics DOUBLE, science DOUBLE, "
                        "social_studies DOUBLE, days_present INT, total_school_days INT, "
                        "study_hours_per_day DOUBLE, previous_year_gpa DOUBLE, "
                        "extracurricular_activities INT, home_internet INT, teacher_student_ratio DOUBLE, "
                        "school_infrastructure_score DOUBLE, gpa DOUBLE, dropout_risk INT",
}

# Columns a source must carry before a load may start.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "students": ["student_id", "full_name"],
    "schools": ["school_id", "name", "district"],
    "enrollments": ["enrollment_id", "student_id", "school_id"],
}


def schema_of(table: str) -> str:
    """The declared schema of a raw table as a DDL string (accepted by
    ``DataFrameReader.schema`` and ``DataStreamReader.schema``)."""
    return SCHEMAS[table]
