"""Canonical codes for the vocabularies that arrive in many spellings:
divisions, gender, school type, education level, enrollment status, grade,
assessment type, socioeconomic status and disability."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight divisions: upper-case prefixes that identify each one, and its canonical name.
DIVISION_PREFIXES = [
    (("DHAKA",), "Dhaka"),
    (("CHITTAGONG", "CHATTOGRAM"), "Chattogram"),
    (("RAJSHAHI",), "Rajshahi"),
    (("KHULNA",), "Khulna"),
    (("BARISHAL", "BARISAL"), "Barishal"),
    (("SYLHET",), "Sylhet"),
    (("RANGPUR",), "Rangpur"),
    (("MYMENSINGH",), "Mymensingh"),
]
CANONICAL_DIVISIONS = [name for _, name in DIVISION_PREFIXES]

# Gender codes (trimmed, lower case) and their labels.
GENDER_CODES = {"m": "Male", "male": "Male", "1": "Male",
                "f": "Female", "female": "Female", "2": "Female",
                "o": "Other", "other": "Other", "3": "Other"}
GENDER_LABELS = ["Male", "Female", "Other"]

# School type codes (trimmed, upper case) and their labels.
SCHOOL_TYPE_CODES = {"GOVT": "Government", "GOVERNMENT": "Government", "GOVT.": "Government",
                     "PVT": "Private", "PRIVATE": "Private", "NON-GOVT": "Private",
                     "MADRASA": "Madrasa", "MADRASAH": "Madrasa",
                     "NGO": "NGO",
                     "TECHNICAL": "Technical", "VOCATIONAL": "Technical"}
SCHOOL_TYPES = ["Government", "Private", "Madrasa", "NGO", "Technical", "Other"]

# Education level codes (upper case, '_' read as a space) and their labels.
EDUCATION_LEVEL_CODES = {"PRIMARY": "Primary", "JUNIOR SECONDARY": "Junior Secondary",
                         "SECONDARY": "Secondary", "HIGHER SECONDARY": "Higher Secondary",
                         "HSC": "Higher Secondary"}
EDUCATION_LEVELS = ["Primary", "Junior Secondary", "Secondary", "Higher Secondary", "Other"]

# Enrollment status spellings (trimmed, lower case) and the canonical status.
STATUS_CODES = {"active": "active", "enrolled": "active",
                "completed": "completed", "promoted": "completed",
                "transferred": "transferred", "transfer": "transferred",
                "dropped_out": "dropped_out", "dropout": "dropped_out",
                "dropped": "dropped_out", "dropped out": "dropped_out"}
STATUSES = ["active", "completed", "transferred", "dropped_out"]

# Socioeconomic status labels.
SES_LABELS = ["Low", "Middle", "High"]

# Disability answers that mean "no disability" (trimmed, lower case; blank too).
NO_DISABILITY = ["none", "no", "na", ""]


def _lookup(key: Column, mapping: dict[str, str]) -> Column:
    """Literal map lookup; a handful of entries becomes a CASE in codegen."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.try_element_at(m, key)


def canonical_division(c: Column) -> Column:
    """Canonical division name by prefix of the upper-cased trimmed text;
    other text is returned trimmed; null stays null."""
    up = F.upper(F.trim(c))
    expr = None
    for prefixes, name in DIVISION_PREFIXES:
        cond = None
        for p in prefixes:
            c1 = up.startswith(p)
            cond = c1 if cond is None else (cond | c1)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.trim(c))


def canonical_gender(c: Column) -> Column:
    """Male / Female / Other from the known codes, else Unknown (null too)."""
    return F.coalesce(_lookup(F.lower(F.trim(c)), GENDER_CODES), F.lit("Unknown"))


def canonical_school_type(c: Column) -> Column:
    """Government / Private / Madrasa / NGO / Technical, else Other."""
    return F.coalesce(_lookup(F.upper(F.trim(c)), SCHOOL_TYPE_CODES), F.lit("Other"))


def canonical_education_level(c: Column) -> Column:
    """Primary / Junior Secondary / Secondary / Higher Secondary, else Other."""
    key = F.upper(F.trim(F.regexp_replace(c, "_", " ")))
    key = F.regexp_replace(key, r"\s+", " ")
    return F.coalesce(_lookup(key, EDUCATION_LEVEL_CODES), F.lit("Other"))


def canonical_status(c: Column) -> Column:
    """Canonical enrollment status; unknown text lower-cased and trimmed."""
    key = F.lower(F.trim(c))
    return F.coalesce(_lookup(key, STATUS_CODES), key)


def grade_number(c: Column) -> Column:
    """Grade as a number: the integer in the text, 0 for KG, -1 for Nursery."""
    key = F.upper(F.trim(c))
    digits = F.regexp_extract(c, r"(\d+)", 1)
    return (F.when(key == "KG", F.lit(0))
            .when(key == "NURSERY", F.lit(-1))
            .when(digits != "", digits.cast("int")))


def canonical_assessment_type(c: Column) -> Column:
    """Exam / Assignment / Quiz by keyword (case ignored), else title case."""
    low = F.lower(c)
    return (F.when(low.contains("exam"), F.lit("Exam"))
            .when(low.contains("assignment") | low.contains("homework"), F.lit("Assignment"))
            .when(low.contains("quiz"), F.lit("Quiz"))
            .otherwise(F.initcap(F.trim(c))))


def canonical_ses(c: Column) -> Column:
    """Low / Middle / High (trimmed, case ignored), else null."""
    key = F.initcap(F.trim(c))
    return F.when(key.isin(*SES_LABELS), key)


def is_disabled(c: Column) -> Column:
    """True when a disability is recorded (not null and not none/no/na/blank)."""
    return c.isNotNull() & ~F.lower(F.trim(c)).isin(*NO_DISABILITY)


def is_urban_place(c: Column) -> Column:
    """Urban when the place name mentions sadar, town or city (case ignored)."""
    return F.coalesce(F.lower(c).rlike("sadar|town|city"), F.lit(False))


def income_band(monthly: Column) -> Column:
    """Band of a family's monthly income in taka."""
    return (F.when(monthly < 10_000, "Low Income").when(monthly <= 30_000, "Middle Income")
            .when(monthly > 30_000, "High Income").otherwise("Unknown"))
