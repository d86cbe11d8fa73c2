import datetime as dt

from pyspark.sql import functions as F

from eduspark.functions import codes, grading, text
from eduspark.functions.distributions import p_value


def test_phone_email_dates_and_names(spark):
    # Made-up contact details for the test.
    rows = [("+880 1712-345678", "a.b@x.org", "2010-05-01", "  ahmed   RAHMAN "),
            ("01712345678", "bad mail@x", "01/02/2011", "o'neil"),
            ("880823456789", None, "2012/03/04", None),
            (None, "x@y.c", "unknown", "ঢাকা নাম")]
    df = spark.createDataFrame(rows, "phone string, email string, dob string, name string")
    out = df.select(text.normalize_phone(F.col("phone")).alias("p"), text.valid_email(F.col("email")).alias("e"),
                    text.parse_date(F.col("dob")).alias("d"), text.title_case(F.col("name")).alias("n")).collect()
    assert [r.p for r in out] == ["+8801712345678", "+8801712345678", None, None]
    assert [r.e for r in out] == ["a.b@x.org", None, None, None]
    assert [r.d for r in out] == [dt.date(2010, 5, 1), dt.date(2011, 2, 1), dt.date(2012, 3, 4), None]
    assert [r.n for r in out] == ["Ahmed Rahman", "O'neil", None, "ঢাকা নাম"]


def test_canonical_codes(spark):
    df = spark.createDataFrame([(" dhaka division", "GOVT.", "junior_secondary", "Dropped Out", "Class 10", "F"),
                                ("CHITTAGONG", "pvt", "HSC", "enrolled", "KG", "3"),
                                ("Barisal", None, None, None, "Nursery", None),
                                ("Ctg", "school", "x", "paused", "Grade x", "x")],
                               "d string, t string, l string, s string, g string, sex string")
    out = df.select(codes.canonical_division(F.col("d")).alias("d"), codes.canonical_school_type(F.col("t")).alias("t"),
                    codes.canonical_education_level(F.col("l")).alias("l"), codes.canonical_status(F.col("s")).alias("s"),
                    codes.grade_number(F.col("g")).alias("g"), codes.canonical_gender(F.col("sex")).alias("x")).collect()
    assert [tuple(r) for r in out] == [
        ("Dhaka", "Government", "Junior Secondary", "dropped_out", 10, "Female"),
        ("Chattogram", "Private", "Higher Secondary", "active", 0, "Other"),
        ("Barishal", "Other", "Other", None, -1, "Unknown"),
        ("Ctg", "Other", "Other", "paused", None, "Unknown")]


def test_percentage_and_letters(spark):
    df = spark.createDataFrame([(80.0, 100), (16.5, 50), (32.99, 100), (5.0, 0), (None, 100), (120.0, 100)],
                               "m double, mx int").withColumn("m", F.col("m").cast("decimal(6,2)"))
    pct = grading.percentage(F.col("m"), F.col("mx"))
    out = df.select(pct.alias("p"), grading.grade_letter(pct).alias("g"), grading.is_passed(pct).alias("ok")).collect()
    assert [(None if r.p is None else float(r.p), r.g, r.ok) for r in out] == [
        (80.0, "A+", True), (33.0, "D", True), (32.99, "F", False), (None, None, None), (None, None, None),
        (120.0, "A+", True)]


def test_p_values_match_known_critical_values():
    assert abs(p_value("t", 2.228138852, 10, 0) - 0.05) < 1e-6
    assert abs(p_value("chi2", 5.991464547, 2, 0) - 0.05) < 1e-6
    assert abs(p_value("f", 3.492828476, 2, 20) - 0.05) < 1e-6
    assert abs(p_value("z", 1.959963985, 0, 0) - 0.05) < 1e-6
