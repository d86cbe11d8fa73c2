"""Release of student records for research, without direct identifiers."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...functions import codes, grading, text
from ...session import work_root
from ...sources.tables import Tables
from .loads import DEFAULT_AS_OF, current_student_versions

SALT_SETTING = "spark.eduspark.release.salt"
TRAITS = ["division", "gender", "age_group"]
RELEASED = "pseudonym string, division string, gender string, age_group string"
log = logging.getLogger(__name__)


def release_students(students: DataFrame, folder: str, salt: str | None, min_group: int = 10,
                     as_of: str = DEFAULT_AS_OF) -> dict[str, int]:
    """Write the release as CSV with a header to the new folder ``folder``; return
    how many students were released and withheld.

    A student is withheld when fewer than ``min_group`` share the division, gender
    and age group. The pseudonym is a keyed hash: without ``salt`` it can't be
    computed from the student id. An empty salt raises."""
    if not salt:
        raise ValueError("a release needs a secret salt")
    age = grading.age_years(text.parse_date(F.col("date_of_birth")), F.lit(as_of).cast("date"))
    inner = F.sha2(F.concat(F.lit(f"{salt}\n"), "student_id"), 256)
    current = current_student_versions(students).select(
        F.sha2(F.concat(F.lit(f"{salt}\n"), inner), 256).alias("pseudonym"),
        codes.canonical_division(F.col("division")).alias("division"),
        codes.canonical_gender(F.col("gender")).alias("gender"), grading.age_group(age).alias("age_group"))
    groups = current.groupBy(*TRAITS).agg(F.count("*").alias("size"))
    common = groups.where(F.col("size") >= min_group).alias("g")
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"g.{c}")) for c in TRAITS]
    current.alias("s").join(common, same, "left_semi").write.option("header", True).csv(folder)
    counts = groups.agg(F.coalesce(F.sum(F.when(F.col("size") >= min_group, F.col("size"))), F.lit(0)).alias("released"),
                        F.coalesce(F.sum(F.when(F.col("size") < min_group, F.col("size"))), F.lit(0)).alias("withheld"))
    return counts.first().asDict()


def deidentified_student_release(spark: SparkSession, base_dir: str, salt: str | None = None,
                                 min_group: int = 10) -> DataFrame:
    """The rows of a new release, read from its CSV files. The salt comes from
    the argument or the session setting ``spark.eduspark.release.salt``."""
    folder = f"{work_root(spark)}/eduspark/release-{uuid.uuid4().hex[:12]}"
    salt = salt or spark.conf.get(SALT_SETTING, None)
    report = release_students(Tables(spark, base_dir).students, folder, salt, min_group)
    log.warning("%(released)d students released, %(withheld)d withheld", report)
    return spark.read.schema(RELEASED).option("header", True).csv(folder)
