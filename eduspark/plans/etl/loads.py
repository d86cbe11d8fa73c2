"""Load jobs for raw student, school and enrollment exports.

Cleaning is a projection of built-in column functions; picking the current
record is a per-id top-1; validation is one pass of declarative rules; the
upsert is a full outer join on the key whose result is written as a new
committed version of the target.

Jobs that write take the folder of their target. Without one they load into a
new folder of the run, as a first load does."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...functions import codes, grading, text
from ...operators.dedupe import latest_per_key
from ...operators.rules import Rule, blank, failed, require_columns, split_by_severity
from ...session import new_work_dir, work_root
from ...sources import sinks
from ...sources.schemas import REQUIRED_COLUMNS
from ...sources.tables import Tables, read_table, table_path

DEFAULT_AS_OF = "2025-01-01"
STUDENT_AGE_RANGE = (3, 25)
ENROLLMENT_FIRST_YEAR = 2000


def _source(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Raw table ``name``. Raises when its files lack a required column, which the
    declared schema alone would fill with nulls."""
    require_columns(spark.read.parquet(table_path(base_dir, name)), REQUIRED_COLUMNS[name])
    return read_table(spark, base_dir, name)


# ------------------------------------------------------------------ students

def current_student_versions(raw: DataFrame) -> DataFrame:
    """Current raw row per cleaned student id (newest created_at; on a tie the
    row whose full_name sorts first)."""
    keyed = raw.withColumn("student_id", text.clean_id(F.col("student_id"))).filter(F.col("student_id").isNotNull())
    return latest_per_key(keyed, ["student_id"], [F.col("created_at").desc(), F.col("full_name").asc_nulls_last()])


def _cleaned_student() -> list:
    return [
        F.col("student_id"),
        text.title_case(F.col("full_name")).alias("full_name"),
        codes.canonical_gender(F.col("gender")).alias("gender"),
        text.parse_date(F.col("date_of_birth")).alias("date_of_birth"),
        F.initcap(F.trim("division")).alias("division"),
        F.initcap(F.trim("district")).alias("district"),
        F.initcap(F.trim("upazila")).alias("upazila"),
        text.normalize_phone(F.col("guardian_contact")).alias("guardian_contact"),
        text.valid_email(F.col("email")).alias("email"),
        F.lit("active").alias("status")]


def clean_students(raw: DataFrame, *kept: str) -> DataFrame:
    """Current cleaned row per student id, with the raw columns ``kept``."""
    require_columns(raw, REQUIRED_COLUMNS["students"])
    return current_student_versions(raw).select(*_cleaned_student(), *kept)


def student_rules(as_of: str = DEFAULT_AS_OF) -> list[Rule]:
    """Student record rules over raw columns: errors block a load, warnings
    are reported."""
    dob = text.parse_date(F.col("date_of_birth"))
    age = grading.age_years(dob, F.lit(as_of).cast("date"))
    gender = codes.canonical_gender(F.col("gender"))
    lo, hi = STUDENT_AGE_RANGE
    return [
        Rule("missing_id", blank(F.col("student_id"))),
        Rule("missing_name", blank(F.col("full_name"))),
        Rule("bad_gender", F.col("gender").isNotNull() & (gender == "Unknown")),
        Rule("bad_age", age.isNotNull() & ~age.between(lo, hi)),
        Rule("bad_phone", F.col("guardian_contact").isNotNull()
             & text.normalize_phone(F.col("guardian_contact")).isNull(), "warning"),
        Rule("bad_email", F.col("email").isNotNull() & text.valid_email(F.col("email")).isNull(), "warning"),
    ]


def student_rule_validation(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rule checks per raw student version: error and warning rule names and
    whether the row is blocked from loading."""
    raw = Tables(spark, base_dir).students
    return split_by_severity(raw, student_rules(as_of)).select(
        "student_id", "created_at", "errors", "warnings", "blocked")


def student_etl_load(spark: SparkSession, base_dir: str, target: str | None = None,
                     as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Load the current cleaned row of every student into the student target and
    return the target. Rows that break a rule are loaded and listed under
    ``findings``; ``load_report`` gives the counts."""
    target = target or new_work_dir(spark, "students")
    raw = _source(spark, base_dir, "students")
    checked = split_by_severity(current_student_versions(raw), student_rules(as_of))
    load_checked(checked.select(*_cleaned_student(), *VERDICT), "student_id", target, as_of, raw.count())
    return sinks.read_snapshot(spark, f"{target}/rows").drop("origin")


# ------------------------------------------------------------------- schools

def clean_schools(raw: DataFrame) -> DataFrame:
    """One cleaned row per school id (newest created_at)."""
    require_columns(raw, REQUIRED_COLUMNS["schools"])
    keyed = raw.withColumn("school_id", text.clean_id(F.col("school_id"))).filter(F.col("school_id").isNotNull())
    cur = latest_per_key(keyed, ["school_id"], [F.col("created_at").desc_nulls_last(), F.col("name").asc_nulls_last()])
    return cur.select(
        "school_id",
        text.title_case(F.col("name")).alias("name"),
        codes.canonical_division(F.col("division")).alias("division"),
        text.title_case(F.col("district")).alias("district"),
        text.title_case(F.col("upazila")).alias("upazila"),
        codes.canonical_school_type(F.col("type")).alias("school_type"),
        codes.canonical_education_level(F.col("education_level")).alias("education_level"),
        text.normalize_phone(F.col("contact_info")).alias("phone"),
        "is_rural")


def school_rules() -> list[Rule]:
    """School rules over cleaned columns."""
    return [
        Rule("bad_division", F.col("division").isNotNull() & ~F.col("division").isin(*codes.CANONICAL_DIVISIONS)),
        Rule("bad_type", F.col("school_type") == "Other", "warning"),
        Rule("bad_level", F.col("education_level") == "Other", "warning"),
    ]


def school_etl_load(spark: SparkSession, base_dir: str, target: str | None = None,
                    run: str = DEFAULT_AS_OF) -> DataFrame:
    """Load the cleaned row of every school into the school target and return
    the target. Divisions, types and levels outside the known lists are listed
    under ``findings``; ``load_report`` gives the counts."""
    target = target or new_work_dir(spark, "schools")
    raw = _source(spark, base_dir, "schools")
    load_checked(split_by_severity(clean_schools(raw), school_rules()), "school_id", target, run, raw.count())
    return sinks.read_snapshot(spark, f"{target}/rows").drop("origin")


# --------------------------------------------------------------- enrollments

def _grade_ok(grade) -> F.Column:
    key = F.upper(F.trim(grade))
    n = F.regexp_extract(grade, r"(\d+)", 1)
    return key.isin("KG", "NURSERY") | ((n != "") & n.cast("int").between(1, 12))


def enrollment_rules(school_ids: DataFrame | None = None, as_of: str = DEFAULT_AS_OF) -> list[Rule]:
    """Enrollment batch rules over raw columns, in reporting order. The school
    rule needs ``_school_known`` from a join to the school ids."""
    year_hi = F.year(F.lit(as_of).cast("date")) + 1
    status = codes.canonical_status(F.col("status"))
    rules = [
        Rule("missing_enrollment_id", blank(F.col("enrollment_id"))),
        Rule("missing_student_id", blank(F.col("student_id"))),
        Rule("missing_school_id", blank(F.col("school_id"))),
        Rule("bad_year", F.col("enrollment_year").isNull()
             | ~F.col("enrollment_year").between(F.lit(ENROLLMENT_FIRST_YEAR), year_hi)),
        Rule("bad_grade", ~F.coalesce(_grade_ok(F.col("grade")), F.lit(False))),
        Rule("bad_status", status.isNull() | ~status.isin(*codes.STATUSES)),
    ]
    if school_ids is not None:
        rules.append(Rule("unknown_school", ~blank(F.col("school_id")) & ~F.col("_school_known")))
    return rules


def _with_school_known(batch: DataFrame, schools: DataFrame) -> DataFrame:
    known = schools.select(F.trim("school_id").alias("_sid")).distinct().withColumn("_school_known", F.lit(True))
    return (batch.withColumn("_sid", F.trim("school_id"))
                 .join(known, "_sid", "left")
                 .withColumn("_school_known", F.coalesce("_school_known", F.lit(False)))
                 .drop("_sid"))


def check_enrollments(batch: DataFrame, schools: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every batch row with ``failed_rules`` and ``is_valid``."""
    rules = enrollment_rules(schools, as_of)
    return (_with_school_known(batch, schools)
            .withColumn("failed_rules", failed(rules))
            .withColumn("is_valid", F.size("failed_rules") == 0)
            .drop("_school_known"))


def enrollment_quarantine(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Load the raw enrollments as one batch and return all its rows, those of
    the target and those in quarantine, with the names of the rules they fail."""
    t = Tables(spark, base_dir)
    work = new_work_dir(spark, "enrollment-batch")
    target, quarantine = f"{work}/target", f"{work}/quarantine"
    load_enrollment_batch(spark, t.enrollments, t.schools, target, quarantine, as_of=as_of)
    loaded = spark.read.parquet(target).withColumn("failed_rules", F.array().cast("array<string>"))
    rows = loaded.unionByName(spark.read.parquet(quarantine))
    return rows.select("enrollment_id", "updated_at", "failed_rules", (F.size("failed_rules") == 0).alias("is_valid"))


def load_enrollment_batch(spark: SparkSession, batch: DataFrame, schools: DataFrame, target: str,
                          quarantine: str, *, run: str = "1", dry_run: bool = False,
                          as_of: str = DEFAULT_AS_OF) -> dict:
    """Write loadable rows to ``target`` and rejected rows with their reasons
    to ``quarantine``; a batch with bad rows does not fail. Both are partitioned
    by ``run``, so a repeated run replaces its own rows. ``dry_run`` only counts."""
    work_root(spark)
    checked = check_enrollments(batch, schools, as_of).checkpoint(eager=True)
    counts = {r["is_valid"]: r["count"] for r in checked.groupBy("is_valid").count().collect()}
    if not dry_run:
        valid, rejected = checked.filter("is_valid"), checked.filter("not is_valid")
        sinks.append_batch(valid.drop("failed_rules", "is_valid"), target, "run", run)
        sinks.append_batch(rejected.drop("is_valid"), quarantine, "run", run)
    return {"valid": counts.get(True, 0), "rejected": counts.get(False, 0), "dry_run": dry_run}


def current_enrollment_versions(raw: DataFrame) -> DataFrame:
    """Current raw row per enrollment id."""
    return latest_per_key(raw.filter(F.col("enrollment_id").isNotNull()), ["enrollment_id"],
                          [F.col("updated_at").desc(), F.col("created_at").desc(), F.col("status").asc_nulls_last()])


def _cleaned_enrollment(as_of: str) -> list:
    year_hi = F.year(F.lit(as_of).cast("date")) + 1
    fee = F.col("fee_amount")
    net = (fee - F.coalesce(F.col("scholarship_amount"), F.lit(0))
           - fee * F.coalesce(F.col("waiver_percentage"), F.lit(0)) / F.lit(100))
    return [
        *map(F.col, ["enrollment_id", "student_id", "school_id", "enrollment_year"]),
        codes.grade_number(F.col("grade")).alias("grade_number"),
        codes.canonical_status(F.col("status")).alias("status"),
        F.coalesce(F.col("enrollment_year").between(F.lit(ENROLLMENT_FIRST_YEAR), year_hi), F.lit(False))
         .alias("year_valid"),
        F.when(fee.isNotNull(), net.cast("decimal(12,2)")).alias("net_fee")]


def clean_enrollments(raw: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Current enrollment per id with canonical status and grade number, a
    year check and the net fee."""
    require_columns(raw, REQUIRED_COLUMNS["enrollments"])
    return current_enrollment_versions(raw).select(*_cleaned_enrollment(as_of))


def enrollment_etl_load(spark: SparkSession, base_dir: str, target: str | None = None,
                        as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Load the current cleaned enrollments that pass all rules into the
    enrollment target; the others go to its ``findings`` with their reasons.
    Returns the target and this run's findings together."""
    target = target or new_work_dir(spark, "enrollments")
    raw = _source(spark, base_dir, "enrollments")
    checked = split_by_severity(current_enrollment_versions(raw), enrollment_rules(as_of=as_of))
    load_checked(checked.select(*_cleaned_enrollment(as_of), *VERDICT), "enrollment_id", target, as_of,
                 raw.count(), quarantine=True)
    loaded = sinks.read_snapshot(spark, f"{target}/rows").drop("origin")
    held = sinks.read_batch(spark, f"{target}/findings", "run", as_of).select(*loaded.columns)
    return loaded.join(held, "enrollment_id", "left_anti").unionByName(held)


# ------------------------------------------------------------------- upserts

def upsert(target: DataFrame, batch: DataFrame, key: str, mode: str = "update") -> DataFrame:
    """Merge ``batch`` into ``target`` on ``key``.

    ``update``: batch rows win; ``ignore``: target rows win; ``error``: any
    key in both raises and nothing is written. Batch rows with a null key are
    rejected. The result has every key once and an ``origin`` column."""
    if mode not in ("update", "ignore", "error"):
        raise ValueError(f"mode must be update, ignore or error, not {mode!r}")
    batch = batch.filter(F.col(key).isNotNull())
    cols = target.columns
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in cols]).withColumn("_t", F.lit(True))
    b = batch.select(*[F.col(c).alias(f"b_{c}") for c in cols]).withColumn("_b", F.lit(True))
    j = t.join(b, F.col(f"t_{key}") == F.col(f"b_{key}"), "full_outer")
    both = F.col("_t").isNotNull() & F.col("_b").isNotNull()
    if mode == "error":
        clash = j.filter(both).limit(1).count()
        if clash:
            raise ValueError(f"upsert mode error: batch keys already in the target ({key})")
    take_batch = F.col("_t").isNull() | (both & F.lit(mode != "ignore"))
    origin = (F.when(F.col("_b").isNull(), "target").when(F.col("_t").isNull(), "batch")
               .otherwise("both_target_kept" if mode == "ignore" else "both_batch_won"))
    return j.select(*[F.when(take_batch, F.col(f"b_{c}")).otherwise(F.col(f"t_{c}")).alias(c) for c in cols],
                    origin.alias("origin"))


def _student_split(spark: SparkSession, base_dir: str, as_of: str):
    raw = Tables(spark, base_dir).students
    order = [F.col("created_at").desc(), F.col("full_name").asc_nulls_last()]
    before = raw.filter(F.col("created_at") < F.lit(as_of).cast("timestamp_ntz"))
    after = raw.filter(F.col("created_at") >= F.lit(as_of).cast("timestamp_ntz"))
    target = latest_per_key(before.filter(F.col("student_id").isNotNull()), ["student_id"], order)
    batch = latest_per_key(after.filter(F.col("student_id").isNotNull()), ["student_id"], order)
    return target, batch


def student_upsert_modes(spark: SparkSession, base_dir: str, mode: str = "update",
                         as_of: str = "2024-01-01") -> DataFrame:
    """Upsert the students changed since ``as_of`` into a stored target of the
    rows created before it; returns the origin of every resulting key."""
    before, batch = _student_split(spark, base_dir, as_of)
    target = new_work_dir(spark, "student-upsert")
    sinks.write_snapshot(before, target)
    upsert_into(spark, target, batch, "student_id", mode)
    return sinks.read_snapshot(spark, target).select("student_id", "created_at", "origin")


def upsert_into(spark: SparkSession, target: str, batch: DataFrame, key: str, mode: str = "update") -> dict:
    """Upsert a batch into the target stored in ``target`` and commit the result
    as a new version (readers see the old or the new target, never a mix). The
    version keeps the ``origin`` of each row. Returns counts of keys."""
    stored = sinks.read_snapshot(spark, target)
    current = spark.createDataFrame([], batch.schema) if stored is None else stored.drop("origin")
    sinks.write_snapshot(upsert(current, batch, key, mode), target)
    counts = {r["origin"]: r["count"]
              for r in sinks.read_snapshot(spark, target).groupBy("origin").count().collect()}
    return {"inserted": counts.get("batch", 0), "updated": counts.get("both_batch_won", 0),
            "kept": counts.get("both_target_kept", 0) + counts.get("target", 0)}


VERDICT = ["errors", "warnings", "blocked"]


def load_checked(checked: DataFrame, key: str, target: str, run: str, processed: int,
                 quarantine: bool = False) -> None:
    """Upsert rows with rule results (see ``split_by_severity``) into
    ``<target>/rows``, list those that break a rule in ``<target>/findings`` and
    the counts in ``<target>/reports``. With ``quarantine``, rows with errors stay
    out of the target. Repeating a run replaces its findings and report."""
    spark = checked.sparkSession
    work_root(spark)
    checked = checked.checkpoint(eager=True)
    sinks.append_batch(checked.filter("blocked or size(warnings) > 0"), f"{target}/findings", "run", run)
    rows = checked.filter("not blocked") if quarantine else checked
    counts = upsert_into(spark, f"{target}/rows", rows.drop(*VERDICT), key)
    report = checked.agg(F.lit(processed).cast("bigint").alias("processed"),
                         F.lit(counts["inserted"]).cast("bigint").alias("inserted"),
                         F.lit(counts["updated"]).cast("bigint").alias("updated"),
                         F.count_if("blocked").alias("failed"))
    sinks.append_batch(report, f"{target}/reports", "run", run)


def load_report(spark: SparkSession, target: str, run: str = DEFAULT_AS_OF) -> DataFrame:
    """Counts of one run of a load: source rows processed, keys inserted and
    updated, and rows that failed a rule."""
    return sinks.read_batch(spark, f"{target}/reports", "run", run)


# -------------------------------------------------------- nightly extraction

def _night(spark: SparkSession, base_dir: str, as_of: str) -> dict[str, DataFrame]:
    """Rows of each source that the night's extract takes."""
    t = Tables(spark, base_dir)
    end = F.lit(as_of).cast("timestamp_ntz")
    return {name: rows.filter((F.col(at) >= end - F.expr(f"INTERVAL {days} DAYS")) & (F.col(at) < end))
            for name, rows, at, days in (("students", t.students, "created_at", 1),
                                         ("assessment_results", t.assessment_results, "recorded_at", 7))}


def nightly_incremental_extract(spark: SparkSession, base_dir: str, as_of: str = "2025-01-01 00:00:00",
                                staging: str | None = None) -> DataFrame:
    """Stage the student versions created in the day before ``as_of`` and the
    assessment results recorded in the seven days before it; returns the staged
    rows as (source, record_id, event_time)."""
    staging = staging or new_work_dir(spark, "staging")
    run_nightly_extract(spark, base_dir, staging, as_of)
    students, results = (sinks.read_batch(spark, f"{staging}/{name}", "as_of", as_of)
                         for name in ("students", "assessment_results"))
    return students.select(F.lit("students").alias("source"), F.col("student_id").alias("record_id"),
                           F.col("created_at").alias("event_time")).unionByName(
        results.select(F.lit("assessment_results").alias("source"),
                       F.col("assessment_result_id").alias("record_id"), F.col("recorded_at").alias("event_time")))


def run_nightly_extract(spark: SparkSession, base_dir: str, staging: str, as_of: str) -> bool:
    """Append the night's rows with all source columns to the staging tables.

    A source that this ``as_of`` has already committed is left as it is, so a
    repeated run adds nothing and a run after a stop goes on with the sources
    still missing. Returns whether anything was written."""
    missing = {name: rows for name, rows in _night(spark, base_dir, as_of).items()
               if not sinks.has_batch(spark, f"{staging}/{name}", "as_of", as_of)}
    for name, rows in missing.items():
        sinks.append_batch(rows, f"{staging}/{name}", "as_of", as_of)
    return bool(missing)


def assessment_grading_transform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percentage, letter grade and pass flag for every staged result row."""
    res = Tables(spark, base_dir).assessment_results
    pct = grading.percentage(F.col("marks_obtained"), F.col("max_marks"))
    return res.select("assessment_result_id", "recorded_at", pct.alias("percentage"),
                      grading.grade_letter(pct).alias("grade_letter"), grading.is_passed(pct).alias("is_passed"))


# ---------------------------------------------------------------------- PII

def pii_pseudonymize(spark: SparkSession, base_dir: str, salt: str = "") -> DataFrame:
    """Teacher rows for export: salted SHA-256 of the national id and e-mail,
    phone digits masked but the last two, addresses dropped. Pass a secret
    ``salt`` in production; the same salt gives the same pseudonyms."""
    t = Tables(spark, base_dir).teachers
    s = F.lit(salt)
    return t.select("teacher_id", "updated_at",
                    F.sha2(F.concat(s, F.col("nid_number")), 256).alias("nid_hash"),
                    F.sha2(F.concat(s, F.col("email")), 256).alias("email_hash"),
                    text.mask_digits(F.col("phone_number"), 2).alias("phone_masked"))
