"""Analytics over the yearly student-profile frame (one row per student and
academic year).

Column-wise statistics unpivot the numeric columns into (column, value) rows
so one grouped job serves every column; exact quartiles and ranks come from
the distributed value-position operator instead of a sort of whole groups.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ...functions import grading
from ...functions.distributions import p_value_col
from ...operators.ranks import average_ranks, quantile_columns, value_positions
from ...sources.tables import Tables

SUBJECTS = ["bangla", "english", "mathematics", "science", "social_studies"]
NUMERIC_COLUMNS = [*SUBJECTS, "family_income", "days_present", "study_hours_per_day",
                   "previous_year_gpa", "gpa"]
WEAK_MARK = 50
IQR_FACTOR = 1.5


def _profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).student_profiles


def _attendance_rate():
    return grading.safe_ratio(F.col("days_present"), F.col("total_school_days"))


def _long(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, value) rows of the numeric columns, nulls dropped."""
    return (df.select(*[F.col(c).cast("double").alias(c) for c in columns])
              .unpivot([], columns, "column", "value")
              .filter(F.col("value").isNotNull()))


def profile_performance_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attendance rate (3 decimals) and GPA performance level per row."""
    p = _profiles(spark, base_dir)
    return p.select("student_id", "academic_year", F.round(_attendance_rate(), 3).alias("attendance_rate"),
                    grading.gpa_level(F.col("gpa")).alias("performance_level"))


def institution_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per institution type and year: distinct students, mean GPA, mean
    attendance rate and the count of each GPA performance level."""
    p = _profiles(spark, base_dir).withColumn("_level", grading.gpa_level(F.col("gpa")))
    keys = ["institution_type", "academic_year"]
    base = p.groupBy(*keys).agg(
        F.countDistinct("student_id").alias("total_students"),
        F.avg("gpa").alias("avg_gpa"),
        F.avg(F.when(F.col("total_school_days") > 0, _attendance_rate())).alias("avg_attendance_rate"))
    levels = (p.filter(F.col("_level").isNotNull()).groupBy(*keys, "_level").agg(F.count(F.lit(1)).alias("_n"))
               .groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("_level", "_n"))).alias("level_counts")))
    return base.join(levels, keys, "left").select(*keys, "total_students", "avg_gpa", "avg_attendance_rate",
                                                  "level_counts")


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson r of every pair of numeric columns over rows where both are
    present, with the pair count and a strength label."""
    p = _profiles(spark, base_dir).select(*[F.col(c).cast("double").alias(c) for c in NUMERIC_COLUMNS])
    pairs = list(combinations(NUMERIC_COLUMNS, 2))
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        spread = F.stddev_pop(F.when(both, F.col(a))) * F.stddev_pop(F.when(both, F.col(b)))
        aggs += [F.try_divide(F.covar_pop(a, b), spread).alias(f"r{i}"), F.count_if(both).alias(f"n{i}")]
    wide = p.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                        F.col(f"r{i}").alias("r"), F.col(f"n{i}").alias("n"))
                               for i, (a, b) in enumerate(pairs)]))
    out = wide.select(rows.alias("x")).select("x.col_a", "x.col_b", "x.r", "x.n")
    r = F.when(~F.isnan("r") & (F.col("n") >= 2), F.col("r"))
    out = out.withColumn("r", r)
    return out.withColumn("strength", F.when(F.abs("r") > 0.7, "strong").when(F.abs("r") > 0.3, "moderate")
                          .otherwise("weak"))


def _rank_sums(df: DataFrame, group_col: str) -> tuple[DataFrame, DataFrame]:
    """Per group: n and rank sum of ``gpa`` among all rows (average ranks);
    and the tie term sum(t^3 - t) with the total N."""
    pos = average_ranks(value_positions(df, [], "gpa"))
    per_value = df.groupBy(group_col, "gpa").agg(F.count(F.lit(1)).alias("_k"))
    sums = (per_value.join(pos.select("gpa", "avg_rank"), "gpa")
                     .groupBy(group_col).agg(F.sum("_k").alias("n_g"),
                                             F.sum(F.col("_k") * F.col("avg_rank")).alias("r_g")))
    ties = pos.agg(F.sum(F.pow(F.col("cnt"), 3) - F.col("cnt")).alias("tie"), F.sum("cnt").alias("N"))
    return sums, ties


def group_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tests of GPA differences: pooled two-sample t and Mann-Whitney U for
    Female against Male, one-way ANOVA across divisions and Kruskal-Wallis H
    across socioeconomic groups, each with its p-value. Statistic and p-value are
    null where too few rows or equal values leave nothing to compare."""
    p = _profiles(spark, base_dir).filter(F.col("gpa").isNotNull())

    # Pooled t-test, Female vs Male.
    fm = p.filter(F.col("gender").isin("Female", "Male"))
    g = fm.groupBy().agg(
        *[F.count_if(F.col("gender") == s).alias(f"n_{s}") for s in ("Female", "Male")],
        *[F.avg(F.when(F.col("gender") == s, F.col("gpa"))).alias(f"m_{s}") for s in ("Female", "Male")],
        *[F.var_samp(F.when(F.col("gender") == s, F.col("gpa"))).alias(f"v_{s}") for s in ("Female", "Male")])
    n1, n2 = F.col("n_Female"), F.col("n_Male")
    sp2 = ((n1 - 1) * F.col("v_Female") + (n2 - 1) * F.col("v_Male")) * F.try_divide(F.lit(1.0), n1 + n2 - 2)
    t_stat = F.try_divide(F.col("m_Female") - F.col("m_Male"),
                          F.sqrt(sp2 * (F.try_divide(F.lit(1.0), n1) + F.try_divide(F.lit(1.0), n2))))
    t_row = g.select(F.lit("t").alias("test"), t_stat.alias("statistic"),
                     (n1 + n2 - 2).cast("double").alias("df"), F.lit(None).cast("double").alias("df2"),
                     (n1 + n2).alias("n"), F.lit("t").alias("law"))

    # One-way ANOVA across divisions.
    dv = p.filter(F.col("division").isNotNull())
    per = dv.groupBy("division").agg(F.count(F.lit(1)).alias("n_g"), F.avg("gpa").alias("m_g"),
                                     F.var_samp("gpa").alias("v_g"))
    grand = dv.agg(F.avg("gpa").alias("gm"), F.count(F.lit(1)).alias("N"))
    a = per.crossJoin(grand).agg(
        F.sum(F.col("n_g") * F.pow(F.col("m_g") - F.col("gm"), 2)).alias("ssb"),
        F.sum(F.coalesce((F.col("n_g") - 1) * F.col("v_g"), F.lit(0.0))).alias("ssw"),
        F.count(F.lit(1)).alias("k"), F.first("N").alias("N"))
    f_stat = F.try_divide(F.try_divide("ssb", F.col("k") - 1), F.try_divide("ssw", F.col("N") - F.col("k")))
    anova_row = a.select(F.lit("anova").alias("test"), f_stat.alias("statistic"),
                         (F.col("k") - 1).cast("double").alias("df"),
                         (F.col("N") - F.col("k")).cast("double").alias("df2"), F.col("N").alias("n"),
                         F.lit("f").alias("law"))

    # Mann-Whitney U of the Female group, normal approximation with ties.
    sums, ties = _rank_sums(fm, "gender")
    mw = sums.crossJoin(ties).agg(
        F.first("tie").alias("tie"), F.coalesce(F.first("N"), F.lit(0)).alias("N"),
        F.max(F.when(F.col("gender") == "Female", F.col("n_g"))).alias("n1"),
        F.max(F.when(F.col("gender") == "Male", F.col("n_g"))).alias("n2"),
        F.max(F.when(F.col("gender") == "Female", F.col("r_g"))).alias("r1"))
    u = F.col("r1") - F.col("n1") * (F.col("n1") + 1) / 2.0
    sigma = F.sqrt(F.col("n1") * F.col("n2") / 12.0
                   * ((F.col("N") + 1) - F.try_divide("tie", F.col("N") * (F.col("N") - 1))))
    z = F.try_divide(u - F.col("n1") * F.col("n2") / 2.0, sigma)
    mw_row = mw.select(F.lit("mann_whitney").alias("test"), u.alias("statistic"),
                       F.lit(None).cast("double").alias("df"), z.alias("df2"), F.col("N").alias("n"),
                       F.lit("z").alias("law"))

    # Kruskal-Wallis H across socioeconomic groups, tie corrected.
    ses = p.filter(F.col("socioeconomic_status").isNotNull())
    ksums, kties = _rank_sums(ses, "socioeconomic_status")
    kw = ksums.crossJoin(kties).agg(
        F.first("tie").alias("tie"), F.coalesce(F.first("N"), F.lit(0)).alias("N"),
        F.sum(F.pow(F.col("r_g"), 2) / F.col("n_g")).alias("s"), F.count(F.lit(1)).alias("k"))
    big_n = F.col("N").cast("double")
    h = F.try_divide(F.try_divide(F.lit(12.0), big_n * (big_n + 1)) * F.col("s") - 3 * (big_n + 1),
                     F.lit(1.0) - F.try_divide("tie", F.pow(big_n, 3) - big_n))
    kw_row = kw.select(F.lit("kruskal").alias("test"), h.alias("statistic"),
                       (F.col("k") - 1).cast("double").alias("df"), F.lit(None).cast("double").alias("df2"),
                       F.col("N").alias("n"), F.lit("chi2").alias("law"))

    tests = t_row.unionByName(anova_row).unionByName(mw_row).unionByName(kw_row)
    # For the U test the z score travels in df2 to the p-value step.
    stat_for_p = F.when(F.col("law") == "z", F.col("df2")).otherwise(F.col("statistic"))
    d2 = F.when(F.col("law") == "z", F.lit(0.0)).otherwise(F.col("df2"))
    return tests.select("test", "statistic", "df",
                        F.nanvl(p_value_col(F.col("law"), stat_for_p, F.coalesce("df", F.lit(0.0)),
                                            F.coalesce(d2, F.lit(0.0))), F.lit(None).cast("double")).alias("p_value"),
                        F.col("n").cast("bigint").alias("n"))


def iqr_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per numeric column: exact quartiles and the count and percent of values
    outside 1.5 interquartile ranges; warn above 5 percent."""
    long = _long(_profiles(spark, base_dir), NUMERIC_COLUMNS)
    qs = quantile_columns(long, ["column"], "value", {"q1": 0.25, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    out = (long.join(qs, "column")
               .groupBy("column", "q1", "q3")
               .agg(F.count_if((F.col("value") < F.col("q1") - IQR_FACTOR * iqr)
                               | (F.col("value") > F.col("q3") + IQR_FACTOR * iqr)).alias("outliers"),
                    F.count(F.lit(1)).alias("_n")))
    return (out.withColumn("pct", F.col("outliers") * 100.0 / F.col("_n"))
               .withColumn("warn", F.col("pct") > 5).drop("_n"))


def describe_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles, max and
    coefficient of variation of each numeric column."""
    long = _long(_profiles(spark, base_dir), NUMERIC_COLUMNS)
    basic = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    qs = quantile_columns(long, ["column"], "value", {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    return (basic.join(qs, "column")
                 .select("column", "count", "mean", "std", "min", "p25", "p50", "p75", "max",
                         F.try_divide("std", "mean").alias("cv")))


def _gpa_ranks(p: DataFrame) -> DataFrame:
    rows = p.filter(F.col("gpa").isNotNull())
    pos = average_ranks(value_positions(rows, ["academic_year"], "gpa"))
    return (rows.join(pos.select("academic_year", "gpa", "avg_rank", "n"), ["academic_year", "gpa"])
                .withColumn("pct_rank", F.col("avg_rank") / F.col("n") * 100.0))


def percentile_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """GPA percentile rank of each student-year within its academic year (ties
    averaged) and its performance band."""
    ranked = _gpa_ranks(_profiles(spark, base_dir))
    return ranked.select("student_id", "academic_year", "pct_rank",
                         grading.percentile_band(F.col("pct_rank")).alias("performance_band"))


def early_warning_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Low GPA (< 2.5), low attendance (< 70 %) and low performance (bottom
    quarter of the year by GPA rank) flags, any flag and multiple flags."""
    p = _profiles(spark, base_dir)
    ranked = _gpa_ranks(p).select("student_id", "academic_year", "pct_rank")
    rows = p.join(ranked, ["student_id", "academic_year"], "left")
    flags = rows.select(
        "student_id", "academic_year",
        (F.col("gpa") < 2.5).alias("low_gpa"),
        (_attendance_rate() < 0.7).alias("low_attendance"),
        (F.col("pct_rank") < 25).alias("low_performance"))
    n_true = sum(F.coalesce(F.col(c), F.lit(False)).cast("int")
                 for c in ("low_gpa", "low_attendance", "low_performance"))
    return flags.withColumn("any_flag", n_true >= 1).withColumn("multiple_flags", n_true >= 2)


def subject_weakness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per student-year: number of subjects scored below 50 and the weakest
    subject (lowest score; ties to the earlier subject in the list)."""
    p = _profiles(spark, base_dir)
    weak = sum(F.coalesce((F.col(s) < WEAK_MARK).cast("int"), F.lit(0)) for s in SUBJECTS)
    cands = F.filter(F.array(*[F.struct(F.col(s).alias("score"), F.lit(i).alias("pos"), F.lit(s).alias("name"))
                               for i, s in enumerate(SUBJECTS)]), lambda x: x["score"].isNotNull())
    return p.select("student_id", "academic_year", weak.cast("int").alias("weak_subjects"),
                    F.array_min(cands)["name"].alias("weakest"))


def ses_area_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of socioeconomic status by area type with row percentages."""
    p = _profiles(spark, base_dir).filter(F.col("socioeconomic_status").isNotNull())
    c = p.groupBy("socioeconomic_status", "area_type").agg(F.count(F.lit(1)).alias("count"))
    return c.withColumn("row_pct", F.col("count") * 100.0
                        / F.sum("count").over(Window.partitionBy("socioeconomic_status")))


def risk_score_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Additive rule risk score (GPA, attendance, status, area, mother's
    education) and its band: Low, Moderate, High, Very High."""
    p = _profiles(spark, base_dir)
    rate = _attendance_rate()
    score = (F.when(F.col("gpa") < 2.0, 3).when(F.col("gpa") < 3.0, 1).otherwise(0)
             + F.when(rate < 0.7, 3).when(rate < 0.85, 1).otherwise(0)
             + F.when(F.col("socioeconomic_status") == "Low", 1).otherwise(0)
             + F.when(F.col("area_type") == "Rural", 1).otherwise(0)
             + F.when(F.col("mother_education") == "None", 1).otherwise(0))
    return p.select("student_id", "academic_year", score.cast("int").alias("risk_score")).withColumn(
        "band", F.when(F.col("risk_score") <= 1, "Low").when(F.col("risk_score") <= 3, "Moderate")
        .when(F.col("risk_score") <= 5, "High").otherwise("Very High"))


def split_flag(student_id, test_pct: int = 20, seed: int = 42):
    """True for the held-out share of students: a hash of the id and the seed,
    so a student's rows always fall on the same side, on every run."""
    return F.pmod(F.xxhash64(student_id, F.lit(seed)), F.lit(100)) < test_pct


def profile_train_test_split(spark: SparkSession, base_dir: str, test_pct: int = 20, seed: int = 42) -> DataFrame:
    """Deterministic 80/20 split of profile rows by student: every row with
    its split ('train' or 'test')."""
    p = _profiles(spark, base_dir)
    return p.select("student_id", "academic_year",
                    F.when(split_flag(F.col("student_id"), test_pct, seed), "test").otherwise("train").alias("split"))


def score_trim_outliers(spark: SparkSession, base_dir: str, lower: float = 0.01, upper: float = 0.99) -> DataFrame:
    """Rows whose GPA lies between its exact 1st and 99th percentiles."""
    p = _profiles(spark, base_dir).filter(F.col("gpa").isNotNull())
    bounds = quantile_columns(p, [], "gpa", {"lo": lower, "hi": upper})
    return (p.crossJoin(bounds).filter(F.col("gpa").between(F.col("lo"), F.col("hi")))
             .select("student_id", "academic_year", "gpa"))


def subject_trend_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per subject score and GPA: least-squares slope of the yearly mean on
    the year, r-squared, and the two-sided p-value of the slope."""
    p = _profiles(spark, base_dir)
    metrics = [*SUBJECTS, "gpa"]
    long = (p.select("academic_year", *[F.col(c).cast("double").alias(c) for c in metrics])
             .unpivot(["academic_year"], metrics, "metric", "value").filter(F.col("value").isNotNull()))
    yearly = long.groupBy("metric", "academic_year").agg(F.avg("value").alias("m"))
    x = F.col("academic_year").cast("double")
    fit = yearly.groupBy("metric").agg(F.count(F.lit(1)).alias("years"), F.regr_slope("m", x).alias("slope"),
                                       F.regr_r2("m", x).alias("r2"))
    df = F.col("years") - 2
    t = F.sqrt(F.coalesce(F.try_divide(F.col("r2") * df, F.lit(1.0) - F.col("r2")), F.lit(0.0)))
    pv = (F.when(F.col("years") < 3, F.lit(None).cast("double"))
           .when(F.col("r2") >= 1.0, F.lit(0.0))
           .otherwise(p_value_col("t", t, F.greatest(df, F.lit(1)).cast("double"))))
    return (fit.withColumn("p_value", pv)
               .withColumn("significant", F.col("p_value") < 0.05)
               .select("metric", "years", "slope", "r2", "p_value", "significant"))


def gap_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year: female-minus-male, high-minus-low status and urban-minus-rural
    mean GPA gaps."""
    p = _profiles(spark, base_dir)

    def m(col, val):
        return F.avg(F.when(F.col(col) == val, F.col("gpa")))

    return p.groupBy("academic_year").agg(
        (m("gender", "Female") - m("gender", "Male")).alias("gender_gap"),
        (m("socioeconomic_status", "High") - m("socioeconomic_status", "Low")).alias("ses_gap"),
        (m("area_type", "Urban") - m("area_type", "Rural")).alias("area_gap"))


def period_impact(spark: SparkSession, base_dir: str, start_year: int = 2020, end_year: int = 2021) -> DataFrame:
    """Mean GPA before, during and after a disruption period per
    socioeconomic group, with the impact and the recovery."""
    p = _profiles(spark, base_dir)
    y = F.col("academic_year")
    agg = p.groupBy(F.coalesce("socioeconomic_status", F.lit("Unknown")).alias("socioeconomic_status")).agg(
        F.avg(F.when(y < start_year, F.col("gpa"))).alias("pre"),
        F.avg(F.when(y.between(start_year, end_year), F.col("gpa"))).alias("during"),
        F.avg(F.when(y > end_year, F.col("gpa"))).alias("post"))
    return (agg.withColumn("impact", F.col("during") - F.col("pre"))
               .withColumn("recovery", F.col("post") - F.col("during")))


def regional_disparity_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year: coefficient of variation (population) of division mean GPA."""
    p = _profiles(spark, base_dir)
    means = p.filter(F.col("division").isNotNull()).groupBy("academic_year", "division").agg(F.avg("gpa").alias("m"))
    return means.groupBy("academic_year").agg(
        F.count(F.lit(1)).alias("divisions"),
        (F.stddev_pop("m") / F.avg("m")).alias("disparity"))


