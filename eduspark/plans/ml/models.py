"""Model training and scoring as Spark ML pipelines.

Features are imputed with training means, categorical columns one-hot
encoded (first level dropped) and numbers standardised, all fitted on the
training split only. The split is a hash of the student id, so a student's
rows stay on one side and reruns give the same split."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (Imputer, OneHotEncoder, QuantileDiscretizer, StandardScaler, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ...session import new_work_dir
from ...sources.tables import Tables
from ..profiles import SUBJECTS, split_flag

NUMERIC = [*SUBJECTS, "attendance_rate", "study_hours_per_day", "previous_year_gpa", "family_income",
           "home_internet", "extracurricular_activities", "teacher_student_ratio", "school_infrastructure_score"]
CATEGORICAL = ["gender", "socioeconomic_status", "area_type", "institution_type"]
SEED = 42
#: Rows among which shuffled values are exchanged, on average.
PARTNERS = 10_000


def profile_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles with the columns that the models' feature stages read."""
    p = Tables(spark, base_dir).student_profiles
    rate = F.when(F.col("total_school_days") > 0, F.col("days_present") / F.col("total_school_days"))
    p = p.withColumn("attendance_rate", rate)
    for c in NUMERIC + ["gpa"]:
        p = p.withColumn(c, F.col(c).cast("double"))
    for c in CATEGORICAL:
        p = p.withColumn(c, F.coalesce(F.col(c), F.lit("Unknown")))
    return p.withColumn("is_test", split_flag(F.col("student_id"), 20, SEED))


def feature_stages(numeric: list[str], quartiles: tuple[str, ...] = ()) -> list:
    """Impute (training means), index and one-hot encode, assemble, scale. Columns in
    ``quartiles`` also enter as their quarter of the training rows."""
    imputed = [f"{c}_imp" for c in numeric]
    idx = [f"{c}_idx" for c in CATEGORICAL]
    ohe = [f"{c}_ohe" for c in CATEGORICAL]
    return [*([Imputer(inputCols=numeric, outputCols=imputed, strategy="mean")] if numeric else []),
            StringIndexer(inputCols=CATEGORICAL, outputCols=idx, handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=idx, outputCols=ohe, dropLast=True),
            *(QuantileDiscretizer(inputCol=f"{c}_imp", outputCol=f"{c}_quartile", numBuckets=4, relativeError=0.001)
              for c in quartiles),
            VectorAssembler(inputCols=imputed + ohe + [f"{c}_quartile" for c in quartiles], outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)]


REGRESSORS = {
    "linear": lambda: LinearRegression(labelCol="gpa", regParam=0.0),
    "ridge": lambda: LinearRegression(labelCol="gpa", regParam=0.1, elasticNetParam=0.0),
    "lasso": lambda: LinearRegression(labelCol="gpa", regParam=0.01, elasticNetParam=1.0),
    "random_forest": lambda: RandomForestRegressor(labelCol="gpa", numTrees=50, maxDepth=8, seed=SEED),
    "gradient_boosting": lambda: GBTRegressor(labelCol="gpa", maxIter=50, maxDepth=4, seed=SEED),
}
CLASSIFIERS = {
    "logistic": lambda: LogisticRegression(labelCol="dropout_risk", maxIter=100),
    "random_forest": lambda: RandomForestClassifier(labelCol="dropout_risk", numTrees=50, maxDepth=8, seed=SEED),
    "gradient_boosting": lambda: GBTClassifier(labelCol="dropout_risk", maxIter=50, maxDepth=4, seed=SEED),
}


def _fit(train: DataFrame, numeric: list[str], model) -> PipelineModel:
    return Pipeline(stages=[*feature_stages(numeric), model]).fit(train)


def _prepared(df: DataFrame, numeric: list[str]) -> tuple[PipelineModel, DataFrame]:
    """Feature stages fitted on the training rows, and ``df`` with its feature
    vectors, in memory."""
    stages = Pipeline(stages=feature_stages(numeric)).fit(df.filter(~F.col("is_test")))
    return stages, stages.transform(df).select("gpa", "dropout_risk", "is_test", "features").persist()


def gpa_regression(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Held-out RMSE, MAE and R2 of five GPA regressors. Each fitted model is saved
    below ``target`` under its name, as a ``PipelineModel`` with its imputer, encoder
    and scaler, which scores raw profile rows."""
    target = target or new_work_dir(spark, "gpa-models")
    stages, df = _prepared(profile_features(spark, base_dir).filter(F.col("gpa").isNotNull()), NUMERIC)
    train, test = df.filter(~F.col("is_test")), df.filter(F.col("is_test"))
    error = F.col("prediction") - F.col("gpa")
    rows = []
    for name, make in REGRESSORS.items():
        model = make().fit(train)
        PipelineModel([*stages.stages, model]).write().overwrite().save(f"{target}/{name}")
        scores = model.transform(test).agg(
            F.sqrt(F.avg(error * error)), F.avg(F.abs(error)),
            1 - F.try_divide(F.avg(error * error), F.var_pop("gpa"))).first()
        rows.append((name, *scores))
    df.unpersist()
    return spark.createDataFrame(rows, "model string, rmse double, mae double, r2 double")


def dropout_predictions(spark: SparkSession, base_dir: str):
    """Name, held-out AUC and held-out rows with their ``probability`` for each of
    the dropout classifiers (GPA is a feature here)."""
    _, df = _prepared(profile_features(spark, base_dir).withColumn("dropout_risk", F.col("dropout_risk").cast("double")),
                      [*NUMERIC, "gpa"])
    train, test = df.filter(~F.col("is_test")), df.filter(F.col("is_test"))
    # One bin for each distinct score, as in the curve's own counts.
    evaluator = BinaryClassificationEvaluator(labelCol="dropout_risk", rawPredictionCol="probability", numBins=0)
    for name, make in CLASSIFIERS.items():
        found = make().fit(train).transform(test)
        yield name, float(evaluator.evaluate(found)), found.select(
            "dropout_risk", vector_to_array("probability")[1].alias("probability"))
    df.unpersist()


def dropout_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out AUC and confusion counts at threshold 0.5 of three dropout
    classifiers."""
    y, yhat = F.col("dropout_risk") == 1, F.col("probability") >= 0.5
    rows = [(name, auc, *found.agg(F.count_if(y & yhat), F.count_if(~y & yhat),
                                   F.count_if(~y & ~yhat), F.count_if(y & ~yhat)).first())
            for name, auc, found in dropout_predictions(spark, base_dir)]
    return spark.createDataFrame(rows, "model string, auc double, tp long, fp long, tn long, fn long")


def _risk_models(spark: SparkSession, base_dir: str):
    df = profile_features(spark, base_dir).withColumn("dropout_risk", F.col("dropout_risk").cast("double"))
    train = df.filter(~F.col("is_test"))
    gpa_model = _fit(train.filter(F.col("gpa").isNotNull()), NUMERIC, REGRESSORS["ridge"]())
    risk_model = _fit(train, [*NUMERIC, "gpa"], CLASSIFIERS["logistic"]())
    return df, gpa_model, risk_model


def batch_risk_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted GPA (0-5), dropout probability and risk level (Low < 0.1,
    Medium < 0.3, High) for every profile row."""
    df, gpa_model, risk_model = _risk_models(spark, base_dir)
    gpa = F.least(F.lit(5.0), F.greatest(F.lit(0.0), "prediction")).alias("predicted_gpa")
    scored = gpa_model.transform(df).select(*df.columns, gpa)
    out = risk_model.transform(scored).select("student_id", "academic_year", "predicted_gpa",
                                              vector_to_array("probability")[1].alias("dropout_probability"))
    return out.withColumn("risk_level", F.when(F.col("dropout_probability") < 0.1, "Low")
                          .when(F.col("dropout_probability") < 0.3, "Medium").otherwise("High"))


def save_models(spark: SparkSession, base_dir: str, target: str) -> dict:
    """Fit the scoring models on the training split and save them (each
    pipeline carries its imputer and scaler)."""
    _, gpa_model, risk_model = _risk_models(spark, base_dir)
    gpa_model.write().overwrite().save(f"{target}/gpa_model")
    risk_model.write().overwrite().save(f"{target}/dropout_model")
    return {"gpa_model": f"{target}/gpa_model", "dropout_model": f"{target}/dropout_model"}


def _partnered(rows: DataFrame, repeats: int) -> DataFrame:
    """Every row ``repeats`` times, each time with the features of another row as
    ``partner``; in one repeat each row is a partner once. Partners are neighbours
    in a random order within random groups, whose number follows the row count."""
    groups = rows.count() // PARTNERS + 1
    drawn = F.xxhash64("student_id", "academic_year", "repeat", F.lit(SEED))
    dealt = (rows.select("student_id", "academic_year", "gpa", F.struct(*NUMERIC, *CATEGORICAL).alias("own"))
             .withColumn("repeat", F.explode(F.sequence(F.lit(1), F.lit(repeats))))
             .withColumn("group", F.pmod(drawn, F.lit(groups))).withColumn("place", F.xxhash64(drawn)))
    order = Window.partitionBy("repeat", "group").orderBy("place", "student_id", "academic_year")
    return dealt.select("repeat", "gpa", "own", F.coalesce(
        F.lead("own").over(order), F.first("own").over(order)).alias("partner"))


def permutation_importance(spark: SparkSession, base_dir: str, repeats: int = 10) -> DataFrame:
    """Mean and deviation over ``repeats`` of the held-out RMSE increase when
    one feature is shuffled, for the linear GPA model. All features and repeats
    are scored in one job."""
    df = profile_features(spark, base_dir).filter(F.col("gpa").isNotNull())
    test = df.filter(F.col("is_test"))
    model = _fit(df.filter(~F.col("is_test")), NUMERIC, REGRESSORS["linear"]())
    rmse = F.sqrt(F.avg((F.col("prediction") - F.col("gpa")) ** 2))
    base = model.transform(test).agg(rmse).first()[0]
    features = NUMERIC + CATEGORICAL
    swapped = F.array(*(F.struct(F.lit(f).alias("feature"), *(
        F.col(f"partner.{c}" if c == f else f"own.{c}").alias(c) for c in features)) for f in features))
    cases = _partnered(test, repeats).select("repeat", "gpa", F.inline(swapped))
    increase = model.transform(cases).groupBy("feature", "repeat").agg((rmse - F.lit(base)).alias("increase"))
    return increase.groupBy("feature").agg(F.avg("increase").alias("importance_mean"),
                                           F.stddev_samp("increase").alias("importance_std"))


SEGMENT_LABELS = ["High Achievers", "Above Average", "Below Average", "Struggling"]


def student_segments(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """K-means segments of student-years on standardised GPA, attendance and
    subject scores, labelled by mean GPA rank."""
    cols = ["gpa", "attendance_rate", *SUBJECTS]
    df = profile_features(spark, base_dir).dropna(subset=cols)
    pipe = Pipeline(stages=[VectorAssembler(inputCols=cols, outputCol="raw"),
                            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
                            KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="segment")])
    seg = pipe.fit(df).transform(df)
    prof = seg.groupBy("segment").agg(F.count(F.lit(1)).alias("size"), F.avg("gpa").alias("mean_gpa"),
                                      F.avg("attendance_rate").alias("mean_attendance"))
    # At most k rows: a small window is safe.
    ranked = prof.withColumn("_r", F.row_number().over(Window.orderBy(F.desc("mean_gpa"))))
    labels = F.element_at(F.array(*[F.lit(x) for x in SEGMENT_LABELS]), F.col("_r").cast("int"))
    return ranked.select(labels.alias("label"), "size", "mean_gpa", "mean_attendance")
