"""How well the models do on students they have not seen: cross-validation of the
GPA models with an ensemble of them, and the ROC curve of the dropout model."""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...operators.ranks import running_sums
from ...session import new_work_dir
from .models import NUMERIC, REGRESSORS, SEED, dropout_predictions, feature_stages, profile_features

FOLDS = 5
MEMBERS = ["random_forest", "gradient_boosting", "ridge"]


def fit_ensemble(train: DataFrame, numeric: list[str] = NUMERIC) -> PipelineModel:
    """Feature stages, the member models and the mean of their predictions, fitted on
    ``train``. Each member's prediction stands in a column of its name."""
    quartiles = ("attendance_rate",) if "attendance_rate" in numeric else ()
    prepared = Pipeline(stages=feature_stages(numeric, quartiles)).fit(train)
    rows = prepared.transform(train).select("gpa", "features").persist()
    members = [REGRESSORS[name]().setPredictionCol(name).fit(rows) for name in MEMBERS]
    rows.unpersist()
    mean = SQLTransformer(statement=f"SELECT *, ({' + '.join(MEMBERS)}) / {len(MEMBERS)} AS ensemble FROM __THIS__")
    return PipelineModel([*prepared.stages, *members, mean])


def fold_of(student_id, seed: int = SEED):
    """Fold 1 to FOLDS of a student; a missing id is one student."""
    return (F.pmod(F.xxhash64(F.coalesce(student_id, F.lit("")), F.lit(seed)), F.lit(FOLDS)) + 1).cast("int")


def validation_report(predictions: DataFrame) -> DataFrame:
    """Mean and spread over the folds of each model's R2, and whether the model is at
    least as good as every other by its mean."""
    with_gpa = predictions.filter("gpa is not null")
    scores = with_gpa.groupBy("fold").agg(*(
        (1 - F.try_divide(F.avg((F.col(m) - F.col("gpa")) ** 2), F.var_pop("gpa"))).alias(m) for m in [*MEMBERS, "ensemble"]))
    long = scores.select(F.inline(F.array(*(F.struct(F.lit(m).alias("model"), F.col(m).alias("r2"))
                                            for m in [*MEMBERS, "ensemble"]))))
    report = long.groupBy("model").agg(F.avg("r2").alias("mean_r2"), F.stddev_samp("r2").alias("std_r2"))
    best = report.agg(F.max("mean_r2").alias("best"))
    return report.crossJoin(best).select("model", "mean_r2", "std_r2", (F.col("mean_r2") == F.col("best")).alias("best"))


def gpa_cross_validation(spark: SparkSession, base_dir: str, target: str | None = None, seed: int = SEED) -> DataFrame:
    """Every profile row with the GPA that models predict for it which were trained
    on the other four folds of students.

    Below ``target`` are written ``predictions``, ``report`` (see
    ``validation_report``) and ``ensemble``, the models fitted on all rows, as a
    ``PipelineModel`` that scores raw profile rows. A column without any value in the
    training rows is left out of their models; without training rows the prediction
    is 0."""
    target = target or new_work_dir(spark, "gpa-validation")
    rows = profile_features(spark, base_dir).withColumn("fold", fold_of(F.col("student_id"), seed)).persist()
    known = rows.filter("gpa is not null")
    filled = {r.fold: r for r in known.groupBy("fold").agg(F.count("*").alias("n"), *(F.count(c).alias(c) for c in NUMERIC))
              .collect()}

    def fit(left_out: int) -> PipelineModel | None:
        others = [r for fold, r in filled.items() if fold != left_out]
        if not others:
            return None
        return fit_ensemble(known.filter(F.col("fold") != left_out), [c for c in NUMERIC if any(r[c] for r in others)])

    with ThreadPool(FOLDS + 1) as pool:  # the small jobs of boosted trees leave most cores idle
        models = pool.map(inheritable_thread_target(spark)(fit), range(FOLDS + 1))
    columns = ["student_id", "academic_year", "fold", "gpa", *MEMBERS, "ensemble"]
    scored = []
    for fold, model in enumerate(models):
        own = rows.filter(F.col("fold") == fold)
        own = model.transform(own) if model else own.withColumns({m: F.lit(0.0) for m in [*MEMBERS, "ensemble"]})
        scored.append(own.select(columns))
    reduce(DataFrame.unionByName, scored).write.parquet(f"{target}/predictions")
    rows.unpersist()
    predictions = spark.read.parquet(f"{target}/predictions")
    validation_report(predictions).write.parquet(f"{target}/report")
    if models[0]:  # no row is in fold 0, so this one has seen all
        models[0].save(f"{target}/ensemble")
    return predictions


def dropout_roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC curve on held-out students of the dropout classifier with the greatest
    AUC: for each probability that it gives, how many rows would be flagged from
    there on. The row without a threshold flags nobody."""
    name, _, found = min(dropout_predictions(spark, base_dir), key=lambda m: (-m[1], m[0]))
    at_risk = F.col("dropout_risk") == 1
    counts = ["true_positives", "false_positives"]
    points = running_sums(found.groupBy(F.col("probability").alias("threshold")).agg(
        F.count_if(at_risk).alias(counts[0]), F.count_if(~at_risk).alias(counts[1])), F.desc("threshold"), counts)
    nobody = spark.createDataFrame([(None, 0, 0)], "threshold double, true_positives long, false_positives long")
    totals = found.agg(F.count_if(at_risk).alias("p"), F.count_if(~at_risk).alias("n"))
    return points.unionByName(nobody).crossJoin(F.broadcast(totals)).select(
        F.lit(name).alias("model"), "threshold", *counts, F.try_divide(counts[0], F.col("p")).alias("true_positive_rate"),
        F.try_divide(counts[1], F.col("n")).alias("false_positive_rate"))
