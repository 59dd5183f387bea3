"""Prediction of in-hospital mortality risk from an admission's case mix."""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.times import days_between
from wardbook.operators.figures import sum_or_zero
from wardbook.operators.frames import union_by_name
from wardbook.plans.learning.holdout import is_held_out
from wardbook.session import materialize
from wardbook.sources.datasets import Datasets, Source, Target
from wardbook.sources.store import open_target

log = logging.getLogger(__name__)

# The birth dates of the oldest patients are shifted back by centuries for de-identification.
MAX_AGE = 90
_DEFAULT_AGE = 60

# Prior strength, in admissions, for smoothing a feature value's death rate towards the overall rate.
_PRIOR_ADMISSIONS = 100

_CATEGORICAL_FEATURES = ("gender", "admission_type", "insurance")
_MULTI_VALUED_FEATURES = {"icd9_code": "diagnoses_icd", "first_careunit": "icustays"}
_CASE_COLUMNS = ("hadm_id", "held_out", "died", "age")


def predict_hospital_death(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Fit a mortality model on the training patients and score the held-out admissions.

    Gender, admission type, insurance, diagnosis codes and first care units are target-encoded as
    log odds of death. A logistic regression is then fit on the per-feature sums, the code and unit
    counts, and age, so the iterative step uses only a few features regardless of code cardinality.
    Writes the predictions to `death_risks` and the evaluation metrics to `death_risk_quality`.
    """
    data = Datasets(spark, source)
    admissions = _get_labeled_admissions(data)
    death_rate = admissions.filter(~F.col("held_out")).agg(F.avg("died")).first()[0]
    if death_rate is None or death_rate in (0, 1):
        # The training set is empty or has a single class, so predict a constant.
        predictions = admissions.withColumn(
            "risk", F.lit(0.5 if death_rate is None else death_rate)
        )
    else:
        encoded_df = materialize(
            _target_encode_features(
                _extract_categorical_features(data, admissions), death_rate
            ),
            "evidence",
        )
        feature_columns = ["age", *encoded_df.drop(*_CASE_COLUMNS).columns]
        assembled_df = VectorAssembler(
            inputCols=feature_columns, outputCol="features"
        ).transform(encoded_df)
        estimator = LogisticRegression(labelCol="died", regParam=1e-4, tol=1e-4)
        model = estimator.fit(assembled_df.filter(~F.col("held_out")))
        # Round because the least significant digits depend on task completion order.
        predictions = encoded_df.withColumn(
            "risk", F.round(_predict_probability(model, feature_columns), 6)
        )

    with open_target(spark, target) as store:
        store.replace(
            "death_risks",
            predictions.filter("held_out").select("hadm_id", "died", "risk"),
        )
        metrics = store.replace_report(
            "death_risk_quality", _evaluate_predictions(store["death_risks"])
        )
    log.info("held-out admissions: %s", metrics.first().asDict())
    return store["death_risks"]


def _predict_probability(
    model: LogisticRegressionModel, feature_columns: list[str]
) -> Column:
    """Compute the probability of death from the model's coefficients for `feature_columns`.

    `model.transform` would ship the whole model to the executors, and its training summary
    references the session, which Spark cannot serialize.
    """
    weights = model.coefficients.toArray().tolist()
    log_odds = sum(
        F.col(name) * weight
        for name, weight in zip(feature_columns, weights, strict=True)
    )
    return 1 / (1 + F.exp(-(log_odds + model.intercept)))


def _evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the ROC AUC, the mean predicted risk and the observed death rate."""
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="risk", labelCol="died"
    ).evaluate(predictions)
    return predictions.agg(
        F.count("*").alias("admissions"),
        F.avg("died").alias("death_rate"),
        F.avg("risk").alias("mean_risk"),
        F.when(F.min("died") < F.max("died"), auc).alias("auc"),
    )


def _get_labeled_admissions(data: Datasets) -> DataFrame:
    """Return the admissions with a known outcome, adding the label and the holdout flag."""
    labeled_df = data["admissions"].filter(F.col("hospital_expire_flag").isin(0, 1))
    return labeled_df.withColumns(
        {"held_out": is_held_out(), "died": F.col("hospital_expire_flag")}
    )


def _extract_categorical_features(data: Datasets, admissions: DataFrame) -> DataFrame:
    """Return one row per admission and distinct categorical feature value.

    `kind` holds the source column name, and `fact` holds a hash of that name and the value.
    """

    def hash_feature(feature_name: str) -> Column:
        return F.struct(
            F.lit(feature_name).alias("kind"),
            F.xxhash64(F.lit(feature_name), feature_name).alias("fact"),
        )

    raw_age = days_between(F.col("dob"), F.col("admittime")) / 365.25
    age = F.when(raw_age >= 0, F.least(raw_age, F.lit(MAX_AGE))).otherwise(_DEFAULT_AGE)
    patients = data["patients"].select("subject_id", "gender", "dob")
    admissions = admissions.join(patients, "subject_id", "left").withColumn("age", age)
    single_valued_df = admissions.select(
        *_CASE_COLUMNS, F.inline(F.array(*map(hash_feature, _CATEGORICAL_FEATURES)))
    )
    child_features = union_by_name(
        data[table].select("hadm_id", F.inline(F.array(hash_feature(feature_name))))
        for feature_name, table in _MULTI_VALUED_FEATURES.items()
    )
    multi_valued_df = child_features.distinct().join(
        admissions.select(*_CASE_COLUMNS), "hadm_id"
    )
    return materialize(single_valued_df.unionByName(multi_valued_df), "facts")


def _target_encode_features(features_df: DataFrame, death_rate: float) -> DataFrame:
    """Sum the log odds per admission and feature, and count the values of multi-valued features.

    Training admissions use leave-one-out encoding to avoid target leakage. Otherwise a rare code
    would reveal the label, and the regression would overfit to the codes.
    """
    label_counts = (
        features_df.filter(~F.col("held_out"))
        .groupBy("fact")
        .agg(F.sum("died").alias("deaths"), F.sum(1 - F.col("died")).alias("survivals"))
    )

    def smoothed_log_count(
        count_column: str, own_count: Column, overall_rate: float
    ) -> Column:
        leave_one_out_count = F.zeroifnull(count_column) - F.when(
            F.col("held_out"), 0
        ).otherwise(own_count)
        return F.log1p(leave_one_out_count / (_PRIOR_ADMISSIONS * overall_rate))

    died, feature_name = F.col("died"), F.col("kind")
    log_odds = smoothed_log_count("deaths", died, death_rate) - smoothed_log_count(
        "survivals", 1 - died, 1 - death_rate
    )
    log_odds_sums = [
        sum_or_zero(F.when(feature_name == name, log_odds)).alias(name)
        for name in (*_CATEGORICAL_FEATURES, *_MULTI_VALUED_FEATURES)
    ]
    value_counts = [
        F.count_if(feature_name == name).alias(f"{name}_count")
        for name in _MULTI_VALUED_FEATURES
    ]
    features_with_counts = features_df.join(
        materialize(label_counts, "fact-counts"), "fact", "left"
    )
    return features_with_counts.groupBy(*_CASE_COLUMNS).agg(
        *log_odds_sums, *value_counts
    )
