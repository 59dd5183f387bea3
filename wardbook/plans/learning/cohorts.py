"""Clustering of patients into cohorts with similar diagnoses."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.session import materialize
from wardbook.sources.datasets import Datasets, Source


def group_patients_by_diagnoses(
    spark: SparkSession, source: Source, groups: int = 8, seed: int = 1
) -> DataFrame:
    """Cluster patients into at most `groups` cohorts using k-means on their diagnosis codes.

    Each patient is encoded as a sparse multi-hot vector of the codes found in the dictionary, so
    the dictionary size bounds both the row size and the model size.
    """
    data = Datasets(spark, source)
    patient_codes = materialize(
        data["diagnoses_icd"]
        .join(data["d_icd_diagnoses"], "icd9_code", "left_semi")
        .groupBy("subject_id")
        .agg(F.collect_set("icd9_code").alias("codes")),
        "patient-codes",
    )
    if groups == 1 or patient_codes.isEmpty():
        clustered_df = patient_codes.withColumn("group_no", F.lit(0))
    else:
        vectorizer = CountVectorizer(inputCol="codes", outputCol="features").fit(
            patient_codes
        )
        features_df = vectorizer.transform(patient_codes)
        model = KMeans(k=groups, seed=seed, maxIter=20, predictionCol="group_no").fit(
            features_df
        )
        clustered_df = model.transform(features_df)
    return clustered_df.select(
        "subject_id", F.size("codes").cast("long").alias("code_count"), "group_no"
    )
