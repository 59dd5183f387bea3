"""Generate synthetic load test input that contains no real patient data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.json_text import to_json_text
from wardbook.functions.nested import convert_leaves
from wardbook.functions.times import shortest_iso_text
from wardbook.model import TIME
from wardbook.sources.datasets import Datasets, Source, Target
from wardbook.sources.store import Store
from wardbook.sources.synthetic import generate_synthetic_patients


def generate_patient_documents(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    count: int | None = None,
    seed: int = 1,
) -> DataFrame:
    """Generate deterministic synthetic patient documents, by default one per source patient.

    If a target is given, they are also written to it as `patient_json` for any loader to read.
    """
    if count is None:
        count = Datasets(spark, source)["patients"].count()
    documents = generate_synthetic_patients(spark, count, seed)
    payload = convert_leaves(
        F.struct(*documents.columns), documents.schema, {TIME: shortest_iso_text}
    )
    if target is not None:
        with Store(spark, target) as store:
            records = documents.select("subject_id", to_json_text(payload))
            store.replace("patient_json", records.toDF("record_no", "json_text"))
    result = documents.withColumn("admissions", to_json_text(payload["admissions"]))
    return result.withColumnRenamed("_mode", "mode")
