"""Streaming upserts into the patient collection, tolerating duplicate and out-of-order records.

Rewriting the collection on every micro-batch would make each batch's cost scale with the whole
collection. Batches are instead appended to `patient_doc_updates`, which `read_current_documents`
merges on read and which is periodically compacted into the collection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wardbook.operators.changes import get_latest_per_key
from wardbook.operators.counting import COUNTED_PATHS, embedded_counts
from wardbook.operators.decoding import filter_valid, decode_patient_records, refused
from wardbook.operators.frames import union_by_name
from wardbook.plans.loading.deliveries import REJECTED_RECORD_COLUMNS, REJECTED_RECORDS
from wardbook.sources.datasets import Datasets, Source, Target
from wardbook.sources.layout import write_patient_collection
from wardbook.sources.store import Store, open_target
from wardbook.streaming.feeds import (
    DEFAULT_NUM_BATCHES,
    delivery_dedup_key,
    follow,
    build_store_writer,
    run_available_now,
)

UPDATES_DATASET = "patient_doc_updates"


def patient_upsert_writer(
    records_df: DataFrame, store: Store, merge_every: int = 50
) -> DataStreamWriter:
    """Return a writer that upserts a stream of patient records into a store's `patient_docs`.

    For each patient, the valid record with the highest `record_no` replaces the entire document,
    with no defaults applied. Malformed records are appended to `refused_patient_json`.
    """
    decoded_df = decode_patient_records(records_df, defaults=False)
    decoded_df = decoded_df.select("document_in_full.*", *REJECTED_RECORD_COLUMNS)

    def append_batch(batch_df: DataFrame, current_store: Store) -> None:
        write_entry = current_store.append(UPDATES_DATASET, batch_df)
        updates_df = current_store.read(
            UPDATES_DATASET, current_store.schema(UPDATES_DATASET), [write_entry]
        )
        current_store.append(
            REJECTED_RECORDS, refused(updates_df).select(*REJECTED_RECORD_COLUMNS)
        )
        if len(current_store.folders(UPDATES_DATASET)) >= merge_every:
            merge_updates(current_store)

    return build_store_writer(decoded_df, store, "patient_upserts", append_batch)


def read_current_documents(store: Store) -> DataFrame:
    """Return the patient collection with all pending updates applied.

    Each document keeps its source `record_no`, or null, so that a late-arriving older record
    cannot overwrite it.
    """
    documents_df = Datasets(store.spark, store)["patient_docs"]
    if "record_no" not in documents_df.columns:
        documents_df = documents_df.withColumn("record_no", F.lit(None).cast("long"))
    if UPDATES_DATASET not in store:
        return documents_df
    updates_df = filter_valid(store[UPDATES_DATASET]).drop("reason", "json_text")
    max_versions_df = updates_df.groupBy("subject_id").agg(
        F.max("record_no").alias("sent_no")
    )
    is_outdated = F.coalesce(
        F.col("sent_no") > F.col("record_no"), F.col("sent_no").isNotNull()
    )
    unchanged_df = (
        documents_df.join(max_versions_df, "subject_id", "left")
        .filter(~is_outdated)
        .drop("sent_no")
    )
    latest_updates_df = get_latest_per_key(updates_df, "subject_id", ["record_no"])
    versioned_df = unchanged_df.filter(F.col("record_no").isNotNull())
    return union_by_name(
        [unchanged_df, latest_updates_df.join(versioned_df, "subject_id", "left_anti")]
    )


def merge_updates(store: Store) -> None:
    """Merge the pending updates into `patient_docs`."""
    merged_df = Datasets(store.spark, store).as_stored(
        "patient_docs", read_current_documents(store)
    )
    write_patient_collection(store, merged_df)
    store.drop(UPDATES_DATASET)


def stream_patient_upserts(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream `patient_json` into the patient collection and return a summary of each document."""
    datasets = Datasets(spark, source)
    store = open_target(spark, target)
    if "patient_docs" not in store:
        with store:
            datasets.copy_to(store, "patient_docs")
    dedup_key = delivery_dedup_key("record_no")
    stream_df = follow(
        store, "patient_upserts", datasets["patient_json"], dedup_key, batches
    )
    with run_available_now(patient_upsert_writer(stream_df, store), store) as store:
        merge_updates(store)

    columns = ("subject_id", "record_no", "gender", "dob")
    documents_df = Datasets(spark, store).fields(
        "patient_docs", *columns, *COUNTED_PATHS
    )
    count_columns = embedded_counts(
        "admission_count", "icustay_count", "diagnosis_count"
    )
    return documents_df.select(*columns, *count_columns)
