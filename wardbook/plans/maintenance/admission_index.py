"""Secondary index for admission lookups in collections clustered by patient."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.nested import prune_type
from wardbook.operators.frames import union_by_name
from wardbook.sources.datasets import Datasets, Source, Target
from wardbook.sources.folders import Layout
from wardbook.sources.layout import write_note_collection, write_patient_collection
from wardbook.sources.secondary import get_unindexed_writes, write_index
from wardbook.sources.store import Store, open_target

ADMISSION_INDEX = "admission_index"
ADMISSION_INDEX_DELTA = "admission_index_additions"
_LAYOUT = Layout(
    ("hadm_id", "subject_id"), filtered=("hadm_id",), rows_per_range=5_000_000
)
_ID_PATHS = {
    "patient_docs": ("subject_id", "admissions.hadm_id"),
    "note_docs": ("subject_id", "hadm_id"),
}


def index_admission_ids(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Cluster both collections by patient and build an index from admission id to patient ids.

    Lookups by admission id then read only the matching patients' range partitions. Documents
    written later are found by scanning their files until `extend_admission_index` or this job runs.
    Returns the written `admission_index`: for each (`hadm_id`, `subject_id`) pair, the admission's
    1-based `positions` in the patient document and the note count.
    """
    datasets = Datasets(spark, source)
    entries = _build_index_entries(
        {name: datasets.fields(name, *paths) for name, paths in _ID_PATHS.items()}
    )
    index = entries.groupBy(*_LAYOUT.keys).agg(
        F.sort_array(F.collect_list(F.col("position") + 1)).alias("positions"),
        F.count_if(F.col("position").isNull()).alias("note_count"),
    )
    patients = datasets.as_stored("patient_docs", datasets["patient_docs"])
    notes = datasets.as_stored("note_docs", datasets.with_places("note_docs"))
    with open_target(spark, target) as store:
        write_patient_collection(store, patients)
        write_note_collection(store, notes, "place")
        writes = [write for name in _ID_PATHS for write in store.writes(name)]
        write_index(store, ADMISSION_INDEX, index, _LAYOUT, writes)
    return store[ADMISSION_INDEX]


def extend_admission_index(spark: SparkSession, target: str | os.PathLike) -> DataFrame:
    """Incrementally index the admission ids of documents written since the last index update.

    Reads only the id columns of those documents and rewrites no documents. Their distinct
    (`hadm_id`, `subject_id`) pairs are appended to `admission_index_additions` and returned.
    """
    with Store(spark, target) as store:
        unindexed, writes = {}, []
        for name, paths in _ID_PATHS.items():
            new_writes = get_unindexed_writes(store, name, "hadm_id")
            unindexed[name] = store.read(
                name, prune_type(store.schema(name), paths), new_writes
            )
            writes += new_writes
        id_pairs = _build_index_entries(unindexed).select(*_LAYOUT.keys).distinct()
        if writes:
            write_index(
                store, ADMISSION_INDEX_DELTA, id_pairs, _LAYOUT, writes, append=True
            )
    return id_pairs


def fetch_admission(spark: SparkSession, source: Source, hadm_id: int) -> DataFrame:
    """Return matching embedded admissions with their `subject_id`, using the index if present."""
    matching = F.filter("admissions", lambda admission: admission["hadm_id"] == hadm_id)
    documents = Datasets(spark, source).near("patient_docs", "hadm_id", [hadm_id])
    return documents.select("subject_id", F.inline(matching))


def fetch_admission_notes(
    spark: SparkSession, source: Source, hadm_id: int
) -> DataFrame:
    """Return the full note documents for an admission id, using the index if present."""
    return Datasets(spark, source).lookup("note_docs", "hadm_id", [hadm_id])


def _build_index_entries(collections: Mapping[str, DataFrame]) -> DataFrame:
    """Return an id pair for each note and each embedded admission, the latter with `position`."""
    embedded = collections["patient_docs"].select(
        "subject_id", F.posexplode("admissions.hadm_id").alias("position", "hadm_id")
    )
    return union_by_name([embedded, collections["note_docs"]]).filter(
        F.col("hadm_id").isNotNull()
    )
