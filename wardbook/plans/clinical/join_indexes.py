"""Join indexes that link ICU stays, diagnoses and notes to the patient of their admission.

Child tables join to admissions on `hadm_id`, and admissions join to patients on `subject_id`. No
single bucketing scheme serves both joins, so `index_tables` stores the result of the first join
bucketed by the key of the second. If a join index is missing, the same rows are computed from the
base tables.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from wardbook.operators.counting import count_children_per_admission
from wardbook.plans.clinical.shared import semi_join, read_patient_rows
from wardbook.sources.buckets import ROW_COUNT_COLUMN
from wardbook.sources.datasets import Datasets

_ADMISSION_ID_COLUMNS = ["row_id", "subject_id", "hadm_id"]
_NOTE_KIND_COLUMNS = ["hadm_id", "category", "iserror"]


class JoinIndex(NamedTuple):
    """A derived copy of `admissions`, computed by `build` from the per-table columns in `reads`."""

    label: str
    reads: dict[str, list[str]]
    build: Callable[[Datasets], DataFrame]


def find_admissions_with_note(data: Datasets, note_condition: Column) -> DataFrame:
    """Return the ids of admissions with a note matching a condition on `category` and `iserror`.

    `subject_id` comes from the admission, not from the note.
    """
    index_df = data.bucketed("admissions", NOTE_KINDS_INDEX.label)
    if index_df is None:
        notes = data.tallied("noteevents", *_NOTE_KIND_COLUMNS).filter(note_condition)
        admissions = semi_join(data.keyed("admissions", "hadm_id"), notes, "hadm_id")
    else:
        admissions = (
            index_df.filter(note_condition).select(*_ADMISSION_ID_COLUMNS).distinct()
        )
    return admissions.select("subject_id", "hadm_id")


def child_counts(data: Datasets, subject_id: int | None) -> DataFrame:
    """Return the `icustays` and `diagnoses` counts per admission, optionally for one patient.

    Only diagnoses with a sequence number are counted.
    """
    counts = data.bucketed("admissions", CHILD_COUNTS_INDEX.label)
    if counts is None:
        return _build_child_counts_index(data, subject_id)
    return (
        counts
        if subject_id is None
        else counts.filter(counts["subject_id"] == subject_id)
    )


def _build_note_kinds_index(data: Datasets) -> DataFrame:
    note_kinds = (
        data.tallied("noteevents", *_NOTE_KIND_COLUMNS)
        .select(*_NOTE_KIND_COLUMNS)
        .distinct()
    )
    return (
        data.keyed("admissions", "hadm_id")
        .select(*_ADMISSION_ID_COLUMNS)
        .join(note_kinds, "hadm_id")
    )


def _build_child_counts_index(
    data: Datasets, subject_id: int | None = None
) -> DataFrame:
    is_single_patient = subject_id is not None
    return count_children_per_admission(
        (
            read_patient_rows(data, "admissions", subject_id)
            if is_single_patient
            else data.keyed("admissions", "hadm_id")
        ),
        data.tallied("icustays", "hadm_id"),
        data.tallied("diagnoses_icd", "hadm_id", "seq_num").filter(
            "seq_num IS NOT NULL"
        ),
        few=is_single_patient,
        weight=ROW_COUNT_COLUMN,
    )


NOTE_KINDS_INDEX = JoinIndex(
    "note_kinds",
    {"admissions": _ADMISSION_ID_COLUMNS, "noteevents": _NOTE_KIND_COLUMNS},
    _build_note_kinds_index,
)
CHILD_COUNTS_INDEX = JoinIndex(
    "child_counts",
    {
        "admissions": _ADMISSION_ID_COLUMNS,
        "icustays": ["hadm_id"],
        "diagnoses_icd": ["hadm_id", "seq_num"],
    },
    _build_child_counts_index,
)
JOIN_INDEXES = (NOTE_KINDS_INDEX, CHILD_COUNTS_INDEX)
