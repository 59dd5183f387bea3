"""Build nested patient documents from relational tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.nested import coalesce_to_empty
from wardbook.model import ADMISSION, DIAGNOSIS, ICU_STAY, PATIENT, DocumentLevel
from wardbook.operators.codes import with_titles
from wardbook.operators.ranges import RANGE_COLUMN, KeyRanges


def nest_children(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    level: DocumentLevel,
    order: Sequence[str],
    childless_null: bool = False,
    ranges: KeyRanges | None = None,
) -> DataFrame:
    """Add an array of child rows to each parent, sorted by `order` with nulls last.

    Orphaned children are dropped. A parent without children gets an empty array, or null with
    `childless_null`. If `ranges` is given, both inputs must already be partitioned by it and are not
    shuffled again. The parents of one range must fit in a task's memory.
    """
    join_keys = [key]
    if ranges is not None:
        join_keys = list(dict.fromkeys([RANGE_COLUMN, *ranges.keys, key]))
        # A hash join built on the parents avoids sorting the much wider child arrays.
        parents = parents.hint("shuffle_hash")
    sort_keys = ", ".join(f"{name} IS NULL, {name}" for name in order)
    child_struct = f"struct({', '.join(level.schema.names)}) AS child"
    entries = children.selectExpr(
        *join_keys, f"struct({sort_keys}, {child_struct}) AS entry"
    )
    child_array = F.expr(f"sort_array(collect_list(entry)).child AS {level.name}")
    nested = parents.join(
        entries.groupBy(*join_keys).agg(child_array), join_keys, "left"
    )
    return (
        nested
        if childless_null
        else nested.withColumn(level.name, coalesce_to_empty(level.name))
    )


def nest_patients(
    tables: Mapping[str, DataFrame],
    *,
    childless_null: bool = False,
    known_codes_only: bool = False,
    ranges: KeyRanges | None = None,
    convert: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Return one document per patient, with diagnosis titles denormalized from the dictionary.

    ICU stays and diagnoses are joined to admissions on `hadm_id`, ignoring their own `subject_id`.
    They are aggregated separately to avoid join fan-out, and each row is shuffled once per ancestor
    level. No group is larger than a document; notes are not embedded because their number per
    patient is unbounded.

    Orphans are dropped before aggregation, so an unknown id cannot create a skewed group. This also
    co-locates diagnoses with their admissions before the titles are added.

    With `ranges` over the patient ids, documents are built in their output partitions and include
    `RANGE_COLUMN`. Only flat rows without titles are shuffled.

    `convert` is applied to each level as late as possible, so rows are shuffled and buffered in
    their storage types. It must not modify ids or arrays that it has already converted.
    """
    patients = tables["patients"]
    dictionary = tables["d_icd_diagnoses"]
    patient_ids = patients.select("subject_id")
    if ranges is not None:
        patient_ids = ranges.deal(patient_ids.distinct())
    admissions = tables["admissions"].join(patient_ids, "subject_id", "left_semi")
    icustays, diagnoses = (
        _filter_by_admissions(tables[name], admissions, ranges)
        for name in ("icustays", "diagnoses_icd")
    )
    if ranges is not None:
        patients, admissions = ranges.deal(patients), ranges.deal(tables["admissions"])
        # Join within the range partitions so that full admission rows are shuffled only once.
        # Use an inner join because Spark would push a semi join below that shuffle.
        admissions = admissions.join(
            patient_ids.hint("shuffle_hash"), [RANGE_COLUMN, "subject_id"]
        )
        # The dictionary is a fixed code list. Broadcast it to preserve the diagnoses' partitioning.
        dictionary = F.broadcast(dictionary)
    how = "inner" if known_codes_only else "left"
    diagnoses = with_titles(diagnoses, dictionary, how)
    for children, level, order in (
        (icustays, ICU_STAY, ["icustay_id"]),
        (diagnoses, DIAGNOSIS, ["seq_num", "icd9_code"]),
    ):
        admissions = nest_children(
            admissions,
            convert(children),
            "hadm_id",
            level,
            order,
            childless_null,
            ranges,
        )
    documents = nest_children(
        patients,
        convert(admissions),
        "subject_id",
        ADMISSION,
        ["hadm_id"],
        childless_null,
        ranges,
    )
    return convert(documents).select(
        *PATIENT.schema.names, *([RANGE_COLUMN] if ranges else [])
    )


def _filter_by_admissions(
    rows: DataFrame, admissions: DataFrame, ranges: KeyRanges | None
) -> DataFrame:
    """Keep rows with a matching admission; with `ranges`, partition by that admission's patient."""
    if ranges is None:
        return rows.join(admissions.select("hadm_id"), "hadm_id", "left_semi")
    admission_keys = admissions.select("subject_id", "hadm_id").distinct()
    return ranges.deal(rows.drop("subject_id").join(admission_keys, "hadm_id"))
