"""Split patient documents into bounded parts for stores with a document size limit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.nested import coalesce_to_empty
from wardbook.model import ADMISSION, DIAGNOSIS, ICU_STAY, PATIENT, DocumentLevel
from wardbook.operators.codes import with_titles
from wardbook.operators.frames import union_by_name
from wardbook.operators.ranges import RANGE_COLUMN, KeyRanges, bounded_range_count
from wardbook.operators.running import with_running_aggregates, total
from wardbook.session import fits_broadcast, materialize, overridden
from wardbook.sources.datasets import Datasets, Source, Target
from wardbook.sources.folders import Layout
from wardbook.sources.layout import write_clustered
from wardbook.sources.store import open_target

PARTS_DATASET = "patient_doc_parts"

_STAY, _DIAGNOSIS = 1, 2
_PART_KEYS = ["subject_id", "part_no"]
_LAYOUT = Layout(tuple(_PART_KEYS), filtered=("subject_id",))


def split_oversized_documents(
    spark: SparkSession, source: Source, target: Target = None, max_entries: int = 100
) -> DataFrame:
    """Nest the tables into `patient_doc_parts`, splitting large patients into numbered parts.

    A patient's entries are their ICU stays, diagnoses (including `diagnosis_backlog`) and
    admissions with no child rows, ordered as in an unsplit document. Each chunk of `max_entries`
    becomes one document that repeats the fields of the patient and of the admissions it covers.
    No task has to hold an entire patient in memory. Returns the IDs and diagnoses of each part's
    admissions, as written.
    """
    if max_entries < 1:
        raise ValueError("max_entries must be at least 1")
    data = Datasets(spark, source)
    entries = _numbered_entries(spark, data)
    entries = entries.withColumn("part_no", F.expr(f"place div {max_entries} + 1"))
    entries = materialize(entries, "entries")
    part_counts = entries.groupBy("subject_id").agg(
        F.max("part_no").alias("part_count")
    )
    part_headers = (
        data["patients"]
        .join(part_counts, "subject_id", "left")
        .fillna(1, ["part_count"])
        .withColumn("part_no", F.explode(F.sequence(F.lit(1), "part_count")))
    )
    ranges = _compute_part_ranges(entries, data["patients"])
    documents = _build_nested_parts(data, part_headers, entries, ranges)
    with open_target(spark, target) as store:
        write_clustered(store, PARTS_DATASET, documents, _LAYOUT, ranges=ranges)

    return (
        store[PARTS_DATASET]
        .withColumn("admission", F.explode_outer("admissions"))
        .select(
            *(
                *_PART_KEYS,
                "part_count",
                "gender",
                "admission.hadm_id",
                "admission.admittime",
            ),
            coalesce_to_empty("admission.icustays.icustay_id").alias("icustay_ids"),
            coalesce_to_empty("admission.diagnoses_icd").alias("diagnoses"),
        )
    )


def _numbered_entries(spark: SparkSession, data: Datasets) -> DataFrame:
    """Return all entries with `place`, their zero-based position within the patient."""
    diagnosis_dfs = [
        data[name] for name in ("diagnoses_icd", "diagnosis_backlog") if name in data
    ]
    children = union_by_name(
        [
            data["icustays"].withColumn("kind", F.lit(_STAY)),
            union_by_name(diagnosis_dfs).withColumn("kind", F.lit(_DIAGNOSIS)),
        ]
    ).drop("subject_id")
    admissions = data["admissions"].join(data["patients"], "subject_id", "left_semi")
    admissions = admissions.select("subject_id", "hadm_id")
    # Spark can split a skewed key in an inner join, but not on an outer join's nullable side.
    childless = admissions.join(
        children.select("hadm_id").distinct(), "hadm_id", "left_anti"
    )
    # Build the hash table from admission IDs only. Child rows are streamed, however skewed.
    build_side = (
        admissions if fits_broadcast(admissions) else admissions.hint("shuffle_hash")
    )
    entries = union_by_name(
        [children.join(build_side, "hadm_id"), childless]
    ).withColumns({"unranked": F.isnull("seq_num"), "uncoded": F.isnull("icd9_code")})
    sort_columns = (
        "hadm_id kind icustay_id unranked seq_num uncoded icd9_code row_id".split()
    )
    # Entries compress so well that partitions sized by shuffle bytes are too big to sort in a task.
    estimated_rows = children.count() + data["admissions"].count()
    num_partitions = bounded_range_count(spark, estimated_rows, _LAYOUT.rows_per_range)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, shuffle_conf):
        return with_running_aggregates(
            entries, ["subject_id"], sort_columns, place=total(F.lit(1))
        )


def _compute_part_ranges(entries: DataFrame, patients: DataFrame) -> KeyRanges:
    """Compute key ranges sized by input row count, so larger parts mean fewer parts per range."""
    key_rows = union_by_name(
        [entries.select(*_PART_KEYS), patients.select("subject_id")]
    )
    return KeyRanges.of(key_rows, _PART_KEYS, _LAYOUT.rows_per_range, bounded=True)


def _build_nested_parts(
    data: Datasets, part_headers: DataFrame, entries: DataFrame, ranges: KeyRanges
) -> DataFrame:
    """Build each part in its output range partition to avoid shuffling arrays and titles."""
    part_admissions = entries.select(*_PART_KEYS, "hadm_id").distinct()
    part_admissions = part_admissions.join(
        data["admissions"], ["subject_id", "hadm_id"]
    )
    # These flat rows are bounded per range, and a hash join avoids sorting the wide arrays.
    part_admissions, part_headers = (
        ranges.deal(df).hint("shuffle_hash") for df in (part_admissions, part_headers)
    )

    group_keys = [RANGE_COLUMN, *_PART_KEYS]
    # Broadcast the fixed-size code dictionary to preserve the entries' range partitioning.
    nested_entries = (
        with_titles(ranges.deal(entries), F.broadcast(data["d_icd_diagnoses"]))
        .groupBy(*group_keys, "hadm_id")
        .agg(
            _collect_sorted_entries(_STAY, ICU_STAY),
            _collect_sorted_entries(_DIAGNOSIS, DIAGNOSIS),
        )
    )
    admissions = F.sort_array(F.collect_list(F.struct(*ADMISSION.schema.names))).alias(
        "admissions"
    )
    parts = (
        nested_entries.join(part_admissions, [*group_keys, "hadm_id"])
        .groupBy(*group_keys)
        .agg(admissions)
    )
    return (
        part_headers.join(parts, group_keys, "left")
        .withColumn("admissions", coalesce_to_empty("admissions"))
        .select(*PATIENT.schema.names, "part_no", "part_count", RANGE_COLUMN)
    )


def _collect_sorted_entries(kind: int, level: DocumentLevel) -> Column:
    entry = F.when(
        F.col("kind") == kind, F.struct("place", F.struct(*level.columns).alias("own"))
    )
    return F.sort_array(F.collect_list(entry))["own"].alias(level.name)
