"""JSON deliveries, parsed once and staged so that a load can make multiple passes over them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.json_text import to_json_text
from wardbook.model import KEYED_TABLES, NOTE, NOTES, PATIENT, Table
from wardbook.operators.constraints import merge_reasons, find_duplicate_keys
from wardbook.operators.decoding import (
    filter_valid,
    decode_note_files,
    decode_patient_records,
    refused,
)
from wardbook.operators.flattening import DocumentFlattener
from wardbook.operators.frames import union_by_name
from wardbook.operators.ranges import KeyRanges, range_count
from wardbook.operators.running import number_by_position
from wardbook.session import materialize, create_scratch_dir
from wardbook.sources.datasets import Datasets
from wardbook.sources.store import Store

REJECTED_RECORDS = "refused_patient_json"
REJECTED_RECORD_COLUMNS = ("record_no", "reason", "json_text")
REJECTED_NOTES = "refused_note_json"
REJECTED_NOTE_COLUMNS = ("file_no", "position", "reason", "json_text")

_RECORDS_PER_RANGE = 1_000_000
_RECORD_POSITION_KEY = ["record_no", "position"]
_FILE_POSITION_KEY = ["file_no", "position"]


class PatientDelivery(DocumentFlattener):
    """Stages `patient_json` and flattens its well-formed records to table rows in source order."""

    def __init__(
        self, records: DataFrame, *, defaults: bool, times_as_sent: bool = False
    ):
        decoded_df = decode_patient_records(
            records, defaults=defaults, times_as_sent=times_as_sent
        )
        self._stage(decoded_df.select(*REJECTED_RECORD_COLUMNS, "document.*"))
        self._records = records

    def _stage(self, decoded_df: DataFrame) -> None:
        spark = decoded_df.sparkSession
        staging_store = Store(spark, create_scratch_dir(spark, "patient-records"))
        staging_store.replace("records", decoded_df)
        self._count = staging_store.row_count("records")
        self._staged = partial(Datasets(spark, staging_store).fields, "records")
        super().__init__(
            lambda *paths: filter_valid(self._staged("reason", *paths)), "record_no"
        )

    def ranges(self) -> KeyRanges:
        """Return `record_no` ranges with roughly equal record counts."""
        record_numbers = self._staged("record_no")
        num_ranges = range_count(
            record_numbers.sparkSession, self._count, _RECORDS_PER_RANGE
        )
        return KeyRanges.sampled(record_numbers, ["record_no"], self._count, num_ranges)

    def repeating_keys(self) -> DataFrame:
        """Find records that duplicate an id internally or from an earlier well-formed record."""
        return find_duplicate_keys(self.ids(), _RECORD_POSITION_KEY)

    def colliding_with(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Find records with a patient, admission or stay id that already exists in `tables`."""
        return union_by_name(
            self._ids(table)
            .join(tables[table.name], table.natural_key, "left_semi")
            .withColumn(
                "reason", F.lit(f"{table.natural_key} is already in {table.name}")
            )
            for table in KEYED_TABLES
        )

    def set_aside(self, store: Store, *violations: DataFrame) -> DataFrame:
        """Quarantine malformed records and those in `violations`; return `sizes` for the rest."""
        if not violations:
            store.replace(REJECTED_RECORDS, self.refused_records())
            return self.sizes()
        store.replace(
            REJECTED_RECORDS,
            self.refused_records(merge_reasons(violations, ["record_no"])),
        )
        return exclude_rejected_records(self.sizes(), store)

    def refused_records(self, reasons: DataFrame | None = None) -> DataFrame:
        """Return the JSON text and rejection reason of malformed records and those in `reasons`."""
        malformed_df = refused(self._staged(*REJECTED_RECORD_COLUMNS))
        if reasons is None:
            return malformed_df
        return malformed_df.unionByName(reasons.join(self._records, "record_no"))

    def _ids(self, table: Table) -> DataFrame:
        return self.rows(table, [table.natural_key])


class PatientFileDelivery(PatientDelivery):
    """A `PatientDelivery` for records decoded from JSON files, numbered by file and position.

    An unreadable file counts as one malformed record. `files` maps each record to its `file_no`.
    """

    def __init__(self, decoded_df: DataFrame):
        decoded_df = materialize(decoded_df.fillna(0, ["position"]), "patient-files")
        self._stage(number_by_position(decoded_df, "file_no", "record_no"))
        json_text = to_json_text(F.struct(*PATIENT.schema.names)).alias("json_text")
        self._records = self._staged("record_no", *PATIENT.paths).select(
            "record_no", json_text
        )
        self.files = self._staged("record_no", "file_no", "subject_id")


def exclude_rejected_records(rows: DataFrame, store: Store) -> DataFrame:
    """Filter out rows that belong to records quarantined in the store."""
    return rows.join(
        store[REJECTED_RECORDS].select("record_no"), "record_no", "left_anti"
    )


class NoteDelivery:
    """Stages the notes in `note_json_files` for loading into the notes table."""

    def __init__(self, files: DataFrame, *, times_as_sent: bool = False):
        self._staged = materialize(
            decode_note_files(files, times_as_sent=times_as_sent), "notes"
        )
        self.well_formed = filter_valid(self._staged).drop("reason", "json_text")

    def set_aside(self, store: Store, *violations: DataFrame) -> DataFrame:
        """Quarantine unreadable files, malformed notes and those in `violations`; return the rest."""
        malformed_df = refused(self._staged).select(*REJECTED_NOTE_COLUMNS)
        if not violations:
            store.replace(REJECTED_NOTES, malformed_df)
            return self.well_formed
        invalid_df = (
            merge_reasons(violations, _FILE_POSITION_KEY)
            .join(self.well_formed, _FILE_POSITION_KEY)
            .withColumn("json_text", to_json_text(F.struct(*NOTE.columns)))
        )
        store.replace(
            REJECTED_NOTES,
            malformed_df.unionByName(invalid_df.select(*REJECTED_NOTE_COLUMNS)),
        )
        rejected_keys = store[REJECTED_NOTES].select(*_FILE_POSITION_KEY)
        return self.well_formed.join(rejected_keys, _FILE_POSITION_KEY, "left_anti")

    def numbered(self, store: Store, *violations: DataFrame) -> DataFrame:
        """Quarantine notes via `set_aside`; return the rest as table rows numbered in source order."""
        notes = self.set_aside(store, *violations)
        return number_by_position(notes, "file_no").select(*NOTES.columns)
