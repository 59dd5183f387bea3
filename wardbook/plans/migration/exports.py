"""Export the relational tables as JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.json_text import to_json_text
from wardbook.functions.times import shortest_iso_text
from wardbook.model import DATE, DICTIONARY, NOTE, PATIENT, PATIENT_TABLES, TIME
from wardbook.operators.frames import convert_values
from wardbook.operators.nesting import nest_patients
from wardbook.sources.datasets import Datasets, Source, Target
from wardbook.sources.exports import read_json_objects, write_json
from wardbook.sources.store import open_target

_TEXT_FORMATTERS = {TIME: shortest_iso_text, DATE: lambda date: date.cast("string")}


def export_patient_json(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    array_size: int | None = None,
) -> DataFrame:
    """Export the tables as nested patient JSON to `patient_export`, and return it as read back.

    Unlike a migration, an export writes null for empty arrays, omits diagnoses whose code is not
    in the dictionary, and preserves the exact value of `los`. Files are JSON Lines by default. If
    `array_size` is set, each file is one JSON array of approximately that many patients.
    """
    data = Datasets(spark, source)
    names = [table.name for table in (*PATIENT_TABLES, DICTIONARY)]
    tables = {name: convert_values(data[name], _TEXT_FORMATTERS) for name in names}
    documents = nest_patients(tables, childless_null=True, known_codes_only=True)
    with open_target(spark, target) as store:
        write_json(
            store,
            "patient_export",
            documents,
            documents.columns,
            "subject_id",
            array_size,
        )
    parsed = F.from_json("document", documents.schema)
    return (
        read_json_objects(store, "patient_export")
        .select(F.inline(F.array(parsed)))
        .select(*PATIENT.columns, to_json_text("admissions").alias("admissions"))
    )


def export_note_json(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    array_size: int | None = None,
) -> DataFrame:
    """Export each note as a JSON object to `note_export`, and return the objects as read back.

    Null fields are kept. Keys are sorted by length and then alphabetically, matching a database's
    binary JSON type, so the files can be compared with an export from such a database.
    """
    notes = convert_values(Datasets(spark, source)["noteevents"], _TEXT_FORMATTERS)
    keys = sorted(NOTE.columns, key=lambda name: (len(name), name))
    with open_target(spark, target) as store:
        write_json(store, "note_export", notes, keys, "row_id", array_size)
    ids = F.from_json("document", notes.select("subject_id", "hadm_id").schema)
    return read_json_objects(store, "note_export").select(
        F.inline(F.array(ids)), "document"
    )
