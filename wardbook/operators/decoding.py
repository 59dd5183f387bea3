"""Decode raw JSON and CSV text into typed rows, with a rejection `reason` on invalid rows.

The JSON decoders end in `inline`. Spark does not push predicates on a generator's output below it,
so a downstream filter on `reason` cannot duplicate the decoder and parse each record twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.csv_values import (
    find_rule_violations,
    split_cells,
    parse_typed_row,
)
from wardbook.functions.json_decoder import DocumentDecoder
from wardbook.functions.json_values import (
    has_sound_lists,
    if_string,
    leaves_type,
    read_texts,
    read_variants,
    unwrap_envelope,
)
from wardbook.model import NOTE, PATIENT, DocumentLevel, Table
from wardbook.sources.files import Location

# At this many input bytes per core, Spark's own file splitting provides enough parallelism.
_BYTES_PER_CORE = 64 << 20
# Number of consecutive records from a JSON file that are decoded in the same task.
_RECORDS_PER_CHUNK = 64


def filter_valid(rows: DataFrame) -> DataFrame:
    """Return the rows without a rejection `reason`."""
    return rows.filter(F.col("reason").isNull())


def refused(rows: DataFrame) -> DataFrame:
    """Return the rows with a rejection `reason`."""
    return rows.filter(F.col("reason").isNotNull())


def repartition_small_input(raw: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition across all cores if the input files are too few and small to use them all."""
    cores = raw.sparkSession.sparkContext.defaultParallelism
    if raw.isStreaming or not 0 < len(files := raw.inputFiles()) < cores:
        return raw
    total_bytes = sum(
        Location(raw.sparkSession, unquote(file)).size() for file in files
    )
    return (
        raw.repartition(cores, *unique_key)
        if total_bytes < cores * _BYTES_PER_CORE
        else raw
    )


def decode_patient_records(
    records: DataFrame, *, defaults: bool, times_as_sent: bool = False
) -> DataFrame:
    """Return `record_no`, the typed `document`, its `reason`, and `json_text` for rejected rows.

    `document_in_full` also includes the short-form fields: `_mode` and each admission's `notes`.
    These are parsed on a best-effort basis and never cause a record to be rejected.
    """
    text = F.col("json_text")
    decoded = DocumentDecoder(defaults, times_as_sent).decode("sent", "texts", PATIENT)
    return (
        repartition_small_input(records, "record_no")
        .withColumns(
            {"sent": read_variants(text, PATIENT), "texts": read_texts(text, PATIENT)}
        )
        .select("record_no", "json_text", "sent", F.inline(F.array(decoded)))
        .select(
            "record_no",
            "document",
            _with_short_form_fields(F.col("document"), F.col("sent")).alias(
                "document_in_full"
            ),
            "reason",
            F.when(F.col("reason").isNotNull(), text).alias("json_text"),
        )
    )


def _with_short_form_fields(document: Column, raw: Column) -> Column:
    def parse_note(item: Column) -> Column:
        return F.struct(
            *[if_string(item[key]).alias(key) for key in ("category", "text")]
        )

    def with_notes(admission: Column, raw_notes: Column) -> Column:
        notes = raw_notes.try_cast("array<struct<category: variant, text: variant>>")
        return admission.withField("notes", F.transform(notes, parse_note))

    admissions = F.zip_with(
        document["admissions"], raw["admissions"]["notes"], with_notes
    )
    return document.withField("admissions", admissions).withField(
        "_mode", if_string(raw["_mode"])
    )


def explode_json_files(files: DataFrame) -> DataFrame:
    """Explode JSON files into one row per record, with `file_no`, `position` and variant `sent`.

    A malformed file produces a single row with a null `sent` and the whole file in `json_text`.
    """
    text = F.col("json_text")
    records = F.col("records")
    unwrapped = unwrap_envelope(text)
    malformed_text = F.when(records.isNull(), text)
    exploded = F.posexplode(F.coalesce(records, F.array(F.lit(None)))).alias(
        "position", "sent"
    )
    parsed = repartition_small_input(files, "file_no").withColumn("records", unwrapped)
    return parsed.withColumn("json_text", malformed_text).select(
        "file_no", "json_text", exploded
    )


def decode_note_files(files: DataFrame, *, times_as_sent: bool = False) -> DataFrame:
    """Return each note's `file_no`, `position`, typed columns, `reason` and rejected `json_text`."""
    return decode_exploded_records(
        _explode_and_repartition(files), NOTE, times_as_sent=times_as_sent
    )


def decode_patient_files(files: DataFrame) -> DataFrame:
    """Like `decode_note_files`, for files of nested patient records."""
    return decode_exploded_records(_explode_and_repartition(files), PATIENT)


def _explode_and_repartition(files: DataFrame) -> DataFrame:
    return explode_json_files(files).repartition(
        "file_no", F.expr(f"position div {_RECORDS_PER_CHUNK}")
    )


def decode_exploded_records(
    records: DataFrame, level: DocumentLevel, *, times_as_sent: bool = False
) -> DataFrame:
    """Like `decode_note_files`, for records of any level as returned by `explode_json_files`."""
    raw = F.col("sent")
    decoder = DocumentDecoder(defaults=True, times_as_sent=times_as_sent)
    rejected_text = F.when(
        F.col("reason").isNotNull(), F.coalesce("json_text", F.to_json(raw))
    )
    variants = F.when(
        has_sound_lists(raw, level), raw.try_cast(leaves_type(level, "variant"))
    )
    return (
        records.withColumn("variants", variants)
        .withColumn("texts", raw.try_cast(leaves_type(level, "string")))
        .select("*", F.inline(F.array(decoder.decode("variants", "texts", level))))
        .select(
            "file_no",
            F.when(raw.isNotNull(), F.col("position")).alias("position"),
            "document.*",
            F.when(raw.isNull(), "file is unreadable")
            .otherwise(F.col("reason"))
            .alias("reason"),
            rejected_text.alias("json_text"),
        )
    )


def decode_csv_records(
    records: DataFrame, tables: Sequence[Table], *, fractions: bool = False
) -> DataFrame:
    """Decode the CSV records for all `tables` in one pass, skipping headers without parsing them.

    Each typed row is stored in a struct column named after its table. `faults` lists the rule
    violations, and `reason` joins them into one message. `fractions` allows fractional seconds.
    """
    target = F.col("target_table")
    typed_rows = {
        table.name: F.when(
            target == table.name, parse_typed_row("cells", table, fractions)
        )
        for table in tables
    }
    violations = [
        F.when(target == table.name, find_rule_violations("cells", table.name, table))
        for table in tables
    ]
    data_records = records.filter((F.col("record_no") != 1) & target.isin(*typed_rows))
    return (
        repartition_small_input(data_records, "delivery_no", "record_no")
        .withColumn("cells", split_cells(F.col("csv_text")))
        .withColumns(typed_rows)
        .withColumn("faults", F.coalesce(*violations))
        .withColumn(
            "reason", F.when(F.size("faults") > 0, F.array_join("faults", "; "))
        )
        .drop("cells")
    )
