"""The portable document format, which uses only types supported by any document database.

Timestamps and dates are ISO 8601 strings, lengths of stay are doubles, and patient documents
duplicate `subject_id` as `_id`. The conversion is lossless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from wardbook.functions.times import iso_text
from wardbook.model import DATE, DAYS, PATIENT, TEXT, TIME, DocumentLevel
from wardbook.operators.frames import convert_values

_TO_PORTABLE = {
    TIME: iso_text,
    DATE: lambda date: date.cast("string"),
    DAYS: lambda days: days.cast("double"),
}


def portable_values(rows: DataFrame) -> DataFrame:
    """Convert timestamps, dates and lengths of stay to portable types, including nested fields."""
    return convert_values(rows, _TO_PORTABLE)


def with_document_id(patients: DataFrame) -> DataFrame:
    """Add `_id`, the document database's primary key, as a copy of `subject_id`."""
    return patients.select(F.col("subject_id").alias("_id"), "*")


def to_portable(documents: DataFrame, level: DocumentLevel) -> DataFrame:
    """Convert documents from the model's types to the portable format."""
    return (
        with_document_id(portable_values(documents))
        if level is PATIENT
        else portable_values(documents)
    )


def from_portable(documents: DataFrame, level: DocumentLevel) -> DataFrame:
    """Cast portable documents back to the model's types, leaving unknown fields unchanged."""
    schema = _apply_model_types(documents.drop("_id").schema, level.schema)
    return documents.select(
        *[F.col(field.name).cast(field.dataType) for field in schema]
    )


def is_portable(schema: StructType, level: DocumentLevel) -> bool:
    """Return whether documents with this schema are in the portable format."""
    timestamp_fields = {field.name for field in level.fields if field.type == TIME}
    return any(
        field.name in timestamp_fields and field.dataType == TEXT for field in schema
    )


def _apply_model_types(stored_type: DataType, model_type: DataType) -> DataType:
    if isinstance(stored_type, ArrayType):
        return ArrayType(
            _apply_model_types(stored_type.elementType, model_type.elementType)
        )
    if not isinstance(stored_type, StructType):
        return model_type
    return StructType(
        [
            (
                StructField(
                    field.name,
                    _apply_model_types(field.dataType, model_type[field.name].dataType),
                )
                if field.name in model_type.names
                else field
            )
            for field in stored_type
        ]
    )
