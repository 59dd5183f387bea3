"""The hospital data model: six relational tables, two document collections and the raw deliveries.

Parquet does not enforce key or length constraints, so they are declared once here. These
declarations drive the decoders, loaders and checks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
DAYS = DecimalType(10, 4)


@dataclass(frozen=True)
class Field:
    """A column or document field. `default` applies to a missing JSON key, never to a null."""

    name: str
    type: DataType
    max_length: int | None = None
    required: bool = False
    default: int | str | None = None


def _to_struct_type(fields: tuple[Field, ...]) -> StructType:
    return StructType([StructField(field.name, field.type) for field in fields])


@dataclass(frozen=True)
class ForeignKey:
    """A column whose non-null values must exist in the parent table's column of the same name."""

    column: str
    parent: str


@dataclass(frozen=True)
class Table:
    """A relational table with its constraints."""

    name: str
    fields: tuple[Field, ...]
    natural_key: str | None = None
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def schema(self) -> StructType:
        return _to_struct_type(self.fields)

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def unique_columns(self) -> list[str]:
        return ["row_id", self.natural_key] if self.natural_key else ["row_id"]


@dataclass(frozen=True)
class DocumentLevel:
    """One nesting level of a document, named after the table that holds the same records.

    `expected_keys` should be present in a delivered object, even if their value is null.
    `optional_keys` are extra keys added by the short form of a record; they may hold any value.
    """

    name: str
    label: str
    fields: tuple[Field, ...]
    expected_keys: tuple[str, ...] = ()
    optional_keys: tuple[str, ...] = ()
    children: tuple[DocumentLevel, ...] = ()

    @property
    def schema(self) -> StructType:
        child_fields = [
            StructField(child.name, ArrayType(child.schema)) for child in self.children
        ]
        return StructType(_to_struct_type(self.fields).fields + child_fields)

    @property
    def columns(self) -> list[str]:
        """The names of the scalar fields, excluding child arrays."""
        return [field.name for field in self.fields]

    @property
    def paths(self) -> list[str]:
        """The dotted paths of the scalar fields at this level and all nested levels."""
        nested_paths = [
            f"{child.name}.{path}" for child in self.children for path in child.paths
        ]
        return self.columns + nested_paths


ROW_ID = Field("row_id", BIGINT, required=True)
SUBJECT_ID = Field("subject_id", BIGINT, required=True)
HADM_ID = Field("hadm_id", BIGINT, required=True)
_CODE_FIELDS = (Field("seq_num", INT), Field("icd9_code", TEXT, 10))
_TITLE_FIELDS = (Field("short_title", TEXT, 50), Field("long_title", TEXT, 255))

DIAGNOSIS = DocumentLevel(
    "diagnoses_icd",
    "diagnosis",
    (*_CODE_FIELDS, *_TITLE_FIELDS),
    expected_keys=("icd9_code", "short_title", "long_title"),
)
ICU_STAY = DocumentLevel(
    "icustays",
    "icustay",
    (
        Field("icustay_id", BIGINT, required=True),
        Field("dbsource", TEXT, 20),
        Field("first_careunit", TEXT, 50),
        Field("last_careunit", TEXT, 50),
        Field("first_wardid", BIGINT),
        Field("last_wardid", BIGINT),
        Field("intime", TIME),
        Field("outtime", TIME),
        Field("los", DAYS),
    ),
    expected_keys=("icustay_id", "intime", "outtime", "los"),
)
ADMISSION = DocumentLevel(
    "admissions",
    "admission",
    (
        HADM_ID,
        Field("admittime", TIME),
        Field("dischtime", TIME),
        Field("deathtime", TIME),
        Field("admission_type", TEXT, 50),
        Field("admission_location", TEXT, 50),
        Field("discharge_location", TEXT, 50),
        Field("insurance", TEXT, 50),
        Field("language", TEXT, 50),
        Field("religion", TEXT, 50),
        Field("marital_status", TEXT, 50),
        Field("ethnicity", TEXT, 100),
        Field("edregtime", TIME),
        Field("edouttime", TIME),
        Field("diagnosis", TEXT, 255),
        Field("hospital_expire_flag", INT, default=0),
        Field("has_chartevents_data", INT, default=0),
    ),
    expected_keys=(
        "hadm_id",
        "admittime",
        "dischtime",
        "diagnosis",
        "icustays",
        "diagnoses_icd",
    ),
    optional_keys=("notes",),
    children=(ICU_STAY, DIAGNOSIS),
)
PATIENT = DocumentLevel(
    "patients",
    "patient",
    (
        SUBJECT_ID,
        Field("gender", TEXT, 1),
        Field("dob", TIME),
        Field("dod", TIME),
        Field("dod_hosp", TIME),
        Field("dod_ssn", TIME),
        Field("expire_flag", INT, default=0),
    ),
    expected_keys=("subject_id", "gender", "dob", "admissions"),
    optional_keys=("_mode",),
    children=(ADMISSION,),
)
NOTE = DocumentLevel(
    "noteevents",
    "note",
    (
        SUBJECT_ID,
        HADM_ID,
        Field("chartdate", DATE),
        Field("charttime", TIME),
        Field("storetime", TIME),
        Field("category", TEXT, 50),
        Field("description", TEXT, 255),
        Field("cgid", BIGINT),
        Field("iserror", INT, default=0),
        Field("text", TEXT, default=""),
    ),
    expected_keys=("subject_id", "hadm_id", "chartdate", "category", "text"),
)

_PATIENT_FK = ForeignKey("subject_id", "patients")
_ADMISSION_FK = ForeignKey("hadm_id", "admissions")
_DICTIONARY_FK = ForeignKey("icd9_code", "d_icd_diagnoses")

PATIENTS = Table("patients", (ROW_ID, *PATIENT.fields), natural_key="subject_id")
DICTIONARY = Table(
    "d_icd_diagnoses",
    (ROW_ID, Field("icd9_code", TEXT, 10, required=True), *_TITLE_FIELDS),
    natural_key="icd9_code",
)
ADMISSIONS = Table(
    "admissions",
    (ROW_ID, SUBJECT_ID, *ADMISSION.fields),
    natural_key="hadm_id",
    foreign_keys=(_PATIENT_FK,),
)
ICU_STAYS = Table(
    "icustays",
    (ROW_ID, SUBJECT_ID, HADM_ID, *ICU_STAY.fields),
    natural_key="icustay_id",
    foreign_keys=(_PATIENT_FK, _ADMISSION_FK),
)
DIAGNOSES = Table(
    "diagnoses_icd",
    (ROW_ID, SUBJECT_ID, HADM_ID, *_CODE_FIELDS),
    foreign_keys=(_PATIENT_FK, _ADMISSION_FK, _DICTIONARY_FK),
)
NOTES = Table(
    "noteevents", (ROW_ID, *NOTE.fields), foreign_keys=(_PATIENT_FK, _ADMISSION_FK)
)

# Parent tables load before their children; tables within a stage do not depend on each other.
TABLE_LOAD_STAGES = (
    (PATIENTS, DICTIONARY),
    (ADMISSIONS,),
    (ICU_STAYS, DIAGNOSES, NOTES),
)
TABLES = {table.name: table for stage in TABLE_LOAD_STAGES for table in stage}

# Record tables with a natural key, those covered by a patient document, and all record tables.
KEYED_TABLES = (PATIENTS, ADMISSIONS, ICU_STAYS)
PATIENT_TABLES = (*KEYED_TABLES, DIAGNOSES)
RECORD_TABLES = (*PATIENT_TABLES, NOTES)

COLLECTIONS = {"patient_docs": PATIENT, "note_docs": NOTE}

SCHEMAS: dict[str, StructType] = {
    **{name: table.schema for name, table in TABLES.items()},
    **{name: level.schema for name, level in COLLECTIONS.items()},
    "icd9_code_mapping": _to_struct_type(
        (Field("raw_code", TEXT), Field("icd9_code", TEXT))
    ),
    "patient_json": _to_struct_type(
        (Field("record_no", BIGINT), Field("json_text", TEXT))
    ),
    "note_json_files": _to_struct_type(
        (Field("file_no", BIGINT), Field("json_text", TEXT))
    ),
    "patient_json_files": _to_struct_type(
        (Field("file_no", BIGINT), Field("json_text", TEXT))
    ),
    "diagnosis_backlog": DIAGNOSES.schema,
    "csv_records": _to_struct_type(
        (
            Field("delivery_no", BIGINT),
            Field("target_table", TEXT),
            Field("record_no", BIGINT),
            Field("csv_text", TEXT),
        )
    ),
}
