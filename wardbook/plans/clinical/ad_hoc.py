"""Ad hoc queries: SQL scripts over the tables and searches over the document collections."""

from __future__ import annotations

import re
from collections.abc import Sequence
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wardbook.functions.json_text import to_json_text
from wardbook.functions.nested import coalesce_to_empty, prune_type
from wardbook.model import TABLES
from wardbook.operators.sampling import sample_by_key
from wardbook.plans.clinical.shared import IDENTITY_COLUMNS
from wardbook.sources.datasets import Datasets, Source
from wardbook.sources.files import Location

# A semicolon terminates a statement unless it is inside a comment or quotes.
_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
_QUOTED_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_STATEMENT_PATTERN = re.compile(
    f"(?:{_COMMENT_PATTERN}|{_QUOTED_PATTERN}|[^;])+", re.DOTALL
)


def run_sql_script(
    spark: SparkSession, source: Source, script: str | None = None
) -> DataFrame:
    """Run a Spark SQL script over the six tables and return the result of its last statement.

    The tables are exposed as read-only temporary views. If `script` is None, runs the bundled
    example, which counts patients.
    """
    if script is None:
        sql_text = (
            resources.files(__package__)
            .joinpath("example_script.sql")
            .read_text("utf-8")
        )
    else:
        sql_text = Location(spark, script).read_text()
    statements = [
        statement
        for statement in _STATEMENT_PATTERN.findall(sql_text)
        if re.sub(_COMMENT_PATTERN, "", statement, flags=re.DOTALL).strip()
    ]
    if not statements:
        raise ValueError(f"{script} holds no SQL statement")

    register_views(spark, source)
    for statement in statements[:-1]:
        # Queries are lazy, so force execution with a noop write to surface runtime errors.
        spark.sql(statement).write.format("noop").mode("append").save()
    return spark.sql(statements[-1])


def register_views(
    spark: SparkSession, source: Source, names: Sequence[str] = (*TABLES,)
) -> None:
    """Register the named datasets as temporary views, dropping the view of any missing dataset."""
    datasets = Datasets(spark, source)
    for name in names:
        if name in datasets:
            # Without the projection, Spark would allow INSERT to write to the underlying files.
            datasets[name].select("*").createOrReplaceTempView(name)
        else:
            spark.catalog.dropTempView(name)


def find_documents(
    spark: SparkSession,
    source: Source,
    collection: str = "patient_docs",
    where: Column | str = "gender = 'F'",
    fields: Sequence[str] = (
        "subject_id",
        "admissions.hadm_id",
        "admissions.admittime",
    ),
) -> DataFrame:
    """Filter a collection and project the dotted paths in `fields`, serializing arrays as JSON.

    The filter is applied before the projection, so it can reference any field of the document.
    """
    matching = Datasets(spark, source)[collection].filter(where)
    top_level_columns = dict.fromkeys(path.partition(".")[0] for path in fields)
    return _arrays_to_json(
        matching.to(prune_type(matching.schema, fields)).select(*top_level_columns)
    )


def project_nested_icustays(
    spark: SparkSession, source: Source, path: str = "admissions.icustays"
) -> DataFrame:
    """Project one nested path from every patient document, preserving the enclosing arrays."""
    return _arrays_to_json(
        Datasets(spark, source).fields("patient_docs", "subject_id", path)
    )


def lookup_note_patients(spark: SparkSession, source: Source) -> DataFrame:
    """Left join each note document to its patient, as an array of zero or one patient documents."""
    datasets = Datasets(spark, source)
    notes = datasets.fields(
        "note_docs", "subject_id", "hadm_id", "charttime", "category"
    )
    patients = datasets.fields("patient_docs", *IDENTITY_COLUMNS).select(
        "subject_id", F.array(F.struct(*IDENTITY_COLUMNS)).alias("patient")
    )
    return notes.join(patients, "subject_id", "left").withColumn(
        "patient", coalesce_to_empty("patient")
    )


def sample_patients(
    spark: SparkSession, source: Source, size: int = 100, seed: int = 1
) -> DataFrame:
    """Return a deterministic random sample of patients for spot checks."""
    return sample_by_key(Datasets(spark, source)["patients"], "subject_id", size, seed)


def _arrays_to_json(documents: DataFrame) -> DataFrame:
    array_columns = [
        field.name
        for field in documents.schema
        if isinstance(field.dataType, ArrayType)
    ]
    return documents.withColumns({name: to_json_text(name) for name in array_columns})
