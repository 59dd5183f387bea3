import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.support import assert_same_rows, collect_rows, read_data_files
from wardbook import Store
from wardbook.errors import MissingInputError
from wardbook.functions.sql_text import insert_statement
from wardbook.model import TABLES
from wardbook.plans.loading import sql_scripts
from wardbook.sources.exports import SCRIPT_FOOTER, SCRIPT_HEADER

SCRIPT_SIZE = 100


def _build_expected_statements(table_name: str, rows: list[dict]) -> list[dict]:
    return [
        {
            "row_id": row["row_id"],
            "statement": by_hand.build_insert_statement(table_name, row),
        }
        for row in by_hand.numbered(rows)
    ]


def _build_expected_scripts(statements: list[dict]) -> list[str]:
    lines = [row["statement"] for row in statements]
    return [
        SCRIPT_HEADER
        + "\n".join(lines[start : start + SCRIPT_SIZE])
        + SCRIPT_FOOTER
        + "\n"
        for start in range(0, len(lines), SCRIPT_SIZE)
    ]


def test_converts_patient_json_to_scripts_with_parent_tables_first(
    spark, records, tmp_path
):
    tables = by_hand.flatten(
        by_hand.parse_patient_documents(records, times_as_sent=True).values()
    )
    normalize_code = by_hand.build_code_normalizer(records)
    for row in tables["diagnoses_icd"]:
        row["icd9_code"] = normalize_code(row["icd9_code"])
    expected = {
        name: _build_expected_statements(name, rows) for name, rows in tables.items()
    }

    result_df = sql_scripts.convert_patient_json_to_sql(
        spark, records.path, tmp_path, script_size=SCRIPT_SIZE
    )
    assert_same_rows(
        result_df,
        [row | {"table_name": name} for name, rows in expected.items() for row in rows],
    )
    expected_scripts = [
        script for rows in expected.values() for script in _build_expected_scripts(rows)
    ]
    assert (
        read_data_files(Store(spark, tmp_path), "patient_scripts") == expected_scripts
    )


def test_converts_note_json_to_scripts(spark, records, tmp_path):
    expected = _build_expected_statements(
        "noteevents", by_hand.notes(records, times_as_sent=True)
    )
    result_df = sql_scripts.convert_note_json_to_sql(
        spark, records.path, tmp_path, script_size=SCRIPT_SIZE
    )
    assert_same_rows(result_df, expected)
    assert read_data_files(
        Store(spark, tmp_path), "note_scripts"
    ) == _build_expected_scripts(expected)


def test_corrected_input_takes_precedence_and_overwrites_scripts(
    spark, awkward, tmp_path
):
    source = dict(Store(spark, awkward.path))
    sql_scripts.convert_note_json_to_sql(spark, source, tmp_path)
    source["note_json_files_corrected"] = spark.range(1).select(
        F.col("id").alias("file_no"),
        F.lit('[{"subject_id": 1, "hadm_id": 2}]').alias("json_text"),
    )
    statements = collect_rows(
        sql_scripts.convert_note_json_to_sql(spark, source, tmp_path)
    )
    assert len(statements) == 1
    assert read_data_files(
        Store(spark, tmp_path), "note_scripts"
    ) == _build_expected_scripts(statements)


def test_note_input_is_optional_and_patient_input_is_required(spark, tmp_path):
    assert collect_rows(sql_scripts.convert_note_json_to_sql(spark, {}, tmp_path)) == []
    assert "note_scripts" not in Store(spark, tmp_path)
    with pytest.raises(MissingInputError):
        sql_scripts.convert_patient_json_to_sql(spark, {}, tmp_path)


def test_sql_dump_round_trips_all_values(spark, awkward, tmp_path):
    statements_df = sql_scripts.dump_tables_to_sql(
        spark, awkward.path, tmp_path, SCRIPT_SIZE
    )
    assert statements_df.count() == sum(len(awkward[name]) for name in TABLES)
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.from_arrow(awkward.sql(f"FROM {name} LIMIT 0")).create(name)
        for script in read_data_files(Store(spark, tmp_path), "table_scripts"):
            # DuckDB does not support deferred constraints.
            conn.execute(script.replace("SET CONSTRAINTS ALL DEFERRED;", "", 1))
        for name in TABLES:
            assert_same_rows(
                pa.table(conn.table(name).arrow()).to_pylist(), awkward[name]
            )


def test_booleans_render_as_unquoted_literals(spark):
    df = spark.sql("SELECT true AS a, false AS b, CAST(NULL AS BOOLEAN) AS c")
    statement = df.select(insert_statement("t", df.schema)).first()[0]
    assert statement == "INSERT INTO t (a, b, c) VALUES (TRUE, FALSE, NULL);"
