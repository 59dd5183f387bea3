import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, collect_rows
from wardbook import Store
from wardbook.catalog import discover_jobs
from wardbook.cli import main
from wardbook.plans.clinical.table_queries import admissions_with_any_note


def test_passes_options_to_job_and_writes_result(spark, awkward, tmp_path):
    output = str(tmp_path / "result")
    options = [
        "--source",
        awkward.path,
        "--categories",
        "ECG",
        "Nursing",
        "--output",
        output,
    ]
    assert main(["admissions_with_any_note", *options]) == 0
    expected = collect_rows(
        admissions_with_any_note(spark, awkward.path, ["ECG", "Nursing"])
    )
    assert_same_rows(pq.read_table(output).to_pylist(), expected)


def test_job_writes_to_target_and_prints_result(spark, awkward, tmp_path, capsys):
    store_args = ["--source", awkward.path, "--target", str(tmp_path)]
    update_args = [
        "--table",
        "patients",
        "--condition",
        "true",
        "--assignments",
        '{"gender": "U"}',
    ]
    assert main(["update_table", *store_args, *update_args]) == 0
    assert "updated" in capsys.readouterr().out
    assert {
        row["gender"] for row in collect_rows(Store(spark, tmp_path)["patients"])
    } == {"U"}


def test_validation_exits_with_failure_only_when_counts_differ(
    spark, awkward, empty, capsys
):
    assert main(["validate_migration", "--source", empty.path]) == 0
    assert main(["validate_migration", "--source", awkward.path]) == 1
    assert "equally many" in capsys.readouterr().err


def test_missing_input_is_reported_in_one_line(spark, tmp_path, capsys):
    assert main(["patient_roster", "--source", str(tmp_path)]) == 1
    assert capsys.readouterr().err.endswith(
        f": {tmp_path} holds no dataset named patients\n"
    )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_jobs())
