from collections import Counter

from tests.support import (
    assert_same_rows,
    frozen,
    select_fields,
    read_csv_report,
    collect_rows,
    write_records,
)
from wardbook import Store
from wardbook.plans.migration.reshaping import (
    migrate_note_documents,
    migrate_patient_documents,
)
from wardbook.plans.quality.query_forms import QUERY_PAIRS, compare_query_forms
from wardbook.plans.quality.reconciliation import reconcile_nesting, reconcile_notes
from wardbook.plans.quality.table_checks import check_table_constraints
from wardbook.plans.quality.validation import validate_migration


def test_table_and_document_queries_are_compared_as_multisets(spark, awkward, tmp_path):
    expected = []
    for table_query, doc_query in QUERY_PAIRS:
        assert doc_query.__name__ == f"doc_{table_query.__name__}"
        options = {"limit": None} if table_query.__name__ == "notes_in_category" else {}
        results = [
            query(spark, awkward.path, **options) for query in (table_query, doc_query)
        ]
        common_cols = set(results[0].columns) & set(results[1].columns)
        left, right = (
            Counter(frozen(select_fields(row, common_cols)) for row in collect_rows(df))
            for df in results
        )
        expected.append(
            {
                "query_name": table_query.__name__,
                "table_rows": left.total(),
                "document_rows": right.total(),
                "only_tables": (left - right).total(),
                "only_documents": (right - left).total(),
                "agree": left == right,
            }
        )
    assert len(expected) == 20
    assert_same_rows(compare_query_forms(spark, awkward.path, tmp_path), expected)
    expected_csv = [
        {name: str(value).lower() for name, value in row.items()} for row in expected
    ]
    assert_same_rows(
        read_csv_report(Store(spark, tmp_path), "query_comparison"), expected_csv
    )


def test_correct_migration_passes_all_checks(spark, tmp_path):
    keys = {
        "row_id": 1,
        "subject_id": 1,
        "hadm_id": 2,
        "icustay_id": 3,
        "icd9_code": "4019",
    }
    store_path = write_records(
        tmp_path,
        patients=[keys, {"row_id": 2, "subject_id": 5}],
        d_icd_diagnoses=[keys | {"long_title": "Hypertension"}],
        **dict.fromkeys(
            ("admissions", "icustays", "diagnoses_icd", "noteevents"), [keys]
        ),
    ).path
    migrate_patient_documents(spark, store_path, store_path)
    migrate_note_documents(spark, store_path, store_path)

    sections = collect_rows(validate_migration(spark, store_path, store_path))
    assert [(row["failures"], row["passed"]) for row in sections] == [(0, True)] * 5
    report = read_csv_report(Store(spark, store_path), "validation_report")
    assert len(report) == 20
    expected_row = dict(
        section="counts", check="patients", expected="2", found="2", passed="true"
    )
    assert expected_row in report
    assert reconcile_notes(spark, store_path).isEmpty()


def test_sampled_reconciliation_is_subset_of_full_reconciliation(spark, awkward):
    all_rows = collect_rows(reconcile_nesting(spark, awkward.path))
    sampled_rows = collect_rows(reconcile_nesting(spark, awkward.path, sample_size=7))
    assert len(sampled_rows) == 7
    assert all(row in all_rows for row in sampled_rows)


def test_valid_tables_satisfy_all_constraints(spark, records):
    results = collect_rows(check_table_constraints(spark, records.path))
    assert Counter(row["rule"] for row in results) == {
        "not_null": 17,
        "length": 19,
        "unique": 10,
    }
    assert all(row["ok"] for row in results)


def test_constraint_violations_are_counted(spark, tmp_path):
    patients = [
        {"row_id": 1, "subject_id": 1, "gender": "😀"},
        {"row_id": 2, "subject_id": 1, "gender": "female"},
        {"row_id": None, "subject_id": 1},
        {"row_id": None, "subject_id": 2},
    ]
    results_df = check_table_constraints(
        spark, write_records(tmp_path, patients=patients).path
    )
    assert set(map(tuple, results_df.filter("NOT ok").drop("ok").collect())) == {
        ("patients", "unique", "subject_id", 2),
        ("patients", "not_null", "row_id", 2),
        ("patients", "length", "gender", 1),
    }
