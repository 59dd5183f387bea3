"""Test quality checks and analytics on small synthetic inputs with hard-coded expected reports."""

from datetime import datetime, timedelta
from decimal import Decimal

from tests.support import rows, write_records
from wardbook.plans.analytics.diagnoses import frequent_diagnosis_sets
from wardbook.plans.analytics.icu import icu_stay_lengths
from wardbook.plans.analytics.identities import count_patient_mismatches
from wardbook.plans.quality import reconciliation, table_checks


def at(hours: int, seconds: int = 0) -> datetime:
    """Return a timestamp offset into the weekend when DST starts in the session time zone."""
    return datetime(2150, 3, 7) + timedelta(hours=hours, seconds=seconds)


def test_counts_and_nulls_are_reconciled_by_element_and_by_document(spark, tmp_path):
    untitled_admission = {"hadm_id": 10, "diagnoses_icd": [{"icd9_code": "4019"}]}
    documents = rows(
        "subject_id dod admissions",
        (1, at(0), [untitled_admission, {"hadm_id": 11}]),
        (2,),
    )
    source = write_records(
        tmp_path,
        patients=documents,
        patient_docs=documents,
        admissions=rows("subject_id hadm_id", (1, 10), (1, 11)),
        diagnoses_icd=rows("subject_id hadm_id icd9_code", (1, 10, "4019")),
        noteevents=rows("subject_id hadm_id", (1, 10)),
    ).path
    assert sorted(reconciliation.reconcile_counts(spark, source).collect()) == [
        ("admissions", 2, 2, True),
        ("diagnoses_icd", 1, 1, True),
        ("icustays", 0, 0, True),
        ("noteevents", 1, 0, False),
        ("patients", 2, 2, True),
    ]
    report_df = reconciliation.reconcile_nulls(spark, source)
    null_counts_df = report_df.select(
        "label", "table_nulls", "element_nulls", "document_nulls", "ok"
    )
    assert sorted(null_counts_df.collect()) == [
        ("admissions.deathtime", 2, 2, 2, True),
        ("diagnoses_icd.icd9_code", 0, 1, 2, False),
        ("icustays.outtime", 0, 0, 2, True),
        ("noteevents.chartdate", 1, 0, 0, False),
        ("patients.dod", 1, 1, 1, True),
        ("patients.dod_hosp", 2, 2, 2, True),
    ]


def test_values_are_compared_only_for_records_on_both_sides(spark, tmp_path):
    source = write_records(
        tmp_path,
        patients=rows(
            "subject_id gender dob", (1, "F", at(0)), (2, "M", None), (3, "F", None)
        ),
        patient_docs=rows(
            "subject_id gender dob", (1, "f", None), (2, None, None), (4, "M", None)
        ),
    )
    mismatches_df = reconciliation.reconcile_values(spark, source.path).filter("NOT ok")
    assert sorted(mismatches_df.select("label", "compared", "differing").collect()) == [
        ("patients.dob", 2, 1),
        ("patients.gender", 2, 2),
    ]


def test_time_rules_skip_null_timestamps_and_allow_admission_on_date_of_death(
    spark, tmp_path
):
    source = write_records(
        tmp_path,
        patients=rows("subject_id dod", (1, at(0))),
        admissions=rows(
            "subject_id hadm_id admittime dischtime",
            (1, 10, at(9), at(20)),
            (1, 11, at(30), at(2)),
        ),
        icustays=rows(
            "subject_id hadm_id icustay_id intime outtime",
            (1, 10, 100, at(8), at(20)),
            (1, 99, 101, at(5), at(4)),
        ),
    )
    report_df = table_checks.check_time_rules(spark, source.path).filter("checked > 0")
    assert sorted(
        report_df.select("table_name", "rule", "checked", "violations").collect()
    ) == [
        ("admissions", "ends_before_start", 2, 1),
        ("admissions", "starts_after_death", 2, 1),
        ("icustays", "ends_after_discharge", 1, 0),
        ("icustays", "ends_before_start", 2, 1),
        ("icustays", "starts_before_admission", 1, 1),
    ]


def test_duplicates_and_patient_mismatches_are_counted_by_group(spark, tmp_path):
    null_code_row = (1, 10, None)
    mismatched_row = (2, 10, "seen")
    source = write_records(
        tmp_path,
        admissions=rows("subject_id hadm_id", (1, 10)),
        diagnoses_icd=rows(
            "subject_id hadm_id icd9_code", (1, 10, ""), null_code_row, null_code_row
        ),
        noteevents=rows(
            "subject_id hadm_id text",
            mismatched_row,
            mismatched_row,
            (2, 10, "Seen"),
            (2, 99),
        ),
    ).path
    duplicates_df = table_checks.records_entered_twice(spark, source)
    assert sorted(
        duplicates_df.select("table_name", "first_row_id", "row_count").collect()
    ) == [
        ("diagnoses_icd", 2, 2),
        ("noteevents", 1, 2),
    ]
    assert count_patient_mismatches(spark, source).collect() == [
        ("noteevents", 10, 2, 1, 3)
    ]


def test_length_of_stay_check_tolerates_rounding_in_last_digit(spark, tmp_path):
    outtimes = [at(36), at(36, seconds=8), at(36, seconds=9), at(-12), None]
    stays = [
        (1, 10, n, at(0), outtime, Decimal("1.5")) for n, outtime in enumerate(outtimes)
    ]
    columns = "subject_id hadm_id icustay_id intime outtime los"
    source = write_records(tmp_path, icustays=rows(columns, *stays))
    lengths_df = icu_stay_lengths(spark, source.path).orderBy("icustay_id")
    assert lengths_df.select(
        "computed_los", "implied_outtime", "consistent"
    ).collect() == [
        (1.5, at(36), True),
        (129_608 / 86_400, at(36), True),
        (129_609 / 86_400, at(36), False),
        (-0.5, at(36), False),
        (None, at(36), None),
    ]


def test_frequent_itemsets_deduplicate_codes_and_exclude_uncoded_admissions(
    spark, tmp_path
):
    baskets = [["a", "a", "b", "c"], ["a", "b"], ["a", "d", "d"], ["c"], [None]]
    codes = [
        (1, hadm_id, code) for hadm_id, basket in enumerate(baskets) for code in basket
    ]
    source = write_records(
        tmp_path, diagnoses_icd=rows("subject_id hadm_id icd9_code", *codes)
    )
    assert sorted(
        frequent_diagnosis_sets(spark, source.path, min_admissions=2).collect()
    ) == [
        (["a"], 1, 3, 0.75),
        (["a", "b"], 2, 2, 0.5),
        (["b"], 1, 2, 0.5),
        (["c"], 1, 2, 0.5),
    ]
