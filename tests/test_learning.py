import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests import by_hand
from tests.support import select_fields, read_csv_report, collect_rows, write_records
from wardbook import Store
from wardbook.plans.learning import mortality
from wardbook.plans.learning.cohorts import group_patients_by_diagnoses
from wardbook.plans.learning.holdout import is_held_out
from wardbook.plans.learning.mortality import predict_hospital_death
from wardbook.plans.learning.note_categories import classify_note_category


def _overwrite_held_out_values(spark, records, table: str, column: str, value) -> dict:
    dataframes = dict(Store(spark, records.path))
    updated_col = F.when(is_held_out(), value).otherwise(F.col(column))
    return dataframes | {table: dataframes[table].withColumn(column, updated_col)}


def test_mortality_model_meets_auc_and_calibration_thresholds(
    spark, large_sample, tmp_path
):
    risks_df = predict_hospital_death(spark, large_sample.path, tmp_path)
    died, risk = (risks_df.toArrow()[name].to_numpy() for name in ("died", "risk"))
    pairwise_diffs = risk[died == 1][:, None] - risk[died == 0]
    auc = (np.sign(pairwise_diffs).mean() + 1) / 2
    assert auc >= 0.75
    assert abs(risk.mean() - died.mean()) <= 0.03
    (metrics,) = read_csv_report(Store(spark, tmp_path), "death_risk_quality")
    assert float(metrics["auc"]) == pytest.approx(auc, abs=0.002)


def test_scores_all_held_out_admissions_without_label_leakage(spark, awkward):
    risks = {
        row.hadm_id: row.risk
        for row in predict_hospital_death(spark, awkward.path).collect()
    }
    assert risks.keys() == {
        row["hadm_id"]
        for row in awkward["admissions"]
        if row["subject_id"] % 5 == 0 and row["hospital_expire_flag"] in (0, 1)
    }
    assert risks and all(0 <= risk <= 1 for risk in risks.values())

    label_col = "hospital_expire_flag"
    flipped_source = _overwrite_held_out_values(
        spark, awkward, "admissions", label_col, 1 - F.col(label_col)
    )
    flipped_risks = {
        row.hadm_id: row.risk
        for row in predict_hospital_death(spark, flipped_source).collect()
    }
    assert flipped_risks == pytest.approx(risks, abs=1e-9)


def _write_emergency_mortality_records(directory):
    """Write synthetic admissions with 75% mortality for emergencies and 25% for the rest."""
    admissions = [
        {
            "row_id": n,
            "subject_id": n,
            "hadm_id": n,
            "admission_type": "EMERGENCY" if n < 100 else "ELECTIVE",
            "hospital_expire_flag": int((n < 100) == (n % 4 > 0)),
        }
        for n in range(200)
    ]
    return write_records(directory, admissions=admissions)


def test_risk_scoring_works_after_session_uses_observation(spark, tmp_path):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    risks = collect_rows(
        predict_hospital_death(spark, _write_emergency_mortality_records(tmp_path).path)
    )
    assert sorted(row["hadm_id"] for row in risks) == list(range(0, 200, 5))
    assert all(0 <= row["risk"] <= 1 for row in risks)
    emergency_risks = [row["risk"] for row in risks if row["hadm_id"] < 100]
    assert min(emergency_risks) > max(
        row["risk"] for row in risks if row["hadm_id"] >= 100
    )


def test_risk_matches_logistic_regression_probability(spark):
    training_rows = [
        (int(n % 7 + n % 2 > 4), Vectors.dense(n % 7, n % 3)) for n in range(60)
    ]
    model = LogisticRegression(regParam=0.1).fit(
        spark.createDataFrame(training_rows, ["label", "features"])
    )
    cases = [(0.0, 0), (4.5, 2), (-3.0, 1), (1e6, 0), (-1e6, 0)]
    risk_col = mortality._predict_probability(model, ["age", "codes"])
    risks = (
        spark.createDataFrame(cases, "age double, codes long")
        .select(risk_col)
        .collect()
    )
    expected = [model.predictProbability(Vectors.dense(case))[1] for case in cases]
    assert [value for (value,) in risks] == pytest.approx(expected, abs=1e-12)


def test_risk_defaults_to_one_half_without_training_data(spark, tmp_path):
    admission = {"row_id": 1, "subject_id": 5, "hadm_id": 1, "hospital_expire_flag": 1}
    risks_df = predict_hospital_death(
        spark, write_records(tmp_path, admissions=[admission]).path
    )
    assert collect_rows(risks_df) == [{"hadm_id": 1, "died": 1, "risk": 0.5}]


def test_note_classifier_meets_holdout_accuracy_threshold(spark, sample, tmp_path):
    predictions = collect_rows(classify_note_category(spark, sample.path, tmp_path))
    labeled_notes = [row for row in predictions if row["category"] is not None]
    accuracy = sum(row["predicted"] == row["category"] for row in labeled_notes) / len(
        labeled_notes
    )
    assert accuracy >= 0.75
    (metrics,) = read_csv_report(Store(spark, tmp_path), "note_category_quality")
    assert float(metrics["accuracy"]) == pytest.approx(accuracy)


def test_note_prediction_depends_only_on_text(spark, awkward):
    def predict_categories(source) -> dict:
        return dict(
            classify_note_category(spark, source)
            .select("row_id", "predicted")
            .collect()
        )

    notes = awkward["noteevents"]
    notes_to_score = [
        note
        for note in notes
        if note["subject_id"] % 5 == 0 or note["category"] is None
    ]
    predictions = predict_categories(awkward.path)
    assert predictions.keys() == {note["row_id"] for note in notes_to_score}
    assert set(predictions.values()) <= {
        note["category"] for note in notes if note not in notes_to_score
    }
    for same_text_notes in by_hand.group_rows(notes_to_score, "text").values():
        assert len({predictions[note["row_id"]] for note in same_text_notes}) == 1
    assert (
        predict_categories(
            _overwrite_held_out_values(spark, awkward, "noteevents", "category", "New")
        )
        == predictions
    )


def test_predicts_rare_category_with_distinct_vocabulary(spark, tmp_path):
    common_notes = [
        (1, "A", f"calm night in bed {'abcde'[n % 5]}") for n in range(5_000)
    ]
    rare_notes = [(2, "Rare", "quill zephyr fjord sphinx")] * 4
    held_out_notes = [
        (5, "Rare", "quill zephyr fjord sphinx"),
        (5, "A", "calm night unheard of"),
    ]
    notes = [
        {"row_id": row_id, "subject_id": subject_id, "category": category, "text": text}
        for row_id, (subject_id, category, text) in enumerate(
            common_notes + rare_notes + held_out_notes
        )
    ]
    result = classify_note_category(
        spark, write_records(tmp_path, noteevents=notes).path
    )
    assert sorted(result.drop("row_id").collect()) == [("A", "A"), ("Rare", "Rare")]


@pytest.mark.parametrize("training_category", [None, "ECG"])
def test_note_classifier_handles_zero_or_one_training_label(
    spark, tmp_path, training_category
):
    notes = [
        {"row_id": 1, "subject_id": 5, "category": "Nursing", "text": "calm night"},
        {"row_id": 2, "subject_id": 6, "category": training_category, "text": None},
    ]
    result = classify_note_category(
        spark, write_records(tmp_path, noteevents=notes).path
    )
    assert {row["predicted"] for row in collect_rows(result)} == {training_category}


def _get_known_code_sets(records) -> dict[int, frozenset]:
    known_codes = {row["icd9_code"] for row in records["d_icd_diagnoses"]}
    rows = [row for row in records["diagnoses_icd"] if row["icd9_code"] in known_codes]
    diagnoses_by_subject = by_hand.group_rows(rows, "subject_id")
    return {
        subject_id: frozenset(row["icd9_code"] for row in diagnoses)
        for subject_id, diagnoses in diagnoses_by_subject.items()
    }


def test_assigns_cohort_to_every_patient_with_known_code(spark, records):
    code_sets = _get_known_code_sets(records)
    patients = collect_rows(group_patients_by_diagnoses(spark, records.path))
    assert sorted(
        tuple(select_fields(row, ["subject_id", "code_count"]).values())
        for row in patients
    ) == (sorted((subject_id, len(codes)) for subject_id, codes in code_sets.items()))
    assert {row["group_no"] for row in patients} <= set(range(8))
    code_set_cohort_pairs = {
        (code_sets[row["subject_id"]], row["group_no"]) for row in patients
    }
    assert len(code_set_cohort_pairs) == len(set(code_sets.values()))


def test_within_cohort_variance_is_below_total_variance(spark, large_sample):
    code_sets = _get_known_code_sets(large_sample)
    index_by_code = {
        code: index for index, code in enumerate(frozenset().union(*code_sets.values()))
    }
    patients = collect_rows(group_patients_by_diagnoses(spark, large_sample.path))
    vectors = np.zeros((len(patients), len(index_by_code)), np.float32)
    for vector, patient in zip(vectors, patients):
        vector[[index_by_code[code] for code in code_sets[patient["subject_id"]]]] = 1

    cohort_ids, assignments = np.unique(
        [row["group_no"] for row in patients], return_inverse=True
    )
    cohort_centroids = [
        vectors[assignments == n].mean(0) for n in range(len(cohort_ids))
    ]
    centroids = np.array([*cohort_centroids, vectors.mean(0)])
    squared_distances = (
        vectors.sum(1)[:, None] - 2 * vectors @ centroids.T + (centroids**2).sum(1)
    )
    assigned_distances = squared_distances[np.arange(len(patients)), assignments]
    assert assigned_distances.sum() <= 0.96 * squared_distances[:, -1].sum()
    assert (assigned_distances <= squared_distances[:, :-1].min(1)).mean() >= 0.9
