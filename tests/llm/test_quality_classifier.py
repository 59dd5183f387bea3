import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_prose,
)
from wardbook.llm.quality_classifier import (
    CALIBRATION_STEPS,
    STATISTICS,
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_regression,
    score_quality,
    compute_text_statistics,
)

LABELS_SCHEMA = "doc_id long, quality int"


def text_of(n: int) -> str:
    """Return synthetic prose, or one of three kinds of low-quality text if n is a multiple of 3."""
    text = generate_prose(n, 40 + n % 200)
    low_quality_texts = [
        " | ".join(text.split()),
        text.upper().replace(" ", "!! "),
        "buy " * (40 + n % 200),
    ]
    return text if n % 3 else low_quality_texts[n // 3 % 3]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, text_of(n)) for n in range(300)]
    labels = [(n, int(n % 3 > 0)) for n in range(300)] + [
        (None, 0),
        (1, None),
        (2, 1),
        (777, 0),
    ]
    documents_df = create_documents_df(
        spark, [*rows, rows[0], *make_edge_case_documents()]
    )
    return fit_quality_model(documents_df, spark.createDataFrame(labels, LABELS_SCHEMA))


def test_text_statistics_match_hand_computed_values():
    empty_stats, text_stats = compute_text_statistics(
        pa.array(["", "Go go, GO go,\n12345 #"])
    )
    sqrt_ratios = np.sqrt([3 / 21, 5 / 21, 2 / 21, 1 / 21, 1 / 21, 5 / 6, 2 / 6, 1 / 6])
    assert text_stats == pytest.approx([*sqrt_ratios, np.log1p(6), np.log1p(16 / 6)])
    assert empty_stats.tolist() == [0] * len(STATISTICS)


def test_random_features_approximate_the_gaussian_kernel():
    scales = np.array([1.0, 3.0])
    points = np.random.default_rng(1).normal(size=(20, 2))
    features = FourierFeatures.draw(scales, 20_000, seed=0)(points)
    squared_distances = (((points[:, None] - points) / scales) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 2), abs=0.04
    )


@given(
    st.lists(st.tuples(st.integers(1, 5), st.integers(0, 5)), min_size=1, max_size=8)
)
def test_isotonic_regression_matches_min_max_formula(bins):
    counts, positives = np.array(
        [(count, min(num_positive, count)) for count, num_positive in bins]
    ).T
    num_bins = len(bins)

    def min_positive_rate(start, min_end):
        return min(
            positives[start:end].sum() / counts[start:end].sum()
            for end in range(min_end, num_bins + 1)
        )

    expected = [
        max(min_positive_rate(start, i) for start in range(i))
        for i in range(1, num_bins + 1)
    ]
    assert fit_isotonic_regression(counts, positives) == pytest.approx(expected)


def test_aggregated_normal_equations_give_ridge_solution(model):
    design = model.features(compute_text_statistics(pa.array(map(text_of, range(300)))))
    targets = (np.arange(300) % 3 > 0) - 2 / 3
    gradient = design.T @ (design @ model.weights - targets) + 0.1 * model.weights
    assert np.abs(gradient).max() < 1e-8


def test_calibration_matches_leave_one_out_refit(spark):
    texts = [f"{text_of(n)} {generate_prose(n, 5)}" for n in range(60)]
    labels = np.array([(n % 3 > 0) != (n % 7 == 0) for n in range(60)], int)
    labels_df = spark.createDataFrame(list(enumerate(labels.tolist())), LABELS_SCHEMA)
    model = fit_quality_model(
        create_documents_df(spark, enumerate(texts)), labels_df, feature_count=16
    )
    design = model.features(compute_text_statistics(pa.array(texts)))
    targets = labels - labels.mean()

    def leave_one_out_score(n: int) -> float:
        train_design = np.delete(design, n, axis=0)
        inverse = np.linalg.pinv(
            train_design.T @ train_design + 0.1 * np.eye(16), hermitian=True
        )
        return design[n] @ inverse @ train_design.T @ np.delete(targets, n)

    quantized_scores = np.round(
        np.clip([*map(leave_one_out_score, range(60))], -1, 1) * CALIBRATION_STEPS
    )
    knots, knot_indices = np.unique(
        quantized_scores / CALIBRATION_STEPS, return_inverse=True
    )
    probabilities = fit_isotonic_regression(
        np.bincount(knot_indices), np.bincount(knot_indices, labels).astype(int)
    )
    assert model.knots == pytest.approx(knots) and model.chances == pytest.approx(
        probabilities
    )


def test_classifies_unseen_documents_accurately(spark, model):
    scored_df = score_quality(
        create_documents_df(spark, [(n, text_of(n)) for n in range(1000, 1300)]), model
    )
    assert (
        np.mean(
            [(row.score >= 0.7) == (row.doc_id % 3 > 0) for row in scored_df.collect()]
        )
        > 0.98
    )


def test_edge_case_scores_are_valid_and_equal_for_identical_texts(spark, model):
    scored = score_quality(
        create_documents_df(spark, make_edge_case_documents()), model
    ).collect()
    assert len(scored) == len(make_edge_case_documents()) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert len({(row.text or "", row.score) for row in scored}) == len(
        {r.text or "" for r in scored}
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1), ([(1, 0)], 0), ([(1, 1), (2, 1)], 1)]
)
def test_empty_or_single_class_labels_give_constant_score(spark, labels, score):
    documents_df = create_documents_df(
        spark, [(1, generate_prose(1, 50)), (2, None), (3, "x")]
    )
    model = fit_quality_model(
        documents_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert {row.score for row in score_quality(documents_df, model).collect()} == {
        score
    }
