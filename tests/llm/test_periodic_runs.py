"""Compare periodic runs with a brute-force search over all starts and periods on synthetic text."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_prose,
    split_words,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows
from wardbook.llm import tandem_repeats
from wardbook.llm.periodic_runs import collapse_periodic_runs, most_repetitive


def find_runs_by_brute_force(
    words: list, min_words: int = 6, min_periods: int = 4
) -> list[dict]:
    symbols = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_periods + 1):
        boundaries = np.flatnonzero(
            np.r_[True, symbols[:-period] != symbols[period:], True]
        )
        lengths = np.diff(boundaries) - 1 + period
        for i in np.flatnonzero(lengths >= max(min_words, min_periods * period)):
            periods.setdefault((int(boundaries[i]), int(lengths[i])), period)
    runs = [
        dict(start=start, length=n, period=period)
        for (start, n), period in periods.items()
    ]
    return sorted(runs, key=lambda run: (run["start"], run["period"]))


def get_retained_words(words: list[str], runs: list[dict]) -> list[str]:
    dropped = {
        r["start"] + offset for r in runs for offset in range(r["period"], r["length"])
    }
    return [word for i, word in enumerate(words) if i not in dropped]


def get_most_repetitive_run(runs: list[dict]) -> dict | None:
    return max(
        runs, key=lambda run: Fraction(run["length"], run["period"]), default=None
    )


def _generate_fibonacci_word(size: int) -> list[int]:
    previous, word = [1], [0]
    while len(word) < size:
        previous, word = word, word + previous
    return word[:size]


def _assert_all_repetitions_are_found(symbols: list[int]) -> None:
    actual = tandem_repeats.maximal_repetitions(np.array(symbols, np.int64)).T.tolist()
    assert sorted(actual) == sorted(
        [*run.values()] for run in find_runs_by_brute_force(symbols, 2, 2)
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 2), max_size=7), st.integers(1, 5)),
        max_size=8,
    )
)
def test_finds_each_repetition_exactly_once(segments):
    _assert_all_repetitions_are_found(
        [s for pattern, repeats in segments for s in pattern * repeats]
    )


@pytest.mark.parametrize(
    "symbols",
    [
        [0] * 3_000,
        [1] * 700 + [0] + [1] * 701 + [2],
        _generate_fibonacci_word(3_000),
        [n.bit_count() % 2 for n in range(2_048)],
    ],
    ids=["one symbol", "two stretches", "fibonacci", "thue-morse"],
)
def test_worst_case_sequences_with_small_batch_size(symbols, monkeypatch):
    monkeypatch.setattr(tandem_repeats, "_BATCH", 64)
    _assert_all_repetitions_are_found(symbols)


def test_runs_and_retained_words_match_brute_force(spark):
    rng = random.Random(11)

    def generate_nested_repeats(depth: int) -> str:
        inner = (generate_nested_repeats(depth - 1) for _ in range(rng.randint(1, 2)))
        pattern = (
            "".join(inner) if depth else rng.choice(["a ", "A ", "é\n", "b\t ", "a  "])
        )
        return pattern * rng.choice([1, 1, 3, 4, 6])

    documents = [
        (n, generate_nested_repeats(n % 4)) for n in range(200)
    ] + make_edge_case_documents()
    result_df = collapse_periodic_runs(create_documents_df(spark, documents))
    assert "Exchange" not in get_physical_plan(result_df)
    expected = []
    for doc_id, text in documents:
        words = split_words(text)
        runs = find_runs_by_brute_force(words)
        retained = get_retained_words(words, runs)
        counts = {"n_words": len(words), "n_dropped": len(words) - len(retained)}
        expected.append(
            dict(
                doc_id=doc_id,
                text=retained,
                runs=runs,
                top=get_most_repetitive_run(runs),
            )
            | counts
        )
    actual = collect_rows(result_df.withColumn("top", most_repetitive(F.col("runs"))))
    assert_same_rows(
        [row | {"text": split_words(row["text"])} for row in actual], expected
    )


def test_preserves_whitespace_in_retained_text(spark):
    expected_by_text = {
        " Head\n\nbuy  now"
        + " buy now" * 3
        + " buy\n\tFoot\n": " Head\n\nbuy  now\n\tFoot\n",
        "no " * 5: "no " * 5,
        "no " * 6: "no ",
        "a b a b a b a": "a b a b a b a",
        "": "",
        None: None,
    }
    result_df = collapse_periodic_runs(
        create_documents_df(spark, enumerate(expected_by_text)).coalesce(1)
    )
    assert [row["text"] for row in collect_rows(result_df)] == list(
        expected_by_text.values()
    )


def test_finds_run_spanning_multi_megabyte_text(spark):
    passage = generate_prose(1, 150_000) + " end "
    (row,) = collect_rows(
        collapse_periodic_runs(
            create_documents_df(spark, [(1, "Start " + passage * 5)])
        )
    )
    assert row["runs"] == [{"start": 1, "length": 750_005, "period": 150_001}]
    assert row["text"] == "Start " + passage


def test_rejects_min_periods_below_two(spark):
    with pytest.raises(ValueError, match="two periods"):
        collapse_periodic_runs(create_documents_df(spark, []), min_periods=1.5)
