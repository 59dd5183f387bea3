import random
import string
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_prose,
    split_words,
)
from tests.support import assert_same_rows
from wardbook.llm import line_dedup
from wardbook.llm.crowded_segments import find_selective_boundaries
from wardbook.llm.edit_distance import banded_distance
from wardbook.llm.line_dedup import remove_repeated_lines
from wardbook.llm.queries import repeated_lines


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Check the edit distance bound by recursively trying each edit at the first mismatch."""
    if left == right or not max_edits or abs(len(left) - len(right)) > max_edits:
        return left == right
    while left and left[:1] == right[:1]:
        left, right = left[1:], right[1:]
    suffix_pairs = (left[1:], right[1:]), (left[1:], right), (left, right[1:])
    return any(is_within_edit_distance(*pair, max_edits - 1) for pair in suffix_pairs)


@cache
def distance(left: str, right: str, limit: int) -> int | None:
    return next(
        (
            edits
            for edits in range(limit + 1)
            if is_within_edit_distance(left, right, edits)
        ),
        None,
    )


@settings(max_examples=1000, deadline=None)
@given(st.text("abé", max_size=10), st.text("abé", max_size=10), st.integers(0, 5))
def test_banded_distance_matches_brute_force(left, right, limit):
    assert banded_distance(left, right, limit) == distance(left, right, limit)


def compute_expected_rows(rows, max_edits, min_chars):
    all_lines = sorted(
        (doc_id, line_no, line)
        for doc_id, text in set(rows)
        for line_no, line in enumerate((text or "").split("\n"))
        if doc_id is not None and split_words(line)
    )
    for doc_id, text in rows:
        doc_lines, removed = (text or "").split("\n"), {}
        for line_no, line in enumerate(doc_lines if doc_id is not None else ()):
            matches = [
                (*position, edits)
                for *position, candidate in all_lines
                if abs(len(line) - len(candidate)) <= max_edits
                and position < [doc_id, line_no]
                for limit in [max_edits * (min(len(line), len(candidate)) >= min_chars)]
                if (edits := distance(line, candidate, limit)) is not None
            ]
            if matches and split_words(line):
                removed[line_no] = dict(
                    zip(["first_doc_id", "first_line_no", "edits"], min(matches))
                )
        yield {
            "doc_id": doc_id,
            "text": "\n".join(
                line for line_no, line in enumerate(doc_lines) if line_no not in removed
            ),
            "n_lines": len(doc_lines),
            "removed_lines": [
                {"line_no": line_no, **first_match}
                for line_no, first_match in removed.items()
            ],
        }


def edited(line: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(["", "x", "ß", "\U0001f600"])
            + line[pos + rng.randrange(2) :]
        )
    return line


@pytest.mark.parametrize(
    ("max_edits", "min_chars", "block_chars"), [(2, 20, 1 << 22), (3, 4, 1_500)]
)
def test_line_dedup_matches_brute_force(spark, max_edits, min_chars, block_chars):
    rng = random.Random(max_edits)
    originals = [
        generate_prose(n, 9)[:size]
        for n, size in enumerate([3, 6, 19, 20, 21, 22, 30, 40])
    ]
    originals += ["a" * 25, "", " " * 30]

    def generate_line() -> str:
        return edited(rng.choice(originals), rng.randrange(6), rng)

    rows = [
        (n, "\n".join(generate_line() for _ in range(5)))
        for n in rng.sample(range(500), 70)
    ]
    long_line = generate_prose(0, 4_000).replace("\n", " ")
    rows += [(600, long_line), (601, f"x{long_line}y"), *make_edge_case_documents()]
    result_df = remove_repeated_lines(
        create_documents_df(spark, rows), max_edits, min_chars, block_chars
    )
    assert_same_rows(result_df, compute_expected_rows(rows, max_edits, min_chars))


def generate_templated_lines(
    count: int, alphabet: str, name_lengths: list[int], suffix: str = ""
) -> list[str]:
    rng = random.Random(count)
    names = (
        "".join(rng.choices(alphabet, k=rng.choice(name_lengths))) for _ in range(count)
    )
    return [
        f"Posted in the general discussion forum by {name}{suffix}" for name in names
    ]


def test_boundaries_split_variable_region_unless_too_short():
    assert find_selective_boundaries(
        generate_templated_lines(200, string.ascii_lowercase, [6]), 3
    ) == [0, 44, 46, 48]
    assert (
        find_selective_boundaries(
            generate_templated_lines(200, string.ascii_lowercase, [2]), 3
        )
        is None
    )
    assert find_selective_boundaries(["alone"], 3) is None


def test_resegmented_skewed_groups_match_brute_force(spark):
    rng = random.Random(5)
    lines = generate_templated_lines(330, "abcß\U0001f600", [6, 6, 6, 7, 8], " today")
    lines += [edited(line, rng.randrange(4), rng) for line in lines[:70]]
    rows = [
        *zip(rng.sample(range(900), len(lines)), lines),
        (None, lines[0]),
        (901, None),
    ]
    result_df = remove_repeated_lines(
        create_documents_df(spark, rows), block_chars=5_000, crowd_lines=6
    )
    assert_same_rows(result_df, compute_expected_rows(rows, 2, 20))


def test_templated_lines_produce_few_candidate_pairs(spark, monkeypatch):
    pair_counts = []
    original_compare = line_dedup._earliest_similar

    def count_pairs_and_compare(lines, tile_assignments, max_edits):
        tile_sizes_df = tile_assignments.groupBy("tile").count()
        pair_counts.append(
            tile_sizes_df.selectExpr("sum(count * (count - 1) / 2)").first()[0]
        )
        return original_compare(lines, tile_assignments, max_edits)

    monkeypatch.setattr(line_dedup, "_earliest_similar", count_pairs_and_compare)
    remove_repeated_lines(
        create_documents_df(
            spark,
            enumerate(generate_templated_lines(8_000, string.ascii_lowercase, [6])),
        )
    )
    # Without resegmentation, each line would be paired with all 8,000 lines in two segments.
    assert pair_counts[0] / 8_000 < 200


def test_report_removed_line_counts_match_brute_force(spark):
    rows = [
        *enumerate(generate_templated_lines(30, "ab", [5], "\nA footer")),
        (40, None),
        (41, ""),
    ]
    expected = [
        {**row, "n_removed": len(row["removed_lines"])}
        for row in compute_expected_rows(rows, 2, 20)
    ]
    assert_same_rows(
        repeated_lines(spark, {"documents": create_documents_df(spark, rows)}), expected
    )


def test_rejects_min_chars_too_small_to_segment(spark):
    with pytest.raises(ValueError, match="min_chars"):
        remove_repeated_lines(create_documents_df(spark, []), max_edits=3, min_chars=3)
