import itertools
import random

import numpy as np
import pytest

from tests.llm.support import (
    ascii_lower,
    make_hash_collision_words,
    create_documents_df,
    make_edge_case_documents,
    generate_prose,
    runs,
    split_words,
)
from tests.support import assert_same_rows, get_executed_nodes, measured_work
from wardbook.llm import near_duplicates
from wardbook.llm.near_duplicates import group_near_duplicates
from wardbook.llm.shingle_sets import min_max_signatures
from wardbook.llm.words import mix64


def compute_expected_rows(rows, size, threshold_pct):
    shingle_sets = []
    for doc_id, text in rows:
        words = split_words(ascii_lower(text))
        shingle_sets.append(
            (doc_id, set(runs(words, min(size, len(words)))) if words else set())
        )
    components = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in itertools.combinations(shingle_sets, 2):
        overlap = len(left & right) if None not in (left_id, right_id) else 0
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            low, high = sorted([components[left_id], components[right_id]])
            components = {
                key: low if value == high else value
                for key, value in components.items()
            }
    for doc_id, shingles in shingle_sets:
        root_id = components[doc_id]
        yield dict(
            doc_id=doc_id,
            n_shingles=len(shingles),
            component_id=root_id,
            kept=root_id == doc_id,
        )


def variant(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture
def seat_counts(monkeypatch):
    """Record the number of document-to-tile assignments in each comparison step."""
    counts = []
    original_links = near_duplicates._LinkVerifier._links

    def count_assignments_and_link(self, tile_assignments):
        counts.append(tile_assignments.count())
        return original_links(self, tile_assignments)

    monkeypatch.setattr(
        near_duplicates._LinkVerifier, "_links", count_assignments_and_link
    )
    return counts


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    hashes = mix64(np.arange(1, 100_001, dtype=np.uint64))
    combined_hashes = np.concatenate([hashes[:80_000], hashes[20_000:]])
    left, right = min_max_signatures(
        np.repeat([0, 1], 80_000), combined_hashes, 2, 2_000
    )
    min_matches, max_matches = np.split(left == right, 2)
    assert [min_matches.mean(), max_matches.mean()] == pytest.approx(
        [0.6, 0.6], abs=0.04
    )
    assert (min_matches & max_matches).mean() == pytest.approx(0.36, abs=0.04)


@pytest.mark.parametrize(
    ("size", "percent", "block_shingles"),
    [(3, 85, 500_000), (5, 80, 2_000), (3, 85, 6_000)],
)
def test_components_match_brute_force(spark, size, percent, block_shingles):
    rng, original, chained_text = (
        random.Random(size),
        generate_prose(1, 120),
        generate_prose(2, 100),
    )
    texts = [variant(original, rng.randrange(7), rng) for _ in range(150)]
    texts += [chained_text := variant(chained_text, 2, rng) for _ in range(40)]
    texts += [
        f"{generate_prose(3, 90)} {generate_prose(10 + n, 9 * (n % 4))}"
        for n in range(60)
    ]
    unique_words = [f"w{n}" for n in range(22)]
    texts += [
        " ".join(unique_words),
        " ".join(unique_words[:19]),
        "A b",
        "a\nB ",
        "É b",
        "é b",
        "a b c",
    ]
    rows = [
        *zip(rng.sample(range(2_000), len(texts)), texts),
        *make_edge_case_documents(),
    ]
    grouped_df = group_near_duplicates(
        create_documents_df(spark, rows),
        size,
        percent / 100,
        block_shingles=block_shingles,
    )
    assert_same_rows(
        grouped_df.drop("text"), compute_expected_rows(rows, size, percent)
    )


def test_near_copies_and_shared_passages_avoid_cross_block_comparisons(
    spark, seat_counts
):
    near_copies = [(n, f"{generate_prose(1, 200)} end{n}") for n in range(300)]
    shared_passage_docs = [
        (n, f"{generate_prose(2, 140)} {generate_prose(n, 60)}")
        for n in range(300, 600)
    ]
    grouped_df = group_near_duplicates(
        create_documents_df(spark, near_copies + shared_passage_docs),
        block_shingles=5_000,
    )
    assert {row.doc_id for row in grouped_df.filter("kept").collect()} == {
        0,
        *range(300, 600),
    }
    assert seat_counts[0] < 700 and seat_counts[1] == 0


def test_text_column_is_not_shuffled_when_dropped_from_result(spark, settings):
    grouped_df = group_near_duplicates(
        create_documents_df(spark, [(1, "a b"), (2, "a b")])
    ).drop("text")
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    shuffle_outputs = [
        node.output().toString() for node in get_executed_nodes(grouped_df, "Exchange")
    ]
    assert shuffle_outputs and not any(
        "text#" in columns for columns in shuffle_outputs
    )


def test_texts_with_no_shared_bucket_are_not_shuffled_when_broadcast_is_disabled(
    spark, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(1)
    texts = [rng.randbytes(8_000).hex(" ", 20) for _ in range(300)]
    texts += [*texts[:3], *(variant(text, 2, rng) for text in texts[2:6])]
    rows = [*enumerate(texts), (None, texts[0]), (1_000, None)]
    with measured_work(spark) as metrics:
        grouped_df = group_near_duplicates(
            create_documents_df(spark, rows), 3, 0.85
        ).drop("text")
        assert_same_rows(grouped_df, compute_expected_rows(rows, 3, 85))
    assert metrics["bytes_shuffled"] < sum(map(len, texts)) / 2


def test_shingles_of_collision_prone_words_are_counted_as_distinct(spark):
    text = "x y {} x y {}".format(*make_hash_collision_words())
    grouped_df = group_near_duplicates(
        create_documents_df(spark, [(1, text)]), shingle_words=3
    )
    assert grouped_df.first().n_shingles == len(set(runs(split_words(text), 3))) == 4
