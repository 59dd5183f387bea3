import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    make_hash_collision_words,
    create_documents_df,
    make_edge_case_documents,
    generate_prose,
    runs,
    positions_to_spans,
    split_words,
)
from tests.support import assert_same_rows, collect_rows
from wardbook.llm.substring_dedup import remove_repeated_passages
from wardbook.llm.suffix_automaton import SuffixAutomaton

passages = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=14)


@given(st.lists(passages, max_size=4), passages, st.integers(0, 4))
def test_matching_statistics_match_naive_search(sources, words, doc_id):
    automaton = SuffixAutomaton()
    for source_id, source in enumerate(sources):
        automaton.add(source_id, source)
    earlier_text = b"|".join(b"".join(source) for source in sources[:doc_id])
    assert list(automaton.matching_statistics(doc_id, words)) == [
        max(
            size
            for size in range(end + 1)
            if b"".join(words[end - size : end]) in earlier_text
        )
        for end in range(1, len(words) + 1)
    ]


def compute_expected_rows(rows, size):
    first_doc_ids = {}
    for doc_id, text in rows:
        for ngram in runs(split_words(text), size) if doc_id is not None else ():
            first_doc_ids[ngram] = min(first_doc_ids.get(ngram, doc_id), doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        windows = enumerate(runs(words, size) if doc_id is not None else ())
        removed = {
            pos + offset
            for pos, ngram in windows
            if first_doc_ids[ngram] < doc_id
            for offset in range(size)
        }
        yield {
            "doc_id": doc_id,
            "text": [word for pos, word in enumerate(words) if pos not in removed],
            "removed_spans": positions_to_spans(removed),
            "n_removed": len(removed),
            "n_words": len(words),
        }


def collect_with_split_text(df):
    return [{**row, "text": split_words(row["text"])} for row in collect_rows(df)]


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_words": 300, "broadcast_bytes": 6_000, "task_bytes": 1_000}],
    ids=["all broadcast", "mostly shuffled and salted"],
)
def test_removal_matches_brute_force(spark, sizes):
    rng = random.Random(3)
    common_words = generate_prose(1, 3_000).split()
    rows = [(500, " ".join(common_words))]
    for doc_id in rng.sample(range(1000), 150):
        start = rng.randrange(2_000)
        size = rng.choice([12, 13, 14, 60, 1_500])
        excerpt = rng.choice([" ", "\n", " \t"]).join(
            common_words[start : start + size]
        )
        rows.append(
            (
                doc_id,
                f"{generate_prose(doc_id + 2, 20)} {excerpt} {generate_prose(0, 30)} {excerpt}",
            )
        )
    rows += [
        (1001, "la " * 400),
        (1002, "la " * 12),
        (1003, "la " * 900),
        *make_edge_case_documents(),
    ]
    result_df = remove_repeated_passages(create_documents_df(spark, rows), **sizes)
    assert_same_rows(
        collect_with_split_text(result_df), compute_expected_rows(rows, 13)
    )


def test_removal_matches_brute_force_on_highly_repetitive_text(spark):
    rng = random.Random(4)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(40)))) for n in range(120)]
    result_df = remove_repeated_passages(
        create_documents_df(spark, rows), 9, shard_words=50, broadcast_bytes=0
    )
    assert_same_rows(collect_with_split_text(result_df), compute_expected_rows(rows, 9))


def test_preserves_text_around_removed_span(spark):
    rows = [(1, "one two three"), (2, " Für\tyou:\none  two three\n\nbye ")]
    result_df = remove_repeated_passages(
        create_documents_df(spark, rows), min_words=3
    ).orderBy("doc_id")
    assert [row.text for row in result_df.collect()] == [
        "one two three",
        " Für\tyou:\n\n\nbye ",
    ]


def test_hash_collision_does_not_hide_duplicate(spark):
    word, colliding_word = make_hash_collision_words()
    texts = [
        f"{generate_prose(1, 12)} {last_word}"
        for last_word in (word, colliding_word, colliding_word)
    ]
    result_df = remove_repeated_passages(create_documents_df(spark, enumerate(texts)))
    assert sorted(result_df.select("doc_id", "n_removed").collect()) == [
        (0, 0),
        (1, 0),
        (2, 13),
    ]
