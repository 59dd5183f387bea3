"""Compare conversation repair with a brute-force search. All chat turns are synthetic."""

import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    select_fields,
    get_physical_plan,
    collect_rows,
)
from wardbook.llm import edit_audits
from wardbook.llm.conversation_repair import (
    METRICS,
    EditCosts,
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from wardbook.llm.edit_audits import Audit

SCHEMA = "conv_id long, turn long, role string, text string"
WHITESPACE = " \t\n\x0b\x0c\r"


def repair_by_brute_force(rows: list[tuple], costs: EditCosts = EditCosts()) -> dict:
    """Find the cheapest valid repair of (turn, role, text) rows; ties break lexicographically."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, *row))
    defects, seen = [], set()
    for _, role, text in rows:
        last_char = text.rstrip(WHITESPACE)[-1:]
        is_truncated = last_char not in ".!?"
        checks = dict(
            blank=not last_char, duplicate=(role, text) in seen, truncated=is_truncated
        )
        defects.append(
            next((name for name, matched in checks.items() if matched), None)
        )
        seen.add((role, text))

    queue, visited = [(0, "", 0, [])], set()
    while True:
        cost, audit, pos, turns = heapq.heappop(queue)
        role_sequence = "".join(role[:1] or "?" for role, _ in turns)
        if (pos, role_sequence) in visited or not re.fullmatch(
            "s?(ua)*u?", role_sequence
        ):
            continue
        if pos == len(rows) and re.fullmatch("(s?(ua)+)?", role_sequence):
            break
        visited.add((pos, role_sequence))
        options = [(costs.insert, "I", [(role, "")]) for role in ("user", "assistant")]
        if pos < len(rows):
            options.append((costs.delete, "D", []))
        if pos < len(rows) and defects[pos] in (None, "truncated"):
            penalty, (_, role, text) = costs.truncated * bool(defects[pos]), rows[pos]
            options.append((penalty, "K", [(role, text)]))
            options += [
                (penalty + costs.rerole, "R", [(r, text)])
                for r in ("user", "assistant")
            ]
        for edit_cost, edit, added in options:
            heapq.heappush(
                queue,
                (cost + edit_cost, audit + edit, pos + (edit != "I"), turns + added),
            )

    turn_numbers = {turn for turn, _, _ in rows} - {None}
    return {
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{name: defects.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(
            a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
        ),
        "cost": cost,
        "audit": audit,
        "turns": turns,
    }


def generate_malformed_turns(num_conversations: int, max_turns: int) -> list[tuple]:
    """Generate rows with nulls, unknown roles, gaps, repeated turn numbers and exact duplicates."""
    rng = random.Random(max_turns)
    roles = (
        ["user"] * 5
        + ["assistant"] * 5
        + ["system", "system", "tool", "User", "ai", "", None]
    )
    rows = []
    for conv_id in [None, *range(num_conversations)]:
        num_turns = rng.randint(1, max_turns)
        for _ in range(num_turns):
            unique_text = (
                "x" * 40 + f" {rng.random()}" + rng.choice([".", "!\n", "? ", "", "…"])
            )
            text = rng.choice(
                [unique_text] * 8 + ["Yes.", "Yes.", "so", "", " \x0b\n", " ", None]
            )
            row = (
                conv_id,
                rng.choice([None, *range(2 * num_turns)]),
                rng.choice(roles),
                text,
            )
            rows += [row] * rng.choice([1] * 9 + [3])
    return rng.sample(rows, len(rows))


@pytest.mark.parametrize(
    ("longest", "part_turns", "costs"),
    [(9, 2_000, EditCosts()), (24, 3, EditCosts()), (9, 5, EditCosts(1, 2, 1, 0))],
    ids=["whole", "several levels of parts", "costs with many ties"],
)
def test_repairs_match_brute_force(spark, longest, part_turns, costs):
    rows = generate_malformed_turns(150, longest)
    grouped = defaultdict(list)
    for conv_id, *row in rows:
        grouped[conv_id].append(row)
    expected = {
        conv_id: repair_by_brute_force(turns, costs)
        for conv_id, turns in grouped.items()
    }

    parts_df = repair_conversations(
        spark.createDataFrame(rows, SCHEMA), costs, part_turns
    )
    assert_same_rows(
        build_repair_report(parts_df),
        [
            {"conv_id": key} | select_fields(repair, [*METRICS, "audit"])
            for key, repair in expected.items()
        ],
    )
    assert_same_rows(
        explode_repaired_turns(parts_df).drop("edit", "source_turn"),
        [
            dict(conv_id=key, turn=turn_number, role=role, text=text)
            for key, repair in expected.items()
            for turn_number, (role, text) in enumerate(repair["turns"])
        ],
    )


def test_repaired_turns_record_edit_and_source_turn(spark):
    long_answer = "word " * 600_000 + "."
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 2, "assistant", long_answer),
        (1, 3, "user", "Thanks!"),
        (1, 4, "user", "Thanks!"),
        (1, 5, "bot", "You are welcome."),
    ]
    conflicting_cols = dict.fromkeys(
        "conversation count part rows seen audit cost".split(), F.lit("mine")
    )
    parts_df = repair_conversations(
        spark.createDataFrame(rows, SCHEMA).withColumns(conflicting_cols)
    )
    assert get_physical_plan(parts_df).count("Exchange hashpartitioning") == 1
    (part,) = collect_rows(parts_df)
    assert (part["audit"], part["cost"], part["gaps"]) == ("KIKKDR", 7, 1)
    assert [tuple(turn.values()) for turn in part["turns"]] == [
        ("system", "Be brief.", "K", 0),
        ("user", "", "I", None),
        ("assistant", long_answer, "K", 2),
        ("user", "Thanks!", "K", 3),
        ("assistant", "You are welcome.", "R", 5),
    ]


def test_skewed_conversation_is_repaired_in_bounded_parts(spark):
    turns_df = spark.range(30_000).selectExpr(
        "if(id < 20001, -1, id div 2) conv_id",
        "id turn",
        "'user' role",
        "concat(id, '.') text",
    )
    parts = collect_rows(
        repair_conversations(turns_df, part_turns=500)
        .filter("conv_id = -1")
        .drop("turns")
    )
    audits = [part["audit"] for part in sorted(parts, key=lambda part: part["part"])]
    assert "".join(audits) == "KI" + "KR" * 10_000
    assert max(map(len, audits)) <= 501


def test_empty_input_returns_no_rows(spark):
    parts_df = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert (
        build_repair_report(parts_df).collect()
        == explode_repaired_turns(parts_df).collect()
        == []
    )


def test_gap_count_is_null_on_overflow(spark):
    rows = [(1, -(2**63), "user", "Far?"), (1, 2**63 - 1, "assistant", "Very.")]
    (report,) = collect_rows(
        build_repair_report(repair_conversations(spark.createDataFrame(rows, SCHEMA)))
    )
    assert (report["gaps"], report["audit"]) == (None, "KK")


@pytest.mark.parametrize(
    "modulus", [2**61 - 1, 3, 1], ids=["rare", "frequent", "always"]
)
def test_audits_compare_lexicographically_despite_hash_collisions(modulus, monkeypatch):
    monkeypatch.setattr(edit_audits, "_MODULUS", modulus)
    rng, audits = random.Random(5), [Audit()]
    for _ in range(400):
        suffix = rng.choices([0, 1], weights=[12, 1], k=rng.randint(1, 9))
        audits.append(rng.choice(audits[-8:]).extended(suffix))
    for _ in range(3_000):
        left, right = rng.choices(audits, k=2)
        assert (left < right) == (left.symbols() < right.symbols())
