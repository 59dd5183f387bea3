"""Minimum-cost repair of conversations into the format that chat templates require.

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs.
A row can be kept (K), assigned another role (R) or deleted (D), and an empty turn can be inserted
(I). The *audit* string lists the edits in order; ties in cost go to the lexicographically smallest.

A long conversation is never loaded into a single task. It is split into parts, and each part is
summarized by its minimum cost between every pair of states in the format's state machine. The same
search runs hierarchically over those summaries to find each part's entry and exit states.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from wardbook.llm.columns import WHITESPACE, settle, sanitized_text
from wardbook.llm.edit_audits import (
    Move,
    compose_steps,
    find_min_cost_paths,
    trace_best_path,
)
from wardbook.llm.workers import make_arrow_udf
from wardbook.operators.running import with_running_aggregates, number_in_groups, total

FAULTS = ("blank", "duplicate", "truncated")
METRICS = ("gaps", *FAULTS, "illegal", "cost")

_START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT, _END = _STATES = range(5)
# Transition table: state -> role initial -> next state.
_TRANSITIONS = {
    _START: {"s": _AFTER_SYSTEM, "u": _AFTER_USER},
    _AFTER_SYSTEM: {"u": _AFTER_USER},
    _AFTER_USER: {"a": _AFTER_ASSISTANT},
    _AFTER_ASSISTANT: {"u": _AFTER_USER},
}
_ROLE_BY_STATE = {_AFTER_USER: "user", _AFTER_ASSISTANT: "assistant"}
_VALID_ROLE_PAIRS = ("su", "ua", "au")
# The search encodes each row as its role initial and fault initial. This code follows the last row.
_END_MARKER = "$$"

_PART_KEY = ["conversation", "part"]
_MOVES_TYPE = "array<struct<entry: int, exit: int, cost: long, symbols: array<int>>>"
_PLAN_TYPE = (
    "struct<cost: long, edits: array<struct<edit: string, role: string, source: int>>>"
)


class EditCosts(NamedTuple):
    """Cost of each edit, plus a penalty for not deleting a truncated row. Keeping a row is free."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_turns: int = 2_000
) -> DataFrame:
    """Repair conversations given as `conv_id`, `turn`, `role` and `text`; drop any other columns.

    Returns one row per zero-based `part` of each conversation's `n_parts`. A part covers up to
    `part_turns` rows, which must fit in one task. It holds their `audit` and `METRICS`, and the
    repaired `turns` with `role`, `text`, `edit` and `source_turn`. The part size does not affect
    the repair.

    Rows are ordered by turn (nulls first), then role and text. A null role or text is treated as
    empty, and rows with a null id form one conversation. Roles are identified by their initial.
    Only a row's first matching fault counts: `blank` if it has no words, `duplicate` if it repeats
    an earlier role and text, or `truncated` if it does not end in `.`, `!` or `?`. Blank and
    duplicate rows are deleted. `gaps` counts missing turn numbers, and is null if that overflows a
    long. `illegal` counts invalid role transitions between adjacent rows. Empty input yields empty
    output.
    """
    if part_turns < 2 or costs.insert < 1 or min(costs) < 0:
        raise ValueError(
            "a part needs two turns, an insert a cost, and no cost may be negative"
        )
    rows = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").cast("long"),
        F.coalesce(F.make_valid_utf8("role"), F.lit("")).alias("role"),
        sanitized_text().alias("text"),
    )
    turn_counts = rows.groupBy("conversation").count()
    observation = Observation()
    long_conversations = turn_counts.observe(
        observation, F.max("count").alias("most")
    ).where(F.col("count") > part_turns)
    long_conversations = settle(long_conversations, "long-conversations")

    parts = _group_short_conversations(
        rows.join(long_conversations, "conversation", "left_anti")
    )
    max_parts = math.ceil((observation.get["most"] or 0) / part_turns)
    if max_parts > 1:
        long_parts = settle(
            _split_long_conversations(
                rows.join(long_conversations, "conversation"), part_turns
            ),
            "conversation-parts",
        )
        summarize_udf = _make_row_udf(
            turns.sparkSession, partial(_summarize_rows, costs), _MOVES_TYPE
        )
        summaries = long_parts.select(*_PART_KEY, summarize_udf("codes").alias("moves"))
        parts = parts.unionByName(
            long_parts.join(
                _resolve_boundary_states(summaries, max_parts, part_turns), _PART_KEY
            )
        )
    return _repair_parts(parts, costs)


def build_repair_report(parts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each conversation's `METRICS`, its full `audit`, and any `extra_aggs`."""
    audit = F.array_join(
        F.sort_array(F.collect_list(F.struct("part", "audit")))["audit"], ""
    )
    metric_sums = [
        F.when(F.count(name) == F.count("*"), F.try_sum(name)).alias(name)
        for name in METRICS
    ]
    return parts.groupBy("conv_id").agg(*metric_sums, audit.alias("audit"), *extra_aggs)


def explode_repaired_turns(parts: DataFrame) -> DataFrame:
    """Return one row per repaired turn, with `turn` renumbered consecutively from 0."""
    parts = settle(
        parts.withColumn("conversation", F.struct("conv_id")), "repaired-parts"
    )
    part_sizes = parts.where(F.col("n_parts") > 1).select(
        *_PART_KEY, F.size("turns").alias("size")
    )
    offsets = with_running_aggregates(
        part_sizes, ["conversation"], ["part"], before=total(F.col("size"))
    )
    return (
        parts.join(settle(offsets, "turn-offsets"), _PART_KEY, "left")
        .select(
            "conv_id", "before", F.posexplode("turns").alias("position", "repaired")
        )
        .select(
            "conv_id",
            (F.zeroifnull("before") + F.col("position")).alias("turn"),
            "repaired.*",
        )
    )


def _group_short_conversations(rows: DataFrame) -> DataFrame:
    """Aggregate each short conversation into one part, using a single shuffle."""
    duplicate_window = Window.partitionBy("conversation", "role", "text").orderBy(
        "turn"
    )
    flagged = rows.repartition("conversation").withColumn(
        "seen", F.row_number().over(duplicate_window) > 1
    )
    sorted_rows = F.sort_array(F.collect_list(F.struct("turn", "role", "text", "seen")))
    single_part_values = {
        "part": 0,
        "n_parts": 1,
        "previous": None,
        "entry": _START,
        "exit": _END,
    }
    parts = flagged.groupBy("conversation").agg(sorted_rows.alias("rows"))
    return _with_faults(
        parts.withColumns(
            {name: F.lit(value) for name, value in single_part_values.items()}
        )
    )


def _split_long_conversations(rows: DataFrame, size: int) -> DataFrame:
    """Split long conversations into parts, each with the turn and role of its `previous` row."""
    sort_keys = ["turn", "role", F.substring("text", 1, 32)]
    numbered = number_in_groups(
        rows, "conversation", sort_keys, "position", ties=["text"]
    )
    part = F.expr(f"position div {size}").alias("part")
    position = F.col("position")
    content_hash = F.unhex(F.sha2(F.to_json(F.struct("role", "text")), 256))
    first_occurrences = numbered.groupBy("conversation", content_hash).agg(
        F.min(position).alias("position")
    )
    first_occurrences = first_occurrences.groupBy("conversation", part).agg(
        F.collect_list(position).alias("firsts")
    )
    previous_rows = numbered.where(position % size == size - 1).select(
        "conversation",
        (part + 1).alias("part"),
        F.struct("turn", "role").alias("previous"),
    )
    parts = numbered.groupBy("conversation", part).agg(
        F.sort_array(F.collect_list(F.struct(position, "turn", "role", "text"))).alias(
            "rows"
        ),
        F.expr(f"(max(count) - 1) div {size} + 1").alias("n_parts"),
    )

    def flag_duplicate(row: Column) -> Column:
        is_duplicate = ~F.array_contains("firsts", row["position"])
        return row.withField("seen", is_duplicate).dropFields("position")

    parts = parts.join(first_occurrences, _PART_KEY, "left").join(
        previous_rows, _PART_KEY, "left"
    )
    parts = parts.withColumn("firsts", F.coalesce("firsts", F.array()))
    return _with_faults(
        parts.withColumn("rows", F.transform("rows", flag_duplicate)).drop("firsts")
    )


def _with_faults(parts: DataFrame) -> DataFrame:
    """Add `faults`, the initial of each row's first fault, and `codes`, the input to the search."""

    def detect_fault(row: Column) -> Column:
        last_char = F.right(F.rtrim(row["text"], F.lit(WHITESPACE)), F.lit(1))
        return (
            F.when(last_char == "", "b")
            .when(row["seen"], "d")
            .when(~last_char.isin(*".!?"), "t")
            .otherwise("-")
        )

    def encode_row(row: Column, fault: Column) -> Column:
        return F.concat(
            F.when(
                _get_role_initial(row).isin(*"sua"), _get_role_initial(row)
            ).otherwise("?"),
            fault,
        )

    end_marker = F.when(F.col("part") == F.col("n_parts") - 1, _END_MARKER)
    codes = F.concat_ws("", F.zip_with("rows", "faults", encode_row), end_marker)
    return parts.withColumn("faults", F.transform("rows", detect_fault)).withColumn(
        "codes", codes
    )


def _get_role_initial(row: Column) -> Column:
    return F.left(row["role"], F.lit(1))


def _resolve_boundary_states(
    summaries: DataFrame, max_parts: int, size: int
) -> DataFrame:
    """Find each part's `entry` and `exit` states from all parts' `moves`, in groups of `size`."""
    spark = summaries.sparkSession
    steps = F.sort_array(F.collect_list(F.struct("part", "moves")))["moves"].alias(
        "steps"
    )
    groups = summaries.groupBy(
        "conversation", F.expr(f"part div {size}").alias("part")
    ).agg(steps)
    if max_parts <= size:
        groups = groups.withColumns({"entry": F.lit(_START), "exit": F.lit(_END)})
    else:
        groups = settle(groups, "part-summaries")
        moves = _make_row_udf(spark, _summarize_parts, _MOVES_TYPE)("steps").alias(
            "moves"
        )
        group_states = _resolve_boundary_states(
            groups.select(*_PART_KEY, moves), math.ceil(max_parts / size), size
        )
        groups = groups.join(group_states, _PART_KEY)
    entry_exit_udf = _make_row_udf(
        spark, _find_entry_exit_states, "array<struct<entry: int, exit: int>>"
    )
    return (
        groups.withColumn("legs", entry_exit_udf("steps", "entry", "exit"))
        .select(*_PART_KEY, F.posexplode("legs").alias("position", "leg"))
        .select(
            "conversation",
            (F.col("part") * size + F.col("position")).alias("part"),
            "leg.*",
        )
    )


def _repair_parts(parts: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute each part's edits from its codes alone, then apply them to the text in Spark."""
    plan_udf = _make_row_udf(
        parts.sparkSession, partial(_build_edit_plan, costs), _PLAN_TYPE
    )
    edits = F.col("plan.edits")
    zero = F.lit(0).cast("long")

    def apply_edit(edit: Column) -> Column:
        source = F.get("rows", edit["source"])
        return F.struct(
            F.coalesce(edit["role"], source["role"]).alias("role"),
            F.coalesce(source["text"], F.lit("")).alias("text"),
            edit["edit"].alias("edit"),
            source["turn"].alias("source_turn"),
        )

    def sum_over_adjacent_rows(metric: Callable[[Column, Column], Column]) -> Column:
        def compute_metric(row: Column, index: Column) -> Column:
            prev_row = F.get("rows", index - 1).dropFields("text", "seen")
            return metric(
                F.when(index == 0, F.col("previous")).otherwise(prev_row), row
            )

        return F.aggregate(F.transform("rows", compute_metric), zero, F.try_add)

    def count_missing_turns(prev_row: Column, row: Column) -> Column:
        num_missing = F.try_subtract(row["turn"], prev_row["turn"]) - 1
        return F.when(prev_row["turn"] < row["turn"], num_missing).otherwise(zero)

    def is_illegal_transition(prev_row: Column, row: Column) -> Column:
        role_pair = F.concat(_get_role_initial(prev_row), _get_role_initial(row))
        return F.when(~role_pair.isin(*_VALID_ROLE_PAIRS), 1).otherwise(0)

    def count_faults(fault: str) -> Column:
        return (
            F.size(F.filter("faults", lambda initial: initial == fault[0]))
            .cast("long")
            .alias(fault)
        )

    return parts.withColumn("plan", plan_udf("codes", "entry", "exit")).select(
        "conversation.conv_id",
        F.col("part").cast("long"),
        F.col("n_parts").cast("long"),
        sum_over_adjacent_rows(count_missing_turns).alias("gaps"),
        *map(count_faults, FAULTS),
        sum_over_adjacent_rows(is_illegal_transition).alias("illegal"),
        "plan.cost",
        F.array_join(edits["edit"], "").alias("audit"),
        F.transform(
            F.filter(edits, lambda edit: edit["edit"] != "D"), apply_edit
        ).alias("turns"),
    )


def _make_row_udf(
    spark: SparkSession, func: Callable, return_type: str
) -> Callable[..., Column]:
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = map(func, *(column.to_pylist() for column in columns))
        return pa.array(list(results), arrow_type)

    return make_arrow_udf(spark, process_batch, return_type)


def _get_state_after_assigned_role(state: int) -> int:
    """Return the state after a turn whose role was assigned by an edit (I or R)."""
    return _AFTER_ASSISTANT if state == _AFTER_USER else _AFTER_USER


@lru_cache
def _moves(costs: EditCosts, code: str) -> list[Move]:
    """Return one row's cheapest move for each pair of states, including any preceding inserts."""

    def generate_row_edits(state: int) -> Iterator[tuple[int, int, bytes]]:
        role_initial, fault = code
        if code == _END_MARKER:
            yield from [(_END, 0, b"")] if state in (_START, _AFTER_ASSISTANT) else []
            return
        yield state, costs.delete, b"D"
        if fault not in "bd":
            penalty = costs.truncated if fault == "t" else 0
            yield _get_state_after_assigned_role(state), costs.rerole + penalty, b"R"
            if role_initial in _TRANSITIONS[state]:
                yield _TRANSITIONS[state][role_initial], penalty, b"K"

    moves = []
    for entry in _TRANSITIONS:
        # Try at most two inserts: a third would only return to the state after the first.
        for num_inserts, state in enumerate(
            [
                entry,
                _get_state_after_assigned_role(entry),
                _get_state_after_assigned_role(_get_state_after_assigned_role(entry)),
            ]
        ):
            moves += [
                Move(
                    entry,
                    exit_state,
                    num_inserts * costs.insert + cost,
                    b"I" * num_inserts + edit,
                )
                for exit_state, cost, edit in generate_row_edits(state)
            ]
    return list({move[:2]: move for move in sorted(moves, reverse=True)}.values())


def _build_row_steps(costs: EditCosts, codes: str) -> list[list[Move]]:
    return [_moves(costs, codes[i : i + 2]) for i in range(0, len(codes), 2)]


def _build_part_steps(summaries: list[list[dict]]) -> list[list[Move]]:
    return [[Move(**move) for move in moves] for moves in summaries]


def _summarize_rows(costs: EditCosts, codes: str) -> list[Move]:
    return compose_steps(_build_row_steps(costs, codes), len(_STATES))


def _summarize_parts(summaries: list[list[dict]]) -> list[Move]:
    return compose_steps(_build_part_steps(summaries), len(_STATES))


def _find_entry_exit_states(
    summaries: list[list[dict]], entry: int, last: int
) -> list[tuple[int, int]]:
    return list(
        pairwise(
            trace_best_path(_build_part_steps(summaries), entry, last, len(_STATES))
        )
    )


@lru_cache(maxsize=10_000)
def _search_edits(
    costs: EditCosts, codes: str, entry: int, last: int
) -> tuple[int, str]:
    """Return the minimum cost and its audit.

    Cached per worker because most conversations share one of a few code sequences.
    """
    cost, audit = find_min_cost_paths(_build_row_steps(costs, codes), entry)[last]
    return cost, bytes(audit.symbols()).decode()


def _build_edit_plan(
    costs: EditCosts, codes: str, state: int, last: int
) -> tuple[int, list[tuple]]:
    """Return the total cost and a list of (edit, assigned role, source row index) tuples."""
    (cost, audit), edits, row_index = _search_edits(costs, codes, state, last), [], 0
    for edit in audit:
        if edit == "K":
            state = _TRANSITIONS[state][codes[2 * row_index]]
        elif edit != "D":
            state = _get_state_after_assigned_role(state)
        edits.append(
            (
                edit,
                _ROLE_BY_STATE[state] if edit in "IR" else None,
                None if edit == "I" else row_index,
            )
        )
        row_index += edit != "I"
    return cost, edits
