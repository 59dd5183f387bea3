import pytest

from tests import by_hand
from tests.support import assert_same_rows, select_fields, collect_rows
from wardbook import Store
from wardbook.model import TABLES
from wardbook.plans.maintenance.related_rows import (
    DEFAULT_INSERT_COLUMNS,
    insert_related_rows,
)


def _compute_expected_inserts(records) -> tuple[dict[str, list[dict]], list[dict]]:
    incoming_by_table = by_hand.group_rows(
        by_hand.parse_csv_rows(records), "target_table"
    )
    tables = {name: records[name] for name in TABLES}
    outcomes = []
    for name, table in TABLES.items():
        seen_keys = {
            key
            for row in tables[name]
            for key in select_fields(row, table.unique_columns).items()
        }
        parent_keys = {
            key.column: {None, *(row[key.column] for row in tables[key.parent])}
            for key in table.foreign_keys
        }
        for record in incoming_by_table[name]:
            row = {} if record["faults"] else record["row"]
            keys = set(select_fields(row, table.unique_columns).items())
            if record["faults"]:
                outcome = "malformed"
            elif keys & seen_keys:
                outcome = "duplicate"
            elif any(
                row[column] not in valid_keys
                for column, valid_keys in parent_keys.items()
            ):
                outcome = "orphan"
            else:
                outcome = "inserted"
                insert_values = select_fields(
                    row, DEFAULT_INSERT_COLUMNS.get(name, table.columns)
                )
                tables[name].append(select_fields(insert_values, table.columns))
            seen_keys |= keys
            record_key = select_fields(
                record, ["delivery_no", "target_table", "record_no"]
            )
            outcomes.append(
                record_key | {"row_id": row.get("row_id"), "outcome": outcome}
            )
    return tables, outcomes


def test_each_record_is_validated_individually(spark, records, tmp_path):
    expected_tables, expected_outcomes = _compute_expected_inserts(records)
    assert_same_rows(
        insert_related_rows(spark, records.path, tmp_path), expected_outcomes
    )
    for name, rows in expected_tables.items():
        assert_same_rows(Store(spark, tmp_path)[name], rows)


def test_in_place_insert_is_idempotent(spark, awkward, tmp_path):
    store_path = awkward.copy(tmp_path)
    first_run, second_run = (
        collect_rows(insert_related_rows(spark, store_path, store_path))
        for _ in range(2)
    )
    assert {row["outcome"] for row in first_run} - {
        row["outcome"] for row in second_run
    } == {"inserted"}
    assert_same_rows(
        Store(spark, store_path)["patients"],
        _compute_expected_inserts(awkward)[0]["patients"],
    )


@pytest.mark.parametrize("columns", [["row_id"], ["row_id", "subject_id", "height"]])
def test_rejects_column_list_with_missing_keys_or_unknown_columns(
    spark, empty, columns
):
    with pytest.raises(ValueError, match="patients"):
        insert_related_rows(spark, empty.path, columns={"patients": columns})
