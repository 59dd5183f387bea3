from tests import by_hand
from tests.support import assert_same_rows, select_fields
from wardbook import Store
from wardbook.model import TABLES
from wardbook.plans.loading.csv_loads import load_csv_tables, read_csv_notes


def _compute_expected_load(records) -> tuple[dict[str, list[dict]], list[dict]]:
    records_by_table = by_hand.group_rows(
        by_hand.parse_csv_rows(records), "target_table"
    )
    files = {
        (row["target_table"], row["delivery_no"]) for row in records["csv_records"]
    }
    loaded, report = {name: [] for name in TABLES}, []
    for name, table in TABLES.items():
        parent_keys = {
            key.column: {None, *(row[key.column] for row in loaded[key.parent])}
            for key in table.foreign_keys
        }
        seen_keys, deliveries = set(), by_hand.group_rows(
            records_by_table[name], "delivery_no"
        )
        for delivery_no in sorted(number for target, number in files if target == name):
            bad_record_nos = []
            for record in deliveries[delivery_no]:
                row = record["row"]
                unique_keys = (
                    set()
                    if record["faults"]
                    else set(select_fields(row, table.unique_columns).items())
                )
                is_orphan = any(
                    row.get(column) not in valid_keys
                    for column, valid_keys in parent_keys.items()
                )
                if record["faults"] or unique_keys & seen_keys or is_orphan:
                    bad_record_nos.append(record["record_no"])
                seen_keys |= unique_keys
            rows = (
                []
                if bad_record_nos
                else [record["row"] for record in deliveries[delivery_no]]
            )
            loaded[name] += rows
            report.append(
                {
                    "delivery_no": delivery_no,
                    "target_table": name,
                    "records": len(deliveries[delivery_no]),
                    "bad_records": len(bad_record_nos),
                    "first_bad_record": min(bad_record_nos, default=None),
                    "loaded_rows": len(rows),
                }
            )
    return loaded, report


def test_files_load_atomically_and_overwrite_tables(spark, records, tmp_path):
    expected_tables, expected_report = _compute_expected_load(records)
    populated_target = records.copy(tmp_path)
    assert_same_rows(
        load_csv_tables(spark, records.path, populated_target), expected_report
    )
    store = Store(spark, populated_target)
    for name, table in TABLES.items():
        assert store[name].schema == table.schema
        assert_same_rows(store[name], expected_tables[name])


def test_read_csv_notes_matches_reference_parser(spark, records, tmp_path):
    notes = by_hand.group_rows(by_hand.parse_csv_rows(records), "target_table")[
        "noteevents"
    ]
    assert_same_rows(
        read_csv_notes(spark, records.path, tmp_path),
        [
            select_fields(note, ["delivery_no"]) | note["row"]
            for note in notes
            if not note["faults"]
        ],
    )
    columns = ["delivery_no", "record_no", "csv_text"]
    assert_same_rows(
        Store(spark, tmp_path)["refused_csv_records"].select(*columns),
        [select_fields(note, columns) for note in notes if note["faults"]],
    )
