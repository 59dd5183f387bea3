"""Tests for reading files split across many tasks. All data and corruption are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, measured_work, select_fields, collect_rows
from wardbook import Store
from wardbook.operators.decoding import explode_json_files
from wardbook.plans.loading.json_loads import load_note_json
from wardbook.plans.loading.receiving import ingest_files
from wardbook.session import materialize, overridden
from wardbook.sources import blocks, csv_records, delivered_files, json_records

ENVELOPES = {
    "list": lambda records: records,
    "wrapped list": lambda records: [
        {"first": [1, {"a": 2}], "jsonb_agg": records, "z": [3, [4]]}
    ],
    "wrapped object": lambda records: {
        "a": {"jsonb_agg": [1]},
        "jsonb_agg": records,
        "z": {"": 1},
    },
    "keyed": lambda records: {f'k"{-n}}}:': record for n, record in enumerate(records)},
}
EDGE_CASE_FILES = r"""
[]|[ ]|{}| { } |[[]]|[{}]|[1,]|[,1]|[,]|[1 2]|[1]]|[1] x|[1]{}|{"a":1|{"a":1}}|{"a" 1}|{"a":}|{1:2}
}|[{"a":1]}|[{"a":1}}|7|"[1,2]"|null|[null,{"a":{}}]|[NaN]|['a']|[{"a":1,"a":2}]|{"a\x":1}
["a":1]|{"a"}
{"jsonb_agg":[]}|{"jsonb_agg":null,"a":{}}|{"jsonb_agg":{"a":{},"b":{}}}|{"jsonb_agg":[{},]}
[{"jsonb_agg":7}]|[{"jsonb_agg":[{},{}]},{}]|[{},{"jsonb_agg":[{},{}]}]|[[{"jsonb_agg":[{},{}]}]]
{"jsonb\u005Fagg" : [{},{}]}|{"a":"jsonb_agg","b":{}}|{"\"jsonb_agg":[{},{}]}|{"jsonb_agg":[{}],}
["}\"jsonb_agg\":[",{}]|{"jsonb_agg":[{},{}]|[{"jsonb_agg":[{}]}]]|{"a":{}}{"b":{}}|[{"a":"\\"},{}]
"""


@pytest.fixture
def block_size(spark, monkeypatch):
    """Yield a function that sets the block size for raw input files without affecting other reads."""

    def set_size(size: int) -> None:
        def materialize_with_block_size(df, label):
            max_partition_bytes = (
                str(size) if label in ("block-starts", "pieces") else "128m"
            )
            with overridden(
                spark, {"spark.sql.files.maxPartitionBytes": max_partition_bytes}
            ):
                return materialize(df, label)

        monkeypatch.setattr(blocks, "materialize", materialize_with_block_size)

    with overridden(spark, {"spark.sql.files.maxPartitionNum": "8"}):
        yield set_size


def _generate_json_value(rng: random.Random, depth: int):
    text = "".join(
        rng.choices(['"', "\\", "}", "{", "[", "]", ",", ":", "é", "\n"], k=6)
    )
    if not depth:
        return rng.choice([text, text * 20, 1.5, -7, None, True])
    items = [
        _generate_json_value(rng, rng.randrange(depth)) for _ in range(rng.randrange(4))
    ]
    return (
        items
        if rng.random() < 0.3
        else {f"{text}{n}": item for n, item in enumerate(items)}
    )


def test_block_read_matches_whole_file_read(spark, tmp_path, block_size, settings):
    rng = random.Random(2)
    texts = EDGE_CASE_FILES.strip().replace("\n", "|").split("|")
    for wrap in list(ENVELOPES.values()) * 5:
        records = [_generate_json_value(rng, 3) for _ in range(rng.randrange(12))]
        text = json.dumps(
            wrap(records), indent=rng.choice([None, 1]), ensure_ascii=False
        )
        offset = rng.randrange(1, len(text))
        texts += [
            text,
            f" {text}\n",
            text[:offset],
            text[:offset] + rng.choice('"{}[],\\') + text[offset:],
        ]
    for index, text in enumerate(texts):
        (tmp_path / f"day {index:03}+50%.json").write_bytes(text.encode())

    whole_files_df = spark.createDataFrame(
        list(enumerate(texts, 1)), "file_no long, json_text string"
    )
    expected = collect_rows(
        explode_json_files(whole_files_df).withColumn("sent", F.to_json("sent"))
    )
    expected.sort(key=lambda row: (row["file_no"], row["position"]))
    block_size(97)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    result = json_records.read_records(spark, str(tmp_path)).selectExpr(
        "file_no",
        "position",
        "record_no",
        "if(readable, to_json(parse_json(json_text)), NULL) AS sent",
        "if(readable, NULL, json_text) AS json_text",
    )
    assert_same_rows(
        result, [row | {"record_no": n} for n, row in enumerate(expected, 1)]
    )


def test_each_envelope_is_split_across_tasks_with_minimal_shuffle(
    spark, tmp_path, block_size, settings
):
    rng = random.Random(4)
    records = [{"a": [{"b": rng.randbytes(100).hex()}], "id": n} for n in range(10_000)]
    for name, wrap in ENVELOPES.items():
        (tmp_path / f"{name}.json").write_text(json.dumps(wrap(records)))
    block_size(400_000)
    settings({"spark.sql.sources.binaryFile.maxLength": "9"})
    settings({"spark.sql.files.maxPartitionNum": "99"})
    with measured_work(spark) as metrics:
        result = delivered_files.read_json_records(spark, str(tmp_path))
        rows = sorted(result.withColumn("task", F.spark_partition_id()).collect())
    assert [json.loads(row.json_text) for row in rows] == records * 4
    assert [row.record_no for row in rows] == list(range(1, 40_001))
    for start in range(0, 40_000, 10_000):
        assert len({row.task for row in rows[start : start + 10_000]}) > 3
    assert (
        metrics["bytes_shuffled"]
        < sum(path.stat().st_size for path in tmp_path.iterdir()) / 50
    )


def test_loads_notes_from_files_exceeding_whole_file_limit(
    spark, tmp_path, monkeypatch
):
    notes = [
        {"subject_id": n, "hadm_id": 1, "text": "}" * (n % 9)} for n in range(2_301)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.json").write_text(json.dumps(ENVELOPES["keyed"](notes[:2_300])))
    (tmp_path / "in/b.json").write_text(json.dumps(notes)[:-1])
    (tmp_path / "in/c.json").write_text(json.dumps(notes[2_300:]))
    monkeypatch.setattr(json_records, "MAX_WHOLE_BYTES", 10_000)
    store_path = str(tmp_path / "store")
    ingest_files(spark, store_path, note_json=[str(tmp_path / "in")])
    loaded_df = load_note_json(spark, store_path, store_path).select(
        "row_id", *notes[0]
    )
    assert_same_rows(
        loaded_df, [note | {"row_id": n} for n, note in enumerate(notes, 1)]
    )
    (rejected_row,) = collect_rows(Store(spark, store_path)["refused_note_json"])
    assert select_fields(rejected_row, ["file_no", "reason"]) == {
        "file_no": 4,
        "reason": "file is unreadable",
    }


def test_only_csv_records_spanning_blocks_are_shuffled(spark, tmp_path, block_size):
    rng = random.Random(5)
    records = [f'{n},"{rng.randbytes(99).hex()}\n""{n}"",\r\n"' for n in range(20_000)]
    (tmp_path / "notes.csv").write_bytes("\n".join(records).encode())
    block_size(400_000)
    with measured_work(spark) as metrics:
        rows = csv_records.read_records(spark, str(tmp_path)).drop("path").collect()
    assert sorted(rows) == list(enumerate(records, 1))
    assert metrics["bytes_shuffled"] < (tmp_path / "notes.csv").stat().st_size / 100


def test_shuffles_above_broadcast_limit_and_nulls_oversized_record(
    spark, tmp_path, block_size, monkeypatch
):
    records = [f'{n},"a\nb"' for n in range(200)]
    oversized_record = '"' + "line\n" * 300 + '"'
    (tmp_path / "notes.csv").write_text("\n".join([*records, oversized_record, "last"]))
    monkeypatch.setattr(blocks, "MAX_BROADCAST_BLOCKS", 2)
    monkeypatch.setattr(blocks, "MAX_PIECE_BYTES", 1_000)
    block_size(300)
    rows = csv_records.read_records(spark, str(tmp_path)).drop("path").collect()
    assert sorted(rows) == list(enumerate([*records, None, "last"], 1))


@pytest.mark.parametrize("reader", [csv_records, json_records])
def test_empty_file_has_no_records(spark, tmp_path, reader):
    (tmp_path / "nothing").touch()
    assert reader.read_records(spark, str(tmp_path)).collect() == []
