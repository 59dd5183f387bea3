import pytest
from pyspark.sql import functions as F

from tests.llm.support import create_documents_df, make_edge_case_documents
from tests.support import (
    assert_same_rows,
    get_executed_nodes,
    get_metric,
    get_physical_plan,
    collect_rows,
)
from wardbook import Store
from wardbook.errors import MissingInputError
from wardbook.llm.shard_sets import ShardedDataset
from wardbook.llm.sharding import assign_shards, plan_rebalance


def _list_part_files(root) -> set:
    return set(root.rglob("part-*"))


def test_reshard_writes_only_moved_records_and_matches_full_reassignment(
    spark, tmp_path, settings
):
    documents_df = create_documents_df(
        spark, [(n, f"text {n}") for n in range(2_000)] + make_edge_case_documents()
    )
    records_df = documents_df.withColumns({"shard": F.lit("mine"), "weight": F.lit(7)})
    with Store(spark, tmp_path) as store:
        ShardedDataset(store, "corpus").replace(records_df, 8)

    # Covers adding a shard, removing it again, a no-op, and removing or down-weighting shards.
    layouts = [8, 9, 8, 8, {0: 3, 1: 0.5, 2: 1, 3: 1, 20: 1}]
    for old, new in zip(layouts, layouts[1:]):
        with Store(spark, tmp_path) as store:
            rows_written = ShardedDataset(store, "corpus").reshard(new)
        assert rows_written == plan_rebalance(documents_df, old, new).count()
        dataset = ShardedDataset(Store(spark, tmp_path), "corpus")
        expected = collect_rows(assign_shards(records_df, new))
        assert_same_rows(dataset.read(), expected)
    assert "Exchange" not in get_physical_plan(
        dataset.read()
    ) and "Python" not in get_physical_plan(dataset.read())
    assert_same_rows(dataset.read(2), [row for row in expected if row["shard"] == 2])

    files_before = _list_part_files(tmp_path)
    with Store(spark, tmp_path) as store:
        dataset = ShardedDataset(store, "corpus")
        dataset.replace(dataset.read(), layouts[-1])
    assert len(store) == 1 and len(_list_part_files(tmp_path) - files_before) == 5
    assert_same_rows(dataset.read(), expected)
    settings({"spark.sql.adaptive.enabled": "false"})
    assert [
        get_metric(scan, "numFiles")
        for scan in get_executed_nodes(dataset.read(2), "Scan")
    ] == [1]


def test_interrupted_reshard_preserves_existing_shards(spark, tmp_path):
    records_df = spark.range(300)
    with Store(spark, tmp_path) as store:
        ShardedDataset(store, "numbers").replace(records_df, 3, key="id")
    with pytest.raises(InterruptedError), Store(spark, tmp_path) as store:
        ShardedDataset(store, "numbers").reshard(5)
        raise InterruptedError
    result_df = ShardedDataset(Store(spark, tmp_path), "numbers").read()
    assert_same_rows(result_df, collect_rows(assign_shards(records_df, 3, "id")))


def test_hot_key_is_written_by_multiple_tasks(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"})
    records_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS site"
    )
    dataset = ShardedDataset(Store(spark, tmp_path), "pages")
    dataset.replace(records_df, 40, key="site")
    assert (
        dataset.read().filter("site = 0").select(F.input_file_name()).distinct().count()
        > 2
    )


def test_handles_missing_dataset_reserved_column_and_empty_input(spark, tmp_path):
    dataset = ShardedDataset(Store(spark, tmp_path), "corpus")
    with pytest.raises(MissingInputError):
        dataset.reshard(2)
    with pytest.raises(ValueError, match="id_from"):
        dataset.replace(
            create_documents_df(spark, []).withColumn("id_from", F.lit(1)), 2
        )
    dataset.replace(create_documents_df(spark, []), 2)
    assert (
        dataset.reshard(3) == 0
        and dataset.read().collect() == dataset.read(1).collect() == []
    )
