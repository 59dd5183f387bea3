from types import SimpleNamespace

import pytest

from tests.support import assert_same_rows
from wardbook import Store
from wardbook.plans.maintenance.stores import list_store
from wardbook.session import materialize, get_shared_dir


def _get_row_counts(spark, root) -> dict[str, int]:
    return {name: df.count() for name, df in Store(spark, root).items()}


def test_changes_commit_atomically_on_context_exit(spark, tmp_path):
    with Store(spark, tmp_path) as store:
        store.replace("a", spark.range(1))
        store.append("b", spark.range(2))
        assert store["b"].count() == 2
        assert _get_row_counts(spark, tmp_path) == {}
    assert _get_row_counts(spark, tmp_path) == {"a": 1, "b": 2}


def test_error_rolls_back_uncommitted_changes(spark, tmp_path):
    with Store(spark, tmp_path) as store:
        store.replace("a", spark.range(1))
    with pytest.raises(RuntimeError), store:
        store.append("a", spark.range(5))
        store.replace("b", spark.range(5))
        raise RuntimeError
    assert _get_row_counts(spark, tmp_path) == {"a": 1}
    assert list(store) == ["a"]


def test_in_place_overwrite_preserves_reader_snapshot(spark, tmp_path):
    spark.range(4).write.parquet(str(tmp_path / "a.parquet"))
    reader = Store(spark, tmp_path)
    with Store(spark, tmp_path) as store:
        store.replace("a", store["a"].filter("id > 2"))
    assert _get_row_counts(spark, tmp_path) == {"a": 1}
    assert reader["a"].count() == 4


def test_second_commit_fails_with_concurrent_writers(spark, tmp_path):
    with pytest.raises(FileExistsError), Store(spark, tmp_path) as slow_writer:
        slow_writer.replace("a", spark.range(1))
        with Store(spark, tmp_path) as fast_writer:
            fast_writer.replace("b", spark.range(2))
    assert _get_row_counts(spark, tmp_path) == {"b": 2}


def test_append_supports_schema_evolution(spark, tmp_path):
    with Store(spark, tmp_path) as store:
        store.append("a", spark.range(1))
        store.append("a", spark.range(1, 2).selectExpr("id", "'new' AS extra"))
    assert_same_rows(store["a"], [{"id": 0, "extra": None}, {"id": 1, "extra": "new"}])


def test_list_store_distinguishes_current_and_superseded_directories(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "a.parquet"))
    (tmp_path / "unrelated" / "files").mkdir(parents=True)
    written_paths = [str(tmp_path / "a.parquet")]
    for _ in range(2):
        with Store(spark, tmp_path) as store:
            store.replace("a", spark.range(1))
        written_paths += store.folders("a")
    listing = set(list_store(spark, store.root).collect())
    assert listing == {(path, path == written_paths[-1]) for path in written_paths}


def test_directory_is_current_while_any_dataset_references_part_of_it(spark, tmp_path):
    with Store(spark, tmp_path) as store:
        store.replace_sifted(
            "a", spark.range(2).selectExpr("id", "if(id = 0, 'no', NULL) reason")
        )
    for name in ("a", "refused_a"):
        assert list(store.inventory().values()) == [True]
        store.drop(name)
    assert list(store.inventory().values()) == [False]


def test_discovers_externally_added_tables_but_not_dropped_tables(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "a.parquet"))
    with Store(spark, tmp_path) as store:
        store.drop("a")
    spark.range(2).write.parquet(str(tmp_path / "b.parquet"))
    assert _get_row_counts(spark, tmp_path) == {"b": 2}


def test_missing_dataset_error_includes_dataset_name(spark, tmp_path):
    with pytest.raises(KeyError, match="no dataset named patients"):
        Store(spark, tmp_path / "nowhere")["patients"]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
