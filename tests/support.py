"""Helpers for building small test datasets and comparing actual and expected results."""

from __future__ import annotations

import csv
import shutil
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wardbook import Store
from wardbook.model import SCHEMAS


class Records:
    """A directory of Parquet datasets, read without Spark."""

    def __init__(self, directory: Path):
        self.path = str(directory)

    def __getitem__(self, name: str) -> list[dict]:
        return pq.read_table(self._file(name)).to_pylist()

    def sql(self, statement: str) -> pa.Table:
        """Run a DuckDB SQL statement with every dataset registered as a view."""
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.read_parquet(self._file(name)).create_view(name)
            return pa.table(connection.sql(statement).arrow())

    def copy(self, directory: Path) -> str:
        """Copy the datasets to a directory where a test can modify them in place."""
        for name in SCHEMAS:
            shutil.copyfile(self._file(name), directory / f"{name}.parquet")
        return str(directory)

    def _file(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"


def write_records(directory: Path, **datasets: list[dict]) -> Records:
    """Write every dataset as Parquet. Omitted datasets are empty and omitted fields are null."""
    directory.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(datasets.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, directory / f"{name}.parquet")
    return Records(directory)


def rows(columns: str, *values: tuple) -> list[dict]:
    """Build row dicts with the given columns and a sequential `row_id` starting at 1."""
    return [
        dict(zip(columns.split(), row), row_id=n) for n, row in enumerate(values, 1)
    ]


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def select_fields(row: dict, names: Iterable[str]) -> dict:
    """Project a row onto the named fields, using None for missing ones."""
    return {name: row.get(name) for name in names}


def frozen(value):
    """Return a hashable form of a row, with floats rounded to 12 significant digits."""
    if isinstance(value, dict):
        return tuple((name, frozen(item)) for name, item in sorted(value.items()))
    if isinstance(value, list):
        return tuple(map(frozen, value))
    return float(f"{value:.12g}") if isinstance(value, float) else value


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: Iterable[dict]
) -> None:
    """Assert that the rows are equal as multisets, ignoring order."""
    actual_counts = Counter(
        map(frozen, collect_rows(actual) if isinstance(actual, DataFrame) else actual)
    )
    expected_counts = Counter(map(frozen, expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, (
        f"{len(extra)} unexpected, such as {str(extra[:2])[:1500]}\n"
        f"{len(missing)} missing, such as {str(missing[:2])[:1500]}"
    )


def list_data_files(store: Store, name: str) -> list[Path]:
    """Return the current data files of a dataset, sorted by path."""
    paths = list(map(Path, store.folders(name)))
    part_files = [file for path in paths for file in path.rglob("part-*")]
    return sorted([*filter(Path.is_file, paths), *part_files])


def read_data_files(store: Store, name: str) -> list[str]:
    return [path.read_bytes().decode() for path in list_data_files(store, name)]


def read_csv_report(store: Store, name: str) -> list[dict]:
    """Return the rows of a single-file CSV report as dicts."""
    (text,) = read_data_files(store, name)
    return list(csv.DictReader(text.splitlines()))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_aggregate_input_rows(df: DataFrame) -> int:
    """Run a query and return the largest input row count of any aggregate. AQE must be disabled."""

    def get_children(node) -> list:
        return [node.children().apply(index) for index in range(node.children().size())]

    def count_output_rows(node) -> int:
        if node.metrics().contains("numOutputRows"):
            return node.metrics().apply("numOutputRows").value()
        return sum(map(count_output_rows, get_children(node)))

    def get_max_input_rows(node) -> int:
        input_rows = (
            count_output_rows(get_children(node)[0])
            if "Aggregate" in node.nodeName()
            else 0
        )
        return max([input_rows, *map(get_max_input_rows, get_children(node))])

    df.collect()
    return get_max_input_rows(df._jdf.queryExecution().executedPlan())


def get_executed_nodes(df: DataFrame, node_type: str) -> list:
    """Run a query and return the plan nodes whose name contains `node_type`. AQE must be disabled."""
    df.collect()
    return find_plan_nodes(df._jdf.queryExecution().executedPlan(), node_type)


def find_plan_nodes(node, node_type: str) -> list:
    children = [node.children().apply(index) for index in range(node.children().size())]
    child_matches = [
        match for child in children for match in find_plan_nodes(child, node_type)
    ]
    return [node, *child_matches] if node_type in node.nodeName() else child_matches


def get_metric(node, name: str) -> int:
    return node.metrics().apply(name).value()


@contextmanager
def measured_work(spark: SparkSession) -> Iterator[Counter]:
    """Yield a Counter of the block's `jobs`, `rows_read` and `bytes_shuffled`, populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setJobGroup(job_group, "measured")
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(job_group)
    ]
    metrics["jobs"] = len(jobs)
    for stage_id in filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.update(
            rows_read=stage.inputRecords(), bytes_shuffled=stage.shuffleWriteBytes()
        )


def count_scanned_rows(df: DataFrame) -> int:
    """Run a single-dataset query and return its scan's output row count after data skipping."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()
