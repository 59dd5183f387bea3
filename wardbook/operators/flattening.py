"""Flatten nested patient documents into four relational tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.nested import flatten_arrays
from wardbook.model import ADMISSIONS, PATIENT, PATIENT_TABLES, PATIENTS, Table
from wardbook.operators.counting import COUNTED_PATHS, embedded_counts
from wardbook.operators.figures import aggregate_metrics, sum_or_zero
from wardbook.operators.running import with_running_aggregates, total
from wardbook.session import materialize

_TABLE_NAMES = [table.name for table in PATIENT_TABLES]


class DocumentFlattener:
    """Extracts each table's rows from patient documents.

    `read` returns the documents pruned to the given dotted paths, so that each table reads only its
    own fields. `order` is the name of a column that uniquely identifies each document.
    """

    def __init__(self, read: Callable[..., DataFrame], order: str):
        self._read = read
        self._keys = list(dict.fromkeys([order, "subject_id"]))
        self._order = order

    def sizes(self) -> DataFrame:
        """Return each document's order column and its row count for each table."""
        counts = [F.lit(1).alias(PATIENTS.name), *embedded_counts(*_TABLE_NAMES[1:])]
        return self._read(self._order, *COUNTED_PATHS).select(self._order, *counts)

    def headings(self) -> DataFrame:
        """Return each document's order column, patient fields, and admission and ICU stay counts."""
        columns = [*self._keys, *PATIENT.columns[1:]]
        counts = embedded_counts(*_TABLE_NAMES[1:])
        return self._read(*columns, COUNTED_PATHS[0]).select(*columns, *counts[:2])

    def ids(self) -> DataFrame:
        """Return every patient, admission and ICU stay id as a `key`, `value` and `position`."""
        map_entries = (
            "'subject_id', array(subject_id), 'hadm_id', admissions.hadm_id,"
            " 'icustay_id', flatten(array_compact(admissions.icustays)).icustay_id"
        )
        return (
            self._read(
                *self._keys, "admissions.hadm_id", "admissions.icustays.icustay_id"
            )
            .selectExpr(self._order, f"explode(map({map_entries})) AS (key, ids)")
            .selectExpr(self._order, "key", "posexplode(ids) AS (position, value)")
        )

    def totals(self, metric_name: str) -> DataFrame:
        """Return each table's row count across all documents in the column `metric_name`."""
        return aggregate_metrics(
            self.sizes(),
            {table: {metric_name: sum_or_zero(table)} for table in _TABLE_NAMES},
        )

    def rows(self, table: Table, columns: Sequence[str] | None = None) -> DataFrame:
        """Return a table's rows without `row_id`, optionally limited to `columns`.

        Child rows inherit the ids of their parent patient and admission. Each row includes its
        document's order column and its `position` among that document's rows for the table.
        """
        fields = [
            name
            for name in columns or table.columns
            if name not in ("row_id", "subject_id")
        ]
        if table is PATIENTS:
            documents = self._read(*self._keys, *fields)
            return documents.select(*self._keys, F.lit(0).alias("position"), *fields)
        if table is ADMISSIONS:
            paths = [f"admissions.{name}" for name in fields]
            return self._unwind(paths, F.col("admissions"), "row.*")

        array_path = f"admissions.{table.name}"
        paths = [f"{array_path}.{name}" for name in fields if name != "hadm_id"]
        admission_ids = F.zip_with(
            "admissions.hadm_id",
            array_path,
            lambda key, items: F.array_repeat(key, F.array_size(items)),
        )
        pairs = F.arrays_zip(
            flatten_arrays(admission_ids).alias("hadm_id"),
            flatten_arrays(array_path).alias("child"),
        )
        return self._unwind(
            ["admissions.hadm_id", *paths], pairs, "row.hadm_id", "row.child.*"
        )

    def _unwind(self, paths: Sequence[str], rows: Column, *columns: str) -> DataFrame:
        return (
            self._read(*self._keys, *paths)
            .select(*self._keys, F.posexplode(rows).alias("position", "row"))
            .select(*self._keys, "position", *columns)
        )


class RowIdAssigner:
    """Assigns contiguous row ids to all four tables from one running sum of per-document counts.

    Ids are ordered by document, then `position`. Rows of documents missing from `sizes` are dropped.
    """

    def __init__(self, sizes: DataFrame, order: str):
        running_sums = {f"{name}_before": total(F.col(name)) for name in _TABLE_NAMES}
        offsets = with_running_aggregates(sizes, [], [order], **running_sums).select(
            order, *running_sums
        )
        self._offsets = materialize(offsets, "row-offsets")
        self._order = order

    def apply(self, table: Table, rows: DataFrame, after: int = 0) -> DataFrame:
        """Add a `row_id` starting at `after + 1` to flattened rows and select the table's columns."""
        row_id = F.col(f"{table.name}_before") + F.col("position") + (after + 1)
        numbered = rows.join(self._offsets, self._order).withColumn("row_id", row_id)
        return numbered.select(*table.columns)
