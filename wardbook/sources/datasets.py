"""Input layer for all queries and jobs: read datasets by name, using the model's data types."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardbook.functions.nested import prune_type
from wardbook.model import COLLECTIONS
from wardbook.operators.portable import from_portable, is_portable, to_portable
from wardbook.session import materialize
from wardbook.sources.buckets import ROW_COUNT_COLUMN, read_bucketed
from wardbook.sources.secondary import Ids, is_any_of, read_candidate_rows
from wardbook.sources.store import Store

Source = str | os.PathLike | Mapping[str, DataFrame]
Target = str | os.PathLike | None


class Datasets(Mapping[str, DataFrame]):
    """Dataset reader backed by a store path or any mapping of dataset names to DataFrames."""

    def __init__(self, spark: SparkSession, source: Source):
        if isinstance(source, Datasets):
            source = source._frames
        self._frames = source if isinstance(source, Mapping) else Store(spark, source)
        self._store = self._frames if isinstance(self._frames, Store) else None

    def __getitem__(self, name: str) -> DataFrame:
        return self._in_model_types(name, self._frames[name])

    def __contains__(self, name: object) -> bool:
        return name in self._frames

    def __iter__(self) -> Iterator[str]:
        return iter(self._frames)

    def __len__(self) -> int:
        return len(self._frames)

    def fields(self, name: str, *paths: str) -> DataFrame:
        """Read only the given dotted paths of a collection, preserving their enclosing arrays.

        Spark applies nested schema pruning only to the simplest plans. Pruning explicitly at the
        scan keeps a query on one admission field from reading the other forty.
        """
        schema = prune_type(self._schema(name), paths)
        if self._store is None:
            return self._in_model_types(name, self._frames[name].to(schema))
        return self._in_model_types(name, self._store.read(name, schema))

    def lookup(self, name: str, key: str, ids: Ids, *paths: str) -> DataFrame:
        """Read rows matching a few IDs, optionally pruned to `paths`. None matches a null ID."""
        return self.near(name, key, ids, *paths).filter(is_any_of(key, ids))

    def near(self, name: str, key: str, ids: Ids, *paths: str) -> DataFrame:
        """Read a superset of the rows matching `ids`. `key` may be a nested field.

        If the dataset is range-partitioned by `key` or has a secondary index on it, only the
        partition directories that may contain matches are listed.
        """
        if self._store is None:
            return self.fields(name, *paths) if paths else self[name]
        schema = prune_type(self._schema(name), paths) if paths else self._schema(name)
        return self._in_model_types(
            name, read_candidate_rows(self._store, name, schema, key, ids)
        )

    def bucketed(self, name: str, label: str, *columns: str) -> DataFrame | None:
        """Return a table's bucketed copy `label`, or None if it is absent or lacks a column."""
        return (
            None
            if self._store is None
            else read_bucketed(self._store, name, label, [*columns])
        )

    def keyed(self, name: str, join_key: str) -> DataFrame:
        """Return a table for joining on `join_key`, using its bucketed copy if available."""
        bucketed_df = self.bucketed(name, join_key, "row_id")
        return self[name] if bucketed_df is None else bucketed_df

    def tallied(self, name: str, join_key: str, *columns: str) -> DataFrame:
        """Like `keyed`, for joins that need only `columns` and weight rows by `ROW_COUNT_COLUMN`."""
        bucketed_df = self.bucketed(name, join_key, ROW_COUNT_COLUMN, *columns)
        return (
            self[name].selectExpr(join_key, *columns, f"1L AS {ROW_COUNT_COLUMN}")
            if bucketed_df is None
            else bucketed_df
        )

    def with_places(self, name: str) -> DataFrame:
        """Return a dataset with `place`, a row ID based on file position that distinguishes duplicates.

        The ID is deterministic across task retries.
        """
        df = materialize(self[name], name) if self._store is None else self[name]
        return df.withColumn("place", F.monotonically_increasing_id())

    def first_present(self, candidates: Sequence[str]) -> DataFrame | None:
        """Return the first dataset in `candidates` that exists, or None."""
        return next((self[name] for name in candidates if name in self), None)

    def as_stored(self, name: str, rows: DataFrame) -> DataFrame:
        """Convert `rows` to portable types if this source stores `name` in portable types."""
        return to_portable(rows, COLLECTIONS[name]) if self._is_portable(name) else rows

    def is_in(self, store: Store) -> bool:
        """Return whether this source is `store`, meaning that a job runs in place."""
        return self._store is not None and self._store.root == store.root

    def copy_to(self, store: Store, name: str) -> None:
        """Copy a dataset to `store`. This is a no-op if `store` is the source itself."""
        if not self.is_in(store):
            store.replace(name, self._frames[name])

    def _schema(self, name: str) -> StructType:
        return (
            self._frames[name].schema
            if self._store is None
            else self._store.schema(name)
        )

    def _is_portable(self, name: str) -> bool:
        if name not in COLLECTIONS or name not in self:
            return False
        return is_portable(self._schema(name), COLLECTIONS[name])

    def _in_model_types(self, name: str, rows: DataFrame) -> DataFrame:
        return (
            from_portable(rows, COLLECTIONS[name]) if self._is_portable(name) else rows
        )
