"""Copy-on-write updates and deletes that rewrite only the files containing affected rows.

A job first finds those files, reading only its predicate columns and `FILE_COLUMN`. Their rows are
then transformed and written to a new directory. Range partitions and sort order are preserved, so
there is no shuffle and lookup cost is unchanged. All other files stay in place.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import replace
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardbook.sources.buckets import ROW_COUNT_COLUMN
from wardbook.sources.files import Location
from wardbook.sources.folders import BOUND_COLUMNS, FILE_COLUMN, WriteEntry
from wardbook.sources.store import Store


class ChangeSet(NamedTuple):
    """Removed rows (`gone`) and added rows (`come`). Many rows may appear in both."""

    gone: DataFrame
    come: DataFrame

    def net(self, columns: Sequence[str]) -> DataFrame:
        """Group by `columns` and return the nonzero row count deltas as `ROW_COUNT_COLUMN`."""
        removed_df, added_df = (
            df.select(*columns, F.lit(sign).alias(ROW_COUNT_COLUMN))
            for df, sign in zip(self, (-1, 1))
        )
        deltas_df = (
            removed_df.union(added_df)
            .groupBy(*columns)
            .agg(F.sum(ROW_COUNT_COLUMN).alias(ROW_COUNT_COLUMN))
        )
        return deltas_df.filter(F.col(ROW_COUNT_COLUMN) != 0)


def read_changes_since(
    store: Store, name: str, previous_writes: Sequence[WriteEntry]
) -> ChangeSet:
    """Return the rows of the files removed from and added to a dataset since `previous_writes`."""

    def read_difference(
        writes: Sequence[WriteEntry], other_writes: Sequence[WriteEntry]
    ) -> DataFrame:
        others_by_folder = {other.folder: other for other in other_writes}
        diff_writes = []
        for write in writes:
            other = others_by_folder.get(write.folder)
            if other is None:
                diff_writes.append(write)
            elif other.paths != write.paths:
                files = _list_write_files(store, name, write) - _list_write_files(
                    store, name, other
                )
                diff_writes.append(replace(write, paths=tuple(sorted(files))))
        return store.read(name, store.schema(name), diff_writes)

    current_writes = store.writes(name)
    return ChangeSet(
        gone=read_difference(previous_writes, current_writes),
        come=read_difference(current_writes, previous_writes),
    )


def read_with_file_paths(store: Store, name: str) -> DataFrame:
    """Read a dataset with each row's source file in `FILE_COLUMN`."""
    return store.read(
        name, StructType(list(store.schema(name))).add(FILE_COLUMN, "string")
    )


def rewrite_files(
    store: Store,
    name: str,
    files: Collection[str],
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite `files`, as returned by `read_with_file_paths`, applying `transform` to their rows.

    The transform may update or drop rows, but must keep all columns and not modify the layout keys.
    """
    if not files:
        return
    affected_files = set(Location(store.spark, store.root).paths_of(files))
    affected_paths = {
        folder for file in affected_files for folder in _iter_path_prefixes(file)
    }
    previous_writes = store.writes(name)
    retained_writes = []
    for write in previous_writes:
        if write.folder not in affected_paths:
            retained_writes.append(write)
            continue
        schema = StructType(list(store.schema(name))).add(FILE_COLUMN, "string")
        for bound_column in BOUND_COLUMNS if write.layout.keys else ():
            schema.add(bound_column, "long")
        files_to_rewrite = tuple(
            sorted(
                file
                for file in affected_files
                if write.folder in _iter_path_prefixes(file)
            )
        )
        df = store.read(name, schema, [replace(write, paths=files_to_rewrite)])
        store.append(
            name, transform(df).select(*schema.names).drop(FILE_COLUMN), write.layout
        )
        retained_writes.append(
            replace(
                write, paths=_get_unaffected_paths(store, name, write, affected_paths)
            )
        )
    store.retain(name, retained_writes + store.writes(name)[len(previous_writes) :])


def superseded_paths(store: Store) -> list[str]:
    """Return the superseded files and subdirectories inside directories that are still in use."""
    active_paths = set(store.paths_in_use())
    ancestors = {
        folder for path in active_paths for folder in _iter_path_prefixes(path)
    } - active_paths
    pending = [folder for folder in store.inventory() if folder in ancestors]
    superseded = []
    while pending:
        folder = pending.pop()
        children = {
            f"{folder}/{name}" for name in Location(store.spark, folder).names("[!_.]*")
        }
        pending += children & ancestors
        superseded += children - ancestors - active_paths
    return sorted(superseded)


def _get_unaffected_paths(
    store: Store, name: str, write: WriteEntry, affected_paths: set[str]
) -> tuple[str, ...]:
    """Return the minimal paths covering exactly a write's active files not in `affected_paths`."""
    # Ancestors of the active paths also contain files superseded by earlier rewrites.
    excluded_paths = affected_paths | {
        folder
        for path in write.paths
        for folder in list(_iter_path_prefixes(path))[:-1]
    }
    covering_paths = {
        next(
            (path for path in _iter_path_prefixes(file) if path not in excluded_paths),
            None,
        )
        for file in _list_write_files(store, name, write)
    }
    return tuple(sorted(covering_paths - {None}))


def _list_write_files(store: Store, name: str, write: WriteEntry) -> set[str]:
    file_uris = store.read(name, store.schema(name), [write]).inputFiles()
    return set(Location(store.spark, store.root).paths_of(file_uris))


def _iter_path_prefixes(path: str) -> Iterator[str]:
    """Yield a path's ancestor directories from the root down, followed by the path itself."""
    return accumulate(path.split("/"), "{}/{}".format)
