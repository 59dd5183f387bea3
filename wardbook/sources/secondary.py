"""Secondary indexes for looking up rows by an ID that the dataset is not clustered by.

An index is a dataset of pairs mapping such an ID to its *owner*, the clustering key value of a row
that contains it. The store tracks which writes the index covers. Writes are immutable, so coverage
stays valid after appends, compactions and deletes: covered writes are pruned to the owners' ranges,
and all others are scanned in full. A stale index therefore affects performance, never correctness.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardbook.operators.frames import union_by_name
from wardbook.session import materialize
from wardbook.sources.folders import Layout, WriteEntry
from wardbook.sources.layout import write_clustered
from wardbook.sources.store import Store

Ids = Collection[int | None]

# Lookups that match more owners than this bypass the index.
MAX_LISTED_OWNERS = 1_000


def write_index(
    store: Store,
    index: str,
    entries_df: DataFrame,
    layout: Layout,
    writes: Iterable[WriteEntry],
    *,
    append: bool = False,
) -> None:
    """Overwrite or append to an index with all entries for `writes`, with columns `layout.keys`."""
    should_append = append and index in store
    previous_folders = store.coverage(index).get("folders", []) if should_append else []
    write_clustered(
        store, index, materialize(entries_df, index), layout, append=should_append
    )
    key, owner_key = layout.keys
    covered_folders = previous_folders + [
        _get_relative_folder(store, write) for write in writes
    ]
    store.coverage(index).update(key=key, owner=owner_key, folders=covered_folders)


def get_unindexed_writes(store: Store, name: str, key: str) -> list[WriteEntry]:
    """Return the writes of a dataset that are not covered by any index on `key`."""
    covered_folders = {
        folder
        for index in _find_indexes(store, key)
        for folder in store.coverage(index)["folders"]
    }
    return [
        write
        for write in store.writes(name)
        if _get_relative_folder(store, write) not in covered_folders
    ]


def read_candidate_rows(
    store: Store, name: str, schema: StructType, key: str, ids: Ids
) -> DataFrame:
    """Read a pruned superset of the rows whose `key` is in `ids`."""
    spark, dfs = store.spark, []
    remaining_writes = [write.near(spark, key, ids) for write in store.writes(name)]
    # Null IDs are not indexed.
    for index in () if None in ids else _find_indexes(store, key):
        owner_key, covered_folders = (
            store.coverage(index)[field] for field in ("owner", "folders")
        )
        covered_writes = [
            write
            for write in remaining_writes
            if _get_relative_folder(store, write) in covered_folders
        ]
        if (
            not covered_writes
            or (owner_ids := _lookup_owner_ids(store, index, ids)) is None
        ):
            continue
        df = store.read(
            name,
            schema,
            [write.near(spark, owner_key, owner_ids) for write in covered_writes],
        )
        dfs.append(
            df.filter(is_any_of(owner_key, owner_ids))
            if owner_key in schema.names
            else df
        )
        remaining_writes = [
            write for write in remaining_writes if write not in covered_writes
        ]
    return union_by_name(
        dfs + [store.read(name, schema, remaining_writes)]
        if remaining_writes or not dfs
        else dfs
    )


def is_any_of(column: str, ids: Ids) -> Column:
    """Return an `IN` predicate on `column`, where None in `ids` matches null."""
    is_in_ids = F.col(column).isin([value for value in ids if value is not None])
    return is_in_ids | F.isnull(column) if None in ids else is_in_ids


def _find_indexes(store: Store, key: str) -> list[str]:
    return [name for name in store if store.coverage(name).get("key") == key]


def _lookup_owner_ids(store: Store, index: str, ids: Ids) -> list[int | None] | None:
    """Return the indexed owner IDs for `ids`, or None if there are more than `MAX_LISTED_OWNERS`."""
    key, owner_key = (store.coverage(index)[field] for field in ("key", "owner"))
    entries_df = read_candidate_rows(
        store, index, store.schema(index), key, ids
    ).filter(is_any_of(key, ids))
    owner_ids = [
        value for (value,) in entries_df.select(owner_key).take(MAX_LISTED_OWNERS + 1)
    ]
    return owner_ids if len(owner_ids) <= MAX_LISTED_OWNERS else None


def _get_relative_folder(store: Store, write: WriteEntry) -> str:
    return write.folder.removeprefix(f"{store.root}/")
