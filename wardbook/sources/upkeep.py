"""Incremental maintenance of a table's bucketed copies, at a cost proportional to the change.

An insert appends a delta part to each copy of the table, and small parts are compacted using the
same size tiers as the table's own writes. An update preserves copies that do not depend on the
changed columns. Any other copy is invalidated, and queries fall back to the base tables unless the
inserted and deleted rows are then applied to it.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wardbook.session import materialize, run_concurrently
from wardbook.sources.buckets import (
    ROW_COUNT_COLUMN,
    BucketedCopy,
    resolve_row_counts,
    read_bucketed_copy,
    read_parts,
    value_columns,
    add_delta_part,
    write_part,
)
from wardbook.sources.folders import WriteEntry
from wardbook.sources.layout import append_rows, find_compactable_writes
from wardbook.sources.rewriting import ChangeSet
from wardbook.sources.store import Store

log = logging.getLogger(__name__)

# Rewrite a copy once the deletes subtracted on every read exceed this fraction of its rows.
MAX_SUBTRACTED_SHARE = 0.25


def insert_into(store: Store, name: str, rows: DataFrame) -> None:
    """Append rows to a table and to the bucketed copies derived solely from that table."""
    table_copies = [
        item
        for item in store.copies(name).copy().items()
        if list(item[1]["reads"]) == [name]
    ]
    if table_copies:
        rows = materialize(rows, name)
    append_rows(store, name, rows)

    def append_to_copy(label: str, copy: BucketedCopy) -> None:
        updated_copy = add_delta_part(
            store,
            name,
            copy,
            _sum_row_counts(copy, rows.withColumn(ROW_COUNT_COLUMN, F.lit(1))),
        )
        _register_copy(store, name, label, updated_copy)

    run_concurrently(
        store.spark, [partial(append_to_copy, *item) for item in table_copies]
    )


@contextmanager
def changing_only(store: Store, name: str, columns: Collection[str]) -> Iterator[None]:
    """Preserve the copies unaffected by a block that modifies only the given table columns."""
    unaffected_copies = [
        (dataset, label, copy)
        for dataset in store
        for label, copy in store.copies(dataset).items()
        if set(copy["reads"].get(name, ())).isdisjoint(columns)
    ]
    yield
    for dataset, label, copy in unaffected_copies:
        store.copies(dataset)[label] = copy


def apply_changes_to_copy(
    store: Store,
    name: str,
    label: str,
    copy: BucketedCopy,
    changes: ChangeSet,
    purge_deletes: bool = False,
) -> None:
    """Restore an invalidated copy by writing only the net inserts and deletes.

    With `purge_deletes`, the copy is rewritten without the deleted rows instead of subtracting
    them on read.
    """
    observation, signs = Observation(), (1, -1)
    count_exprs = [
        F.count_if(F.col(ROW_COUNT_COLUMN) * sign > 0).alias(str(sign))
        for sign in signs
    ]
    net_changes_df = materialize(
        changes.net(value_columns(copy)).observe(observation, *count_exprs),
        "net-changes",
    )
    for sign in signs:
        if copy and observation.get[str(sign)]:
            delta_df = resolve_row_counts(
                copy,
                net_changes_df.withColumn(
                    ROW_COUNT_COLUMN, F.col(ROW_COUNT_COLUMN) * sign
                ),
            )
            copy = add_delta_part(store, name, copy, delta_df, sign)
    _register_copy(store, name, label, copy, purge_deletes)


def _register_copy(
    store: Store,
    name: str,
    label: str,
    copy: BucketedCopy | None,
    purge_deletes: bool = False,
) -> None:
    if copy is None:
        log.warning(
            "%s is no longer bucketed by %s: one value is too frequent", name, label
        )
        return
    row_counts = copy["parts"].values()
    max_delete_ratio = 0 if purge_deletes else MAX_SUBTRACTED_SHARE
    if -sum(n for n in row_counts if n < 0) > max_delete_ratio * sum(
        n for n in row_counts if n > 0
    ):
        folder = write_part(store, name, copy, read_bucketed_copy(store, copy))
        copy = copy | {"parts": {folder: read_parts(store, copy, [folder]).count()}}
    store.copies(name)[label] = _compact_small_parts(store, name, copy)


def _sum_row_counts(copy: BucketedCopy, rows: DataFrame) -> DataFrame:
    """Sum row counts by value columns for an aggregated copy; otherwise return `rows` unchanged."""
    if ROW_COUNT_COLUMN not in copy["columns"]:
        return rows
    return rows.groupBy(*value_columns(copy)).agg(
        F.sum(ROW_COUNT_COLUMN).alias(ROW_COUNT_COLUMN)
    )


def _compact_small_parts(store: Store, name: str, copy: BucketedCopy) -> BucketedCopy:
    parts = dict(copy["parts"])

    def find_compactable_tier(sign: int) -> list[WriteEntry]:
        sizes = {
            folder: sign * count for folder, count in parts.items() if sign * count > 0
        }
        return find_compactable_writes(
            [WriteEntry(folder, (folder,), rows=n) for folder, n in sizes.items()]
        )

    while tier := find_compactable_tier(1) or find_compactable_tier(-1):
        folders = [write.folder for write in tier]
        compacted_folder = write_part(
            store, name, copy, _sum_row_counts(copy, read_parts(store, copy, folders))
        )
        parts[compacted_folder] = sum(map(parts.pop, folders))
    return copy | {"parts": parts}
