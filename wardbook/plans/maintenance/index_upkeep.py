"""Incrementally maintain bucketed copies and join indexes across inserts, updates and deletes.

Files are immutable, so a job's changes to a table are the difference between the files it removed
and those it added. Only those files are read. A bucketed copy stores inserted rows as one new part
and deleted rows as another, which is subtracted on read. A join index is recomputed only for the
admissions with changed rows. These updates are committed atomically with the tables.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.operators.frames import union_by_name
from wardbook.plans.clinical.join_indexes import JOIN_INDEXES
from wardbook.session import materialize, run_concurrently
from wardbook.sources.buckets import BucketedCopy, read_bucketed_copy
from wardbook.sources.datasets import Datasets
from wardbook.sources.rewriting import ChangeSet, read_changes_since
from wardbook.sources.store import Store
from wardbook.sources.upkeep import apply_changes_to_copy

_INDEX_BUILDERS = {index.label: index.build for index in JOIN_INDEXES}


@contextmanager
def keeping_indexes(store: Store, erase: bool = False) -> Iterator[None]:
    """Refresh every bucketed copy invalidated by changes made inside the block.

    A copy stays invalid if a source table or column is dropped, or if one of its keys exceeds the
    bucket capacity. No Spark job runs if the store has no copies. With `erase`, copies containing
    deleted rows are rewritten so that those rows remain in no active file.
    """
    copies = [(name, *entry) for name in store for entry in store.copies(name).items()]
    previous_writes = {
        table: store.writes(table) for *_, copy in copies for table in copy["reads"]
    }
    yield
    invalidated = [
        (name, label, copy)
        for name, label, copy in copies
        if _has_source_columns(store, copy) and label not in store.copies(name)
    ]
    tables = {table for *_, copy in invalidated for table in copy["reads"]}
    change_sets = {
        table: read_changes_since(store, table, previous_writes[table])
        for table in tables
    }

    def refresh_copy(name: str, label: str, copy: BucketedCopy) -> None:
        is_join_index = label in _INDEX_BUILDERS
        changes = (
            _compute_join_index_changes(store, label, copy, change_sets)
            if is_join_index
            else change_sets[name]
        )
        apply_changes_to_copy(store, name, label, copy, changes, erase)

    run_concurrently(
        store.spark, [partial(refresh_copy, *entry) for entry in invalidated]
    )


def _has_source_columns(store: Store, copy: BucketedCopy) -> bool:
    return all(
        table in store and set(columns) <= set(store.schema(table).names)
        for table, columns in copy["reads"].items()
    )


def _compute_join_index_changes(
    store: Store, label: str, copy: BucketedCopy, change_sets: Mapping[str, ChangeSet]
) -> ChangeSet:
    """Return the stored and recomputed index rows for admissions whose source data changed."""
    changes = [
        change_sets[table].net(columns) for table, columns in copy["reads"].items()
    ]
    affected_ids = union_by_name(
        df.select(F.col("hadm_id").alias("touched")) for df in changes
    )
    # Materialize the ids so Spark knows their size when deciding whether to broadcast them.
    affected_ids = materialize(affected_ids.distinct(), "touched-admissions")

    def filter_affected(df: DataFrame) -> DataFrame:
        return df.join(
            affected_ids, F.col("hadm_id").eqNullSafe(F.col("touched")), "left_semi"
        )

    tables = Datasets(
        store.spark, {table: filter_affected(store[table]) for table in copy["reads"]}
    )
    return ChangeSet(
        gone=filter_affected(read_bucketed_copy(store, copy)),
        come=_INDEX_BUILDERS[label](tables),
    )
