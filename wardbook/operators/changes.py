"""Update and upsert operators. Each returns a new DataFrame without modifying its input."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.model import Table
from wardbook.operators.frames import union_by_name
from wardbook.operators.running import number_rows
from wardbook.session import materialize


def update_where(
    rows: DataFrame, condition: Column, assignments: Mapping[str, object]
) -> DataFrame:
    """Assign constants or expressions where `condition` is true, and flag those rows as `updated`.

    As in SQL, the condition and all expressions see the values from before the update.
    """
    is_updated = F.coalesce(condition, F.lit(False))
    updates = {
        name: F.when(
            is_updated, F.lit(value).cast(rows.schema[name].dataType)
        ).otherwise(F.col(name))
        for name, value in assignments.items()
    }
    return rows.withColumns({**updates, "updated": is_updated})


def get_latest_per_key(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Keep the row with the highest `order` for each key.

    Unlike a window, this is partially aggregated before the shuffle, so hot keys cause no skew.
    """
    latest = F.max_by(F.struct(*rows.columns), F.struct(*order))
    return rows.groupBy(key).agg(latest.alias("latest")).select("latest.*")


def get_max_row_id(rows: DataFrame) -> int:
    """Return the maximum `row_id`, or 0 for an empty table."""
    return rows.agg(F.zeroifnull(F.max("row_id"))).first()[0]


def upsert(target: DataFrame, source: DataFrame, table: Table) -> DataFrame:
    """Upsert `source` into `target` on the natural key and label each row with its `action`.

    `source` must be unique on that key. `update` rows retain their existing `row_id`. `insert` rows
    get sequential ids after the current maximum, in key order. All other rows are marked `keep`.
    """
    key = table.natural_key
    joined = materialize(
        source.join(target.select(key, "row_id"), key, "left"), "upserts"
    )
    is_new = F.col("row_id").isNull()
    new_rows = joined.filter(is_new).drop("row_id")
    rows_by_action = {
        "keep": target.join(joined.select(key), key, "left_anti"),
        "update": joined.filter(~is_new),
        "insert": number_rows(new_rows, [key], after=get_max_row_id(target)),
    }
    return union_by_name(
        rows.select(*table.columns, F.lit(action).alias("action"))
        for action, rows in rows_by_action.items()
    )
