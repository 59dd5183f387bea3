"""Deterministic random sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_key(rows: DataFrame, unique_key: str, size: int, seed: int) -> DataFrame:
    """Return a uniform sample of `size` rows that is independent of row order and partitioning.

    Selects the rows with the lowest seeded key hashes, so each task emits at most `size` rows.
    """
    return rows.orderBy(
        F.xxhash64(F.lit(seed).cast("long"), unique_key), unique_key
    ).limit(size)
