"""Patient-level train/test split."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOLDOUT_MODULUS = 5


def is_held_out() -> Column:
    """Hold out all records of every fifth patient id to prevent train/test leakage."""
    return F.col("subject_id") % HOLDOUT_MODULUS == 0
