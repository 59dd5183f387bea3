"""Diagnosis code normalization and dictionary lookups.

The joins have no hints. Spark broadcasts the mapping and the dictionary based on their file sizes,
and falls back to a shuffle join if they are too large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.text import strip_white_space

TITLE_COLUMNS = ("short_title", "long_title")


def repair_codes(rows: DataFrame, mapping: DataFrame) -> DataFrame:
    """Strip whitespace from `icd9_code` and remap it once if it matches a `raw_code` in `mapping`.

    Codes that were stored in a numeric column have lost a varying number of leading zeros, so
    restoring them requires a lookup rather than padding.
    """
    repairs = mapping.select("raw_code", F.col("icd9_code").alias("repaired_code"))
    return (
        rows.withColumn("icd9_code", strip_white_space("icd9_code"))
        .join(repairs, F.col("icd9_code") == F.col("raw_code"), "left")
        .withColumn("icd9_code", F.coalesce("repaired_code", "icd9_code"))
        .drop(*repairs.columns)
    )


def with_titles(rows: DataFrame, dictionary: DataFrame, how: str = "left") -> DataFrame:
    """Add the dictionary's titles for `icd9_code`; `how="inner"` drops null and unknown codes."""
    return rows.join(dictionary.select("icd9_code", *TITLE_COLUMNS), "icd9_code", how)


def flag_known_codes(
    rows: DataFrame, dictionary: DataFrame, code_col: str, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether the value of `code_col` is in the dictionary."""
    known_codes = dictionary.select(
        F.col("icd9_code").alias(code_col), F.lit(True).alias(flag_col)
    )
    return rows.join(known_codes, code_col, "left").select(
        *rows.columns, F.col(flag_col).isNotNull().alias(flag_col)
    )
