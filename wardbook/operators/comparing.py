"""Multiset comparison of the relational and document representations of the same rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.text import digest
from wardbook.operators.figures import sum_or_zero


def comparable(name: str) -> Column:
    """Return a column to use as a grouping or join key, hashing note text with SHA-256."""
    return digest(name).alias(name) if name == "text" else F.col(name)


def compare_rows(
    tables: DataFrame, documents: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count total and unmatched rows on each side, overall or grouped by `by`.

    Rows are compared on the common columns. The comparison is null-safe and counts duplicates.
    Identical rows are pre-aggregated, and each side is shuffled only once.
    """
    common_columns = [name for name in tables.columns if name in documents.columns]
    row = F.struct(*map(comparable, common_columns))

    def count_occurrences(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(row.alias("row")).agg(F.count("*").alias(name))

    joined = count_occurrences(tables, "in_tables").join(
        count_occurrences(documents, "in_documents"), "row", "full"
    )
    table_count = F.zeroifnull("in_tables")
    document_count = F.zeroifnull("in_documents")
    matched_count = F.least(table_count, document_count)
    counts = {
        "table_rows": table_count,
        "document_rows": document_count,
        "only_tables": table_count - matched_count,
        "only_documents": document_count - matched_count,
    }
    return joined.groupBy(*[F.col("row")[name].alias(name) for name in by]).agg(
        *[sum_or_zero(count).alias(name) for name, count in counts.items()]
    )
