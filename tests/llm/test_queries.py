import zlib

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import get_sample_dir, read_sample_rows
from tests.support import assert_same_rows, collect_rows
from wardbook import Store
from wardbook.llm import queries
from wardbook.plans.plain_sql import load_query_sql

QUERIES_WITH_SQL = [
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.url_verdicts,
    queries.near_duplicate_groups,
]
CLASSIFIERS = [
    (queries.toxicity_scores, "toxic", 1, 3),
    (queries.quality_scores, "quality", 2, 4),
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, query):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "pages"):
            conn.read_parquet(f"{get_sample_dir()}/{name}.parquet").create_view(name)
        expected = pa.table(conn.sql(load_query_sql(query)).arrow())
    result_df = query(spark, get_sample_dir())
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected.to_pylist())


@pytest.mark.parametrize(("query", "label", "remainder", "folds"), CLASSIFIERS)
def test_predicts_held_out_labels(spark, query, label, remainder, folds):
    scored = {
        row["doc_id"]: row
        for row in collect_rows(query(spark, get_sample_dir("sf0.1")))
    }
    for doc_id, row in scored.items():
        assert row["held_out"] == (
            zlib.crc32(str(doc_id).encode()) % folds == remainder
        )
        assert row["predicted"] == (row["score"] >= 0.7)
    held_out = [
        row
        for row in read_sample_rows("labels", "sf0.1")
        if scored[row["doc_id"]]["held_out"]
    ]
    for value in (0, 1):
        predictions = [
            scored[row["doc_id"]]["predicted"]
            for row in held_out
            if row[label] == value
        ]
        assert predictions.count(value) / len(predictions) >= 0.9


@pytest.mark.parametrize(("query", "label", "remainder", "folds"), CLASSIFIERS)
def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, query, label, remainder, folds
):
    store = Store(spark, get_sample_dir())
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % folds == remainder
    flipped_label = F.when(is_held_out, 1 - F.col(label)).otherwise(F.col(label))
    modified_tables = {
        "documents": store["documents"].select("doc_id", "text"),
        "labels": store["labels"].withColumn(label, flipped_label),
    }
    assert_same_rows(query(spark, modified_tables), collect_rows(query(spark, store)))


def test_quality_rules_keep_good_documents_and_reject_most_bad_ones(spark):
    rule_results = collect_rows(
        queries.quality_rule_verdicts(spark, get_sample_dir("sf0.1"))
    )
    kept_by_id = {
        row["doc_id"]: row["kept"] for row in rule_results if not row["base_failed"]
    }
    labeled_rows = [
        row
        for row in read_sample_rows("labels", "sf0.1")
        if row["doc_id"] in kept_by_id
    ]
    good, bad = (
        [kept_by_id[r["doc_id"]] for r in labeled_rows if r["quality"] == value]
        for value in (1, 0)
    )
    assert sum(good) / len(good) > 0.95 and sum(bad) / len(bad) < 0.4
