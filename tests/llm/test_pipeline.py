import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import assert_same_rows, collect_rows

LABELS_SCHEMA = "doc_id long, quality int"
FOOTER = "Subscribe to our made-up newsletter today."
QUESTION = generate_prose(5000, 36).replace("\n", " ")


@pytest.fixture(scope="module")
def tables(spark):
    rows = [
        (
            n,
            (
                generate_prose(n, 120)
                if n % 4
                else generate_prose(n, 120).replace(" ", " | ")
            ),
        )
        for n in range(160)
    ]
    rows += [
        (201, f"{generate_prose(201, 120)}\n{FOOTER}"),
        (202, f"{generate_prose(202, 120)}\n{FOOTER.replace('today', 'tody')}"),
        (203, generate_prose(1, 120)),
        (204, generate_prose(2, 120).replace(" ", "  ", 200).replace(".  ", ". ")),
        (205, f"{generate_prose(205, 90)} {QUESTION}"),
    ]
    extra_cols = {
        "n_chars": F.length("text").cast("long"),
        "score": F.lit("mine"),
        "row": F.lit(7),
    }
    return {
        "documents": create_documents_df(spark, rows).withColumns(extra_cols),
        "labels": spark.createDataFrame(
            [(n, int(n % 4 > 0)) for n in range(160)], LABELS_SCHEMA
        ),
        "benchmark": spark.createDataFrame(
            [(1, QUESTION)], "item_id long, text string"
        ),
    }


def test_each_stage_removes_only_targeted_content(spark, tables, tmp_path):
    docs_df, dropped_ids_by_stage = tables["documents"], {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, tables).write.parquet(str(tmp_path / name))
        output_df = spark.read.parquet(str(tmp_path / name))
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids_by_stage[name] = {
            row.doc_id
            for row in docs_df.join(output_df, "doc_id", "left_anti").collect()
        }
        docs_df = output_df
    assert dropped_ids_by_stage == {
        "quality_classifier": set(range(0, 160, 4)),
        "line_dedup": {203},
        "minhash_near_dedup": {204},
        "benchmark_decontamination": {205},
    }
    modified_rows = docs_df.exceptAll(tables["documents"]).collect()
    assert modified_rows == [
        (202, generate_prose(202, 120), len(generate_prose(202, 120)), "mine", 7)
    ]


def test_pipeline_tokenizes_unlabeled_edge_cases_except_duplicates(spark, tables):
    edge_case_tables = {
        **tables,
        "documents": create_documents_df(spark, make_edge_case_documents()),
    }
    tokenized_rows = collect_rows(corpus_pipeline.run(spark, edge_case_tables))
    assert all(
        row["decodes_to_text"] and row["n_tokens"] == len(row["token_ids"])
        for row in tokenized_rows
    )
    assert_same_rows(
        [{"doc_id": row["doc_id"]} for row in tokenized_rows],
        [{"doc_id": doc_id} for doc_id, _ in make_edge_case_documents()[:-1]],
    )


def test_pipeline_returns_no_rows_for_empty_input(spark, tables):
    empty_tables = {name: df.limit(0) for name, df in tables.items()}
    assert corpus_pipeline.run(spark, empty_tables).collect() == []
