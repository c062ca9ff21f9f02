import re

import pytest

import corpus_pipeline
from lendlake.llm import queries
from lendlake.sources.folders import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    TEXT,
    expected_benchmark_hits,
    expected_jaccard_classes,
    sort_rows,
    generate_text,
    rows_of,
)


def test_each_stage_drops_only_expected_rows(spark, sample_dir, sample_db, monkeypatch):
    stage_outputs = []

    def materialize_spy(df):
        stage_outputs.append(materialize(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_spy)
    encoded = rows_of(corpus_pipeline.run(spark, sample_dir))
    non_toxic, exact_deduped, near_deduped, decontaminated = map(
        rows_of, stage_outputs[:-1]
    )

    documents = sample_db.sql("FROM documents ORDER BY doc_id").fetchall()
    is_toxic = dict(
        rows_of(queries.toxicity_scores(spark, sample_dir), "doc_id", "predicted")
    )
    assert non_toxic == [row for row in documents if not is_toxic[row[0]]]
    first_row_by_text = {
        re.sub(r"[ \t-\r]+", " ", row[1]): row for row in reversed(non_toxic)
    }
    assert exact_deduped == sorted(first_row_by_text.values())
    class_ids = {
        row[1] for row in expected_jaccard_classes([row[:2] for row in exact_deduped])
    }
    assert near_deduped == [row for row in exact_deduped if row[0] in class_ids]
    benchmark_items = sample_db.sql("SELECT item_id, text FROM benchmark").fetchall()
    hits = expected_benchmark_hits([row[:2] for row in near_deduped], benchmark_items)
    assert decontaminated == [
        row for row, hit in zip(near_deduped, hits, strict=True) if not hit[-1]
    ]
    assert (
        len(documents)
        > len(non_toxic)
        > len(exact_deduped)
        > len(near_deduped)
        > len(decontaminated)
    )

    encode = queries.load_tokenizer().encode
    assert encoded == [
        (row[0], len(ids := encode(row[1]).tolist()), ids, True)
        for row in decontaminated
    ]


@pytest.mark.parametrize(
    ("condition", "kept"), [("true", [-9, 1, 4, 6, 6, 7, None]), ("false", [])]
)
def test_all_stages_handle_edge_case_and_empty_tables(
    spark, odd_docs, tmp_path, condition, kept
):
    docs_df = odd_docs.filter(condition)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    for table_name, schema in {
        "labels": "doc_id long, toxic int",
        "benchmark": "item_id long, text string",
    }.items():
        spark.createDataFrame([(None, None)], schema).write.parquet(
            str(tmp_path / f"{table_name}.parquet")
        )
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == odd_docs.columns
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
    assert rows_of(docs_df, "doc_id", "round_trip") == [
        (doc_id, True) for doc_id in kept
    ]


def test_drops_toxic_or_contaminated_edge_case_rows(spark, docs, odd_docs, tmp_path):
    # The toxic term is made up for this test.
    examples = [
        (i, f"{generate_text(60, 10 + i)} {'vexwhoozy' * (i % 5 == 0)}")
        for i in range(400)
    ]
    tables = {
        "documents": docs(examples),
        "labels": docs(examples).selectExpr("doc_id", "int(doc_id % 5 = 0) AS toxic"),
        "benchmark": docs([(None, TEXT), (1, None)]).toDF("item_id", "text"),
    }
    for table_name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{table_name}.parquet"))
    toxic_df = docs([(None, "Vexwhoozy!"), (4, "vexwhoozy"), (4, "vexwhoozy")])
    input_df = odd_docs.drop("a.b").unionByName(toxic_df, allowMissingColumns=True)
    non_toxic_df = corpus_pipeline.filter_toxic(spark, input_df, str(tmp_path))
    assert rows_of(non_toxic_df, "doc_id", "text") == sort_rows(EDGE_CASE_ROWS)
    decontaminated_df = corpus_pipeline.decontaminate(spark, odd_docs, str(tmp_path))
    assert rows_of(decontaminated_df, "doc_id", "text") == sort_rows(
        row for row in EDGE_CASE_ROWS if row[1] != TEXT
    )
