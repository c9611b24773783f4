from collections import Counter

import pytest

import corpus_pipeline
from classmill.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
    words,
)

CLEAN_DOCS = [(doc_id, generate_text(doc_id)) for doc_id in range(100, 300)]
TOXIC_DOCS = [
    (doc_id, f"{generate_text(doc_id)} You grobnik snarfle.")
    for doc_id in range(300, 350)
]
LOW_QUALITY_DOCS = [(400, "$$$ ".join(words(400, 100))), (401, "Too short.")]
DUPLICATE_DOCS = [
    (500, CLEAN_DOCS[0][1]),
    (501, apply_random_edits(CLEAN_DOCS[1][1], 5, 0)),
]


def write_tables(spark, folder, rows, labels):
    documents(spark, rows, clashing=True).write.parquet(f"{folder}/documents.parquet")
    create_local_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )


def test_pipeline_filters_each_stage_and_resumes_after_failure(
    spark, tmp_path, monkeypatch, library_ids
):
    labels = (
        [(doc_id, 0) for doc_id, _ in CLEAN_DOCS[:150]]
        + [(doc_id, 1) for doc_id, _ in TOXIC_DOCS[:40]]
        + [(0, None)]
    )
    write_tables(
        spark,
        tmp_path,
        CLEAN_DOCS + TOXIC_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS + EDGE_CASE_ROWS,
        labels,
    )

    def fail(*_):
        raise OSError("the cluster went away")

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], fail)])
    with pytest.raises(OSError):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/run")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, fail) for name, _ in stages[:2]] + stages[2:]
    )
    pieces = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/run").collect()

    distinct_docs = CLEAN_DOCS + [EDGE_CASE_ROWS[i] for i in (8, 9, 13)]
    non_toxic_docs = distinct_docs + DUPLICATE_DOCS + EDGE_CASE_ROWS[10:12]
    for name, expected in (
        ("quality_rules", non_toxic_docs + TOXIC_DOCS),
        ("toxicity", non_toxic_docs),
        ("near_duplicates", distinct_docs),
    ):
        output_df = spark.read.parquet(f"{tmp_path}/run/{name}")
        assert (
            output_df.schema
            == spark.read.parquet(f"{tmp_path}/documents.parquet").schema
        )
        assert Counter(row[:2] for row in output_df.collect()) == Counter(expected)
    assert sum(piece.length for piece in pieces) == sum(
        len(library_ids(text)) + 1 for _, text in distinct_docs
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
