import numpy as np
import pyarrow as pa
import pytest

from classmill.llm import queries
from classmill.llm.quality_features import profile
from classmill.llm.weak_labels import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelModel,
    QualityModel,
    fit_quality,
    score_quality,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, words


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    is_good = rng.random(60_000) < 0.7
    is_correct = rng.random((len(is_good), 5)) < accuracies
    votes = np.where(
        rng.random(is_correct.shape) < 0.3,
        ABSTAIN,
        np.where(is_correct == is_good[:, None], GOOD, BAD),
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.015)
    assert model.good_share == pytest.approx(0.7, abs=0.015)
    majority_vote = (votes == GOOD).sum(axis=1) >= (votes == BAD).sum(axis=1)
    assert (
        np.mean((model.posterior(votes) >= 0.5) == is_good)
        > np.mean(majority_vote == is_good) + 0.02
    )


def test_profile_matches_hand_computed_features():
    features, null_features = profile(
        pa.array(["A cat sat. A cat sat. #1 everywhere", None])
    ).to_pylist()
    assert null_features["n_words"] == 0
    assert list(features.values()) == pytest.approx(
        [
            8,
            28 / 8,
            1 / 28,
            2 / 28,
            7 / 8,
            4 / 8,
            2 / 8,
            1 / 8,
            2 / 8,
            np.log(6) / np.log(9),
        ]
    )


def test_job_predictions_agree_with_held_out_labels(spark, sample_dir):
    labels_df = queries.read_corpus_table(spark, sample_dir, "labels")
    rows = (
        queries.score_corpus_quality(spark, sample_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert np.mean([row.kept for row in rows if row.quality == 1]) > 0.98
    assert np.mean([row.kept for row in rows if row.quality == 0]) < 0.05


def test_all_documents_in_clean_corpus_score_high(spark):
    docs_df = documents(
        spark,
        [(doc_id, generate_text(doc_id, 20 + 7 * doc_id)) for doc_id in range(100)],
    )
    assert (
        min(row.score for row in score_quality(docs_df, fit_quality(docs_df)).collect())
        > 0.9
    )


def test_reloaded_model_scores_edge_case_rows(spark, odd_docs, tmp_path):
    rows = [
        (
            doc_id,
            generate_text(doc_id) if doc_id % 6 else "### ".join(words(doc_id, 80)),
        )
        for doc_id in range(100, 340)
    ]
    fit_quality(
        documents(spark, rows + EDGE_CASE_ROWS, clashing=True), max_examples=200
    ).save(spark, f"{tmp_path}/m")
    scored_df = score_quality(odd_docs, QualityModel.load(spark, f"{tmp_path}/m"))
    scores = [row.score for row in scored_df.collect()]
    assert scored_df.columns == odd_docs.columns and len(scores) == len(EDGE_CASE_ROWS)
    assert scores[:3] == [0, 0, 0] and scores[9] == scores[10] > 0.9 and scores[8] > 0.9


def test_fit_and_score_handle_empty_input(odd_docs, no_docs):
    model = fit_quality(no_docs)
    assert score_quality(no_docs, model).collect() == []
    assert {
        round(row.score, 9) for row in score_quality(odd_docs, model).collect()
    } == {0, 0.25}
