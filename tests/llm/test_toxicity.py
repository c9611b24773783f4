import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from classmill.frames import create_local_df
from classmill.llm import queries
from classmill.llm.arrays import Ragged
from classmill.llm.factorization import FactorizationMachine, SparseRows
from classmill.llm.toxicity import (
    SETTINGS,
    STEM_BYTES,
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    hashed_terms,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
    words,
)

# Each synthetic insult is toxic only when it co-occurs with its corresponding synthetic group.
INSULTS = ["grobnik", "snarfle"]
GROUPS = ["zibbians", "quorrans"]


def make_labels_df(spark, rows):
    return with_clashing_columns(create_local_df(spark, rows, "doc_id long, toxic int"))


def test_factorization_machine_score_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        np.array([0.3]), rng.normal(size=9), rng.normal(size=(3, 9))
    )
    features = np.array([1, 4, 7, 8])
    values = rng.normal(size=4)
    vectors = model.factors[:, features] * values
    logit = (
        0.3 + model.weights[features] @ values + np.triu(vectors.T @ vectors, 1).sum()
    )
    rows = SparseRows(Ragged.of_lengths(features, [0, 4, 0]), values)
    assert model.probabilities(rows) == pytest.approx(
        1 / (1 + np.exp([-0.3, -logit, -0.3]))
    )


@pytest.mark.parametrize(
    "rank, least, most",
    [(SETTINGS.rank, 0.97, 1), (0, 0, 0.8)],
    ids=["factors", "linear"],
)
def test_learning_insult_group_interactions_requires_latent_factors(
    spark, rank, least, most
):
    rng, rows, labels = random.Random(0), [], []
    for doc_id in range(2_400):
        insult_idx = rng.randrange(2)
        group_idx = rng.randrange(2)
        tokens = words(doc_id, 40) + [INSULTS[insult_idx], GROUPS[group_idx]]
        rng.shuffle(tokens)
        rows.append((doc_id, " ".join(tokens)))
        labels.append((doc_id, int(insult_idx == group_idx)))
    docs_df = documents(spark, rows)
    model = fit_toxicity(
        docs_df,
        make_labels_df(spark, labels[:2_000]),
        settings=replace(SETTINGS, rank=rank),
    )
    held_out = score_toxicity(docs_df.filter("doc_id >= 2000"), model).collect()
    assert (
        least
        <= np.mean([(row.score >= 0.5) == labels[row.doc_id][1] for row in held_out])
        <= most
    )


def test_held_out_scores_meet_auc_recall_and_false_positive_thresholds(
    spark, sample_dir
):
    scored_df = queries.score_corpus_toxicity(spark, sample_dir).filter("held_out")
    rows = scored_df.join(
        queries.read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    ).collect()
    toxic_scores, clean_scores = (
        np.array([row.score for row in rows if row.toxic == label]) for label in (1, 0)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.85
    assert (toxic_scores >= 0.5).mean() >= 0.5 and (clean_scores >= 0.5).mean() < 0.03


def test_terms_ignore_case_punctuation_and_repeats():
    terms = hashed_terms(
        pa.array(["“GROBNIK”, you—grobnik! ¿É?", "é you grobnik", None, "grobniks"])
    ).features
    assert list(terms.row(0)) == list(terms.row(1)) and not len(terms.row(2))
    assert len(set(terms.row(3)) & set(terms.row(1))) == len(STEM_BYTES)


def test_term_weight_saturates_with_frequency_and_has_floor_for_long_texts():
    insult_features = np.sort(hashed_terms(pa.array(["oaf"])).features.values)
    texts = [
        "oaf " * n_repeats + "and " * n_filler
        for n_repeats, n_filler in [(1, 199), (3, 197), (900, 0), (1, 50_000)]
    ]
    base_weight, repeated_weight, saturated_weight, long_text_weight = hashed_terms(
        pa.array(texts), insult_features
    ).values
    assert (repeated_weight, saturated_weight, long_text_weight) == (
        1.5 * base_weight,
        2 * base_weight,
        base_weight / 2,
    )


def test_model_trained_on_four_insults_per_document_detects_two(spark):
    # Synthetic insults.
    rng = random.Random(0)
    insults = "grobnik snarfle wazzock plonth drivvet klunge".split()
    rows = [
        (
            doc_id,
            " ".join(words(doc_id, 150) + rng.sample(insults, 4 * (doc_id % 8 == 0))),
        )
        for doc_id in range(320)
    ]
    model = fit_toxicity(
        documents(spark, rows),
        make_labels_df(spark, [(doc_id, int(doc_id % 8 == 0)) for doc_id, _ in rows]),
    )
    held_out = [
        (doc_id, " ".join(words(doc_id, 150) + rng.sample(insults, 2 * (doc_id % 2))))
        for doc_id in range(400, 440)
    ]
    assert [
        row.doc_id for row in drop_toxic(documents(spark, held_out), model).collect()
    ] == list(range(400, 440, 2))


def test_keeps_edge_case_rows_and_drops_long_text_ending_in_insults(
    spark, odd_docs, no_docs, tmp_path
):
    rows = [
        (100 + i, generate_text(100 + i, 60) + " grobnik snarfle" * (i % 5 == 0))
        for i in range(300)
    ]
    labels = [(doc_id, int("grobnik" in text)) for doc_id, text in rows] + [
        (0, 0),
        (0, 0),
        (1, None),
        (None, 1),
        (8, 0),
    ]
    docs_df = documents(spark, rows + EDGE_CASE_ROWS, clashing=True)
    fit_toxicity(docs_df, make_labels_df(spark, labels)).save(spark, f"{tmp_path}/m")
    model = ToxicityModel.load(spark, f"{tmp_path}/m")
    assert drop_toxic(odd_docs, model).collect() == odd_docs.collect()
    assert score_toxicity(odd_docs, model).columns == odd_docs.columns
    assert (
        drop_toxic(
            documents(spark, [(1, generate_text(5, 20_000) + " Grobnik, snarfle!")]),
            model,
        ).collect()
        == []
    )
    assert drop_toxic(no_docs, model).collect() == []


def test_empty_training_set_gives_non_toxic_scores(spark, odd_docs, no_docs):
    model = fit_toxicity(no_docs, make_labels_df(spark, []))
    assert [
        row.score for row in score_toxicity(odd_docs, model).collect()
    ] == pytest.approx([0.25] * len(EDGE_CASE_ROWS))
