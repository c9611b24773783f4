import numpy as np
import pytest

from classmill.frames import create_local_df
from classmill.llm.fingerprints import OnePermutationMinHash, add_fingerprints, to_hex
from tests.llm.corpus import EDGE_CASE_ROWS, apply_random_edits, generate_text
from tests.sql_support import get_query_plan


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def jaccard(first, second):
    return len(shingles(first) & shingles(second)) / len(
        shingles(first) | shingles(second)
    )


def estimate_similarities(spark, pairs, minhash=OnePermutationMinHash()):
    pairs_df = create_local_df(spark, pairs, "a string, b string")
    return np.ravel(
        pairs_df.select(
            minhash.similarity(
                minhash.fingerprint(pairs_df.a), minhash.fingerprint(pairs_df.b)
            )
        ).collect()
    )


@pytest.mark.parametrize(
    "bits, n_words", [(4, 12), (4, 100), (4, 2_000), (1, 300), (16, 300)]
)
def test_jaccard_estimates_are_unbiased_for_sparse_and_dense_bins(spark, bits, n_words):
    texts = [generate_text(seed, n_words) for seed in range(120)]
    pairs = [
        (text, apply_random_edits(text, 1 + seed % 4 * n_words // 40, seed))
        for seed, text in enumerate(texts)
    ]
    errors = estimate_similarities(spark, pairs, OnePermutationMinHash(bits=bits)) - [
        jaccard(*pair) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.015 and errors.std() < 0.065


def test_unrelated_texts_have_low_similarity_even_when_short(spark):
    assert (
        estimate_similarities(
            spark,
            [(f"word{i}", f"other{i}") for i in range(100)]
            + [(generate_text(1), generate_text(2))],
        ).max()
        < 0.1
    )


def test_fingerprints_ignore_case_and_whitespace(spark):
    pairs = [("A b\n\nc d e  f ", "a B c\td e f"), (None, ""), ("", " \n")]
    assert list(estimate_similarities(spark, pairs)) == [1, 1, 1]


def test_fingerprints_edge_case_rows_without_python_udf_or_shuffle(odd_docs, no_docs):
    result_df = add_fingerprints(odd_docs, output="digest")
    assert result_df.columns == odd_docs.columns
    rows = result_df.select(
        "doc_id", "text", to_hex(result_df.digest).alias("hex")
    ).collect()
    assert [row[:2] for row in rows] == EDGE_CASE_ROWS
    assert {len(row.hex) for row in rows} == {256}
    assert len({row.hex for row in rows}) == len(
        {(text or "").strip() for _, text in EDGE_CASE_ROWS}
    )
    assert "Python" not in get_query_plan(
        result_df
    ) and "Exchange" not in get_query_plan(result_df)
    assert add_fingerprints(no_docs).collect() == []


@pytest.mark.parametrize(
    "options", [{"bins": 100}, {"bits": 3}, {"bins": 8}, {"shingle_words": 0}]
)
def test_rejects_invalid_minhash_options(options):
    with pytest.raises(ValueError):
        OnePermutationMinHash(**options)
