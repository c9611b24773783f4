import random
import tracemalloc
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from classmill.llm import queries
from classmill.llm.pools import Pieces, SequenceFormat, pack_pools
from classmill.llm.slack_packing import (
    solve_bounded_subset_sum,
    pack_minimum_slack,
    pack_documents,
)
from classmill.llm.token_shards import pack_best_fit, read_sequences, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.sql_support import get_query_plan


def count_token_placements(pieces):
    """Count occurrences of each (doc_id, position, token_id) in the given (doc_id, start, ids) pieces."""
    return Counter(
        (doc_id, start + offset, token_id)
        for doc_id, start, ids in pieces
        for offset, token_id in enumerate(ids)
    )


def get_sequence_lengths(pieces):
    """Return each sequence's length, asserting that its pieces are non-empty and contiguous from offset 0."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def test_bounded_subset_sum_is_optimal():
    rng = random.Random(0)
    for _ in range(300):
        counts_by_length, capacity = {
            rng.randint(1, 40): rng.randint(0, 3) for _ in range(5)
        }, rng.randint(0, 90)
        sums = (
            np.dot(counts, list(counts_by_length))
            for counts in product(*(range(n + 1) for n in counts_by_length.values()))
        )
        selected = solve_bounded_subset_sum(
            sorted(counts_by_length.items(), reverse=True), capacity
        )
        assert sum(selected.elements()) == max(
            total for total in sums if total <= capacity
        ) and selected <= Counter(counts_by_length)


def test_minimum_slack_uses_fewer_sequences_than_best_fit():
    lengths = np.array([5, 4, 3, 3, 3, 2])
    assert list(np.bincount(pack_minimum_slack(lengths, 10), lengths)) == [10, 10]
    assert pack_best_fit(lengths, 10).max() == 2


@pytest.mark.parametrize("capacity", [1, 7, 64, 1_000])
def test_segment_tree_best_fit_matches_linear_search(capacity):
    lengths = np.random.default_rng(capacity).integers(1, capacity + 1, 500)
    loads = []
    for length in sorted(lengths, reverse=True):
        feasible_loads = [load for load in loads if load + length <= capacity]
        if feasible_loads:
            loads[loads.index(max(feasible_loads))] += length
        else:
            loads.append(length)
    assert sorted(np.bincount(pack_best_fit(lengths, capacity), lengths)) == sorted(
        loads
    )


@pytest.mark.parametrize("pool_bytes", [1_000, 1 << 20])
def test_packs_each_token_of_edge_case_rows_exactly_once(
    odd_docs, no_docs, tokenizer, library_ids, pool_bytes
):
    seq_format = SequenceFormat(tokenizer, capacity=100, pool_bytes=pool_bytes)
    packed_df = pack_documents(odd_docs, seq_format)
    pieces = packed_df.collect()
    expected = count_token_placements(
        (doc_id, 0, library_ids(text) + [0]) for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        count_token_placements(
            (piece.doc_id, piece.start, np.frombuffer(piece.ids, "<u4"))
            for piece in pieces
        )
        == expected
    )
    assert max(
        get_sequence_lengths(pieces)
    ) == 100 and "Exchange" not in get_query_plan(packed_df)
    assert pack_documents(no_docs, seq_format).collect() == []


def test_max_padding_controls_splitting_of_documents_over_half_capacity(
    spark, tokenizer
):
    docs_df = documents(spark, [(doc_id, " a" * 59) for doc_id in range(50)]).coalesce(
        1
    )
    seq_format = SequenceFormat(tokenizer, 100)
    assert (
        get_sequence_lengths(pack_documents(docs_df, seq_format).collect())
        == [100] * 30
    )
    assert (
        get_sequence_lengths(
            pack_documents(docs_df, seq_format, max_padding=1).collect()
        )
        == [60] * 50
    )


def test_job_output_has_low_padding_and_valid_checksums(spark, sample_dir, library_ids):
    docs = queries.read_corpus_table(spark, sample_dir, "documents").collect()
    ids_by_doc = {
        row.doc_id: np.array(library_ids(row.text) + [0], "<u4") for row in docs
    }
    pieces = queries.pack_sequences(spark, sample_dir).collect()
    for piece in pieces:
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(token_ids),
            zlib.crc32(token_ids[piece.start :][: piece.length]),
        )
    lengths = get_sequence_lengths(pieces)
    assert (
        sum(lengths) == sum(map(len, ids_by_doc.values()))
        and np.mean(lengths) > 0.99 * 1024
        and max(lengths) == 1024
    )


def test_shards_store_every_token_with_segment_and_position(
    spark, odd_docs, tokenizer, library_ids, tmp_path
):
    manifest_df = write_shards(
        odd_docs,
        str(tmp_path),
        SequenceFormat(tokenizer, 100, pool_bytes=2_000),
        pad_id=7,
    )
    (tmp_path / "shard-of-a-lost-executor").mkdir()
    rows, pieces = read_sequences(spark, str(tmp_path)).collect(), []
    for row in rows:
        segments = list(pairwise(row.cu_seqlens))
        pieces += zip(
            row.doc_ids,
            row.doc_starts,
            (row.input_ids[start:end] for start, end in segments),
            strict=True,
        )
        assert row.position_ids == [
            i
            for start, end in (*segments, (row.n_tokens, 100))
            for i in range(end - start)
        ]
        assert row.input_ids[row.n_tokens :] == [7] * (100 - row.n_tokens)
    assert count_token_placements(pieces) == count_token_placements(
        (doc_id, 0, library_ids(text) + [0]) for doc_id, text in EDGE_CASE_ROWS
    )
    assert all(start % 100 == 0 for _, start, _ in pieces)
    assert (
        len({row.sequence_id for row in rows})
        == sum(shard.n_sequences for shard in manifest_df.collect())
        == len(rows)
    )


def test_shards_can_be_memory_mapped_and_are_not_overwritten(
    spark, no_docs, tokenizer, tmp_path
):
    docs_df = documents(spark, [(1, " a" * 5), (2, " a" * 2), (3, None)]).coalesce(1)
    seq_format = SequenceFormat(tokenizer, 4)
    shard_dir = (
        tmp_path
        / "full"
        / write_shards(docs_df, f"{tmp_path}/full", seq_format).first().shard
    )
    ids = np.load(shard_dir / "input_ids.npy", mmap_mode="r")
    assert (ids.dtype, (ids > 0).sum(axis=1).tolist()) == (np.uint16, [4, 2, 1])
    assert np.load(shard_dir / "cu_seqlens.npy").tolist() == list(
        accumulate([0, 4, 3, 1, 2, 2])
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(docs_df, f"{tmp_path}/full", seq_format)
    assert write_shards(no_docs, f"{tmp_path}/empty", seq_format).collect() == []
    assert read_sequences(spark, f"{tmp_path}/empty").collect() == []


def test_pool_packing_has_bounded_memory_overhead(tokenizer, library_ids):
    text = "The river rose in the night and the old bridge held. " * 100
    n_docs = 3_000
    batch = pa.record_batch(
        {"doc_id": np.arange(n_docs), "text": [text] * n_docs, "part": [0] * n_docs}
    )
    tracemalloc.start()
    try:
        (pool,) = pack_pools(
            [batch],
            SequenceFormat(tokenizer),
            lambda sizes: Pieces(sizes, np.arange(len(sizes))),
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(pool.ids.values, np.tile([*library_ids(text), 0], n_docs))
    assert peak_bytes < 3 * pool.ids.values.nbytes
