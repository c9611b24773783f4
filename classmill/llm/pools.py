"""Group tokenised documents into pools for sequence packing.

A pool holds thousands of documents, enough to fill context windows efficiently, and is packed in the
task that read it. This avoids shuffling tokens, bounds memory by the pool size, and prevents skew
from hot keys or sources.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from classmill.llm.arrays import (
    Ragged,
    positions_within_runs,
    rebatch_by_size,
    release_freed_memory,
)
from classmill.llm.expressions import coalesce_to_empty
from classmill.llm.tokenizing import ByteLevelTokenizer


@dataclass(frozen=True)
class SequenceFormat:
    """Tokenisation and packing settings.

    `capacity` is the maximum sequence length in tokens, `end_id` is the EOS token appended to each
    document, and `pool_bytes` is the approximate text size of a pool.
    """

    tokenizer: ByteLevelTokenizer
    capacity: int = 1024
    end_id: int = 0
    pool_bytes: int = 20 << 20

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.pool_bytes < 1 or self.end_id < 0:
            raise ValueError(
                "capacity and pool_bytes must be positive, and end_id not negative"
            )


class Pieces(NamedTuple):
    """Lengths and window assignments of consecutive slices of a pool's token ids, each within one document."""

    length: np.ndarray
    window: np.ndarray


class PackedPool(NamedTuple):
    """Piece metadata and token ids for a packed pool.

    `pieces` has `doc_id`, `start`, `length`, `doc_tokens`, `sequence_id` and `offset` for each row of `ids`.
    """

    pieces: pa.RecordBatch
    ids: Ragged


def prepare_pool_input(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Build the input for `pack_pools`, sorted within partitions so that task retries pack deterministically."""
    input_df = docs.select(
        docs[id_col].cast("long").alias("doc_id"),
        coalesce_to_empty(docs[text_col]).alias("text"),
    )
    return input_df.sortWithinPartitions("doc_id", "text").withColumn(
        "part", spark_partition_id()
    )


def pack_pools(
    batches: Iterable[pa.RecordBatch],
    seq_format: SequenceFormat,
    assign_windows: Callable[[np.ndarray], Pieces],
) -> Iterator[PackedPool]:
    """Tokenise and pack a partition one pool at a time, splitting documents at multiples of the capacity.

    `assign_windows` receives the piece lengths and may split the pieces further. Each `sequence_id`
    is the partition id times 2**32 plus a running count.
    """
    n_sequences = 0
    for pool in rebatch_by_size(batches, "text", seq_format.pool_bytes):
        release_freed_memory()
        docs = _tokenize_with_eos(pool["text"], seq_format)
        n_pieces = -(-docs.lengths // seq_format.capacity)
        remaining_tokens = (
            np.repeat(docs.lengths, n_pieces)
            - positions_within_runs(n_pieces) * seq_format.capacity
        )
        lengths, window_ids = assign_windows(
            np.minimum(remaining_tokens, seq_format.capacity)
        )

        pieces = Ragged.of_lengths(docs.values, lengths)
        doc_indices = (
            np.searchsorted(docs.offsets, pieces.offsets[:-1], side="right") - 1
        )
        columns = {
            "doc_id": pool["doc_id"].take(doc_indices),
            "start": pieces.offsets[:-1] - docs.offsets[doc_indices],
            "length": lengths,
            "doc_tokens": docs.lengths[doc_indices],
            "sequence_id": (pool["part"][0].as_py() << 32) + n_sequences + window_ids,
            "offset": _offsets_in_windows(lengths, window_ids),
        }
        n_sequences += window_ids.max() + 1
        release_freed_memory()
        yield PackedPool(pa.record_batch(columns), pieces)


def _tokenize_with_eos(texts: pa.Array, seq_format: SequenceFormat) -> Ragged:
    ids, offsets = seq_format.tokenizer.encode(texts)
    return Ragged(
        np.insert(ids, offsets[1:], seq_format.end_id),
        offsets + np.arange(len(offsets)),
    )


def _offsets_in_windows(lengths: np.ndarray, window_ids: np.ndarray) -> np.ndarray:
    order = np.argsort(window_ids, kind="stable")
    starts = np.cumsum(lengths[order]) - lengths[order]
    offsets = np.empty_like(starts)
    offsets[order] = starts - np.repeat(
        starts[positions_within_runs(np.bincount(window_ids)) == 0],
        np.bincount(window_ids),
    )
    return offsets
