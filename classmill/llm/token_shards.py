"""Write documents as packed token id matrices that a trainer can memory-map.

Packing uses best-fit decreasing (Ding et al., 2024): a document is split only if it exceeds the sequence
length, and each segment, longest first, goes to the bin with the least remaining capacity that fits it.

    <folder>/manifest/                    Parquet, one row per shard. Only listed shards are committed.
    <folder>/<shard>/input_ids.npy        sequences x capacity, uint16 if the ids fit, otherwise uint32
    <folder>/<shard>/cu_seqlens.npy       cumulative segment lengths along the flattened matrix, from 0
    <folder>/<shard>/position_resets.npy  one bit per token, set where a segment starts at position 0
    <folder>/<shard>/segments.parquet     source document and location of each non-padding segment
"""

import io
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from classmill import storage
from classmill.llm.arrays import Ragged, run_length_encode
from classmill.llm.pools import (
    PackedPool,
    Pieces,
    SequenceFormat,
    pack_pools,
    prepare_pool_input,
)
from classmill.task_files import create_file, read_file

MANIFEST_SCHEMA = "shard string, n_sequences long, n_tokens long"
SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens int, doc_ids array<long>, doc_starts array<long>, cu_seqlens array<int>, "
    "input_ids array<int>, position_ids array<int>"
)

_IDS_PER_BATCH = 1 << 19
_SHARDS_PER_TASK = 2


class Shard(NamedTuple):
    """The contents of a shard's files. Trailing padding in a row is a separate segment."""

    input_ids: np.ndarray
    cu_seqlens: np.ndarray
    position_resets: np.ndarray
    segments: pa.Table

    @classmethod
    def load(cls, path: str) -> "Shard":
        def read_buffer(name: str) -> io.BytesIO:
            return io.BytesIO(read_file(f"{path}/{name}"))

        arrays = (np.load(read_buffer(f"{name}.npy")) for name in cls._fields[:-1])
        return cls(
            *arrays,
            pq.ParquetFile(read_buffer("segments.parquet")).read(use_threads=False),
        )

    def save(self, path: str) -> None:
        for name in self._fields[:-1]:
            with create_file(f"{path}/{name}.npy") as file:
                np.save(file, getattr(self, name))
        with create_file(f"{path}/segments.parquet") as file:
            pq.write_table(self.segments, file)

    def position_ids(self, rows: slice) -> np.ndarray:
        """Return each token's position within its segment."""
        columns = np.arange(self.input_ids.shape[1], dtype=np.int32)
        resets = np.unpackbits(self.position_resets[rows], axis=1, count=len(columns))
        return columns - np.maximum.accumulate(resets * columns, axis=1)


def write_shards(
    docs: DataFrame,
    folder: str,
    seq_format: SequenceFormat,
    pad_id: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Write one shard per document pool, without a shuffle, and return the manifest.

    The manifest is committed last and each task attempt uses unique file names, so a lost executor
    leaves at most orphan files. Fails if the folder already has a manifest.

    A null or empty text encodes to just the EOS token, and long texts are split without truncation. Every
    row is packed, including those with null or duplicate keys. Equal-length segments are placed in
    ascending key order. Empty input produces no shards, and other columns are ignored.
    """
    folder = storage.qualify_path(docs.sparkSession, folder)
    id_dtype = (
        np.uint16
        if max(seq_format.tokenizer.n_ids - 1, seq_format.end_id, pad_id) < 2**16
        else np.uint32
    )

    def assign_bins(lengths: np.ndarray) -> Pieces:
        return Pieces(lengths, pack_best_fit(lengths, seq_format.capacity))

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool in pack_pools(batches, seq_format, assign_bins):
            shard = _to_shard(pool, seq_format.capacity, id_dtype(pad_id))
            name = f"shard-{uuid.uuid4().hex}"
            shard.save(f"{folder}/{name}")
            entry = {
                "shard": name,
                "n_sequences": len(shard.input_ids),
                "n_tokens": len(pool.ids.values),
            }
            yield pa.RecordBatch.from_pylist([entry])

    return storage.store(
        prepare_pool_input(docs, key, text).mapInArrow(
            write_partition, MANIFEST_SCHEMA
        ),
        f"{folder}/manifest",
    )


def read_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored sequence. Ids after the first `n_tokens` are padding.

    Segment `i` spans `cu_seqlens[i]` to `cu_seqlens[i + 1]` and comes from document
    `doc_ids[i]`, starting at token offset `doc_starts[i]`.
    """
    folder = storage.qualify_path(spark, folder)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["shard"].to_pylist():
                yield from _iter_sequence_batches(Shard.load(f"{folder}/{name}"))

    shards = (
        spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest").select("shard")
    )
    return shards.repartition(1 + shards.count() // _SHARDS_PER_TASK).mapInArrow(
        read_partition, SEQUENCE_SCHEMA
    )


def pack_best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return the zero-based bin index for each length. Lengths must be between 1 and `capacity`."""
    capacity_tree = CapacitySegmentTree(capacity)
    bins_by_remaining = defaultdict(list)
    bin_ids = np.empty(len(lengths), np.int64)
    n_bins = 0
    longest_first = np.argsort(-lengths, kind="stable")
    for segment_index, length in zip(
        longest_first.tolist(), lengths[longest_first].tolist(), strict=True
    ):
        remaining = capacity_tree.least_from(length)
        if remaining:
            bin_id = bins_by_remaining[remaining].pop()
            capacity_tree.mark(remaining, bool(bins_by_remaining[remaining]))
        else:
            bin_id = n_bins
            remaining = capacity
            n_bins = n_bins + 1
        bin_ids[segment_index] = bin_id
        if remaining > length:
            bins_by_remaining[remaining - length].append(bin_id)
            capacity_tree.mark(remaining - length, True)
    return bin_ids


class CapacitySegmentTree:
    """A segment tree over remaining bin capacities; each node stores the maximum available in its subtree.

    Its depth depends only on the capacity, not on the number of open bins.
    """

    def __init__(self, capacity: int) -> None:
        self._first_leaf = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._first_leaf)

    def mark(self, remaining: int, is_available: bool) -> None:
        node = self._first_leaf + remaining
        subtree_max = remaining if is_available else 0
        while node and self._greatest[node] != subtree_max:
            self._greatest[node] = subtree_max
            node, subtree_max = node // 2, max(subtree_max, self._greatest[node ^ 1])

    def least_from(self, length: int) -> int:
        """Return the smallest available capacity of at least `length`, or 0 if there is none."""
        if self._greatest[1] < length:
            return 0
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._greatest[2 * node] < length)
        return node - self._first_leaf


def _to_shard(pool: PackedPool, capacity: int, pad_value: np.unsignedinteger) -> Shard:
    rows = pool.pieces["sequence_id"].to_numpy()
    rows = rows - rows.min()
    starts = rows * capacity + pool.pieces["offset"].to_numpy()
    matrix = np.full((rows.max() + 1, capacity), pad_value)
    flat = matrix.reshape(-1)
    for segment_index, start in enumerate(starts.tolist()):
        ids = pool.ids.row(segment_index)
        flat[start : start + len(ids)] = ids

    boundaries = np.unique(
        np.concatenate([starts, starts + pool.ids.lengths, [matrix.size]])
    )
    resets = np.zeros(matrix.size, bool)
    resets[boundaries[:-1]] = True
    segments = pa.table(pool.pieces.take(np.argsort(starts)))
    return Shard(
        matrix,
        boundaries.astype(np.int32),
        np.packbits(resets.reshape(matrix.shape), axis=1),
        segments,
    )


def _iter_sequence_batches(shard: Shard) -> Iterator[pa.RecordBatch]:
    segments = shard.segments.combine_chunks().to_batches()[0]
    sequence_ids, counts = run_length_encode(segments["sequence_id"].to_numpy())
    ends = Ragged.of_lengths(
        (segments["offset"].to_numpy() + segments["length"].to_numpy()).astype(
            np.int32
        ),
        counts,
    )
    metadata = pa.record_batch(
        {
            "sequence_id": sequence_ids,
            "n_tokens": ends.values[ends.offsets[1:] - 1],
            "doc_ids": Ragged(segments["doc_id"], ends.offsets).to_lists(),
            "doc_starts": Ragged(segments["start"], ends.offsets).to_lists(),
            "cu_seqlens": Ragged.of_lengths(
                np.insert(ends.values, ends.offsets[:-1], 0), counts + 1
            ).to_lists(),
        }
    )

    def to_list_array(matrix: np.ndarray) -> pa.Array:
        return Ragged(
            matrix.astype(np.int32).reshape(-1),
            np.arange(len(matrix) + 1) * matrix.shape[1],
        ).to_lists()

    batch_size = max(1, _IDS_PER_BATCH // shard.input_ids.shape[1])
    for start in range(0, len(sequence_ids), batch_size):
        rows = slice(start, start + batch_size)
        batch = metadata[rows].append_column(
            "input_ids", to_list_array(shard.input_ids[rows])
        )
        yield batch.append_column(
            "position_ids", to_list_array(shard.position_ids(rows))
        )
