"""Pack documents into training sequences by minimum bin slack (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

Each window starts with the longest remaining piece. A subset-sum table over the other remaining
lengths, stored as an integer bitset, finds the multiset that best fills the window. That pattern is
repeated while enough pieces remain.
"""

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from classmill.llm.pools import Pieces, SequenceFormat, pack_pools, prepare_pool_input

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

_PIECES_PER_BATCH = 2_000


def pack_documents(
    docs: DataFrame,
    seq_format: SequenceFormat,
    max_padding: float = 0.005,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack documents into sequences without a shuffle, returning one row per document piece.

    Every token belongs to exactly one piece. A piece holds `length` of its document's `doc_tokens`
    tokens, beginning at `start`, and is placed at `offset` in sequence `sequence_id`. Its token ids
    are stored in `ids` as little-endian 32-bit integers.

    Documents are split at multiples of the capacity. They are split elsewhere only if a pool's padding
    fraction would otherwise exceed `max_padding`; set it to 1 to disable these extra splits.

    Null or empty text yields only the EOS token. Every row is packed, including those with null or
    duplicate keys. Pieces of equal length are placed in ascending key order. Empty input gives no
    pieces, and other columns are not read.
    """

    def assign_windows(lengths: np.ndarray) -> Pieces:
        return reduce_padding(
            Pieces(lengths, pack_minimum_slack(lengths, seq_format.capacity)),
            seq_format.capacity,
            max_padding,
        )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool in pack_pools(batches, seq_format, assign_windows):
            yield from pa.table(pool.pieces).append_column(
                "ids", pool.ids.to_binary()
            ).to_batches(_PIECES_PER_BATCH)

    return prepare_pool_input(docs, id_col, text_col).mapInArrow(
        pack_partition, PIECE_SCHEMA
    )


def pack_minimum_slack(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return a zero-based window id for each piece. Lengths must be between 1 and `capacity`."""
    pending = defaultdict(list)
    for piece_idx, length in reversed(list(enumerate(lengths.tolist()))):
        pending[length].append(piece_idx)
    counts = {length: len(pieces) for length, pieces in pending.items()}
    sorted_lengths = sorted(pending)

    window_ids = np.empty(len(lengths), np.int64)
    n_windows = 0
    while sorted_lengths:
        longest = sorted_lengths[-1]
        slack = capacity - longest
        candidates = (
            sorted_lengths[i]
            for i in reversed(range(bisect_right(sorted_lengths, slack)))
        )
        pattern = solve_bounded_subset_sum(
            ((length, counts[length] - (length == longest)) for length in candidates),
            slack,
        )
        pattern[longest] += 1
        repeats = min(counts[length] // n for length, n in pattern.items())
        for length, n in pattern.items():
            for n_assigned in range(repeats * n):
                window_ids[pending[length].pop()] = n_windows + n_assigned // n
            counts[length] -= repeats * n
            if not counts[length]:
                del sorted_lengths[bisect_right(sorted_lengths, length) - 1]
        n_windows += repeats
    return window_ids


def solve_bounded_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> Counter:
    """Return how many of each length to select from `(length, count)` pairs to maximise the sum within `capacity`.

    Later lengths are used as little as possible, so passing them in descending order saves short
    pieces for the windows that will need them.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in length_counts:
        history.append((length, reachable))
        for _ in range(min(count, capacity // length)):
            reachable |= reachable << length & capacity_mask
        if reachable >> capacity:
            break

    selected = Counter()
    remaining = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> remaining & 1:
            selected[length] += 1
            remaining -= length
    return selected


def reduce_padding(pieces: Pieces, capacity: int, max_padding: float) -> Pieces:
    """Repack the emptiest windows so that the padding fraction of the rest is at most `max_padding`.

    Repacked pieces are concatenated and split at window boundaries. This handles cases where no
    assignment of whole pieces helps, such as when all are just over half a window long.
    """
    slack = capacity - np.bincount(pieces.window, pieces.length).astype(np.int64)
    slack_order = np.argsort(slack, kind="stable")
    keep_mask = np.zeros(len(slack), bool)
    keep_mask[slack_order] = np.cumsum(
        slack[slack_order]
    ) <= max_padding * capacity * np.arange(1, len(slack) + 1)
    if slack[~keep_mask].sum() < capacity:
        return pieces

    new_window_ids = np.cumsum(keep_mask) - 1
    position = keep_mask.sum() * capacity
    assignments = []
    for length, window_id in zip(
        pieces.length.tolist(), pieces.window.tolist(), strict=True
    ):
        if keep_mask[window_id]:
            assignments.append((length, new_window_ids[window_id]))
            continue
        while length:
            split_length = min(length, capacity - position % capacity)
            assignments.append((split_length, position // capacity))
            length = length - split_length
            position = position + split_length
    return Pieces(*np.array(assignments, np.int64).T.copy())
