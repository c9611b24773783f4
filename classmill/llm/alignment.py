"""Exact, vectorised checks of whether pairs of word sequences meet an edit similarity threshold.

Edit similarity is 1 - (word-level Levenshtein distance / length of the longer sequence).
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from classmill.llm.arrays import Ragged
from classmill.llm.hashed_words import hash_with_occurrence

_INF_DISTANCE = 1 << 30
_FIRST_WIDTH, _WIDENING = 16, 4
_CELLS_PER_ROW = 1 << 18
_ROWS_PER_MATMUL = 256


def max_edit_distance(longer_lengths: np.ndarray, threshold: float) -> np.ndarray:
    return np.floor((1 - threshold) * longer_lengths + 1e-9).astype(np.int64)


def are_similar(
    texts: Ragged, left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    """Check whether each pair of rows has an edit similarity of at least `threshold`. Two empty rows score 1.

    A narrow band resolves most matching pairs. For the rest, the band is widened until any alignment
    outside it would exceed the maximum edit distance.
    """
    lengths = texts.lengths
    swapped = lengths[left] > lengths[right]
    shorter = np.where(swapped, right, left)
    longer = np.where(swapped, left, right)
    length_diff = lengths[longer] - lengths[shorter]
    max_edits = max_edit_distance(lengths[longer], threshold)
    is_similar = np.zeros(len(left), bool)
    unresolved = length_diff <= max_edits

    width = _FIRST_WIDTH
    while unresolved.any():
        is_first_pass = width == _FIRST_WIDTH
        width = min(width, max_edits[unresolved].max() + 1)
        in_band = np.flatnonzero(unresolved & (length_diff < width))
        for pairs in np.array_split(
            in_band, 1 + len(in_band) * width // _CELLS_PER_ROW
        ):
            is_similar[pairs] = (
                banded_edit_distances(texts, shorter[pairs], longer[pairs], width)
                <= max_edits[pairs]
            )
        unresolved[in_band] = ~is_similar[in_band] & (max_edits[in_band] >= width)
        if is_first_pass:
            for pair in np.flatnonzero(unresolved):
                min_edits = lengths[longer[pair]] - _count_common_words(
                    texts.row(shorter[pair]), texts.row(longer[pair])
                )
                unresolved[pair] = min_edits <= max_edits[pair]
        width *= _WIDENING
    return is_similar


def banded_edit_distances(
    texts: Ragged, shorter: np.ndarray, longer: np.ndarray, width: int
) -> np.ndarray:
    """Compute edit distances within a band of `width` diagonals around each alignment's start and end diagonals.

    The result is exact when the true distance is below `width`, and an upper bound otherwise. The
    lengths in each pair must differ by less than `width`.
    """
    if not len(shorter):
        return np.zeros(0, np.int64)
    order = np.argsort(-texts.lengths[shorter], kind="stable")
    shorter, longer = shorter[order], longer[order]
    n_rows = texts.lengths[shorter]
    length_diff = texts.lengths[longer] - texts.lengths[shorter]
    n_subdiagonals = (width - 1 - length_diff) // 2
    bands = sliding_window_view(np.pad(texts.values, width), width)
    word_starts = texts.offsets[shorter]
    band_starts = texts.offsets[longer] + width - n_subdiagonals

    # Each DP cell stores its cost minus its band index, so insertions along a row reduce to a running minimum.
    costs = np.where(
        np.arange(width) < n_subdiagonals[:, None],
        _INF_DISTANCE,
        -n_subdiagonals[:, None],
    ).astype(np.int32)
    for row, n_active in enumerate(
        np.searchsorted(-n_rows, -np.arange(n_rows[0])).tolist()
    ):
        prev_row = costs[:n_active]
        new_row = prev_row + (
            bands[band_starts[:n_active] + row]
            != texts.values[word_starts[:n_active] + row, None]
        )
        np.minimum(new_row[:, :-1], prev_row[:, 1:] + 2, out=new_row[:, :-1])
        np.minimum.accumulate(new_row, axis=1, out=prev_row)

    distances = np.empty(len(order), np.int64)
    distances[order] = (
        costs[np.arange(len(order)), n_subdiagonals + length_diff]
        + n_subdiagonals
        + length_diff
    )
    return distances


def find_candidate_pairs(
    texts: Ragged, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a superset of the similar pairs without enumerating all pairs. Rows must be sorted by ascending length.

    Similar rows are close in length and share most words. A single matrix product over hashed words
    gives an upper bound on the word overlap for a whole block of pairs.
    """
    lengths = texts.lengths
    min_overlap = lengths - max_edit_distance(lengths, threshold)
    window_ends = np.searchsorted(min_overlap, lengths, side="right")
    has_candidates = window_ends > np.arange(texts.n_rows) + 1
    if not has_candidates.any():
        return
    hashes = hash_with_occurrence(texts).values.view(np.int64)
    row_indices = texts.row_numbers()

    block_end = 0
    for start in np.flatnonzero(has_candidates).tolist():
        if start < block_end:
            continue
        block_end = min(window_ends[start], start + _ROWS_PER_MATMUL)
        end = window_ends[block_end - 1]
        n_buckets = 4 << int(lengths[end - 1]).bit_length()
        word_slice = slice(texts.offsets[start], texts.offsets[end])
        bins = (row_indices[word_slice] - start) * n_buckets + (
            hashes[word_slice] & n_buckets - 1
        )
        counts = (
            np.bincount(bins, minlength=(end - start) * n_buckets)
            .astype(np.float32)
            .reshape(-1, n_buckets)
        )
        overlap_upper_bound = np.minimum(counts[: block_end - start], 1) @ counts.T
        left, right = np.nonzero(
            overlap_upper_bound >= min_overlap[start:end].astype(np.float32)
        )
        yield start + left[left < right], start + right[left < right]


def _count_common_words(left: np.ndarray, right: np.ndarray) -> int:
    left, right = np.sort(left), np.sort(right)
    occurrence = np.arange(len(left)) - np.searchsorted(left, left)
    return int(
        (
            np.searchsorted(right, left) + occurrence
            < np.searchsorted(right, left, side="right")
        ).sum()
    )
