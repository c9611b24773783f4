"""Flat NumPy views of Arrow columns for vectorised processing of text batches within a task."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

ASCII_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))

# Slices of this size keep the working arrays in the CPU cache.
_SLICE_BYTES = 512 << 10
# Added to the size of every text so that a byte limit also caps the row count.
_ROW_OVERHEAD_BYTES = 256


class Ragged(NamedTuple):
    """A ragged array of variable-length rows: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: Iterable[int]) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build from an Arrow column of numeric lists. Null lists become empty rows."""
        lengths = pc.list_value_length(lists).fill_null(0)
        return cls.of_lengths(np.asarray(pc.list_flatten(lists)), np.asarray(lengths))

    @classmethod
    def of_bytes(
        cls, strings: pa.Array | pa.ChunkedArray, dtype: str = "u1"
    ) -> "Ragged":
        """Build from an Arrow string or binary column, viewing its bytes as `dtype`. Nulls become empty rows."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        if isinstance(strings, pa.ChunkedArray):
            strings = strings.combine_chunks()
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(self.n_rows), self.lengths)

    def take(self, indices: np.ndarray | pa.Array) -> "Ragged":
        return self.of_lists(self.to_lists().take(indices))

    def filter(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean `mask`, preserving all rows."""
        return self.of_lengths(self.values[mask], self.sums(mask))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum `weights` per row. Its last axis must be aligned with `values`."""
        non_empty = self.lengths > 0
        totals = np.zeros(
            (*weights.shape[:-1], self.n_rows),
            np.int64 if weights.dtype == bool else weights.dtype,
        )
        totals[..., non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], axis=-1, dtype=totals.dtype
        )
        return totals

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), self.n_rows, [None, offsets, pa.py_buffer(self.values)]
        )


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given the lengths of consecutive runs."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value and length of each run of consecutive equal elements."""
    starts = np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )
    return values[starts], np.diff(starts, append=len(values))


def iter_text_slices(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of `texts` of about `max_bytes` each. An oversized text is never split."""
    _, counts = run_length_encode(np.cumsum(_estimate_row_bytes(texts)) // max_bytes)
    for end, count in zip(np.cumsum(counts), counts, strict=True):
        yield texts.slice(end - count, count)


def map_slices(
    return_type: str, func: Callable[[pa.Array], pa.Array | np.ndarray]
) -> Callable[[Column], Column]:
    """Wrap `func` in an Arrow UDF over small slices of whole texts. It must return one value per text."""

    @arrow_udf(return_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_slices(batch, _SLICE_BYTES):
                yield pa.array(func(texts))

    return lambda text: apply_to_slices(text.cast("string"))


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about `max_bytes` in `column`, regardless of input batch boundaries."""
    buffer, current_id, bytes_seen = [], 0, 0
    for batch in batches:
        sizes = _estimate_row_bytes(batch[column])
        start = 0
        for batch_id, count in zip(
            *run_length_encode((bytes_seen + np.cumsum(sizes)) // max_bytes),
            strict=True
        ):
            if buffer and batch_id != current_id:
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch.slice(start, count))
            current_id, start = batch_id, start + count
        bytes_seen += sizes.sum()
    if buffer:
        yield pa.concat_batches(buffer)


def release_freed_memory() -> None:
    """Release freed memory to the OS. Python workers outlive tasks and would otherwise retain their peak memory."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _estimate_row_bytes(strings: pa.Array) -> np.ndarray:
    return (
        np.asarray(pc.binary_length(strings).fill_null(0), np.int64)
        + _ROW_OVERHEAD_BYTES
    )
