"""Tokenize a batch of texts and hash the words in a few passes over the bytes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from classmill.llm.arrays import (
    ASCII_SPACE,
    Ragged,
    positions_within_runs,
    run_length_encode,
)

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))

_LETTER_OR_DIGIT = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
# UTF-8 (lead byte, second bytes, length) of Latin-1, general and CJK punctuation.
_MULTIBYTE_PUNCTUATION = (
    (0xC2, range(0x80, 0xC0), 2),
    (0xE2, (0x80, 0x81), 3),
    (0xE3, (0x80,), 3),
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def combine(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Hash each ordered pair of values."""
    return mix64(
        first.astype(np.uint64, copy=False) * GOLDEN_GAMMA
        + np.asarray(second).astype(np.uint64, copy=False)
    )


def hash_kmers(words: Ragged, k: int) -> Ragged:
    """Hash every window of `k` words. Texts are padded at both ends, so each word appears in `k` windows."""
    padded = np.zeros(len(words.values) + (words.n_rows + 1) * (k - 1), np.uint64)
    padded[np.arange(len(words.values)) + (words.row_numbers() + 1) * (k - 1)] = (
        words.values
    )
    hashes = np.zeros(len(padded) - (k - 1), np.uint64)
    for shift in range(k):
        hashes = hashes * GOLDEN_GAMMA + padded[shift : shift + len(hashes)]
    return Ragged.of_lengths(mix64(hashes), words.lengths + (k - 1))


def count_prior_occurrences(hashes: Ragged) -> np.ndarray:
    """Count the earlier occurrences of each value within its row."""
    keys = hashes.row_numbers().view(np.uint64) * GOLDEN_GAMMA + hashes.values
    order = np.argsort(keys, kind="stable")
    counts = np.empty(len(keys), np.int64)
    counts[order] = positions_within_runs(run_length_encode(keys[order])[1])
    return counts


def hash_with_occurrence(hashes: Ragged) -> Ragged:
    """Hash each value with its occurrence number, turning a multiset into a set."""
    return Ragged(
        combine(hashes.values, count_prior_occurrences(hashes)), hashes.offsets
    )


class Words(NamedTuple):
    """A tokenized batch of texts. `starts` has one row per text; `starts` and `ends` are byte offsets into `data`."""

    data: np.ndarray
    starts: Ragged
    ends: np.ndarray
    running_hash: np.ndarray
    start_factors: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace."""
        encoded = Ragged.of_bytes(texts)
        return cls._runs(encoded, ~ASCII_SPACE[encoded.values])

    @classmethod
    def of_letters(cls, texts: pa.Array) -> "Words":
        """Lowercase the texts and tokenize on whitespace and punctuation."""
        encoded = Ragged.of_bytes(pc.utf8_lower(texts))
        in_word = _LETTER_OR_DIGIT[encoded.values]
        for lead_byte, second_bytes, length in _MULTIBYTE_PUNCTUATION:
            positions = np.flatnonzero(encoded.values == lead_byte)
            in_word[
                positions[np.isin(encoded.values[positions + 1], second_bytes), None]
                + np.arange(length)
            ] = False
        return cls._runs(encoded, in_word)

    @classmethod
    def _runs(cls, encoded: Ragged, in_word: np.ndarray) -> "Words":
        data, offsets = encoded
        continues = np.zeros(len(data) + 1, bool)
        continues[1:-1] = in_word[1:] & in_word[:-1]
        continues[offsets] = False
        starts = np.flatnonzero(in_word & ~continues[:-1])
        ends = np.flatnonzero(in_word & ~continues[1:]) + 1

        running_hash = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(
            np.cumprod(np.full(len(data), GOLDEN_GAMMA)) * data, out=running_hash[1:]
        )
        start_factors = np.cumprod(np.full(len(data), _GOLDEN_GAMMA_INVERSE))[starts]
        return cls(
            data,
            Ragged(starts, np.searchsorted(starts, offsets)),
            ends,
            running_hash,
            start_factors,
        )

    @property
    def n_bytes(self) -> np.ndarray:
        return self.ends - self.starts.values

    def hashes(self, max_bytes: int | None = None) -> Ragged:
        """Compute a 64-bit hash of each word, or its first `max_bytes`, from a difference of polynomial prefix sums."""
        starts = self.starts.values
        ends = (
            self.ends
            if max_bytes is None
            else np.minimum(self.ends, starts + max_bytes)
        )
        polynomial = (
            self.running_hash[ends] - self.running_hash[starts]
        ) * self.start_factors
        return Ragged(combine(polynomial, ends - starts), self.starts.offsets)
