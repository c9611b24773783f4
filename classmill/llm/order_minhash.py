"""Word-level Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019).

A sketch lists the few k-mers with the smallest hashes in text order. Repeated k-mers are distinguished
by their occurrence number. Two texts therefore share a sketch only if they contain those k-mers with
the same multiplicity and order, so sketches track edit similarity rather than set overlap.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from classmill.llm.arrays import Ragged, positions_within_runs
from classmill.llm.hashed_words import Words, combine, hash_kmers, hash_with_occurrence

_HIGH_32_MASK = np.uint64(0xFFFFFFFF00000000)


def hash_words(texts: pa.Array) -> Ragged:
    """Return a 32-bit hash of each lowercased, whitespace-delimited word."""
    hashes = Words.between_spaces(pc.utf8_lower(texts)).hashes()
    return Ragged(hashes.values.astype(np.uint32), hashes.offsets)


@dataclass(frozen=True)
class OrderMinHash:
    """An Order MinHash scheme. With the defaults, texts that differ by random edits in 10%, 15% and 20%
    of their words share at least one sketch in over 99.9%, about 99% and about 90% of cases, respectively.
    """

    k: int = 5
    n_minima: int = 2
    n_sketches: int = 64

    def __post_init__(self) -> None:
        if self.k < 2 or self.n_minima < 1 or self.n_sketches < 1:
            raise ValueError(
                "k must be at least 2, and n_minima and n_sketches at least 1"
            )

    def sketches(self, words: Ragged) -> np.ndarray:
        """Return a row of `n_sketches` 64-bit digests per text. Equal digests are always in the same column."""
        kmers = hash_kmers(words, self.k)
        hashes = hash_with_occurrence(kmers).values
        starts = kmers.offsets[:-1]
        # The high 32 bits of a rank hold the hash, which advances by a per-k-mer step for each sketch.
        # The low 32 bits hold the position, so the minimum also gives the argmin.
        ranks = hashes & _HIGH_32_MASK | positions_within_runs(kmers.lengths).view(
            np.uint64
        )
        steps = hashes << np.uint64(32)

        min_positions = np.empty(
            (self.n_minima, self.n_sketches, words.n_rows), np.int64
        )
        for sketch in range(self.n_sketches):
            saved_ranks = []
            for minimum in range(self.n_minima):
                min_ranks = np.minimum.reduceat(ranks, starts)
                min_positions[minimum, sketch] = positions = starts + (
                    min_ranks & ~_HIGH_32_MASK
                ).view(np.int64)
                ranks[positions] |= _HIGH_32_MASK
                saved_ranks.append((positions, min_ranks))
            for positions, min_ranks in reversed(saved_ranks):
                ranks[positions] = min_ranks
            ranks += steps

        digests = np.arange(self.n_sketches)[:, None]
        for kmer_positions in np.sort(min_positions, axis=0):
            digests = combine(digests, kmers.values[kmer_positions])
        return np.ascontiguousarray(digests.T).view(np.int64)
