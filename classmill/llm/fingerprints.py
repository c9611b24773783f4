"""One-permutation MinHash document fingerprints, as Spark expressions that need no shuffle.

Every word shingle is hashed once. The hash's top bits select a bin, and each bin keeps its minimum
hash (Li, Owen and Zhang, 2012). An empty bin is filled from the first non-empty bin in its own probe
sequence (optimal densification; Shrivastava, 2017). Only the low bits of each bin are stored, and
comparisons correct for the resulting chance collisions (Li and König, 2010).
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    bit_count,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from classmill.functions.sql import bind
from classmill.llm.expressions import coalesce_to_empty, total, hash_ngrams, split_words

_DIRECT_PROBES = 8


@dataclass(frozen=True)
class OnePermutationMinHash:
    """A fingerprint scheme. Fingerprints are comparable only if they use the same scheme.

    The defaults use 128 bytes per document and estimate Jaccard similarity with a standard error of
    about 0.03.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8, 16, 32):
            raise ValueError("bits must be 1, 2, 4, 8, 16 or 32")
        if self.bins.bit_count() != 1 or self.bins * self.bits < 64:
            raise ValueError("bins must be a power of two that fills at least 64 bits")
        if self.shingle_words < 1:
            raise ValueError("a shingle needs at least one word")

    def fingerprint(self, text: Column) -> Column:
        """Return the low bits of each bin, packed into an array of longs.

        Case and whitespace differences are ignored. A text shorter than a shingle counts as one shingle,
        so null, empty and blank texts share one fingerprint that is dissimilar to all others.
        """
        hashes = hash_ngrams(
            split_words(lower(coalesce_to_empty(text))), self.shingle_words
        )
        return bind(bind(self._bin_minima(hashes), self._densify), self._pack)

    def similarity(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints."""
        low_bit_mask = lit(
            _to_signed_int64(sum(1 << shift for shift in range(0, 64, self.bits)))
        )

        def count_mismatches(difference: Column) -> Column:
            shifted = (
                shiftrightunsigned(difference, shift) for shift in range(self.bits)
            )
            return bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(low_bit_mask)
            )

        match_rate = (
            1
            - total(
                zip_with(left, right, lambda a, b: count_mismatches(a.bitwiseXOR(b)))
            )
            / self.bins
        )
        collision_prob = 2.0**-self.bits
        return greatest((match_rate - collision_prob) / (1 - collision_prob), lit(0.0))

    @property
    def _value_bits(self) -> int:
        return 64 - (self.bins.bit_length() - 1)

    def _bin_minima(self, hashes: Column) -> Column:
        """Return the minimum hash of each bin, or null if the bin is empty.

        Each bin's maximum possible value is added as a sentinel, so a single sort yields every bin in order.
        """
        shift = self._value_bits
        value_mask = (1 << self._value_bits) - 1
        bin_ids = sequence(
            lit(-self.bins // 2).cast("long"), lit(self.bins // 2 - 1).cast("long")
        )
        sentinels = transform(
            bin_ids, lambda bin_id: shiftleft(bin_id, shift).bitwiseOR(value_mask)
        )

        def starts_new_bin(value: Column, previous: Column) -> Column:
            return ~shiftright(value, shift).eqNullSafe(shiftright(previous, shift))

        minima = bind(
            sort_array(concat(hashes, sentinels)),
            lambda ordered: F.filter(
                ordered, lambda value, i: starts_new_bin(value, get(ordered, i - 1))
            ),
        )
        return transform(
            minima,
            lambda value: when(value.bitwiseAND(value_mask) != value_mask, value),
        )

    def _densify(self, minima: Column) -> Column:
        """Fill the empty bins.

        Each bin probes a few hashed positions and then all bins in a hashed order, so the search
        always terminates. A copied value is rehashed with its new position; otherwise the low bits
        of all its copies would match or differ together.
        """

        def fill_bin(i: Column, filled: Column) -> Column:
            probes = [
                minima[F.hash(i, lit(-n)).bitwiseAND(self.bins - 1)]
                for n in range(1, _DIRECT_PROBES + 1)
            ]
            ranked = transform(
                filled,
                lambda source: xxhash64(i, source)
                .bitwiseAND(-self.bins)
                .bitwiseOR(source),
            )
            fallback = minima[array_min(ranked).bitwiseAND(self.bins - 1).cast("int")]
            return xxhash64(i, coalesce(*probes, fallback))

        return bind(
            F.filter(
                sequence(lit(0), lit(self.bins - 1)), lambda i: minima[i].isNotNull()
            ),
            lambda filled: transform(
                minima, lambda value, i: coalesce(value, fill_bin(i, filled))
            ),
        )

    def _pack(self, values: Column) -> Column:
        n_lanes = 64 // self.bits
        mask = (1 << self.bits) - 1

        def pack_long(start: Column) -> Column:
            lanes = (
                shiftleft(values[start + lane].bitwiseAND(mask), lane * self.bits)
                for lane in range(n_lanes)
            )
            return reduce(lambda a, b: a.bitwiseOR(b), lanes)

        return transform(sequence(lit(0), lit(self.bins - 1), lit(n_lanes)), pack_long)


def add_fingerprints(
    docs: DataFrame,
    scheme: OnePermutationMinHash = OnePermutationMinHash(),
    text: str = "text",
    output: str = "fingerprint",
) -> DataFrame:
    """Return `docs` with the fingerprint of each text in the `output` column. Long texts are not truncated.

    All rows are preserved, including duplicates, and empty input gives empty output. Null text is treated as empty.
    Other columns pass through unread; an existing `output` column is replaced.
    """
    return docs.withColumn(output, scheme.fingerprint(docs[text]))


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a fixed-length lowercase hex string."""
    return lower(
        array_join(
            transform(fingerprint, lambda packed: lpad(F.hex(packed), 16, "0")), ""
        )
    )


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)
