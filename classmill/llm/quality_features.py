"""Quality classifier features: text ratios for the labelling functions and hashed terms for the scoring model."""

import string

import numpy as np
import pyarrow as pa

from classmill.llm.arrays import Ragged, run_length_encode
from classmill.llm.factorization import SparseRows
from classmill.llm.hashed_words import Words, count_prior_occurrences, hash_kmers, mix64

PROFILE_SCHEMA = (
    "n_words long, word_bytes double, sign_share double, capital_share double, plain_share double, "
    "short_share double, end_share double, repeat_share double, top_share double, variety double"
)

# A low bucket count keeps samples small even for the longest texts; frequent words dominate the score anyway.
_HASH_BUCKETS = 1 << 10
N_FEATURES = 3 * _HASH_BUCKETS

_SMALL, _CAPITAL, _DIGIT, _STOP, _PAUSE, _SIGN, _SPACE = range(7)
_BYTE_TO_CHAR_CLASS = np.where(np.arange(256) < 0x80, _SIGN, _SMALL).astype(np.uint8)
for _kind, _members in {
    _SMALL: string.ascii_lowercase,
    _CAPITAL: string.ascii_uppercase,
    _DIGIT: string.digits,
    _STOP: ".?!",
    _PAUSE: ",;:'\"()-",
    _SPACE: string.whitespace,
}.items():
    _BYTE_TO_CHAR_CLASS[list(_members.encode())] = _kind


def profile(texts: pa.Array) -> pa.StructArray:
    """Compute the `PROFILE_SCHEMA` statistics over each full text.

    `sign_share` and `capital_share` are the fractions of word bytes that are symbols and uppercase
    letters. `variety` is the log type-token ratio. The other shares are fractions of the word count:

    - `plain_share`: words that start and end with a letter, allowing one trailing punctuation mark.
    - `short_share`: plain words of at most three bytes, a proxy for function words.
    - `end_share`: words that end a sentence.
    - `repeat_share`: words that end a previously seen trigram.
    - `top_share`: occurrences of the most frequent word.
    """
    words = Words.between_spaces(texts)
    hashes = words.hashes()
    encoded = Ragged.of_bytes(texts)
    char_classes = _BYTE_TO_CHAR_CLASS[encoded.values]
    n_words = np.maximum(hashes.lengths, 1)
    n_bytes = np.maximum(hashes.sums(words.n_bytes), 1)
    first, next_to_last, last = _boundary_char_classes(words)
    is_plain = (first <= _CAPITAL) & (
        (last <= _CAPITAL) | np.isin(last, (_STOP, _PAUSE)) & (next_to_last <= _CAPITAL)
    )
    prior_counts = count_prior_occurrences(hashes)
    trigrams = hash_kmers(hashes, 3)
    top_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_counts, hashes.row_numbers(), prior_counts + 1)
    stats = {
        "n_words": hashes.lengths,
        "word_bytes": n_bytes / n_words,
        "sign_share": encoded.sums(char_classes == _SIGN) / n_bytes,
        "capital_share": encoded.sums(char_classes == _CAPITAL) / n_bytes,
        "plain_share": hashes.sums(is_plain) / n_words,
        "short_share": hashes.sums(is_plain & (words.n_bytes <= 3)) / n_words,
        "end_share": hashes.sums(last == _STOP) / n_words,
        "repeat_share": trigrams.sums(count_prior_occurrences(trigrams) > 0) / n_words,
        "top_share": top_counts / n_words,
        "variety": np.log1p(hashes.sums(prior_counts == 0)) / np.log1p(n_words),
    }
    return pa.StructArray.from_arrays(list(stats.values()), list(stats))


def hashed_features(texts: pa.Array) -> SparseRows:
    """Compute three groups of hashed features, weighted by the square root of their relative term frequency.

    The groups are words, word shapes (boundary character classes and length), and the log-bucketed
    count of each trigram's prior occurrences. A text without words has no features.
    """
    words = Words.between_spaces(texts)
    hashes = words.hashes()
    first, next_to_last, last = (
        char_classes.astype(np.int64) for char_classes in _boundary_char_classes(words)
    )
    shapes = first | next_to_last << 3 | last << 6 | np.frexp(words.n_bytes)[1] << 9
    trigrams = hash_kmers(hashes, 3)
    repeats = Ragged(
        mix64(np.frexp(count_prior_occurrences(trigrams))[1]), trigrams.offsets
    )
    has_words = np.repeat(hashes.lengths > 0, repeats.lengths)
    feature_groups = (
        hashes,
        Ragged(mix64(shapes), hashes.offsets),
        repeats.filter(has_words),
    )

    keys = [
        terms.row_numbers() * N_FEATURES
        + group_idx * _HASH_BUCKETS
        + (terms.values.view(np.int64) & _HASH_BUCKETS - 1)
        for group_idx, terms in enumerate(feature_groups)
    ]
    unique_keys, counts = run_length_encode(np.sort(np.concatenate(keys)))
    rows, features = np.divmod(unique_keys, N_FEATURES)
    values = np.sqrt(np.minimum(counts / hashes.lengths[rows], 1), dtype=np.float32)
    return SparseRows(
        Ragged.of_lengths(
            features.astype(np.int32), np.bincount(rows, minlength=len(texts))
        ),
        values,
    )


def _boundary_char_classes(words: Words) -> tuple[np.ndarray, ...]:
    starts = words.starts.values
    return tuple(
        _BYTE_TO_CHAR_CLASS[words.data[idx]]
        for idx in (starts, np.maximum(words.ends - 2, starts), words.ends - 1)
    )
