"""Word-level column expressions that use only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    greatest,
    lit,
    sequence,
    size,
    split,
    transform,
    xxhash64,
)

from classmill.functions.sql import bind

WORD_CHARACTER = r"[^\x20\x09-\x0D]"
WHITE_SPACE = r"[\x20\x09-\x0D]"


def coalesce_to_empty(text: Column) -> Column:
    return coalesce(text.cast("string"), lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return array_remove(split(text, WHITE_SPACE), "")


def map_ngrams(
    words: Column, width: int, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply `func(ngram, start)` to every n-gram of `width` words. Shorter input yields a single n-gram."""
    starts = sequence(lit(1), greatest(size(words) - (width - 1), lit(1)))
    return transform(starts, lambda start: func(F.slice(words, start, width), start))


def hash_ngrams(words: Column, width: int) -> Column:
    """Return a 64-bit hash of every n-gram of `width` words."""
    word_hashes = transform(words, lambda word: xxhash64(word))
    return bind(
        word_hashes,
        lambda hashes: map_ngrams(hashes, width, lambda ngram, _: xxhash64(ngram)),
    )


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)
