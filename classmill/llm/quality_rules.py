"""Evaluate quality rules into an audit table of failure bitmasks, using only built-in Spark functions.

Scanning the text is the expensive part, so it happens once: `build_audit_table` computes each
document's statistics and sets one bit per failed rule. Policies and rule ablations are then bitwise
operations on the stored audit table.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_and,
    bit_count,
    bit_or,
    col,
    concat_ws,
    count,
    explode,
    get,
    getbit,
    inline,
    least,
    left,
    length,
    lit,
    ltrim,
    regexp_count,
    regexp_replace,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from classmill import storage
from classmill.functions.sql import bind
from classmill.llm.expressions import (
    WORD_CHARACTER,
    coalesce_to_empty,
    map_ngrams,
    total,
    hash_ngrams,
    split_words,
)

REPEAT_WINDOW = 8
BULLETS = ("- ", "* ", "• ")


class Rule(NamedTuple):
    """A quality rule whose failure predicate `broken` takes the struct from `compute_text_stats`.

    Stored audit tables depend on `bit`, so it must never be reassigned.
    """

    bit: int
    name: str
    broken: Callable[[Column], Column]


RULES = (
    Rule(0, "too_few_words", lambda m: m.n_words < 20),
    Rule(1, "repeated_passages", lambda m: 100 * m.n_repeat_words > 30 * m.n_words),
    Rule(2, "symbol_flood", lambda m: 100 * m.n_symbols > 25 * m.n_words),
    Rule(3, "many_symbols", lambda m: 100 * m.n_symbols > 10 * m.n_words),
    Rule(4, "repeated_lines", lambda m: 100 * m.n_dup_lines > 30 * m.n_lines),
    Rule(5, "short_words", lambda m: m.word_chars < 2 * m.n_words),
    Rule(6, "long_words", lambda m: m.word_chars > 15 * m.n_words),
    Rule(7, "few_letters", lambda m: 100 * m.n_letters < 50 * m.word_chars),
    Rule(8, "shouting", lambda m: 100 * m.n_capitals > 60 * m.n_letters),
    Rule(9, "bullet_lines", lambda m: 100 * m.n_bullet_lines > 90 * m.n_lines),
    Rule(10, "cut_off_lines", lambda m: 100 * m.n_ellipsis_lines > 30 * m.n_lines),
)


def mask_of(names: Iterable[str]) -> int:
    """Return the bitmask for the named rules. Raise `KeyError` for an unknown name."""
    bits = {rule.name: rule.bit for rule in RULES}
    return sum(1 << bits[name] for name in set(names))


@dataclass(frozen=True)
class Policy:
    """A filter policy that keeps documents failing no `fatal` rule and at most `tolerated` of the `minor` rules."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 1

    def keeps(self, failure_bits: Column) -> Column:
        n_minor = bit_count(failure_bits.bitwiseAND(mask_of(self.minor)))
        return (failure_bits.bitwiseAND(mask_of(self.fatal)) == 0) & (
            n_minor <= self.tolerated
        )


BASE_POLICY = Policy(1, fatal=("too_few_words", "repeated_passages"))
CURRENT_POLICY = Policy(
    2,
    fatal=(*BASE_POLICY.fatal, "symbol_flood", "few_letters", "shouting"),
    minor=(
        "many_symbols",
        "repeated_lines",
        "short_words",
        "long_words",
        "bullet_lines",
        "cut_off_lines",
    ),
)
POLICIES = (BASE_POLICY, CURRENT_POLICY)


def compute_text_stats(text: Column) -> Column:
    """Return a struct of counts over the full text. All counts are 0 for null, empty or blank text.

    Words are split on ASCII whitespace, characters are code points, and lines without words are
    ignored. `n_dup_lines` counts lines that duplicate an earlier one. `n_repeat_words` counts words
    covered by any repeated 8-gram, including its first occurrence.
    """

    def build_stats(words: Column, lines: Column, residual_chars: Column) -> Column:
        word_chars = length(concat_ws("", words))
        stats = {
            "n_words": size(words),
            "word_chars": word_chars,
            "n_symbols": regexp_count(residual_chars, lit(r"[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_letters": word_chars
            - length(regexp_replace(residual_chars, r"[\p{L}\p{M}]+", "")),
            "n_capitals": length(regexp_replace(residual_chars, r"\P{Lu}+", "")),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: left(ltrim(line), lit(2)).isin(*BULLETS))
            ),
            "n_ellipsis_lines": size(
                F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
            ),
        }
        return struct(*(stat.cast("long").alias(name) for name, stat in stats.items()))

    text = coalesce_to_empty(text)
    # Strip whitespace and ASCII lowercase letters first, so the other regexes scan only the small remainder.
    parts = struct(
        split_words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER)).alias(
            "lines"
        ),
        regexp_replace(text, r"[a-z\x20\x09-\x0D]+", "").alias("marks"),
    )
    return bind(parts, lambda part: build_stats(part.words, part.lines, part.marks))


def failure_bits(measures: Column) -> Column:
    """Return a long bitmask with one bit set for each rule that the `measures` struct fails."""
    bits = (shiftleft(rule.broken(measures).cast("long"), rule.bit) for rule in RULES)
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


def build_audit_table(
    docs: DataFrame,
    path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write and return `doc_id`, the `compute_text_stats` counts and `failure_bits` per row, without a shuffle.

    The table is written to `path`, or to the shared folder by default. Duplicate rows and null keys
    each get an output row, empty input gives an empty table, and other columns are not read.
    """
    stats_df = docs.select(
        docs[id_col].alias("doc_id"),
        explode(array(compute_text_stats(docs[text_col]))).alias("measures"),
    )
    audit_df = stats_df.select(
        "doc_id", "measures.*", failure_bits(col("measures")).alias("failure_bits")
    )
    return storage.store(audit_df, path)


def apply_policy(audit_df: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add or overwrite the audit table's `policy_version` and `kept` columns according to `policy`."""
    return audit_df.withColumns(
        {
            "policy_version": lit(policy.version),
            "kept": policy.keeps(col("failure_bits")),
        }
    )


def filter_by_policy(
    docs: DataFrame, policy: Policy = CURRENT_POLICY, text_col: str = "text"
) -> DataFrame:
    """Return the rows that pass `policy`, with all columns unchanged, in one scan and without a shuffle.

    The filter depends only on the text, so duplicate rows are kept or dropped together. Null text
    is treated as having no words.
    """
    return docs.filter(
        bind(bind(compute_text_stats(docs[text_col]), failure_bits), policy.keeps)
    )


def ablate_rules(
    audit_df: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Report the impact of each rule, with one row per `policy_version` and `rule`. Empty input gives no rows.

    `n_broken` counts the documents that fail the rule, and `n_kept` those that pass the policy.
    Removing the rule would keep `n_regained` more documents, containing `words_regained` words.
    `always_with` and `ever_with` are the bitwise AND and OR of `failure_bits` over the documents that
    fail the rule, or null if there are none.
    """
    mask_counts = audit_df.groupBy("failure_bits").agg(
        count("*").alias("n"), F.sum("n_words").alias("n_words")
    )
    bits = col("failure_bits")
    ablations = [
        struct(
            lit(policy.version).alias("policy_version"),
            lit(rule.name).alias("rule"),
            (getbit(bits, lit(rule.bit)) == 1).alias("broken"),
            policy.keeps(bits).alias("kept"),
            (
                policy.keeps(bits.bitwiseAND(~(1 << rule.bit))) & ~policy.keeps(bits)
            ).alias("regained"),
        )
        for policy in policies
        for rule in RULES
    ]

    def sum_where(condition_col: str, value_col: str) -> Column:
        return F.sum(when(col(condition_col), col(value_col)).otherwise(0))

    return (
        mask_counts.select("*", inline(array(*ablations)))
        .groupBy("policy_version", "rule")
        .agg(
            sum_where("broken", "n").alias("n_broken"),
            sum_where("kept", "n").alias("n_kept"),
            sum_where("regained", "n").alias("n_regained"),
            sum_where("regained", "n_words").alias("words_regained"),
            bit_and(when(col("broken"), bits)).alias("always_with"),
            bit_or(when(col("broken"), bits)).alias("ever_with"),
        )
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    A cheap hash check rules out repeats in most texts; the rest are compared exactly.
    """

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (entry.window == get(ngrams, i - 1).window) | (
                entry.window == get(ngrams, i + 1).window
            )

        return sort_array(F.filter(ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return total(increments)

    def build_entry(ngram: Column, start: Column) -> Column:
        return struct(concat_ws(" ", ngram).alias("window"), start.alias("start"))

    all_unique = bind(
        hash_ngrams(words, REPEAT_WINDOW),
        lambda hashes: size(array_distinct(hashes)) == size(hashes),
    )
    sorted_ngrams = sort_array(map_ngrams(words, REPEAT_WINDOW, build_entry))
    return when(all_unique, 0).otherwise(
        bind(bind(sorted_ngrams, find_duplicate_starts), count_covered_words)
    )
