"""Synthetic text generators and edge-case rows that every operator must handle."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from classmill.frames import create_local_df

SYLLABLES = "ba de ki lo mu na pe ri so tu va ze ñé ßo".split()
FUNCTION_WORDS = "the of and to in a is".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row node digest draw target part page score kept ids identity measures failure_bits start".split()


def words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)

    def generate_word() -> str:
        is_function_word = rng.random() < 0.3
        return (
            rng.choice(FUNCTION_WORDS)
            if is_function_word
            else "".join(rng.choices(SYLLABLES, k=3))
        )

    return [generate_word() for _ in range(n_words)]


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate text with ten words per sentence and four sentences per line."""
    all_words = words(seed, n_words)
    sentences = [
        " ".join(all_words[i : i + 10]).capitalize() + "."
        for i in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 4]) for i in range(0, len(sentences), 4)
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    """Insert, delete or replace words at random positions in `text`."""
    rng = random.Random(seed)
    edited_words = text.split()
    for i in sorted(rng.sample(range(len(edited_words)), n_edits), reverse=True):
        new_word = f"edit{rng.randrange(10**9)}"
        edited_words[i : i + 1] = rng.choice(
            [[new_word], [], [new_word, edited_words[i]]]
        )
    return " ".join(edited_words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "a\x00 b\x00",
    "naïve\u00a0café \u2003 \u3000 日本語のテキスト。 😀😀 \x85 end \x1c x",
    "It's  two\n\n\n  spaces , we'll <|endoftext|> 12345 67\r\n",
    "same " * 500,
    generate_text(1, 30_000),
    generate_text(2),
    generate_text(2),
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (9, generate_text(2)),
    (3, "another text under a used key"),
    (None, generate_text(3)),
    (None, None),
]


def documents(
    spark: SparkSession, rows: list[tuple], clashing: bool = False
) -> DataFrame:
    docs = create_local_df(spark, rows, "doc_id long, text string").coalesce(2)
    return with_clashing_columns(docs) if clashing else docs


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMN_NAMES, "odd.name")}
    )
