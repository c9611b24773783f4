"""Size-limited text sampling for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from classmill.llm.expressions import coalesce_to_empty

MAX_SAMPLE_SIZE = 1_000_000


def draw(text: Column) -> Column:
    """Hash the text into a deterministic, pseudo-random sampling key."""
    return xxhash64(coalesce_to_empty(text)).alias("draw")


def sample_texts(
    docs: DataFrame, text_col: str, targets: DataFrame, max_texts: int
) -> DataFrame:
    """Return `draw`, `target` and `text` for the `max_texts` distinct texts with the lowest `draw` in `targets`.

    Texts are deduplicated, keeping the maximum target, so a heavily duplicated page cannot dominate a model.
    """
    if not 0 < max_texts <= MAX_SAMPLE_SIZE:
        raise ValueError(f"a sample has 1 to {MAX_SAMPLE_SIZE:,} texts")
    sampled_targets = (
        targets.groupBy("draw")
        .agg(F.max("target").alias("target"))
        .orderBy("draw")
        .limit(max_texts)
    )
    texts = docs.select(
        draw(docs[text_col]), coalesce_to_empty(docs[text_col]).alias("text")
    )
    return texts.join(broadcast(sampled_targets), "draw").dropDuplicates(
        ["draw", "target"]
    )
