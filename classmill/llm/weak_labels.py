"""A weakly supervised text quality classifier that requires no manual labels.

Overlapping labelling functions vote on every document. Expectation-maximisation over the vote
pattern counts estimates each function's accuracy on good and bad text (Dawid and Skene, 1979). The
posterior labels then train a linear scorer on hashed features, which generalises to documents on
which the labelling functions abstain (Ratner et al., 2016).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when

from classmill import storage
from classmill.llm.arrays import Ragged, map_slices
from classmill.llm.factorization import FactorizationMachine, FitSettings, SparseRows
from classmill.llm.quality_features import (
    N_FEATURES,
    PROFILE_SCHEMA,
    hashed_features,
    profile,
)
from classmill.llm.sampling import draw, sample_texts

ABSTAIN, BAD, GOOD = range(3)
SETTINGS = FitSettings(rank=0, steps=800, batch_rows=128, learning_rate=1.0, l1=1e-5)

# Counts for up to 3 ** MAX_LABELLING_FUNCTIONS vote patterns are collected to the driver.
MAX_LABELLING_FUNCTIONS = 12


class LabellingFunction(NamedTuple):
    """A heuristic over a text's `profile`. Abstains if neither condition holds or the text is under `min_words`."""

    name: str
    bad: Callable[[Column], Column]
    good: Callable[[Column], Column]
    min_words: int = 1

    def vote(self, text_stats: Column) -> Column:
        too_short = when(text_stats.n_words < self.min_words, ABSTAIN)
        return (
            too_short.when(self.bad(text_stats), BAD)
            .when(self.good(text_stats), GOOD)
            .otherwise(ABSTAIN)
        )


LABELLING_FUNCTIONS = (
    LabellingFunction(
        "signs", lambda p: p.sign_share > 0.08, lambda p: p.sign_share < 0.03
    ),
    LabellingFunction(
        "plain_words", lambda p: p.plain_share < 0.6, lambda p: p.plain_share > 0.85
    ),
    LabellingFunction(
        "capitals", lambda p: p.capital_share > 0.4, lambda p: p.capital_share < 0.15, 3
    ),
    LabellingFunction(
        "word_length",
        lambda p: ~p.word_bytes.between(2.5, 14),
        lambda p: p.word_bytes.between(3.5, 9),
        5,
    ),
    LabellingFunction(
        "function_words",
        lambda p: p.short_share < 0.08,
        lambda p: p.short_share.between(0.15, 0.7),
        20,
    ),
    LabellingFunction(
        "sentences",
        lambda p: ~p.end_share.between(0.005, 0.5),
        lambda p: p.end_share.between(0.03, 0.25),
        20,
    ),
    LabellingFunction(
        "repeated_phrases",
        lambda p: p.repeat_share > 0.3,
        lambda p: p.repeat_share < 0.1,
        10,
    ),
    LabellingFunction(
        "dominant_word", lambda p: p.top_share > 0.25, lambda p: p.top_share < 0.12, 20
    ),
    LabellingFunction(
        "vocabulary", lambda p: p.variety < 0.8, lambda p: p.variety > 0.86, 10
    ),
)


class LabelModel(NamedTuple):
    """A label model where `hit_rates[c, j]` is the accuracy of function `j` on bad (0) or good (1) text.

    Abstentions are ignored: they are correlated on short texts and would be mistaken for a latent class.
    """

    good_share: float
    hit_rates: np.ndarray

    @classmethod
    def fit(
        cls, patterns: np.ndarray, counts: np.ndarray, max_steps: int = 500
    ) -> "LabelModel":
        """Fit the model to vote patterns and their counts using expectation-maximisation.

        P(good) is initialised to 1, 0.5 or 0 for zero, one or multiple BAD votes, which also
        determines which of the two latent classes represents good text.
        """
        p_good = np.clip(1 - (patterns == BAD).sum(axis=1) / 2, 0, 1)
        for _ in range(max_steps):
            weights = np.stack([1 - p_good, p_good]) * counts
            n_correct = np.stack(
                [weights[0] @ (patterns == BAD), weights[1] @ (patterns == GOOD)]
            )
            n_votes = weights @ (patterns != ABSTAIN)
            model = cls(
                (weights[1].sum() + 1) / (counts.sum() + 2),
                (n_correct + 0.9) / (n_votes + 1),
            )
            p_good, prev_p_good = model.posterior(patterns), p_good
            if np.allclose(p_good, prev_p_good, rtol=0, atol=1e-9):
                break
        return model

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a text is good for each vote pattern."""
        tnr, tpr = self.hit_rates
        good_vote_llr = np.log(tpr / (1 - tnr))
        bad_vote_llr = np.log((1 - tpr) / tnr)
        log_likelihood_ratio = (patterns == GOOD) @ good_vote_llr + (
            patterns == BAD
        ) @ bad_vote_llr
        return np.exp(
            -np.logaddexp(
                0,
                -log_likelihood_ratio - np.log(self.good_share / (1 - self.good_share)),
            )
        )

    @property
    def accuracies(self) -> np.ndarray:
        """Each labelling function's accuracy, weighted by the class priors."""
        return np.array([1 - self.good_share, self.good_share]) @ self.hit_rates


@dataclass(frozen=True)
class QualityModel:
    """A linear quality scorer and the estimated accuracy of each labelling function used to train it."""

    scorer: FactorizationMachine
    accuracies: dict[str, float]

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is good, or 0 if it has no words."""

        def score_batch(texts: pa.Array) -> np.ndarray:
            rows = hashed_features(texts)
            return self.scorer.probabilities(rows) * (rows.features.lengths > 0)

        return map_slices("double", score_batch)(text)

    def save(self, spark: SparkSession, path: str) -> None:
        storage.write_json(
            spark, path, {"accuracies": self.accuracies, **self.scorer.to_document()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        document = storage.read_json(spark, path)
        return cls(FactorizationMachine.from_document(document), document["accuracies"])


def fit_quality(
    docs: DataFrame,
    labelling_functions: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    max_examples: int = 20_000,
    settings: FitSettings = SETTINGS,
    text_col: str = "text",
) -> QualityModel:
    """Fit the label model on all rows and the scorer on a uniform sample of `max_examples` distinct texts.

    Only `text_col` is read. All labelling functions abstain on null or empty text, and votes from
    duplicate rows all count. A model fitted on an empty table scores any text with words as 0.25.
    """
    if not 0 < len(labelling_functions) <= MAX_LABELLING_FUNCTIONS:
        raise ValueError(f"there must be 1 to {MAX_LABELLING_FUNCTIONS} labellers")
    place_values = 3 ** np.arange(len(labelling_functions))
    profiled = docs.select(
        draw(docs[text_col]),
        map_slices(PROFILE_SCHEMA, profile)(docs[text_col]).alias("figures"),
    )
    pattern_code = sum(
        lf.vote(profiled.figures) * 3**i for i, lf in enumerate(labelling_functions)
    )

    def decode_votes(codes: pa.ChunkedArray) -> np.ndarray:
        return codes.to_numpy()[:, None] // place_values % 3

    def extract_features(texts: pa.Array) -> pa.Array:
        features, values = hashed_features(texts)
        columns = [features.to_lists(), Ragged(values, features.offsets).to_lists()]
        return pa.StructArray.from_arrays(columns, ["at", "values"])

    with storage.scratch_folder(docs.sparkSession, "votes") as temp_dir:
        votes = storage.store(
            profiled.select("draw", pattern_code.alias("target")), temp_dir
        )
        counts = votes.groupBy("target").count().toArrow().sort_by("target")
        sample = sample_texts(docs, text_col, votes, max_examples)
        feature_struct = map_slices(
            "at array<int>, values array<float>", extract_features
        )(sample.text).alias("row")
        examples = (
            sample.select("draw", "target", feature_struct)
            .toArrow()
            .flatten()
            .sort_by("draw")
        )

    label_model = LabelModel.fit(
        decode_votes(counts["target"]), counts["count"].to_numpy()
    )
    rows = SparseRows(
        Ragged.of_lists(examples["row.at"]),
        Ragged.of_lists(examples["row.values"]).values,
    )
    posteriors = label_model.posterior(decode_votes(examples["target"]))
    accuracies = dict(
        zip(
            (lf.name for lf in labelling_functions),
            label_model.accuracies.tolist(),
            strict=True,
        )
    )
    return QualityModel(
        FactorizationMachine.fit(rows, posteriors, np.ones(N_FEATURES), settings),
        accuracies,
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    output_col: str = "score",
) -> DataFrame:
    """Add each text's quality score as `output_col`, without truncating the text or shuffling.

    All rows are preserved, including duplicates, and empty input gives empty output. Null, empty and
    blank texts score 0. Other columns pass through unread; an existing `output_col` is overwritten.
    """
    return docs.withColumn(output_col, model.score(docs[text_col]))
