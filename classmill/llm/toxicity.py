"""Score texts for toxicity with a factorization machine over hashed terms.

An insult may be harmless alone but toxic alongside the name of a group. A linear model cannot capture
this, whereas dot products of per-term latent vectors model all pairwise interactions. Term frequency
saturates as in BM25, and length normalization is capped so a long text cannot hide a few abusive words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_if,
    desc,
    explode,
    lit,
    log,
    when,
)

from classmill import storage
from classmill.llm.arrays import Ragged, map_slices, run_length_encode
from classmill.llm.factorization import FactorizationMachine, FitSettings, SparseRows
from classmill.llm.hashed_words import Words
from classmill.llm.sampling import draw, sample_texts

STEM_BYTES = (4, 5, 6, 7)
SETTINGS = FitSettings(
    rank=8, steps=800, batch_rows=128, learning_rate=2.0, l1=1e-5, l2=1e-3, dropout=0.3
)

# In nats. About 1 in 200 uninformative terms reaches this by chance.
_MIN_INFORMATION_GAIN = 4.0
# One occurrence in a text of typical length has unit strength. Strengths are quantized to small integers.
_USUAL_WORDS = 200
_MAX_DILUTION = 3
_UNIT_STRENGTH = 8
_TERM_BITS = 31
_TERMS_SCHEMA = "terms array<int>, strengths array<tinyint>"
_PREFILTER_SIZE = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier whose feature `i` is the strength of hashed term `terms[i]`; `terms` is sorted."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, text: Column) -> Column:
        """Return the probability, from 0 to 1, that the whole text is toxic."""

        def score_batch(texts: pa.Array) -> np.ndarray:
            return self.machine.probabilities(
                _features(hashed_terms(texts, self.terms), self.terms)
            )

        return map_slices("double", score_batch)(text)

    def save(self, spark: SparkSession, path: str) -> None:
        storage.write_json(
            spark, path, {"terms": self.terms.tolist(), **self.machine.to_document()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        document = storage.read_json(spark, path)
        return cls(
            np.array(document["terms"], np.int32),
            FactorizationMachine.from_document(document),
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    n_informative: int = 4_000,
    n_common: int = 100,
    settings: FitSettings = SETTINGS,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit on a uniform sample of at most `max_examples` distinct texts labelled 0 or 1.

    Term counts are computed in Spark. The model keeps up to `n_informative` terms by information gain,
    plus the `n_common` most frequent, which may matter only in interactions; ties go to the lower hash.

    Rows with a null key or label are ignored. A text with conflicting labels counts as toxic.
    With no training examples, every text scores 0.25.
    """
    labels_df = labels.select(
        labels[key].alias("key"), labels[label].cast("int").alias("target")
    )
    targets = docs.select(docs[key].alias("key"), draw(docs[text])).join(
        labels_df.filter(labels_df.target.isin(0, 1)), "key"
    )
    sample = sample_texts(docs, text, targets, max_examples)
    all_terms = map_slices(
        _TERMS_SCHEMA, lambda texts: _to_structs(hashed_terms(texts))
    )(sample.text)

    with storage.scratch_folder(docs.sparkSession, "toxicity") as folder:
        examples = storage.store(
            sample.select("draw", "target", all_terms.alias("found")),
            f"{folder}/examples",
        )
        vocabulary, lr_scales = _select_vocabulary(
            examples, n_informative, n_common, f"{folder}/counts"
        )

        @arrow_udf(_TERMS_SCHEMA)
        def filter_to_vocabulary(structs: pa.Array) -> pa.Array:
            terms, strengths = _from_structs(structs)
            mask = _isin_sorted(terms.values, vocabulary)
            return _to_structs(SparseRows(terms.filter(mask), strengths[mask]))

        table = (
            examples.withColumn("found", filter_to_vocabulary("found"))
            .toArrow()
            .sort_by("draw")
        )

    rows = _features(_from_structs(table["found"]), vocabulary)
    return ToxicityModel(
        vocabulary,
        FactorizationMachine.fit(rows, table["target"].to_numpy(), lr_scales, settings),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text", output: str = "score"
) -> DataFrame:
    """Add each text's toxicity score as column `output`, without truncating texts or shuffling.

    All rows are kept, including duplicates, and empty input returns no rows. Null and empty texts get
    the bias-only score. Other columns pass through unchanged; an existing `output` column is replaced.
    """
    return docs.withColumn(output, model.score(docs[text]))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text: str = "text"
) -> DataFrame:
    """Return the rows that score below `threshold`, with all columns unchanged."""
    return docs.filter(model.score(docs[text]) < threshold)


def hashed_terms(texts: pa.Array, vocabulary: np.ndarray | None = None) -> SparseRows:
    """Return each text's distinct hashed terms and strengths, optionally restricted to a sorted `vocabulary`.

    Terms are lowercase words and their prefixes of each `STEM_BYTES` length, so inflected forms share features.
    """
    words = Words.of_letters(texts)
    row_bits = words.starts.row_numbers() << _TERM_BITS
    keys = []
    for prefix_bytes in (None, *STEM_BYTES):
        terms = (words.hashes(prefix_bytes).values >> np.uint64(64 - _TERM_BITS)).view(
            np.int64
        ) ^ (prefix_bytes or 0)
        mask = words.n_bytes >= (prefix_bytes or 0)
        if vocabulary is not None:
            mask &= _isin_sorted(terms, vocabulary)
        keys.append((row_bits | terms)[mask])
    distinct_keys, term_counts = run_length_encode(np.sort(np.concatenate(keys)))
    rows, terms = np.divmod(distinct_keys, 1 << _TERM_BITS)
    length_norm = np.minimum(
        np.sqrt(words.starts.lengths / _USUAL_WORDS), _MAX_DILUTION
    )
    strengths = np.rint(
        2 * _UNIT_STRENGTH * term_counts / (term_counts + length_norm[rows])
    ).astype(np.int8)
    return SparseRows(
        Ragged.of_lengths(
            terms.astype(np.int32), np.bincount(rows, minlength=len(texts))
        ),
        strengths,
    )


def _to_structs(term_rows: SparseRows) -> pa.Array:
    strengths = Ragged(term_rows.values, term_rows.features.offsets)
    return pa.StructArray.from_arrays(
        [term_rows.features.to_lists(), strengths.to_lists()], ["terms", "strengths"]
    )


def _from_structs(structs: pa.Array | pa.ChunkedArray) -> SparseRows:
    terms, strengths = map(Ragged.of_lists, structs.flatten())
    return SparseRows(terms, strengths.values)


def _select_vocabulary(
    examples: DataFrame, n_informative: int, n_common: int, path: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected terms in ascending order and a learning rate multiplier for each term's weight.

    Terms about equally common in both classes get a low rate, so they cannot overfit individual examples.
    """
    by_term = examples.select("target", explode("found.terms").alias("term")).groupBy(
        "term"
    )
    counts = storage.store(
        by_term.agg(F.count("*").alias("n"), F.sum("target").alias("n_toxic")).filter(
            "n > 1"
        ),
        path,
    )
    n_examples, n_toxic = examples.agg(
        F.count("*"), count_if(col("target") == 1)
    ).first()

    gain = _information_gain(n_examples, n_toxic)
    informative = (
        counts.filter(gain >= _MIN_INFORMATION_GAIN)
        .orderBy(gain.desc(), "term")
        .limit(n_informative)
    )
    common = counts.orderBy(desc("n"), "term").limit(n_common)
    selected = informative.union(common).distinct().toArrow().sort_by("term")

    n = selected["n"].to_numpy()
    toxic_prior = (n_toxic + 0.5) / (n_examples + 1)
    lift = (
        np.abs(selected["n_toxic"].to_numpy() - n * toxic_prior)
        / (n + 4)
        / max(toxic_prior, 1 - toxic_prior)
    )
    return selected["term"].to_numpy(), np.maximum(lift**2, 0.005)


def _isin_sorted(terms: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Test membership in a sorted `vocabulary`. A prefilter on the low bits avoids most binary searches."""
    prefilter = np.zeros(_PREFILTER_SIZE, bool)
    prefilter[vocabulary & _PREFILTER_SIZE - 1] = True
    mask = prefilter[terms & _PREFILTER_SIZE - 1]
    mask[mask] = (
        vocabulary.take(np.searchsorted(vocabulary, terms[mask]), mode="clip")
        == terms[mask]
    )
    return mask


def _features(term_rows: SparseRows, vocabulary: np.ndarray) -> SparseRows:
    indices = Ragged(
        np.searchsorted(vocabulary, term_rows.features.values).astype(np.int32),
        term_rows.features.offsets,
    )
    return SparseRows(indices, term_rows.values / np.float32(_UNIT_STRENGTH))


def _information_gain(n_examples: int, n_toxic: int) -> Column:
    """Return the reduction in total label entropy, in nats, from splitting the examples on a term's presence."""

    def total_entropy(toxic: Column, n: Column) -> Column:
        return sum(
            when(count > 0, count * log(n / count)).otherwise(0.0)
            for count in (toxic, n - toxic)
        )

    toxic, n = col("n_toxic"), col("n")
    return (
        total_entropy(lit(n_toxic), lit(n_examples))
        - total_entropy(toxic, n)
        - total_entropy(n_toxic - toxic, n_examples - n)
    )
