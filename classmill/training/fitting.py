"""Fit one or more classifiers using shared passes over a table.

On large tables, training cost is dominated by the number of passes. Newton's method needs three to six
where L-BFGS needs fifty or more, and an experiment's folds, grids and ablations can all share them:

1. Rows are packed into numeric blocks and cached in their existing partitions, with no shuffle.
2. A single aggregation over the blocks counts the rows per class.
3. In each pass, tasks compute partial sums for every unconverged model. Spark aggregates them, and
   only the totals are collected to the driver. A task holds only a few megabytes of rows at a time.

The size of the sums is quadratic in the model size. For thousands of coefficients, use the 'lbfgs'
solver, which fits the models sequentially with MLlib, each from scratch.
"""

import logging
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from classmill.errors import ConvergenceError, DataError
from classmill.frames import cached, small_arrow_batches
from classmill.model import Classifier, Label, Scaler
from classmill.training import newton
from classmill.training.blocks import Stratum, count_strata, pack_blocks, unpack
from classmill.training.lbfgs import count_classes, fit_with_lbfgs

log = logging.getLogger(__name__)

Solver = Literal["newton", "lbfgs"]

_PartialSumsFn = Callable[[newton.Rows], np.ndarray]


@dataclass(frozen=True)
class Candidate:
    """Configuration for a model to fit.

    `scaler` defines and standardises the features, a higher `c` means weaker regularisation, `cohorts`
    restricts training to rows in those cohorts, and `start` is a model to warm-start from.
    """

    scaler: Scaler
    c: float = 1.0
    cohorts: Collection[int] | None = None
    start: Classifier | None = None


class Fit(NamedTuple):
    """A fitted model and its row count per class. `model` is None if there are fewer than two classes."""

    model: Classifier | None
    class_counts: dict[Label, int]

    @property
    def n_rows(self) -> int:
        return sum(self.class_counts.values())

    def require_model(self) -> Classifier:
        _require_multiple_classes(self.class_counts)
        return self.model


class Iteration(NamedTuple):
    """The result of one solver iteration. The objective and gradient are divided by the row count."""

    model: Classifier
    objective: float
    max_gradient: float


def fit_logistic_regression(
    df: DataFrame,
    scaler: Scaler,
    label: str,
    c: float = 1.0,
    start: Classifier | None = None,
    weight: str | None = None,
    solver: Solver = "newton",
) -> Fit:
    """Fit a classifier on `df`, standardising its raw features with `scaler`.

    `weight` names an integer column of frequency weights. Raises `DataError` if there are fewer
    than two classes, a label is missing or a feature is not finite.
    """
    (fit,) = fit_candidates(
        df, label, [Candidate(scaler, c, start=start)], weight=weight, solver=solver
    )
    fit.require_model()
    return fit


def fit_candidates(
    df: DataFrame,
    label: str,
    candidates: Sequence[Candidate],
    cohort: Column | None = None,
    weight: str | None = None,
    solver: Solver = "newton",
) -> list[Fit]:
    """Fit several models together. `cohort` assigns each row the integer ID that `Candidate.cohorts` filters on."""
    if solver == "lbfgs":
        return [
            _fit_with_mllib(df, label, candidate, cohort, weight)
            for candidate in candidates
        ]
    if solver != "newton":
        raise ValueError(f"solver must be 'newton' or 'lbfgs', not {solver!r}")
    if not candidates:
        return []
    with _prepare_problems(df, label, candidates, cohort, weight) as (blocks, problems):
        matrices = _solve(
            blocks,
            {
                i: problem
                for i, problem in enumerate(problems)
                if len(problem.class_counts) > 1
            },
        )
    return [
        Fit(p.model(matrices[i]) if i in matrices else None, p.class_counts)
        for i, p in enumerate(problems)
    ]


def trace_fit(
    df: DataFrame,
    scaler: Scaler,
    label: str,
    c: float = 1.0,
    max_gradient: float = 1e-4,
    max_iterations: int = 100,
) -> list[Iteration]:
    """Fit from zero coefficients until the gradient is at most `max_gradient`, and return the iteration history."""
    history = []
    with _prepare_problems(df, label, [Candidate(scaler, c)]) as (blocks, (problem,)):
        _require_multiple_classes(problem.class_counts)
        search = newton.Search.start(problem.guess, problem.n_rows)
        while len(history) <= max_iterations and search.max_gradient > max_gradient:
            trial = search.trial
            (sums,) = _sum_over(blocks, [(problem, trial)])
            search = newton.advance(search, sums, problem.n_rows, c)
            if search.best is trial:
                model = problem.model(newton.to_matrix(trial))
                history.append(
                    Iteration(
                        model,
                        float(search.objective / problem.n_rows),
                        float(search.max_gradient),
                    )
                )
    return history


class _Problem(NamedTuple):
    """A candidate and the indexes needed to select its rows from the shared blocks.

    `class_indexes` maps each stratum to this candidate's class index, or to -1 if it is excluded.
    `reach` holds the per-feature outlier thresholds. Once it is set, rows that exceed them are damped.
    """

    candidate: Candidate
    class_counts: dict[Label, int]
    class_indexes: dict[Stratum, int]
    feature_positions: list[int]
    reach: np.ndarray | None = None

    @classmethod
    def of(
        cls,
        candidate: Candidate,
        features: Sequence[str],
        strata: Mapping[Stratum, int],
    ) -> "_Problem":
        selected = [
            stratum
            for stratum in strata
            if candidate.cohorts is None or stratum.cohort in candidate.cohorts
        ]
        counts = Counter()
        for stratum in selected:
            counts[stratum.label] += strata[stratum]
        label_to_index = {label: index for index, label in enumerate(sorted(counts))}
        return cls(
            candidate,
            {label: counts[label] for label in label_to_index},
            dict.fromkeys(strata, -1)
            | {stratum: label_to_index[stratum.label] for stratum in selected},
            [features.index(name) for name in candidate.scaler.features],
        )

    @property
    def n_rows(self) -> int:
        return sum(self.class_counts.values())

    @property
    def guess(self) -> np.ndarray:
        """The initial coefficients. Classes missing from the warm-start model are initialised to zero."""
        scaler = self.candidate.scaler
        start = self.candidate.start
        start_coefs = (
            dict(zip(start.classes, start.rescaled(scaler).matrix)) if start else {}
        )
        matrix = np.array(
            [
                start_coefs.get(label, np.zeros(len(scaler.features) + 1))
                for label in self.class_counts
            ]
        )
        return matrix[1:] - matrix[0]

    def model(self, matrix: np.ndarray) -> Classifier:
        return Classifier.from_matrix(
            self.candidate.scaler, list(self.class_counts), matrix
        )

    def rows(self, block: np.ndarray) -> newton.Rows:
        """Select this problem's rows from an unpacked block and standardise them."""
        classes = np.take(list(self.class_indexes.values()), block[0].astype(int))
        if classes.min() < 0:
            block = block.compress(classes >= 0, axis=1)
            classes = classes[classes >= 0]
        weights = block[1]
        values = block[2:][self.feature_positions]
        scaler = self.candidate.scaler
        rows = newton.Rows.standardized(
            values, scaler.means, scaler.scales, classes, weights
        )
        return rows if self.reach is None else rows.tempered(self.reach)


def _fit_with_mllib(
    df: DataFrame,
    label: str,
    candidate: Candidate,
    cohort: Column | None,
    weight: str | None,
) -> Fit:
    if candidate.start:
        raise ValueError("the solver 'lbfgs' cannot continue from a start model")
    train_df = (
        df
        if candidate.cohorts is None
        else df.filter(cohort.isin(list(candidate.cohorts)))
    )
    scaler = candidate.scaler
    class_counts = count_classes(train_df, scaler.features, label, weight)
    if len(class_counts) < 2:
        return Fit(None, class_counts)
    matrix = fit_with_lbfgs(train_df, scaler, label, class_counts, candidate.c, weight)
    return Fit(Classifier.from_matrix(scaler, list(class_counts), matrix), class_counts)


@contextmanager
def _prepare_problems(
    df: DataFrame,
    label: str,
    candidates: Sequence[Candidate],
    cohort: Column | None = None,
    weight: str | None = None,
) -> Iterator[tuple[DataFrame, list[_Problem]]]:
    """Pack the rows into cached blocks and yield them along with one problem per candidate."""
    features = list(
        dict.fromkeys(
            name for candidate in candidates for name in candidate.scaler.features
        )
    )
    packed_df = pack_blocks(
        df, features, label, lit(0) if cohort is None else cohort, weight
    )
    with small_arrow_batches(df.sparkSession), cached(packed_df) as blocks:
        strata = count_strata(blocks)
        yield blocks, [
            _Problem.of(candidate, features, strata) for candidate in candidates
        ]


def _require_multiple_classes(class_counts: Mapping[Label, int]) -> None:
    if len(class_counts) < 2:
        raise DataError(
            f"training needs two or more classes, but found {list(class_counts)}"
        )


def _make_loss_sums_fn(problem: _Problem, point: np.ndarray) -> _PartialSumsFn:
    return partial(newton.loss_sums, point=point)


def _make_warm_start_sums_fn(problem: _Problem, guess: np.ndarray) -> _PartialSumsFn:
    warm_start = newton.WarmStart(guess, problem.n_rows, problem.candidate.c)
    return lambda rows: np.concatenate(
        [warm_start.sums(rows), newton.magnitude_sums(rows, len(problem.class_counts))]
    )


def _sum_over(
    blocks: DataFrame,
    points: list[tuple[_Problem, np.ndarray]],
    share: Callable[..., _PartialSumsFn] = _make_loss_sums_fn,
) -> list[np.ndarray]:
    """Aggregate the sums for each (problem, point) pair in one pass. `share` builds its partial-sums function."""
    strata = list(points[0][0].class_indexes)
    lengths = [
        len(share(problem, point)(newton.Rows.none(point.shape[1])))
        for problem, point in points
    ]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros(length) for length in lengths]
        sums_fns = [(problem, share(problem, point)) for problem, point in points]
        for block in unpack(batches, strata):
            for total, (problem, sums_fn) in zip(totals, sums_fns):
                total += sums_fn(problem.rows(block))
        yield pa.record_batch(
            {"slot": np.arange(sum(lengths)), "value": np.concatenate(totals)}
        )

    partial_sums_df = blocks.mapInArrow(sum_partition, "slot bigint, value double")
    totals_table = (
        partial_sums_df.groupBy("slot")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("slot")
    )
    return np.split(totals_table["value"].to_numpy(), np.cumsum(lengths)[:-1])


def _solve(blocks: DataFrame, problems: dict[int, _Problem]) -> dict[int, np.ndarray]:
    """Return the optimal coefficient matrix for each problem.

    The first pass only computes a warm start, which saves about six passes. It does not affect the
    result, which is determined by exact passes over all rows.
    """
    if not problems:
        return {}
    problems, searches = dict(problems), {}
    totals = _sum_over(
        blocks,
        [(problem, problem.guess) for problem in problems.values()],
        _make_warm_start_sums_fn,
    )
    for (i, problem), sums in zip(problems.items(), totals):
        warm_start_sums, magnitude_sums = np.split(
            sums, [newton.loss_sums_length(problem.guess)]
        )
        searches[i] = newton.init_search_from_warm_start(
            warm_start_sums, problem.guess.shape, problem.n_rows, problem.candidate.c
        )
        problems[i] = problem._replace(
            reach=newton.compute_outlier_thresholds(
                magnitude_sums, np.array(list(problem.class_counts.values()))
            )
        )

    for n_passes in range(1, newton.MAX_PASSES):
        unconverged = [i for i, search in searches.items() if not search.done]
        if not unconverged:
            log.info("fitted %d models in %d passes", len(problems), n_passes)
            return {i: newton.to_matrix(search.trial) for i, search in searches.items()}
        totals = _sum_over(
            blocks, [(problems[i], searches[i].trial) for i in unconverged]
        )
        for i, sums in zip(unconverged, totals):
            searches[i] = newton.advance(
                searches[i], sums, problems[i].n_rows, problems[i].candidate.c
            )
    raise ConvergenceError(
        f"no optimum after {newton.MAX_PASSES} passes; standardising the features may help"
    )
