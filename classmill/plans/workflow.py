"""The training workflow: load, preprocess, train, publish, evaluate.

Each step attempt writes to a new folder under `<run_dir>/<step>/`, then writes a success marker named
after a fingerprint of the input files and all parameters up to that step. A run with the same
`run_dir` skips exactly the steps whose marker exists. As a result, an interrupted run resumes, a
changed input or parameter reruns only the dependent steps, and partial output is never read.

The loaded table is scanned five times: to compute the split, write features, write labels, fit and
evaluate. Its profile is collected during the write, as are the scaler statistics unless the scaler is
fitted on the training set only.
"""

import hashlib
import json
import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from functools import cached_property
from typing import Literal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from classmill.model import Classifier
from classmill.operators.features import feature_columns
from classmill.operators.metrics import full_report
from classmill.operators.preprocessing import (
    PreparedDataset,
    Summary,
    is_complete,
    scale_and_split,
)
from classmill.operators.shuffling import SEED, stored_draw, with_hash_prefix
from classmill.operators.splitting import TEST_SIZE, Split
from classmill.plans.steps import (
    evaluate_model,
    resolve_job_folder,
    report,
    store_datasets,
)
from classmill.sources import model_store
from classmill.sources.labelled import CONTENT_KEY, FileFormat, LabelledInput
from classmill.sources.metrics_files import read_confusion_counts
from classmill.storage import (
    FileSummary,
    exists,
    make_unique_name,
    read_json,
    summarize_files,
    write_json,
)
from classmill.training import Solver, fit_logistic_regression

log = logging.getLogger(__name__)

STEPS = ("load", "preprocess", "train", "publish", "evaluate")

# Flags complete rows in the loaded table, so splitting it and writing its labels can skip the feature columns.
COMPLETION_MARKER = "_complete"


@dataclass(frozen=True)
class Settings:
    """Preprocessing and training parameters, and the file format of the four split datasets."""

    test_size: float = TEST_SIZE
    seed: int = SEED
    scale_on: Literal["all", "train"] = "all"
    c: float = 1.0
    dataset_format: FileFormat = "parquet"
    solver: Solver = "newton"


def run_workflow(
    spark: SparkSession,
    source: LabelledInput,
    base_uri: str,
    prefix: str,
    run_dir: str | None = None,
    settings: Settings = Settings(),
    stop_after: str = STEPS[-1],
) -> "WorkflowRun":
    """Train a model on a labelled table, publish it under `<base_uri>/<prefix>`, and evaluate it."""
    run = WorkflowRun(
        spark,
        source,
        base_uri,
        prefix,
        resolve_job_folder(spark, run_dir, "workflow"),
        settings,
    )
    run.advance_through(stop_after)
    return run


@dataclass
class WorkflowRun:
    """A single workflow run. `outputs` holds each completed step's folder and results."""

    spark: SparkSession
    source: LabelledInput
    base_uri: str
    prefix: str
    run_dir: str
    settings: Settings

    def __post_init__(self) -> None:
        self.outputs: dict[str, dict] = {}
        self.reused: list[str] = []

    @property
    def key(self) -> tuple[str, ...]:
        return self.source.key or (CONTENT_KEY,)

    @property
    def table(self) -> DataFrame:
        """The loaded table, without its helper columns."""
        return self._loaded.drop(COMPLETION_MARKER, self.outputs["load"]["draw"])

    @property
    def complete_rows(self) -> DataFrame:
        """The loaded rows with no missing values, including the stored hash prefix if it matches this run's seed."""
        complete_df = self._loaded.filter(COMPLETION_MARKER).drop(COMPLETION_MARKER)
        hash_column = self.outputs["load"]["draw"]
        return (
            complete_df
            if hash_column == stored_draw(self.settings.seed)
            else complete_df.drop(hash_column)
        )

    @cached_property
    def prepared(self) -> PreparedDataset:
        """The loaded table's complete rows with the stored scaler and train/test split.

        Downstream steps read this instead of the four datasets to avoid the shuffle needed to
        rejoin features and labels.
        """
        outputs = self.outputs["preprocess"]
        scaler = model_store.load_scaler(self.spark, f"{outputs['folder']}/scaler.json")
        return PreparedDataset(
            self.complete_rows,
            self.key,
            self.source.label,
            scaler,
            Split(**outputs["split"]),
        )

    @cached_property
    def model_uri(self) -> str:
        return model_store.read_model_uri(self.spark, self.outputs["publish"]["folder"])

    @cached_property
    def model(self) -> Classifier:
        """The published model, loaded from the model store."""
        return model_store.load_model(self.spark, self.model_uri)

    def report(self) -> DataFrame:
        """Return the hold-out classification report: (entry, precision, recall, f1, support)."""
        return full_report(
            read_confusion_counts(self.spark, self.outputs["evaluate"]["folder"])
        )

    def advance_through(self, last_step: str) -> None:
        """Run or reuse each step up to and including `last_step`."""
        settings = self.settings
        steps = {
            "load": (self._load, [asdict(self.source), self._input_files]),
            "preprocess": (
                self._preprocess,
                [
                    settings.test_size,
                    settings.seed,
                    settings.scale_on,
                    settings.dataset_format,
                ],
            ),
            "train": (self._train, [settings.c, settings.solver]),
            "publish": (self._publish, [self.base_uri, self.prefix]),
            "evaluate": (self._evaluate, []),
        }
        fingerprint = hashlib.sha256()
        for name in STEPS[: STEPS.index(last_step) + 1]:
            step_fn, parameters = steps[name]
            fingerprint.update(json.dumps([name, parameters]).encode())
            self.outputs[name] = self._run_or_reuse(
                name, fingerprint.hexdigest()[:32], step_fn
            )

    @cached_property
    def _loaded(self) -> DataFrame:
        load_outputs = self.outputs["load"]
        return self.spark.read.schema(
            StructType.fromJson(load_outputs["schema"])
        ).parquet(f"{load_outputs['folder']}/table")

    @cached_property
    def _input_files(self) -> FileSummary:
        return summarize_files(self.spark, self.source.paths)

    def _run_or_reuse(
        self, name: str, fingerprint: str, step_fn: Callable[[str], dict]
    ) -> dict:
        marker_path = f"{self.run_dir}/{name}/finished-{fingerprint}.json"
        if exists(self.spark, marker_path):
            log.info("reusing the %s step", name)
            self.reused.append(name)
            return read_json(self.spark, marker_path)
        folder = f"{self.run_dir}/{name}/{make_unique_name('attempt')}"
        outputs = {"folder": folder, **step_fn(folder)}
        write_json(self.spark, marker_path, outputs)
        return outputs

    def _load(self, folder: str) -> dict:
        source_df = self.source.read(self.spark, f"{folder}/quarantine")
        label = self.source.label
        flagged_df = source_df.withColumn(
            COMPLETION_MARKER, is_complete(source_df, self.key, label)
        )
        flagged_df = with_hash_prefix(flagged_df, self.key, self.settings.seed)
        observation = Observation()
        flagged_df.observe(
            observation,
            *Summary.aggregates(source_df, self.key, label, COMPLETION_MARKER),
        ).write.parquet(f"{folder}/table")
        return {
            "schema": flagged_df.schema.jsonValue(),
            "draw": stored_draw(self.settings.seed),
            "figures": observation.get,
        }

    def _preprocess(self, folder: str) -> dict:
        label, settings = self.source.label, self.settings
        features = feature_columns(self.table, self.key, label)
        profile, moments = Summary.from_figures(
            self.outputs["load"]["figures"], features, label
        )
        report(self.spark, f"{folder}/profile.json", profile.to_report())
        prepared = scale_and_split(
            self.complete_rows,
            self.key,
            label,
            settings.test_size,
            settings.seed,
            settings.scale_on,
            moments,
        )
        store_datasets(prepared, folder, settings.dataset_format)
        return {"split": prepared.split._asdict()}

    def _train(self, folder: str) -> dict:
        prepared = self.prepared
        c = self.settings.c
        solver = self.settings.solver
        fit = fit_logistic_regression(
            prepared.train, prepared.scaler, prepared.label, c, solver=solver
        )
        model_store.save_model(self.spark, fit.model, folder)
        return {
            "n_train": fit.n_rows,
            "trained_at": datetime.now(timezone.utc).isoformat(),
        }

    def _publish(self, folder: str) -> dict:
        train_outputs = self.outputs["train"]
        model = model_store.load_model(self.spark, train_outputs["folder"])
        # A previous attempt may have failed after publishing but before writing its success marker.
        trained_at = datetime.fromisoformat(train_outputs["trained_at"])
        uri = model_store.publish_model_idempotent(
            self.spark, model, self.base_uri, self.prefix, trained_at
        )
        model_store.write_model_metadata(self.spark, uri, folder)
        return {}

    def _evaluate(self, folder: str) -> dict:
        evaluate_model(self.model, self.prepared.test, self.source.label, folder)
        return {}
