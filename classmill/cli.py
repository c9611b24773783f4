"""Command-line interface to train on a labelled table, apply a model, or run a built-in job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, when

from classmill.functions.values import any_missing, invalid_reason
from classmill.model import Classifier, Scaler
from classmill.operators.features import feature_columns
from classmill.operators.metrics import AVERAGES, full_report
from classmill.operators.prediction import predict
from classmill.operators.requests import Routes
from classmill.plans import (
    datasets,
    end_to_end,
    evaluation,
    experiments,
    models,
    preparation,
    quality,
    reports,
    scoring,
    serving,
    streams,
    uploads,
)
from classmill.plans.steps import evaluate_model, train_and_publish
from classmill.plans.workflow import STEPS, Settings, run_workflow
from classmill.session import session_builder
from classmill.sources.labelled import TableInput, read_dataset
from classmill.sources.model_store import load_model
from classmill.sources.quarantine import REASON_COLUMN
from classmill.storage import store
from classmill.streaming.runtime import start
from classmill.streaming.serving import read_request_stream, serve_requests
from classmill.training import Solver

_JOB_MODULES = (
    end_to_end,
    quality,
    datasets,
    preparation,
    uploads,
    models,
    experiments,
    scoring,
    reports,
    evaluation,
    serving,
    streams,
)

_FORMATS = ("parquet", "csv")


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in jobs (the public functions of the job modules), keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="classmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    train = add_command("train", _train)
    _add_labelled_table_args(train)
    _add_new_model_args(train)
    train.add_argument(
        "--run-dir", help="folder for the steps' outputs; name it again to resume"
    )
    train.add_argument("--stop-after", choices=STEPS, default=STEPS[-1])
    train.add_argument("--test-size", type=float, default=Settings.test_size)
    train.add_argument("--seed", type=int, default=Settings.seed)
    train.add_argument(
        "--scale-on", choices=["all", "train"], default=Settings.scale_on
    )
    train.add_argument(
        "--c",
        type=float,
        default=Settings.c,
        help="inverse strength of the regularisation",
    )
    train.add_argument(
        "--dataset-format", choices=_FORMATS, default=Settings.dataset_format
    )

    fit = add_command("fit", _fit)
    _add_labelled_table_args(fit)
    _add_new_model_args(fit)
    fit.add_argument(
        "output", help="new folder for the model and the URI of its published copy"
    )

    evaluate = add_command("evaluate", _evaluate)
    _add_stored_model_args(evaluate)
    _add_labelled_table_args(evaluate)
    evaluate.add_argument(
        "output", help="new folder for the metrics and the confusion matrix"
    )

    score = add_command("predict", _predict)
    _add_stored_model_args(score)
    _add_table_args(score)
    score.add_argument(
        "output",
        help="new folder for the rows with their prediction and its probability",
    )

    serve = add_command("serve", _serve)
    _add_stored_model_args(serve)
    serve.add_argument(
        "inbox", help="folder in which each request arrives as a file <request id>.json"
    )
    serve.add_argument(
        "output",
        help="folder for the responses and the checkpoint; name it again to resume",
    )
    serve.add_argument(
        "--until-idle",
        action="store_true",
        help="stop once the waiting requests are answered",
    )

    run = add_command("run", _run)
    run.add_argument("job", choices=jobs(), metavar="job")
    run.add_argument("data_dir", help="folder of the input tables")
    run.add_argument("output_dir", help="new folder for the job's files and its result")

    add_command("jobs", _list_jobs)
    return parser


def _add_table_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("table", help="path of the table")
    parser.add_argument("--format", choices=_FORMATS, default="parquet")


def _add_labelled_table_args(parser: argparse.ArgumentParser) -> None:
    _add_table_args(parser)
    parser.add_argument(
        "--key",
        nargs="+",
        default=(),
        help="columns that identify a row (default: none does)",
    )
    parser.add_argument("--label", default="target")
    parser.add_argument(
        "--labels-file",
        help="labels that are stored apart; paired by key, or else by position",
    )


def _add_new_model_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--features", nargs="+", help="default: all columns but the key and the label"
    )
    parser.add_argument(
        "--solver",
        choices=get_args(Solver),
        default=Settings.solver,
        help="lbfgs for wide models",
    )
    parser.add_argument("--store", required=True, help="base URI of the model store")
    parser.add_argument(
        "--prefix", required=True, help="the model family's folder in the store"
    )


def _add_stored_model_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("model", help="URI of the model")
    parser.add_argument(
        "--standardized",
        action="store_true",
        help="the input is scaled already, as in a split",
    )


def _train(options: argparse.Namespace) -> None:
    """Run the training workflow on a labelled table."""
    features = tuple(options.features) if options.features else None
    source = TableInput(
        options.table,
        tuple(options.key),
        options.label,
        features,
        options.format,
        labels_path=options.labels_file,
    )
    settings = Settings(
        **{field.name: getattr(options, field.name) for field in fields(Settings)}
    )
    run = run_workflow(
        _get_spark_session(),
        source,
        options.store,
        options.prefix,
        options.run_dir,
        settings,
        options.stop_after,
    )
    if "evaluate" in run.outputs:
        _show_report(run.report())
    if "publish" in run.outputs:
        print(run.model_uri)


def _fit(options: argparse.Namespace) -> None:
    """Fit and publish a model on rows that are already cleaned, scaled and split."""
    df = _read_labelled_table(_get_spark_session(), options)
    scaler = Scaler.identity(
        options.features or feature_columns(df, options.key, options.label)
    )
    _, uri = train_and_publish(
        df,
        scaler,
        options.label,
        options.output,
        options.store,
        options.prefix,
        solver=options.solver,
    )
    print(uri)


def _evaluate(options: argparse.Namespace) -> None:
    """Evaluate a stored model on a labelled table, quarantining invalid rows."""
    spark = _get_spark_session()
    model = _model(spark, options)
    df = _read_labelled_table(spark, options)
    label = options.label
    reason = coalesce(
        invalid_reason(model.features), when(any_missing(df, [label]), "missing_label")
    )
    invalid_df = df.filter(reason.isNotNull()).select(
        struct("*").alias("row"), reason.alias(REASON_COLUMN)
    )
    invalid_df.write.parquet(f"{options.output}/quarantine")
    _show_report(
        full_report(
            evaluate_model(model, df.filter(reason.isNull()), label, options.output)
        )
    )


def _predict(options: argparse.Namespace) -> None:
    """Score a table with a stored model."""
    spark = _get_spark_session()
    df = read_dataset(spark, options.table, options.format)
    predict(_model(spark, options), df, ["prediction", "probability"]).write.parquet(
        options.output
    )


def _serve(options: argparse.Namespace) -> None:
    """Serve a stream of JSON requests with a stored model."""
    spark = _get_spark_session()
    routes = Routes.of(spark, {options.model: _model(spark, options)})
    requests = read_request_stream(spark, options.inbox, service_name=options.model)
    writer = serve_requests(requests, lambda: routes, options.output)
    start(
        spark, writer.trigger(availableNow=True) if options.until_idle else writer
    ).awaitTermination()


def _run(options: argparse.Namespace) -> None:
    """Run a built-in job and store its result."""
    job = jobs()[options.job]
    writes_files = "output_dir" in inspect.signature(job).parameters
    result = job(
        _get_spark_session(),
        options.data_dir,
        **({"output_dir": options.output_dir} if writes_files else {}),
    )
    store(result, f"{options.output_dir}/result").show()


def _list_jobs(_: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name, job in jobs().items():
        print(f"{name:30} {job.__doc__.splitlines()[0]}")


def _read_labelled_table(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return read_dataset(
        spark, options.table, options.format, options.labels_file, options.key
    )


def _model(spark: SparkSession, options: argparse.Namespace) -> Classifier:
    model = load_model(spark, options.model)
    return model.for_standardized_input() if options.standardized else model


def _show_report(report: DataFrame) -> None:
    report.orderBy(col("entry").isin("accuracy", *AVERAGES), "entry").show(
        report.count(), truncate=False
    )


def _get_spark_session() -> SparkSession:
    return session_builder().getOrCreate()
