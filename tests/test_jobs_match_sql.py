"""Tests that every job with a reference SQL query matches it on sample, edge-case and empty tables."""

import importlib
import pkgutil

import pytest

from classmill import plans
from classmill.errors import DataError
from tests.awkward_tables import make_edge_case_tables, write_tables
from tests.sql_support import assert_matches_sql

JOBS_REQUIRING_TRAIN_ROWS = {
    "preprocess_dataset",
    "preprocess_scale_on_train",
    "preprocess_csv_uploads",
    "train_test_split",
}
PASSTHROUGH_JOBS = {
    "load_dataset",
    "write_csv_round_trip",
    "assemble_features",
    "read_csv_uploads",
    "parse_instances",
}


def discover_jobs_with_sql() -> list:
    """Pair each job `name` in `plans.<module>` with its reference query `NAME` in `plans.<module>_sql`."""
    cases = []
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module.name.endswith("_sql") and not module.name.endswith("inputs_sql"):
            job_module = importlib.import_module(module.name.removesuffix("_sql"))
            for name, sql in vars(importlib.import_module(module.name)).items():
                job = getattr(job_module, name.lower(), None)
                if (
                    name.isupper()
                    and not name.startswith("_")
                    and getattr(job, "__module__", None) == job_module.__name__
                ):
                    cases.append(pytest.param(job, sql, id=job.__name__))
    return cases


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    static_tables = {
        name: make_edge_case_tables()[name]
        for name in ("scan_features", "model_versions", "model_services")
    }
    return write_tables(tmp_path_factory.mktemp("empty"), static_tables, n_files=1)


def test_discovers_all_jobs_with_sql():
    assert len(discover_jobs_with_sql()) == 52


@pytest.mark.parametrize("job, sql", discover_jobs_with_sql())
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    assert_matches_sql(
        job(spark, data_dir),
        data_dir,
        sql,
        0.0 if job.__name__ in PASSTHROUGH_JOBS else 1e-8,
    )


@pytest.mark.parametrize("job, sql", discover_jobs_with_sql())
def test_job_on_empty_tables(spark, empty_dir, job, sql):
    if job.__name__ in JOBS_REQUIRING_TRAIN_ROWS:
        with pytest.raises(DataError, match="train side empty"):
            job(spark, empty_dir)
    else:
        assert_matches_sql(job(spark, empty_dir), empty_dir, sql)
