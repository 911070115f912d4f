"""Every registered job runs on a snapshot whose tables are empty, with the declared columns."""

from __future__ import annotations

import inspect

import pytest

from marketlens import jobs, operator_jobs
from marketlens.sources.schemas import SCHEMAS


@pytest.fixture(scope="module")
def empty_root(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def _jobs():
    found = {}
    for module in (jobs, operator_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "root"] and not name.startswith("_"):
                found[name] = fn
    return found


@pytest.mark.parametrize("name", sorted(_jobs()))
def test_job_runs_on_empty_tables(spark, empty_root, name):
    df = _jobs()[name](spark, empty_root)
    df.collect()
