"""Every job with reference SQL agrees with it, on a clean and on an irregular corpus."""

import os

import pytest

from compare import duckdb_over, rows_differ
from polarlens.plans import jobs
from polarlens.plans.reference_sql import JOB_SQL

JOBS = {name: getattr(jobs, f"{name}_job", None) or getattr(jobs, name) for name in JOB_SQL}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def corpus(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder, duckdb_over(folder)


@pytest.mark.parametrize("name", sorted(JOB_SQL))
def test_job_matches_reference(spark, corpus, scratch, name):
    folder, con = corpus
    fn = JOBS[name]
    kwargs = {"target": scratch} if "target" in fn.__code__.co_varnames else {}
    problems = rows_differ(fn(spark, folder, **kwargs), con, JOB_SQL[name])
    assert not problems, problems
