"""Each job with a DuckDB statement returns the same rows as that statement,
on the regular tables and on the tables with nulls and repeated rows."""

import os

import pytest

from pushyield import jobs
from pushyield.sql import job_statements
from tests.compare import duckdb_rows, same_rows

CASES = sorted(job_statements())


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_sql(spark, name, sf):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    df = getattr(jobs, name)(spark, folder)
    cols, expected = duckdb_rows(job_statements()[name], folder)
    assert df.columns == cols
    problem = same_rows([tuple(r) for r in df.collect()], expected)
    assert problem is None, problem
