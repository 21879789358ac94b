"""Every job with reference SQL returns the same rows as DuckDB on the sample tables."""

import pytest

from reviewlens.plans import jobs, oracle
from tests.compare import assert_same_rows, duck_connection


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def con(tables_dir):
    return duck_connection(tables_dir)


@pytest.mark.parametrize("name", oracle.available())
def test_job_matches_reference_sql(spark, tables_dir, con, name):
    df = getattr(jobs, name)(spark, tables_dir)
    assert_same_rows(df, con, oracle.reference_sql(name))
