"""Each query with a SQL statement returns the same rows as that statement run in DuckDB."""

import pytest

from shopfloor.operators import sql as statements
from shopfloor.plans import jobs, stream_jobs
from tests.helpers import assert_same


def run(spark, name, root):
    module = stream_jobs if name.startswith("stream_") else jobs
    return getattr(module, name)(spark, root)


@pytest.mark.parametrize("name", statements.names())
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_query_matches_statement(spark, data_dir, name, scale):
    root = str(data_dir / scale)
    df = run(spark, name, root)
    assert_same(df, root, statements.statement(name))


@pytest.mark.parametrize("name", statements.names())
def test_query_matches_statement_on_odd_rows(spark, data_dir, name):
    root = str(data_dir / "odd")
    df = run(spark, name, root)
    assert_same(df, root, statements.statement(name))
