"""Jobs that ship a SQL statement of their result agree with it on the sf0.01 tables."""

from __future__ import annotations

import pytest

from arflow.plans import runs, statement_names, statement_sql
from conftest import assert_same_rows

COLUMNS: dict[str, list[str]] = {}


@pytest.mark.parametrize("name", statement_names())
def test_job_matches_its_sql(spark, sf_dir, duck, name):
    df = getattr(runs, name)(spark, sf_dir)
    assert_same_rows(df, duck, statement_sql(name), COLUMNS.get(name))


@pytest.mark.parametrize("name", statement_names())
def test_job_matches_its_sql_on_odd_rows(spark, odd_dir, odd_duck, name):
    """The same agreement on a copy of the tables with NULLs, repeated rows and repeated keys."""
    df = getattr(runs, name)(spark, odd_dir)
    assert_same_rows(df, odd_duck, statement_sql(name), COLUMNS.get(name))
