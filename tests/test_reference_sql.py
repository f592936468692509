"""Every query with reference SQL returns the same rows as DuckDB does."""

from __future__ import annotations

import pytest

from strata import queries
from strata.plans.sql import reference_sql
from tests.compare import assert_same

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf001, name):
    assert_same(getattr(queries, name)(spark, sf001), sf001, SQL[name])


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(queries, name)(spark, odd), odd, SQL[name])
