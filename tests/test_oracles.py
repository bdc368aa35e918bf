"""Every query with reference SQL matches DuckDB on the small tables and on the odd tables."""

from __future__ import annotations

import pytest

from oracle import assert_same, duckdb_over
from tenantferry import queries
from tenantferry.oracles import reference_sql

SQL = reference_sql()
# The request queue runs every request of the table as its own job; it has its own test.
SLOW = {"run_migration_requests"}
NAMES = sorted(n for n in SQL if n not in SLOW)


@pytest.fixture(scope="module")
def duck(data_dir):
    cons = {}

    def get(folder: str):
        if folder not in cons:
            cons[folder] = duckdb_over(f"{data_dir}/{folder}")
        return cons[folder]

    return get


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, data_dir, duck, name, folder):
    df = getattr(queries, name)(spark, f"{data_dir}/{folder}")
    assert_same(df, duck(folder), SQL[name])


def test_every_reference_sql_names_a_query():
    for name in SQL:
        assert callable(getattr(queries, name))
