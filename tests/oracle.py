"""Comparing a Spark result with DuckDB running reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

from tenantferry.sources import schemas


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``root``."""
    con = duckdb.connect()
    for name in schemas.SCHEMAS:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')"
        )
    for name in schemas.TARGET_TABLES.values():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def spark_bag(df) -> tuple[list[str], Counter]:
    return df.columns, bag(tuple(r) for r in df.collect())


def duck_bag(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return rel.columns, bag(rel.fetchall())


def assert_same(df, con, sql: str) -> None:
    cols, got = spark_bag(df)
    ocols, want = duck_bag(con, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in ocols], (cols, ocols)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())}; extra {extra}; missing {missing}"
        )
