"""Reading the directory tables with their declared schemas.

A ``Directory`` holds the five live tables and a ``Snapshot`` the three staging tables, as lazy
DataFrames.  Jobs take and return these, so the same code runs over Parquet paths, catalog tables
or DataFrames built in a test.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from tenantferry.sources import schemas


def scan_table(spark: SparkSession, location: str, name: str | None = None) -> DataFrame:
    """Read one table, with its declared schema when ``name`` is known.

    A ``location`` without a slash, such as ``crm.dir_users``, names a catalog table; any other is
    a Parquet path.
    """
    schema = schemas.SCHEMAS.get(name) if name else None
    if "/" not in location:
        table = spark.table(location)
        return table.to(schema) if schema is not None else table
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(location)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return scan_table(spark, table_path(root, name), name)


@dataclass(frozen=True)
class Directory:
    """The five live tables."""

    dir_users: DataFrame
    dir_memberships: DataFrame
    dir_groups: DataFrame
    task_records: DataFrame
    task_flows: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


@dataclass(frozen=True)
class Snapshot:
    """The three staging tables, all plans together."""

    staged_users: DataFrame
    staged_memberships: DataFrame
    staged_groups: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


def read_directory(
    spark: SparkSession, root: str, names: dict[str, str] | None = None,
) -> Directory:
    """The live tables in ``root``; ``names`` says how they are called there if not as usual."""
    called = names or {n: n for n in schemas.LIVE_TABLES}
    return Directory(**{n: scan_table(spark, table_path(root, called[n]), n) for n in schemas.LIVE_TABLES})


def read_snapshot(spark: SparkSession, root: str) -> Snapshot:
    return Snapshot(**{n: read_table(spark, root, n) for n in schemas.STAGING_TABLES})
