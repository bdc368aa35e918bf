"""Small hand-built tables for tests. All names, keys and hashes here are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenantferry.sources import schemas
from tenantferry.sources.tables import Directory, Snapshot


def key(tenant: str) -> str:
    """The routing key of a tenant database name."""
    return f"'AGT_TRAD.','{tenant}.'"


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = schemas.SCHEMAS[name]
    return spark.createDataFrame(
        [tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema
    )


def plan_tenants(spark, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.PLAN_TENANTS)


def directory(spark, users=(), memberships=(), groups=(), records=(), flows=()) -> Directory:
    return Directory(
        dir_users=table(spark, "dir_users", list(users)),
        dir_memberships=table(spark, "dir_memberships", list(memberships)),
        dir_groups=table(spark, "dir_groups", list(groups)),
        task_records=table(spark, "task_records", list(records)),
        task_flows=table(spark, "task_flows", list(flows)),
    )


def snapshot(spark, users=(), memberships=(), groups=()) -> Snapshot:
    return Snapshot(
        staged_users=table(spark, "staged_users", list(users)),
        staged_memberships=table(spark, "staged_memberships", list(memberships)),
        staged_groups=table(spark, "staged_groups", list(groups)),
    )


def column(df: DataFrame, name: str) -> list:
    return sorted((r[name] for r in df.collect()), key=lambda v: (v is None, v))
