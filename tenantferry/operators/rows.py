"""Row-level building blocks: projection, plan tagging filters and appends.

They work on any schema: only the named columns are looked at, everything else passes through
with the type it arrived in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantferry.functions.keys import is_tenant_name


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep an explicit column list, in that order."""
    return df.select(*[F.col(c) for c in columns])


def filter_sentinel(df: DataFrame, id_col: str = "objid") -> DataFrame:
    """``id_col <> 0``: skips the placeholder row, and NULL ids too."""
    return df.where(F.col(id_col) != 0)


def filter_like(df: DataFrame, column: str, exact: bool = False) -> DataFrame:
    """Rows whose ``column`` fits the tenant-name pattern (ignoring case unless ``exact``)."""
    return df.where(is_tenant_name(column, exact))


def append_rows(target: DataFrame, rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``INSERT INTO target (columns) SELECT columns FROM rows``: a bag union by column name.

    Duplicates stay.  Target columns that ``rows`` does not supply are NULL for the appended rows,
    and the result keeps the target's column order.
    """
    picked = rows if columns is None else project_columns(rows, columns)
    return target.unionByName(picked, allowMissingColumns=True).select(*target.columns)
