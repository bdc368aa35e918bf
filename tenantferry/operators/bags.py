"""Bag comparisons: copy counts of whole rows, NULL equal to NULL.

Both sides are tagged and unioned, then grouped once by all compared columns.  Grouping in Spark
treats NULLs as equal, and the partial aggregation before the shuffle collapses repeated rows, so
a row repeated many times costs one shuffled row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def copy_counts(
    left: DataFrame, right: DataFrame, columns: Sequence[str], left_name: str, right_name: str,
) -> DataFrame:
    """One row per distinct row of ``columns`` in either side, with its copy count on each side."""
    cols = list(columns)
    tagged = left.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    return tagged.groupBy(*cols).agg(
        F.sum("_l").cast("long").alias(left_name), F.sum("_r").cast("long").alias(right_name)
    )


def bag_difference(
    left: DataFrame, right: DataFrame, columns: Sequence[str], left_name: str, right_name: str,
) -> DataFrame:
    """Distinct rows whose copy counts differ between ``left`` and ``right``."""
    counts = copy_counts(left, right, columns, left_name, right_name)
    return counts.where(F.col(left_name) != F.col(right_name))


def extra_copies(df: DataFrame, group_columns: Sequence[str], name: str = "extra_copies") -> DataFrame:
    """Per group of ``group_columns``: rows minus distinct rows (over all columns of ``df``)."""
    per_row = df.groupBy(*df.columns).count()
    return per_row.groupBy(*group_columns).agg(F.sum(F.col("count") - 1).cast("long").alias(name))
