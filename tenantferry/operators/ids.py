"""New row ids for appended rows, numbered after the largest existing id.

Parquet tables have no identity column.  The ids are ``m + k`` where ``m`` is the largest existing
id (at least 0) and ``k`` the row's position when the new rows are sorted by their copied columns,
NULLs first.  A global ``row_number()`` would pull every row into one task, so instead:

1. range-partition the rows by the sort columns and sort within each partition; Spark chooses how
   many partitions there are, so a few rows end up in a single file;
2. tag each row with ``monotonically_increasing_id()`` (partition index in the upper bits, position
   in the partition in the lower 33 bits) and checkpoint, which fixes the tags;
3. count rows per partition (one row per partition), turn the counts into offsets with a window
   over that tiny table, and broadcast it back (its size is bounded by the partition count).

Identical rows always fall in the same range partition and tie, so the result is deterministic
as a bag.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantferry.session import materialize

_TAG, _PART, _POS, _OFFSET = "_id_tag", "_id_part", "_id_pos", "_id_offset"
_POS_BITS = 33


def id_floor(existing: DataFrame, id_col: str = "objid") -> Column:
    """The largest ``id_col`` of ``existing``, or 0 when smaller or absent, as a scalar subquery."""
    return existing.agg(
        F.greatest(F.coalesce(F.max(id_col), F.lit(0)).cast("long"), F.lit(0).cast("long"))
    ).scalar()


def assign_ids(
    rows: DataFrame,
    order_columns: Sequence[str],
    start: Column,
    id_col: str = "objid",
) -> DataFrame:
    """``rows`` with a first column ``id_col`` = ``start`` + position in ``order_columns`` order.

    Positions start at 1; ``start`` is typically ``id_floor(existing)``.
    """
    order = [F.col(c).asc_nulls_first() for c in order_columns]
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = materialize(ranged.withColumn(_TAG, F.monotonically_increasing_id()))
    tagged = tagged.withColumn(_PART, F.shiftright(F.col(_TAG), _POS_BITS)).withColumn(
        _POS, F.col(_TAG).bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    )
    sizes = tagged.groupBy(_PART).count()
    offsets = sizes.select(
        _PART,
        (F.sum("count").over(Window.orderBy(_PART)) - F.col("count")).alias(_OFFSET),
    )
    numbered = tagged.join(F.broadcast(offsets), _PART)
    new_id = (start + F.col(_OFFSET) + F.col(_POS) + F.lit(1)).cast("long")
    return numbered.select(new_id.alias(id_col), *[F.col(c) for c in rows.columns])
