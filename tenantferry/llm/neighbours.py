"""The next row in the order of an id, without sorting all rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantferry.session import materialize


def next_ids(ids: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``ids`` (distinct, not null) with ``next_id``: the next larger id; the last one gets the first.

    Ids are range-partitioned and numbered within their partition.  Only the first id of every
    partition is compared across partitions: as many rows as there are partitions.
    """
    session = ids.sparkSession
    n = int(session.conf.get("spark.sql.shuffle.partitions"))
    placed = ids.repartitionByRange(n, id_column).withColumn("_part", F.spark_partition_id())
    placed = materialize(placed)
    firsts = placed.groupBy("_part").agg(F.min(id_column).alias("_first"))
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    across = firsts.select(
        "_part",
        F.coalesce(
            F.lead("_first").over(Window.orderBy("_part")), F.min("_first").over(whole)
        ).alias("_after"),
    )
    within = F.lead(id_column).over(Window.partitionBy("_part").orderBy(id_column))
    found = placed.withColumn("next_id", within).join(F.broadcast(across), "_part")
    return found.withColumn("next_id", F.coalesce("next_id", "_after")).drop("_part", "_after")
