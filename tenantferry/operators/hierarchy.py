"""Transitive closure of a parent-id hierarchy.

Each row has at most one parent (ids are unique), so the ancestors of a node form one chain.  The
closure doubles its reach every round: after a round that knows all ancestors up to distance d,
a node's ancestor at distance d is looked up among the known pairs, and its ancestors are the node's
at distances d + 1 to 2d.  Pairs already known are dropped (which ends cycles: a chain stops at a
node it has visited), and a node never becomes its own ancestor.  The number of rounds is the
logarithm of the longest chain.  Every round's pairs are checkpointed into the shared folder, so a
lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantferry.operators.links import distinct_for_join
from tenantferry.session import materialize


def parent_edges(df: DataFrame, id_col: str, parent_col: str, root_values=(0,)) -> DataFrame:
    """(child, parent) pairs where the parent id names an existing row."""
    ids = distinct_for_join(
        df.select(F.col(id_col).alias("parent")).where(F.col("parent").isNotNull()), "parent"
    )
    edges = df.select(F.col(id_col).alias("child"), F.col(parent_col).alias("parent")).where(
        F.col("child").isNotNull()
        & F.col("parent").isNotNull()
        & ~F.col("parent").isin(*root_values)
    )
    return edges.join(ids, "parent", "left_semi")


def ancestors(df: DataFrame, id_col: str = "objid", parent_col: str = "Parentid") -> DataFrame:
    """(``id_col``, ancestor_id, depth): every ancestor reachable in one or more steps.

    ``depth`` is the smallest number of steps (1 = parent).  Rows without a parent give no pairs.
    """
    edges = parent_edges(df, id_col, parent_col).where(F.col("child") != F.col("parent"))
    found = newest = materialize(
        edges.select(
            F.col("child").alias("node"), F.col("parent").alias("ancestor"), F.lit(1).alias("depth")
        )
    )
    reach = 1
    while True:
        ends = newest.where(F.col("depth") == reach).select("node", F.col("ancestor").alias("via"))
        beyond = found.select(
            F.col("node").alias("via"), "ancestor", (F.col("depth") + reach).alias("depth")
        )
        step = ends.join(beyond, "via").where(F.col("node") != F.col("ancestor"))
        step = step.join(found.select("node", "ancestor"), ["node", "ancestor"], "left_anti")
        newest = materialize(step.select("node", "ancestor", "depth"))
        if newest.isEmpty():
            break
        found = found.unionByName(newest)
        reach *= 2
    return found.select(
        F.col("node").alias(id_col), F.col("ancestor").alias("ancestor_id"),
        F.col("depth").cast("int").alias("depth"),
    )
