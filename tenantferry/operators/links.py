"""Name links between tables: semi joins, deletes by key, null-aware NOT IN.

All links are single-column equi joins on a (by default folded) name.  The right side is always
reduced to its distinct non-NULL keys before the join, which is a map-side partial aggregation:
a key repeated a million times on the right costs one row in the shuffle, and a semi or anti join
can never multiply left rows (see ``distinct_for_join`` for how the key set is shaped).  No broadcast is forced here.  Catalyst broadcasts a side whose
estimated size is below ``spark.sql.autoBroadcastJoinThreshold`` (the plan key set always is), and
AQE turns a sort-merge join into a broadcast one only after measuring the shuffled right side, so
what is broadcast has a checked size.  A hot key on the left (a service login owning a tenth of
the task log) is split by AQE's skew-join handling, which covers left semi, left anti and left
outer joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantferry.functions.keys import as_col, match_key

LINK_KEY = "_link_key"
_KEY = LINK_KEY
_HIT = "_link_hit"


def distinct_for_join(df: DataFrame, *columns: str) -> DataFrame:
    """Distinct rows of ``columns``, shaped to be the small side of a join on them.

    The rows are de-duplicated by grouping on (hash of the columns, the columns).  Functionally
    that is the columns alone, but the aggregate is then not partitioned the way a join on the
    columns needs, so Spark shuffles the distinct rows once more, right under the join.  That
    shuffle carries distinct keys only, and it gives a sort-merge join a plain shuffle stage on
    both sides, which AQE needs to split a skewed partition of the large side (a hot login or a
    company-wide group) into several tasks, or to turn the join into a broadcast once it has
    measured the keys.  A plain ``distinct()`` would hide the shuffle behind the aggregate and
    leave a hot key in one task.
    """
    cols = list(columns)
    hashed = df.select(F.xxhash64(*cols).alias("_join_hash"), *cols)
    return hashed.distinct().select(*cols)


def link_keys(df: DataFrame, column: Column | str, exact: bool = False) -> DataFrame:
    """Distinct non-NULL link keys of ``column`` in ``df``, as a one-column DataFrame."""
    keys = df.select(match_key(column, exact).alias(_KEY)).where(F.col(_KEY).isNotNull())
    return distinct_for_join(keys, _KEY)


def _on(left: DataFrame, column: Column | str, keys: DataFrame, exact: bool) -> Column:
    col = left[column] if isinstance(column, str) else as_col(column)
    return match_key(col, exact) == keys[_KEY]


def semi_join_keys(
    df: DataFrame, column: Column | str, keyset: DataFrame, exact: bool = False,
) -> DataFrame:
    """``df`` rows whose ``column`` is in ``keyset`` (the output of ``link_keys``)."""
    return df.join(keyset, _on(df, column, keyset, exact), "left_semi")


def anti_join_keys(
    df: DataFrame, column: Column | str, keyset: DataFrame, exact: bool = False,
) -> DataFrame:
    """``df`` rows whose ``column`` is not in ``keyset``; NULL keys always survive."""
    return df.join(keyset, _on(df, column, keyset, exact), "left_anti")


def semi_join(
    df: DataFrame, column: Column | str, keys: DataFrame, key_column: Column | str,
    exact: bool = False,
) -> DataFrame:
    """``df`` rows whose ``column`` matches some ``key_column`` of ``keys`` (``IN (SELECT …)``).

    Each row appears at most once however many keys match; NULL matches nothing.
    """
    return semi_join_keys(df, column, link_keys(keys, key_column, exact), exact)


def delete_where_in(
    df: DataFrame, column: Column | str, keys: DataFrame, key_column: Column | str,
    exact: bool = False,
) -> DataFrame:
    """Survivors of ``DELETE FROM df WHERE column IN (SELECT key_column FROM keys)``.

    A row with a NULL key is never deleted.  Survivors plus ``semi_join`` equal ``df`` as a bag.
    """
    return anti_join_keys(df, column, link_keys(keys, key_column, exact), exact)


def with_link_flag(
    df: DataFrame, column: Column | str, keys: DataFrame, key_column: Column | str,
    flag: str, exact: bool = False,
) -> DataFrame:
    """``df`` with a boolean column ``flag``: does ``column`` match some key?  Rows never repeat."""
    k = link_keys(keys, key_column, exact).withColumn(_HIT, F.lit(True))
    joined = df.join(k, _on(df, column, k, exact), "left")
    return joined.withColumn(flag, F.coalesce(F.col(_HIT), F.lit(False))).drop(_KEY, _HIT)


def not_in(
    df: DataFrame, column: Column | str, keys: DataFrame, key_column: Column | str,
    exact: bool = False,
) -> DataFrame:
    """``df`` rows for which ``column NOT IN (SELECT key_column FROM keys)`` is true.

    Three-valued: with an empty ``keys`` every row passes, NULL included; one NULL key blocks
    every row; otherwise a row passes when its key is not NULL and matches no key.  Spark's own
    null-aware anti join would broadcast ``keys`` whatever its size, so the NULL rules are two
    uncorrelated EXISTS tests instead (each runs once as a one-row scalar subquery) and the
    matching is an ordinary anti join.
    """
    probe = keys.select(match_key(key_column, exact).alias(_KEY))
    keys_empty = ~probe.exists()
    keys_have_null = probe.where(F.col(_KEY).isNull()).exists()
    col = df[column] if isinstance(column, str) else as_col(column)
    survivors = delete_where_in(df, column, keys, key_column, exact)
    return survivors.where(keys_empty | (~keys_have_null & col.isNotNull()))


def select_referenced(
    df: DataFrame, pk: str, bridge: DataFrame, fk: str, exact: bool = False,
) -> DataFrame:
    """Rows of ``df`` that some selected ``bridge`` row refers to through ``fk``."""
    return semi_join(df, pk, bridge, fk, exact)
