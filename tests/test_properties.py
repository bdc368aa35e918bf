"""Properties of the building blocks, checked against brute-force Python on generated rows."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tenantferry.operators.hierarchy import ancestors
from tenantferry.operators.ids import assign_ids
from tenantferry.operators.links import delete_where_in, not_in, semi_join

# Names that differ only in case or trailing spaces, plus other white space and NULL.
NAMES = st.sampled_from(["ann", "ANN", "ann ", " ann", "bob", "Bob  ", "böb", "ann\t", None])
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def fold(v):
    return None if v is None else v.lower().rstrip(" ")


def frame(spark, values, name="name"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"id int, {name} string")


@SETTINGS
@given(left=st.lists(NAMES, max_size=12), right=st.lists(NAMES, max_size=6))
def test_delete_plus_semi_join_is_the_input(spark, left, right):
    lf, rf = frame(spark, left), frame(spark, right, "key")
    kept = Counter(tuple(r) for r in delete_where_in(lf, "name", rf, "key").collect())
    hit = Counter(tuple(r) for r in semi_join(lf, "name", rf, "key").collect())
    keys = {fold(v) for v in right if v is not None}
    assert hit == Counter((i, v) for i, v in enumerate(left) if v is not None and fold(v) in keys)
    assert kept + hit == Counter(enumerate(left))


@SETTINGS
@given(left=st.lists(NAMES, max_size=10), right=st.lists(NAMES, max_size=5))
def test_not_in_follows_three_valued_logic(spark, left, right):
    got = Counter(tuple(r) for r in not_in(frame(spark, left), "name", frame(spark, right, "key"), "key").collect())
    folded = [fold(v) for v in right]

    def passes(v):
        if not right:
            return True
        if v is None or None in folded:
            return False
        return fold(v) not in folded

    assert got == Counter((i, v) for i, v in enumerate(left) if passes(v))


ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", "B", "é", None]), st.sampled_from([1, 2, None])),
    max_size=25,
)


def _key(v):
    return (v is not None, v)


@SETTINGS
@given(rows=ROWS, start=st.integers(0, 1000))
def test_ids_follow_sorted_order_after_start(spark, rows, start):
    df = spark.createDataFrame(rows, "name string, n int")
    got = assign_ids(df, ["name", "n"], F.lit(start).cast("long"), "id")
    out = sorted((r["id"], r["name"], r["n"]) for r in got.collect())
    expected = sorted(rows, key=lambda r: (_key(r[0]), _key(r[1])))
    assert out == [(start + k + 1, name, n) for k, (name, n) in enumerate(expected)]


def _brute_ancestors(parent: dict[int, int | None]) -> set[tuple[int, int, int]]:
    out = set()
    for node in parent:
        seen, cur, depth = {node}, parent[node], 1
        while cur is not None and cur != 0 and cur in parent and cur not in seen:
            out.add((node, cur, depth))
            seen.add(cur)
            cur, depth = parent[cur], depth + 1
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(parents=st.lists(st.one_of(st.none(), st.integers(0, 9)), min_size=1, max_size=9))
def test_ancestors_match_walking_each_chain(spark, parents):
    parent = {i + 1: p for i, p in enumerate(parents)}
    df = spark.createDataFrame(list(parent.items()), "objid long, Parentid long")
    got = {(r["objid"], r["ancestor_id"], r["depth"]) for r in ancestors(df).collect()}
    assert got == _brute_ancestors(parent)


def test_long_chain_takes_logarithmic_rounds(spark, monkeypatch):
    from tenantferry.operators import hierarchy

    rounds = []
    stored = hierarchy.materialize
    monkeypatch.setattr(hierarchy, "materialize", lambda df: rounds.append(1) or stored(df))
    df = spark.createDataFrame([(i, i - 1) for i in range(1, 61)], "objid long, Parentid long")
    got = {(r["objid"], r["ancestor_id"], r["depth"]) for r in ancestors(df).collect()}
    assert got == {(i, j, i - j) for i in range(1, 61) for j in range(1, i)}
    assert len(rounds) <= 8
