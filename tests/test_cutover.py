"""Restoring all plans in one pass against one restore after the other, and taking it back."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from builders import directory, key, plan_tenants, snapshot
from tenantferry.plans import cutover, jobs
from tenantferry.sources import schemas
from tenantferry.sources.live import LiveStore

TENANTS = [f"edb_a0000{i}" for i in range(5)]
LOGINS = ["ann", "Ann ", "bob", "cy", "dan", "eve", "svc", None]
PLANS = [(1, 0), (1, 1), (2, 1), (2, 2), (4, 0), (4, 2), (4, 3), (5, 1), (None, 4)]


def _random_tables(spark, seed, group_names):
    """A directory and staged rows made up at random: few tenants and logins, so plans collide."""
    rng = random.Random(seed)

    def users(n, **more):
        return [
            {"objname": rng.choice(LOGINS), "DBSwitch": rng.choice([*map(key, TENANTS), key(TENANTS[1]).upper(), None]),
             "LoginNum": rng.randint(0, 2)} | {k: v() for k, v in more.items()} for _ in range(n)
        ]

    def links(n, **more):
        return [
            {"UserName": rng.choice(LOGINS), "GroupName": rng.choice("xyz")} | {k: v() for k, v in more.items()}
            for _ in range(n)
        ]

    def plan():
        return rng.choice([1, 2, 4, 5, 9])

    ids = iter(rng.sample(range(200), 120))
    live = directory(
        spark,
        users=users(30, objid=lambda: next(ids)),
        memberships=links(30, objid=lambda: rng.choice([None, 0, 3, next(ids)])),
        groups=[{"objid": next(ids), "Objname": n} for n in group_names],
        records=[{"record_id": i, "Operator": rng.choice(LOGINS)} for i in range(40)],
        flows=[{"flow_id": i, "Starter": rng.choice(LOGINS)} for i in range(20)],
    )
    staged = snapshot(
        spark, users=users(25, PlanID=plan), memberships=links(25, PlanID=plan),
        groups=[{"PlanID": plan(), "Objname": rng.choice(["g1", "G1 ", "g2", "g3", None]), "Objorder": i} for i in range(12)],
    )
    return live, staged


def _bags(tables):
    return {n: Counter(map(tuple, rows.collect())) for n, rows in tables.items()}


@pytest.mark.parametrize(("seed", "group_names"), [(1, ["g2", "other"]), (2, []), (3, ["g9", None])])
def test_one_pass_equals_one_restore_after_the_other(spark, scratch, seed, group_names):
    tables, staged = _random_tables(spark, seed, group_names)
    places = {n: f"{scratch}/in/{n}" for n in tables.tables()}
    for name, rows in tables.tables().items():
        rows.write.parquet(places[name])
    for name, rows in staged.tables().items():
        rows.write.parquet(f"{scratch}/in/{name}")
    staged = type(staged)(**{
        n: spark.read.schema(schemas.SCHEMAS[n]).parquet(f"{scratch}/in/{n}") for n in staged.tables()
    })
    plans = plan_tenants(spark, [(p, TENANTS[t]) for p, t in PLANS])

    slow, states, expected = LiveStore.create(spark, f"{scratch}/slow", places), {}, []
    for plan in (1, 2, 4, 5):
        states[plan] = _bags(slow.directory().tables())
        expected += [(plan, *row) for row in jobs.restore_report(slow, plans, staged, plan)]

    fast = LiveStore.create(spark, f"{scratch}/fast", places)
    changes = cutover.restore_all_plans(fast, plans, staged)
    assert sorted((c.plan_id, c.table, c.before, c.deleted, c.inserted, c.after) for c in changes) == sorted(expected)
    final = _bags(fast.directory().tables())
    assert final == _bags(slow.directory().tables())

    now = final
    for plan in (None, 4, 1) if seed == 1 else (2,):
        reopened = LiveStore(spark, fast.root)
        changed = cutover.undo_from(reopened, plan)
        back = _bags(LiveStore(spark, fast.root).directory().tables())
        assert back == (states[plan] if plan else now)
        for name, rows in changed.items():
            found = {tuple(r)[:-2]: (r.after, r.before) for r in rows.collect()}
            returned = Counter({r: a - b for r, (a, b) in found.items() if a > b})
            removed = Counter({r: b - a for r, (a, b) in found.items() if a < b})
            assert (returned, removed) == (back[name] - now[name], now[name] - back[name])
        now = back


def test_only_a_cutover_can_be_undone(spark, scratch):
    store = LiveStore.create(spark, f"{scratch}/live", {n: f"{scratch}/in/{n}" for n in schemas.LIVE_TABLES})
    with pytest.raises(RuntimeError, match="not written by a cutover"):
        cutover.undo_from(store, 1)
