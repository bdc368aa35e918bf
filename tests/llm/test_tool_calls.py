"""Linking, order, validation and JSON of tool calls.  All calls are made up for the tests."""

import json
import random

from tenantferry.llm.tool_calls import levels, link_tool_calls

SCHEMAS = {"search": {"query": ("string", True), "limit": ("integer", False)}, "sum": {"values": ("array", True)}}
CALLS = "conv_id long, call_id string, turn long, tool string, arguments string, uses array<string>, json string"
RESULTS = "conv_id long, call_id string, turn long, content string, level int"


def test_calls_are_linked_checked_and_ordered(spark):
    calls = [
        (1, "a", 0, "search", '{"query": "x", "limit": 3}', [], "x"),
        (1, "a", 0, "search", '{"query": "x", "limit": 3}', [], "x"),
        (1, "b", 2, "sum", '{ "values": [2, 1], "z": {"d": 1, "c": null} }', ["a", "a", None], "x"),
        (1, "c", 4, "search", '{"limit": "3"}', ["b", "a"], "x"),
        (1, "d", 6, "search", "no json", ["gone"], "x"),
        (1, "e", 8, None, None, ["f"], "x"),
        (1, "f", None, "sum", '{"values": []}', ["e"], None),
        (2, "a", 1, "other", "[1]", None, "x"),
        (None, "a", 1, "other", "{}", [], "x"),
        (3, None, 1, "other", "{}", [], "x"),
    ]
    results = [(1, "a", 3, "late", 0), (1, "a", 1, "early", 0), (1, "b", 3, 'say "é"', 0), (9, "a", 1, "lost", 0)]
    found = link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), SCHEMAS)
    rows = {(r.conv_id, r.call_id): r for r in found.collect()}
    assert {k: (r.level, r.errors) for k, r in rows.items()} == {
        (1, "a"): (0, []),
        (1, "b"): (1, []),
        (1, "c"): (2, ["limit is no integer", "query is missing", "no result"]),
        (1, "d"): (0, ["arguments are no JSON object", "uses unknown call gone", "no result"]),
        (1, "e"): (None, ["arguments are no JSON object", "unknown tool null", "waits for itself", "no result"]),
        (1, "f"): (None, ["waits for itself", "no result"]),
        (2, "a"): (0, ["arguments are no JSON object", "unknown tool other", "no result"]),
    }
    assert rows[1, "b"].json == (
        '{"arguments":{"values":[2,1],"z":{"c":null,"d":1}},"id":"b","result":"say \\"é\\"","tool":"sum"}'
    )
    assert json.loads(rows[1, "a"].json)["result"] == "early"
    empty = link_tool_calls(found.sparkSession.createDataFrame([], CALLS), found.sparkSession.createDataFrame([], RESULTS), SCHEMAS)
    assert empty.count() == 0


def test_levels_equal_longest_paths(spark):
    rng = random.Random(2)
    uses = {i: rng.sample(range(i), min(i, rng.randint(0, 3))) for i in range(60)}
    expected = {}
    for i, below in uses.items():
        expected[i] = 1 + max(expected[b] for b in below) if below else 0
    links = spark.createDataFrame([(1, str(i), str(b)) for i, bs in uses.items() for b in bs], "conv_id long, call_id string, uses string")
    found = {int(r.call_id): r.level for r in levels(links).collect()}
    assert found == {i: n for i, n in expected.items() if n}
