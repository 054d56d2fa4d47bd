"""Linking, order, validation and JSON of tool calls. The chat turns are made up for the tests."""

from __future__ import annotations

import json

from bedcast.llm.tool_messages import link_tool_messages

MESSAGES = (
    "conv_id long, turn long, role string, text string, tool_calls array<struct<id string, name string, arguments string>>, "
    "tool_call_id string, status string")
TOOLS = "name string, parameters array<struct<name string, type string, required boolean>>"


def test_links(spark):
    weather = ("weather", [("city", "string", True), ("days", "integer", False)])
    rows = [
        (1, 0, "user", "Rain?", None, None, "x"),
        (1, 1, "assistant", None, [("a", "weather", '{"days": 2, "city":"Oslo"}'), ("b", "weather", '{"days":"two","town":1}')], None, "x"),
        (1, 2, "tool", "dry", None, "b", "x"),
        (1, 3, "tool", "wet", None, "a", "x"),
        (1, 4, "assistant", "Yes.", [("c", "weather", '{"city":"Rome"}'), ("a", "weather", '{"city":"Rome"}'), ("d", "fly", "{}"), (None, "weather", "[")], None, "x"),
        (1, 5, "tool", "lost", None, "zz", "x"),
        (2, 0, "tool", None, None, None, "x"),
        (None, None, None, "", [], None, "x"),
    ]
    found = link_tool_messages(spark.createDataFrame(rows, MESSAGES), spark.createDataFrame([weather], TOOLS))
    ordered = found.where("conv_id = 1").orderBy("conv_id", "turn", "step", "call", "result_turn").collect()
    assert [(r["turn"], r["role"], r["call_id"], r["status"]) for r in ordered] == [
        (0, "user", None, "ok"), (1, "assistant", None, "ok"), (1, "call", "a", "ok"), (1, "tool", "a", "ok"),
        (1, "call", "b", "invalid"), (1, "tool", "b", "ok"), (4, "assistant", None, "ok"), (4, "call", "c", "unanswered"),
        (4, "call", "a", "invalid"), (4, "call", "d", "invalid"), (4, "call", None, "invalid"), (5, "tool", "zz", "orphan")]
    assert ordered[2]["json"] == '{"arguments":{"city":"Oslo","days":2},"id":"a","name":"weather"}'
    assert ordered[4]["errors"] == ["missing city", "unknown town", "wrong type days"]
    assert [r["errors"] for r in ordered[8:11]] == [["identifier used before"], ["unknown tool"], ["arguments are no JSON object", "no identifier"]]
    assert all(json.dumps(json.loads(r["json"]), sort_keys=True, separators=(",", ":")) == r["json"] for r in ordered)
    assert found.count() == 14


def test_empty(spark):
    assert link_tool_messages(spark.createDataFrame([], MESSAGES), spark.createDataFrame([], TOOLS)).count() == 0


def test_equal_numbers_are_written_alike(spark):
    groups = {
        "1": ["1", "1.0", "1e0", "10e-1"], "100": ["100", "1e2", "100.00"], "12345678901234567890": ["12345678901234567890"],
        "10000000": ["1e7", "10000000"], "100000000000000000000": ["1e20", "100000000000000000000"], "0": ["0", "0.0", "-0.0", "0e5"],
        "0.5": ["0.5", "5e-1", "0.50"], "0.00001": ["1e-5", "0.00001"], "-123456789.25": ["-123456789.25", "-1.2345678925e8"]}
    texts = [(expected, text) for expected, same in groups.items() for text in same]
    calls = [(i, 0, "assistant", None, [("a", "f", f'{{"n": [{text}, "1.0, 2e3 \\" 4.0"]}}'), ("b", "f", f'{{"whole":{text}}}')], None, "x")
             for i, (_, text) in enumerate(texts)]
    tools = spark.createDataFrame([("f", [("n", "array", False), ("whole", "integer", False)])], TOOLS)
    found = link_tool_messages(spark.createDataFrame(calls, MESSAGES), tools).where("role = 'call'").collect()
    assert len(found) == 2 * len(texts)
    for r in found:
        expected = texts[r["conv_id"]][0]
        if r["call_id"] == "a":
            assert r["json"] == f'{{"arguments":{{"n":[{expected},"1.0, 2e3 \\" 4.0"]}},"id":"a","name":"f"}}'
        else:
            assert r["errors"] == (["wrong type whole"] if "." in expected else [])


def test_long_argument(spark):
    text = 'line "1.0"\n' * 300_000
    call = (1, 0, "assistant", None, [("a", "f", json.dumps({"q": text}))], None, "x")
    tools = spark.createDataFrame([("f", [("q", "string", True)])], TOOLS)
    row = link_tool_messages(spark.createDataFrame([call], MESSAGES), tools).where("role = 'call'").first()
    assert json.loads(row["json"])["arguments"]["q"] == text and row["errors"] == []
