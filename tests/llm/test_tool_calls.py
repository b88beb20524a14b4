"""Tool calls whose identifiers repeat or are missing.  The messages are made up for the test."""

from __future__ import annotations

import json

from graphloom.llm import tool_calls


def test_no_call_or_result_is_lost(spark):
    def call(name: str | None, x: str) -> str:
        return json.dumps({"tool_calls": [{"id": name, "name": "add", "arguments": {"x": x}}]})

    def result(name: str | None, content: str) -> str:
        return json.dumps({"tool_call_id": name, "content": content})

    rows = [(1, 0, "assistant", call("c", "one")), (1, 1, "tool", result("c", "1")), (1, 2, "assistant", call("c", "after ${c}")), (1, 3, "tool", result("c", "2")),
            (1, 4, "tool", result("c", "3")), (1, 5, "assistant", call(None, "four")), (1, 6, "tool", result(None, "4")), (1, 7, "tool", "plain"),
            (2, 0, "tool", result("c", "5")), (2, 1, "assistant", call("c", "six")), (3, 0, "assistant", call("c", "same")), (3, 0, "assistant", call("c", "same"))]
    takes = tool_calls.tool_parameters(spark, {"add": {"x": ("string", True)}})
    linked = tool_calls.link(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), takes).collect()
    got = sorted(((r.conv_id, r.turn, r.result_turn, r.depth, json.loads(r.json)["result"], r.errors) for r in linked), key=str)
    assert got == sorted([
        (1, 0, 1, 0, "1", []), (1, 2, 3, 1, "2", ["repeated identifier"]), (1, None, 4, None, "3", ["repeated result"]),
        (1, 5, None, 0, None, ["no identifier", "no result"]), (1, None, 6, None, "4", ["no identifier", "no call"]),
        (1, None, 7, None, "plain", ["no identifier", "no call"]), (2, 1, 0, 0, "5", ["answered before the call"]),
        (3, 0, None, 0, None, ["no result"]), (3, 0, None, 0, None, ["repeated identifier", "no result"])], key=str)
