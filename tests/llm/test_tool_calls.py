"""Test tool call linking, ordering, validation and serialisation. All chats are synthetic."""

import json
import random
from graphlib import TopologicalSorter

import pytest
from pyspark.sql.functions import array_contains, lit, parse_json

from tests.llm.corpus import random_text
from widesift.llm import tool_calls
from widesift.llm.json_schema import find_violations
from widesift.sources.tables import create_local_df

MESSAGE_SCHEMA = (
    f"conv_id long, turn long, role string, text string, tool_calls {tool_calls.CALLS_TYPE}, "
    "tool_call_id string"
)
STOP_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "properties": {"city": {"type": "string", "minLength": 2}},
}
ROUTE_SCHEMA = {
    "type": "object",
    "required": ["stops"],
    "additionalProperties": False,
    "properties": {
        "stops": {"type": "array", "maxItems": 2, "items": STOP_SCHEMA},
        "seats": {"type": ["integer", "null"], "minimum": 1, "maximum": 9},
        "mode": {"enum": ["rail", 2]},
        "fares": {"additionalProperties": {"type": "number"}},
    },
}
ARGUMENT_CASES = {
    '{"stops": [{"city": "Oslo", "more": 1}], "seats": 2.0, "mode": 2}': [],
    '{"stops": [], "seats": null, "fares": {"a": 1.5}}': [],
    '{"seats": 1.5, "x": 1}': [
        "$.stops:required",
        "$.x:additionalProperties",
        "$.seats:type",
    ],
    '{"stops": "[]", "seats": 10, "mode": "2"}': [
        "$.mode:enum",
        "$.seats:maximum",
        "$.stops:type",
    ],
    '{"stops": [], "seats": "0", "fares": {"a": true}}': [
        "$.seats:type",
        "$.fares.a:type",
    ],
    '{"stops": [{}, null, {"city": "x"}]}': [
        "$.stops:maxItems",
        "$.stops[0].city:required",
        "$.stops[1]:type",
        "$.stops[2].city:minLength",
    ],
    "[1]": ["$:type"],
}


def call(call_id, *depends_on, name="any", arguments="{}"):
    return call_id, name, arguments, list(depends_on)


def tool_call_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def tool_result_message(conv_id, turn, call_id):
    return conv_id, turn, "tool", "done", None, call_id


def random_graph(seed):
    rng = random.Random(seed)
    ids = [f"c{n}" for n in range(rng.randint(1, 9))]
    deps = [
        (call_id, rng.sample(ids[:n], min(n, rng.randint(0, 2))))
        for n, call_id in enumerate(ids)
    ]
    return dict(rng.sample(deps, len(deps)))


GRAPHS = {conv_id: random_graph(conv_id) for conv_id in range(100, 130)}
INVALID_CONVERSATIONS = {
    10: ([tool_call_message(10, 0, call("a"))], ["no_result"]),
    11: ([tool_result_message(11, 0, "a")], ["no_call"]),
    12: (
        [
            tool_call_message(12, 1, call("a")),
            tool_result_message(12, 0, "a"),
            tool_result_message(12, 2, "a"),
        ],
        ["before_call", "repeated_result"],
    ),
    13: (
        [
            tool_call_message(13, 0, call("a")),
            tool_call_message(13, 0, call("a")),
            tool_result_message(13, 1, "a"),
        ],
        ["repeated_call"],
    ),
    14: (
        [tool_call_message(14, 0, call("a", "b"), call("b", "a"))],
        ["cycle", "no_result"],
    ),
    15: (
        [tool_call_message(15, 0, call("a", "b")), tool_call_message(15, 1, call("b"))],
        ["no_result", "unknown_dependency"],
    ),
    16: (
        [
            tool_call_message(16, 0, call("a")),
            tool_call_message(16, 1, call("b", "a", None)),
        ],
        ["no_result"],
    ),
    17: (
        [tool_call_message(17, 0, call("a", name="route"))],
        ["$.stops:required", "no_result"],
    ),
    18: (
        [tool_call_message(18, 0, call("a", arguments="{} trailing"))],
        ["invalid_json", "no_result"],
    ),
    19: (
        [
            tool_call_message(19, None, (None,) * 4, None),
            tool_result_message(19, 1, None),
        ],
        ["no_call", "no_result", "unknown_tool"],
    ),
}


@pytest.fixture(scope="module")
def tools(spark):
    rows = [
        ("route", json.dumps(ROUTE_SCHEMA)),
        ("route", None),
        ("any", "not JSON"),
        (None, "{}"),
    ]
    return create_local_df(spark, rows, "name string, parameters string")


@pytest.fixture(scope="module")
def formatted(spark, tools):
    arguments = '{ "stops": [ {"z": 1.50, "city": "K\\u00f6ln"} ],\n "seats": null }'
    rows = [
        (1, 3, "assistant", "Booked.", [], None),
        tool_result_message(1, 9, "r"),
        (
            1,
            1,
            "assistant",
            "Looking.",
            [call("r", name="route", arguments=arguments)],
            None,
        ),
        (1, 0, "user", 'To "Köln"\n', None, None),
        *[(None,) * 6] * 2,
        (2, 0, "user", random_text(1, 60_000), None, None),
        *((3, turn, "user", str(turn), None, None) for turn in range(95)),
        *(row for rows, _ in INVALID_CONVERSATIONS.values() for row in rows),
    ]
    for conv_id, graph in GRAPHS.items():
        rows.append(
            tool_call_message(
                conv_id, 0, *(call(call_id, *deps) for call_id, deps in graph.items())
            )
        )
        rows += [
            tool_result_message(conv_id, 1 + hash(call_id) % 5, call_id)
            for call_id in graph
        ]
    random.Random(0).shuffle(rows)
    conflicting_columns = dict.fromkeys(
        ["name", "link", "place", "json", "faults", "calls"], lit("extra")
    )
    messages_df = create_local_df(spark, rows, MESSAGE_SCHEMA).withColumns(
        conflicting_columns
    )
    parts = tool_calls.format_chats(messages_df, tools, part_entries=40).collect()
    return {(row.conv_id, row.part): row for row in parts}


def test_conversation_serialises_to_canonical_json(formatted):
    arguments = {"stops": [{"z": 1.5, "city": "Köln"}], "seats": None}
    expected = [
        {"role": "user", "content": 'To "Köln"\n'},
        {"role": "assistant", "content": "Looking."},
        {
            "role": "assistant",
            "tool_call": {"name": "route", "id": "r", "arguments": arguments},
        },
        {"role": "tool", "tool_call_id": "r", "name": "route", "content": "done"},
        {"role": "assistant", "content": "Booked."},
    ]
    canonical_json = json.dumps(
        expected, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    assert formatted[1, 0][2:] == (5, 1, [], canonical_json)


def test_calls_are_ordered_by_topological_level_and_precede_their_results(formatted):
    for conv_id, graph in GRAPHS.items():
        sorter, expected = TopologicalSorter(graph), []
        sorter.prepare()
        while ready_ids := sorted(sorter.get_ready(), key=list(graph).index):
            expected += [
                (role, call_id)
                for role in ("assistant", "tool")
                for call_id in ready_ids
            ]
            sorter.done(*ready_ids)
        entries = json.loads(formatted[conv_id, 0].json)
        actual = [
            (e["role"], e.get("tool_call_id") or e["tool_call"]["id"]) for e in entries
        ]
        assert actual == expected
        assert formatted[conv_id, 0].faults == []


def test_detects_cycle_with_thousands_of_dependent_calls(spark, tools):
    dependent_calls = [call(f"c{n}", "loop") for n in range(2_000)]
    message = tool_call_message(
        1, 0, *dependent_calls, call("loop", "loop"), call("free")
    )
    entries_df = tool_calls.link_tool_calls(
        create_local_df(spark, [message], MESSAGE_SCHEMA), tools
    )
    cycle_flags = (
        entries_df.orderBy("place").select(array_contains("faults", "cycle")).collect()
    )
    assert [has_cycle for (has_cycle,) in cycle_flags] == [False] + [True] * 2_001


def test_invalid_conversations_report_expected_faults(formatted):
    actual = {
        conv_id: formatted[conv_id, 0].faults for conv_id in INVALID_CONVERSATIONS
    }
    assert actual == {
        conv_id: faults for conv_id, (_, faults) in INVALID_CONVERSATIONS.items()
    }
    assert (
        json.loads(formatted[18, 0].json)[0]["tool_call"]["arguments"] == "{} trailing"
    )


def test_preserves_null_rows_long_texts_and_long_conversations(formatted):
    assert (
        json.loads(formatted[None, 0].json) == [{"content": "", "role": "unknown"}] * 2
    )
    assert json.loads(formatted[2, 0].json)[0]["content"] == random_text(1, 60_000)
    parts = [
        [int(entry["content"]) for entry in json.loads(formatted[3, n].json)]
        for n in range(3)
    ]
    assert parts == [list(range(40)), list(range(40, 80)), list(range(80, 95))]


def test_linking_then_serialising_matches_format_chats(spark, tools):
    rows = [tool_call_message(1, 2 * n, call(f"c{n}", f"c{n - 1}")) for n in range(6)]
    rows += [
        tool_result_message(1, 2 * n + 1, f"c{n}") for n in range(6)
    ] + INVALID_CONVERSATIONS[15][0]
    messages_df = create_local_df(spark, rows, MESSAGE_SCHEMA)
    parts = sorted(
        tool_calls.format_chats(messages_df, tools, part_entries=5).collect()
    )
    entries_df = tool_calls.link_tool_calls(messages_df, tools)
    assert parts == sorted(tool_calls.serialise_conversations(entries_df, 5).collect())
    part_summaries = [
        (part.n_entries, part.faults) for part in parts if part.conv_id == 1
    ]
    assert part_summaries == [(5, ["unknown_dependency"]), (5, []), (2, [])]


def test_schema_validation_checks_nested_fields(spark):
    df = create_local_df(spark, [(text,) for text in ARGUMENT_CASES], "text string")
    violations = find_violations(
        parse_json("text"), parse_json(lit(json.dumps(ROUTE_SCHEMA)))
    )
    assert dict(df.select("text", violations).collect()) == ARGUMENT_CASES


def test_empty_table_returns_no_rows_and_plan_has_no_python_udfs(spark, tools):
    result_df = tool_calls.format_chats(
        create_local_df(spark, [], MESSAGE_SCHEMA), tools
    )
    assert result_df.collect() == []
    assert "Python" not in result_df._jdf.queryExecution().analyzed().toString()
