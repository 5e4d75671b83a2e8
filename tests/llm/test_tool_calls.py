"""Test tool call linking, ordering and validation. All turns and tools are synthetic."""

import json
import random
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F

from chatterlake.llm import json_values
from chatterlake.llm.canonical_json import canonical, parse
from chatterlake.llm.tool_calls import TOOL_CALLS_TYPE, format_conversations
from tests.support import make_df

TOOLS = {
    "get": {"properties": {"n": {"type": "integer"}}, "additionalProperties": False}
}
SCHEMA = f"conv_id int, turn int, role string, text string, tool_calls {TOOL_CALLS_TYPE}, tool_call_id string"


def call(call_id, *depends_on, name="get", arguments="{}"):
    return call_id, name, arguments, list(depends_on)


def tool_call_turn(conv_id, turn, *calls):
    return conv_id, turn, "assistant", "wait", list(calls), None


def answers(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def message_turn(conv_id, turn, text, role="user"):
    return conv_id, turn, role, text, None, None


def formatted(spark, rows, **options):
    turns_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"name": F.lit(1), "part": F.lit(2)}
    )
    result = format_conversations(turns_df, TOOLS, **options).collect()
    return {(row.conv_id, row.part): row for row in result}


def outline(row):
    """Summarize each message as its tool call IDs, the call ID it responds to, or its content."""
    return [
        (
            [tool_call["id"] for tool_call in message["tool_calls"]]
            if "tool_calls" in message
            else message.get("tool_call_id", message["content"])
        )
        for message in json.loads(row.json)["messages"]
    ]


def test_shuffled_logs_match_reference_topological_order(spark):
    rng, rows, expected = random.Random(6), [], {}
    for conv_id in range(60):
        expected_outline = expected[conv_id, 0] = []
        for turn in range(0, rng.choice([2, 4, 6]), 2):
            ids = [f"{turn}-{n}" for n in range(rng.randint(1, 7))]
            deps = {
                call_id: rng.sample(ids[:n], rng.randint(0, n))
                for n, call_id in enumerate(ids)
            }
            rng.shuffle(ids)
            calls = [call(call_id, *deps[call_id]) for call_id in ids]
            rows += [
                message_turn(conv_id, turn, "go"),
                tool_call_turn(conv_id, turn + 1, *calls),
            ]
            rows += [answers(conv_id, rng.randrange(9), call_id) for call_id in ids]
            expected_outline.append("go")
            while ready := [
                call_id for call_id in ids if not set(deps[call_id]) & set(ids)
            ]:
                expected_outline += [ready, *ready]
                ids = [call_id for call_id in ids if call_id not in ready]
    rng.shuffle(rows)
    actual = formatted(spark, rows)
    assert {key: outline(row) for key, row in actual.items()} == expected
    assert all(row.is_valid for row in actual.values())


def test_orders_calls_after_dependencies_and_results_after_calls(spark):
    rows = [
        message_turn(1, 0, "hi"),
        tool_call_turn(
            1, 1, call("d", "b", "c"), call("c", "a"), call("b", "a"), call("a")
        ),
        message_turn(1, 3, "bye"),
        *[answers(1, turn, call_id) for turn, call_id in zip((2, 4, 5, 0), "dcba")],
        tool_call_turn(2, 0, call("a", arguments=' { "n" : 1.0e1 } ')),
        answers(2, 1, "a", 'é\n"'),
    ]
    actual = formatted(spark, rows)
    assert outline(actual[1, 0]) == [
        "hi",
        ["a"],
        "a",
        ["c", "b"],
        "c",
        "b",
        ["d"],
        "d",
        "bye",
    ]
    assert (
        actual[1, 0].n_messages,
        actual[1, 0].n_tool_calls,
        actual[1, 0].is_valid,
    ) == (9, 4, True)
    assert actual[2, 0].json == (
        '{"messages":[{"content":"wait","role":"assistant","tool_calls":'
        '[{"arguments":{"n":10},"id":"a","name":"get"}]},'
        '{"content":"é\\n\\"","name":"get","role":"tool","tool_call_id":"a"}]}'
    )


def test_reports_every_issue_without_dropping_messages(spark):
    cases = [
        ([call("a", name="other")], "a", ["unknown_tool a"]),
        ([call("a", arguments='{"n":')], "a", ["malformed_arguments a"]),
        ([call("a", arguments='{"n":"\\ud800"}')], "a", ["malformed_arguments a"]),
        ([call("a", arguments="[" * 100_000)], "a", ["malformed_arguments a"]),
        ([call("a", arguments='{"n":true}')], "a", ["invalid_arguments a $.n type"]),
        (
            [call("a", "b"), call("b", "a")],
            "ab",
            ["dependency_cycle a", "dependency_cycle b"],
        ),
        (
            [call("a", "y", "z", "q")],
            "a",
            ["unknown_dependency q", "unknown_dependency z"],
        ),
        ([call("a"), call("a")], "a", ["duplicate_call a"]),
        ([call("a")], "", ["missing_result a"]),
        ([call("a")], "aa", ["duplicate_result a"]),
        ([call("a")], "ab", ["orphan_result b"]),
        ([None, (None,) * 4], "", ["duplicate_call", "missing_result", "unknown_tool"]),
    ]
    rows = []
    for n, (calls, result_ids, _) in enumerate(cases):
        rows += [
            tool_call_turn(n, 0, call("y")),
            tool_call_turn(n, 1, *calls),
            tool_call_turn(n, 3, call("z")),
        ]
        rows += [answers(n, 2, call_id) for call_id in f"{result_ids}yz"]
    actual = formatted(spark, rows)
    for n, (_, result_ids, issues) in enumerate(cases):
        row = actual[n, 0]
        assert (row.issues, row.is_valid, row.n_messages) == (
            issues,
            False,
            5 + len(result_ids),
        )


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "word " * 1_000_000
    rows = [
        message_turn(None, 1, "b"),
        *[message_turn(None, 1, "a")] * 2,
        message_turn(None, None, None, None),
    ]
    actual = formatted(
        spark,
        [
            *rows,
            message_turn(2, 0, long_text),
            message_turn(2, 1, ""),
            tool_call_turn(2, 2),
        ],
    )
    assert outline(actual[None, 0]) == [None, "a", "a", "b"]
    assert outline(actual[2, 0]) == [long_text, "", "wait"]


def test_splits_long_conversation_into_parts(spark):
    rows = [message_turn(None, turn, str(turn)) for turn in range(25)] + [
        message_turn(2, 0, "short")
    ]
    actual = formatted(spark, rows, max_messages=10)
    assert set(actual) == {(None, 0), (None, 1), (None, 2), (2, 0)}
    assert [text for part in range(3) for text in outline(actual[None, part])] == [
        str(turn) for turn in range(25)
    ]


def test_keeps_call_and_result_in_same_part(spark):
    nested_json = "[" * 5000 + "6.022e23" + "]" * 5000
    rows, expected = [], []
    for turn, n_calls in enumerate([1, 2, 1, 12, 1, 3, 1]):
        ids = [f"{turn}-{n}" for n in range(n_calls)]
        calls = [call(call_id, arguments=nested_json) for call_id in ids]
        rows += [
            message_turn(1, 2 * turn, "hi"),
            tool_call_turn(1, 2 * turn + 1, *calls),
        ]
        rows += [answers(1, 99, call_id) for call_id in ids]
        expected += ["hi", ids, *ids]
    actual = formatted(spark, rows, max_messages=4)
    parts = [actual[1, part] for part in range(len(actual))]
    assert len(parts) > 4 and {(row.n_parts, row.is_valid) for row in parts} == {
        (len(parts), True)
    }
    canonical_json = nested_json.replace("6.022e23", "6022" + "0" * 20)
    outlines = [
        outline(Row(json=row.json.replace(canonical_json, "0"))) for row in parts
    ]
    assert sum(outlines, []) == expected
    for steps in outlines:
        assert all(
            call_id in steps
            for step in steps
            if isinstance(step, list)
            for call_id in step
        )


@pytest.mark.parametrize(
    ("text", "written"),
    [
        ("9007199254740993.0", "9007199254740993"),
        ("1e-400", "1e-400"),
        ("-12.50E998", "-1.25e+999"),
        ("0.000001230", "0.00000123"),
        ("-0.0", "0"),
        ("1" * 5000 + ".5", "1" * 5000 + ".5"),
    ],
    ids=lambda text: text[:20],
)
def test_serializes_numbers_without_precision_loss(text, written):
    assert canonical(parse(text)) == written and Decimal(written) == Decimal(text)


@given(
    st.recursive(
        st.none() | st.booleans() | st.integers(-(10**20), 10**20) | st.text(),
        lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    ),
    st.integers(0, 40),
)
def test_json_parsing_and_serialization_match_stdlib(value, truncate_at):
    text = json.dumps(value, indent=1)
    options = {"separators": ",:", "ensure_ascii": False}
    assert canonical(parse(text)) == json.dumps(value, sort_keys=True, **options)
    if isinstance(value, list | dict | str) and truncate_at < len(text):
        with pytest.raises(ValueError):
            parse(text[:truncate_at])


def test_empty_table_without_tool_columns(spark):
    turns_df = make_df(
        spark, [], conv_id="bigint", turn="bigint", role="string", text="string"
    )
    assert format_conversations(turns_df, {}).count() == 0


@pytest.mark.parametrize(
    ("text", "schema", "expected"),
    [
        (
            "2.0",
            {"type": "integer", "minimum": 2, "exclusiveMaximum": 2},
            ["$ exclusiveMaximum"],
        ),
        ("true", {"enum": [1, "true"]}, ["$ enum"]),
        ("1", {"const": 1.0, "type": ["null", "number"], "maxLength": 0}, []),
        ('"ab"', {"pattern": "^b", "minLength": 3}, ["$ minLength", "$ pattern"]),
        (
            "[1, null]",
            {"items": {"type": "number"}, "maxItems": 1},
            ["$ maxItems", "$[1] type"],
        ),
        ('{"a": 1}', {"required": ["b"]}, ["$ required"]),
        ('{"a": 1}', {"properties": {"a": False}}, ["$.a not allowed"]),
        ("1.5", {"anyOf": [{"type": "integer"}, {"minimum": 2}]}, ["$ anyOf"]),
    ],
)
def test_schema_keywords(text, schema, expected):
    assert list(json_values.iter_violations(parse(text), schema)) == expected


@pytest.mark.parametrize(
    "text", ['{"a": 1, "a": 2}', "NaN", "-Infinity", "{} x", "[1,]", "01"]
)
def test_rejects_ambiguous_or_malformed_json(text):
    with pytest.raises(ValueError):
        parse(text)


def test_rejects_unsupported_schema():
    with pytest.raises(ValueError, match="oneOf"):
        json_values.require_supported_schema({"properties": {"a": {"oneOf": []}}})
