"""Format tool-use conversations: link, order, validate and serialise tool calls and results.

Logs record tool calls in listed order and results in arrival order. Training data needs causal
order: each call after the results it depends on, and each result directly after its call.

All rows are converted to *events* that sort into that order. An event is either a message or
just a list of issues. Its sort key is the originating ``turn``, the ``wave`` of parallel calls
within that turn, and a ``slot``: 0 for the calling message, and 1 onwards for the results.
"""

from collections.abc import Iterator, Mapping
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from chatterlake.llm import json_values
from chatterlake.llm.canonical_json import RawJson, canonical, parse
from chatterlake.llm.frames import null_safe_key, store
from chatterlake.operators.keyed import union_all
from chatterlake.operators.lookup import lookup
from chatterlake.operators.ranking import rank_all, running_total

TOOL_CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"

_EVENT_SCHEMA = {
    "turn": "bigint",
    "wave": "int",
    "slot": "int",
    "role": "string",
    "content": "string",
    "tool_calls": "string",
    "tool_call_id": "string",
    "name": "string",
    "issues": "array<string>",
}
_WAVES_TYPE = pa.list_(
    pa.struct(
        {
            "tool_calls": pa.string(),
            "issues": pa.list_(pa.string()),
            "calls": pa.list_(
                pa.struct(
                    {
                        "id": pa.string(),
                        "name": pa.string(),
                        "needs": pa.list_(pa.string()),
                    }
                )
            ),
        }
    )
)
_CALL_JOIN_KEY = ["conversation", "tool_call_id"]

Tools = Mapping[str, json_values.Schema]


def format_conversations(
    turns: DataFrame, tools: Tools, *, max_messages: int = 1024
) -> DataFrame:
    """Format each conversation as canonical JSON, with tool calls linked, ordered and validated.

    ``turns`` requires ``conv_id``, ``turn``, ``role`` and ``text``. Optional columns are
    ``tool_calls``, of type :data:`TOOL_CALLS_TYPE` with JSON arguments, and ``tool_call_id``,
    which marks a row as the result of that call. Other columns are ignored. ``tools`` maps each
    tool name to the JSON Schema of its arguments.

    Returns ``conv_id``, ``part``, ``n_parts``, ``n_messages``, ``n_tool_calls``, ``json``,
    ``issues`` and ``is_valid``. Each conversation produces one row with part 0, unless it exceeds
    ``max_messages`` events. It is then split into parts of roughly that size, without separating
    a call from its results. Numbers in arguments are preserved exactly at any nesting depth.

    No message is dropped. Each issue includes the relevant call id. The issue types are
    ``unknown_tool``, ``malformed_arguments``, ``invalid_arguments``, ``dependency_cycle``,
    ``unknown_dependency`` (not found in the same or an earlier turn), ``duplicate_call`` (results
    link to the first call), ``missing_result``, ``duplicate_result`` and ``orphan_result`` (the
    result stays at its own turn).

    A null role or text becomes JSON null. Rows with a null ``conv_id`` form one conversation, and
    null turns sort first. Ties are broken by role and text, and duplicate rows are kept. Text is
    never truncated, and empty input returns no rows.
    """
    for schema in tools.values():
        json_values.require_supported_schema(schema)
    messages = turns.select(
        null_safe_key(F.col("conv_id")).alias("conversation"),
        F.col("turn").cast("bigint"),
        "role",
        F.col("text").alias("content"),
        _column_or_default(turns, "tool_calls", TOOL_CALLS_TYPE),
        _column_or_default(turns, "tool_call_id", "string"),
    )
    has_calls = F.coalesce(F.array_size("tool_calls") > 0, F.lit(False))

    @F.arrow_udf(from_arrow_type(_WAVES_TYPE))
    def plan_calls(batch: pa.Array) -> pa.Array:
        return pa.array(
            [list(_plan_waves(calls.as_py(), tools)) for calls in batch], _WAVES_TYPE
        )

    planned = messages.where(has_calls).withColumn(
        "tool_calls", plan_calls("tool_calls")
    )
    waves = planned.select(
        "*", F.posexplode_outer("tool_calls").alias("wave", "planned")
    )
    content = F.when(F.col("wave") == 0, F.col("content")).alias("content")
    waves, _ = store(
        waves.select("conversation", "turn", "wave", "role", content, "planned.*"),
        "tool-calls",
    )
    non_calls = messages.where(~has_calls).drop("tool_calls")
    linked, _ = store(
        _join_results_to_calls(waves, non_calls.where("tool_call_id IS NOT NULL")),
        "tool-results",
    )
    events = union_all(
        [_to_events(non_calls.where("tool_call_id IS NULL")), _to_events(waves), linked]
    )
    return _serialise_conversations(_assign_parts(events, max_messages))


def _column_or_default(
    df: DataFrame, name: str, dtype: str, default: Any = None
) -> Column:
    return (
        (F.col(name) if name in df.columns else F.lit(default)).cast(dtype).alias(name)
    )


def _to_events(df: DataFrame, is_message: bool = True) -> DataFrame:
    defaults = {"wave": 0, "slot": 0, "issues": []}
    fields = [
        _column_or_default(df, name, dtype, defaults.get(name))
        for name, dtype in _EVENT_SCHEMA.items()
    ]
    n_calls = F.size("calls") if "calls" in df.columns else F.lit(0)
    event = F.struct(
        *fields, F.lit(is_message).alias("is_message"), n_calls.alias("n_calls")
    )
    return df.select("conversation", event.alias("event"))


def _collect_issues(**conditions: Column) -> Column:
    """Build an array of the issue types whose condition is true, each followed by the call id."""
    issues = [
        F.when(condition, F.concat_ws(" ", F.lit(issue_type), "tool_call_id"))
        for issue_type, condition in conditions.items()
    ]
    return F.array_compact(F.array(*issues)).alias("issues")


def _join_results_to_calls(waves: DataFrame, results: DataFrame) -> DataFrame:
    """Return result events positioned at their calls, plus the issues that need a join to detect.

    The build side of each hash join has one row per id, so duplicate ids cannot inflate it.
    """
    calls = waves.select(
        "conversation", "turn", "wave", F.posexplode("calls")
    ).selectExpr(
        "conversation",
        "col.id AS tool_call_id",
        "turn",
        "wave",
        "pos + 1 AS slot",
        "col.*",
    )
    first_calls = calls.groupBy(*_CALL_JOIN_KEY).agg(
        F.min(F.struct("turn", "wave", "slot", "name")).alias("call"),
        F.count("*").alias("n_made"),
    )
    first_calls = store(first_calls, "call-ids")[0]
    build_side = first_calls.hint("shuffle_hash")

    is_orphan = F.isnull("call")
    linked_results = results.join(build_side, _CALL_JOIN_KEY, "left").select(
        *_CALL_JOIN_KEY,
        F.when(is_orphan, F.col("turn")).otherwise(F.col("call.turn")).alias("turn"),
        F.coalesce("call.wave", F.lit(0)).alias("wave"),
        F.coalesce("call.slot", F.lit(0)).alias("slot"),
        "call.name",
        "role",
        "content",
        _collect_issues(orphan_result=is_orphan),
    )
    result_counts = results.groupBy(*_CALL_JOIN_KEY).agg(
        F.count("*").alias("n_results")
    )
    count_checks = first_calls.join(
        result_counts.hint("shuffle_hash"), _CALL_JOIN_KEY, "left"
    ).select(
        "conversation",
        "call.turn",
        "call.wave",
        _collect_issues(
            duplicate_call=F.col("n_made") > 1,
            missing_result=F.isnull("n_results"),
            duplicate_result=F.col("n_results") > 1,
        ),
    )
    deps = calls.select(
        "conversation", "turn", "wave", F.explode("needs").alias("tool_call_id")
    )
    is_earlier = F.coalesce(F.col("call.turn") < F.col("turn"), F.lit(False))
    dependency_checks = deps.join(build_side, _CALL_JOIN_KEY, "left").select(
        "conversation", "turn", "wave", _collect_issues(unknown_dependency=~is_earlier)
    )
    failed_checks = count_checks.union(dependency_checks).where(F.size("issues") > 0)
    return _to_events(linked_results).union(_to_events(failed_checks, is_message=False))


def _assign_parts(events: DataFrame, max_messages: int) -> DataFrame:
    """Add ``part`` and ``n_parts`` to each event. Only oversized conversations are ranked."""
    event_counts = (
        events.groupBy("conversation").count().where(F.col("count") > max_messages)
    )
    oversized, metrics = store(event_counts, "long-conversations")
    single_part = {"part": F.lit(0), "n_parts": F.lit(1)}
    if not metrics.rows:
        return events.withColumns(single_part)
    flagged = lookup(events, oversized, ["conversation"], "left", spread_by="event")
    unsplit = (
        flagged.where(F.isnull("count"))
        .select(*events.columns)
        .withColumns(single_part)
    )
    ranked = rank_all(flagged.where(F.isnotnull("count")), ["conversation"], ["event"])
    return unsplit.union(
        _split_between_exchanges(ranked, max_messages).select(*unsplit.columns)
    )


def _split_between_exchanges(ranked: DataFrame, max_messages: int) -> DataFrame:
    """Assign part numbers, keeping each wave's results in the part where the wave starts."""
    exchange_key = ["conversation", "exchange"]
    rank = F.col("rank_position")
    ranked = ranked.withColumn("exchange", F.struct("event.turn", "event.wave"))
    calls = ranked.where("event.n_calls > 0")
    start_ranks = calls.groupBy(*exchange_key).agg(F.min(rank).alias("opening"))
    bucket = F.floor((F.least(rank, "opening") - 1) / max_messages)
    joined = lookup(ranked, start_ranks, exchange_key, "left", spread_by=rank)
    bucketed, _ = store(
        joined.select("conversation", "event", bucket.alias("stretch")), "stretches"
    )
    buckets = bucketed.select("conversation", "stretch").distinct()
    part_numbers = running_total(
        buckets, ["conversation"], "stretch", F.lit(1)
    ).selectExpr(
        *buckets.columns,
        "int(running_total - 1) AS part",
        "int(group_total) AS n_parts",
    )
    return bucketed.join(part_numbers, buckets.columns)


def _serialise_conversations(events: DataFrame) -> DataFrame:
    sorted_events = F.sort_array(F.collect_list("event")).alias("events")
    parts = events.groupBy("conversation", "part", "n_parts").agg(sorted_events)
    parts = parts.withColumn(
        "messages", F.filter("events", lambda event: event["is_message"])
    )
    issues = F.sort_array(F.array_distinct(F.flatten("events.issues")))
    return parts.select(
        F.col("conversation.value").alias("conv_id"),
        "part",
        "n_parts",
        F.size("messages").alias("n_messages"),
        F.aggregate("messages.n_calls", F.lit(0), lambda acc, x: acc + x).alias(
            "n_tool_calls"
        ),
        F.arrow_udf(_to_canonical_json, "string")("messages").alias("json"),
        issues.alias("issues"),
        (F.size(issues) == 0).alias("is_valid"),
    )


def _to_canonical_json(conversations: pa.Array) -> pa.Array:
    def to_message(event: dict[str, Any]) -> dict[str, Any]:
        tool_fields = {
            key: event[key]
            for key in ("tool_call_id", "name")
            if event[key] is not None
        }
        if event["tool_calls"]:
            tool_fields["tool_calls"] = RawJson(event["tool_calls"])
        return {"role": event["role"], "content": event["content"], **tool_fields}

    documents = (
        {"messages": list(map(to_message, events.as_py()))} for events in conversations
    )
    return pa.array(map(canonical, documents), pa.string())


def _plan_waves(
    raw_calls: list[dict | None] | None, tools: Tools
) -> Iterator[dict[str, Any]]:
    """Topologically sort one turn's calls into waves of calls that can run in parallel.

    Calls in or downstream of a cycle form a final wave. Input order is preserved within a wave.
    """
    null_call = dict.fromkeys(["id", "name", "arguments", "depends_on"])
    calls = [call or null_call for call in raw_calls or ()]
    index_by_id = {call["id"]: i for i, call in reversed(list(enumerate(calls)))}
    deps = [call["depends_on"] or [] for call in calls]
    graph = {
        i: [index_by_id[dep] for dep in ids if dep in index_by_id]
        for i, ids in enumerate(deps)
    }
    sorter, waves = TopologicalSorter(graph), []
    with suppress(CycleError):
        sorter.prepare()
    while ready := sorted(sorter.get_ready()):
        waves.append(ready)
        sorter.done(*ready)
    blocked = set(graph).difference(*waves)

    for wave in filter(None, [*waves, sorted(blocked)]):
        tool_calls, issues, links = [], [], []
        for i in wave:
            call_ref = {"id": calls[i]["id"], "name": calls[i]["name"]}
            arguments, errors = _validate_arguments(calls[i], tools)
            errors += [("dependency_cycle", None)] * (i in blocked)
            tool_calls.append(call_ref | {"arguments": arguments})
            issues += [
                " ".join(filter(None, [issue_type, call_ref["id"], detail]))
                for issue_type, detail in errors
            ]
            links.append(
                call_ref | {"needs": [dep for dep in deps[i] if dep not in index_by_id]}
            )
        yield {"tool_calls": canonical(tool_calls), "issues": issues, "calls": links}


def _validate_arguments(
    call: dict[str, Any], tools: Tools
) -> tuple[Any, list[tuple[str, Any]]]:
    """Return the parsed arguments (raw text if malformed) and a (type, detail) pair per issue."""
    errors = [] if call["name"] in tools else [("unknown_tool", None)]
    try:
        arguments = parse(call["arguments"] or "{}")
        # Accepted arguments must also be serialisable as UTF-8.
        canonical(arguments).encode()
    except ValueError:
        return call["arguments"], [*errors, ("malformed_arguments", None)]
    violations = json_values.iter_violations(arguments, tools.get(call["name"], True))
    return arguments, errors + [("invalid_arguments", detail) for detail in violations]
