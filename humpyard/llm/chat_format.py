"""Chat logs as canonical JSON with tool calls linked to their results, in built-in functions only.

A log has one row per message: ``conv_id``, ``turn``, ``role`` and ``text``. Two roles carry JSON::

    tool_call    {"id": "b", "name": "fetch", "arguments": {"page": 2}, "after": ["a"]}
    tool_result  {"id": "b", "content": ...}

``after`` names the calls whose results a call needs. Logs record these rows as they happen to
arrive, while a model must see each call after those it needs, and each result right after its call.
"""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from humpyard.llm.json_schema import find_violations
from humpyard.operators.combine import join_null_safe, join_salted, union_all
from humpyard.operators.numbering import add_row_numbers
from humpyard.scratch import Scratch

_CALL_KEY = ["conv_id", "call_id"]
_MESSAGE_SORT_COLUMNS = (
    "due",
    "depth",
    "call_id",
    "is_result",
    "turn",
    "message",
    "problems",
)
_MAX_GAP_DEPENDENCIES_SQL = (
    "filter(needs, a -> NOT exists(needs, b -> b.need = a.need AND b.gap > a.gap))"
)
# Longer than any chain. Around a cycle, gaps would otherwise double until they overflow.
_UNRESOLVED_SENTINEL = 2**40
_KEEP_NULLS_OPTIONS = "map('ignoreNullFields', 'false')"
_PLAIN_MESSAGE_SQL = (
    f"to_json(struct(coalesce(text, '') AS content, role), {_KEEP_NULLS_OPTIONS})"
)
_TOOL_MESSAGE_SQL = f"""CASE
    WHEN call_id IS NULL THEN {_PLAIN_MESSAGE_SQL}
    WHEN is_result
        THEN to_json(struct(content, 'tool' AS role, call_id AS tool_call_id), {_KEEP_NULLS_OPTIONS})
    ELSE to_json(
        struct('assistant' AS role, array(struct(arguments, call_id AS id, name)) AS tool_calls),
        {_KEEP_NULLS_OPTIONS}
    )
END"""
_LINK_ERRORS_SQL = """CASE
    WHEN call_id IS NULL THEN array('malformed ' || if(is_result, 'result', 'call'))
    WHEN version <> if(is_result, first_result, first_call) THEN array('repeated id')
    WHEN is_result THEN array(if(first_call IS NULL, 'result without call', NULL))
    ELSE array(
        if(first_result IS NULL, 'call without result', NULL),
        if(dangling, 'unknown dependency', NULL),
        if(depth IS NULL, 'circular dependency', NULL)
    )
END"""


def format_chats(
    log: DataFrame,
    tools: Mapping[str, Mapping[str, Any]],
    messages_per_part: int = 4096,
) -> DataFrame:
    """One row per conversation and ``part``: ``chat``, ``n_messages``, ``n_calls``, ``problems``.

    ``chat`` is ``{"messages":[...]}`` with sorted keys and no optional white space, so equal chats
    are equal strings. ``tools`` maps names to the JSON Schemas of their arguments, which may be
    given as an object or as a string of JSON. A conversation is cut, whatever its turn numbers,
    after every ``messages_per_part`` messages, so an endless one is spread over many rows and
    tasks. Parts count from 0, and a cut that would part a call from its result comes after both.

    No message is dropped for a fault; ``problems`` names it, and ``valid`` means there is none. Of
    calls or results with the same id the earliest is linked. Identical rows count once, and ties in
    ``turn`` are ordered by content. A null text is empty, a null turn comes first, a null role
    stays null, and rows with a null ``conv_id`` are one conversation. Other columns are ignored.
    """
    rows = log.selectExpr(
        "conv_id", "bigint(coalesce(turn, -1)) AS turn", "role", "text"
    )
    is_tool = expr("coalesce(role IN ('tool_call', 'tool_result'), false)")
    plain = rows.filter(~is_tool).selectExpr(
        "conv_id",
        "turn AS due",
        "-1 AS depth",
        "turn",
        f"{_PLAIN_MESSAGE_SQL} AS message",
        "array() AS problems",
    )
    entries = plain.unionByName(
        _link_tool_messages(rows.filter(is_tool), tools), allowMissingColumns=True
    )
    return (
        _assign_parts(entries, rows, messages_per_part)
        .groupBy("conv_id", "part")
        .agg(sort_array(collect_set(struct(*_MESSAGE_SORT_COLUMNS))).alias("entries"))
        .selectExpr(
            "conv_id",
            "part",
            """'{"messages":[' || array_join(entries.message, ',') || ']}' AS chat""",
            "size(entries) AS n_messages",
            "size(filter(entries, e -> e.call_id IS NOT NULL AND NOT e.is_result)) AS n_calls",
            "flatten(entries.problems) AS problems",
        )
        .selectExpr("*", "size(problems) = 0 AS valid")
    )


def _assign_parts(entries: DataFrame, log: DataFrame, size: int) -> DataFrame:
    """Add each entry's ``part``. Long conversations are numbered by a sort over many tasks."""
    lengths = log.groupBy("conv_id").agg(count("*").alias("messages"))
    long = Scratch(log.sparkSession).keep(lengths.filter(col("messages") > size))
    if long.isEmpty():
        return entries.selectExpr("*", "0L AS part")
    marked = join_null_safe(entries, long, ["conv_id"], "messages")
    cut = marked.filter("messages IS NOT NULL").distinct()
    cut = add_row_numbers(cut, ["conv_id", *_MESSAGE_SORT_COLUMNS], "number")
    starts = cut.groupBy("conv_id").agg(F.min("number").alias("start"))
    place = "greatest(number - start - int(is_result <=> true), 0)"
    cut = join_salted(cut, starts, ["conv_id"], "start", spread_by="number")
    whole = marked.filter("messages IS NULL").selectExpr(*entries.columns, "0L AS part")
    return whole.unionByName(
        cut.selectExpr(*entries.columns, f"{place} DIV {size} AS part")
    )


def _link_tool_messages(
    rows: DataFrame, tools: Mapping[str, Mapping[str, Any]]
) -> DataFrame:
    """Tool messages with their place in the chat and their problems."""
    scratch = Scratch(rows.sparkSession)
    parsed = scratch.keep(_parse_tool_messages(rows, tools))
    firsts = (
        parsed.filter("call_id IS NOT NULL")
        .groupBy(*_CALL_KEY, "is_result")
        .agg(F.min(struct("version", "needs")).alias("first"))
    )
    firsts = scratch.keep(firsts.select(*_CALL_KEY, "is_result", "first.*"))
    calls = _topological_sort(firsts.filter("NOT is_result"), scratch)
    results = firsts.filter("is_result").selectExpr(
        *_CALL_KEY, "version AS first_result"
    )
    places = ("first_call", "due", "depth", "dangling")
    linked = join_null_safe(parsed, calls.hint("shuffle_hash"), _CALL_KEY, *places)
    linked = join_null_safe(
        linked, results.hint("shuffle_hash"), _CALL_KEY, "first_result"
    )
    problems = f"array_compact(faults || {_LINK_ERRORS_SQL})"
    return linked.selectExpr(
        *_CALL_KEY,
        "coalesce(due, turn) AS due",
        "coalesce(depth, 0) AS depth",
        "is_result",
        "turn",
        "message",
        f"transform({problems}, problem -> concat_ws(': ', call_id, problem)) AS problems",
    )


def _parse_tool_messages(
    rows: DataFrame, tools: Mapping[str, Mapping[str, Any]]
) -> DataFrame:
    given = "try_variant_get(body, '$.arguments')"
    return (
        rows.selectExpr(
            "*", "try_parse_json(text) AS body", "role = 'tool_result' AS is_result"
        )
        .selectExpr(
            "*",
            "try_variant_get(body, '$.id', 'string') AS call_id",
            "try_variant_get(body, '$.name', 'string') AS name",
            "try_variant_get(body, '$.content') AS content",
            f"coalesce(try_parse_json(string({given})), {given}, parse_json('{{}}')) AS arguments",
            "array_compact(try_variant_get(body, '$.after', 'array<string>')) AS needs",
        )
        .select(
            *_CALL_KEY,
            "is_result",
            "turn",
            "needs",
            expr("struct(turn, xxhash64(text) AS content) AS version"),
            expr(_TOOL_MESSAGE_SQL).alias("message"),
            _validate_arguments(tools).alias("faults"),
        )
    )


def _validate_arguments(tools: Mapping[str, Mapping[str, Any]]) -> Column:
    faults = when(expr("is_result OR call_id IS NULL"), array())
    for name, schema in tools.items():
        faults = faults.when(
            col("name") == name, find_violations(col("arguments"), schema)
        )
    return faults.otherwise(array(lit("unknown tool")))


def _topological_sort(calls: DataFrame, scratch: Scratch) -> DataFrame:
    """Kahn's algorithm on all conversations at once: each pass places the calls that are ready.

    A call's ``depth`` is its longest chain of needs, and it is ``due`` at the last turn among itself
    and all that it needs, so sorting by both respects every dependency. Calls on or behind a cycle
    get neither.
    """
    calls = calls.selectExpr(
        *_CALL_KEY,
        "version AS first_call",
        "version.turn AS due",
        "0L AS depth",
        "needs",
    )
    known = calls.selectExpr("conv_id", "call_id AS need", "1L AS gap")
    needs = join_null_safe(
        calls.withColumn("need", explode("needs")), known, ["conv_id", "need"], "gap"
    )
    needs = needs.withColumn("dangling", isnull("gap"))
    waiting = needs.unionByName(calls, allowMissingColumns=True)
    placed = []
    while True:
        state = scratch.keep(
            waiting.groupBy(*_CALL_KEY, "first_call")
            .agg(
                *(F.max(name).alias(name) for name in ("due", "depth", "dangling")),
                expr(
                    "collect_set(struct(need, gap)) FILTER (WHERE gap IS NOT NULL) AS needs"
                ),
            )
            .withColumn("needs", expr(_MAX_GAP_DEPENDENCIES_SQL))
        )
        ready = state.filter("size(needs) = 0")
        blocked = state.filter("size(needs) > 0")
        placed.append(ready)
        if ready.isEmpty() or blocked.isEmpty():
            circular = blocked.drop("due", "depth")
            return union_all(placed).unionByName(circular, allowMissingColumns=True)
        waiting = _compress_dependency_paths(
            blocked, union_all([*placed, state.filter("size(needs) = 1")])
        )


def _compress_dependency_paths(blocked: DataFrame, simple: DataFrame) -> DataFrame:
    """Replace each need of a placed call by nothing, and of a call with one need by that need.

    ``gap`` counts the steps skipped. Chains thus halve with every pass, and no need is ever added.
    """
    via = "struct(due, depth, get(needs, 0) AS onward) AS via"
    simple = simple.selectExpr("conv_id", "call_id AS need", via)
    needs = join_null_safe(
        blocked.selectExpr("*", "inline(needs)"), simple, ["conv_id", "need"], "via"
    )
    return needs.selectExpr(
        *_CALL_KEY,
        "first_call",
        "dangling",
        "greatest(due, via.due) AS due",
        "greatest(depth, via.depth + gap) AS depth",
        "if(via IS NULL, need, via.onward.need) AS need",
        f"if(via IS NULL, gap, (gap + via.onward.gap) % {_UNRESOLVED_SENTINEL}) AS gap",
    )
