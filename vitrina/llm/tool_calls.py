"""Link tool calls with their results and write conversations as canonical JSON lines.

Calls and results are joined by identifier.  A call may use the results of others by naming them as
``{"$result": "<call id>"}`` in its arguments; calls are put in an order in which every result stands
before it is used.  Arguments are checked against the tool's schema.  Every message is one row, so
a conversation of any length spreads over many tasks.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .mixing import running_sums

TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict,
         "null": type(None)}
USED_RESULT = r'"\$result"\s*:\s*"([^"]*)"'


class SchemaError(ValueError):
    """A tool's schema that cannot be applied."""


def problems(value, schema, path: str = "$") -> list[str]:
    """What in ``value`` breaks ``schema``: type, enum, minimum, maximum, required, properties, items.

    A schema of ``true`` allows everything and one of ``false`` nothing.  Limits apply to numbers only.
    """
    if schema is True or isinstance(value, dict) and set(value) == {"$result"}:
        return []
    if schema is False:
        return [f"{path} is not allowed"]
    if not isinstance(schema, dict):
        raise SchemaError(path)
    kinds = schema.get("type", [])
    kinds = kinds if isinstance(kinds, list) else [kinds]
    if not all(isinstance(kind, str) and kind in TYPES for kind in kinds):
        raise SchemaError(path)
    if kinds and not any(isinstance(value, TYPES[kind]) and not (isinstance(value, bool) and kind in ("integer", "number"))
                         for kind in kinds):
        return [f"{path} is not of type {' or '.join(kinds)}"]
    found = []
    if "enum" in schema and value not in schema["enum"]:
        found.append(f"{path} is not an allowed value")
    if isinstance(value, (int, float)) and not isinstance(value, bool) and (
            "minimum" in schema and value < schema["minimum"] or "maximum" in schema and value > schema["maximum"]):
        found.append(f"{path} is out of range")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{path}.{name} is missing" for name in schema.get("required", []) if name not in value]
        if schema.get("additionalProperties") is False:
            found += [f"{path}.{name} is unknown" for name in sorted(value) if name not in known]
        for name in sorted(known.keys() & value.keys()):
            found += problems(value[name], known[name], f"{path}.{name}")
    if isinstance(value, list) and "items" in schema:
        for i, item in enumerate(value):
            found += problems(item, schema["items"], f"{path}[{i}]")
    return found


def canonical(value) -> str:
    """JSON with sorted keys and no spaces; equal values give equal text.

    Half of a surrogate pair, which no text can hold, stays the escape it was written as.
    """
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    return text.encode("utf-8", "backslashreplace").decode()


def _call(call_id: str | None, name: str | None, given: str | None, schema: str | None) -> tuple[str, str | None]:
    """A call as JSON and what is wrong with it.  Arguments that cannot be read are kept as text."""
    def message(arguments):
        return canonical({"role": "assistant", "tool_call": {"id": call_id, "name": name, "arguments": arguments}})

    try:
        values = json.loads(given or "{}")
        line = message(values)
    except ValueError:
        return message(given), "arguments are not JSON"
    except RecursionError:
        return message(given), "arguments are nested too deeply"
    if schema is None:
        return line, "unknown tool"
    try:
        faults = problems(values, json.loads(schema))
        return line, "; ".join(faults).encode("utf-8", "backslashreplace").decode() or None
    except RecursionError:
        return line, "arguments are nested too deeply"
    except (ValueError, TypeError, AttributeError):
        return line, "the schema of the tool is broken"


def _render(kinds: pd.Series, texts: pd.Series, ids: pd.Series, names: pd.Series, arguments: pd.Series,
            schemas: pd.Series) -> pd.DataFrame:
    lines, faults = [], []
    for kind, text, call_id, name, given, schema in zip(kinds, texts, ids, names, arguments, schemas):
        message = {"role": kind, "content": text}
        if kind == "result":
            message = {"role": "tool", "tool_call_id": call_id, "content": text}
        line, fault = _call(call_id, name, given, schema) if kind == "call" else (canonical(message), None)
        lines.append(line)
        faults.append(fault)
    return pd.DataFrame({"json": lines, "fault": faults})


def _used_results(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, need, known``: the calls whose results a call uses, and whether they exist."""
    ids = calls.select("conv_id", F.col("call_id").alias("need"), F.lit(True).alias("known"))
    return calls.select("conv_id", "call_id", F.explode(F.array_distinct(F.regexp_extract_all(
        F.coalesce("arguments", F.lit("")), F.lit(USED_RESULT), F.lit(1)))).alias("need")).join(
        ids, ["conv_id", "need"], "left").select("conv_id", "call_id", "need", F.coalesce("known", F.lit(False)).alias("known"))


def _ready_calls(calls: DataFrame, needs: DataFrame) -> DataFrame:
    """When each call can run: ``conv_id, call_id, ready, depth``; no row for calls in or behind a cycle.

    ``calls`` has ``conv_id, call_id, position, result_at``, and ``needs`` has ``conv_id, call_id,
    need`` with a row for each existing call whose result a call uses.  ``ready`` is the latest
    position among the call and all calls and results it builds on.  Each round settles the calls
    whose needs are settled, so there are as many rounds as the longest chain is deep.
    """
    waiting = needs.select("conv_id", "call_id").distinct()
    settled = calls.join(waiting, ["conv_id", "call_id"], "left_anti").select(
        "conv_id", "call_id", F.col("position").alias("ready"), F.lit(0).alias("depth"))
    placed = calls.select("conv_id", "call_id", "position", "result_at")
    depth = 0
    while not waiting.isEmpty():
        depth += 1
        met = needs.join(waiting, ["conv_id", "call_id"]).join(
            settled.join(placed, ["conv_id", "call_id"]).select(
                "conv_id", F.col("call_id").alias("need"), F.greatest("ready", "result_at").alias("ready")),
            ["conv_id", "need"], "left")
        fresh = cut_lineage(met.groupBy("conv_id", "call_id").agg(
            F.max("ready").alias("ready"), F.count("*").alias("n"), F.count("ready").alias("done")).filter("n = done")
            .join(placed, ["conv_id", "call_id"])
            .select("conv_id", "call_id", F.greatest("ready", "position").alias("ready"), F.lit(depth).alias("depth")))
        if fresh.isEmpty():
            break
        settled = cut_lineage(settled.unionByName(fresh))
        waiting = cut_lineage(waiting.join(fresh, ["conv_id", "call_id"], "left_anti"))
    return settled


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Conversations with every call before its result and after the results it uses.

    ``messages`` has ``conv_id, position`` (unique in a conversation), ``kind`` (a role, ``call`` or
    ``result``), ``text, call_id, name`` and ``arguments`` (JSON text); ``tools`` has ``name`` and
    ``schema`` (JSON schema text).  Other columns are ignored.  Returns one row per message:
    ``conv_id, place`` (order in the conversation), ``position, call_id, linked`` (null for plain
    messages), ``problem`` and ``json``.  Of calls that share an id the first keeps it and the others are
    reported, as are results without a call, calls without a result, unknown tools, broken
    arguments, broken schemas and calls that wait for each other; all of these stay at their position.
    Arguments that cannot be read as JSON are written as text.  Reported too are calls that use the result of a call that is not in the conversation; they wait only for the others they use.
    """
    rows = messages.select("conv_id", "position", "kind", "text", "call_id", "name", "arguments").filter(
        "conv_id IS NOT NULL")
    marked = (F.col("kind") == "call") & F.col("call_id").isNotNull()
    firsts = rows.filter(marked).groupBy("conv_id", "call_id").agg(F.min("position").alias("call_at"))
    results = rows.filter("kind = 'result'").groupBy("conv_id", "call_id").agg(F.min("position").alias("result_at"))
    calls = cut_lineage(rows.filter(marked).join(firsts, ["conv_id", "call_id"]).filter("position = call_at")
                        .join(results, ["conv_id", "call_id"], "left")
                        .select("conv_id", "call_id", "position", "result_at", "arguments")
                        .dropDuplicates(["conv_id", "call_id"]))
    used = cut_lineage(_used_results(calls))
    lost = used.filter("NOT known").groupBy("conv_id", "call_id").agg(F.concat(
        F.lit("uses the result of unknown calls: "), F.array_join(F.array_sort(F.collect_set("need")), ", ")).alias("lost"))
    known = (calls.select("conv_id", "call_id", F.col("position").alias("call_at"), "result_at")
             .join(_ready_calls(calls, used.filter("known")), ["conv_id", "call_id"], "left")
             .join(lost, ["conv_id", "call_id"], "left"))
    render = F.pandas_udf(_render, "json string, fault string")
    schemas = tools.select("name", "schema").dropDuplicates(["name"])
    linked = rows.join(known, ["conv_id", "call_id"], "left").join(schemas, "name", "left").withColumn(
        "done", render("kind", "text", "call_id", "name", "arguments", "schema"))
    is_call, is_result = F.col("kind") == "call", F.col("kind") == "result"
    own = F.col("call_at").isNotNull() & (is_result | (F.col("position") == F.col("call_at")))
    problem = (F.when(is_result & F.col("call_at").isNull(), "result without a call")
               .when(is_call & F.col("call_id").isNull(), "call without an id")
               .when(is_call & ~own, "repeated call id")
               .when(is_call & F.col("ready").isNull(), "calls wait for each other")
               .when(is_call & F.col("lost").isNotNull(), F.concat_ws("; ", "done.fault", "lost"))
               .when(F.col("done.fault").isNotNull(), F.col("done.fault"))
               .when(is_call & F.col("result_at").isNull(), "call without a result"))
    # A result follows its call; the depth puts calls that become ready together in order.
    at = F.when(own & is_result, F.greatest("ready", "position")).when(own, F.col("ready"))
    keyed = linked.select("conv_id", "position", "call_id", F.when(is_call | is_result, own).alias("linked"),
                          problem.alias("problem"), "done.json", F.coalesce(at, "position").alias("at"),
                          F.when(own, F.coalesce("depth", F.lit(0))).otherwise(0).alias("depth"),
                          is_result.cast("int").alias("after"), F.lit(1).alias("one"))
    ordered = running_sums(keyed, ["conv_id"], ["at", "depth", "after", "position"], {"place": "one"})
    return ordered.select("conv_id", "place", "position", "call_id", "linked", "problem", "json")
