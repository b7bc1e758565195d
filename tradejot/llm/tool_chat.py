"""Format conversations with tool calls as canonical JSON lines.

Results find their calls by identifier in a hash join. A result can make calls
itself, so messages form trees; repeated joins find all that come before a message
in its tree, twice as many levels each time, and every message is placed right
after its call, wherever it stood in the log. Arguments are checked against the
tool's JSON schema. Every message stays a row of its own, so that a very long
conversation is not one task's work; sort by ``conv_id, turn, step`` to read it.
"""

from __future__ import annotations

import json
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradejot.llm.tables import stored

#: Python types of the type names in JSON schemas.
_TYPES = {
    "object": dict,
    "array": list,
    "string": str,
    "boolean": bool,
    "null": type(None),
    "integer": int,
    "number": (int, float),
}


def canonical(value: Any) -> str:
    """JSON with sorted keys, no spaces and text as it is."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def _is_of(value: Any, kind: str) -> bool:
    if isinstance(value, bool):
        return kind == "boolean"
    return isinstance(value, _TYPES[kind]) or kind == "integer" and isinstance(value, float) and value.is_integer()


def violations(value: Any, schema: dict, at: str = "arguments") -> list[str]:
    """Where ``value`` breaks ``schema``: type, enum, required, properties, additionalProperties, items."""
    kinds = schema.get("type") or []
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is_of(value, kind) for kind in kinds):
        return [f"{at}: not of type {' or '.join(kinds)}"]
    found = [] if value in schema.get("enum", [value]) else [f"{at}: not an allowed value"]
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{at}.{k}: missing" for k in schema.get("required", []) if k not in value]
        if schema.get("additionalProperties") is False:
            found += [f"{at}.{k}: unknown" for k in sorted(value) if k not in known]
        for k in sorted(value.keys() & known):
            found += violations(value[k], known[k], f"{at}.{k}")
    if isinstance(value, list) and "items" in schema:
        for i, item in enumerate(value):
            found += violations(item, schema["items"], f"{at}[{i}]")
    return found


def _parsed(text: str | None) -> Any:
    """The value of JSON text that can also be written again; else ValueError."""

    def refuse(constant: str) -> None:
        raise ValueError(constant)

    try:
        value = json.loads(text or "{}", parse_constant=refuse)
        canonical(value).encode()  # no number beyond the range of doubles, no half of a character
    except RecursionError:
        raise ValueError("nested too deeply") from None
    return value


def _in_order(messages: DataFrame, links: DataFrame) -> DataFrame:
    """``turn`` and ``step`` of each message: after its call, which comes after the call of its own message, and so on.

    ``links(id, up, place)`` has the message that made the call and the call's
    place there. Messages whose calls lead back to themselves keep their own turn.
    """
    own = F.struct(F.coalesce("place", F.lit(-1)).alias("place"), "turn", "id")
    chains = messages.select("conv_id", "id", "turn").join(links, "id", "left").select("conv_id", "id", "turn", "up", F.array(own).alias("path"))
    last = None
    while (rest := chains.filter("up is not null").count()) and rest != last:
        last = rest
        before = chains.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("path").alias("before"))
        longer = F.concat(F.coalesce("before", F.array().cast(before.schema["before"].dataType)), "path")
        chains = stored(chains.join(before, "up", "left").select("conv_id", "id", "turn", F.col("next").alias("up"), longer.alias("path")), "message-chains")
    path = F.when(F.col("up").isNull(), F.col("path")).otherwise(F.array(F.struct(F.lit(-1).alias("place"), "turn", "id")))
    first = F.element_at("path", 1)["turn"]
    order = Window.partitionBy("conv_id", "_turn").orderBy("path")
    return chains.withColumn("path", path).withColumn("_turn", first).select(
        "id", F.col("_turn").alias("turn"), (F.row_number().over(order) - 1).alias("step"), F.col("up").isNotNull().alias("circular")
    )


def format_chats(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Link, order, check and serialise the messages of conversations.

    ``messages`` has ``conv_id, turn, role, text``, ``calls`` (array of id, name
    and arguments as JSON text) and ``call_id`` (on results). ``schemas`` has the
    argument schema of each tool. Returns a row for every message: ``conv_id``;
    ``turn`` and ``step``, its place, which for a result follows its call;
    ``line``, canonical JSON; and ``problems``, an array of what is wrong. A
    result without a call keeps its own turn. Of calls that share an identifier
    the first is linked; of several results of one call the earlier turn comes
    first. Null texts are written as empty; repeated messages are kept; other
    columns are dropped. Arguments that are not JSON, or that JSON cannot write
    again, are written as the text they are.
    """
    messages = stored(
        messages.select("conv_id", "turn", "role", "text", "calls", "call_id", F.monotonically_increasing_id().alias("id")), "messages"
    )
    calls = messages.select("conv_id", "turn", "id", F.posexplode("calls").alias("place", "call")).select(
        "conv_id", F.col("call.id").alias("call_id"), F.struct("turn", "id", "place", "call.name").alias("made")
    )
    calls = calls.groupBy("conv_id", "call_id").agg(F.min("made").alias("made"))
    answered = messages.filter("call_id is not null").select("conv_id", "call_id").distinct()
    open_calls = (
        calls.join(answered, ["conv_id", "call_id"], "left_anti")
        .groupBy(F.col("made.id").alias("id"))
        .agg(F.sort_array(F.collect_set("call_id")).alias("open"))
    )
    links = messages.select("conv_id", "call_id", "id").join(calls, ["conv_id", "call_id"]).select(
        "id", F.col("made.id").alias("up"), F.col("made.place").alias("place"), F.col("made.name").alias("name")
    )

    @F.pandas_udf("line string, problems array<string>")
    def write(role: pd.Series, text: pd.Series, calls: pd.Series, call_id: pd.Series, name: pd.Series, open_: pd.Series, circular: pd.Series) -> pd.DataFrame:
        lines, problems = [], []
        for own_role, own_text, own_calls, answers, tool, unanswered, loops in zip(role, text, calls, call_id, name, open_, circular, strict=True):
            line, wrong = {"role": own_role, "content": own_text or ""}, ["calls lead back to this message"] if loops else []
            made = []
            for call in own_calls if own_calls is not None else []:
                arguments = call["arguments"]
                try:
                    arguments = _parsed(arguments)
                except ValueError:
                    wrong.append(f"{call['id']}: arguments are not JSON")
                else:
                    schema = schemas.get(call["name"])
                    found = ["unknown tool"] if schema is None else violations(arguments, schema)
                    wrong += [f"{call['id']}: {x}" for x in found]
                made.append({"id": call["id"], "name": call["name"], "arguments": arguments})
            if made:
                line["tool_calls"] = made
            if answers is not None:
                line |= {"tool_call_id": answers, "name": tool}
                wrong += [f"{answers}: no such call"] if tool is None else []
            wrong += [f"{x}: no result" for x in (unanswered if unanswered is not None else [])]
            lines.append(canonical(line))
            problems.append(wrong)
        return pd.DataFrame({"line": lines, "problems": problems})

    placed = messages.drop("turn").join(_in_order(messages, links.drop("name")), "id")
    placed = placed.join(links.select("id", "name"), "id", "left").join(open_calls, "id", "left")
    written = write("role", "text", "calls", "call_id", "name", "open", "circular")
    return placed.withColumn("written", written).select("conv_id", "turn", "step", "written.*")
