"""Tool calls in conversations: calls linked to their results, ordered, checked and serialised."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cradle.llm.staging import Staged, small_batches

#: A value {"$result": "<call id>"} in a call's arguments stands for another call's result.
REFERENCE = "$result"
CALLS = "array<struct<id:string,name:string,arguments:string>>"
#: What a tool's schema may say; the last three are for readers only.
KEYWORDS = {"type", "enum", "minimum", "maximum", "required", "properties", "additionalProperties", "items",
            "title", "description", "default"}
KINDS = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None)}


def _whole(value: object) -> object:
    """Whole floats as integers, so that equal numbers are written alike."""
    if isinstance(value, float) and value.is_integer() and abs(value) < 2 ** 53:
        return int(value)
    if isinstance(value, dict):
        return {k: _whole(v) for k, v in value.items()}
    return [_whole(v) for v in value] if isinstance(value, list) else value


def canonical(value: object) -> str:
    """JSON with sorted keys, no spaces and no escapes beyond the needed ones."""
    return json.dumps(_whole(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def schema_errors(value: object, schema: dict, at: str = "") -> list[str]:
    """What breaks the schema: type, enum, minimum, maximum, required, properties, items.

    References to other calls' results fit any type.
    """
    if isinstance(value, dict) and list(value) == [REFERENCE]:
        return []
    number = isinstance(value, (int, float)) and not isinstance(value, bool)

    def fits(kind: str) -> bool:
        if kind in ("number", "integer"):
            return number and (kind == "number" or isinstance(value, int) or value.is_integer())
        return isinstance(value, KINDS[kind])

    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    where = at or "arguments"
    if kinds and not any(map(fits, kinds)):
        return [f"{where}: not of type {' or '.join(kinds)}"]
    out = [f"{where}: not an allowed value"] if "enum" in schema and value not in schema["enum"] else []
    if number and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        out.append(f"{where}: out of range")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        out += [f"{where}: {k} is missing" for k in schema.get("required", []) if k not in value]
        for k, v in value.items():
            if k in known:
                out += schema_errors(v, known[k], f"{at}.{k}" if at else k)
            elif schema.get("additionalProperties") is False:
                out.append(f"{where}: {k} is unknown")
    if isinstance(value, list) and "items" in schema:
        out += [e for i, v in enumerate(value) for e in schema_errors(v, schema["items"], f"{at}[{i}]")]
    return out


def check_schema(schema: dict) -> None:
    """Raise an error for a schema that ``schema_errors`` can't check in full."""
    unknown = set(schema) - KEYWORDS
    kinds = schema.get("type", [])
    unknown |= set([kinds] if isinstance(kinds, str) else kinds) - set(KINDS) - {"number", "integer"}
    if unknown or isinstance(schema.get("additionalProperties"), dict):
        raise ValueError(f"unsupported in a tool's schema: {sorted(unknown) or 'additionalProperties as a schema'}")
    for part in [*schema.get("properties", {}).values(), *([schema["items"]] if "items" in schema else [])]:
        check_schema(part)


def _plain(text: str) -> str:
    """Half a character, as a text cut within an emoji has it, becomes its JSON escape."""
    return text.encode("utf-8", "backslashreplace").decode()


def _references(value: object) -> Iterator[str]:
    if isinstance(value, dict):
        if list(value) == [REFERENCE]:
            yield str(value[REFERENCE])
        for v in value.values():
            yield from _references(v)
    elif isinstance(value, list):
        for v in value:
            yield from _references(v)


def _checked(calls: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """Add the calls' canonical arguments, the calls they refer to, and what is wrong with them."""
    schema = pa.schema([("arguments", pa.string()), ("needs", pa.list_(pa.string())), ("problems", pa.list_(pa.string()))])

    def check(name: str | None, text: str | None) -> dict:
        try:
            value = json.loads(text or "{}", parse_constant=lambda x: json.loads("!"))
            wrong = schema_errors(value, tools[name]) if name in tools else ["unknown tool"]
            return {"arguments": _plain(canonical(value)), "needs": sorted(set(map(_plain, _references(value)))), "problems": [*map(_plain, wrong)]}
        except (ValueError, RecursionError):
            return {"arguments": text, "needs": [], "problems": ["arguments are no JSON"]}

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = [check(*x) for x in zip(batch["name"].to_pylist(), batch["arguments"].to_pylist())]
            made = pa.RecordBatch.from_pylist(new, schema)
            kept = batch.drop_columns(["arguments"])
            yield pa.RecordBatch.from_arrays([*kept.columns, *made.columns], [*kept.schema.names, *schema.names])

    small_batches(calls.sparkSession)
    kept = ", ".join(f"{n} {t}" for n, t in calls.dtypes if n != "arguments")
    return calls.mapInArrow(checked, f"{kept}, arguments string, needs array<string>, problems array<string>")


def _steps(calls: DataFrame) -> DataFrame:
    """Step of each call within its message: after all calls of the message that it refers to.

    One round for each step, so as many as the longest chain of references within one message. Calls
    that refer to each other in a circle get none.
    """
    key = ["conv_id", "turn", "id"]
    edges = Staged(calls.select(*key, F.explode("needs").alias("need"))
                   .join(calls.select("conv_id", "turn", F.col("id").alias("need")).distinct(), ["conv_id", "turn", "need"]), "needs")
    waiting = edges.df
    done = Staged(calls.join(waiting, key, "left_anti").select(*key, F.lit(0).alias("step")), "step")
    every, step = done.df, 0
    while not waiting.isEmpty():
        step += 1
        ready = done.df.select("conv_id", "turn", F.col("id").alias("need"))
        rest = Staged(waiting.join(ready, ["conv_id", "turn", "need"], "left_anti"), "needs")
        done = Staged(waiting.select(*key).distinct().join(rest.df, key, "left_anti").withColumn("step", F.lit(step)), "step")
        if done.df.isEmpty():
            break
        every, waiting = every.unionByName(done.df), rest.df
    return every


def link_tool_calls(messages: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """Every message, tool call and tool result as a canonical JSON line in a valid order.

    ``messages`` has (conv_id, turn, role, text, tool_calls, tool_call_id). Results name the call they
    answer and may stand anywhere in the conversation. Sorted by (turn, step, place), lines of a
    conversation come in topological order: a call after its message and after calls of the message
    whose results it uses, and a result right after its call. ``problems`` lists what is wrong:
    arguments against the tool's schema, a missing result, a result without a call, a repeated id,
    references in a circle or to an unknown or later call. Lines with problems stay. Null roles and
    texts are written as null; rows without conv_id form one conversation of their own. An empty
    table gives no lines. No step gathers a conversation in one task. A schema with keywords that aren't
    checked here is an error.
    """
    for schema in tools.values():
        check_schema(schema)
    messages = messages.select(F.coalesce(F.col("conv_id"), F.lit(-1)).cast("long").alias("conv_id"),
                               F.coalesce(F.col("turn"), F.lit(-1)).cast("long").alias("turn"), "role", "text",
                               F.col("tool_calls").cast(CALLS).alias("tool_calls"), "tool_call_id")
    result = F.col("role").eqNullSafe(F.lit("tool"))
    calls = messages.filter(~result).select("conv_id", "turn", F.posexplode("tool_calls").alias("index", "call"))
    calls = calls.select("conv_id", "turn", "index", F.coalesce("call.id", F.lit("")).alias("id"), "call.name", "call.arguments")
    # Of calls with the same id, the first is the one that results and references mean.
    calls = Staged(_checked(calls, tools), "calls").df
    firsts = calls.groupBy("conv_id", "id").agg(F.min(F.struct("turn", "index")).alias("first"))
    answers = (messages.filter(result & F.col("tool_call_id").isNotNull()).groupBy("conv_id", F.col("tool_call_id").alias("id"))
               .agg(F.min(F.struct("turn", "text")).alias("answer"), F.count("*").alias("answers")))
    needs = (calls.select("conv_id", "turn", "id", "index", F.explode("needs").alias("need"))
             .join(firsts.select("conv_id", F.col("id").alias("need"), F.col("first.turn").alias("made")), ["conv_id", "need"], "left")
             .filter(F.col("made").isNull() | (F.col("made") > F.col("turn")))
             .select("conv_id", "turn", "id", "index").distinct().withColumn("lost", F.lit(True)))
    where = ["conv_id", "turn", "id", "index"]
    linked = (calls.join(_steps(calls).distinct(), ["conv_id", "turn", "id"], "left").join(firsts, ["conv_id", "id"])
              .join(answers, ["conv_id", "id"], "left").join(needs, where, "left"))
    again = F.col("first") != F.struct("turn", "index")
    notes = F.array_compact(F.array(
        F.when(again, "repeated id"), F.when(~again & F.col("answer").isNull(), "no result"),
        F.when(~again & (F.col("answers") > 1), "more than one result"), F.when(F.col("step").isNull(), "circular references"),
        F.when(F.col("lost"), "refers to an unknown or later call"), F.when(F.col("id") == "", "no id")))
    linked = linked.select("conv_id", "turn", F.coalesce("step", F.lit(2 ** 30)).alias("step"), "index", "id", "name", "arguments",
                           F.when(~again, F.col("answer")).alias("answer"), F.concat("problems", notes).alias("problems"))
    none = F.array().cast("array<string>")
    line = lambda kind, text, name=None, call=None: [
        F.lit(kind).alias("kind"), (F.col(name) if name else F.lit(None).cast("string")).alias("name"),
        (F.col(call) if call else F.lit(None).cast("string")).alias("call_id"), F.col(text).alias("content")]
    # Results that no call above has taken.
    taken = firsts.join(answers, ["conv_id", "id"]).select("conv_id", F.col("id").alias("tool_call_id"), "answer")
    orphans = (messages.filter(result).join(taken, ["conv_id", "tool_call_id"], "left")
               .filter(~F.col("answer").eqNullSafe(F.struct("turn", "text"))))
    alone = F.array(F.when(F.col("answer").isNull(), "result without a call").otherwise("the call has another result"))
    order = ["conv_id", "turn", "step", "place"]
    rows = (messages.filter(~result).select("conv_id", "turn", F.lit(-1).alias("step"), F.lit(0).alias("place"), *line("message", "text", "role"), none.alias("problems"))
            .unionByName(linked.select("conv_id", "turn", "step", (2 * F.col("index")).alias("place"), *line("call", "arguments", "name", "id"), "problems"))
            .unionByName(linked.filter(F.col("answer").isNotNull()).select("conv_id", "turn", "step", (2 * F.col("index") + 1).alias("place"), F.lit("result").alias("kind"), "name", F.col("id").alias("call_id"), F.col("answer.text").alias("content"), none.alias("problems")))
            .unionByName(orphans.select("conv_id", "turn", F.lit(-1).alias("step"), F.lit(1).alias("place"), *line("result", "text", None, "tool_call_id"), alone.alias("problems"))))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = []
            for kind, name, call, text in zip(*(batch[c].to_pylist() for c in ("kind", "name", "call_id", "content"))):
                if kind == "message":
                    lines.append(canonical({"role": name, "content": text}))
                elif kind == "result":
                    lines.append(canonical({"role": "tool", "tool_call_id": call, "content": text}))
                else:
                    lines.append(f'{{"arguments":{text if _is_json(text) else canonical(text)},"id":{canonical(call)},"name":{canonical(name)}}}')
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in order), batch["kind"], pa.array(lines, pa.string()), batch["problems"]],
                                             [*order, "kind", "line", "problems"])

    return rows.mapInArrow(written, "conv_id long, turn long, step int, place int, kind string, line string, problems array<string>")


def _is_json(text: str | None) -> bool:
    try:
        json.loads(text or "", parse_constant=lambda x: json.loads("!"))
        return True
    except (ValueError, RecursionError):
        return False
