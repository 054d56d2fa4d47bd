"""Chat messages with tool calls: links results to calls, orders and validates them, and writes canonical JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Variant types that satisfy each type of a tool schema.
TYPES = {
    "string": ["STRING"],
    "integer": ["BIGINT", "DOUBLE", "DECIMAL"],  # with a whole value
    "number": ["BIGINT", "DOUBLE", "DECIMAL"],
    "boolean": ["BOOLEAN"],
    "array": ["ARRAY"],
    "object": ["OBJECT"],
}


#: Parts of JSON text: strings, numbers, and all between them.
JSON_PARTS = r'"(?:[^"\\]|\\.)*+"|-?[0-9][0-9.eE+-]*+|[^"0-9-]++'


def canonical_number(number: Column) -> Column:
    """One spelling for equal numbers, as plain digits where 38 digits can hold the value.

    Other numbers are written as 64-bit floats: from 10**38 on, and fractions with more than 19 digits before or after the point.
    """
    fraction = F.length(F.regexp_extract(number, r"\.([0-9]*?)0*(?:[eE]|$)", 1))
    exponent = F.coalesce(F.regexp_extract(number, "[eE](.+)$", 1).try_cast("int"), F.lit(0))
    whole = F.when(fraction <= exponent, number.try_cast("decimal(38,0)").cast("string"))
    plain = F.when(fraction - exponent <= 19, F.regexp_replace(number.try_cast("decimal(38,19)").cast("string"), r"(\.[0-9]*?)0+$", "$1"))
    return F.coalesce(whole, F.when(fraction > exponent, plain), number.try_cast("double").cast("string"))


def canonical_json(value: Column) -> Column:
    """JSON text of a variant or struct, without white space and with one spelling for equal numbers."""
    parts = F.regexp_extract_all(F.to_json(value), F.lit(JSON_PARTS), F.lit(0))
    return F.array_join(F.transform(parts, lambda part: F.when(part.rlike("^[-0-9]"), canonical_number(part)).otherwise(part)), "")


def _kind(value: Column) -> Column:
    """Leading type name of a JSON value, without its parameters."""
    return F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)


def argument_errors(arguments: Column, parameters: Column) -> Column:
    """Sorted array of what is wrong with a call's arguments (a variant), given the tool's parameters.

    ``parameters`` is an array of structs ``name``, ``type``, ``required``; null means that the tool is unknown.
    """
    given = F.when(_kind(arguments) == "OBJECT", arguments.cast("map<string, variant>"))
    allowed = F.create_map(*(x for name, kinds in TYPES.items() for x in (F.lit(name), F.array(*map(F.lit, kinds)))))
    value = lambda p: F.try_element_at(given, p["name"])
    absent = F.transform(
        F.filter(parameters, lambda p: p["required"] & (value(p).isNull() | F.is_variant_null(value(p)))),
        lambda p: F.concat(F.lit("missing "), p["name"]))
    wrong = F.transform(
        F.filter(parameters, lambda p: value(p).isNotNull() & ~F.is_variant_null(value(p))
                 & ~(F.coalesce(F.array_contains(F.try_element_at(allowed, p["type"]), _kind(value(p))), F.lit(False))
                     & ((p["type"] != "integer") | canonical_json(value(p)).rlike("^-?[0-9]+$")))),
        lambda p: F.concat(F.lit("wrong type "), p["name"]))
    extra = F.transform(
        F.array_except(F.map_keys(given), F.transform(parameters, lambda p: p["name"])), lambda name: F.concat(F.lit("unknown "), name))
    return (
        F.when(parameters.isNull(), F.array(F.lit("unknown tool")))
        .when(given.isNull(), F.array(F.lit("arguments are no JSON object")))
        .otherwise(F.sort_array(F.concat(absent, wrong, extra))))


def link_tool_messages(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per message, call and result, with its place in the conversation and canonical JSON.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` (array of ``id``, ``name``, ``arguments``
    as JSON text) and ``tool_call_id`` (set in results). ``tools`` has ``name`` and ``parameters``. Other columns are
    ignored.

    Rows sort by ``conv_id``, ``turn``, ``step``, ``call`` and ``result_turn``: a message, then its calls, each
    followed by its results, wherever these stood. So every result comes after its call and every call after its
    message. No conversation is gathered in one row or task.

    ``status`` is ``ok``, ``invalid`` (see ``errors``), ``unanswered`` (a valid call without result) or ``orphan`` (a result
    whose identifier is null or names no call of its conversation; it keeps its own turn). If an identifier
    is used again in a conversation, results belong to its first call and the later calls are ``invalid``. Repeated
    messages are kept. JSON objects have sorted keys and no white space, and equal
    numbers are written alike (see ``canonical_number``); null fields are left out.
    """
    base = messages.select("conv_id", "turn", "role", "text", "tool_calls", "tool_call_id")
    is_result = F.col("role").eqNullSafe("tool")
    plain = base.where(~is_result).select(
        "conv_id", "turn", F.lit(0).alias("step"), F.lit(-1).alias("call"), F.lit(None).cast("long").alias("result_turn"), "role",
        F.lit(None).cast("string").alias("call_id"), F.lit("ok").alias("status"), F.array().cast("array<string>").alias("errors"),
        F.to_json(F.struct(F.col("text").alias("content"), "role")).alias("json"))

    calls = base.where(~is_result).select("conv_id", "turn", F.posexplode("tool_calls").alias("call", "c")).select(
        "conv_id", "turn", "call", F.col("c.id").alias("call_id"), F.col("c.name").alias("name"), F.col("c.arguments").alias("raw"))
    known = tools.groupBy("name").agg(F.first("parameters").alias("parameters"))
    results = base.where(is_result).select("conv_id", F.col("turn").cast("long").alias("result_turn"), "text", F.col("tool_call_id").alias("call_id"))
    answered = results.where("call_id is not null").select("conv_id", "call_id").distinct().withColumn("answered", F.lit(True))
    first = calls.where("call_id is not null").groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "call")).alias("first"))

    arguments = F.try_parse_json("raw")
    checked = (
        calls.join(known, "name", "left").join(first, ["conv_id", "call_id"], "left").join(answered, ["conv_id", "call_id"], "left")
        .withColumn("arguments", arguments)
        .withColumn("errors", argument_errors(F.col("arguments"), F.col("parameters")))
        .withColumn("errors", F.concat(
            "errors", F.when(F.col("call_id").isNull(), F.array(F.lit("no identifier")))
            .when(F.col("first") != F.struct("turn", "call"), F.array(F.lit("identifier used before"))).otherwise(F.array().cast("array<string>")))))
    call_json = canonical_json(F.struct(
        F.coalesce(F.col("arguments"), F.to_variant_object(F.struct(F.col("raw").alias("text")))).alias("arguments"),
        F.col("call_id").alias("id"), "name"))
    called = checked.select(
        "conv_id", "turn", F.lit(1).alias("step"), "call", F.lit(None).cast("long").alias("result_turn"), F.lit("call").alias("role"), "call_id",
        F.when(F.size("errors") > 0, "invalid").when(F.col("answered"), "ok").otherwise("unanswered").alias("status"), "errors", call_json.alias("json"))

    linked = results.join(first, ["conv_id", "call_id"], "left").select(
        "conv_id", F.coalesce(F.col("first.turn"), F.col("result_turn")).alias("turn"), F.when(F.col("first").isNull(), 0).otherwise(1).alias("step"),
        F.coalesce(F.col("first.call"), F.lit(-1)).alias("call"), "result_turn", F.lit("tool").alias("role"), "call_id",
        F.when(F.col("first").isNull(), "orphan").otherwise("ok").alias("status"), F.array().cast("array<string>").alias("errors"),
        F.to_json(F.struct(F.col("text").alias("content"), F.lit("tool").alias("role"), F.col("call_id").alias("tool_call_id"))).alias("json"))
    return plain.unionByName(called).unionByName(linked)
