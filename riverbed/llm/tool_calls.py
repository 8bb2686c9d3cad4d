"""Tool calls of conversations: linked to their results, ordered, validated and serialised."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.llm.components import checkpointed


class Parameter(NamedTuple):
    """An argument that a tool takes: a JSON type (string, integer, number, boolean, array, object)."""

    type: str
    required: bool = True


#: Tool names with their parameters.
Schemas = dict[str, dict[str, Parameter]]

_TYPES = {
    "string": r"STRING", "integer": r"BIGINT|DECIMAL\(\d+,0\)", "number": r"BIGINT|DOUBLE|DECIMAL\(\d+,\d+\)",
    "boolean": r"BOOLEAN", "array": r"ARRAY<.*", "object": r"OBJECT<.*",
}


def argument_errors(name: Column, arguments: Column, schemas: Schemas) -> Column:
    """What is wrong with a call's arguments (JSON text): an empty list if nothing is."""
    parsed = F.try_parse_json(arguments)
    keys = F.json_object_keys(arguments)
    checks = F.when(F.coalesce(~name.isin(*schemas), F.lit(True)), F.array(F.lit("unknown tool")))
    checks = checks.when(parsed.isNull() | keys.isNull(), F.array(F.lit("arguments are no JSON object")))
    for tool, parameters in schemas.items():
        found = [F.transform(F.array_except(keys, F.array(*map(F.lit, parameters)).cast("array<string>")),
                             lambda key: F.concat(F.lit("unexpected "), key))]
        for key, wanted in parameters.items():
            kind = F.schema_of_variant(F.try_variant_get(parsed, f"$['{key}']", "variant"))
            missing = F.lit(f"missing {key}") if wanted.required else F.lit(None).cast("string")
            found.append(F.array(F.when(~F.array_contains(keys, key), missing).when(
                ~F.coalesce(kind, F.lit("VOID")).rlike(f"^(?:{_TYPES[wanted.type]})$"), F.lit(f"{key} is no {wanted.type}"))))
        checks = checks.when(name == tool, F.array_compact(F.concat(*found)))
    return checks


def _levels(calls: DataFrame) -> DataFrame:
    """How many calls must come before each call: the length of its chain of ``after``.

    Each round joins every call to the one that its chain has reached and adds
    that one's own way, so a chain of n calls takes log2(n) rounds.  Calls on a
    circle, or behind one, have no place in any order and get a null level.
    """
    chains = calls.select("conv", "call", F.when(F.col("after").isNotNull(), F.col("after")).alias("reached"),
                          F.when(F.col("after").isNull(), 0).otherwise(1).alias("level"))
    known = chains.select("conv", F.col("call").alias("reached"), F.lit(True).alias("known"))
    chains = chains.join(known, ["conv", "reached"], "left").select(
        "conv", "call", F.when(F.col("known"), F.col("reached")).alias("reached"),
        F.when(F.col("known"), F.col("level")).otherwise(0).alias("level"))
    chains, left = checkpointed(chains), None
    while (now := chains.where("reached is not null").count()) and now != left:
        left = now
        further = chains.select("conv", F.col("call").alias("reached"), F.col("reached").alias("next"),
                                F.col("level").alias("more"))
        # levels on a circle would double for ever; they are of no use
        added = F.least(F.col("level") + F.coalesce("more", F.lit(0)), F.lit(1 << 30))
        chains = checkpointed(chains.join(further, ["conv", "reached"], "left").select(
            "conv", "call", F.col("next").alias("reached"), added.alias("level")))
    return chains.select("conv", "call", F.when(F.col("reached").isNull(), F.col("level")).alias("level"))


def link_tool_calls(messages: DataFrame, schemas: Schemas) -> DataFrame:
    """Link the calls and results of tools, and write each as one line of canonical JSON.

    ``messages`` has ``conv_id, turn, role, text, call_id, name, arguments,
    after``.  A row with role ``tool`` is a result, any other with a ``name`` is
    a call; the rest, and extra columns, are ignored.  ``after`` names a call of
    the same conversation whose result the arguments use.

    Returns a row per call and per result.  ``status`` is ``linked``,
    ``unanswered`` (a call without result), ``orphan`` (a result without call, or
    a row without conversation or id), ``repeated`` (not the earliest with its
    id) or ``circular``.  Sorting a conversation by ``step, turn`` puts each
    result after its call and each call after the results it uses.  ``errors``
    lists what its tool's schema forbids in a call's arguments.  In ``line``
    keys are sorted at every level, without spaces; arguments that are no JSON
    object are null there.

    Calls and results meet in joins on conversation and id, after both sides
    were reduced to one row per id, so repeated ids don't multiply.
    """
    is_result = F.coalesce(F.col("role") == "tool", F.lit(False))
    rows = messages.where(is_result | F.col("name").isNotNull()).select(
        F.col("conv_id").alias("conv"), F.col("call_id").alias("call"), "turn", is_result.alias("result"), "text",
        "name", "arguments", "after", F.xxhash64("turn", "text", "name", "arguments", "after").alias("mark"))
    # equal rows are counted, then numbered, so that one of them can be told from the rest
    rows = rows.groupBy(rows.columns).count().withColumn(
        "copy", F.explode(F.sequence(F.lit(1).cast("long"), "count"))).drop("count")
    firsts = (rows.where("conv is not null and call is not null")
              .groupBy("conv", "call").agg(*(
                  F.min(F.when(F.col("result") == side, F.struct("turn", "mark"))).alias(name)
                  for name, side in (("first_call", False), ("first_result", True)))))
    chained = (rows.where("not result and conv is not null and call is not null")
               .groupBy("conv", "call").agg(F.min(F.struct("turn", "mark", "after"))["after"].alias("after")))
    known = rows.join(firsts, ["conv", "call"], "left").join(_levels(chained), ["conv", "call"], "left")
    first = F.when(F.col("result"), F.col("first_result")).otherwise(F.col("first_call"))
    other = F.when(F.col("result"), F.col("first_call")).otherwise(F.col("first_result"))
    status = (F.when(first.isNull(), "orphan").when((first["mark"] != F.col("mark")) | (F.col("copy") > 1), "repeated")
              .when(other.isNull(), F.when(F.col("result"), "orphan").otherwise("unanswered"))
              .when(F.col("level").isNull(), "circular").otherwise("linked"))
    errors = F.when(~F.col("result"), argument_errors(F.col("name"), F.col("arguments"), schemas))
    arguments = F.when(F.json_object_keys("arguments").isNotNull(), F.try_parse_json("arguments"))
    line = F.when(F.col("result"), F.to_json(F.struct(
        F.col("text").alias("content"), F.lit("tool").alias("role"), F.col("call").alias("tool_call_id")),
        {"ignoreNullFields": "false"})).otherwise(F.to_json(F.struct(
            arguments.alias("arguments"), F.col("call").alias("id"), "name", F.lit("assistant").alias("role")),
            {"ignoreNullFields": "false"}))
    return known.select(
        F.col("conv").alias("conv_id"), F.col("call").alias("call_id"), "turn",
        F.when(F.col("result"), "result").otherwise("call").alias("kind"), status.alias("status"),
        (2 * F.col("level") + F.col("result").cast("int")).alias("step"), errors.alias("errors"), line.alias("line"))
