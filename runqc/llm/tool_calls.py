"""Tool calls of chat conversations, linked to their results and put in order.

Calls and results meet in a hash join on conversation and call id.  A call may
need the results of other calls; its ``step`` is one more than the highest
step it needs, so sorting by step and turn is a topological order.  Arguments
are checked against the tool's schema, and every linked call is serialised as
canonical JSON: keys sorted at every depth, no spaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runqc.llm.tasks import Staged

# How each schema type shows in the description that Spark gives of a JSON value.
_TYPES = {
    "string": "^STRING$",
    "integer": "^BIGINT$",
    "number": "^(BIGINT|DOUBLE|DECIMAL.*)$",
    "boolean": "^BOOLEAN$",
    "object": "^OBJECT.*$",
    "array": "^ARRAY.*$",
}

_KEY = ["conv_id", "call_id"]


def call_steps(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, step) of every call that can run at all.

    ``calls`` has unique conv_id and call_id, and needs (an array of call ids
    of the conversation, or null).  A call that waits for itself, for a missing
    call or for one that cannot run has no step.  One round solves one step of
    all conversations, so the rounds are as many as the longest chain of needs.
    """
    waits = calls.select(*_KEY, F.explode(F.array_distinct("needs")).alias("needed"))
    waits = Staged(waits, "needs").rows
    free = calls.where(F.coalesce(F.size(F.array_distinct("needs")), F.lit(0)) <= 0)
    solved = Staged(free.select(*_KEY, F.lit(0).alias("step")), "steps").rows
    newest = solved
    while not waits.isEmpty() and not newest.isEmpty():
        done = solved.select("conv_id", F.col("call_id").alias("needed"), "step")
        ready = (
            waits.join(done, ["conv_id", "needed"], "left")
            .groupBy(*_KEY)
            .agg(F.max("step").alias("highest"), F.count_if(F.col("step").isNull()).alias("open"))
            .where("open = 0")
        )
        newest = Staged(ready.select(*_KEY, (F.col("highest") + 1).alias("step")), "steps").rows
        solved = solved.unionByName(newest)
        waits = Staged(waits.join(newest, _KEY, "left_anti"), "needs").rows
    return solved


def argument_errors(given: Column, parameters: Column) -> Column:
    """What is wrong with parsed arguments, as a sorted array of short texts.

    ``given`` maps argument names to JSON values (null if the text is no JSON
    object), ``parameters`` is an array of (name, type, required), null for an
    unknown tool.
    """

    def wrong(p: Column) -> Column:
        kind = F.schema_of_variant(F.element_at(given, p["name"]))
        fits = F.lit(False)
        for name, pattern in _TYPES.items():
            fits = fits | ((p["type"] == name) & kind.rlike(pattern))
        return F.map_contains_key(given, p["name"]) & ~F.coalesce(fits, F.lit(False))

    missing = F.filter(parameters, lambda p: p["required"] & ~F.map_contains_key(given, p["name"]))
    names = F.transform(parameters, lambda p: p["name"])
    unknown = F.array_except(F.map_keys(given), names)
    found = F.concat(
        F.transform(missing, lambda p: F.concat(F.lit("missing "), p["name"])),
        F.transform(unknown, lambda name: F.concat(F.lit("unknown "), name)),
        F.transform(F.filter(parameters, wrong), lambda p: F.concat(F.lit("type of "), p["name"])),
    )
    return (
        F.when(parameters.isNull(), F.array(F.lit("unknown tool")))
        .when(given.isNull(), F.array(F.lit("no JSON object")))
        .otherwise(F.array_sort(found))
    )


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call id of a conversation, with what came of it.

    ``calls``: conv_id, call_id, turn, tool, arguments (JSON text), needs.
    ``results``: conv_id, call_id, turn, content.
    ``schemas``: tool, name, type, required; one row per parameter, and one
    with a null name for a tool without any.

    Of rows that repeat a call id the first turn counts, for calls and results
    alike.  Calls without a result and results without a call stay, with nulls
    on the other side.  Rows with a null conv_id or call_id link to nothing and
    are dropped.  Columns: conv_id, call_id, turn, result_turn, tool, step,
    errors, valid (answered after the call, in order and without errors) and
    message (canonical JSON).
    """
    def first_rows(rows: DataFrame, *columns: str) -> DataFrame:
        first = F.min(F.struct("turn", *columns)).alias("first")
        return rows.dropna(subset=_KEY).groupBy(*_KEY).agg(first).select(*_KEY, "first.*")

    asked = Staged(first_rows(calls, "tool", "arguments", "needs"), "calls").rows
    answers = first_rows(results, "content").withColumnRenamed("turn", "result_turn")
    parameter = F.when(F.col("name").isNotNull(), F.struct("name", "type", "required"))
    tools = schemas.groupBy("tool").agg(F.collect_list(parameter).alias("parameters"))
    parsed = F.try_parse_json("arguments")
    checked = (
        asked.join(call_steps(asked.select(*_KEY, "needs")), _KEY, "left")
        .join(tools, "tool", "left")
        .withColumn("parsed", parsed)
        .withColumn("given", F.try_variant_get("parsed", "$", "map<string,variant>"))
        .withColumn("errors", argument_errors(F.col("given"), F.col("parameters")))
    )
    linked = checked.join(answers, _KEY, "full")
    record = F.to_json(F.struct("call_id", "tool", F.col("parsed").alias("arguments"), F.col("content").alias("result")))
    in_order = F.col("step").isNotNull() & (F.col("result_turn") > F.col("turn")) & (F.size("errors") == 0)
    return linked.select(
        *_KEY,
        "turn",
        "result_turn",
        "tool",
        "step",
        "errors",
        F.coalesce(in_order, F.lit(False)).alias("valid"),
        F.to_json(F.parse_json(record)).alias("message"),
    )
