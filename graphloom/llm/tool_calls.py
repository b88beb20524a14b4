"""Link tool calls in conversations to their results and check their arguments.

An assistant message may hold calls as JSON::

    {"tool_calls": [{"id": "c1", "name": "search", "arguments": {"query": "x"}}]}

and a tool message answers one of them::

    {"tool_call_id": "c1", "content": "..."}

An argument may use an earlier result as ``${c1}``.  Calls are joined to
results by identifier, ordered so that each comes after those it uses, checked
against the tools' parameters and written as canonical JSON: no spaces, keys in
order.  An identifier may occur again in a conversation: a result or a
reference then means the latest call before it.  Everything is a DataFrame
function, a join on calls or a window over the uses of one identifier, so a
conversation of any length is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom.session import checkpoint_root

CALL = "struct<tool_calls: array<struct<id: string, name: string, arguments: variant>>>"
RESULT = "struct<tool_call_id: string, content: string>"
REFERENCE = "\\$\\{([^}]+)\\}"


def _json_string(text: Column) -> Column:
    quoted = F.to_json(F.array(text))
    return F.substring(quoted, F.lit(2), F.length(quoted) - 2)


def calls_of(messages: DataFrame) -> DataFrame:
    """(key, conv_id, call_id, turn, place, name, arguments, repeated): every
    call in ``messages``.  ``key`` tells calls apart, and ``repeated`` ones have
    the identifier of an earlier call in their conversation."""
    parsed = messages.where("role = 'assistant' and contains(text, 'tool_calls')").select(
        "conv_id", "turn", F.posexplode(F.from_json("text", CALL)["tool_calls"]).alias("place", "call")).where("call is not null")
    named = parsed.select(F.monotonically_increasing_id().alias("key"), "conv_id", F.col("call.id").alias("call_id"), "turn", "place",
                          F.col("call.name").alias("name"), F.to_json("call.arguments").alias("arguments"))
    same = Window.partitionBy("conv_id", "call_id", F.when(F.col("call_id").isNull(), F.col("key"))).orderBy("turn", "place", "key")
    return named.withColumn("repeated", F.row_number().over(same) > 1)


def results_of(messages: DataFrame) -> DataFrame:
    """(key, conv_id, call_id, result_turn, content): every tool message.  One
    that is not in the expected form has no call_id and is its own content."""
    parsed = messages.where("role = 'tool'").select("conv_id", "turn", "text", F.from_json("text", RESULT).alias("r"))
    plain = F.when(F.col("r.tool_call_id").isNull(), F.col("text"))
    return parsed.select(F.monotonically_increasing_id().alias("key"), "conv_id", F.col("r.tool_call_id").alias("call_id"),
                         F.col("turn").alias("result_turn"), F.coalesce("r.content", plain).alias("content"))


def meant_calls(calls: DataFrame, uses: DataFrame) -> DataFrame:
    """``uses`` (key, conv_id, call_id, turn, place) of identifiers with the key
    of the call that each means, ``used``: the latest one before it, or else the
    first one after it, which is ``early``.  Uses without a call are left out."""
    columns = ["key", "conv_id", "call_id", "turn", "place"]
    both = calls.where("call_id is not null").select(*columns, F.lit(True).alias("is_call")).unionByName(
        uses.where("call_id is not null").select(*columns, F.lit(False).alias("is_call")))
    order = Window.partitionBy("conv_id", "call_id").orderBy("turn", "place", "key", "is_call")
    call = F.when(F.col("is_call"), F.col("key"))
    before = F.last(call, True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    first = F.first(call, True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    found = both.withColumns({"before": before, "first": first}).where("not is_call and first is not null")
    return found.select("key", "turn", F.coalesce("before", "first").alias("used"), F.col("before").isNull().alias("early"))


def depths(calls: DataFrame) -> DataFrame:
    """(key, depth): 0 for calls that use no other, else one more than the
    deepest they use.  Calls on a cycle, or behind one, are missing."""
    key = ["key"]
    names = calls.select(*key)
    references = calls.select("key", "conv_id", "turn", "place", F.explode(
        F.array_distinct(F.regexp_extract_all("arguments", F.lit(REFERENCE), 1))).alias("call_id"))
    uses = meant_calls(calls, references).select("key", "used").checkpoint()
    placed = names.join(uses.select(*key).distinct(), key, "left_anti").withColumn("depth", F.lit(0)).checkpoint()
    while not uses.isEmpty():
        known = uses.join(placed.select(F.col("key").alias("used"), "depth"), "used", "left")
        ready = known.groupBy(*key).agg(F.count_if(F.col("depth").isNull()).alias("open"), (F.max("depth") + 1).alias("depth")).where("open = 0")
        new = ready.select(*key, "depth").checkpoint()
        if new.isEmpty():
            break
        placed = placed.unionByName(new)
        uses = uses.join(new.select(*key), key, "left_anti").checkpoint()
    return placed


def checked_arguments(calls: DataFrame, parameters: DataFrame) -> DataFrame:
    """(key, canonical, errors) for every call.

    ``parameters`` (name, parameter, type, required) lists what each tool takes;
    types are string, integer, number, boolean, array and object.  It describes
    the tools, not the data, and is joined like any table."""
    tools = parameters.groupBy("name").agg(F.sort_array(F.collect_list(F.struct("parameter", "type", "required"))).alias("takes"))
    given = calls.select("key", "name", F.from_json("arguments", "map<string, variant>").alias("given"))
    rows = given.join(tools, "name", "left").select("*", F.array_sort(F.map_keys("given")).alias("keys"))

    def kind(value: Column) -> Column:
        found = F.schema_of_variant(value)
        return F.when(found == "STRING", "string").when(found == "BOOLEAN", "boolean").when(found == "BIGINT", "integer").when(
            found.startswith("DECIMAL") | (found == "DOUBLE"), "number").when(found.startswith("ARRAY"), "array").when(
            found.startswith("OBJECT"), "object").otherwise("null")

    def wrong(p: Column) -> Column:
        own = kind(F.col("given")[p["parameter"]])
        missing = ~F.array_contains("keys", p["parameter"])
        fits = (own == p["type"]) | ((p["type"] == "number") & (own == "integer"))
        return F.when(missing & p["required"], F.concat(F.lit("missing "), p["parameter"])).when(
            ~missing & ~fits, F.concat(F.lit("not "), p["type"], F.lit(": "), p["parameter"]))

    known = F.transform("takes", lambda p: p["parameter"])
    errors = F.when(F.col("takes").isNull(), F.array(F.lit("unknown tool"))).when(
        F.col("given").isNull(), F.array(F.lit("arguments are not an object"))).otherwise(F.concat(
            F.filter(F.transform("takes", wrong), F.isnotnull),
            F.transform(F.array_except("keys", known), lambda k: F.concat(F.lit("unexpected "), k))))
    fields = F.transform("keys", lambda k: F.concat(_json_string(k), F.lit(":"), F.coalesce(F.to_json(F.col("given")[k]), F.lit("null"))))
    return rows.select("key", F.concat(F.lit("{"), F.array_join(F.coalesce(fields, F.array().cast("array<string>")), ","), F.lit("}")).alias("canonical"), errors.alias("errors"))


def link(messages: DataFrame, parameters: DataFrame) -> DataFrame:
    """One row per call or result in ``messages`` (conv_id, turn, role, text).

    Returns conv_id, call_id, name, turn, result_turn, depth, valid, errors and
    ``json``, the call with its result as canonical JSON.  Sorting a
    conversation by depth, turn and call_id puts every call after those it
    uses.  Results without a call and calls without a result are kept and say
    so in ``errors``, as do calls that use each other in a circle, calls that
    repeat an identifier, further results of a call, and calls and results
    without an identifier.  Null conversations, empty texts and assistant
    messages with malformed JSON hold no calls."""
    checkpoint_root(messages.sparkSession)
    rows = messages.select("conv_id", "turn", "role", "text").where("conv_id is not null and text is not null")
    calls, results = calls_of(rows).checkpoint(), results_of(rows).checkpoint()
    linked = calls.drop("arguments", "place").join(checked_arguments(calls, parameters), "key").join(depths(calls), "key", "left")
    # a result at a call's own turn comes after it
    answers = meant_calls(calls, results.withColumn("turn", F.col("result_turn")).withColumn("place", F.lit(2**31 - 1)))
    order = F.row_number().over(Window.partitionBy("used").orderBy("early", "turn", "key"))
    found = results.join(answers.select("key", "used", order.alias("nth")), "key", "left").select(
        # results that are not a call's first stay rows of their own
        F.coalesce(F.when(F.col("nth") == 1, F.col("used")), -1 - F.col("key")).alias("key"), "nth",
        F.col("conv_id").alias("_conv"), F.col("call_id").alias("_call"), "result_turn", "content")
    both = linked.join(found, "key", "full").withColumns({
        "called": F.col("conv_id").isNotNull(), "answered": F.col("_conv").isNotNull(),
        "conv_id": F.coalesce("conv_id", "_conv"), "call_id": F.coalesce("call_id", "_call")})
    called, answered, named = F.col("called"), F.col("answered"), F.col("call_id").isNotNull()
    notes = F.array_compact(F.array(
        F.when(~named, "no identifier"), F.when(F.col("repeated"), "repeated identifier"),
        F.when(~called, F.when(F.col("nth") > 1, "repeated result").otherwise("no call")), F.when(~answered, "no result"),
        F.when(called & F.col("depth").isNull(), "circular"), F.when(F.col("result_turn") < F.col("turn"), "answered before the call")))
    errors = F.concat(F.coalesce("errors", F.array().cast("array<string>")), notes)
    text = F.concat(F.lit('{"arguments":'), F.coalesce("canonical", F.lit("null")), F.lit(',"id":'), _json_string(F.col("call_id")),
                    F.lit(',"name":'), F.coalesce(_json_string(F.col("name")), F.lit("null")),
                    F.lit(',"result":'), F.when(F.col("content").isNull(), "null").otherwise(_json_string(F.col("content"))), F.lit("}"))
    return both.select("conv_id", "call_id", "name", "turn", "result_turn", "depth", (F.size(errors) == 0).alias("valid"), errors.alias("errors"), text.alias("json"))


def tool_parameters(spark: SparkSession, tools: dict[str, dict[str, tuple[str, bool]]]) -> DataFrame:
    """``parameters`` for :func:`link` from {tool: {parameter: (type, required)}}."""
    rows = [(name, p, kind, needed) for name, takes in tools.items() for p, (kind, needed) in takes.items()]
    return spark.createDataFrame(rows, "name string, parameter string, type string, required boolean")
