"""Format conversations with tool calls as canonical JSON lines.

Calls and results are joined by their identifier, arguments are checked against
the tool's parameters, and messages are put in an order in which every call
follows the call it builds on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casebook.sources.storage import materialise

KEY = ["conv_id", "call_id"]


def call_levels(steps: DataFrame) -> DataFrame:
    """conv_id, call_id and level: the most calls a call builds on, one after another; NULL for calls that need a circle.

    ``steps`` has a row (conv_id, call_id, after) for every earlier call that a
    call builds on, or one with a NULL; a name that is no call of the
    conversation counts as none. Along calls with one earlier call, every round
    doubles the distance looked back, so a chain of a million calls takes twenty
    rounds. Calls that join several others are then settled after what they join.
    """
    known = steps.select(*KEY).distinct()
    links = materialise(steps.select(*KEY, F.col("after").alias("up")).distinct().join(
        known.select("conv_id", F.col("call_id").alias("up")), ["conv_id", "up"]).select(*KEY, "up"))
    single = links.groupBy(*KEY).agg(F.count("*").alias("n"), F.min("up").alias("up")).select(*KEY, "n", F.when(F.col("n") == 1, F.col("up")).alias("up"))
    # top is where the single links end: a call that builds on none, or on several.
    chains = materialise(known.join(single, KEY, "left").select(
        *KEY, F.coalesce(F.col("n") > 1, F.lit(False)).alias("joins"), "up", F.when(F.col("up").isNull(), F.col("call_id")).alias("top"),
        F.when(F.col("up").isNull(), 0).otherwise(1).cast("long").alias("level")))
    rounds, total = 0, chains.count()
    while 1 << rounds <= total and not chains.where("up is not null").isEmpty():
        above = chains.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("top").alias("end"), F.col("level").alias("more"))
        chains = materialise(chains.join(above, ["conv_id", "up"], "left").select(
            *KEY, "joins", F.col("next").alias("up"), F.coalesce("top", "end").alias("top"), (F.col("level") + F.coalesce("more", F.lit(0))).alias("level")))
        rounds += 1
    if chains.where("joins").isEmpty():
        return chains.select(*KEY, F.when(F.col("up").isNull(), F.col("level")).alias("level"))
    joined = materialise(links.join(chains.where("joins").select(*KEY), KEY).join(
        chains.select("conv_id", F.col("call_id").alias("up"), "top", "level"), ["conv_id", "up"]).select(*KEY, "top", (F.col("level") + 1).alias("level")))
    settled = chains.where("not joins and top = call_id").select("conv_id", "top", F.lit(0).cast("long").alias("base"))
    while True:
        ready = materialise(joined.join(settled, ["conv_id", "top"], "left").groupBy(*KEY).agg(
            F.max(F.col("level") + F.col("base")).alias("base"), F.count_if(F.col("base").isNull()).alias("open")).where("open = 0")
            .select("conv_id", F.col("call_id").alias("top"), "base"))
        if ready.isEmpty():
            break
        settled = settled.union(ready)
        joined = materialise(joined.join(ready.select("conv_id", F.col("top").alias("call_id")), KEY, "left_anti"))
    return chains.join(settled, ["conv_id", "top"], "left").select(*KEY, (F.col("level") + F.col("base")).alias("level"))


def format_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame, messages: DataFrame | None = None,
                      links: DataFrame | None = None) -> DataFrame:
    """One row per call: conv_id, call_id, level, problem and the call with its result as canonical ``json``.

    ``calls`` has conv_id, call_id, after, tool and arguments (JSON text),
    ``results`` conv_id, call_id and content, ``tools`` tool and parameters
    (array of name, type, required; types as Spark names them in a variant).
    ``messages`` without a call, such as system prompts, have conv_id, call_id,
    after, role and content. They share the calls' identifiers and order, and
    give one row each, with content, id and role in ``json``. ``links`` (conv_id,
    call_id, after) names further earlier calls that a call builds on.
    Rows in order of conv_id, level and call_id are in a valid order.

    Canonical JSON has sorted keys and no optional white space. problem names
    the first of: repeated identifier, circular, unknown tool, invalid arguments
    (no JSON object, a missing, unknown or mistyped parameter), no result; else
    it is NULL. Equal rows count once. Calls, results or messages that differ
    under one identifier give a row for each combination. Rows without conv_id
    or call_id are left out, as are results without a call.
    """
    named = " and ".join(f"{k} is not null" for k in KEY)
    calls = calls.where(named).select(*KEY, "after", "tool", "arguments").distinct()
    results = results.where(named).select(*KEY, "content").distinct()
    tools = tools.groupBy("tool").agg(F.min("parameters").alias("parameters"))
    steps = calls.select(*KEY, "after")
    if messages is not None:
        messages = messages.where(named)
        steps = steps.union(messages.select(*KEY, "after"))
    if links is not None:
        steps = steps.union(links.select(*KEY, "after").join(steps.select(*KEY), KEY, "left_semi"))
    levels = call_levels(steps)
    joined = calls.drop("after").distinct().join(levels, KEY).join(results, KEY, "left").join(tools, "tool", "left")
    parsed = F.try_parse_json("arguments")
    is_object = F.startswith(F.schema_of_variant(parsed), F.lit("OBJECT"))
    joined = joined.withColumn("parsed", F.when(is_object, parsed)).withColumn(
        "given", F.col("parsed").cast("map<string, variant>"))
    fits = F.forall("parameters", lambda p: F.when(
        F.map_contains_key("given", p["name"]), F.schema_of_variant(F.element_at("given", p["name"])) == p["type"]).otherwise(~p["required"]))
    known = F.size(F.array_except(F.map_keys("given"), F.col("parameters.name"))) == 0
    problem = (F.when(F.col("level").isNull(), "circular").when(F.col("parameters").isNull(), "unknown tool")
               .when(~F.coalesce(fits & known, F.lit(False)), "invalid arguments").when(F.col("content").isNull(), "no result"))
    # Fields are listed in the order of their names; to_json of a variant sorts the keys of the arguments.
    text = lambda name: F.coalesce(F.regexp_extract(F.to_json(F.struct(F.col(name).alias("v"))), r"(?s)^\{\"v\":(.*)\}$", 1), F.lit(""))
    value = lambda name: F.when(F.col(name).isNull(), "null").otherwise(text(name))
    body = F.concat(F.lit('{"arguments":'), F.coalesce(F.to_json("parsed"), F.lit("null")), F.lit(',"id":'), value("call_id"),
                    F.lit(',"result":'), value("content"), F.lit(',"tool":'), value("tool"), F.lit("}"))
    formatted = joined.select(*KEY, "level", problem.alias("problem"), body.alias("json"))
    if messages is not None:
        body = F.concat(F.lit('{"content":'), value("content"), F.lit(',"id":'), value("call_id"), F.lit(',"role":'), value("role"), F.lit("}"))
        formatted = formatted.union(messages.select(*KEY, "role", "content").distinct().join(levels, KEY).select(
            *KEY, "level", F.when(F.col("level").isNull(), "circular").alias("problem"), body.alias("json")))
    repeated = F.count("*").over(Window.partitionBy(*KEY)) > 1
    return formatted.withColumn("problem", F.when(repeated, "repeated identifier").otherwise(F.col("problem")))
