"""Linking the tool calls of chats with their results.

A call and its result stand in different messages and share an identifier.
They are joined, put in an order in which every call follows those whose
results it uses, checked against the tool's schema, and written as canonical
JSON: sorted keys, no white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.plans.common import materialize

#: How arguments name the result of another call of the conversation: ``${identifier}``.
REFERENCE = r"\$\{([^}]+)\}"

_KEY = ["conv_id", "call_id"]


def parse_arguments(text: Column) -> Column:
    """A JSON object as a variant; null for anything else, also for text after the object.

    A mark is put behind the text inside an array.  Only if the text is one
    whole value does the array hold two elements with the mark last.
    """
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]')))
    whole = (F.try_variant_get(both, "$[1]", "string") == "end") & F.try_variant_get(both, "$[2]", "string").isNull()
    value = F.try_variant_get(both, "$[0]", "variant")
    return F.when(whole & F.schema_of_variant(value).startswith("OBJECT"), value)


def _problem(arguments: Column, fields: Column) -> Column:
    """First field, by name, that is missing, unknown or of another type than the schema says."""
    kinds = F.transform_values(F.from_json(F.to_json(arguments), "map<string,variant>"),
                               lambda _, v: F.regexp_extract(F.schema_of_variant(v), "^[A-Z]+", 0))
    given = F.coalesce(kinds, F.create_map().cast("map<string,string>"))
    expected = F.map_from_entries(F.transform(fields, lambda f: F.struct(f["field"], f["type"])))
    bad = F.filter(fields, lambda f: F.when(F.map_contains_key(given, f["field"]), ~_fits(given[f["field"]], f["type"]))
                   .otherwise(f["required"]))
    unknown = F.filter(F.map_keys(given), lambda name: ~F.map_contains_key(expected, name))
    return F.array_min(F.concat(F.transform(bad, lambda f: f["field"]), unknown))


def _fits(kind: Column, type_: Column) -> Column:
    numbers = F.array(*map(F.lit, ("BIGINT", "DECIMAL", "DOUBLE", "FLOAT")))
    return (F.when(type_ == "string", kind == "STRING").when(type_ == "integer", kind == "BIGINT")
            .when(type_ == "number", F.array_contains(numbers, kind)).when(type_ == "boolean", kind == "BOOLEAN")
            .when(type_ == "array", kind == "ARRAY").when(type_ == "object", kind == "OBJECT").otherwise(False))


def _steps(calls: DataFrame) -> DataFrame:
    """Step of each call: one more than the highest step of the calls whose results it uses.

    Each round settles the calls that wait for no other, so there are as many
    rounds as calls in the longest chain.  Calls in a circle get no step.
    """
    uses = (calls.select(*_KEY, F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(REFERENCE), 1))).alias("used"))
            .join(calls.select("conv_id", F.col("call_id").alias("used")), ["conv_id", "used"]))
    uses = materialize(uses, "uses")
    steps = materialize(calls.select(*_KEY).join(uses, _KEY, "left_anti").withColumn("step", F.lit(0)), "steps")
    settled, latest, step = steps, steps, 0
    while not uses.isEmpty() and not latest.isEmpty():
        step += 1
        done = latest.select("conv_id", F.col("call_id").alias("used"))
        left = materialize(uses.join(done, ["conv_id", "used"], "left_anti"), "uses")
        latest = materialize(uses.select(*_KEY).distinct().join(left, _KEY, "left_anti").withColumn("step", F.lit(step)), "steps")
        settled, uses = settled.unionByName(latest), left
    return settled


def link_tool_calls(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per tool call, and one per result without a call.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` (array
    of ``id``, ``name`` and ``arguments`` as JSON text) and ``tool_call_id``, set on
    messages that hold a result.  ``schemas`` has a row per tool and field: ``name``,
    ``field``, ``type`` (a JSON type) and ``required``.

    Returns ``conv_id``, ``call_id``, ``name``, ``turn`` and ``call_index`` (where the
    call stands), ``step``, ``status``, ``problem`` and ``json``.  Sorting a conversation
    by ``step``, ``turn`` and ``call_index`` puts every call behind those it uses.
    ``status`` is the first that holds of:

    - ``no_call``: a result whose identifier no call has
    - ``bad_json``: the arguments are not one JSON object, or repeat a key
    - ``unknown_tool``: no schema
    - ``bad_arguments``: ``problem`` names the first field that is missing, unknown or of a wrong type
    - ``circular``: the call uses its own result, directly or through others
    - ``no_result``
    - ``linked``

    A repeated identifier counts where it first stands in the conversation, for
    calls as for results.  Null conversations and identifiers link with nothing.
    """
    told = (messages.select("conv_id", "turn", F.posexplode("tool_calls").alias("call_index", "call"))
            .select("conv_id", "turn", "call_index", F.col("call.id").alias("call_id"), F.col("call.name").alias("name"),
                    F.col("call.arguments").alias("arguments")))
    place = F.struct("turn", "call_index", "name", "arguments")
    named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    calls = told.where(named).groupBy(*_KEY).agg(F.min(place).alias("first")).select(*_KEY, "first.*")
    calls = materialize(calls, "calls")
    results = (messages.where("tool_call_id is not null and conv_id is not null")
               .groupBy("conv_id", F.col("tool_call_id").alias("call_id"))
               .agg(F.min(F.struct("turn", "text")).alias("result")))
    fields = schemas.groupBy("name").agg(F.sort_array(F.collect_set(F.struct("field", "type", "required"))).alias("fields"))

    linked = (calls.withColumn("called", F.lit(True)).join(results, _KEY, "full")
              .join(_steps(calls), _KEY, "left").unionByName(told.where(~named).withColumn("called", F.lit(True)), True)
              .join(fields, "name", "left").withColumn("parsed", parse_arguments(F.col("arguments"))))
    linked = linked.withColumn("problem", F.when(F.col("parsed").isNotNull() & F.col("fields").isNotNull(),
                                                 _problem(F.col("parsed"), F.col("fields"))))
    status = (F.when(F.col("called").isNull(), "no_call").when(F.col("parsed").isNull(), "bad_json")
              .when(F.col("fields").isNull(), "unknown_tool").when(F.col("problem").isNotNull(), "bad_arguments")
              .when(F.col("step").isNull() & named, "circular").when(F.col("result").isNull(), "no_result").otherwise("linked"))
    text = F.to_json(F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), "name",
                              F.col("result.text").alias("result")), {"ignoreNullFields": "false"})
    return linked.select("conv_id", "call_id", "name", F.coalesce("turn", "result.turn").alias("turn"), "call_index", "step",
                         status.alias("status"), "problem", text.alias("json"))
