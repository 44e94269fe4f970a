"""Stored specs as a table: parse every document in Spark and check it before running.

``dataflow_specs`` rows hold spec documents as JSON text.  Parsing them with
``from_json`` and the spec schema keeps the work in Spark, so thousands of
stored specs are checked in one distributed job rather than on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowgate.functions.field_functions import known_functions
from flowgate.functions.rules import known_rules
from flowgate.plans.steps import known_steps
from flowgate.sinks.writers import STEMS

SPEC_SCHEMA = (
    "dataflows ARRAY<STRUCT<"
    "name: STRING, "
    "sources: ARRAY<STRUCT<name: STRING, path: STRING, format: STRING>>, "
    "transformations: ARRAY<STRUCT<name: STRING, type: STRING, params: STRUCT<"
    "input: STRING, "
    "validations: ARRAY<STRUCT<field: STRING, validations: ARRAY<STRING>>>, "
    "addFields: ARRAY<STRUCT<name: STRING, function: STRING>>>>>, "
    "sinks: ARRAY<STRUCT<input: STRING, name: STRING, paths: ARRAY<STRING>, format: STRING, saveMode: STRING>>>>"
)
"""The spec format as a Spark schema (keys outside it are ignored)."""


def parsed(specs: DataFrame, id_column: str = "spec_id", json_column: str = "spec_json") -> DataFrame:
    """``(spec_id, spec)`` with the document parsed into :data:`SPEC_SCHEMA`."""
    return specs.select(F.col(id_column).alias("spec_id"), F.from_json(F.col(json_column), SPEC_SCHEMA).alias("spec"))


def dataflows(specs: DataFrame) -> DataFrame:
    """One row per dataflow: ``spec_id``, ``flow_index`` and the dataflow struct ``f``."""
    return parsed(specs).select("spec_id", F.posexplode(F.col("spec.dataflows")).alias("flow_index", "f"))


def _stem(sink: Column) -> Column:
    stem = F.coalesce(sink["name"], F.lit(""))
    for input_name, fixed in reversed(list(STEMS.items())):
        stem = F.when(sink["input"] == F.lit(input_name), F.lit(fixed)).otherwise(stem)
    return stem


def sink_routes(specs: DataFrame) -> DataFrame:
    """Per sink of each dataflow: its input, output stem and ``<path>/<stem>`` targets in order."""
    sinks = dataflows(specs).select(
        "spec_id", F.col("f.name").alias("dataflow"), F.posexplode(F.col("f.sinks")).alias("sink_index", "s")
    )
    stem = _stem(F.col("s"))
    return sinks.select(
        "spec_id",
        "dataflow",
        F.col("sink_index").cast("int").alias("sink_index"),
        F.col("s.input").alias("input"),
        stem.alias("stem"),
        F.transform(F.coalesce(F.col("s.paths"), F.array().cast("array<string>")),
                    lambda p: F.concat(p, F.lit("/"), stem)).alias("targets"),
    )


def _literal_array(values) -> Column:
    return F.array(*[F.lit(v) for v in sorted(values)]) if values else F.array().cast("array<string>")


def _published(step: Column, known: Column) -> Column:
    """Names a step publishes: nothing when its type is unknown."""
    return (
        F.when(step["type"] == F.lit("validate_fields"),
               F.array(F.lit("validation_ok"), F.lit("validation_ko"),
                       F.concat(step["name"], F.lit("_ok")), F.concat(step["name"], F.lit("_ko"))))
        .when(F.array_contains(known, step["type"]), F.array(step["name"]))
        .otherwise(F.array().cast("array<string>"))
    )


def lint(specs: DataFrame) -> DataFrame:
    """Every problem of every stored spec: ``spec_id``, ``dataflow``, ``kind``, ``detail``.

    Kinds: ``no_dataflows``; ``unknown_step_type`` (``step:type``);
    ``unknown_rule`` (``field:rule``); ``unknown_function`` (``column:function``);
    ``unresolved_input`` (``step:input`` or ``sink:input``) when the name is
    neither a source nor published by an earlier step of a known type;
    ``empty_paths`` (the sink name); ``case_clash`` (``a/b``) for added fields
    whose names are equal ignoring case, in list order.
    """
    steps_known = _literal_array(known_steps())
    rules_known = _literal_array(known_rules())
    functions_known = _literal_array(known_functions())

    spec_rows = parsed(specs)
    empty = spec_rows.where(F.coalesce(F.size("spec.dataflows"), F.lit(0)) <= 0).select(
        "spec_id", F.lit(None).cast("string").alias("dataflow"), F.lit("no_dataflows").alias("kind"), F.lit("").alias("detail"))

    flows = dataflows(specs).select(
        "spec_id",
        F.col("f.name").alias("dataflow"),
        F.transform(F.coalesce(F.col("f.sources"), F.array()), lambda s: s["name"]).alias("source_names"),
        F.coalesce(F.col("f.transformations"), F.array()).alias("steps"),
        F.coalesce(F.col("f.sinks"), F.array()).alias("sinks"),
    ).withColumn("published", F.transform("steps", lambda t: _published(t, steps_known)))

    steps = flows.select(
        "spec_id", "dataflow", "source_names", "published", F.posexplode("steps").alias("i", "t"))
    prior = F.array_union(F.col("source_names"), F.flatten(F.slice("published", 1, F.col("i"))))
    step_problems = steps.select(
        "spec_id",
        "dataflow",
        F.explode(F.array(
            F.when(~F.array_contains(steps_known, F.col("t.type")),
                   F.struct(F.lit("unknown_step_type").alias("kind"),
                            F.concat_ws(":", F.col("t.name"), F.col("t.type")).alias("detail"))),
            F.when(F.col("t.params.input").isNotNull() & ~F.array_contains(prior, F.col("t.params.input")),
                   F.struct(F.lit("unresolved_input").alias("kind"),
                            F.concat_ws(":", F.col("t.name"), F.col("t.params.input")).alias("detail"))),
        )).alias("p"),
    ).where(F.col("p").isNotNull()).select("spec_id", "dataflow", "p.kind", "p.detail")

    validations = steps.where(F.col("t.type") == "validate_fields").select(
        "spec_id", "dataflow", F.explode(F.coalesce(F.col("t.params.validations"), F.array())).alias("v"))
    rule_problems = validations.select(
        "spec_id", "dataflow", F.col("v.field").alias("field"),
        F.explode(F.coalesce(F.col("v.validations"), F.array())).alias("rule"),
    ).where(~F.array_contains(rules_known, F.col("rule"))).select(
        "spec_id", "dataflow", F.lit("unknown_rule").alias("kind"), F.concat_ws(":", "field", "rule").alias("detail"))

    added = steps.where(F.col("t.type") == "add_fields").select(
        "spec_id", "dataflow", F.col("i"), F.coalesce(F.col("t.params.addFields"), F.array()).alias("fields"))
    function_problems = added.select("spec_id", "dataflow", F.explode("fields").alias("a")).where(
        ~F.array_contains(functions_known, F.col("a.function"))
    ).select("spec_id", "dataflow", F.lit("unknown_function").alias("kind"),
             F.concat_ws(":", F.col("a.name"), F.col("a.function")).alias("detail"))
    pairs = added.select("spec_id", "dataflow", "fields", F.posexplode("fields").alias("j", "later")).select(
        "spec_id", "dataflow", F.col("later.name").alias("later_name"),
        F.filter(F.slice("fields", 1, F.col("j")),
                 lambda a: F.lower(a["name"]) == F.lower(F.col("later.name"))).alias("earlier"),
    )
    clash_problems = pairs.select("spec_id", "dataflow", "later_name", F.explode("earlier").alias("a")).select(
        "spec_id", "dataflow", F.lit("case_clash").alias("kind"),
        F.concat_ws("/", F.col("a.name"), F.col("later_name")).alias("detail"))

    all_published = F.array_union(F.col("source_names"), F.flatten(F.col("published")))
    sinks = flows.select("spec_id", "dataflow", all_published.alias("known_inputs"), F.explode("sinks").alias("s"))
    sink_problems = sinks.select(
        "spec_id",
        "dataflow",
        F.explode(F.array(
            F.when(~F.array_contains(F.col("known_inputs"), F.col("s.input")),
                   F.struct(F.lit("unresolved_input").alias("kind"),
                            F.concat_ws(":", F.col("s.name"), F.col("s.input")).alias("detail"))),
            F.when(F.coalesce(F.size("s.paths"), F.lit(0)) <= 0,
                   F.struct(F.lit("empty_paths").alias("kind"), F.coalesce(F.col("s.name"), F.lit("")).alias("detail"))),
        )).alias("p"),
    ).where(F.col("p").isNotNull()).select("spec_id", "dataflow", "p.kind", "p.detail")

    return (
        empty.unionByName(step_problems).unionByName(rule_problems).unionByName(function_problems)
        .unionByName(clash_problems).unionByName(sink_problems)
    )
