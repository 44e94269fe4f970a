"""Jobs over the stored dataflow specs (``dataflow_specs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowgate.jobs.common import table
from flowgate.plans.catalog import lint, sink_routes


def sink_naming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sink of every stored spec (all versions): its output stem and destination folders."""
    return sink_routes(table(spark, data_dir, "dataflow_specs"))


def spec_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unknown name, unresolved input and suspicious setting in the stored specs."""
    return lint(table(spark, data_dir, "dataflow_specs"))
