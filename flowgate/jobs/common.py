"""Helpers shared by the jobs: tables and stored specs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgate.plans.spec import Spec, parse_spec
from flowgate.workspace import read_table

PERSON_SOURCE = "person_inputs"


_TABLES: dict[tuple[int, str, str], DataFrame] = {}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the project's input tables.  They are immutable inputs, so the planned
    DataFrame (not its data) is reused across jobs of one session."""
    key = (id(spark.sparkContext._jsc), os.path.abspath(data_dir), name)
    df = _TABLES.get(key)
    if df is None:
        df = _TABLES[key] = read_table(spark, data_dir, name)
    return df


def latest_specs(specs: DataFrame) -> DataFrame:
    """The highest version of each ``spec_name``."""
    best = F.max_by(F.struct("spec_id", "spec_json", "version"), F.col("version"))
    return specs.groupBy("spec_name").agg(best.alias("s")).select("spec_name", "s.*")


def stored_spec(spark: SparkSession, data_dir: str, spec_name: str, version: int) -> Spec:
    """Parse one stored spec document (a single small control row read on the driver)."""
    row = (
        table(spark, data_dir, "dataflow_specs")
        .where((F.col("spec_name") == spec_name) & (F.col("version") == version))
        .select("spec_json")
        .first()
    )
    if row is None:
        raise KeyError(f"no stored spec {spec_name!r} version {version}")
    return parse_spec(row["spec_json"])
