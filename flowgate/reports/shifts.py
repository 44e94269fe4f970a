"""Comparing every run's rejections with those of all earlier runs, from a lasting audit table."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowgate.context import RunContext
from flowgate.operators.validation import Check, prepare

AUDIT = "started timestamp, code string, rows bigint, failed bigint"
#: Standard errors by which a run's share must differ from the earlier one.
ERRORS = 3
#: Rejections must vary by at least this much, as a variance, for the comparison to tell anything.
LEAST_VARIANCE = 9


def record_runs(df: DataFrame, run: str, started: str, checks: Sequence[Check], audit: str, ctx: RunContext | None = None) -> None:
    """Add the figures of every run in ``df`` to the table ``audit``: its rows, and how many failed each check.

    ``run`` names the column that tells runs apart, ``started`` the one whose least value orders them. The figures
    replace those that the table holds of the same runs, so a repeated run counts once. Each call adds one folder,
    however many runs it records, and readers take the latest figures of every run.
    """
    prepared, failures, _ = prepare(df, checks, ctx)
    counts = [F.count_if(f.predicate).alias(f"failed{i}") for i, f in enumerate(failures)]
    runs = prepared.groupBy(run).agg(F.min(started).alias("started"), F.count(F.lit(1)).alias("rows"), *counts)
    codes = F.array(*(F.struct(F.lit(f.code).alias("code"), F.col(f"failed{i}").alias("failed")) for i, f in enumerate(failures)))
    figures = runs.select(run, "started", "rows", F.inline(codes)).select("started", "code", "rows", "failed", run)
    figures.coalesce(1).write.parquet(f"{audit}/recorded={time.time_ns()}")


def rejection_shifts(spark: SparkSession, run: str, run_type: str, audit: str) -> DataFrame:
    """Per recorded run and code: rows, failed, earlier_share (over all earlier runs together) and changed.

    ``changed`` tells whether the run's share lies further from the earlier one than chance explains. It is null for
    the first run, and where failures are too few or too many to tell.
    """
    recorded = spark.read.schema(f"{AUDIT}, {run} {run_type}, recorded bigint").parquet(audit)
    latest = F.max("recorded").over(Window.partitionBy(run))
    figures = recorded.withColumn("_latest", latest).where("recorded = _latest").drop("recorded", "_latest")
    earlier = Window.partitionBy("code").orderBy("started", run).rowsBetween(Window.unboundedPreceding, -1)
    p, share = F.col("earlier_share"), F.col("failed") / F.col("rows")
    figures = figures.withColumn("_before", F.sum("rows").over(earlier)).withColumn("earlier_share", F.sum("failed").over(earlier) / F.col("_before"))
    error = F.sqrt(p * (1 - p) * (1 / F.col("rows") + 1 / F.col("_before")))
    changed = F.when(F.col("rows") * p * (1 - p) >= LEAST_VARIANCE, F.abs(share - p) > ERRORS * error)
    return figures.select(run, "code", "rows", "failed", "earlier_share", changed.alias("changed"))
