"""Data-quality reports over validated datasets.

Nearly all of them are single aggregations: predicates are summed as 0/1 columns, so
Spark combines partial counts map-side and shuffles one small row per group and
partition, however hot a group is.  Nothing is exploded per row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from flowgate.context import RunContext
from flowgate.functions.rules import get_rule
from flowgate.operators.validation import Check, Failure, any_failed, prepare


def utc_wall_clock(ts: Column) -> Column:
    """A zoned timestamp as its UTC wall-clock time, whatever the session time zone."""
    seconds = F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1_000_000)
    since_epoch = F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since_epoch


def _count_if(predicate: Column) -> Column:
    return F.sum(F.when(predicate, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def failures_per_check(df: DataFrame, checks: Sequence[Check], ctx: RunContext | None = None) -> DataFrame:
    """One row per resolved check, in declared order: ``field``, ``code``, ``failures``."""
    ctx = ctx or RunContext()
    prepared, failures, _ = prepare(df, checks, ctx)
    resolved = _resolved_checks(checks, failures, ctx)
    counts = prepared.agg(*[_count_if(f.predicate).alias(f"c{i}") for i, f in enumerate(failures)])
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c.field).alias("field"), F.lit(f.code).alias("code"), F.col(f"c{i}").alias("failures"))
                    for i, (c, f) in enumerate(zip(resolved, failures))
                ]
            )
        )
    )


def _resolved_checks(checks: Sequence[Check], failures: Sequence[Failure], ctx: RunContext) -> list[Check]:
    known = [c for c in checks if get_rule(c.rule, ctx.rules) is not None]
    assert len(known) == len(failures)
    return known


def code_counts(df: DataFrame, checks: Sequence[Check], ctx: RunContext | None = None) -> DataFrame:
    """Rows carrying each code, and that count over all input rows.

    A row with several codes counts for each; a code carried by two checks
    counts once per check.  Codes that never occur are left out.
    """
    prepared, failures, _ = prepare(df, checks, ctx)
    codes = list(dict.fromkeys(f.code for f in failures))
    aggs = [F.count(F.lit(1)).alias("total")]
    for i, code in enumerate(codes):
        hits = [F.when(f.predicate, F.lit(1)).otherwise(F.lit(0)) for f in failures if f.code == code]
        total = hits[0]
        for h in hits[1:]:
            total = total + h
        aggs.append(F.sum(total).cast("bigint").alias(f"c{i}"))
    row = prepared.agg(*aggs)
    if not codes:
        return row.select(F.lit(None).cast("string").alias("code"), F.lit(0).cast("bigint").alias("rows"),
                          F.lit(0.0).alias("share")).where(F.lit(False))
    out = row.select(
        "total",
        F.inline(F.array(*[F.struct(F.lit(c).alias("code"), F.col(f"c{i}").alias("rows")) for i, c in enumerate(codes)])),
    )
    return out.where(F.col("rows") > 0).select("code", "rows", (F.col("rows") / F.col("total")).alias("share"))


def rejection_rate(
    df: DataFrame,
    checks: Sequence[Check],
    keys: Sequence[str | Column],
    ctx: RunContext | None = None,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Per group of ``keys``: ``rows``, ``rejected`` (rows failing any check) and ``rejected_share``.

    Null keys form a group of their own.  ``extra`` adds more aggregates.
    """
    prepared, failures, _ = prepare(df, checks, ctx)
    return prepared.groupBy(*keys).agg(
        *extra,
        F.count(F.lit(1)).alias("rows"),
        _count_if(any_failed(failures)).alias("rejected"),
    ).withColumn("rejected_share", F.col("rejected") / F.col("rows"))


def daily_quality(
    df: DataFrame, checks: Sequence[Check], ts_column: str, ctx: RunContext | None = None
) -> DataFrame:
    """Per UTC calendar day of ``ts_column``: rows, rejected, and rows carrying each code.

    Code columns are named from the code: ``ERR_OFFICE_EMPTY`` gives ``office_empty``.
    """
    prepared, failures, _ = prepare(df, checks, ctx)
    day = F.to_date(utc_wall_clock(F.col(ts_column)))
    per_code = []
    seen = set()
    for f in failures:
        name = f.code.removeprefix("ERR_").lower().replace(".", "_")
        if name in seen:
            continue
        seen.add(name)
        same = [g.predicate for g in failures if g.code == f.code]
        hit = same[0]
        for p in same[1:]:
            hit = hit | p
        per_code.append(_count_if(hit).alias(name))
    return prepared.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), _count_if(any_failed(failures)).alias("rejected"), *per_code
    )


def completeness_profile(df: DataFrame) -> DataFrame:
    """Per top-level column: nulls; blanks (text that is ``""`` or only U+0020 spaces,
    null for other types); and the exact number of distinct non-null values.

    Distinct values compare by content: NaN is one value, arrays and structs
    compare element by element.  Each column is counted by value on its own, so
    rows to group hold one value only, and a hot value is pre-aggregated before
    it moves.  A columnar source is read once in all, column by column.
    """
    value = F.col("value")

    def rows_where(predicate: Column) -> Column:
        return F.sum(F.when(predicate, F.col("rows")).otherwise(F.lit(0)))

    profiles = []
    for field in df.schema.fields:
        by_value = df.select(F.col(f"`{field.name}`").alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
        blanks = rows_where(F.trim(value) == F.lit("")) if isinstance(field.dataType, StringType) else F.lit(None).cast("bigint")
        counts = by_value.agg(rows_where(value.isNull()).alias("nulls"), blanks.alias("blanks"), F.count(value).alias("distinct_values"))
        profiles.append(counts.select(F.lit(field.name).alias("column"), "nulls", "blanks", "distinct_values"))
    return reduce(DataFrame.unionByName, profiles)
