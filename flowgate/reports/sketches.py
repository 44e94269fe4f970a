"""Mergeable sketches for per-group estimates over skewed groups.

Both aggregates build a small sketch per group in each partition and merge the
sketches after the shuffle, so a group holding a large share of the rows costs
no more shuffle than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 14
"""HLL sketch size (2^14 slots): about 0.8% standard error, so 5% is over six sigma.
Small sets stay in the sketch's exact coupon-list mode."""

QUANTILE_ACCURACY = 10_000
"""Greenwald-Khanna accuracy for ``percentile_approx``: rank error at most n / 10,000."""


def _non_empty(c: Column) -> Column:
    """An injective, never-empty text form: the HLL sketch ignores empty strings."""
    return F.concat(F.lit("\u0001"), c.cast("string"))


def approx_distinct(df: DataFrame, keys: Sequence[str], value: str, alias: str) -> DataFrame:
    """Per group: exact ``rows`` and an HLL estimate of distinct non-null ``value``."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg(_non_empty(F.col(value)), HLL_LG_K).alias("_sketch"))
        .select(*keys, "rows", F.hll_sketch_estimate("_sketch").cast("bigint").alias(alias))
    )


def approx_quartiles(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group with a non-null ``value``: exact count and the 25th, 50th and 75th percentiles.

    Each percentile is a value present in the group whose rank is within
    n / ``QUANTILE_ACCURACY`` of the exact rank.
    """
    q = F.percentile_approx(F.col(value), [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.col(value)).alias("n"), q.alias("q"))
        .select(*keys, "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                F.col("q")[2].alias("p75"))
    )
