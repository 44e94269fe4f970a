"""Matching sent office values against the office list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowgate.functions.text import code_form

UNKNOWN = "UNKNOWN"
MISSING = "MISSING"


def office_match(df: DataFrame, office: str, offices: DataFrame) -> DataFrame:
    """Rows per office code, plus ``UNKNOWN`` and ``MISSING``.

    The sent value's normal form is U+0020-trimmed and upper-cased.  ``MISSING``
    is null or an empty normal form; a normal form equal to an office code
    matches it; anything else (a tab, say) is ``UNKNOWN``.  Columns: ``rows``,
    ``raw_forms`` (distinct stored values, null counted as one form) and
    ``closed`` (null for the two extra rows).

    The records are first reduced to one row per distinct stored value (a
    map-side combined aggregation), so only that small table meets the office
    list, however skewed the offices are.
    """
    forms = df.groupBy(F.col(office).alias("raw")).agg(F.count(F.lit(1)).alias("n"))
    codes = offices.select(F.col("office_code").alias("code"), F.col("closed_on"))
    norm = code_form(F.col("raw"))
    matched = forms.join(codes, norm == F.col("code"), "left")
    category = (
        F.when(F.col("raw").isNull() | (norm == F.lit("")), F.lit(MISSING))
        .when(F.col("code").isNotNull(), F.col("code"))
        .otherwise(F.lit(UNKNOWN))
    )
    per_code = matched.groupBy(category.alias("office_code")).agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("raw_forms")
    )
    listed = codes.select(F.col("code").alias("office_code"), F.col("closed_on").isNotNull().alias("closed")).union(
        offices.sparkSession.createDataFrame([(UNKNOWN,), (MISSING,)], "office_code string").select(
            "office_code", F.lit(None).cast("boolean").alias("closed")
        )
    )
    return listed.join(per_code, "office_code", "left").select(
        "office_code",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("raw_forms"), F.lit(0)).cast("bigint").alias("raw_forms"),
        "closed",
    )
