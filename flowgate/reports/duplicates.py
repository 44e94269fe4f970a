"""Repeated and near-repeated records.

* :func:`exact_copies` groups on every column (Spark compares NaN as one value,
  null as equal to null, and arrays and structs by content), so a hot copy set
  is combined map-side before the shuffle.
* :func:`spelling_variants` groups accepted rows by normalised name and email.
* :func:`similar_names` finds pairs of name forms with trigram Jaccard
  similarity at or above a threshold with an exact set-similarity join
  (prefix filtering, as in Vernica, Carey and Li, SIGMOD 2010): two sets with
  Jaccard >= t share two tokens among their ``n - ceil(t*n) + 2`` rarest ones,
  so candidates come only from equi-joins on pairs of rare tokens.  Where two
  forms meet, a bitmap of their tokens rules out nearly all that differ too
  much, and only the rest is shuffled again and compared.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_copies(df: DataFrame, show: Sequence[str], copies_column: str = "copies") -> DataFrame:
    """One row per set of identical rows holding two or more rows: ``show`` columns and the count."""
    cols = [F.col(f"`{c}`") for c in df.columns]
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias(copies_column))
        .where(F.col(copies_column) >= 2)
        .select(*show, copies_column)
    )


def spelling_variants(
    df: DataFrame,
    name: str,
    email: str,
    batch: str,
    name_key,
    email_key,
) -> DataFrame:
    """Groups of rows whose normal forms agree but whose raw (name, email) differ.

    ``name_key`` and ``email_key`` map a raw column to its normal form.  One row per
    (norm_name, norm_email) with at least two distinct raw pairs: ``rows`` (repeats
    kept), ``variants`` (distinct raw pairs), ``batches``.  Rows with a null or
    empty normal form are left out.

    Rows are first reduced to distinct raw (name, email, batch) forms with their
    counts (combined map-side), so the normal forms, NFC included, are computed
    once per distinct form rather than once per row.
    """
    forms = df.groupBy(F.col(name).alias("raw_name"), F.col(email).alias("raw_email"), F.col(batch).alias("raw_batch")).agg(
        F.count(F.lit(1)).alias("n"))
    keyed = forms.select(
        name_key(F.col("raw_name")).alias("norm_name"), email_key(F.col("raw_email")).alias("norm_email"),
        "raw_name", "raw_email", "raw_batch", "n",
    ).where(
        F.col("norm_name").isNotNull() & (F.col("norm_name") != "")
        & F.col("norm_email").isNotNull() & (F.col("norm_email") != "")
    )
    return (
        keyed.groupBy("norm_name", "norm_email")
        .agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.count_distinct(F.col("raw_name"), F.col("raw_email")).cast("bigint").alias("variants"),
            F.count_distinct(F.col("raw_batch")).cast("bigint").alias("batches"),
        )
        .where(F.col("variants") >= 2)
    )


def trigrams(form: Column) -> Column:
    """The set of 3-character substrings of ``form`` (empty below 3 characters)."""
    return F.array_distinct(
        F.when(
            F.length(form) >= 3,
            F.transform(F.sequence(F.lit(1), F.length(form) - 2), lambda i: F.substring(form, i, 3)),
        ).otherwise(F.array().cast("array<string>"))
    )


FREQUENCY_BUCKETS = 4096
"""Trigrams are counted in so many hash buckets. The counts only order trigrams, so sharing a bucket does no harm."""
MOST_PAIRED = 64
"""Forms with more trigrams than this meet by single ones, as their pairs would be too many."""


def _bucket(value: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(buckets)).cast("int")


def _meeting_keys(group: Column, grams: Column, threshold: float) -> Column:
    """Keys of which two forms share one if their similarity is at least ``threshold``; ``grams`` come rare ones first."""
    n = F.size(grams)
    spare = (n - F.ceil(n * F.lit(threshold) - F.lit(1e-9))).cast("int")
    rare = F.slice(grams, F.lit(1), spare + 2)
    pairs = F.flatten(F.transform(rare, lambda a, i: F.transform(F.slice(rare, i + 2, n), lambda b: F.xxhash64(group, a, b))))
    single = F.transform(F.slice(grams, F.lit(1), spare + 1), lambda a: F.xxhash64(group, a))
    none = F.array().cast("array<bigint>")
    # A form can have a single trigram in common with another only if both are short.
    return F.concat(
        F.when(n <= MOST_PAIRED, pairs).otherwise(none),
        F.when((n * F.lit(threshold) <= 1) | (n >= MOST_PAIRED * threshold), single).otherwise(none),
    )


def similar_names(forms: DataFrame, group: str, form: str, threshold: float = 0.8) -> DataFrame:
    """Pairs ``(group, name_a, name_b, similarity)`` with trigram Jaccard >= ``threshold``.

    ``forms`` holds one row per (group, form); ``name_a < name_b`` in code-point
    order.  The result is exact: every pair meeting the threshold is returned.
    """
    eps = 1e-9
    sets = forms.select(F.col(group).alias("g"), F.col(form).alias("f")).distinct().withColumn("grams", trigrams(F.col("f")))
    sets = sets.where(F.size("grams") > 0)
    counts = np.zeros(FREQUENCY_BUCKETS, np.int64)
    buckets = sets.select(F.explode(F.transform("grams", lambda t: _bucket(t, FREQUENCY_BUCKETS))).alias("bucket"))
    for bucket, n in buckets.groupBy("bucket").count().collect():
        counts[bucket] = n
    seen = F.lit(counts)
    by_count = F.array_sort(F.transform("grams", lambda t: F.struct(F.get(seen, _bucket(t, FREQUENCY_BUCKETS)).alias("n"), t.alias("t"))))
    bit = F.aggregate("grams", F.lit(0).cast("bigint"), lambda bits, t: bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), _bucket(t, 64))))
    keyed = sets.select("g", "f", F.size("grams").alias("n"), bit.alias("bits"), F.transform(by_count, lambda t: t["t"]).alias("rare_first"))
    keyed = keyed.select("g", "f", "n", "bits", F.explode(_meeting_keys(F.col("g"), F.col("rare_first"), threshold)).alias("k"))
    a, b = keyed.alias("a"), keyed.alias("b")
    # Every bit that differs stands for another trigram that only one of the forms has.
    most_different = (F.col("a.n") + F.col("b.n")) * F.lit((1 - threshold) / (1 + threshold)) + F.lit(eps)
    near = a.join(
        b,
        (F.col("a.k") == F.col("b.k"))
        & (F.col("a.g") == F.col("b.g"))
        & (F.col("a.f") < F.col("b.f"))
        & (F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= most_different),
    ).select(F.col("a.g").alias(group), F.col("a.f").alias("name_a"), F.col("b.f").alias("name_b"))
    ga, gb = trigrams(F.col("name_a")), trigrams(F.col("name_b"))
    similarity = F.size(F.array_intersect(ga, gb)) / F.size(F.array_union(ga, gb))
    return near.groupBy(group, "name_a", "name_b").agg(F.any_value(similarity).alias("similarity")).where(F.col("similarity") >= threshold - eps)
