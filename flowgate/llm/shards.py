"""Reproducible shuffle of documents into equal shards.

Documents get global row numbers. A Feistel network permutes them: it is a keyed one-to-one mapping on a
power of four, and numbers that land beyond the last row are mapped again until they don't. So the shard
and slot of any row number can be computed without looking at other rows.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowgate.llm.blocks import documents
from flowgate.llm.words import mix

SHARDS = 40
ROUNDS = 6
#: Parts in which rows are numbered. Row numbers depend on it, so it must not follow a session's settings.
BUCKETS = 1 << 14


def permute(rows: np.ndarray, total: int, seed: int = 0) -> np.ndarray:
    """Where each row number below `total` goes in the shuffle, again a number below `total`."""
    half = np.uint64(max(1, ((total - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    places = rows.astype(np.uint64)
    walking = np.arange(len(places))
    while walking.size:
        left, right = places[walking] >> half, places[walking] & mask
        for turn in range(ROUNDS):
            key = np.uint64((seed * ROUNDS + turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
            left, right = right, left ^ (mix(right + key) & mask)
        places[walking] = (left << half) | right
        walking = walking[places[walking] >= total]
    return places.astype(np.int64)


def number_rows(df: DataFrame, *order: str) -> DataFrame:
    """Add `row`: gapless numbers from 0, the same on every run and cluster for rows that differ in `order`."""
    df = df.withColumn("bucket", F.pmod(F.xxhash64(*order), F.lit(BUCKETS)).cast("int"))
    sizes = dict(df.groupBy("bucket").count().collect())
    before = [0, *accumulate(sizes.get(b, 0) for b in range(BUCKETS))]
    offsets = df.sparkSession.createDataFrame(list(enumerate(before[:-1])), "bucket int, before long")
    rank = F.row_number().over(Window.partitionBy("bucket").orderBy(*order))
    return df.withColumn("rank", rank).join(F.broadcast(offsets), "bucket").withColumn("row", F.col("before") + F.col("rank") - 1).drop("bucket", "rank", "before")


def assign_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Shard and slot of every document: doc_id, size, text_crc32, shard, slot.

    Shards differ by one row at most, and slots count from 0 without gaps. Size is the text's UTF-8 bytes
    plus 16; a null text has none. Null and repeated doc_ids keep their rows. Other columns are ignored.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = number_rows(docs.select("doc_id", (F.octet_length(data) + 16).cast("long").alias("size"), F.crc32(data).alias("text_crc32")), "doc_id", "size", "text_crc32")
    total = docs.count()

    @F.pandas_udf("long")
    def place(row: pd.Series) -> pd.Series:
        return pd.Series(permute(row.to_numpy(), total, seed))

    rows = rows.withColumn("place", place("row"))
    return rows.select("doc_id", "size", "text_crc32", (F.col("place") % shards).cast("int").alias("shard"), F.expr(f"place div {shards}").alias("slot"))


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents shuffled into 40 shards of equal row counts."""
    found = assign_shards(documents(spark, data_dir))
    return found.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
