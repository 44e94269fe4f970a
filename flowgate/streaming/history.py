"""What was known of each key from when to when, kept current as deliveries arrive.

A stream of changes passes a keyed state that holds one record for every key and moment of change. Whatever the
order of arrival, the latest state of a moment wins, and neighbouring moments with equal values form one version. Each
micro-batch writes the whole history of the keys it touched into its own partition folder; a replay replaces it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from flowgate.sources import fs

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
MOMENT = StructType([StructField("at", LongType())])


def _rank(values: Sequence) -> tuple:
    """Values in an order where null is lowest."""
    return tuple((value is not None, value) for value in values)


class _Versions(StatefulProcessor):
    def __init__(self, key: str, tracked: Sequence[str], ranked: StructType):
        self.key, self.tracked, self.ranked = key, list(tracked), ranked

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.changes = handle.getMapState("changes", MOMENT, self.ranked)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        for row in rows:
            values = tuple(row[name] for name in self.ranked.names)
            known = self.changes.getValue((row.at,)) if self.changes.containsKey((row.at,)) else None
            if known is None or _rank(values) > _rank(known):
                self.changes.updateValue((row.at,), values)
        places = [self.ranked.names.index(name) for name in self.tracked]
        moments = sorted(((at[0], tuple(values[i] for i in places)) for at, values in self.changes.iterator()), key=lambda m: m[0])
        starts = [(next(same)[0], values) for values, same in groupby(moments, key=lambda m: m[1])]
        for (start, values), end in zip(starts, [*(s for s, _ in starts[1:]), None], strict=True):
            yield Row(**{self.key: key[0], "valid_from": start, "valid_to": end, **dict(zip(self.tracked, values, strict=True))})

    def close(self) -> None:
        pass


def run_history(changes: DataFrame, key: str, at: str, tracked: Sequence[str], tie_break: Sequence[str], folder: str) -> None:
    """Take all new rows of the stream ``changes`` into the history under ``folder``, then stop.

    ``at`` is when a change was made. Of several rows of one key and moment, the one that ranks highest by the columns
    ``tie_break``, in their order, counts; null ranks lowest. ``tie_break`` must include the ``tracked`` columns, and
    all of them hold plain values, not structs or arrays. Rows without a key or a moment are left out.
    """
    spark = changes.sparkSession
    # Python gets times as numbers, which compare alike in rows and in the state.
    times = {name for name in tie_break if isinstance(changes.schema[name].dataType, TimestampType)}
    values = [F.unix_micros(name).alias(name) if name in times else F.col(name) for name in tie_break]
    rows = changes.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select(key, F.unix_micros(at).alias("at"), *values)
    ranked = rows.select(*tie_break).schema
    versions = StructType([rows.schema[key], StructField("valid_from", LongType()), StructField("valid_to", LongType()), *(ranked[name] for name in tracked)])

    def publish(batch: DataFrame, batch_id: int) -> None:
        restored = {name: F.timestamp_micros(name) for name in ("valid_from", "valid_to", *times.intersection(tracked))}
        batch.withColumns(restored).write.mode("overwrite").parquet(f"{folder}/history/microbatch={batch_id}")

    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKS_DB)  # keyed state of this kind needs it; a started stream keeps its own settings
    try:
        query = (
            rows.groupBy(key).transformWithState(_Versions(key, tracked, ranked), versions, "Update", "None")
            .writeStream.outputMode("update").foreachBatch(publish)
            .option("checkpointLocation", f"{folder}/_checkpoint").trigger(availableNow=True).start()
        )
    finally:
        spark.conf.set(PROVIDER, before)
    query.awaitTermination()


def read_history(spark: SparkSession, key: str, folder: str) -> DataFrame | None:
    """The current history: every key's versions as of the last micro-batch that touched it; None before the first one."""
    if not fs.exists(spark, f"{folder}/history"):
        return None
    every = spark.read.parquet(f"{folder}/history")
    latest = every.groupBy(key).agg(F.max("microbatch").alias("microbatch"))
    return every.join(latest, [key, "microbatch"]).drop("microbatch")
