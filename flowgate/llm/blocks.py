"""Corpus-wide lookups for blocks of documents.

Some operators need a corpus-wide fact about every word or word window: how often it occurs, or where
first. One row per occurrence would shuffle many times the size of the text. Instead, documents travel
once as compressed blocks of a few megabytes. Each block asks once for each of its distinct 64-bit
keys, and the answers come back to it. However frequent a key is, a block asks for it only once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession

from flowgate.workspace import new_run_dir

BLOCK_BYTES = 12 << 20
BUCKETS_PER_PARTITION = 4
REQUEST = "bucket int, block long, keys binary, amounts binary"
ANSWER = "block long, bucket int, answers binary"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def squeeze(values: np.ndarray) -> bytes:
    """Pack integers: subtract the least, then compress byte plane by byte plane."""
    values = values.view(np.int64)
    least = values.min() if len(values) else np.int64(0)
    planes = (values - least).view(np.uint8).reshape(-1, 8).T
    return least.tobytes() + zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def expand(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed[8:]), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(np.int64).ravel() + np.frombuffer(packed[:8], np.int64)


def squeeze_sorted(keys: np.ndarray) -> bytes:
    return squeeze(np.diff(keys, prepend=np.uint64(0)))


def expand_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(expand(packed).view(np.uint64))


def block_name(body: bytes) -> int:
    return xxhash.xxh3_64_intdigest(body) >> 1


def pack_documents(docs: DataFrame, *extra: str, block_bytes: int = BLOCK_BYTES, level: int = 1) -> DataFrame:
    """Documents as (block, body) rows; body holds doc_id, text and `extra` columns of neighbouring documents, compressed at `level`."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def block() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", level))) as out:
                out.write_table(table)
            body = sink.getvalue().to_pybytes()
            return pa.RecordBatch.from_pydict({"block": pa.array([block_name(body)], pa.int64()), "body": pa.array([body], pa.binary())})

        for batch in batches:
            batch = batch.set_column(1, "text", batch.column(1).cast(pa.large_string()))
            while batch.num_rows:
                ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
                rows = int(np.searchsorted(ends, block_bytes - size)) + 1
                part = batch.slice(0, rows)
                held.append(part)
                size += int(ends[part.num_rows - 1])
                if size >= block_bytes:
                    yield block()
                    held, size = [], 0
                batch = batch.slice(rows)
        if held:
            yield block()

    return docs.select("doc_id", "text", *extra).mapInArrow(pack, "block long, body binary").repartition("block")


def unpack(body: bytes) -> pa.Table:
    return pa.ipc.open_stream(body).read_all()


def bucket_bits(docs: DataFrame) -> int:
    """Buckets follow the session's shuffle partitions, which grow with the data, a few to each."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, (BUCKETS_PER_PARTITION * partitions - 1).bit_length())


def requests(block: int, keys: np.ndarray, amounts: np.ndarray, bits: int) -> pa.RecordBatch:
    """Request rows of one block: its sorted distinct keys with an amount each, cut by their top bits."""
    buckets = np.arange(1 << bits)
    cuts = np.append(np.searchsorted(keys, buckets.astype(np.uint64) << np.uint64(64 - bits)), len(keys))
    asked = [int(b) for b in buckets if cuts[b] < cuts[b + 1]]
    return pa.RecordBatch.from_pydict({
        "bucket": pa.array(asked, pa.int32()),
        "block": pa.array([block] * len(asked), pa.int64()),
        "keys": pa.array([squeeze_sorted(keys[cuts[b] : cuts[b + 1]]) for b in asked], pa.binary()),
        "amounts": pa.array([squeeze(amounts[cuts[b] : cuts[b + 1]]) for b in asked], pa.binary()),
    })


def combine(asked: DataFrame, reduce: np.ufunc) -> DataFrame:
    """Answer every request with its keys' amounts, reduced over all blocks."""

    def answer(group: pa.Table) -> pa.Table:
        keys = [expand_sorted(packed) for packed in group["keys"].to_pylist()]
        amounts = np.concatenate([expand(packed) for packed in group["amounts"].to_pylist()])
        sizes = np.cumsum([len(part) for part in keys])[:-1]
        joined = np.concatenate(keys)
        order = np.argsort(joined, kind="stable")
        ordered = joined[order]
        first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        totals = np.empty(len(joined), np.int64)
        totals[order] = np.repeat(reduce.reduceat(amounts[order], first), np.diff(np.append(first, len(joined))))
        answers = pa.array([squeeze(part) for part in np.split(totals, sizes)], pa.binary())
        return pa.table({"block": group["block"], "bucket": group["bucket"], "answers": answers})

    return asked.groupBy("bucket").applyInArrow(answer, ANSWER)


def answered(blocks: DataFrame, answers: DataFrame, use: Callable[[bytes, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """Apply `use` to each block's body and to the answers for its sorted distinct keys."""

    def meet(bodies: pa.Table, found: pa.Table) -> pa.Table:
        found = found.sort_by("bucket")
        values = dict(zip(found["bucket"].to_pylist(), found["answers"].to_pylist(), strict=True))
        joined = np.concatenate([np.empty(0, np.int64), *map(expand, values.values())])
        return pa.concat_tables([use(body, joined) for body in bodies["body"].to_pylist()])

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(meet, schema)


def ask(blocks: DataFrame, keys_of: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]], bits: int) -> DataFrame:
    """Request rows of all blocks; `keys_of` gives a block's sorted distinct keys and their amounts."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, body in zip(batch["block"].to_pylist(), batch["body"].to_pylist(), strict=True):
                yield requests(block, *keys_of(unpack(body)), bits)

    return blocks.mapInArrow(make, REQUEST)


def saved(df: DataFrame) -> DataFrame:
    """Write the rows to the cluster's shared folder and read them back, so that no later step computes them again."""
    path = new_run_dir(df.sparkSession, "corpus")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, Spark removes a query's shuffle files when the query ends. By default they stay until the
    driver collects garbage, so the files of several steps fill the disk together."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")
