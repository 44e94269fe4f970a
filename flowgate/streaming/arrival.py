"""On-arrival ingestion with Structured Streaming.

A file stream watches a landing pattern with a declared schema.  Each new file
is taken once, when its path first appears (a later upload under the same name
is not re-read), and progress lives in the query's checkpoint, so a restart
resumes after the last committed micro-batch.

Per micro-batch (``foreachBatch``), with one run time per micro-batch:

* accepted rows (plus ``dt``) and rejected rows (plus codes and ``dt``) are
  written to ``<ok>/microbatch-<n>`` and ``<ko>/microbatch-<n>``, overwriting
  that micro-batch's folder, so a replayed micro-batch adds no rows;
* one audit row per file that gave rows (rows, accepted, rejected, micro-batch)
  goes to ``<audit>/microbatch-<n>``, again idempotently.

Files that give no rows (empty or blank) never reach a micro-batch.  A run takes
every file that was there when it started, so once it has ended, those of them
without an audit row are recorded with zeros.

:func:`run_rejection_counts` keeps live counts per error code as a stateful
streaming aggregation whose state is checkpointed; after every micro-batch the
full updated counts are written to ``<counts>/microbatch-<n>``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from flowgate.context import RunContext
from flowgate.operators.validation import Check, any_failed, error_codes, prepare, validate
from flowgate.sinks.writers import write_dataset
from flowgate.sources import fs
from flowgate.sources.readers import whole_corrupt_rows

FILE_COLUMN = "source_file"
AUDIT_SCHEMA = "file_path string, rows bigint, accepted bigint, rejected bigint, batch bigint"


@dataclass(frozen=True)
class ArrivalOutputs:
    """Folders of an on-arrival ingestion: accepted, rejected and the per-file audit."""

    ok: str
    ko: str
    audit: str


def batch_folder(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/microbatch-{batch_id:09d}"


MAX_FILES_PER_TRIGGER = 10_000
"""A backlog of landed files is taken in micro-batches of at most this many files."""


ANY_AGE = "36500d"
"""Landed files are taken whatever their date; by default Spark leaves out those much older than the newest."""


def arrival_stream(
    spark: SparkSession, pattern: str, schema: StructType | str, max_files: int = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """A streaming DataFrame of the records in newly landed files, with their file path."""
    with fs.few_listing_tasks(spark):
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).option("maxFileAge", ANY_AGE).json(pattern)
    return whole_corrupt_rows(stream).withColumn(FILE_COLUMN, F.col("_metadata.file_path"))


def take_landed(spark: SparkSession, writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a file stream over every file that has landed since the last run, then stop (``availableNow``)."""
    with fs.few_listing_tasks(spark):
        writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def _present_files(spark: SparkSession, pattern: str) -> list[str]:
    entries = fs.glob(spark, pattern)
    found = [f for f in entries if not f.is_dir] + [g for f in entries if f.is_dir for g in fs.list_dir(spark, f.path) if not g.is_dir]
    return [f.path for f in found if not f.path.rsplit("/", 1)[-1].startswith(("_", "."))]


def _audit_files_without_rows(spark: SparkSession, present: list[str], audit: str) -> None:
    """Record files of a finished run that no micro-batch has seen rows of, under its last micro-batch."""
    audited = read_audit(spark, audit)
    last = audited.agg(F.max("batch")).first()[0] or 0
    files = spark.createDataFrame([(path,) for path in present], "file_path string").distinct()
    silent = files.join(audited.select("file_path"), "file_path", "left_anti")
    zeros = [F.lit(0).cast("bigint").alias(c) for c in ("rows", "accepted", "rejected")]
    rows = silent.select("file_path", *zeros, F.lit(last).cast("bigint").alias("batch")).persist()
    if not rows.isEmpty():
        rows.write.parquet(f"{audit.rstrip('/')}/without-rows-{uuid.uuid4().hex}")
    rows.unpersist()


def _handle_batch(checks: Sequence[Check], out: ArrivalOutputs, batch: DataFrame, batch_id: int) -> None:
    ctx = RunContext()
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        split = validate(batch.drop(FILE_COLUMN), checks, ctx)
        write_dataset(split.accepted, batch_folder(out.ok, batch_id), "json", "overwrite")
        write_dataset(split.rejected, batch_folder(out.ko, batch_id), "json", "overwrite")
        prepared, failures, _ = prepare(batch, checks, ctx)
        failed = any_failed(failures)
        per_file = prepared.groupBy(F.col(FILE_COLUMN).alias("file_path")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.when(failed, 0).otherwise(1)).cast("bigint").alias("accepted"),
            F.sum(F.when(failed, 1).otherwise(0)).cast("bigint").alias("rejected"),
        ).withColumn("batch", F.lit(batch_id).cast("bigint"))
        per_file.write.mode("overwrite").parquet(batch_folder(out.audit, batch_id))
    finally:
        batch.unpersist()


def run_on_arrival(
    spark: SparkSession,
    pattern: str,
    schema: StructType | str,
    checks: Sequence[Check],
    out: ArrivalOutputs,
    checkpoint: str,
    max_files: int = MAX_FILES_PER_TRIGGER,
) -> None:
    """Process every file that has landed since the last run, then stop."""
    present = _present_files(spark, pattern)
    stream = arrival_stream(spark, pattern, schema, max_files)
    take_landed(spark, stream.writeStream.foreachBatch(lambda df, i: _handle_batch(checks, out, df, i)), checkpoint)
    _audit_files_without_rows(spark, present, out.audit)


def run_rejection_counts(
    spark: SparkSession,
    pattern: str,
    schema: StructType | str,
    checks: Sequence[Check],
    counts: str,
    checkpoint: str,
) -> None:
    """Update the running rows-per-code counts with every file landed since the last run."""
    stream = arrival_stream(spark, pattern, schema)
    prepared, failures, _ = prepare(stream, checks)
    per_code = prepared.select(F.explode(error_codes(failures)).alias("code")).groupBy("code").agg(
        F.count(F.lit(1)).alias("rows"))

    def publish(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(batch_folder(counts, batch_id))

    take_landed(spark, per_code.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)


def latest_counts(spark: SparkSession, counts: str) -> DataFrame | None:
    """The counts published by the latest micro-batch, or None before the first one."""
    batches = [f.path for f in fs.list_dir(spark, counts) if f.is_dir and "microbatch-" in f.path]
    if not batches:
        return None
    return spark.read.parquet(max(batches, key=lambda p: int(p.rsplit("microbatch-", 1)[-1])))


def read_audit(spark: SparkSession, audit: str) -> DataFrame:
    """Every audit row written so far."""
    if not fs.exists(spark, audit):
        return spark.createDataFrame([], AUDIT_SCHEMA)
    return spark.read.schema(AUDIT_SCHEMA).option("recursiveFileLookup", "true").parquet(audit)

