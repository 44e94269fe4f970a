"""The schema of a growing landing folder, kept current without reading old files again.

A file stream hands over each new file once. Its own schema is inferred and merged into the stored one, in the order
in which the files were last changed. Two datasets hold what is known, one partition folder for each micro-batch, so
a replayed micro-batch replaces its own rows:

* ``<folder>/merged``: the schema after the micro-batch, with VOID for keys that have had no value yet;
* ``<folder>/changes``: which file changed which column.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from flowgate.sources import fs
from flowgate.sources.inference import merge_types, per_file_types, readable, schema_rows
from flowgate.sources.landing import classify_lines
from flowgate.sources.readers import CORRUPT_COLUMN
from flowgate.streaming.arrival import ANY_AGE, MAX_FILES_PER_TRIGGER, take_landed

CHANGES = "file_path string, column_path string, old_type string, new_type string"
MERGED = "schema_json string"
CORRUPT = StructType([StructField(CORRUPT_COLUMN, StringType())])


def _merged_before(spark: SparkSession, folder: str, batch_id: int | None = None) -> StructType:
    if not fs.exists(spark, f"{folder}/merged"):
        return StructType()
    stored = spark.read.schema(f"{MERGED}, microbatch long").parquet(f"{folder}/merged")
    if batch_id is not None:
        stored = stored.where(F.col("microbatch") < batch_id)
    latest = stored.agg(F.max_by("schema_json", "microbatch")).first()[0]
    return StructType.fromJson(json.loads(latest)) if latest else StructType()


def stored_schema(spark: SparkSession, folder: str) -> StructType:
    """The schema of all files taken so far, fit to be declared for a source that reads them."""
    return readable(_merged_before(spark, folder))


def schema_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every change so far: file_path, column_path, old_type (null for a new path), new_type (null for a vanished one)."""
    if not fs.exists(spark, f"{folder}/changes"):
        return spark.createDataFrame([], CHANGES)
    return spark.read.schema(CHANGES).parquet(f"{folder}/changes")


def _take(folder: str, batch: DataFrame, batch_id: int) -> None:
    spark = batch.sparkSession
    files = batch.groupBy("file").agg(F.max("modified").alias("modified"), F.max(classify_lines(F.col("text"))["corrupt"]).alias("corrupt"))
    # One small row for each file of the micro-batch, whose number of files is limited.
    landed = files.orderBy("modified", "file").collect()
    types = per_file_types(spark, batch.select("file", "text"), folder)
    merged = _merged_before(spark, folder, batch_id)
    changes = []
    for row in landed:
        before = dict(schema_rows(readable(merged)))
        merged = merge_types(merged, types.get(row.file, StructType()))
        if row.corrupt:
            merged = merge_types(merged, CORRUPT)
        after = dict(schema_rows(readable(merged)))
        changes += [(row.file, path, before.get(path), after.get(path)) for path in sorted(before | after) if before.get(path) != after.get(path)]
    for name, rows, schema in (("changes", changes, CHANGES), ("merged", [(merged.json(),)], MERGED)):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}/microbatch={batch_id}")


def run_schema_on_arrival(spark: SparkSession, pattern: str, folder: str, max_files: int = MAX_FILES_PER_TRIGGER) -> None:
    """Merge the schemas of all JSON Lines files that have landed since the last run into ``folder``, then stop.

    The result equals inference over all files at once, but for empty objects, which count as no value.
    """
    with fs.few_listing_tasks(spark):
        landed = spark.readStream.option("maxFilesPerTrigger", max_files).option("maxFileAge", ANY_AGE).text(pattern)
    lines = landed.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("modified"), F.col("value").alias("text"))
    take_landed(spark, lines.writeStream.foreachBatch(lambda batch, batch_id: _take(folder, batch, batch_id)), f"{folder}/_checkpoint")
