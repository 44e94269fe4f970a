"""Erasing rows from written outputs for good.

The rows that stay are first written in full to a work folder, and a record says that they are complete. Only then does
Spark overwrite the output with them, which removes every old file, hidden ones included. An erasure that was stopped
while overwriting is completed from the work folder by the next one, so no other row is lost.
"""

from __future__ import annotations

import json
import uuid
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgate.sources import fs


def _replace(spark: SparkSession, record: str, fmt: str) -> None:
    """Overwrite an output with the rows that its record names, then mark the record as done."""
    task = json.loads(fs.read_bytes(spark, record))
    kept = spark.read.format(fmt).load(task["kept"])
    kept.write.format(fmt).mode("overwrite").save(task["output"])
    fs.rename(spark, record, f"{record}-{uuid.uuid4().hex}.done")


def erase_rows(output: str, gone: DataFrame, key: Column, work: str, fmt: str = "parquet") -> None:
    """Remove every row from the folder ``output`` whose ``key`` is a value of ``gone``'s only column.

    Rows with a null key stay. ``work`` is a folder outside the output, the same one every time, which an interrupted erasure is
    completed from. ``fmt`` is a format that keeps its schema, such as Parquet or ORC. The output is rewritten
    as a whole, so erase many keys at once.
    """
    spark = gone.sparkSession
    record = f"{work.rstrip('/')}/{sha256(fs.qualify(spark, output).encode()).hexdigest()}"
    if fs.exists(spark, record):
        _replace(spark, record, fmt)
    kept = f"{record}-{uuid.uuid4().hex}"
    value = gone.columns[0]
    rows = spark.read.format(fmt).load(output)
    try:
        rows.join(gone.withColumnRenamed(value, "_gone"), key == F.col("_gone"), "left_anti").write.format(fmt).save(kept)
        fs.write_bytes(spark, f"{kept}.draft", json.dumps({"output": output, "kept": kept}).encode())
    except BaseException:
        fs.delete_own(spark, kept)
        raise
    fs.rename(spark, f"{kept}.draft", record)
    _replace(spark, record, fmt)
    fs.delete_own(spark, kept)
