"""Delivering a dataset as one file for each value of a column, named after it."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowgate.sinks.writers import EXTENSIONS
from flowgate.sources import fs


def write_named_files(df: DataFrame, name: str, folder: str, fmt: str = "json") -> list[str]:
    """Write the rows of ``df`` into files ``<folder>/<name>.<ext>``, each value's rows in one; returns the file names.

    The files are written beside the folder and then take its place as a whole. So a reader never sees part of them, and
    files of an earlier delivery that have no rows now are gone; the earlier folder stays as ``_before-<run>-<folder>``.
    One task writes each file, however many rows it gets. The column ``name`` itself is left out. Null and empty names are
    refused, and a slash in a name becomes ``%2F``.
    """
    spark, run = df.sparkSession, uuid.uuid4().hex
    parent, last = folder.rstrip("/").rsplit("/", 1)
    staged, ready = f"{parent}/_staged-{run}", f"{parent}/_next-{run}"
    value = F.col(name).cast("string")
    file = F.when(value != "", value).otherwise(F.raise_error(F.lit(f"a row has no {name} to name its file after")))
    try:
        rows = df.withColumn("_file", file).drop(name).repartition("_file")
        rows.write.partitionBy("_file").option("maxRecordsPerFile", 0).format(fmt).save(staged)
        fs.mkdirs(spark, ready)
        names, moves = [], []
        for part in fs.glob(spark, f"{staged}/_file=*/part-*"):
            value = unquote(part.path.rsplit("/_file=", 1)[1].split("/", 1)[0])
            names.append(f"{value.replace('/', '%2F')}{EXTENSIONS.get(fmt, f'.{fmt}')}")
            moves.append((part.path, f"{ready}/{names[-1]}"))
        if len(set(names)) < len(names):
            raise RuntimeError("rows of one name were written as more than one file")
        fs.move_into_own_folder(spark, moves)
        if fs.exists(spark, folder):
            fs.rename(spark, folder, f"{parent}/_before-{run}-{last}")
        fs.rename(spark, ready, folder)
    finally:
        for own in (staged, ready):
            fs.delete_own(spark, own)
    return sorted(names)
