"""Per-file JSON schemas, inferred by Spark in one distributed pass per batch of files.

Spark infers one schema over all files of a source.  To learn what each file
would infer on its own, every record is wrapped under a key derived from its
file (``{"f<hash>": <record>}``) and the wrapped records are inferred together:
Spark's own inference then merges each file's records only with records of the
same file, and the schema comes back with one member per file.  Records are cut
from lines exactly as the JSON Lines reader cuts them (a leading object, or
each element of an array of objects); malformed lines carry no types.

Files are spread over batches of at most ``files_per_job`` so that no inferred
schema grows beyond that many members.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from itertools import chain, repeat

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DecimalType, DoubleType, LongType, MapType, NullType, StringType, StructField, StructType

from flowgate.sources import fs
from flowgate.sources.landing import classify_lines

NUMBERS = (LongType, DoubleType, DecimalType)
PARALLEL_BATCHES = 4
"""Batches of files whose schemas are inferred side by side."""


def file_records(lines: DataFrame) -> DataFrame:
    """``(file, record)``: the JSON text of every record a JSON Lines reader finds in ``lines``
    (``file``, ``text``)."""
    kinds = lines.withColumn("kind", classify_lines(F.col("text"))).where(
        (F.col("kind.records") > 0) & ~F.col("kind.corrupt"))
    leading = F.get_json_object(F.col("text"), "$")
    elements = F.from_json(F.col("text"), "ARRAY<STRING>")
    is_array = F.ltrim(F.col("text")).startswith("[")
    return kinds.select(
        "file",
        F.explode(F.when(is_array, elements).otherwise(F.array(leading))).alias("record"),
    )


def per_file_schemas(
    spark: SparkSession, lines: DataFrame, scratch: str, files_per_job: int = 1000
) -> dict[str, StructType]:
    """The schema each file of ``lines`` (``file``, ``text``) infers on its own; see :func:`_inferred`."""
    return _inferred(spark, lines, scratch, files_per_job, ({},))[0]


def per_file_types(spark: SparkSession, lines: DataFrame, scratch: str, files_per_job: int = 1000) -> dict[str, StructType]:
    """Like :func:`per_file_schemas`, but a key without any value has the type VOID, so that
    :func:`merge_types` can tell it from text."""
    every, filled = _inferred(spark, lines, scratch, files_per_job, ({}, {"dropFieldIfAllNull": "true"}))
    return {file: _mark_void(schema, filled.get(file)) for file, schema in every.items()}


def _mark_void(every: DataType, filled: DataType | None) -> DataType:
    """``every`` with VOID for what ``filled``, the same type inferred from values alone, lacks."""
    if isinstance(every, StructType):
        known = {f.name: f.dataType for f in filled.fields} if isinstance(filled, StructType) else {}
        return StructType([StructField(f.name, _mark_void(f.dataType, known.get(f.name))) for f in every.fields])
    if isinstance(every, ArrayType):
        return ArrayType(_mark_void(every.elementType, filled.elementType if isinstance(filled, ArrayType) else None))
    return every if filled is not None else NullType()


def merge_types(a: DataType, b: DataType) -> DataType:
    """The type that JSON inference gives to values of both types, in whatever order types are merged."""
    if a == b or isinstance(b, NullType):
        return a
    if isinstance(a, NullType):
        return b
    if isinstance(a, StructType) and isinstance(b, StructType):
        members = {f.name: f.dataType for f in a.fields}
        for f in b.fields:
            members[f.name] = merge_types(members.get(f.name, NullType()), f.dataType)
        return StructType([StructField(name, members[name]) for name in sorted(members)])
    if isinstance(a, ArrayType) and isinstance(b, ArrayType):
        return ArrayType(merge_types(a.elementType, b.elementType))
    if isinstance(a, NUMBERS) and isinstance(b, NUMBERS):
        digits = [t.precision if isinstance(t, DecimalType) else 20 for t in (a, b)]
        return DoubleType() if isinstance(a, DoubleType) or isinstance(b, DoubleType) else DecimalType(max(digits), 0)
    return StringType()


def readable(merged: DataType) -> DataType:
    """``merged`` as a reader takes it: what has had no value yet is text."""
    if isinstance(merged, StructType):
        return StructType([StructField(f.name, readable(f.dataType)) for f in merged.fields])
    if isinstance(merged, ArrayType):
        return ArrayType(readable(merged.elementType))
    return StringType() if isinstance(merged, NullType) else merged


def _inferred(
    spark: SparkSession, lines: DataFrame, scratch: str, files_per_job: int, readers: tuple[dict[str, str], ...]
) -> list[dict[str, StructType]]:
    """The schema each file of ``lines`` infers on its own, once under each of the JSON options ``readers``.

    ``file`` may be any grouping key (a landing day, say): each group's records are
    inferred together and apart from every other group.  ``scratch`` is a folder
    under which this call creates, and then removes, its own working folder.
    """
    files = [r["file"] for r in lines.select("file").distinct().collect()]  # file names only
    if not files:
        return [{} for _ in readers]
    batches = max(1, math.ceil(len(files) / files_per_job))
    key = F.concat(F.lit("f"), F.sha2(F.col("file"), 256))
    records = file_records(lines).select(
        (F.abs(F.xxhash64("file")) % batches).alias("batch"),
        F.concat(F.lit('{"'), key, F.lit('":'), F.col("record"), F.lit("}")).alias("value"),
    )
    folder = f"{scratch.rstrip('/')}/_inference-{uuid.uuid4().hex[:12]}"
    try:
        # A few files for each batch, however many tasks read the lines.
        records.hint("rebalance", "batch").write.partitionBy("batch").option("mapreduce.fileoutputcommitter.algorithm.version", "2").text(folder)
        keys = {"f" + hashlib.sha256(file.encode()).hexdigest(): file for file in files}

        def infer(part: str, options: dict[str, str]) -> list[StructField]:
            return spark.read.options(**options).json(part).schema.fields

        parts = [f.path for f in fs.list_dir(spark, folder) if f.is_dir]
        schemas = []
        with ThreadPoolExecutor(max_workers=PARALLEL_BATCHES) as pool:
            for options in readers:
                fields = chain.from_iterable(pool.map(infer, parts, repeat(options)))
                schemas.append({keys[f.name]: f.dataType for f in fields if f.name in keys and isinstance(f.dataType, StructType)})
        return schemas
    finally:
        if fs.exists(spark, folder):
            fs.delete_own(spark, folder)


def sql_type(t: DataType) -> str:
    """A Spark type in SQL form with upper-case names: ``STRUCT<city: STRING>``."""
    if isinstance(t, StructType):
        return "STRUCT<" + ", ".join(f"{f.name}: {sql_type(f.dataType)}" for f in t.fields) + ">"
    if isinstance(t, ArrayType):
        return f"ARRAY<{sql_type(t.elementType)}>"
    if isinstance(t, MapType):
        return f"MAP<{sql_type(t.keyType)}, {sql_type(t.valueType)}>"
    return t.simpleString().upper()


def schema_rows(schema: StructType) -> list[tuple[str, str]]:
    """Path and type of every column and of every struct column's members."""
    rows = []
    for f in schema.fields:
        rows.append((f.name, sql_type(f.dataType)))
        if isinstance(f.dataType, StructType):
            rows.extend((f"{f.name}.{c.name}", sql_type(c.dataType)) for c in f.dataType.fields)
    return rows
