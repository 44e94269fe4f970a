"""Reading dataflow sources.

A source is read in its declared format (any letter case), with optional
reader ``options`` and an optional DDL ``schema``.  Without a schema, JSON is
inferred over every matched file, as Spark does: keys missing from a record
are null, a blank line gives no row, an array of objects gives one row per
element, text after a complete object is ignored, and any other line becomes
an all-null row carrying its text in ``_corrupt_record`` (fields that Spark
managed to parse before the error are dropped, so a malformed line never
passes for a partial record).  With a declared schema, a value of the wrong
type is null, its row keeps the other fields, and ``_corrupt_record`` holds the line.  A path ending in
``dir/*`` reads files in ``dir`` and one folder below, any extension and gzip
included, skipping files whose own name starts with ``_`` or ``.``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowgate.context import SpecError
from flowgate.sources import fs

CORRUPT_COLUMN = "_corrupt_record"


@dataclass(frozen=True)
class SourceSpec:
    name: str
    path: str
    format: str = "json"
    schema: str | StructType | None = None
    options: dict = field(default_factory=dict)


def read_source(spark: SparkSession, source: SourceSpec) -> DataFrame:
    """The source as a DataFrame; a path that matches nothing names the source in the error."""
    reader = spark.read.format((source.format or "json").lower()).options(**source.options)
    if source.schema:
        reader = reader.schema(source.schema)
    try:
        with fs.few_listing_tasks(spark):
            df = reader.load(source.path)
    except AnalysisException as exc:
        raise SpecError(f"source {source.name!r} cannot be read from {source.path!r}: {exc}") from exc
    untyped = df.columns == [CORRUPT_COLUMN] or not df.columns and not source.schema
    if (source.format or "json").lower() == "json" and untyped:
        lines = _only_corrupt_lines(spark, source)
        # No column at all: either nothing but bare nulls, which are malformed lines, or no records.
        return lines if df.columns or not lines.isEmpty() else df
    return whole_corrupt_rows(df)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The text lines of all files that ``path`` matches, in the column ``value``."""
    with fs.few_listing_tasks(spark):
        return spark.read.text(path)


def _only_corrupt_lines(spark: SparkSession, source: SourceSpec) -> DataFrame:
    """A JSON source whose lines hold no typed field at all.

    Spark refuses any scan of such a source (its only column is the corrupt-record
    column), so its rows are rebuilt from the lines: one row per record a line
    gives, carrying the line when it is malformed.
    """
    from flowgate.sources.landing import classify_lines

    lines = read_lines(spark, source.path)
    kinds = lines.select(F.col("value"), classify_lines(F.col("value")).alias("k"))
    return kinds.select(
        F.explode(
            F.array_repeat(F.when(F.col("k.corrupt"), F.col("value")).cast("string"), F.col("k.records").cast("int"))
        ).alias(CORRUPT_COLUMN)
    )


def whole_corrupt_rows(df: DataFrame) -> DataFrame:
    """Null every other field on rows whose ``_corrupt_record`` is not a complete object or list of objects."""
    from flowgate.sources.landing import classify_lines

    if CORRUPT_COLUMN not in df.columns:
        return df
    line = F.col(CORRUPT_COLUMN)
    ok = line.isNull() | ~classify_lines(line)["corrupt"]
    return df.select(
        *[F.col(f"`{c}`") if c == CORRUPT_COLUMN else F.when(ok, F.col(f"`{c}`")).alias(c) for c in df.columns]
    )


def corrupt_flag(df: DataFrame) -> Column:
    """True on rows that carry an unparsable line (false when the source has none).

    Spark refuses a raw JSON scan whose only needed column is the corrupt-record
    column, so the predicate also requires the other columns to be null, which
    they always are on such a row.
    """
    if CORRUPT_COLUMN not in df.columns:
        return F.lit(False)
    flag = F.col(CORRUPT_COLUMN).isNotNull()
    for c in df.columns:
        if c != CORRUPT_COLUMN:
            flag = flag & F.col(f"`{c}`").isNull()
    return flag


def file_inventory(df: DataFrame) -> DataFrame:
    """Per file feeding a file-based source: ``file_path``, ``size_bytes``, ``rows``.

    Files that give no rows (empty files) do not appear.
    """
    return df.groupBy(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("size_bytes")
    ).agg(F.count(F.lit(1)).alias("rows"))
