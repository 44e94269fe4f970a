"""Reading run outputs back and rendering them for people.

* :func:`read_output` reads one written output folder; blank and unparsable
  lines are dropped and a missing folder gives no rows.
* :func:`joined_codes` turns an error-code array into one ``", "``-joined string.
* :func:`as_text` renders any column as display text, ``""`` for null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from flowgate.reports.quality import utc_wall_clock
from flowgate.sources import fs


def joined_codes(codes: Column, sep: str = ", ") -> Column:
    """Codes in their order joined by ``sep``; ``""`` for an empty or null array."""
    return F.coalesce(F.array_join(codes, sep), F.lit(""))


def as_text(c: Column, data_type: DataType) -> Column:
    """Display text: Spark's own text form, timestamps as UTC ``YYYY-MM-DD HH:MM:SS[.f]``,
    arrays as ``[a, b]``, and ``""`` for null."""
    if isinstance(data_type, StringType):
        text = c
    elif isinstance(data_type, TimestampType):
        text = utc_wall_clock(c).cast("string")
    elif isinstance(data_type, TimestampNTZType):
        text = c.cast("string")
    elif isinstance(data_type, (StructType, MapType)):
        text = F.to_json(c)
    elif isinstance(data_type, ArrayType) and isinstance(data_type.elementType, (StructType, MapType)):
        text = F.to_json(c)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def display(df: DataFrame) -> DataFrame:
    """Every column of ``df`` as text, ``""`` for null; all columns of the schema appear."""
    return df.select(*[as_text(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields])


def read_output(
    spark: SparkSession, folder: str, schema: StructType | str, fmt: str = "json", recursive: bool = False
) -> DataFrame | None:
    """Rows of a written output folder under ``schema``, or None when the folder is missing.

    For JSON, unparsable lines are dropped (``DROPMALFORMED``) and blank lines give no rows.
    ``recursive`` also reads nested folders (such as one folder per micro-batch).
    """
    if not fs.exists(spark, folder):
        return None
    reader = spark.read.format(fmt).schema(schema)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if fmt == "json":
        # Read a literal ``_corrupt_record`` key as data, not as the parser's error column.
        reader = reader.option("mode", "DROPMALFORMED").option("columnNameOfCorruptRecord", "__unparsed")
    return reader.load(folder)
