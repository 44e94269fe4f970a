"""Writing datasets to their destinations.

A sink routes a dataset to ``<path>/<stem>`` for each of its paths, in the
sink's format and save mode (names in any case).  The stem is ``STANDARD_OK``
for the input ``ok_with_date``, ``STANDARD_KO`` for ``validation_ko`` and the
sink's name otherwise; an empty stem is refused so a path is never overwritten
as a whole.

Writes are parallel: one file per task.  ``single_file`` delivers exactly one
file named ``<stem>.<ext>``: upstream work stays parallel and only the final
stage is shuffled into one task (``repartition(1)``), whose part file is then
renamed into place.  Row counts come from the write itself through an
``Observation``, not from a second read.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from flowgate.context import SpecError
from flowgate.sources import fs

STEMS = {"ok_with_date": "STANDARD_OK", "validation_ko": "STANDARD_KO"}
"""Inputs with a fixed output name."""

EXTENSIONS = {"json": ".json", "parquet": ".parquet", "orc": ".orc", "csv": ".csv", "text": ".txt"}

MODES = {"overwrite": "overwrite", "append": "append", "ignore": "ignore", "error": "error",
         "errorifexists": "error", "default": "error"}


@dataclass(frozen=True)
class SinkSpec:
    input: str
    name: str = ""
    paths: tuple[str, ...] = ()
    format: str = "json"
    save_mode: str = "error"
    options: dict = field(default_factory=dict)
    single_file: bool = False


@dataclass
class WriteResult:
    path: str
    target: str
    status: str  # written | ignored | failed
    rows: int | None = None
    message: str = ""


def sink_stem(sink: SinkSpec) -> str:
    return STEMS.get(sink.input, sink.name or "")


def sink_targets(sink: SinkSpec) -> list[str]:
    stem = sink_stem(sink)
    return [f"{p.rstrip('/')}/{stem}" for p in sink.paths]


def sink_file(sink: SinkSpec, target: str) -> str:
    """What a sink writes for a target: the folder itself, or its single file."""
    fmt = sink.format.lower()
    return f"{target}{EXTENSIONS.get(fmt, f'.{fmt}')}" if sink.single_file else target


def _nested(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (ArrayType, MapType, StructType))]


def for_format(df: DataFrame, fmt: str, codes_columns: Collection[str] = ("arraycoderrorbyfield",)) -> DataFrame:
    """Adapt a dataset to a format: CSV gets its error codes as ``", "``-joined text."""
    if fmt != "csv":
        return df
    codes = [c for c in df.columns if c in codes_columns and isinstance(df.schema[c].dataType, ArrayType)]
    return df.withColumns({c: F.array_join(F.col(f"`{c}`"), ", ") for c in codes})


def write_dataset(
    df: DataFrame,
    target: str,
    fmt: str,
    mode: str,
    options: dict | None = None,
    *,
    single_file: bool = False,
    path: str | None = None,
    codes_columns: Collection[str] = ("arraycoderrorbyfield",),
) -> WriteResult:
    """Write ``df`` to ``target`` (a folder, or with ``single_file`` the file ``target.<ext>``)."""
    spark = df.sparkSession
    fmt = fmt.lower()
    mode_key = mode.lower()
    if mode_key not in MODES:
        raise SpecError(f"unknown save mode {mode!r}")
    mode = MODES[mode_key]
    options = dict(options or {})
    ext = EXTENSIONS.get(fmt, f".{fmt}")
    final = f"{target}{ext}" if single_file else target
    result = WriteResult(path or target, final, "failed")
    if single_file and mode == "append":
        raise SpecError("append cannot be combined with single-file output")
    if not target.rsplit("/", 1)[-1]:
        raise SpecError(f"empty output name for {target!r}: refusing to overwrite the path itself")
    df = for_format(df, fmt, codes_columns)
    if fmt == "csv" and _nested(df):
        result.message = f"csv cannot hold nested columns {', '.join(_nested(df))}"
        return result
    if fs.exists(spark, final):
        if mode == "ignore":
            result.status = "ignored"
            return result
        if mode == "error":
            raise FileExistsError(f"{final} already exists")
    obs = Observation(f"rows-{uuid.uuid4().hex[:8]}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if single_file:
        parent, stem = target.rstrip("/").rsplit("/", 1)
        staging = f"{parent}/_{stem}.staging-{uuid.uuid4().hex[:12]}"
        try:
            observed.repartition(1).write.format(fmt).options(**options).option("maxRecordsPerFile", 0).mode("error").save(staging)
            parts = [f for f in fs.data_files(spark, staging) if f.path.rsplit("/", 1)[-1].startswith("part-")]
            if len(parts) > 1:
                raise RuntimeError(f"{len(parts)} part files instead of one for {final}")
            if parts:
                fs.rename(spark, parts[0].path, final, overwrite=(mode == "overwrite"))
            else:
                fs.write_bytes(spark, final, b"", overwrite=(mode == "overwrite"))
        finally:
            if fs.exists(spark, staging):
                fs.delete_own(spark, staging)
    else:
        observed.write.format(fmt).options(**options).mode(mode).save(final)
    result.rows = int(obs.get["rows"])
    result.status = "written"
    return result
