"""The landing area: files uploaded over time into folders that sources read.

An upload log (``uploads``: upload_id, file_name, uploaded_at, compression,
deleted_at, ...) and the uploaded text (``upload_lines``: upload_id, line_no,
text) describe the landing area at any moment:

* a later upload under the same ``file_name`` replaces the file's content;
* ``deleted_at`` removes the file from that time on.

:func:`present_files` computes that state with one aggregation (``max_by`` on
(uploaded_at, upload_id) per file name, combined map-side).  :func:`land_files`
materialises it: tasks write the files under their landed names, many files in
one task, through Arrow's file systems.  On storage that Arrow does not know,
Spark's text writer writes them and the driver renames each part file.

:func:`read_pattern` states which files a source pattern ``<dir>/*`` reads, as a
column predicate on the relative file name, and :func:`classify_lines` states
what each landed line gives to a JSON Lines reader.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flowgate.sources import fs

UPLOAD_COLUMNS = ("upload_id", "file_name", "source_name", "uploaded_at", "uploaded_by", "compression", "deleted_at")


def latest_uploads(uploads: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Per file name: its latest upload (greatest uploaded_at, then upload_id) at or before ``as_of``."""
    if as_of is not None:
        uploads = uploads.where(F.col("uploaded_at") <= F.lit(as_of))
    cols = [c for c in UPLOAD_COLUMNS if c in uploads.columns]
    order = F.struct(F.col("uploaded_at"), F.col("upload_id"))
    return (
        uploads.groupBy("file_name")
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("u"), F.count(F.lit(1)).alias("uploads"))
        .select("u.*", "uploads")
    )


def present_files(uploads: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Files the landing area holds at ``as_of`` (at the end of the log when None)."""
    latest = latest_uploads(uploads, as_of)
    if as_of is None:
        gone = F.col("deleted_at").isNotNull()
    else:
        gone = F.col("deleted_at").isNotNull() & (F.col("deleted_at") <= F.lit(as_of))
    return latest.where(~gone)


def upload_events(uploads: DataFrame) -> DataFrame:
    """The upload log as time-ordered events: ``at``, ``kind`` (0 lands a file, 1 removes it),
    ``upload_id``, ``file_name``, ``compression``.

    A deletion is an event only while its upload is still the file's current
    content: a later upload of the same name at or before ``deleted_at`` makes it
    moot.  Consume the result with ``toLocalIterator()`` so the driver holds one
    partition of the log at a time.
    """
    by_name = Window.partitionBy("file_name").orderBy("uploaded_at", "upload_id")
    log = uploads.select(
        "upload_id", "file_name", "uploaded_at", "deleted_at", "compression",
        F.lead("uploaded_at").over(by_name).alias("next_at"),
    )
    lands = log.select(F.col("uploaded_at").alias("at"), F.lit(0).alias("kind"), "upload_id", "file_name", "compression")
    removes = log.where(
        F.col("deleted_at").isNotNull() & (F.col("next_at").isNull() | (F.col("next_at") > F.col("deleted_at")))
    ).select(F.col("deleted_at").alias("at"), F.lit(1).alias("kind"), "upload_id", "file_name", "compression")
    return lands.unionByName(removes).orderBy("at", "kind", "upload_id")


def read_pattern(file_name: Column, pattern: str) -> Column:
    """True when a source path ``<dir>/*`` reads the landed file ``file_name`` (relative).

    Such a pattern reads files directly in ``<dir>`` and exactly one folder
    below it, whatever their extension and whatever that folder's name, except
    files whose own name starts with ``_`` or ``.``.
    """
    if not pattern.endswith("/*") or "*" in pattern[:-2]:
        raise ValueError(f"only patterns of the form <dir>/* are supported, not {pattern!r}")
    prefix = pattern[:-1]
    rest = F.substring(file_name, len(prefix) + 1, 1 << 30)
    parts = F.split(rest, "/")
    own = F.element_at(parts, -1)
    hidden = own.startswith("_") | own.startswith(".") | (own == F.lit(""))
    return file_name.startswith(prefix) & (F.size(parts) <= 2) & ~hidden


GZIP_EMPTY = gzip.compress(b"", mtime=0)


def _is_gzip(compression) -> bool:
    return compression == "gzip"


@dataclass
class StagedFiles:
    """Uploaded content written once, ready to be placed under its landed names."""

    staging: str
    paths: dict[int, str]
    placed: set = field(default_factory=set)

    def place(self, spark: SparkSession, placements: list[tuple[int, str, str | None]]) -> None:
        """Put staged uploads ``(upload_id, target, compression)`` at their targets, in order.

        An upload without lines becomes an empty file (an empty gzip stream when compressed).
        """
        moves = []
        for upload_id, target, compression in placements:
            src = self.paths.pop(upload_id, None)
            if src is not None:
                moves.append((src, target))
            else:
                fs.write_bytes(spark, target, GZIP_EMPTY if _is_gzip(compression) else b"", overwrite=True)
        for folder in sorted({t.rsplit("/", 1)[0] for _, t in moves}):
            fs.mkdirs(spark, folder)
        fs.move_into_own_folder(spark, moves)
        self.placed.update(target for _, target, _ in placements)

    def remove(self, spark: SparkSession, target: str) -> None:
        """Delete a file this object placed earlier (a later deletion in the upload log)."""
        if target in self.placed:
            fs.delete_own(spark, target)
            self.placed.discard(target)

    def close(self, spark: SparkSession) -> None:
        """Remove the staging folder (made by :func:`stage_files`)."""
        if fs.exists(spark, self.staging):
            fs.delete_own(spark, self.staging)


def stage_files(spark: SparkSession, files: DataFrame, lines: DataFrame, parent: str) -> StagedFiles:
    """Write the content of every upload in ``files`` (upload_id, compression) into a new
    staging folder under ``parent``; :meth:`StagedFiles.close` removes that folder.

    A file's content is its ``lines`` in ``line_no`` order, each ended by a newline,
    gzip-compressed when ``compression`` is ``'gzip'``.
    """
    staging = f"{parent.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    folder = fs.qualify(spark, staging)
    if not _tasks_can_write(folder):
        return StagedFiles(staging, _write_by_upload(spark, files, lines, staging))
    _write_files(files.withColumn("file_name", F.col("upload_id").cast("string")), lines, folder)
    ids = files.select("upload_id").toLocalIterator()
    return StagedFiles(staging, {int(r["upload_id"]): f"{staging}/{r['upload_id']}" for r in ids})


def _storage(folder: str) -> tuple[FileSystem, str]:
    """Arrow's file system for a fully qualified folder, and the folder's path in it."""
    if folder.startswith("file:"):
        return LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(folder)


def _tasks_can_write(folder: str) -> bool:
    """Whether Arrow knows the storage of ``folder``, so that tasks can write files of any name there."""
    try:
        _storage(folder)
    except (OSError, ValueError):
        return False
    return True


def _write_files(files: DataFrame, lines: DataFrame, folder: str) -> None:
    """Write each of ``files`` (upload_id, file_name, compression) under its name in ``folder``, many files in one task.

    A file's content is the ``lines`` of its upload in ``line_no`` order, each ended by a newline. It gets its name when
    it is complete, so a task that runs again does no harm.
    """
    named = files.select("upload_id", "file_name", F.coalesce(F.col("compression") == "gzip", F.lit(False)).alias("gz"))
    # A row without a line stands before those of each file, so that files without lines are made as well.
    heads = named.select("*", F.lit(None).cast("long").alias("line_no"), F.lit(None).cast("string").alias("text"))
    content = lines.select("upload_id", F.col("line_no").cast("long").alias("line_no"), "text").join(named, "upload_id")

    storage, root = _storage(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: set[str] = set()
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        for (name, _, gz), own in groupby(rows, key=itemgetter(0, 1, 2)):
            parent, _, last = f"{root}/{name}".rpartition("/")
            if parent not in made:
                storage.create_dir(parent, recursive=True)
                made.add(parent)
            unfinished = f"{parent}/_{uuid.uuid4().hex}"
            with storage.open_output_stream(unfinished, compression=None) as raw:
                out = gzip.GzipFile("", "wb", 6, raw, mtime=0) if gz else raw
                for _, _, _, line_no, text in own:
                    if line_no is not None:
                        out.write((text or "").encode() + b"\n")
                if gz:
                    out.close()
            storage.move(unfinished, f"{parent}/{last}")
        yield pa.RecordBatch.from_pydict({"files": pa.array([], pa.int64())})

    rows = heads.unionByName(content).select("file_name", "upload_id", "gz", "line_no", "text")
    ordered = rows.repartition("file_name").sortWithinPartitions("file_name", "upload_id", F.col("line_no").asc_nulls_first())
    ordered.mapInArrow(write, "files long").count()


def _write_by_upload(spark: SparkSession, files: DataFrame, lines: DataFrame, staging: str) -> dict[int, str]:
    """Write every upload with Spark's own writer, which any storage takes, but which is slow with many small files."""
    gz_flag = F.coalesce(F.col("compression") == F.lit("gzip"), F.lit(False))
    chosen = files.select("upload_id", gz_flag.alias("gz"))
    content = lines.join(chosen, "upload_id")
    kinds = [r["gz"] for r in chosen.select("gz").distinct().collect()]
    for gz in sorted(kinds):
        (
            content.where(F.col("gz") == F.lit(gz))
            .repartition("upload_id")
            .sortWithinPartitions("upload_id", "line_no")
            .select("upload_id", "text")
            .write.partitionBy("upload_id")
            .option("compression", "gzip" if gz else "none")
            .option("maxRecordsPerFile", 0)
            # The staging folder is private, so tasks may commit straight into it in parallel.
            .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
            .text(f"{staging}/{'gz' if gz else 'plain'}")
        )
    paths = {}
    for kind in ("plain", "gz"):
        for f in fs.glob(spark, f"{staging}/{kind}/upload_id=*/part-*"):
            upload_id = int(f.path.rsplit("upload_id=", 1)[1].split("/", 1)[0])
            if upload_id in paths:
                raise RuntimeError(f"upload {upload_id} was staged as more than one file")
            paths[upload_id] = f.path
    return paths


def land_files(spark: SparkSession, files: DataFrame, lines: DataFrame, root: str) -> None:
    """Write each file of ``files`` (upload_id, file_name, compression) under ``root``.

    A file with no lines is created empty.
    """
    root = root.rstrip("/")
    folder = fs.qualify(spark, root)
    if _tasks_can_write(folder):
        _write_files(files, lines, folder)
        return
    staged = stage_files(spark, files, lines, root)
    try:
        batch = []
        for r in files.select("upload_id", "file_name", "compression").toLocalIterator():
            batch.append((int(r["upload_id"]), f"{root}/{r['file_name']}", r["compression"]))
            if len(batch) >= 10_000:
                staged.place(spark, batch)
                batch = []
        staged.place(spark, batch)
    finally:
        staged.close(spark)


def classify_lines(text: Column) -> Column:
    """What a JSON Lines reader makes of one line, as ``struct(records, corrupt)``.

    ``records`` is the number of rows the line gives: 0 for a blank line or an
    empty array, one per element of an array of objects, 1 for a line starting
    with a complete object (text after it ignored) and 1 for any other line,
    which is then ``corrupt`` (an all-null row carrying the line).
    """
    as_object = F.from_json(text, "_corrupt_record STRING", {"columnNameOfCorruptRecord": "_corrupt_record"})
    as_objects = F.from_json(text, "ARRAY<MAP<STRING, STRING>>")
    object_array = as_objects.isNotNull() & ~F.exists(as_objects, lambda x: x.isNull())
    leading_object = as_object.isNotNull() & as_object["_corrupt_record"].isNull()
    blank = as_object.isNull()
    records = (
        F.when(blank, F.lit(0)).when(leading_object, F.lit(1)).when(object_array, F.size(as_objects)).otherwise(F.lit(1))
    )
    corrupt = ~blank & ~leading_object & ~object_array
    return F.struct(records.cast("bigint").alias("records"), corrupt.alias("corrupt"))


def relative_name(spark: SparkSession, path: Column, root: str) -> Column:
    """A read file's path (``_metadata.file_path``) relative to the landing ``root``."""
    prefix = fs.qualify(spark, root.rstrip("/")) + "/"
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)
