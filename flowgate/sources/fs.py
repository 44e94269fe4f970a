"""Hadoop file-system calls from the driver (listing, existence, rename).

These are metadata operations on the same storage Spark reads and writes
(local disk, HDFS or an object store), made through the session's Hadoop
configuration.  They need a classic (non-Connect) session.  JVM class handles
are looked up once per session, since every lookup is a round trip.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileInfo:
    path: str
    size: int
    is_dir: bool
    modified_ms: int = 0


class _Hadoop:
    def __init__(self, spark: SparkSession):
        sc = spark.sparkContext
        jvm = sc._jvm
        self.gateway = sc._gateway
        self.conf = sc._jsc.hadoopConfiguration()
        self.Path = jvm.org.apache.hadoop.fs.Path
        self.FileContext = jvm.org.apache.hadoop.fs.FileContext
        rename = jvm.org.apache.hadoop.fs.Options.Rename
        self.overwrite = self._options(rename, rename.OVERWRITE)
        self.no_overwrite = self._options(rename, rename.NONE)
        self._fs = {}
        self._fc = {}

    def _options(self, rename, value):
        arr = self.gateway.new_array(rename, 1)
        arr[0] = value
        return arr

    def fs(self, path: str):
        p = self.Path(path)
        key = _filesystem_key(path)
        fs = self._fs.get(key)
        if fs is None:
            fs = self._fs[key] = p.getFileSystem(self.conf)
        return fs, p

    def fc(self, path: str):
        key = _filesystem_key(path)
        fc = self._fc.get(key)
        if fc is None:
            fs, _ = self.fs(path)
            fc = self._fc[key] = self.FileContext.getFileContext(fs.getUri(), self.conf)
        return fc


def _filesystem_key(path: str) -> str:
    """Scheme and authority of a path (``hdfs://nn:8020``), ``""`` for the default file system."""
    if "://" in path:
        scheme, rest = path.split("://", 1)
        return f"{scheme}://{rest.split('/', 1)[0]}"
    if ":" in path.split("/", 1)[0]:
        return path.split(":", 1)[0] + ":"
    return ""


_HANDLES: dict[int, _Hadoop] = {}


def _hadoop(spark: SparkSession) -> _Hadoop:
    key = id(spark.sparkContext._jsc)
    handle = _HANDLES.get(key)
    if handle is None:
        handle = _HANDLES[key] = _Hadoop(spark)
    return handle


def _path(spark: SparkSession, path: str):
    return _hadoop(spark).fs(path)


def _info(status) -> FileInfo:
    return FileInfo(str(status.getPath().toString()), int(status.getLen()), bool(status.isDirectory()),
                    int(status.getModificationTime()))


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING: dict[int, tuple[int, str]] = {}
_LISTING_LOCK = threading.Lock()


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Within the block, Spark looks up many single files in a few tasks for each core.

    By default it starts a task for each file that a pattern matches, which takes far longer than the lookup.
    For a stream, this holds while the block lasts, as it looks up files in every micro-batch.
    """
    key = id(spark)
    with _LISTING_LOCK:
        users, before = _LISTING.get(key) or (0, spark.conf.get(LISTING_TASKS))
        if users == 0:
            spark.conf.set(LISTING_TASKS, min(int(before), 4 * spark.sparkContext.defaultParallelism))
        _LISTING[key] = (users + 1, before)
    try:
        yield
    finally:
        with _LISTING_LOCK:
            users, before = _LISTING.pop(key)
            if users > 1:
                _LISTING[key] = (users - 1, before)
            else:
                spark.conf.set(LISTING_TASKS, before)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (``file:/...``, ``hdfs://...``)."""
    fs, p = _path(spark, path)
    return str(fs.makeQualified(p).toString())


def list_dir(spark: SparkSession, path: str) -> list[FileInfo]:
    """Direct children of a folder; empty when it does not exist."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return [_info(s) for s in fs.listStatus(p)]


def glob(spark: SparkSession, pattern: str) -> list[FileInfo]:
    fs, p = _path(spark, pattern)
    found = fs.globStatus(p)
    if found is None:
        return []
    return [_info(s) for s in found]


def data_files(spark: SparkSession, folder: str) -> list[FileInfo]:
    """Files of a written dataset folder, leaving out ``_SUCCESS``, ``.crc`` and other hidden names."""
    return [
        f for f in list_dir(spark, folder)
        if not f.is_dir and not f.path.rsplit("/", 1)[-1].startswith(("_", "."))
    ]


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _path(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str, overwrite: bool = False, make_parent: bool = True) -> None:
    """Move ``src`` to ``dst``; with ``overwrite`` an existing ``dst`` file is replaced atomically."""
    h = _hadoop(spark)
    fs, d = h.fs(dst)
    if make_parent:
        fs.mkdirs(d.getParent())
    h.fc(dst).rename(h.Path(src), d, h.overwrite if overwrite else h.no_overwrite)


def move_into_own_folder(spark: SparkSession, moves: list[tuple[str, str]], threads: int = 8) -> None:
    """Move files into a folder this library created, replacing files it put there earlier.

    The moves are independent metadata operations, so they run on a small thread pool.
    """
    h = _hadoop(spark)

    def move(pair: tuple[str, str]) -> None:
        src, dst = pair
        fs, d = h.fs(dst)
        if fs.exists(d):
            fs.delete(d, False)
        if not fs.rename(h.Path(src), d):
            raise OSError(f"could not move {src} to {dst}")

    with ThreadPoolExecutor(max_workers=threads) as pool:
        list(pool.map(move, moves))


def set_modified(spark: SparkSession, times: Mapping[str, datetime]) -> None:
    """Set the modification time of files."""
    for path, at in times.items():
        fs, p = _path(spark, path)
        fs.setTimes(p, int(at.timestamp() * 1000), -1)


def write_bytes(spark: SparkSession, path: str, data: bytes, overwrite: bool = True) -> None:
    """Create a file holding ``data`` (used for empty files, which Spark writers never make)."""
    fs, p = _path(spark, path)
    out = fs.create(p, overwrite)
    try:
        if data:
            out.write(bytearray(data))
    finally:
        out.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """The whole content of a small file."""
    fs, p = _path(spark, path)
    source = fs.open(p)
    try:
        return bytes(source.readAllBytes())
    finally:
        source.close()


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder or file this library created earlier in the same run."""
    fs, p = _path(spark, path)
    fs.delete(p, True)
