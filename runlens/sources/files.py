"""File-system helpers on the session's Hadoop file systems (local, HDFS, object stores).

Spark's own file sources list every file on the driver. A run leaves millions of small files, so
``file_listing`` and ``file_texts`` list and read those of a mounted folder in tasks.
"""

from __future__ import annotations

import fnmatch
import os
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.session import checkpoint_dir

LISTING_COLUMNS = ["path", "modificationTime", "length"]
#: Folders that a task lists, and files and bytes that it reads.
FOLDERS_PER_TASK = 20_000
FILES_PER_TASK = 5_000
BYTES_PER_TASK = 1 << 26
#: Bytes and rows that a task holds before passing them on.
CHUNK_BYTES = 1 << 24
CHUNK_ROWS = 10_000


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` and the path as a Hadoop ``Path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file, folder or glob matches on the path's file system."""
    fs, hpath = hadoop_fs(spark, path)
    statuses = fs.globStatus(hpath)
    return statuses is not None and len(statuses) > 0


def new_attempt(folder: str) -> str:
    """A fresh, uniquely named attempt folder below ``folder``."""
    return f"{folder.rstrip('/')}/attempt-{uuid.uuid4().hex}"


def finished_attempts(spark: SparkSession, pattern: str) -> list[str]:
    """Attempt folders matching ``pattern`` (a glob ending in ``attempt-*``) that hold Spark's
    ``_SUCCESS`` marker, i.e. whose write finished."""
    fs, hpath = hadoop_fs(spark, f"{pattern.rstrip('/')}/_SUCCESS")
    statuses = fs.globStatus(hpath) or []
    return sorted(str(status.getPath().getParent().toString()) for status in statuses)


def one_attempt_per_epoch(attempts: list[str]) -> dict[int, str]:
    """From attempts under ``.../epoch=<n>/attempt-*``, keep one finished attempt per epoch."""
    chosen: dict[int, str] = {}
    for attempt in attempts:
        match = re.search(r"/epoch=(\d+)/attempt-[^/]+$", attempt)
        if match:
            chosen[int(match.group(1))] = attempt
    return chosen


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """The plain form of ``path`` if it lies in the file system that all machines mount, else None:
    other stores can only be read by Spark's own readers."""
    fs, hpath = hadoop_fs(spark, path)
    uri = fs.makeQualified(hpath).toUri()
    return str(uri.getPath()) if uri.getScheme() == "file" else None


def _is_hidden(name: str) -> bool:
    """Whether Spark's file sources pass over a file or folder of this name."""
    if name.startswith(("_common_metadata", "_metadata")):
        return False
    return name.startswith(".") or name.endswith("._COPYING_") or name.startswith("_") and "=" not in name


def _entries(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[pa.RecordBatch]:
    """The folders in each given folder, without time and length, and its files called ``name``."""

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        paths, times, lengths = zip(*rows)
        columns = [pa.array(paths, pa.string()), pa.array(times, pa.int64()), pa.array(lengths, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["path", "millis", "length"])

    rows: list[tuple] = []
    for folders in batches:
        for folder in folders["path"].to_pylist():
            with os.scandir(folder) as entries:
                for entry in entries:
                    if _is_hidden(entry.name):
                        continue
                    if entry.is_dir():
                        rows.append((entry.path, None, None))
                    elif fnmatch.fnmatchcase(entry.name, name):
                        state = entry.stat()
                        rows.append((entry.path, state.st_mtime_ns // 1_000_000, state.st_size))
                    if len(rows) >= CHUNK_ROWS:
                        yield batch(rows)
                        rows = []
    if rows:
        yield batch(rows)


def file_listing(spark: SparkSession, root: str, name: str = "*") -> DataFrame:
    """Every file called ``name`` (may hold wildcards) at any depth below ``root``: ``path,
    modificationTime, length``, as Spark's ``binaryFile`` source gives them. No file is opened.

    A mounted folder is listed one level after the other, each level's folders dealt over tasks, so
    that the driver never holds the files. Other stores are listed by Spark's file index.
    """
    folder = mounted_path(spark, root)
    if folder is None or not os.path.isdir(folder) or any(ch in name for ch in "[{\\"):
        reader = spark.read.format("binaryFile").options(recursiveFileLookup=True, pathGlobFilter=name)
        return reader.load(root).select(*LISTING_COLUMNS)
    checkpoint_dir(spark)
    folders, n_folders, files = spark.createDataFrame([(folder,)], "path string"), 1, None
    while n_folders:
        dealt = folders.repartition(_n_tasks(spark, n_folders / FOLDERS_PER_TASK)) if n_folders > 1 else folders.coalesce(1)
        level = dealt.mapInArrow(lambda batches: _entries(batches, name), "path string, millis long, length long").checkpoint()
        found = level.where("length IS NOT NULL")
        files = found if files is None else files.unionAll(found)
        folders = level.where("length IS NULL").select("path")
        n_folders = folders.count()
    return files.select(F.concat(F.lit("file:"), "path").alias("path"), F.timestamp_millis("millis").alias("modificationTime"), "length")


def _n_tasks(spark: SparkSession, least: float) -> int:
    return max(spark.sparkContext.defaultParallelism, int(least) + 1)


def file_texts(files: DataFrame) -> DataFrame:
    """The whole texts of files of a mounted folder, given as ``path, relative, length`` (see
    ``file_listing``): ``path, body``, with the relative path."""

    def batch(paths: list[str], bodies: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(bodies, pa.binary())], ["path", "body"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths: list[str] = []
        bodies: list[bytes] = []
        held = 0
        for listed in batches:
            for path, relative in zip(listed["path"].to_pylist(), listed["relative"].to_pylist()):
                with open(path.removeprefix("file:"), "rb") as handle:
                    bodies.append(handle.read())
                paths.append(relative)
                held += len(bodies[-1])
                if held >= CHUNK_BYTES or len(paths) >= CHUNK_ROWS:
                    yield batch(paths, bodies)
                    paths, bodies, held = [], [], 0
        if paths:
            yield batch(paths, bodies)

    n, size = files.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    dealt = files.select("path", "relative").repartition(_n_tasks(files.sparkSession, max(n / FILES_PER_TASK, size / BYTES_PER_TASK)))
    return dealt.mapInArrow(read, "path string, body binary").select("path", F.col("body").cast("string").alias("body"))
