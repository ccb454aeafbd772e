"""Read measurement CSV files, from a directory tree or from tar archives, into one wide raw table.

Files written by different pipeline versions carry different headers: modules in another order,
measurements before or after the modules, modules missing. Spark's CSV reader binds values by
position, which would silently put one module's seconds under another's name. So each file is read
whole, as one text row, and parsed once with Python's CSV reader, which knows doubled quotes and
line breaks inside quotes. Every value goes to the column its own header names, in Arrow columns. A
first small pass over the header records gives the union of columns.

Per-site files are small, which is what whole-file reading suits. ``archive_texts`` unpacks archive
members in memory, a bounded number at a time, and never writes them to disk.
"""

from __future__ import annotations

import csv
import io
import os
import re
import sys
import tarfile
from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.functions.columns import MODULE_PREFIX
from runlens.sources.files import file_listing, file_texts, hadoop_fs, mounted_path

TEXT_SCHEMA = "path string, body string"
#: Columns that hold whole numbers or text, by the beginning of their name; all others are double.
INTEGER_NAMES = ("ImageNumber", "Metadata_Site", "Count_")
TEXT_NAMES = ("Metadata_", "FileName_", "PathName_", "URL_")
#: Characters of archive members that a task holds before passing them on.
CHUNK_CHARACTERS = 1 << 24


def column_type(name: str) -> str:
    """The type of a measurement column, from its name alone, so that it never depends on the data."""
    if name.startswith(INTEGER_NAMES):
        return "bigint"
    return "string" if name.startswith(TEXT_NAMES) else "double"


def column_order(positions: Mapping[str, int], prefix: str = MODULE_PREFIX) -> list[str]:
    """Union of header names in a stable order: ``ImageNumber``, then ``Metadata_`` columns by their
    position in the headers, then module timings by name, then all other columns by name."""

    def rank(name: str):
        if name == "ImageNumber":
            return (0, 0, "")
        if name.startswith("Metadata_"):
            return (1, positions[name], name)
        if name.startswith(prefix):
            return (2, 0, name)
        return (3, 0, name)

    return sorted(positions, key=rank)


def _records(body: str) -> Iterator[list[str]]:
    """The records of a CSV text, header first, without blank lines."""
    csv.field_size_limit(sys.maxsize)
    for record in csv.reader(io.StringIO(body.removeprefix("\ufeff"), newline=""), strict=True):
        if len(record) > 1 or record and record[0].strip():
            yield record


def header_names(texts: DataFrame) -> dict[str, int]:
    """Every header name with its first position. One row per name and task is aggregated."""

    def names(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first: dict[str, int] = {}
        for batch in batches:
            for body in batch["body"]:
                for i, name in enumerate(next(_records(body or ""), [])):
                    first[name] = min(i, first.get(name, i))
        if first:
            yield pd.DataFrame({"name": list(first), "position": list(first.values())})

    found = texts.select("body").mapInPandas(names, "name string, position int")
    return {r.name: r.position for r in found.groupBy("name").agg(F.min("position").alias("position")).collect() if r.name.strip()}


def header_sets(texts: DataFrame) -> DataFrame:
    """The distinct column names of each file's header, by code point: ``path, names``. Files without a
    header are left out."""

    def headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(path, sorted(set(header))) for path, body in zip(batch["path"], batch["body"]) if (header := next(_records(body or ""), []))]
            yield pd.DataFrame(found, columns=["path", "names"])

    return texts.select("path", "body").mapInPandas(headers, "path string, names array<string>")


def _converted(values: list[str | None], kind: str, name: str, path: str) -> list:
    convert = {"bigint": int, "double": float}.get(kind, str)
    try:
        if convert is not str and (joined := next((v for v in values if v and "_" in v), None)):
            raise ValueError(f"{joined!r} is not a number")
        return [convert(v) if v else None for v in values]
    except ValueError as error:
        raise ValueError(f"column {name} of {path}: {error}; pass its type if it isn't {kind}") from error


def parse_measurement_texts(
    texts: DataFrame,
    types: Mapping[str, T.DataType | str] | None = None,
    prefix: str = MODULE_PREFIX,
    keep: Callable[[str], bool] | None = None,
) -> DataFrame:
    """Parse whole CSV files (``path, body``; header first) into one row per data record.

    Output columns are the union of all header names (see ``column_order``), or those for which
    ``keep`` holds, plus ``filename`` (the file's ``path``). A column a file lacks is NULL, an empty
    field is NULL and ``NaN`` is NaN. Types follow from names (``column_type``) unless ``types`` gives
    them. A value that its type can't hold fails the job, as does a record longer than its header.
    Repeated records stay repeated. One small job over the headers runs first; the rest is lazy.
    """
    given = {k: (T.DataType.fromDDL(v) if isinstance(v, str) else v).simpleString() for k, v in (types or {}).items()}
    columns = [c for c in column_order(header_names(texts), prefix) if c != "filename" and (keep is None or keep(c))]
    wanted = {c: given.get(c, column_type(c)) for c in columns}
    read_as = {c: kind if kind in ("bigint", "double") else "string" for c, kind in wanted.items()}
    arrow = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}
    layout = pa.schema([(c, arrow[kind]) for c, kind in read_as.items()] + [("filename", pa.string())])

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values: dict[str, list] = {name: [] for name in layout.names}
            for path, body in zip(batch["path"].to_pylist(), batch["body"].to_pylist()):
                header, *records = list(_records(body or "")) or [[]]
                if any(len(record) > len(header) for record in records):
                    raise ValueError(f"{path} has a record with more fields than its header")
                place = {name: i for i, name in reversed(list(enumerate(header)))}
                for name, kind in read_as.items():
                    i = place.get(name, len(header))
                    own = [record[i] if i < len(record) else None for record in records]
                    values[name] += _converted(own, kind, name, path)
                values["filename"] += [path] * len(records)
            yield pa.RecordBatch.from_arrays([pa.array(values[f.name], f.type) for f in layout], schema=layout)

    schema = T.StructType([T.StructField(c, T.DataType.fromDDL(kind)) for c, kind in read_as.items()]).add("filename", "string")
    rows = texts.select("path", "body").mapInArrow(parsed, schema)
    casts = {c: rows[f"`{c}`"].cast(kind) for c, kind in wanted.items() if kind != read_as[c]}
    return rows.withColumns(casts) if casts else rows


def _pattern_regex(pattern: str) -> str:
    """Regex for a relative path matching ``pattern``, where ``*`` is one path component's text."""
    parts = [p for p in pattern.split("/") if p]
    return "^" + "/".join("[^/]+" if p == "*" else re.escape(p).replace(r"\*", "[^/]*") for p in parts) + "$"


def _folder_before_wildcards(root: str, pattern: str) -> str:
    fixed = []
    for part in [p for p in pattern.split("/") if p][:-1]:
        if any(ch in part for ch in "*?[{"):
            break
        fixed.append(part)
    return "/".join([root.rstrip("/")] + fixed)


def mounted_files(spark: SparkSession, root: str, pattern: str) -> DataFrame | None:
    """The CSV files matching ``<root>/<pattern>`` in a mounted folder, as ``file_listing`` gives them
    plus ``relative``, the path below root. None where only Spark's text reader will do: in other
    stores, for compressed files and if the folder doesn't exist."""
    folder = mounted_path(spark, root)
    base = _folder_before_wildcards(root, pattern)
    if folder is None or not pattern.endswith(".csv") or not os.path.isdir(mounted_path(spark, base)):
        return None
    relative = F.substring("path", len(f"file:{folder}".rstrip("/")) + 2, 1 << 30)
    listed = file_listing(spark, base, pattern.rsplit("/", 1)[-1]).withColumn("relative", relative)
    return listed.where(F.col("relative").rlike(_pattern_regex(pattern)))


def read_text_files(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Whole files matching ``<root>/<pattern>`` as ``path, body``, with ``path`` relative to root.

    The folder before the first wildcard is listed recursively, keeping only files with the pattern's
    file name. Paths are then matched against the whole pattern, so a ``*`` stands for exactly one
    folder level. Tasks list and read the files of a mounted folder, however many there are; elsewhere
    Spark's text reader does, whose index holds all files on the driver. Its file URIs percent-encode
    spaces and ``%`` but not ``+``.
    """
    listed = mounted_files(spark, root, pattern)
    if listed is not None:
        return file_texts(listed)
    parts = [p for p in pattern.split("/") if p]
    base = _folder_before_wildcards(root, pattern)
    fs, hroot = hadoop_fs(spark, root)
    qualified = str(fs.makeQualified(hroot).toString()).rstrip("/")
    reader = spark.read.option("recursiveFileLookup", True)
    if not any(ch in parts[-1] for ch in "*?[{"):
        reader = reader.option("pathGlobFilter", parts[-1])
    files = reader.text(base, wholetext=True)
    decoded = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    relative = F.substring(decoded, len(qualified) + 2, 1 << 30)
    return files.select(relative.alias("path"), F.col("value").alias("body")).where(
        decoded.startswith(qualified + "/") & relative.rlike(_pattern_regex(pattern))
    )


def read_measurements(
    spark: SparkSession,
    root: str,
    pattern: str = "extracted_data/*/Image.csv",
    types: Mapping[str, T.DataType | str] | None = None,
    keep: Callable[[str], bool] | None = None,
) -> DataFrame:
    """Read every measurement file matching ``pattern`` below ``root`` (one directory level per
    ``*``; deeper files and other names are not read) into the wide raw table.

    ``keep`` picks columns by name; the others are never converted. Opening many small files is the
    expensive part, so the texts are read once and checkpointed to the shared checkpoint folder (a
    few large files), and the header pass and the parser read that.
    """
    from runlens.session import checkpoint_dir

    checkpoint_dir(spark)
    texts = read_text_files(spark, root, pattern).checkpoint(eager=True)
    return parse_measurement_texts(texts, types, keep=keep)


# Members named ``<directory>/Image.csv``, optionally with a leading ``./``.
MEMBER_PATTERN = r"^(?:\./)?([^/]+/Image\.csv)$"


def _members(batches: Iterator[pd.DataFrame], pattern: str, prefix: str) -> Iterator[pd.DataFrame]:
    wanted = re.compile(pattern)
    for batch in batches:
        for content in batch["content"]:
            out_paths, out_bodies, held = [], [], 0
            with tarfile.open(fileobj=io.BytesIO(bytes(content)), mode="r:*") as archive:
                for member in archive:
                    match = wanted.match(member.name)
                    if not member.isfile() or not match:
                        continue
                    data = archive.extractfile(member)
                    if data is None:
                        continue
                    out_paths.append(prefix + match.group(1))
                    out_bodies.append(data.read().decode("utf-8"))
                    held += len(out_bodies[-1])
                    if held >= CHUNK_CHARACTERS:
                        yield pd.DataFrame({"path": out_paths, "body": out_bodies})
                        out_paths, out_bodies, held = [], [], 0
            if out_paths:
                yield pd.DataFrame({"path": out_paths, "body": out_bodies})


def archive_texts(archives: DataFrame, pattern: str = MEMBER_PATTERN, prefix: str = "extracted_data/") -> DataFrame:
    """Measurement members of tar archives (a ``binaryFile``-shaped DataFrame with ``content``) as
    ``path, body``. ``path`` is ``prefix`` plus the member name without a leading ``./``, as if
    the archive were unpacked into that folder. Gzip is not splittable, so one archive is one unit
    of work; a cluster spreads archives, not members, over tasks."""

    def unpack(batches):
        return _members(batches, pattern, prefix)

    return archives.select("content").mapInPandas(unpack, TEXT_SCHEMA)


def read_archive(
    spark: SparkSession,
    paths: str | Sequence[str],
    types: Mapping[str, T.DataType | str] | None = None,
    prefix: str = "extracted_data/",
    keep: Callable[[str], bool] | None = None,
) -> DataFrame:
    """Read the measurement CSV members of ``.tar.gz`` archives into the wide raw table.

    The unpacked texts are written once as Parquet to a fresh folder below the shared checkpoint
    folder, so header discovery and parsing read them back instead of decompressing every archive
    twice. One archive is one unpacking task, but the read-back splits its texts by size like any
    Parquet file, so a large archive is parsed by many tasks without a shuffle.
    """
    archives = spark.read.format("binaryFile").load(list(paths) if not isinstance(paths, str) else paths)
    return parse_archive_frame(archives, types, prefix, keep)


def parse_archive_frame(
    archives: DataFrame,
    types: Mapping[str, T.DataType | str] | None = None,
    prefix: str = "extracted_data/",
    keep: Callable[[str], bool] | None = None,
) -> DataFrame:
    """``read_archive`` for archives already listed as a ``binaryFile``-shaped DataFrame."""
    from runlens.session import work_dir

    spark = archives.sparkSession
    folder = work_dir(spark, "archive-texts")
    archive_texts(archives, prefix=prefix).write.parquet(folder)
    return parse_measurement_texts(spark.read.parquet(folder), types, keep=keep)
