"""The file-time manifest: read it as text, or list measurement files with their times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.sources.files import file_listing, hadoop_fs

MANIFEST_SCHEMA = "filepath string, birth_time string, mod_time string, change_time string"


def read_file_times(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless manifest: one line per file, four text fields kept as written.

    A line with another number of fields fails the job, also where a query needs only some of the
    fields: each field is taken from the whole parsed line. A line of blanks fails too; only empty
    lines are skipped.
    """
    lines = spark.read.text(path).where("value != ''")
    keep = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    # Missing fields are NULL and empty ones are not, as no field is read as NULL.
    line = F.from_csv("value", f"{MANIFEST_SCHEMA}, further string", {"nullValue": "\0", **keep})
    is_whole = F.col("line.change_time").isNotNull() & F.col("line.further").isNull()
    error = F.raise_error(F.concat(F.lit("manifest line with another number of fields than four: "), F.col("value")))
    names = [field.split()[0] for field in MANIFEST_SCHEMA.split(", ")]
    parsed = lines.select("value", line.alias("line"))
    return parsed.select(*[F.when(is_whole, F.nullif(f"line.{n}", F.lit(""))).otherwise(error).alias(n) for n in names])


def scan_file_times(spark: SparkSession, root: str, name: str = "Image.csv") -> DataFrame:
    """List every file named exactly ``name`` at any depth below ``root`` in the manifest's shape.

    ``filepath`` is ``./`` plus the path relative to the root and ``mod_time`` the modification
    time in whole epoch seconds, as text. A distributed listing exposes no birth or change time,
    so those are NULL. Only metadata is read, never a file's content.
    """
    listing = file_listing(spark, root, name)
    fs, folder = hadoop_fs(spark, root)
    # Both sides as the file system names them, so that relative and unqualified roots match.
    base = str(fs.getFileStatus(folder).getPath().toUri().getPath()).rstrip("/")
    full = F.regexp_replace("path", r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    relative = F.substring(full, len(base) + 2, 1 << 30)
    return listing.select(
        F.concat(F.lit("./"), relative).alias("filepath"),
        F.lit(None).cast("string").alias("birth_time"),
        F.unix_seconds(F.col("modificationTime")).cast("string").alias("mod_time"),
        F.lit(None).cast("string").alias("change_time"),
    )

