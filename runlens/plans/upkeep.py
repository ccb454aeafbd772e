"""Keep the stored run table sound: merge new deliveries, set contradictions aside, audit the inputs.

A job that fails leaves the earlier table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.columns import MODULE_PREFIX, positive_zeros
from runlens.operators import ingest, quality
from runlens.plans.build import run_rows
from runlens.session import checkpoint_dir, work_dir
from runlens.sources import measurements, storage


def merge_archives(runs: DataFrame, archives: DataFrame, manifest: DataFrame, table: str = "merged_runs") -> DataFrame:
    """Add the sites of ``archives`` to ``runs``; a site delivered again replaces its earlier rows.

    ``archives`` holds tar files in ``content``, ``manifest`` the text manifest. Merging the same
    archives again changes nothing. Stores and returns the merged table.
    """
    raw = measurements.parse_archive_frame(archives, keep=ingest.needed_for_runs)
    if "ImageNumber" not in raw.columns:  # no archive holds a measurement file with image rows
        return storage.save_table(runs, table)
    checkpoint_dir(runs.sparkSession)
    new = run_rows(raw, manifest).checkpoint()
    kept = runs.join(new.select("dirname").distinct(), "dirname", "left_anti").select(*runs.columns)
    return storage.save_table(kept.unionByName(new, allowMissingColumns=True), table)


def publish_clean_runs(runs: DataFrame, table: str = "clean_runs", quarantine: str = "disputed_runs") -> DataFrame:
    """Store one row per site directory, and in ``quarantine`` the versions of directories whose rows
    contradict each other. Exact repeats are one version. Returns the clean table.

    Most directories have a single row, which needs no comparison: only the others' rows are compared whole.
    """
    checkpoint_dir(runs.sparkSession)
    single, repeated = quality.split_versions(runs)
    clean, disputed = quality.split_versions(repeated.distinct().checkpoint())
    storage.save_table(disputed, quarantine)
    return storage.save_table(positive_zeros(single).union(clean), table)


def pipeline_versions(texts: DataFrame, archives: DataFrame, manifest: DataFrame) -> DataFrame:
    """Which versions of the image pipeline wrote the measurement files, and when.

    A version is the set of columns in a file's header. ``texts`` holds files (path, body), ``archives``
    tar files of them and ``manifest`` the text manifest. Returns ``column_names`` (comma-joined, by
    code point), ``missing_modules`` (timing columns that only other versions have), ``files``, and the
    first and last completion of the version's directories.
    """
    path = F.regexp_extract("path", r"\Aextracted_data/([^/]+)/Image\.csv\z", 1)
    files = texts.select("path", "body").union(measurements.archive_texts(archives))
    headers = measurements.header_sets(files.where(path != "")).select(path.alias("dirname"), "names")
    times = ingest.parse_file_times(manifest).groupBy("dirname").agg(F.min("wall_clock_time").alias("first"), F.max("wall_clock_time").alias("last"))
    checkpoint_dir(texts.sparkSession)
    versions = (
        headers.join(times, "dirname", "left")
        .groupBy("names")
        .agg(F.count(F.lit(1)).alias("files"), F.min("first").alias("first_completed"), F.max("last").alias("last_completed"))
        .withColumn("modules", F.filter("names", lambda name: name.startswith(MODULE_PREFIX)))
        .checkpoint()  # one row per version
    )
    every = versions.agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("modules"))))).scalar()
    return versions.select(
        F.array_join("names", ",").alias("column_names"),
        F.array_join(F.array_except(every, "modules"), ",").alias("missing_modules"),
        "files",
        "first_completed",
        "last_completed",
    )


def audit_ingest(rows: DataFrame, texts: DataFrame, archives: DataFrame, manifest: DataFrame) -> DataFrame:
    """Site directories that would not give exactly one timed run row, over all inputs of the ingest.

    ``rows`` are raw rows that are already parsed, ``texts`` whole measurement files (path, body) and
    ``archives`` tar files of them. See ``quality.unsound_sites`` for the result.
    """
    folder = work_dir(rows.sparkSession, "audited-texts")
    texts.select("path", "body").union(measurements.archive_texts(archives)).write.parquet(folder)
    files = rows.sparkSession.read.parquet(folder)
    parsed = measurements.parse_measurement_texts(files, keep=lambda column: column == "ImageNumber")
    every = rows.select("filename", "ImageNumber").unionByName(parsed, allowMissingColumns=True)
    return quality.unsound_sites(every, files, ingest.parse_file_times(manifest))
