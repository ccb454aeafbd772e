"""Ingest jobs: build the run table from measurement files (or archives) and the manifest.

``build_execution_tables`` is the whole ingest: it checks its inputs, reads the measurement files,
keeps the first image of each file, types the manifest, joins the two on the site directory,
stores three tables (filtered raw rows, typed manifest, run table), prints a load summary and
exports CSV and Parquet. The only wide step is the join; header discovery is a small first job.

``resume_build_runs`` stages the raw rows and the typed manifest as Parquet attempts, each in its
own folder, and reuses a stage only when the inputs are the same files as then and an attempt carries
Spark's ``_SUCCESS`` marker. An attempt left half-written by an interrupted run is ignored, never
appended to. Nothing is deleted. All jobs publish their tables alike (see ``storage.save_table``), so
they can replace each other's run table, and one that fails leaves it as it was.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.columns import MODULE_PREFIX
from runlens.operators import gaps, ingest, throughput
from runlens.sources import manifest as manifest_source
from runlens.sources import measurements, storage
from runlens.sources.files import file_listing, finished_attempts, new_attempt, path_exists


@dataclass
class BuildOutputs:
    """Where a build writes: table names, the folder holding their files (default: the session's
    warehouse) and export folders (skipped when None)."""

    raw_table: str = "raw_execution_data"
    times_table: str = "timestamps"
    runs_table: str = "execution_data"
    tables_folder: str | None = None
    times_csv: str | None = None
    runs_csv: str | None = None
    runs_parquet: str | None = None

    def location(self, name: str) -> str | None:
        return f"{self.tables_folder.rstrip('/')}/{name}" if self.tables_folder else None


def require_inputs(spark: SparkSession, *paths: str) -> None:
    """Fail, naming the path, if any input is missing."""
    for path in paths:
        if not path_exists(spark, path):
            raise FileNotFoundError(f"input not found: {path}")


def run_rows(raw: DataFrame, manifest: DataFrame, strict: bool = True) -> DataFrame:
    """The run table from raw measurement rows and a text manifest (see ``ingest.build_run_rows``)."""
    return ingest.build_run_rows(raw, ingest.parse_file_times(manifest), strict=strict)


def build_execution_tables(
    spark: SparkSession,
    measurements_root: str,
    manifest_path: str,
    outputs: BuildOutputs | None = None,
    pattern: str = "extracted_data/*/Image.csv",
) -> DataFrame:
    """The whole ingest job. Returns the stored run table.

    Steps: check both inputs; read the measurement files; store the first-image raw rows with all
    their columns; store the typed manifest; store the run table (replacing an earlier one); print
    the load summary; export the manifest and run table as CSV and the run table as Parquet.
    """
    outputs = outputs or BuildOutputs()
    require_inputs(spark, measurements_root, manifest_path)
    raw = ingest.first_image_rows(measurements.read_measurements(spark, measurements_root, pattern))
    raw = storage.save_table(raw, outputs.raw_table, outputs.location(outputs.raw_table))
    times = storage.save_table(
        ingest.parse_file_times(manifest_source.read_file_times(spark, manifest_path)),
        outputs.times_table,
        outputs.location(outputs.times_table),
    )
    runs = storage.save_table(
        ingest.build_run_rows(raw, times), outputs.runs_table, outputs.location(outputs.runs_table)
    )
    summary = throughput.load_summary(runs).first()
    print(
        f"loaded {summary['total_records']} run rows, first {summary['first_processed']}, "
        f"last {summary['last_processed']}, {summary['total_hours']} hours"
    )
    if outputs.times_csv:
        storage.export_csv(times, outputs.times_csv)
    if outputs.runs_csv:
        storage.export_csv(runs, outputs.runs_csv)
    if outputs.runs_parquet:
        storage.export_parquet(runs, outputs.runs_parquet)
    return runs


def build_runs_from_archives(
    spark: SparkSession,
    archive_paths: str | Sequence[str],
    manifest_path: str,
    runs_table: str = "execution_data",
    table_location: str | None = None,
) -> DataFrame:
    """The ingest reading measurement members straight out of ``.tar.gz`` archives (never
    unpacked to disk). Stores (at ``table_location`` if given) and returns the run table."""
    paths = [archive_paths] if isinstance(archive_paths, str) else list(archive_paths)
    require_inputs(spark, *paths, manifest_path)
    raw = measurements.read_archive(spark, paths, keep=ingest.needed_for_runs)
    runs = run_rows(raw, manifest_source.read_file_times(spark, manifest_path))
    return storage.save_table(runs, runs_table, table_location)


def stall_report_from_files(
    spark: SparkSession,
    measurements_root: str,
    manifest_path: str,
    runs_table: str = "execution_data",
    table_location: str | None = None,
    pattern: str = "extracted_data/*/Image.csv",
) -> DataFrame:
    """Build and store the run table from files, then label every positive completion gap."""
    require_inputs(spark, measurements_root, manifest_path)
    raw = measurements.read_measurements(spark, measurements_root, pattern, keep=ingest.needed_for_runs)
    runs = run_rows(raw, manifest_source.read_file_times(spark, manifest_path))
    runs = storage.save_table(runs, runs_table, table_location)
    return gaps.classify_gaps(runs)


def complete_attempt(spark: SparkSession, stage: str) -> str | None:
    """The folder of a finished attempt of ``stage`` (one holding ``_SUCCESS``), if any."""
    done = finished_attempts(spark, f"{stage.rstrip('/')}/attempt-*")
    return done[-1] if done else None


def _stage(spark: SparkSession, stage: str, build) -> DataFrame:
    """Reuse a finished attempt of ``stage``, else write a new attempt in a fresh folder.

    An attempt cut off by a crash has no ``_SUCCESS`` marker and is never read or appended to; it
    is left in place, and the new attempt gets its own folder.
    """
    done = complete_attempt(spark, stage)
    if done is None:
        done = new_attempt(stage)
        with storage.parquet_micros(spark):
            build().write.parquet(done)
    return spark.read.parquet(done)


def input_version(spark: SparkSession, folder: str, name: str = "*") -> str:
    """A short name for the present state of all files called ``name`` below ``folder``: it changes
    with any path, size or modification time. Only the listing is read."""
    files = file_listing(spark, folder, name).select(F.xxhash64("path", "length", "modificationTime").alias("state"))
    n, states = files.agg(F.count(F.lit(1)), F.coalesce(F.bit_xor("state"), F.lit(0))).first()
    return f"{n}-{states & (1 << 64) - 1:016x}"


def stage_folders(spark: SparkSession, measurements_root: str, manifest_path: str, work_folder: str, pattern: str) -> tuple[str, str]:
    """Where ``resume_build_runs`` keeps the raw rows and the manifest of the present inputs."""
    base = work_folder.rstrip("/")
    raw = input_version(spark, measurements_root, pattern.rsplit("/", 1)[-1])
    return f"{base}/raw/{raw}", f"{base}/times/{input_version(spark, manifest_path)}"


def resume_build_runs(
    spark: SparkSession,
    measurements_root: str,
    manifest_path: str,
    work_folder: str,
    runs_table: str = "execution_data",
    pattern: str = "extracted_data/*/Image.csv",
) -> DataFrame:
    """Rerunnable ingest, equal to ``build_execution_tables`` on the same inputs.

    Stages the first-image raw rows and the typed manifest below ``work_folder``, in folders named
    for the state of their input files, and reuses a stage only if one of its attempts finished. Then
    writes the run table to a fresh folder and points ``runs_table`` to it. Earlier attempts stay on
    disk for the operator to remove.
    """
    require_inputs(spark, measurements_root, manifest_path)
    raw_folder, times_folder = stage_folders(spark, measurements_root, manifest_path, work_folder, pattern)
    raw = _stage(
        spark,
        raw_folder,
        lambda: ingest.first_image_rows(
            measurements.read_measurements(spark, measurements_root, pattern, keep=ingest.needed_for_runs)
        ),
    )
    times = _stage(
        spark, times_folder, lambda: ingest.parse_file_times(manifest_source.read_file_times(spark, manifest_path))
    )
    return storage.save_table(ingest.build_run_rows(raw, times), runs_table, f"{work_folder.rstrip('/')}/runs")


__all__ = [
    "MODULE_PREFIX",
    "BuildOutputs",
    "build_execution_tables",
    "build_runs_from_archives",
    "resume_build_runs",
    "run_rows",
    "stall_report_from_files",
]
