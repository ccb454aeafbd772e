"""Ready-to-run reports over a folder of stored tables.

Each function takes a SparkSession and a folder holding the stored tables as Parquet
(``<folder>/site_runs.parquet`` for the run table, ``image_rows.parquet`` for raw measurement rows,
``file_times.parquet`` for the manifest) and returns the report as a lazy DataFrame. They are the
entry points a scheduler or notebook calls; the logic lives in ``runlens.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlens.operators import conditions, drivers, gaps, ingest, outliers, pace, quality, sequence, throughput, timings
from runlens.plans import sketches, upkeep
from runlens.session import work_dir
from runlens.sources import measurements, storage


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "site_runs")


# Completion order ------------------------------------------------------------------------------

def with_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequence.with_sequence(_runs(spark, tables_dir))


def with_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequence.with_gaps(_runs(spark, tables_dir))


def with_running_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequence.with_running_rate(_runs(spark, tables_dir))


def with_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequence.with_buckets(_runs(spark, tables_dir))


def timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequence.timeline(_runs(spark, tables_dir))


def bucket_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequence.bucket_throughput(_runs(spark, tables_dir))


# Gaps and stalls -------------------------------------------------------------------------------

def gap_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gaps.gap_stats(_runs(spark, tables_dir))


def classify_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gaps.classify_gaps(_runs(spark, tables_dir))


def approx_gap_p95(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gaps.approx_gap_p95(_runs(spark, tables_dir))


def stall_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gaps.stall_context(_runs(spark, tables_dir))


def stall_summary_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gaps.stall_summary_by_batch(_runs(spark, tables_dir))


# Throughput ------------------------------------------------------------------------------------

def load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return throughput.load_summary(_runs(spark, tables_dir))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return throughput.run_summary(_runs(spark, tables_dir))


def run_summary_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return throughput.run_summary_by_batch(_runs(spark, tables_dir))


def plate_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return throughput.plate_progress(_runs(spark, tables_dir))


def hourly_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    return throughput.hourly_throughput(_runs(spark, tables_dir))


def daily_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    return throughput.daily_throughput(_runs(spark, tables_dir))


# Module timings --------------------------------------------------------------------------------

def with_total_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timings.total_time_report(_runs(spark, tables_dir))


def total_time_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timings.total_time_strict(_runs(spark, tables_dir))


def with_elapsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timings.elapsed_report(_runs(spark, tables_dir))


def run_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timings.run_preview(_runs(spark, tables_dir))


def slowest_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timings.slowest_runs(_runs(spark, tables_dir))


def dataset_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timings.dataset_overview(_runs(spark, tables_dir))


def module_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timings.module_catalog(_runs(spark, tables_dir))


def module_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timings.module_stats(_runs(spark, tables_dir))


def module_stats_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timings.module_stats_by_batch(_runs(spark, tables_dir))


def module_timings_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timings.module_timings_long(_runs(spark, tables_dir))


def hourly_module_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timings.hourly_module_time(_runs(spark, tables_dir))


def timing_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timings.timing_by_group(_runs(spark, tables_dir))


def approx_timing_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timings.approx_timing_by_group(_runs(spark, tables_dir))


def approx_total_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timings.approx_total_quantiles(_runs(spark, tables_dir))


def approx_module_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timings.approx_module_stats(_runs(spark, tables_dir))


def slowest_module_per_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timings.slowest_module_per_site(_runs(spark, tables_dir))


def module_share_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timings.module_share_by_batch(_runs(spark, tables_dir))


def raw_module_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timings.module_catalog(table(spark, tables_dir, "image_rows"))


# Outliers --------------------------------------------------------------------------------------

def above_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outliers.above_line(_runs(spark, tables_dir)).select(
        "dirname", "batch", "plate", "well", "site", "wall_clock_time", outliers.TOTAL, outliers.ELAPSED
    )


def _residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outliers.with_residual(outliers.above_line(_runs(spark, tables_dir)))


_RESIDUAL_COLUMNS = ["dirname", "site", "wall_clock_time", outliers.TOTAL, outliers.ELAPSED, "time_difference"]


def with_residual(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _residuals(spark, tables_dir).select(*_RESIDUAL_COLUMNS)


def within_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outliers.within_band(_residuals(spark, tables_dir)).select(*_RESIDUAL_COLUMNS)


def mark_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outliers.mark_region(_runs(spark, tables_dir)).select(
        "dirname", "batch", "site", outliers.TOTAL, outliers.ELAPSED, "selected"
    )


def outlier_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outliers.outlier_share(_runs(spark, tables_dir))


def outlier_share_by_plate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outliers.outlier_share_by_plate(_runs(spark, tables_dir))


def hourly_outlier_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outliers.hourly_outlier_share(_runs(spark, tables_dir))


def residual_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outliers.residual_stats(_residuals(spark, tables_dir))


def band_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outliers.band_share(_residuals(spark, tables_dir))


def constant_offset_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outliers.constant_offset_check(_runs(spark, tables_dir))


def scatter_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outliers.scatter_density(outliers.with_position(_runs(spark, tables_dir)))


def band_scatter_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    band = outliers.within_band(_residuals(spark, tables_dir))
    return outliers.scatter_density(band, x_width=60.0, y_width=60.0)


# Raw measurement rows and the manifest ---------------------------------------------------------

def first_image_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.first_image_rows(table(spark, tables_dir, "image_rows"))


def parse_run_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.run_path_report(table(spark, tables_dir, "image_rows"), strict=True)


def parse_run_path_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.run_path_report(table(spark, tables_dir, "image_rows"), strict=False)


def select_timing_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.select_timing_columns(table(spark, tables_dir, "image_rows"), keep=["filename", "ImageNumber"])


def parse_file_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.parse_file_times(table(spark, tables_dir, "file_times"))


def attach_file_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = table(spark, tables_dir, "image_rows")
    times = ingest.parse_file_times(table(spark, tables_dir, "file_times"))
    return ingest.attach_file_times(ingest.with_dirname(raw), times).select(
        "filename", "ImageNumber", "dirname", "wall_clock_time", "wall_clock_timestamp"
    )


def read_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows from the measurement members of the stored archive listing (``csv_archives``, in
    the shape of a ``binaryFile`` read)."""
    return measurements.parse_archive_frame(table(spark, tables_dir, "csv_archives"))


# Storage ---------------------------------------------------------------------------------------

def save_runs_table(spark: SparkSession, tables_dir: str, name: str = "execution_data") -> DataFrame:
    """Store the run table as table ``name``, replacing an earlier table of that name."""
    return storage.save_table(_runs(spark, tables_dir), name)


def export_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the run table as CSV (a fresh folder below the checkpoint folder) and read it back."""
    return storage.export_csv(_runs(spark, tables_dir), work_dir(spark, "execution_data_csv"))


def export_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the run table as Parquet split by batch and read it back."""
    return storage.export_parquet(_runs(spark, tables_dir), work_dir(spark, "execution_data_parquet"), ["batch"])


def read_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the run table from the first location that exists: a freshly built
    ``execution_data.parquet`` if present, else the stored ``site_runs.parquet``."""
    base = tables_dir.rstrip("/")
    return storage.read_runs(spark, f"{base}/execution_data.parquet", f"{base}/site_runs.parquet")


# Run-table checks --------------------------------------------------------------------------------

def outage_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.outage_periods(_runs(spark, tables_dir))


def completion_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return throughput.completion_odds(_runs(spark, tables_dir))


def late_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_sites(_runs(spark, tables_dir))


def repeated_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_sites(_runs(spark, tables_dir))


def missing_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.missing_sites(_runs(spark, tables_dir))


def unusual_image_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unusual_image_sites(table(spark, tables_dir, "image_rows"))


# What slows sites down ---------------------------------------------------------------------------

def explain_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outliers.explain_outliers(_runs(spark, tables_dir))


def module_time_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drivers.module_time_drift(_runs(spark, tables_dir))


def timing_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drivers.timing_drivers(table(spark, tables_dir, "image_rows"))


def pace_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pace.pace_changes(_runs(spark, tables_dir))


def module_time_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drivers.module_time_model(table(spark, tables_dir, "image_rows"))


def timing_variance_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conditions.timing_variance_sources(_runs(spark, tables_dir))


def plate_position_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conditions.plate_position_effects(_runs(spark, tables_dir))


def outlier_traits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conditions.outlier_traits(_runs(spark, tables_dir))


def stored_time_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum the run table up in a fresh folder and report from the summaries."""
    folder = work_dir(spark, "time-sketches")
    sketches.store_time_sketches(_runs(spark, tables_dir), folder)
    return sketches.recent_module_times(spark, folder)


def sites_in_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return throughput.sites_in_progress(_runs(spark, tables_dir))


# Upkeep of the run table -------------------------------------------------------------------------

def publish_clean_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upkeep.publish_clean_runs(_runs(spark, tables_dir))


def merge_archives_into_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the stored archive listing into the run table and return the merged table."""
    archives, manifest = (table(spark, tables_dir, name) for name in ("csv_archives", "file_times"))
    return upkeep.merge_archives(_runs(spark, tables_dir), archives, manifest)


def pipeline_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upkeep.pipeline_versions(*[table(spark, tables_dir, name) for name in ("image_csv", "csv_archives", "file_times")])


def audit_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ("image_rows", "image_csv", "csv_archives", "file_times")
    return upkeep.audit_ingest(*[table(spark, tables_dir, name) for name in names])
