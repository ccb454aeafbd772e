"""Results worked out by hand on eight sites, on all three gap labels, and on edge cases."""

from __future__ import annotations

import pytest

from runlens.functions.columns import total_time
from runlens.operators import outliers, throughput, timings
from tests.runs_fixture import BASE, eight_sites, run_row, runs_frame


def by_site(df, column):
    return [r[column] for r in df.orderBy("site").collect()]


@pytest.fixture(scope="module")
def eight(spark):
    return eight_sites(spark, partitions=3)


def test_run_summary(eight):
    row = throughput.run_summary(eight).first()
    assert (row["total_images"], row["total_hours"], row["avg_images_per_hour"], row["avg_seconds_between_images"]) == (
        8,
        24.01,
        0.33,
        14405.0,
    )


def test_hourly_throughput(eight):
    rows = {r["hour_of_day"]: (r["images_processed"], r["images_per_hour"]) for r in throughput.hourly_throughput(eight).collect()}
    assert rows == {0: (6, 0.25), 1: (1, None), None: (1, None)}


def test_totals_and_slowest(eight):
    assert by_site(timings.with_total_time(eight), "total_execution_time") == [400, 510, 560, 640, 0, 60, 15, 6]
    assert [r["site"] for r in timings.slowest_runs(eight).collect()] == [4, 3, 1, 6, 7, 8, 2, 5]


def test_dataset_overview(eight):
    row = timings.dataset_overview(eight).first()
    assert (row["total_images"], row["module_count"], row["max_seconds_from_start"]) == (8, 3, 86430)
    assert (row["mean_total"], row["median_total"], row["min_total"], row["max_total"]) == (273.875, 230.0, 0.0, 640.0)


def test_outliers_residuals_and_band(eight):
    found = outliers.above_line(eight)
    assert sorted(r["site"] for r in found.collect()) == [2, 3, 4]
    share = outliers.outlier_share(eight).first()
    assert (share["outliers"], share["total_images"], share["outlier_percent"]) == (3, 8, 37.5)
    residuals = outliers.with_residual(found)
    stats = outliers.residual_stats(residuals).first()
    assert (stats["mean_difference"], stats["stddev_difference"], stats["range_difference"]) == (550.0, 50.0, 100.0)
    assert [r["site"] for r in outliers.within_band(residuals).collect()] == [3]
    band = outliers.band_share(residuals).first()
    assert (band["in_band"], band["outliers"]) == (1, 3)
    check = outliers.constant_offset_check(eight).first()
    assert (check["outliers"], check["in_band"], check["mean_difference"]) == (3, 1, 550.0)


def test_mark_region_keeps_every_row(eight):
    marked = outliers.mark_region(eight, x_range=(0, 40), y_range=(500, 640))
    assert by_site(marked, "selected") == [False, True, True, True, False, False, False, False]


def test_module_catalog_and_stats(eight):
    counts = {r["module_name"]: r["runs_recorded"] for r in timings.module_catalog(eight).collect()}
    assert counts == {"01Load": 7, "02Align": 7, "03Segment": 6}
    totals = {r["module_name"]: r["total_seconds"] for r in timings.module_stats(eight).collect()}
    assert totals == {"01Load": 326.0, "02Align": 1727.0, "03Segment": 138.0}


def test_no_outliers(spark):
    calm = runs_frame(spark, [run_row(i, i, (1.0, 1.0, 1.0)) for i in range(1, 5)])
    residuals = outliers.with_residual(outliers.above_line(calm))
    assert outliers.within_band(residuals).count() == 0
    assert outliers.band_share(residuals).first()["band_percent"] is None


def test_nan_counts_as_zero_and_wide_tables(spark):
    rows = [run_row(1, 0, (float("nan"), 2.0, None))]
    assert timings.with_total_time(runs_frame(spark, rows)).first()["total_execution_time"] == 2.0
    modules = [f"ExecutionTime_{i:04d}M" for i in range(1000)]
    wide = runs_frame(spark, [run_row(1, 0, tuple([0.25] * 1000))], modules=modules)
    assert wide.select(total_time(modules).alias("t")).first()["t"] == 250.0


def test_rounding_of_hours(spark):
    rows = [run_row(1, 0, (1.0, 1.0, 1.0)), run_row(2, 3618, (1.0, 1.0, 1.0))]
    assert throughput.load_summary(runs_frame(spark, rows)).first()["total_hours"] == 1.0


def test_hours_are_utc_whatever_the_session_zone(spark, eight):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        hours = {r["hour_of_day"] for r in throughput.hourly_throughput(eight).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert hours == {0, 1, None}


def test_base_is_midnight():
    assert BASE % 86400 == 0


def test_slowest_module_per_site(eight, spark):
    rows = {r["site"]: r for r in timings.slowest_module_per_site(eight).collect()}
    assert (rows[1]["module_name"], rows[1]["module_seconds"], rows[1]["share_of_site_total"]) == ("02Align", 200.0, 0.5)
    assert rows[5]["module_name"] is None and rows[5]["share_of_site_total"] is None
    assert rows[7]["module_name"] == "01Load"  # a three-way tie goes to the first module
    nan_row = runs_frame(spark, [run_row(1, 0, (float("nan"), 2.0, 1.0))])
    assert timings.slowest_module_per_site(nan_row).first()["module_name"] == "02Align"


def test_module_share_by_batch(eight):
    shares = {r["module_name"]: r["share_of_batch"] for r in timings.module_share_by_batch(eight).collect()}
    assert shares["02Align"] == pytest.approx(1727 / (326 + 1727 + 138))
    assert sum(shares.values()) == pytest.approx(1.0)


def test_hourly_outlier_share(eight):
    rows = [tuple(r) for r in outliers.hourly_outlier_share(eight).collect()]
    assert rows == [(0, 5, 3, 60.0), (1, 1, 0, 0.0), (24, 1, 0, 0.0), (None, 1, 0, 0.0)]
