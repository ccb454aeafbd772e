"""What slows sites down, and upkeep of the run table: results worked out by hand on made-up rows."""

from __future__ import annotations

import io
import math
import tarfile

import pytest
from pyspark.sql import functions as F

from runlens.operators import drivers, outliers, quality, throughput
from runlens.plans import upkeep
from tests.runs_fixture import BASE, eight_sites, run_row, runs_frame

NAN = float("nan")


def test_outliers_are_explained_by_module(spark):
    rows = {r.module_name: r for r in outliers.explain_outliers(eight_sites(spark, partitions=3)).collect()}
    # Sites 2, 3 and 4 lie above the line; Load takes 110 + 60 + 40 of their 1710 seconds.
    assert rows["01Load"].outlier_mean_seconds == pytest.approx(70)
    assert rows["01Load"].outlier_share == pytest.approx(210 / 1710)
    assert rows["02Align"].other_mean_seconds == pytest.approx((200 + 0 + 20 + 5 + 2) / 5)
    assert rows["03Segment"].other_share == pytest.approx(138 / (116 + 227 + 138))
    assert sum(r.outlier_mean_seconds for r in rows.values()) == pytest.approx(1710 / 3)


def test_without_outliers_their_figures_are_null(spark):
    row = outliers.explain_outliers(runs_frame(spark, [run_row(1, 0, (0.0, 0.0, NAN))])).first()
    assert row[1:] == (None, 0.0, None, None)


def test_drift_keeps_ties_together(spark):
    # Four of five rows finish at once: they start at rank 0, the last one at rank 4 of 5.
    rows = [run_row(i, 0, (t, 0.0, None)) for i, t in enumerate([1.0, 2.0, 3.0, NAN])]
    rows += [run_row(5, 7300, (6.0, 1.0, None)), run_row(6, None, (99.0, 99.0, 99.0))]
    found = drivers.module_time_drift(runs_frame(spark, rows, partitions=3)).collect()
    assert sorted(map(tuple, found)) == [
        ("01Load", 1, 3, 2.0, 1.0),
        ("01Load", 9, 1, 6.0, 3.0),
        ("02Align", 1, 4, 0.0, None),
        ("02Align", 9, 1, 1.0, None),
    ]
    assert drivers.module_time_drift(runs_frame(spark, [])).count() == 0


def test_drift_matches_counting_earlier_rows(spark):
    offsets = [(i * 7919) % 20000 // 50 * 50 for i in range(300)]
    runs = runs_frame(spark, [run_row(i, o, (float(i), None, None)) for i, o in enumerate(offsets)], partitions=5)
    tenths: dict[int, list[int]] = {}
    for i, offset in enumerate(offsets):
        tenths.setdefault(10 * sum(o < offset for o in offsets) // 300 + 1, []).append(i)
    found = {r.tenth: (r.runs_recorded, r.mean_seconds) for r in drivers.module_time_drift(runs).collect()}
    assert found == {t: (len(v), pytest.approx(sum(v) / len(v))) for t, v in tenths.items()}


def test_drivers_correlate_finite_pairs(spark):
    columns = "ImageNumber long, Metadata_Site int, Count_Cells long, Focus double, Empty double, ExecutionTime_01Load double, filename string"
    rows = [(1, 1, i, 5.0, None, 10.0 - 2 * i, "x") for i in range(4)]
    rows += [(1, 1, 50, NAN, None, float("inf"), "x"), (1, 1, None, 5.0, None, 1.0, "x"), (2, 1, 9, 9.0, 9.0, 99.0, "x")]
    found = {r.measurement: r for r in drivers.timing_drivers(spark.createDataFrame(rows, columns)).collect()}
    assert (found["Count_Cells"].pairs, found["Count_Cells"].correlation) == (4, pytest.approx(-1.0))
    assert (found["Focus"].pairs, found["Focus"].correlation) == (5, None)
    assert (found["Empty"].pairs, found["Empty"].correlation) == (0, None)
    assert len(found) == 3
    assert {r.pairs for r in drivers.timing_drivers(spark.createDataFrame([], columns)).collect()} == {0}


def test_sites_in_progress(spark):
    rows = [
        run_row(1, 100, (50.0, 25.0, None)),  # 25 to 100
        run_row(2, 150, (50.0, NAN, None)),  # 100 to 150: begins as site 1 ends
        run_row(3, 3700, (200.5, None, None)),  # 3499.5 to 3700, over two hours
        run_row(4, 0, (10.25, None, None)),  # before the first completion, in the hour before
        run_row(5, 60, (0.0, None, None)),
        run_row(6, None, (9.0, None, None)),
        run_row(7, 60, (float("inf"), None, None)),
    ]
    rows.append(rows[0])
    found = throughput.sites_in_progress(runs_frame(spark, rows, partitions=3)).withColumn("hour_start", F.unix_seconds("hour_start"))
    assert [tuple(r) for r in found.orderBy("hour_start").collect()] == [
        (BASE - 3600, 1, 10.25, pytest.approx(10.25 / 3600), 1),
        (BASE, 4, 300.5, pytest.approx(300.5 / 3600), 2),
        (BASE + 3600, 1, 100.0, pytest.approx(100 / 3600), 1),
    ]


def test_sites_in_progress_over_many_hours(spark):
    rows = [
        run_row(1, 4 * 3600 + 10, (4 * 3600.0, None, None)),  # from 10 s after BASE, over five hours
        run_row(2, 2 * 3600 + 60, (60.0, None, None)),
        run_row(3, 30, (1e300, None, None)),  # longer than there are years
        run_row(4, 30, (-math.inf, None, None)),
        run_row(5, 30, (math.inf, -math.inf, None)),
    ]
    found = throughput.sites_in_progress(runs_frame(spark, rows, partitions=3))
    late = found.where(F.unix_seconds("hour_start") >= BASE).orderBy("hour_start").drop("hour_start", "mean_in_progress")
    assert [tuple(r) for r in late.collect()] == [(2, 3620.0, 2), (1, 3600.0, 1), (2, 3660.0, 2), (1, 3600.0, 1), (1, 10.0, 1)]
    early = found.where(F.unix_seconds("hour_start") < BASE)
    assert early.where("sites != 1 OR busy_seconds != 3600 OR max_in_progress != 1").count() == 0
    assert early.count() == (BASE - throughput.YEAR_ONE) // 3600


def test_contradicting_versions_are_set_aside(spark):
    same = run_row(1, 0, (0.0, NAN, None))
    rows = [same, same, run_row(1, 0, (-0.0, NAN, None)), run_row(2, 5, (1.0, 1.0, 1.0)), run_row(2, None, (1.0, 1.0, 1.0))]
    rows.append(run_row(3, None, (None, None, None)))
    runs = runs_frame(spark, rows, partitions=3)
    clean = upkeep.publish_clean_runs(runs, "clean_test", "disputed_test")
    assert clean.columns == runs.columns
    kept = {r.site: r for r in clean.collect()}
    assert sorted(kept) == [1, 3] and clean.count() == 2 and math.isnan(kept[1]["ExecutionTime_02Align"])
    assert [r.site for r in spark.table("disputed_test").collect()] == [2, 2]
    upkeep.publish_clean_runs(runs.where("site = 3"), "clean_test", "disputed_test")
    assert spark.table("clean_test").count() == 1 and spark.table("disputed_test").count() == 0


def test_only_repeated_directories_are_compared_whole(spark, monkeypatch):
    rows = [run_row(i, i, (-0.0, NAN, None)) for i in range(20)]
    nameless = [(*row[:5], None, *row[6:]) for row in rows[:2]]  # two versions without a directory name
    rows += [rows[3], run_row(4, 99, (1.0, 1.0, 1.0)), *nameless]
    split, seen = quality.split_versions, []
    monkeypatch.setattr(quality, "split_versions", lambda versions: seen.append(versions.count()) or split(versions))
    clean = upkeep.publish_clean_runs(runs_frame(spark, rows, partitions=3), "clean_once", "disputed_once").collect()
    assert seen == [24, 5]  # of the repeated directories: one version of site 3, two of site 4, two nameless
    assert sorted(r.site for r in clean) == [i for i in range(20) if i != 4]
    assert {math.copysign(1, r["ExecutionTime_01Load"]) for r in clean} == {1.0}
    disputed = spark.table("disputed_once").collect()
    assert sorted((str(r.dirname), r.site) for r in disputed) == sorted([("None", 0), ("None", 1), (rows[4][5], 4), (rows[4][5], 4)])


def archive(files: dict[str, str]) -> bytearray:
    held = io.BytesIO()
    with tarfile.open(fileobj=held, mode="w:gz") as tar:
        for name, text in files.items():
            info = tarfile.TarInfo(name)
            info.size = len(text.encode())
            tar.addfile(info, io.BytesIO(text.encode()))
    return bytearray(held.getvalue())


def manifest(spark, *lines):
    texts = [(f"./{name}/Image.csv", str(time), str(time), str(time)) for name, time in lines]
    return spark.createDataFrame(texts, "filepath string, birth_time string, mod_time string, change_time string")


def test_archives_replace_earlier_rows_once(spark):
    runs = runs_frame(spark, [run_row(1, 0, (1.0, 1.0, 1.0)), run_row(1, 9, (1.0, 1.0, 1.0)), run_row(2, 5, (2.0, 2.0, 2.0))])
    again, new = run_row(1, 0, ())[5], run_row(3, 0, ())[5]
    text = "ExecutionTime_02Align,ImageNumber,ExecutionTime_01Load\n7,1,\n8,2,8\n"
    archives = spark.createDataFrame([(archive({f"./{again}/Image.csv": text, f"{new}/Image.csv": text, f"x/{new}/Image.csv": text}),)], "content binary")
    times = manifest(spark, (again, BASE + 77))
    merged = upkeep.merge_archives(runs, archives, times, "merged_test")
    expected = [(1, BASE + 77, None, 7.0, None), (2, BASE + 5, 2.0, 2.0, 2.0), (3, None, None, 7.0, None)]
    columns = ["site", "wall_clock_timestamp", *runs.columns[-3:]]
    assert merged.columns == runs.columns
    assert [tuple(r) for r in merged.select(*columns).orderBy("site").collect()] == expected
    repeated = upkeep.merge_archives(merged, archives, times, "merged_test")
    assert [tuple(r) for r in repeated.select(*columns).orderBy("site").collect()] == expected


def test_audit_names_unsound_directories(spark):
    def path(name):
        return f"extracted_data/{name}/Image.csv"

    rows = spark.createDataFrame([(path("good"), 1), (path("good"), 2), (path("twice"), 1), ("other/twice/Image.csv", 1)], "filename string, ImageNumber long")
    texts = spark.createDataFrame([(path("empty"), "ImageNumber\n"), (path("twice"), "A,ImageNumber\nx,1\n"), (path("a/b"), "ImageNumber\n1\n")], "path string, body string")
    archives = spark.createDataFrame([(archive({"./packed/Image.csv": "ImageNumber\n1\n3\n"}),)], "content binary")
    times = manifest(spark, ("good", 1), ("twice", 1), ("empty", 1), ("missing", 1), ("missing", 1))
    found = upkeep.audit_ingest(rows, texts, archives, times)
    assert sorted(map(tuple, found.collect())) == [("empty", 0, 0, 1), ("missing", 0, 0, 2), ("packed", 2, 1, 0), ("twice", 2, 2, 1)]
