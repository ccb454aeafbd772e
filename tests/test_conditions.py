"""What goes with slow sites: variance by condition, plate positions, traits, and models of module times."""

from __future__ import annotations

import math
import os
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from runlens.operators import conditions, drivers, quality, throughput
from runlens.plans import reports, sketches, upkeep
from tests.helpers import assert_same, duck
from tests.runs_fixture import MODULES, run_row, runs_frame

NAN = float("nan")


def folders(data_dir):
    return [f for f in (os.path.join(data_dir, n) for n in ("sf0.001", "odd")) if os.path.isdir(f)]


def test_variance_shares_equal_sql(spark, data_dir):
    for folder in folders(data_dir):
        found = {(r.module_name, r.condition): tuple(r)[2:] for r in reports.timing_variance_sources(spark, folder).collect()}
        assert len(found) == 12 * 5
        for module in ("01LoadData", "09MeasureTexture"):
            for condition in conditions.CONDITIONS:
                sql = conditions.VARIANCE_SQL.format(condition=condition, column=f"ExecutionTime_{module}")
                expected = [c[0].as_py() for c in duck(folder, sql).columns]
                assert found[module, condition] == pytest.approx(expected, abs=1e-9), (module, condition)


def test_variance_without_spread(spark):
    rows = [run_row(i % 2, i, (2.5, None, float(i)), plate=f"P{i}") for i in range(4)]
    found = {(r.module_name, r.condition): tuple(r)[2:] for r in conditions.timing_variance_sources(runs_frame(spark, rows)).collect()}
    assert found["01Load", "batch"] == (4, 1, None, None)
    assert found["02Align", "site"] == (0, 0, None, None)
    assert found["03Segment", "plate"] == (4, 4, 1.0, None)
    assert found["03Segment", "site"] == (4, 2, pytest.approx(0.2), pytest.approx(-0.2))


def test_planted_plate_effects_are_recovered(spark):
    rows = []
    for r, extra in zip("ABCDE", (0, 0, 30, 0, 0)):
        for c, more in zip(range(1, 8), (12, 0, 0, 0, 0, 0, 7)):
            rows += [run_row(s, 1, (100.0 + extra + more + off, None, 0.0), well=f"{r}{c:02}") for s, off in ((1, -5), (2, 0), (3, 90))]
    rows = [r for r in rows if r[3] != "B03"] + [run_row(9, None, (math.inf, 1.0, 1.0), well="A01")]
    found = {(r.axis, r.position): (r.wells, r.effect_seconds) for r in conditions.plate_position_effects(runs_frame(spark, rows)).collect()}
    assert found["row", "C"] == (7, 30) and found["row", "B"] == (6, 0) and found["row", "A"] == (7, 0)
    assert found["column", "01"] == (5, 12) and found["column", "07"] == (5, 7) and found["column", "03"] == (4, 0)
    assert len(found) == 12


def traits_by_trying_all(rows):
    """Every combination of traits of (traits, outlier) rows, tested against all smaller ones."""
    def counts(part):
        held = [o for traits, o in rows if all(traits[i] == v for i, v in part)]
        return len(held), sum(held)

    total, found = sum(o for _, o in rows), []
    parts = {p for traits, _ in rows for n in range(1, 8) for p in combinations(enumerate(traits), n) if all(v is not None for _, v in p)}
    for part in parts:
        sites, outliers = counts(part)
        fewer = [counts(rest) for n in range(len(part)) for rest in combinations(part, n)]
        if total and 4 * outliers >= total and all(outliers * s > o * sites for s, o in fewer):
            found.append((*[dict(part).get(i) for i in range(7)], sites, outliers, pytest.approx(100 * outliers / sites)))
    return sorted(found, key=str)


def test_outlier_traits_equal_trying_all(spark):
    rng = random.Random(8)
    rows, plain = [], []
    for i in range(150):
        batch, plate, row, site = rng.choice(["B-x", "B-y"]), rng.choice(["P1", "P2"]), rng.choice("AB"), rng.randrange(1, 4)
        slow = rng.random() < (0.8 if (plate, row) == ("P2", "A") else 0.1)
        seconds = (700.0, 3.0, 1.0) if slow else rng.choice([(1.0, 2.0, 2.0), (0.0, None, NAN)])
        offset = rng.choice([0, 10, None])
        rows.append(run_row(site, offset, seconds, batch=batch, plate=plate, well=f"{row}07"))
        slowest = "01Load" if slow else ("02Align" if sum(x or 0 for x in seconds if x == x) else None)
        plain.append((("20240101", batch, plate, row, "07", site, slowest), slow and offset is not None))
    found = conditions.outlier_traits(runs_frame(spark, rows, partitions=3)).collect()
    assert sorted(map(tuple, found), key=str) == traits_by_trying_all(plain) and found
    assert conditions.outlier_traits(runs_frame(spark, rows[:0])).count() == 0


def test_model_equals_least_squares(spark):
    rng = np.random.default_rng(3)
    x = rng.normal([1e6, 0.001, 5], [1e3, 1e-5, 2], (400, 3))
    y = 7 + x @ [0.02, 3e4, -1.5] + rng.normal(0, 1, 400)
    rows = [(1, 1, "p", *map(float, r), float(r[0] * 2 - r[1]), 4.0, float(v), 3.25, None) for r, v in zip(x, y)]
    rows += [(2, 1, "p", *[9.0] * 7, None), (1, 1, "p", NAN, *[9.0] * 6, 1.0)]
    columns = "ImageNumber long, Metadata_Site long, Metadata_Plate string, a double, b double, c double, d double, e double"
    frame = spark.createDataFrame(rows, f"{columns}, ExecutionTime_1 double, ExecutionTime_2 double, ExecutionTime_3 double").repartition(5)
    found = {(r.module_name, r.term): r for r in drivers.module_time_model(frame).collect()}
    table = np.column_stack([np.ones(400), (x - x.mean(0)) / x.std(0)])
    expected = np.linalg.lstsq(table, y, rcond=None)[0]
    left = y - table @ expected
    expected[1:] /= x.std(0)
    assert [found["1", t].coefficient for t in "abc"] == pytest.approx(expected[1:], rel=1e-6)
    assert found["1", "constant"].coefficient == pytest.approx(expected[0] - expected[1:] @ x.mean(0), rel=1e-6)
    assert found["1", "d"].coefficient is None and found["1", "e"].coefficient is None and found["1", "a"].rows_used == 400
    assert found["1", "a"].r_squared == pytest.approx(1 - left @ left / ((y - y.mean()) @ (y - y.mean())))
    assert found["2", "a"].r_squared is None and found["2", "constant"].coefficient == pytest.approx(3.25)
    assert (found["3", "b"].coefficient, found["3", "b"].rows_used, found["3", "constant"].coefficient) == (None, 0, None)
    assert {r.rows_used for r in drivers.module_time_model(frame.limit(0)).collect()} == {0}


def test_site_checks_equal_sql(spark, data_dir):
    for folder in folders(data_dir):
        assert_same(reports.missing_sites(spark, folder), duck(folder, quality.MISSING_SITES_SQL))
        assert_same(reports.unusual_image_sites(spark, folder), duck(folder, quality.UNUSUAL_IMAGE_SITES_SQL))


def test_unusual_images_meet_their_plate_before_values_become_rows(spark, monkeypatch):
    kinds, medians = [], quality.exact_quantiles
    monkeypatch.setattr(quality, "exact_quantiles", lambda rows, *a: kinds.append(rows.schema["measurement"].dataType.typeName()) or medians(rows, *a))
    measured = [1.0, 2.0, 3.0, 4.0, 99.0, None, NAN, float("inf")]
    rows = [(1, f"x/d-B-1-P-w-{i}/Image.csv", v, 5) for i, v in enumerate(measured)]
    rows += [rows[4], (2, *rows[4][1:]), (1, None, 1e6, 7), (1, "plain/Image.csv", 1.0, 8), (1, "plain/Image.csv", 1.0, 8), (1, "plain/Image.csv", 2.0, None)]
    raw = spark.createDataFrame(rows, "ImageNumber long, filename string, `a.b` double, plate long").repartition(3)
    found = quality.unusual_image_sites(raw, limit=2.0)
    # Rows without a path belong to no plate; paths without a plate share an empty one.
    outlier = ("d-B-1-P-w-4", "B-1", "P", "a.b", 99.0, 3.5, pytest.approx(0.6745 * 95.5 / 2.0))
    assert sorted(map(tuple, found.collect())) == [outlier, outlier, ("plain", "-", "", "a.b", 2.0, 1.0, None)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate inline") < plan.index("Join")
    assert kinds == ["integer", "integer"]  # values are shuffled with their measurement's number, not its name
    assert quality.unusual_image_sites(raw.limit(0)).count() == 0


def test_completion_odds_by_hand(spark):
    rows = [run_row(i, t, (1.0, 1.0, 1.0)) for i, t in enumerate((0, 10, 3600, 3700, 9000))]  # hours 0, 0, 1, 1, 2
    rows += [run_row(9, None, (1.0, 1.0, 1.0))] * 2  # open to the end, hour 2 of this plate
    rows += [run_row(i, 9000 + i, (1.0, 1.0, 1.0), plate="P2") for i in (1, 2)]  # done in their first hour
    rows += [run_row(1, 50, (1.0, 1.0, 1.0), batch="B-done"), run_row(1, None, (1.0, 1.0, 1.0), batch="B-none")]
    found = throughput.completion_odds(runs_frame(spark, rows, partitions=3)).orderBy("batch", "hours").collect()
    assert [tuple(r) for r in found] == [
        ("B-done", 0, 1, 1, 1.0),
        ("B-x", 0, 9, 4, pytest.approx(4 / 9)),
        ("B-x", 1, 5, 2, pytest.approx(1 - 5 / 9 * 3 / 5)),
        ("B-x", 2, 3, 1, pytest.approx(1 - 5 / 9 * 3 / 5 * 2 / 3)),
    ]


def test_stored_sketches_keep_their_error_over_deliveries(spark, scratch):
    rng = random.Random(9)
    rows = [run_row(i, 86_400 * rng.choice([0, 1, 2, 9]) + i, (float(rng.randrange(3000)), 5.0, rng.choice([None, NAN]))) for i in range(9000)]
    rows.append(run_row(1, None, (1.0, 1.0, 1.0)))
    for part in range(3):
        sketches.store_time_sketches(runs_frame(spark, rows[part::3]), scratch)
    found = {(r.module_name, (r.day - rows[0][6].date().replace(day=1, month=1)).days): r for r in sketches.recent_module_times(spark, scratch).collect()}
    assert found.keys() == {(m, d) for m in ("01Load", "02Align") for d in (0, 1, 2, 9)}
    for (module, day), row in found.items():
        column = 8 + [m.removeprefix("ExecutionTime_") for m in MODULES].index(module)
        days = {r: (r[7] - 1704067200) // 86_400 for r in rows if r[7] is not None}
        values = sorted(r[column] for r, d in days.items() if day - 7 < d <= day)
        assert row.runs_recorded == len(values)
        for q, value in ((0.5, row.median_seconds), (0.95, row.p95_seconds)):
            low, high = sum(v < value for v in values) + 1, sum(v <= value for v in values)
            slack = 0.01 * len(values) + 1
            assert value in values and low - slack <= q * len(values) <= high + slack


def test_pipeline_versions(spark):
    from tests.test_drivers_upkeep import archive, manifest

    old, new = "ExecutionTime_1,ImageNumber\n1,1\n", "ImageNumber,ExecutionTime_1,ExecutionTime_2\n1,1,1\n"
    files = [("extracted_data/a/Image.csv", old), ("extracted_data/b/Image.csv", new), ("extracted_data/b/previous/Image.csv", old), ("extracted_data/c/Image.csv", "")]
    texts = spark.createDataFrame(files, "path string, body string")
    archives = spark.createDataFrame([(archive({"./d/Image.csv": "ImageNumber,ExecutionTime_1\n", "e/Image.csv": new}),)], "content binary")
    found = upkeep.pipeline_versions(texts, archives, manifest(spark, ("a", 50), ("a", 40), ("d", 60), ("x", 1)))
    seconds = [F.unix_seconds(c) for c in ("first_completed", "last_completed")]
    assert sorted(tuple(r) for r in found.select("column_names", "missing_modules", "files", *seconds).collect()) == [
        ("ExecutionTime_1,ExecutionTime_2,ImageNumber", "", 2, None, None),
        ("ExecutionTime_1,ImageNumber", "ExecutionTime_2", 2, 40, 60),
    ]
