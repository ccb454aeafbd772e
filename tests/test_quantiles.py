"""Exact percentiles against numpy, on small made-up groups."""

from __future__ import annotations

import numpy as np
import pytest

from runlens.operators.quantiles import exact_quantiles

GROUPS = {"a": [3.0] * 40 + [1.0, 7.5], "b": [2.0], None: [5.0, 1.0, 4.0, 2.0], "c": [float(i * i) for i in range(101)]}


def test_percentiles_per_group(spark):
    data = [(g, v) for g, values in GROUPS.items() for v in [*values, None]] + [("no value", None)]
    frame = spark.createDataFrame(data, "g string, v double").repartition(5)
    got = {r["g"]: r["quantiles"] for r in exact_quantiles(frame, ["g"], "v", [0.0, 0.33, 0.5, 0.95, 1.0]).collect()}
    assert got.keys() == GROUPS.keys()
    for g, values in GROUPS.items():
        assert got[g] == pytest.approx(np.percentile(values, [0, 33, 50, 95, 100]).tolist())


def test_percentiles_of_a_whole_table(spark):
    frame = spark.createDataFrame([(v,) for v in GROUPS["c"]], "v double")
    assert exact_quantiles(frame, [], "v", [0.5, 0.955]).first()["quantiles"] == pytest.approx([2500.0, 9120.5])
    assert exact_quantiles(frame.limit(0), [], "v", [0.5]).first()["quantiles"] == [None]
    assert exact_quantiles(frame.selectExpr("'x' AS g", "v").limit(0), ["g"], "v", [0.5]).count() == 0

