"""Every stored-table report against its equivalent SQL, run on DuckDB over the same Parquet tables."""

from __future__ import annotations

import os

import pytest

from runlens.operators import  outliers, quality
from runlens.plans import reports
from tests.helpers import duck


def _folders(data_dir):
    out = [os.path.join(data_dir, "sf0.001")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


def assert_rank(values: list[float], q: float, value: float) -> None:
    """``value`` is one of ``values``, and its rank lies within 1% (and one place) of q * n."""
    slack = 0.01 * len(values) + 1
    assert value in values
    assert sum(v < value for v in values) + 1 - slack <= q * len(values) <= sum(v <= value for v in values) + slack


def test_approximate_quantiles_within_rank_error(spark, tables_small):
    """Each approximate quantile is a value whose rank lies within 1% of q * n."""
    totals = [r[0] for r in reports.with_total_time(spark, tables_small).select("total_execution_time").collect()]
    n = len(totals)
    row = reports.approx_total_quantiles(spark, tables_small).first()
    assert row["total_images"] == n
    for q, value in ((0.05, row["p05_total"]), (0.5, row["median_total"]), (0.95, row["p95_total"])):
        below = sum(t < value for t in totals)
        at_most = sum(t <= value for t in totals)
        assert below - 0.01 * n <= q * n <= at_most + 0.01 * n


def test_approximate_gap_p95_within_rank_error(spark, tables_small):
    exact = duck(
        tables_small,
        "SELECT gap FROM (SELECT epoch(wall_clock_time) - epoch(lag(wall_clock_time) OVER "
        "(ORDER BY wall_clock_time ASC NULLS LAST, dirname)) AS gap FROM site_runs) WHERE gap > 0",
    )["gap"].to_pylist()
    n = len(exact)
    row = reports.approx_gap_p95(spark, tables_small).first()
    assert row["positive_gaps"] == n
    below = sum(g < row["p95_gap"] for g in exact)
    at_most = sum(g <= row["p95_gap"] for g in exact)
    assert below - 0.01 * n <= 0.95 * n <= at_most + 0.01 * n


def test_approximate_module_stats_exact_parts(spark, tables_small):
    exact = {r["module_name"]: r for r in reports.module_stats(spark, tables_small).collect()}
    for row in reports.approx_module_stats(spark, tables_small).collect():
        ref = exact[row["module_name"]]
        assert row["runs_recorded"] == ref["runs_recorded"]
        assert row["max_seconds"] == ref["max_seconds"]
        column = f"ExecutionTime_{row['module_name']}"
        values = duck(tables_small, f"SELECT {column} AS v FROM site_runs WHERE {column} IS NOT NULL")["v"].to_pylist()
        for q, value in ((0.5, row["median_seconds"]), (0.95, row["p95_seconds"])):
            assert_rank(values, q, value)
        assert abs(row["total_seconds"] - ref["total_seconds"]) < 1e-6


def test_approximate_timing_by_group(spark, tables_small):
    totals: dict[tuple, list[float]] = {}
    for row in duck(tables_small, "SELECT batch, plate, COLUMNS('ExecutionTime_.*') FROM site_runs").to_pylist():
        group = row.pop("batch"), row.pop("plate")
        totals.setdefault(group, []).append(sum(v or 0 for v in row.values()))
    found = {(r["batch"], r["plate"]): r for r in reports.approx_timing_by_group(spark, tables_small).collect()}
    assert found.keys() == totals.keys()
    for group, values in totals.items():
        assert found[group]["images"] == len(values)
        assert found[group]["mean_total"] == pytest.approx(sum(values) / len(values))
        assert_rank([round(v, 6) for v in values], 0.5, round(found[group]["median_total"], 6))
