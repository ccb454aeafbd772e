"""Plan checks: run rows never meet in one task, and no Python runs outside the file readers."""

from __future__ import annotations

import re

import pytest

from runlens.plans import reports

ROW_LEVEL = [
    "with_sequence", "with_gaps", "with_running_rate", "with_buckets", "timeline", "bucket_throughput",
    "gap_stats", "classify_gaps", "stall_summary_by_batch", "run_summary", "hourly_throughput",
    "module_stats", "timing_by_group", "constant_offset_check", "scatter_density", "slowest_runs",
]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def single_partition_inputs(plan: str) -> list[str]:
    """For every single-partition exchange, the first operator below it that groups rows or reads them."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = (x.strip() for x in lines[i + 1 :] if not re.search(r"[-+] (\*\(\d+\) )?(Project|Filter|Sort|SortMergeJoin|BroadcastHashJoin|InputAdapter|Generate|Exchange hashpartitioning)\b", x))
            found.append(next(below, ""))
    return found


@pytest.mark.parametrize("name", ROW_LEVEL)
def test_no_single_partition_exchange_over_run_rows(spark, tables_small, name):
    df = getattr(reports, name)(spark, tables_small)
    plan = physical_plan(df)
    for below in single_partition_inputs(plan):
        # Only aggregated (one row per group, slice or partition) inputs may meet in one task.
        assert re.search(r"HashAggregate|ObjectHashAggregate|SortAggregate|Window", below), below
    assert "FileScan" not in "\n".join(single_partition_inputs(plan))


@pytest.mark.parametrize("name", ROW_LEVEL)
def test_no_python_udf_in_reports(spark, tables_small, name):
    plan = physical_plan(getattr(reports, name)(spark, tables_small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, tables_small):
    plan = physical_plan(reports.hourly_throughput(spark, tables_small))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "ReadSchema: struct<wall_clock_time:timestamp>" in scan
    raw_plan = physical_plan(reports.first_image_rows(spark, tables_small))
    raw_scan = next(line for line in raw_plan.splitlines() if "FileScan parquet" in line)
    assert "EqualTo(ImageNumber,1)" in raw_scan


ONE_ROW_STATISTICS = [
    "with_elapsed", "run_preview", "above_line", "with_residual", "within_band", "mark_region",
    "outlier_share", "band_share", "constant_offset_check", "band_scatter_density", "classify_gaps",
    "scatter_density", "outlier_share_by_plate",
]


@pytest.mark.parametrize("name", ONE_ROW_STATISTICS)
def test_run_wide_values_are_scalar_subqueries_not_joins(spark, tables_small, name):
    # A run-wide minimum or mean reaches the rows as a subquery value: no row pairs are formed.
    plan = physical_plan(getattr(reports, name)(spark, tables_small))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "Subquery" in plan
