"""Column expressions shared by the run-table jobs."""

from runlens.functions.columns import (
    MODULE_PREFIX,
    day_of,
    epoch_seconds,
    hour_of_day,
    module_name,
    parent_dir,
    round2,
    safe_ratio,
    timing_columns,
    total_time,
)

__all__ = [
    "MODULE_PREFIX",
    "day_of",
    "epoch_seconds",
    "hour_of_day",
    "module_name",
    "parent_dir",
    "round2",
    "safe_ratio",
    "timing_columns",
    "total_time",
]
