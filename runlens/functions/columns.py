"""Column expressions for run tables.

All expressions are built-in Spark functions, so they stay inside whole-stage code generation.
Times are handled as epoch seconds, which keeps hour and day grouping in UTC whatever the session
time zone is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# Every module timing column starts with this literal, case-sensitive text.
MODULE_PREFIX = "ExecutionTime_"

# Above this many columns a row sum is folded over an array instead of chained with `+`,
# so that very wide tables cannot overflow the JVM stack while the expression is analysed.
_CHAIN_LIMIT = 64


def quoted(name: str) -> Column:
    """Reference a column by its exact name, even if it holds dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def timing_columns(df: DataFrame, prefix: str = MODULE_PREFIX) -> list[str]:
    """Names of the module timing columns, in table order: a literal, case-sensitive prefix test."""
    return [c for c in df.columns if c.startswith(prefix)]


def module_name(column_name: str, prefix: str = MODULE_PREFIX) -> str:
    """The module a timing column measures: its name with every occurrence of the prefix removed."""
    return column_name.replace(prefix, "")


def _left_sum(terms: list[Column]) -> Column:
    if len(terms) <= _CHAIN_LIMIT:
        total = terms[0]
        for term in terms[1:]:
            total = total + term
        return total
    return F.aggregate(F.array(*terms), F.lit(0.0), lambda acc, x: acc + x)


def total_time(columns: Sequence[str], nulls: str = "zero") -> Column:
    """Row-wise sum of timing columns, added left to right in the given order.

    ``nulls="zero"`` counts NULL and NaN as 0, so the total is never NULL (0 with no columns).
    ``nulls="propagate"`` is the plain sum: one NULL makes the total NULL.
    """
    if nulls not in ("zero", "propagate"):
        raise ValueError(f"nulls must be 'zero' or 'propagate', not {nulls!r}")
    if not columns:
        return F.lit(0.0) if nulls == "zero" else F.lit(None).cast("double")
    if nulls == "zero":
        terms = [F.coalesce(F.nanvl(quoted(c).cast("double"), F.lit(0.0)), F.lit(0.0)) for c in columns]
    else:
        terms = [quoted(c).cast("double") for c in columns]
    return _left_sum(terms)


def round2(value: Column) -> Column:
    """Round to two decimals, halves away from zero, as ``round(x * 100) / 100`` on doubles."""
    return F.round(value.cast("double") * F.lit(100.0)) / F.lit(100.0)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def finite(value: Column) -> Column:
    """The value as a double, NULL if it is NaN or infinite."""
    value = value.cast("double")
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def positive_zeros(df: DataFrame) -> DataFrame:
    """The same rows with 0 for each -0, as ``distinct()`` returns them."""
    zero = {f.name: F.lit(0.0).cast(f.dataType) for f in df.schema if isinstance(f.dataType, (DoubleType, FloatType))}
    return df.select(*[(quoted(c) + zero[c]).alias(c) if c in zero else quoted(c) for c in df.columns])


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp (NULL stays NULL)."""
    return F.unix_seconds(ts)


def hour_of_day(ts: Column) -> Column:
    """Hour of day, 0-23, in UTC, independent of the session time zone."""
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(86400)) / F.lit(3600)).cast("int")


def day_of(ts: Column) -> Column:
    """Calendar day in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def parent_dir(path: Column) -> Column:
    """The second-to-last ``/``-separated part of a path: the file's parent directory."""
    return F.split_part(path, F.lit("/"), F.lit(-2))
