"""What slows modules down: the progress of the run, and the content of the images."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from runlens.functions.columns import finite, module_name, quoted, safe_ratio, timing_columns
from runlens.operators.ingest import first_image_rows
from runlens.operators.timings import TIME, aggregate_modules, module_rows

DRIFT_SCHEMA = "module_name string, tenth int, runs_recorded bigint, mean_seconds double, ratio_to_first double"
DRIVERS_SCHEMA = "module_name string, measurement string, pairs bigint, correlation double"
MODEL_SCHEMA = "module_name string, term string, coefficient double, rows_used bigint, r_squared double"
#: Share of a measurement's variance that the ones before it must leave open for it to enter a model.
LEAST_OPEN = 1e-9


def _part_starts(timed: DataFrame, parts: int) -> DataFrame:
    """The earliest completion in each equal part of the completion order: ``part, start``.

    Rows are counted per instant, then per hour. Only the hours are ordered in one task, and their
    number is bounded by the run's span.
    """
    hour = F.floor(F.unix_seconds(TIME) / F.lit(3600))
    instants = timed.groupBy(TIME).agg(F.count(F.lit(1)).alias("n")).withColumn("hour", hour)
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (
        instants.groupBy("hour")
        .agg(F.sum("n").alias("in_hour"))
        .select(
            "hour",
            F.coalesce(F.sum("in_hour").over(before), F.lit(0)).alias("before_hour"),
            F.sum("in_hour").over(Window.partitionBy()).alias("total"),
        )
    )
    within = Window.partitionBy("hour").orderBy(TIME).rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.col("before_hour") + F.coalesce(F.sum("n").over(within), F.lit(0))
    part = (F.floor(F.lit(parts) * earlier / F.col("total")) + F.lit(1)).cast("int")
    return instants.join(hours, "hour").select(TIME, part.alias("part")).groupBy("part").agg(F.min(TIME).alias("start"))


def module_time_drift(runs: DataFrame) -> DataFrame:
    """Each module's mean seconds in every tenth of the completion order, and their ratio to the first.

    Rows that finished at the same time share a tenth; untimed rows are left out. NULL and NaN are no
    values, 0 is one. A tenth without values has no row.
    """
    cols = timing_columns(runs)
    if not cols:
        return runs.sparkSession.createDataFrame([], DRIFT_SCHEMA)
    timed = runs.where(F.col(TIME).isNotNull())
    # At most ten entries, handed to every task as one value.
    starts = _part_starts(timed, 10).agg(F.collect_list(F.struct("start", "part"))).scalar()
    begun = F.filter("starts", lambda s: s["start"] <= F.col(TIME))
    placed = timed.withColumn("starts", starts).withColumn("tenth", F.array_max(F.transform(begun, lambda s: s["part"])))

    def value(column: Column) -> Column:
        return F.nanvl(column.cast("double"), F.lit(None).cast("double"))

    metrics = {"runs_recorded": lambda c: F.count(value(c)), "mean_seconds": lambda c: F.avg(value(c))}
    rows = module_rows(aggregate_modules(placed, ["tenth"], metrics, cols), ["tenth"], cols, metrics)
    first = F.max(F.when(F.col("tenth") == 1, F.col("mean_seconds"))).over(Window.partitionBy("module_name"))
    return rows.where(F.col("runs_recorded") > 0).select(
        "module_name", "tenth", "runs_recorded", "mean_seconds", safe_ratio(F.col("mean_seconds"), first).alias("ratio_to_first")
    )


def image_measurements(raw: DataFrame) -> list[str]:
    """Names of the image measurements: numeric columns other than timings, ``ImageNumber`` and those
    that start with ``Metadata_``."""
    modules = timing_columns(raw)
    return [
        f.name
        for f in raw.schema
        if isinstance(f.dataType, NumericType)
        and f.name != "ImageNumber"
        and f.name not in modules
        and not f.name.startswith("Metadata_")
    ]


def timing_drivers(raw: DataFrame) -> DataFrame:
    """How closely each module's time follows each image measurement, over the first images' rows.

    Measurements are the numeric columns other than timings, ``ImageNumber`` and ``Metadata_``.
    ``pairs`` counts rows with finite values on both sides; ``correlation`` is Pearson's, NULL if
    either side is constant. A row is sent through the aggregate once per measurement, with partial
    results per task, so the plan stays small however many measurements there are.
    """
    modules = timing_columns(raw)
    measured = image_measurements(raw)
    spark = raw.sparkSession
    if not modules or not measured:
        return spark.createDataFrame([], DRIVERS_SCHEMA)
    times = [finite(quoted(c)).alias(f"t{i}") for i, c in enumerate(modules)]
    values = [F.struct(F.lit(i).alias("at"), finite(quoted(c)).alias("value")) for i, c in enumerate(measured)]
    pairs = first_image_rows(raw).select(*times, F.inline(F.array(*values))).where("value IS NOT NULL")

    def statistics(i: int) -> Column:
        time = F.col(f"t{i}")
        value = F.when(time.isNotNull(), F.col("value"))
        varies = (F.min(time) < F.max(time)) & (F.min(value) < F.max(value))
        paired = F.when(value.isNotNull(), time)
        # Not ``corr``, which fails on a constant side.
        ratio = safe_ratio(F.covar_pop(paired, value), F.stddev_pop(paired) * F.stddev_pop(value))
        correlation = F.greatest(F.least(ratio, F.lit(1.0)), F.lit(-1.0))
        return F.struct(F.count(value).alias("pairs"), F.when(varies, correlation).alias("correlation")).alias(f"s{i}")

    found = pairs.groupBy("at").agg(*[statistics(i) for i in range(len(modules))])
    # One row per measurement column, so that those without any value are reported as well.
    names = spark.createDataFrame(list(enumerate(measured)), "at int, measurement string")
    entries = [F.struct(F.lit(module_name(c)).alias("module_name"), F.col(f"s{i}").alias("s")) for i, c in enumerate(modules)]
    return names.join(found, "at", "left").select("measurement", F.inline(F.array(*entries))).select(
        "module_name", "measurement", F.coalesce("s.pairs", F.lit(0)).cast("long").alias("pairs"), "s.correlation"
    )


def fitted_model(products: np.ndarray) -> tuple[list[float | None], float]:
    """Least squares from sums of products of the columns one, measurements and seconds.

    Returns the coefficients of all columns but the last, None for those that the columns before them
    reproduce, and the share of the seconds' variance that is left.
    """
    n, means = products[0, 0], products[0] / products[0, 0]
    spread = products - n * np.outer(means, means)
    kept: list[int] = []
    for i in range(1, len(products) - 1):
        known = np.linalg.solve(spread[np.ix_(kept, kept)], spread[kept, i]) if kept else np.zeros(0)
        if spread[i, i] - known @ spread[kept, i] > LEAST_OPEN * max(spread[i, i], LEAST_OPEN * n):
            kept.append(i)
    slopes = np.linalg.solve(spread[np.ix_(kept, kept)], spread[kept, -1]) if kept else np.zeros(0)
    found: list[float | None] = [None] * (len(products) - 1)
    for i, slope in zip(kept, slopes):
        found[i] = float(slope)
    found[0] = float(means[-1] - means[kept] @ slopes)
    return found, float((spread[-1, -1] - slopes @ spread[kept, -1]) / spread[-1, -1]) if spread[-1, -1] else 0.0


def module_time_model(raw: DataFrame) -> DataFrame:
    """Seconds that each image measurement adds to each module's time, the others held equal.

    A linear model per module over the first images' rows in which its time and all measurements are
    finite: one row per ``term``, ``constant`` or a measurement. A measurement that the constant and
    those before it by name reproduce has no coefficient. Each task adds up products of columns, so
    only ``(measurements + 2) ** 2`` sums a module are shuffled and solved, however many rows there
    are. Columns are first shifted and scaled by their means and spreads, which keeps the sums exact.
    """
    modules, measured = timing_columns(raw), sorted(image_measurements(raw))
    spark = raw.sparkSession
    if not modules:
        return spark.createDataFrame([], MODEL_SCHEMA)
    columns = [finite(quoted(c)).alias(f"c{i}") for i, c in enumerate([*measured, *modules])]
    p, names = len(measured), [f"c{i}" for i in range(len(columns))]
    rows = first_image_rows(raw).select(*columns).dropna(subset=names[:p]) if p else first_image_rows(raw).select(*columns)
    facts = rows.agg(*[F.struct(F.avg(c), F.stddev_pop(c), F.min(c), F.max(c)) for c in names]).first()
    shift = np.array([x[0] or 0.0 for x in facts])
    scale = np.array([x[1] or 1.0 for x in facts])
    varies = [x[2] is not None and x[2] < x[3] for x in facts]

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((len(modules), p + 2, p + 2))
        for batch in batches:
            values = (batch.to_numpy(float) - shift) / scale
            for module in range(len(modules)):
                used = values[~np.isnan(values[:, p + module])]
                table = np.column_stack([np.ones(len(used)), used[:, :p], used[:, p + module]])
                sums[module] += table.T @ table
        at = np.indices(sums.shape).reshape(3, -1)
        yield pd.DataFrame({"module": at[0], "i": at[1], "j": at[2], "total": sums.ravel()})

    def solved(key: tuple, sums: pd.DataFrame) -> pd.DataFrame:
        module, table = int(key[0]), np.zeros((p + 2, p + 2))
        table[sums["i"], sums["j"]] = sums["total"]
        n, found, r_squared = round(table[0, 0]), [None] * (p + 1), None
        if n:
            found, open_share = fitted_model(table)
            size = scale[p + module]
            found = [x if x is None else x * size / s for x, s in zip(found, [1.0, *scale[:p]])]
            found[0] += shift[p + module] - sum((x or 0.0) * m for x, m in zip(found[1:], shift))
            r_squared = 1 - open_share if varies[p + module] else None
        return pd.DataFrame(
            {"module_name": module_name(modules[module]), "term": ["constant", *measured], "coefficient": found, "rows_used": n, "r_squared": r_squared}
        ).astype({"coefficient": "float64", "r_squared": "float64"})

    parts = rows.mapInPandas(products, "module int, i int, j int, total double")
    none = spark.range(len(modules)).select(F.col("id").cast("int"), F.lit(0), F.lit(0), F.lit(0.0))  # for tables without rows
    sums = parts.union(none).groupBy("module", "i", "j").agg(F.sum("total").alias("total"))
    solutions = sums.groupBy("module").applyInPandas(solved, MODEL_SCHEMA)
    numbers = {c: F.nanvl(c, F.lit(None).cast("double")) for c in ("coefficient", "r_squared")}
    return solutions.withColumns(numbers)
