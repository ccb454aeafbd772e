"""Which conditions go with slow sites: plates and wells, positions on a plate, and mixes of traits."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.columns import finite, module_name, quoted, safe_ratio, timing_columns, total_time
from runlens.operators.outliers import is_outlier, with_position
from runlens.operators.quantiles import exact_quantiles

CONDITIONS = ("date", "batch", "plate", "well", "site")
VARIANCE_SCHEMA = (
    "module_name string, condition string, runs_recorded bigint, groups bigint, explained_share double, adjusted_share double"
)


def timing_variance_sources(runs: DataFrame) -> DataFrame:
    """How much of each module's variance lies between the groups of each condition, not within them.

    ``explained_share`` is one less the squares within groups over all squares. ``adjusted_share``
    sets both off against their degrees of freedom, as many small groups explain much by chance.
    Both are NULL if all values are equal. NULL, NaN and infinite values are left out. All conditions
    are grouped in one pass over the rows, with partial results per task.
    """
    modules = timing_columns(runs)
    if not modules:
        return runs.sparkSession.createDataFrame([], VARIANCE_SCHEMA)
    values = [finite(quoted(c)) for c in modules]
    per_group = [F.struct(F.count(v).alias("n"), (F.var_pop(v) * F.count(v)).alias("squares")).alias(f"m{i}") for i, v in enumerate(values)]
    # The empty set gives the squares over all rows.
    grouped = runs.groupingSets([[c] for c in CONDITIONS] + [[]], *CONDITIONS).agg(F.grouping_id().alias("left_out"), *per_group)
    names = {(1 << len(CONDITIONS)) - 1 - (1 << len(CONDITIONS) - 1 - i): c for i, c in enumerate(CONDITIONS)}
    condition = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])[F.col("left_out").cast("int")]
    entries = [F.struct(F.lit(module_name(c)).alias("module_name"), F.col(f"m{i}").alias("m")) for i, c in enumerate(modules)]
    sums = (
        grouped.select(condition.alias("condition"), F.inline(F.array(*entries)))
        .groupBy("module_name", "condition")
        .agg(
            F.sum("m.n").alias("runs_recorded"),
            F.count_if(F.col("m.n") > 0).alias("groups"),
            F.coalesce(F.sum("m.squares"), F.lit(0.0)).alias("within"),
        )
        .withColumn("all", F.max(F.when(F.col("condition").isNull(), F.col("within"))).over(Window.partitionBy("module_name")))
    )
    n, k = F.col("runs_recorded"), F.col("groups")
    every = F.nullif(F.col("all"), F.lit(0.0))
    adjusted = safe_ratio(F.col("within"), n - k) / safe_ratio(every, n - 1)
    return sums.where("condition IS NOT NULL").select(
        "module_name", "condition", "runs_recorded", "groups",
        (1 - F.col("within") / every).alias("explained_share"), (1 - adjusted).alias("adjusted_share"),
    )


def _plate_row(well: Column) -> Column:
    return F.regexp_extract(well, r"\A[^0-9]*", 0)


def _plate_column(well: Column) -> Column:
    return F.substring(well, F.length(_plate_row(well)) + 1, F.length(well))


def polished_effects(values: np.ndarray, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Row and column effects of a table by median polish; NaN where it has no value."""
    rest, effects = values.copy(), (np.zeros(values.shape[0]), np.zeros(values.shape[1]))
    for _ in range(rounds):
        for axis, effect in enumerate(effects):
            medians = np.nanmedian(rest, axis=1 - axis)
            effect += medians
            rest -= np.expand_dims(medians, 1 - axis)
    return tuple(effect - np.median(effect) for effect in effects)


def plate_position_effects(runs: DataFrame) -> DataFrame:
    """Extra seconds of the sites in each row and column of every plate.

    A well counts by the median total of its rows; rows with an infinite total are left out. Median
    polish separates the effects of rows and columns, so one slow row doesn't make its columns look
    slow. One task polishes a plate, which has no more values than wells.
    """
    well = ["batch", "plate", "well"]
    totals = runs.select(*well, total_time(timing_columns(runs)).alias("total")).where(F.abs("total") < F.lit(float("inf")))
    wells = exact_quantiles(totals, well, "total", [0.5]).select(
        "batch", "plate", _plate_row(F.col("well")).alias("row"), _plate_column(F.col("well")).alias("column"), F.col("quantiles")[0].alias("seconds")
    )

    def effects(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        table = rows.pivot(index="row", columns="column", values="seconds")
        found = []
        for axis, names, counts, effect in zip(
            ("row", "column"), (table.index, table.columns), (table.count(axis=1), table.count(axis=0)), polished_effects(table.to_numpy(float))
        ):
            found.append(pd.DataFrame({"axis": axis, "position": list(names), "wells": list(counts), "effect_seconds": effect}))
        both = pd.concat(found, ignore_index=True)
        both.insert(0, "plate", key[1])
        both.insert(0, "batch", key[0])
        return both

    schema = "batch string, plate string, axis string, position string, wells bigint, effect_seconds double"
    return wells.groupBy("batch", "plate").applyInPandas(effects, schema)


TRAITS = ("date", "batch", "plate", "plate_row", "plate_column", "site", "slowest_module")
TRAITS_SCHEMA = ", ".join(f"{t} {'int' if t == 'site' else 'string'}" for t in TRAITS) + ", sites bigint, outliers bigint, outlier_percent double"


def _slowest_module(modules: list[str]) -> Column:
    """The module with the most seconds, the first by name among equals; NULL if there are none."""
    seconds = [F.coalesce(F.nanvl(quoted(c).cast("double"), F.lit(0.0)), F.lit(0.0)) for c in modules]
    ranked = sorted(range(len(modules)), key=lambda i: module_name(modules[i]))
    entries = [F.struct(seconds[i].alias("s"), F.lit(-place).alias("place"), F.lit(module_name(modules[i])).alias("name")) for place, i in enumerate(ranked)]
    return F.array_max(F.array(*entries))["name"]


def outlier_traits(runs: DataFrame, slope: float = 1.0, intercept: float = 400.0, least_share: float = 0.25) -> DataFrame:
    """Combinations of traits that mark the sites above the outlier line.

    Traits are a site's date, batch, plate, row and column on the plate, site number and slowest
    module. A combination fixes some of them; the others are NULL. It is returned if it holds at least
    ``least_share`` of all outliers, and a higher percentage of its sites are outliers than of those
    of any combination that fixes fewer of its traits, down to the whole table.

    No combination holds that many outliers unless each of its traits does alone. So the values of one
    trait that do are found first, no more than ``1 / least_share`` of them, and all rows are counted
    by those. What follows works on that small table.
    """
    modules, spark = timing_columns(runs), runs.sparkSession
    if not modules:
        return spark.createDataFrame([], TRAITS_SCHEMA)
    placed = with_position(runs)
    slowest = F.when(F.col("total_execution_time") != 0, _slowest_module(modules))
    derived = {"plate_row": _plate_row(F.col("well")), "plate_column": _plate_column(F.col("well")), "slowest_module": slowest}
    marked = placed.select(
        *[derived.get(t, F.col(t)).cast("string").alias(t) for t in TRAITS], is_outlier(slope, intercept).cast("long").alias("outlier")
    )
    entries = [F.struct(F.lit(t).alias("trait"), F.col(t).alias("value")) for t in TRAITS]
    single = marked.where("outlier = 1").select(F.inline(F.array(*entries))).groupBy("trait", "value").agg(F.count(F.lit(1)).alias("n"))
    n_outliers = marked.agg(F.coalesce(F.sum("outlier"), F.lit(0))).first()[0]
    common: dict[str, list[str]] = {t: [] for t in TRAITS}
    for row in single.where((F.col("n") >= least_share * n_outliers) & F.col("value").isNotNull()).collect():
        common[row.trait].append(row.value)
    reduced = [F.when(F.col(t).isin(common[t]), F.col(t)).alias(t) for t in TRAITS]
    counted = marked.select(*reduced, "outlier").groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("sites"), F.sum("outlier").alias("outliers")).collect()

    sums: dict[tuple, list[int]] = {}
    for row in counted:
        fixed = [(t, row[t]) for t in TRAITS if row[t] is not None]
        for size in range(len(fixed) + 1):
            for part in combinations(fixed, size):
                total = sums.setdefault(part, [0, 0])
                total[0] += row.sites
                total[1] += row.outliers
    found = []
    for part, (sites, outliers) in sums.items():
        fewer = (sums[rest] for size in range(len(part)) for rest in combinations(part, size))
        if part and n_outliers and outliers >= least_share * n_outliers and all(outliers * s > o * sites for s, o in fewer):
            values = {**dict.fromkeys(TRAITS), **dict(part)}
            values["site"] = None if values["site"] is None else int(values["site"])
            found.append((*values.values(), sites, outliers, 100.0 * outliers / sites))
    return spark.createDataFrame(found, TRAITS_SCHEMA)


# Equivalent SQL over a ``site_runs`` view, for one module and condition; tests run it on DuckDB.
VARIANCE_SQL = """
WITH v AS (SELECT {condition} AS g, {column} AS x FROM site_runs WHERE isfinite({column})),
     w AS (SELECT sum(s) AS within, count(*) AS k FROM (SELECT var_pop(x) * count(*) AS s FROM v GROUP BY g)),
     t AS (SELECT var_pop(x) * count(*) AS every, count(*) AS n FROM v)
SELECT n, k, 1 - within / nullif(every, 0) AS explained,
       1 - (within / nullif(n - k, 0)) / (nullif(every, 0) / nullif(n - 1, 0)) AS adjusted
FROM w, t
"""
