"""When the pace of a run changed for good.

Completions are counted per clock minute, and each batch's minutes are divided into periods of steady
speed. A division's score is the likelihood of its counts, if completions come at one rate within each
period, less a fee for every period.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIME = "wall_clock_time"
#: Divisions whose scores differ by no more count as equally good.
TIE = 1e-6


def steady_periods(minutes: np.ndarray, images: np.ndarray) -> list[tuple[int, int, int]]:
    """Divide the minutes from the first to the last of ``minutes`` into periods of steady speed.

    ``minutes`` are the distinct minutes with completions, in order, and ``images`` their counts.
    Returns each period's first minute, the minute after its last one, and its completions. The
    division has the highest sum of ``n * ln(n / m) - ln(M)`` over periods of n completions in m
    minutes, M being all minutes. Among equally good ones it has the fewest periods, and then the
    earliest changes.

    A period that begins or ends inside an empty stretch is never best, so only the edges of minutes
    with completions are tried. An edge that scores less than another behind it, fees apart, stays
    behind for all earlier beginnings and is given up, so long runs with many changes stay fast.
    """
    edges = np.unique(np.concatenate([minutes, minutes + 1]))
    done = np.concatenate([[0], np.cumsum(images)])[np.searchsorted(minutes, edges)]
    fee = math.log(edges[-1] - edges[0])

    def gain(start: int, ends: np.ndarray) -> np.ndarray:
        n = (done[ends] - done[start]).astype(float)
        return n * np.log(np.maximum(n, 1) / (edges[ends] - edges[start])) - fee

    last = len(edges) - 1
    best = np.zeros(len(edges))  # the highest score from each edge to the end
    open_ends = np.array([last])
    for start in range(last - 1, -1, -1):
        scores = gain(start, open_ends) + best[open_ends]
        best[start] = scores.max()
        open_ends = np.append(open_ends[scores + fee >= best[start] - TIE], start)

    # What a division loses against the best one, over all that lose no more than TIE.
    lost, ways = {0: 0.0}, {}
    for start in range(last):
        if start in lost:
            ends = np.arange(start + 1, last + 1)
            loss = np.maximum(best[start] - gain(start, ends) - best[ends], 0)
            near = loss <= TIE - lost[start]
            ways[start] = list(zip(ends[near].tolist(), loss[near].tolist()))
            for end, more in ways[start]:
                lost[end] = min(lost.get(end, math.inf), lost[start] + more)
    least = {last: {0: 0.0}}  # by edge and number of periods to come
    for start in sorted(ways, reverse=True):
        least[start] = {}
        for end, loss in ways[start]:
            for n, more in least[end].items():
                least[start][n + 1] = min(least[start].get(n + 1, math.inf), loss + more)

    periods, at, left = [], 0, TIE
    n = min(k for k, loss in least[0].items() if loss <= TIE)
    while at < last:
        end, loss = next((e, x) for e, x in ways[at] if x + least[e].get(n - 1, math.inf) <= left)
        periods.append((int(edges[at]), int(edges[end]), int(done[end] - done[at])))
        at, left, n = end, left - loss, n - 1
    return periods


def pace_changes(runs: DataFrame) -> DataFrame:
    """Each batch's periods of steady speed: ``batch, period_start, period_end, images, images_per_hour``.

    Untimed rows are left out, repeated rows count each time. Rows are counted per batch and minute
    first, so one task gets no more rows than a batch has minutes.
    """
    minute = F.floor(F.unix_seconds(TIME) / F.lit(60))
    counts = runs.where(F.col(TIME).isNotNull()).groupBy("batch", minute.alias("minute")).agg(F.count(F.lit(1)).alias("images"))

    def divided(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("minute")
        periods = steady_periods(rows["minute"].to_numpy(), rows["images"].to_numpy())
        found = pd.DataFrame(periods, columns=["start", "end", "images"])
        return found.assign(batch=key[0])[["batch", "start", "end", "images"]]

    hours = (F.col("end") - F.col("start")) / F.lit(60.0)
    return (
        counts.groupBy("batch")
        .applyInPandas(divided, "batch string, start long, end long, images long")
        .select(
            "batch",
            F.timestamp_seconds(F.col("start") * 60).alias("period_start"),
            F.timestamp_seconds(F.col("end") * 60).alias("period_end"),
            "images",
            (F.col("images") / hours).alias("images_per_hour"),
        )
    )
