"""Watch completions arrive, and raise an alarm for every plate that stops finishing sites.

The stream keeps each plate's *spells of work* in its state: first and last completion of every
stretch without a long silence. A completion that arrives late, however late, joins spells or adds
one, and so corrects the alarms between them. Each micro-batch writes the spells of the plates that it
touched to a fresh folder, and a reader takes every plate's newest ones. The clock is the latest
completion of any plate, so a plate that has stopped raises its alarm as soon as others go on for long
enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from runlens.sources.files import new_attempt
from runlens.streaming.ingest import MAX_FILE_AGE, ingested_batches

#: Seconds without a completion that count as a stop.
SILENCE = 1800
SPELLS = "batch string, plate string, starts array<long>, ends array<long>"


def joined_spells(starts: np.ndarray, ends: np.ndarray, silence: int) -> tuple[np.ndarray, np.ndarray]:
    """Join spells that overlap or lie less than ``silence`` seconds apart; a single completion is a
    spell of its own."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(starts[1:] - ends[:-1] >= silence) + 1
    return starts[np.concatenate([[0], new])], ends[np.concatenate([new, [len(ends)]]) - 1]


def _kept_spells(silence: int):
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        starts, ends = (np.array(x, np.int64) for x in state.get) if state.exists else (np.zeros(0, np.int64),) * 2
        for batch in batches:
            times = batch["time"].to_numpy(np.int64)
            starts, ends = joined_spells(np.append(starts, times), np.append(ends, times), silence)
        state.update((starts.tolist(), ends.tolist()))
        yield pd.DataFrame({"batch": [key[0]], "plate": [key[1]], "starts": [starts.tolist()], "ends": [ends.tolist()]})

    return update


def start_stall_alarms(
    spark: SparkSession,
    source_path: str,
    schema,
    report_path: str,
    checkpoint_path: str,
    silence: int = SILENCE,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the alarms at ``report_path`` current while run rows arrive as Parquet files.

    ``available_now`` takes what is there and stops; otherwise the query goes on watching. State and
    progress are in the checkpoint, so a restart neither loses nor repeats an alarm.
    """
    completions = (
        spark.readStream.schema(schema)
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(source_path)
        .where("wall_clock_time IS NOT NULL")
        .select("batch", "plate", F.unix_seconds("wall_clock_time").alias("time"))
    )
    spells = completions.groupBy("batch", "plate").applyInPandasWithState(
        _kept_spells(silence), SPELLS, "starts array<long>, ends array<long>", "update", GroupStateTimeout.NoTimeout
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("epoch", F.lit(batch_id)).write.parquet(new_attempt(f"{report_path.rstrip('/')}/epoch={batch_id}"))

    writer = spells.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _newest_spells(spark: SparkSession, report_path: str) -> tuple[DataFrame, int]:
    """Every plate's spells as of the last batch that touched it, and the last batch's number."""
    rows, through = ingested_batches(spark, report_path)
    newest = F.max_by(F.struct("epoch", "starts", "ends"), "epoch").alias("newest")
    return rows.groupBy("batch", "plate").agg(newest).select("batch", "plate", "newest.*"), through


def compact_stall_alarms(spark: SparkSession, report_path: str) -> int:
    """Write every plate's newest spells as one batch, so that readers need not go through all. Returns
    the number of the last batch in it; the stream may go on meanwhile."""
    newest, through = _newest_spells(spark, report_path)
    newest.write.parquet(new_attempt(f"{report_path.rstrip('/')}/compacted/epoch={through}"))
    return through


def read_stall_alarms(spark: SparkSession, report_path: str, silence: int = SILENCE) -> DataFrame:
    """The alarms as they stand now: ``batch, plate, stopped_since, resumed_at, silent_seconds``.

    One row for every completion after which the plate has no other for at least ``silence`` seconds.
    ``resumed_at`` is its next one; NULL if there is none yet, and ``silent_seconds`` then runs to the
    latest completion of all plates. ``silence`` must not be less than that of the stream.
    """
    spells, _ = _newest_spells(spark, report_path)
    latest = spells.agg(F.max(F.element_at("ends", -1))).scalar()
    resumed = F.slice("starts", F.lit(2), F.size("starts"))
    silent = F.coalesce("resumed", latest) - F.col("stopped")
    return (
        spells.select("batch", "plate", F.inline(F.arrays_zip(F.col("ends").alias("stopped"), resumed.alias("resumed"))))
        .where(silent >= silence)
        .select(
            "batch",
            "plate",
            F.timestamp_seconds("stopped").alias("stopped_since"),
            F.timestamp_seconds("resumed").alias("resumed_at"),
            silent.alias("silent_seconds"),
        )
    )


# Equivalent SQL over a ``site_runs`` view; tests run it on DuckDB.
STALL_ALARMS_SQL = """
WITH done AS (SELECT DISTINCT batch, plate, wall_clock_time AS t FROM site_runs WHERE wall_clock_time IS NOT NULL),
     spaced AS (SELECT *, lead(t) OVER (PARTITION BY batch, plate ORDER BY t) AS resumed_at FROM done)
SELECT batch, plate, t AS stopped_since, resumed_at,
       CAST(epoch(coalesce(resumed_at, (SELECT max(t) FROM done))) - epoch(t) AS BIGINT) AS silent_seconds
FROM spaced
WHERE epoch(coalesce(resumed_at, (SELECT max(t) FROM done))) - epoch(t) >= 1800
"""
