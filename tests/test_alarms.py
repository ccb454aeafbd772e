"""Stall alarms from a stream equal those of the finished table. All rows are made up for the test."""

from __future__ import annotations

import os
import random

from runlens.streaming import alarms
from tests.helpers import assert_same, duck
from tests.runs_fixture import run_row, runs_frame


def test_alarms_follow_late_rows_and_restarts(spark, scratch):
    rng = random.Random(2)
    rows = [
        run_row(i, rng.choice([None, *range(0, 90_000, 600)]), (1.0, 1.0, 1.0), plate=plate)
        for plate, n in (("P1", 25), ("P2", 60), ("P3", 1), ("P4", 3))
        for i in range(n)
    ]
    rng.shuffle(rows)
    source, report, checkpoint = (os.path.join(scratch, name) for name in ("source", "report", "checkpoint"))
    n_open = []
    for wave in range(4):
        frame = runs_frame(spark, rows[wave::4], partitions=2)
        frame.write.mode("append").parquet(source)
        alarms.start_stall_alarms(spark, source, frame.schema, report, checkpoint).awaitTermination()
        os.makedirs(os.path.join(scratch, f"{wave}"))
        spark.read.parquet(source).coalesce(1).write.parquet(os.path.join(scratch, f"{wave}", "runs"))
        arrived = duck(os.path.join(scratch, f"{wave}"), alarms.STALL_ALARMS_SQL.replace("site_runs", f"read_parquet('{scratch}/{wave}/runs/*.parquet')"))
        assert_same(alarms.read_stall_alarms(spark, report), arrived)
        n_open.append(arrived["resumed_at"].null_count)
        if wave == 1:
            alarms.compact_stall_alarms(spark, report)
            assert_same(alarms.read_stall_alarms(spark, report), arrived)
    assert any(n_open)
    alarms.start_stall_alarms(spark, source, frame.schema, report, checkpoint).awaitTermination()
    assert_same(alarms.read_stall_alarms(spark, report), arrived)
