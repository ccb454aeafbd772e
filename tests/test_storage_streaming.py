"""Round trips through storage and the streaming jobs. All rows are made up for the test."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from runlens.sources import storage
from runlens.streaming import ingest as streaming
from runlens.operators import throughput
from tests.runs_fixture import eight_sites, run_row, runs_frame
from tests.test_ingest_files import FILES, MANIFEST, write_manifest, write_tree


def same_rows(a, b) -> bool:
    return sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_csv_round_trip_keeps_values_and_nulls(spark, scratch):
    rows = eight_sites(spark).union(runs_frame(spark, [run_row(9, 20, (0.1 + 0.2, float("nan"), 1e-9), batch="a,b-c")]))
    back = storage.export_csv(rows, os.path.join(scratch, "csv"))
    assert back.schema == rows.schema
    assert same_rows(back, rows)
    again = storage.export_csv(rows, os.path.join(scratch, "csv"))
    assert again.count() == rows.count()


def test_parquet_round_trip_with_partitions(spark, scratch):
    rows = eight_sites(spark)
    back = storage.export_parquet(rows, os.path.join(scratch, "pq"), ["batch", "plate"])
    assert back.schema == rows.schema and same_rows(back, rows)
    assert any(name.startswith("batch=") for name in os.listdir(os.path.join(scratch, "pq")))


def test_save_table_replaces(spark, scratch):
    rows = eight_sites(spark)
    storage.save_table(rows, "t_saved", os.path.join(scratch, "t_saved"))
    stored = storage.save_table(rows, "t_saved", os.path.join(scratch, "t_saved"))
    assert stored.count() == 8 and same_rows(stored, rows)


def test_failed_save_leaves_the_earlier_table(spark, scratch):
    rows = eight_sites(spark)
    storage.save_table(rows, "t_kept", scratch)
    broken = rows.withColumn("well", F.when(F.col("site") == 8, F.raise_error(F.lit("made up"))).otherwise(F.col("well")))
    with pytest.raises(Exception, match="made up"):
        storage.save_table(broken, "t_kept", scratch)
    assert same_rows(spark.table("t_kept"), rows)
    halved = storage.save_table(spark.table("t_kept").where("site <= 4"), "t_kept", scratch)  # reads what it replaces
    assert halved.count() == 4


def test_a_table_with_files_of_its_own_is_replaced_and_kept(spark):
    eight_sites(spark).write.saveAsTable("t_own_files")
    assert storage.save_table(spark.range(3), "t_own_files").count() == 3
    kept = [t.name for t in spark.catalog.listTables() if t.name.startswith("t_own_files_replaced_")]
    assert len(kept) == 1 and spark.table(kept[0]).count() == 8


def test_read_runs_skips_missing_and_names_all(spark, scratch):
    rows = eight_sites(spark)
    rows.write.parquet(os.path.join(scratch, "second"))
    got = storage.read_runs(spark, os.path.join(scratch, "first"), os.path.join(scratch, "second"))
    assert got.count() == 8
    with pytest.raises(FileNotFoundError, match="nowhere-a.*nowhere-b"):
        storage.read_runs(spark, os.path.join(scratch, "nowhere-a"), os.path.join(scratch, "nowhere-b"))


def test_stream_ingest_exactly_once_across_restarts(spark, scratch):
    root = os.path.join(scratch, "incoming")
    manifest = os.path.join(scratch, "manifest.csv")
    write_manifest(manifest, MANIFEST)
    names = sorted(FILES)
    table, checkpoint = os.path.join(scratch, "runs"), os.path.join(scratch, "checkpoint")
    for wave in (names[:3], names[3:]):
        write_tree(root, {n: FILES[n] for n in wave})
        streaming.start_run_ingest(spark, root, table, checkpoint).awaitTermination()
    # A restart with no new file adds nothing.
    streaming.start_run_ingest(spark, root, table, checkpoint).awaitTermination()
    got = streaming.read_streamed_runs(spark, table, manifest)
    assert got.count() == 6
    assert got.where(F.col("dirname") == "20240101-Exp1-main-P1-A01-1").count() == 2


def test_stream_lists_files_in_tasks(spark, scratch, monkeypatch):
    """The driver gets no list of files, a replayed batch takes the files it took, and old logs are not needed."""
    monkeypatch.setattr(streaming, "LOGS_APART", 2)
    root, table, checkpoint = (os.path.join(scratch, n) for n in ("incoming", "runs", "checkpoint"))
    names = [n for n in sorted(FILES) if n.count("/") == 2 and n.endswith("/Image.csv")]
    for name in names:
        write_tree(root, {name: FILES[name]})
        streaming.start_run_ingest(spark, root, table, checkpoint).awaitTermination()
    assert not os.path.exists(os.path.join(checkpoint, "sources"))
    log = os.path.join(checkpoint, "files")
    taken = [streaming._files_of_batch(spark, root, "extracted_data/*/Image.csv", log, n).collect() for n in range(len(names))]
    assert [[r.relative for r in rows] for rows in taken] == [[n] for n in names]
    assert streaming._files_of_batch(spark, root, "extracted_data/*/Image.csv", log, len(names)) is None


def test_stream_goes_on_with_the_source_it_began_with(spark, scratch):
    root, manifest = os.path.join(scratch, "incoming"), os.path.join(scratch, "manifest.csv")
    write_manifest(manifest, MANIFEST)
    names = sorted(FILES)
    for first, then in ((1, None), (None, 1)):
        table, checkpoint = (os.path.join(scratch, f"{n}-{first}") for n in ("runs", "checkpoint"))
        for wave, most in ((names[:3], first), (names[3:], then)):
            write_tree(root, {n: FILES[n] for n in wave})
            streaming.start_run_ingest(spark, root, table, checkpoint, max_files_per_trigger=most).awaitTermination()
        assert streaming.read_streamed_runs(spark, table, manifest).count() == 6


def test_stream_hourly_report_equals_batch(spark, scratch):
    rows = eight_sites(spark)
    source, checkpoint, report = (os.path.join(scratch, n) for n in ("src", "ck", "report"))
    for part in (rows.where("site <= 4"), rows.where("site > 4")):
        part.write.mode("append").parquet(source)
        streaming.start_hourly_throughput(spark, source, rows.schema, report, checkpoint).awaitTermination()
    got = streaming.read_hourly_report(spark, report)
    assert same_rows(got.orderBy("hour_of_day"), throughput.hourly_throughput(rows))


def test_replayed_batch_is_read_once(spark, scratch):
    from runlens.sources.files import new_attempt

    rows = eight_sites(spark)
    table, manifest = os.path.join(scratch, "runs"), os.path.join(scratch, "manifest.csv")
    write_manifest(manifest, MANIFEST)
    rows = rows.drop("wall_clock_time", "wall_clock_timestamp")
    rows.write.parquet(new_attempt(os.path.join(table, "epoch=0")))
    rows.write.parquet(new_attempt(os.path.join(table, "epoch=0")))  # the same batch, replayed
    rows.limit(2).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        new_attempt(os.path.join(table, "epoch=1"))
    )  # cut off before it finished
    assert streaming.read_streamed_runs(spark, table, manifest).count() == 8


def test_compacted_batches_are_read_once_beside_later_ones(spark, scratch):
    root, manifest = os.path.join(scratch, "incoming"), os.path.join(scratch, "manifest.csv")
    table, checkpoint = os.path.join(scratch, "runs"), os.path.join(scratch, "checkpoint")
    write_manifest(manifest, MANIFEST)
    names = sorted(FILES)
    for wave in (names[:2], names[2:4], names[4:]):
        write_tree(root, {n: FILES[n] for n in wave})
        streaming.start_run_ingest(spark, root, table, checkpoint).awaitTermination()
        before = streaming.read_streamed_runs(spark, table, manifest).collect()
        if wave != names[4:]:
            last = streaming.compact_streamed_runs(spark, table)
            assert os.listdir(os.path.join(table, "compacted", f"epoch={last}"))
            after = streaming.read_streamed_runs(spark, table, manifest).collect()
            assert sorted(map(str, after)) == sorted(map(str, before))
    assert len(before) == 6


def test_csv_times_carry_an_offset(spark, scratch):
    out = os.path.join(scratch, "csv_offset")
    storage.export_csv(eight_sites(spark).where("site = 1"), out)
    text = "".join(open(os.path.join(out, f)).read() for f in os.listdir(out) if f.endswith(".csv"))
    assert "2024-01-01 00:00:00+00:00" in text
