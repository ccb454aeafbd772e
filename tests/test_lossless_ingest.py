"""Ingest keeps every file, value and column. All files and values are made up for the test."""

from __future__ import annotations

import io
import os
import tarfile
import time

import pytest

from runlens.operators import timings
from runlens.plans import build
from runlens.sources import manifest as manifest_source
from runlens.sources import measurements, storage
from runlens.streaming import ingest as streaming
from tests.test_ingest_files import MANIFEST, write_manifest, write_tree


def site(n: int) -> str:
    return f"20240101-Exp1-main-P1-A01-{n}"


def one_file(n: int, text: str = "ImageNumber,ExecutionTime_01Load\n1,1.5\n") -> dict[str, str]:
    return {f"extracted_data/{site(n)}/Image.csv": text}


def line(n: int) -> str:
    return f"./{site(n)}/Image.csv,0,{1704067200 + n},0"


def rows(frame):
    return sorted(map(str, frame.collect()))


def test_quotes_line_breaks_and_types(spark, scratch):
    text = (
        'ImageNumber,FileName_DNA,Metadata_Plate,ModuleError_01Load,ExecutionTime_01Load,Count_Cells\r\n'
        '1,"say ""hi"", ok",1001,0,NaN,3\r\n2,"two\nlines", 7 ,,2,\r\n\r\n'
    )
    write_tree(scratch, one_file(1, text))
    raw = measurements.read_measurements(spark, scratch)
    assert dict(raw.dtypes)["Metadata_Plate"] == "string" and dict(raw.dtypes)["ModuleError_01Load"] == "double"
    one, two = raw.orderBy("ImageNumber").collect()
    assert (one.FileName_DNA, one.Metadata_Plate, one.ModuleError_01Load) == ('say "hi", ok', "1001", 0.0)
    assert one.ExecutionTime_01Load != one.ExecutionTime_01Load
    assert (two.FileName_DNA, two.Metadata_Plate, two.Count_Cells) == ("two\nlines", " 7 ", None)


@pytest.mark.parametrize("value", ["oops", "1,2"])
def test_bad_values_fail(spark, scratch, value):
    write_tree(scratch, one_file(1, f"ImageNumber,ExecutionTime_01Load\n1,{value}\n"))
    with pytest.raises(Exception, match="ExecutionTime_01Load|more fields"):
        measurements.read_measurements(spark, scratch).collect()


def test_a_thousand_columns_take_seconds(spark, scratch):
    names = ["ImageNumber", *(f"Texture_{i}" for i in range(1000))]
    for n in range(200):
        write_tree(scratch, one_file(n, f"{','.join(names)}\n{','.join('1' for _ in names)}\n"))
    start = time.time()
    assert len(measurements.read_measurements(spark, scratch).toPandas().columns) == 1002
    assert time.time() - start < 30


def test_stream_takes_old_files_and_late_manifest_lines(spark, scratch):
    root, table, checkpoint = (os.path.join(scratch, x) for x in ("in", "table", "checkpoint"))
    manifest = os.path.join(scratch, "manifest.csv")
    write_manifest(manifest, [line(1)])
    for n, days in ((1, 0), (2, 10), (3, 400)):
        write_tree(root, one_file(n))
        age = time.time() - days * 86400
        os.utime(os.path.join(root, *one_file(n)), (age, age))
        streaming.start_run_ingest(spark, root, table, checkpoint).awaitTermination()
    write_manifest(manifest, [line(n) for n in (1, 2, 3)])
    got = streaming.read_streamed_runs(spark, table, manifest)
    batch = build.run_rows(measurements.read_measurements(spark, root), manifest_source.read_file_times(spark, manifest))
    assert rows(got) == rows(batch) and got.where("wall_clock_time IS NULL").count() == 0


def test_resume_sees_new_files_and_columns(spark, scratch):
    root, work, manifest = (os.path.join(scratch, x) for x in ("in", "work", "manifest.csv"))
    write_manifest(manifest, [line(1), line(2)])
    wider = "ImageNumber,ExecutionTime_01Load,ExecutionTime_02New\n1,1.5,2.5\n"
    for files in (one_file(1), one_file(2), one_file(3, wider)):
        write_tree(root, files)
        got = build.resume_build_runs(spark, root, manifest, work, runs_table="resumed_twice")
        batch = build.run_rows(measurements.read_measurements(spark, root), manifest_source.read_file_times(spark, manifest))
        assert got.columns == batch.columns and rows(got) == rows(batch)


def test_short_manifest_line_fails_a_build(spark, scratch):
    root, manifest = os.path.join(scratch, "in"), os.path.join(scratch, "manifest.csv")
    write_tree(root, one_file(1))
    write_manifest(manifest, [line(1), "./x/Image.csv,1,2"])
    raw = measurements.read_measurements(spark, root)
    with pytest.raises(Exception, match="another number of fields"):
        build.run_rows(raw, manifest_source.read_file_times(spark, manifest)).collect()


def test_listing_of_a_relative_root(spark, scratch):
    write_tree(scratch, one_file(1))
    relative = os.path.relpath(scratch)
    for root in (scratch, relative, f"file://{scratch}/"):
        (row,) = manifest_source.scan_file_times(spark, root).collect()
        assert row.filepath == f"./extracted_data/{site(1)}/Image.csv"


def test_runs_from_archives(spark, scratch):
    archive, manifest = os.path.join(scratch, "a.tar.gz"), os.path.join(scratch, "manifest.csv")
    write_manifest(manifest, [line(1)])
    with tarfile.open(archive, "w:gz") as tar:
        for n in (1, 2):
            data = next(iter(one_file(n).values())).encode()
            info = tarfile.TarInfo(f"./{site(n)}/Image.csv")
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
    got = build.build_runs_from_archives(spark, archive, manifest, "from_archives", os.path.join(scratch, "t"))
    found = sorted((r.dirname, r.site, r.wall_clock_timestamp, r.ExecutionTime_01Load) for r in got.collect())
    assert found == [(site(1), 1, 1704067201, 1.5), (site(2), 2, None, 1.5)]
    with pytest.raises(FileNotFoundError, match="missing.tar.gz"):
        build.build_runs_from_archives(spark, os.path.join(scratch, "missing.tar.gz"), manifest)


def test_exports_keep_spaces_empty_text_and_null(spark, scratch):
    frame = spark.createDataFrame([(" b ", 1), ("", 2), (None, 3), ('"', 4), ("a\\", 5), ("x\ny", 6)], "t string, n int")
    assert rows(storage.export_csv(frame, os.path.join(scratch, "csv"))) == rows(frame)
    assert rows(storage.export_parquet(frame, os.path.join(scratch, "pq"))) == rows(frame)
    with pytest.raises(Exception, match="empty text in partition column t"):
        storage.export_parquet(frame, os.path.join(scratch, "parts"), ["t"])


def test_shares_of_nothing_are_null(spark):
    runs = spark.createDataFrame([("b", 0.0), ("b", None)], "batch string, ExecutionTime_01Load double")
    assert timings.module_stats(runs).first().share_of_total is None
    assert timings.module_share_by_batch(runs).first().share_of_batch is None


def test_manifest_is_made_up_of_four_fields():
    assert all(entry.count(",") == 3 for entry in MANIFEST)
