"""Ingest from files: header binding, first-image rows, path parsing, manifest join, archives.

Every file, directory name and time below is made up for the test.
"""

from __future__ import annotations

import io
import math
import os
import tarfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from runlens.plans import build
from runlens.sources import files
from runlens.sources import manifest as manifest_source
from runlens.sources import measurements

# Made-up measurement files: path below the root -> text.
FILES = {
    # Modules in the usual order, an extra decoy image (ImageNumber 2) and a NaN timing.
    "extracted_data/20240101-Exp1-main-P1-A01-1/Image.csv": (
        "ImageNumber,Metadata_Plate,Metadata_Site,ExecutionTime_01Load,ExecutionTime_02Align,Count_Cells\n"
        "1,P1,1,1.5,NaN,10\n"
        "2,P1,1,9.0,9.0,11\n"
    ),
    # Reordered modules, measurements first, one empty field.
    "extracted_data/20240101-Exp1-main-P1-A01-2/Image.csv": (
        "ImageNumber,Count_Cells,ExecutionTime_02Align,Metadata_Plate,ExecutionTime_01Load,Metadata_Site\n"
        "1,20,2.25,P1,,2\n"
    ),
    # An older pipeline: no Align module, an extra column; a zero-padded site and a seventh token.
    "extracted_data/20240101-Exp1-main-P1-A01-007-r2/Image.csv": (
        "ImageNumber,Metadata_Plate,Metadata_Site,ExecutionTime_01Load,Threshold_Final\n"
        "1,P1,7,3.0,0.5\n"
    ),
    # A space and a plus in the batch; the first image's row is repeated exactly.
    "extracted_data/20240101-Exp2-run 2+fix-P2-B02-3/Image.csv": (
        "ImageNumber,Metadata_Plate,Metadata_Site,ExecutionTime_01Load,ExecutionTime_02Align\n"
        "1,P2,3,4.0,4.0\n"
        "1,P2,3,4.0,4.0\n"
    ),
    # No first image at all.
    "extracted_data/20240101-Exp1-main-P1-A02-4/Image.csv": (
        "ImageNumber,Metadata_Plate,Metadata_Site,ExecutionTime_01Load\n2,P1,4,5.0\n"
    ),
    # Not read: another file name, and an older copy two levels deep.
    "extracted_data/20240101-Exp1-main-P1-A01-1/Experiment.csv": "Key,Value\nVersion,1\n",
    "extracted_data/20240101-Exp1-main-P1-A01-1/previous/Image.csv": (
        "ImageNumber,ExecutionTime_01Load\n1,99.0\n"
    ),
}

# Made-up manifest lines: the first directory twice, one directory missing, one unknown directory.
MANIFEST = [
    "./20240101-Exp1-main-P1-A01-1/Image.csv,1704067100,1704067200,1704067201",
    "./20240101-Exp1-main-P1-A01-1/Image.csv,1704067100,1704067200,1704067201",
    "./20240101-Exp1-main-P1-A01-2/Image.csv,0,1704067260,1704067260",
    "./20240101-Exp2-run 2+fix-P2-B02-3/Image.csv,1704067000,1704067300,1704067305",
    "./20240101-Exp1-main-P9-Z99-9/Image.csv,1704067000,1704067400,1704067400",
]


def write_tree(root: str, files=FILES) -> None:
    for path, text in files.items():
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8") as handle:
            handle.write(text)


def write_manifest(path: str, lines=MANIFEST) -> None:
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("\n".join(lines) + "\n")


@pytest.fixture()
def tree(scratch):
    root = os.path.join(scratch, "tree")
    write_tree(root)
    manifest = os.path.join(scratch, "file_timestamps_raw.csv")
    write_manifest(manifest)
    return root, manifest


def test_values_follow_header_names(spark, tree):
    root, _ = tree
    raw = measurements.read_measurements(spark, root)
    assert raw.columns == [
        "ImageNumber",
        "Metadata_Plate",
        "Metadata_Site",
        "ExecutionTime_01Load",
        "ExecutionTime_02Align",
        "Count_Cells",
        "Threshold_Final",
        "filename",
    ]
    types = dict(raw.dtypes)
    assert types["ImageNumber"] == "bigint" and types["Metadata_Site"] == "bigint"
    assert types["Metadata_Plate"] == "string" and types["ExecutionTime_01Load"] == "double"
    rows = {(r["filename"], r["ImageNumber"]): r for r in raw.collect()}
    assert len(raw.collect()) == 7
    first = rows[("extracted_data/20240101-Exp1-main-P1-A01-1/Image.csv", 1)]
    assert first["ExecutionTime_01Load"] == 1.5 and math.isnan(first["ExecutionTime_02Align"])
    second = rows[("extracted_data/20240101-Exp1-main-P1-A01-2/Image.csv", 1)]
    assert second["ExecutionTime_01Load"] is None and second["ExecutionTime_02Align"] == 2.25
    assert second["Count_Cells"] == 20 and second["Threshold_Final"] is None
    old = rows[("extracted_data/20240101-Exp1-main-P1-A01-007-r2/Image.csv", 1)]
    assert old["ExecutionTime_02Align"] is None and old["Threshold_Final"] == 0.5


def test_run_rows_from_files(spark, tree):
    root, manifest = tree
    runs = build.run_rows(measurements.read_measurements(spark, root), manifest_source.read_file_times(spark, manifest))
    assert runs.columns[:8] == ["date", "batch", "plate", "well", "site", "dirname", "wall_clock_time", "wall_clock_timestamp"]
    got = sorted((r["dirname"], r["batch"], r["site"], r["wall_clock_timestamp"]) for r in runs.collect())
    assert got == [
        ("20240101-Exp1-main-P1-A01-007-r2", "Exp1-main", 7, None),
        ("20240101-Exp1-main-P1-A01-1", "Exp1-main", 1, 1704067200),
        ("20240101-Exp1-main-P1-A01-1", "Exp1-main", 1, 1704067200),
        ("20240101-Exp1-main-P1-A01-2", "Exp1-main", 2, 1704067260),
        ("20240101-Exp2-run 2+fix-P2-B02-3", "Exp2-run 2+fix", 3, 1704067300),
        ("20240101-Exp2-run 2+fix-P2-B02-3", "Exp2-run 2+fix", 3, 1704067300),
    ]


def test_archive_matches_tree(spark, tree, scratch):
    root, _ = tree
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w:gz") as archive:
        for path, text in FILES.items():
            member = path.replace("extracted_data/", "./", 1)
            directory = tarfile.TarInfo(os.path.dirname(member))
            directory.type = tarfile.DIRTYPE
            archive.addfile(directory)
            data = text.encode("utf-8")
            info = tarfile.TarInfo(member)
            info.size = len(data)
            archive.addfile(info, io.BytesIO(data))
        notes = b"made-up unrelated member\n"
        info = tarfile.TarInfo("README.txt")
        info.size = len(notes)
        archive.addfile(info, io.BytesIO(notes))
    target = os.path.join(scratch, "images.tar.gz")
    with open(target, "wb") as handle:
        handle.write(buffer.getvalue())
    from_archive = measurements.read_archive(spark, target)
    from_tree = measurements.read_measurements(spark, root)
    assert from_archive.columns == from_tree.columns
    assert sorted(map(str, from_archive.collect())) == sorted(map(str, from_tree.collect()))


def test_manifest_reader_fails_on_malformed_line(spark, scratch):
    path = os.path.join(scratch, "bad.csv")
    write_manifest(path, MANIFEST[:2] + ["./x/Image.csv,1,2"])
    with pytest.raises(Exception):
        manifest_source.read_file_times(spark, path).collect()


def test_scan_file_times_lists_every_depth(spark, tree):
    root, _ = tree
    listing = manifest_source.scan_file_times(spark, root).collect()
    paths = sorted(r["filepath"] for r in listing)
    assert paths == sorted("./" + p for p in FILES if p.endswith("/Image.csv"))
    assert all(r["birth_time"] is None and r["mod_time"].isdigit() for r in listing)


def test_mounted_folders_are_listed_in_tasks(spark, tree, monkeypatch):
    """The listing equals that of Spark's file index, which would hold all files on the driver."""
    root, _ = tree
    os.makedirs(os.path.join(root, "extracted_data", "_hidden", "deeper"))
    for folder in ("_hidden", "_hidden/deeper", "_kept=1", ".hidden"):  # made-up copies
        os.makedirs(os.path.join(root, "extracted_data", folder), exist_ok=True)
        with open(os.path.join(root, "extracted_data", folder, "Image.csv"), "w") as handle:
            handle.write("ImageNumber\n1\n")
    in_tasks = {name: files.file_listing(spark, root, name) for name in ("Image.csv", "*.csv", "*")}
    texts = measurements.read_text_files(spark, root, "extracted_data/*/Image.csv")
    for listing in (*in_tasks.values(), texts):
        assert not listing.inputFiles()  # no file index
    monkeypatch.setattr(files, "mounted_path", lambda *_: None)
    monkeypatch.setattr(measurements, "mounted_path", lambda *_: None)
    for name, listing in in_tasks.items():
        by_index = files.file_listing(spark, root, name)
        assert sorted(map(str, listing.collect())) == sorted(map(str, by_index.collect()))
    by_index = measurements.read_text_files(spark, root, "extracted_data/*/Image.csv")
    assert by_index.inputFiles() and sorted(texts.collect()) == sorted(by_index.collect())


def test_scan_needs_no_file_index(spark, tree):
    assert not manifest_source.scan_file_times(spark, tree[0]).inputFiles()


def test_state_of_inputs_is_found_in_tasks(spark, tree, monkeypatch):
    """Tasks find the same state as Spark's file index, which would hold all files on the driver."""
    found, asked = build.input_version(spark, tree[0], "Image.csv"), []
    monkeypatch.setattr(files, "mounted_path", lambda _, path: asked.append(path))
    assert build.input_version(spark, tree[0], "Image.csv") == found and asked == [tree[0]]


def test_build_execution_tables_fails_naming_missing_input(spark, tree, scratch):
    root, _ = tree
    missing = os.path.join(scratch, "no-such-manifest.csv")
    with pytest.raises(FileNotFoundError, match="no-such-manifest"):
        build.build_execution_tables(spark, root, missing)


def test_build_execution_tables_stores_and_exports(spark, tree, scratch):
    root, manifest = tree
    out = os.path.join(scratch, "out")
    outputs = build.BuildOutputs(
        raw_table="t_raw",
        times_table="t_times",
        runs_table="t_runs",
        tables_folder=os.path.join(out, "tables"),
        times_csv=os.path.join(out, "times_csv"),
        runs_csv=os.path.join(out, "runs_csv"),
        runs_parquet=os.path.join(out, "runs_parquet"),
    )
    runs = build.build_execution_tables(spark, root, manifest, outputs)
    assert runs.count() == 6
    assert spark.table("t_raw").count() == 5 and spark.table("t_times").count() == len(MANIFEST)
    assert "Count_Cells" in spark.table("t_raw").columns
    assert spark.read.parquet(outputs.runs_parquet).count() == 6
    with open(next(os.path.join(outputs.runs_csv, f) for f in os.listdir(outputs.runs_csv) if f.endswith(".csv"))) as fh:
        assert fh.readline().startswith("date,batch,plate,well,site,dirname,wall_clock_time")
    again = build.build_execution_tables(spark, root, manifest, outputs)
    assert again.count() == 6


def test_resume_discards_incomplete_stage(spark, tree, scratch):
    root, manifest = tree
    work = os.path.join(scratch, "work")
    stage, _ = build.stage_folders(spark, root, manifest, work, "extracted_data/*/Image.csv")
    cut_off = os.path.join(stage, "attempt-cut-off")
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(cut_off)
    runs = build.resume_build_runs(spark, root, manifest, work, runs_table="t_resumed")
    expected = build.run_rows(measurements.read_measurements(spark, root), manifest_source.read_file_times(spark, manifest))
    assert sorted(map(str, runs.collect())) == sorted(map(str, expected.collect()))
    finished = build.complete_attempt(spark, stage)
    assert finished is not None and "attempt-cut-off" not in finished
    first_count = runs.count()
    again = build.resume_build_runs(spark, root, manifest, work, runs_table="t_resumed")
    assert again.count() == first_count
    assert build.complete_attempt(spark, stage) == finished
    assert len(os.listdir(os.path.join(work, "runs"))) == 2


def test_all_builds_replace_one_run_table(spark, tree, scratch):
    root, manifest = tree
    expected = sorted(map(str, build.build_execution_tables(spark, root, manifest).collect()))
    for _ in range(2):
        resumed = build.resume_build_runs(spark, root, manifest, os.path.join(scratch, "work"))
        assert sorted(map(str, resumed.collect())) == expected
        assert sorted(map(str, build.build_execution_tables(spark, root, manifest).collect())) == expected
    assert sorted(map(str, spark.table("execution_data").collect())) == expected


def test_line_of_blanks_fails(spark, scratch):
    path = os.path.join(scratch, "blank.csv")
    with open(path, "w") as handle:
        handle.write("./a/Image.csv,1,2,3\n\n   \n")
    with pytest.raises(Exception, match="another number of fields"):
        manifest_source.read_file_times(spark, path).collect()


def test_underscores_are_no_part_of_numbers(spark):
    texts = spark.createDataFrame([("extracted_data/a/Image.csv", "ImageNumber,ExecutionTime_01Load\n1,2_5\n")], "path string, body string")
    with pytest.raises(Exception, match="2_5"):
        measurements.parse_measurement_texts(texts).collect()


def _counted_times(spark):
    """Four made-up manifest lines, and a counter of how often one of their directories is worked out."""
    calls = spark.sparkContext.accumulator(0)

    def directory(path: str) -> str:
        calls.add(1)
        return path

    lines = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), ("", 3)], "path string, mod_timestamp long")
    times = lines.select(F.udf(directory, "string")("path").alias("dirname"), "mod_timestamp")
    return times.withColumn("wall_clock_time", F.timestamp_seconds("mod_timestamp")), calls


def test_stall_report_from_files(spark, tree, scratch):
    root, manifest = tree
    report = build.stall_report_from_files(spark, root, manifest, "t_stall_runs", os.path.join(scratch, "runs"))
    assert [r["gap_seconds"] for r in report.collect()] == [60.0, 40.0]
    assert spark.table("t_stall_runs").count() == 6


def test_stall_report_reads_files_in_tasks(spark, tree, scratch, monkeypatch):
    root, manifest = tree
    read, whole = [], measurements.file_texts
    monkeypatch.setattr(measurements, "file_texts", lambda listed: read.append(listed.count()) or whole(listed))
    report = build.stall_report_from_files(spark, root, manifest, "t_stall_tasks", os.path.join(scratch, "runs"))
    assert read == [5] and report.count() == 2


def test_types_follow_names_unless_given(spark):
    # Made-up file texts: one column mixes numbers and text, one is always empty.
    texts = spark.createDataFrame(
        [
            ("a/Image.csv", "ImageNumber,Tag,Empty,ExecutionTime_01Load\n1,7,,2.5\n2,x9,,1\n"),
            ("b/Image.csv", "ExecutionTime_01Load,ImageNumber,Tag\n4,1,12\n"),
        ],
        measurements.TEXT_SCHEMA,
    )
    named = measurements.parse_measurement_texts(texts)
    assert dict(named.dtypes) == {
        "ImageNumber": "bigint", "ExecutionTime_01Load": "double", "Empty": "double", "Tag": "double",
        "filename": "string",
    }
    with pytest.raises(PySparkException, match="column Tag of a/Image.csv"):
        named.collect()
    given = measurements.parse_measurement_texts(texts, {"Tag": "string", "ImageNumber": "int", "Empty": "string"})
    assert dict(given.dtypes)["ImageNumber"] == "int" and dict(given.dtypes)["Empty"] == "string"
    rows = sorted(tuple(r) for r in given.select("filename", "ImageNumber", "Tag", "ExecutionTime_01Load").collect())
    assert rows == [("a/Image.csv", 1, "7", 2.5), ("a/Image.csv", 2, "x9", 1.0), ("b/Image.csv", 1, "12", 4.0)]
