"""Incremental ingest and a continuously updated hourly report, on Structured Streaming.

``start_run_ingest`` watches a measurement folder. Each micro-batch parses the files that arrived
(values bound by header name, as in the batch reader), keeps first-image rows and writes them to a
fresh attempt folder below ``<table>/epoch=<batch id>``. Completion times are joined when the table
is read: a file may arrive before its manifest line. The checkpoint records which files each batch
took; a batch replayed after a crash writes a second attempt of the same epoch, and
``read_streamed_runs`` reads exactly one finished attempt per epoch, so every file lands exactly
once across stops and restarts. Batches may carry different module columns; their Parquet schemas
are merged, so a module a batch lacked reads as NULL. ``compact_streamed_runs`` joins many small
batches into one.

``start_hourly_throughput`` keeps the per-hour-of-day counts and first and last completion in the
streaming state store (24 hours plus the untimed group, so state stays tiny however long the run)
and writes the complete report after every batch; ``read_hourly_report`` reads the latest one. No
watermark is set because no late row may be dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runlens.functions.columns import hour_of_day, round2, safe_ratio
from runlens.operators import ingest
from runlens.session import checkpoint_dir
from runlens.sources import manifest as manifest_source
from runlens.sources import measurements
from runlens.sources.files import file_texts, finished_attempts, mounted_path, new_attempt, one_attempt_per_epoch, path_exists

#: The file source forgets, and then skips, files this much older than the newest one. Copies may
#: keep their old times, so nothing is ever too old.
MAX_FILE_AGE = "36500d"


#: Every so many batches, the log of taken files also names those of all earlier batches.
LOGS_APART = 100
LOG_SCHEMA = "path string, relative string, length long, batch long"


def _ingest_texts(texts: DataFrame, table_path: str, batch_id: int) -> None:
    texts.persist()  # the header pass and the parser both read them
    try:
        raw = measurements.parse_measurement_texts(texts, keep=ingest.needed_for_runs)
        if "ImageNumber" in raw.columns:  # else no file of the batch has a record
            ingest.site_rows(raw).write.parquet(new_attempt(f"{table_path.rstrip('/')}/epoch={batch_id}"))
    finally:
        texts.unpersist()


def _files_of_batch(spark: SparkSession, root: str, pattern: str, log: str, batch_id: int) -> DataFrame | None:
    """The files that a batch takes: all that no earlier batch took. None if there are none.

    They are logged before any is read, so a replayed batch takes the same files again. Listing,
    comparing and logging are done in tasks.
    """
    since = max(batch_id - 1, 0) // LOGS_APART * LOGS_APART
    epochs = ",".join(map(str, range(since, batch_id + 1)))
    logs = one_attempt_per_epoch(finished_attempts(spark, f"{log}/epoch={{{epochs}}}/attempt-*"))
    if batch_id not in logs:
        nothing = spark.createDataFrame([], LOG_SCHEMA)
        taken = spark.read.schema(LOG_SCHEMA).parquet(*logs.values()) if logs else nothing
        listed = measurements.mounted_files(spark, root, pattern)
        fresh = nothing if listed is None else listed.join(taken, "path", "left_anti")
        fresh = fresh.select("path", "relative", "length", F.lit(batch_id).cast("long").alias("batch")).checkpoint()
        names_all = batch_id % LOGS_APART == 0
        if fresh.isEmpty() and not names_all:
            return None
        logs[batch_id] = new_attempt(f"{log}/epoch={batch_id}")
        (fresh.unionByName(taken) if names_all else fresh).write.parquet(logs[batch_id])
    own = spark.read.schema(LOG_SCHEMA).parquet(logs[batch_id]).where(F.col("batch") == batch_id)
    return None if own.isEmpty() else own


def _look_for_files(root: str, pattern: str, table_path: str, log: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checkpoint_dir(spark)
        files = _files_of_batch(spark, root, pattern, log, batch_id)
        if files is not None:
            _ingest_texts(file_texts(files), table_path, batch_id)

    return handle


def _ingest_batch(table_path: str, depth: int):
    def handle(batch: DataFrame, batch_id: int) -> None:
        parts = F.split(F.url_decode(F.replace(F.col("_path"), F.lit("+"), F.lit("%2B"))), "/")
        texts = batch.select(F.array_join(F.slice(parts, -depth, depth), "/").alias("path"), "body")
        _ingest_texts(texts, table_path, batch_id)

    return handle


def start_run_ingest(
    spark: SparkSession,
    root: str,
    table_path: str,
    checkpoint_path: str,
    pattern: str = "extracted_data/*/Image.csv",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start appending the rows of measurement files arriving under ``<root>/<pattern>``.

    ``available_now`` processes what is there and stops (a scheduled incremental run); otherwise
    the query keeps watching the folder.

    Each batch looks for new CSV files of a mounted folder in tasks, so that a wave may bring millions.
    Spark's file source, which holds all names on the driver, serves other stores, compressed files,
    checkpoints that began with it, and new ones with ``max_files_per_trigger``.
    """
    checkpoint = checkpoint_path.rstrip("/")
    in_tasks = (
        pattern.endswith(".csv")
        and mounted_path(spark, root) is not None
        and not path_exists(spark, f"{checkpoint}/sources/0/*")
        and (not max_files_per_trigger or path_exists(spark, f"{checkpoint}/offsets/*"))
    )
    if in_tasks:
        # One row for each trigger: all that matters is that a batch begins.
        looks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).option("numPartitions", 1).load()
        writer = looks.writeStream.foreachBatch(_look_for_files(root, pattern, table_path, f"{checkpoint}/files"))
    else:
        depth = len([p for p in pattern.split("/") if p])
        reader = spark.readStream.format("text").option("wholetext", True).option("maxFileAge", MAX_FILE_AGE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        files = reader.load(f"{root.rstrip('/')}/{pattern}").select(
            F.col("_metadata.file_path").alias("_path"), F.col("value").alias("body")
        )
        writer = files.writeStream.foreachBatch(_ingest_batch(table_path, depth))
    writer = writer.option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingested_batches(spark: SparkSession, table_path: str) -> tuple[DataFrame, int]:
    """The rows of one finished attempt of every batch, schemas merged, and the last batch's number.
    Batches up to the newest compacted one are read from there."""
    table = table_path.rstrip("/")
    compacted = one_attempt_per_epoch(finished_attempts(spark, f"{table}/compacted/epoch=*/attempt-*"))
    through = max(compacted, default=-1)
    later = one_attempt_per_epoch(finished_attempts(spark, f"{table}/epoch=*/attempt-*"))
    chosen = {epoch: path for epoch, path in later.items() if epoch > through}
    if compacted:
        chosen[through] = compacted[through]
    if not chosen:
        raise FileNotFoundError(f"no finished batch below {table_path}")
    return spark.read.option("mergeSchema", True).parquet(*[chosen[k] for k in sorted(chosen)]), max(chosen)


def compact_streamed_runs(spark: SparkSession, table_path: str) -> int:
    """Write all batches ingested so far as one, so that readers need not list and merge them all.

    Returns the last batch's number. The stream may go on meanwhile: batches finish in order, and
    later ones are read beside the compacted one. The folders ``epoch=<n>`` up to that number are then
    no longer read; they are left for their owner to delete.
    """
    rows, through = ingested_batches(spark, table_path)
    rows.write.parquet(new_attempt(f"{table_path.rstrip('/')}/compacted/epoch={through}"))
    return through


def read_streamed_runs(spark: SparkSession, table_path: str, manifest_path: str) -> DataFrame:
    """The run table of all sites ingested by ``start_run_ingest``, each once, with the completion
    times that the manifest holds now."""
    rows, _ = ingested_batches(spark, table_path)
    sites = rows.select(*ingest.RUN_KEYS, *sorted(c for c in rows.columns if c not in ingest.RUN_KEYS))
    return ingest.timed_rows(sites, ingest.parse_file_times(manifest_source.read_file_times(spark, manifest_path)))


def hourly_state(runs: DataFrame) -> DataFrame:
    """Per hour of day (UTC; NULL for untimed rows): rows, first and last completion."""
    return runs.groupBy(hour_of_day(F.col("wall_clock_time")).alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("images_processed"),
        F.min("wall_clock_time").alias("hour_start"),
        F.max("wall_clock_time").alias("hour_end"),
    )


def hourly_report(state: DataFrame) -> DataFrame:
    """The hourly throughput report from ``hourly_state``: adds the rounded images per hour."""
    span = (F.unix_seconds(F.col("hour_end")) - F.unix_seconds(F.col("hour_start"))).cast("double")
    return state.select(
        "hour_of_day",
        "images_processed",
        "hour_start",
        "hour_end",
        round2(safe_ratio(F.col("images_processed"), span / F.lit(3600.0))).alias("images_per_hour"),
    )


def start_hourly_throughput(
    spark: SparkSession,
    source_path: str,
    schema,
    report_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the hourly throughput report at ``report_path`` current while run rows arrive as
    Parquet files under ``source_path``. State survives restarts through the checkpoint."""
    stream = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE).parquet(source_path)
    report = hourly_report(hourly_state(stream))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(new_attempt(f"{report_path.rstrip('/')}/epoch={batch_id}"))

    writer = (
        report.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_hourly_report(spark: SparkSession, report_path: str) -> DataFrame:
    """The latest complete hourly report written by ``start_hourly_throughput``."""
    chosen = one_attempt_per_epoch(finished_attempts(spark, f"{report_path.rstrip('/')}/epoch=*/attempt-*"))
    if not chosen:
        raise FileNotFoundError(f"no finished report below {report_path}")
    return spark.read.parquet(chosen[max(chosen)])
