"""Streaming jobs over arriving listen shard files.

Files are read with the declared listen_events schema (no inference) in
arrival order; ``shard_date`` is read from the files or, for a folder laid
out as ``shard_date=YYYY-MM-DD/``, from the folder names.  Every job keeps
its progress in a checkpoint folder and can be stopped and restarted at any
point: each sink is either Spark's exactly-once file sink or a per-batch
write that replaces the batch's own output, so a replayed batch leaves no
duplicate.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playledger import config, schemas
from playledger.functions.calendar import utc_date, week_start
from playledger.plans.runs import run_weeks
from playledger.sources.payouts import ready_weeks
from playledger.sources.shards import holds_plays, written_by_stream
from playledger.sources.tables import load_inputs


def read_listen_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming frame of listen rows from Parquet files arriving under ``source``."""
    reader = spark.readStream.schema(schemas.LISTEN_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source).select(*schemas.LISTEN_EVENTS.fieldNames())


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_listen_ingest(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Append arriving listen rows to a table partitioned by ``shard_date``.

    Spark's file sink commits each batch in its own log under ``target``, so
    with the checkpoint a restart neither loses nor repeats rows.  Readers
    of ``target`` see only committed batches, and no files that anything else
    wrote there: a folder that already holds other plays is refused.
    """
    if not written_by_stream(spark, target) and holds_plays(spark, target):
        raise ValueError(f"{target} holds plays of a batch ingest, which a stream would hide; use another folder")
    stream = read_listen_stream(spark, source, max_files_per_trigger)
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("shard_date")
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start(target)


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The ingested listen table, committed batches only, in declared column order."""
    return spark.read.schema(schemas.LISTEN_EVENTS).parquet(target).select(*schemas.LISTEN_EVENTS.fieldNames())


def qualifying_stream(stream: DataFrame, minimum: int = config.MIN_DURATION_SECONDS) -> DataFrame:
    """Row-local qualifying test on a stream: shard and UTC event day in one week, long enough."""
    w = week_start("shard_date")
    return stream.where(
        F.col("track_id").isNotNull()
        & F.col("shard_date").isNotNull()
        & F.col("event_time").isNotNull()
        & (F.col("duration") >= F.lit(minimum))
        & (week_start(utc_date("event_time")) == w)
    ).withColumn("week_start", w)


def _write_batch(frame: DataFrame, target: str, run: str, batch_id: int) -> None:
    """Replace batch ``batch_id``'s own folder, so a replayed batch overwrites itself but no other run's."""
    stamped = frame.withColumn("written", F.lit(time.time_ns()))
    stamped.write.mode("overwrite").parquet(f"{target}/run={run}/batch_id={batch_id}")


def start_weekly_play_counts(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep running counts of qualifying plays per week and track as shards stream in.

    A stateful aggregation without watermark (late rows always count; the
    state holds one counter per week and track).  After each batch the
    changed counters are written to ``target``; the current count of a key is
    the one written last (``read_play_counts``).  A new checkpoint counts from
    the start again, in folders of its own, and its counts replace the older ones.
    """
    run = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]
    counts = (
        qualifying_stream(read_listen_stream(spark, source, max_files_per_trigger))
        .groupBy("week_start", "track_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda frame, batch_id: _write_batch(frame, target, run, batch_id))
    )
    return _trigger(writer, available_now, interval).start()


def read_play_counts(spark: SparkSession, target: str) -> DataFrame:
    """Current counts: for each week and track, the value written last."""
    updates = spark.read.parquet(target)
    return updates.groupBy("week_start", "track_id").agg(F.max_by("plays", "written").cast("bigint").alias("plays"))


def refresh_batch(spark: SparkSession, root: str, out: str, batch: DataFrame) -> list[dt.date]:
    """Recompute every ready week that a batch of listen rows touches, and return these weeks.

    The batch only says which weeks changed.  Reports are computed from the whole inputs under ``root``,
    where the arrived shards must be stored too, so a late day never replaces the rest of its week.
    """
    touched = batch.where(F.col("shard_date").isNotNull()).select(week_start("shard_date").alias("week_start")).distinct()
    inputs = load_inputs(spark, root)
    weeks = ready_weeks(inputs.payout_tables, sorted(r.week_start for r in touched.collect()))
    run_weeks(spark, inputs, out, weeks)
    return weeks


def start_report_refresh(
    spark: SparkSession,
    source: str,
    root: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """As listen shard files arrive, refresh the stored outputs of every ready week they touch.

    ``source`` is the listen table under ``root`` or a folder whose files are also stored there.
    """
    stream = read_listen_stream(spark, source, max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda frame, _: refresh_batch(spark, root, out, frame)
    )
    return _trigger(writer, available_now, interval).start()
