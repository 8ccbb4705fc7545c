"""Stored runs: the daily run, backfills, restarts and refresh detection.

Each run writes the five stage outputs week by week in pipeline order.  A
stage is computed from the stored previous stage (partition-pruned to the
run's weeks), which both cuts the lineage - a lost executor never replays
earlier stages - and lets stage 3 feed stages 4 and 5 without recomputation.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger import config, schemas
from playledger.functions.calendar import RunWeek, parse_run_date, week_start, weeks_touching
from playledger.plans import stages as st
from playledger.sources.catalog import InputNames, WeekTables, dated, has_table, week_inputs
from playledger.sources.payouts import payout_table_exists, ready_weeks
from playledger.sources.store import finished_outputs, read_output, record, week_writer, write_weeks
from playledger.sources.tables import Inputs, load_inputs


class StageNotStoredError(RuntimeError):
    """A run cannot start at a stage, because an earlier one was never stored."""


def run_weeks(spark: SparkSession, inputs: Inputs, out: str, weeks: list[dt.date], upto: int = 5, first: int = 1) -> None:
    """Compute and store stages ``first``..``upto`` for ``weeks``, replacing those weeks only.

    Stages before ``first`` are read as stored; if one was never stored for a
    week, the run fails before it writes anything.  The manifest records each
    stage when it is stored.  Weeks on record are first marked as started
    again from stage ``first`` on, so a run stopped anywhere leaves its weeks
    recognisably unfinished (weeks never stored need no mark).  Runs of one
    week within an application take turns as a whole.
    """
    weeks = sorted(set(weeks))
    if not weeks:
        return
    with week_writer(out, weeks):
        _run_weeks(spark, inputs, out, weeks, upto, first)


def _run_weeks(spark: SparkSession, inputs: Inputs, out: str, weeks: list[dt.date], upto: int, first: int) -> None:
    done = finished_outputs(spark, out)
    earlier, later = config.STAGE_OUTPUTS[: first - 1], config.STAGE_OUTPUTS[first - 1 :]
    missing = [f"{name} of {week}" for week in weeks for name in earlier if name not in done.get(week, ())]
    if missing:
        raise StageNotStoredError(f"cannot start at stage {first}: {', '.join(missing)} not stored under {out}")
    record(spark, out, list(later), [w for w in weeks if done.get(w)], "started")
    # Each record is written while the next stage runs.
    with ThreadPoolExecutor(1) as recorder:
        records = []
        for name in config.STAGE_OUTPUTS[first - 1 : upto]:
            rows = st.stage_rows(name, lambda stage: read_output(spark, out, stage, weeks), inputs, weeks)
            write_weeks(rows, out, name, weeks, manifest=False)
            records.append(recorder.submit(record, spark, out, [name], weeks, "finished"))
        for written in records:
            written.result()


def empty_report(spark: SparkSession, with_week: bool = False) -> DataFrame:
    schema = schemas.OUTPUTS[config.WEEKLY_REPORTING]
    frame = spark.createDataFrame([], schema)
    return frame if with_week else frame.drop("week_start")


def daily_report_run(spark: SparkSession, inputs: Inputs, ds: str, out: str) -> DataFrame:
    """The scheduled run for ds: gate on the week's payout table, then store all five stages.

    Returns the stored report rows of the week (no rows, and nothing
    written, when the week's payout table does not exist).
    """
    week = RunWeek.of(ds).monday
    if not payout_table_exists(inputs.payout_tables, week):
        return empty_report(spark)
    run_weeks(spark, inputs, out, [week])
    return read_output(spark, out, config.WEEKLY_REPORTING, [week]).drop("week_start")


def resume_report_stage(spark: SparkSession, inputs: Inputs, ds: str, stage: int, out: str) -> DataFrame:
    """Continue the run of ds's week at ``stage`` (1-5) and return the week's stored report.

    Earlier stages stay as they are stored, even if their inputs have changed
    since.  Raises ``StageNotStoredError`` if one of them was never stored; a
    stage that was stored without rows counts as stored.
    """
    if not 1 <= stage <= len(config.STAGE_OUTPUTS):
        raise ValueError(f"stage must be from 1 to {len(config.STAGE_OUTPUTS)}, not {stage}")
    week = RunWeek.of(ds).monday
    run_weeks(spark, inputs, out, [week], first=stage)
    return read_output(spark, out, config.WEEKLY_REPORTING, [week]).drop("week_start")


def named_table_report(spark: SparkSession, source: str, target: str, ds: str, names: InputNames = InputNames()) -> DataFrame:
    """The report of ds's week on named tables, from dataset ``source`` into dataset ``target``.

    Gates on the week's payout table: without it nothing is written and no
    rows return.  Otherwise the five stages are stored as one table each,
    named by the week's Monday, and the stored report returns.
    """
    week = RunWeek.of(ds).monday
    if not has_table(spark, source, dated(names.payouts, week)):
        return empty_report(spark)
    inputs = week_inputs(spark, source, week, names)
    tables = WeekTables(spark, target, week)
    for name in config.STAGE_OUTPUTS:
        tables.write(st.stage_rows(name, tables.read, inputs, [week]), name)
    return tables.read(config.WEEKLY_REPORTING).drop("week_start")


def report_backfill(spark: SparkSession, inputs: Inputs, start: str, end: str, out: str) -> DataFrame:
    """Compute and store every ready week touching start..end once; return their stored reports."""
    weeks = ready_weeks(inputs.payout_tables, weeks_touching(start, end))
    run_weeks(spark, inputs, out, weeks)
    return read_output(spark, out, config.WEEKLY_REPORTING, weeks)


def unfinished_weeks(spark: SparkSession, out: str, weeks: list[dt.date]) -> list[dt.date]:
    """Weeks whose five outputs are not all recorded as finished in the manifest."""
    done = finished_outputs(spark, out)
    return [w for w in weeks if not set(config.STAGE_OUTPUTS) <= done.get(w, set())]


def backfill_restart(spark: SparkSession, inputs: Inputs, start: str, end: str, out: str) -> DataFrame:
    """Resume an interrupted backfill: redo only ready weeks left missing or partial."""
    weeks = ready_weeks(inputs.payout_tables, weeks_touching(start, end))
    run_weeks(spark, inputs, out, unfinished_weeks(spark, out, weeks))
    return read_output(spark, out, config.WEEKLY_REPORTING, weeks)


def weeks_to_refresh(listens: DataFrame, payout_tables: DataFrame, since: dt.datetime) -> DataFrame:
    """Ready weeks whose inputs changed after ``since``: new listen rows or a new payout table.

    Only shard days later than ``since`` minus nothing are scanned: rows are
    filtered on ``ingested_at`` (pushed to the scan) before they are counted
    per shard week.
    """
    new_rows = (
        listens.where(F.col("ingested_at") > F.lit(since))
        .groupBy(week_start("shard_date").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("new_listen_rows"))
    )
    registry = payout_tables.groupBy("week_start").agg(F.max("created_at").alias("created_at"))
    return (
        registry.join(new_rows, "week_start", "left")
        .where(F.col("new_listen_rows").isNotNull() | (F.col("created_at") > F.lit(since)))
        .select("week_start", F.coalesce("new_listen_rows", F.lit(0)).cast("bigint").alias("new_listen_rows"))
    )


def parse_instant(t: str | dt.datetime) -> dt.datetime:
    """A UTC instant from ``yyyy-mm-dd[ HH:MM:SS[+hh:mm]]`` text or a datetime (naive means UTC)."""
    if isinstance(t, dt.datetime):
        value = t
    else:
        text = t.strip().replace("T", " ")
        value = dt.datetime.combine(parse_run_date(text), dt.time()) if len(text) <= 10 else dt.datetime.fromisoformat(text)
    if value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


REFRESH_STATE = "_refresh_state"


def last_refresh(spark: SparkSession, out: str) -> dt.datetime | None:
    """The input-read time of the last successful refresh recorded under ``out``."""
    from playledger.sources.store import read_or_none, output_path

    frame = read_or_none(spark, output_path(out, REFRESH_STATE), "read_at timestamp_ntz")
    if frame is None:
        return None
    row = frame.agg(F.max("read_at").alias("t")).first()
    return None if row is None or row.t is None else row.t.replace(tzinfo=dt.timezone.utc)


def refresh_changed_weeks(spark: SparkSession, root: str, out: str, since: str | dt.datetime | None = None) -> DataFrame:
    """Recompute the ready weeks changed since the last run, then record this run's read time.

    ``since`` defaults to the time recorded by the previous refresh under
    ``out``; with no record every ready week is recomputed.
    """
    read_at = dt.datetime.now(dt.timezone.utc)
    inputs = load_inputs(spark, root)
    if since is None:
        since = last_refresh(spark, out) or dt.datetime(1, 1, 1, tzinfo=dt.timezone.utc)
    found = weeks_to_refresh(inputs.listens, inputs.payout_tables, parse_instant(since)).collect()
    weeks = [r.week_start for r in found]
    run_weeks(spark, inputs, out, weeks)
    spark.createDataFrame([(read_at.replace(tzinfo=None),)], "read_at timestamp_ntz").write.mode("append").parquet(
        f"{out}/{REFRESH_STATE}"
    )
    return spark.createDataFrame(found, "week_start date, new_listen_rows bigint")

