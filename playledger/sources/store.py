"""Stored multi-week outputs, one ``week_start=YYYY-MM-DD`` folder per week.

Replacing a week is the only way outputs change: its old rows stay until the
new ones are committed, an empty result clears the week, and every other week
keeps its files.  A small manifest records, per output and
week, that the week's write finished; restarts use it to find weeks whose
outputs are missing or were left partial.

Plain Parquet folders give no isolation between concurrent writers, so a
week must have one writer at a time: within one application writers of a
week take turns; across applications the scheduler must keep them apart.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import re
import threading
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playledger import config, schemas

MANIFEST = "_manifest"
MANIFEST_SCHEMA = "output string, week_start date, state string, stamp bigint"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared scratch folder, as named by ``spark.checkpoint.dir``."""
    for read in (
        lambda: spark.sparkContext.getCheckpointDir(),
        lambda: spark.conf.get("spark.checkpoint.dir", None),
    ):
        try:
            value = read()
        except Exception:
            continue
        if value:
            return value.rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def output_root(spark: SparkSession, out: str | None = None) -> str:
    """``out`` if given, else a fresh folder for this run under the shared folder."""
    if out:
        return out.rstrip("/")
    return f"{shared_dir(spark)}/playledger-runs/{uuid.uuid4().hex}"


def output_path(out: str, name: str) -> str:
    return f"{out.rstrip('/')}/{name}"


def read_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The dataset at ``path``, or None when nothing was written there yet.

    With a schema no file is opened; without one the schema is inferred.
    """
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def stored_weeks(spark: SparkSession, out: str, name: str) -> set[dt.date]:
    """Weeks with rows in a stored output; only the partition column is read."""
    frame = read_or_none(spark, output_path(out, name), schemas.OUTPUTS[name])
    if frame is None:
        return set()
    return {row.week_start for row in frame.select("week_start").distinct().collect()}


def read_output(spark: SparkSession, out: str, name: str, weeks: list[dt.date] | None = None) -> DataFrame:
    """A stored output with ``week_start`` first; only ``weeks`` when given (partition-pruned)."""
    schema = schemas.OUTPUTS[name]
    frame = read_or_none(spark, output_path(out, name), schema)
    if frame is None:
        frame = spark.createDataFrame([], schema)
    frame = frame.select(*schema.fieldNames())
    if weeks is not None:
        frame = frame.where(F.col("week_start").isin(list(weeks)))
    return frame


_LOCKS_GUARD = threading.Lock()
_WEEK_LOCKS: dict[tuple[str, dt.date], threading.RLock] = {}


@contextlib.contextmanager
def week_writer(path: str, weeks: list[dt.date]):
    """Hold the in-process writer lock of each target week of an output (in date order).

    Writers of the same week from threads of one application wait for each
    other; writers in other applications must be kept apart by whatever
    schedules them.
    """
    key = plain_path(path)
    with _LOCKS_GUARD:
        locks = [_WEEK_LOCKS.setdefault((key, w), threading.RLock()) for w in sorted(set(weeks))]
    with contextlib.ExitStack() as stack:
        for lock in locks:
            stack.enter_context(lock)
        yield


def write_weeks(df: DataFrame, out: str, name: str, weeks: list[dt.date], manifest: bool = True) -> None:
    """Replace exactly ``weeks`` of stored output ``name`` with ``df``'s rows for them.

    ``df`` carries ``week_start``.  The manifest first marks the weeks as
    being written; one job writes the new rows and puts them in place of the
    old ones when it commits, so a failed write leaves the old rows; weeks
    absent from ``df`` are then overwritten with nothing; and the manifest
    marks the weeks as finished.  Weeks not in ``weeks`` are never touched.

    With ``manifest=False`` the caller records the manifest states itself (a
    run records all its outputs at once).  ``df`` may read the very weeks it
    replaces.  Writers of the same week within this application take turns
    (``week_writer``).
    """
    with week_writer(output_path(out, name), weeks):
        _replace_weeks(df, out, name, weeks, manifest)


def _replace_weeks(df: DataFrame, out: str, name: str, weeks: list[dt.date], manifest: bool) -> None:
    spark = df.sparkSession
    if manifest:
        record(spark, out, [name], weeks, "started")
    # Stage 1 is written as it is scanned; all later stages have been shuffled anyway.
    replace_parts(df, output_path(out, name), schemas.OUTPUTS[name], "week_start", weeks, gather=name != config.WEEKLY_PLAYS)
    if manifest:
        record(spark, out, [name], weeks, "finished")


def replace_parts(df: DataFrame, path: str, schema: T.StructType, key: str, days: list[dt.date], gather: bool = True) -> None:
    """Replace the partitions ``days`` of a dataset partitioned by the date ``key`` with ``df``'s rows for them, also with none.

    With ``gather`` the rows of several partitions are first brought together by partition, which gives a few
    files for each instead of one per task; Spark splits a large partition over several tasks.
    """
    spark = df.sparkSession
    target = df.where(F.col(key).isin(list(days))).select(*schema.fieldNames())
    if gather and len(days) > 1:
        target = target.hint("rebalance", key)
    written = Observation()
    target = target.observe(written, F.collect_set(key).alias("days"))
    target.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(key).parquet(path)
    without_rows = set(days) - set(written.get["days"])
    if not without_rows:
        return
    stored = {row[0] for row in spark.read.schema(schema).parquet(path).select(key).distinct().collect()}
    empty = spark.createDataFrame([], schema).drop(key)
    for day in sorted(stored & without_rows):
        empty.write.mode("overwrite").parquet(f"{path}/{key}={day.isoformat()}")


def plain_path(path: str) -> str:
    """A path without scheme, repeated leading slashes or a trailing slash, for comparing locations."""
    return re.sub(r"^/+", "/", re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:", "", path)).rstrip("/")


def record(spark: SparkSession, out: str, names: list[str], weeks: list[dt.date], state: str) -> None:
    """Append manifest rows: each output in ``names`` entered ``state`` for ``weeks``."""
    if not weeks or not names:
        return
    # Every record has a folder of its own, so writers at the same time do not disturb each other.
    rows = spark.sql(
        "SELECT output, explode(:weeks) AS week_start, :state AS state, :stamp AS stamp FROM (SELECT explode(:names) AS output)",
        args={"names": F.array(*map(F.lit, names)), "weeks": F.array(*map(F.lit, weeks)), "state": state, "stamp": F.lit(time.time_ns())},
    )
    rows.coalesce(1).write.parquet(f"{output_path(out, MANIFEST)}/entry={uuid.uuid4().hex}")


def finished_outputs(spark: SparkSession, out: str) -> dict[dt.date, set[str]]:
    """For each week, the outputs whose latest write finished, from the manifest."""
    frame = read_or_none(spark, output_path(out, MANIFEST), f"{MANIFEST_SCHEMA}, entry string")
    if frame is None:
        return {}
    latest = frame.groupBy("week_start", "output").agg(F.max_by("state", "stamp").alias("state"))
    done: dict[dt.date, set[str]] = {}
    for row in latest.where(F.col("state") == "finished").collect():
        done.setdefault(row.week_start, set()).add(row.output)
    return done
