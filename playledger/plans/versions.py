"""Published versions of a week's outputs: each run adds one beside the older ones.

A run stores its outputs in a folder of its own, where no reader looks.  Only when all five are stored is the
run published, by one small file that appears at once.  Readers go through these files, so they see all of a
run or nothing, whichever applications write at the same time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playledger import schemas
from playledger.plans.runs import run_weeks
from playledger.sources.store import output_path, read_or_none
from playledger.sources.tables import Inputs

PUBLISHED = "_published"


def publish_weeks(spark: SparkSession, inputs: Inputs, out: str, weeks: list[dt.date]) -> None:
    """Run ``weeks`` and publish all their outputs at one moment; a run that fails leaves nothing to be seen."""
    if not weeks:
        return
    run = uuid.uuid4().hex
    run_weeks(spark, inputs, _run_folder(out, run), weeks)
    published = spark.sql("SELECT explode(:weeks) AS week_start", args={"weeks": F.array(*map(F.lit, sorted(set(weeks))))})
    published.coalesce(1).write.parquet(f"{output_path(out, PUBLISHED)}/run={run}")


def _run_folder(out: str, run: str) -> str:
    return f"{out.rstrip('/')}/runs/{run}"


def versions(spark: SparkSession, out: str) -> DataFrame:
    """``week_start``, ``version``, ``latest`` and ``run`` of everything published.

    A week's versions are numbered from 1 in the order in which their files were written, by the clock of the
    storage; runs of the same moment are ordered by their ids.
    """
    schema = "week_start date, run string"
    published = read_or_none(spark, output_path(out, PUBLISHED), schema)
    if published is None:
        return spark.createDataFrame([], "week_start date, version int, latest boolean, run string")
    found = published.select("week_start", "run", F.col("_metadata.file_modification_time").alias("at"))
    order = Window.partitionBy("week_start").orderBy("at", "run")
    last = F.lead("run").over(order).isNull()
    return found.select("week_start", F.row_number().over(order).alias("version"), last.alias("latest"), "run")


def read_versions(spark: SparkSession, out: str, name: str, version: int | None = None, every: bool = False) -> DataFrame:
    """An output of all weeks with ``week_start``, ``version`` and ``latest`` first.

    Gives each week's latest version, or the one with number ``version``, or ``every`` one.  Only the folders
    of the runs concerned are read.
    """
    wanted = versions(spark, out)
    if not every:
        wanted = wanted.where(F.col("latest") if version is None else F.col("version") == version)
    rows = wanted.collect()  # a few short rows per week
    schema = schemas.OUTPUTS[name]
    columns = ["week_start", "version", "latest", *[c for c in schema.fieldNames() if c != "week_start"]]
    chosen = spark.createDataFrame(rows, "week_start date, version int, latest boolean, run string")
    if not rows:
        return spark.createDataFrame([], schema).join(chosen, "week_start").select(*columns)
    # Each run is a partitioned dataset of its own, which Spark does not read as one, so weeks come from the folder names.
    folders = sorted({output_path(_run_folder(out, r.run), name) for r in rows})
    files = spark.read.schema(T.StructType([f for f in schema.fields if f.name != "week_start"])).option("recursiveFileLookup", "true")
    path = F.col("_metadata.file_path")
    stored = files.parquet(*folders).withColumns(
        {"week_start": F.regexp_extract(path, "/week_start=([0-9-]+)/", 1).cast("date"), "run": F.regexp_extract(path, "/runs/([0-9a-f]+)/", 1)}
    )
    return stored.join(chosen, ["week_start", "run"]).select(*columns)
