"""Statements for rights holders: each holder's report lines of a week as delimited text files of their own.

Files lie in ``week_start=<Monday>/holder=<id>`` under the folder of statements.  They are UTF-8 with a header
line.  A null title is an empty field and an empty title a pair of quotes; quotes inside a title are doubled,
and titles keep their white space and line breaks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playledger import schemas

FORMAT = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# An empty field is null however it is read, but by default a pair of quotes would be too.  The text that stands
# for null is therefore set to a code point that no text may hold.
READING = {**FORMAT, "multiLine": "true", "emptyValue": "", "nullValue": "\uffff"}
LINES = T.StructType([f for f in schemas.OUTPUTS["weekly_reporting"].fields if f.name in schemas.REPORT_COLUMNS])


def week_folder(out: str, week: dt.date) -> str:
    return f"{out.rstrip('/')}/week_start={week.isoformat()}"


def write_statements(lines: DataFrame, out: str, week: dt.date) -> None:
    """Replace the statements of one week by those in ``lines`` (report columns); other weeks keep theirs.

    Holders without lines lose their files of that week.  Lines are spread by holder, so most holders get one
    file, and Spark splits the lines of a very large holder over several tasks, hence several files.
    """
    rows = lines.select(F.col("rightsholder_id").alias("holder"), *schemas.REPORT_COLUMNS)
    rows.hint("rebalance", "holder").write.mode("overwrite").partitionBy("holder").options(**FORMAT).csv(week_folder(out, week))


def read_statements(spark: SparkSession, out: str, week: dt.date, holder: int | None = None) -> DataFrame:
    """The lines of a week's statements, or of one holder's."""
    files = spark.read.schema(T.StructType([*LINES.fields, T.StructField("holder", T.LongType())])).options(**READING)
    lines = files.csv(week_folder(out, week))
    return (lines if holder is None else lines.where(F.col("holder") == holder)).select(*schemas.REPORT_COLUMNS)
