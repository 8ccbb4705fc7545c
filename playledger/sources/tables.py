"""Declared-schema readers for the input tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from playledger import config, schemas


class MissingColumnsError(ValueError):
    """An input table lacks columns the report cannot do without."""


def table_path(root: str, name: str) -> str:
    """Location of a table under an input root (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def check_required(name: str, found: T.StructType, required: tuple[str, ...]) -> None:
    """Raise when ``found`` lacks a required column or holds it with another type."""
    declared = {f.name: f.dataType for f in schemas.INPUTS[name].fields}
    have = {f.name: f.dataType for f in found.fields}
    missing = [c for c in required if c not in have]
    if missing:
        raise MissingColumnsError(f"{name}: missing required columns {missing}")
    wrong = [c for c in required if have[c] != declared[c] and not _compatible(have[c], declared[c])]
    if wrong:
        raise MissingColumnsError(
            f"{name}: columns {wrong} have types {[have[c].simpleString() for c in wrong]}, "
            f"expected {[declared[c].simpleString() for c in wrong]}"
        )


def _compatible(have: T.DataType, want: T.DataType) -> bool:
    """Whether the Parquet reader widens ``have`` to the declared ``want`` on its own."""
    ints = (T.IntegerType, T.ShortType, T.ByteType)
    if isinstance(want, T.LongType) and isinstance(have, ints):
        return True
    if isinstance(want, T.DoubleType) and isinstance(have, (T.FloatType, *ints)):
        return True
    return False


def read_table(spark: SparkSession, root: str, name: str, check: bool = True) -> DataFrame:
    """Read one input table with its declared schema.

    Rows are read with the declared schema, so downstream plans never depend
    on what a particular file inferred; optional columns missing from the
    files read as null.  The required columns are checked against one file's
    footer on every call, so a replaced file is checked again.
    """
    path = table_path(root, name)
    frame = spark.read.schema(schemas.INPUTS[name]).parquet(path)
    if check:
        try:
            found = spark.read.parquet(path).schema
        except AnalysisException as err:
            if "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
            return frame  # no file yet
        check_required(name, found, schemas.REQUIRED[name])
    return frame


class Inputs:
    """The five inputs of the weekly report.

    Each is a DataFrame or a function that gives one; the function is called when the input is first used, so
    a job opens only the tables it needs.
    """

    NAMES = ("listens", "rights", "titles", "payouts", "payout_tables")

    def __init__(self, **tables: DataFrame | Callable[[], DataFrame]):
        if set(tables) != set(self.NAMES):
            raise TypeError(f"inputs are {', '.join(self.NAMES)}; got {', '.join(sorted(tables))}")
        self._tables = tables

    def _table(self, name: str) -> DataFrame:
        if callable(self._tables[name]):
            self._tables[name] = self._tables[name]()
        return self._tables[name]

    @property
    def listens(self) -> DataFrame:
        return self._table("listens")

    @property
    def rights(self) -> DataFrame:
        return self._table("rights")

    @property
    def titles(self) -> DataFrame:
        return self._table("titles")

    @property
    def payouts(self) -> DataFrame:
        return self._table("payouts")

    @property
    def payout_tables(self) -> DataFrame:
        return self._table("payout_tables")

    def replace(self, **frames: DataFrame) -> Inputs:
        return Inputs(**{**self._tables, **frames})


def load_inputs(spark: SparkSession, root: str, check: bool = True) -> Inputs:
    """The five inputs under ``root`` with declared schemas."""
    names = {
        "listens": config.LISTEN_EVENTS,
        "rights": config.TRACK_RIGHTS,
        "titles": config.TRACK_INFORMATION,
        "payouts": config.RIGHTSHOLDER_PAYOUTS,
        "payout_tables": config.PAYOUT_TABLES,
    }
    return Inputs(**{field: partial(read_table, spark, root, name, check) for field, name in names.items()})
