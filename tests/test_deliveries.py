"""Payout tables as delivered, and statements as sent out."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playledger import schemas
from playledger.plans import report_jobs
from playledger.sources.payout_folders import DELIVERED, ingest_payout_tables
from playledger.sources.payouts import payout_gate
from playledger.sources.statements import read_statements, write_statements
from playledger.sources.tables import load_inputs
from tests.conftest import rows_of

WEEK, NEXT, EMPTY = dt.date(2024, 12, 30), dt.date(2025, 1, 6), dt.date(2025, 1, 13)


def deliver(spark, root, week: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, DELIVERED).write.mode("overwrite").parquet(f"{root}/payout_{week}")


def test_delivered_payout_tables_become_inputs(spark, tmp_path):
    root, out = str(tmp_path / "delivered"), str(tmp_path / "stored")
    first = [(1, 2.5), (1, 2.5), (None, -1.0), (2, None), (3, 0.0)]
    deliver(spark, root, "20241230", first)
    deliver(spark, root, "20250106", [(9, 1.0)])
    deliver(spark, root, "20250113", [])
    deliver(spark, root, "20241399", [(5, 5.0)])  # no such date
    expected = sorted([(WEEK, *row) for row in first] + [(NEXT, 9, 1.0)], key=repr)
    for _ in range(2):
        assert rows_of(ingest_payout_tables(spark, root, out)) == expected
        inputs = load_inputs(spark, out)
        gate = payout_gate(spark, inputs.payouts, inputs.payout_tables, "2024-12-23", "2025-01-19").collect()
        assert sorted((r.week_start, r.ready, r.payout_rows) for r in gate) == [
            (dt.date(2024, 12, 23), False, 0), (WEEK, True, 5), (NEXT, True, 1), (EMPTY, True, 0),
        ]
    deliver(spark, root, "20250106", [])  # delivered again, now without rows
    assert rows_of(ingest_payout_tables(spark, root, out)) == [row for row in expected if row[0] == WEEK]
    assert load_inputs(spark, out).payout_tables.count() == 3


# Titles made up to break delimited files.
TITLES = [
    None, "", " ", "  outer  ", "a,b", 'say "hi"', '"', '""', '"quoted"', "back\\slash", "ends with \\", '\\"', "line\nbreak", "two\r\nlines", "\r", "tab\t",
    "#comment", "null", "caf\u00e9", "cafe\u0301", "\u66f2 \U0001f3b5", "'", ";|", "\n",
]


@pytest.fixture
def lines(spark):
    rows = [("20241230", "20250105", i, title, holder, i + 1, None if i == 3 else 0.1 + i / 3) for i, title in enumerate(TITLES) for holder in (1, 2 + i % 3)]
    schema = [f for f in schemas.OUTPUTS["weekly_reporting"].fields if f.name != "week_start"]
    return spark.createDataFrame(rows, type(schemas.TRACK_RIGHTS)(schema))


def test_statements_keep_every_title_and_price(spark, tmp_path, lines):
    out = str(tmp_path)
    write_statements(lines, out, WEEK)
    assert [tuple(r) for r in read_statements(spark, out, WEEK).orderBy("track_id", "rightsholder_id").collect()] == [
        tuple(r) for r in lines.orderBy("track_id", "rightsholder_id").collect()
    ]
    assert {r.rightsholder_id for r in read_statements(spark, out, WEEK, holder=2).collect()} == {2}
    for folder in (tmp_path / f"week_start={WEEK}").glob("holder=*"):
        holder = int(folder.name.split("=")[1])
        for file in folder.glob("*.csv"):
            assert file.read_text(encoding="utf-8").startswith("reporting_period_start_date,")
            assert {r.rightsholder_id for r in read_statements(spark, out, WEEK, holder).collect()} == {holder}


def test_a_rerun_replaces_only_its_own_week(spark, tmp_path, lines):
    out = str(tmp_path)
    write_statements(lines, out, WEEK)
    write_statements(lines, out, NEXT)
    write_statements(lines.where(F.col("rightsholder_id") != 1), out, WEEK)
    assert not (tmp_path / f"week_start={WEEK}" / "holder=1").exists()
    assert read_statements(spark, out, NEXT).count() == lines.count()
    write_statements(lines.where(F.lit(False)), out, WEEK)
    assert read_statements(spark, out, WEEK).count() == 0


def test_without_a_payout_table_statements_stay(spark, data_dir, tmp_path, lines):
    week = dt.date(2024, 12, 23)
    write_statements(lines, f"{tmp_path}/statements", week)
    got = report_jobs.export_holder_statements(spark, f"{data_dir}/sf0.001", "2024-12-25", str(tmp_path))
    assert got.count() == 0
    assert read_statements(spark, f"{tmp_path}/statements", week).count() == lines.count()
