"""Stored runs: week replacement, the payout gate, backfills, restarts and refresh."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from playledger import config
from playledger.functions.calendar import weeks_touching
from playledger.plans import runs
from playledger.plans import stages as st
from playledger.sources import payouts as po
from playledger.sources.store import finished_outputs, read_output, stored_weeks, write_weeks
from playledger.sources.tables import load_inputs
from tests.conftest import rows_of

NO_TABLE_WEEK = dt.date(2024, 12, 23)
EMPTY_TABLE_WEEK = dt.date(2025, 1, 13)
WEEK = dt.date(2024, 12, 9)


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    return load_inputs(spark, f"{data_dir}/sf0.001")


def _report(spark, out, weeks=None):
    return rows_of(read_output(spark, out, config.WEEKLY_REPORTING, weeks))


def test_missing_payout_table_writes_nothing(spark, inputs, tmp_path):
    out = str(tmp_path / "out")
    got = runs.daily_report_run(spark, inputs, "2024-12-25", out)
    assert got.count() == 0
    assert not os.path.exists(out)


def test_empty_payout_table_clears_the_week(spark, inputs, tmp_path):
    out = str(tmp_path / "out")
    stale = st.compute_stages(inputs, [WEEK]).report.withColumn("week_start", F.lit(EMPTY_TABLE_WEEK))
    write_weeks(stale, out, config.WEEKLY_REPORTING, [EMPTY_TABLE_WEEK])
    assert read_output(spark, out, config.WEEKLY_REPORTING, [EMPTY_TABLE_WEEK]).count() > 0
    week = po.load_week_payouts(inputs.payouts, inputs.payout_tables, "2025-01-15")
    assert week.table_exists and week.rows.count() == 0
    got = runs.daily_report_run(spark, inputs, "2025-01-15", out)
    assert got.count() == 0
    assert read_output(spark, out, config.WEEKLY_REPORTING, [EMPTY_TABLE_WEEK]).count() == 0


def test_missing_and_empty_tables_are_told_apart(inputs):
    missing = po.load_week_payouts(inputs.payouts, inputs.payout_tables, "2024-12-23")
    assert not missing.table_exists and missing.rows.count() == 0


def test_daily_run_is_idempotent_and_leaves_other_weeks(spark, inputs, tmp_path):
    out = str(tmp_path / "out")
    other = dt.date(2024, 12, 2)
    runs.run_weeks(spark, inputs, out, [other])
    before_other = _report(spark, out, [other])
    first = rows_of(runs.daily_report_run(spark, inputs, "2024-12-11", out))
    second = rows_of(runs.daily_report_run(spark, inputs, "2024-12-13", out))
    assert first == second and first
    assert _report(spark, out, [other]) == before_other
    assert first == rows_of(st.compute_stages(inputs, [WEEK]).report.drop("week_start"))
    for name in config.STAGE_OUTPUTS:
        assert stored_weeks(spark, out, name) == {other, WEEK}


def test_backfill_equals_single_weeks(spark, inputs, tmp_path):
    out = str(tmp_path / "out")
    stored = rows_of(runs.report_backfill(spark, inputs, "2024-11-27", "2024-12-10", out))
    weeks = po.ready_weeks(inputs.payout_tables, weeks_touching("2024-11-27", "2024-12-10"))
    assert weeks == [dt.date(2024, 11, 25), dt.date(2024, 12, 2), dt.date(2024, 12, 9)]
    single = []
    for w in weeks:
        single += rows_of(st.compute_stages(inputs, [w]).report)
    assert stored == sorted(single, key=repr)


def test_restart_finishes_partial_weeks(spark, inputs, tmp_path):
    out = str(tmp_path / "out")
    weeks = po.ready_weeks(inputs.payout_tables, weeks_touching("2024-11-04", "2024-11-24"))
    runs.run_weeks(spark, inputs, out, weeks[:1])
    runs.run_weeks(spark, inputs, out, weeks[1:2], upto=3)
    assert runs.unfinished_weeks(spark, out, weeks) == weeks[1:]
    got = rows_of(runs.backfill_restart(spark, inputs, "2024-11-04", "2024-11-24", out))
    expected = rows_of(st.compute_stages(inputs, weeks).report)
    assert got == expected
    done = finished_outputs(spark, out)
    assert all(set(config.STAGE_OUTPUTS) <= done[w] for w in weeks)


def test_interrupted_rewrite_is_not_taken_as_finished(spark, inputs, tmp_path):
    out = str(tmp_path / "out")
    runs.run_weeks(spark, inputs, out, [WEEK])
    from playledger.sources.store import record

    record(spark, out, [config.WEEKLY_REPORTING], [WEEK], "started")
    assert runs.unfinished_weeks(spark, out, [WEEK]) == [WEEK]


def test_refresh_recomputes_only_changed_weeks(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    out = str(tmp_path / "out")
    changed = runs.refresh_changed_weeks(spark, root, out, since="2025-01-20 00:00:00")
    weeks = sorted(r.week_start for r in changed.collect())
    assert weeks and all(w >= dt.date(2025, 1, 13) for w in weeks)
    assert stored_weeks(spark, out, config.WEEKLY_PLAYS) <= set(weeks)
    again = runs.refresh_changed_weeks(spark, root, out)
    assert again.count() == 0


def test_payouts_spread_back_to_the_amount(spark, inputs):
    """With one non-null payout row, a holder's report lines add up to its amount."""
    report = st.compute_stages(inputs, None).report
    single = (
        inputs.payouts.groupBy("week_start", "rightsholder_id")
        .agg(F.count(F.lit(1)).alias("n"), F.first("amount", ignorenulls=True).alias("amount"))
        .where((F.col("n") == 1) & F.col("amount").isNotNull())
    )
    sums = report.groupBy("week_start", "rightsholder_id").agg(F.sum(F.col("total_plays") * F.col("unit_price")).alias("s"))
    checked = sums.join(single, ["week_start", "rightsholder_id"]).collect()
    assert checked
    for r in checked:
        assert r.s == pytest.approx(r.amount, rel=1e-9, abs=1e-9)


def test_payout_gate(spark, inputs):
    gate = {r.week_start: r for r in po.payout_gate(spark, inputs.payouts, inputs.payout_tables, "2024-12-20", "2025-01-14").collect()}
    assert sorted(gate) == [dt.date(2024, 12, 16), dt.date(2024, 12, 23), dt.date(2024, 12, 30), dt.date(2025, 1, 6), dt.date(2025, 1, 13)]
    assert not gate[NO_TABLE_WEEK].ready and gate[NO_TABLE_WEEK].payout_rows == 0
    assert gate[EMPTY_TABLE_WEEK].ready and gate[EMPTY_TABLE_WEEK].payout_rows == 0
    outside = po.payout_gate(spark, inputs.payouts, inputs.payout_tables, "2030-01-01", "2030-01-02").collect()
    assert [(r.ready, r.payout_rows) for r in outside] == [(False, 0)]


def test_changed_dimensions_restate_a_rerun_week(spark, inputs, tmp_path):
    """Dimensions are read as they stand: rerunning a week after a title or owner change restates it."""
    out = str(tmp_path / "out")
    before = rows_of(runs.daily_report_run(spark, inputs, "2024-12-11", out))
    changed = inputs.replace(
        titles=inputs.titles.where(F.pmod("track_id", F.lit(10)) != 3),
        rights=inputs.rights.where(F.pmod("track_id", F.lit(10)) != 7),
    )
    after = rows_of(runs.daily_report_run(spark, changed, "2024-12-11", out))
    assert after != before
    assert after == rows_of(st.compute_stages(changed, [WEEK]).report.drop("week_start"))
    from playledger.operators.compare import restatement_diff

    diff = restatement_diff(
        spark.createDataFrame(before, st.compute_stages(inputs, [WEEK]).report.drop("week_start").schema),
        spark.createDataFrame(after, st.compute_stages(inputs, [WEEK]).report.drop("week_start").schema),
    ).collect()
    removed = sum(r.copies for r in diff if r.change == "removed")
    added = sum(r.copies for r in diff if r.change == "added")
    assert len(before) - removed + added == len(after)
