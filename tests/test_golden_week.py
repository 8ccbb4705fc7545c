"""The five stages on a hand-worked week covering every reporting rule."""

from __future__ import annotations

import pytest

from playledger.plans import stages as st
from tests import golden as g
from tests.conftest import rows_of


@pytest.fixture(scope="module")
def stages(spark):
    return st.compute_stages(g.golden_inputs(spark), [g.WEEK])


def test_stage1_keeps_the_fourteen_marked_plays(stages):
    kept = stages.plays.collect()
    assert len(kept) == 14
    assert sorted(r.listen_id for r in kept) == [0, 3, 4, 5, 8, 9, 11, 12, 13, 14, 15, 16, 17, 18]
    assert {r.week_start for r in kept} == {g.WEEK}


def test_stage2_credits_every_owner_at_play_time(stages):
    got = rows_of(stages.by_holder.drop("week_start"))
    assert got == sorted(g.STAGE2, key=repr)


def test_stage3_titles_by_code_point_order_with_null_first(stages):
    got = rows_of(stages.titled.drop("week_start"))
    expected = sorted(
        [(t, n, h, g.TITLE_OF[t]) for t, n, h in g.STAGE2 if t in g.TITLE_OF], key=repr
    )
    assert got == expected


def test_stage4_never_sums_payout_rows(stages):
    assert rows_of(stages.totals.drop("week_start")) == sorted(g.STAGE4, key=repr)


def test_stage5_report(stages):
    assert rows_of(stages.report.drop("week_start")) == sorted(g.STAGE5, key=repr)


def test_report_columns(stages):
    assert stages.report.drop("week_start").columns == [
        "reporting_period_start_date",
        "reporting_period_end_date",
        "track_id",
        "track_title",
        "rightsholder_id",
        "total_plays",
        "unit_price",
    ]


def test_every_run_date_of_the_week_gives_the_same_report(spark):
    inputs = g.golden_inputs(spark)
    from playledger.functions.calendar import RunWeek

    reports = []
    for ds in ("2019-05-06", "2019-05-09", "2019-05-12"):
        week = RunWeek.of(ds).monday
        reports.append(rows_of(st.compute_stages(inputs, [week]).report))
    assert reports[0] == reports[1] == reports[2]
