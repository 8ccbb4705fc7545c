"""Every job with an expected-rows SQL statement returns exactly that statement's rows."""

from __future__ import annotations

import pytest

from playledger.plans import analysis_jobs, catalog_jobs, input_jobs, report_jobs
from tests.conftest import rows_of, sql_rows

MODULES = (report_jobs, input_jobs, catalog_jobs, analysis_jobs)


def _pairs():
    for module in MODULES:
        for attr in sorted(vars(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                yield pytest.param(module, name, id=name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module, name", list(_pairs()))
def test_job_matches_its_sql(spark, data_dir, duck_views, folder, module, name):
    root = f"{data_dir}/{folder}"
    job = getattr(module, name)
    got = job(spark, root)
    expected = sql_rows(duck_views(root), getattr(module, name.upper() + "_SQL"))
    assert rows_of(got) == expected


def test_every_job_has_sql_or_a_dedicated_test():
    without = {
        name
        for module in MODULES
        for name, fn in vars(module).items()
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_")
        and not hasattr(module, name.upper() + "_SQL")
    }
    assert without == {"approx_listeners_per_track_week", "approx_listeners_per_holder_week", "backfill_restart"}


@pytest.mark.parametrize(
    "name",
    [
        "weekly_plays",
        "weekly_plays_rightsholder",
        "weekly_plays_title_rightsholder",
        "weekly_rightsholder_payout",
        "weekly_reporting",
    ],
)
def test_lazy_stage_matches_its_sql(spark, data_dir, duck_views, name):
    root = f"{data_dir}/sf0.01"
    got = getattr(report_jobs, name)(spark, root, store=False)
    assert rows_of(got) == sql_rows(duck_views(root), getattr(report_jobs, name.upper() + "_SQL"))
