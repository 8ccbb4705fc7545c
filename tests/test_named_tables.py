"""The report on named catalog tables, and runs that continue at a stage."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from playledger import config
from playledger.plans import runs
from playledger.sources.catalog import InputNames
from playledger.sources.store import finished_outputs, read_output
from playledger.sources.tables import MissingColumnsError
from tests import golden as g
from tests.conftest import rows_of


@pytest.fixture
def datasets(spark, tmp_path):
    """An input dataset with the hand-worked week, and an empty output dataset."""
    source, target = (f"{part}_{uuid.uuid4().hex}" for part in ("source", "target"))
    for name in (source, target):
        spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/{name}'")
    inputs = g.golden_inputs(spark)
    for day in {row[0] for row in g.LISTENS}:
        inputs.listens.where(F.col("shard_date") == F.lit(day)).drop("shard_date").write.saveAsTable(f"{source}.listen_{day:%Y%m%d}")
    inputs.payouts.drop("week_start").write.saveAsTable(f"{source}.payout_20190506")
    inputs.rights.write.saveAsTable(f"{source}.track_rightsholder_rollup")
    inputs.titles.write.saveAsTable(f"{source}.track_information_rollup")
    return source, target


def tables(spark, dataset: str) -> set[str]:
    return {t.name for t in spark.catalog.listTables(dataset)}


def test_report_reads_and_writes_tables_by_name(spark, datasets):
    source, target = datasets
    spark.range(3).write.saveAsTable(f"{target}.weekly_reporting_20190429")
    for _ in range(2):  # a rerun replaces the week's tables
        got = runs.named_table_report(spark, source, target, g.RUN_DATE)
        assert rows_of(got) == sorted(g.STAGE5, key=repr)
    assert tables(spark, target) == {f"{name}_20190506" for name in config.STAGE_OUTPUTS} | {"weekly_reporting_20190429"}
    assert spark.table(f"{target}.weekly_reporting_20190429").count() == 3
    stored = spark.table(f"{target}.weekly_rightsholder_payout_20190506")
    assert stored.columns == ["rightsholder_id", "total_plays", "weekly_payout", "per_track_payout"]
    assert rows_of(stored) == sorted(g.STAGE4, key=repr)


def test_no_payout_table_writes_nothing_and_an_empty_one_clears_the_report(spark, datasets):
    source, target = datasets
    assert runs.named_table_report(spark, source, target, "2019-05-13").count() == 0
    assert tables(spark, target) == set()
    runs.named_table_report(spark, source, target, g.RUN_DATE)
    spark.table(f"{source}.payout_20190506").where(F.lit(False)).write.saveAsTable(f"{source}.paid_20190506")
    got = runs.named_table_report(spark, source, target, g.RUN_DATE, InputNames(payouts="paid_"))
    assert got.count() == 0 and spark.table(f"{target}.weekly_reporting_20190506").count() == 0
    assert spark.table(f"{target}.weekly_plays_20190506").count() == 14


def test_a_week_without_any_play_table_has_an_empty_report(spark, datasets):
    source, target = datasets
    spark.table(f"{source}.payout_20190506").write.saveAsTable(f"{source}.payout_20190603")
    assert runs.named_table_report(spark, source, target, "2019-06-05").count() == 0
    assert len(tables(spark, target)) == 5


def test_a_table_without_a_needed_column_is_named(spark, datasets):
    source, target = datasets
    spark.table(f"{source}.payout_20190506").drop("amount").write.saveAsTable(f"{source}.short_20190506")
    with pytest.raises(MissingColumnsError, match="amount"):
        runs.named_table_report(spark, source, target, g.RUN_DATE, InputNames(payouts="short_"))


def test_run_continues_at_the_failed_stage(spark, tmp_path):
    """Stage 3 fails; the stored stages before it are used again, although their inputs are gone by then."""
    out, inputs = str(tmp_path / "out"), g.golden_inputs(spark)
    broken = inputs.replace(titles=inputs.titles.withColumn("track_title", F.raise_error(F.lit("made up failure")).cast("string")))
    with pytest.raises(Exception, match="made up failure"):
        runs.run_weeks(spark, broken, out, [g.WEEK])
    assert finished_outputs(spark, out)[g.WEEK] == set(config.STAGE_OUTPUTS[:2])
    changed = inputs.replace(rights=inputs.rights.where(F.lit(False)), listens=inputs.listens.where(F.lit(False)))
    for stage in (4, 5):
        with pytest.raises(runs.StageNotStoredError, match=config.STAGE_OUTPUTS[2]):
            runs.resume_report_stage(spark, changed, g.RUN_DATE, stage, out)
    assert rows_of(runs.resume_report_stage(spark, changed, g.RUN_DATE, 3, out)) == sorted(g.STAGE5, key=repr)
    assert read_output(spark, out, config.WEEKLY_PLAYS, [g.WEEK]).count() == 14
    assert runs.unfinished_weeks(spark, out, [g.WEEK]) == []


def test_a_stage_stored_without_rows_counts_as_stored(spark, tmp_path):
    out, inputs = str(tmp_path / "out"), g.golden_inputs(spark)
    with pytest.raises(runs.StageNotStoredError):
        runs.resume_report_stage(spark, inputs, g.RUN_DATE, 2, out)
    assert not (tmp_path / "out").exists()
    runs.run_weeks(spark, inputs.replace(listens=inputs.listens.where(F.lit(False))), out, [g.WEEK], upto=1)
    assert runs.resume_report_stage(spark, inputs, g.RUN_DATE, 2, out).count() == 0
    with pytest.raises(ValueError, match="stage"):
        runs.resume_report_stage(spark, inputs, g.RUN_DATE, 6, out)


def test_storing_an_early_stage_again_makes_the_later_ones_unfinished(spark, tmp_path):
    out, inputs = str(tmp_path / "out"), g.golden_inputs(spark)
    runs.run_weeks(spark, inputs, out, [g.WEEK])
    runs.run_weeks(spark, inputs, out, [g.WEEK], upto=2)
    assert runs.unfinished_weeks(spark, out, [g.WEEK]) == [g.WEEK]
    assert finished_outputs(spark, out)[g.WEEK] == set(config.STAGE_OUTPUTS[:2])
    assert dt.date(2019, 5, 13) not in finished_outputs(spark, out)
