"""Crediting plays again from tables that are stored by track."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import uuid

import pytest
from pyspark.sql import functions as F

from playledger import schemas
from playledger.plans import stages as st
from playledger.plans import track_store
from tests import golden as g
from tests.conftest import rows_of


@pytest.fixture
def dataset(spark, tmp_path) -> str:
    name = f"store_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/{name}'")
    track_store.fill_track_store(g.golden_inputs(spark), name, buckets=4)
    return name


def test_only_delivered_tracks_change(spark, dataset):
    inputs = g.golden_inputs(spark)
    before = rows_of(track_store.credit_track_store(spark, dataset))
    assert before == rows_of(st.compute_stages(inputs, None).titled)
    for holder in (77, 88):  # the second delivery replaces the first
        delivered = [(1, holder, dt.date(2019, 5, 8), dt.date(9999, 12, 31)), (5, holder, dt.date(2019, 1, 1), dt.date(2019, 12, 31))]
        track_store.deliver_rights(spark, dataset, spark.createDataFrame(delivered, schemas.TRACK_RIGHTS), buckets=4)
    rights = inputs.rights.where(~F.col("track_id").isin(1, 5)).unionByName(spark.createDataFrame(delivered, schemas.TRACK_RIGHTS))
    after = rows_of(track_store.credit_track_store(spark, dataset))
    assert after == rows_of(st.compute_stages(inputs.replace(rights=rights), None).titled)
    assert [r for r in after if r[1] not in (1, 5)] == [r for r in before if r[1] not in (1, 5)]
    assert {r[3] for r in after if r[1] in (1, 5)} == {88}


def test_crediting_needs_no_shuffle(spark, dataset):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = io.StringIO()
        with contextlib.redirect_stdout(text):
            track_store.credit_track_store(spark, dataset).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in text.getvalue() and "Exchange" not in text.getvalue()
