"""Property checks: calendar Column functions agree with the run-date helpers on any date."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from playledger.functions import calendar as cal
from playledger.operators.compare import restatement_diff


@settings(max_examples=5, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2200, 12, 31)), min_size=50, max_size=200))
def test_week_keys_for_any_dates(spark, days):
    frame = spark.createDataFrame([(d,) for d in days], "d date").select(
        "d", cal.week_start_key("d").alias("s"), cal.week_end_key("d").alias("e"), cal.weekday_position("d").alias("i")
    )
    for r in frame.collect():
        w = cal.RunWeek.of(r.d)
        assert (r.s, r.e, r.i) == (w.start_key, w.end_key, r.d.weekday())


@settings(max_examples=5, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 4), st.one_of(st.none(), st.integers(1, 3))), max_size=40),
    st.lists(st.tuples(st.integers(1, 4), st.one_of(st.none(), st.integers(1, 3))), max_size=40),
)
def test_restatement_diff_is_a_multiset_difference(spark, before, after):
    from collections import Counter

    schema = "a long, b long"
    diff = restatement_diff(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema)).collect()
    a, b = Counter(before), Counter(after)
    expected = {k: ("removed", a[k] - b[k]) for k in a if a[k] > b[k]}
    expected.update({k: ("added", b[k] - a[k]) for k in b if b[k] > a[k]})
    assert {(r.a, r.b): (r.change, r.copies) for r in diff} == expected
