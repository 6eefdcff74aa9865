"""Versions of dimension members, by hand and against plain SQL."""

import datetime as dt

import pytest

from larder.plans import history
from larder.plans.feeds import FEEDS_BY_NAME
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf_tiny", "odd_dir"])
def test_equals_plain_sql(spark, request, which):
    source = request.getfixturevalue(which)
    assert_same(history.dimension_history(spark, source), duck(source), history.DIMENSION_HISTORY_SQL)


def _day(n):
    return dt.datetime(2025, 10, n)


def test_versions_do_not_depend_on_batching_or_repeats(spark):
    # Made-up landed lines for the test.
    landed = [(1, "STO-1,Main,Avel,NA"), (2, "STO-1,Main,,NA"), (3, '"STO-1","Main","","NA"'), (4, "STO-1,Main,Avel,NA"), (4, "STO-2,New,Bree,EMEA"),
              (5, "bad"), (6, "STO-2,New,Bree,EMEA"), (7, "STO-2,Newer,Bree,EMEA"), (7, " STO-2,Newest,Bree,EMEA")]
    rows = [("store_master", f"store_master/{day}.csv", i, _day(day), line) for i, (day, line) in enumerate(landed, 2)]
    lines = spark.createDataFrame(rows, "feed string, file_name string, line_number long, arrived_at timestamp, line string")
    opening = {"store": spark.createDataFrame([("STO-1", "Main", "Avel", "NA"), ("STO-3", None, None, None)], "id string, name string, city string, region string")}
    want = {("STO-1", 1, None, _day(2), "Avel"), ("STO-1", 2, _day(2), _day(4), None), ("STO-1", 3, _day(4), None, "Avel"),
            ("STO-2", 1, _day(4), _day(7), "Bree"), ("STO-2", 2, _day(7), None, "Bree"), ("STO-3", 1, None, None, None)}

    job = history.DimensionHistory(spark, "history_test")
    job.open(lambda feed: opening.get(feed.name, spark.createDataFrame([], ", ".join(f"{c} string" for c in FEEDS_BY_NAME[feed.name].columns))))
    for part in (lines.where("line_number % 2 = 1"), lines.where("line_number < 7"), lines, lines):
        result = job.apply(part)
    got = {(r.business_id, r.version, r.valid_from, r.valid_to, r.attributes[1]) for r in result.collect()}
    assert got == want
    assert spark.table("history_test.dimension_history").count() == len(want)
