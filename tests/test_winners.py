"""Choosing the winner of each key: packed raw rows, appended batches and counted losers.

All rows are made up for the tests.
"""

import glob

from larder.operators.dedup import packed, raw_order, unpacked
from larder.plans import feeds as fd
from larder.plans.silver import ORDER_LINES
from pyspark.sql import functions as F

LINES = ", ".join(f"{c} string" for c in fd.ORDER_LINES.columns)


def test_packed_text_sorts_like_its_columns_and_gives_them_back(spark):
    values = [None, "", " a", "a", "a ", "a~", "a\0", "a\0b", "a\0~", "b", "0", "1", "\0", "\u00e9", "\U0001f600"]
    rows = spark.createDataFrame([(a, b) for a in values for b in values], "a string, b string")
    text = rows.select("a", "b", packed(F.col("a"), F.col("b")).alias("text"))
    assert text.orderBy("text").select("a", "b").collect() == rows.orderBy(*raw_order(["a", "b"])).collect()
    back = text.select("a", "b", *[c.alias(n) for c, n in zip(unpacked(F.col("text"), 2), "xy")])
    assert back.where("NOT (a <=> x AND b <=> y)").count() == 0


def test_winners_move_as_one_text(spark):
    lines = spark.createDataFrame([(k, "TRN-1", "P1", "1", "2.00", None, "2.00") for k in ("OL-1", " OL-1", "OL-1 ", "  OL-1 ", "OL-2 ")], LINES)
    won = ORDER_LINES.winners(ORDER_LINES.valid_rows(lines))
    assert sorted(r.order_line_id for r in won.collect()) == ["  OL-1 ", "OL-2 "]
    moved = [line for line in won._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Window [" in line or "WindowGroupLimit" in line]
    assert moved and not any("line_total" in line for line in moved)
