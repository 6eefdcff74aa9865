"""Stock counts on lines made up for the test: spells without stock, and levels kept by a stream."""

import datetime

from larder.plans.silver import build_silver
from larder.plans.stock import empty_spells, stock_counts

SCHEMA = "feed string, file_name string, line_number bigint, arrived_at timestamp_ntz, line string"


def day(n):
    return datetime.datetime(2025, 3, n)


def lines(spark, *counts):
    return spark.createDataFrame([("inventory_levels", f"inventory_levels/{at}.csv", number, day(at), line) for at, number, line in counts], SCHEMA)


def test_spells(spark):
    counts = stock_counts(lines(
        spark, (1, 1, "header,b,c,d"), (5, 2, "INV-1,P3,STO-2,0"), (1, 2, "INV-1,P1,STO-1,4"), (2, 2, "INV-1,P1,,0"), (2, 3, "INV-1,P2,STO-1,-1"),
        (3, 2, "INV-1,P1,STO-1,unknown"), (4, 2, " INV-1 ,P1,STO-1,7"), (1, 3, "INV-2,P1,STO-1,3"), (1, 4, "bad,P1,STO-1,0"), (6, 2, "INV-1,P3,STO-2,0")))
    got = sorted(tuple(r) for r in empty_spells(counts).collect())
    assert got == [("INV-1", 1, "P1", None, day(2), day(4), 2), ("INV-1", 2, "P3", "STO-2", day(5), None, 2)]
