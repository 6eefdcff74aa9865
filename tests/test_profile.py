"""Column profiles and running totals on small made-up tables."""

import decimal
import itertools

from pyspark.sql import functions as F

from larder.operators.running import ranked_totals
from larder.plans.profile import column_profile


def test_profile(spark):
    rows = spark.createDataFrame([(" 1.5", None), ("b", None), ("a", None), ("a", None), ("b", None), ("  ", None), ("", None), (None, None)], "v string, w string")
    got = {r.column_name: tuple(r)[2:] for r in column_profile(rows, "t").collect()}
    assert got == {"v": (8, 1, 2, 1, 1, 5, 0, 4, "a", 2), "w": (8, 8, 0, 0, 0, 0, None, None, None, 0)}
    empty = {r.column_name: tuple(r)[2:] for r in column_profile(rows.limit(0), "t").collect()}
    assert empty == dict.fromkeys(("v", "w"), (0, 0, 0, 0, 0, 0, None, None, None, 0))


def test_ranked_totals_over_many_partitions(spark):
    values = [(i, decimal.Decimal(i * 7919 % 101) / 4) for i in range(1000)]
    df = spark.createDataFrame(values, "id long, amount decimal(10,2)")
    ordered = sorted(values, key=lambda v: (-v[1], v[0]))
    before = itertools.accumulate((v[1] for v in ordered), initial=decimal.Decimal(0))
    want = {v[0]: (rank, total) for rank, (v, total) in enumerate(zip(ordered, before), 1)}
    spread = ranked_totals(df, [F.col("amount").desc(), F.col("id").asc()], "amount")
    assert {r.id: (r.rank, r.before) for r in spread.collect()} == want
    assert ranked_totals(df.limit(0), [F.col("id").asc()], "amount").count() == 0
