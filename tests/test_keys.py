"""Surrogate keys over many partitions, and the order of the stock report."""

from larder.operators.keys import assign_surrogate_key
from larder.plans.views import report_stock_levels


def test_keys_follow_the_business_key_over_many_partitions(spark):
    adaptive = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(adaptive, "false")
    try:
        rows = spark.range(5000).selectExpr("concat('K', id * 7919 % 5000) AS k", "id").repartition(6)
        keyed = assign_surrogate_key(rows, "k", "key")
        assert keyed.rdd.getNumPartitions() > 4
        got = keyed.collect()
    finally:
        spark.conf.unset(adaptive)
    assert [r.k for r in sorted(got, key=lambda r: r.key)] == sorted(f"K{i}" for i in range(5000))
    assert {r.key for r in got} == set(range(1, 5001))


def test_stock_report_is_ordered(spark, sf_small):
    rows = [tuple(r) for r in report_stock_levels(spark, sf_small).collect()]
    last = chr(0x10FFFF)
    want = sorted(rows, key=lambda r: (r[2] is not None, -(r[2] or 0), last if r[0] is None else r[0], last if r[1] is None else r[1]))
    assert rows == want and len({r[2] for r in rows}) > 10
