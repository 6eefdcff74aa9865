"""Transfers between stores and the forecast's backtest, by hand and on whole tables."""

import datetime as dt
from decimal import Decimal

import pytest

from larder.operators.ranks import values_at
from larder.plans import replenishment as r
from larder.plans.reports import build_rfm_scores

SALES = "product_id string, store_id string, calendar_date date, quantity long"
STOCK = "product_id string, store_id string, quantity_on_hand long"
LAST = dt.date(2025, 12, 31)


def _ago(days):
    return LAST - dt.timedelta(days=days)


def test_transfers_by_hand(spark):
    stock = [("A", "S1", 10), ("A", "S2", 10), ("A", "S3", None), ("A", "S4", 1), ("B", "S1", 5), ("B", "S2", 5), (None, "S1", 9), ("C", "S9", -2), ("C", "S1", 1)]
    sold = [("A", "S2", LAST, 2), ("A", "S3", _ago(27), 7), ("A", "S4", _ago(3), 5), ("A", "S1", _ago(28), 99), ("A", "S1", LAST, -3), ("B", "S2", LAST, 5)]
    plan = r.build_stock_transfers(spark.createDataFrame(stock, STOCK), spark.createDataFrame(sold, SALES))
    # A: S1 has 10 to spare and S2 8; S3 lacks 7 and S4 4.  C: a negative stock is a shortage.
    assert {tuple(t) for t in plan.collect()} == {("A", "S1", "S3", 7), ("A", "S1", "S4", 3), ("A", "S2", "S4", 1), ("C", "S1", "S9", 1)}
    assert r.build_stock_transfers(spark.createDataFrame([], STOCK), spark.createDataFrame([], SALES)).count() == 0


def test_backtest_sees_no_held_out_sales(spark):
    sold = [("A", "S1", _ago(28 + 7 * w), 8) for w in range(9)] + [("A", "S1", LAST, 1), ("B", "S1", LAST, 5), ("C", "S1", _ago(40), -9), (None, "S1", LAST, 3)]
    got = {t.product_id: tuple(t[2:]) for t in r.build_forecast_backtest(spark.createDataFrame(sold, SALES)).collect()}
    # Eight units on one weekday in each of the eight weeks before: four such days lie ahead.
    assert got == {"A": (1, 32, 32.0), "B": (5, 0, 0.0), "C": (0, -9, 0.0)}
    changed = [(p, s, d, q * 50 if d > _ago(28) else q) for p, s, d, q in sold]
    again = r.build_forecast_backtest(spark.createDataFrame(changed, SALES)).collect()
    assert {t.product_id: t.forecast_units for t in again} == {p: t[2] for p, t in got.items()}


@pytest.mark.parametrize("which", ["sf_tiny", "sf_small", "odd_dir"])
def test_forecast_beats_repeating_the_last_weeks(spark, request, which):
    rows = r.demand_forecast_backtest(spark, request.getfixturevalue(which)).collect()
    assert rows and min(t.forecast_units for t in rows) >= 0
    assert sum((t.forecast_units - t.actual_units) ** 2 for t in rows) <= sum((t.naive_units - t.actual_units) ** 2 for t in rows)


def test_order_statistics_over_many_partitions(spark):
    numbers = [i * 37 % 101 // 3 for i in range(1000)]
    df = spark.createDataFrame([(n,) for n in numbers] + [(None,)], "n int").repartition(7)
    places = [1, 2, 333, 334, 500, 999, 1000]
    assert values_at(df, "n", places) == [sorted(numbers)[p - 1] for p in places]


def test_equal_customers_score_alike(spark):
    # A third of all customers share the best values.
    values = [(f"C{i}", _ago(0 if i % 3 == 0 else i), 7 if i % 3 == 0 else i % 5, Decimal(100 if i % 3 == 0 else i)) for i in range(60)]
    got = build_rfm_scores(spark.createDataFrame(values, "customer_id string, last_purchase date, transaction_count long, revenue decimal(22,2)")).collect()
    for row in got:
        mine = values[int(row.customer_id[1:])]
        worse = [sum(v[k] < mine[k] for v in values) for k in (1, 2, 3)]
        assert tuple(row[4:]) == tuple(1 + 5 * w // 60 for w in worse)
        assert row.days_since_purchase == (LAST - mine[1]).days
