"""Edge cases of cleansing, checks and the star schema on small made-up feeds."""

import datetime as dt
import os
import random

import pytest
from hypothesis import strategies as st

from larder.plans import feeds as fd
from larder.plans import quality, silver
from larder.plans.gold import GoldBuilder
from larder.sources.tables import read_bronze, text_schema

# All rows below are made up for the tests.
EMPTY = {f: [] for f in fd.FEEDS_BY_NAME}


def write_feeds(spark, folder, rows: dict):
    for name, feed in fd.FEEDS_BY_NAME.items():
        data = rows.get(name, [])
        spark.createDataFrame(data, text_schema(feed.columns)).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{feed.bronze_table}.parquet"))
    return folder


@pytest.fixture()
def feeds(spark, tmp_path):
    return lambda rows: write_feeds(spark, str(tmp_path / f"f{random.randrange(10**9)}"), rows)


def test_customer_keys(spark, feeds):
    d = feeds({"customer": [(None, "a"), ("  ", "b"), ("#N/A", "c"), ("CU-1", "d"), ("CUST-1X", "e"),
                            (" CUST-1 ", "Padded"), ("CUST-1", "Plain"), ("cust-1", "lower"),
                            ("CUST-2\n", "newline"), ("CUST-3", "  ")]})
    rows = {r.customer_id: r.full_name for r in silver.silver_customer(spark, d).collect()}
    assert rows == {"CUST-1": "Padded", "cust-1": "lower", "CUST-3": ""}
    bad = sorted(r.full_name for r in quality.dq_customer_bad_key(spark, d).collect())
    assert bad == ["a", "b", "c", "d", "e", "newline"]


def test_store_na_kept_and_inventory_preferences(spark, feeds):
    d = feeds({"store": [("#N/A", "Unassigned", "x", "NA"), ("STO-1", "A", "B", "NA")],
               "inventory_levels": [("INV-1", "P1", "STO-1", None), ("INV-1", "P1", "  ", "5"),
                                    (None, "P2", "STO-1", "1"), ("INV-2\n", "P1", "STO-1", "2"),
                                    ("INV-3", "P1", None, "12.5")]})
    stores = {r.store_id: r.region for r in silver.silver_store(spark, d).collect()}
    assert stores == {"#N/A": "NA", "STO-1": "NA"}
    inv = {r.inventory_id: (r.store_id, r.quantity_on_hand) for r in silver.silver_inventory_levels(spark, d).collect()}
    assert inv == {"INV-1": ("STO-1", None), "INV-3": (None, 13)}
    assert quality.dq_inventory_missing_key(spark, d).count() == 1
    formats = [r.product_id for r in quality.dq_inventory_key_format(spark, d).collect()]
    assert formats == ["P1"]


def test_product_prices_and_duplicate_lists(spark, feeds):
    d = feeds({"product": [("P1", "A", None, "19.99"), ("P1", None, None, "-5"), ("P2", "B", "c", "12x5"),
                           ("P3", "C", "c", "4.739"), ("P4", "D", "c", "$4.50"), ("P5", "E", "c", " 12 ")]})
    prices = {r.product_id: r.unit_price for r in silver.silver_product(spark, d).collect()}
    assert {k: (str(v) if v is not None else None) for k, v in prices.items()} == {
        "P1": "19.99", "P2": None, "P3": "4.74", "P4": None, "P5": "12.00"}
    bad = sorted(r.unit_price for r in quality.dq_product_bad_price(spark, d).collect())
    assert bad == ["$4.50", "-5", "12x5"]
    dups = quality.dq_product_duplicates(spark, d).collect()
    assert len(dups) == 1 and dups[0].raw_categories == "" and dups[0].raw_unit_prices == "-5 | 19.99"
    assert dups[0].raw_names == "A" and dups[0].record_count == 2


def test_line_totals_feed_and_recomputed(spark, feeds):
    d = feeds({"order_lines": [("OL-1", "TRN-1", "P1", "2", "10", "1", "19"),
                               ("OL-2", "TRN-1", "P1", "abc", "10", "0", "#VALUE!"),
                               ("OL-3", "TRN-1", "P1", "2.5", "4.739", "0", "11.85")]})
    feed = {r.order_line_id: r for r in silver.silver_order_lines(spark, d).collect()}
    rec = {r.order_line_id: r for r in silver.silver_order_lines_recomputed(spark, d).collect()}
    assert str(feed["OL-1"].line_total) == "19.00" and str(rec["OL-1"].line_total) == "20.00"
    assert feed["OL-2"].quantity is None and feed["OL-2"].line_total is None
    assert str(rec["OL-2"].line_total) == "0.00"
    assert feed["OL-3"].quantity == 3 and str(feed["OL-3"].unit_price) == "4.74"
    assert str(rec["OL-3"].line_total) == "14.22"


def test_targets_and_calendar(spark, feeds):
    d = feeds({"employee": [("EMP-0001", "A", "STO-1")],
               "sales_targets": [("TGT-1", "EMP-0001", "1999", "1", "5"), ("TGT-2", "EMP-0001", "2010", "1", "5"),
                                 ("TGT-3", "EMP-0001", "2035", "1", "5"), ("TGT-4", "EMP-0001", "2025", "13", "5"),
                                 ("TGT-5", "EMP-0001", "2025", "04", "18500k"),
                                 ("TGT-6", "EMP-0001", "2025", "4", "-100")]})
    tgt = {r.target_id: r for r in silver.silver_sales_targets(spark, d).collect()}
    assert sorted(tgt) == ["TGT-2", "TGT-3", "TGT-5", "TGT-6"]
    assert tgt["TGT-5"].target_amount is None and str(tgt["TGT-6"].target_amount) == "-100.00"
    fact = {r.target_id: r.date_key for r in GoldBuilder(spark, d).fact_sales_targets().collect()}
    assert fact == {"TGT-5": 20250401, "TGT-6": 20250401}


def test_transaction_dates_and_winner(spark, feeds):
    rows = [("TRN-1", "2026-04-05", "C", "S", "E", None, "Cash", "10"),
            ("TRN-1", "2026-04-07", "C", "S", "E", None, "Cash", None),
            ("TRN-2", "4/5/2026", "C", "S", "E", "  ", "Card", "1"),
            ("TRN-3", "05-apr-2026", "C", "S", "E", "PROMO-1", "Card", "1"),
            ("TRN-4", "2026-02-30", "C", "S", "E", None, "Card", "1"),
            ("TRN-5", "2026-04", "C", "S", "E", None, "Card", "1"),
            ("TRN-6", "20260405", "C", "S", "E", None, "Card", "1"),
            ("TRN-7", "2026-4-5 13:45:00", "C", "S", "E", None, "Card", "1")]
    d = feeds({"sales_transactions": rows})
    got = {r.transaction_id: r for r in silver.silver_sales_transactions(spark, d).collect()}
    assert sorted(got) == ["TRN-1", "TRN-2", "TRN-3", "TRN-7"]
    assert all(r.transaction_date == dt.date(2026, 4, 5) for r in got.values())
    assert str(got["TRN-1"].total_amount) == "10.00"
    assert got["TRN-2"].promotion_id is None


def test_fact_drops_headerless_lines_and_keeps_unknown_products(spark, feeds):
    d = feeds({"product": [("P1", "A", "c", "1")], "customer": [("CUST-1", "G")],
               "sales_transactions": [("TRN-1", "2024-01-01", "CUST-1", "STO-9", "EMP-9999", None, "Cash", "3"),
                                      ("TRN-2", "2017-12-31", "CUST-1", "STO-9", "EMP-9999", None, "Cash", "3")],
               "order_lines": [("OL-1", "TRN-1", "P1", "1", "1", "0", "1"), ("OL-2", "TRN-1", "P9", "1", "2", "0", "2"),
                               ("OL-3", "TRN-9", "P1", "1", "1", "0", "1"), ("OL-4", "TRN-2", "P1", "1", "1", "0", "1")]})
    fact = {r.order_line_id: r for r in GoldBuilder(spark, d).fact_sales().collect()}
    assert sorted(fact) == ["OL-1", "OL-2"]
    assert fact["OL-2"].product_key is None and fact["OL-1"].product_key == 1
    assert fact["OL-1"].store_key is None and fact["OL-1"].customer_key == 1
    assert [fact["OL-1"].sales_fact_key, fact["OL-2"].sales_fact_key] == [1, 2]


KEYS = st.sampled_from(["INV-1", " INV-1", "INV-1 ", "inv-1", "INV-2", "#N/A", "", None, "INV-3\t", "X"])
VALS = st.sampled_from(["1", "2.5", " 3 ", "", None, "n/a", "-4", "STO-1", "  "])


def test_basket_size_bands(spark):
    from decimal import Decimal

    from larder.plans.reports import build_basket_size_distribution

    # Made-up sales lines: baskets of 1, 2, 3, 4, 5, 6, 10 and 11 lines in one
    # store-month, one more single-line basket with a NULL amount, and a line
    # with no store (left out).
    rows = []
    for size in (1, 2, 3, 4, 5, 6, 10, 11):
        rows += [(f"T{size}", "S1", 2024, 3, Decimal("1.50"))] * size
    rows += [("TNULL", "S1", 2024, 3, None), ("TX", None, 2024, 3, Decimal("9.00"))]
    sales = spark.createDataFrame(rows, "transaction_id string, store_id string, year int, month int, "
                                        "line_total decimal(12,2)")
    got = {r.basket_lines: (r.baskets, r.revenue, r.basket_share)
           for r in build_basket_size_distribution(sales).collect()}
    assert got == {"1": (2, Decimal("1.50"), 2 / 9), "2": (1, Decimal("3.00"), 1 / 9),
                   "3": (1, Decimal("4.50"), 1 / 9), "4-5": (2, Decimal("13.50"), 2 / 9),
                   "6-10": (2, Decimal("24.00"), 2 / 9), "11+": (1, Decimal("16.50"), 1 / 9)}
