"""Declarative description of the eight raw retail feeds.

One spec per feed drives loading, cleansing and checking, so the feeds
share one code path.  The key patterns are the business-key formats the
cleansing accepts (tested on the trimmed, upper-cased key).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.cleansing import NA_TOKEN, is_present, key_matches


@dataclass(frozen=True)
class Feed:
    name: str                 # feed name used in reports
    bronze_table: str         # all-text raw table
    silver_table: str         # typed, deduplicated table
    columns: tuple[str, ...]  # raw columns in feed order; the first is the key
    key_pattern: str | None   # None: only presence is checked
    landing_name: str         # name of the feed in landed file paths

    @property
    def key(self) -> str:
        return self.columns[0]

    def key_present(self) -> Column:
        return is_present(self.key)

    def key_valid(self) -> Column:
        """The silver key test; never NULL."""
        ok = is_present(self.key)
        if self.key_pattern is None:
            return ok
        return ok & (F.col(self.key) != F.lit(NA_TOKEN)) & F.coalesce(
            key_matches(self.key, self.key_pattern), F.lit(False))


CUSTOMER = Feed("customer", "bronze_customer_master", "customer",
                ("customer_id", "full_name"), r"[A-Z]{3,4}-[0-9]+", "customer_master")
EMPLOYEE = Feed("employee", "bronze_employee_master", "employee",
                ("employee_id", "full_name", "store_id"), r"EMP-[0-9]{4}", "employee_master")
STORE = Feed("store", "bronze_store_master", "store",
             ("id", "name", "city", "region"), None, "store_master")
PRODUCT = Feed("product", "bronze_product_master", "product",
               ("id", "name", "category", "unit_price"), r"[A-Z][0-9]+", "product_master")
INVENTORY = Feed("inventory_levels", "bronze_inventory_levels", "inventory_levels",
                 ("inventory_id", "product_id", "store_id", "quantity_on_hand"), r"INV-[0-9]+",
                 "inventory_levels")
TARGETS = Feed("sales_targets", "bronze_sales_targets", "sales_targets",
               ("target_id", "employee_id", "year", "month", "target_amount"), r"TGT-[0-9]+",
               "sales_targets")
TRANSACTIONS = Feed("sales_transactions", "bronze_sales_transactions", "sales_transactions",
                    ("transaction_id", "transaction_date", "customer_id", "store_id", "employee_id",
                     "promotion_id", "payment_method", "total_amount"), r"TRN-[0-9]+",
                    "sales_transactions")
ORDER_LINES = Feed("order_lines", "bronze_order_lines", "order_lines",
                   ("order_line_id", "transaction_id", "product_id", "quantity", "unit_price",
                    "discount", "line_total"), r"OL-[0-9]+", "order_lines")

# Report order of the feeds.
FEEDS: tuple[Feed, ...] = (CUSTOMER, EMPLOYEE, STORE, PRODUCT, INVENTORY, TARGETS, TRANSACTIONS,
                           ORDER_LINES)
FEEDS_BY_NAME = {f.name: f for f in FEEDS}
