"""Flat reporting views: each fact with the attributes of its dimensions.

There are two ways to the same rows.  ``VIEWS`` are lasting SQL views over the
stored gold tables, for SQL clients.  The ``build_vw_*`` functions give reports
the rows straight from the cleansed feeds: they join each dimension once, on its
business id, and only the dimensions whose columns the report names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.joins import lookup
from larder.plans.gold import DIMENSIONS_OF, GOLD, GoldBuilder, dated_lines, dated_targets, publish_star
from larder.plans.sqlref import over_layers
from larder.session import timestamp_literal
from larder.sources.tables import replace_view

CALENDAR_COLUMNS = ("date_key", "calendar_date", "year", "quarter", "month", "month_name")

# How flat rows find each dimension: their id column, the cleansed feed and its id, and
# the feed's columns under their names in the view.
CUSTOMER = ("_h_customer", "customer", "customer_id", {"customer_id": "customer_id", "customer_name": "full_name"})
PRODUCT = ("product_id", "product", "product_id",
           {"product_id": "product_id", "product_name": "product_name", "category": "category"})
STORE = ("_h_store", "store", "store_id",
         {"store_id": "store_id", "store_name": "store_name", "city": "city", "region": "region"})
EMPLOYEE = ("_h_employee", "employee", "employee_id", {"employee_id": "employee_id", "employee_name": "full_name"})

LINE_COLUMNS = ("transaction_id", "order_line_id", "quantity", "unit_price", "discount", "line_total")
SALES_COLUMNS = (*CALENDAR_COLUMNS, *CUSTOMER[3], *PRODUCT[3], *STORE[3], *EMPLOYEE[3], *LINE_COLUMNS)
TARGET_COLUMNS = ("year", "month", "month_name", *EMPLOYEE[3], "target_id", "target_amount")
INVENTORY_COLUMNS = (*PRODUCT[3], *STORE[3], "inventory_id", "quantity_on_hand", "snapshot_ts")


def _with_members(rows: DataFrame, star: GoldBuilder, member: tuple, columns: Sequence[str], how: str) -> DataFrame:
    """Add the wanted columns of one dimension; an outer join nobody needs is left out."""
    id_column, feed, key, attributes = member
    take = {name: source for name, source in attributes.items() if name in columns}
    if not take and how == "left":
        return rows
    # The rows' own id goes, since an unknown member shows as NULL.
    rows = rows.withColumnRenamed(id_column, "_member")
    return lookup(rows, star.silver(feed), "_member", key, take, how).drop("_member")


def build_vw_sales_flat(star: GoldBuilder, columns: Sequence[str] = SALES_COLUMNS) -> DataFrame:
    """Sales lines with calendar, customer, product, store and employee attributes.

    Every row has a calendar day; an unresolved customer, product, store or
    employee shows as NULL.  With ``columns``, only those are there, and also any
    other columns of the calendar that are named.
    """
    calendar = [c for c in star.dim_date().columns if c in columns]
    f = dated_lines(star.silver("order_lines"), star.silver("sales_transactions"), star.dim_date(), calendar)
    f = f.withColumn("line_total", F.col("line_total").cast("decimal(12,2)"))
    for member in (CUSTOMER, PRODUCT, STORE, EMPLOYEE):
        f = _with_members(f, star, member, columns, "left")
    return f.select(*columns)


def build_vw_sales_targets_flat(star: GoldBuilder, columns: Sequence[str] = TARGET_COLUMNS) -> DataFrame:
    """Targets of known employees with their month."""
    t = dated_targets(star.silver("sales_targets"), star.dim_date(), ("year", "month", "month_name"))
    return _with_members(t, star, ("employee_id", *EMPLOYEE[1:]), columns, "inner").select(*columns)


def build_vw_inventory_flat(star: GoldBuilder, columns: Sequence[str] = INVENTORY_COLUMNS) -> DataFrame:
    """Stock positions whose product and store are known, with their attributes."""
    i = _with_members(star.silver("inventory_levels"), star, PRODUCT, columns, "inner")
    i = _with_members(i, star, ("store_id", *STORE[1:]), columns, "inner")
    return i.withColumn("snapshot_ts", timestamp_literal(star.run_ts)).select(*columns)


def build_report_stock_levels(star: GoldBuilder) -> DataFrame:
    """Stock on hand by product and store name, largest first (NULL quantities first)."""
    return build_vw_inventory_flat(star, ["product_name", "store_name", "quantity_on_hand"]).orderBy(
        F.col("quantity_on_hand").desc_nulls_first(), F.col("product_name").asc_nulls_last(),
        F.col("store_name").asc_nulls_last())


# The lasting views: the fact that each one shows, and its query over the gold database.
# Sales meet the dimensions that can be too large to broadcast first, while their rows are still narrow.
VIEWS = {
    "vw_sales_flat": ("fact_sales", """
SELECT f.date_key, d.calendar_date, d.year, d.quarter, d.month, d.month_name,
       c.customer_id, c.full_name AS customer_name, p.product_id, p.product_name, p.category,
       s.store_id, s.store_name, s.city, s.region, e.employee_id, e.full_name AS employee_name,
       f.transaction_id, f.order_line_id, f.quantity, f.unit_price, f.discount, f.line_total
FROM {gold}.fact_sales f
LEFT JOIN {gold}.dim_customer c ON c.customer_key = f.customer_key
LEFT JOIN {gold}.dim_product p ON p.product_key = f.product_key
LEFT JOIN {gold}.dim_employee e ON e.employee_key = f.employee_key
LEFT JOIN {gold}.dim_store s ON s.store_key = f.store_key
JOIN {gold}.dim_date d ON d.date_key = f.date_key"""),
    "vw_sales_targets_flat": ("fact_sales_targets", """
SELECT d.year, d.month, d.month_name, e.employee_id, e.full_name AS employee_name, f.target_id, f.target_amount
FROM {gold}.fact_sales_targets f
JOIN {gold}.dim_date d ON d.date_key = f.date_key
JOIN {gold}.dim_employee e ON e.employee_key = f.employee_key"""),
    "vw_inventory_flat": ("fact_inventory_snapshot", """
SELECT p.product_id, p.product_name, p.category, s.store_id, s.store_name, s.city, s.region,
       f.inventory_id, f.quantity_on_hand, f.snapshot_ts
FROM {gold}.fact_inventory_snapshot f
JOIN {gold}.dim_product p ON p.product_key = f.product_key
JOIN {gold}.dim_store s ON s.store_key = f.store_key"""),
}


def publish_view(spark: SparkSession, name: str, database: str = GOLD) -> DataFrame:
    """Publish one flat view over the stored gold tables; later sessions find it by name."""
    return replace_view(spark, database, name, VIEWS[name][1].format(gold=f"`{database}`"))


def _republished(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Rebuild the gold tables that a view reads, then the view."""
    fact = VIEWS[name][0]
    publish_star(GoldBuilder(spark, source_dir), (*DIMENSIONS_OF[fact], fact))
    return publish_view(spark, name)


def vw_sales_flat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flat sales view over the sales fact and all five dimensions."""
    return _republished(spark, source_dir, "vw_sales_flat")


def vw_sales_targets_flat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flat view of monthly targets with employee and calendar attributes."""
    return _republished(spark, source_dir, "vw_sales_targets_flat")


def vw_inventory_flat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flat view of the stock snapshot with product and store attributes."""
    return _republished(spark, source_dir, "vw_inventory_flat")


def report_stock_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock on hand by product and store name, largest quantity first."""
    return build_report_stock_levels(GoldBuilder(spark, source_dir))


# Reference statements (DuckDB) for the views, used by the tests.
VW_SALES_FLAT_SQL = over_layers("SELECT * FROM vw_sales_flat")
VW_SALES_TARGETS_FLAT_SQL = over_layers("SELECT * FROM vw_sales_targets_flat")
VW_INVENTORY_FLAT_SQL = over_layers("SELECT * FROM vw_inventory_flat")
REPORT_STOCK_LEVELS_SQL = over_layers(
    "SELECT p.product_name, s.store_name, f.quantity_on_hand FROM fact_inventory_snapshot f "
    "JOIN dim_product p ON p.product_key = f.product_key JOIN dim_store s ON s.store_key = f.store_key "
    "ORDER BY f.quantity_on_hand DESC NULLS FIRST, p.product_name ASC NULLS LAST, s.store_name ASC NULLS LAST")
