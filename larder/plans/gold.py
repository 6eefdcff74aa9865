"""Gold layer: calendar, four dimensions and three facts (a star schema).

Dimensions carry surrogate keys numbered 1..N in business-id order; facts
swap business ids for those keys.  Keys are rebuilt on every run, so facts
are always rebuilt together with the dimensions they point to.

``publish_star`` writes the tables beside the published ones, checks their
constraints there, and only then switches all of them.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.joins import lookup
from larder.operators.keys import assign_surrogate_key
from larder.plans.silver import ORDER_LINES_RECOMPUTED, RULES
from larder.plans.sqlref import over_layers
from larder.session import run_timestamp, timestamp_literal
from larder.sources.tables import discard_tables, publish_tables, read_bronze, stage_table

# Database of the star schema.
GOLD = "gold"
GOLD_TABLES = ("dim_date", "dim_customer", "dim_product", "dim_store", "dim_employee", "fact_sales",
               "fact_sales_targets", "fact_inventory_snapshot")

# Constraints of the gold tables: columns that are unique and never NULL, and others never NULL.
PRIMARY_KEYS = {
    "dim_date": "date_key", "dim_customer": "customer_key", "dim_product": "product_key", "dim_store": "store_key",
    "dim_employee": "employee_key", "fact_sales": "sales_fact_key", "fact_sales_targets": "sales_target_fact_key",
    "fact_inventory_snapshot": "inventory_fact_key",
}
REQUIRED_COLUMNS = {"dim_date": "calendar_date", "dim_customer": "customer_id", "dim_product": "product_id",
                    "dim_store": "store_id", "dim_employee": "employee_id"}

# The calendar's default range.
CALENDAR_START = "2018-01-01"
CALENDAR_END = "2030-12-31"


def build_dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``; ``date_key`` is ``yyyyMMdd``.

    Day and month names have three letters; the weekend is ISO day 6 or 7.
    """
    days = (_dt.date.fromisoformat(end) - _dt.date.fromisoformat(start)).days + 1
    d = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    iso_dow = F.weekday(F.col("calendar_date")) + 1
    base = spark.range(days).select(d.alias("calendar_date"))
    return base.select(
        F.date_format("calendar_date", "yyyyMMdd").cast("int").alias("date_key"),
        "calendar_date",
        F.dayofmonth("calendar_date").alias("day"),
        F.dayname("calendar_date").alias("day_name"),
        iso_dow.alias("day_of_week"),
        iso_dow.isin(6, 7).alias("is_weekend"),
        F.month("calendar_date").alias("month"),
        F.monthname("calendar_date").alias("month_name"),
        F.left(F.monthname("calendar_date"), F.lit(3)).alias("month_short"),
        F.date_format("calendar_date", "yyyy-MM").alias("year_month"),
        F.quarter("calendar_date").alias("quarter"),
        F.year("calendar_date").alias("year"),
    )


def _dimension(silver: DataFrame, business_key: str, key: str, attrs: list[str], run_ts: str) -> DataFrame:
    """A dimension: surrogate key, business key, attributes, load time."""
    dim = assign_surrogate_key(silver.select(business_key, *attrs), business_key, key)
    return dim.select(key, business_key, *attrs, timestamp_literal(run_ts).alias("load_ts"))


def build_dim_customer(customer: DataFrame, run_ts: str) -> DataFrame:
    return _dimension(customer, "customer_id", "customer_key", ["full_name"], run_ts)


def build_dim_product(product: DataFrame, run_ts: str) -> DataFrame:
    return _dimension(product, "product_id", "product_key", ["product_name", "category", "unit_price"], run_ts)


def build_dim_store(store: DataFrame, run_ts: str) -> DataFrame:
    return _dimension(store, "store_id", "store_key", ["store_name", "city", "region"], run_ts)


def build_dim_employee(employee: DataFrame, run_ts: str) -> DataFrame:
    return _dimension(employee, "employee_id", "employee_key", ["full_name", "store_id"], run_ts)


def dated_lines(lines: DataFrame, headers: DataFrame, dim_date: DataFrame,
                calendar: Sequence[str] = ("date_key",)) -> DataFrame:
    """Order lines with their header, kept only when the header date is in the calendar.

    Adds the header's ids and the ``calendar`` columns of its day.  Lines and
    headers are both large: the join shuffles on ``transaction_id`` (adaptive
    execution splits a hot transaction).
    """
    h = dated_headers(headers, dim_date, calendar).select(
        F.col("transaction_id").alias("_h_txn"), "transaction_date", F.col("customer_id").alias("_h_customer"),
        F.col("store_id").alias("_h_store"), F.col("employee_id").alias("_h_employee"), *calendar)
    return lines.join(h, lines["transaction_id"] == h["_h_txn"], "inner").drop("_h_txn")


def dated_headers(headers: DataFrame, dim_date: DataFrame, calendar: Sequence[str] = ("date_key",)) -> DataFrame:
    """Sales headers with the ``calendar`` columns of their day; days beyond the calendar drop out.

    The calendar is a fixed few thousand rows and is always broadcast.
    """
    cal = F.broadcast(dim_date.select(F.col("calendar_date").alias("_cal_date"), *calendar))
    return headers.join(cal, headers["transaction_date"] == cal["_cal_date"], "inner").drop("_cal_date")


def build_sales_rows(lines: DataFrame, headers: DataFrame, dim_date: DataFrame, dim_customer: DataFrame,
                     dim_product: DataFrame, dim_store: DataFrame, dim_employee: DataFrame) -> DataFrame:
    """One row per dated order line, with business ids swapped for dimension keys and no key of its own yet.

    Customer, store and employee come from the header, the product from the
    line; an unknown id gives a NULL key.  Headers and lines find their keys
    before they meet, so the several times as many lines move seldom and without
    columns that only the other side needs.
    """
    h = dated_headers(headers, dim_date)
    h = lookup(h, dim_customer, "customer_id", "customer_id", ["customer_key"])
    h = lookup(h, dim_store, "store_id", "store_id", ["store_key"])
    h = lookup(h, dim_employee, "employee_id", "employee_id", ["employee_key"])
    h = h.select(F.col("transaction_id").alias("_h_txn"), "date_key", "customer_key", "store_key", "employee_key")
    sold = lookup(lines, dim_product, "product_id", "product_id", ["product_key"]).drop("product_id")
    f = sold.join(h, sold["transaction_id"] == h["_h_txn"], "inner")
    return f.select("date_key", "customer_key", "product_key", "store_key", "employee_key", "transaction_id", "order_line_id",
                    "quantity", "unit_price", "discount", F.col("line_total").cast("decimal(12,2)").alias("line_total"))


def dated_targets(targets: DataFrame, dim_date: DataFrame, calendar: Sequence[str] = ("date_key",)) -> DataFrame:
    """Targets with the ``calendar`` columns of their month's first day; other months drop out."""
    t = targets.withColumn("_month_start", F.make_date("target_year", "target_month", F.lit(1)))
    cal = F.broadcast(dim_date.select(F.col("calendar_date").alias("_cal_date"), *calendar))
    return t.join(cal, t["_month_start"] == cal["_cal_date"], "inner").drop("_month_start", "_cal_date")


def build_fact_sales_targets(targets: DataFrame, dim_date: DataFrame, dim_employee: DataFrame,
                             run_ts: str) -> DataFrame:
    """One row per target of a known employee, dated the first day of its month.

    Two targets for one employee-month stay two rows.
    """
    t = lookup(dated_targets(targets, dim_date), dim_employee, "employee_id", "employee_id", ["employee_key"], how="inner")
    keyed = assign_surrogate_key(t.select("employee_key", "date_key", "target_id", "target_amount"),
                                 "target_id", "sales_target_fact_key")
    return keyed.select("sales_target_fact_key", "employee_key", "date_key", "target_id",
                        "target_amount", timestamp_literal(run_ts).alias("load_ts"))


def build_fact_inventory_snapshot(inventory: DataFrame, dim_product: DataFrame, dim_store: DataFrame,
                                  run_ts: str) -> DataFrame:
    """The current stock of every position whose product and store are known."""
    i = lookup(inventory, dim_product, "product_id", "product_id", ["product_key"], how="inner")
    i = lookup(i, dim_store, "store_id", "store_id", ["store_key"], how="inner")
    keyed = assign_surrogate_key(i.select("product_key", "store_key", "inventory_id", "quantity_on_hand"),
                                 "inventory_id", "inventory_fact_key")
    return keyed.select("inventory_fact_key", "product_key", "store_key", "inventory_id",
                        "quantity_on_hand", timestamp_literal(run_ts).alias("snapshot_ts"))


class GoldBuilder:
    """Builds silver and gold tables of one run, each at most once.

    Raw feeds come from Parquet tables in ``source_dir``, or from ``bronze``
    (a function of a ``Feed``) when given; ``silver`` (a function of a feed
    name) supplies stored silver tables instead of recomputing them.
    """

    def __init__(self, spark: SparkSession, source_dir: str | None = None, run_ts: str | None = None,
                 bronze=None, silver=None):
        self.spark = spark
        self.run_ts = run_ts or run_timestamp(spark)
        self.bronze = bronze or (lambda feed: read_bronze(spark, source_dir, feed))
        self._silver = silver or (lambda name: RULES[name].build(self.bronze(RULES[name].feed), self.run_ts))
        self._cache: dict[str, DataFrame] = {}

    def use(self, name: str, df: DataFrame) -> DataFrame:
        """Use a stored table (for example a written dimension) under ``name``."""
        self._cache[name] = df
        return df

    def _once(self, name, make):
        if name not in self._cache:
            self._cache[name] = make()
        return self._cache[name]

    def silver(self, feed: str) -> DataFrame:
        return self._once(f"silver.{feed}", lambda: self._silver(feed))

    def silver_order_lines_recomputed(self) -> DataFrame:
        rule = ORDER_LINES_RECOMPUTED
        return self._once("silver.order_lines_recomputed",
                          lambda: rule.build(self.bronze(rule.feed), self.run_ts))

    def dim_date(self) -> DataFrame:
        return self._once("dim_date", lambda: build_dim_date(self.spark))

    def dim_customer(self) -> DataFrame:
        return self._once("dim_customer", lambda: build_dim_customer(self.silver("customer"), self.run_ts))

    def dim_product(self) -> DataFrame:
        return self._once("dim_product", lambda: build_dim_product(self.silver("product"), self.run_ts))

    def dim_store(self) -> DataFrame:
        return self._once("dim_store", lambda: build_dim_store(self.silver("store"), self.run_ts))

    def dim_employee(self) -> DataFrame:
        return self._once("dim_employee", lambda: build_dim_employee(self.silver("employee"), self.run_ts))

    def sales_rows(self) -> DataFrame:
        return build_sales_rows(self.silver("order_lines"), self.silver("sales_transactions"), self.dim_date(), self.dim_customer(),
                                self.dim_product(), self.dim_store(), self.dim_employee())

    def fact_sales(self) -> DataFrame:
        """The sales rows, numbered 1..N by their line's id."""
        return self._once("fact_sales", lambda: assign_surrogate_key(
            self.sales_rows(), "order_line_id", "sales_fact_key").withColumn("load_ts", timestamp_literal(self.run_ts)))

    def fact_sales_targets(self) -> DataFrame:
        return self._once("fact_sales_targets", lambda: build_fact_sales_targets(
            self.silver("sales_targets"), self.dim_date(), self.dim_employee(), self.run_ts))

    def fact_inventory_snapshot(self) -> DataFrame:
        return self._once("fact_inventory_snapshot", lambda: build_fact_inventory_snapshot(
            self.silver("inventory_levels"), self.dim_product(), self.dim_store(), self.run_ts))


class ConstraintError(ValueError):
    """New gold tables break a declared constraint, so they were not published."""


CONSTRAINT_SCHEMA = "table_name string, column_name string, constraint_type string, row_count bigint, violations bigint"


def constraint_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and violations of every constraint declared for the given gold tables.

    A violating row has a NULL there or, for a primary key, a value that also
    stands on another row.  Values are counted with a partial aggregate first.
    """
    total = F.coalesce(F.sum("_n"), F.lit(0)).alias("row_count")

    def check(name: str, column: str, kind: str, violating) -> DataFrame:
        values = tables[name].groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        return values.agg(total, F.coalesce(F.sum(F.when(violating, F.col("_n"))), F.lit(0)).alias("violations")).select(
            F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), F.lit(kind).alias("constraint_type"),
            "row_count", "violations")

    missing = F.col("_v").isNull()
    checks = [check(n, c, "primary_key", missing | (F.col("_n") > 1)) for n, c in PRIMARY_KEYS.items() if n in tables]
    checks += [check(n, c, "not_null", missing) for n, c in REQUIRED_COLUMNS.items() if n in tables]
    return reduce(DataFrame.unionByName, checks)


def publish_star(star: GoldBuilder, names: Sequence[str] = GOLD_TABLES, database: str = GOLD) -> DataFrame:
    """Write the named gold tables, check them, and switch to them all at once.

    Dimensions are written first and read back, so facts hold the stored keys.
    With any violation the run fails and the published tables stay as they
    were.  Returns the constraint report, a row per constraint.
    """
    staged = {}

    def stage(name: str) -> None:
        staged[name] = stage_table(getattr(star, name)(), database, name)
        star.use(name, staged[name].read())

    # Small jobs of their own, which leave most of a cluster idle one after another.
    with ThreadPoolExecutor(max_workers=5) as pool:
        list(pool.map(stage, [n for n in names if n.startswith("dim_")]))
        list(pool.map(stage, [n for n in names if not n.startswith("dim_")]))
    report = constraint_report({n: t.read() for n, t in staged.items()}).collect()
    broken = [f"{r.violations} rows of {r.table_name} break {r.constraint_type} on {r.column_name}" for r in report if r.violations]
    if broken:
        discard_tables([*staged.values()])
        raise ConstraintError("; ".join(broken))
    publish_tables([staged[n] for n in names])
    return star.spark.createDataFrame(report, CONSTRAINT_SCHEMA)


# The dimensions that each fact refers to.
DIMENSIONS_OF = {
    "fact_sales": ("dim_date", "dim_customer", "dim_product", "dim_store", "dim_employee"),
    "fact_sales_targets": ("dim_date", "dim_employee"),
    "fact_inventory_snapshot": ("dim_product", "dim_store"),
}


def _rebuilt(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Publish a gold table, a fact together with its dimensions, and return it."""
    publish_star(GoldBuilder(spark, source_dir), (*DIMENSIONS_OF.get(name, ()), name))
    return spark.table(f"{GOLD}.{name}")


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension with surrogate keys in customer-id order."""
    return _rebuilt(spark, source_dir, "dim_customer")


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension with surrogate keys and list price."""
    return _rebuilt(spark, source_dir, "dim_product")


def dim_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store dimension with surrogate keys."""
    return _rebuilt(spark, source_dir, "dim_store")


def dim_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee dimension with surrogate keys; the home store stays a business id."""
    return _rebuilt(spark, source_dir, "dim_employee")


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-line sales fact with resolved dimension keys."""
    return _rebuilt(spark, source_dir, "fact_sales")


def fact_sales_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales-target fact, dated the first day of each month."""
    return _rebuilt(spark, source_dir, "fact_sales_targets")


def fact_inventory_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current stock snapshot for positions with a known product and store."""
    return _rebuilt(spark, source_dir, "fact_inventory_snapshot")


# Reference statements (DuckDB) for the gold tables, used by the tests.
DIM_DATE_SQL = over_layers("SELECT * FROM dim_date")
DIM_CUSTOMER_SQL = over_layers("SELECT * FROM dim_customer")
DIM_PRODUCT_SQL = over_layers("SELECT * FROM dim_product")
DIM_STORE_SQL = over_layers("SELECT * FROM dim_store")
DIM_EMPLOYEE_SQL = over_layers("SELECT * FROM dim_employee")
FACT_SALES_SQL = over_layers("SELECT * FROM fact_sales")
FACT_SALES_TARGETS_SQL = over_layers("SELECT * FROM fact_sales_targets")
FACT_INVENTORY_SNAPSHOT_SQL = over_layers("SELECT * FROM fact_inventory_snapshot")
