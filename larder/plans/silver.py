"""Silver layer: cleanse and deduplicate each raw feed into a typed table.

Every feed goes through the same steps:

1. keep rows whose business key passes the feed's key test (and the feed's
   own pre-deduplication filter: sane year and month for targets, a real
   date for sales headers);
2. keep one winner per trimmed key (``operators.dedup``): the feed's
   preference tests first, then the raw columns as a total tie-break;
3. trim text, parse numbers and dates, and stamp the run's ``load_ts``.

The ``silver_*`` jobs each replace their table in the ``silver`` database and
return it.  Keys keep their case, so ``cust-1`` and ``CUST-1`` are two rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.cleansing import (blank_to_null, is_present, parse_date, parse_decimal,
                                        parse_whole, trim_spaces)
from larder.operators.dedup import comparable, keep_winner, newest_first, packed, prefer, raw_order, unpacked
from larder.plans import feeds as fd
from larder.plans.feeds import Feed
from larder.plans.sqlref import over_layers
from larder.session import run_timestamp, timestamp_literal
from larder.sources.tables import read_bronze, replace_table

KEY = "_key"


@dataclass(frozen=True)
class SilverRule:
    """How one feed becomes its silver table.

    ``derived`` names the parsed values (numbers, dates) that both the winner
    order and the output use; they are computed once per row.
    """
    feed: Feed
    output: Callable[[], list[Column]]
    preferences: Callable[[], list[Column]] = field(default=lambda: [])
    prefilter: Callable[[], Column] | None = None
    derived: Callable[[], dict[str, Column]] = field(default=lambda: {})

    def order(self) -> list[Column]:
        return [p.asc() for p in self.preferences()] + raw_order(self.feed.columns)

    def rank_struct(self) -> Column:
        """The winner order as one struct: the smallest struct is the winner."""
        prefs = [p.alias(f"_p{i}") for i, p in enumerate(self.preferences())]
        return F.struct(*prefs, *comparable(self.feed.columns))

    def with_derived(self, df: DataFrame) -> DataFrame:
        extra = self.derived()
        return df.select("*", *[c.alias(n) for n, c in extra.items()]) if extra else df

    def valid_rows(self, bronze: DataFrame) -> DataFrame:
        """Rows passing the key test and the pre-deduplication filter, keyed.

        They keep the splits of the scan, so Spark takes each key's best row
        within a task before it shuffles, and a hot key ships few rows.
        """
        keyed = bronze.withColumn(KEY, trim_spaces(self.feed.key))
        ok = self.feed.key_valid()
        if self.prefilter is not None:
            ok = ok & F.coalesce(self.prefilter(), F.lit(False))
        return keyed.where(ok)

    def ranked(self, keyed: DataFrame, *carried: str) -> tuple[DataFrame, list[str]]:
        """Keyed rows as their key, the ``carried`` columns, ranks and packed raw text, and the columns to order them by.

        The raw key is packed as the blanks around ``!``.
        """
        columns, key = self.feed.columns, self.feed.key
        ranks = [p.alias(f"_p{i}") for i, p in enumerate(self.preferences())]
        raw = packed(*[F.replace(key, KEY, F.lit("!")) if c == key else F.col(c) for c in columns])
        return (self.with_derived(keyed).select(KEY, *carried, *ranks, raw.alias("_raw")),
                [*[f"_p{i}" for i in range(len(ranks))], "_raw"])

    def winners(self, keyed: DataFrame, *carried: str) -> DataFrame:
        """The row that wins each key, with its parsed values and the ``carried`` columns.

        Rows are sorted and moved in their packed form; values are parsed again for the winners.
        """
        columns, key = self.feed.columns, self.feed.key
        ranked, order = self.ranked(keyed, *carried)
        won = keep_winner(ranked, KEY, [F.col(c) for c in order])
        values = [F.replace(v, F.lit("!"), KEY) if c == key else v for c, v in zip(columns, unpacked(F.col("_raw"), len(columns)))]
        return self.with_derived(won.select(KEY, *carried, *[v.alias(c) for c, v in zip(columns, values)]))

    def build(self, bronze: DataFrame, run_ts: str) -> DataFrame:
        return self.winners(self.valid_rows(bronze)).select(*self.output(), timestamp_literal(run_ts).alias("load_ts"))


def _t(c: str) -> Column:
    return trim_spaces(c)


def _d(name: str) -> Column:
    return F.col(name)


CUSTOMER = SilverRule(
    fd.CUSTOMER,
    output=lambda: [F.col(KEY).alias("customer_id"), _t("full_name").alias("full_name")])

EMPLOYEE = SilverRule(
    fd.EMPLOYEE,
    output=lambda: [F.col(KEY).alias("employee_id"), _t("full_name").alias("full_name"),
                    _t("store_id").alias("store_id")])

STORE = SilverRule(
    fd.STORE,
    output=lambda: [F.col(KEY).alias("store_id"), _t("name").alias("store_name"),
                    _t("city").alias("city"), _t("region").alias("region")])

PRODUCT = SilverRule(
    fd.PRODUCT,
    derived=lambda: {"_price": parse_decimal("unit_price", 10, 2)},
    preferences=lambda: [prefer(_d("_price").isNotNull(), is_present("name"), is_present("category"))],
    output=lambda: [F.col(KEY).alias("product_id"), _t("name").alias("product_name"),
                    _t("category").alias("category"), _d("_price").alias("unit_price")])

INVENTORY = SilverRule(
    fd.INVENTORY,
    derived=lambda: {"_qty": parse_whole("quantity_on_hand")},
    preferences=lambda: [prefer(is_present("store_id"), _d("_qty").isNotNull())],
    output=lambda: [F.col(KEY).alias("inventory_id"), _t("product_id").alias("product_id"),
                    blank_to_null("store_id").alias("store_id"), _d("_qty").alias("quantity_on_hand")])

TARGETS = SilverRule(
    fd.TARGETS,
    prefilter=lambda: (parse_whole("year", "int").between(2000, 2100)
                       & parse_whole("month", "int").between(1, 12)),
    derived=lambda: {"_amount": parse_decimal("target_amount", 12, 2)},
    preferences=lambda: [prefer(_d("_amount").isNotNull(), is_present("employee_id"))],
    output=lambda: [F.col(KEY).alias("target_id"), _t("employee_id").alias("employee_id"),
                    parse_whole("year", "int").alias("target_year"),
                    parse_whole("month", "int").alias("target_month"),
                    _d("_amount").alias("target_amount")])

TRANSACTIONS = SilverRule(
    fd.TRANSACTIONS,
    prefilter=lambda: parse_date("transaction_date").isNotNull(),
    derived=lambda: {"_total": parse_decimal("total_amount", 12, 2),
                     "_date": parse_date("transaction_date")},
    preferences=lambda: [prefer(_d("_total").isNotNull()), newest_first(_d("_date"))],
    output=lambda: [F.col(KEY).alias("transaction_id"), _d("_date").alias("transaction_date"),
                    _t("customer_id").alias("customer_id"), _t("store_id").alias("store_id"),
                    _t("employee_id").alias("employee_id"),
                    blank_to_null("promotion_id").alias("promotion_id"),
                    _t("payment_method").alias("payment_method"), _d("_total").alias("total_amount")])


def _order_line_columns(line_total: Column) -> list[Column]:
    return [F.col(KEY).alias("order_line_id"), _t("transaction_id").alias("transaction_id"),
            _t("product_id").alias("product_id"), _d("_qty").alias("quantity"),
            _d("_price").alias("unit_price"), parse_decimal("discount", 10, 2).alias("discount"),
            line_total.alias("line_total")]


def recomputed_line_total(quantity: Column, unit_price: Column) -> Column:
    """0.00 when quantity is NULL or 0 or price is NULL, else quantity × price.

    Discount is ignored and negative products pass; a product too large for
    ``decimal(10,2)`` becomes NULL.
    """
    product = (quantity.cast("decimal(20,0)") * unit_price).try_cast("decimal(10,2)")
    zero = F.lit(0).cast("decimal(10,2)")
    return F.when(quantity.isNull() | (quantity == 0) | unit_price.isNull(), zero).otherwise(product)


ORDER_LINES = SilverRule(
    fd.ORDER_LINES,
    derived=lambda: {"_qty": parse_whole("quantity"), "_price": parse_decimal("unit_price", 10, 2),
                     "_total": parse_decimal("line_total", 10, 2)},
    preferences=lambda: [prefer(_d("_qty").isNotNull(), _d("_price").isNotNull(), _d("_total").isNotNull())],
    output=lambda: _order_line_columns(_d("_total")))

ORDER_LINES_RECOMPUTED = SilverRule(
    fd.ORDER_LINES,
    derived=lambda: {"_qty": parse_whole("quantity"), "_price": parse_decimal("unit_price", 10, 2)},
    preferences=lambda: [prefer(_d("_qty").isNotNull(), _d("_price").isNotNull())],
    output=lambda: _order_line_columns(recomputed_line_total(_d("_qty"), _d("_price"))))

# The rule that builds each feed's silver table (order lines keep the feed total).
RULES: dict[str, SilverRule] = {
    "customer": CUSTOMER, "employee": EMPLOYEE, "store": STORE, "product": PRODUCT,
    "inventory_levels": INVENTORY, "sales_targets": TARGETS,
    "sales_transactions": TRANSACTIONS, "order_lines": ORDER_LINES,
}


# Database of the cleansed tables.
SILVER = "silver"

# Column that must never be NULL in each silver table.
SILVER_KEYS = {"customer": "customer_id", "employee": "employee_id", "store": "store_id",
               "product": "product_id", "inventory_levels": "inventory_id", "sales_targets": "target_id",
               "sales_transactions": "transaction_id", "order_lines": "order_line_id"}


def enforce_not_null(df: DataFrame, columns) -> DataFrame:
    """Fail the job that writes ``df`` if a required column holds a NULL."""
    def guard(c: str) -> Column:
        return F.when(F.col(c).isNull(), F.raise_error(F.lit(f"NULL in required column {c}"))) \
            .otherwise(F.col(c)).alias(c)
    return df.select(*[guard(c) if c in columns else F.col(c) for c in df.columns])


def build_silver(spark: SparkSession, source_dir: str, feed_name: str,
                 run_ts: str | None = None, rule: SilverRule | None = None) -> DataFrame:
    """The silver table of one feed, computed from its raw table in ``source_dir``."""
    rule = rule or RULES[feed_name]
    ts = run_ts or run_timestamp(spark)
    return rule.build(read_bronze(spark, source_dir, rule.feed), ts)


def store_silver(bronze: DataFrame, feed_name: str, run_ts: str, database: str = SILVER) -> DataFrame:
    """Cleanse one feed's raw rows and replace its silver table; returns the stored table."""
    rule = RULES[feed_name]
    rows = enforce_not_null(rule.build(bronze, run_ts), [SILVER_KEYS[feed_name]])
    return replace_table(rows, database, rule.feed.silver_table)


def _refreshed(spark: SparkSession, source_dir: str, feed_name: str) -> DataFrame:
    return store_silver(read_bronze(spark, source_dir, RULES[feed_name].feed), feed_name, run_timestamp(spark))


def silver_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """One typed row per valid customer id; the lowest raw key wins."""
    return _refreshed(spark, source_dir, "customer")


def silver_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """One typed row per valid employee id; the lowest raw row wins."""
    return _refreshed(spark, source_dir, "employee")


def silver_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per present store id; no format check, so '#N/A' is a store."""
    return _refreshed(spark, source_dir, "store")


def silver_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """One typed row per valid product id, preferring a usable price, name, category."""
    return _refreshed(spark, source_dir, "product")


def silver_inventory_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """One typed stock position per valid inventory id, preferring a known store."""
    return _refreshed(spark, source_dir, "inventory_levels")


def silver_sales_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """One typed target per valid id with a sane year and month."""
    return _refreshed(spark, source_dir, "sales_targets")


def silver_sales_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """One typed, dated header per valid id; a usable total, then the latest date wins."""
    return _refreshed(spark, source_dir, "sales_transactions")


def silver_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """One typed order line per valid id, keeping the feed's line total."""
    return _refreshed(spark, source_dir, "order_lines")


def silver_order_lines_recomputed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines whose total is recomputed as quantity × price."""
    return build_silver(spark, source_dir, "order_lines", rule=ORDER_LINES_RECOMPUTED)


# Reference statements (DuckDB) for the silver tables, used by the tests.

SILVER_CUSTOMER_SQL = over_layers("SELECT * FROM silver_customer")
SILVER_EMPLOYEE_SQL = over_layers("SELECT * FROM silver_employee")
SILVER_STORE_SQL = over_layers("SELECT * FROM silver_store")
SILVER_PRODUCT_SQL = over_layers("SELECT * FROM silver_product")
SILVER_INVENTORY_LEVELS_SQL = over_layers("SELECT * FROM silver_inventory_levels")
SILVER_SALES_TARGETS_SQL = over_layers("SELECT * FROM silver_sales_targets")
SILVER_SALES_TRANSACTIONS_SQL = over_layers("SELECT * FROM silver_sales_transactions")
SILVER_ORDER_LINES_SQL = over_layers("SELECT * FROM silver_order_lines")
SILVER_ORDER_LINES_RECOMPUTED_SQL = over_layers("SELECT * FROM silver_order_lines_recomputed")
