"""Data-quality checks over the raw feeds and the cleansed inventory table.

Row reports return every raw column unchanged, once per matching raw row.
Duplicate reports group by the trimmed key and list the group's raw values.
The checks store and block nothing: they are for people to review, while the
silver filters do the rejecting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.cleansing import NA_TOKEN, full_match, is_blank, key_matches, trim_spaces
from larder.operators.grouping import duplicate_groups
from larder.plans import feeds as fd
from larder.plans.feeds import Feed
from larder.plans.silver import build_silver
from larder.plans.sqlref import over_layers
from larder.sources.tables import read_bronze

# Unsigned decimal with a literal dot, the form a list price must have.
UNSIGNED_DECIMAL = r"[0-9]+([.][0-9]+)?"


def missing_key_rows(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Rows whose key is NULL or only spaces."""
    return bronze.where(is_blank(feed.key))


def key_format_rows(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Rows whose trimmed, upper-cased key does not match the feed's pattern.

    A NULL key gives an unknown test and is not reported; a key of spaces is.
    """
    return bronze.where(~key_matches(feed.key, feed.key_pattern))


def bad_key_rows(bronze: DataFrame, feed: Feed, flag_na: bool = False) -> DataFrame:
    """Rows with a NULL, blank or malformed key (and '#N/A' when ``flag_na``)."""
    bad = is_blank(feed.key) | ~F.coalesce(key_matches(feed.key, feed.key_pattern), F.lit(False))
    if flag_na:
        bad = bad | (F.col(feed.key) == F.lit(NA_TOKEN))
    return bronze.where(bad)


def duplicate_keys(bronze: DataFrame, feed: Feed, key_name: str, listed, valid_only=False) -> DataFrame:
    """Trimmed keys on two or more rows, with the listed raw values."""
    rows = bronze.where(feed.key_valid() if valid_only else feed.key_present())
    rows = rows.withColumn("_dup_key", trim_spaces(feed.key))
    out = duplicate_groups(rows, "_dup_key", listed)
    return out.withColumnRenamed("_dup_key", key_name)


def feed_health(bronze: DataFrame, feed: Feed, distinct_name: str) -> DataFrame:
    """All rows and distinct trimmed keys (NULL skipped, '' and '#N/A' counted)."""
    return bronze.agg(F.count(F.lit(1)).alias("total_rows"),
                      F.count_distinct(trim_spaces(feed.key)).alias(distinct_name))


def _bronze(spark, source_dir, feed):
    return read_bronze(spark, source_dir, feed)


def dq_customer_bad_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer rows whose key is missing, blank or malformed."""
    return bad_key_rows(_bronze(spark, source_dir, fd.CUSTOMER), fd.CUSTOMER)


def dq_customer_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid customer ids on two or more rows, with their raw ids and names."""
    return duplicate_keys(_bronze(spark, source_dir, fd.CUSTOMER), fd.CUSTOMER, "customer_id",
                          [("customer_id", "raw_customer_ids"), ("full_name", "raw_full_names")],
                          valid_only=True)


def dq_employee_bad_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee rows whose key is missing, blank, '#N/A' or malformed."""
    return bad_key_rows(_bronze(spark, source_dir, fd.EMPLOYEE), fd.EMPLOYEE, flag_na=True)


def dq_employee_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee ids on two or more rows, with raw ids, names and stores."""
    return duplicate_keys(_bronze(spark, source_dir, fd.EMPLOYEE), fd.EMPLOYEE, "employee_id",
                          [("employee_id", "raw_employee_ids"), ("full_name", "raw_full_names"),
                           ("store_id", "raw_store_ids")])


def dq_inventory_missing_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock rows with a NULL or blank inventory id."""
    return missing_key_rows(_bronze(spark, source_dir, fd.INVENTORY), fd.INVENTORY)


def dq_inventory_key_format(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock rows whose inventory id is malformed."""
    return key_format_rows(_bronze(spark, source_dir, fd.INVENTORY), fd.INVENTORY)


def dq_inventory_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inventory ids on two or more rows, with their raw ids."""
    return duplicate_keys(_bronze(spark, source_dir, fd.INVENTORY), fd.INVENTORY, "inventory_id",
                          [("inventory_id", "raw_inventory_ids")])


def silver_unique_key_violations(silver: DataFrame, key: str) -> DataFrame:
    """Keys occurring more than once in a cleansed table (exact, case-sensitive)."""
    return (silver.groupBy(key).agg(F.count(F.lit(1)).alias("record_count"))
            .where(F.col("record_count") > 1))


def silver_null_keys(silver: DataFrame, key: str) -> DataFrame:
    """Cleansed rows with a NULL key."""
    return silver.where(F.col(key).isNull())


def dq_silver_inventory_unique_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inventory ids still repeated after cleansing; a correct build gives none."""
    return silver_unique_key_violations(build_silver(spark, source_dir, "inventory_levels"),
                                        "inventory_id")


def dq_silver_inventory_null_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed stock rows with a NULL id; a correct build gives none."""
    return silver_null_keys(build_silver(spark, source_dir, "inventory_levels"), "inventory_id")


def dq_order_lines_missing_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with a NULL or blank line id."""
    return missing_key_rows(_bronze(spark, source_dir, fd.ORDER_LINES), fd.ORDER_LINES)


def dq_order_lines_key_format(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines whose line id is malformed."""
    return key_format_rows(_bronze(spark, source_dir, fd.ORDER_LINES), fd.ORDER_LINES)


def dq_order_lines_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-line ids on two or more rows, with their raw ids."""
    return duplicate_keys(_bronze(spark, source_dir, fd.ORDER_LINES), fd.ORDER_LINES,
                          "order_line_id", [("order_line_id", "raw_order_line_ids")])


def dq_order_lines_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """All order-line rows and distinct trimmed line ids."""
    return feed_health(_bronze(spark, source_dir, fd.ORDER_LINES), fd.ORDER_LINES,
                       "distinct_order_line_ids")


def dq_product_missing_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product rows with a NULL or blank id."""
    return missing_key_rows(_bronze(spark, source_dir, fd.PRODUCT), fd.PRODUCT)


def dq_product_key_format(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product rows whose id is malformed."""
    return key_format_rows(_bronze(spark, source_dir, fd.PRODUCT), fd.PRODUCT)


def dq_product_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product ids on two or more rows, with raw ids, names, categories and prices."""
    return duplicate_keys(_bronze(spark, source_dir, fd.PRODUCT), fd.PRODUCT, "product_id",
                          [("id", "raw_product_ids"), ("name", "raw_names"),
                           ("category", "raw_categories"), ("unit_price", "raw_unit_prices")])


def bad_price_rows(bronze: DataFrame) -> DataFrame:
    """Product rows whose price is missing or not an unsigned decimal (negatives included)."""
    ok = F.coalesce(full_match(trim_spaces("unit_price"), UNSIGNED_DECIMAL), F.lit(False))
    return bronze.where(is_blank("unit_price") | ~ok)


def dq_product_bad_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product rows whose price is missing or not an unsigned decimal (negatives included)."""
    return bad_price_rows(_bronze(spark, source_dir, fd.PRODUCT))


def dq_product_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """All product rows and distinct trimmed product ids."""
    return feed_health(_bronze(spark, source_dir, fd.PRODUCT), fd.PRODUCT, "distinct_product_ids")


def dq_targets_missing_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target rows with a NULL or blank target id."""
    return missing_key_rows(_bronze(spark, source_dir, fd.TARGETS), fd.TARGETS)


def dq_targets_key_format(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target rows whose target id is malformed."""
    return key_format_rows(_bronze(spark, source_dir, fd.TARGETS), fd.TARGETS)


def dq_targets_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """All target rows and distinct trimmed target ids."""
    return feed_health(_bronze(spark, source_dir, fd.TARGETS), fd.TARGETS, "distinct_target_ids")


def dq_transactions_missing_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales headers with a NULL or blank transaction id."""
    return missing_key_rows(_bronze(spark, source_dir, fd.TRANSACTIONS), fd.TRANSACTIONS)


def dq_transactions_key_format(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales headers whose transaction id is malformed."""
    return key_format_rows(_bronze(spark, source_dir, fd.TRANSACTIONS), fd.TRANSACTIONS)


def dq_transactions_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction ids on two or more rows, with their count only."""
    return transaction_duplicates(_bronze(spark, source_dir, fd.TRANSACTIONS))


def transaction_duplicates(bronze: DataFrame) -> DataFrame:
    """Transaction ids on two or more rows, with their count only."""
    keyed = bronze.where(fd.TRANSACTIONS.key_present()).select(
        trim_spaces("transaction_id").alias("transaction_id"))
    return (keyed.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("record_count"))
            .where(F.col("record_count") >= 2))


# The 24 checks in their run order: bronze checks, then the two silver checks.
CHECKS = {
    "dq_customer_bad_key": dq_customer_bad_key,
    "dq_customer_duplicates": dq_customer_duplicates,
    "dq_employee_bad_key": dq_employee_bad_key,
    "dq_employee_duplicates": dq_employee_duplicates,
    "dq_inventory_missing_key": dq_inventory_missing_key,
    "dq_inventory_key_format": dq_inventory_key_format,
    "dq_inventory_duplicates": dq_inventory_duplicates,
    "dq_silver_inventory_unique_key": dq_silver_inventory_unique_key,
    "dq_silver_inventory_null_key": dq_silver_inventory_null_key,
    "dq_order_lines_missing_key": dq_order_lines_missing_key,
    "dq_order_lines_key_format": dq_order_lines_key_format,
    "dq_order_lines_duplicates": dq_order_lines_duplicates,
    "dq_order_lines_health": dq_order_lines_health,
    "dq_product_missing_key": dq_product_missing_key,
    "dq_product_key_format": dq_product_key_format,
    "dq_product_duplicates": dq_product_duplicates,
    "dq_product_bad_price": dq_product_bad_price,
    "dq_product_health": dq_product_health,
    "dq_targets_missing_key": dq_targets_missing_key,
    "dq_targets_key_format": dq_targets_key_format,
    "dq_targets_health": dq_targets_health,
    "dq_transactions_missing_key": dq_transactions_missing_key,
    "dq_transactions_key_format": dq_transactions_key_format,
    "dq_transactions_duplicates": dq_transactions_duplicates,
}
SILVER_CHECKS = ("dq_silver_inventory_unique_key", "dq_silver_inventory_null_key")


# Reference statements (DuckDB) for the checks, used by the tests.
def _bad_rows_sql(table, key, pattern, extra=""):
    return (f"SELECT * FROM {table} WHERE {key} IS NULL OR trim({key}, ' ') = '' {extra}"
            f"OR NOT regexp_full_match(upper(trim({key}, ' ')), '{pattern}')")


def _missing_sql(table, key):
    return f"SELECT * FROM {table} WHERE {key} IS NULL OR trim({key}, ' ') = ''"


def _format_sql(table, key, pattern):
    return f"SELECT * FROM {table} WHERE NOT regexp_full_match(upper(trim({key}, ' ')), '{pattern}')"


def _dups_sql(table, key, out_key, listed, where=None):
    cond = where or f"{key} IS NOT NULL AND trim({key}, ' ') <> ''"
    lists = ", ".join(f"coalesce(string_agg({c}, ' | ' ORDER BY {c}), '') AS {n}" for c, n in listed)
    return (f"SELECT trim({key}, ' ') AS {out_key}, {lists}, count(*) AS record_count FROM {table} "
            f"WHERE {cond} GROUP BY trim({key}, ' ') HAVING count(*) >= 2")


def _health_sql(table, key, name):
    return f"SELECT count(*) AS total_rows, count(DISTINCT trim({key}, ' ')) AS {name} FROM {table}"


DQ_CUSTOMER_BAD_KEY_SQL = _bad_rows_sql("bronze_customer_master", "customer_id", "[A-Z]{3,4}-[0-9]+")
DQ_CUSTOMER_DUPLICATES_SQL = _dups_sql(
    "bronze_customer_master", "customer_id", "customer_id",
    [("customer_id", "raw_customer_ids"), ("full_name", "raw_full_names")],
    where=("customer_id IS NOT NULL AND trim(customer_id, ' ') <> '' AND customer_id <> '#N/A' "
           "AND regexp_full_match(upper(trim(customer_id, ' ')), '[A-Z]{3,4}-[0-9]+')"))
DQ_EMPLOYEE_BAD_KEY_SQL = _bad_rows_sql("bronze_employee_master", "employee_id", "EMP-[0-9]{4}",
                                        extra="OR employee_id = '#N/A' ")
DQ_EMPLOYEE_DUPLICATES_SQL = _dups_sql(
    "bronze_employee_master", "employee_id", "employee_id",
    [("employee_id", "raw_employee_ids"), ("full_name", "raw_full_names"), ("store_id", "raw_store_ids")])
DQ_INVENTORY_MISSING_KEY_SQL = _missing_sql("bronze_inventory_levels", "inventory_id")
DQ_INVENTORY_KEY_FORMAT_SQL = _format_sql("bronze_inventory_levels", "inventory_id", "INV-[0-9]+")
DQ_INVENTORY_DUPLICATES_SQL = _dups_sql("bronze_inventory_levels", "inventory_id", "inventory_id",
                                        [("inventory_id", "raw_inventory_ids")])
DQ_SILVER_INVENTORY_UNIQUE_KEY_SQL = over_layers(
    "SELECT inventory_id, count(*) AS record_count FROM silver_inventory_levels "
    "GROUP BY inventory_id HAVING count(*) > 1")
DQ_SILVER_INVENTORY_NULL_KEY_SQL = over_layers(
    "SELECT * FROM silver_inventory_levels WHERE inventory_id IS NULL")
DQ_ORDER_LINES_MISSING_KEY_SQL = _missing_sql("bronze_order_lines", "order_line_id")
DQ_ORDER_LINES_KEY_FORMAT_SQL = _format_sql("bronze_order_lines", "order_line_id", "OL-[0-9]+")
DQ_ORDER_LINES_DUPLICATES_SQL = _dups_sql("bronze_order_lines", "order_line_id", "order_line_id",
                                          [("order_line_id", "raw_order_line_ids")])
DQ_ORDER_LINES_HEALTH_SQL = _health_sql("bronze_order_lines", "order_line_id", "distinct_order_line_ids")
DQ_PRODUCT_MISSING_KEY_SQL = _missing_sql("bronze_product_master", "id")
DQ_PRODUCT_KEY_FORMAT_SQL = _format_sql("bronze_product_master", "id", "[A-Z][0-9]+")
DQ_PRODUCT_DUPLICATES_SQL = _dups_sql(
    "bronze_product_master", "id", "product_id",
    [("id", "raw_product_ids"), ("name", "raw_names"), ("category", "raw_categories"),
     ("unit_price", "raw_unit_prices")])
DQ_PRODUCT_BAD_PRICE_SQL = ("SELECT * FROM bronze_product_master WHERE unit_price IS NULL "
                            "OR trim(unit_price, ' ') = '' "
                            "OR NOT regexp_full_match(trim(unit_price, ' '), '[0-9]+([.][0-9]+)?')")
DQ_PRODUCT_HEALTH_SQL = _health_sql("bronze_product_master", "id", "distinct_product_ids")
DQ_TARGETS_MISSING_KEY_SQL = _missing_sql("bronze_sales_targets", "target_id")
DQ_TARGETS_KEY_FORMAT_SQL = _format_sql("bronze_sales_targets", "target_id", "TGT-[0-9]+")
DQ_TARGETS_HEALTH_SQL = _health_sql("bronze_sales_targets", "target_id", "distinct_target_ids")
DQ_TRANSACTIONS_MISSING_KEY_SQL = _missing_sql("bronze_sales_transactions", "transaction_id")
DQ_TRANSACTIONS_KEY_FORMAT_SQL = _format_sql("bronze_sales_transactions", "transaction_id", "TRN-[0-9]+")
DQ_TRANSACTIONS_DUPLICATES_SQL = (
    "SELECT trim(transaction_id, ' ') AS transaction_id, count(*) AS record_count "
    "FROM bronze_sales_transactions WHERE transaction_id IS NOT NULL AND trim(transaction_id, ' ') <> '' "
    "GROUP BY trim(transaction_id, ' ') HAVING count(*) >= 2")
