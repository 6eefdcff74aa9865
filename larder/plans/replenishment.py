"""Plans that keep stores in stock: transfers between stores, and how good the forecast is."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.plans.analytics import weekday_profile
from larder.plans.gold import GoldBuilder
from larder.plans.sqlref import over_layers
from larder.plans.views import build_vw_inventory_flat, build_vw_sales_flat

POSITION = ["product_id", "store_id"]
DAYS = 28


def _positions(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("product_id").isNotNull() & F.col("store_id").isNotNull())


def _units(quantity) -> F.Column:
    return F.coalesce(F.sum(quantity), F.lit(0)).cast("bigint")


def build_stock_transfers(inventory: DataFrame, sales: DataFrame, days: int = DAYS) -> DataFrame:
    """Which stores send surplus stock of a product to stores short of it.

    A store needs what it sold in the last ``days`` days.  Per product, surplus
    units form one queue and missing units another, largest store first, and the
    n-th of one covers the n-th of the other.  Every place where a store's part of
    a queue begins starts a new stretch that has one sender and one receiver, so
    stretches are read off the merged places and no stores are paired.
    """
    latest = sales.agg(F.max("calendar_date")).scalar()
    none = F.lit(None).cast("bigint")
    stock = _positions(inventory).select(*POSITION, F.col("quantity_on_hand").alias("_stock"), none.alias("_sold"))
    sold = _positions(sales).select(*POSITION, none.alias("_stock"), F.when(
        F.col("calendar_date") > F.date_sub(latest, days), F.col("quantity")).alias("_sold"))
    spare = stock.unionByName(sold).groupBy(*POSITION).agg(
        (_units("_stock") - F.greatest(_units("_sold"), F.lit(0))).alias("_spare")).where("_spare <> 0")

    # Each store's part of its queue, by the units queued before it.
    queue = Window.partitionBy("product_id", "_sends").orderBy(F.abs("_spare").desc(), "store_id")
    queued = spare.withColumn("_sends", F.col("_spare") > 0).withColumn("_end", F.sum(F.abs("_spare")).over(queue))
    starts = queued.groupBy("product_id", (F.col("_end") - F.abs("_spare")).alias("_start")).agg(
        F.max(F.when(F.col("_sends"), F.col("store_id"))).alias("_from"), F.max(F.when(~F.col("_sends"), F.col("store_id"))).alias("_to"),
        F.coalesce(F.sum(F.when(F.col("_sends"), F.abs("_spare"))), F.lit(0)).alias("_surplus"),
        F.coalesce(F.sum(F.when(~F.col("_sends"), F.abs("_spare"))), F.lit(0)).alias("_shortage"))
    product = Window.partitionBy("product_id")
    along = product.orderBy("_start")
    covered = F.least(F.sum("_surplus").over(product), F.sum("_shortage").over(product))
    stretches = starts.select(
        "product_id", F.last("_from", ignorenulls=True).over(along).alias("from_store_id"),
        F.last("_to", ignorenulls=True).over(along).alias("to_store_id"), "_start",
        F.lead("_start").over(along).alias("_next"), covered.alias("_covered"))
    units = F.least("_next", "_covered") - F.col("_start")
    return stretches.select("product_id", "from_store_id", "to_store_id", units.cast("bigint").alias("units")).where("units > 0")


def build_forecast_backtest(sales: DataFrame, weeks: int = DAYS // 7) -> DataFrame:
    """The forecast for the last ``weeks`` weeks from the sales before them, against what was sold.

    ``naive_units`` repeats as many weeks before.
    """
    latest = sales.agg(F.max("calendar_date")).scalar()
    start = F.date_sub(latest, 7 * weeks)
    day, quantity = F.col("calendar_date"), F.col("quantity")
    sums = _positions(sales).groupBy(*POSITION).agg(
        _units(F.when(day > start, quantity)).alias("actual_units"),
        _units(F.when((day <= start) & (day > F.date_sub(latest, 14 * weeks)), quantity)).alias("naive_units"),
        *weekday_profile(F.when(day <= start, quantity), start))
    # Whole weeks have each weekday equally often.
    forecast = reduce(F.Column.__add__, [F.col(f"_d{d}") for d in range(1, 8)]) * weeks
    return sums.select(*POSITION, "actual_units", "naive_units", forecast.alias("forecast_units"))


def stock_transfer_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units of each product to send from stores with a surplus to stores with a shortage."""
    g = GoldBuilder(spark, source_dir)
    return build_stock_transfers(build_vw_inventory_flat(g, [*POSITION, "quantity_on_hand"]),
                                 build_vw_sales_flat(g, [*POSITION, "calendar_date", "quantity"]))


def demand_forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well the demand forecast would have predicted the last 28 days."""
    return build_forecast_backtest(build_vw_sales_flat(
        GoldBuilder(spark, source_dir), [*POSITION, "calendar_date", "quantity"]))


# Reference statement (DuckDB), used by the tests: pairs all stores and measures the overlap of their parts.
STOCK_TRANSFER_PLAN_SQL = over_layers(
    ", spare AS (SELECT product_id, store_id, sum(stock) - greatest(sum(sold), 0) AS spare FROM ("
    "SELECT product_id, store_id, coalesce(quantity_on_hand, 0) AS stock, 0 AS sold FROM vw_inventory_flat UNION ALL "
    "SELECT product_id, store_id, 0, CASE WHEN calendar_date > (SELECT max(calendar_date) FROM vw_sales_flat) - 28 "
    "THEN coalesce(quantity, 0) ELSE 0 END FROM vw_sales_flat) WHERE product_id IS NOT NULL AND store_id IS NOT NULL GROUP BY ALL), "
    "queue AS (SELECT *, spare > 0 AS sends, abs(spare) AS units, sum(abs(spare)) OVER (PARTITION BY product_id, spare > 0 "
    "ORDER BY abs(spare) DESC, store_id) AS till FROM spare WHERE spare <> 0) "
    "SELECT * FROM (SELECT a.product_id, a.store_id AS from_store_id, b.store_id AS to_store_id, "
    "CAST(least(a.till, b.till) - greatest(a.till - a.units, b.till - b.units) AS BIGINT) AS units "
    "FROM queue a JOIN queue b ON a.product_id = b.product_id AND a.sends AND NOT b.sends) WHERE units > 0")
