"""Sales analytics: approximate summaries, market baskets and a demand forecast.

* Basket-value quantiles use Spark's percentile sketch, which merges partial
  states instead of shuffling values; distinct customers are counted exactly
  (small groups would break a sketch's error bound).
* Heavy-hitter products are counted exactly with a partially aggregated
  group-by; an exact count is the best estimate and costs the same here.
* Frequent product sets use Spark's parallel FP-growth, which builds
  conditional trees per item.  Pair affinity counts pairs only, so it lists the
  few pairs of each basket instead of mining sets of every size.
* The demand forecast projects each position's weekday profile of recent
  sales over the next 28 days and compares it with stock on hand.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.plans.gold import GoldBuilder
from larder.plans.sqlref import over_layers
from larder.plans.views import build_vw_inventory_flat, build_vw_sales_flat

# Percentile sketch accuracy: rank error at most 1/accuracy of the group size.
PERCENTILE_ACCURACY = 10_000


def build_distinct_customers(sales: DataFrame) -> DataFrame:
    """Distinct customers and rows per store and month.

    The count must stay within 5% for every group, and store-months with a
    handful of customers are common: a sketch's register collisions there
    (one customer in six is already 17%) break the bound.  The distinct count
    is therefore exact: Spark folds (group, customer) pairs with a partial
    aggregate and shuffles the pairs, so no group's customers gather in one
    place and the cost stays close to the sketch's.
    """
    return (sales.where(F.col("store_id").isNotNull())
            .groupBy("store_id", "year", "month")
            .agg(F.count_distinct("customer_id").cast("double").alias("customers_estimate"),
                 F.count(F.lit(1)).alias("exact_rows")))


def build_basket_quantiles(sales: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile basket value per region."""
    baskets = sales.groupBy("transaction_id", "region").agg(
        F.coalesce(F.sum("line_total"), F.lit(0)).cast("double").alias("value"))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    out = baskets.groupBy("region").agg(F.count(F.lit(1)).alias("baskets"), q.alias("_q"))
    return out.select("region", "baskets", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def build_heavy_hitters(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all sales lines, with their line counts."""
    total = sales.agg(F.count(F.lit(1))).scalar()
    per = (sales.where(F.col("product_id").isNotNull()).groupBy("product_id")
           .agg(F.count(F.lit(1)).alias("lines_estimate")))
    return per.where(F.col("lines_estimate") >= F.lit(share) * total)


def baskets(sales: DataFrame) -> DataFrame:
    """One row per transaction: the set of distinct product ids on its resolved lines."""
    return sales.where(F.col("product_id").isNotNull()).groupBy("transaction_id").agg(F.array_sort(F.collect_set("product_id")).alias("items"))


def frequent_itemsets(basket_df: DataFrame, min_count: int, total: int) -> DataFrame:
    """All item sets in at least ``min_count`` baskets, via parallel FP-growth.

    ``basket_df`` should be persisted by the caller: FP-growth reads it several
    times, and the sets it returns are computed lazily from it.
    """
    if total == 0:
        spark = basket_df.sparkSession
        return spark.createDataFrame([], "items array<string>, freq bigint")
    # FP-growth keeps sets with count >= ceil(minSupport * total); aim half a basket
    # below the integer threshold so rounding can neither add nor drop a set.
    support = (min_count - 0.5) / total
    parts = int(basket_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=1.0,
                     numPartitions=parts).fit(basket_df)
    return model.freqItemsets.where(F.col("freq") >= min_count)


def build_product_pairs(sales: DataFrame, min_count: int = 20) -> DataFrame:
    """Product pairs in at least ``min_count`` baskets with support, confidence and lift.

    Each basket lists its pairs one after another, and partial aggregates count
    them before the shuffle, so no task holds more than it can spill.
    """
    b = baskets(sales).persist(StorageLevel.MEMORY_AND_DISK)
    total = b.count()
    singles = b.select(F.explode("items").alias("_item")).groupBy("_item").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_count)
    firsts = b.select("items", F.posexplode("items").alias("_at", "product_a"))
    pairs = (firsts.select("product_a", F.explode(F.slice("items", F.col("_at") + 2, F.size("items"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("pair_count")).where(F.col("pair_count") >= min_count))
    a = singles.select(F.col("_item").alias("product_a"), F.col("_n").alias("_na"))
    bb = singles.select(F.col("_item").alias("product_b"), F.col("_n").alias("_nb"))
    j = pairs.join(a, "product_a").join(bb, "product_b")
    n = F.lit(float(total))
    support = F.col("pair_count") / n
    return j.select("product_a", "product_b", "pair_count", support.alias("support"),
                    (F.col("pair_count") / F.col("_na")).alias("confidence_a_to_b"),
                    (support / ((F.col("_na") / n) * (F.col("_nb") / n))).alias("lift"))


def build_frequent_sets(sales: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Every product set in at least ``min_support`` of the baskets."""
    b = baskets(sales).persist(StorageLevel.MEMORY_AND_DISK)
    total = b.count()
    min_count = max(1, math.ceil(round(min_support * total, 9)))
    sets = frequent_itemsets(b, min_count, total)
    return sets.select(F.array_sort("items").alias("items"), F.size("items").alias("size"),
                       F.col("freq").cast("bigint").alias("basket_count"))


# Weeks of sales that the demand forecast looks back.
HISTORY_WEEKS = 8


def weekday_profile(quantity, latest, weeks: int = HISTORY_WEEKS) -> list:
    """Aggregates ``_d1`` to ``_d7``: mean units on each ISO weekday over the weeks up to ``latest``.

    Days without sales count as zero, and net returns give zero.
    """
    recent = F.when(F.col("calendar_date") > F.date_sub(latest, weeks * 7), quantity)
    day = F.weekday("calendar_date") + 1
    return [F.greatest(F.coalesce(F.sum(F.when(day == d, recent)), F.lit(0)) / F.lit(float(weeks)), F.lit(0.0)).alias(f"_d{d}")
            for d in range(1, 8)]


def build_demand_forecast(sales: DataFrame, inventory: DataFrame, horizon: int = 28,
                          history_weeks: int = HISTORY_WEEKS) -> DataFrame:
    """Daily unit forecast per product and store for the ``horizon`` days after the last sale.

    Each day's forecast is the position's mean units on that ISO weekday over
    the last ``history_weeks`` weeks (days without sales count as zero; net
    returns floor the forecast at zero).  Every position that ever sold gets its
    rows; one without recent sales is forecast at zero.  The
    running total is compared with stock on hand to flag the first days the
    position would run short, which is what replenishment acts on.
    """
    latest = sales.agg(F.max("calendar_date")).scalar()
    days = history_weeks * 7
    recent = F.when(F.col("calendar_date") > F.date_sub(latest, days), F.col("quantity"))
    positions = sales.where(F.col("product_id").isNotNull() & F.col("store_id").isNotNull()
                            & F.col("calendar_date").isNotNull()).withColumn("_recent", recent)
    profile = positions.groupBy("product_id", "store_id").agg(
        *weekday_profile(F.col("quantity"), latest, history_weeks),
        F.coalesce(F.sum("_recent"), F.lit(0)).cast("bigint").alias("history_units"))
    stock = (inventory.where(F.col("quantity_on_hand").isNotNull())
             .groupBy(F.col("product_id").alias("_p"), F.col("store_id").alias("_s"))
             .agg(F.sum("quantity_on_hand").cast("bigint").alias("quantity_on_hand")))
    prof = profile.join(stock, (profile["product_id"] == stock["_p"]) & (profile["store_id"] == stock["_s"]),
                        "left")
    ahead = prof.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_ahead"))
    day = F.date_add(latest, F.col("_ahead"))
    weekday = F.weekday(day) + 1
    forecast = F.element_at(F.array(*[F.col(f"_d{d}") for d in range(1, 8)]), weekday)
    daily = ahead.select("product_id", "store_id", "history_units", "quantity_on_hand",
                         day.alias("forecast_date"), weekday.alias("day_of_week"),
                         forecast.cast("double").alias("forecast_units"))
    w = Window.partitionBy("product_id", "store_id").orderBy("forecast_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cum = F.sum("forecast_units").over(w)
    return daily.select("product_id", "store_id", "forecast_date", "day_of_week", "forecast_units",
                        cum.alias("cumulative_units"), "history_units", "quantity_on_hand",
                        (F.col("quantity_on_hand").isNotNull() & (cum > F.col("quantity_on_hand")))
                        .alias("short_of_stock"))


def approx_distinct_customers_store_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers per store and month, estimated within a few percent."""
    return build_distinct_customers(build_vw_sales_flat(
        GoldBuilder(spark, source_dir), ["store_id", "year", "month", "customer_id"]))


def approx_basket_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile basket value per region."""
    return build_basket_quantiles(build_vw_sales_flat(
        GoldBuilder(spark, source_dir), ["transaction_id", "region", "line_total"]))


def approx_heavy_hitter_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products on at least 1% of all sales lines, with their line counts."""
    return build_heavy_hitters(build_vw_sales_flat(GoldBuilder(spark, source_dir), ["product_id"]))


def product_pair_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product pairs bought together in at least 20 baskets, with support, confidence and lift."""
    return build_product_pairs(build_vw_sales_flat(GoldBuilder(spark, source_dir), ["transaction_id", "product_id"]))


def frequent_product_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product sets of any size in at least 0.5% of baskets."""
    return build_frequent_sets(build_vw_sales_flat(GoldBuilder(spark, source_dir), ["transaction_id", "product_id"]))


def demand_forecast_product_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next 28 days of units per product and store, against stock on hand."""
    g = GoldBuilder(spark, source_dir)
    return build_demand_forecast(build_vw_sales_flat(g, ["product_id", "store_id", "calendar_date", "quantity"]),
                                 build_vw_inventory_flat(g))


# Reference statements (DuckDB), used by the tests.  The approximate reports are
# checked against exact values with their stated tolerances instead.
_BASKETS = ("(SELECT transaction_id, list_sort(list(DISTINCT p.product_id)) AS items FROM fact_sales f "
            "JOIN dim_product p ON p.product_key = f.product_key GROUP BY transaction_id)")
PRODUCT_PAIR_AFFINITY_SQL = over_layers(
    f", b AS {_BASKETS}, n AS (SELECT count(*) AS n FROM b), "
    "i AS (SELECT transaction_id, unnest(items) AS item FROM b), "
    "c1 AS (SELECT item, count(*) AS c FROM i GROUP BY item), "
    "c2 AS (SELECT x.item AS product_a, y.item AS product_b, count(*) AS pair_count FROM i x JOIN i y "
    "ON x.transaction_id = y.transaction_id AND x.item < y.item GROUP BY ALL HAVING count(*) >= 20) "
    "SELECT product_a, product_b, pair_count, pair_count / n AS support, pair_count / a.c AS confidence_a_to_b, "
    "(pair_count / n) / ((a.c / n) * (bb.c / n)) AS lift FROM c2 JOIN c1 a ON a.item = product_a "
    "JOIN c1 bb ON bb.item = product_b, n")
