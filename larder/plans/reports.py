"""Business reports over the flat views and the cleansed tables.

Each report aggregates first and joins afterwards, so shuffles carry partial
aggregates instead of sales lines; ranking windows run over aggregated rows
and use ``row_number`` limits that Catalyst applies before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.operators.ranks import values_at
from larder.operators.running import ranked_totals
from larder.plans.gold import GoldBuilder
from larder.plans.sqlref import over_layers
from larder.plans.views import build_vw_inventory_flat, build_vw_sales_flat, build_vw_sales_targets_flat
from larder.session import ensure_checkpoint_dir

MONEY = "decimal(22,2)"


def revenue(col: str | F.Column = "line_total") -> F.Column:
    """Sum of the non-NULL amounts, 0.00 when there are none."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY)


def build_sales_performance(sales: DataFrame, by=("year", "month", "region", "category")) -> DataFrame:
    """Revenue, units, lines and distinct transactions per group (NULL is a group)."""
    return sales.groupBy(*by).agg(
        revenue().alias("revenue"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("transaction_id").alias("transaction_count"))


def build_target_vs_actual(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Target, actual, variance and attainment per employee-month with a target.

    Both sides are aggregated to employee-months before the join, so each
    month's sales count once however many targets it has.
    """
    keys = ["employee_id", "year", "month"]
    tgt = targets.groupBy(*keys).agg(F.sum("target_amount").cast(MONEY).alias("target_amount"))
    act = (sales.where(F.col("employee_id").isNotNull()).groupBy(*keys)
           .agg(F.sum("line_total").cast(MONEY).alias("_actual")))
    joined = tgt.join(act, keys, "left")
    actual = F.coalesce(F.col("_actual"), F.lit(0).cast(MONEY)).cast(MONEY)
    target = F.col("target_amount")
    return joined.select(
        *keys, "target_amount", actual.alias("actual_amount"),
        (actual - target).cast("decimal(23,2)").alias("variance"),
        F.when(target.isNull() | (target == 0), F.lit(None).cast("double"))
        .otherwise(actual.cast("double") / target.cast("double")).alias("attainment"))


def build_inventory_monitoring(inventory: DataFrame, low: int = 10) -> DataFrame:
    """Units on hand, low positions and unknown positions per store and category."""
    q = F.col("quantity_on_hand")
    return inventory.groupBy("store_id", "store_name", "region", "category").agg(
        F.coalesce(F.sum(q), F.lit(0)).cast("bigint").alias("units_on_hand"),
        F.count(F.lit(1)).alias("positions"),
        F.count_if(q < low).alias("low_positions"),
        F.count_if(q.isNull()).alias("unknown_positions"),
    ).select("store_id", "store_name", "region", "category", "units_on_hand", "positions",
             "low_positions", "unknown_positions")


def build_top_products_by_region(sales: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products by revenue per region (ties by product id)."""
    per = (sales.where(F.col("product_id").isNotNull())
           .groupBy("region", "product_id", "product_name")
           .agg(revenue().alias("revenue"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units")))
    w = Window.partitionBy("region").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("region", "rank", "product_id", "product_name", "revenue", "units")


def build_store_monthly_growth(sales: DataFrame) -> DataFrame:
    """Monthly revenue per store against the previous calendar month."""
    per = (sales.where(F.col("store_id").isNotNull()).groupBy("store_id", "year", "month")
           .agg(revenue().alias("revenue")))
    idx = F.col("year") * 12 + F.col("month")
    prev = per.select(F.col("store_id").alias("_s"), (idx + 1).alias("_idx"),
                      F.col("revenue").alias("prev_revenue"))
    joined = per.join(prev, (per["store_id"] == prev["_s"]) & (idx == prev["_idx"]), "left")
    p = F.col("prev_revenue")
    growth = F.when(p.isNull() | (p == 0), F.lit(None).cast("double")).otherwise(
        (F.col("revenue") - p).cast("double") / p.cast("double"))
    return joined.select("store_id", "year", "month", "revenue", "prev_revenue", growth.alias("growth"))


def build_stock_cover_days(inventory: DataFrame, sales: DataFrame, days: int = 28) -> DataFrame:
    """Days of stock cover per position from the last ``days`` days of unit sales.

    The window ends on the latest sales date, read as a scalar subquery so the
    whole report stays one plan.
    """
    latest = sales.agg(F.max("calendar_date")).scalar()
    recent = sales.where(F.col("calendar_date") > F.date_sub(latest, days))
    units = (recent.groupBy("product_id", "store_id")
             .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("_units"))
             .select(F.col("product_id").alias("_p"), F.col("store_id").alias("_s"), "_units"))
    joined = inventory.join(units, (inventory["product_id"] == units["_p"])
                            & (inventory["store_id"] == units["_s"]), "left")
    u = F.coalesce(F.col("_units"), F.lit(0)).cast("bigint")
    daily = u.cast("double") / F.lit(float(days))
    cover = F.when(F.col("quantity_on_hand").isNull() | (daily <= 0), F.lit(None).cast("double")).otherwise(
        F.col("quantity_on_hand").cast("double") / daily)
    return joined.select("inventory_id", "product_id", "store_id", "quantity_on_hand",
                         u.alias("units_28d"), daily.alias("daily_units"), cover.alias("cover_days"))


def build_sales_by_weekday(sales: DataFrame) -> DataFrame:
    """Revenue and traffic per ISO weekday."""
    return sales.groupBy("day_of_week", "day_name", "is_weekend").agg(
        revenue().alias("revenue"), F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("transaction_id").alias("transaction_count"),
        F.count_distinct("calendar_date").alias("days"))


def build_customer_lifetime(sales: DataFrame) -> DataFrame:
    """Purchase history per resolved customer."""
    return (sales.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id", "customer_name").agg(
                F.min("calendar_date").alias("first_purchase"),
                F.max("calendar_date").alias("last_purchase"),
                F.count_distinct("transaction_id").alias("transaction_count"),
                revenue().alias("revenue"),
                F.count_distinct("year", "month").alias("active_months")))


# Subtotal levels of the region > city > store rollup, by grouping id.
ROLLUP_LEVELS = {0: "store", 1: "city", 3: "region", 7: "total"}


def build_sales_rollup_region_store(sales: DataFrame) -> DataFrame:
    """Revenue and lines per store, city, region and in total (a ROLLUP).

    A rollup of no rows has no total, so the total comes from an aggregate of its own.
    """
    sums = [revenue().alias("revenue"), F.count(F.lit(1)).alias("line_count")]
    r = sales.rollup("region", "city", "store_id").agg(*sums, F.grouping_id().alias("_gid")).where("_gid <> 7")
    total = sales.agg(*sums).select(*[F.lit(None).cast("string").alias(c) for c in ("region", "city", "store_id")],
                                    "revenue", "line_count", F.lit(7).cast("bigint").alias("_gid"))
    r = r.unionByName(total)
    level = F.lit(None).cast("string")
    for gid, name in ROLLUP_LEVELS.items():
        level = F.when(F.col("_gid") == gid, F.lit(name)).otherwise(level)
    return r.select(level.alias("level"), "region", "city", "store_id", "revenue", "line_count")


def build_payment_promotion_mix(headers: DataFrame) -> DataFrame:
    """Monthly transactions and takings by payment method and promotion use."""
    return headers.groupBy(
        F.year("transaction_date").alias("year"), F.month("transaction_date").alias("month"),
        "payment_method", F.col("promotion_id").isNotNull().alias("has_promotion"),
    ).agg(F.count(F.lit(1)).alias("transaction_count"), revenue("total_amount").alias("total_amount"))


def build_employee_attainment_rank(tva: DataFrame, employees: DataFrame) -> DataFrame:
    """Rank employees within their home store and month by attainment."""
    j = tva.join(employees.select("employee_id", "store_id"), "employee_id", "inner")
    w = Window.partitionBy("store_id", "year", "month").orderBy(
        F.col("attainment").desc_nulls_last(), F.col("employee_id").asc())
    return j.select("store_id", "year", "month", "employee_id", "attainment",
                    F.row_number().over(w).alias("rank"))


def build_category_share(sales: DataFrame) -> DataFrame:
    """Each category's share of its region's yearly revenue."""
    per = sales.groupBy("region", "year", "category").agg(revenue().alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy("region", "year"))
    share = F.when(total == 0, F.lit(None).cast("double")).otherwise(
        F.col("revenue").cast("double") / total.cast("double"))
    return per.select("region", "year", "category", "revenue", share.alias("share"))


def build_returns(sales: DataFrame) -> DataFrame:
    """Returned against sold units and value per store, month and category.

    A row with a negative quantity is a return.  Feeds give returns positive or
    negative totals, so their values count without a sign.
    """
    returned, sold = F.col("quantity") < 0, F.col("quantity") > 0

    def units(which: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(which, F.abs("quantity"))), F.lit(0)).cast("bigint")

    per = sales.groupBy("store_id", "year", "month", "category").agg(
        F.count_if(returned).alias("return_lines"), units(returned).alias("returned_units"),
        revenue(F.when(returned, F.abs("line_total"))).alias("returned_value"),
        units(sold).alias("sold_units"), revenue(F.when(sold, F.col("line_total"))).alias("sold_value"))
    rate = F.when(F.col("sold_units") != 0, F.col("returned_units").cast("double") / F.col("sold_units"))
    return per.withColumn("return_rate", rate)


# Scores run from 1 to this.
RFM_SCORES = 5


def build_rfm_scores(customers: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores of every customer, 5 being best.

    A score depends on the share of customers with a strictly worse value, so
    equal values score alike.  It passes a step exactly where a value exceeds the
    value at that share of the ranking; those few values are found first, and
    scoring then needs no ranking of all customers.
    """
    ensure_checkpoint_dir(customers.sparkSession)
    c = customers.select("customer_id", "last_purchase", "transaction_count", "revenue").checkpoint()
    n, latest = c.agg(F.count(F.lit(1)), F.max("last_purchase")).first()
    places = [-(-step * n // RFM_SCORES) for step in range(1, RFM_SCORES)] if n else []

    def score(column: str) -> F.Column:
        kind = c.schema[column].dataType
        passed = [F.when(F.col(column) > F.lit(value).cast(kind), 1).otherwise(0) for value in values_at(c, column, places)]
        return reduce(F.Column.__add__, passed, F.lit(1)).cast("int")

    return c.select("customer_id", F.datediff(F.lit(latest).cast("date"), "last_purchase").alias("days_since_purchase"),
                    "transaction_count", "revenue", score("last_purchase").alias("recency_score"),
                    score("transaction_count").alias("frequency_score"), score("revenue").alias("monetary_score"))


def build_customer_cohorts(sales: DataFrame) -> DataFrame:
    """Customers and revenue per first-purchase month and months since then.

    Each resolved customer's first month is found with a partial aggregate,
    activity is folded to customer-months, and only those two aggregates meet
    in the join on customer id.
    """
    resolved = sales.where(F.col("customer_id").isNotNull())
    idx = F.col("year") * 12 + F.col("month") - 1
    active = resolved.groupBy("customer_id", idx.alias("_m")).agg(revenue().alias("_rev"))
    first = active.groupBy("customer_id").agg(F.min("_m").alias("_first"))
    j = active.join(first, "customer_id")
    out = j.groupBy("_first", (F.col("_m") - F.col("_first")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("_rev").cast(MONEY).alias("revenue"))
    return out.select((F.floor(F.col("_first") / 12)).cast("int").alias("cohort_year"),
                      (F.col("_first") % 12 + 1).cast("int").alias("cohort_month"),
                      F.col("months_since").cast("int").alias("months_since"), "customers", "revenue")


def build_promotion_uplift(sales: DataFrame, headers: DataFrame) -> DataFrame:
    """Baskets, revenue and basket size with and without a promotion, per store and month.

    Lines are folded to one row per basket before the join with the cleansed
    headers (where the promotion is recorded), so the join moves baskets, not lines.
    """
    baskets = (sales.where(F.col("store_id").isNotNull())
               .groupBy("transaction_id", "store_id", "year", "month")
               .agg(revenue().alias("_value"), F.count(F.lit(1)).alias("_lines")))
    flags = headers.select("transaction_id", F.col("promotion_id").isNotNull().alias("has_promotion"))
    j = baskets.join(flags, "transaction_id")
    return j.groupBy("store_id", "year", "month", "has_promotion").agg(
        F.count(F.lit(1)).alias("baskets"), F.sum("_value").cast(MONEY).alias("revenue"),
        F.avg(F.col("_value").cast("double")).alias("avg_basket_value"),
        F.avg(F.col("_lines").cast("double")).alias("avg_lines"))


# Basket-size bands (number of sales lines in a basket): upper bound and label.
BASKET_SIZE_BANDS = [(1, "1"), (2, "2"), (3, "3"), (5, "4-5"), (10, "6-10")]
LARGEST_BASKET_BAND = "11+"


def basket_size_band(lines: F.Column) -> F.Column:
    """The band label of a basket with ``lines`` sales lines."""
    band = None
    for upper, label in BASKET_SIZE_BANDS:
        band = (F.when(lines <= upper, F.lit(label)) if band is None
                else band.when(lines <= upper, F.lit(label)))
    return band.otherwise(F.lit(LARGEST_BASKET_BAND))


def build_basket_size_distribution(sales: DataFrame) -> DataFrame:
    """Baskets and revenue per store, month and basket-size band, with each band's share.

    Lines fold to one row per basket with a partial aggregate (a huge basket
    moves one partial row per task), baskets fold to bands the same way, and
    the share window runs over the few band rows of each store-month.
    """
    baskets = (sales.where(F.col("store_id").isNotNull())
               .groupBy("transaction_id", "store_id", "year", "month")
               .agg(F.count(F.lit(1)).alias("_lines"), revenue().alias("_value")))
    bands = baskets.groupBy("store_id", "year", "month",
                            basket_size_band(F.col("_lines")).alias("basket_lines")).agg(
        F.count(F.lit(1)).alias("baskets"), F.sum("_value").cast(MONEY).alias("revenue"))
    month = Window.partitionBy("store_id", "year", "month")
    return bands.select("store_id", "year", "month", "basket_lines", "baskets", "revenue",
                        (F.col("baskets") / F.sum("baskets").over(month)).alias("basket_share"))


def report_customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly first-purchase cohorts with their customers and revenue in later months."""
    return build_customer_cohorts(build_vw_sales_flat(
        GoldBuilder(spark, source_dir), ["customer_id", "year", "month", "line_total"]))


def report_basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Baskets per store and month by number of lines, to see how basket size moves."""
    return build_basket_size_distribution(build_vw_sales_flat(
        GoldBuilder(spark, source_dir), ["store_id", "year", "month", "transaction_id", "line_total"]))


def report_returns_by_store_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returned against sold units and value per store, month and category."""
    return build_returns(build_vw_sales_flat(
        GoldBuilder(spark, source_dir), ["store_id", "year", "month", "category", "quantity", "line_total"]))


def build_abc_classes(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Products ranked by revenue: class A brings the first 80%, B what follows up to 95%, C the rest."""
    sold = sales.groupBy("product_id").agg(revenue().alias("revenue"))
    earned = products.select("product_id").join(sold, "product_id", "left").select(
        "product_id", F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"))
    ranked = ranked_totals(earned, [F.col("revenue").desc(), F.col("product_id").asc()], "revenue")
    # All products ranked before one with a positive revenue have one too.
    total = ranked.where("revenue > 0").agg(F.max(F.col("before") + F.col("revenue")).cast("decimal(30,2)"))
    before, sum_ = F.col("before").cast("decimal(30,2)"), total.scalar()
    positive = F.col("revenue") > 0
    return ranked.select(
        "product_id", "revenue", F.col("rank").cast("bigint").alias("revenue_rank"),
        F.when(positive, (before + F.col("revenue")).cast("double") / sum_.cast("double")).alias("cumulative_share"),
        F.when(positive & (before * 100 < sum_ * 80), "A").when(positive & (before * 100 < sum_ * 95), "B").otherwise("C").alias("abc_class"))


def product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product classed by the revenue it brings in."""
    g = GoldBuilder(spark, source_dir)
    return build_abc_classes(g.silver("product"), build_vw_sales_flat(g, ["product_id", "line_total"]))


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer scored on how recently, how often and for how much they bought."""
    return build_rfm_scores(report_customer_lifetime(spark, source_dir))


def report_promotion_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Basket value and size with and without a promotion, per store and month."""
    g = GoldBuilder(spark, source_dir)
    return build_promotion_uplift(
        build_vw_sales_flat(g, ["store_id", "year", "month", "transaction_id", "line_total"]), g.silver("sales_transactions"))


def report_sales_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units, lines and transactions per year, month, region and category."""
    return build_sales_performance(build_vw_sales_flat(
        GoldBuilder(spark, source_dir), ["year", "month", "region", "category", "quantity", "transaction_id", "line_total"]))


def _target_vs_actual(g: GoldBuilder) -> DataFrame:
    return build_target_vs_actual(build_vw_sales_flat(g, ["employee_id", "year", "month", "line_total"]),
                                  build_vw_sales_targets_flat(g))


def report_target_vs_actual(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each employee-month target against actual sales."""
    g = GoldBuilder(spark, source_dir)
    return _target_vs_actual(g)


def report_inventory_monitoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock per store and category: units, low positions (under 10), unknown quantities."""
    return build_inventory_monitoring(build_vw_inventory_flat(GoldBuilder(spark, source_dir)))


def report_top_products_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best-selling products by revenue in each region."""
    return build_top_products_by_region(build_vw_sales_flat(
        GoldBuilder(spark, source_dir), ["region", "product_id", "product_name", "quantity", "line_total"]))


def report_store_monthly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each store's monthly revenue against the previous calendar month."""
    return build_store_monthly_growth(build_vw_sales_flat(
        GoldBuilder(spark, source_dir), ["store_id", "year", "month", "line_total"]))


def report_stock_cover_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days of stock cover per position from the last 28 days of sales."""
    g = GoldBuilder(spark, source_dir)
    return build_stock_cover_days(
        build_vw_inventory_flat(g), build_vw_sales_flat(g, ["product_id", "store_id", "calendar_date", "quantity"]))


def report_sales_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and traffic by ISO weekday."""
    return build_sales_by_weekday(build_vw_sales_flat(GoldBuilder(spark, source_dir), [
        "calendar_date", "day_of_week", "day_name", "is_weekend", "transaction_id", "line_total"]))


def report_customer_lifetime(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each resolved customer's purchase history."""
    return build_customer_lifetime(build_vw_sales_flat(
        GoldBuilder(spark, source_dir), ["customer_id", "customer_name", "calendar_date", "year", "month", "transaction_id", "line_total"]))


def report_sales_rollup_region_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue with subtotals by region, city and store, plus a grand total."""
    return build_sales_rollup_region_store(build_vw_sales_flat(
        GoldBuilder(spark, source_dir), ["region", "city", "store_id", "line_total"]))


def report_payment_promotion_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly transactions and takings by payment method and promotion use."""
    return build_payment_promotion_mix(GoldBuilder(spark, source_dir).silver("sales_transactions"))


def report_employee_attainment_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees ranked within their home store by monthly target attainment."""
    g = GoldBuilder(spark, source_dir)
    return build_employee_attainment_rank(_target_vs_actual(g), g.silver("employee"))


def report_category_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's share of yearly revenue in each region."""
    return build_category_share(build_vw_sales_flat(
        GoldBuilder(spark, source_dir), ["region", "year", "category", "line_total"]))


# Reference statements (DuckDB), used by the tests.
_REV = "CAST(coalesce(sum(line_total), 0) AS DECIMAL(22,2))"
_TVA = (
    "WITH_TVA AS (SELECT t.employee_id, t.year, t.month, t.target_amount, "
    "CAST(coalesce(a.actual, 0) AS DECIMAL(22,2)) AS actual_amount, "
    "CAST(coalesce(a.actual, 0) - t.target_amount AS DECIMAL(23,2)) AS variance, "
    "CASE WHEN t.target_amount IS NULL OR t.target_amount = 0 THEN NULL "
    "ELSE CAST(coalesce(a.actual, 0) AS DOUBLE) / CAST(t.target_amount AS DOUBLE) END AS attainment "
    "FROM (SELECT employee_id, year, month, CAST(sum(target_amount) AS DECIMAL(22,2)) AS target_amount "
    "FROM vw_sales_targets_flat GROUP BY ALL) t LEFT JOIN (SELECT employee_id, year, month, "
    "sum(line_total) AS actual FROM vw_sales_flat WHERE employee_id IS NOT NULL GROUP BY ALL) a "
    "USING (employee_id, year, month))")

REPORT_SALES_PERFORMANCE_SQL = over_layers(
    f"SELECT year, month, region, category, {_REV} AS revenue, CAST(coalesce(sum(quantity), 0) AS BIGINT) "
    "AS units, count(*) AS line_count, count(DISTINCT transaction_id) AS transaction_count "
    "FROM vw_sales_flat GROUP BY year, month, region, category")
REPORT_TARGET_VS_ACTUAL_SQL = over_layers(
    _TVA.replace("WITH_TVA AS", "SELECT * FROM", 1) + "")
REPORT_INVENTORY_MONITORING_SQL = over_layers(
    "SELECT store_id, store_name, region, category, CAST(coalesce(sum(quantity_on_hand), 0) AS BIGINT) "
    "AS units_on_hand, count(*) AS positions, count(*) FILTER (WHERE quantity_on_hand < 10) AS low_positions, "
    "count(*) FILTER (WHERE quantity_on_hand IS NULL) AS unknown_positions FROM vw_inventory_flat "
    "GROUP BY store_id, store_name, region, category")
REPORT_TOP_PRODUCTS_BY_REGION_SQL = over_layers(
    "SELECT region, CAST(rank AS INTEGER) AS rank, product_id, product_name, revenue, units FROM ("
    f"SELECT region, product_id, product_name, {_REV} AS revenue, "
    "CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, row_number() OVER (PARTITION BY region "
    f"ORDER BY {_REV} DESC, product_id ASC) AS rank FROM vw_sales_flat WHERE product_id IS NOT NULL "
    "GROUP BY region, product_id, product_name) WHERE rank <= 10")
REPORT_STORE_MONTHLY_GROWTH_SQL = over_layers(
    "SELECT a.store_id, a.year, a.month, a.revenue, b.revenue AS prev_revenue, "
    "CASE WHEN b.revenue IS NULL OR b.revenue = 0 THEN NULL "
    "ELSE CAST(a.revenue - b.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) END AS growth "
    f"FROM (SELECT store_id, year, month, {_REV} AS revenue FROM vw_sales_flat WHERE store_id IS NOT NULL "
    "GROUP BY ALL) a LEFT JOIN (SELECT store_id, year, month, "
    f"{_REV} AS revenue FROM vw_sales_flat WHERE store_id IS NOT NULL GROUP BY ALL) b "
    "ON a.store_id = b.store_id AND a.year * 12 + a.month = b.year * 12 + b.month + 1")
REPORT_STOCK_COVER_DAYS_SQL = over_layers(
    "SELECT i.inventory_id, i.product_id, i.store_id, i.quantity_on_hand, "
    "CAST(coalesce(u.units, 0) AS BIGINT) AS units_28d, coalesce(u.units, 0) / 28.0 AS daily_units, "
    "CASE WHEN i.quantity_on_hand IS NULL OR coalesce(u.units, 0) <= 0 THEN NULL "
    "ELSE i.quantity_on_hand / (coalesce(u.units, 0) / 28.0) END AS cover_days "
    "FROM vw_inventory_flat i LEFT JOIN (SELECT product_id, store_id, sum(quantity) AS units "
    "FROM vw_sales_flat WHERE calendar_date > (SELECT max(calendar_date) FROM vw_sales_flat) - 28 "
    "GROUP BY ALL) u ON i.product_id = u.product_id AND i.store_id = u.store_id")
REPORT_SALES_BY_WEEKDAY_SQL = over_layers(
    f"SELECT d.day_of_week, d.day_name, d.is_weekend, {_REV} AS revenue, count(*) AS line_count, "
    "count(DISTINCT transaction_id) AS transaction_count, count(DISTINCT d.calendar_date) AS days "
    "FROM fact_sales f JOIN dim_date d USING (date_key) GROUP BY ALL")
REPORT_CUSTOMER_LIFETIME_SQL = over_layers(
    "SELECT customer_id, customer_name, min(calendar_date) AS first_purchase, max(calendar_date) "
    f"AS last_purchase, count(DISTINCT transaction_id) AS transaction_count, {_REV} AS revenue, "
    "count(DISTINCT (year, month)) AS active_months FROM vw_sales_flat WHERE customer_id IS NOT NULL "
    "GROUP BY customer_id, customer_name")
REPORT_SALES_ROLLUP_REGION_STORE_SQL = over_layers(
    "SELECT CASE grouping(region, city, store_id) WHEN 0 THEN 'store' WHEN 1 THEN 'city' "
    "WHEN 3 THEN 'region' WHEN 7 THEN 'total' END AS level, region, city, store_id, "
    f"{_REV} AS revenue, count(*) AS line_count FROM vw_sales_flat GROUP BY ROLLUP (region, city, store_id)")
REPORT_PAYMENT_PROMOTION_MIX_SQL = over_layers(
    "SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month, "
    "payment_method, promotion_id IS NOT NULL AS has_promotion, count(*) AS transaction_count, "
    "CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS total_amount FROM silver_sales_transactions "
    "GROUP BY ALL")
REPORT_EMPLOYEE_ATTAINMENT_RANK_SQL = over_layers(
    "SELECT e.store_id, t.year, t.month, t.employee_id, t.attainment, CAST(row_number() OVER ("
    "PARTITION BY e.store_id, t.year, t.month ORDER BY t.attainment DESC NULLS LAST, t.employee_id ASC) "
    "AS INTEGER) AS rank FROM (" + _TVA.replace("WITH_TVA AS (", "", 1)[:-1] + ") t "
    "JOIN dim_employee e ON e.employee_id = t.employee_id")
REPORT_CATEGORY_SHARE_SQL = over_layers(
    f"SELECT region, year, category, revenue, CASE WHEN sum(revenue) OVER (PARTITION BY region, year) = 0 "
    "THEN NULL ELSE CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY region, year) AS DOUBLE) END "
    f"AS share FROM (SELECT region, year, category, {_REV} AS revenue FROM vw_sales_flat GROUP BY ALL)")
REPORT_CUSTOMER_COHORTS_SQL = over_layers(
    ", cm AS (SELECT customer_id, year * 12 + month - 1 AS m, sum(line_total) AS rev FROM vw_sales_flat "
    "WHERE customer_id IS NOT NULL GROUP BY ALL), fm AS (SELECT customer_id, min(m) AS f FROM cm GROUP BY ALL) "
    "SELECT CAST(f // 12 AS INTEGER) AS cohort_year, CAST(f % 12 + 1 AS INTEGER) AS cohort_month, "
    "CAST(m - f AS INTEGER) AS months_since, count(*) AS customers, "
    "CAST(sum(coalesce(rev, 0)) AS DECIMAL(22,2)) AS revenue FROM cm JOIN fm USING (customer_id) "
    "GROUP BY f, m - f")
REPORT_PROMOTION_UPLIFT_SQL = over_layers(
    ", b AS (SELECT transaction_id, store_id, year, month, coalesce(sum(line_total), 0) AS v, count(*) AS n "
    "FROM vw_sales_flat WHERE store_id IS NOT NULL GROUP BY ALL) "
    "SELECT b.store_id, b.year, b.month, h.promotion_id IS NOT NULL AS has_promotion, count(*) AS baskets, "
    "CAST(sum(v) AS DECIMAL(22,2)) AS revenue, avg(CAST(v AS DOUBLE)) AS avg_basket_value, "
    "avg(CAST(n AS DOUBLE)) AS avg_lines FROM b JOIN silver_sales_transactions h USING (transaction_id) "
    "GROUP BY ALL")
REPORT_BASKET_SIZE_DISTRIBUTION_SQL = over_layers(
    ", b AS (SELECT transaction_id, store_id, year, month, count(*) AS n, coalesce(sum(line_total), 0) AS v "
    "FROM vw_sales_flat WHERE store_id IS NOT NULL GROUP BY ALL), "
    "g AS (SELECT store_id, year, month, CASE WHEN n <= 1 THEN '1' WHEN n <= 2 THEN '2' WHEN n <= 3 THEN '3' "
    "WHEN n <= 5 THEN '4-5' WHEN n <= 10 THEN '6-10' ELSE '11+' END AS basket_lines, count(*) AS baskets, "
    "CAST(sum(v) AS DECIMAL(22,2)) AS revenue FROM b GROUP BY ALL) "
    "SELECT *, baskets / sum(baskets) OVER (PARTITION BY store_id, year, month) AS basket_share FROM g")
REPORT_RETURNS_BY_STORE_MONTH_SQL = over_layers(
    "SELECT *, CASE WHEN sold_units <> 0 THEN returned_units / sold_units END AS return_rate FROM ("
    "SELECT store_id, year, month, category, count(*) FILTER (quantity < 0) AS return_lines, "
    "CAST(coalesce(-sum(quantity) FILTER (quantity < 0), 0) AS BIGINT) AS returned_units, "
    "CAST(coalesce(sum(abs(line_total)) FILTER (quantity < 0), 0) AS DECIMAL(22,2)) AS returned_value, "
    "CAST(coalesce(sum(quantity) FILTER (quantity > 0), 0) AS BIGINT) AS sold_units, "
    "CAST(coalesce(sum(line_total) FILTER (quantity > 0), 0) AS DECIMAL(22,2)) AS sold_value "
    "FROM vw_sales_flat GROUP BY ALL)")
CUSTOMER_RFM_SCORES_SQL = over_layers(
    ", c AS (SELECT customer_id, max(calendar_date) AS last_purchase, count(DISTINCT transaction_id) AS transaction_count, "
    f"{_REV} AS revenue, count(*) OVER () AS n FROM vw_sales_flat WHERE customer_id IS NOT NULL GROUP BY customer_id) "
    "SELECT customer_id, CAST(max(last_purchase) OVER () - last_purchase AS INTEGER) AS days_since_purchase, "
    "transaction_count, revenue, " + ", ".join(
        f"CAST(1 + 5 * (rank() OVER (ORDER BY {column}) - 1) // n AS INTEGER) AS {name}_score" for name, column in
        (("recency", "last_purchase"), ("frequency", "transaction_count"), ("monetary", "revenue"))) + " FROM c")

PRODUCT_ABC_CLASSES_SQL = over_layers("""
SELECT product_id, revenue, revenue_rank,
  CASE WHEN revenue > 0 THEN CAST(before + revenue AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_share,
  CASE WHEN revenue <= 0 THEN 'C' WHEN before * 100 < total * 80 THEN 'A' WHEN before * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM (SELECT *, row_number() OVER w AS revenue_rank, sum(revenue) OVER w - revenue AS before, sum(greatest(revenue, 0)) OVER () AS total
  FROM (SELECT p.product_id, CAST(coalesce(sum(line_total), 0) AS DECIMAL(22,2)) AS revenue
    FROM dim_product p LEFT JOIN vw_sales_flat s ON s.product_id = p.product_id GROUP BY p.product_id)
  WINDOW w AS (ORDER BY revenue DESC, product_id))""")
