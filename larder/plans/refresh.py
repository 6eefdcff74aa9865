"""Table refresh jobs: bronze, quality checks, silver, gold and views.

Each job writes whole tables into a catalog database per layer and replaces
them on every run, so reruns never accumulate rows.  Later layers read the
stored tables of earlier ones: facts are built from the written dimensions,
which keeps surrogate keys consistent and cuts long lineages at each layer.
Row counts are returned as lazy aggregates over the stored tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.plans import quality
from larder.plans.audit import store_quarantine
from larder.plans.feeds import FEEDS, FEEDS_BY_NAME, Feed
from larder.plans.gold import GOLD, GOLD_TABLES, GoldBuilder, publish_star
from larder.plans.silver import RULES, SILVER, store_silver
from larder.plans.views import VIEWS, build_report_stock_levels, publish_view
from larder.session import run_timestamp
from larder.sources.landing import bronze_rows, file_load_audit, parse_landed_lines, skipped_lines
from larder.sources.tables import add_note, ensure_database, read_bronze, read_notes, read_table, replace_table

BRONZE, QUALITY, RUNS = "bronze", "quality", "larder_runs"


def count_rows(spark: SparkSession, tables: dict[str, str], name_col: str = "table_name") -> DataFrame:
    """Row counts of stored tables, one row per table, as one lazy union."""
    parts = [spark.table(qualified).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias(name_col), "row_count") for name, qualified in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def _q(db: str, name: str) -> str:
    return f"`{db}`.`{name}`"


def _side_by_side(write, names: Iterable[str]) -> None:
    """Write independent tables a few at a time: most are small and would leave a cluster idle one after another."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(write, names))


def load_bronze(spark: SparkSession, source_dir: str, database: str = BRONZE) -> dict[str, DataFrame]:
    """Copy the raw feed tables of ``source_dir`` into the bronze database."""
    return {f.name: replace_table(read_bronze(spark, source_dir, f), database, f.bronze_table) for f in FEEDS}


def load_landed_files(spark: SparkSession, lines: DataFrame, database: str = BRONZE) -> DataFrame:
    """Parse landed CSV lines and replace one all-text bronze table per feed.

    Lines that do not load are kept in ``skipped_lines`` for review.
    """
    replace_table(skipped_lines(lines), database, "skipped_lines")
    parsed = replace_table(parse_landed_lines(lines), database, "landed_lines")
    for f in FEEDS:
        replace_table(bronze_rows(parsed, f), database, f.bronze_table)
    return parsed


def stored_bronze(spark: SparkSession, database: str = BRONZE):
    return lambda feed: spark.table(_q(database, feed.bronze_table))


def refresh_silver(spark: SparkSession, bronze, run_ts: str, database: str = SILVER) -> dict[str, str]:
    """Rebuild the eight silver tables from ``bronze`` (a function of a feed)."""
    _side_by_side(lambda name: store_silver(bronze(RULES[name].feed), name, run_ts, database), RULES)
    return {name: _q(database, rule.feed.silver_table) for name, rule in RULES.items()}


def refresh_gold(spark: SparkSession, silver_db: str, run_ts: str, database: str = GOLD) -> DataFrame:
    """Rebuild, check and publish the star schema and its stock-level report.

    Returns the constraint report; a violation fails the run before anything changes.
    """
    star = GoldBuilder(spark, run_ts=run_ts,
                       silver=lambda feed: spark.table(_q(silver_db, FEEDS_BY_NAME[feed].silver_table)))
    report = publish_star(star, database=database)
    replace_table(build_report_stock_levels(star), database, "report_stock_levels")
    return report


def publish_views(spark: SparkSession, database: str = GOLD) -> dict[str, str]:
    """Publish the three flat views over the stored gold tables."""
    for name in VIEWS:
        publish_view(spark, name, database)
    return {name: _q(database, name) for name in VIEWS}


def _check_builders(bronze, silver):
    """The 24 checks as functions of the raw and silver tables."""
    b = {f.name: bronze(f) for f in FEEDS}
    c, e, i, o, p, t, x = (FEEDS_BY_NAME[n] for n in ("customer", "employee", "inventory_levels",
                                                     "order_lines", "product", "sales_targets",
                                                     "sales_transactions"))

    def inv():
        return silver("inventory_levels")
    return {
        "dq_customer_bad_key": lambda: quality.bad_key_rows(b["customer"], c),
        "dq_customer_duplicates": lambda: quality.duplicate_keys(
            b["customer"], c, "customer_id", [("customer_id", "raw_customer_ids"),
                                              ("full_name", "raw_full_names")], valid_only=True),
        "dq_employee_bad_key": lambda: quality.bad_key_rows(b["employee"], e, flag_na=True),
        "dq_employee_duplicates": lambda: quality.duplicate_keys(
            b["employee"], e, "employee_id", [("employee_id", "raw_employee_ids"),
                                              ("full_name", "raw_full_names"), ("store_id", "raw_store_ids")]),
        "dq_inventory_missing_key": lambda: quality.missing_key_rows(b["inventory_levels"], i),
        "dq_inventory_key_format": lambda: quality.key_format_rows(b["inventory_levels"], i),
        "dq_inventory_duplicates": lambda: quality.duplicate_keys(
            b["inventory_levels"], i, "inventory_id", [("inventory_id", "raw_inventory_ids")]),
        "dq_silver_inventory_unique_key": lambda: quality.silver_unique_key_violations(inv(), "inventory_id"),
        "dq_silver_inventory_null_key": lambda: quality.silver_null_keys(inv(), "inventory_id"),
        "dq_order_lines_missing_key": lambda: quality.missing_key_rows(b["order_lines"], o),
        "dq_order_lines_key_format": lambda: quality.key_format_rows(b["order_lines"], o),
        "dq_order_lines_duplicates": lambda: quality.duplicate_keys(
            b["order_lines"], o, "order_line_id", [("order_line_id", "raw_order_line_ids")]),
        "dq_order_lines_health": lambda: quality.feed_health(b["order_lines"], o, "distinct_order_line_ids"),
        "dq_product_missing_key": lambda: quality.missing_key_rows(b["product"], p),
        "dq_product_key_format": lambda: quality.key_format_rows(b["product"], p),
        "dq_product_duplicates": lambda: quality.duplicate_keys(
            b["product"], p, "product_id", [("id", "raw_product_ids"), ("name", "raw_names"),
                                            ("category", "raw_categories"), ("unit_price", "raw_unit_prices")]),
        "dq_product_bad_price": lambda: quality.bad_price_rows(b["product"]),
        "dq_product_health": lambda: quality.feed_health(b["product"], p, "distinct_product_ids"),
        "dq_targets_missing_key": lambda: quality.missing_key_rows(b["sales_targets"], t),
        "dq_targets_key_format": lambda: quality.key_format_rows(b["sales_targets"], t),
        "dq_targets_health": lambda: quality.feed_health(b["sales_targets"], t, "distinct_target_ids"),
        "dq_transactions_missing_key": lambda: quality.missing_key_rows(b["sales_transactions"], x),
        "dq_transactions_key_format": lambda: quality.key_format_rows(b["sales_transactions"], x),
        "dq_transactions_duplicates": lambda: quality.transaction_duplicates(b["sales_transactions"]),
    }


def run_checks(spark: SparkSession, bronze, silver, names, database: str = QUALITY) -> dict[str, str]:
    """Run the named checks and store each one's rows for review."""
    builders = _check_builders(bronze, silver)
    _side_by_side(lambda name: replace_table(builders[name](), database, name), names)
    return {name: _q(database, name) for name in names}


BRONZE_CHECKS = tuple(n for n in quality.CHECKS if n not in quality.SILVER_CHECKS)


def _bronze_from(spark, source_dir):
    return lambda feed: read_bronze(spark, source_dir, feed)


def _silver_from(spark, database):
    return lambda name: spark.table(_q(database, FEEDS_BY_NAME[name].silver_table))


def silver_refresh_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh all eight silver tables in one run and report their row counts."""
    tables = refresh_silver(spark, _bronze_from(spark, source_dir), run_timestamp(spark))
    return count_rows(spark, {f.silver_table: tables[f.name] for f in FEEDS})


def gold_star_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild silver, then the calendar, dimensions and facts; report gold row counts."""
    ts = run_timestamp(spark)
    refresh_silver(spark, _bronze_from(spark, source_dir), ts)
    refresh_gold(spark, SILVER, ts)
    return count_rows(spark, {name: _q(GOLD, name) for name in GOLD_TABLES})


def gold_validated_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the star schema and its views if every declared constraint holds; report each one.

    The tables are checked before they replace the published ones.
    """
    ts = run_timestamp(spark)
    refresh_silver(spark, _bronze_from(spark, source_dir), ts)
    report = refresh_gold(spark, SILVER, ts)
    publish_views(spark)
    return report


def publish_reporting_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the star schema, publish the three flat views and report their rows."""
    ts = run_timestamp(spark)
    refresh_silver(spark, _bronze_from(spark, source_dir), ts)
    refresh_gold(spark, SILVER, ts)
    return count_rows(spark, publish_views(spark), name_col="view_name")


def quality_checks_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the 24 checks (bronze ones first, silver ones after the silver refresh)."""
    bronze = _bronze_from(spark, source_dir)
    silver = _silver_from(spark, SILVER)
    done = run_checks(spark, bronze, silver, BRONZE_CHECKS)
    refresh_silver(spark, bronze, run_timestamp(spark))
    done.update(run_checks(spark, bronze, silver, quality.SILVER_CHECKS))
    return count_rows(spark, {n: done[n] for n in quality.CHECKS}, name_col="check_name")


# Steps of the full refresh, in order.
STEPS = ("bronze", "bronze_checks", "silver", "silver_checks", "dimensions_and_facts", "views")


class RunLog:
    """Completed steps per run, appended to a small log table, so a restart resumes."""

    SCHEMA = "run_id string, step string, run_ts string"

    def __init__(self, spark: SparkSession, database: str = RUNS):
        self.spark = spark
        self.table = _q(database, "step_log")
        ensure_database(spark, database)
        self.folder = f"{spark.catalog.getDatabase(database).locationUri}/step_log"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} ({self.SCHEMA}) USING parquet "
                  f"OPTIONS (recursiveFileLookup 'true') LOCATION '{self.folder}'")

    def done(self, run_id: str) -> tuple[set[str], str | None]:
        rows = read_notes(self.spark, self.folder, self.SCHEMA).where(F.col("run_id") == run_id).collect()
        return {r.step for r in rows}, (rows[0].run_ts if rows else None)

    def mark(self, run_id: str, step: str, run_ts: str) -> None:
        add_note(self.spark.createDataFrame([(run_id, step, run_ts)], self.SCHEMA), self.folder)
        self.spark.catalog.refreshTable(self.table)


def full_refresh(spark: SparkSession, source_dir: str, run_id: str | None = None) -> DataFrame:
    """Bronze, bronze checks, silver, silver checks, star schema, views; counts per table.

    With a ``run_id`` that already has completed steps, the run resumes after
    the last completed step and keeps the original run timestamp.
    """
    log = RunLog(spark)
    run_id = run_id or uuid.uuid4().hex
    finished, ts = log.done(run_id)
    ts = ts or run_timestamp(spark)
    bronze = stored_bronze(spark)
    silver = _silver_from(spark, SILVER)
    actions = {
        "bronze": lambda: load_bronze(spark, source_dir),
        "bronze_checks": lambda: run_checks(spark, bronze, silver, BRONZE_CHECKS),
        "silver": lambda: refresh_silver(spark, bronze, ts),
        "silver_checks": lambda: (run_checks(spark, bronze, silver, quality.SILVER_CHECKS),
                                  store_quarantine(bronze)),
        "dimensions_and_facts": lambda: refresh_gold(spark, SILVER, ts),
        "views": lambda: publish_views(spark),
    }
    for step in STEPS:
        if step in finished:
            continue
        actions[step]()
        log.mark(run_id, step, ts)
    parts = [count_rows(spark, {f.silver_table: _q(SILVER, f.silver_table) for f in FEEDS})
             .select(F.lit("silver").alias("layer"), "*"),
             count_rows(spark, {n: _q(GOLD, n) for n in GOLD_TABLES}).select(F.lit("gold").alias("layer"), "*"),
             count_rows(spark, {n: _q(GOLD, n) for n in VIEWS}).select(F.lit("view").alias("layer"), "*")]
    return reduce(lambda a, b: a.unionByName(b), parts)


def medallion_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole refresh from raw feeds to views, with every table's row count."""
    return full_refresh(spark, source_dir)


LANDED = "landed"


def bronze_load_landed_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the landed CSV lines into all-text bronze tables; return the parsed lines."""
    return load_landed_files(spark, read_table(spark, source_dir, "landing_csv_lines"), LANDED)


def landing_file_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed file's lines: how many load, how many are skipped, and where the first of those stands."""
    lines = read_table(spark, source_dir, "landing_csv_lines")
    return file_load_audit(lines, replace_table(skipped_lines(lines), LANDED, "skipped_lines"))


def load_feed_files(spark: SparkSession, landing_dir: str, database: str = BRONZE) -> dict[str, DataFrame]:
    """Load each feed's CSV files from ``landing_dir/<feed>/`` into its bronze table.

    Folders that are missing are skipped; every loaded table is replaced.
    """
    from larder.sources.csv_files import read_feed_csv
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = {}
    for f in FEEDS:
        folder = f"{landing_dir.rstrip('/')}/{f.landing_name}"
        path = jvm.org.apache.hadoop.fs.Path(folder)
        if not path.getFileSystem(conf).exists(path):
            continue
        out[f.name] = replace_table(read_feed_csv(spark, folder, f), database, f.bronze_table)
    return out
