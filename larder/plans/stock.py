"""Stock counts that stores send in: when positions stood empty, and what they hold now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.plans.feeds import INVENTORY
from larder.plans.silver import RULES
from larder.plans.sqlref import LANDED, landed_bronze, t, valid_key, whole
from larder.sources.landing import bronze_rows, parse_landed_lines
from larder.sources.tables import read_table

# Counts of one position in the order in which they were taken.
COUNT_ORDER = ["arrived_at", "file_name", "line_number"]


def stock_counts(lines: DataFrame) -> DataFrame:
    """Landed counts with a valid position and a readable quantity, cleansed, with their place in the order."""
    rule = RULES[INVENTORY.name]
    landed = lines.where(F.col("feed") == INVENTORY.landing_name).withColumn("arrived_at", F.col("arrived_at").cast("timestamp_ntz"))
    rows = bronze_rows(parse_landed_lines(landed, "arrived_at"), INVENTORY, *COUNT_ORDER)
    return rule.with_derived(rule.valid_rows(rows)).select(*rule.output(), *COUNT_ORDER).where("quantity_on_hand IS NOT NULL")


def last_counts(counts: DataFrame) -> DataFrame:
    """The last count of each position, whatever the order in which files are read."""
    others = [c for c in counts.columns if c not in ("inventory_id", *COUNT_ORDER)]
    return counts.groupBy("inventory_id").agg(F.max(F.struct(*COUNT_ORDER, *others)).alias("_last")).select(
        "inventory_id", *[f"_last.{c}" for c in (*others, *COUNT_ORDER)])


def empty_spells(counts: DataFrame) -> DataFrame:
    """Each longest run of successive counts of 0 or less, per position.

    A position is counted a few times a year, so a window over one stays small.
    """
    by_time = Window.partitionBy("inventory_id").orderBy(*COUNT_ORDER)
    empty = F.col("quantity_on_hand") <= 0
    marked = counts.select("*", (empty & ~F.coalesce(F.lag(empty).over(by_time), F.lit(False))).alias("_first"),
                           F.when(~F.lead(empty).over(by_time), F.lead("arrived_at").over(by_time)).alias("_refilled"))
    numbered = marked.select("*", F.count_if("_first").over(by_time).cast("int").alias("spell")).where(empty)
    first = F.max(F.when(F.col("_first"), F.struct("product_id", "store_id")))
    return (numbered.groupBy("inventory_id", "spell")
            .agg(first.alias("_of"), F.min("arrived_at").alias("started_at"), F.max("_refilled").alias("ended_at"), F.count(F.lit(1)).alias("counts"))
            .select("inventory_id", "spell", "_of.product_id", "_of.store_id", "started_at", "ended_at", "counts"))


def stock_out_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """When and for how long each stock position stood empty."""
    return empty_spells(stock_counts(read_table(spark, source_dir, "landing_stock_counts")))


# Reference statements (DuckDB), used by the tests.
STOCK_COUNTS = (
    LANDED.replace("landing_csv_lines", "landing_stock_counts") + f""",
counts AS (SELECT {t('inventory_id')} AS inventory_id, {t('product_id')} AS product_id, nullif({t('store_id')}, '') AS store_id,
  {whole('quantity_on_hand')} AS quantity, arrived_at, file_name, line_number
  FROM ({landed_bronze(INVENTORY.landing_name, INVENTORY.columns, 'arrived_at', 'file_name', 'line_number')})
  WHERE {valid_key('inventory_id', INVENTORY.key_pattern)} AND {whole('quantity_on_hand')} IS NOT NULL)""")
STOCK_OUT_SPELLS_SQL = f"""
WITH {STOCK_COUNTS},
placed AS (SELECT *, row_number() OVER (PARTITION BY inventory_id ORDER BY arrived_at, file_name, line_number) AS place FROM counts),
runs AS (SELECT *, (SELECT coalesce(min(l.place), 0) FROM placed l WHERE l.inventory_id = p.inventory_id AND l.place > p.place AND l.quantity > 0) AS next_filled
  FROM placed p WHERE quantity <= 0)
SELECT r.inventory_id, CAST(row_number() OVER (PARTITION BY r.inventory_id ORDER BY min(r.place)) AS INTEGER) AS spell,
  arg_min(struct_pack(v := r.product_id), r.place).v AS product_id, arg_min(struct_pack(v := r.store_id), r.place).v AS store_id,
  min(r.arrived_at) AS started_at, max(f.arrived_at) AS ended_at, count(*) AS counts
FROM runs r LEFT JOIN placed f ON f.inventory_id = r.inventory_id AND f.place = r.next_filled GROUP BY r.inventory_id, r.next_filled"""
