"""Versions of customers, employees, stores and products, as landed files change them.

Each feed keeps one table of states: the raw row that won its key within one
arrival batch, chosen by the feed's cleansing rule.  The rule is a total order, so
joining new rows to the stored states and choosing again gives the same states,
whatever was applied before and in what order.  Versions are read off the
states: successive states with equal attributes are one version.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.cleansing import trim_spaces
from larder.operators.dedup import keep_winner
from larder.plans.silver import KEY, RULES, SilverRule
from larder.plans.sqlref import LANDED, SILVER, landed_bronze, over_layers
from larder.sources.landing import landed_rows
from larder.sources.tables import read_bronze, read_table, replace_table

HISTORY = "history"
DIMENSIONS = ("customer", "employee", "store", "product")
ARRIVED = "arrived_at"


def batch_winners(rows: DataFrame, rule: SilverRule) -> DataFrame:
    """The raw row that wins each key in each arrival batch; NULL is the opening state."""
    valid = rule.with_derived(rule.valid_rows(rows))
    return keep_winner(valid, [KEY, ARRIVED], rule.order()).select(*rule.feed.columns, ARRIVED)


def versions(states: DataFrame, rule: SilverRule) -> DataFrame:
    """Every version of every key, with its attributes as text and the time it was valid.

    NULL and '' count as equal.  A key has at most one state in each batch, so a
    window over one key stays small.
    """
    typed = rule.with_derived(states.withColumn(KEY, trim_spaces(rule.feed.key)))
    key, *attributes = rule.output()
    by_time = Window.partitionBy("business_id").orderBy(F.col(ARRIVED).asc_nulls_first())
    compared = F.transform("attributes", lambda a: F.coalesce(a, F.lit("")))
    changed = (typed.select(key.alias("business_id"), F.array(*[a.cast("string") for a in attributes]).alias("attributes"), ARRIVED)
               .withColumn("_now", compared).withColumn("_before", F.lag("_now").over(by_time))
               .where(F.col("_before").isNull() | (F.col("_before") != F.col("_now"))))
    return changed.select("business_id", F.row_number().over(by_time).alias("version"), "attributes",
                          F.col(ARRIVED).alias("valid_from"), F.lead(ARRIVED).over(by_time).alias("valid_to"))


class DimensionHistory:
    """The stored states of the four dimensions and the history read off them."""

    def __init__(self, spark: SparkSession, database: str = HISTORY):
        self.spark = spark
        self.database = database

    def _states(self, name: str) -> str:
        return f"{name}_states"

    def open(self, bronze) -> None:
        """Start anew from the raw tables (``bronze`` is a function of a feed)."""
        for name in DIMENSIONS:
            rows = bronze(RULES[name].feed).withColumn(ARRIVED, F.lit(None).cast("timestamp_ntz"))
            replace_table(batch_winners(rows, RULES[name]), self.database, self._states(name))

    def apply(self, lines: DataFrame) -> DataFrame:
        """Apply landed lines and return the stored history; lines applied before change nothing."""
        for name in DIMENSIONS:
            held = self.spark.table(f"{self.database}.{self._states(name)}")
            new = landed_rows(lines.withColumn(ARRIVED, F.col(ARRIVED).cast("timestamp_ntz")), RULES[name].feed, ARRIVED)
            replace_table(batch_winners(held.unionByName(new), RULES[name]), self.database, self._states(name))
        history = [versions(self.spark.table(f"{self.database}.{self._states(name)}"), RULES[name])
                   .select(F.lit(name).alias("dimension"), "*") for name in DIMENSIONS]
        return replace_table(reduce(DataFrame.unionByName, history), self.database, "dimension_history")


def dimension_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each customer, employee, store and product since the raw tables were loaded."""
    history = DimensionHistory(spark)
    history.open(lambda feed: read_bronze(spark, source_dir, feed))
    return history.apply(read_table(spark, source_dir, "landing_csv_lines"))


def _versions_sql(name: str) -> str:
    """One dimension's versions: a cleansed state per batch, less those equal to the one before."""
    feed = RULES[name].feed
    silver = SILVER[f"silver_{name}"].replace("PARTITION BY ", "PARTITION BY arrived_at, ").replace(
        "(SELECT ", "(SELECT arrived_at, ", 1).replace(f"FROM {feed.bronze_table} ", f"FROM {name}_rows ")
    columns = {"customer": "full_name", "employee": "full_name, store_id", "store": "store_name, city, region",
               "product": "product_name, category, CAST(unit_price AS VARCHAR)"}[name]
    key = f"{name}_id"
    return (f"SELECT '{name}' AS dimension, business_id, CAST(row_number() OVER w AS INTEGER) AS version, attributes, "
            "arrived_at AS valid_from, lead(arrived_at) OVER w AS valid_to FROM ("
            "SELECT *, lag(now) OVER (PARTITION BY business_id ORDER BY arrived_at NULLS FIRST) AS before FROM ("
            f"SELECT {key} AS business_id, arrived_at, [{columns}] AS attributes, "
            f"[coalesce(a, '') FOR a IN [{columns}]] AS now FROM {silver})) WHERE before IS NULL OR before <> now "
            "WINDOW w AS (PARTITION BY business_id ORDER BY arrived_at NULLS FIRST)")


# Reference statement (DuckDB), used by the tests.
DIMENSION_HISTORY_SQL = (
    f"WITH {LANDED}, " + ", ".join(
        f"{name}_rows AS (SELECT *, CAST(NULL AS TIMESTAMP) AS arrived_at FROM {RULES[name].feed.bronze_table} "
        f"UNION ALL {landed_bronze(RULES[name].feed.landing_name, RULES[name].feed.columns, 'arrived_at')})" for name in DIMENSIONS)
    + " " + " UNION ALL ".join(f"SELECT * FROM ({_versions_sql(name)})" for name in DIMENSIONS))
