"""Profiles of the raw feeds: what their columns hold, and how that changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.cleansing import NUMBER_PATTERN, full_match, trim_spaces
from larder.plans.feeds import FEEDS
from larder.sources.tables import read_bronze


def column_profile(rows: DataFrame, table_name: str) -> DataFrame:
    """One row per text column of a table, also when the table is empty.

    Equal values are counted first, within each task before the shuffle, so each
    distinct value is looked at once and a very common one costs no more than others.
    """
    # The row with count 0 stands for each column of an empty table.
    values = rows.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in rows.columns])).alias("_v"))
    columns = rows.sparkSession.createDataFrame([(c, None, 0) for c in rows.columns], "column_name string, value string, n bigint")
    counted = values.groupBy("_v.column_name", "_v.value").agg(F.count(F.lit(1)).alias("n")).unionByName(columns)
    value, trimmed, n = F.col("value"), trim_spaces("value"), F.col("n")

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, n)), F.lit(0)).cast("bigint")

    # The smallest pair has the highest count and, among equal counts, the smallest value.
    top = F.min(F.when(value.isNotNull(), F.struct((-n).alias("n"), value.alias("value"))))
    return counted.groupBy("column_name").agg(
        F.sum("n").alias("row_count"), total(value.isNull()).alias("null_count"), total(trimmed == "").alias("blank_count"),
        total((trimmed != "") & (trimmed != value)).alias("padded_count"), total(full_match(trimmed, NUMBER_PATTERN)).alias("numeric_count"),
        F.count("value").alias("distinct_count"), F.min(F.length("value")).alias("min_length"), F.max(F.length("value")).alias("max_length"),
        top.alias("_top")).select(
        F.lit(table_name).alias("table_name"), "*", F.col("_top.value").alias("top_value"),
        F.coalesce(-F.col("_top.n"), F.lit(0)).cast("bigint").alias("top_count")).drop("_top")


def bronze_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of every column of the eight raw feeds."""
    return reduce(DataFrame.unionByName, [column_profile(read_bronze(spark, source_dir, feed), feed.bronze_table) for feed in FEEDS])


def _column_sql(table: str, column: str) -> str:
    trimmed = f"trim({column}, ' ')"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count, "
            f"count(*) FILTER ({trimmed} = '') AS blank_count, count(*) FILTER ({trimmed} <> '' AND {trimmed} <> {column}) AS padded_count, "
            f"count(*) FILTER (regexp_full_match({trimmed}, '{NUMBER_PATTERN}')) AS numeric_count, count(DISTINCT {column}) AS distinct_count, "
            f"min(length({column})) AS min_length, max(length({column})) AS max_length, "
            f"(SELECT {column} FROM {table} WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_value, "
            f"coalesce((SELECT count(*) FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} ORDER BY 1 DESC LIMIT 1), 0) AS top_count FROM {table}")


# Reference statement (DuckDB), used by the tests.
BRONZE_COLUMN_PROFILE_SQL = " UNION ALL ".join(_column_sql(feed.bronze_table, column) for feed in FEEDS for column in feed.columns)
