"""Apply landed CSV files to a cleansed table as upserts, in arrival order.

The table starts from the raw feed table; landed files are then applied in
batches by arrival time (a month by default).  Batches are appended, and reading
chooses each key's row with the feed's winner rule, so the result equals the
cleansing of all rows together, whatever the batching.  Processed files are
recorded; a restart skips them, and a batch applied again after a stop (applied
but not yet recorded) changes nothing.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.plans.silver import RULES
from larder.session import ensure_checkpoint_dir, job_dir
from larder.sources.landing import landed_rows
from larder.sources.tables import read_bronze, read_table
from larder.streaming.held_rows import AppendedRows, HeldRows

LOG_SCHEMA = "file_name string, arrived_at timestamp, batch string"
# Stands for the raw table in the record of processed files.
RAW_TABLE = ""


class LandedUpserts:
    """Held rows of one feed and the record of the files applied to it."""

    def __init__(self, spark: SparkSession, feed_name: str, base: str):
        self.spark = spark
        self.rule = RULES[feed_name]
        self.held = HeldRows(spark, os.path.join(base, "held"), self.rule)
        self.log = AppendedRows(spark, os.path.join(base, "file_log"), LOG_SCHEMA)

    def start(self, bronze: DataFrame) -> None:
        """Begin with the raw feed table, once."""
        if self.log.read().where(F.col("file_name") == RAW_TABLE).isEmpty():
            self.held.add(bronze)
            self.log.append(self.spark.createDataFrame([(RAW_TABLE, None, "start")], LOG_SCHEMA))

    def apply(self, lines: DataFrame, unit: str = "month") -> list[str]:
        """Apply the feed's landed files not yet recorded, batch by batch in arrival order."""
        mine = lines.where(F.col("feed") == self.rule.feed.landing_name)
        batch = F.date_format(F.date_trunc(unit, "arrived_at"), "yyyy-MM-dd HH:mm:ss")
        files = (mine.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at")).withColumn("batch", batch)
                 .join(self.log.read().select("file_name"), "file_name", "left_anti").checkpoint())
        order = [r.batch for r in files.select("batch").distinct().orderBy("batch").collect()]
        # Lines find their batch once, not again for every batch.
        new = mine.join(files.select("file_name", "batch"), "file_name").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for b in order:
                self.held.add(landed_rows(new.where(F.col("batch") == b).drop("batch"), self.rule.feed))
                self.log.append(files.where(F.col("batch") == b).select("file_name", "arrived_at", "batch"))
        finally:
            new.unpersist()
        return order


def upsert_landed(spark: SparkSession, source_dir: str, feed_name: str, base: str | None = None,
                  unit: str = "month") -> DataFrame:
    """The cleansed table of one feed after its raw table and all landed files."""
    ensure_checkpoint_dir(spark)
    job = LandedUpserts(spark, feed_name, base or job_dir(spark, f"upserts-{feed_name}", source_dir))
    job.start(read_bronze(spark, source_dir, job.rule.feed))
    job.apply(read_table(spark, source_dir, "landing_csv_lines"), unit)
    return job.held.read()


def landing_upsert_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales headers after applying landed transaction files in arrival order."""
    return upsert_landed(spark, source_dir, "sales_transactions")


def landing_upsert_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines after applying landed order-line files in arrival order."""
    return upsert_landed(spark, source_dir, "order_lines")
