"""Landed-file upserts equal the cleansing of raw and landed rows together."""

import os

import pytest

from pyspark.sql import functions as F

from larder.plans import landing
from larder.sources.tables import read_bronze


def test_lines_are_not_read_again_for_every_batch(spark, tmp_path):
    # Made-up files, one a month.
    rows = [("order_lines", f"f{m}.csv", 2, f"OL-{m},TRN-1,P1,1,2.00,,2.00", f"2025-{m:02}-01 00:00:00") for m in range(1, 9)]
    read = spark.sparkContext.accumulator(0)
    seen = F.udf(lambda line: read.add(1) is None, "boolean")
    lines = spark.createDataFrame(rows, "feed string, file_name string, line_number long, line string, arrived_at string")
    lines = lines.withColumn("arrived_at", F.col("arrived_at").cast("timestamp")).where(seen("line"))
    job = landing.LandedUpserts(spark, "order_lines", str(tmp_path))
    assert len(job.apply(lines)) == len(rows) == job.held.read().count()
    assert read.value <= 3 * len(rows)
