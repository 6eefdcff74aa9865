"""Ranks and running totals over a whole table, without sorting it in one task."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.session import ensure_checkpoint_dir


def ranked_totals(df: DataFrame, order: list[Column], amount: str) -> DataFrame:
    """Add ``rank`` (from 1) and ``before``, the sum of ``amount`` over all rows ranked before.

    ``order`` must be total and ``amount`` a decimal that is never NULL.  Rows are
    spread over the tasks by range; what the driver gets is one count and sum per task.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # The checkpoint fixes the sampled bounds of the ranges.
    ranges = df.repartitionByRange(*order).select("*", F.spark_partition_id().alias("_range")).checkpoint()
    totals = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("n"), F.sum(amount).alias("total")).orderBy("_range").collect()
    wide = "decimal(38,2)"
    earlier = list(zip((r._range for r in totals), accumulate((r.n for r in totals), initial=0), accumulate((r.total for r in totals), initial=0)))
    offsets = df.sparkSession.createDataFrame([(r, n, str(total)) for r, n, total in earlier], "_range int, _n bigint, _total string")
    within = Window.partitionBy("_range").orderBy(*order)
    sums = F.coalesce(F.sum(amount).over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (ranges.join(F.broadcast(offsets), "_range")
            .select(*df.columns, (F.col("_n") + F.row_number().over(within)).alias("rank"), (F.col("_total").cast(wide) + sums).cast(wide).alias("before")))
