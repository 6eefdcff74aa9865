"""Exact order statistics of a large column, without sorting it in one task."""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.session import ensure_checkpoint_dir


def values_at(df: DataFrame, column: str, places: list[int]) -> list:
    """The values that stand at the given places (from 1) when ``column`` is sorted ascending.

    NULLs don't count; every place must exist.  Equal values are counted first, and
    the distinct ones are spread over the tasks by range.  One total per task tells
    in which range each place lies, and only those ranges are summed up further.
    """
    if not places:
        return []
    ensure_checkpoint_dir(df.sparkSession)
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    # The checkpoint fixes the sampled bounds of the ranges.
    ranges = counts.repartitionByRange("value").select("*", F.spark_partition_id().alias("range")).checkpoint()
    totals = ranges.groupBy("range").agg(F.sum("n").alias("n")).orderBy("range").collect()
    reached = list(accumulate(r.n for r in totals))
    inside = [bisect_left(reached, place) for place in places]
    reach = F.sum("n").over(Window.partitionBy("range").orderBy("value"))
    found = []
    for place, i in zip(places, inside):
        left = place - (reached[i] - totals[i].n)
        found.append(ranges.where(F.col("range") == totals[i].range).select("value", reach.alias("reach"))
                     .where(F.col("reach") >= left).agg(F.min("value")).first()[0])
    return found
