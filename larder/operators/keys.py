"""Surrogate keys numbered 1..N in business-key order, without a global window.

A window with no partition would pull the whole table into one task.  This
operator range-partitions on the business key, sorts within partitions and
checkpoints the result to the session's reliable checkpoint folder, which
fixes the sampled range bounds and cuts the lineage.  It then counts rows per
partition and turns the counts into one offset per partition; the offsets
(one number per partition, so bounded by the partition count) become a
literal array, and each row's key is its partition's offset plus its
position inside the partition.  The input is cached while the range bounds
are sampled, so the upstream plan runs once, and released afterwards.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import ensure_checkpoint_dir


def assign_surrogate_key(df: DataFrame, business_key: str, key_name: str) -> DataFrame:
    """Add ``key_name`` (bigint) numbering rows 1..N by ``business_key``.

    ``business_key`` must be unique and non-NULL; strings sort by code point.
    The new column comes first, the others keep their order.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ranged = cached.repartitionByRange(F.col(business_key)).sortWithinPartitions(business_key)
        fixed = ranged.checkpoint(eager=True)
    finally:
        cached.unpersist()
    counts = {r[0]: r[1] for r in fixed.groupBy(F.spark_partition_id()).count().collect()}
    parts = fixed.rdd.getNumPartitions()
    sizes = [counts.get(p, 0) for p in range(parts)]
    offsets = [0] + list(accumulate(sizes))[:-1]
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets] or [F.lit(0).cast("bigint")]),
                          F.spark_partition_id() + 1)
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return fixed.select((offset + position + 1).cast("bigint").alias(key_name), *[F.col(c) for c in df.columns])
