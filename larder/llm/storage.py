"""Results that later jobs build on, and the disk that jobs leave in use."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from larder.session import ensure_checkpoint_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Delete each job's shuffle files when it ends, for as long as the block runs.

    For operators of many steps that each store their result: nothing reads the
    files again, and otherwise they stay until Spark's cleaner finds them.
    """
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)


def stored(rows: DataFrame) -> DataFrame:
    """Write rows to the shared folder and read them back.

    Later jobs do not repeat the work, and a join with the result can split hot keys.
    """
    folder = f"{ensure_checkpoint_dir(rows.sparkSession)}/step-{uuid.uuid4()}"
    with shuffles_freed(rows.sparkSession):
        rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
