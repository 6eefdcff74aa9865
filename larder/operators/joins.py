"""Joins that look up members of a dimension.

Whether a dimension is broadcast is left to Spark, which compares its size in
bytes with ``spark.sql.autoBroadcastJoinThreshold`` when it plans the join and
again when the dimension has been read.  Beyond that both sides shuffle, and
adaptive execution splits hot members such as the walk-in guest customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(fact: DataFrame, dim: DataFrame, fact_col: str, dim_col: str, take: list[str] | dict[str, str],
           how: str = "left") -> DataFrame:
    """Join ``fact.fact_col = dim.dim_col`` exactly and add the ``take`` columns.

    ``take`` lists columns of ``dim``, or maps new names to them.  ``how='left'``
    keeps unmatched fact rows with NULLs; ``'inner'`` drops them.
    """
    names = take.items() if isinstance(take, dict) else [(c, c) for c in take]
    d = dim.select(F.col(dim_col).alias("_lookup_id"), *[F.col(source).alias(name) for name, source in names])
    return fact.join(d, fact[fact_col] == d["_lookup_id"], how).drop("_lookup_id")
