"""Duplicate-key reports that scale with hot keys.

A report row lists every raw value of its group, repeats included.  Instead
of collecting each group's rows, equal rows are first folded to one with a
count — a partial aggregate, so a key holding a third of the table ships one
small row per distinct row and map task.  Each group then collects only its
distinct rows and repeats their values as text, so no array ever holds every copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_groups(df: DataFrame, key: str, listed: Sequence[tuple[str, str]],
                     count_name: str = "record_count", sep: str = " | ") -> DataFrame:
    """Groups of ``key`` with two or more rows.

    ``listed`` pairs a raw column with the output column that joins its values
    (NULLs skipped, code-point order, repeats kept, '' when all are NULL).
    Output: ``key``, the listed columns, ``count_name``.
    """
    names = [f"_v{i}" for i in range(len(listed))]
    folded = df.select(F.col(key), *[F.col(c).alias(n) for n, (c, _) in zip(names, listed)]).groupBy(key, *names).agg(
        F.count(F.lit(1)).alias("_n"))
    grouped = folded.groupBy(key).agg(F.sum("_n").alias(count_name), F.collect_list(F.struct("_n", *names)).alias("_rows")).where(
        F.col(count_name) >= 2)

    def joined(name: str):
        """The values of one listed column in order, each as often as it came."""
        repeated = F.transform("_rows", lambda r: F.struct(r[name].alias("v"), r["_n"].alias("n")))
        values = F.array_sort(F.filter(repeated, lambda x: x["v"].isNotNull()))
        return F.array_join(F.transform(values, lambda x: F.concat(
            x["v"], F.repeat(F.concat(F.lit(sep), x["v"]), (x["n"] - 1).cast("int")))), sep)

    return grouped.select(key, *[joined(n).alias(out) for n, (_, out) in zip(names, listed)], count_name)
