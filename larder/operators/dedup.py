"""Keep one winning row per business key.

The winner is the first row of its key under a total order: the feed's
preference tests first, then every raw column in feed order, ascending by
code point with NULLs last.  A total order makes the result independent of
row order and partitioning.

``keep_winner`` filters on ``row_number() = 1``; Catalyst turns that into a
partial ``WindowGroupLimit`` before the shuffle, so each map task forwards at
most one row per key and a key holding a third of the table still moves one
row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANK = "_winner_rank"

# Ends a value in packed text; inside values, MARK follows it.
END, MARK = "\0", "~"


def raw_order(columns: Sequence[str]) -> list[Column]:
    """Tie-breaking order: raw columns ascending by code point, NULLs last."""
    return [F.col(c).asc_nulls_last() for c in columns]


def prefer(*tests: Column) -> Column:
    """Rank value putting rows that pass the first test first, among equals those that pass the next, and so on.

    Preference values are never NULL and smaller is better, so they can be
    used both as sort keys and inside a comparable struct.
    """
    value = F.lit(0)
    for test in tests:
        value = value * 2 + F.when(test, F.lit(0)).otherwise(F.lit(1))
    return value


def newest_first(date: Column) -> Column:
    """Rank value putting later dates first; a missing date goes last."""
    return F.coalesce(-F.datediff(date, F.lit("1970-01-01").cast("date")), F.lit(2 ** 31 - 1))


def comparable(columns: Sequence[str]) -> list[Column]:
    """Raw columns as struct fields that compare like ascending, NULLs last."""
    return [F.struct(F.col(c).isNull().alias("n"), F.coalesce(F.col(c), F.lit("")).alias("v")).alias(c)
            for c in columns]


def packed(*values: Column) -> Column:
    """Text values as one text that sorts like them: by code point, NULLs last.

    Rows to sort or move take about half the memory with one column in place of many.
    """
    return F.concat_ws(END, *[F.coalesce(F.concat(F.lit("0"), F.replace(v, F.lit(END), F.lit(END + MARK))), F.lit("1"))
                              for v in values])


def unpacked(text: Column, count: int) -> list[Column]:
    """The ``count`` values that ``packed`` joined."""
    cells = F.split(text, f"\\x00(?!{MARK})")
    return [F.when(F.startswith(cells[i], F.lit("0")), F.replace(F.substr(cells[i], F.lit(2)), F.lit(END + MARK), F.lit(END)))
            for i in range(count)]


def keep_winner(df: DataFrame, key: str | list[str], order: Sequence[Column]) -> DataFrame:
    """One row per value of the ``key`` column or columns: the first under ``order``."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(RANK, F.row_number().over(w)).where(F.col(RANK) == 1).drop(RANK)
