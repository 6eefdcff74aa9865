"""CSV feed files read straight from a landing folder.

Fields bind by position to a declared all-text schema (never inferred); the
header line is skipped, ``"`` quotes and escapes, spaces around fields are
dropped, rows with too few or too many fields are skipped, and ``NULL``,
``null`` or an empty field load as NULL (``#N/A`` and ``NA`` stay text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources.tables import text_schema

# Field values that load as NULL.
CSV_NULL_TOKENS = ["NULL", "null", ""]


def read_feed_csv(spark: SparkSession, path: str, feed) -> DataFrame:
    """One feed's CSV files as an all-text DataFrame in feed column order.

    Parser column pruning is switched off for this session, because with it a
    narrow read or a count would see the malformed rows that a full read drops.
    """
    spark.conf.set("spark.sql.csv.parser.columnPruning.enabled", "false")
    raw = (spark.read.schema(text_schema(feed.columns))
           .option("header", True).option("quote", '"').option("escape", '"')
           .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True)
           .option("mode", "DROPMALFORMED").option("nullValue", "\u0000")
           .option("emptyValue", "").csv(path))
    return raw.select(*[F.when(~F.col(c).isin(*CSV_NULL_TOKENS), F.col(c)).alias(c) for c in feed.columns])
