"""Judge page captures by the URL lists that were in force when they were fetched.

Dated list entries become validity intervals, and every capture is joined to the
intervals of its host, the domains above it and the folders of its path that
hold its day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity(entries: DataFrame) -> DataFrame:
    """Intervals ``list, pattern, valid_from, valid_to`` from dated list changes.

    ``entries`` has ``list, pattern, day`` and ``listed``, true where the pattern
    was added and false where it was removed.  ``valid_to`` is exclusive and null
    while the entry stands.  Changes of one day count as one, and an addition
    among them wins; rows with a null are ignored.  A pattern thus has at most
    one row a day, however often the feed repeats it.
    """
    days = (entries.select("list", F.lower(F.trim("pattern")).alias("pattern"), "day", "listed").dropna()
            .groupBy("list", "pattern", "day").agg(F.max("listed").alias("listed")))
    following = F.lead("day").over(Window.partitionBy("list", "pattern").orderBy("day"))
    return days.withColumn("valid_to", following).filter("listed").select("list", "pattern", F.col("day").alias("valid_from"), "valid_to")


def url_patterns(url: Column) -> Column:
    """What a list could name to match a URL: its host, each domain above it, each folder.

    ``https://a.b.org/x/y?q`` gives ``a.b.org, b.org, org, a.b.org/x, a.b.org/x/y``.
    Text without a host gives an empty array.
    """
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    path = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    labels, folders = F.split(host, r"\."), F.filter(F.split(F.lower(path), "/"), lambda p: p != "")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    below = F.transform(folders, lambda _, i: F.concat(host, F.lit("/"), F.array_join(F.slice(folders, F.lit(1), i + 1), "/")))
    return F.when(host != "", F.array_distinct(F.concat(domains, below))).otherwise(F.array().cast("array<string>"))


def judged_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Every capture with the lists that held it on the day of its fetch.

    ``captures`` has ``page_id, url, fetched_on``.  Returns these with
    ``blocked`` and ``matches``, the sorted ``list:pattern`` entries in force.
    Captures without a URL, host or day match nothing; equal captures give one
    row.  Patterns hold at most one interval for a day, so a popular domain adds
    one row for each of its captures and can be split by adaptive execution.
    """
    keyed = captures.select("page_id", "url", "fetched_on").withColumn("pattern", F.explode_outer(url_patterns(F.col("url"))))
    spans = validity(entries)
    in_force = ((keyed.pattern == spans.pattern) & (keyed.fetched_on >= spans.valid_from)
                & (spans.valid_to.isNull() | (keyed.fetched_on < spans.valid_to)))
    match = F.when(spans.list.isNotNull(), F.concat(spans.list, F.lit(":"), spans.pattern))
    return (keyed.join(spans, in_force, "left").select("page_id", "url", "fetched_on", match.alias("match"))
            .groupBy("page_id", "url", "fetched_on").agg(F.sort_array(F.collect_set("match")).alias("matches"))
            .select("page_id", "url", "fetched_on", (F.size("matches") > 0).alias("blocked"), "matches"))
