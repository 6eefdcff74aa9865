"""Connected components of a link table, by joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import ensure_checkpoint_dir


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each node ``u`` and the smallest node among ``u`` and its partners ``v``."""
    return links.groupBy("u").agg(F.least("u", F.min("v")).alias("root"))


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node of its component.

    ``links`` has two columns of one orderable type; rows with a null and links
    of a node to itself are ignored.  Returns ``node, component``.  Every round
    hangs each node's larger partners, then its smaller ones, under the
    smallest node it knows, until nothing changes; the rounds grow with the
    logarithm of the longest chain.  A node with very many links is only
    aggregated and joined to one row, which adaptive execution can split.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns
    links = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") > F.col("v"))).distinct().checkpoint())
    before = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Larger partners move to the smallest node known to both.
        links = (both.join(_to_smallest(both), "u").filter("v > u")
                 .select(F.col("v").alias("u"), F.col("root").alias("v")).distinct())
        # Smaller partners and the node itself do the same.
        roots = _to_smallest(links)
        links = (links.join(roots, "u").select(F.col("v").alias("u"), F.col("root").alias("v"))
                 .union(roots.select("u", F.col("root").alias("v"))).filter("u > v").distinct().checkpoint())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(links.select("v", "v").distinct()))
