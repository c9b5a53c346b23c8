"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.llm.scratch import saved


def connected(links: DataFrame) -> DataFrame:
    """(doc_id, component_id) for every document in `links` (doc_id, other).

    Each round links all neighbours of a document to the smallest among them, first
    those above it, then those below. Stars remain, whose centre names the component.
    The number of rounds grows with the logarithm of the longest chain of links. No
    group is gathered: a round is two minimum aggregations and two joins.
    """
    edges = saved(links.select(F.greatest("doc_id", "other").alias("u"), F.least("doc_id", "other").alias("v")).where("u != v").distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        above = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = saved(above.where("u != v").distinct(), "links-above")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        joined = large.join(least, "u")
        below = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(joined.select("u", F.col("m").alias("v")))
        small = saved(below.where("u != v").distinct(), "links-below")
        changed = small.exceptAll(edges).isEmpty() and edges.exceptAll(small).isEmpty()
        edges = small
        if changed:
            return edges.toDF("doc_id", "component_id")
