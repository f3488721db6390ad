"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from forklens.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """(k, component) for every end of a link (a, b): the smallest end it can reach.

    Each round a node takes the smallest label among its neighbours' and its own, then the
    label of that label, so chains shorten by doubling.  Ends when no label changes.
    """
    ends = F.explode(F.array(*[F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x, y in ("ab", "ba", "aa", "bb")]))
    both = cut_lineage(links.select(ends.alias("e")).select("e.*").distinct())
    labels = cut_lineage(both.groupBy(F.col("a").alias("k")).agg(F.min("b").alias("component")))
    while True:
        own = F.max(F.when(F.col("a") == F.col("b"), F.col("component")))
        near = both.join(labels.withColumnRenamed("k", "b"), "b").groupBy("a").agg(F.min("component").alias("to"), own.alias("was"))
        jump = labels.toDF("to", "next")
        new = near.join(jump, "to").select(F.col("a").alias("k"), F.least("to", "next").alias("component"), "was")
        seen = Observation()
        new = cut_lineage(new.observe(seen, F.count_if(F.col("component") != F.col("was")).alias("changed")))
        labels = new.select("k", "component")
        if not seen.get["changed"]:
            return labels
