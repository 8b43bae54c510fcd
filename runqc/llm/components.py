"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runqc.llm.tasks import Staged


def _stars(links: DataFrame) -> DataFrame:
    """Link every node's neighbours above it to the lowest node around it."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    lowest = both.groupBy("high").agg(F.min("low").alias("root"))
    joined = both.join(lowest, "high").where("low > high")
    return joined.select(F.col("low").alias("high"), F.least("root", "high").alias("low")).distinct()


def _shortcuts(links: DataFrame) -> DataFrame:
    """Link every node and its lower neighbours to the lowest of them."""
    lowest = links.groupBy("high").agg(F.min("low").alias("root"))
    joined = links.join(lowest, "high")
    moved = joined.where("low > root").select(F.col("low").alias("high"), F.col("root").alias("low"))
    return moved.unionByName(lowest.select("high", F.col("root").alias("low"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """The lowest node of each linked node's component, as (high, low) rows.

    ``links`` has rows (high, low) with high > low.  Each round moves links to
    lower nodes and keeps components; the rounds end when nothing moves, after
    about log(longest path) of them.  No round gathers a node's neighbours in
    one place: only minima and joins are used.
    """
    state, before = Staged(links.distinct(), "links"), None
    while True:
        now = state.rows.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return state.rows
        previous, before = state, now
        state = Staged(_shortcuts(_stars(state.rows)), "links")
        previous.delete()
