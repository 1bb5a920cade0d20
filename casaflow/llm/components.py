"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casaflow.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (columns a, b) is connected with.

    Returns node and component for all nodes but the smallest of each
    component. Each round joins every node's larger neighbours, then its smaller
    ones, to the smallest node around it, until every component is a star;
    the number of rounds grows with the logarithm of the longest way. Links
    between equal or null nodes are ignored.
    """
    stars = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    state = _state(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        around = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.join(around, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = stored(smaller.unionByName(least.withColumnRenamed("least", "b")).distinct(), "links")
        before, state = state, _state(stars)
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _state(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return row[0], row[1]
