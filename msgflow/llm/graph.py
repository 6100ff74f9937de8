"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.llm.tables import join_grouped, staged


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: columns ``id``, ``component``.

    ``links`` has columns ``a`` and ``b``; direction, repeats and links of an
    id with itself do not matter. Ids that are the smallest of their component
    are left out, as are ids without links.

    Alternates two steps until nothing changes: every id hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. The number of
    rounds grows with the logarithm of the longest chain, and no step gathers
    the neighbours of an id.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("low"))
    edges, before = staged(pairs.distinct(), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "low"))).first()
        if state == before or state[0] == 0:
            return edges.select("id", F.col("low").alias("component"))
        before = state
        lowest = edges.groupBy("id").agg(F.min("low").alias("root"))
        up = join_grouped(edges, lowest.withColumnRenamed("id", "low"), "low", "left")
        up = up.select("id", F.coalesce("root", "low").alias("low"))
        lowest = up.groupBy("id").agg(F.min("low").alias("root"))
        down = join_grouped(up, lowest, "id")
        sides = F.explode(F.array(F.struct("id", F.col("root").alias("low")), F.struct(F.col("low").alias("id"), F.col("root").alias("low"))))
        edges = staged(down.select(sides.alias("e")).select("e.*").where("id <> low").distinct(), "links")
