"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsight.llm.shared import store


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "near"))).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Smallest reachable node (``component``) of every linked ``node`` but the smallest itself.

    Alternates two steps that hang nodes on smaller ones: first each node's
    larger neighbours on the smallest around it, then its smaller ones. The
    number of rounds grows with the logarithm of the nodes; each is written to
    shared storage, and nothing but a count and a checksum reaches the driver.
    """
    pair = [F.greatest(left, right).alias("node"), F.least(left, right).alias("near")]
    edges = store(links.select(*pair).filter("node != near").distinct(), "components")
    before = None
    while (state := _state(edges)) != before and state[0]:
        before = state
        both = edges.union(edges.select("near", "node"))
        least = both.groupBy("node").agg(F.min("near").alias("least")).withColumn("least", F.least("node", "least"))
        larger = (both.join(least, "node").filter("near > node")
                  .select(F.col("near").alias("node"), F.col("least").alias("near")).distinct())
        least = larger.groupBy("node").agg(F.min("near").alias("least"))
        hung = F.explode(F.array(F.struct("node", "least"), F.struct(F.col("near").alias("node"), "least"))).alias("edge")
        edges = store(larger.join(least, "node").select(hung).select("edge.node", F.col("edge.least").alias("near"))
                      .filter("node != near").distinct(), "components")
    return edges.withColumnRenamed("near", "component")
