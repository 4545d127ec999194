"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_risk.session import checkpoint_root


def _least(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, of every linked node.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and links of
    a node to itself do not matter. Alternates two steps until nothing changes:
    every node hands its larger neighbours, then its smaller ones, over to the
    least node that it knows. The number of rounds grows with the logarithm of the
    longest chain. Each round is checkpointed, and no link reaches the driver.
    """
    checkpoint_root(links.sparkSession)
    down = (links.filter("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .distinct().checkpoint())
    before = None
    while True:
        state = down.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"),
                         F.expr("bit_xor(xxhash64(b, a))")).first()
        if state == before or state[0] == 0:
            break
        before = state
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (both.join(_least(both), "a").filter("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        smaller = larger.join(_least(larger), "a")
        down = (smaller.select("a", F.col("least").alias("b"))
                .unionByName(smaller.filter("b > least")
                             .select(F.col("b").alias("a"), F.col("least").alias("b")))
                .distinct().checkpoint())
    roots = down.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return down.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
