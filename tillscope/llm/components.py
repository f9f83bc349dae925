"""Connected components of links between records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each linked node can reach.

    ``links`` has two columns of one orderable type, in any order and with
    repeats; rows with a null end or equal ends link nothing, and nodes without
    a link have no row.

    Each round points every node's larger neighbours at its smallest neighbour,
    then every node's smaller neighbours at the smallest of them.  Both keep
    what is connected, and the links become stars around the smallest nodes in
    a number of rounds that grows with the logarithm of the longest chain.
    Rounds end when the links no longer change.  All work is joins and minima,
    which are combined before the shuffle; each round is checkpointed.
    """
    a, b = links.columns
    edges = (
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(f"`{a}` is not null and `{b}` is not null and high > low")
        .distinct()
        .checkpoint()
    )
    before = None
    while (now := _digest(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy("high").agg(F.min("low").alias("least"))
        large = (
            edges.withColumnsRenamed({"high": "far", "low": "high"})
            .join(smallest, "high")
            .select(F.col("far").alias("high"), F.least("high", "least").alias("low"))
        )
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high")
        edges = (
            small.where("low > least")
            .select(F.col("low").alias("high"), F.col("least").alias("low"))
            .unionByName(least.withColumnRenamed("least", "low"))
            .distinct()
            .checkpoint()
        )
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _digest(edges: DataFrame) -> tuple:
    hashed = F.xxhash64("high", "low")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(hashed), F.sum(hashed.bitwiseAND(0xFFFFFFFF))).first())
