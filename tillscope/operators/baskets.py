"""Which product groups are bought together in one receipt.

Receipts that hold the same groups are counted as one basket first.  Pairs are
then counted per distinct basket, so the work follows the pairs that were bought
together, not all pairs of the catalogue, however many groups it has.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.materialize import materialize
from tillscope.sources.tables import Tables


def receipt_baskets(t: Tables) -> DataFrame:
    """(transaction_id, items): the distinct groups of each existing receipt that has any, ascending."""
    groups = t.checks.select("transaction_id", "sku_id").join(t.skus.select("sku_id", "group_id"), "sku_id")
    held = groups.where(F.col("group_id").isNotNull()).join(t.transactions.select("transaction_id"), "transaction_id", "left_semi")
    return held.groupBy("transaction_id").agg(F.array_sort(F.collect_set("group_id")).alias("items"))


def group_pair_lift(t: Tables) -> DataFrame:
    """Support, confidence both ways and lift of every pair of groups bought together."""
    baskets = materialize(receipt_baskets(t).groupBy("items").agg(F.count(F.lit(1)).alias("receipts")))
    total = baskets.select(F.sum("receipts")).scalar()
    first = baskets.select("items", "receipts", F.posexplode("items").alias("__at", "group_id_1"))
    later = F.slice("items", F.col("__at") + 2, F.size("items"))
    pairs = first.select("receipts", "group_id_1", F.explode(later).alias("group_id_2"))
    pairs = pairs.groupBy("group_id_1", "group_id_2").agg(F.sum("receipts").alias("together"))

    def holding(side: int) -> DataFrame:
        return first.groupBy(F.col("group_id_1").alias(f"group_id_{side}")).agg(F.sum("receipts").alias(f"n_{side}"))

    together = F.col("together")
    return pairs.join(holding(1), "group_id_1").join(holding(2), "group_id_2").select(
        "group_id_1",
        "group_id_2",
        "together",
        (together / total).alias("support"),
        (together / F.col("n_1")).alias("confidence_1_to_2"),
        (together / F.col("n_2")).alias("confidence_2_to_1"),
        ((together * total).cast("double") / (F.col("n_1") * F.col("n_2")).cast("double")).alias("lift"),
    )


def frequent_group_sets(t: Tables, min_support: float = 0.01) -> DataFrame:
    """Every set of groups held together by at least ``min_support`` of the receipts (FP-growth)."""
    baskets = receipt_baskets(t)
    total = baskets.select(F.count(F.lit(1))).scalar()
    # Mine slightly below the threshold, then apply the exact threshold.
    model = FPGrowth(itemsCol="items", minSupport=max(min_support * (1 - 1e-9), 0.0), minConfidence=1.0).fit(baskets)
    sets = model.freqItemsets
    return sets.where(F.col("freq") >= total * F.lit(float(min_support))).select(
        F.array_sort("items").alias("group_ids"),
        F.size("items").cast("long").alias("size"),
        F.col("freq").cast("long").alias("receipts"),
        (F.col("freq") / total).alias("support"),
    )
