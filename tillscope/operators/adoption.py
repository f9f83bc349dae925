"""The orders in which customers take up product groups."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.materialize import materialize
from tillscope.operators.customers import customer_transactions
from tillscope.sources.tables import Tables


def group_starts(t: Tables) -> DataFrame:
    """(customer_id, group_id, start): when each customer first bought from each group; undated receipts don't count."""
    receipts = customer_transactions(t).where("transaction_datetime is not null")
    receipts = receipts.select("customer_id", "transaction_id", "transaction_datetime")
    bought = receipts.join(t.checks.select("transaction_id", "sku_id"), "transaction_id").join(t.skus.select("sku_id", "group_id"), "sku_id")
    return bought.where("group_id is not null").groupBy("customer_id", "group_id").agg(F.min("transaction_datetime").alias("start"))


def adoption_sequences(starts: DataFrame, min_support: float = 0.02) -> DataFrame:
    """(group_ids, customers, support, confidence): every order of two or more groups that enough customers follow.

    A customer follows a sequence if they started with its groups one after another;
    other groups may come in between, and groups started at the same moment have no order.
    ``customers`` is at least ``min_support`` of all customers with a start.
    ``confidence`` is their share of those who follow the sequence without its last group.

    Sequences grow by one group at a time.  Leaving out any group of a frequent sequence
    gives a frequent one, so only those are extended whose two ends are frequent, and a
    customer is carried on only with the sequences that they follow.
    """
    starts = materialize(starts)
    everyone = starts.select("customer_id").distinct().count()
    least = max(1, math.ceil(Fraction(str(min_support)) * everyone))

    def frequent(follows: DataFrame) -> DataFrame:
        return materialize(follows.groupBy("group_ids").agg(F.count(F.lit(1)).alias("customers")).where(F.col("customers") >= least))

    follows = starts.select("customer_id", F.array("group_id").alias("group_ids"), F.col("start").alias("reached"))
    common = frequent(follows)
    follows = follows.join(common, "group_ids", "left_semi")
    next_starts = starts.join(common.select(F.col("group_ids")[0].alias("group_id")), "group_id", "left_semi")
    levels = [common]
    while not levels[-1].isEmpty():
        longer = follows.join(next_starts, "customer_id").where("start > reached")
        longer = longer.select("customer_id", F.concat("group_ids", F.array("group_id")).alias("group_ids"), F.col("start").alias("reached"))
        if len(levels) > 1:
            heads = levels[-1].select("group_ids", F.expr("slice(group_ids, 2, size(group_ids) - 1)").alias("shared"))
            tails = levels[-1].select(F.expr("slice(group_ids, 1, size(group_ids) - 1)").alias("shared"), F.element_at("group_ids", -1).alias("last"))
            possible = heads.join(tails, "shared").select(F.concat("group_ids", F.array("last")).alias("group_ids"))
            longer = longer.join(possible, "group_ids", "left_semi")
        longer = materialize(longer)
        levels.append(frequent(longer))
        follows = longer.join(levels[-1], "group_ids", "left_semi")

    known = reduce(DataFrame.unionByName, levels)
    shorter = known.select(F.col("group_ids").alias("without_last"), F.col("customers").alias("candidates"))
    longer = known.where("size(group_ids) > 1").withColumn("without_last", F.expr("slice(group_ids, 1, size(group_ids) - 1)"))
    return longer.join(shorter, "without_last").select(
        "group_ids",
        "customers",
        (F.col("customers") / F.lit(everyone)).alias("support"),
        (F.col("customers") / F.col("candidates")).alias("confidence"),
    )
