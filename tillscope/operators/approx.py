"""Approximate statistics with bounded error, computed in one aggregate pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.time import month_start
from tillscope.operators import customers as C
from tillscope.sources.tables import Tables


def approx_distinct_customers_by_store_month(t: Tables, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per store and month (relative error ``rsd``)."""
    tx = t.transactions.where(F.col("transaction_datetime").isNotNull()).join(
        t.cards.select("customer_card_id", "customer_id"), "customer_card_id"
    )
    return tx.groupBy("transaction_store_id", month_start("transaction_datetime").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd=rsd).cast("long").alias("approx_customers")
    )


def approx_check_quantiles(t: Tables, accuracy: int = 10_000) -> DataFrame:
    """10th, 50th and 90th percentile of receipt totals per store, rank error about 1 / ``accuracy``."""
    q = F.percentile_approx(F.col("transaction_summ").cast("double"), [0.1, 0.5, 0.9], accuracy)
    return t.transactions.groupBy("transaction_store_id").agg(q.alias("__q")).select(
        "transaction_store_id",
        F.col("__q")[0].alias("q10"),
        F.col("__q")[1].alias("q50"),
        F.col("__q")[2].alias("q90"),
    )


def approx_average_check_segment(t: Tables, accuracy: int = 10_000) -> DataFrame:
    """Average-check bands from approximate cut values instead of an exact global rank.

    The values at the 10% and 35% marks from the top come from one
    ``percentile_approx`` aggregate; only customers within about
    ``1 / accuracy`` of a cut can land on the other side of it.
    """
    avg = C.average_check(t)
    cuts = avg.select(
        F.percentile_approx("customer_average_check", [0.9, 0.65], accuracy).alias("__c")
    ).scalar()
    v = F.col("customer_average_check")
    label = F.when(v >= cuts[0], F.lit("High")).when(v >= cuts[1], F.lit("Medium")).otherwise(F.lit("Low"))
    return avg.select("customer_id", "customer_average_check", label.alias("customer_average_check_segment"))
