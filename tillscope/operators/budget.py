"""One cross-sell offer per customer, chosen so that all discounts together stay within a budget."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.materialize import materialize
from tillscope.operators.customers import primary_store
from tillscope.operators.groups import GroupInputs, _inputs, exact_metrics
from tillscope.operators.history import customer_receipts, sent_prices
from tillscope.sources.tables import Tables

#: Depth of every offer, as a share of the retail price.
DEPTH = Decimal("0.05")
_COST = "decimal(38,15)"
_CHAIN = f"array<struct<discount_cost:{_COST},profit:{_COST},sku_id:bigint,step:{_COST},worth:double>>"


def offer_candidates(t: Tables, max_churn: float = 3, inputs: GroupInputs | None = None) -> DataFrame:
    """(customer_id, sku_id, discount_cost, profit): what each customer could be offered at their primary store.

    These are SKUs that the customer bought there, of groups whose churn rate is at most
    ``max_churn``, if both the discount on one piece and the profit left after it are above 0.
    """
    # Written receipts would be read just once: of all metrics, only the churn rate is needed.
    churn = exact_metrics(t, _inputs(t, inputs, write=False)).where(F.col("group_churn_rate") <= F.lit(float(max_churn)))
    stores = materialize(primary_store(t).select("customer_id", F.col("customer_primary_store").alias("transaction_store_id")))
    there = customer_receipts(t).join(stores, ["customer_id", "transaction_store_id"], "left_semi")
    lines = t.checks.select("transaction_id", "sku_id").join(there, "transaction_id")
    bought = lines.select("customer_id", "transaction_store_id", "sku_id").distinct().join(t.skus.select("sku_id", "group_id"), "sku_id")
    skus = bought.join(churn.select("customer_id", "group_id").distinct(), ["customer_id", "group_id"], "left_semi")
    # Prices come last, so that they are not moved with SKUs that are no candidates.
    skus = skus.join(stores, ["customer_id", "transaction_store_id"]).join(sent_prices(t), ["transaction_store_id", "sku_id"])
    cost = (F.col("sku_retail_price") * F.lit(DEPTH)).cast(_COST)
    priced = skus.select("customer_id", "sku_id", "sku_retail_price", "sku_purchase_price", cost.alias("discount_cost"))
    margin = F.col("sku_retail_price") - F.col("sku_purchase_price")
    priced = priced.select("customer_id", "sku_id", "discount_cost", (margin - F.col("discount_cost")).cast(_COST).alias("profit"))
    return priced.where("discount_cost > 0 and profit > 0")


def _add(chain: Column, offer: Column) -> Column:
    """``chain`` with a dearer offer, without the offers that it makes pointless.

    The chain holds the offers worth choosing at some price of discount money, cheapest
    first.  ``worth`` is the profit that each unit of money brings when stepping up from
    the offer before; it falls along the chain.
    """

    def gain(profit: Column, cost: Column) -> Column:
        return (offer["profit"] - profit).cast("double") / (offer["discount_cost"] - cost).cast("double")

    kept = F.filter(chain, lambda one: one["worth"] > gain(one["profit"], one["discount_cost"]))
    last = F.try_element_at(kept, F.lit(-1))
    profit, cost = (F.coalesce(last[name], F.lit(0).cast(_COST)) for name in ("profit", "discount_cost"))
    step = (offer["discount_cost"] - cost).cast(_COST)
    added = F.array(F.struct(offer["discount_cost"], offer["profit"], offer["sku_id"], step, gain(profit, cost))).cast(_CHAIN)
    return F.when(gain(profit, cost) > 0, F.concat(kept, added)).otherwise(chain)


def offers_within_budget(candidates: DataFrame, budget: Decimal | float) -> DataFrame:
    """(customer_id, sku_id, discount_cost, profit): at most one of each customer's candidates, within ``budget``.

    Every customer starts without an offer and steps up to dearer ones.  Steps of all
    customers are taken in descending order of the profit that their money brings, until the
    next would exceed the budget.  The profit is therefore less than that of the best
    possible choice by at most the profit of one offer.

    Steps are dealt to tasks by ranges of that order, and their costs are summed within
    and then over the tasks, so no task sorts them all.
    """
    best = F.max_by(F.struct("discount_cost", "profit", "sku_id"), F.struct("profit", -F.col("sku_id"))).alias("offer")
    offers = candidates.groupBy("customer_id", "discount_cost").agg(best)
    chain = F.aggregate(F.array_sort(F.collect_list("offer")), F.array().cast(_CHAIN), _add)
    steps = offers.groupBy("customer_id").agg(chain.alias("chain")).select("customer_id", F.inline("chain"))
    order = [F.col("worth").desc(), F.col("customer_id").asc()]
    dealt = materialize(steps.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy("part").agg(F.sum("step").alias("cost"))
    parts = parts.select("part", F.coalesce(F.sum("cost").over(earlier), F.lit(0)).alias("before")).where(F.col("before") <= F.lit(budget))
    upto = F.sum("step").over(Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    taken = dealt.join(parts, "part").withColumn("spent", F.col("before") + upto).where(F.col("spent") <= F.lit(budget))
    last = F.max_by(F.struct("sku_id", "discount_cost", "profit"), "discount_cost").alias("offer")
    return taken.groupBy("customer_id").agg(last).select("customer_id", "offer.*")


def campaign_within_budget(t: Tables, max_churn: float = 3, budget: Decimal | float | None = None) -> DataFrame:
    """One offer per customer for a campaign; ``budget`` defaults to 2% of what all candidates would cost."""
    candidates = materialize(offer_candidates(t, max_churn))
    if budget is None:
        budget = (candidates.agg(F.sum("discount_cost")).first()[0] or Decimal(0)) * Decimal("0.02")
    depth = F.lit(float(DEPTH * 100)).alias("offer_discount_depth")
    money = [F.col(name).cast("double").alias(name) for name in ("discount_cost", "profit")]
    return offers_within_budget(candidates, budget).select("customer_id", "sku_id", depth, *money)
