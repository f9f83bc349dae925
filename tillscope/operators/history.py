"""Purchase lines, purchase history and purchase periods per customer and group.

``purchase_lines`` is the one wide join of the data model; everything about
groups and offers aggregates it.  It is built from four disjoint parts so that
no outer join has to carry the hot house card on its preserved side:

1. lines: checks ⋈ transactions of owned cards, with the SKU's group and the
   store's price;
2. a transaction with no lines;
3. an owned card with no transactions;
4. a customer with no cards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.money import rate
from tillscope.functions.time import days_between
from tillscope.operators.customers import owned_cards
from tillscope.sources.schemas import SUM_MONEY
from tillscope.sources.tables import Tables

#: A price list of up to this many rows, about 150 MB in memory, is sent whole to where the receipt lines are.
SMALL_PRICE_LIST = 2_000_000

LINE_COLUMNS = [
    "customer_id",
    "transaction_id",
    "transaction_datetime",
    "transaction_store_id",
    "group_id",
    "sku_amount",
    "sku_id",
    "sku_retail_price",
    "sku_purchase_price",
    "sku_summ_paid",
    "sku_summ",
    "sku_discount",
]


def store_price(t: Tables) -> DataFrame:
    """One price row per (store, SKU) of a known SKU: the lowest retail, then the lowest purchase price."""
    known = t.store_prices.join(t.skus.select("sku_id"), "sku_id", "left_semi")
    best = known.groupBy("transaction_store_id", "sku_id").agg(
        F.min(F.struct("sku_retail_price", "sku_purchase_price")).alias("__p")
    )
    return best.select(
        "transaction_store_id",
        "sku_id",
        F.col("__p.sku_retail_price").alias("sku_retail_price"),
        F.col("__p.sku_purchase_price").alias("sku_purchase_price"),
    )


def has_small_price_list(t: Tables) -> bool:
    """Whether sending all prices to every executor is cheaper than dealing out the lines by store and SKU."""
    return t.store_prices.count() <= SMALL_PRICE_LIST


def sent_prices(t: Tables) -> DataFrame:
    """:func:`store_price`, to be sent whole to where it is joined if it is small."""
    return F.broadcast(store_price(t)) if has_small_price_list(t) else store_price(t)


def customer_receipts(t: Tables) -> DataFrame:
    """Transactions of owned cards: (customer_id, transaction_id, datetime, store, card)."""
    return t.transactions.select(
        "transaction_id", "customer_card_id", "transaction_datetime", "transaction_store_id", "transaction_summ"
    ).join(owned_cards(t), "customer_card_id")


def receipt_lines(t: Tables, receipts: DataFrame | None = None) -> DataFrame:
    """One row per receipt line of a known customer, with the SKU's group and the store's price."""
    receipts = receipts if receipts is not None else customer_receipts(t)
    lines = t.checks.join(receipts, "transaction_id")
    lines = lines.join(t.skus.select("sku_id", "group_id"), "sku_id", "left")
    prices = sent_prices(t).withColumnRenamed("sku_id", "__price_sku")
    lines = lines.join(
        prices,
        (lines["transaction_store_id"] == prices["transaction_store_id"]) & (lines["sku_id"] == prices["__price_sku"]),
        "left",
    ).drop(prices["transaction_store_id"])
    return lines.select(
        "customer_id",
        "transaction_id",
        "transaction_datetime",
        lines["transaction_store_id"],
        "group_id",
        "sku_amount",
        F.col("__price_sku").alias("sku_id"),
        "sku_retail_price",
        "sku_purchase_price",
        "sku_summ_paid",
        "sku_summ",
        "sku_discount",
    )


def lines_of_groups(t: Tables, groups: DataFrame) -> DataFrame:
    """Receipt lines of the SKUs of ``groups`` only, filtered before the joins."""
    skus = t.skus.join(groups.select("group_id").distinct(), "group_id", "left_semi").select(*t.skus.columns)
    return receipt_lines(t.replace(skus=skus, checks=t.checks.join(skus, "sku_id", "left_semi").select(*t.checks.columns)))


def purchase_lines(t: Tables) -> DataFrame:
    """One row per receipt line of a known customer, with group and store price, plus placeholder rows."""
    receipts = customer_receipts(t)
    lines = receipt_lines(t, receipts)
    null = {c: F.lit(None).cast(lines.schema[c].dataType) for c in LINE_COLUMNS}

    def placeholder(df: DataFrame, present: list[str]) -> DataFrame:
        return df.select(*[F.col(c) if c in present else null[c].alias(c) for c in LINE_COLUMNS])

    with_lines = t.checks.select("transaction_id").distinct()
    empty_receipts = placeholder(
        receipts.join(with_lines, "transaction_id", "left_anti"),
        ["customer_id", "transaction_id", "transaction_datetime", "transaction_store_id"],
    )
    return lines.unionByName(empty_receipts).unionByName(placeholder(without_receipts(t), ["customer_id"]))


def without_receipts(t: Tables) -> DataFrame:
    """One row (customer_id) per owned card without transactions and per customer without cards."""
    used_cards = t.transactions.select("customer_card_id").distinct()
    unused_cards = owned_cards(t).join(used_cards, "customer_card_id", "left_anti").select("customer_id")
    no_cards = t.personal_information.select("customer_id").join(owned_cards(t), "customer_id", "left_anti")
    return unused_cards.unionByName(no_cards)


def line_costs(t: Tables) -> DataFrame:
    """(transaction_id, transaction_store_id, group_id, cost) per priced line: all that the price lookup has to move."""
    stores = t.transactions.select("transaction_id", "transaction_store_id").distinct()
    sold = t.checks.select("transaction_id", "sku_id", "sku_amount").join(stores, "transaction_id")
    prices = store_price(t).drop("sku_retail_price").join(t.skus.select("sku_id", "group_id"), "sku_id")
    cost = (F.col("sku_purchase_price") * F.col("sku_amount")).cast(SUM_MONEY).alias("cost")
    priced = sold.join(prices, ["transaction_store_id", "sku_id"])
    return priced.select("transaction_id", "transaction_store_id", "group_id", cost).where("cost is not null")


def receipt_groups(t: Tables, costs: bool = True) -> DataFrame:
    """Partial values per (customer, transaction, group), from which history and pair statistics follow.

    Holds the sums of purchase history, and per receipt the line count, the smallest
    non-zero and positive discount rates, and count, paid fractions and sums of the
    discounted lines.  All of them merge over receipts.
    Lines are summed in the task where they meet their receipt.  Without ``costs`` there
    is no ``group_cost``, and store prices are not looked up.
    """
    priced_there = costs and has_small_price_list(t)
    r = rate("sku_discount", "sku_summ")
    discounted = F.col("sku_discount") != 0
    fraction = F.when(discounted, F.try_divide(F.col("sku_summ_paid").cast("double"), F.col("sku_summ").cast("double")))
    values = [
        *([F.sum("cost").cast(SUM_MONEY).alias("group_cost")] if costs else []),
        F.sum("sku_summ").cast(SUM_MONEY).alias("group_summ"),
        F.sum("sku_summ_paid").cast(SUM_MONEY).alias("summ_paid"),
        F.count(F.when(F.col("cost").isNull(), F.lit(1)) if costs and not priced_there else F.lit(1)).alias("lines"),
        F.min(F.when(r != 0, r)).alias("minimum_discount_nonzero"),
        F.min(F.when(r > 0, r)).alias("minimum_discount_positive"),
        F.count(F.when(discounted, F.lit(1))).alias("discounted_lines"),
        F.sum(fraction).alias("paid_fractions"),
        F.count(fraction).alias("paid_fraction_lines"),
        F.sum(F.when(discounted, F.col("sku_summ_paid"))).cast(SUM_MONEY).alias("discounted_paid"),
        F.sum(F.when(discounted, F.col("sku_summ"))).cast(SUM_MONEY).alias("discounted_gross"),
    ]
    keys = ["customer_id", "transaction_id", "transaction_datetime", "group_id"]
    receipts = customer_receipts(t).select("customer_id", "transaction_id", "transaction_datetime", "transaction_store_id")
    amount = ["sku_amount"] if priced_there else []
    lines = t.checks.select("transaction_id", "sku_id", "sku_summ", "sku_summ_paid", "sku_discount", *amount)
    lines = lines.join(t.skus.select("sku_id", "group_id"), "sku_id", "left")
    if not priced_there:
        lines = lines.drop("sku_id")
    meet = receipts["transaction_id"] == F.col("__receipt")
    if costs and not priced_there:
        # Costs come as rows of their own, each for the receipts of its store.
        own = line_costs(t).withColumnRenamed("transaction_store_id", "__store")
        lines = lines.unionByName(own, allowMissingColumns=True)
        meet = meet & (F.col("__store").isNull() | (F.col("__store") == receipts["transaction_store_id"]))
    met = receipts.join(lines.withColumnRenamed("transaction_id", "__receipt"), meet, "left")
    if priced_there:
        prices = F.broadcast(store_price(t).drop("sku_retail_price"))
        cost = (F.col("sku_purchase_price") * F.col("sku_amount")).cast(SUM_MONEY)
        met = met.join(prices, ["transaction_store_id", "sku_id"], "left").withColumn("cost", cost)
    held = met.groupBy(*keys).agg(*values)
    idle = without_receipts(t).groupBy("customer_id").agg(F.count(F.lit(1)).alias("lines"))
    zero = ["discounted_lines", "paid_fraction_lines"]
    given = {"customer_id": F.col("customer_id"), "lines": F.col("lines"), **{c: F.lit(0).cast("long") for c in zero}}
    return held.unionByName(idle.select(*[given.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in held.schema]))


def purchase_history(t: Tables, receipts: DataFrame | None = None) -> DataFrame:
    """Cost, gross and paid sums per (customer, transaction, group); no cost if ``receipts`` has none."""
    receipts = receipts if receipts is not None else receipt_groups(t)
    columns = ["customer_id", "transaction_id", "transaction_datetime", "group_id", "group_cost", "group_summ", "summ_paid"]
    return receipts.select(*[c for c in columns if c in receipts.columns])


def mean_paid_fraction(among: Column | None = None) -> Column:
    """Mean paid fraction of the discounted lines behind :func:`receipt_groups` rows (those ``among`` holds for)."""
    total, n = F.col("paid_fractions"), F.col("paid_fraction_lines")
    if among is not None:
        total, n = F.when(among, total), F.when(among, n)
    return F.try_divide(F.sum(total), F.sum(n).cast("double"))


def group_frequency(first: str, last: str, lines: str) -> Column:
    """Days from the first to the last purchase, both included, per line."""
    return F.try_divide(days_between(first, last) + F.lit(1.0), F.col(lines).cast("double"))


def pair_statistics(t: Tables, receipts: DataFrame | None = None, more: list[Column] | None = None) -> DataFrame:
    """Everything per (customer, group) that merging the partial values of receipts can give.

    Columns: first and last dated purchase, line count, frequency, the exact
    smallest non-zero and smallest positive discount rates, discounted lines,
    the unweighted mean paid fraction of discounted dated lines, and the paid
    and gross sums of discounted lines; ``more`` are further aggregates over ``receipts``.
    """
    receipts = receipts if receipts is not None else receipt_groups(t)
    stats = receipts.groupBy("customer_id", "group_id").agg(
        F.min("transaction_datetime").alias("first_group_purchase_date"),
        F.max("transaction_datetime").alias("last_group_purchase_date"),
        F.sum("lines").alias("__rows"),
        F.min("minimum_discount_nonzero").alias("minimum_discount_nonzero"),
        F.min("minimum_discount_positive").alias("minimum_discount_positive"),
        F.sum("discounted_lines").alias("discounted_lines"),
        mean_paid_fraction(F.col("transaction_datetime").isNotNull()).alias("average_paid_fraction"),
        F.sum("discounted_paid").alias("discounted_paid"),
        F.sum("discounted_gross").alias("discounted_gross"),
        *(more or []),
    )
    return stats.select(
        "*",
        F.when(F.col("group_id").isNotNull(), F.col("__rows")).alias("group_purchase_count"),
        group_frequency("first_group_purchase_date", "last_group_purchase_date", "__rows").alias("group_frequency"),
    )


def minimum_discount(t: Tables, receipts: DataFrame | None = None) -> DataFrame:
    """Smallest non-zero discount rate per customer and (known) group, as double."""
    stats = pair_statistics(t, receipts).where(F.col("group_id").isNotNull())
    return stats.select(
        "customer_id", "group_id", F.col("minimum_discount_nonzero").cast("double").alias("group_minimum_discount")
    )


def periods(t: Tables, receipts: DataFrame | None = None) -> DataFrame:
    """First and last purchase, count, interval and minimum discount per customer and group."""
    stats = pair_statistics(t, receipts)
    return stats.select(
        "customer_id",
        "group_id",
        "first_group_purchase_date",
        "last_group_purchase_date",
        "group_purchase_count",
        "group_frequency",
        F.when(F.col("group_id").isNotNull(), F.col("minimum_discount_nonzero").cast("double")).alias(
            "group_minimum_discount"
        ),
    )
