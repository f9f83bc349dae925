"""Operational reports over receipts and lines: stores, groups, prices, discounts, segments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.money import rate
from tillscope.functions.ordering import join_null_safe
from tillscope.functions.time import month_start
from tillscope.operators import customers as C
from tillscope.operators.groups import GroupInputs, group_metrics, ranked_groups
from tillscope.operators.history import store_price
from tillscope.sources.schemas import SUM_MONEY
from tillscope.sources.tables import Tables, analysis_instant, ntz


def _sum(c: str | F.Column) -> F.Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast(SUM_MONEY)


def store_performance_monthly(t: Tables) -> DataFrame:
    """Receipts, customers, receipt and line sums and cost per store and month."""
    tx = t.transactions.where(F.col("transaction_datetime").isNotNull()).select(
        "transaction_id", "customer_card_id", "transaction_store_id", "transaction_summ",
        month_start("transaction_datetime").alias("month"),
    )
    owners = t.cards.select("customer_card_id", "customer_id")
    receipts = tx.join(owners, "customer_card_id", "left").groupBy("transaction_store_id", "month").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count_distinct("customer_id").alias("customers"),
        _sum("transaction_summ").alias("receipts_gross"),
    )
    prices = store_price(t).select("transaction_store_id", "sku_id", "sku_purchase_price")
    lines = t.checks.join(tx.select("transaction_id", "transaction_store_id", "month"), "transaction_id")
    lines = lines.join(prices, ["transaction_store_id", "sku_id"], "left")
    cost = (F.col("sku_purchase_price") * F.col("sku_amount")).cast(SUM_MONEY)
    line_sums = lines.groupBy("transaction_store_id", "month").agg(
        _sum("sku_summ").alias("lines_gross"),
        _sum("sku_summ_paid").alias("lines_paid"),
        _sum("sku_discount").alias("lines_discount"),
        _sum(cost).alias("cost"),
    )
    return receipts.join(line_sums, ["transaction_store_id", "month"], "left").select(
        "transaction_store_id", "month", "receipts", "customers", "receipts_gross",
        "lines_gross", "lines_paid", "lines_discount", "cost",
    )


def group_sales_monthly(t: Tables) -> DataFrame:
    """Lines, receipts, buyers, gross, paid and discounted lines per product group and month."""
    tx = t.transactions.where(F.col("transaction_datetime").isNotNull()).select(
        "transaction_id", "customer_card_id", month_start("transaction_datetime").alias("month")
    )
    tx = tx.join(t.cards.select("customer_card_id", "customer_id"), "customer_card_id", "left")
    lines = t.checks.join(tx, "transaction_id").join(t.skus.select("sku_id", "group_id"), "sku_id", "left")
    # Reduce lines to (group, month, receipt) first: a receipt has one card, so one customer.
    per_receipt = lines.groupBy("group_id", "month", "transaction_id").agg(
        F.first("customer_id", ignorenulls=True).alias("customer_id"),
        F.count(F.lit(1)).alias("__lines"),
        F.sum("sku_summ").alias("__gross"),
        F.sum("sku_summ_paid").alias("__paid"),
        F.count(F.when(F.col("sku_discount") != 0, F.lit(1))).alias("__discounted"),
    )
    sums = per_receipt.groupBy("group_id", "month").agg(
        F.sum("__lines").alias("lines"),
        F.count(F.lit(1)).alias("receipts"),
        _sum("__gross").alias("gross"),
        _sum("__paid").alias("paid"),
        F.sum("__discounted").alias("discounted_lines"),
    )
    buyers = (
        per_receipt.where(F.col("customer_id").isNotNull())
        .select("group_id", "month", "customer_id").distinct()
        .groupBy("group_id", "month").agg(F.count(F.lit(1)).alias("customers"))
    )
    return join_null_safe(sums, buyers, ["group_id", "month"], "left").select(
        "group_id", "month", "lines", "receipts",
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"), "gross", "paid", "discounted_lines",
    )


def unpriced_lines_report(t: Tables) -> DataFrame:
    """Lines sold at a store whose price list lacks the SKU, per (store, SKU)."""
    lines = t.checks.join(t.transactions.select("transaction_id", "transaction_store_id"), "transaction_id")
    pairs = t.store_prices.select("transaction_store_id", "sku_id").distinct()
    unpriced = lines.join(pairs, ["transaction_store_id", "sku_id"], "left_anti")
    return unpriced.groupBy("transaction_store_id", "sku_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("transaction_id").alias("receipts"),
        _sum("sku_summ").alias("gross"),
    )


def receipt_reconciliation(t: Tables) -> DataFrame:
    """Receipts with no lines or whose total differs from the sum of their lines."""
    sums = t.checks.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("lines"), _sum("sku_summ").alias("lines_gross")
    )
    joined = t.transactions.select("transaction_id", "transaction_summ").join(sums, "transaction_id", "left")
    joined = joined.select(
        "transaction_id",
        "transaction_summ",
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        "lines_gross",
        (F.col("transaction_summ").cast(SUM_MONEY) - F.col("lines_gross")).cast(SUM_MONEY).alias("difference"),
    )
    return joined.where(F.col("lines_gross").isNull() | (F.col("transaction_summ") != F.col("lines_gross")))


def discount_depth_profile(t: Tables) -> DataFrame:
    """Discounted lines and cards per product group and 5% discount step (computed exactly)."""
    tx = t.transactions.select("transaction_id", "customer_card_id")
    lines = t.checks.where((F.col("sku_discount") > 0) & (F.col("sku_summ") > 0)).join(tx, "transaction_id")
    lines = lines.join(t.skus.select("sku_id", "group_id"), "sku_id", "left")
    step = (F.ceil(rate("sku_discount", "sku_summ") * F.lit(20)) * F.lit(5)).cast("long")
    return lines.groupBy("group_id", step.alias("depth_step")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("customer_card_id").alias("cards")
    )


def customer_profile(t: Tables, at: dt.datetime | None = None) -> DataFrame:
    """Segment, primary store, card, receipt and group counts and the top-affinity group per customer."""
    at = at or analysis_instant(t)
    report = C.customers(t, at).select("customer_id", "customer_segment", "customer_primary_store")
    cards = t.cards.groupBy("customer_id").agg(F.count(F.lit(1)).alias("card_count"))
    receipts = (
        t.transactions.select("customer_card_id")
        .join(t.cards.select("customer_card_id", "customer_id"), "customer_card_id")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("transaction_count"))
    )
    g = GroupInputs(t, at, costs=False)
    groups = group_metrics(t, g).groupBy("customer_id").agg(F.count(F.lit(1)).alias("group_count"))
    top = ranked_groups(t, g).where(F.col("rank") == 1).select("customer_id", F.col("group_id").alias("top_group_id"))
    names = t.sku_groups.select(F.col("group_id").alias("top_group_id"), F.col("group_name").alias("top_group_name"))
    out = report.join(cards, "customer_id", "left").join(receipts, "customer_id", "left")
    out = out.join(groups, "customer_id", "left").join(top, "customer_id", "left").join(names, "top_group_id", "left")
    return out.select(
        "customer_id",
        "customer_segment",
        "customer_primary_store",
        F.coalesce("card_count", F.lit(0)).cast("long").alias("card_count"),
        F.coalesce("transaction_count", F.lit(0)).cast("long").alias("transaction_count"),
        F.coalesce("group_count", F.lit(0)).cast("long").alias("group_count"),
        "top_group_id",
        "top_group_name",
    )


def segment_summary(report: DataFrame) -> DataFrame:
    """Customers and mean metrics per segment label combination of a customer report."""
    return report.groupBy(
        "customer_average_check_segment", "customer_frequency_segment", "customer_churn_segment", "customer_segment"
    ).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("customer_average_check").alias("mean_average_check"),
        F.avg("customer_frequency").alias("mean_frequency"),
        F.avg("customer_churn_rate").alias("mean_churn_rate"),
    )


def offer_coverage(offers: DataFrame) -> DataFrame:
    """Per offer type of an offers table: customers reached, offers, mean and largest discount depth."""
    return offers.groupBy("offer_type").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("offers"),
        F.avg("offer_discount_depth").alias("mean_discount_depth"),
        F.max("offer_discount_depth").alias("max_discount_depth"),
    )


def segment_store_mix(report: DataFrame) -> DataFrame:
    """Customers per primary store and segment id of a customer report, with each segment's share of the store.

    Customers without a primary store (no receipts) are left out; a NULL
    segment id is a value of its own.
    """
    placed = report.where(F.col("customer_primary_store").isNotNull())
    counts = placed.groupBy("customer_primary_store", "customer_segment").agg(F.count(F.lit(1)).alias("customers"))
    totals = placed.groupBy("customer_primary_store").agg(F.count(F.lit(1)).alias("__store_customers"))
    return counts.join(totals, "customer_primary_store").select(
        "customer_primary_store",
        "customer_segment",
        "customers",
        (F.col("customers") / F.col("__store_customers")).alias("store_share"),
    )


def segment_migration(t: Tables, lookback_days: int = 90, at: dt.datetime | None = None) -> DataFrame:
    """Customers per (segment before, segment after), before = the report as of ``lookback_days`` earlier."""
    at = at or analysis_instant(t)
    cutoff = at - dt.timedelta(days=lookback_days)
    earlier = t.replace(transactions=t.transactions.where(F.col("transaction_datetime") <= ntz(cutoff)))
    before = C.customers(earlier, cutoff).select("customer_id", F.col("customer_segment").alias("segment_before"))
    after = C.customers(t, at).select("customer_id", F.col("customer_segment").alias("segment_after"))
    return before.join(after, "customer_id").groupBy("segment_before", "segment_after").agg(
        F.count(F.lit(1)).alias("customers")
    )
