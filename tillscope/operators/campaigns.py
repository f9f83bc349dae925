"""Reports on issued offers and on how long customers stay.

``offers`` rows hold offer_id, customer_id, offer_type, issued_datetime and
redeemed_datetime.  An offer counts once it is issued, and once however often its
row is repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.operators.customers import customer_transactions
from tillscope.sources.schemas import SUM_MONEY
from tillscope.sources.tables import Tables


def _issued(offers: DataFrame) -> DataFrame:
    """Issued offers with a ``redeemed`` flag, each offer_id once."""
    issued = offers.where(F.col("issued_datetime").isNotNull()).dropDuplicates(["offer_id"])
    return issued.select(
        "offer_id", "customer_id", "offer_type", "issued_datetime", F.col("redeemed_datetime").isNotNull().alias("redeemed")
    )


def offer_redemption_rate(offers: DataFrame, segments: DataFrame) -> DataFrame:
    """Issued and redeemed offers per offer type and customer segment.

    ``segments`` holds customer_id and customer_segment.  Offers of unknown
    customers, and of customers without a segment, share the segment NULL.
    """
    known = segments.groupBy("customer_id").agg(F.min("customer_segment").alias("customer_segment"))
    counts = _issued(offers).join(known, "customer_id", "left").groupBy("offer_type", "customer_segment").agg(
        F.count(F.lit(1)).alias("issued"), F.count_if("redeemed").alias("redeemed")
    )
    return counts.withColumn("redemption_rate", F.col("redeemed") / F.col("issued"))


def offer_check_uplift(t: Tables, offers: DataFrame, window_days: int = 30) -> DataFrame:
    """Customers' mean receipt in the ``window_days`` before and after an offer, per type and redemption.

    Only offers with receipts in both windows are compared.  Offers meet receipts by
    customer and time slice of one window's length, so a customer with very many
    receipts is spread over as many tasks as there are slices.
    """
    length = window_days * 86400

    def second(column: str):
        return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(column).cast("timestamp_ntz"))

    issued = _issued(offers)
    slices = F.sequence(F.lit(-1), F.lit(1))
    reached = issued.select("offer_id", "customer_id", "issued_datetime", F.explode(slices).alias("step")).select(
        "offer_id", "customer_id", "issued_datetime", (F.floor(second("issued_datetime") / length) + F.col("step")).alias("slice")
    )
    receipts = customer_transactions(t).where(F.col("transaction_datetime").isNotNull()).select(
        "customer_id", "transaction_datetime", "transaction_summ", F.floor(second("transaction_datetime") / length).alias("slice")
    )
    issue, at = F.col("issued_datetime").cast("timestamp_ntz"), F.col("transaction_datetime")
    window = F.make_dt_interval(F.lit(window_days))
    total = F.col("transaction_summ")
    means = receipts.join(reached, ["customer_id", "slice"]).groupBy("offer_id").agg(
        F.avg(F.when((at >= issue - window) & (at < issue), total)).cast("double").alias("before"),
        F.avg(F.when((at >= issue) & (at < issue + window), total)).cast("double").alias("after"),
    )
    both = means.where(F.col("before").isNotNull() & F.col("after").isNotNull())
    return issued.join(both, "offer_id", "left").groupBy("offer_type", "redeemed").agg(
        F.count(F.lit(1)).alias("offers"),
        F.count("before").alias("offers_compared"),
        F.avg("before").alias("check_before"),
        F.avg("after").alias("check_after"),
    )


def cohort_retention(t: Tables) -> DataFrame:
    """Customers who still buy, and what they spend, by month of first receipt and months since.

    Receipts are first reduced to one row per customer and month; every customer of a
    cohort buys in its month 0, so that month's customers are the cohort.
    """
    month = F.trunc(F.to_date("transaction_datetime"), "month")
    monthly = customer_transactions(t).where(F.col("transaction_datetime").isNotNull()).groupBy(
        "customer_id", month.alias("month")
    ).agg(F.count(F.lit(1)).alias("receipts"), F.sum("transaction_summ").alias("spend"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cells = monthly.withColumn("cohort_month", first).groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("receipts").alias("receipts"),
        F.sum("spend").cast(SUM_MONEY).alias("spend"),
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_customers", size).select(
        "cohort_month", "months_since", "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"), "receipts", "spend",
    )
