"""Forecasts of what customers will do, learned from what they did before a cut-off."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.materialize import materialize
from tillscope.functions.time import days_between
from tillscope.operators.customers import owned_cards
from tillscope.sources.schemas import SUM_MONEY
from tillscope.sources.tables import Tables, analysis_instant, ntz

#: Days before the cut-off over which receipts and spending are added up.
WINDOWS = (30, 90, 180, 365, 730)


def value_features(t: Tables, cutoff: dt.datetime, until: dt.datetime) -> DataFrame:
    """One row per customer with a receipt dated at or before ``cutoff``, from one pass over the receipts.

    The features use those receipts only; ``actual_spend`` is the exact sum of the
    receipts after it, up to ``until``.
    """
    when, summ = F.col("transaction_datetime"), F.col("transaction_summ")
    past = when <= ntz(cutoff)
    recent = {days: past & (when > ntz(cutoff - dt.timedelta(days=days))) for days in WINDOWS}
    per_customer = (
        t.transactions.where(when <= ntz(until))
        .join(owned_cards(t), "customer_card_id")
        .groupBy("customer_id")
        .agg(
            F.coalesce(F.sum(F.when(~past, summ)), F.lit(0)).cast(SUM_MONEY).alias("actual_spend"),
            F.min(F.when(past, when)).alias("__first"),
            F.max(F.when(past, when)).alias("__last"),
            F.count_if(past).cast("double").alias("receipts"),
            F.avg(F.when(past, summ.cast("double"))).alias("mean_total"),
            *[F.count_if(recent[days]).cast("double").alias(f"receipts_{days}") for days in WINDOWS],
            *[F.coalesce(F.sum(F.when(recent[days], summ.cast("double"))), F.lit(0.0)).alias(f"spend_{days}") for days in WINDOWS],
        )
        .where("receipts > 0")
    )
    recency, tenure = days_between(F.col("__last"), ntz(cutoff)), days_between(F.col("__first"), ntz(cutoff))
    interval = days_between(F.col("__first"), F.col("__last")) / F.col("receipts")
    amounts = ["receipts", "mean_total", *(f"{kind}_{days}" for kind in ("receipts", "spend") for days in WINDOWS)]
    return per_customer.select(
        "customer_id",
        "actual_spend",
        recency.alias("recency"),
        tenure.alias("tenure"),
        interval.alias("interval"),
        (recency / (interval + 1)).alias("relative_recency"),
        *[F.log1p(F.greatest(F.col(name), F.lit(0.0))).alias(name) for name in amounts],
    )


def customer_value_forecast(
    t: Tables, horizon_days: int = 90, at: dt.datetime | None = None, held_out: int = 5, seed: int = 7
) -> DataFrame:
    """(customer_id, actual_spend, predicted_spend): what each customer spends in the last ``horizon_days``.

    Most customers buy nothing in a quarter, so the forecast has two parts: the
    chance that the customer buys at all, and the spending of those who do.  The latter
    is the mean of two models: one for amounts, which gets large customers right, and
    one for their logarithm, which ranks the others well.  Both are learned without the thousandth of customers who spent most in the year before, such
    as a card used for walk-in buyers, as their squared errors would outweigh all others.
    Customers whose id is divisible by ``held_out`` are never learned from, so they
    measure the forecast.
    """
    at = at or analysis_instant(t)
    rows = materialize(value_features(t, at - dt.timedelta(days=horizon_days), at))
    features = rows.columns[2:]
    spend = F.col("actual_spend").cast("double")
    labelled = VectorAssembler(inputCols=features, outputCol="features").transform(rows.withColumn("buys", (spend > 0).cast("int")))
    train = labelled.where(F.col("customer_id") % held_out != 0).withColumn("spend", F.greatest(spend, F.lit(0.0)))
    if train.select("buys").distinct().count() < 2:  # nothing to tell apart: expect the mean
        mean = train.agg(F.coalesce(F.avg("spend"), F.lit(0.0))).first()[0]
        return rows.select("customer_id", "actual_spend", F.lit(mean).alias("predicted_spend"))
    usual = train.approxQuantile("spend_365", [0.999], 0.0001)[0]
    buyers = train.where((F.col("buys") == 1) & (F.col("spend_365") <= usual)).withColumn("log_spend", F.log1p("spend"))
    settings = {"featuresCol": "features", "maxIter": 40, "subsamplingRate": 0.7, "minInstancesPerNode": 5, "seed": seed}
    chance = GBTClassifier(labelCol="buys", maxDepth=4, **settings).fit(train)
    scored = chance.transform(labelled)
    for label in ("spend", "log_spend"):
        scored = GBTRegressor(labelCol=label, predictionCol=f"expected_{label}", maxDepth=3, **settings).fit(buyers).transform(scored)
    amount = (F.greatest("expected_spend", F.lit(0.0)) + F.expm1(F.greatest("expected_log_spend", F.lit(0.0)))) / 2
    expected = vector_to_array("probability")[1] * amount
    return scored.select("customer_id", "actual_spend", expected.alias("predicted_spend"))
