"""Customer metrics and segments.

A customer's transactions are those made with one of their cards.  Cards of
unknown customers, and transactions of unknown cards, are ignored.  Every
metric comes from one aggregate per customer (count, mean, first and last
visit), so the transactions table is scanned and shuffled once for all of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.materialize import materialize
from tillscope.functions.ordering import global_rank, number_within
from tillscope.functions.time import days_between
from tillscope.sources.tables import Tables, analysis_instant, ntz


# Type of an exact mean of money values, as SQL AVG gives it.
MEAN_MONEY = "decimal(22,17)"


def owned_cards(t: Tables) -> DataFrame:
    """Cards whose owner exists: (customer_card_id, customer_id)."""
    customers = t.personal_information.select("customer_id")
    return t.cards.select("customer_card_id", "customer_id").join(customers, "customer_id", "left_semi")


def customer_transactions(t: Tables) -> DataFrame:
    """Transactions of known cards of known customers, with their customer_id."""
    return t.transactions.join(owned_cards(t), "customer_card_id")


def customer_cards(t: Tables) -> DataFrame:
    """The ascending, distinct card ids of every customer that owns a card."""
    return owned_cards(t).groupBy("customer_id").agg(
        F.array_sort(F.collect_set("customer_card_id")).alias("customer_cards")
    )


def customer_activity(t: Tables) -> DataFrame:
    """One aggregate per customer with transactions: receipts, exact mean total, first and last visit.

    Rows are first reduced per (customer, transaction id), so counting distinct
    receipts needs no second copy of the rows.  The mean is Σ total / Σ rows in
    decimal, every row counted, as SQL ``AVG`` does.
    """
    per_receipt = customer_transactions(t).groupBy("customer_id", "transaction_id").agg(
        F.sum("transaction_summ").alias("__sum"),
        F.count(F.lit(1)).alias("__rows"),
        F.min("transaction_datetime").alias("__first"),
        F.max("transaction_datetime").alias("__last"),
    )
    return per_receipt.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        (F.sum("__sum") / F.sum("__rows")).cast(MEAN_MONEY).alias("average_check_exact"),
        F.min("__first").alias("first_visit"),
        F.max("__last").alias("last_visit"),
    )


def _labels(rank_col: str, n: F.Column, high: str, middle: str, low: str) -> F.Column:
    """Band by rank: top 10% of ``n`` -> ``high``, next to 35% -> ``middle``, else ``low``, in integers."""
    r = F.col(rank_col)
    return (
        F.when(r * 100 <= n * 10, F.lit(high))
        .when(r * 100 <= n * 35, F.lit(middle))
        .otherwise(F.lit(low))
    )


def average_check(t: Tables, activity: DataFrame | None = None) -> DataFrame:
    """Mean receipt total per customer with transactions."""
    a = activity if activity is not None else customer_activity(t)
    return a.select("customer_id", F.col("average_check_exact").cast("double").alias("customer_average_check"))


def _average_check_ranked(t: Tables, activity: DataFrame | None = None) -> DataFrame:
    a = activity if activity is not None else customer_activity(t)
    ranked = global_rank(
        a.select("customer_id", "average_check_exact"), "average_check_exact", descending=True, out="avg_check_rank"
    )
    return ranked


def average_check_rank(t: Tables, activity: DataFrame | None = None) -> DataFrame:
    """Average check with its rank, highest first; equal means share a rank."""
    return _average_check_ranked(t, activity).select(
        "customer_id",
        F.col("average_check_exact").cast("double").alias("customer_average_check"),
        "avg_check_rank",
    )


def average_check_segment(t: Tables, activity: DataFrame | None = None) -> DataFrame:
    """High / Medium / Low by average-check rank among customers with transactions."""
    a = activity if activity is not None else customer_activity(t)
    ranked = _average_check_ranked(t, a)
    n = a.select(F.count(F.lit(1))).scalar()
    return ranked.select(
        "customer_id",
        F.col("average_check_exact").cast("double").alias("customer_average_check"),
        _labels("avg_check_rank", n, "High", "Medium", "Low").alias("customer_average_check_segment"),
    )


def _all_customers_activity(t: Tables, activity: DataFrame | None = None) -> DataFrame:
    a = activity if activity is not None else customer_activity(t)
    return t.personal_information.select("customer_id").join(a, "customer_id", "left")


def _with_frequency(df: DataFrame) -> DataFrame:
    span = days_between("first_visit", "last_visit")
    return df.withColumn("customer_frequency", F.try_divide(span, F.col("transaction_count").cast("double")))


def visit_frequency(t: Tables, activity: DataFrame | None = None) -> DataFrame:
    """Days between first and last visit over the number of receipts, for every customer."""
    return _with_frequency(_all_customers_activity(t, activity)).select("customer_id", "customer_frequency")


def visit_frequency_rank(t: Tables, activity: DataFrame | None = None) -> DataFrame:
    """Visit frequency ranked lowest first; customers without a value rank last, together."""
    freq = visit_frequency(t, activity)
    return global_rank(freq, "customer_frequency", descending=False, out="frequency_rank")


def visit_frequency_segment(t: Tables, activity: DataFrame | None = None) -> DataFrame:
    """Often / Occasionally / Rarely by frequency rank among all customers."""
    ranked = visit_frequency_rank(t, activity)
    n = t.personal_information.select(F.count(F.lit(1))).scalar()
    label = F.when(F.col("customer_frequency").isNull(), F.lit(None).cast("string")).otherwise(
        _labels("frequency_rank", n, "Often", "Occasionally", "Rarely")
    )
    return ranked.select("customer_id", "customer_frequency", label.alias("customer_frequency_segment"))


def _inactive(at: dt.datetime) -> F.Column:
    return F.abs(days_between(F.col("last_visit"), ntz(at)))


def inactive_period(t: Tables, activity: DataFrame | None = None, at: dt.datetime | None = None) -> DataFrame:
    """Absolute days between the analysis instant and the customer's last dated visit."""
    at = at or analysis_instant(t)
    return _all_customers_activity(t, activity).select(
        "customer_id", _inactive(at).alias("customer_inactive_period")
    )


def _churn_rate() -> F.Column:
    freq, inactive = F.col("customer_frequency"), F.col("customer_inactive_period")
    return F.when(freq > 0, inactive / freq).otherwise(inactive)


def churn_rate(t: Tables, activity: DataFrame | None = None, at: dt.datetime | None = None) -> DataFrame:
    """Inactive period in units of the customer's visit frequency (the period itself when that is 0 or NULL)."""
    at = at or analysis_instant(t)
    df = _with_frequency(_all_customers_activity(t, activity)).withColumn("customer_inactive_period", _inactive(at))
    return df.select("customer_id", _churn_rate().alias("customer_churn_rate"))


def _churn_label(rate_col: str = "customer_churn_rate") -> F.Column:
    r = F.col(rate_col)
    return (
        F.when(r.isNull(), F.lit(None).cast("string"))
        .when((r >= 0) & (r <= 2), F.lit("Low"))
        .when((r > 2) & (r <= 5), F.lit("Medium"))
        .otherwise(F.lit("High"))
    )


def churn_segment(t: Tables, activity: DataFrame | None = None, at: dt.datetime | None = None) -> DataFrame:
    """Low for a churn rate in [0, 2], Medium for (2, 5], High otherwise; NULL stays NULL."""
    rates = churn_rate(t, activity, at)
    return rates.select("customer_id", "customer_churn_rate", _churn_label().alias("customer_churn_segment"))


def segment_ids(t: Tables) -> DataFrame:
    """Lowest segment id per label triple."""
    return t.segments.groupBy("average_check", "frequency_of_purchases", "churn_probability").agg(
        F.min("segments").alias("customer_segment")
    )


def _segment_lookup(t: Tables, labels: DataFrame) -> DataFrame:
    """Left-join the segment id onto rows holding the three label columns."""
    ids = segment_ids(t).withColumnsRenamed(
        {
            "average_check": "customer_average_check_segment",
            "frequency_of_purchases": "customer_frequency_segment",
            "churn_probability": "customer_churn_segment",
        }
    )
    return labels.join(
        F.broadcast(ids),
        ["customer_average_check_segment", "customer_frequency_segment", "customer_churn_segment"],
        "left",
    )


def customer_metrics(t: Tables, at: dt.datetime | None = None, activity: DataFrame | None = None) -> DataFrame:
    """Every per-customer metric and label, one row per customer of personal_information.

    ``activity`` is a stored :func:`customer_activity`; by default it is built and written.
    """
    at = at or analysis_instant(t)
    activity = activity if activity is not None else materialize(customer_activity(t))
    base = _with_frequency(_all_customers_activity(t, activity))
    base = base.withColumn("customer_inactive_period", _inactive(at))
    base = base.withColumn("customer_churn_rate", _churn_rate())
    base = base.withColumn("customer_churn_segment", _churn_label())
    n_all = t.personal_information.select(F.count(F.lit(1))).scalar()
    base = global_rank(base, "customer_frequency", descending=False, out="frequency_rank")
    base = base.withColumn(
        "customer_frequency_segment",
        F.when(F.col("customer_frequency").isNull(), F.lit(None).cast("string")).otherwise(
            _labels("frequency_rank", n_all, "Often", "Occasionally", "Rarely")
        ),
    )
    avg_seg = average_check_segment(t, activity).drop("customer_average_check")
    base = base.join(avg_seg, "customer_id", "left")
    return base


def customer_segment(t: Tables, at: dt.datetime | None = None) -> DataFrame:
    """Segment id of every card holder from their three labels; NULL when a label is NULL or unmatched."""
    metrics = customer_metrics(t, at).join(owned_cards(t).select("customer_id").distinct(), "customer_id", "left_semi")
    return _segment_lookup(t, metrics).select("customer_id", "customer_segment")


def store_share(t: Tables) -> DataFrame:
    """Share of a customer's transactions per (store, timestamp); one NULL row without transactions."""
    ct = customer_transactions(t)
    groups = ct.groupBy("customer_id", "transaction_store_id", "transaction_datetime").agg(
        F.count(F.lit(1)).alias("__n")
    )
    totals = ct.groupBy("customer_id").agg(F.count(F.lit(1)).alias("__total"))
    shares = groups.join(totals, "customer_id").select(
        "customer_id",
        "transaction_store_id",
        "transaction_datetime",
        (F.col("__n") / F.col("__total")).cast("double").alias("transaction_share"),
    )
    customers = t.personal_information.select("customer_id")
    idle = customers.join(totals, "customer_id", "left_anti")
    nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in shares.schema[1:]]
    return shares.join(customers, "customer_id").unionByName(idle.select("customer_id", *nothing))


def recent_transactions(t: Tables) -> DataFrame:
    """Every transaction of a customer numbered newest first; a NULL row without transactions."""
    ct = customer_transactions(t).select("customer_id", "transaction_id", "transaction_datetime", "transaction_store_id")
    numbered = number_within(ct, ["customer_id"], "transaction_datetime", "transaction_id", out="rn")
    numbered = numbered.select("customer_id", "transaction_store_id", "rn")
    idle = t.personal_information.select("customer_id").join(ct.select("customer_id").distinct(), "customer_id", "left_anti")
    return numbered.unionByName(
        idle.select("customer_id", F.lit(None).cast("long").alias("transaction_store_id"), F.lit(1).cast("long").alias("rn"))
    )


def _last_three_store(t: Tables) -> DataFrame:
    """Store of the three newest transactions when there are three and they agree."""
    ct = customer_transactions(t)
    w = Window.partitionBy("customer_id").orderBy(
        F.col("transaction_datetime").desc_nulls_first(), F.col("transaction_id").desc()
    )
    top = ct.select("customer_id", "transaction_store_id", F.row_number().over(w).alias("__rn")).where("__rn <= 3")
    return (
        top.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("__k"),
            F.min("transaction_store_id").alias("__lo"),
            F.max("transaction_store_id").alias("__hi"),
        )
        .where((F.col("__k") == 3) & (F.col("__lo") == F.col("__hi")))
        .select("customer_id", F.col("__lo").alias("__recent_store"))
    )


def primary_store(t: Tables, by: str = "timestamp") -> DataFrame:
    """The customer's primary store.

    The store of the three newest transactions when they agree; otherwise, with
    ``by="timestamp"``, the store of the top (store, timestamp) share, then the
    latest time (NULL counts as latest), then the lowest store; with
    ``by="store"``, the store with most transactions, then the latest dated
    visit, then the lowest store.
    """
    ct = customer_transactions(t)
    far = F.lit("9999-12-31 23:59:59").cast("timestamp_ntz")
    if by == "timestamp":
        groups = ct.groupBy("customer_id", "transaction_store_id", "transaction_datetime").agg(
            F.count(F.lit(1)).alias("__n")
        )
        # Within one customer the share is proportional to the count, so the
        # top share is the top count.
        order = F.struct(
            F.col("__n"), F.coalesce("transaction_datetime", far), -F.col("transaction_store_id")
        )
    elif by == "store":
        groups = ct.groupBy("customer_id", "transaction_store_id").agg(
            F.count(F.lit(1)).alias("__n"), F.max("transaction_datetime").alias("__last")
        )
        order = F.struct(F.col("__n"), F.col("__last"), -F.col("transaction_store_id"))
    else:
        raise ValueError(f"by must be 'timestamp' or 'store', not {by!r}")
    top_share = groups.groupBy("customer_id").agg(F.max_by("transaction_store_id", order).alias("__share_store"))
    stores = top_share.join(_last_three_store(t), "customer_id", "left").select(
        "customer_id", F.coalesce("__recent_store", "__share_store").alias("customer_primary_store")
    )
    return t.personal_information.select("customer_id").join(stores, "customer_id", "left")


CUSTOMERS_COLUMNS = [
    "customer_id",
    "customer_average_check",
    "customer_average_check_segment",
    "customer_frequency",
    "customer_frequency_segment",
    "customer_inactive_period",
    "customer_churn_rate",
    "customer_churn_segment",
    "customer_segment",
    "customer_primary_store",
]


def customers(
    t: Tables,
    at: dt.datetime | None = None,
    share_by: str = "timestamp",
    activity: DataFrame | None = None,
    stores: DataFrame | None = None,
) -> DataFrame:
    """The customer report: one row per customer; metrics NULL without transactions.

    ``activity`` and ``stores`` are stored results of :func:`customer_activity` and
    :func:`primary_store`, to use in place of the transactions.
    """
    at = at or analysis_instant(t)
    metrics = customer_metrics(t, at, activity)
    labelled = _segment_lookup(t, metrics)
    report = labelled.join(stores if stores is not None else primary_store(t, by=share_by), "customer_id", "left")
    return report.select(
        "customer_id",
        F.col("average_check_exact").cast("double").alias("customer_average_check"),
        *CUSTOMERS_COLUMNS[2:],
    )
