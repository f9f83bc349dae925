"""Customer × product-group metrics: affinity, churn, stability, discounts, margin.

All metrics of a (customer, group) pair come from three inputs: the pair
statistics over purchase lines, the purchase history, and per-customer
running counts of purchase-history rows over time.  Windows run per
(customer, group), (customer, month) or (customer, day), never over all of a
customer's rows in one task.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.materialize import materialize
from tillscope.functions.ordering import join_null_safe, previous_within, rows_in_spans, running_count_within
from tillscope.functions.time import days_between
from tillscope.operators.history import group_frequency, mean_paid_fraction, pair_statistics, purchase_history, receipt_groups
from tillscope.sources.tables import Tables, analysis_instant, ntz

METRIC_COLUMNS = [
    "customer_id",
    "group_id",
    "group_affinity_index",
    "group_churn_rate",
    "group_stability_index",
    "group_discount_share",
    "group_minimum_discount",
    "group_average_discount",
]

REPORT_COLUMNS = METRIC_COLUMNS[:5] + ["group_margin"] + METRIC_COLUMNS[5:]


class GroupInputs:
    """Shared inputs of the group metrics: purchase history and pair statistics.

    Both follow from the partial values per receipt and group.  Those are written
    once, on first use, so one report builds the wide line join once however many
    metrics it combines; purchase lines themselves are never written.  With
    ``write=False``, for a report that reads them only once, nothing is.
    ``receipts`` and ``metrics`` are stored ones, to use instead of building them.
    Reports that need no purchase costs leave them out with ``costs=False``.
    With ``reread=False``, for a report that reads the pair metrics only once, they
    stay lazy, so Spark computes just the ones it needs.
    """

    def __init__(
        self,
        t: Tables,
        at: dt.datetime | None = None,
        write: bool = True,
        receipts: DataFrame | None = None,
        metrics: DataFrame | None = None,
        costs: bool = True,
        reread: bool = True,
    ):
        self.t = t
        self.at = at or analysis_instant(t)
        self._keep = materialize if write else lambda df: df
        self._receipts, self._metrics, self._costs, self._reread = receipts, metrics, costs, reread

    @functools.cached_property
    def receipts(self) -> DataFrame:
        return self._receipts if self._receipts is not None else self._keep(receipt_groups(self.t, self._costs))

    @property
    def history(self) -> DataFrame:
        return purchase_history(self.t, self.receipts)

    @functools.cached_property
    def stats(self) -> DataFrame:
        return self._keep(pair_statistics(self.t, self.receipts))


def _inputs(
    t: Tables, inputs: GroupInputs | None, at: dt.datetime | None = None, write: bool = True, costs: bool = False
) -> GroupInputs:
    return inputs if inputs is not None else GroupInputs(t, at, write, costs=costs, reread=False)


def group_period_activity(t: Tables, inputs: GroupInputs | None = None) -> DataFrame:
    """Purchase-history rows of the customer, any group, inside each pair's first-to-last window."""
    g = _inputs(t, inputs)
    counts = running_count_within(g.history, ["customer_id"], "transaction_datetime")
    pairs = g.history.select("customer_id", "group_id").distinct()
    pairs = join_null_safe(
        pairs, g.stats.select("customer_id", "group_id", "first_group_purchase_date", "last_group_purchase_date"),
        ["customer_id", "group_id"], "left",
    )
    upto_last = counts.select(
        "customer_id", F.col("transaction_datetime").alias("last_group_purchase_date"), F.col("rows_upto").alias("__hi")
    )
    before_first = counts.select(
        "customer_id",
        F.col("transaction_datetime").alias("first_group_purchase_date"),
        (F.col("rows_upto") - F.col("rows_at")).alias("__lo"),
    )
    joined = pairs.join(upto_last, ["customer_id", "last_group_purchase_date"], "left").join(
        before_first, ["customer_id", "first_group_purchase_date"], "left"
    )
    total = F.when(F.col("group_id").isNull(), F.lit(0.0)).otherwise(
        F.coalesce((F.col("__hi") - F.col("__lo")).cast("double"), F.lit(0.0))
    )
    return joined.select("customer_id", "group_id", total.alias("total_transactions"))


def group_affinity(t: Tables, inputs: GroupInputs | None = None) -> DataFrame:
    """Lines of the group over the customer's purchase-history rows in the group's window."""
    g = _inputs(t, inputs)
    activity = group_period_activity(t, g).where(F.col("group_id").isNotNull())
    stats = g.stats.where(F.col("group_id").isNotNull()).select("customer_id", "group_id", "group_purchase_count")
    return stats.join(activity, ["customer_id", "group_id"], "left").select(
        "customer_id",
        "group_id",
        "group_purchase_count",
        F.try_divide(F.col("group_purchase_count").cast("double"), F.nullif("total_transactions", F.lit(0.0))).alias(
            "group_affinity_index"
        ),
    )


def group_churn(t: Tables, inputs: GroupInputs | None = None, at: dt.datetime | None = None) -> DataFrame:
    """Signed days from the pair's last purchase to the analysis instant, over the group frequency."""
    g = _inputs(t, inputs, at, write=False)
    churn = F.try_divide(days_between(F.col("last_group_purchase_date"), ntz(g.at)), F.col("group_frequency"))
    return g.stats.select(
        "customer_id", "group_id", F.when(F.col("group_id").isNotNull(), churn).alias("group_churn_rate")
    )


def purchase_intervals(t: Tables, inputs: GroupInputs | None = None) -> DataFrame:
    """Days from each purchase-history row to the customer's next purchase in the same group."""
    g = _inputs(t, inputs)
    rows = g.history.select("customer_id", "group_id", "transaction_datetime", "transaction_id")
    prev = previous_within(rows, ["customer_id", "group_id"], "transaction_datetime", "transaction_id",
                           ["transaction_datetime"], prefix="__next_")
    return prev.select(
        "customer_id",
        "group_id",
        "transaction_datetime",
        "transaction_id",
        days_between(F.col("transaction_datetime"), F.col("__next_transaction_datetime")).alias("date_difference"),
    )


def group_stability(t: Tables, inputs: GroupInputs | None = None) -> DataFrame:
    """Mean relative deviation of purchase intervals from the group frequency; 1 without intervals."""
    g = _inputs(t, inputs)
    freq = g.stats.where(F.col("group_id").isNotNull()).select("customer_id", "group_id", "group_frequency")
    intervals = purchase_intervals(t, g).where(F.col("group_id").isNotNull() & F.col("date_difference").isNotNull())
    deviation = F.try_divide(F.abs(F.col("date_difference") - F.col("group_frequency")), F.col("group_frequency"))
    dev = intervals.join(freq, ["customer_id", "group_id"]).groupBy("customer_id", "group_id").agg(
        F.avg(deviation).alias("__dev")
    )
    return freq.join(dev, ["customer_id", "group_id"], "left").select(
        "customer_id", "group_id", F.coalesce("__dev", F.lit(1.0)).alias("group_stability_index")
    )


def exact_metrics(t: Tables, g: GroupInputs) -> DataFrame:
    """Group metrics plus the exact positive minimum discount, the weighted paid fraction and average margins (written once if ``g`` is reread).

    ``average_profit`` is there only if the receipts of ``g`` hold costs.
    """
    if g._metrics is None:
        plan = _metrics_plan(t, g)
        g._metrics = materialize(plan) if g._reread else plan
    return g._metrics


def _metrics_plan(t: Tables, g: GroupInputs) -> DataFrame:
    """All pair metrics in one pass over the receipts of each pair; the activity in its window is joined by key."""
    margins = {"average_discount_margin": F.col("summ_paid") - F.col("group_summ")}
    if "group_cost" in g.receipts.columns:
        margins["average_profit"] = F.col("summ_paid") - F.col("group_cost")
    rows = g.receipts.where(F.col("group_id").isNotNull()).withColumns({c: m.cast("double") for c, m in margins.items()})
    by_time = Window.partitionBy("customer_id", "group_id").orderBy("transaction_datetime")
    pair = by_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    at = F.col("transaction_datetime")
    rows = rows.select(
        "*", F.lag(at).over(by_time).alias("__before"), F.min(at).over(pair).alias("__first"),
        F.max(at).over(pair).alias("__last"), F.sum("lines").over(pair).alias("__lines"),
    )
    frequency = group_frequency("__first", "__last", "__lines")
    deviation = F.try_divide(F.abs(days_between("__before", "transaction_datetime") - frequency), frequency)
    stats = pair_statistics(t, rows, [F.avg(deviation).alias("__dev"), *[F.avg(c).alias(c) for c in margins]])
    spans = g.receipts.where(F.col("group_id").isNotNull()).groupBy("customer_id", "group_id").agg(
        F.min(at).alias("first"), F.max(at).alias("last")
    )
    activity = rows_in_spans(g.receipts, "customer_id", "transaction_datetime", spans, "group_id", "__active")
    m = stats.join(activity, ["customer_id", "group_id"], "left")
    total = F.coalesce(F.col("__active").cast("double"), F.lit(0.0))
    m = m.select(
        "*",
        F.try_divide(F.col("group_purchase_count").cast("double"), F.nullif(total, F.lit(0.0))).alias("group_affinity_index"),
        F.try_divide(days_between(F.col("last_group_purchase_date"), ntz(g.at)), F.col("group_frequency")).alias(
            "group_churn_rate"
        ),
        F.coalesce("__dev", F.lit(1.0)).alias("group_stability_index"),
    )
    return m.select(
        "customer_id",
        "group_id",
        "group_affinity_index",
        "group_churn_rate",
        "group_stability_index",
        F.try_divide(F.col("discounted_lines").cast("double"), F.col("group_purchase_count").cast("double")).alias(
            "group_discount_share"
        ),
        F.col("minimum_discount_positive").cast("double").alias("group_minimum_discount"),
        F.col("average_paid_fraction").alias("group_average_discount"),
        F.col("minimum_discount_positive").alias("minimum_discount_exact"),
        F.try_divide(F.col("discounted_paid").cast("double"), F.nullif(F.col("discounted_gross").cast("double"), F.lit(0.0))).alias(
            "weighted_paid_fraction"
        ),
        *margins,
    )


def group_metrics(t: Tables, inputs: GroupInputs | None = None) -> DataFrame:
    """Affinity, churn, stability, discount share, minimum discount and mean paid fraction per pair."""
    g = _inputs(t, inputs)
    return exact_metrics(t, g).select(*METRIC_COLUMNS)


def line_average_discount(t: Tables, inputs: GroupInputs | None = None) -> DataFrame:
    """The pair's mean paid fraction, repeated on each of its discounted lines."""
    g = _inputs(t, inputs)
    discounted = g.receipts.where(F.col("discounted_lines") > 0)
    means = discounted.groupBy("customer_id", "group_id").agg(mean_paid_fraction().alias("group_average_discount"))
    lines = discounted.select(
        "customer_id", "group_id", F.explode(F.array_repeat(F.lit(0), F.col("discounted_lines").cast("int")))
    )
    return join_null_safe(lines.select("customer_id", "group_id"), means, ["customer_id", "group_id"])


def _with_costs(t: Tables, rows: DataFrame) -> DataFrame:
    """A few history rows with their purchase costs, for which only their own receipts are looked up."""
    rows = materialize(rows)
    ids = F.broadcast(rows.select("transaction_id").distinct())
    receipts = materialize(t.transactions.join(ids, "transaction_id", "left_semi"))
    few = t.replace(transactions=receipts, checks=materialize(t.checks.join(ids, "transaction_id", "left_semi")))
    costs = purchase_history(few).where("group_cost is not null")
    keys = ["customer_id", "transaction_id", "transaction_datetime", "group_id"]
    return rows.join(costs.select(*keys, "group_cost"), keys)


def _margin(t: Tables, g: GroupInputs, mode: int, interval: dt.timedelta, n: int, scope: str) -> DataFrame:
    """Σ (paid − cost) per pair over the history rows the mode selects; rows without cost add nothing."""
    profit = (F.col("summ_paid") - F.col("group_cost")).cast("double")
    if mode == 1:
        start = g.at - interval
        kept = g.history.where(F.col("transaction_datetime").between(ntz(start), ntz(g.at)))
    elif mode == 2:
        dated = g.history.where(F.col("transaction_datetime").isNotNull())
        if scope == "all":
            kept = dated.orderBy(
                F.col("transaction_datetime").desc(),
                F.col("customer_id").asc_nulls_last(),
                F.col("transaction_id").asc_nulls_last(),
                F.col("group_id").asc_nulls_last(),
            ).limit(max(n - 1, 0))
            if "group_cost" not in kept.columns:
                kept = _with_costs(t, kept)
        elif scope == "customer":
            w = Window.partitionBy("customer_id").orderBy(
                F.col("transaction_datetime").desc(),
                F.col("transaction_id").asc_nulls_last(),
                F.col("group_id").asc_nulls_last(),
            )
            # Only the profit goes to the customer's other rows, not the sums behind it.
            dated = dated.select("customer_id", "transaction_id", "transaction_datetime", "group_id", profit.alias("profit"))
            kept = dated.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n - 1)
            profit = F.col("profit")
        else:
            raise ValueError(f"scope must be 'all' or 'customer', not {scope!r}")
    else:
        return g.history.limit(0).select("customer_id", "group_id", F.lit(0.0).alias("group_margin"))
    kept = kept.where(F.col("group_id").isNotNull() & profit.isNotNull())
    return kept.groupBy("customer_id", "group_id").agg(F.sum(profit).alias("group_margin"))


def groups_report(
    t: Tables,
    mode: int = 1,
    interval: dt.timedelta = dt.timedelta(days=5000),
    n: int = 100,
    scope: str = "all",
    inputs: GroupInputs | None = None,
) -> DataFrame:
    """The customer × group report with margin.

    ``mode=1`` sums margin over history rows dated within ``interval`` before
    the analysis instant; ``mode=2`` over the newest ``n - 1`` dated history
    rows of all customers (``scope="customer"``: of each customer).  Any other
    mode gives margin 0.  The average discount here is weighted (Σ paid / Σ
    gross over discounted lines).  A customer without any group gets one row
    with NULL metrics and margin 0.
    """
    g = _inputs(t, inputs, costs=mode == 1 or scope != "all")
    m = exact_metrics(t, g)
    margin = _margin(t, g, mode, interval, n, scope)
    report = m.join(margin, ["customer_id", "group_id"], "left").select(
        "customer_id",
        "group_id",
        "group_affinity_index",
        "group_churn_rate",
        "group_stability_index",
        F.coalesce("group_margin", F.lit(0.0)).alias("group_margin"),
        "group_discount_share",
        "group_minimum_discount",
        F.col("weighted_paid_fraction").alias("group_average_discount"),
    )
    grouped = g.receipts.where(F.col("group_id").isNotNull()).select("customer_id").distinct()
    none = t.personal_information.select("customer_id").join(grouped, "customer_id", "left_anti")
    empty = none.select(
        "customer_id",
        *[F.lit(None).cast(report.schema[c].dataType).alias(c) for c in REPORT_COLUMNS[1:5]],
        F.lit(0.0).alias("group_margin"),
        *[F.lit(None).cast("double").alias(c) for c in REPORT_COLUMNS[6:]],
    )
    return report.unionByName(empty)


def ranked_groups_exact(t: Tables, inputs: GroupInputs | None = None, margin: str = "discount") -> DataFrame:
    """Group metrics with average margin and affinity rank, plus the exact minimum discount.

    ``margin="discount"`` averages paid − gross over history rows (minus the
    discount); ``margin="profit"`` averages paid − cost.
    """
    averages = {"discount": "average_discount_margin", "profit": "average_profit"}
    if margin not in averages:
        raise ValueError(f"margin must be 'discount' or 'profit', not {margin!r}")
    m = exact_metrics(t, _inputs(t, inputs, costs=margin == "profit"))
    w = Window.partitionBy("customer_id").orderBy(F.col("group_affinity_index").desc_nulls_first(), F.col("group_id").asc())
    exact = ["minimum_discount_exact", "weighted_paid_fraction"]
    return m.select(
        *METRIC_COLUMNS, *exact, F.col(averages[margin]).alias("average_margin"), F.row_number().over(w).cast("long").alias("rank")
    )


def ranked_groups(t: Tables, inputs: GroupInputs | None = None) -> DataFrame:
    """Group metrics plus the average discount margin and the affinity rank within the customer."""
    return ranked_groups_exact(t, inputs).select(*METRIC_COLUMNS, "average_margin", "rank")
