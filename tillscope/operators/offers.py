"""Personal offers: a target receipt value with a group discount, and cross-sell SKUs.

Units follow the data model: ``max_discount_share`` and ``share_sku`` are
fractions (0.5 is half), ``margin_share`` is a percentage (20 is 20%).
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.materialize import materialize
from tillscope.functions.money import step_up_5
from tillscope.operators.customers import customer_transactions, primary_store
from tillscope.operators.groups import GroupInputs, _inputs, exact_metrics, ranked_groups_exact
from tillscope.operators.history import lines_of_groups, receipt_lines
from tillscope.sources.tables import Tables


def reward_group(
    t: Tables,
    max_churn: float,
    max_discount_share: float,
    margin_share: float,
    margin: str = "discount",
    inputs: GroupInputs | None = None,
) -> DataFrame:
    """Each customer's best-ranked group that qualifies for a reward, with its depth in 5% steps.

    A group qualifies when its churn and discount share are within the limits
    and ``m * margin_share / 100 >= m * depth / 100`` for its average margin
    ``m``; that test is evaluated by the sign of ``m`` so it is exact.
    """
    ranked = ranked_groups_exact(t, inputs, margin=margin)
    depth = step_up_5(F.col("minimum_discount_exact"))
    m = F.col("average_margin")
    share = F.lit(float(margin_share))
    margin_ok = F.when(m > 0, share >= depth).when(m < 0, share <= depth).when(m == 0, depth.isNotNull())
    qualifies = (
        (F.col("group_churn_rate") <= F.lit(float(max_churn)))
        & (F.col("group_discount_share") <= F.lit(float(max_discount_share)))
        & margin_ok
    )
    passing = ranked.withColumn("__depth", depth).where(F.coalesce(qualifies, F.lit(False)))
    best = passing.groupBy("customer_id").agg(F.min_by(F.struct("group_id", "__depth"), F.col("rank")).alias("__b"))
    return best.select(
        "customer_id", F.col("__b.group_id").alias("group_id"), F.col("__b.__depth").alias("offer_discount_depth")
    )


def parse_period(period: str) -> tuple[dt.date, dt.date]:
    """``'YYYY-MM-DD YYYY-MM-DD'`` → two dates; raises on any other form."""
    parts = period.split()
    if len(parts) != 2:
        raise ValueError(f"period must be two dates separated by a space, not {period!r}")
    return dt.date.fromisoformat(parts[0]), dt.date.fromisoformat(parts[1])


def check_target_by_period(
    t: Tables, period: str, factor: float, inputs: GroupInputs | None = None
) -> DataFrame:
    """Mean group gross per purchase-history row × ``factor``; the period is validated but filters nothing."""
    parse_period(period)
    g = _inputs(t, inputs, write=False)
    return g.history.groupBy("customer_id").agg(
        (F.avg(F.col("group_summ").cast("double")) * F.lit(float(factor))).alias("required_check_measure")
    )


def check_target_in_period(
    t: Tables,
    start: dt.date | None,
    end: dt.date | None,
    factor: float,
    inputs: GroupInputs | None = None,
) -> DataFrame:
    """Mean group gross over history rows dated on a day from ``start`` to ``end`` × ``factor``."""
    g = _inputs(t, inputs, write=False)
    day = F.to_date("transaction_datetime")
    kept = g.history.where(F.col("transaction_datetime").isNotNull())
    if start is not None:
        kept = kept.where(day >= F.lit(start))
    if end is not None:
        kept = kept.where(day <= F.lit(end))
    return kept.groupBy("customer_id").agg(
        (F.avg(F.col("group_summ").cast("double")) * F.lit(float(factor))).alias("required_check_measure")
    )


def check_target_by_recent(
    t: Tables, n: int, factor: float, scope: str = "all", inputs: GroupInputs | None = None
) -> DataFrame:
    """Mean group gross over the newest ``n`` history rows × ``factor``.

    ``scope="all"`` takes the newest rows of all customers together (undated
    rows first), ``scope="customer"`` each customer's own newest rows.
    """
    g = _inputs(t, inputs, write=False)
    if scope == "all":
        kept = g.history.orderBy(
            F.col("transaction_datetime").desc_nulls_first(),
            F.col("customer_id").asc_nulls_last(),
            F.col("transaction_id").asc_nulls_last(),
            F.col("group_id").asc_nulls_last(),
        ).limit(n)
    elif scope == "customer":
        w = Window.partitionBy("customer_id").orderBy(
            F.col("transaction_datetime").desc_nulls_first(),
            F.col("transaction_id").asc_nulls_last(),
            F.col("group_id").asc_nulls_last(),
        )
        kept = g.history.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n)
    else:
        raise ValueError(f"scope must be 'all' or 'customer', not {scope!r}")
    return kept.groupBy("customer_id").agg(
        (F.avg(F.col("group_summ").cast("double")) * F.lit(float(factor))).alias("required_check_measure")
    )


def _offer(t: Tables, target: DataFrame, reward: DataFrame) -> DataFrame:
    names = t.sku_groups.select("group_id", "group_name")
    return target.join(reward, "customer_id").join(names, "group_id").select(
        "customer_id", "required_check_measure", "group_name", "offer_discount_depth"
    )


def check_offer(
    t: Tables,
    method: int,
    target: str | int,
    factor: float,
    max_churn: float,
    max_discount_share: float,
    margin_share: float,
    inputs: GroupInputs | None = None,
) -> DataFrame:
    """Target receipt value and group discount per customer.

    ``method=1`` takes a period ``'start end'`` as ``target``;
    ``method=2`` the number of newest history rows.
    """
    g = _inputs(t, inputs)
    if method == 1:
        if not isinstance(target, str):
            raise ValueError("method 1 takes a period 'start end'")
        goal = check_target_by_period(t, target, factor, g)
    elif method == 2:
        if isinstance(target, str) or int(target) != target:
            raise ValueError("method 2 takes a number of rows")
        goal = check_target_by_recent(t, int(target), factor, inputs=g)
    else:
        raise ValueError(f"method must be 1 or 2, not {method!r}")
    reward = reward_group(t, max_churn, max_discount_share, margin_share, inputs=g)
    return _offer(t, goal, reward)


def check_offer_by_period(t: Tables, method: int, period: str, factor: float, max_churn: float,
                          max_discount_share: float, margin_share: float, inputs: GroupInputs | None = None) -> DataFrame:
    """Offer with a period-based target; ``method`` must be 1."""
    if method != 1:
        raise ValueError(f"the period offer takes method 1, not {method!r}")
    return check_offer(t, 1, period, factor, max_churn, max_discount_share, margin_share, inputs)


def check_offer_by_recent(t: Tables, method: int, n: int, factor: float, max_churn: float,
                          max_discount_share: float, margin_share: float, inputs: GroupInputs | None = None) -> DataFrame:
    """Offer with a target from the newest ``n`` history rows; ``method`` must be 2."""
    if method != 2:
        raise ValueError(f"the recent-rows offer takes method 2, not {method!r}")
    return check_offer(t, 2, n, factor, max_churn, max_discount_share, margin_share, inputs)


# --- cross-sell -----------------------------------------------------------------


def _global_top_groups(pairs: DataFrame, count_groups: int) -> DataFrame:
    return pairs.orderBy(F.col("group_id").desc(), F.col("customer_id").asc()).limit(count_groups)


def _candidate_lines(t: Tables, candidates: DataFrame) -> DataFrame:
    """Lines of the candidate groups (all customers), the only lines cross-sell reads; written once."""
    columns = ["customer_id", "transaction_id", "transaction_store_id", "group_id", "sku_id",
               "sku_retail_price", "sku_purchase_price"]
    return materialize(lines_of_groups(t, candidates).select(*columns))


def cross_sell_candidate_groups(
    t: Tables, count_groups: int, max_churn: float, min_stability: float, inputs: GroupInputs | None = None
) -> DataFrame:
    """Pairs with churn below ``max_churn`` and stability above ``min_stability``; the first ``count_groups`` by group id descending."""
    g = _inputs(t, inputs)
    m = exact_metrics(t, g)
    pairs = m.where(
        (F.col("group_churn_rate") < F.lit(float(max_churn))) & (F.col("group_stability_index") > F.lit(float(min_stability)))
    ).select("customer_id", "group_id").distinct()
    return _global_top_groups(pairs, count_groups)


def _store_skus(t: Tables, lines: DataFrame) -> DataFrame:
    bought = lines.where(F.col("sku_id").isNotNull()).groupBy("customer_id", "transaction_store_id", "sku_id").agg(
        F.first("sku_retail_price").alias("sku_retail_price"),
        F.first("sku_purchase_price").alias("sku_purchase_price"),
    )
    return bought.join(t.skus.select("sku_id", "sku_name", "group_id"), "sku_id").select(
        "customer_id",
        "transaction_store_id",
        "sku_id",
        "sku_name",
        "group_id",
        (F.col("sku_retail_price") - F.col("sku_purchase_price")).alias("margin"),
        "sku_retail_price",
        "sku_purchase_price",
    )


def cross_sell_store_skus(t: Tables) -> DataFrame:
    """Distinct priced SKUs each customer bought, per store, with name, group, prices and margin."""
    return _store_skus(t, receipt_lines(t))


def _candidate_skus(t: Tables, lines: DataFrame, candidates: DataFrame, at_primary_store: bool) -> DataFrame:
    """Step 2: the candidates' priced SKUs of that group, at the primary store or anywhere."""
    who = candidates.select("customer_id").distinct()
    skus = _store_skus(t, lines.join(who, "customer_id", "left_semi"))
    skus = skus.join(candidates, ["customer_id", "group_id"], "left_semi")
    if at_primary_store:
        restricted = t.replace(personal_information=t.personal_information.join(who, "customer_id", "left_semi"))
        stores = primary_store(restricted).select(
            "customer_id", F.col("customer_primary_store").alias("transaction_store_id")
        )
        skus = skus.join(stores, ["customer_id", "transaction_store_id"])
    return skus


def _transactions_per_group(lines: DataFrame, groups: DataFrame) -> DataFrame:
    held = lines.where(F.col("transaction_id").isNotNull()).join(groups, "group_id", "left_semi")
    return held.groupBy("group_id").agg(F.count_distinct("transaction_id").alias("__group_tx"))


def _ratio_by_name(lines: DataFrame, skus: DataFrame) -> DataFrame:
    """Step 3: per (customer, group, name), transactions holding one of the named SKUs over those holding the group.

    Transactions are counted once per distinct set of SKUs, not per customer: all
    customers who are offered the same SKUs of a name share one count.
    """
    named = skus.groupBy("customer_id", "group_id", "sku_name").agg(
        F.array_sort(F.collect_set("sku_id")).alias("__skus")
    )
    members = named.select("__skus").distinct().select("__skus", F.explode("__skus").alias("sku_id"))
    holding = lines.where(F.col("transaction_id").isNotNull()).select("sku_id", "transaction_id")
    counts = holding.join(members, "sku_id").groupBy("__skus").agg(F.count_distinct("transaction_id").alias("__sku_tx"))
    groups = _transactions_per_group(lines, named.select("group_id").distinct())
    return named.join(counts, "__skus").join(groups, "group_id").drop("__skus")


def _primary_store_offers(t: Tables, g: GroupInputs, candidates: DataFrame, share_sku: float,
                          margin_share: float, best_sku_only: bool) -> DataFrame:
    candidates = materialize(candidates)
    lines = _candidate_lines(t, candidates)
    skus = _candidate_skus(t, lines, candidates, at_primary_store=True)
    if best_sku_only:
        w = Window.partitionBy("customer_id", "group_id").orderBy(F.col("margin").desc(), F.col("sku_id").asc())
        skus = skus.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")
        sku_tx = (
            lines.where(F.col("sku_id").isNotNull() & F.col("transaction_id").isNotNull())
            .join(skus.select("sku_id").distinct(), "sku_id", "left_semi")
            .groupBy("sku_id").agg(F.count_distinct("transaction_id").alias("__sku_tx"))
        )
        group_tx = _transactions_per_group(lines, skus.select("group_id").distinct())
        priced = skus.join(sku_tx, "sku_id").join(group_tx, "group_id")
    else:
        priced = skus.join(_ratio_by_name(lines, skus), ["customer_id", "group_id", "sku_name"])
    ratio = F.col("__sku_tx").cast("double") / F.col("__group_tx").cast("double")
    first = F.try_divide(F.col("margin").cast("double") * ratio, F.nullif(F.col("sku_retail_price").cast("double"), F.lit(0.0)))
    depth = F.ceil(F.least(first, F.lit(float(margin_share) / 100.0 * 5.0))) * F.lit(5)
    return priced.where(ratio <= F.lit(float(share_sku))).select(
        "customer_id", "sku_name", depth.cast("double").alias("offer_discount_depth")
    )


def cross_sell_primary_store(
    t: Tables,
    count_groups: int,
    max_churn: float,
    max_stability: float,
    share_sku: float,
    margin_share: float,
    scope: str = "all",
    best_sku_only: bool = False,
    inputs: GroupInputs | None = None,
) -> DataFrame:
    """Cross-sell SKUs of steady groups at the customer's primary store, depth in 5% steps.

    Candidates are pairs with churn at most ``max_churn`` and stability below
    ``max_stability``: the first ``count_groups`` of all customers by group id
    descending (``scope="all"``), or each customer's best ``count_groups`` by
    affinity (``scope="customer"``).  ``best_sku_only`` offers only the
    highest-margin SKU of each pair.
    """
    g = _inputs(t, inputs)
    m = exact_metrics(t, g)
    steady = m.where(
        (F.col("group_churn_rate") <= F.lit(float(max_churn))) & (F.col("group_stability_index") < F.lit(float(max_stability)))
    ).select("customer_id", "group_id", "group_affinity_index")
    if scope == "all":
        candidates = _global_top_groups(steady.select("customer_id", "group_id").distinct(), count_groups)
    elif scope == "customer":
        w = Window.partitionBy("customer_id").orderBy(F.col("group_affinity_index").desc_nulls_last(), F.col("group_id").asc())
        candidates = steady.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= count_groups).select(
            "customer_id", "group_id"
        )
    else:
        raise ValueError(f"scope must be 'all' or 'customer', not {scope!r}")
    return _primary_store_offers(t, g, candidates, share_sku, margin_share, best_sku_only)


def cross_sell_any_store(
    t: Tables,
    count_groups: int,
    max_churn: float,
    min_stability: float,
    share_sku: float,
    margin_share: float,
    inputs: GroupInputs | None = None,
) -> DataFrame:
    """Cross-sell SKUs of unsteady groups bought at any store, with a margin-capped depth.

    The SKU ratio is the integer quotient of the two transaction counts, and
    the depth is ``least(margin_share * margin / retail, ceil(margin_share * 20) / 100)``.
    """
    g = _inputs(t, inputs)
    candidates = materialize(cross_sell_candidate_groups(t, count_groups, max_churn, min_stability, g))
    lines = _candidate_lines(t, candidates)
    skus = _candidate_skus(t, lines, candidates, at_primary_store=False)
    priced = skus.join(_ratio_by_name(lines, skus), ["customer_id", "group_id", "sku_name"])
    ratio = F.floor(F.col("__sku_tx") / F.col("__group_tx"))
    first = F.try_divide(
        F.lit(float(margin_share)) * F.col("margin").cast("double"), F.nullif(F.col("sku_retail_price").cast("double"), F.lit(0.0))
    )
    cap = F.lit(math.ceil(float(margin_share) * 100 / 5) / 100.0)
    depth = F.least(first, cap)
    kept = priced.where(ratio <= F.lit(float(share_sku)))
    distinct = kept.select("customer_id", "sku_name", "sku_retail_price", "margin", depth.alias("offer_discount_depth")).distinct()
    return distinct.select("customer_id", "sku_name", F.col("offer_discount_depth").cast("double"))
