"""Runnable jobs over a folder of stored tables.

Each job takes ``(spark, path)``: ``path`` holds the nine tables as Parquet
(``<name>.parquet`` or a ``<name>`` folder).  Parameters default to the
loyalty programme's standard calls.  Jobs that publish a table write it under
the cluster's shared folder (``spark.checkpoint.dir``) and return it read back.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions.materialize import materialize, scratch_scope
from tillscope.operators import adoption, approx, baskets, budget, campaigns, customers as C, demand, forecast, groups as G, history as H, models, offers as O
from tillscope.operators import reports as R, validation as V
from tillscope.plans import loading
from tillscope.plans.appending import ReceiptStore, validated_append as _validated_append
from tillscope.plans.published import PublishedReports
from tillscope.plans.refresh import refresh_customers_report
from tillscope.sources import storage, text
from tillscope.sources.incoming import parse_incoming
from tillscope.sources.schemas import LOAD_ORDER, schemas
from tillscope.sources.tables import TABLE_NAMES, Tables, load_tables, table_path

# The programme's standard calls.
GROUPS_INTERVAL = dt.timedelta(days=5000)
GROUPS_RECENT_ROWS = 100
OFFER_PERIOD = "2019-01-01 2022-12-31"
OFFER_RECENT_ROWS = 100
OFFER_FACTOR = 1.15
REWARD = dict(max_churn=1, max_discount_share=50, margin_share=20)
CROSS_SELL_PRIMARY = dict(count_groups=5, max_churn=3, max_stability=0.35, share_sku=100, margin_share=50)
CROSS_SELL_ANY = dict(count_groups=5, max_churn=3, min_stability=0.5, share_sku=100, margin_share=30)


def _tables(spark: SparkSession, path: str) -> Tables:
    return load_tables(spark, path)


def _tag(path: str) -> str:
    """A folder name for the results of the tables in ``path``: its last name and a digest of all of it."""
    full = os.path.normpath(path)
    return f"{os.path.basename(full) or 'tables'}-{hashlib.sha256(full.encode()).hexdigest()[:12]}"


def _publish(spark: SparkSession, path: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Build a report, write it as a new version of its table and return it read back.

    Inputs the report materialized on the way are removed once the table is
    written, since the returned table no longer reads them.
    """
    with scratch_scope(spark):
        return storage.write_version(build(), storage.output_folder(spark, _tag(path), name))


def _kept(spark: SparkSession, path: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Build a result whose inputs were materialized, write it and remove those inputs.

    The result is a new version in ``<output>/results/<name>``; earlier ones stay readable.
    """
    with scratch_scope(spark):
        return storage.write_version(build(), storage.output_folder(spark, _tag(path), "results", name))


# --- loading and validation ------------------------------------------------------


def load_tables_job(spark: SparkSession, path: str) -> DataFrame:
    """Row count of each of the nine tables, scanned with its declared schema."""
    t = _tables(spark, path)
    frames = [t.get(n).select(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("rows")) for n in TABLE_NAMES]
    return reduce(lambda a, b: a.unionByName(b), frames)


def read_positional(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored Parquet table binding columns by position; fails on a type mismatch."""
    declared = schemas()[name]
    raw = spark.read.parquet(table_path(root, name))
    if len(raw.columns) != len(declared.fields):
        raise ValueError(f"{name}: {len(raw.columns)} columns, {len(declared.fields)} declared")
    for have, want in zip(raw.schema.fields, declared.fields):
        if have.dataType != want.dataType:
            raise TypeError(f"{name}.{want.name}: stored {have.dataType.simpleString()}, declared {want.dataType.simpleString()}")
    return raw.toDF(*declared.fieldNames())


def import_dataset(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Load the eight tables, validate them together, and write all of them or none.

    Returns (table_name, rows_read, violations, loaded).  Transaction times
    are kept to the second.  When any rule is broken nothing is written.
    """
    frames = {n: read_positional(spark, path, n) for n in LOAD_ORDER}
    frames["transactions"] = frames["transactions"].withColumn(
        "transaction_datetime", F.substring(F.col("transaction_datetime").cast("string"), 1, 19).cast("timestamp_ntz")
    )
    return loading.load_together(frames, target or storage.output_folder(spark, _tag(path), "warehouse"))


def import_text_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Load the eight tables from the lines of delimited text files, all or none; counts per table."""
    files = spark.read.parquet(table_path(path, "dataset_files"))
    with scratch_scope(spark):
        return loading.load_text_files(files, storage.output_folder(spark, _tag(path), "text_warehouse"))


def load_valid_rows(spark: SparkSession, path: str) -> DataFrame:
    """Store the rows that break no rule and quarantine the others; counts per table."""
    with scratch_scope(spark):
        return loading.load_valid_rows(_tables(spark, path), storage.output_folder(spark, _tag(path), "valid_rows"))


def check_formats(spark: SparkSession, path: str) -> DataFrame:
    return V.check_formats(_tables(spark, path))


def check_keys(spark: SparkSession, path: str) -> DataFrame:
    return V.check_keys(_tables(spark, path))


def check_references(spark: SparkSession, path: str) -> DataFrame:
    return V.check_references(_tables(spark, path))


def check_stores(spark: SparkSession, path: str) -> DataFrame:
    return V.check_stores(_tables(spark, path))


def validation_report(spark: SparkSession, path: str) -> DataFrame:
    """Every violation, written as the quarantine table."""
    return _publish(spark, path, "quarantine", lambda: V.validation_report(_tables(spark, path)))


def parse_incoming_transactions(spark: SparkSession, path: str) -> DataFrame:
    return parse_incoming(spark.read.parquet(table_path(path, "incoming_transactions")))


def receipt_store(spark: SparkSession, path: str) -> ReceiptStore:
    return ReceiptStore(spark, storage.output_folder(spark, _tag(path), "receipts"))


def validated_append(spark: SparkSession, path: str) -> DataFrame:
    """Append the arriving receipt files that pass every rule; one outcome row per file."""
    incoming = spark.read.parquet(table_path(path, "incoming_transactions"))
    return _validated_append(incoming, _tables(spark, path), receipt_store(spark, path))


def export_table(spark: SparkSession, path: str, table: str = "store_prices", delimiter: str = "\t") -> DataFrame:
    folder = storage.output_folder(spark, _tag(path), "export", table)
    return text.export_table(_tables(spark, path).get(table), table, folder, delimiter)


def export_dataset(spark: SparkSession, path: str, delimiter: str = "\t") -> DataFrame:
    t = _tables(spark, path)
    location = storage.output_folder(spark, _tag(path), "export_dataset")
    return text.export_dataset({n: t.get(n) for n in LOAD_ORDER}, location, delimiter)


# --- customers -------------------------------------------------------------------


def customers_report(spark: SparkSession, path: str) -> DataFrame:
    """The customer report, written as a table."""
    return _publish(spark, path, "customers", lambda: C.customers(_tables(spark, path)))


def customer_cards(spark: SparkSession, path: str) -> DataFrame:
    return C.customer_cards(_tables(spark, path))


def average_check(spark: SparkSession, path: str) -> DataFrame:
    return C.average_check(_tables(spark, path))


def _ranked(spark: SparkSession, path: str, name: str, operator: Callable[..., DataFrame]) -> DataFrame:
    """A ranking of customers; the aggregate per customer is written once, since ranks read it several times."""
    t = _tables(spark, path)
    return _kept(spark, path, name, lambda: operator(t, materialize(C.customer_activity(t))))


def average_check_rank(spark: SparkSession, path: str) -> DataFrame:
    return _ranked(spark, path, "average_check_rank", C.average_check_rank)


def average_check_segment(spark: SparkSession, path: str) -> DataFrame:
    return _ranked(spark, path, "average_check_segment", C.average_check_segment)


def visit_frequency(spark: SparkSession, path: str) -> DataFrame:
    return C.visit_frequency(_tables(spark, path))


def visit_frequency_rank(spark: SparkSession, path: str) -> DataFrame:
    return _ranked(spark, path, "visit_frequency_rank", C.visit_frequency_rank)


def visit_frequency_segment(spark: SparkSession, path: str) -> DataFrame:
    return _ranked(spark, path, "visit_frequency_segment", C.visit_frequency_segment)


def inactive_period(spark: SparkSession, path: str) -> DataFrame:
    return C.inactive_period(_tables(spark, path))


def churn_rate(spark: SparkSession, path: str) -> DataFrame:
    return C.churn_rate(_tables(spark, path))


def churn_segment(spark: SparkSession, path: str) -> DataFrame:
    return C.churn_segment(_tables(spark, path))


def customer_segment(spark: SparkSession, path: str) -> DataFrame:
    return _kept(spark, path, "customer_segment", lambda: C.customer_segment(_tables(spark, path)))


def store_share(spark: SparkSession, path: str) -> DataFrame:
    return C.store_share(_tables(spark, path))


def recent_transactions(spark: SparkSession, path: str) -> DataFrame:
    return C.recent_transactions(_tables(spark, path))


def primary_store(spark: SparkSession, path: str) -> DataFrame:
    return C.primary_store(_tables(spark, path))


def primary_store_by_store(spark: SparkSession, path: str) -> DataFrame:
    return C.primary_store(_tables(spark, path), by="store")


# --- purchase history and groups ---------------------------------------------------


def purchase_lines(spark: SparkSession, path: str) -> DataFrame:
    return H.purchase_lines(_tables(spark, path))


def purchase_history(spark: SparkSession, path: str) -> DataFrame:
    return H.purchase_history(_tables(spark, path))


def minimum_discount(spark: SparkSession, path: str) -> DataFrame:
    return H.minimum_discount(_tables(spark, path))


def periods(spark: SparkSession, path: str) -> DataFrame:
    return H.periods(_tables(spark, path))


def group_period_activity(spark: SparkSession, path: str) -> DataFrame:
    return _kept(spark, path, "group_period_activity", lambda: G.group_period_activity(_tables(spark, path)))


def group_affinity(spark: SparkSession, path: str) -> DataFrame:
    return _kept(spark, path, "group_affinity", lambda: G.group_affinity(_tables(spark, path)))


def group_churn(spark: SparkSession, path: str) -> DataFrame:
    return G.group_churn(_tables(spark, path))


def purchase_intervals(spark: SparkSession, path: str) -> DataFrame:
    return _kept(spark, path, "purchase_intervals", lambda: G.purchase_intervals(_tables(spark, path)))


def group_stability(spark: SparkSession, path: str) -> DataFrame:
    return _kept(spark, path, "group_stability", lambda: G.group_stability(_tables(spark, path)))


def group_metrics(spark: SparkSession, path: str) -> DataFrame:
    return _kept(spark, path, "group_metrics", lambda: G.group_metrics(_tables(spark, path)))


def line_average_discount(spark: SparkSession, path: str) -> DataFrame:
    return _kept(spark, path, "line_average_discount", lambda: G.line_average_discount(_tables(spark, path)))


def ranked_groups(spark: SparkSession, path: str) -> DataFrame:
    return _kept(spark, path, "ranked_groups", lambda: G.ranked_groups(_tables(spark, path)))


def groups_report_by_period(spark: SparkSession, path: str) -> DataFrame:
    """Group report with margin over the period before the analysis date, written as a table."""
    return _publish(
        spark, path, "groups_by_period",
        lambda: G.groups_report(_tables(spark, path), mode=1, interval=GROUPS_INTERVAL),
    )


def groups_report_by_recent(spark: SparkSession, path: str) -> DataFrame:
    """Group report with margin over the newest history rows of all customers, written as a table."""
    return _publish(
        spark, path, "groups_by_recent", lambda: G.groups_report(_tables(spark, path), mode=2, n=GROUPS_RECENT_ROWS)
    )


def groups_report_recent_per_customer(spark: SparkSession, path: str) -> DataFrame:
    return _kept(
        spark, path, "groups_report_recent_per_customer",
        lambda: G.groups_report(_tables(spark, path), mode=2, n=GROUPS_RECENT_ROWS, scope="customer"),
    )


# --- offers ------------------------------------------------------------------------


def reward_group(spark: SparkSession, path: str) -> DataFrame:
    return _kept(spark, path, "reward_group", lambda: O.reward_group(_tables(spark, path), **REWARD))


def reward_group_by_profit(spark: SparkSession, path: str) -> DataFrame:
    return _kept(
        spark, path, "reward_group_by_profit", lambda: O.reward_group(_tables(spark, path), **REWARD, margin="profit")
    )


def check_target_by_period(spark: SparkSession, path: str) -> DataFrame:
    return O.check_target_by_period(_tables(spark, path), OFFER_PERIOD, OFFER_FACTOR)


def check_target_by_recent(spark: SparkSession, path: str) -> DataFrame:
    return O.check_target_by_recent(_tables(spark, path), OFFER_RECENT_ROWS, OFFER_FACTOR)


def check_target_in_period(spark: SparkSession, path: str) -> DataFrame:
    start, end = O.parse_period(OFFER_PERIOD)
    return O.check_target_in_period(_tables(spark, path), start, end, OFFER_FACTOR)


def check_target_recent_per_customer(spark: SparkSession, path: str) -> DataFrame:
    return O.check_target_by_recent(_tables(spark, path), OFFER_RECENT_ROWS, OFFER_FACTOR, scope="customer")


def check_offer_by_period(spark: SparkSession, path: str) -> DataFrame:
    return _kept(
        spark, path, "check_offer_by_period",
        lambda: O.check_offer_by_period(_tables(spark, path), 1, OFFER_PERIOD, OFFER_FACTOR, **REWARD),
    )


def check_offer_by_recent(spark: SparkSession, path: str) -> DataFrame:
    return _kept(
        spark, path, "check_offer_by_recent",
        lambda: O.check_offer_by_recent(_tables(spark, path), 2, OFFER_RECENT_ROWS, OFFER_FACTOR, **REWARD),
    )


def cross_sell_primary_store(spark: SparkSession, path: str) -> DataFrame:
    return _kept(
        spark, path, "cross_sell_primary_store",
        lambda: O.cross_sell_primary_store(_tables(spark, path), **CROSS_SELL_PRIMARY),
    )


def cross_sell_per_customer(spark: SparkSession, path: str) -> DataFrame:
    return _kept(
        spark, path, "cross_sell_per_customer",
        lambda: O.cross_sell_primary_store(_tables(spark, path), **CROSS_SELL_PRIMARY, scope="customer"),
    )


def cross_sell_best_sku(spark: SparkSession, path: str) -> DataFrame:
    return _kept(
        spark, path, "cross_sell_best_sku",
        lambda: O.cross_sell_primary_store(_tables(spark, path), **CROSS_SELL_PRIMARY, best_sku_only=True),
    )


def cross_sell_any_store(spark: SparkSession, path: str) -> DataFrame:
    return _kept(
        spark, path, "cross_sell_any_store", lambda: O.cross_sell_any_store(_tables(spark, path), **CROSS_SELL_ANY)
    )


def cross_sell_candidate_groups(spark: SparkSession, path: str) -> DataFrame:
    a = CROSS_SELL_ANY
    return _kept(
        spark, path, "cross_sell_candidate_groups",
        lambda: O.cross_sell_candidate_groups(_tables(spark, path), a["count_groups"], a["max_churn"], a["min_stability"]),
    )


def cross_sell_store_skus(spark: SparkSession, path: str) -> DataFrame:
    return O.cross_sell_store_skus(_tables(spark, path))


def personal_offers(t: Tables, inputs: G.GroupInputs | None = None) -> DataFrame:
    """The three standard offer calls as one table tagged by offer type."""
    g = inputs if inputs is not None else G.GroupInputs(t, costs=False)
    average = O.check_offer_by_recent(t, 2, OFFER_RECENT_ROWS, OFFER_FACTOR, **REWARD, inputs=g).select(
        F.lit("average_check").alias("offer_type"),
        "customer_id",
        F.col("group_name").alias("item"),
        "required_check_measure",
        "offer_discount_depth",
    )

    def cross(df: DataFrame, kind: str) -> DataFrame:
        return df.select(
            F.lit(kind).alias("offer_type"),
            "customer_id",
            F.col("sku_name").alias("item"),
            F.lit(None).cast("double").alias("required_check_measure"),
            "offer_discount_depth",
        )

    primary = cross(O.cross_sell_primary_store(t, **CROSS_SELL_PRIMARY, inputs=g), "cross_sell_primary_store")
    anywhere = cross(O.cross_sell_any_store(t, **CROSS_SELL_ANY, inputs=g), "cross_sell_any_store")
    return average.unionByName(primary).unionByName(anywhere)


def personal_offers_campaign(spark: SparkSession, path: str) -> DataFrame:
    """All standard offers in one table, written as the campaign table."""
    return _publish(spark, path, "offers_campaign", lambda: personal_offers(_tables(spark, path)))


def offer_coverage(spark: SparkSession, path: str) -> DataFrame:
    """How far the standard offer calls reach: customers, offers and discount depths per offer type."""
    return _kept(spark, path, "offer_coverage", lambda: R.offer_coverage(personal_offers(_tables(spark, path))))


def offer_redemption_rate(spark: SparkSession, path: str) -> DataFrame:
    """Share of issued offers that customers redeemed, per offer type and customer segment."""
    offers = spark.read.parquet(table_path(path, "offer_redemptions"))
    return _kept(
        spark, path, "offer_redemption_rate",
        lambda: campaigns.offer_redemption_rate(offers, C.customers(_tables(spark, path))),
    )


def offer_check_uplift(spark: SparkSession, path: str, window_days: int = 30) -> DataFrame:
    """Mean receipts before and after an offer, per offer type, for redeemed and unredeemed offers."""
    offers = spark.read.parquet(table_path(path, "offer_redemptions"))
    return campaigns.offer_check_uplift(_tables(spark, path), offers, window_days)


# --- reports -----------------------------------------------------------------------


def customer_profile(spark: SparkSession, path: str) -> DataFrame:
    return _publish(spark, path, "customer_profile", lambda: R.customer_profile(_tables(spark, path)))


def segment_summary(spark: SparkSession, path: str) -> DataFrame:
    return _kept(spark, path, "segment_summary", lambda: R.segment_summary(C.customers(_tables(spark, path))))


def segment_store_mix(spark: SparkSession, path: str) -> DataFrame:
    """Customers per primary store and segment, for store-level campaign planning."""
    return _kept(spark, path, "segment_store_mix", lambda: R.segment_store_mix(C.customers(_tables(spark, path))))


def cohort_retention(spark: SparkSession, path: str) -> DataFrame:
    """Customers of each joining month who still buy in later months, and what they spend."""
    return campaigns.cohort_retention(_tables(spark, path))


def store_performance_monthly(spark: SparkSession, path: str) -> DataFrame:
    return R.store_performance_monthly(_tables(spark, path))


def group_sales_monthly(spark: SparkSession, path: str) -> DataFrame:
    return R.group_sales_monthly(_tables(spark, path))


def unpriced_lines_report(spark: SparkSession, path: str) -> DataFrame:
    return R.unpriced_lines_report(_tables(spark, path))


def receipt_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    return R.receipt_reconciliation(_tables(spark, path))


def discount_depth_profile(spark: SparkSession, path: str) -> DataFrame:
    return R.discount_depth_profile(_tables(spark, path))


def segment_migration(spark: SparkSession, path: str, lookback_days: int = 90) -> DataFrame:
    return _kept(spark, path, "segment_migration", lambda: R.segment_migration(_tables(spark, path), lookback_days))


def customers_report_refresh(spark: SparkSession, path: str) -> DataFrame:
    """Append arriving receipt files, then merge the changed customer rows into the stored report."""
    t = _tables(spark, path)
    incoming = spark.read.parquet(table_path(path, "incoming_transactions"))
    report_path = storage.output_folder(spark, _tag(path), "customers")
    with scratch_scope(spark):
        return refresh_customers_report(incoming, t, receipt_store(spark, path), report_path)


def refresh_published_reports(spark: SparkSession, path: str) -> DataFrame:
    """Append arriving receipt files, then bring the customer report, the group report and the offers up to date together."""
    incoming = spark.read.parquet(table_path(path, "incoming_transactions"))
    reports = PublishedReports(spark, storage.output_folder(spark, _tag(path), "published"), personal_offers, GROUPS_INTERVAL)
    with scratch_scope(spark):
        return reports.refresh(incoming, _tables(spark, path), receipt_store(spark, path))


def group_pair_lift(spark: SparkSession, path: str) -> DataFrame:
    return _kept(spark, path, "group_pair_lift", lambda: baskets.group_pair_lift(_tables(spark, path)))


def frequent_group_sets(spark: SparkSession, path: str, min_support: float = 0.01) -> DataFrame:
    return baskets.frequent_group_sets(_tables(spark, path), min_support)


def approx_distinct_customers_by_store_month(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_distinct_customers_by_store_month(_tables(spark, path))


def approx_check_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_check_quantiles(_tables(spark, path))


def approx_average_check_segment(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_average_check_segment(_tables(spark, path))


def customer_kmeans_segments(spark: SparkSession, path: str, k: int = 5) -> DataFrame:
    return _kept(
        spark, path, "customer_kmeans_segments", lambda: models.customer_kmeans_segments(_tables(spark, path), k)
    )


def churn_classifier(spark: SparkSession, path: str) -> DataFrame:
    return models.churn_classifier(_tables(spark, path))


def customer_value_forecast(spark: SparkSession, path: str) -> DataFrame:
    """What every customer is expected to spend in a quarter, beside what they did."""
    return _kept(spark, path, "customer_value_forecast", lambda: forecast.customer_value_forecast(_tables(spark, path)))


def repurchase_chance(spark: SparkSession, path: str) -> DataFrame:
    """How likely each customer is to buy from each of their groups again within 30 days."""
    return _kept(spark, path, "repurchase_chance", lambda: demand.repurchase_chance(_tables(spark, path)))


def group_price_elasticity(spark: SparkSession, path: str) -> DataFrame:
    return demand.group_price_elasticity(_tables(spark, path))


def offers_within_budget(spark: SparkSession, path: str) -> DataFrame:
    """At most one cross-sell offer per customer, for 2% of what offering everything would cost."""
    return _kept(spark, path, "offers_within_budget", lambda: budget.campaign_within_budget(_tables(spark, path)))


def group_adoption_sequences(spark: SparkSession, path: str) -> DataFrame:
    """The orders of product groups that at least 2% of customers start to buy in."""
    starts = adoption.group_starts(_tables(spark, path))
    return _kept(spark, path, "group_adoption_sequences", lambda: adoption.adoption_sequences(starts))


def group_recommendation(spark: SparkSession, path: str) -> DataFrame:
    return _kept(spark, path, "group_recommendation", lambda: models.group_recommendation(_tables(spark, path)))
