"""The customer report, the group report and the offers, kept current together as receipts are appended.

Each version of the published tables also keeps the partial values that they follow
from: each customer's activity and primary store, and the values per receipt and
product group.  A refresh adds the values of new receipts, builds the metrics of
the customers who made them, and takes those of all others from the version before.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscope.functions.materialize import materialize
from tillscope.functions.ordering import join_null_safe
from tillscope.operators.customers import CUSTOMERS_COLUMNS, customer_activity, customers, owned_cards, primary_store
from tillscope.operators.groups import GroupInputs, exact_metrics, groups_report
from tillscope.operators.history import receipt_groups
from tillscope.plans.appending import ReceiptStore, validated_append
from tillscope.sources import storage
from tillscope.sources.tables import Tables, analysis_instant

#: Published tables and the columns that name their rows.
REPORTS = {
    "customers_report": ["customer_id"],
    "groups_report_by_period": ["customer_id", "group_id"],
    "personal_offers_campaign": ["customer_id", "offer_type", "item"],
}
#: Numbers this close, relative to their size, are equal: sums may add up in another order.
TOLERANCE = 1e-9


class PublishedReports:
    """Versions of the published tables under ``path``; the first covers the stored receipts alone.

    ``campaign`` builds the offers from tables and group inputs, ``interval`` is the
    period of the group report's margin.  Versions are committed as a whole, so
    readers of :meth:`read` never see one report newer than another.  The stored
    tables must stay as they are; after a new load, start a new path.
    """

    def __init__(self, spark: SparkSession, path: str, campaign: Callable[[Tables, GroupInputs], DataFrame], interval: dt.timedelta):
        self.spark, self.path = spark, path.rstrip("/")
        self._campaign, self._interval = campaign, interval

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """A published table as of a version, by default the newest."""
        return self.spark.read.parquet(f"{self.path}/v={version or self._versions()[-1]}/{name}")

    def _versions(self) -> list[int]:
        return storage.committed_versions(self.spark, self.path)

    def refresh(self, incoming: DataFrame, t: Tables, store: ReceiptStore) -> DataFrame:
        """Append the accepted files of ``incoming`` and publish what changed.

        Returns (report, rows, customers_changed): how many rows each table has and how
        many customers' rows differ from those over the stored receipts alone.  Without
        new receipts nothing is written and the same rows come back.
        """
        validated_append(incoming, t, store)
        if not self._versions():
            self._publish_first(t)
        known = {row["batch"] for row in self.read("batches").collect()}
        batches = store.batch_names()
        new = store.appended([name for name in batches if name not in known])
        if new.limit(1).count():
            self._publish_next(t, store.transactions(t.transactions), new, batches)
        return self.read("summary")

    def _publish_first(self, t: Tables) -> None:
        folder = storage.next_version(self.spark, self.path)
        receipts = storage.write_table(receipt_groups(t), f"{folder}/receipts")
        g = GroupInputs(t, receipts=receipts)
        self._publish(
            folder, t, receipts, customer_activity(t), primary_store(t), exact_metrics(t, g), groups_report(t, 1, self._interval, inputs=g), []
        )

    def _publish_next(self, t: Tables, transactions: DataFrame, new: DataFrame, batches: list[str]) -> None:
        """Publish a version over ``transactions``, of which those in ``new`` came after the version before."""
        touched = materialize(owned_cards(t).join(new.select("customer_card_id").distinct(), "customer_card_id", "left_semi").select("customer_id").distinct())

        def merged(name: str, fresh: DataFrame) -> DataFrame:
            return self.read(name).join(touched, "customer_id", "left_anti").unionByName(fresh)

        now = t.replace(transactions=transactions)
        few = now.replace(personal_information=t.personal_information.join(touched, "customer_id", "left_semi"))
        folder = storage.next_version(self.spark, self.path)
        earlier = self._receipts()
        # Only the lines of new receipts are read; rows without a receipt stand for unused cards and are built anew.
        ids = new.select("transaction_id")
        values = receipt_groups(few.replace(checks=t.checks.join(ids, "transaction_id", "left_semi")))
        added = values.where("transaction_id is not null").join(ids, "transaction_id", "left_semi").select(*values.columns)
        unused = merged("receipts", values).where("transaction_id is null")
        storage.write_table(unused.unionByName(added), f"{folder}/receipts")
        receipts = earlier.unionByName(self.spark.read.parquet(f"{folder}/receipts"))
        g = GroupInputs(few, receipts=materialize(receipts.join(touched, "customer_id", "left_semi")))
        self._publish(
            folder,
            now,
            receipts,
            merged("activity", customer_activity(few)),
            merged("stores", primary_store(few)),
            merged("metrics", exact_metrics(few, g)),
            merged("groups_report_by_period", groups_report(few, 1, self._interval, inputs=g)),
            batches,
        )

    def _receipts(self) -> DataFrame:
        """The values of all receipts so far: every version adds those that were new."""
        paths = [f"{self.path}/v={version}/receipts" for version in self._versions()]
        return self.spark.read.parquet(*paths).where("transaction_id is not null")

    def _publish(
        self,
        folder: str,
        t: Tables,
        receipts: DataFrame,
        activity: DataFrame,
        stores: DataFrame,
        metrics: DataFrame,
        groups: DataFrame,
        batches: list[str],
    ) -> None:
        at = analysis_instant(t)
        written = {
            name: storage.write_table(df, f"{folder}/{name}")
            for name, df in {"activity": activity, "stores": stores, "metrics": metrics, "groups_report_by_period": groups}.items()
        }
        report = customers(t, at, activity=written["activity"], stores=written["stores"]).select(*CUSTOMERS_COLUMNS)
        written["customers_report"] = storage.write_table(report, f"{folder}/customers_report")
        offers = self._campaign(t, GroupInputs(t, at, receipts=receipts, metrics=written["metrics"]))
        written["personal_offers_campaign"] = storage.write_table(offers, f"{folder}/personal_offers_campaign")
        storage.write_table(self.spark.createDataFrame([(name,) for name in batches], "batch string"), f"{folder}/batches")
        first = self._versions()[:1]
        rows = []
        for name, keys in REPORTS.items():
            changed = changed_customers(self.read(name, first[0]), written[name], keys).count() if first else 0
            rows.append((name, written[name].count(), changed))
        summary = self.spark.createDataFrame(rows, "report string, rows long, customers_changed long")
        storage.write_table(summary.coalesce(1), f"{folder}/summary")
        storage.commit_version(self.spark, folder)


def _unlike(old: DataFrame, new: DataFrame) -> DataFrame:
    """The customers whose rows are not all the same in both tables, by sums of row hashes per customer."""
    rows = [
        df.select("customer_id", F.xxhash64(*old.columns).alias("hash"), F.lit(side).alias("side"))
        for df, side in ((old, 1), (new, -1))
    ]
    halves = [F.col("hash").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("hash", 32)]
    sums = [F.sum(F.col("side") * half).alias(f"sum{i}") for i, half in enumerate([F.lit(1), *halves])]
    return rows[0].unionByName(rows[1]).groupBy("customer_id").agg(*sums).where("sum0 != 0 or sum1 != 0 or sum2 != 0").select("customer_id")


def changed_customers(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """The customers whose rows differ between two tables, repeated rows counted.

    Rows with equal ``keys`` are compared in order of their other columns.  NULL equals
    NULL, and numbers within :data:`TOLERANCE` are equal.  Only customers whose rows are
    not identical are compared in this way.
    """
    values = [c for c in old.columns if c not in keys]
    order = Window.partitionBy(*keys).orderBy(*(values or keys))

    def numbered(df: DataFrame, name: str) -> DataFrame:
        place = F.row_number().over(order) if values else F.lit(1)
        return df.select(F.struct(*keys, place.alias("place")).alias("key"), F.struct(*values).alias(name))

    def same(column: str) -> Column:
        a, b = F.col(f"old.{column}"), F.col(f"new.{column}")
        if dict(old.dtypes)[column] != "double":
            return a.eqNullSafe(b)
        return a.eqNullSafe(b) | F.coalesce(F.abs(a - b) <= TOLERANCE * F.greatest(F.abs(a), F.abs(b)), F.lit(False))

    differ = materialize(_unlike(old, new))
    old, new = (join_null_safe(df, differ, ["customer_id"], "left_semi") for df in (old, new))
    both = numbered(old, "old").join(numbered(new, "new"), "key", "full")
    equal = F.col("old").isNotNull() & F.col("new").isNotNull()
    for column in values:
        equal = equal & same(column)
    return both.where(~equal).select("key.customer_id").distinct()
