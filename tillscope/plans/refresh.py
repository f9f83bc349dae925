"""Keep the stored customer report current as receipt files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.operators.customers import CUSTOMERS_COLUMNS, customers
from tillscope.plans.appending import ReceiptStore, validated_append
from tillscope.sources import storage
from tillscope.sources.tables import Tables


def refresh_customers_report(incoming: DataFrame, t: Tables, store: ReceiptStore, report_path: str) -> DataFrame:
    """Append accepted receipt files, recompute the report and merge it into the stored one by customer.

    Segment ranks are global, so any customer's row may change.  Rows equal
    to the stored ones are kept, changed rows replaced and new customers
    inserted; the merged report is written as a new committed version.  A
    rerun appends nothing and writes no new version.
    """
    spark = incoming.sparkSession
    validated_append(incoming, t, store)
    current = t.replace(transactions=store.transactions(t.transactions))
    fresh = customers(current).select(*CUSTOMERS_COLUMNS)
    stored = storage.read_latest(spark, report_path)
    if stored is None:
        return storage.write_version(fresh, report_path)
    stored = stored.select(*CUSTOMERS_COLUMNS)
    changed = fresh.exceptAll(stored)
    if changed.limit(1).count() == 0:
        return stored
    kept = stored.join(changed.select("customer_id"), "customer_id", "left_anti")
    merged = kept.unionByName(changed)
    return storage.write_version(merged, report_path)
