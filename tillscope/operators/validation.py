"""Integrity rules of the data model, as set-based checks.

Each check returns violations as ``(table_name, rule, row_key)`` rows, where
``row_key`` is the row's key as decimal text (composite keys joined by a
comma).  Checks run over whole tables with anti-joins and aggregates, so they
scale like any other report; nothing is collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.sources.schemas import KEYS, OPTIONAL, ROW_KEYS
from tillscope.sources.tables import Tables

# Whole-value patterns (Java regex; \z is the true end of the text, so a
# trailing line break fails).  The email pattern's dot before the top-level
# domain is deliberately unescaped: it matches any character.
NAME_PATTERN = r"^[A-Za-zА-Яа-яЁё][- A-Za-zА-Яа-яЁё]*\z"
EMAIL_PATTERN = r"(?s)^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+.[A-Za-z]{2,}\z"
PHONE_PATTERN = r"^\+7[0-9]{10}\z"

FORMAT_RULES = [
    ("customer_name", "name_format", NAME_PATTERN),
    ("customer_surname", "surname_format", NAME_PATTERN),
    ("customer_primary_email", "email_format", EMAIL_PATTERN),
    ("customer_primary_phone", "phone_format", PHONE_PATTERN),
]

# (child table, child column, parent table, parent column)
REFERENCES = [
    ("skus", "group_id", "sku_groups", "group_id"),
    ("store_prices", "sku_id", "skus", "sku_id"),
    ("cards", "customer_id", "personal_information", "customer_id"),
    ("transactions", "customer_card_id", "cards", "customer_card_id"),
    ("checks", "transaction_id", "transactions", "transaction_id"),
    ("checks", "sku_id", "skus", "sku_id"),
]

VIOLATION_COLUMNS = ["table_name", "rule", "row_key"]


def row_key(cols: list[str]) -> Column:
    """Key columns as decimal text joined by commas; the empty string for no columns."""
    if not cols:
        return F.lit("")
    return F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def _violations(df: DataFrame, table: str, rule: str | Column, key_cols: list[str]) -> DataFrame:
    rule_col = rule if isinstance(rule, Column) else F.lit(rule)
    return df.select(F.lit(table).alias("table_name"), rule_col.alias("rule"), row_key(key_cols).alias("row_key"))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_formats(t: Tables) -> DataFrame:
    """Customers whose name, surname, email or phone breaks its pattern; NULL passes."""
    p = t.personal_information
    frames = [
        _violations(p.where(F.col(c).isNotNull() & ~F.col(c).rlike(pattern)), "personal_information", rule, ["customer_id"])
        for c, rule, pattern in FORMAT_RULES
    ]
    return _union(frames).distinct()


def check_keys(t: Tables, tables: list[str] | None = None) -> DataFrame:
    """Repeated primary keys (``duplicate_key``) and NULLs in required columns (``null_value``)."""
    names = tables or ["personal_information", "cards", "sku_groups", "skus", "store_prices",
                       "transactions", "checks", "analysis_date", "segments"]
    frames = []
    for name in names:
        df = t.get(name)
        keys = KEYS.get(name)
        if keys:
            complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
            repeated = df.where(complete).groupBy(*keys).count().where(F.col("count") > 1)
            frames.append(_violations(repeated, name, "duplicate_key", keys))
        required = [c for c in df.columns if c not in OPTIONAL.get(name, set())]
        if required:
            missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
            frames.append(_violations(df.where(missing), name, "null_value", ROW_KEYS[name]))
    return _union(frames).distinct()


def check_references(t: Tables) -> DataFrame:
    """Child rows whose foreign key names a missing parent, for the six relations."""
    frames = []
    for child, col, parent, parent_col in REFERENCES:
        parents = t.get(parent).select(F.col(parent_col).alias(col)).where(F.col(col).isNotNull())
        orphans = t.get(child).where(F.col(col).isNotNull()).join(parents, col, "left_anti")
        frames.append(_violations(orphans, child, f"{child}.{col}", ROW_KEYS[child]))
    return _union(frames).distinct()


def check_stores(t: Tables) -> DataFrame:
    """Transactions at a store without any price row (the SKUs of the receipt are not checked)."""
    stores = t.store_prices.select("transaction_store_id").distinct()
    orphans = t.transactions.where(F.col("transaction_store_id").isNotNull()).join(
        stores, "transaction_store_id", "left_anti"
    )
    return _violations(orphans, "transactions", "store_without_prices", ["transaction_id"]).distinct()


def validation_report(t: Tables, tables: list[str] | None = None) -> DataFrame:
    """Every violation of every rule, distinct."""
    frames = [check_keys(t, tables), check_references(t), check_stores(t)]
    if tables is None or "personal_information" in tables:
        frames.insert(0, check_formats(t))
    return _union(frames).distinct()
