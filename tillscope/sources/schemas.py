"""Declared schemas of the loyalty data model.

Columns are listed in file order, because text loads bind fields by position.
Money and quantity columns share one decimal type; ids are 64-bit.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 13)
SUM_MONEY = T.DecimalType(38, 13)


def _fields(*cols: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in cols])


def schemas(money: T.DecimalType = MONEY) -> dict[str, T.StructType]:
    """Schema of every stored table, keyed by lower-case table name."""
    L, S, TS = T.LongType(), T.StringType(), T.TimestampNTZType()
    return {
        "segments": _fields(
            ("segments", L, False),
            ("average_check", S, False),
            ("frequency_of_purchases", S, False),
            ("churn_probability", S, False),
        ),
        "personal_information": _fields(
            ("customer_id", L, False),
            ("customer_name", S, True),
            ("customer_surname", S, True),
            ("customer_primary_email", S, True),
            ("customer_primary_phone", S, True),
        ),
        "sku_groups": _fields(("group_id", L, False), ("group_name", S, False)),
        "skus": _fields(("sku_id", L, False), ("sku_name", S, False), ("group_id", L, False)),
        "store_prices": _fields(
            ("transaction_store_id", L, False),
            ("sku_id", L, False),
            ("sku_purchase_price", money, False),
            ("sku_retail_price", money, False),
        ),
        "cards": _fields(("customer_card_id", L, False), ("customer_id", L, False)),
        "transactions": _fields(
            ("transaction_id", L, False),
            ("customer_card_id", L, False),
            ("transaction_summ", money, False),
            ("transaction_datetime", TS, True),
            ("transaction_store_id", L, False),
        ),
        "checks": _fields(
            ("transaction_id", L, False),
            ("sku_id", L, False),
            ("sku_amount", money, False),
            ("sku_summ", money, False),
            ("sku_summ_paid", money, False),
            ("sku_discount", money, False),
        ),
        "analysis_date": _fields(("analysis_formation", TS, False)),
    }


# Tables in the order a load writes them: every parent before its children.
LOAD_ORDER = [
    "sku_groups",
    "personal_information",
    "skus",
    "store_prices",
    "cards",
    "analysis_date",
    "transactions",
    "checks",
]

# Primary keys; checks and analysis_date have none.
KEYS = {
    "segments": ["segments"],
    "personal_information": ["customer_id"],
    "sku_groups": ["group_id"],
    "skus": ["sku_id"],
    "store_prices": ["transaction_store_id", "sku_id"],
    "cards": ["customer_card_id"],
    "transactions": ["transaction_id"],
}

# Columns that identify a row in violation reports (keys, or the closest thing).
ROW_KEYS = {
    **KEYS,
    "checks": ["transaction_id", "sku_id"],
    "analysis_date": [],
}

# Columns that may hold NULL; every other column is required.
OPTIONAL = {
    "personal_information": {
        "customer_name",
        "customer_surname",
        "customer_primary_email",
        "customer_primary_phone",
    },
    "transactions": {"transaction_datetime"},
}

# Labels of the three segment dimensions, from low index to high.  A segment id
# is 9 * a + 3 * f + c + 1 over the indexes in these lists.
AVERAGE_CHECK_LABELS = ["Low", "Medium", "High"]
FREQUENCY_LABELS = ["Rarely", "Occasionally", "Often"]
CHURN_LABELS = ["Low", "Medium", "High"]


def default_segments_rows() -> list[tuple[int, str, str, str]]:
    """The 27 segment combinations with their ids."""
    return [
        (9 * a + 3 * f + c + 1, la, lf, lc)
        for a, la in enumerate(AVERAGE_CHECK_LABELS)
        for f, lf in enumerate(FREQUENCY_LABELS)
        for c, lc in enumerate(CHURN_LABELS)
    ]
