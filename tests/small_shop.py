"""A five-customer shop with every kind of placeholder row, built by hand for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillscope.sources.schemas import default_segments_rows, schemas
from tillscope.sources.tables import Tables

AT = dt.datetime(2022, 1, 31)


def d(x) -> Decimal:
    return Decimal(str(x))


def ts(month: int, day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2022, month, day, hour)


# Made-up customers for the test.
CUSTOMERS = [
    (1, "Anna", "Ivanova", "anna@example.com", "+79990000001"),
    (2, "Boris", "Petrov", None, None),
    (3, "Vera", None, None, None),
    (4, "Gleb", "Orlov", None, None),
    (5, "Dina", "Sokolova", None, None),
]
CARDS = [(11, 1), (12, 1), (21, 2), (22, 2), (31, 3), (51, 5)]
GROUPS = [(1, "Dairy"), (2, "Bakery")]
SKUS = [(1, "Milk", 1), (2, "Cheese", 1), (3, "Bread", 2)]
PRICES = [(1, 1, 6, 10), (1, 2, 15, 20), (1, 3, 3, 5), (2, 1, 7, 10), (2, 3, 4, 5)]
TRANSACTIONS = [
    (101, 11, 35, ts(1, 1), 1),
    (102, 12, 20, ts(1, 11), 1),
    (103, 11, 25, ts(1, 21, 12), 2),
    (201, 21, 10, ts(1, 2), 1),
    (202, 21, 10, ts(1, 4), 1),
    (203, 21, 5, ts(1, 8), 1),
    (501, 51, 50, ts(2, 3), 2),
]
# (transaction, sku, amount, gross, paid, discount)
LINES = [
    (101, 1, 1, 10, 8, 2),
    (101, 2, 1, 20, 20, 0),
    (101, 3, 1, 5, 5, 0),
    (102, 1, 2, 20, 15, 5),
    (103, 2, 1, 20, 20, 0),
    (103, 3, 1, 5, 4.5, 0.5),
    (201, 1, 1, 10, 10, 0),
    (202, 3, 2, 10, 7, 3),
    (203, 3, 1, 5, 5, 0),
    (501, 1, 5, 50, 43.5, 6.5),
]


def small_shop(spark, transactions=None, lines=None, at: dt.datetime = AT) -> Tables:
    s = schemas()
    return Tables(
        personal_information=spark.createDataFrame(CUSTOMERS, s["personal_information"]),
        cards=spark.createDataFrame(CARDS, s["cards"]),
        sku_groups=spark.createDataFrame(GROUPS, s["sku_groups"]),
        skus=spark.createDataFrame(SKUS, s["skus"]),
        store_prices=spark.createDataFrame([(a, b, d(c), d(e)) for a, b, c, e in PRICES], s["store_prices"]),
        transactions=spark.createDataFrame(
            [(a, b, d(c), t, e) for a, b, c, t, e in (transactions or TRANSACTIONS)], s["transactions"]
        ),
        checks=spark.createDataFrame(
            [(a, b, d(c), d(g), d(p), d(x)) for a, b, c, g, p, x in (lines or LINES)], s["checks"]
        ),
        analysis_date=spark.createDataFrame([(at,)], s["analysis_date"]),
        segments=spark.createDataFrame(default_segments_rows(), s["segments"]),
    )


def rows(df, *cols):
    """Rows of ``df`` as tuples of ``cols``, sorted with NULLs first."""
    out = [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
    return sorted(out, key=lambda r: tuple((x is not None, x) for x in r))


def approx(value, digits: int = 6):
    return None if value is None else round(float(value), digits)
