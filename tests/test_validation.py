import datetime as dt
from decimal import Decimal

import pytest

from tests.small_shop import small_shop
from tillscope.operators import validation as V
from tillscope.sources.schemas import schemas


def _people(spark, rows):
    return spark.createDataFrame(rows, schemas()["personal_information"])


def _rules(df):
    return {(r["rule"], r["row_key"]) for r in df.collect()}


def test_format_rules(spark):
    # Made-up names, emails and phones for the test.
    people = _people(spark, [
        (1, "Анна-Мария", "van Dyke", "a@b.io", "+79990000001"),
        (2, None, "Ёжиков", "a@bcde", None),
        (3, "R2D2", "-Ann", "a.example.com", "89990000001"),
        (4, "O'Neil", " Lee", "A@B.CO ", "+79990000001\n"),
    ])
    t = small_shop(spark).replace(personal_information=people)
    assert _rules(V.check_formats(t)) == {
        ("name_format", "3"), ("surname_format", "3"), ("email_format", "3"), ("phone_format", "3"),
        ("name_format", "4"), ("surname_format", "4"), ("email_format", "4"), ("phone_format", "4"),
    }


def test_keys_duplicates_and_nulls(spark):
    s = schemas()
    t = small_shop(spark)
    prices = t.store_prices.unionByName(
        spark.createDataFrame([(1, 1, Decimal("6"), Decimal("11"))], s["store_prices"])
    )
    checks = t.checks.unionByName(t.checks.limit(1))
    t = t.replace(store_prices=prices, checks=checks)
    got = _rules(V.check_keys(t))
    assert ("duplicate_key", "1,1") in got
    assert not any(rule == "duplicate_key" and key.startswith("101,") for rule, key in got)


def test_references_and_stores(spark):
    s = schemas()
    t = small_shop(spark)
    cards = t.cards.unionByName(spark.createDataFrame([(99, 42)], s["cards"]))
    tx = t.transactions.unionByName(
        spark.createDataFrame([(901, 11, Decimal("1"), dt.datetime(2022, 1, 5), 99)], s["transactions"])
    )
    t = t.replace(cards=cards, transactions=tx)
    refs = {(r["table_name"], r["rule"], r["row_key"]) for r in V.check_references(t).collect()}
    assert ("cards", "cards.customer_id", "99") in refs
    stores = {(r["table_name"], r["rule"], r["row_key"]) for r in V.check_stores(t).collect()}
    assert stores == {("transactions", "store_without_prices", "901")}


def test_report_is_union_without_repeats(spark):
    t = small_shop(spark)
    t = t.replace(checks=t.checks.unionByName(t.checks))
    report = V.validation_report(t)
    assert report.count() == report.distinct().count() == 0
