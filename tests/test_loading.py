import datetime as dt

from pyspark.sql import functions as F

from tests.small_shop import rows, small_shop
from tillscope.operators import validation as V
from tillscope.operators.campaigns import offer_redemption_rate
from tillscope.plans import loading
from tillscope.sources import storage
from tillscope.sources.schemas import LOAD_ORDER
from tillscope.sources.tables import load_tables


def _frames(t):
    return {n: t.get(n) for n in LOAD_ORDER}


def test_all_tables_are_published_together(spark, scratch):
    t = small_shop(spark)
    out = loading.load_together(_frames(t), scratch)
    assert out.where("loaded AND violations = 0").count() == 8
    assert storage.committed_versions(spark, scratch) == [1]
    stored = load_tables(spark, f"{scratch}/v=1")
    assert rows(stored.checks, "transaction_id", "sku_id") == rows(t.checks, "transaction_id", "sku_id")


def test_nothing_is_published_when_a_rule_is_broken(spark, scratch):
    t = small_shop(spark)
    out = loading.load_together(_frames(t) | {"skus": t.skus.where("sku_id > 1")}, scratch)
    assert out.where("loaded").count() == 0
    assert storage.committed_versions(spark, scratch) == []


def test_text_lines_keep_empty_text_and_tell_unreadable_lines(spark):
    # Made-up lines for the test, some of them deliberately wrong.
    lines = ['1\tAnna\t""\t\t+79990000001', "2\tBoris", "x\tVera\t\t\t", '3\t"a\tb"\t" c "\t\t']
    got = loading.parse_table_lines(spark.createDataFrame([(x,) for x in lines], "line string"), "personal_information")
    assert [r.readable for r in got.collect()] == [True, False, False, True]
    first, last = got.where("readable").collect()
    assert (first.customer_surname, first.customer_primary_email) == ("", None)
    assert (last.customer_name, last.customer_surname) == ("a\tb", " c ")
    dates = ["31.1.2022 7:05:09", "30.2.2022 7:05:09", "2022-01-31 07:05:09"]
    got = loading.parse_table_lines(spark.createDataFrame([(x,) for x in dates], "line string"), "analysis_date")
    assert [r[0] for r in got.collect()] == [dt.datetime(2022, 1, 31, 7, 5, 9), None, None]


def test_valid_rows_take_their_children_along(spark, scratch):
    t = small_shop(spark)
    wrong = F.when(F.col("customer_id") == 2, "+7").otherwise(F.col("customer_primary_phone"))
    dirty = t.replace(
        personal_information=t.personal_information.withColumn("customer_primary_phone", wrong),
        skus=t.skus.unionByName(t.skus.where("sku_id = 3")),
    )
    out = {r.table_name: (r.rows_read, r.rows_loaded, r.rows_quarantined) for r in loading.load_valid_rows(dirty, scratch).collect()}
    assert out["personal_information"] == (5, 4, 1) and out["skus"] == (4, 2, 2)
    assert out["cards"] == (6, 4, 2) and out["transactions"] == (7, 4, 3) and out["checks"] == (10, 5, 5)
    stored = load_tables(spark, f"{scratch}/v=1")
    assert V.validation_report(stored).count() == 0
    again = loading.load_valid_rows(stored, f"{scratch}/again")
    assert again.where("rows_quarantined > 0").count() == 0


def test_redemption_rate_counts_each_issued_offer_once(spark):
    at = dt.datetime(2022, 1, 1)
    offers = spark.createDataFrame(
        [(1, 1, "a", at, at), (1, 1, "a", at, at), (2, 1, "a", at, None), (3, 9, "a", at, None), (4, 1, "a", None, at)],
        "offer_id long, customer_id long, offer_type string, issued_datetime timestamp_ntz, redeemed_datetime timestamp_ntz",
    )
    segments = spark.createDataFrame([(1, 7), (2, 8)], "customer_id long, customer_segment long")
    got = rows(offer_redemption_rate(offers, segments), "customer_segment", "issued", "redeemed", "redemption_rate")
    assert got == [(None, 1, 0, 0.0), (7, 2, 1, 0.5)]
