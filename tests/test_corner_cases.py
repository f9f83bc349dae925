"""Corner cases of loading, parsing, publishing and time spans."""

import shutil

import pytest
from pyspark.sql import functions as F

from tillscope.functions.time import days_between
from tillscope.operators.validation import EMAIL_PATTERN
from tillscope.plans import jobs
from tillscope.sources.tables import read_table, shared_folder

GOOD = ("1", "2", "10.50", "3.1.2023 7:36:59", "4")


def test_days_do_not_depend_on_the_time_zone(spark):
    rows = spark.sql("select timestamp_ntz'2021-03-14 02:30:00' a, timestamp_ntz'2021-03-14 04:30:00.25' b")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        there, back = rows.select(days_between("a", "b"), days_between("b", "a")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert there == -back == 7200.25 / 86400


def test_dot_of_the_email_pattern_matches_a_line_break(spark):
    assert spark.range(1).select(F.lit("a@b\ncom").rlike(EMAIL_PATTERN)).first()[0]


def test_wrong_or_missing_column_fails_the_load(spark, scratch):
    spark.createDataFrame([(1, "x")], "customer_card_id long, customer_id string").write.parquet(f"{scratch}/cards.parquet")
    with pytest.raises(TypeError, match="customer_id"):
        read_table(spark, scratch, "cards")
    spark.createDataFrame([(1,)], "sku_id int").write.parquet(f"{scratch}/skus.parquet")
    with pytest.raises(TypeError, match="no such column"):
        read_table(spark, scratch, "skus")


def test_results_are_kept_by_full_path_and_stay_readable(spark, sf001, scratch):
    other = shutil.copytree(sf001, f"{scratch}/sf0.01", ignore=lambda _, names: [n for n in names if n.startswith(("lineitem", "documents"))])
    first = jobs.customers_report(spark, sf001)
    jobs.customers_report(spark, sf001)
    assert first.count() > 0
    assert jobs._tag(sf001) != jobs._tag(other)


def test_explicit_checkpoint_folder_wins(spark, scratch):
    before = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(scratch)
    try:
        assert scratch in shared_folder(spark)
    finally:
        spark.sparkContext.setCheckpointDir(before)


