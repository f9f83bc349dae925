import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.small_shop import small_shop
from tillscope.sources import text
from tillscope.sources.schemas import schemas


def test_export_then_import_keeps_every_value(spark, scratch):
    # Made-up people whose text needs quoting: delimiters, quotes, line breaks, spaces.
    people = spark.createDataFrame([
        (1, "Anna\tMaria", ' "Q" ', "a@b.io", "+79990000001\n"),
        (2, None, "Ёлкина", None, None),
        (3, "  padded  ", "line\nbreak", "x,y@z.io", ""),
    ], schemas()["personal_information"])
    back = text.export_table(people, "personal_information", f"{scratch}/pi", "\t")
    assert sorted(back.collect()) == sorted(people.collect())
    back_csv = text.export_table(people, "personal_information", f"{scratch}/pi_csv", ",")
    assert sorted(back_csv.collect()) == sorted(people.collect())


def test_export_dataset_counts(spark, scratch):
    t = small_shop(spark)
    counts = {r[0]: r[1] for r in text.export_dataset({n: t.get(n) for n in [
        "sku_groups", "personal_information", "skus", "store_prices", "cards", "analysis_date", "transactions", "checks"
    ]}, scratch).collect()}
    assert counts["transactions"] == 7 and counts["checks"] == 10 and counts["analysis_date"] == 1


def test_tsv_reads_day_first_dates(spark, scratch):
    path = f"{scratch}/tx.tsv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("transaction_id\tcustomer_card_id\ttransaction_summ\ttransaction_datetime\ttransaction_store_id\n")
        f.write("1\t11\t10.50\t02.03.2021 4:05:06\t1\n")
        f.write("2\t11\t3\t\t1\n")
    rows = sorted(text.import_tsv(spark, "transactions", path).collect())
    assert rows[0]["transaction_datetime"] == dt.datetime(2021, 3, 2, 4, 5, 6)
    assert rows[0]["transaction_summ"] == Decimal("10.5")
    assert rows[1]["transaction_datetime"] is None


def test_many_tasks_read_one_file_of_receipts(spark, scratch):
    path = f"{scratch}/tx.tsv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("transaction_id\tcustomer_card_id\ttransaction_summ\ttransaction_datetime\ttransaction_store_id\n")
        f.writelines(f"{i}\t11\t1.5\t2.3.2021 4:05:06\t1\n" for i in range(5000))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    try:
        rows = text.import_tsv(spark, "transactions", path)
        assert rows.select(F.spark_partition_id()).distinct().count() > 3
        assert sorted(r[0] for r in rows.select("transaction_id").collect()) == list(range(5000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_bad_field_fails_the_file(spark, scratch):
    path = f"{scratch}/bad.tsv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("transaction_id\tcustomer_card_id\ttransaction_summ\ttransaction_datetime\ttransaction_store_id\n")
        f.write("1\t11\t100000\t02.03.2021 4:05:06\t1\n")
    with pytest.raises(Exception):
        text.append_rows(text.import_tsv(spark, "transactions", path), f"{scratch}/target")
    import os
    assert not os.path.exists(f"{scratch}/target") or not any(
        n.endswith(".parquet") for n in os.listdir(f"{scratch}/target")
    )
