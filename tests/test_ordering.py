import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillscope.functions.ordering import global_rank, number_within, previous_within, running_count_within


def _events(spark, n=400, seed=3):
    rnd = random.Random(seed)
    base = dt.datetime(2022, 1, 1)
    rows = []
    for i in range(n):
        key = 1 if rnd.random() < 0.4 else rnd.randint(2, 12)
        group = rnd.choice([None, 1, 2, 3])
        ts = None if rnd.random() < 0.05 else base + dt.timedelta(hours=rnd.randint(0, 24 * 20))
        rows.append((key, group, i, ts, float(rnd.randint(0, 30)) if rnd.random() > 0.1 else None))
    return spark.createDataFrame(rows, "k long, g long, id long, ts timestamp_ntz, v double")


@pytest.mark.parametrize("parts", ["1", "7"])
def test_global_rank_equals_sql_rank(spark, parts):
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        df = _events(spark)
        for descending in (True, False):
            got = global_rank(df, "v", descending=descending, out="r").select("id", "r")
            order = F.col("v").desc_nulls_last() if descending else F.col("v").asc_nulls_last()
            want = df.select("id", F.rank().over(Window.orderBy(order)).alias("r"))
            assert sorted(got.collect()) == sorted(want.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_number_within_equals_row_number(spark):
    df = _events(spark)
    w = Window.partitionBy("k").orderBy(F.col("ts").desc_nulls_first(), F.col("id").desc())
    want = df.select("id", F.row_number().over(w).alias("rn"))
    got = number_within(df, ["k"], "ts", "id").select("id", "rn")
    assert sorted(got.collect()) == sorted(want.collect())


def test_previous_within_equals_lag_with_null_keys(spark):
    df = _events(spark)
    w = Window.partitionBy("k", "g").orderBy(F.col("ts").desc_nulls_first(), F.col("id").desc())
    want = df.select("id", F.lag("ts").over(w).alias("p"), F.lag("v").over(w).alias("pv"))
    got = previous_within(df, ["k", "g"], "ts", "id", ["ts", "v"], prefix="p_").select(
        "id", F.col("p_ts").alias("p"), F.col("p_v").alias("pv"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_running_count_equals_range_count(spark):
    df = _events(spark)
    got = {(r["k"], r["ts"]): (r["rows_at"], r["rows_upto"]) for r in running_count_within(df, ["k"], "ts").collect()}
    rows = [r for r in df.collect() if r["ts"] is not None]
    for (k, ts), (at, upto) in got.items():
        assert at == sum(1 for r in rows if r["k"] == k and r["ts"] == ts)
        assert upto == sum(1 for r in rows if r["k"] == k and r["ts"] <= ts)
    assert len(got) == len({(r["k"], r["ts"]) for r in rows})
