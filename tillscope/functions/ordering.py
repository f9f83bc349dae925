"""Exact ranks and per-key orderings that stay balanced when one key is hot.

A window partitioned by customer sends every row of a customer to one task,
and a global ``ORDER BY`` window sends every row to one task.  The helpers here
give the same exact answers while splitting the work:

* :func:`global_rank` ranks the *distinct* values, bucketed by approximate
  quantiles, and adds the row counts of earlier buckets.  Equal values share a
  bucket, so ties rank exactly.
* :func:`number_within`, :func:`previous_within` and :func:`running_count_within`
  split each key's rows by calendar day, run the window per (key, day), and
  carry counts or boundary rows between days with a per-(key, day) aggregate,
  which holds at most one row per active day of a key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def join_null_safe(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``cols`` where NULL matches NULL; the right side's copies are dropped."""
    renamed = right.select(
        *[F.col(c).alias(f"__r_{c}") for c in cols],
        *[F.col(c) for c in right.columns if c not in cols],
    )
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(renamed[f"__r_{c}"]) for c in cols])
    return left.join(renamed, cond, how).drop(*[f"__r_{c}" for c in cols])


def _bucket_count(df: DataFrame) -> int:
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(4, min(1024, 4 * parts))


def global_rank(
    df: DataFrame,
    value: str,
    *,
    descending: bool,
    out: str = "rank",
) -> DataFrame:
    """Add ``out`` = 1 + the number of rows whose ``value`` comes strictly earlier.

    NULL values come after every other value and share one rank.  This is SQL
    ``RANK() OVER (ORDER BY value)`` without the single-partition window.
    """
    v = F.col(value)
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("__n"))
    nb = _bucket_count(df)
    probes = [i / nb for i in range(1, nb)]
    quantiles = (
        counts.where(v.isNotNull())
        .select(v.cast("double").alias("__v"))
        .approxQuantile("__v", probes, 1.0 / (4 * nb))
    )
    splits = sorted({q for q in quantiles if q == q} | {0.0})
    splits = [float("-inf")] + splits + [float("inf")]
    null_bucket = -1.0 if descending else float(len(splits) + 1)
    bucketed = Bucketizer(splits=splits, inputCol="__v", outputCol="__b", handleInvalid="keep").transform(
        counts.withColumn("__v", F.coalesce(v.cast("double"), F.lit(0.0)))
    )
    bucketed = bucketed.withColumn("__b", F.when(v.isNull(), F.lit(null_bucket)).otherwise(F.col("__b")))
    order = v.desc_nulls_last() if descending else v.asc_nulls_last()
    bucket_order = F.col("__b").desc() if descending else F.col("__b").asc()
    within = Window.partitionBy("__b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    bucketed = bucketed.withColumn("__before", F.coalesce(F.sum("__n").over(within), F.lit(0)))
    totals = bucketed.groupBy("__b").agg(F.sum("__n").alias("__bn"))
    earlier = Window.orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__b", F.coalesce(F.sum("__bn").over(earlier), F.lit(0)).alias("__off"))
    ranks = bucketed.join(F.broadcast(offsets), "__b").select(
        v, (F.lit(1) + F.col("__off") + F.col("__before")).cast("long").alias(out)
    )
    return join_null_safe(df, ranks, [value], "left")


def _day(ts: Column) -> Column:
    return F.coalesce(F.to_date(ts), F.lit("9999-12-31").cast("date"))


def _split_by_day(df: DataFrame, keys: list[str], day: Column) -> tuple[DataFrame, list[str]]:
    """Add a day column and null-free key codes, and hash-partition once on (key codes, day).

    Each nullable key becomes (value or 0, is-NULL), so later equi-joins on the
    codes match NULL to NULL and keep the partitioning; the window, the
    per-day aggregate and the join back then need no further shuffle of the rows.
    """
    codes = []
    out = df.withColumn("__day", day)
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType
        out = out.withColumn(f"__k{i}", F.coalesce(F.col(k), F.lit(0).cast(dtype))).withColumn(
            f"__n{i}", F.col(k).isNull()
        )
        codes += [f"__k{i}", f"__n{i}"]
    return out.repartition(*codes, "__day"), codes


def number_within(df: DataFrame, keys: list[str], ts: str, tie: str, out: str = "rn") -> DataFrame:
    """Add ``out``: position of each row within its key, newest ``ts`` first.

    NULL timestamps come first; ties are broken by ``tie`` descending.  Equal
    to ``row_number() OVER (PARTITION BY keys ORDER BY ts DESC NULLS FIRST, tie DESC)``.
    """
    d, codes = _split_by_day(df, keys, _day(F.col(ts)))
    w = Window.partitionBy(*codes, "__day").orderBy(F.col(ts).desc_nulls_first(), F.col(tie).desc())
    local = d.withColumn("__local", F.row_number().over(w))
    per_day = d.groupBy(*codes, "__day").agg(F.count(F.lit(1)).alias("__cnt"))
    before = Window.partitionBy(*codes).orderBy(F.col("__day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(*codes, "__day", F.coalesce(F.sum("__cnt").over(before), F.lit(0)).alias("__off"))
    joined = local.join(offsets, [*codes, "__day"])
    return joined.withColumn(out, (F.col("__local") + F.col("__off")).cast("long")).drop(
        "__day", "__local", "__off", *codes
    )


def previous_within(
    df: DataFrame, keys: list[str], ts: str, tie: str, cols: list[str], prefix: str = "prev_"
) -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``: the value on the row just before, newest first.

    The order is ``ts`` descending with NULLs first, ties by ``tie`` descending,
    so the row "just before" is the next later one.  Equal to ``lag(c) OVER
    (PARTITION BY keys ORDER BY ts DESC NULLS FIRST, tie DESC)``.
    """
    d, codes = _split_by_day(df, keys, _day(F.col(ts)))
    w = Window.partitionBy(*codes, "__day").orderBy(F.col(ts).desc_nulls_first(), F.col(tie).desc())
    local = d.withColumn("__local", F.row_number().over(w))
    for c in cols:
        local = local.withColumn(f"__lag_{c}", F.lag(c).over(w))
    last = d.groupBy(*codes, "__day").agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(F.col(ts), F.col(tie))).alias("__last")
    )
    prev_day = Window.partitionBy(*codes).orderBy(F.col("__day").desc())
    carry = last.select(*codes, "__day", F.lag("__last").over(prev_day).alias("__carry"))
    joined = local.join(carry, [*codes, "__day"], "left")
    for c in cols:
        joined = joined.withColumn(
            prefix + c,
            F.when(F.col("__local") == 1, F.col(f"__carry.{c}")).otherwise(F.col(f"__lag_{c}")),
        )
    return joined.drop("__day", "__local", "__carry", *codes, *[f"__lag_{c}" for c in cols])


def running_count_within(df: DataFrame, keys: list[str], ts: str) -> DataFrame:
    """Distinct (keys, ts) over rows with a non-NULL ``ts``, with row counts.

    ``rows_at`` counts the key's rows at exactly ``ts`` and ``rows_upto`` its
    rows at or before ``ts``.
    """
    d, codes = _split_by_day(df.where(F.col(ts).isNotNull()), keys, F.to_date(ts))
    at = d.groupBy(*codes, "__day", ts).agg(
        *[F.first(k).alias(k) for k in keys], F.count(F.lit(1)).alias("rows_at")
    )
    w = Window.partitionBy(*codes, "__day").orderBy(ts).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = at.withColumn("__local", F.sum("rows_at").over(w))
    per_day = at.groupBy(*codes, "__day").agg(F.sum("rows_at").alias("__dn"))
    before = Window.partitionBy(*codes).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(*codes, "__day", F.coalesce(F.sum("__dn").over(before), F.lit(0)).alias("__off"))
    joined = local.join(offsets, [*codes, "__day"])
    return joined.select(
        *keys, ts, "rows_at", (F.col("__local") + F.col("__off")).cast("long").alias("rows_upto")
    )


def rows_in_spans(df: DataFrame, key: str, ts: str, spans: DataFrame, name: str, out: str) -> DataFrame:
    """(key, name, out): how many rows of ``df`` each span covers.

    ``spans`` holds (key, name, first, last), one row per key and name; a row counts
    if it has the span's key and its ``ts`` is from ``first`` to ``last``.  Span ends are
    sorted in among the rows of their month, so a key's rows spread over many tasks.
    """
    at = df.where(F.col(ts).isNotNull()).groupBy(key, F.col(ts).alias("__at")).agg(F.count(F.lit(1)).alias("__n"))
    none = F.lit(None).cast(spans.schema[name].dataType).alias(name)
    both = [F.struct(F.col(c).alias("__at"), F.lit(end).alias("__end")) for c, end in (("first", -1), ("last", 1))]
    ends = spans.select(key, name, F.inline(F.array(*both))).where(F.col("__at").isNotNull())
    month = F.trunc("__at", "month").alias("__month")
    marks = at.select(key, none, "__at", F.lit(0).alias("__end"), "__n", month).unionByName(
        ends.select(key, name, "__at", "__end", F.lit(0).cast("long").alias("__n"), month)
    )
    # A first end comes before the rows of its instant, a last end after them.
    upto = Window.partitionBy(key, "__month").orderBy("__at", "__end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = marks.withColumn("__local", F.sum("__n").over(upto)).where(F.col("__end") != 0)
    before = Window.partitionBy(key).orderBy("__month").rowsBetween(Window.unboundedPreceding, -1)
    months = df.where(F.col(ts).isNotNull()).groupBy(key, F.trunc(ts, "month").alias("__month")).agg(F.count(F.lit(1)).alias("__n"))
    months = months.select(key, "__month", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    count = F.sum(F.col("__end") * (F.col("__local") + F.col("__off")))
    return local.join(months, [key, "__month"]).groupBy(key, name).agg(count.alias(out))
