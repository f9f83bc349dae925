"""Learned segments and predictions: k-means segments, churn model, group recommendations."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.materialize import materialize
from tillscope.functions.time import days_between
from tillscope.operators import customers as C
from tillscope.operators.customers import owned_cards
from tillscope.sources.tables import Tables, analysis_instant, ntz

KMEANS_FEATURES = ["customer_average_check", "customer_frequency", "customer_churn_rate"]


def _standardised(report: DataFrame, cols: list[str]) -> DataFrame:
    logged = report.select("customer_id", *[F.log1p(F.col(c)).alias(c) for c in cols])
    stats = logged.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = [F.col("customer_id")]
    for c in cols:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        z = (F.col(c) - F.lit(m)) / F.lit(s) if s and s > 0 else F.lit(0.0)
        out.append(z.alias(c))
    return logged.select(*out)


def _assign(features: DataFrame, cols: list[str], centroids: list[list[float]]) -> DataFrame:
    dist = [
        sum(((F.col(c) - F.lit(float(center[j]))) ** 2 for j, c in enumerate(cols)), F.lit(0.0))
        for center in centroids
    ]
    best = F.struct(dist[0].alias("d"), F.lit(0).alias("k"))
    for k in range(1, len(dist)):
        candidate = F.struct(dist[k].alias("d"), F.lit(k).alias("k"))
        best = F.when(candidate["d"] < best["d"], candidate).otherwise(best)
    return features.withColumn("cluster", best["k"].cast("int"))


def customer_kmeans_segments(
    t: Tables, k: int = 5, seed: int = 7, at: dt.datetime | None = None
) -> DataFrame:
    """Cluster customers on log-scaled, standardised average check, frequency and churn rate.

    Spark's k-means|| gives the starting centroids; Lloyd rounds then run until
    no customer changes its cluster, however many that takes, so the result is a fixed
    point: every customer sits in a cluster with a nearest centroid.  Each
    round is one distributed aggregate; only the ``k`` centroids reach the driver.
    """
    report = C.customers(t, at).where(
        F.col("customer_average_check").isNotNull()
        & F.col("customer_frequency").isNotNull()
        & F.col("customer_churn_rate").isNotNull()
    )
    features = _standardised(report, KMEANS_FEATURES).persist(StorageLevel.MEMORY_AND_DISK)
    distinct_points = features.select(*KMEANS_FEATURES).distinct().limit(k).count()
    kk = max(1, min(k, distinct_points))
    vec = VectorAssembler(inputCols=KMEANS_FEATURES, outputCol="features").transform(features)
    model = KMeans(k=kk, seed=seed, featuresCol="features", maxIter=50).fit(vec)
    centroids = [list(map(float, c)) for c in model.clusterCenters()]
    before = [[0.0] * len(KMEANS_FEATURES)]
    while True:
        earlier = _assign(features, KMEANS_FEATURES, before).withColumnRenamed("cluster", "earlier")
        assigned = _assign(earlier, KMEANS_FEATURES, centroids)
        moved = F.count(F.when(F.col("cluster") != F.col("earlier"), 1)).alias("moved")
        means = assigned.groupBy("cluster").agg(moved, *[F.avg(c).alias(c) for c in KMEANS_FEATURES]).collect()
        new = [list(c) for c in centroids]
        present = set()
        for row in means:
            present.add(row["cluster"])
            new[row["cluster"]] = [float(row[c]) for c in KMEANS_FEATURES]
        missing = [i for i in range(kk) if i not in present]
        if missing:
            far = _farthest(assigned, KMEANS_FEATURES, centroids, len(missing))
            for i, point in zip(missing, far):
                new[i] = point
        if not missing and len(before) == kk and not any(row["moved"] for row in means):
            break
        before, centroids = centroids, new
    return _assign(features, KMEANS_FEATURES, centroids).select("customer_id", "cluster")


def _farthest(assigned: DataFrame, cols: list[str], centroids: list[list[float]], n: int) -> list[list[float]]:
    d = F.least(
        *[sum(((F.col(c) - F.lit(ctr[j])) ** 2 for j, c in enumerate(cols)), F.lit(0.0)) for ctr in centroids]
    ) if len(centroids) > 1 else sum(((F.col(c) - F.lit(centroids[0][j])) ** 2 for j, c in enumerate(cols)), F.lit(0.0))
    rows = assigned.select(*cols, d.alias("__d")).distinct().orderBy(F.col("__d").desc()).limit(n).collect()
    return [[float(r[c]) for c in cols] for r in rows]


def churn_features(t: Tables, cutoff: dt.datetime) -> DataFrame:
    """Per-customer behaviour before ``cutoff``: recency, tenure, frequency, spend, basket and discount use."""
    tx = t.transactions.where(F.col("transaction_datetime") < ntz(cutoff)).join(owned_cards(t), "customer_card_id")
    per_customer = tx.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.min("transaction_datetime").alias("__first"),
        F.max("transaction_datetime").alias("__last"),
        F.avg(F.col("transaction_summ").cast("double")).alias("mean_total"),
        F.count_distinct("transaction_store_id").alias("stores"),
        F.count(F.when(F.col("transaction_datetime") >= ntz(cutoff - dt.timedelta(days=90)), 1)).alias("receipts_90"),
        F.count(F.when(F.col("transaction_datetime") >= ntz(cutoff - dt.timedelta(days=180)), 1)).alias("receipts_180"),
    )
    lines = t.checks.join(tx.select("transaction_id", "customer_id"), "transaction_id")
    per_lines = lines.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg(F.when(F.col("sku_summ") > 0, F.col("sku_discount") / F.col("sku_summ"))).cast("double").alias("mean_discount"),
    )
    f = per_customer.join(per_lines, "customer_id", "left")
    recency = days_between(F.col("__last"), ntz(cutoff))
    tenure = days_between(F.col("__first"), ntz(cutoff))
    span = days_between(F.col("__first"), F.col("__last"))
    return f.select(
        "customer_id",
        F.log1p(recency).alias("log_recency"),
        F.log1p(tenure).alias("log_tenure"),
        F.log1p(F.col("receipts").cast("double")).alias("log_receipts"),
        F.log1p(span / F.col("receipts")).alias("log_interval"),
        F.log1p(recency / (F.coalesce(span / F.col("receipts"), F.lit(0.0)) + F.lit(1.0))).alias("log_relative_recency"),
        F.log1p(F.col("mean_total")).alias("log_mean_total"),
        F.col("stores").cast("double").alias("stores"),
        F.log1p(F.col("receipts_90").cast("double")).alias("log_receipts_90"),
        F.log1p(F.col("receipts_180").cast("double")).alias("log_receipts_180"),
        F.log1p(F.coalesce(F.col("lines"), F.lit(0)).cast("double") / F.col("receipts")).alias("log_basket"),
        F.coalesce("mean_discount", F.lit(0.0)).alias("mean_discount"),
    )


CHURN_FEATURES = [
    "log_recency", "log_tenure", "log_receipts", "log_interval", "log_relative_recency", "log_mean_total",
    "stores", "log_receipts_90", "log_receipts_180", "log_basket", "mean_discount",
]


def churn_classifier(t: Tables, horizon_days: int = 90, at: dt.datetime | None = None, seed: int = 11) -> DataFrame:
    """Score every customer active before ``analysis - horizon`` for stopping to buy.

    The label is 1 when the customer has no receipt in the horizon.  Features
    use only data before the cut-off.  Customers with ``customer_id % 5 == 0``
    are held out of training, so their scores measure the model.
    """
    at = at or analysis_instant(t)
    cutoff = at - dt.timedelta(days=horizon_days)
    feats = churn_features(t, cutoff).na.fill(0.0, subset=CHURN_FEATURES)
    later = (
        t.transactions.where(
            (F.col("transaction_datetime") > ntz(cutoff)) & (F.col("transaction_datetime") <= ntz(at))
        )
        .join(owned_cards(t), "customer_card_id")
        .select("customer_id")
        .distinct()
        .withColumn("__active", F.lit(1))
    )
    labelled = feats.join(later, "customer_id", "left").withColumn(
        "label", F.when(F.col("__active").isNull(), 1).otherwise(0).cast("int")
    ).drop("__active")
    assembler = VectorAssembler(inputCols=CHURN_FEATURES, outputCol="features")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=seed)
    train = labelled.where(F.col("customer_id") % 5 != 0)
    model = Pipeline(stages=[assembler, gbt]).fit(train)
    scored = model.transform(labelled)
    return scored.select(
        "customer_id", "label", vector_to_array("probability")[1].cast("double").alias("churn_probability")
    )


def group_recommendation(t: Tables, top_n: int = 3) -> DataFrame:
    """Recommend to each customer up to ``top_n`` product groups they have not bought.

    Item-based collaborative filtering.  Each customer weighs each bought group
    by ``log(1 + lines)``; groups are compared by the cosine of their customer
    weight vectors; a customer's score for an unbought group is the
    similarity-weighted sum of their weights.  Only pairs of groups that some
    customer bought are ever formed, so the work follows what customers buy, not
    the size of the catalogue.
    """
    lines = (
        t.checks.select("transaction_id", "sku_id")
        .join(t.transactions.select("transaction_id", "customer_card_id"), "transaction_id")
        .join(owned_cards(t), "customer_card_id")
        .join(t.skus.select("sku_id", "group_id"), "sku_id")
        .where(F.col("group_id").isNotNull())
    )
    weights = lines.groupBy("customer_id", "group_id").agg(F.log1p(F.count(F.lit(1)).cast("double")).alias("w"))
    bought = materialize(weights.groupBy("customer_id").agg(F.collect_list(F.struct("group_id", "w")).alias("groups")))
    pairs = bought.select("groups", F.inline("groups").alias("__h", "__w")).select("__h", "__w", F.inline("groups"))
    products = materialize(pairs.groupBy("__h", "group_id").agg(F.sum(F.col("__w") * F.col("w")).alias("__s")))
    norms = products.where(F.col("__h") == F.col("group_id")).select("group_id", F.sqrt("__s").alias("__norm"))
    sim = products.join(norms, "group_id").join(norms.toDF("__h", "__norm_h"), "__h").select(
        "__h", "group_id", (F.col("__s") / (F.col("__norm_h") * F.col("__norm"))).alias("__sim")
    )
    # A short row per customer becomes many scores, so customers are dealt to many tasks first
    # and stay there: only the similarities of groups with common customers are broadcast.
    parts = 4 * int(t.spark.conf.get("spark.sql.shuffle.partitions", "200"))
    weights = bought.repartition(parts, "customer_id").select("customer_id", F.inline("groups").alias("__h", "w"))
    own = F.col("__h") == F.col("group_id")
    scores = (
        weights.join(F.broadcast(sim), "__h")
        .groupBy("customer_id", "group_id")
        .agg(F.sum(F.when(~own, F.col("__sim") * F.col("w"))).alias("score"), F.bool_or(own).alias("__bought"))
        .where(~F.col("__bought") & (F.col("score") > 0))
        .drop("__bought")
    )
    w = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), F.col("group_id").asc())
    return scores.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= top_n)
