import math
from decimal import Decimal

import numpy as np
import pytest

from tests.small_shop import small_shop
from tillscope.operators import models
from tillscope.sources.schemas import schemas
from tillscope.sources.tables import load_tables


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return load_tables(spark, sf001)


def _auc(labels, scores):
    pos = [s for l, s in zip(labels, scores) if l == 1]
    neg = [s for l, s in zip(labels, scores) if l == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_churn_model_ranks_held_out_customers(tables):
    rows = models.churn_classifier(tables).collect()
    held = [r for r in rows if r["customer_id"] % 5 == 0]
    assert all(0.0 <= r["churn_probability"] <= 1.0 for r in rows)
    assert _auc([r["label"] for r in held], [r["churn_probability"] for r in held]) >= 0.75


def test_kmeans_is_a_fixed_point(tables):
    from tillscope.operators import customers as C
    k = 5
    clusters = {r["customer_id"]: r["cluster"] for r in models.customer_kmeans_segments(tables, k).collect()}
    report = C.customers(tables).collect()
    feats = {}
    for r in report:
        vals = [r["customer_average_check"], r["customer_frequency"], r["customer_churn_rate"]]
        if None not in vals:
            feats[r["customer_id"]] = [math.log1p(v) for v in vals]
    ids = sorted(feats)
    x = np.array([feats[i] for i in ids])
    sd = x.std(axis=0)
    z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    labels = np.array([clusters[i] for i in ids])
    assert set(labels) == set(range(k))
    centers = np.array([z[labels == c].mean(axis=0) for c in range(k)])
    dist = ((z[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    own = dist[np.arange(len(ids)), labels]
    assert np.all(own <= dist.min(axis=1) + 1e-9)


def test_recommendations_are_unbought_groups(tables):
    recs = models.group_recommendation(tables, top_n=3)
    from tillscope.operators.history import purchase_lines
    bought = purchase_lines(tables).where("group_id is not null").select("customer_id", "group_id").distinct()
    assert recs.join(bought, ["customer_id", "group_id"]).count() == 0
    assert recs.groupBy("customer_id").count().where("count > 3").count() == 0
    assert recs.count() > 0


def test_recommendations_in_a_large_catalogue(spark):
    s, t = schemas(), small_shop(spark)
    n = 3000
    # Made-up purchases: customer 1 buys all groups but the last, customer 2 only group 0.
    lines = [(101, i) for i in range(n - 1)] + [(201, 0), (201, 0)]
    t = t.replace(
        skus=spark.createDataFrame([(i, f"sku {i}", i) for i in range(n)], s["skus"]),
        checks=spark.createDataFrame([(*line, *[Decimal(1)] * 4) for line in lines], s["checks"]),
    )
    got = {(r["customer_id"], r["group_id"], r["rank"]): r["score"] for r in models.group_recommendation(t).collect()}
    # Group 0 has the weights log 2 and log 3, every other group log 2 of customer 1.
    similarity = math.log(2) / math.hypot(math.log(2), math.log(3))
    assert got == {(2, g, g): pytest.approx(similarity * math.log(3)) for g in (1, 2, 3)}
