import datetime as dt
import itertools
import random

import pytest

from tests.small_shop import small_shop
from tillscope.operators.adoption import adoption_sequences, group_starts

DAY = dt.datetime(2022, 1, 1)


def test_all_frequent_orders_are_found(spark):
    rng = random.Random(6)
    starts = {c: {g: rng.randint(0, 3) + g // 2 for g in rng.sample(range(6), rng.randint(1, 6))} for c in range(50)}
    rows = [(c, g, DAY + dt.timedelta(days=day)) for c, own in starts.items() for g, day in own.items()]

    def followers(order):
        return sum(all(g in own for g in order) and all(own[a] < own[b] for a, b in itertools.pairwise(order)) for own in starts.values())

    orders = [order for k in range(2, 7) for order in itertools.permutations(range(6), k)]
    expected = {order: n for order in orders if (n := followers(order)) >= 5}
    found = adoption_sequences(spark.createDataFrame(rows, "customer_id long, group_id long, start timestamp"), 0.1).collect()
    assert {tuple(r["group_ids"]): r["customers"] for r in found} == expected and len(found) == len(expected)
    assert max(map(len, expected)) >= 3
    for r in found:
        assert r["support"] == r["customers"] / 50
        assert r["confidence"] == pytest.approx(r["customers"] / followers(r["group_ids"][:-1]))


def test_groups_of_one_receipt_have_no_order(spark):
    starts = group_starts(small_shop(spark))
    assert {(r["customer_id"], r["group_id"], r["start"].day) for r in starts.collect()} == {(1, 1, 1), (1, 2, 1), (2, 1, 2), (2, 2, 4), (5, 1, 3)}
    assert [tuple(r) for r in adoption_sequences(starts).collect()] == [([1, 2], 1, 1 / 3, 1 / 3)]


def test_no_starts_give_no_sequences(spark):
    assert adoption_sequences(group_starts(small_shop(spark)).limit(0)).count() == 0
