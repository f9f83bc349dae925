import itertools
import random
from decimal import Decimal

from tests.small_shop import small_shop
from tillscope.operators import baskets
from tillscope.sources.schemas import schemas


def _shop(spark, seed=5):
    rnd = random.Random(seed)
    skus = [(s, f"sku {s}", rnd.randint(1, 6)) for s in range(1, 30)]
    lines = []
    for tx in range(1, 300):
        for _ in range(rnd.randint(1, 6)):
            lines.append((tx, rnd.randint(1, 31), Decimal(1), Decimal(2), Decimal(2), Decimal(0)))
    s = schemas()
    t = small_shop(spark)
    tx_rows = [(tx, 11, Decimal(1), None, 1) for tx in range(1, 300)]
    return t.replace(
        skus=spark.createDataFrame(skus, s["skus"]),
        checks=spark.createDataFrame(lines, s["checks"]),
        transactions=spark.createDataFrame(tx_rows, s["transactions"]),
    ), skus, lines


def _receipt_sets(skus, lines):
    group = {s: g for s, _, g in skus}
    sets = {}
    for tx, sku, *_ in lines:
        if sku in group:
            sets.setdefault(tx, set()).add(group[sku])
    return list(sets.values())


def test_pair_lift_matches_brute_force(spark):
    t, skus, lines = _shop(spark)
    sets = _receipt_sets(skus, lines)
    total = len(sets)
    got = {(r[0], r[1]): r for r in baskets.group_pair_lift(t).collect()}
    want = {}
    for a, b in itertools.combinations(range(1, 7), 2):
        together = sum(1 for s in sets if a in s and b in s)
        if together:
            want[(a, b)] = together
    assert set(got) == set(want)
    for (a, b), together in want.items():
        na = sum(1 for s in sets if a in s)
        nb = sum(1 for s in sets if b in s)
        r = got[(a, b)]
        assert r["together"] == together
        assert abs(r["lift"] - together * total / (na * nb)) < 1e-12
        assert abs(r["confidence_1_to_2"] - together / na) < 1e-12


def test_frequent_sets_match_brute_force(spark):
    t, skus, lines = _shop(spark)
    sets = _receipt_sets(skus, lines)
    total = len(sets)
    min_support = 0.05
    want = {}
    for size in range(1, 7):
        for combo in itertools.combinations(range(1, 7), size):
            n = sum(1 for s in sets if set(combo) <= s)
            if n >= min_support * total:
                want[combo] = n
    got = {tuple(r["group_ids"]): r["receipts"] for r in baskets.frequent_group_sets(t, min_support).collect()}
    assert got == want


def test_pair_lift_of_a_large_catalogue(spark):
    s, t = schemas(), small_shop(spark)
    n = 3000
    t = t.replace(
        skus=spark.createDataFrame([(i, f"sku {i}", i) for i in range(n)], s["skus"]),
        checks=spark.createDataFrame([(i // 2, i, *[Decimal(1)] * 4) for i in range(n)], s["checks"]),
        transactions=spark.createDataFrame([(i, 11, Decimal(1), None, 1) for i in range(n // 2)], s["transactions"]),
    )
    got = baskets.group_pair_lift(t)
    assert sorted(tuple(r)[:3] for r in got.collect()) == [(i, i + 1, 1) for i in range(0, n, 2)]
