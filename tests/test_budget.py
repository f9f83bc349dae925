import itertools
import random
from decimal import Decimal

import pytest

from tests.small_shop import small_shop
from tillscope.functions.materialize import scratch_scope
from tillscope.operators.budget import campaign_within_budget, offer_candidates, offers_within_budget
from tillscope.sources.tables import load_tables

SCHEMA = "customer_id long, sku_id long, discount_cost decimal(38,15), profit decimal(38,15)"


def _best(offers, budget):
    """The highest profit of any choice of at most one offer per customer, by trying all."""
    own = [[(0, 0), *((c, p) for who, _, c, p in offers if who == customer)] for customer in sorted({o[0] for o in offers})]
    return max(sum(p for _, p in choice) for choice in itertools.product(*own) if sum(c for c, _ in choice) <= budget)


def test_profit_is_within_one_offer_of_the_best_choice(spark):
    rng = random.Random(4)
    for round_prices in (True, False):
        made = [
            (customer, sku, Decimal(rng.randint(1, 4 if round_prices else 400)) / 10, Decimal(rng.randint(1, 9 if round_prices else 900)) / 10)
            for customer in range(6)
            for sku in range(4)
        ]
        candidates = spark.createDataFrame(made, SCHEMA)
        for share in (0, 5, 20, 60, 100):
            budget = sum(cost for _, _, cost, _ in made) * share / 100
            chosen = [tuple(r) for r in offers_within_budget(candidates, budget).collect()]
            assert set(chosen) <= set(made) and len({c[0] for c in chosen}) == len(chosen)
            assert sum(c[2] for c in chosen) <= budget
            assert sum(c[3] for c in chosen) >= _best(made, budget) - max(o[3] for o in made)
            if share == 100:
                assert len(chosen) == 6 and sum(c[3] for c in chosen) == _best(made, budget)


def test_no_candidates_give_no_offers(spark):
    assert offers_within_budget(spark.createDataFrame([], SCHEMA), 10.0).count() == 0
    assert campaign_within_budget(small_shop(spark), max_churn=-1).count() == 0


def test_stored_shop_spends_its_budget(spark, sf001):
    t = load_tables(spark, sf001)
    candidates = {(r["customer_id"], r["sku_id"]): r for r in offer_candidates(t).collect()}
    budget = float(sum(r["discount_cost"] for r in candidates.values())) * 0.02
    offers = campaign_within_budget(t).collect()
    assert offers and all((o["customer_id"], o["sku_id"]) in candidates and o["offer_discount_depth"] == 5 for o in offers)
    dearest = float(max(r["discount_cost"] for r in candidates.values()))
    spent = sum(o["discount_cost"] for o in offers)
    assert budget - dearest <= spent <= budget + 1e-9
    assert offers[0]["profit"] == pytest.approx(float(candidates[offers[0]["customer_id"], offers[0]["sku_id"]]["profit"]))


def test_candidates_need_no_written_receipts_or_metrics(spark):
    with scratch_scope(spark) as written:
        offer_candidates(small_shop(spark)).collect()
        assert len(written) == 1  # the primary stores
