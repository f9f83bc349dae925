import pytest

from tests.small_shop import approx, rows, small_shop
from tillscope.operators import groups as G, offers as O


@pytest.fixture(scope="module")
def shop(spark):
    return small_shop(spark)


@pytest.fixture(scope="module")
def inputs(shop):
    return G.GroupInputs(shop)


def _rounded(df, *cols):
    return [tuple(approx(x) if isinstance(x, float) else x for x in r) for r in rows(df, *cols)]


def test_reward_group_flips_test_for_negative_margin(shop, inputs):
    got = rows(O.reward_group(shop, 10, 50, 18, inputs=inputs), "customer_id", "group_id", "offer_discount_depth")
    assert got == [(1, 1, 20.0), (2, 2, 30.0)]


def test_target_by_period_ignores_period(shop, inputs):
    a = _rounded(O.check_target_by_period(shop, "2022-01-01 2022-01-02", 1.15, inputs), "customer_id", "required_check_measure")
    b = _rounded(O.check_target_by_period(shop, "2000-01-01 2030-01-01", 1.15, inputs), "customer_id", "required_check_measure")
    assert a == b == [(1, 18.4), (2, 9.583333), (3, None), (4, None), (5, 57.5)]


def test_target_by_recent_lets_placeholders_use_slots(shop, inputs):
    got = _rounded(O.check_target_by_recent(shop, 6, 1.15, inputs=inputs), "customer_id", "required_check_measure")
    assert got == [(1, 14.375), (2, None), (3, None), (4, None), (5, 57.5)]


def test_offers_by_method(shop, inputs):
    by_period = _rounded(O.check_offer_by_period(shop, 1, "2022-01-01 2022-01-31", 1.15, 10, 50, 18, inputs),
                         "customer_id", "required_check_measure", "group_name", "offer_discount_depth")
    assert by_period == [(1, 18.4, "Dairy", 20.0), (2, 9.583333, "Bakery", 30.0)]
    by_recent = _rounded(O.check_offer_by_recent(shop, 2, 6, 1.15, 10, 50, 18, inputs),
                         "customer_id", "required_check_measure", "group_name", "offer_discount_depth")
    assert by_recent == [(1, 14.375, "Dairy", 20.0), (2, None, "Bakery", 30.0)]


def test_wrong_method_is_rejected(shop, inputs):
    with pytest.raises(ValueError):
        O.check_offer_by_period(shop, 2, "2022-01-01 2022-01-31", 1.15, 10, 50, 18, inputs)
    with pytest.raises(ValueError):
        O.check_offer_by_recent(shop, 1, 6, 1.15, 10, 50, 18, inputs)
    with pytest.raises(ValueError):
        O.check_offer(shop, 3, 6, 1.15, 10, 50, 18, inputs)


def test_cross_sell_primary_store_leaves_out_unpriced(shop, inputs):
    got = rows(O.cross_sell_primary_store(shop, 5, 10, 0.95, 100, 50, inputs=inputs), "customer_id", "sku_name", "offer_discount_depth")
    assert got == [(1, "Bread", 5.0), (2, "Bread", 5.0)]


def test_cross_sell_any_store_one_row_per_price_point(shop, inputs):
    got = rows(O.cross_sell_any_store(shop, 5, 3, 0.5, 100, 30, inputs=inputs), "customer_id", "sku_name", "offer_discount_depth")
    assert got == [(1, "Bread", 6.0), (1, "Bread", 6.0), (1, "Cheese", 6.0), (1, "Milk", 6.0), (5, "Milk", 6.0)]


def test_cross_sell_any_store_integer_ratio(shop, inputs):
    got = rows(O.cross_sell_any_store(shop, 5, 3, 0.5, 0.5, 30, inputs=inputs), "customer_id", "sku_name", "offer_discount_depth")
    assert got == [(1, "Cheese", 6.0), (1, "Milk", 6.0), (5, "Milk", 6.0)]
