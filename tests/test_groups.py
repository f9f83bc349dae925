import datetime as dt

import pytest

from tests.small_shop import approx, rows, small_shop
from tillscope.functions.materialize import scratch_scope
from tillscope.operators import groups as G, history as H


@pytest.fixture(scope="module")
def shop(spark):
    return small_shop(spark)


@pytest.fixture(scope="module")
def inputs(shop):
    return G.GroupInputs(shop)


def _rounded(df, *cols):
    return [tuple(approx(x) if isinstance(x, float) else x for x in r) for r in rows(df, *cols)]


def test_row_counts(shop, inputs):
    assert H.purchase_lines(shop).count() == 13
    assert H.purchase_history(shop).count() == 12
    assert H.periods(shop).count() == 8
    assert G.group_metrics(shop, inputs).count() == 5
    assert G.groups_report(shop, inputs=inputs).count() == 7


def test_unpriced_line_keeps_group_but_not_sku(shop):
    lines = H.purchase_lines(shop).where("transaction_id = 103 and group_id = 1").collect()
    assert len(lines) == 1 and lines[0]["sku_id"] is None and lines[0]["sku_purchase_price"] is None


def test_group_metrics_values(shop, inputs):
    got = _rounded(G.group_metrics(shop, inputs), *G.METRIC_COLUMNS)
    assert got == [
        (1, 1, 0.8, 1.767442, 0.906977, 0.5, 0.2, 0.775),
        (1, 2, 0.4, 0.883721, 0.906977, 0.5, 0.1, 0.9),
        (2, 1, 1.0, 29.0, 1.0, 0.0, None, None),
        (2, 2, 1.0, 9.2, 0.6, 0.5, 0.3, 0.7),
        (5, 1, 1.0, -3.0, 1.0, 1.0, 0.13, 0.87),
    ]


def test_groups_report_default_margin_and_empty_customers(shop, inputs):
    got = _rounded(G.groups_report(shop, inputs=inputs), "customer_id", "group_id", "group_margin", "group_average_discount")
    assert got == [
        (1, 1, 10.0, 0.766667), (1, 2, 2.5, 0.9), (2, 1, 4.0, None), (2, 2, 3.0, 0.7),
        (3, None, 0.0, None), (4, None, 0.0, None), (5, 1, 0.0, 0.87),
    ]


def test_groups_report_mode_two_takes_n_minus_one_rows(shop, inputs):
    got = _rounded(G.groups_report(shop, mode=2, n=4, inputs=inputs).where("group_id is not null"),
                   "customer_id", "group_id", "group_margin")
    assert got == [(1, 1, 0.0), (1, 2, 0.5), (2, 1, 0.0), (2, 2, 0.0), (5, 1, 8.5)]


def test_unknown_mode_gives_zero_margin(shop, inputs):
    margins = {r[0] for r in G.groups_report(shop, mode=7, inputs=inputs).select("group_margin").collect()}
    assert margins == {0.0}


def test_ranked_groups_margin_and_rank(shop, inputs):
    got = _rounded(G.ranked_groups(shop, inputs), "customer_id", "group_id", "average_margin", "rank")
    assert got == [(1, 1, -2.333333, 1), (1, 2, -0.25, 2), (2, 1, 0.0, 1), (2, 2, -1.5, 2), (5, 1, -6.5, 1)]


def test_period_activity_counts_rows_inside_window(shop, inputs):
    got = dict(((r[0], r[1]), r[2]) for r in rows(G.group_period_activity(shop, inputs), "customer_id", "group_id", "total_transactions"))
    assert got[(1, 1)] == 5.0 and got[(1, 2)] == 5.0 and got[(2, 1)] == 1.0 and got[(2, 2)] == 2.0
    assert got[(3, None)] == 0.0


def test_minimum_discount_skips_zero_but_keeps_negative(spark):
    lines = [(101, 1, 1, 10, 11, -1), (101, 2, 1, 20, 20, 0), (102, 1, 1, 0, 0, 0)]
    tx = [(101, 11, 30, dt.datetime(2022, 1, 1), 1), (102, 11, 0, dt.datetime(2022, 1, 2), 1)]
    t = small_shop(spark, transactions=tx, lines=lines)
    got = {(r[0], r[1]): r[2] for r in H.minimum_discount(t).collect()}
    assert got[(1, 1)] == pytest.approx(-0.1)
    assert got[(1, 1)] is not None


def test_metrics_sum_lines_where_they_meet_their_receipt(shop, monkeypatch):
    """Metrics look up no prices, and give what the priced values of receipts give."""
    priced = H.receipt_groups(shop)
    plain = priced.drop("group_cost")
    key = lambda r: tuple((x is not None, x) for x in r)
    monkeypatch.setattr(H, "store_price", lambda t: pytest.fail("prices looked up"))
    got = H.receipt_groups(shop, costs=False).select(*plain.columns)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, plain.collect()), key=key)
    assert G.group_metrics(shop).count() == 5


def test_newest_rows_get_their_costs_where_inputs_hold_none(shop, inputs):
    few = G.groups_report(shop, mode=2, n=5, inputs=G.GroupInputs(shop, costs=False))
    assert _rounded(few, *G.REPORT_COLUMNS) == _rounded(G.groups_report(shop, mode=2, n=5, inputs=inputs), *G.REPORT_COLUMNS)


def test_small_price_lists_are_sent_to_the_lines(shop, monkeypatch):
    """Then lines are not dealt out by store and SKU; a long price list gives the same costs."""
    key = lambda r: tuple((x is not None, x) for x in r)
    sent = H.receipt_groups(shop)
    assert "BroadcastHashJoin [transaction_store_id" in sent._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(H, "SMALL_PRICE_LIST", 0)
    dealt = H.receipt_groups(shop)
    assert sorted(map(tuple, sent.collect()), key=key) == sorted(map(tuple, dealt.collect()), key=key)


def test_single_reports_write_receipts_but_no_metrics(spark, shop):
    with scratch_scope(spark) as written:
        assert G.groups_report(shop, mode=2, n=5, scope="customer").count() == 7
        assert len(written) == 1
