"""Physical plan properties that keep the reports fast on a cluster."""

import pytest

from tests.small_shop import small_shop
from tillscope.operators import customers as C, groups as G, history as H, offers as O

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def shop(spark):
    return small_shop(spark)


def test_reports_run_without_python(shop):
    g = G.GroupInputs(shop)
    for df in (C.customers(shop), G.groups_report(shop, inputs=g), O.reward_group(shop, 1, 50, 20, inputs=g)):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES)


def test_newest_rows_use_a_distributed_top_n(shop):
    plan = _plan(O.check_target_by_recent(shop, 100, 1.15))
    assert "TakeOrderedAndProject" in plan


def test_last_three_transactions_limit_before_the_shuffle(shop):
    plan = _plan(C.primary_store(shop))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_customer_windows_are_split_by_day(shop):
    plan = _plan(C.recent_transactions(shop))
    assert "__day" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    from tillscope.sources.tables import load_tables
    t = load_tables(spark, sf001)
    plan = _plan(C.average_check(t))
    assert "ReadSchema: struct<transaction_id:bigint,customer_card_id:bigint,transaction_summ:decimal(18,13)>" in plan


def test_lines_are_summed_where_they_meet_their_receipt(shop):
    assert "REPARTITION_BY_COL" not in _plan(H.purchase_history(shop))


def test_ranking_reads_only_the_metrics(shop):
    assert "Join" not in _plan(G.ranked_groups(shop, inputs=G.GroupInputs(shop, costs=False)))
