import pytest

from tests.small_shop import approx, rows, small_shop, ts
from tillscope.operators import customers as C


@pytest.fixture(scope="module")
def shop(spark):
    return small_shop(spark)


def test_customer_report_values(shop):
    got = rows(C.customers(shop), *C.CUSTOMERS_COLUMNS)
    got = [tuple(approx(x) if isinstance(x, float) else x for x in r) for r in got]
    assert got == [
        (1, 26.666667, "Low", 6.833333, "Rarely", 9.5, 1.390244, "Low", 1, 2),
        (2, 8.333333, "Low", 2.0, "Rarely", 23.0, 11.5, "High", 3, 1),
        (3, None, None, None, None, None, None, None, None, None),
        (4, None, None, None, None, None, None, None, None, None),
        (5, 50.0, "Medium", 0.0, "Occasionally", 3.0, 3.0, "Medium", 14, 2),
    ]


def test_customer_cards_sorted_and_only_owners(shop):
    assert rows(C.customer_cards(shop), "customer_id", "customer_cards") == [
        (1, [11, 12]), (2, [21, 22]), (3, [31]), (5, [51])
    ]


def test_average_check_rank_shares_ties(spark):
    # Customers 1 and 2 get the same mean, so they share rank 2 and rank 3 is skipped.
    tx = [(101, 11, 30, ts(1, 1), 1), (201, 21, 30, ts(1, 2), 1), (501, 51, 50, ts(1, 3), 2), (301, 31, 10, ts(1, 4), 1)]
    t = small_shop(spark, transactions=tx, lines=[])
    got = rows(C.average_check_rank(t), "customer_id", "avg_check_rank")
    assert got == [(1, 2), (2, 2), (3, 4), (5, 1)]


def test_frequency_rank_puts_nulls_last_together(shop):
    got = rows(C.visit_frequency_rank(shop), "customer_id", "frequency_rank")
    assert got == [(1, 3), (2, 2), (3, 4), (4, 4), (5, 1)]


def test_churn_segment_edges(spark):
    # Frequency is the span over the number of visits.  Customer 1: span 20 over 2 visits = 10,
    # last seen 20 days before the cut: churn exactly 2 (Low).  Customer 2: span 4 over 2 = 2,
    # last seen 10 days before: churn exactly 5 (Medium).
    tx = [
        (101, 11, 10, ts(1, 1), 1), (102, 11, 10, ts(1, 21), 1),
        (201, 21, 10, ts(1, 27), 1), (202, 21, 10, ts(1, 31), 1),
    ]
    at = ts(2, 10)
    t = small_shop(spark, transactions=tx, lines=[], at=at)
    got = {r["customer_id"]: (r["customer_churn_rate"], r["customer_churn_segment"]) for r in C.churn_segment(t).collect()}
    assert got[1] == (2.0, "Low")
    assert got[2] == (5.0, "Medium")


def test_null_datetime_counts_in_divisor_but_not_span(spark):
    tx = [(101, 11, 10, ts(1, 1), 1), (102, 11, 10, ts(1, 11), 1), (103, 11, 10, None, 1)]
    t = small_shop(spark, transactions=tx, lines=[])
    got = {r["customer_id"]: r["customer_frequency"] for r in C.visit_frequency(t).collect()}
    assert got[1] == pytest.approx(10 / 3)


def test_primary_store_prefers_latest_on_equal_share(shop):
    got = dict(rows(C.primary_store(shop), "customer_id", "customer_primary_store"))
    assert got == {1: 2, 2: 1, 3: None, 4: None, 5: 2}


def test_recent_transactions_numbers_all_rows(shop):
    got = rows(C.recent_transactions(shop), "customer_id", "transaction_store_id", "rn")
    assert (1, 2, 1) in got and (1, 1, 3) in got
    assert (3, None, 1) in got and (4, None, 1) in got
    assert len(got) == 7 + 2


def test_same_time_transactions_break_ties_by_id(spark):
    tx = [(101, 11, 10, ts(1, 1), 1), (102, 11, 10, ts(1, 1), 2), (103, 11, 10, ts(1, 1), 2)]
    t = small_shop(spark, transactions=tx, lines=[])
    got = rows(C.recent_transactions(t).where("customer_id = 1"), "rn", "transaction_store_id")
    assert got == [(1, 2), (2, 2), (3, 1)]
    assert dict(rows(C.primary_store(t), "customer_id", "customer_primary_store"))[1] == 2
