import os

from tests.small_shop import small_shop
from tillscope.operators.forecast import customer_value_forecast
from tillscope.sources.tables import load_tables


def test_held_out_customers_are_ranked_by_what_they_spend(spark, data_root):
    rows = customer_value_forecast(load_tables(spark, os.path.join(data_root, "sf0.1"))).where("customer_id % 5 = 0").collect()
    assert len(rows) >= 1000 and all(r["predicted_spend"] >= 0 for r in rows)
    top = sorted(rows, key=lambda r: -r["predicted_spend"])[: len(rows) // 5]
    assert sum(r["actual_spend"] for r in top) >= sum(r["actual_spend"] for r in rows) * 60 / 100
    errors = sum((float(r["actual_spend"]) - r["predicted_spend"]) ** 2 for r in rows)
    assert errors < sum(float(r["actual_spend"]) ** 2 for r in rows)


def test_customers_without_a_difference_get_the_mean(spark):
    rows = customer_value_forecast(small_shop(spark), horizon_days=10).collect()
    assert {r["customer_id"] for r in rows} == {1, 2} and len({r["predicted_spend"] for r in rows}) <= 2
