import datetime as dt
from tillscope.operators.customers import CUSTOMERS_COLUMNS, customers
from tillscope.operators.groups import GroupInputs, groups_report
from tillscope.plans.jobs import personal_offers
from tillscope.plans.published import _unlike, changed_customers

SCHEMA = ("source_file string, line_number long, transaction_id string, customer_card_id string, "
          "transaction_summ string, transaction_datetime string, transaction_store_id string")
YEARS = dt.timedelta(days=5000)


def _same(published, t):
    """Whether every published table equals the report over ``t``, built from nothing."""
    g = GroupInputs(t)
    whole = {
        "customers_report": (customers(t).select(*CUSTOMERS_COLUMNS), ["customer_id"]),
        "groups_report_by_period": (groups_report(t, 1, YEARS, inputs=g), ["customer_id", "group_id"]),
        "personal_offers_campaign": (personal_offers(t, g), ["customer_id", "offer_type", "item"]),
    }
    return all(changed_customers(published.read(name), df, keys).count() == 0 for name, (df, keys) in whole.items())


def test_changed_customers_count_repeats_and_ignore_rounding(spark):
    schema = "customer_id long, item string, depth double"
    old = spark.createDataFrame([(1, "x", 5.0), (1, "x", 5.0), (2, None, None), (3, "y", 0.1), (4, "z", 1.0)], schema)
    new = spark.createDataFrame([(1, "x", 5.0), (2, None, None), (3, "y", 0.1 + 1e-13), (4, "z", 1.1), (5, "z", 1.0)], schema)
    assert sorted(r[0] for r in changed_customers(old, new, ["customer_id", "item"]).collect()) == [1, 4, 5]


def test_only_changed_customers_are_compared_row_by_row(spark):
    schema = "customer_id long, item string"
    old = spark.createDataFrame([(1, "x"), (1, "y"), (2, "x"), (2, "x"), (3, None), (4, "x")], schema)
    new = spark.createDataFrame([(1, "y"), (1, "x"), (2, "y"), (2, "y"), (3, None), (4, "x"), (4, "x")], schema)
    assert sorted(r[0] for r in _unlike(old, new).collect()) == [2, 4]
