"""Every query with an expected-result SQL file matches DuckDB over the sf0.01 tables."""

import os

import pytest

from tests.oracle import duck, mismatches
from tillscope.plans import jobs

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "tillscope", "operators")
NAMES = sorted(n[:-4] for n in os.listdir(SQL_DIR) if n.endswith(".sql"))
JOB = {name: getattr(jobs, f"{name}_job", None) or getattr(jobs, name, None) for name in NAMES}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", [n for n in NAMES if JOB[n] is not None])
def test_matches_expected_sql(spark, sf001, con, name):
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        sql = f.read()
    got = JOB[name](spark, sf001).collect()
    want = con.execute(sql).fetchall()
    assert mismatches(got, want) == []


ODD_QUERIES = [
    "customers_report", "purchase_lines", "group_metrics", "validation_report",
    "parse_incoming_transactions", "cross_sell_any_store", "store_performance_monthly",
]
