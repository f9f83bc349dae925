import random

import pytest

from tillscope.operators.linkage import CROWDED, duplicate_customers

SCHEMA = "customer_id long, customer_name string, customer_surname string, customer_primary_email string, customer_primary_phone string"


def _word(rng, letters="abcdefghiklmnoprstuvz", size=8):
    return "".join(rng.choices(letters, k=size))


@pytest.fixture(scope="module")
def people():
    """Made-up customers; those from 1000 on registered a second time with typing errors."""
    rng = random.Random(8)
    first = [(i, _word(rng), _word(rng), f"{_word(rng)}@example.com", "+79" + _word(rng, "0123456789", 9)) for i in range(300)]
    again = []
    for i, name, surname, email, phone in first[:60]:
        values = [name, surname[:2] + surname[3:], email[1] + email[0] + email[2:] if i % 3 else None, phone[:5] + "x" + phone[6:] if i % 2 else phone]
        again.append((1000 + i, *values))
    # A shop's phone that many customers gave; two of them are one person.
    shared = [(2000 + i, _word(rng), _word(rng), None, "+79000000000") for i in range(3 * CROWDED)]
    return [*first, *again, *shared, (3000, shared[0][1], shared[0][2][:-1], None, "+79000000000"), (3001, None, None, None, None), (3002, "", " ", None, None)]


def _pairs(spark, rows):
    return {(r["customer_id_1"], r["customer_id_2"]) for r in duplicate_customers(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_second_registrations_are_found_and_others_left_alone(spark, people):
    expected = {(i, 1000 + i) for i in range(60)} | {(2000, 3000)}
    found = _pairs(spark, people)
    assert found <= expected and len(found) >= 0.9 * len(expected) and (2000, 3000) in found


def test_notation_and_repeated_rows_change_nothing(spark, people):
    rewritten = [
        (i, f" {a.upper()} " if a else a, b, c.upper() if c else c, d.replace("+7", "8 ")[:6] + "-" + d.replace("+7", "8 ")[6:] if d else d)
        for i, a, b, c, d in people
    ]
    assert _pairs(spark, rewritten + rewritten[:20]) == _pairs(spark, people)


def test_no_customers(spark):
    assert duplicate_customers(spark.createDataFrame([], SCHEMA)).count() == 0
