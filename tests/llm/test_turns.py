"""Conversation repair against a plain search, on turns made up for the test."""

import hashlib
import heapq
import random

import pytest

from tillscope.llm.turns import Audit, repair_report

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def _search(rows):
    """The cheapest edits, by trying them in order of cost and name."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, edits, i, last = heapq.heappop(heap)
        if i == len(rows) and last in ("", "a"):
            return cost, edits
        heapq.heappush(heap, (cost + 2, edits + "I", i, NEXT[last]))
        if i < len(rows):
            role, fault = rows[i]
            heapq.heappush(heap, (cost + 3, edits + "D", i + 1, last))
            if fault in ("blank", "duplicate"):
                continue
            extra = fault == "truncated"
            if role == NEXT[last] or role == "s" and not last:
                heapq.heappush(heap, (cost + extra, edits + "K", i + 1, role))
            heapq.heappush(heap, (cost + extra + 2, edits + "R", i + 1, NEXT[last]))


@pytest.mark.parametrize("prime", [(1 << 61) - 1, 7])
def test_cheapest_edits(prime):
    """Also with a hash so small that different strings often share one."""
    rng = random.Random(3)
    for _ in range(400):
        rows = [(rng.choice("uuaast"), rng.choice(["", "", "", "truncated", "blank", "duplicate"])) for _ in range(rng.randint(0, 5))]
        audit = Audit(prime)
        for row in rows:
            audit.add(*row)
        assert audit.result() == _search(rows)


def test_report(spark):
    turns = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 4, "assistant", "Hello"),
        (2, None, "tool", "x."), (2, 3, "user", " \n"), (2, 5, None, None),
        (None, 1, "user", "Anyone?"), (None, 2, "assistant", "No!"),
    ]
    made = spark.createDataFrame([(*row, 0) for row in turns], "conv_id long, turn long, role string, text string, place long")
    found = {r["conv_id"]: tuple(r)[1:] for r in repair_report(made).collect()}

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert found[1] == (2, 0, 1, 1, 1, 4, "KKDK", digest("system:Be brief.", "user:Hi.", "assistant:Hello"))
    assert found[2] == (1, 2, 0, 0, 2, 9, "DDD", digest(""))
    assert found[None] == (0, 0, 0, 0, 0, 0, "KK", digest("user:Anyone?", "assistant:No!"))
    assert repair_report(made.limit(0)).count() == 0
