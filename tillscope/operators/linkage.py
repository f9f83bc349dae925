"""Customers who registered more than once, found in spite of typing errors and missing fields."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.materialize import materialize

FIELDS = {
    "name": "customer_name",
    "surname": "customer_surname",
    "email": "customer_primary_email",
    "phone": "customer_primary_phone",
}
#: How well a field of two registrations agrees; without a value on both sides it tells nothing.
DIFFERENT, NEAR, EQUAL = 0, 1, 2
#: From this many registrations with a common key on, a pair must share a second field to be compared.
CROWDED = 50
_ROUNDS = 100


def _plain(people: DataFrame) -> DataFrame:
    """(id, name, surname, email, phone) without letter case, outer white space and notation; empty values are null."""
    phone = F.regexp_replace(FIELDS["phone"], r"[\s-]", "")
    values = {name: F.lower(F.regexp_replace(column, r"^\s+|\s+\z", "")) for name, column in FIELDS.items()}
    values["phone"] = F.regexp_replace(F.regexp_replace(phone, r"^(\+7|8)", ""), r"\D", "")
    return people.select(F.col("customer_id").alias("id"), *[F.nullif(v, F.lit("")).alias(k) for k, v in values.items()]).distinct()


def _spellings(field: str) -> Column:
    """Hashes of a value and of what is left of it without any one character.

    Two values that differ by one lost, added or changed character, or by two swapped
    neighbours, have at least one in common.  Null has none.
    """
    value = F.col(field)
    shorter = F.transform(
        F.sequence(F.lit(1), F.length(value)), lambda i: F.concat(F.substring(value, F.lit(1), i - 1), F.substring(value, i + 1, F.length(value)))
    )
    hashes = F.transform(F.array_distinct(F.concat(F.array(value), shorter)), lambda text: F.xxhash64(F.lit(field), text))
    return F.coalesce(hashes, F.array().cast("array<bigint>"))


def _agreement(field: str) -> Column:
    a, b = F.col(f"a.{field}"), F.col(f"b.{field}")
    distance = F.levenshtein(a, b)
    swapped = (distance == 2) & (F.array_sort(F.split(a, "")) == F.array_sort(F.split(b, "")))
    return F.when(a == b, EQUAL).when((distance <= 1) | swapped, NEAR).when(distance.isNotNull(), DIFFERENT).alias(field)


def _candidates(people: DataFrame) -> DataFrame:
    """(a, b): pairs of ids, a < b, whose phone or email is equal or nearly so.

    Where many registrations share a key, such as the phone of a shop, they are
    compared only if another field is alike too, which a match needs in any case.
    """
    keyed = people.select("id", F.explode(F.concat(_spellings("email"), _spellings("phone"))).alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    keyed = materialize(keyed.join(shared, "key"))
    crowd = keyed.where(F.col("n") > CROWDED).join(people, "id")
    second = F.explode(F.concat(*[_spellings(field) for field in FIELDS])).alias("second")
    both = crowd.select("id", "key", second).where("second != key").select("id", F.xxhash64("key", "second").alias("key"))
    keys = keyed.where(F.col("n") <= CROWDED).select("id", "key").unionByName(both)
    a, b = (keys.select(F.col("id").alias(side), "key") for side in ("a", "b"))
    return a.join(b, "key").where("a < b").select("a", "b").distinct()


def _compared(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a.id").alias("customer_id_1"), F.col("b.id").alias("customer_id_2"), *[_agreement(field) for field in FIELDS])


def _chances(pairs: DataFrame) -> dict[str, list[float]]:
    """How often each field of unrelated registrations is different, near and equal, from pairs drawn at random."""
    counts = [F.count_if(F.col(field) == level).alias(f"{field}{level}") for field in FIELDS for level in (DIFFERENT, NEAR, EQUAL)]
    found = pairs.agg(*counts).first()
    own = {field: [found[f"{field}{level}"] + 0.5 for level in (DIFFERENT, NEAR, EQUAL)] for field in FIELDS}
    return {field: [n / sum(row) for n in row] for field, row in own.items()}


def learn_weights(patterns: list[tuple[tuple[int | None, ...], int]], chances: dict[str, list[float]], people: int) -> tuple[float, dict[str, list[float]]]:
    """(prior, weights): log odds that two registrations are one person's, and what each agreement adds to them.

    ``patterns`` are the agreements of the fields in compared pairs, with their counts.
    Expectation maximisation finds how often the fields of one person agree; all
    pairs that were not compared count as different persons.
    """
    pairs = max(people * (people - 1) / 2, 1.0)
    same = {field: [0.1, 0.3, 0.6] for field in FIELDS}
    matches = min(sum(n for _, n in patterns) + 0.5, pairs / 2)
    for _ in range(_ROUNDS):
        prior = math.log(matches / (pairs - matches))
        weights = {field: [math.log(m / u) for m, u in zip(same[field], chances[field], strict=True)] for field in FIELDS}
        sums = {field: [0.5] * 3 for field in FIELDS}
        matches = 0.5
        for levels, n in patterns:
            odds = prior + sum(weights[field][level] for field, level in zip(FIELDS, levels, strict=True) if level is not None)
            expected = n / (1 + math.exp(-max(min(odds, 500), -500)))
            matches += expected
            for field, level in zip(FIELDS, levels, strict=True):
                if level is not None:
                    sums[field][level] += expected
        matches = min(matches, pairs / 2)
        same = {field: [x / sum(row) for x in row] for field, row in sums.items()}
    return prior, weights


def duplicate_customers(people: DataFrame) -> DataFrame:
    """(customer_id_1, customer_id_2, log_odds): pairs of registrations that are more likely one person's than not.

    ``people`` has the columns of the customer table.  Registrations are compared if their phone
    or email is alike; how much each field tells is learned from the registrations
    themselves.  Letter case, outer white space and phone notation don't matter, and ids
    only name the result.  Registrations without phone and email match nothing.
    """
    people = materialize(_plain(people))
    total = people.count()
    a, b = people.alias("a"), people.alias("b")
    ids = _candidates(people)
    compared = materialize(_compared(ids.join(a, F.col("a") == F.col("a.id")).join(b, F.col("b") == F.col("b.id"))))

    def drawn(side: str, seed: int) -> Column:
        return F.pmod(F.xxhash64(*[F.col(f"{side}.{field}") for field in FIELDS], F.lit(seed)), F.lit(max(total, 1)))

    chances = _chances(_compared(a.join(b, (drawn("a", 1) == drawn("b", 2)) & (F.col("a.id") != F.col("b.id")))))
    patterns = [(tuple(r[field] for field in FIELDS), r["count"]) for r in compared.groupBy(*FIELDS).count().collect()]
    prior, weights = learn_weights(patterns, chances, total)
    told = [F.coalesce(F.get(F.array(*map(F.lit, weights[field])), F.col(field)), F.lit(0.0)) for field in FIELDS]
    odds = reduce(Column.__add__, told, F.lit(prior)).alias("log_odds")
    return compared.select("customer_id_1", "customer_id_2", odds).where("log_odds > 0")
