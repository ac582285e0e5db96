"""Record linkage: held-out tax numbers, what must not matter, and details that very many numbers share."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from bankpulse.operators.groups import connected_groups
from bankpulse.plans.same_person import MOST_SHARING, compared_pairs, details, read_register, same_person
from bankpulse.session import checkpoint_root


@pytest.fixture(autouse=True)
def checkpoints(spark):
    checkpoint_root(spark)


def groups(rows):
    return {r["CustomerId"]: r["person_id"] for r in rows.collect()}


def test_held_out_tax_numbers_agree_and_spelling_does_not_matter(spark, data_root):
    register = read_register(spark, f"{data_root}/sf0.01")
    found = groups(same_person(register))
    people = register.collect()
    assert len(found) == len(people)

    def pairs(key):
        same = {}
        for r in people:
            if r["tax_id"] is not None and r["tax_id"] % 2 == 0 and (k := key(r)) is not None:
                same.setdefault(k, []).append(r["CustomerId"])
        return {pair for ids in same.values() for pair in combinations(sorted(ids), 2)}

    truth = pairs(lambda r: r["tax_id"])
    miss = lambda got: 1 - 2 * len(got & truth) / (len(got) + len(truth))
    rules = (lambda r: r["email"], lambda r: r["birth_date"] and r["surname"] and (r["birth_date"], r["surname"]), lambda r: r["birth_date"] and r["first_name"] and (r["birth_date"], r["first_name"]))
    assert miss(pairs(lambda r: found[r["CustomerId"]])) <= 0.7 * min(miss(pairs(rule)) for rule in rules)

    respelt = register.select(
        "CustomerId", "birth_date", "street", "town",
        *[F.upper(c).alias(c) for c in ("first_name", "surname", "email")],
        F.regexp_replace("phone", "[ /]", "").alias("phone"),
        F.when(F.col("tax_id") % 2 != 0, F.col("tax_id")).alias("tax_id"),
    )
    assert groups(same_person(respelt)) == found


def test_odd_rows_and_an_empty_register(spark, data_root):
    register = read_register(spark, f"{data_root}/odd")
    found = groups(same_person(register))
    assert set(found) == {r["CustomerId"] for r in register.collect()}
    assert groups(same_person(register.limit(0))) == {}
    # Made-up numbers of which only an odd tax number is known.
    bare = spark.createDataFrame([(9, 11), (4, 11), (5, 12), (3, 12), (7, None)], "CustomerId long, tax_id long")
    bare = bare.select("*", *[F.lit(None).cast(kind).alias(c) for c, kind in register.dtypes if c not in bare.columns])
    assert groups(same_person(bare)) == {9: 4, 4: 4, 5: 5, 3: 3, 7: 7}


def test_a_detail_that_very_many_share_needs_another_one(spark):
    # Made-up people at one phone number; each surname and town belongs to two of them.
    rows = spark.range(6 * MOST_SHARING).selectExpr(
        "id AS CustomerId", "CAST(NULL AS STRING) AS first_name", "concat('Name', id DIV 2) AS surname", "CAST(NULL AS DATE) AS birth_date",
        "CAST(NULL AS STRING) AS street", "CAST(NULL AS STRING) AS town", "'0123 456' AS phone", "CAST(NULL AS STRING) AS email", "CAST(NULL AS LONG) AS tax_id",
    )
    pairs = {(r["a"], r["b"]) for r in compared_pairs(details(rows)).collect()}
    assert pairs == {(i, i + 1) for i in range(0, 6 * MOST_SHARING, 2)}


def test_connected_groups_follow_long_chains(spark):
    chain = [(i, i + 1) for i in range(10, 60)] + [(i, 5) for i in range(100, 130)] + [(60, 3), (7, 7)]
    got = {r["member"]: r["group"] for r in connected_groups(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 3 for i in (3, *range(10, 61))} | {i: 5 for i in (5, *range(100, 130))}
