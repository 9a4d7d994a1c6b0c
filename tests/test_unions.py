"""Overlapping sets split into parts that share no item."""

from __future__ import annotations

import random

from govlens.functions.unions import disjoint_parts


def _split(spark, owners, sets):
    members = spark.createDataFrame([(o, s) for o, held in owners.items() for s in held], "OWNER string, SET string")
    items = spark.createDataFrame([(s, i) for s, held in sets.items() for i in held], "SET string, ITEM long")
    parts, contents = disjoint_parts(members, items)
    return [tuple(r) for r in parts.collect()], [tuple(r) for r in contents.collect()]


def test_parts_hold_each_item_of_an_owner_once(spark):
    rng = random.Random(5)
    sets = {f"S{i}": set(rng.sample(range(30), rng.randint(1, 12))) for i in range(12)}
    owners = {f"O{i}": rng.sample(sorted(sets), rng.randint(1, 9)) for i in range(25)}
    parts, contents = _split(spark, owners, sets)
    for owner, held in owners.items():
        found = sorted(i for o, p in parts if o == owner for q, i in contents if q == p)
        assert found == sorted(set().union(*(sets[s] for s in held)))


def test_a_large_set_is_listed_once_for_all_its_owners(spark):
    sets = {"ALL": range(200), **{f"S{i}": [i, 1000 + i] for i in range(20)}}
    _, contents = _split(spark, {f"O{i}": ["ALL", f"S{i}"] for i in range(20)}, sets)
    assert len(contents) == 200 + 20
