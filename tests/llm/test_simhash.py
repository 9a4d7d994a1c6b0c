"""SimHash fingerprints, links and groups against brute force."""

import random

import numpy as np
import pytest
import xxhash

from govlens.functions.graph import components
from govlens.llm import simhash


def brute_groups(values, distance):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v
    for a in values:
        for b in values:
            if a < b and bin((a ^ b) & (2**64 - 1)).count("1") <= distance:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {v: find(v) for v in values}


def test_fingerprint_by_hand():
    text = "A b\tC  DÉ b c"
    shingles = ["a b c", "b c dÉ", "c dÉ b", "dÉ b c"]
    hashes = [xxhash.xxh64_intdigest(x, seed=42) for x in shingles]
    want = sum(1 << i for i in range(64) if sum(h >> i & 1 for h in hashes) > 2)
    assert simhash.fingerprint(text) == want
    assert simhash.fingerprint("One two") == xxhash.xxh64_intdigest("one two", seed=42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


@pytest.mark.parametrize("crowded", [0, 64])
def test_groups_equal_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(60)}
    for v in list(values)[:20]:
        for _ in range(12):
            v ^= sum(1 << rng.randrange(64) for _ in range(rng.randint(1, 3)))
            values.add(v & (2**64 - 1))
    signed = [int(np.uint64(v).astype(np.int64)) for v in values]
    fps = spark.createDataFrame([(v,) for v in signed], "fp long")
    got = {r.node: r.root for r in components(simhash.links(fps, 2)).collect()}
    want = brute_groups(signed, 2)
    assert {v: got.get(v, v) for v in signed} == want


@pytest.mark.parametrize("count", [1e3, 1e6, 1e10])
def test_thresholds_keep_the_pigeonhole_sum(count):
    both = np.full((64, 64), count / 4) + np.eye(64) * count / 4
    plan = simhash.allot(2, int(count), both)
    searched = sum(t for _, t in plan)
    assert any(searched - (m - len(plan)) == 2 - m + 1 for m in (1, 2, 3))


def test_odd_rows(spark):
    text = "several words that make up one document of the test"
    rows = [(5, text, 1), (3, text, 2), (3, text, 2), (None, "", 3), (9, None, 4), (7, "something else entirely is written here", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp long")
    got = sorted((r.row.doc_id or 0, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == [(0, 9), (3, 3), (3, 3), (5, 3), (7, 7), (9, 9)]
    kept = simhash.representatives(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 7, 9]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_different_documents_with_one_id_both_stay(spark):
    rows = [(1, "a first text that stands alone here"), (1, "quite another story under the same number"), (None, "no number but words"),
            (None, "also unnumbered yet about other things"), (2, "no number but words")]
    kept = simhash.representatives(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.text for r in kept.collect()) == sorted({text for _, text in rows})
    assert {r.doc_id for r in kept.collect() if r.text == "no number but words"} == {2}
