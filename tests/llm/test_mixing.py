"""The mix of sources: targets, blocks by highest quotients, and whole documents."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from govlens.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, shard long"


def made_up(spark):
    rows = [(i, " ".join(["w\tx"] * (i % 37)), "abcd"[i % 4] if i % 11 else None, "clash", i) for i in range(300)]
    rows += [(7, "one two", "a", None, None)] * 3 + [(None, None, "e", None, None), (None, "  \n", "e", None, None), (900, "é " * 5000, "b", None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def plain_targets(sizes, weights, share, most):
    left, target, budget = set(sizes), {}, share * sum(sizes.values())
    while left:
        level = (budget - sum(target.values())) / sum(weights[s] for s in left)
        full = {s for s in left if weights[s] * level > most * sizes[s]}
        if not full:
            return target | {s: weights[s] * level for s in left}
        target |= {s: most * sizes[s] for s in full}
        left -= full
    return target


def plain_blocks(target, block):
    """The sources of all blocks in the order in which they are allotted."""
    order, given = sorted(target, key=lambda s: (s is None, s or "")), Counter()
    for _ in range(round(sum(target.values()) / block)):
        best = max(order, key=lambda s: target[s] / (2 * given[s] + 1))
        given[best] += 1
        yield best


def test_words_come_near_the_targets(spark):
    docs = made_up(spark)
    spans = mixing.mix(docs, block=8, shard=16).cache()
    assert {*docs.columns} - {"text"} == {*spans.select("row.*").columns}
    rows = mixing.taken_words(spans).collect()
    words = {(r.doc_id, r.source): len((r.text or "").split()) for r in docs.collect()}
    assert Counter(r.row.doc_id for r in rows) == Counter(r.doc_id for r in docs.collect())
    assert all(r.size == words[r.row.doc_id, r.row.source] for r in rows)
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        sizes[r.row.source] += r.size
        taken[r.row.source] += r.taken
        target[r.row.source] = r.target
        assert r.taken <= 2 * r.size and (r.row.source != "e" or r.taken == 0)
    want = plain_targets(sizes, dict(zip(["a", "b", "c", "d", "e", None], (5, 2, 1, 5, 2, 1), strict=True)), 1.5, 2)
    assert target == pytest.approx(want)
    blocks = Counter(plain_blocks(want, 8))
    assert taken == {s: min(8 * blocks[s], 2 * sizes[s]) for s in sizes}


def test_shards_hold_the_allotted_blocks(spark):
    spans = mixing.mix(made_up(spark), block=8, shard=16).where("shard is not null").collect()
    sizes = {r.row.source: r.source_size for r in spans}
    want = defaultdict(Counter)
    target = {r.row.source: r.target for r in spans}
    for i, source in enumerate(plain_blocks(target, 8)):
        want[i // 16][source] += 8
    got = defaultdict(Counter)
    places = Counter()
    for r in spans:
        got[r.shard][r.row.source] += r.n_words
        places.update((r.uid, w) for w in range(r.first_word, r.first_word + r.n_words))
    assert max(places.values()) == 2  # no word more than twice
    for shard, quotas in want.items():
        for source, words in quotas.items():
            short = target[source] == 2 * sizes[source]  # the last block of a source that is used up may be short
            assert got[shard][source] == words or (short and words - 8 <= got[shard][source] < words)


def test_reruns_agree_and_empty_tables_pass(spark):
    docs = made_up(spark)
    first, again = (Counter((r.row.doc_id, r.size, r.taken) for r in mixing.taken_words(mixing.mix(d)).collect())
                    for d in (docs, docs.repartition(7).orderBy(F.desc("size"))))
    assert first == again
    assert mixing.taken_words(mixing.mix(docs.limit(0))).count() == 0
    assert [r.taken for r in mixing.taken_words(mixing.mix(docs.where("doc_id is null"))).collect()] == [0, 0]
