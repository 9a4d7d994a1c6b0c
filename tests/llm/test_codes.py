"""Vector codes against a plain search over all codebook entries."""

import random

import numpy as np
import pytest

from govlens.llm import codes


def plain(vectors, parts, rounds=2):
    """Codes, errors and codebooks by comparing each part with each entry."""
    cut = [[[int(np.floor(x * 256)) for x in v[p * len(v) // parts:(p + 1) * len(v) // parts]] for p in range(parts)] for v in vectors]
    books = [[v[p] for v in cut[:64]] for p in range(parts)]

    def near(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), i) for i, e in enumerate(books[p]))
    for _ in range(rounds):
        moved = []
        for p in range(parts):
            own = [[] for _ in books[p]]
            for v in cut:
                own[near(p, v[p])[1]].append(v[p])
            moved.append([[sum(c) // len(g) for c in zip(*g, strict=True)] if g else books[p][i] for i, g in enumerate(own)])
        books = moved
    found = [[near(p, v[p]) for p in range(parts)] for v in cut]
    return [("".join(f"{i:02x}" for _, i in f), sum(d for d, _ in f)) for f in found], books


@pytest.mark.parametrize("spread", [3, 200, 10**7])
def test_tree_finds_the_nearest_entry(spread):
    rng = np.random.default_rng(4)
    entries, queries = (rng.integers(-spread, spread, (n, 3)) for n in (64, 3000))
    if spread > 10**6:
        entries, queries = (x.astype(object) * 10**20 for x in (entries, queries))
    all_squares = ((queries[:, None] - entries[None]) ** 2).sum(-1)
    found, squares = codes.EntryTree(entries).nearest(queries)
    assert (found == all_squares.argmin(1)).all() and (squares == all_squares.min(1)).all()


def test_tree_leaves_out_whole_subtrees(monkeypatch):
    rng = np.random.default_rng(4)
    entries = np.concatenate([rng.integers(0, 50, (8, 4)) + 5000 * k for k in range(8)])
    compared = []
    squares = codes._squares
    tree = codes.EntryTree(entries)
    monkeypatch.setattr(codes, "_squares", lambda q, e: compared.append(len(q) * len(e)) or squares(q, e))
    tree.nearest(np.repeat(entries, 10, 0) + 1)
    assert sum(compared) < 0.4 * 640 * 64


@pytest.mark.parametrize("size", [1.0, 1e25])
def test_codes_equal_a_plain_search(spark, size):
    rng = random.Random(3)
    vectors = [[rng.choice([-0.3, -0.001, 0.2, rng.gauss(0, 1)]) * size for _ in range(8)] for _ in range(150)]
    vectors[100:120] = vectors[:20]
    odd = [(200, None, 1), (201, [1.0, None] * 4, 1), (202, [float("nan")] * 8, 1), (203, [float("inf")] * 8, 1), (204, [], 1), (205, [1.0] * 4, 1)]
    rows = [(i, v, i % 3 or None) for i, v in enumerate(vectors)] + odd
    frame = spark.createDataFrame(rows, "code long, vector array<double>, error int").repartition(5)
    usable = codes.usable(frame, "code", "vector", 4)
    books = codes.fit_codebooks(usable, 4)
    want, want_books = plain(vectors, 4)
    assert [b.tolist() for b in books] == want_books
    got = {r.row.code: r for r in codes.encode(usable, books).collect()}
    assert [(got[i].code, got[i].error) for i in range(150)] == [(c, e if e < 2**63 else None) for c, e in want]
    assert len(got) == 150
    sums = codes.errors_by(codes.encode(usable, books).select("code", "error", "row.error").toDF("code", "error", "label"), "label").collect()
    if size == 1:
        assert {r.label: r.group_error for r in sums} == {k: sum(e for i, (_, e) in enumerate(want) if (i % 3 or None) == k) for k in (None, 1, 2)}


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(1, [0.5] * 16), (1, [0.5] * 16), (None, [0.25] * 16)], "id long, vector array<float>")
    for rows, count in ((frame, 3), (frame.limit(0), 0)):
        usable = codes.usable(rows, "id", "vector")
        found = codes.encode(usable, codes.fit_codebooks(usable)).collect()
        assert [r.error for r in found] == [0] * count
    with pytest.raises(ValueError, match="16 equal parts"):
        codes.usable(spark.createDataFrame([(1, [0.5] * 17)], "id long, vector array<float>"), "id", "vector")
