"""The network's gradients, and accuracy on held-out texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from govlens.llm import toxicity


def invented(n, seed):
    """Made-up texts; a toxic one holds a few forms of two made-up insults."""
    rng, out = random.Random(seed), []
    vocab = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(500)]
    for d in range(n):
        words = [rng.choice(vocab) for _ in range(rng.randint(5, 300))]
        if toxic := d % 4 == 0:
            for _ in range(rng.randint(1, 5)):
                words[rng.randrange(len(words))] = rng.choice(["grobbel", "zwicker"]) + rng.choice(["", "s", "ing", "lich", "!"])
        out.append((d, " ".join(words), int(toxic)))
    return out


def test_gradients_by_differences():
    rng, net = np.random.default_rng(1), toxicity.Network()
    net.weights = {k: v.astype(np.float64) for k, v in net.weights.items()}
    x, filled = rng.standard_normal((6, 5, 3)), np.arange(6)[:, None] < np.array([6, 3, 1, 5, 6])
    goal = rng.standard_normal(5)
    got = net.gradients(net.logits(x, filled)[1], goal)
    for name, w in net.weights.items():
        i = tuple(rng.integers(0, s) for s in w.shape)
        values = []
        for d in (1e-3, -2e-3):
            w[i] += d
            values.append(net.logits(x, filled)[0] @ goal)
        w[i] += 1e-3
        assert abs((values[0] - values[1]) / 2e-3 - got[name][i]) < 2e-2 * max(1, abs(got[name][i])), name


def test_held_out_texts(spark):
    rows = invented(1200, 5)
    docs = spark.createDataFrame([(d, t, 7) for d, t, _ in rows], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(d, y) for d, _, y in rows] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    found = toxicity.toxicity(docs, model).select("row.doc_id", F.col("score").alias("toxic"))
    held = {r.doc_id for r in docs.where(toxicity.held_out(docs)).select("doc_id").collect()}
    got = {r.doc_id: r.toxic for r in found.collect()}
    right = [(got[d] >= 0.5) == (y == 1) for d, _, y in rows if d in held]
    assert len(right) > 150 and np.mean(right) > 0.95
    kept = toxicity.without_toxic(docs, docs, labels)
    assert kept.columns == docs.columns and kept.count() == sum(s < 0.5 for s in got.values())


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "word"), (3, "!!! ???")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [0 <= r.score < 0.5 for r in toxicity.toxicity(docs, toxicity.fit(docs, none)).collect()] == [True] * 4
    assert toxicity.without_toxic(docs.limit(0), docs, none).count() == 0


def test_long_texts_are_scored_in_slices(monkeypatch):
    rows = invented(600, 6)
    model = toxicity.Model([t for _, t, _ in rows], np.array([y for _, _, y in rows]))
    clean = " ".join(t for _, t, y in rows if not y)
    texts = [clean, clean[:9000] + " grobbels you zwicker grobbel " + clean[9000:], "x" * 5000, None, "", "grobbel zwicker"]
    monkeypatch.setattr(toxicity, "SLICE", 2000)
    scores = model.scores(texts)
    assert scores[1] > 0.5 > scores[4] and abs(scores[1] - model.scores([texts[1][8000:10_000]])[0]) < 0.2
    parts = list(toxicity._slices(clean))
    assert max(map(len, parts)) < 2100 and "".join(parts[0]) == clean[:len(parts[0])] and parts[-1] == clean[-len(parts[-1]):]
    for a, b in zip(parts, parts[1:], strict=False):
        shared = next(n for n in range(len(b), 0, -1) if a.endswith(b[:n]))
        assert len(b[:shared].split()) >= toxicity.WINDOW
