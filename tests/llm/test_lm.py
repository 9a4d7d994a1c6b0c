"""Loss differences against a plain model, on two invented languages and on one."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from govlens.llm import lm


def losses(side, text, vocabulary):
    """The same loss with dictionaries; ``side`` doesn't hold the text itself."""
    words = [t.lower().split() for t in side]
    single, pairs = Counter(w for t in words for w in ["", *t] if t), Counter(p for t in words for p in zip(["", *t], t))
    own, out = text.lower().split(), 0.0
    for a, b in zip(["", *own], own):
        follows = min(1, pairs[a, b] / max(1, single[a]))
        out -= math.log(0.3 * (single[b] + 1) / (sum(single.values()) - single[""] + vocabulary) + 0.7 * follows)
    return out / max(1, len(own))


@pytest.mark.parametrize("block", [100, 8_000_000])
def test_equals_plain_model(spark, monkeypatch, block):
    monkeypatch.setattr(lm, "BLOCK_CHARS", block)
    rng = random.Random(8)
    texts = [" ".join(rng.choice("ABCdef" if d % 3 == 1 else "defghi") for _ in range(rng.randint(0, 30))) for d in range(90)]
    docs = spark.createDataFrame([(d, t, 0) for d, t in enumerate(texts)] + [(99, None, None), (None, "a b", 1)], "doc_id long, text string, score int")
    got = {r.row.doc_id: r for r in lm.cross_entropy_difference(docs, docs.where("doc_id % 3 = 1").select("doc_id")).collect()}
    assert {d for d, r in got.items() if r.part_of == "target"} == {d for d in range(90) if d % 3 == 1}
    texts = dict(enumerate(texts)) | {99: "", None: "a b"}
    sides = [{d for d, r in got.items() if r.part_of == part} for part in ("target", "background")]
    vocabulary = len({w for side in sides for d in side for w in texts[d].lower().split()})
    for d, t in texts.items():
        want = [losses([texts[x] for x in side if x != d], t, vocabulary) for side in sides]
        assert abs(got[d].target_loss - want[0]) < 1e-9 and abs(got[d].background_loss - want[1]) < 1e-9
        assert got[d].n_tokens == len(t.split()) and abs(got[d].score - want[0] + want[1]) < 1e-9
    mean = [np.mean([got[d].score for d in range(90) if (d % 3 == 1) == side]) for side in (True, False)]
    assert mean[0] < -0.3 and mean[1] > 0.1
    size = [sum(len(texts[d]) for d in side) for side in sides]
    assert 0.5 < size[0] / size[1] < 2


def test_one_language_scores_alike_inside_and_outside_the_target(spark):
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(2000)]
    weights = 1 / np.arange(1, 2001)
    texts = [" ".join(rng.choice(words, 300, p=weights / weights.sum())) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = lm.cross_entropy_difference(docs, docs.where("doc_id % 5 = 0").select("doc_id")).collect()
    mean = {part: np.mean([r.score for r in rows if r.part_of == part]) for part in ("target", "background", None)}
    assert max(mean.values()) - min(mean.values()) < 0.1


def test_no_documents_or_no_target(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert lm.cross_entropy_difference(docs, docs).count() == 0
    some = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, " ")], "doc_id long, text string")
    assert sorted(r.n_tokens for r in lm.cross_entropy_difference(some, docs).collect()) == [0, 2, 2]
