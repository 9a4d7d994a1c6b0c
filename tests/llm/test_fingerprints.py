"""Sampled fingerprints against the exact generalised Jaccard similarity."""

import hashlib
import random
from collections import Counter

from govlens.llm import fingerprints


def jaccard(a, b):
    a, b = Counter(a.split()), Counter(b.split())
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_likeness_and_edits(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "TASK_CHARS", 9000)
    monkeypatch.setattr(fingerprints, "PART", 7)
    rng = random.Random(2)
    vocab = [f"w{i}" for i in range(40)]
    texts = {7 * d + 1: " ".join(rng.choice(vocab[d % 9:d % 9 + 30]) for _ in range(rng.randint(1, 120))) for d in range(300)}
    texts[0], texts[50], texts[1 << 60] = "", "é\U0001f600 x", None
    frame = spark.createDataFrame([(d, t, 1) for d, t in texts.items()], "doc_id long, text string, part int")
    got = {r.id: r for r in fingerprints.fingerprints(frame).collect()}
    ids, off, off_next = sorted(texts), 0.0, 0.0
    assert sorted(got) == ids
    for i, d in enumerate(ids):
        own, after = texts[d] or "", texts[ids[(i + 1) % len(ids)]] or ""
        edited = own[:len(own) - len(own) // 2] + after[:len(own) // 2]
        assert (got[d].n_chars, got[d].edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        off += got[d].near_edited - jaccard(own, edited)
        off_next += got[d].near_next - jaccard(own, after)
        assert (own != edited) or got[d].near_edited == 1 and got[d].fingerprint == got[d].edited_fingerprint
    # All texts share the draws of 40 words, so even the mean over texts varies.
    assert abs(off / len(ids)) < 0.08 and abs(off_next / len(ids)) < 0.08


def test_odd_rows(spark):
    rows = [(2, "a b"), (2, "a b"), (2, "c"), (None, None), (None, "a b")]
    got = fingerprints.fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 5 and len({r.fingerprint for r in got}) == 3
    assert fingerprints.fingerprints(spark.createDataFrame([], "doc_id long, text string")).count() == 0
