"""Benchmark contamination against a brute-force search of windows."""

import random
import re

from govlens.llm.benchmark import contamination, without_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(text, items):
    w, hit, found = lowered(text), set(), set()
    for item, body in items:
        b = lowered(body)
        n = min(13, len(b))
        grams = {tuple(b[i:i + n]) for i in range(len(b) - n + 1)} if b else set()
        for i in range(len(w) - n + 1):
            if tuple(w[i:i + n]) in grams:
                hit |= set(range(i, i + n))
                found.add(str(item))
    return len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w)


def test_equals_brute_force(spark):
    rng = random.Random(11)
    vocab = ["a", "b", "É", "d", "e1", "F", "g"]

    def text(n):
        return "".join(rng.choice(vocab) + rng.choice([" ", ", ", "-", "\n"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([30, 14, 13, 12, 7, 6, 5, 20, 0, 25])] + [(99, None)]
    docs = []
    for d in range(80):
        body = text(rng.randint(0, 40))
        for _ in range(rng.randint(0, 3)):
            w = items[rng.randrange(10)][1]
            cut = rng.randint(0, max(0, len(w) // 3))
            body += " " + w[cut:].upper() + " " + text(rng.randint(0, 60))
        docs.append((d, body, "x"))
    docs += [(200, None, None), (201, "", None), (3, docs[3][1], "x")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, ref string")
    bench = spark.createDataFrame(items + items[:2], "item_id long, text string")
    got = sorted((r.id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in contamination(frame, bench).collect())
    want = sorted((d, *brute(t, items)) for d, t, _ in docs)
    assert got == want
    kept = without_contaminated(frame, bench)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(w[0] for w in want if not w[4])


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words here"), (None, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.contaminated for r in contamination(docs, none).collect()] == [False, False]
    assert contamination(docs.limit(0), none).count() == 0
