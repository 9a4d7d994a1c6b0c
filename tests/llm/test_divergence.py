"""The distance between sources against a plain count, and the transducer that holds the terms."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from govlens.llm import divergence
from govlens.llm.transducer import Transducer


def plain(rows, least, top):
    upper = {i: i + 32 for i in range(65, 91)}
    held, counts, out = defaultdict(Counter), defaultdict(Counter), []
    for lang, source, text in rows:
        words = [w.translate(upper) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        held[lang or ""].update(set(words))
        counts[lang or "", source or ""].update(words)
    for lang, docs in held.items():
        terms = [w for w, n in docs.items() if n >= least]
        own = {s: c for (x, s), c in counts.items() if x == lang}

        def shares(count, terms=terms):
            total = sum(count[w] for w in terms)
            return {w: 1 + 10**9 * (count[w] + 2) // (total + 2 * len(terms)) for w in terms}
        p, q = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))

        def part(a, b):
            return (a - b) ** 2 // (a + b)
        for s in own:
            pairs = sorted((-sum(part(p[s][w], p[o][w]) for w in terms), o.encode()) for o in own if o != s)
            marks = sorted((-part(p[s][w], q[w]), w.encode()) for w in terms if own[s][w] and p[s][w] > q[w])[:top]
            for name, items in (("pair", pairs), ("term", marks)):
                out += [(lang, s, name, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)]
    return sorted(out)


def made_up(rng, n):
    words = ["".join(rng.choice("abÉß日Z") for _ in range(rng.randint(1, 4))) for _ in range(60)]
    rows = [(rng.choice(["x", "y", None]), rng.choice(["s", "t", "u", None, ""]), " 1_".join(rng.choices(words, k=rng.randint(0, 40)))) for _ in range(n)]
    return [*rows, ("x", "s", None), ("z", "only", "rare words"), ("z", "other", ""), ("x", "bare", "12 34"), rows[0], rows[0], ("y", "t", "aZ " * 3000)]


def test_equals_a_plain_count(spark):
    rows = made_up(random.Random(2), 200)
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "lang string, source string, text string, rank int, term string")
    got = divergence.source_divergence(docs, least_docs=5, top=4)
    assert sorted(map(tuple, got.collect())) == plain(rows, 5, 4)


def test_small_transducers_passes_and_slices_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(divergence, "PASS_BYTES", 1500)
    monkeypatch.setattr(divergence, "_BLOCK", 8)
    monkeypatch.setattr(divergence, "_passes", lambda found, passes=divergence._passes: iter(made.extend(passes(found)) or made))
    made = []
    rows = made_up(random.Random(3), 150)
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    assert sorted(map(tuple, divergence.source_divergence(docs, 5, 4).collect())) == plain(rows, 5, 4)
    assert len(made) > 1


def test_long_texts_are_cut_between_terms(monkeypatch):
    monkeypatch.setattr(divergence, "_SLICE", 10)
    texts = [(0, b"ab cd"), (1, b""), (2, b"abcdefghijklmno pq r stuvwxyz abcdef"), (0, b"z")]
    machine = Transducer.of([b"ab", b"abcdef", b"abcdefghijklmno", b"cd", b"pq", b"z"])
    found = np.concatenate([divergence._counts([(0, machine)], *x) for x in divergence._slices(iter(texts))])
    assert sorted(map(tuple, found.tolist())) == [(0, 0, 1), (0, 3, 1), (0, 5, 1), (2, 1, 1), (2, 2, 1), (2, 4, 1)]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert divergence.source_divergence(docs).count() == 0


def test_transducer_is_minimal_and_ordered():
    rng = random.Random(1)
    terms = sorted({"".join(rng.choice("abcé") for _ in range(rng.randint(1, 6))).encode() for _ in range(2000)})
    machine = Transducer.from_bytes(Transducer.of(terms).to_bytes())
    probes = [*terms, b"zz", b"a" * 20, *(t + b"b" for t in terms[:50])]
    starts = np.cumsum([0] + [len(p) + 1 for p in probes[:-1]])
    found = machine.ordinals(np.frombuffer(b" ".join(probes), np.uint8), starts, starts + np.array([len(p) for p in probes]))
    place = {t: i for i, t in enumerate(terms)}
    assert found.tolist() == [place.get(p, -1) for p in probes]
    endings = {frozenset(t[i:] for t in terms if t.startswith(start)) for x in terms for i in range(len(x) + 1) for start in [x[:i]]}
    assert len(machine.final) == len(endings)
