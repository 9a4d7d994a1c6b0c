"""Encoding equals the SentencePiece library, whatever the chunks, and decodes exactly."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from govlens.llm import pieces
from govlens.llm.pieces import MODEL, Pieces, combined, edges, encode_documents


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as f:
        return f.read()


def samples():
    rng = random.Random(4)
    parts = ["the", "internationalization", " ", "  ", "\n", "ing", "é", "日本", "\U0001f600", "aaaa", "xyz", ".", "123", "\t", "ß", "th", "er", "<s>", "<0x0A>"]
    return ["", " ", "Hello world", *("".join(rng.choice(parts) for _ in range(rng.randint(1, 60))) for _ in range(250)),
            "".join(rng.choice("abcdefghijklmnoprst") for _ in range(700)), "a" * 333, "=" * 200]


def test_equals_library(model, monkeypatch):
    monkeypatch.setattr(pieces, "WORDS", 50)
    monkeypatch.setattr(pieces, "PAIRS", 500)
    own, sp = Pieces(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    for text in samples():
        ids = own.encode(text)
        assert ids == sp.encode(text), text
        assert own.decode(ids) == text


@pytest.mark.parametrize("chunk", [1, 7, 40])
def test_chunks_lead_to_the_same_ids(model, chunk):
    own, sp = Pieces(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    for text in filter(None, samples()):
        if len(text) > 60 * chunk:
            continue
        text = " " + text
        cuts = [*range(0, len(text), chunk), len(text)]
        steps = [own.transfer(text, a, b) for a, b in zip(cuts, cuts[1:], strict=False)]
        path = edges(steps)
        ids = b"".join(own.trace(text, *span, *states) for span, states in zip(zip(cuts, cuts[1:], strict=False), zip(path, path[1:], strict=False), strict=True))
        assert np.frombuffer(ids, np.int32).tolist() == sp.encode(text[1:]), text
        if len(steps) > 2:
            one, two, three = steps[:3]
            assert combined(combined(one, two), three) == combined(one, combined(two, three))


def test_frame(spark):
    rows = [(1, "one two", 5), (None, None, None), (2, "a ▁ b", 1), (3, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = {r.doc_id: r for r in encode_documents(docs).collect()}
    assert all(r.exact and r.n_tokens == len(r.ids) for r in got.values()) and got[3].ids == [] == got[None].ids
    assert encode_documents(docs.limit(0)).count() == 0


def test_long_texts_in_rows_of_chunks(spark, model):
    own = Pieces(model)
    rows = [(i, text) for i, text in enumerate(samples())] + [(5, samples()[5]), (None, "long ▁text  " * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = encode_documents(docs, chunk=50).collect()
    assert all(r.exact and r.n_tokens == len(r.ids) for r in got)
    assert Counter((r.doc_id, tuple(r.ids)) for r in got) == Counter((i, tuple(own.encode(text))) for i, text in rows)
