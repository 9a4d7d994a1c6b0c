"""The ready-to-run corpus jobs and the pipeline on one small invented corpus, by values worked out here."""

import hashlib
import random
import re
import zlib

import pytest
import sentencepiece
import xxhash

import corpus_pipeline
from govlens.llm import jobs, pieces

LABELLED = 400


def sentence(rng, n):
    return " ".join(rng.choice(["river", "stone", "walks", "under", "green", "light", "seven", "paper", "clock", "north"]) + str(rng.randrange(400)) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up documents: clean ones, copies, toxic ones (with a made-up insult), a benchmark passage and a passage that repeats."""
    rng, folder = random.Random(11), str(tmp_path_factory.mktemp("corpus"))
    texts = {i: sentence(rng, 60) for i in range(LABELLED)}
    toxic = {i for i in texts if i % 5 == 1}
    for i in toxic:
        texts[i] = " ".join(w if k % 9 else "grobbel" for k, w in enumerate(texts[i].split()))
    item, shared = sentence(rng, 20), " ".join(sentence(rng, 12) + "." for _ in range(6))
    texts |= {1000: texts[0], 1002: sentence(rng, 30) + " " + item + " " + sentence(rng, 30), 1003: sentence(rng, 40) + ". " + shared,
              1004: shared + " " + sentence(rng, 40), 1005: "", 1007: "Under the MIT License, of the river."}
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in texts.items()] + [(1006, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(LABELLED)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b1", item), ("b2", sentence(rng, 20))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, {r[0]: r[1] for r in rows}, toxic, item, shared


def test_groups_and_fingerprints(spark, corpus):
    folder, texts, *_ = corpus
    got = {r.doc_id: r for r in jobs.near_duplicate_groups(spark, folder).collect()}
    assert set(got) == set(texts) and got[1000].component_id == 0 == got[0].component_id and got[1006].component_id == 1005
    words = texts[7].split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), seed=42) for i in range(len(words) - 2)]
    assert int(got[7].fingerprint, 16) == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert got[1005].fingerprint == "0" * 16


def test_toxicity_and_licenses(spark, corpus):
    folder, texts, toxic, *_ = corpus
    got = {r.doc_id: r for r in jobs.toxicity_scores(spark, folder).collect()}
    assert set(got) == set(texts)
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and r.predicted == (r.score >= 0.5) for i, r in got.items())
    held = [r.predicted == (i in toxic) for i, r in got.items() if r.held_out and i < LABELLED]
    assert sum(held) > 0.95 * len(held)
    found = {r.doc_id: r for r in jobs.license_mentions(spark, folder).collect()}
    assert (found[1007].n_base, found[1007].first_word, found[1007].last_word, found[1007].base_labels) == (1, 2, 2, "mit") and found[7].n_base == 0


def test_contamination(spark, corpus):
    folder, texts, _, item, _ = corpus
    got = {r.doc_id: r for r in jobs.benchmark_contamination(spark, folder).collect()}
    hit = got[1002]
    size = len(re.findall(r"[a-z0-9]+", texts[1002]))
    assert (hit.n_words, hit.n_hit, hit.n_items, hit.items_sha256, hit.contaminated) == (size, 20, 1, hashlib.sha256(b"b1").hexdigest(), True)
    assert [i for i, r in got.items() if r.contaminated] == [1002] and got[1006].n_words == 0


def test_mix_and_divergence_list_every_document_and_source(spark, corpus):
    folder, texts, *_ = corpus
    mixed = {r.doc_id: r for r in jobs.mixed_sources(spark, folder).collect()}
    assert {i: r.size for i, r in mixed.items()} == {i: len((t or "").split()) for i, t in texts.items()}
    rows = jobs.source_divergence(spark, folder).collect()
    assert {(r.source, r["item"]) for r in rows if r.part == "pair"} == {(a, b) for a in ("s0", "s1", "s2") for b in ("s0", "s1", "s2") if a != b}
    assert all(1 <= r["rank"] <= 10 and any(r["item"] in (t or "") for t in texts.values()) for r in rows if r.part == "term")


def test_pipeline_keeps_clean_documents(spark, corpus):
    folder, texts, toxic, item, shared = corpus
    with open(pieces.os.path.join(pieces.os.environ["TOKENIZER_DIR"], pieces.MODEL), "rb") as f:
        sp = sentencepiece.SentencePieceProcessor(model_proto=f.read())
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    scores = {r.doc_id: r.predicted for r in jobs.toxicity_scores(spark, folder).collect()}
    clean = {i for i, bad in scores.items() if not bad}
    assert len(toxic - clean) > 0.95 * len(toxic)
    # Null and empty texts are near duplicates of each other. The exact copy loses its windows of twenty words; its ends may be left.
    assert set(got) - {1000, 1005, 1006} == clean - {1000, 1002, 1005, 1006} and len({1005, 1006} & set(got)) == 1
    assert 1000 not in got or len(sp.decode(got[1000].ids).split()) < 40
    for i, r in got.items():
        text = sp.decode(r.ids)
        assert r.exact and r.n_tokens == len(r.ids)
        if i in range(LABELLED):
            assert text == texts[i]
    assert sp.decode(got[1003].ids) == texts[1003] and shared[:200] not in sp.decode(got[1004].ids)
