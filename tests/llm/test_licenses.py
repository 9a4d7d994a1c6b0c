"""License phrases and notices."""

import pytest

from govlens.llm import licenses


def test_phrases_and_notices():
    text = "Intro. Licensed under the Apache License, Version 2.0. The MIT-License and the mit license; CC  BY"
    assert licenses.scan(text) == (18, 4, 4, 16, "apache,cc-by,mit", "apache,apache-2.0,cc-by,mit", 0.5 + 0.5 / 4)
    assert licenses.scan("licensed under the GNU General Public License v3")[5] == "gpl,gpl-3.0"
    assert licenses.scan("licensed under the GNU General Public License v 3")[5] == "gpl,gpl-3.0"
    assert licenses.scan("permit license, gnu general public") == (5, 0, None, None, "", "", 0.0)
    assert licenses.scan(None) == licenses.scan("") == (0, 0, None, None, "", "", 0.0)


def test_automaton_by_all_short_sequences():
    from itertools import product
    a = licenses.Automaton("a [[b]] {{2}} c")
    for n in range(1, 6):
        for w in product([b"a", b"b", b"c"], repeat=n):
            ends = [e for e in range(2, n + 1) if w[0] == b"a" and w[e - 1] == b"c" and (e <= 4 or e == 5 and w[1] == b"b")]
            assert a.end(list(w), 0) == min(ends, default=None), w


def filled(label):
    """A complete license text with names in place of the replaceable parts."""
    text = licenses.TEMPLATES[label].replace("{{12}}", "this software").replace("{{4}}", "its").replace("{{2}}", "Work").replace("{{1}}", "*")
    return " ".join(text.replace("[[", "").replace("]]", "").split())


@pytest.mark.parametrize(("label", "last"), [("mit-text", "DEALINGS"), ("isc-text", "PERFORMANCE"), ("bsd", "ADVISED"), ("bsd-3-clause", "ADVISED")])
def test_every_word_of_a_license_text_counts(label, last):
    text = "Copyright X. " + filled(label) + " Signed Y."
    assert label in licenses.scan(text)[5].split(",")
    for word in ("notice", "FITNESS", last):
        assert label not in licenses.scan(text.replace(word, "other"))[5].split(",")
    assert text.count(last) == 1


def test_usual_notices_and_texts():
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License, or"
    for text, labels in {
        gnu.format("", 3): "gpl,gpl-3.0", gnu.format("", 2): "gpl,gpl-2.0", gnu.format("Lesser ", 2.1): "lgpl-2.1", gnu.format("Affero ", 3): "agpl-3.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2.0", filled("bsd"): "bsd,bsd-3-clause",
        filled("bsd").replace("Neither the name of this software nor the names of its contributors may be used to endorse or promote products derived "
                              "from this software without specific prior written permission.", "").replace("* THIS", "THIS"): "bsd",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file': "apache,apache-2.0",
    }.items():
        assert licenses.scan(text)[5] == labels, text


def test_frame(spark):
    docs = spark.createDataFrame([(1, "MIT License", 5), (None, None, None), (1, "MIT License", 5)], "doc_id long, text string, score long")
    got = licenses.license_mentions(docs)
    assert sorted((r.row.score or 0, r.n_base, r.first_word) for r in got.collect() if r.n_base) == [(5, 1, 0)] * 2
    assert licenses.license_mentions(docs.limit(0)).count() == 0
