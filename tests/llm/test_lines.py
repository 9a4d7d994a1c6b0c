"""Repeated three-line windows against a plain Python version, and odd rows."""

import random
import re

from govlens.llm.lines import LINE, dedup_lines

SCHEMA = "doc_id long, text string, key string, ref string"


def plain(texts, min_chars=40):
    """The same rule with dictionaries."""
    lines = {d: re.findall(LINE, t) for d, t in texts}
    first, out = {}, {}
    places = [(d, i, tuple(y.strip(" \t\r\n") for y in x[i:i + 3])) for d, x in sorted(lines.items()) for i in range(len(x) - 2)]
    for d, i, w in places:
        if sum(map(len, w)) >= min_chars:
            first.setdefault(w, (d, i))
    gone = {d: set() for d in lines}
    for d, i, w in places:
        if w in first and first[w] != (d, i):
            own = set(range(first[w][1], first[w][1] + 3)) if first[w][0] == d else set()
            gone[d] |= {i, i + 1, i + 2} - own
    for d, x in lines.items():
        out[d] = "".join(y for i, y in enumerate(x) if i not in gone[d])
    return out


def test_equals_plain_version(spark):
    rng = random.Random(3)
    pool = [" ".join(rng.choice(["alpha", "beta", "gamma", "delta"]) for _ in range(rng.randint(3, 6))) + f" {i}" for i in range(400)]
    shared = [[rng.choice(pool) for _ in range(6)] for _ in range(4)]
    texts = []
    for d in range(60):
        x = [rng.choice(pool) for _ in range(rng.randint(0, 12))]
        x[len(x) // 2:len(x) // 2] = rng.choice(shared) if d % 2 else []
        texts.append((d, "".join(y + rng.choice([". ", "\n", ".\n\n"]) for y in x)))
    got = dedup_lines(spark.createDataFrame([(d, t, "k", "r") for d, t in texts], SCHEMA)).collect()
    assert {r.doc_id: r.text for r in got} == plain(texts)
    assert all((r.key, r.ref) == ("k", "r") for r in got)


def test_odd_rows(spark):
    para = "The first line of the passage.\nThe second line of the passage.\nThe third line of it.\n"
    rows = [(1, None, "a", None), (2, "", "b", None), (3, para, "c", None), (3, para, "c", None), (4, "New start here. " + para + "New end.", None, None),
            (None, "Only one line", "d", None), (5, para * 3, "e", None)]
    got = {(r.doc_id, r.key): r.text for r in dedup_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[1, "a"] is None and got[2, "b"] == "" and got[None, "d"] == "Only one line"
    assert got[3, "c"] == para
    assert got[4, None] == "New start here. New end."
    assert para not in got[5, "e"]
    assert dedup_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeats_in_one_text_keep_the_first(spark):
    text = "One line that comes again and again.\n" * 7
    (row,) = dedup_lines(spark.createDataFrame([(1, text, "", "")], SCHEMA)).collect()
    assert row.text == "One line that comes again and again.\n" * 3 and row.removed_lines >= 4


def test_passages_within_long_lines_and_lists(spark):
    rng = random.Random(5)
    words = [f"{rng.choice('bdfgklmnprst')}{rng.choice('aeiou')}{i}" for i in range(400)]
    sentence, names = " ".join(words[:60]), "\n".join(words[100:160])
    rows = [(1, f"It begins so {sentence} and ends so."), (2, f"Elsewhere they write {sentence} with another end."),
            (3, f"First list\n{names}\nlast"), (4, f"Second list\n{names}\nend"),
            (5, "A short part " + " ".join(words[:15]) + " stays.")]
    got = {r.doc_id: r for r in dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[d].text == t and got[d].removed_lines is None for d, t in rows if d in (1, 3, 5))
    assert got[2].text.startswith("Elsewhere they write ") and got[2].text.endswith("with another end.")
    assert len(got[2].text.split()) < 37 and got[2].kept_lines == 1
    assert got[4].text.startswith("Second list\n") and got[4].text.endswith("end")
    assert len(got[4].text.split()) < 33 and got[4].removed_lines > 30


def test_few_different_lines_equal_the_plain_version(spark):
    texts = [(1, "Z\nA\nA\nB\n"), (2, "A\nA\nA\nA\nB\n")]
    rng = random.Random(6)
    texts += [(d, "".join(rng.choice("ABCD") + "\n" for _ in range(rng.randint(3, 14)))) for d in range(3, 80)]
    got = {r.doc_id: r.text for r in dedup_lines(spark.createDataFrame(texts, "doc_id long, text string"), min_chars=3).collect()}
    assert got == plain(texts, 3)
    assert got[2] == "A\nA\n"


def test_passages_of_one_or_two_words(spark):
    one, two = "and " * 60, "and then " * 30
    rows = [(1, f"Start {one}end"), (2, f"Another start of {one}and more"), (3, f"Start {two}end"), (4, f"Start a {two}more")]
    got = {r.doc_id: len(r.text.split()) for r in dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert max(got[d] for d in (2, 4)) < 32
