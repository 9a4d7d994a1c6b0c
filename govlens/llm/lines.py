"""Removal of passages that a corpus repeats, found by overlapping windows of three lines, then of twenty words."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.graph import stored
from .rows import let, packed, row_ref

WINDOW = 3
#: A line ends with a line break or with the end of a sentence, so that a passage is found in
#: whatever way its paragraphs are broken. Blank lines belong to the line before. The lines of a
#: text, joined, are the text.
LINE = r"[^\n.!?]++[\n.!?]*+\s*+|[\n.!?]++\s*+"
#: Words of a window that may begin and end inside a line.
RUN = 20
#: One in so many words begins such a window. The word and the next one decide it, so that all copies of a
#: passage have the same windows: about four in 50 words.
APART = 8
#: Where one word or two in turn are repeated, the words can't decide, and any alignment will do: a window begins at every
#: so many places, an odd number so that both words get their turn.
STEADY = 9
WORD = r"\S++\s*+|\s++"


def split_lines(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(LINE), F.lit(0))


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def _run_keys(text: Column) -> Column:
    """The key of each chosen window of twenty words, by the window's first word; null for the others."""
    marks = F.transform(split_words(text), lambda x: F.xxhash64(F.btrim(x, F.lit(" \t\r\n"))))
    return let(marks, lambda m: F.transform(
        F.slice(m, 1, F.greatest(F.size(m) - (RUN - 1), F.lit(0))),
        lambda a, i: F.when((F.pmod(F.xxhash64(a, F.get(m, i + 1)), F.lit(APART)) == 0)
                            | ((i % STEADY == 0) & (a == F.get(m, i + 2)) & (F.get(m, i + 1) == F.get(m, i + 3))),
                            F.xxhash64(F.slice(m, i + 1, RUN)))))


def _window_keys(text: Column, min_chars: int) -> Column:
    """The key of every window of three lines, by the window's first line; null if it is too short."""
    marks = F.transform(split_lines(text), lambda x: let(F.btrim(x, F.lit(" \t\r\n")), lambda bare: F.struct(
        F.xxhash64(bare).alias("h"), F.length(bare).alias("n"))))
    return let(marks, lambda m: F.transform(
        F.slice(m, 1, F.greatest(F.size(m) - (WINDOW - 1), F.lit(0))),
        lambda a, i: let(F.get(m, i + 1), lambda b: let(F.get(m, i + 2), lambda c: F.when(
            a["n"] + b["n"] + c["n"] >= min_chars, F.xxhash64(a["h"], b["h"], c["h"]))))))


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                min_chars: int = 40) -> DataFrame:
    """``docs`` with every repeated passage kept only where it occurs first.

    Each window of three consecutive lines is hashed. Of a window that occurs again anywhere, the
    occurrence in the smallest id (then the earliest in the text) stays; the lines of all others
    are merged and cut out. White space around a line doesn't count, and windows of fewer than
    ``min_chars`` characters aren't repeats ("Yes. No. Well."). What is left is searched in the same
    way for windows of twenty words, which finds passages of long sentences, parts of sentences and
    lists of short lines.

    Returns the columns of ``docs`` with the new text, and ``removed_lines`` and ``kept_lines`` (both
    null for an untouched text; a line of which a part is left is kept). Every row stays, even if no
    text is left. Null and empty texts stay as they are; null ids come first; rows equal in id and text
    count as one document. Of two overlapping occurrences in one text, only what follows the first one goes.
    """
    def changed(name: str, row: Column, cut: Column) -> Column:
        return F.when(cut.isNull(), row[name]).otherwise(cut["text"]) if name == text_col else row[name]

    rows = docs.select(F.struct(packed(docs).alias("doc")).alias("row"))
    by_line = _cut(rows, f"row.doc.`{id_col}`", f"row.doc.`{text_col}`", split_lines, lambda text: _window_keys(text, min_chars), WINDOW)
    again = stored(by_line.select(F.struct(
        F.struct(*(changed(c, F.col("row.doc"), F.col("parts")).alias(c) for c in docs.columns)).alias("doc"),
        F.col("parts.removed").alias("removed"), F.col("parts.kept").alias("kept")).alias("row")), "line_cuts", compression="zstd")
    found = _cut(again, f"row.doc.`{id_col}`", f"row.doc.`{text_col}`", split_words, _run_keys, RUN)
    # Before the second search, a text has as many lines as the first one removed and kept.
    lines = F.coalesce(F.col("row.removed") + F.col("row.kept"), F.size(split_lines(F.col("row.doc")[text_col])))
    left = F.size(split_lines(F.col("parts.text")))
    counts = {"removed_lines": F.when(F.col("parts").isNull(), F.col("row.removed")).otherwise(lines - left),
              "kept_lines": F.when(F.col("parts").isNull(), F.col("row.kept")).otherwise(left)}
    return found.select(*(changed(c, F.col("row.doc"), F.col("parts")).alias(c) for c in docs.columns),
                        *(n.alias(c) for c, n in counts.items() if c not in docs.columns))


def _cut(rows: DataFrame, id_col: str, text_col: str, split: Callable[[Column], Column],
         keys: Callable[[Column], Column], size: int) -> DataFrame:
    """``rows`` (one column, row) and ``parts``, what ``_kept`` leaves of each text, null if it holds no repeat.

    ``split`` parts a text, and ``keys`` gives the keys of its windows of ``size`` parts.
    """
    ref = row_ref(F.col(id_col), F.col(text_col))
    sketch = stored(rows.select(F.col(id_col).alias("id"), ref.alias("ref"), keys(F.col(text_col)).alias("keys")), "line_windows")
    windows = sketch.select("id", "ref", F.posexplode("keys").alias("pos", "key")).where("key is not null")
    repeated = stored(
        windows.groupBy("key").agg(F.min(F.struct("id", "ref", "pos")).alias("first"),
                                   F.max(F.struct("id", "ref", "pos")).alias("last"))
        .where("first != last").select("key", F.col("first.ref").alias("first_ref"), F.col("first.pos").alias("first_pos")),
        "line_repeats")
    later = (windows.select("ref", "pos", "key").join(repeated, "key")
             .where("ref != first_ref or pos != first_pos")
             .select("ref", F.struct(
                 (F.col("pos") + size).alias("end"),
                 F.when(F.col("ref") == F.col("first_ref"), F.greatest("pos", F.col("first_pos") + size))
                 .otherwise(F.col("pos")).alias("start")).alias("cut")))
    cuts = later.groupBy("ref").agg(F.array_sort(F.collect_set("cut")).alias("cuts"))
    parts = F.when(F.col("cuts").isNotNull(), let(split(F.col(text_col)), lambda x: _kept(x, F.col("cuts"), size)))
    return rows.withColumn("ref", ref).join(cuts, "ref", "left").select("row", parts.alias("parts"))


def _kept(lines: Column, cuts: Column, size: int) -> Column:
    """What lies between the cuts; they are sorted by their ends and at most ``size`` long.

    A cut may begin before earlier ones do, but only if it is one of the next ``size``.
    """
    def begins(j: Column) -> Column:
        return F.array_min(F.transform(F.slice(cuts, j + 1, size), lambda cut: cut["start"]))
    gaps = F.transform(F.sequence(F.lit(0), F.size(cuts)), lambda j: let(
        F.coalesce(F.get(cuts, j - 1)["end"], F.lit(0)), lambda start: F.slice(
            lines, start + 1, F.greatest(F.coalesce(begins(j), F.size(lines)) - start, F.lit(0)))))
    return let(F.flatten(gaps), lambda kept: F.struct(
        F.array_join(kept, "").alias("text"), (F.size(lines) - F.size(kept)).alias("removed"),
        F.size(kept).alias("kept")))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """``dedup_lines`` with the columns of ``docs`` alone; ``length_col``, if there, follows the text."""
    found = dedup_lines(docs, id_col, text_col)
    return found.select(*(
        F.when(F.col("removed_lines").isNull(), F.col(c)).otherwise(F.length(text_col)).alias(c)
        if c == length_col else F.col(c) for c in docs.columns))
