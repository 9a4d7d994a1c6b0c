"""How the wording of each source differs from that of the others and of its language as a whole.

Terms that enough documents hold make up the vocabulary of a language. It is kept as transducers (see
``transducer``), each of a limited number of consecutive terms. All texts are then streamed through
them, which turns every occurrence into the term's ordinal; counts, sums and ties use ordinals only.
A pass takes as many transducers as fit a fixed number of bytes. Larger vocabularies take more passes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.graph import stored
from ..functions.ranking import grouped_row_number
from .transducer import Transducer

#: Terms are runs of letters: A-Z, a-z and everything beyond ASCII, whose UTF-8 bytes are all above 0x7F.
_TERM = re.compile(rb"[A-Za-z\x80-\xFF]+")
_NO_TERM = re.compile(rb"[^A-Za-z\x80-\xFF]")
_IS_TERM = np.zeros(256, bool)
_IS_TERM[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Shares are counted in billionths.
UNIT = 1_000_000_000
#: Terms of a transducer, and bytes of the transducers that a pass sends to every task.
TERMS, PASS_BYTES = 250_000, 32 << 20
_SLICE = 4 << 20  # bytes of text that are looked up at once
_HELD = 1 << 20  # counts that a task holds before it passes them on
_BLOCK = 1024  # ordinals whose shares are compared at once


def _vocabulary(docs: DataFrame, least_docs: int) -> DataFrame:
    """(lang, term, ordinal): the terms that at least ``least_docs`` documents of a language hold, numbered from 0 by their bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                held.setdefault(lang, Counter()).update(set(_TERM.findall(text.as_buffer().to_pybytes().lower())))
                if sum(map(len, held.values())) > _HELD:
                    yield from counted(held)
        yield from counted(held)

    def counted(held: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, terms in held.items():
            yield pa.record_batch([pa.array([lang] * len(terms), pa.string()), pa.array(list(terms), pa.binary()).cast(pa.string()),
                                   pa.array(list(terms.values()), pa.int64())], ["lang", "term", "n"])
        held.clear()

    found = docs.select("lang", "text").mapInArrow(run, "lang string, term string, n long").groupBy("lang", "term").agg(F.sum("n").alias("n"))
    numbered = grouped_row_number(found.where(F.col("n") >= least_docs).select("lang", "term"), ["lang"], [F.col("term")], "at")
    return stored(numbered.select("lang", "term", (F.col("at") - 1).alias("ordinal")), "divergence_terms")


def _transducers(terms: DataFrame) -> DataFrame:
    """(lang, base, data): a transducer for each run of consecutive terms, and the ordinal of its first."""
    def build(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        data = Transducer.of(x.encode() for x in group.sort_values("ordinal")["term"]).to_bytes()
        return pd.DataFrame({"lang": [key[0]], "base": [key[1] * TERMS], "data": [data], "size": [len(data)]})

    run = F.floor(F.col("ordinal") / TERMS).alias("run")
    return stored(terms.groupBy("lang", run).applyInPandas(build, "lang string, base long, data binary, size long"), "divergence_transducers")


def _slices(texts: Iterator[tuple[int, bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(group of each text, its first byte, all bytes) for some texts at a time; long texts are cut between terms."""
    groups, parts, size = [], [], 0
    for group, text in texts:
        at = 0
        while at < len(text):
            gap = _NO_TERM.search(text, at + _SLICE) if len(text) - at > _SLICE else None
            stop = gap.start() if gap else len(text)
            groups.append(group)
            parts.append(text[at:stop] if at or gap else text)
            size, at = size + stop - at, stop
            if size >= _SLICE:
                yield _joined(groups, parts)
                groups, parts, size = [], [], 0
    if parts:
        yield _joined(groups, parts)


def _joined(groups: list[int], parts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts = np.cumsum([0] + [len(x) + 1 for x in parts[:-1]])
    return np.array(groups), starts, np.frombuffer(b"\n".join([b"", *parts, b""]), np.uint8)


def _recounted(docs: DataFrame, chosen: list[tuple[str, int, bytes]]) -> DataFrame:
    """(lang, source, ordinal, n): how often the terms of the ``chosen`` transducers occur in each source."""
    shared = docs.sparkSession.sparkContext.broadcast(chosen)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machines: dict[str, list[tuple[int, Transducer]]] = {}
        for lang, base, data in shared.value:
            machines.setdefault(lang, []).append((base, Transducer.from_bytes(data)))
        names: dict[tuple[str, str], int] = {}
        held = [np.zeros((0, 3), np.int64)]  # group, ordinal, count

        def merged() -> np.ndarray:
            rows = np.concatenate(held)
            order = np.lexsort((rows[:, 1], rows[:, 0]))
            rows = rows[order]
            new = np.flatnonzero(np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(1))) if len(rows) else []
            return np.column_stack([rows[new, :2], np.add.reduceat(rows[:, 2], new)]) if len(rows) else rows

        def passed_on(rows: np.ndarray) -> pa.RecordBatch:
            keys = list(names)
            langs, sources = (pa.array([k[i] for k in keys], pa.string()) for i in (0, 1))
            group = pa.array(rows[:, 0])
            return pa.record_batch([langs.take(group), sources.take(group), pa.array(rows[:, 1]), pa.array(rows[:, 2])], ["lang", "source", "ordinal", "n"])

        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for lang in machines:
                rows = np.flatnonzero(langs == lang)
                if not len(rows):
                    continue
                own = batch.take(pa.array(rows))
                groups = [names.setdefault((lang, source), len(names)) for source in own.column(1).to_pylist()]
                texts = ((g, t.as_buffer().to_pybytes()) for g, t in zip(groups, own.column(2), strict=True))
                for group, first, text in _slices(texts):
                    held.append(_counts(machines[lang], group, first, text))
                    if sum(map(len, held)) > 2 * _HELD:
                        held[:] = [merged()]
                        if len(held[0]) > _HELD:
                            yield passed_on(held.pop())
        if rest := len(all_rows := merged()):
            yield from (passed_on(all_rows[i:i + _HELD]) for i in range(0, rest, _HELD))

    return docs.select("lang", "source", "text").mapInArrow(run, "lang string, source string, ordinal long, n long")


def _counts(machines: list[tuple[int, Transducer]], group: np.ndarray, first: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Rows of group, ordinal and count for the terms in some texts."""
    inside = _IS_TERM[text]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1  # the text begins and ends outside a term
    starts, ends = edges[::2], edges[1::2]
    groups = group[np.searchsorted(first, starts - 1, "right") - 1]
    lowered, rows = _LOWER[text], []
    for base, machine in machines:
        found = machine.ordinals(lowered, starts, ends)
        known = found >= 0
        keys, n = np.unique(groups[known] * TERMS + found[known], return_counts=True)
        rows.append(np.column_stack([keys // TERMS, keys % TERMS + base, n]))
    return np.concatenate(rows)


def _passes(transducers: DataFrame) -> Iterator[list[tuple[str, int, bytes]]]:
    """The transducers, as many at a time as fit ``PASS_BYTES`` (one at least)."""
    listed = sorted(transducers.select("lang", "base", "size").collect())
    while listed:
        taken, size = [], 0
        while listed and (not taken or size + listed[0].size <= PASS_BYTES):
            taken.append(listed.pop(0))
            size += taken[-1].size
        chosen = reduce(or_, ((F.col("lang") == x.lang) & (F.col("base") == x.base) for x in taken))
        yield [(r.lang, r.base, bytes(r.data)) for r in transducers.where(chosen).collect()]


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(UNIT * (count + 2) / (total + 2 * terms)), exact: the smoothed share of a term."""
    high = (count.cast("decimal(20,0)") + 2) * F.lit(UNIT).cast("decimal(10,0)")
    return F.call_function("div", high, (total + 2 * terms).cast("decimal(20,0)")) + 1


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _pair_sums(shares: DataFrame) -> DataFrame:
    """(lang, a, b, value): the distances between any two sources of a language, summed over all terms.

    ``shares`` has the shares of the terms that occur in a source, by block of ordinals, and with null
    ``at`` the share of those that don't, for every source and block.
    """
    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        absent = group[group["at"].isna()].sort_values("source")
        place = {s: i for i, s in enumerate(absent["source"])}
        table = np.repeat(absent["p"].to_numpy()[:, None], int(absent["width"].iloc[0]), 1)
        there = group[group["at"].notna()]
        table[there["source"].map(place).to_numpy(int), there["at"].to_numpy(int)] = there["p"]
        sums = [((table[i] - table[i + 1:]) ** 2 // (table[i] + table[i + 1:])).sum(1) for i in range(len(table))]
        a, b = np.triu_indices(len(table), 1)
        names = absent["source"].to_numpy()
        return pd.DataFrame({"lang": key[0], "a": names[a], "b": names[b], "value": np.concatenate(sums)})

    return (shares.groupBy("lang", "block").applyInPandas(run, "lang string, a string, b string, value long")
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10, text_col: str = "text",
                      lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """How far the sources of each language are from each other, and which terms mark each of them.

    Returns (lang, source, part, item, value, rank). In part ``pair``, item is each other source of the
    language and value the distance between both, summed over all terms; in part ``term``, item is one
    of the ``top`` terms with a higher share in the source than in its language, and value its part of
    the distance. Equal values are ranked by item. Null texts, languages and sources count as empty
    ones. Repeated rows are documents of their own. A source without terms is still listed.
    """
    docs = docs.select(*(F.coalesce(docs[c], F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    groups = stored(docs.select("lang", "source").distinct(), "divergence_sources")
    terms = _vocabulary(docs, least_docs)
    counts = None
    for number, chosen in enumerate(_passes(_transducers(terms))):
        found = stored(_recounted(docs, chosen).groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n")), f"divergence_counts_{number}")
        counts = found if counts is None else counts.unionByName(found)
    if counts is None:
        counts = terms.select("lang", F.lit("").alias("source"), "ordinal", F.lit(0).cast("long").alias("n"))

    sizes = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    totals = (groups.join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(sizes, "lang", "left")
              .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("terms", F.lit(0)).alias("terms")))
    totals = stored(totals, "divergence_totals")
    shares = stored(counts.join(totals, ["lang", "source"]).select("lang", "source", "ordinal", "terms", "n", _share(F.col("n"), F.col("total"), F.col("terms")).alias("p")),
                    "divergence_shares")

    whole = counts.groupBy("lang", "ordinal").agg(F.sum("n").alias("n"))
    lang_totals = totals.groupBy("lang").agg(F.sum("total").alias("total"), F.first("terms").alias("terms"))
    general = whole.join(lang_totals, "lang").select("lang", "ordinal", _share(F.col("n"), F.col("total"), F.col("terms")).alias("q"))
    marks = shares.join(general, ["lang", "ordinal"]).where("p > q").withColumn("value", _distance(F.col("p"), F.col("q")))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "ordinal")
    best = marks.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top)
    marked = best.join(terms, ["lang", "ordinal"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")

    blocks = totals.where("terms > 0").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("terms") - 1) / _BLOCK))))
    absent = blocks.select("lang", "source", "block", F.lit(None).cast("long").alias("at"), _share(F.lit(0), F.col("total"), F.col("terms")).alias("p"),
                           F.least(F.lit(_BLOCK), F.col("terms") - F.col("block") * _BLOCK).alias("width"))
    there = shares.select("lang", "source", F.floor(F.col("ordinal") / _BLOCK).alias("block"), (F.col("ordinal") % _BLOCK).alias("at"), "p", F.lit(0).cast("long").alias("width"))
    sums = _pair_sums(absent.unionByName(there))
    both = sums.select("lang", F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                                                 F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("x"), "value").select("lang", "x.*", "value")
    others = groups.join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    valued = others.join(both, ["lang", "source", "item"], "left").withColumn("value", F.coalesce("value", F.lit(0)))
    paired = valued.select("lang", "source", F.lit("pair").alias("part"), "item", "value",
                           F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank"))
    return paired.unionByName(marked)
