"""Documents scored by the difference between their losses under two n-gram models.

One model counts the words and pairs of words of the target documents, the other those of as much text drawn from
the rest. Both share a vocabulary. A document that a model was made from is left out of that model when it is
scored, so that it doesn't pass as close to the target only because the model knows it.

The documents are dealt into blocks. Each block sends its keys (words and pairs) with its own counts to buckets of
keys. A bucket sums them over all blocks and sends each block the totals of what it asked for. Both ways a row holds
many keys, packed in order, so no task needs a whole model and a frequent pair is one number per block.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .rows import packed

#: Share of a word's probability that comes from its overall frequency, the rest from the word before.
SMOOTHING = 0.3
#: Characters of text in a block, on average.
BLOCK_CHARS = 8_000_000
#: Words whose keys are remembered at once.
HELD_WORDS = 500_000

#: Keys have so many bits: few enough to travel in some four bytes each, and enough that of a trillion different
#: pairs one in 2000 shares its count with another.
KEY_BITS = 51
_REST = np.uint64(64 - KEY_BITS)

#: Stands before the first word of each text. Keys of words are even; this one and those of pairs are odd.
START = np.uint64(0xD1B54A32D192ED03) >> _REST | np.uint64(1)
_MIX, _MIX_2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_ODD = np.uint64(1)
_TARGET, _BACKGROUND = 1, 2


class _Keys(dict):
    """64-bit keys of words, the same in every task."""

    def __missing__(self, word: str) -> int:
        if len(self) >= HELD_WORDS:
            self.clear()
        self[word] = key = int.from_bytes(blake2b(word.encode(), digest_size=8).digest(), "little") >> (64 - KEY_BITS) & ~1
        return key


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers with all first bytes first, then all second ones, and so on: small numbers compress well so."""
    return numbers.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


class _Block:
    """The words of some texts: ``keys`` has each key once, ``words``, ``before`` and ``pairs`` its place there for each word in turn."""

    def __init__(self, texts: pa.ChunkedArray):
        known = _Keys()
        found = [(t.as_py() or "").lower().split() for t in texts]
        self.sizes = np.array([len(x) for x in found], np.int64)
        words = np.fromiter((known[w] for x in found for w in x), np.uint64, int(self.sizes.sum()))
        del found, known
        self.first = (np.cumsum(self.sizes) - self.sizes)[self.sizes > 0]
        before = np.roll(words, 1)
        before[self.first] = START
        self.text = np.repeat(np.arange(len(self.sizes)), self.sizes)
        pairs = (before * _MIX + words * _MIX_2) >> _REST | _ODD
        self.keys, places = np.unique(np.concatenate([words, pairs, [START]]), return_inverse=True)
        self.words, self.pairs = places[:-1].reshape(2, -1)
        self.before = np.roll(self.words, 1)
        self.before[self.first] = places[-1]

    def counts(self, chosen: np.ndarray) -> np.ndarray:
        """How often the ``chosen`` texts have each key; the start counts once a text."""
        own = chosen[self.text]
        starts = self.before[self.first][own[self.first]]
        return sum(np.bincount(x, minlength=len(self.keys)) for x in (self.words[own], starts, self.pairs[own]))


def _sides(texts: pa.Table, target: pa.Table) -> np.ndarray:
    """Which model each text is part of, 0 for none. ``target`` lists the target documents of the block."""
    ids = [x for row in target["target"].to_pylist() for x in row or ()]
    return np.where(np.isin(texts["id"].to_numpy(), ids), _TARGET, np.where(texts["drawn"].to_numpy(), _BACKGROUND, 0))


def _own_counts(places: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
    """For each place, how often its own text has it."""
    _, inverse, n = np.unique(text * size + places, return_inverse=True, return_counts=True)
    return n[inverse]


def _ask(buckets: int):
    def ask(key: tuple, texts: pa.Table, target: pa.Table) -> pa.Table:
        """The keys of a block by bucket, and how often its documents add them to either model."""
        rows: list[tuple] = []
        if texts.num_rows:
            block, sides = _Block(texts["text"]), _sides(texts, target)
            m, n = (block.counts(sides == side) for side in (_TARGET, _BACKGROUND))
            bucket = (block.keys >> np.uint64(KEY_BITS - 32)) * np.uint64(buckets) >> np.uint64(32)
            edges = [0, *(np.flatnonzero(np.diff(bucket)) + 1), len(bucket)]
            rows = [(int(bucket[a]), key[0].as_py(), *map(_pack, (np.diff(block.keys[a:b].view(np.int64), prepend=0), m[a:b], n[a:b]))) for a, b in zip(edges, edges[1:], strict=False) if b > a]
        return pa.table([pa.array(x, t) for x, t in zip(zip(*rows, strict=True) if rows else [[]] * 5, _ASKED, strict=True)], ["bucket", "block", "keys", "m", "n"])
    return ask


_ASKED = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]


def _unpacked(asked: pa.Table) -> tuple[list[np.ndarray], list[list[np.ndarray]]]:
    """The keys of each row, and how often each of them is in either model."""
    return [_unpack(x.as_py()).cumsum() for x in asked["keys"]], [[_unpack(x.as_py()) for x in asked[c]] for c in ("m", "n")]


def _answer(asked: pa.Table) -> pa.Table:
    """The totals over all blocks, for each block in the order of its keys."""
    keys, own = _unpacked(asked)
    every, places = np.unique(np.concatenate(keys), return_inverse=True)
    ends = np.cumsum([len(x) for x in keys])
    answers = []
    for counts in own:
        total = np.bincount(places, np.concatenate(counts), len(every)).astype(np.int64)
        answers.append(pa.array([_pack(total[places[b - len(k):b]]) for b, k in zip(ends, keys, strict=True)], pa.binary()))
    return pa.table([asked["bucket"], asked["block"], *answers], ["bucket", "block", "m", "n"])


def _sum_up(asked: pa.Table) -> pa.Table:
    """The number of different words in the models, and of all words in each."""
    words, sums = [], [0, 0]
    every, own = _unpacked(asked)
    for keys, m, n in zip(every, *own, strict=True):
        held = (keys & 1 == 0) & (m + n > 0)
        words.append(keys[held])
        sums = [sums[0] + int(m[held].sum()), sums[1] + int(n[held].sum())]
    return pa.table([pa.array([x], pa.int64()) for x in (len(np.unique(np.concatenate(words))), *sums)], ["words", "m_words", "n_words"])


def _score(texts: pa.Table, known: pa.Table) -> pa.Table:
    """The losses of a block's texts. ``known`` has the answers to its keys, the totals and the target documents."""
    if not texts.num_rows:
        return pa.table([texts["row"], *(pa.array([], t) for t in (pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.string()))], _SCORED)
    block, sides = _Block(texts["text"]), _sides(texts, known)
    vocabulary, *totals = (max(x or 0 for x in known[c].to_pylist()) for c in ("words", "m_words", "n_words"))
    answers = sorted((b, i) for i, b in enumerate(known["bucket"].to_pylist()) if b is not None)
    sizes, size = block.sizes, len(block.keys)
    modelled = np.flatnonzero(sides[block.text] > 0)  # words of texts that are part of a model
    own = [np.zeros(len(block.text), np.int64) for _ in range(3)]
    for counts, places in zip(own[::2], (block.words, block.pairs), strict=True):
        counts[modelled] = _own_counts(places[modelled], block.text[modelled], size)
    own[1] = np.roll(own[0], 1)
    own[1][block.first] = sides[block.text[block.first]] > 0
    losses = []
    for name, side, total in (("m", _TARGET, totals[0]), ("n", _BACKGROUND, totals[1])):
        counts = np.concatenate([_unpack(known[name][i].as_py()) for _, i in answers]) if answers else np.zeros(0, np.int64)
        inside = sides[block.text] == side
        word, before, pair = (counts[x] - np.where(inside, mine, 0) for x, mine in zip((block.words, block.before, block.pairs), own, strict=True))
        single = (word + 1) / (total - np.where(inside, sizes[block.text], 0) + max(vocabulary, 1))
        follows = np.minimum(pair / np.maximum(before, 1), 1)
        loss = -np.log(SMOOTHING * single + (1 - SMOOTHING) * follows)
        losses.append(np.bincount(block.text, loss, len(sizes)) / np.maximum(sizes, 1))
    part = pa.array([[None, "target", "background"][x] for x in sides], pa.string())
    return pa.table([texts["row"], pa.array(sizes), *map(pa.array, losses), pa.array(losses[0] - losses[1]), part], _SCORED)


_SCORED = ["row", "n_tokens", "target_loss", "background_loss", "score", "part_of"]


def cross_entropy_difference(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How much better the language of some documents explains each document than that of the others.

    ``target`` has the ids of the target documents; a document counts once however often it is named. The background
    is drawn from the other documents until it has about as many characters, or is all of them if they are fewer.
    Returns ``row`` (the other columns of ``docs``), n_tokens, target_loss and background_loss (mean loss per word),
    score, their difference (the lower, the closer to the target), and part_of, the model that the document is part of.
    Texts without words have 0 in all. Without a target no word is known, so that all are equally unlikely.
    Repeated rows are documents of their own. A block takes some 15 times the memory of its texts.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    number = F.xxhash64(F.coalesce(docs[id_col].cast("string"), text))  # rows without an id spread by their text
    wanted = target.select(F.xxhash64(target[id_col].cast("string")).alias("id")).where(target[id_col].isNotNull()).distinct()
    sizes = docs.select(number.alias("id"), F.length(text).alias("chars")).join(wanted.withColumn("good", F.lit(True)).hint("merge"), "id", "left")
    rest, chosen = sizes.agg(F.sum(F.when(F.col("good").isNull(), F.col("chars"))), F.sum(F.when(F.col("good"), F.col("chars")))).first()
    blocks = ((rest or 0) + (chosen or 0)) // BLOCK_CHARS + 1
    rate = min(1.0, (chosen or 0) / max(rest or 0, 1))

    def block(of: Column) -> Column:
        return F.pmod(of, F.lit(blocks)).cast("long").alias("block")
    drawn = F.pmod(F.xxhash64(number, text), F.lit(1 << 30)) < F.lit(rate * (1 << 30))
    dealt = docs.select(packed(docs.drop(text_col)).alias("row"), docs[text_col].alias("text"), number.alias("id"), drawn.alias("drawn"), block(number))
    listed = wanted.groupBy(block(F.col("id"))).agg(F.collect_list("id").alias("target"))
    asked = dealt.groupBy("block").cogroup(listed.groupBy("block")).applyInArrow(_ask(blocks), "bucket long, block long, keys binary, m binary, n binary")
    answered = asked.groupBy("bucket").applyInArrow(_answer, "bucket long, block long, m binary, n binary")
    totals = (asked.groupBy("bucket").applyInArrow(_sum_up, "words long, m_words long, n_words long")
              .agg(*(F.sum(c).alias(c) for c in ("words", "m_words", "n_words"))))
    # The texts are dealt to the same blocks both times, so Spark moves them once for both.
    known = (answered
             .unionByName(docs.sparkSession.range(blocks).select(F.col("id").alias("block")).crossJoin(F.broadcast(totals)), allowMissingColumns=True)
             .unionByName(listed, allowMissingColumns=True))
    shape = dealt.select("row", F.lit(0).cast("long").alias("n_tokens"), *(F.lit(0.0).alias(x) for x in _SCORED[2:5]), F.lit(None).cast("string").alias("part_of")).schema
    return dealt.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(_score, shape)
