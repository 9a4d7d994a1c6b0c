"""SentencePiece BPE encoding by a scan over chunks, and decoding.

A BPE encoding has a local test: a sequence of pieces is the encoding of its text if and only if every two
neighbours are the encoding of the text they make together. So the encoding is the one path of allowed steps
through the text, a best path whose steps weigh 0 if allowed and minus infinity if not. A long text is cut into
chunks, each a row of its own. For each chunk a transfer matrix tells which pieces across its left edge lead to
which across its right edge. The matrices of a text combine associatively; then each chunk is traced back on its own.
No piece reaches across words or lines, so what lies between two such places is encoded word by word.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.graph import stored
from .rows import packed

MODEL = "piece_bpe_32k.model"
#: Characters of a chunk. Texts of up to one chunk are encoded as they are.
CHUNK = 1 << 16
#: Words, and pairs of pieces, after which a Python process forgets those it has solved: some 100 MB together.
WORDS, PAIRS = 400_000, 400_000

#: Characters of a run that is worth remembering.
SHORT = 64

SPACE = "▁"
_LITERAL = "\udc81"  # stands for a SPACE character in the text itself; no valid text holds it
_RUN = re.compile(f" *[^ \n{SPACE}]+| +|\n|{SPACE}")
#: Where a run of the above begins: no piece reaches across.
_CUT = re.compile(f"(?<=[^ ])(?= )|(?<=[\n{SPACE}])|(?=[\n{SPACE}])")

#: A piece across an edge, by its start and end. Where no piece can reach across, both are the edge.
State = tuple[int, int]
Transfer = dict[State, set[State]]


def _marked(text: str) -> str:
    return text.replace(SPACE, _LITERAL).replace(" ", SPACE)


class _Solved(dict):
    """The ids of each run as packed 32-bit numbers, found when first asked for."""

    def __init__(self, solve: Callable[[str], bytes]):
        super().__init__()
        self.solve = solve

    def __missing__(self, run: str) -> bytes:
        ids = self.solve(run)
        if len(run) <= SHORT:
            if len(self) >= WORDS:
                self.clear()
            self[run] = ids
        return ids


class Pieces:
    """A BPE vocabulary with byte fallback, read from the bytes of a SentencePiece model.

    Where methods take a text with edges, it has the space in front that marks the start of a word.
    """

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = [sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i) for i in range(len(sp))]
        names = [sp.id_to_piece(i) for i in range(len(sp))]
        self.ids = {x: i for i, x in enumerate(names) if not special[i]}
        self.rank = {x: -sp.get_score(i) for x, i in self.ids.items()}
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        byte_of = {i: bytes([b]) for b, i in enumerate(self.bytes)}
        self.raw = [byte_of.get(i, x.replace(SPACE, " ").encode()) for i, x in enumerate(names)]
        self.begins = {x[:n] for x in self.ids for n in range(1, len(x) + 1)}
        self.longest = max(map(len, self.ids))
        if any("\n" in x or SPACE in x.lstrip(SPACE) for x in self.ids):
            raise ValueError("pieces of this vocabulary reach across words or lines")
        self.words = _Solved(self._solve)
        self.pairs: dict[str, dict[str, bool]] = {}  # by the left piece: which pieces may follow
        self.paired = 0

    def merged(self, text: str) -> list[str]:
        """Plain BPE: merge the neighbours that make the best piece, the leftmost first, until none do."""
        rank, never = self.rank.get, float("inf")
        parts = list(text)
        ranks = [rank(a + b, never) for a, b in zip(parts, parts[1:], strict=False)]
        while ranks and (best := min(ranks)) != never:
            i = ranks.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1] + parts[i], never)
            if i < len(ranks):
                ranks[i] = rank(parts[i] + parts[i + 1], never)
        return parts

    def allowed(self, left: str, right: str) -> bool:
        """Whether the piece ``right`` may follow ``left`` (or begin a run, if that is empty)."""
        return (right in self.ids or len(right) == 1) and self.merged(left + right) == ([left, right] if left else [right])

    def _reach(self, run: str, entry: State, stop: int) -> dict[int, int]:
        """The start of the piece that ends at each place, on allowed paths from ``entry``; no piece starts at ``stop`` or later.

        Only one path can lead from an entry to a place, as the text up to there has only one encoding.
        """
        start, at = entry
        came = {at: start}
        if self.paired > PAIRS:
            self.pairs.clear()
            self.paired = 0
        solved, begins, longest = self.pairs, self.begins, self.longest
        for at in range(at, stop):
            if at in came:
                left = run[came[at]:at]
                after = solved.get(left)
                if after is None:
                    after = solved[left] = {}
                for end in range(at + 1, min(at + longest, len(run)) + 1):
                    right = run[at:end]
                    if right not in begins and end > at + 1:
                        break
                    if end not in came:
                        fits = after.get(right)
                        if fits is None:
                            fits = after[right] = self.allowed(left, right)
                            self.paired += 1
                        if fits:
                            came[end] = at
        return came

    def _path(self, run: str, entry: State, leave: State) -> bytes:
        """The ids of the pieces from the end of ``entry`` to that of ``leave``, as packed 32-bit numbers."""
        came, pieces, end = self._reach(run, entry, leave[1]), [], leave[1]
        while end != entry[1]:
            pieces.append(run[came[end]:end])
            end = came[end]
        return self._ids(pieces[::-1])

    def _solve(self, run: str) -> bytes:
        """The ids of a whole run: short ones by plain merging, whose work grows with the square of the length."""
        marked = _marked(run)
        return self._ids(self.merged(marked)) if len(run) <= SHORT else self._path(marked, (0, 0), (len(run), len(run)))

    def _ids(self, pieces: list[str]) -> bytes:
        ids: list[int] = []
        for piece in pieces:
            known = self.ids.get(piece)
            ids += [known] if known is not None else [self.bytes[b] for b in piece.replace(_LITERAL, SPACE).encode()]
        return np.array(ids, np.int32).tobytes()

    def _cuts(self, text: str, start: int, stop: int) -> tuple[int, int] | None:
        """The first and last place from ``start`` to ``stop`` that no piece reaches across; the ends of the text are such places."""
        first = 0 if start == 0 else found.start() if (found := _CUT.search(text, start)) else len(text)
        if first > stop:
            return None
        return first, next(at for at in range(stop, first - 1, -1) if at in (first, len(text)) or _CUT.match(text, at))

    def transfer(self, text: str, start: int, stop: int) -> Transfer:
        """For each piece that may lie across ``start`` the pieces across ``stop`` that it leads to."""
        run, cuts = _marked(text), self._cuts(text, start, stop)
        entries = [(start, start)] if cuts and cuts[0] == start else [
            (a, b) for a in range(max(0, start - self.longest), start) for b in range(start, min(a + self.longest, len(run)) + 1)
            if run[a:b] in self.ids or b == a + 1]

        def leads_to(entry: State) -> set[State]:
            return {(a, b) for b, a in self._reach(run, entry, stop).items() if b >= stop}
        if not cuts:
            return {entry: leads_to(entry) for entry in entries}
        first, last = cuts
        after = {(stop, stop)} if last == stop else leads_to((last, last))
        return {entry: after for entry in entries if first in self._reach(run, entry, first)}

    def trace(self, text: str, start: int, stop: int, entry: State, leave: State) -> bytes:
        """The ids from the end of ``entry``, a piece across ``start``, to that of ``leave``, one across ``stop``."""
        run, cuts = _marked(text), self._cuts(text, start, stop)
        if not cuts:
            return self._path(run, entry, leave)
        first, last = cuts
        return self._path(run, entry, (first, first)) + self.packed(text[first:last]) + self._path(run, (last, last), leave)

    def packed(self, text: str) -> bytes:
        """The ids of whole runs, as packed 32-bit numbers."""
        return b"".join(map(self.words.__getitem__, _RUN.findall(text)))

    def encode(self, text: str | None) -> list[int]:
        """The ids of a text; empty for null or empty ones. White space and every character are kept."""
        return np.frombuffer(self.packed(" " + text), np.int32).tolist() if text else []

    def raw_text(self, ids: list[int]) -> bytes:
        """The bytes that ids stand for, with the space in front of the text."""
        return b"".join(map(self.raw.__getitem__, ids))

    def decode(self, ids: list[int]) -> str:
        """The text of ids: the exact inverse of ``encode``."""
        return self.raw_text(ids).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def encoder(model: bytes) -> Pieces:
    """One encoder per Python process, which all its tasks share with the words that it has solved."""
    return Pieces(model)


def combined(left: Transfer, right: Transfer) -> Transfer:
    """The transfer matrix of two neighbouring chunks."""
    return {entry: {z for state in after for z in right.get(state, ())} for entry, after in left.items()}


def edges(transfers: list[Transfer]) -> list[State]:
    """The piece of the encoding across each edge of a text's chunks, from its start to its end."""
    rest = reduce(lambda done, step: [combined(step, done[0]), *done], reversed(transfers[:-1]), [transfers[-1]])
    path = [next(iter(rest[0]))]
    for step, after in zip(transfers, [*rest[1:], None], strict=True):
        path.append(next(s for s in step[path[-1]] if after is None or after.get(s)))
    return path


def _lists(values: list[bytes]) -> pa.ListArray:
    offsets = np.cumsum([0, *(len(x) // 4 for x in values)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(values), np.int32)))


def encode_documents(docs: DataFrame, text_col: str = "text", model: str | None = None, chunk: int = CHUNK) -> DataFrame:
    """The columns of ``docs`` but the text, and ids, n_tokens and exact (whether the ids decode to the text).

    ``model`` is the path of a SentencePiece BPE model; by default ``MODEL`` in the folder TOKENIZER_DIR.
    Null and empty texts have no ids. Repeated rows each return. A clashing column of ``docs`` gives way.
    """
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as f:
        data = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(data)
        for batch in batches:
            ids, exact = [], []
            for text in batch.column(1).to_pylist():
                ids.append(pieces.packed(" " + text) if text else b"")
                exact.append(not text or pieces.raw_text(np.frombuffer(ids[-1], np.int32).tolist()) == (" " + text).encode())
            yield pa.record_batch([batch.column(0), _lists(ids), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(exact, pa.bool_())], names)

    names = ["row", "ids", "n_tokens", "exact"]
    rest = docs.drop(text_col, *names[1:])
    rows = docs.select(packed(docs.select(*rest.columns)).alias("row"), docs[text_col].alias("text"))
    long = F.coalesce(F.length("text") > chunk, F.lit(False))
    shape = rows.select("row", F.array(F.lit(0)).alias("ids"), F.lit(0).cast("long").alias("n_tokens"), F.lit(True).alias("exact"))
    short = rows.where(~long).mapInArrow(run, shape.schema)
    return short.unionByName(_encode_long(rows.where(long), data, chunk)).select("row.*", *names[1:])


def _encode_long(rows: DataFrame, data: bytes, chunk: int) -> DataFrame:
    """The same for texts of several chunks: each chunk is a row, and no task holds a whole text but to cut it."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        margin = encoder(data).longest + 1
        for batch in batches:
            for uid, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                text = " " + text
                for k, start in enumerate(range(0, len(text), chunk)):
                    begin = max(0, start - margin)
                    part = text[begin:start + chunk + margin]
                    yield pa.record_batch([pa.array([x]) for x in (uid, k, start - begin, min(start + chunk, len(text)) - begin, part)], names)

    def transfers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uid, k, start, stop, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                at = k * chunk - start  # states are told by their place in the whole text
                flat = [at + x for entry, after in encoder(data).transfer(text, start, stop).items() for leave in after for x in (*entry, *leave)]
                yield pa.record_batch([pa.array([uid]), pa.array([k]), pa.array([flat], pa.list_(pa.int64()))], ["uid", "k", "states"])

    def across(group: pd.DataFrame) -> pd.DataFrame:
        steps: list[Transfer] = []
        for states in group.sort_values("k")["states"]:
            steps.append({})
            for a, b, c, d in np.reshape(states, (-1, 4)).tolist():
                steps[-1].setdefault((a, b), set()).add((c, d))
        path = edges(steps)
        return pd.DataFrame([(group["uid"].iloc[0], k, *entry, *leave) for k, (entry, leave) in enumerate(zip(path, path[1:], strict=False))],
                            columns=["uid", "k", "a", "b", "c", "d"])

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(data)
        for batch in batches:
            for uid, k, start, stop, text, *states in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                a, b, c, d = (x - k * chunk + start for x in states)
                ids = pieces.trace(text, start, stop, (a, b), (c, d))
                exact = pieces.raw_text(np.frombuffer(ids, np.int32).tolist()) == text[b:d].encode()
                yield pa.record_batch([pa.array([uid]), pa.array([k]), _lists([ids]), pa.array([exact])], ["uid", "k", "ids", "exact"])

    names = ["uid", "k", "start", "stop", "text"]
    known = stored(rows.withColumn("uid", F.monotonically_increasing_id()), "long_texts")
    chunks = stored(known.select("uid", "text").mapInArrow(cut, "uid long, k long, start long, stop long, text string"), "text_chunks")
    spread = chunks.repartition("uid", "k")
    states = spread.mapInArrow(transfers, "uid long, k long, states array<long>").groupBy("uid").applyInPandas(
        across, "uid long, k long, a long, b long, c long, d long")
    traced = chunks.join(states, ["uid", "k"]).select(*names, "a", "b", "c", "d").mapInArrow(trace, "uid long, k long, ids array<int>, exact boolean")
    whole = traced.groupBy("uid").agg(F.array_sort(F.collect_list(F.struct("k", "ids"))).alias("parts"), F.every("exact").alias("exact"))
    ids = F.flatten(F.col("parts.ids"))
    return known.select("uid", "row").join(whole, "uid").select("row", ids.alias("ids"), F.size(ids).cast("long").alias("n_tokens"), "exact")
