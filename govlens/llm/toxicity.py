"""Toxicity scores from a bidirectional gated recurrent network over windows of words.

Each word enters as its own log-odds of standing in a toxic text and those of the character 5-grams that begin
in it, so that unseen forms of an insult still tell. Attention pools the states of a window. A text is as toxic as its
most toxic window; windows overlap by half and cover the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import packed

#: Labelled documents that the model learns from, at most.
SAMPLE = 4000
LONGEST = 50_000
#: A fifth of the documents (by the checksum of their id) is never learned from.
FOLDS = 5
WINDOW, STRIDE = 32, 16
STATE = 8
TURNS = 24
#: Characters that are scored at once.
SLICE = 1_000_000
_GAP = re.compile(r"\s")
_CELLS = 1 << 18
_BATCH = 4096

_rng = np.random.default_rng(0)
_PLACES = _rng.integers(1, 1 << 62, 64, np.uint64) | np.uint64(1)
_CLEAN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def _grams(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of a text: the start of each word, the cell of each word, and the cell of the 5-gram at each character."""
    data = np.frombuffer((text or "").encode().translate(_CLEAN) + b" " * 5, np.uint8).astype(np.uint64)
    inside = data != 32
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    n = len(data) - 4
    grams = sum(data[i:n + i] * _PLACES[i] for i in range(5)) >> np.uint64(40)
    if not len(starts):
        return starts, starts, grams.astype(np.int64) % _CELLS
    offset = np.arange(len(data)) - np.repeat(np.concatenate(([0], starts[1:])), np.diff(np.concatenate(([0], starts[1:], [len(data)]))))
    offset[:starts[1] if len(starts) > 1 else None] -= starts[0]
    words = np.add.reduceat(np.where(inside, data * _PLACES[offset % 64], np.uint64(0)), starts) >> np.uint64(40)
    return starts, words.astype(np.int64) % _CELLS, grams.astype(np.int64) % _CELLS


def _inputs(text: str | None, odds: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """A row per word: its log-odds and the greatest and mean log-odds of its 5-grams."""
    starts, words, grams = _grams(text)
    if not len(starts):
        return np.zeros((1, 3), np.float32)
    at = odds[1][grams]
    size = np.diff(np.append(starts, len(grams)))
    return np.stack([odds[0][words], np.maximum.reduceat(at, starts), np.add.reduceat(at, starts) / size], 1)


def _windows(inputs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(step, window, input) of all windows of all texts, which steps are filled, and the text of each window."""
    first = [np.arange(0, max(1, len(x) - WINDOW + STRIDE), STRIDE) for x in inputs]
    base = np.cumsum([0, *map(len, inputs)])
    owner = np.repeat(np.arange(len(inputs)), list(map(len, first)))
    at = np.concatenate(first)[None] + np.arange(WINDOW)[:, None]
    filled = at < np.array(list(map(len, inputs)))[owner]
    rows = np.concatenate(inputs).astype(np.float32)
    return rows[np.minimum(at + base[owner], len(rows) - 1)], filled, owner


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Network:
    """The recurrent network; ``weights`` are float32 arrays by name."""

    def __init__(self, seed: int = 1):
        rng, h = np.random.default_rng(seed), STATE

        def draw(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {f"{name}{side}": x for side in "fb" for name, x in (("W", draw(3, 3 * h)), ("U", draw(h, 3 * h)), ("c", np.zeros(3 * h, np.float32)))}
        self.weights |= {"A": draw(2 * h, h), "v": draw(h), "w": draw(2 * h), "bias": np.zeros(1, np.float32)}

    def _run(self, x: np.ndarray, filled: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        w, u, c = (self.weights[n + side] for n in "WUc")
        given, h, n = x @ w + c, np.zeros((x.shape[1], STATE), np.float32), STATE
        states, kept = np.empty((*x.shape[:2], STATE), np.float32), []
        for t in range(len(x)):
            own = h @ u
            gates = _sigmoid(given[t, :, :2 * n] + own[:, :2 * n])
            new = np.tanh(given[t, :, 2 * n:] + gates[:, n:] * own[:, 2 * n:])
            hold = np.where(filled[t][:, None], gates[:, :n], 1)  # an empty step leaves the state as it is
            kept.append((h, own, gates, new, hold))
            states[t] = h = new + hold * (h - new)
        return states, kept

    def logits(self, x: np.ndarray, filled: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The log-odds of each window, and what ``gradients`` needs."""
        forth, kept_f = self._run(x, filled, "f")
        back, kept_b = self._run(x[::-1], filled[::-1], "b")
        states = np.concatenate((forth, back[::-1]), 2)
        mixed = np.tanh(states @ self.weights["A"])
        share = np.where(filled, np.exp(np.clip(mixed @ self.weights["v"], -30, 30)), 0) + 1e-9
        share /= share.sum(0)
        pooled = (share[..., None] * states).sum(0)
        return pooled @ self.weights["w"] + self.weights["bias"][0], (x, kept_f, kept_b, states, mixed, share, pooled)

    def gradients(self, kept: tuple, slope: np.ndarray) -> dict[str, np.ndarray]:
        """The gradient of the loss for all weights, from its slope at each logit."""
        x, kept_f, kept_b, states, mixed, share, pooled = kept
        out = {"w": pooled.T @ slope, "bias": slope.sum(keepdims=True)}
        to_pooled = slope[:, None] * self.weights["w"]
        to_share = (states * to_pooled).sum(2)
        to_raw = share * (to_share - (share * to_share).sum(0))
        out["v"] = np.einsum("tbh,tb->h", mixed, to_raw)
        to_mixed = to_raw[..., None] * self.weights["v"] * (1 - mixed ** 2)
        out["A"] = np.einsum("tbi,tbj->ij", states, to_mixed)
        to_states = share[..., None] * to_pooled + to_mixed @ self.weights["A"].T
        out |= self._back(x, kept_f, to_states[..., :STATE], "f")
        return out | self._back(x[::-1], kept_b, to_states[::-1, :, STATE:], "b")

    def _back(self, x: np.ndarray, kept: list, to_states: np.ndarray, side: str) -> dict[str, np.ndarray]:
        u, n = self.weights["U" + side], STATE
        dw, du, dc = np.zeros((3, 3 * n)), np.zeros((n, 3 * n)), np.zeros(3 * n)
        later = np.zeros_like(to_states[0])
        for t in range(len(x) - 1, -1, -1):
            h, own, gates, new, hold = kept[t]
            at = to_states[t] + later
            to_new = at * (1 - hold) * (1 - new ** 2)
            to_hold = np.where(hold == 1, 0, at * (h - new)) * gates[:, :n] * (1 - gates[:, :n])
            to_reset = to_new * own[:, 2 * n:] * gates[:, n:] * (1 - gates[:, n:])
            given = np.concatenate((to_hold, to_reset, to_new), 1)
            ahead = np.concatenate((to_hold, to_reset, to_new * gates[:, n:]), 1)
            dw, du, dc = dw + x[t].T @ given, du + h.T @ ahead, dc + given.sum(0)
            later = at * hold + ahead @ u.T
        return {"W" + side: dw, "U" + side: du, "c" + side: dc}


def _odds(texts: list[str | None], toxic: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Log-odds tables for words and 5-grams: for new texts, and for clean and toxic texts that were counted themselves."""
    seen = np.zeros((2, 2, _CELLS))  # by word or 5-gram, and by label: the number of texts
    for text, label in zip(texts, toxic, strict=True):
        for kind, cells in enumerate(_grams(text)[1:]):
            seen[kind, label, np.unique(cells)] += 1
    n = np.bincount(toxic, minlength=2) + 1.0
    out = []
    for own in (np.zeros(2), np.array([1, 0]), np.array([0, 1])):
        less = np.maximum(seen - own[None, :, None], 0)
        out.append(tuple((np.log((x[1] + 0.3 * n[1] / n.sum()) / n[1]) - np.log((x[0] + 0.3 * n[0] / n.sum()) / n[0])).astype(np.float32) for x in less))
    return out


class Model:
    """Log-odds tables and network, fitted to texts with labels 0 and 1."""

    def __init__(self, texts: list[str | None], toxic: np.ndarray):
        self.odds, own_clean, own_toxic = _odds(texts, toxic)
        self.network = Network()
        if not 0 < toxic.sum() < len(toxic):  # nothing to tell apart
            self.network.weights["w"][:] = 0
            self.network.weights["bias"][:] = 5 if toxic.sum() else -5
            return
        inputs = [_inputs(t, own_toxic if y else own_clean) for t, y in zip(texts, toxic, strict=True)]
        x, filled, owner = _windows(inputs)
        level = x[..., :2].max((0, 2))  # at first, the window with the strongest input stands for a text
        rng, weights = np.random.default_rng(3), self.network.weights
        mean, square = ({k: np.zeros_like(v, np.float64) for k, v in weights.items()} for _ in range(2))
        step = 0
        for turn in range(TURNS):
            if turn and turn % 6 == 0:
                level = self._levels(x, filled)
            order = np.lexsort((-level, owner))
            best = order[np.concatenate(([True], owner[order][1:] != owner[order][:-1]))]
            chosen = rng.permutation(best)
            for part in np.array_split(chosen, max(1, len(chosen) // 256)):
                logit, kept = self.network.logits(x[:, part], filled[:, part])
                slope = (_sigmoid(logit) - toxic[owner[part]]) / len(part)
                step += 1
                for k, g in self.network.gradients(kept, slope.astype(np.float32)).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g ** 2
                    weights[k] -= (0.02 * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)

    def _levels(self, x: np.ndarray, filled: np.ndarray) -> np.ndarray:
        return np.concatenate([self.network.logits(x[:, i:i + _BATCH], filled[:, i:i + _BATCH])[0] for i in range(0, x.shape[1], _BATCH)])

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """For each text the chance that its most toxic window is toxic."""
        best = np.full(len(texts), -np.inf)
        held: list[tuple[int, str]] = []

        def score() -> None:
            x, filled, owner = _windows([_inputs(part, self.odds) for _, part in held])
            np.maximum.at(best, np.array([i for i, _ in held])[owner], self._levels(x, filled))
            held.clear()
        size = 0
        for i, text in enumerate(texts):  # some slices at a time, to bound the memory
            for part in _slices(text or ""):
                if held and size + len(part) > SLICE:
                    score()
                    size = 0
                held.append((i, part))
                size += len(part)
        if held:
            score()
        return _sigmoid(best)


def _slices(text: str, size: int | None = None) -> Iterator[str]:
    """A text in slices that overlap by at least a window, so that each window of words lies whole in one of them."""
    size, start = size or SLICE, 0
    while len(text) - start > size:
        gap = _GAP.search(text, start + size)
        stop = gap.start() if gap else len(text)
        yield text[start:stop]
        if stop == len(text):
            return
        start += max(len(text[start:stop].rsplit(None, WINDOW)[0]), size // 2)
    yield text[start:]


def held_out(ids: DataFrame, id_col: str = "doc_id"):
    """Whether a document is kept from the training."""
    return F.coalesce(F.crc32(ids[id_col].cast("string")) % FOLDS == 0, F.lit(False))


def fit(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Model:
    """A model of up to ``SAMPLE`` labelled documents outside the held-out fifth; rows without a label don't count.

    Texts of over ``LONGEST`` characters aren't learned from, as all that are go through the driver.
    """
    known = labels.where(labels[label_col].isin(0, 1) & labels[id_col].isNotNull() & ~held_out(labels, id_col))
    chosen = (known.select(labels[id_col].alias("id"), labels[label_col].cast("int").alias("toxic"))
              .orderBy(F.xxhash64("id"), "toxic").limit(SAMPLE))
    rows = (documents.select(documents[id_col].alias("own_id"), documents[text_col].alias("text")).where(F.coalesce(F.length("text"), F.lit(0)) <= LONGEST)
            .join(F.broadcast(chosen), F.col("own_id") == F.col("id")).select("id", "text", "toxic").toArrow().sort_by("id"))
    return Model(rows["text"].to_pylist(), rows["toxic"].to_numpy().astype(np.int64))


def toxicity(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``row`` (the other columns of ``docs``) and ``score`` from 0 to 1. Null and empty texts are scored as one blank word; repeated rows each return."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(model.scores(batch.column(1).to_pylist()))], ["row", "score"])

    rows = docs.select(packed(docs.drop(text_col)).alias("row"), docs[text_col].alias("text"))
    return rows.mapInArrow(run, rows.select("row", F.lit(0.0).alias("score")).schema)


def without_toxic(docs: DataFrame, documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score under one half, by a model fitted to the labelled ``documents``."""
    copies = docs.select(packed(docs).alias("row"), docs[text_col].alias("text"))
    return toxicity(copies, fit(documents, labels, id_col, text_col)).where("score < 0.5").select("row.row.*")
