"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook.

The nearest entry is found in a geometric near-neighbour access tree. Each node has a few entries as
split points; every other entry belongs to the subtree of its nearest split point. A node knows, for
each split point and each subtree, the range of distances between them. By the triangle inequality,
the distances from a query to the split points then rule out whole subtrees. All final comparisons
are made on whole numbers, so equal distances are found to be equal.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import packed

PARTS, ENTRIES, SCALE = 16, 64, 256
#: Values under this bound have squared distances that fit 64 bits; others are computed with unbounded integers.
_SMALL = 1 << 26
_LEAF = 8
#: Relative error that rounded distances stay well below.
_SLACK = 1e-9
_HALF = 1 << 62


def whole(values: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """floor(scale * value), exact at every size."""
    scaled = np.floor(values.astype(np.float64) * scale)
    if scaled.size and np.abs(scaled).max() >= _SMALL:
        return np.array([int(x) for x in scaled.ravel()], object).reshape(scaled.shape)
    return scaled.astype(np.int64)


def _squares(queries: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances, a row for each query."""
    return ((queries[:, None, :] - entries[None, :, :]) ** 2).sum(-1)


def _roots(squares: np.ndarray) -> np.ndarray:
    return np.sqrt(squares.astype(np.float64))


class EntryTree:
    """Finds the nearest of ``entries`` (whole numbers, a row each) for many queries at once."""

    def __init__(self, entries: np.ndarray, ids: np.ndarray | None = None):
        self.entries, self.ids = entries, np.arange(len(entries)) if ids is None else ids
        self.splits: list[int] = []
        if len(self.ids) > _LEAF:
            self._split(math.isqrt(len(self.ids)))

    def _split(self, count: int) -> None:
        own = self.entries[self.ids]
        near = _squares(own, own[:1])[:, 0]
        chosen = [0]
        while len(chosen) < count and near.max() > 0:  # the next split point is far from all others
            chosen.append(int(near.argmax()))
            near = np.minimum(near, _squares(own, own[chosen[-1:]])[:, 0])
        if len(chosen) < 2:  # all entries are equal
            return
        self.splits = [int(self.ids[i]) for i in chosen]
        squares = _squares(own, own[chosen])
        child, away = squares.argmin(1), _roots(squares)
        rest = ~np.isin(np.arange(len(own)), chosen)
        self.children = [EntryTree(self.entries, self.ids[rest & (child == k)]) for k in range(len(chosen))]
        members = [away[rest & (child == k)] for k in range(len(chosen))]
        #: Row: split point; column: subtree. Empty subtrees are never entered.
        self.low = np.array([x.min(0) if len(x) else np.full(len(chosen), np.inf) for x in members]).T * (1 - _SLACK)
        self.high = np.array([x.max(0) if len(x) else np.full(len(chosen), -np.inf) for x in members]).T * (1 + _SLACK)

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of each query's nearest entry, the lowest among equally near ones, and the squared distance."""
        found = np.full(len(queries), self.ids[0])
        best = _squares(queries, self.entries[self.ids[:1]])[:, 0]
        self._search(queries, np.arange(len(queries)), found, best)
        return found, best

    def _search(self, queries: np.ndarray, rows: np.ndarray, found: np.ndarray, best: np.ndarray) -> None:
        own = self.splits or self.ids
        squares = _squares(queries[rows], self.entries[own])
        for k, entry in enumerate(own):
            better = (squares[:, k] < best[rows]) | ((squares[:, k] == best[rows]) & (entry < found[rows]))
            found[rows[better]], best[rows[better]] = entry, squares[better, k]
        if not self.splits:
            return
        home, away = squares.argmin(1), _roots(squares)
        for first in (True, False):  # the subtree of the nearest split point first, as it shrinks the radius for the others
            for k, child in enumerate(self.children):
                radius = _roots(best[rows]) * (1 + _SLACK)
                apart = np.maximum(self.low[:, k] - away * (1 + _SLACK), away * (1 - _SLACK) - self.high[:, k]).max(1)
                enter = ((home == k) == first) & (apart <= radius)
                if len(child.ids) and enter.any():
                    child._search(queries, rows[enter], found, best)


def _parts(vectors: pa.Array, parts: int, scale: int) -> np.ndarray:
    """Whole numbers by vector, part and position."""
    rows = len(vectors)
    return whole(vectors.flatten().to_numpy(zero_copy_only=False), scale).reshape(rows, parts, -1)


def _entry_sums(vectors: DataFrame, books: list[np.ndarray], scale: int) -> DataFrame:
    """(cell, high, low, n): for each codebook value, the sum over the vectors assigned to it (high * 2^62 + low) and their number."""
    parts, width = len(books), books[0].shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [EntryTree(b) for b in books]
        sums: dict[int, int] = {}
        counts: dict[int, int] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            values = _parts(batch.column(0), parts, scale)
            for p, tree in enumerate(trees):
                found, _ = tree.nearest(values[:, p])
                for entry in np.unique(found).tolist():
                    here = values[found == entry, p]
                    for i, total in enumerate(here.sum(0).tolist()):
                        cell = (p * ENTRIES + entry) * width + i
                        sums[cell], counts[cell] = sums.get(cell, 0) + total, counts.get(cell, 0) + len(here)
        split = [divmod(x, _HALF) for x in sums.values()]
        yield pa.record_batch([pa.array(list(sums), pa.int32()), *(pa.array([Decimal(x[k]) for x in split], pa.decimal128(38, 0)) for k in (0, 1)),
                               pa.array(list(counts.values()), pa.int64())], ["cell", "high", "low", "n"])

    return vectors.mapInArrow(run, "cell int, high decimal(38,0), low decimal(38,0), n long")


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, rounds: int = 2, scale: int = SCALE) -> list[np.ndarray]:
    """The codebook of each part, fitted to all of ``vectors`` (id, vector; see ``usable``).

    A codebook starts as the parts of the vectors with the smallest ids. Each round assigns every
    part to its nearest entry, then moves the entry to the floor of the mean of its parts.
    """
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").select("vector").limit(ENTRIES).collect()
    if not first:
        return []
    start = _parts(pa.array([r.vector for r in first], pa.list_(pa.float64())), parts, scale)
    books = [start[:, p].copy() for p in range(parts)]
    for _ in range(rounds):
        width = books[0].shape[1]
        cells = _entry_sums(vectors.select("vector"), books, scale).groupBy("cell").agg(F.sum("high"), F.sum("low"), F.sum("n")).collect()
        moved = [b.astype(object) for b in books]
        for cell, high, low, n in cells:
            entry, i = divmod(cell, width)
            moved[entry // ENTRIES][entry % ENTRIES, i] = (int(high) * _HALF + int(low)) // n
        books = [m if max(abs(x) for x in m.ravel()) >= _SMALL else m.astype(np.int64) for m in moved]
    return books


def digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all codebook values in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(str(int(x)) for b in books for x in b.ravel()).encode()).hexdigest()


def usable(vectors: DataFrame, id_col: str, vector_col: str, parts: int = PARTS) -> DataFrame:
    """(id, vector, row) of the rows whose vector can be coded; ``row`` holds all other columns.

    Left out are null and empty vectors, those that hold a null, a NaN or an infinite value, and
    those of another length than the one with the smallest id.
    """
    vector = vectors[vector_col]
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = vectors.select(vectors[id_col].alias("id"), vector.alias("vector"), packed(vectors.drop(vector_col)).alias("row")).where((F.size(vector) > 0) & ~bad)
    first = kept.select("id", "vector").orderBy(F.col("id").asc_nulls_last(), "vector").first()
    length = len(first.vector) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} values can't be cut into {parts} equal parts")
    return kept.where(F.size("vector") == length)


def encode(vectors: DataFrame, books: list[np.ndarray], scale: int = SCALE) -> DataFrame:
    """``row``, ``code`` and ``error`` of each of ``vectors`` (as ``usable`` returns them).

    The code has two hex digits for each part. The error is the squared distance to the entries over
    all parts, null if it doesn't fit a long. Repeated rows each return.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [EntryTree(b) for b in books]
        for batch in batches:
            if not batch.num_rows:
                continue
            values = _parts(batch.column(1), len(books), scale)
            found = [tree.nearest(values[:, p]) for p, tree in enumerate(trees)]
            digits = np.stack([x[0] for x in found], 1).astype(np.uint8).tobytes().hex()
            errors = sum(x[1].astype(object) for x in found)
            size = 2 * len(books)
            yield pa.record_batch([batch.column(0), pa.array([digits[i:i + size] for i in range(0, len(digits), size)], pa.string()),
                                   pa.array([x if x < 1 << 63 else None for x in errors.tolist()], pa.int64())], ["row", "code", "error"])

    rows = vectors.select("row", "vector")
    return rows.mapInArrow(run, rows.select("row", F.lit("").alias("code"), F.lit(None).cast("long").alias("error")).schema)


def errors_by(coded: DataFrame, column: str) -> DataFrame:
    """Add ``group_error``, the sum of ``error`` over all rows with the same ``column`` (nulls together); null beyond a long."""
    sums = coded.groupBy(F.col(column).alias("_same")).agg(F.try_sum("error").alias("group_error"))
    return coded.join(sums, F.col(column).eqNullSafe(F.col("_same"))).drop("_same")
