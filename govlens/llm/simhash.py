"""Near-duplicate documents by 64-bit SimHash fingerprints that differ in a few bits.

The search follows the generalised pigeonhole principle: if the 64 bits fall into m parts with
thresholds that sum to the allowed distance - m + 1, then two fingerprints within that distance
agree within its threshold in at least one part. Bits that vary together share a part, because
splitting them would leave parts that tell few fingerprints apart. Thresholds are allotted by
dynamic programming on the number of candidates that each part would give.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.graph import components, stored
from .rows import packed, row_ref

BITS = 64
#: A bucket of more fingerprints than this isn't compared pair by pair, see ``_crowded_links``.
CROWDED = 64
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The SimHash of a text: a bit is set if over half of the hashed word shingles set it.

    A-Z count as a-z, words end at ASCII white space. Repeated shingles count as often as they
    occur. A text of fewer words is one shingle; without words the fingerprint is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    starts, ends = starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist()
    digest, votes = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, len(starts), _BLOCK):
        part = [digest(joined[a:b], seed) for a, b in zip(starts[at:at + _BLOCK], ends[at:at + _BLOCK], strict=True)]
        votes += _bits(np.array(part, np.uint64)).sum(0, dtype=np.int64)
    return int(sum(1 << i for i in np.flatnonzero(2 * votes > len(starts)).tolist()))


def _bits(values: np.ndarray) -> np.ndarray:
    """A row of 64 zeros and ones for each value, lowest bit first."""
    return np.unpackbits(values.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, BITS)


def fingerprints(docs: DataFrame, text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``row`` (all columns of ``docs`` but the text) and its ``fp``, the fingerprint as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.record_batch([batch.column(0), pa.array(fps)], ["row", "fp"])

    rest = docs.drop(text_col)
    rows = docs.select(packed(rest).alias("row"), docs[text_col].alias("text"))
    return rows.mapInArrow(run, rows.select("row", F.lit(0).cast("long").alias("fp")).schema)


def _statistics(fps: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints and how many of them set each pair of bits, over all of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            bits = _bits(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)).astype(np.float32)
            count, both = count + len(bits), both + bits.T @ bits
        cells = np.append(both.ravel(), count)
        yield pa.record_batch([pa.array(np.arange(len(cells), dtype=np.int32)), pa.array(cells)], ["cell", "n"])

    cells = np.zeros(BITS * BITS + 1)
    for row in fps.select("fp").mapInArrow(run, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        cells[row.cell] = row.n
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def group_bits(count: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into equal parts so that correlated bits share one."""
    share = both / max(count, 1)
    p = np.diag(share)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    tie = np.abs((share - np.outer(p, p)) / np.outer(spread, spread))
    left, groups = set(range(BITS)), []
    for k in range(parts):
        size = len(left) // (parts - k)
        group = [min(left, key=lambda i: (-tie[i, list(left)].sum(), i))]
        left.remove(group[0])
        while len(group) < size:
            group.append(min(left, key=lambda i: (-tie[i, group].sum(), i)))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def _cost(bits: list[int], threshold: int, count: int, both: np.ndarray) -> float:
    """Rows to write plus pairs to compare if ``bits`` may differ in up to ``threshold`` places."""
    if threshold < 0:
        return 0.0
    p = np.diag(both)[bits] / max(count, 1)
    near = np.zeros(threshold + 1)  # chance that two fingerprints differ in 0, 1, ... of the bits
    near[0] = 1
    for differ in 2 * p * (1 - p):
        near = near * (1 - differ) + np.concatenate(([0], near[:-1])) * differ
    variants = sum(len(list(combinations(bits, d))) for d in range(threshold + 1))
    return count * (1 + variants) + near.sum() * count * count


def allot(distance: int, count: int, both: np.ndarray) -> list[tuple[list[int], int]]:
    """The parts and thresholds that cost least, among all numbers of parts up to ``distance`` + 1.

    For each number of parts, dynamic programming finds the thresholds (-1: the part isn't
    searched) that sum to ``distance`` - parts + 1 at the lowest cost.
    """
    best: tuple[float, list[tuple[list[int], int]]] = (float("inf"), [])
    for parts in range(1, distance + 2):
        plans: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
        for bits in group_bits(count, both, parts):
            longer: dict[int, tuple[float, list[tuple[list[int], int]]]] = {}
            for total, (cost, plan) in plans.items():
                for t in range(-1, distance + 1):
                    new = cost + _cost(bits, t, count, both)
                    if new < longer.get(total + t, (float("inf"),))[0]:
                        longer[total + t] = (new, [*plan, (bits, t)] if t >= 0 else plan)
            plans = longer
        best = min(best, plans[distance - parts + 1], key=lambda x: x[0])
    return best[1]


def _keys(fps: DataFrame, plan: list[tuple[list[int], int]], probes: bool) -> DataFrame:
    """(part, key, fp): the bits of each part, for probes also with up to its threshold flipped."""
    rows = []
    for k, (bits, threshold) in enumerate(plan):
        mask = _signed(sum(1 << b for b in bits))
        flips = [_signed(sum(1 << b for b in c)) for d in range(threshold + 1 if probes else 1) for c in combinations(bits, d)]
        own = F.col("fp").bitwiseAND(F.lit(mask))
        rows.append(_variants(k, own, flips))
    return fps.select("fp", F.inline(F.concat(*rows)))


def _variants(part: int, own: Column, flips: list[int]) -> Column:
    return F.transform(F.array(*map(F.lit, flips)), lambda x: F.struct(F.lit(part).alias("part"), own.bitwiseXOR(x).alias("key")))


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def links(fps: DataFrame, distance: int = 2) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints (column fp) within ``distance`` bits, an even number."""
    if distance % 2:
        raise ValueError("distance must be even")
    count, both = _statistics(fps)
    plan = allot(distance, max(count, 1), both)
    index = stored(_keys(fps, plan, probes=False), "simhash_index")
    probes = _keys(fps, plan, probes=True) if any(t for _, t in plan) else index
    sizes = index.groupBy("part", "key").count()
    crowded = stored(sizes.where(F.col("count") > CROWDED).select("part", "key"), "simhash_crowded")
    pairs = (probes.join(crowded, ["part", "key"], "left_anti").select("part", "key", F.col("fp").alias("a"))
             .join(index.select("part", "key", F.col("fp").alias("b")), ["part", "key"])
             .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)))
    close = _crowded_links(probes.unionByName(index).join(crowded, ["part", "key"], "left_semi").select("fp").distinct(), distance)
    return pairs.select("a", "b").union(close)


def _crowded_links(fps: DataFrame, distance: int) -> DataFrame:
    """Edges that connect fingerprints within ``distance`` bits, in rows that grow with their number alone.

    Two values differ in at most an even number d of bits if and only if some value lies within
    d/2 bits of both. Each fingerprint is listed under every value within d/2 bits, and all that
    meet there are tied to the smallest: a group of n near copies gives a multiple of n rows.
    """
    near = [_signed(sum(1 << b for b in c)) for d in range(distance // 2 + 1) for c in combinations(range(BITS), d)]
    meets = fps.select("fp", F.explode(F.transform(F.array(*map(F.lit, near)), lambda x: F.col("fp").bitwiseXOR(x))).alias("at"))
    least = stored(meets.groupBy("at").agg(F.min("fp").alias("a"), F.max("fp").alias("z")).where("a != z").select("at", "a"), "simhash_meets")
    return meets.join(least, "at").where("fp != a").select("a", F.col("fp").alias("b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, distance: int = 2) -> DataFrame:
    """Each document with its fingerprint and the group of documents it is linked to.

    Documents whose fingerprints differ in at most ``distance`` (even) bits are linked; a group is
    everything reachable over links. Returns ``row`` (the other columns of ``docs`` as a struct),
    ``fp``, ``root`` (the group's smallest fingerprint) and ``component_id``, the smallest id in the group. Equal fingerprints are gathered first,
    so the search sees each once. Null and empty texts have fingerprint 0 and are linked to each
    other; null ids are never a group's smallest unless it has no other; repeated rows each return.
    """
    rows = stored(fingerprints(docs, text_col, shingle), "simhash_rows")
    distinct = stored(rows.groupBy("fp").agg(F.min(f"row.{id_col}").alias("least")), "simhash_distinct")
    roots = components(links(distinct.select("fp"), distance))
    joined = distinct.join(roots, distinct["fp"] == roots["node"], "left").select("fp", "least", F.coalesce("root", "fp").alias("root"))
    groups = joined.groupBy("root").agg(F.min("least").alias("component_id"))
    named = stored(joined.join(groups, "root").select("fp", "root", "component_id"), "simhash_groups")
    return rows.join(named, "fp").select("row", "fp", "root", "component_id")


def representatives(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    distance: int = 2) -> DataFrame:
    """``docs`` with one document of each group: that with the smallest id, null ids last.

    Ids needn't be unique: documents that share one but aren't near duplicates are all kept.
    """
    ref = row_ref(docs[id_col], docs[text_col]).alias("ref")
    found = near_duplicates(docs.select(docs[id_col].alias("id"), ref, docs[text_col].alias("text")), "id", "text", shingle, distance)
    best = found.groupBy("root").agg(F.min(F.struct(F.col("row.id").isNull().alias("last"), "row.id", "row.ref")).alias("best"))
    keep = stored(best.select("best.ref"), "simhash_kept")
    return docs.select(packed(docs).alias("row"), ref).join(keep, "ref", "left_semi").dropDuplicates(["ref"]).select("row.*")
