"""Mixing sources to target weights: which words of which document go into which shard of a training mix.

The words of each source form a ring: its documents follow each other in a seeded order, and after
the last comes the first again. Blocks of equal length are allotted to the sources by Sainte-Laguë's
method, that is by the highest quotients target / 1, target / 3, target / 5, and so on. A source's
blocks are taken from its ring in order. So any run of allotted blocks, and with it every shard,
has the sources in the proportion of their targets, and each shard's quotas are whole numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.graph import stored
from ..functions.ranking import grouped_row_number
from .rows import packed

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Words of a block, and blocks of a shard.
BLOCK = 64
SHARD = 1 << 14
#: Blocks that one row stands for until it is unfolded, so that no row holds a very long list.
_RUN = 1 << 16


def cycled_weights(sources: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """(source, weight): the sources in code point order, null last, get ``weights`` in turn, again and again."""
    ranked = grouped_row_number(sources.select("source").distinct(), [], [F.col("source").asc_nulls_last()], "at")
    return ranked.select("source", F.get(F.array(*map(F.lit, weights)), ((F.col("at") - 1) % len(weights)).cast("int")).cast("long").alias("weight"))


def targets(sources: DataFrame, share: float, most: int) -> DataFrame:
    """Add ``target`` to ``sources`` (source, source_size, weight): how many words to take of each.

    Together the sources get ``share`` times all words, by weight, but none gets over ``most``
    times its own. What a source can't take is shared again by weight among the others. Weights are
    positive whole numbers, so that reruns agree to the last digit.
    """
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        full = F.col("source_size") * most < F.col("weight") * F.lit(level)
        taken, weight = sources.agg(F.sum(F.when(full, F.col("source_size") * most)), F.sum(F.when(~full, F.col("weight")))).first()
        higher = (budget - (taken or 0)) / weight if weight else float("inf")
        if higher <= level or not weight:
            break
        level = higher
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), (F.col("source_size") * most).cast("double")))


def allotted_blocks(aims: DataFrame, block: int = BLOCK, shard: int = SHARD) -> DataFrame:
    """(source, block, shard): the blocks that each source gives, numbered from 0, and where they go.

    ``aims`` has source and target. Every source is listed with as many quotients as could at most be
    among the highest; these are put in order, and each ``shard`` of them fills one shard. Equal
    quotients go to the first source by code point.
    """
    total, sources = aims.agg(F.sum("target"), F.count(F.lit(1))).first()
    blocks = round((total or 0) / block)
    least = (total or 0) / (2 * blocks + sources + 1)  # at least as many quotients as blocks are above it
    count = F.floor(F.col("target") / F.lit(2 * least or 1) + 0.5)
    runs = (aims.select("source", "target", count.alias("n")).where("n > 0")
            .select("source", "target", "n", F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(_RUN))).alias("first")).repartition("source", "first"))
    listed = runs.select("source", "target", F.explode(F.sequence("first", F.least(F.col("first") + _RUN, F.col("n")) - 1)).alias("block"))
    order = [(F.col("target") / (2 * F.col("block") + 1)).desc(), F.col("source").asc_nulls_last(), F.col("block")]
    ranked = grouped_row_number(listed.select("source", "target", "block"), [], order, "at").where(F.col("at") <= blocks)
    return ranked.select("source", "block", F.floor((F.col("at") - 1) / shard).alias("shard"))


def _on_ring(sized: DataFrame) -> DataFrame:
    """Add ``bucket`` and ``start``, the place of a document's first word within its bucket of the ring."""
    ring = Window.partitionBy("source", "bucket").orderBy("key", "uid")
    return sized.withColumn("bucket", F.shiftright("key", 52)).withColumn("start", F.sum("size").over(ring) - F.col("size"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: int = 2, block: int = BLOCK,
        shard: int = SHARD, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The spans of documents that make up a mix of all sources, by shard.

    Returns ``row`` (all columns of ``docs`` but the text, as a struct), ``uid`` (a number of the
    row), ``size`` (words), ``source_size``, ``target``, and for each span ``shard``, ``first_word``
    (from 0) and ``n_words``. A document that isn't taken has one row with null ``shard`` and 0
    ``n_words``; one that is cut between shards or taken again has several. A null text is empty.
    A null source is a source like any other. Repeated rows are documents of their own.
    """
    key = F.xxhash64(F.lit(seed), docs[id_col], docs[text_col])
    rows = docs.select(packed(docs.drop(text_col)).alias("row"), docs[source_col].alias("source"), key.alias("key"),
                       F.coalesce(F.regexp_count(docs[text_col], F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sized = stored(rows.withColumn("uid", F.monotonically_increasing_id()), "mix_sizes")
    sizes = stored(sized.groupBy("source", F.shiftright("key", 52).alias("bucket")).agg(F.sum("size").alias("words")), "mix_buckets")
    sources = sizes.groupBy("source").agg(F.sum("words").alias("source_size"))
    weighted = cycled_weights(sources, weights).withColumnRenamed("source", "s")
    aims = stored(targets(stored(sources.join(weighted, F.col("source").eqNullSafe(F.col("s"))).drop("s"), "mix_sources"), share, most), "mix_targets")
    blocks = stored(allotted_blocks(aims, block, shard), "mix_blocks")

    given = blocks.groupBy("source").agg(F.count(F.lit(1)).alias("blocks")).withColumnRenamed("source", "s")
    known = aims.join(given, F.col("source").eqNullSafe(F.col("s")), "left").select(F.col("source").alias("s"), "source_size", "target", "blocks")
    before = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")
    buckets = (sizes.withColumn("before", before).join(known, F.col("source").eqNullSafe(F.col("s")))
               .select("s", F.col("bucket").alias("b"), "before", "source_size", "target", F.coalesce("blocks", F.lit(0)).alias("blocks")))
    placed = _on_ring(sized).join(buckets, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))

    turns = F.transform(F.sequence(F.lit(0), F.lit(most - 1)), lambda turn: F.col("before") + F.col("start") + turn * F.col("source_size"))
    turned = placed.select("row", "uid", "source", "size", "source_size", "target", "blocks", F.posexplode(turns).alias("turn", "start"))
    last = F.least(F.floor((F.col("start") + F.col("size") - 1) / block), F.col("blocks") - 1)
    first = F.floor(F.col("start") / block)
    cut = turned.withColumn("at", F.explode_outer(F.when((F.col("size") > 0) & (first <= last), F.sequence(first, last)))).where("at is not null or turn = 0")
    found = cut.join(blocks.select(F.col("source").alias("s"), "block", "shard"), F.col("source").eqNullSafe(F.col("s")) & (F.col("at") == F.col("block")), "left")
    is_taken = F.col("at").isNotNull()
    from_word = F.when(is_taken, F.greatest(F.col("at") * block - F.col("start"), F.lit(0)))
    to_word = F.when(is_taken, F.least((F.col("at") + 1) * block - F.col("start"), F.col("size")))
    spans = found.groupBy("uid", "start", "shard").agg(
        *(F.first(c).alias(c) for c in ("row", "size", "source_size", "target")), F.min(from_word).alias("first_word"), F.max(to_word).alias("end"))
    return spans.select("row", "uid", "size", "source_size", "target", "shard", "first_word",
                        F.coalesce(F.col("end") - F.col("first_word"), F.lit(0)).alias("n_words"))


def taken_words(spans: DataFrame) -> DataFrame:
    """One row per document of a mix: ``row``, ``size``, ``source_size``, ``target`` and ``taken``, its words in the mix."""
    kept: list[Column] = [F.first(c).alias(c) for c in ("row", "size", "source_size", "target")]
    return spans.groupBy("uid").agg(*kept, F.sum("n_words").alias("taken")).drop("uid")
