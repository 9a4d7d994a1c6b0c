"""Breadth-first reachability over edge DataFrames.

Graphs here (role hierarchies, lineage) are walked one hop per iteration:
the frontier is joined to the edges, already-visited pairs are removed with
an anti-join, and each hop's result is written to the shared checkpoint
folder. This bounds the plan's lineage (a lost executor recomputes at most
one hop) and gives the emptiness test that ends the walk on cycles. Nothing
is collected to the driver. Graphs with long names are walked by numeric ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, scratch_path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the reloaded frame."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint storage and read it back.

    The result no longer depends on the jobs before it, so a lost executor repeats only the
    read. A join with it shuffles both sides anew, which lets adaptive execution split a key
    that holds a large share of the rows. ``options`` are those of Spark's Parquet writer.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns a, b of longs); root is the smallest node reachable.

    Alternates two steps: link every larger neighbour of a node to the node's smallest neighbour,
    then every smaller one. The edges shrink to one star per component in a number of turns that
    grows with the logarithm of the longest path. Each turn is written to shared storage.
    """
    now = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                 "component_edges")
    before = None
    while True:
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        now = stored(_relinked(both, larger=True), "component_edges")
        now = stored(_relinked(now, larger=False), "component_edges")
        state = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    stars = now.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.union(stars.select("root", "root")).distinct()


def _relinked(edges: DataFrame, larger: bool) -> DataFrame:
    least = stored(edges.groupBy(F.col("a").alias("c")).agg(F.least(F.min("b"), F.col("c")).alias("m")), "component_least")
    joined = edges.join(least, edges["a"] == least["c"])
    if larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    return (joined.select("b", "m").union(least.select("c", "m"))
            .where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def node_ids(names: DataFrame) -> tuple[DataFrame, Callable[[str], Column]]:
    """(NAME, ID) for every distinct name in the only column of ``names``, and the expression that gives a name column's ids.

    Ids are 64-bit hashes, so that edges need no join to get theirs. Should two names share one, all
    are hashed again with another seed.
    """
    name = names.select(F.col(names.columns[0]).alias("NAME")).where(F.col("NAME").isNotNull())
    seed = 0
    while True:
        def of(column: str, seed: int = seed) -> Column:
            return F.xxhash64(F.lit(seed), F.col(column))
        nodes = stored(name.groupBy(of("NAME").alias("ID")).agg(F.min("NAME").alias("NAME"), F.max("NAME").alias("_LAST")), "node_ids")
        if nodes.where("NAME != _LAST").isEmpty():
            return nodes.select("NAME", "ID"), of
        seed += 1


def reachable_pairs(starts: DataFrame, edges: DataFrame, max_hops: int | None = None) -> DataFrame:
    """All (START, NODE, DEPTH) with NODE reachable from START in fewest DEPTH hops.

    ``starts`` has columns START and NODE (usually equal: the start node
    itself, at depth 0); ``edges`` has SRC and DST. Pairs already reached are
    never expanded again, so cycles end the walk; nodes without edges of their
    own are listed but not looked up again. ``max_hops=None`` walks until no
    new pair appears. Depth-0 rows are included in the result.
    """
    edges = edges.select("SRC", "DST").distinct()
    onward = edges.select(F.col("SRC").alias("_S")).distinct().withColumn("GOES_ON", F.lit(True))
    edges = stored(edges.join(onward, F.col("DST") == F.col("_S"), "left").select("SRC", "DST", F.coalesce("GOES_ON", F.lit(False)).alias("GOES_ON")),
                   "graph_edges")
    visited = stored(starts.select("START", "NODE").distinct().withColumn("DEPTH", F.lit(0)).withColumn("GOES_ON", F.lit(True)), "graph_hop")
    frontier = visited
    hop = 0
    while max_hops is None or hop < max_hops:
        hop += 1
        step = (frontier.where("GOES_ON").select("START", F.col("NODE").alias("_AT")).join(edges, F.col("_AT") == F.col("SRC"))
                .select("START", F.col("DST").alias("NODE"), "GOES_ON").distinct()
                .join(visited.select("START", "NODE"), ["START", "NODE"], "left_anti")
                .select("START", "NODE", F.lit(hop).alias("DEPTH"), "GOES_ON"))
        step = stored(step, "graph_hop")
        if step.isEmpty():
            break
        # Every part of the visited set is already written, so the union adds
        # no recomputation; only each new hop is written.
        visited = visited.unionByName(step)
        frontier = step
    return visited.drop("GOES_ON")


def union_in_batches(parts: list[DataFrame], batch: int = 50) -> DataFrame:
    """Union many same-shaped frames; beyond one batch, each batch is checkpointed first.

    A plan with one branch per table grows without bound; materialising every
    ``batch`` branches keeps each job's plan small while the result stays lazy
    for small inputs.
    """
    if len(parts) <= batch:
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
    done = []
    for start in range(0, len(parts), batch):
        done.append(cut_lineage(union_in_batches(parts[start:start + batch], batch)))
    return union_in_batches(done, batch)
