"""Lineage walks and reachability against a plain breadth-first search, skew-safe ranking,
and the heavy-hitter and distinct-count sketches against exact answers."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from govlens import schemas
from govlens.functions.graph import node_ids, reachable_pairs
from govlens.functions.ranking import grouped_row_number
from govlens.operators import lineage


def _random_edges(seed: int, nodes: int = 30, edges: int = 70):
    rng = random.Random(seed)
    out = []
    for _ in range(edges):
        a, b = rng.randrange(nodes), rng.randrange(nodes)
        dom = rng.choice(["TABLE", "VIEW"])
        out.append((f"N{a}" + (" " if rng.random() < 0.1 else ""), dom, f"N{b}", rng.choice(["TABLE", "VIEW"])))
    out.append(("N0", "TABLE", "N0", "TABLE"))  # a self-loop
    out += out[:5]                               # repeated edges
    return out


def _edges_df(spark, rows):
    return spark.createDataFrame(
        [(s, sd, "ACTIVE", t, td, "ACTIVE", datetime(2026, 1, 1)) for s, sd, t, td in rows],
        schemas.LINEAGE_EDGES)


def _walk(rows, start, domain, direction, distance):
    """Plain walk: hop k expands nodes first reached at hop k-1 (start checked by domain)."""
    edges = {(s.strip(), sd, t.strip(), td) for s, sd, t, td in rows}
    near = (lambda e: e[2]) if direction == "UPSTREAM" else (lambda e: e[0])
    far = (lambda e: e[0]) if direction == "UPSTREAM" else (lambda e: e[2])
    near_dom = (lambda e: e[3]) if direction == "UPSTREAM" else (lambda e: e[1])
    best = {}
    hop_edges = {e for e in edges if near(e) == start and near_dom(e) == domain}
    for e in hop_edges:
        best[e] = 1
    expanded = set()
    for hop in range(2, distance + 1):
        frontier = {far(e) for e in hop_edges} - expanded
        expanded |= frontier
        hop_edges = {e for e in edges if near(e) in frontier}
        for e in hop_edges:
            best.setdefault(e, hop)
    return best


def test_object_lineage_matches_plain_walk(spark):
    for seed in range(3):
        rows = _random_edges(seed)
        df = _edges_df(spark, rows)
        for direction in ("DOWNSTREAM", "upstream"):
            want = _walk(rows, "N0", "TABLE", lineage.normalize_direction(direction), 4)
            got = {(r[0], r[1], r[2], r[3]): r[4]
                   for r in lineage.object_lineage(df, "N0", "TABLE", direction, 4).collect()}
            assert got == want, (seed, direction)


def test_direction_and_distance_normalisation():
    assert lineage.normalize_direction("SIDEWAYS") == "DOWNSTREAM"
    assert lineage.normalize_direction("upstream") == "UPSTREAM"
    assert lineage.clamp_distance(99) == 5 and lineage.clamp_distance(0) == 1


def test_reachable_pairs_match_bfs(spark):
    rng = random.Random(7)
    edges = [(f"R{rng.randrange(25)}", f"R{rng.randrange(25)}") for _ in range(60)]
    df = spark.createDataFrame(edges, "SRC string, DST string")
    starts = spark.createDataFrame([(f"R{i}", f"R{i}") for i in range(25)], "START string, NODE string")
    got = {(r["START"], r["NODE"]): r["DEPTH"] for r in reachable_pairs(starts, df, 5).collect()}
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
    want = {}
    for i in range(25):
        s = f"R{i}"
        dist = {s: 0}
        frontier = [s]
        for d in range(1, 6):
            nxt = []
            for n in frontier:
                for m in adj[n]:
                    if m not in dist:
                        dist[m] = d
                        nxt.append(m)
            frontier = nxt
        for n, d in dist.items():
            want[(s, n)] = d
    assert got == want


def test_grouped_row_number_matches_window(spark):
    rng = random.Random(3)
    # One group holds most rows, as a hot database would.
    rows = [("HOT" if rng.random() < 0.7 else f"G{rng.randrange(5)}", rng.randrange(1000), i)
            for i in range(3000)]
    rows += [(None, 5, 10_000 + i) for i in range(20)]
    df = spark.createDataFrame(rows, "G string, K long, ID long")
    order = [F.col("K").asc(), F.col("ID").asc()]
    got = {r["ID"]: r["RN"] for r in grouped_row_number(df, ["G"], order, "RN", partitions=7).collect()}
    want = {r["ID"]: r["RN"] for r in
            df.withColumn("RN", F.row_number().over(Window.partitionBy("G").orderBy(*order))).collect()}
    assert got == want


def _access_rows(spark, reads):
    # Invented query log: one query per entry, reading the listed object names.
    data = []
    for i, (user, objs) in enumerate(reads):
        data.append((f"q{i}", datetime(2026, 11, 30, 10), user,
                     [(None, o, "Table", []) for o in objs], []))
    return spark.createDataFrame(data, schemas.ACCESS_HISTORY)


def test_sketched_impact_counts_track_exact(spark):
    for seed in range(3):
        rows = _random_edges(seed, nodes=40, edges=90)
        df = _edges_df(spark, rows)
        exact = {r[0]: r for r in lineage.lineage_impact_counts(df).collect()}
        approx = {r[0]: r for r in lineage.lineage_impact_counts(df, approximate=True).collect()}
        assert set(exact) == set(approx)
        for name, row in exact.items():
            assert approx[name]["DIRECT_TARGETS"] == row["DIRECT_TARGETS"]
            # Small sets are held exactly; the object itself may be counted on a cycle.
            assert approx[name]["DOWNSTREAM_OBJECTS"] - row["DOWNSTREAM_OBJECTS"] in (0, 1)


def test_union_in_batches_keeps_all_rows(spark):
    from govlens.functions.graph import union_in_batches
    parts = [spark.createDataFrame([(i,)], "X long") for i in range(7)]
    assert sorted(r[0] for r in union_in_batches(parts, batch=3).collect()) == list(range(7))


def test_indexed_lineage_reads_only_its_folders(spark, workdir):
    rows = _random_edges(4, nodes=300, edges=500)
    df = _edges_df(spark, rows)
    lineage.write_lineage_index(df, workdir + "/index")
    for start, direction in (("N0", "DOWNSTREAM"), ("N0", "upstream"), ("N7", "DOWNSTREAM"), ("NONE", "UPSTREAM")):
        found = lineage.indexed_lineage(spark, workdir + "/index", start, "TABLE", direction, 3)
        assert {tuple(r) for r in found.collect()} == {tuple(r) for r in lineage.object_lineage(df, start, "TABLE", direction, 3).collect()}
    index = spark.read.parquet(workdir + "/index")
    edges = lineage.edges_of(index, spark.createDataFrame([("N0",), ("N7",)], "_N string"), "DOWNSTREAM")
    read = {f.rsplit("/", 2)[0] for f in edges.select("*", "_metadata.file_path").select("file_path").distinct().toPandas()["file_path"]}
    assert len(read) == 1 and edges.count() < 30
    plan = edges._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "BUCKET" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_node_ids_change_their_seed_when_names_share_one(spark, monkeypatch):
    names = spark.createDataFrame([(f"n{i}",) for i in range(50)] + [("n1",), (None,)], "N string")
    nodes, of = node_ids(names)
    assert {(r.NAME, r.ID) for r in nodes.collect()} == {(r[0], r[1]) for r in names.select("N", of("N")).where("N is not null").collect()}
    hashed = F.xxhash64
    # With the first seed, all names get one of three ids.
    monkeypatch.setattr(F, "xxhash64", lambda seed, name: F.when(seed == 0, F.length(name).cast("long")).otherwise(hashed(seed, name)))
    nodes, of = node_ids(names)
    assert nodes.select("ID").distinct().count() == 50 == nodes.count()


def test_dead_ends_are_reached_but_not_expanded(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4), (2, 4), (5, 5)], "SRC long, DST long")
    starts = spark.createDataFrame([(1, 1), (4, 4), (5, 5)], "START long, NODE long")
    got = {tuple(r) for r in reachable_pairs(starts, edges).collect()}
    assert got == {(1, 1, 0), (1, 2, 1), (1, 3, 2), (1, 4, 2), (4, 4, 0), (5, 5, 0)}
