"""Estimating queries against exact answers computed by brute force over the same files."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from govlens import jobs
from govlens.sources.tables import relation_path

EXACT_READS = """
WITH w AS (SELECT DISTINCT ON (QUERY_ID) * FROM access_history),
e AS (SELECT USER_NAME, unnest(DIRECT_OBJECTS_ACCESSED) AS o FROM w)
SELECT o.objectName, o.objectDomain, count(*), count(DISTINCT USER_NAME) FROM e
WHERE o.objectName IS NOT NULL GROUP BY ALL
"""


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in ("access_history", "catalog_tables"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{relation_path(folder, t)}')")
    return con


def test_distinct_readers_within_bounds(spark, folder, duck):
    exact = {(r[0], r[1]): (r[2], r[3]) for r in duck.sql(EXACT_READS).fetchall()}
    got = {(r[0], r[1]): (r[2], r[3]) for r in jobs.approx_distinct_readers(spark, folder).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k][1] - v[1]) / v[1] for k, v in exact.items()]
    assert all(got[k][0] == v[0] for k, v in exact.items())
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors) and max(errors) <= 0.15
    assert all(got[k][1] == v[1] for k, v in exact.items() if v[1] < 100)


def test_heavy_hitters_within_bounds(spark, folder, duck):
    reads = {}
    for name, _, count, _ in duck.sql(EXACT_READS).fetchall():
        reads[name] = reads.get(name, 0) + count
    n = sum(reads.values())
    top = {r[0]: r[1] for r in jobs.approx_top_objects(spark, folder).collect()}
    assert all(k in top for k, c in reads.items() if c >= 0.01 * n)
    assert all(reads[k] >= 0.009 * n and abs(v - reads[k]) <= 0.001 * n for k, v in top.items())


def test_size_percentiles_within_rank_tolerance(spark, folder, duck):
    sizes = dict(duck.sql("""SELECT TABLE_CATALOG, list_sort(list(BYTES)) FROM catalog_tables
                             WHERE DELETED IS NULL AND TABLE_TYPE = 'BASE TABLE'
                               AND TABLE_SCHEMA <> 'INFORMATION_SCHEMA' AND BYTES IS NOT NULL
                             GROUP BY 1""").fetchall())
    rows = jobs.table_size_percentiles(spark, folder).collect()
    assert {r["DATABASE_NAME"] for r in rows} == set(sizes)
    for r in rows:
        xs = sizes[r["DATABASE_NAME"]]
        assert r["TABLES"] == len(xs)
        for q, col in ((0.5, "P50_BYTES"), (0.9, "P90_BYTES"), (0.99, "P99_BYTES")):
            target, tol = math.ceil(q * len(xs)), max(1, 0.01 * len(xs))
            assert any(abs(i + 1 - target) <= tol for i, x in enumerate(xs) if x == r[col])
