"""Every query with a SQL statement of its result, compared with DuckDB over the same files."""

from __future__ import annotations

import importlib
import math
import os

import duckdb
import pytest

from govlens import jobs
from govlens.sources.tables import GOVERNANCE_RELATIONS, relation_path

SQL_MODULES = ["catalog", "pii", "policies", "grants", "scoring", "lineage", "remediation",
                "masking", "descriptions", "stewardship", "findings"]


def _statements() -> dict[str, str]:
    out = {}
    mods = [importlib.import_module(f"govlens.operators.{m}") for m in SQL_MODULES]
    for extra in ("govlens.streaming.monitors", "govlens.plans.overview", "govlens.plans.audit",
                  "govlens.sources.metadata", "govlens.plans.classify_tags", "govlens.plans.remediate"):
        mods.append(importlib.import_module(extra))
    for mod in mods:
        for key, value in vars(mod).items():
            name = key[:-4].lower()
            if key.endswith("_SQL") and isinstance(value, str) and hasattr(jobs, name):
                out[name] = value
    return out


STATEMENTS = _statements()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat"):
        return str(v)
    return v


def _canon(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for folder in ("sf0.001", "odd"):
        con = duckdb.connect()
        for t in [*GOVERNANCE_RELATIONS, "security_findings", "comment_history", "contact_requests"]:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{relation_path(os.path.join(data_root, folder), t)}')")
        cons[folder] = con
    return cons


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_sql(spark, data_root, duck, name, folder):
    got = [tuple(r) for r in getattr(jobs, name)(spark, os.path.join(data_root, folder)).collect()]
    want = duck[folder].sql(STATEMENTS[name]).fetchall()
    assert _canon(got) == _canon(want)
