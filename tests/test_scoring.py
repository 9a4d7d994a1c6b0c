"""Pillar scores, totals and grades on small catalogs with known answers."""

from __future__ import annotations

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from govlens.functions.rounding import half_even_tenths
from govlens.operators import scoring

from .builders import scoring_fixture


def _by_scope(df):
    return {(r["DATABASE_NAME"], r["SCHEMA_NAME"]): r.asDict() for r in df.collect()}


def test_all_pillars_and_grade(spark):
    t, c, p, u, r = scoring_fixture(spark)
    rows = _by_scope(scoring.governance_score(t, c, p, u, r))
    assert set(rows) == {("DB", "ALL"), ("DB", "PUBLIC")}
    for row in rows.values():
        assert (row["PII_SCORE"], row["DOC_SCORE"], row["RBAC_SCORE"], row["POLICY_SCORE"]) == (8.3, 16.1, 22.0, 12.5)
        assert row["TOTAL"] == 58.9 and row["GRADE"] == "D"


def test_pillar_notes(spark):
    t, c, p, u, r = scoring_fixture(spark)
    pii = _by_scope(scoring.score_pii(c, p, t))[("DB", "ALL")]
    docs = _by_scope(scoring.score_docs(c, t))[("DB", "ALL")]
    pol = _by_scope(scoring.score_policy(t, p))[("DB", "ALL")]
    assert pii["NOTE"] == "1/3 PII columns masked"
    assert docs["NOTE"] == "9/14 columns documented"
    assert pol["NOTE"] == "1/2 tables have policies"


def test_no_policies_scores_zero_pii(spark):
    t, c, p, u, r = scoring_fixture(spark, policy_rows=[])
    row = _by_scope(scoring.score_pii(c, p, t))[("DB", "ALL")]
    assert row["SCORE"] == 0.0


def test_no_pii_is_full_marks(spark):
    t, c, p, u, r = scoring_fixture(spark)
    c = c.filter(~F.col("COLUMN_NAME").isin("USER_EMAIL", "SSN", "CARD_NUM"))
    row = _by_scope(scoring.score_pii(c, p, t))[("DB", "ALL")]
    assert (row["SCORE"], row["NOTE"]) == (25.0, "No PII columns detected")


@pytest.mark.parametrize("admins,public,expected", [(1, 1, 25.0), (6, 1, 16.0), (3, 6, 20.0), (5, 6, 14.0),
                                                     (9, 200, 5.0)])
def test_rbac_pillar(spark, admins, public, expected):
    t, c, p, u, r = scoring_fixture(spark, admins=admins, public_grants=public)
    assert scoring.score_rbac(u, r).first()["SCORE"] == expected


def test_rbac_unavailable_is_neutral(spark):
    row = scoring.score_rbac(None, None, spark).first()
    assert (row["SCORE"], row["NOTE"]) == (12.5, "ACCOUNT_USAGE not accessible")


def test_rbac_note_joins_issues(spark):
    t, c, p, u, r = scoring_fixture(spark, admins=6, public_grants=7)
    assert scoring.score_rbac(u, r).first()["NOTE"] == "6 ACCOUNTADMIN users; 7 PUBLIC role grants"


def test_name_matching_counts_distinct_names_over_rows(spark):
    # Two EMAIL columns in different tables, both covered by name: 25 x 1 distinct name / 2 rows.
    from .builders import columns, policies, tables
    t = tables(spark, [{"TABLE_ID": 1, "TABLE_CATALOG": "DB", "TABLE_SCHEMA": "S", "TABLE_NAME": "A"},
                       {"TABLE_ID": 2, "TABLE_CATALOG": "DB", "TABLE_SCHEMA": "S", "TABLE_NAME": "B"}])
    c = columns(spark, [{"COLUMN_ID": 1, "TABLE_ID": 1, "TABLE_CATALOG": "DB", "TABLE_SCHEMA": "S",
                         "TABLE_NAME": "A", "COLUMN_NAME": "EMAIL"},
                        {"COLUMN_ID": 2, "TABLE_ID": 2, "TABLE_CATALOG": "DB", "TABLE_SCHEMA": "S",
                         "TABLE_NAME": "B", "COLUMN_NAME": "email"}])
    p = policies(spark, [{"POLICY_NAME": "P", "REF_DATABASE_NAME": "DB", "REF_SCHEMA_NAME": "S",
                          "REF_ENTITY_NAME": "A", "REF_COLUMN_NAME": "EMAIL"}])
    by_name = _by_scope(scoring.score_pii(c, p, t, match="name"))[("DB", "ALL")]
    qualified = _by_scope(scoring.score_pii(c, p, t, match="qualified"))[("DB", "ALL")]
    assert by_name["SCORE"] == 12.5
    assert qualified["SCORE"] == 12.5 and qualified["NOTE"] == "1/2 PII columns masked"


def test_grades(spark):
    df = spark.createDataFrame([(95.0,), (90.0,), (80.0,), (60.0,), (40.0,), (0.0,), (-5.0,)], "T double")
    got = [r[0] for r in df.select(scoring.grade(F.col("T"))).collect()]
    assert got == ["A", "A", "B", "C", "D", "F", "F"]


def test_half_even_rounding_is_exact(spark):
    pairs = [(n, d) for d in range(1, 41) for n in range(0, d + 1)]
    df = spark.createDataFrame(pairs, "N long, D long")
    got = {(r["N"], r["D"]): r["V"] for r in
           df.select("N", "D", half_even_tenths(F.col("N") * 25, F.col("D")).alias("V")).collect()}
    for (n, d), v in got.items():
        exact = Fraction(25 * n, d) * 10
        floor = exact.numerator // exact.denominator
        rem = exact - floor
        want = floor + (1 if rem > Fraction(1, 2) or (rem == Fraction(1, 2) and floor % 2 == 1) else 0)
        assert v == want, (n, d)
    assert got[(1, 4)] == 62


def test_pillar_status(spark):
    t, c, p, u, r = scoring_fixture(spark)
    rows = {(x["SCHEMA_NAME"], x["PILLAR"]): x["STATUS"]
            for x in scoring.pillar_status(scoring.governance_score(t, c, p, u, r)).collect()}
    assert rows[("ALL", "pii")] == "bad" and rows[("ALL", "docs")] == "ok"
    assert rows[("ALL", "rbac")] == "good" and rows[("ALL", "policy")] == "ok"
