"""Properties: results do not depend on partitioning; expressions agree with plain Python."""

from __future__ import annotations

import os
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from govlens import jobs
from govlens.functions.masks import category_mask
from govlens.functions.names import category_of_name, pii_category
from govlens.functions.rounding import half_even_tenths

PARTITION_SENSITIVE = ["governance_score", "top_objects", "doc_coverage", "remediation_plan",
                       "metric_unique_count", "approx_top_objects", "lineage_impact_counts", "pii_summary"]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_results_do_not_depend_on_partitioning(spark, data_root):
    folder = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = {}
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results[n] = {q: _rows(getattr(jobs, q)(spark, folder)) for q in PARTITION_SENSITIVE}
        for q in PARTITION_SENSITIVE:
            assert results["1"][q] == results["13"][q], q
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(1, 10**6)), min_size=1, max_size=40))
def test_half_even_tenths_matches_exact_rounding(spark, pairs):
    df = spark.createDataFrame(pairs, "N long, D long")
    got = [r[0] for r in df.select(half_even_tenths(F.col("N"), F.col("D"))).collect()]
    for (n, d), v in zip(pairs, got):
        exact = Fraction(n * 10, d)
        q, rem = divmod(exact.numerator, exact.denominator)
        frac = Fraction(rem, exact.denominator)
        want = q + (1 if frac > Fraction(1, 2) or (frac == Fraction(1, 2) and q % 2 == 1) else 0)
        assert v == want


NAME_ALPHABET = st.sampled_from(list("abcdeilmnoprstuwxyzABEIMNPS_._0123456789-") + ["mail", "sin", "dob", "pan", "ip"])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(NAME_ALPHABET, min_size=1, max_size=8).map("".join), min_size=1, max_size=30))
def test_name_category_in_spark_matches_python(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "N string")
    got = [r[0] for r in df.select(pii_category(F.col("N"))).collect()]
    assert got == [category_of_name(n) for n in names]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab@.x 19-", max_size=12)), min_size=1, max_size=20))
def test_masks_keep_nulls_or_text(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "V string")
    for category in ("Email", "Phone", "Payment Card", "IP Address"):
        got = [r[0] for r in df.select(category_mask(F.col("V"), category)).collect()]
        for v, m in zip(values, got):
            assert (m is None) == (v is None)
            if v is not None and category == "Phone":
                assert not any(ch.isdigit() for ch in m)


def test_scores_stay_in_range(spark, data_root):
    from govlens.operators import scoring
    from govlens.sources.tables import Relations
    for folder in ("odd", "sf0.001"):
        r = Relations(spark, os.path.join(data_root, folder))
        for match in ("name", "qualified"):
            rows = scoring.governance_score(r.catalog_tables, r.catalog_columns, r.policy_refs, r.user_grants,
                                            r.role_grants, match=match).collect()
            assert rows
            for row in rows:
                assert 0 <= row["TOTAL"] <= 100
                assert all(0 <= row[p] <= 25 for p in ("PII_SCORE", "DOC_SCORE", "RBAC_SCORE", "POLICY_SCORE"))
                assert abs(row["TOTAL"] - sum(row[p] for p in ("PII_SCORE", "DOC_SCORE", "RBAC_SCORE",
                                                                  "POLICY_SCORE"))) < 1e-9
