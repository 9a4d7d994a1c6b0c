"""Plan checks: filters reach the scan, nested fields are pruned, Python runs only where chosen."""

from __future__ import annotations

import pytest

from govlens import jobs
from govlens.operators import catalog, descriptions, masking
from govlens.sources.tables import Relations

LAZY_JOBS = ["top_readers", "top_objects", "top_modified_objects", "off_hours_access", "access_summary",
             "unused_tables", "pii_access_exposure", "dormant_privileged_users", "approx_distinct_readers",
             "governance_score", "pii_mask_status", "doc_coverage", "masking_fixes", "classify_values",
             "metric_duplicate_count", "mask_by_category", "pii_in_free_text", "search_objects"]
WINDOWED = ["top_readers", "top_objects", "top_modified_objects", "off_hours_access", "access_summary",
            "pii_access_exposure"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_in_plan(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert "PythonUDF" not in plan and "MapInPandas" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("name", WINDOWED)
def test_window_reaches_scan(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert "GreaterThanOrEqual(QUERY_START_TIME" in plan


def test_object_columns_are_not_read(spark, small_dir):
    import contextlib
    import io
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        jobs.top_objects(spark, small_dir).explain("formatted")
    schemas = [line for line in buf.getvalue().splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("columnName" not in line and "objectId" not in line for line in schemas)


def test_namespace_helpers(spark, small_dir):
    t = Relations(spark, small_dir).catalog_tables
    dbs = [r[0] for r in catalog.list_databases(t).collect()]
    assert dbs == sorted(dbs) and dbs
    schemas = [r[0] for r in catalog.list_schemas(t, dbs[0]).collect()]
    assert "INFORMATION_SCHEMA" not in schemas
    assert catalog.list_tables(t, dbs[0], schemas[0]).count() > 0


def test_table_descriptions_and_custom_policy_bodies(spark):
    from pyspark.sql import functions as F
    t = spark.createDataFrame([(1, "old"), (2, None)], "TABLE_ID long, COMMENT string")
    d = spark.createDataFrame([(1, ""), (2, "Orders placed online")], "TABLE_ID long, DESCRIPTION string")
    assert sorted(tuple(r) for r in descriptions.apply_table_descriptions(t, d).collect()) == [
        (1, "old"), (2, "Orders placed online")]
    # Made-up e-mail for the test.
    df = spark.createDataFrame([("ann@example.com",)], "EMAIL string")
    out = masking.mask_by_policy(df, {"EMAIL": ["MP_DOMAIN_ONLY"]}, "DATA_ANALYST",
                                 bodies={"MP_DOMAIN_ONLY": lambda c: F.regexp_replace(c, "^[^@]*", "x")})
    assert out.first()[0] == "x@example.com"
