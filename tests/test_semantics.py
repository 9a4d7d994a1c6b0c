"""Easy-to-get-wrong semantics: documentation, caps, look-back windows, search wildcards, scopes."""

from __future__ import annotations

from datetime import datetime

from govlens import schemas
from govlens.operators import catalog, pii

from .builders import columns, frame, tables

AS_OF = datetime(2026, 12, 1)


def test_documented_means_non_null_and_non_empty(spark):
    c = columns(spark, [{"COLUMN_ID": i, "TABLE_ID": 1, "TABLE_CATALOG": "DB", "TABLE_SCHEMA": "S",
                         "TABLE_NAME": "T", "COLUMN_NAME": f"C{i}", "COMMENT": comment}
                        for i, comment in enumerate([None, "", "   ", "described"])])
    row = catalog.doc_coverage(c).first()
    assert (row["TOTAL_COLUMNS"], row["DOCUMENTED_COLUMNS"], row["DOC_PCT"]) == (4, 2, 50.0)


def test_doc_pct_rounds_half_even(spark):
    rows = [{"COLUMN_ID": i, "TABLE_ID": 1, "TABLE_CATALOG": "DB", "TABLE_SCHEMA": "S", "TABLE_NAME": "T",
             "COLUMN_NAME": f"C{i}", "COMMENT": "x" if i == 0 else None} for i in range(16)]
    assert catalog.doc_coverage(columns(spark, rows)).first()["DOC_PCT"] == 6.2


def _log(spark, rows):
    # Invented query log for the test.
    data = [{"QUERY_ID": q, "QUERY_START_TIME": ts, "USER_NAME": u,
             "DIRECT_OBJECTS_ACCESSED": [(1, "DB.S.T", "Table", [])], "OBJECTS_MODIFIED": None}
            for q, ts, u in rows]
    return frame(spark, schemas.ACCESS_HISTORY, data)


def test_search_terms_keep_wildcards(spark):
    t = tables(spark, [{"TABLE_ID": 1, "TABLE_CATALOG": "DB", "TABLE_SCHEMA": "S", "TABLE_NAME": "CUST_X"},
                       {"TABLE_ID": 2, "TABLE_CATALOG": "DB", "TABLE_SCHEMA": "S", "TABLE_NAME": "CUSTAX"},
                       {"TABLE_ID": 3, "TABLE_CATALOG": "DB", "TABLE_SCHEMA": "S", "TABLE_NAME": "OTHER",
                        "COMMENT": "Customer list"}])
    def ids(term):
        return sorted(r["TABLE_ID"] for r in catalog.search_objects(t, term).collect())

    assert ids("cust_") == [1, 2, 3]       # "_" matches any one character, "O" of the comment too
    assert ids("customer") == [3]
    assert ids("") == []


def test_scope_matching_is_case_sensitive(spark):
    c = columns(spark, [{"COLUMN_ID": 1, "TABLE_ID": 1, "TABLE_CATALOG": "DB", "TABLE_SCHEMA": "Staging_Old",
                         "TABLE_NAME": "T", "COLUMN_NAME": "EMAIL"},
                        {"COLUMN_ID": 2, "TABLE_ID": 2, "TABLE_CATALOG": "DB", "TABLE_SCHEMA": "INFORMATION_SCHEMA",
                         "TABLE_NAME": "T", "COLUMN_NAME": "EMAIL"}])
    assert pii.pii_columns(c, "DB", "STAGING_OLD").count() == 0
    assert pii.pii_columns(c, "DB", "Staging_Old").count() == 1
    assert pii.pii_columns(c).count() == 1
