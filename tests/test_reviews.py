"""Access reviews, contacts, persons, leaks and stale or missing labels, on small invented tables."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from govlens import schemas
from govlens.functions.graph import reachable_pairs
from govlens.functions.unions import disjoint_parts
from govlens.operators import descriptions, grants, lineage, masking, stewardship, subjects

from .builders import frame, role_grants, tables, user_grants

AS_OF = datetime(2026, 12, 1)
DAY = datetime(2026, 11, 20)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _log(spark, rows):
    # Invented queries: (id, user, ids of tables read, ids of tables written).
    return frame(spark, schemas.ACCESS_HISTORY, [
        {"QUERY_ID": q, "QUERY_START_TIME": DAY, "USER_NAME": user,
         "DIRECT_OBJECTS_ACCESSED": [(i, f"T{i}", "Table", [(10 * i, "C")]) for i in read],
         "OBJECTS_MODIFIED": [(i, f"T{i}", "Table", []) for i in written]} for q, user, read, written in rows])


def _grants(spark):
    def on_table(role, name, privilege="SELECT"):
        return {"GRANTEE_NAME": role, "GRANTED_ON": "TABLE", "PRIVILEGE": privilege, "TABLE_CATALOG": "DB",
                "TABLE_SCHEMA": "S", "NAME": name}
    roles = role_grants(spark, [
        on_table("READER", "T1"), on_table("READER", "T1"), on_table("PUBLIC", "T2"), on_table("READER", "T1", "INSERT"),
        on_table("NOBODY", "T1", "DELETE"),
        {"GRANTEE_NAME": "LEAD", "GRANTED_ON": "ROLE", "PRIVILEGE": "USAGE", "NAME": "READER"}])
    users = user_grants(spark, [{"GRANTEE_NAME": "ANN", "ROLE": "LEAD"}, {"GRANTEE_NAME": "BOB", "ROLE": "OTHER"},
                                {"GRANTEE_NAME": "CAT", "ROLE": "LEAD"}, {"GRANTEE_NAME": "CAT", "ROLE": "LEAD"}])
    return users, roles


def test_readers_of_personal_data_through_any_role(spark):
    users, roles = _grants(spark)
    exposed = spark.createDataFrame([(1, "DB", "S", "T1", "EMAIL"), (2, "DB", "S", "T1", "EMAIL"), (3, "DB", "S", "T2", "EMAIL"),
                                     (4, "DB", "S", "T2", "SSN"), (5, "DB", "S", "T3", "SSN")],
                                    "COLUMN_ID long, TABLE_CATALOG string, TABLE_SCHEMA string, TABLE_NAME string, PII_CATEGORY string")
    assert _rows(grants.effective_pii_readers(users, roles, exposed)) == [
        ("ANN", "EMAIL", 3, 2), ("ANN", "SSN", 1, 1), ("BOB", "EMAIL", 1, 1), ("BOB", "SSN", 1, 1),
        ("CAT", "EMAIL", 3, 2), ("CAT", "SSN", 1, 1)]


def test_privileges_against_their_use(spark):
    users, roles = _grants(spark)
    live = tables(spark, [{"TABLE_ID": i, "TABLE_CATALOG": "DB", "TABLE_SCHEMA": "S", "TABLE_NAME": f"T{i}"} for i in (1, 2)])
    log = _log(spark, [("q1", "ANN", [1], []), ("q1", "ANN", [1], []), ("q2", "BOB", [1, 2], [1]), ("q3", "EVE", [2], [])])
    found = grants.access_recertification(roles, users, live, log, AS_OF)
    assert {(r.TABLE_ID, r.ROLE_NAME, r.PRIVILEGE): (r.HOLDERS, r.ACTIVE_HOLDERS, r.LAST_USED) for r in found.collect()} == {
        (1, "READER", "SELECT"): (2, 1, DAY), (1, "READER", "INSERT"): (2, 0, None),
        (1, "NOBODY", "DELETE"): (0, 0, None), (2, "PUBLIC", "SELECT"): (3, 1, DAY)}


def test_documentation_older_than_the_table(spark):
    early, late = datetime(2026, 1, 1), datetime(2026, 6, 1)
    inventory = tables(spark, [{"TABLE_ID": i, "TABLE_CATALOG": "DB", "TABLE_SCHEMA": "S", "TABLE_NAME": f"T{i}", "COMMENT": comment,
                                "LAST_ALTERED": altered} for i, comment, altered in [
        (1, "a", late), (2, " ", late), (3, "c", early), (4, "", late), (5, "e", None), (6, "f", late)]])
    history = spark.createDataFrame([(1, None, early), (1, 7, late), (2, None, early), (3, None, early), (4, None, early),
                                     (5, None, early), (6, 8, early)], "TABLE_ID long, COLUMN_ID long, CHANGED_ON timestamp_ntz")
    log = _log(spark, [("q1", "ANN", [2], [1]), ("q1", "ANN", [2], [1]), ("q2", "BOB", [2, 3], [])])
    found = descriptions.stale_documentation(inventory, history, log)
    assert _rows(found.select("TABLE_ID", "READ_QUERIES", "READ_RANK")) == [(1, 0, 2), (2, 2, 1)]


def test_records_of_one_person(spark):
    # Invented persons: 1-2 share an address, 2-3 an SSN, 4 and 5 only values that identify nobody.
    rows = [(1, " Ann@x.org\n", None), (2, "ann@X.org", "123-45 6789"), (3, None, "123456789"), (4, "none", "12345"),
            (5, "none", "12345"), (6, None, None)]
    found = subjects.data_subjects(spark.createDataFrame(rows, "RECORD_ID long, EMAIL string, SSN string"))
    assert _rows(found) == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1)]


def test_values_that_a_masked_copy_still_shows(spark):
    # Invented values: record 1 quotes its address in the notes, record 2 has an address that the mask leaves.
    shape = "RECORD_ID long, EMAIL string, NOTES string"
    records = spark.createDataFrame([(1, " ann@x.org ", "call"), (2, "nobody", "x"), (3, None, ""), (4, "", "y")], shape)
    masked = spark.createDataFrame([(1, "***@x.org", "Write to ANN@x.org"), (2, "nobody", "x"), (3, None, "ann@x.org"), (4, "", "y")], shape)
    found = masking.masked_copy_leaks(records, masked, protected=["EMAIL"])
    assert _rows(found) == [(1, "EMAIL", "NOTES"), (2, "EMAIL", "EMAIL")]


def test_sensitivity_flows_downstream(spark):
    def tag(column, value):
        return {"TAG_DATABASE": "GOVERNANCE_DB", "TAG_SCHEMA": "TAGS", "TAG_NAME": "SENSITIVITY", "TAG_VALUE": value, "DOMAIN": "COLUMN",
                "OBJECT_DATABASE": "D", "OBJECT_SCHEMA": "S", "OBJECT_NAME": "T", "COLUMN_NAME": column}
    refs = frame(spark, schemas.TAG_REFS, [{"TAG_ID": 1, "OBJECT_ID": 1, "APPLY_METHOD": "MANUAL", **tag(c, v)} for c, v in [
        ("A", " restricted"), ("B", "INTERNAL"), ("C", "RESTRICTED"), ("E", "odd")]])
    edges = frame(spark, schemas.LINEAGE_EDGES, [
        {"SOURCE_OBJECT_NAME": f"D.S.T.{a}", "TARGET_OBJECT_NAME": f"D.S.T.{b}\t", "SOURCE_DOMAIN": "COLUMN", "TARGET_DOMAIN": "COLUMN",
         "SOURCE_STATUS": "ACTIVE", "TARGET_STATUS": "DELETED", "LAST_SEEN": DAY} for a, b in ["AB", "BC", "CA", "BE", "XY"]])
    found = lineage.propagate_sensitivity(edges, refs)
    assert sorted(map(tuple, found.collect())) == [("D.S.T.B", "INTERNAL", "RESTRICTED"), ("D.S.T.E", None, "RESTRICTED")]


def test_contacts_come_from_the_nearest_object(spark):
    # Invented requests; the third names no schema and is invalid.
    shape = ("REQUEST_ID long, REQUESTED_ON timestamp_ntz, CONTACT_NAME string, EMAIL string, PURPOSE string, "
             "OBJECT_DOMAIN string, OBJECT_DATABASE string, OBJECT_SCHEMA string, OBJECT_NAME string")
    requests = spark.createDataFrame([
        (1, DAY, "DESK", "", " support ", "database", "DB", "S", "T1"), (2, DAY, "OWNER", "o@x.org", "anything", "VIEW", "DB", "S", "T1"),
        (3, DAY, "LOST", None, "SUPPORT", "SCHEMA", "DB", None, None), (4, DAY, "DESK", "d@x.org", "SUPPORT", "SCHEMA", "DB", "S", None),
        (5, DAY, "NEXT", None, "STEWARD", "TABLE", "DB", "S", "T1")], shape)
    valid, invalid = stewardship.valid_contact_requests(requests)
    assert [r.REQUEST_ID for r in invalid.collect()] == [3]
    inventory = tables(spark, [{"TABLE_ID": 1, "TABLE_CATALOG": "DB", "TABLE_SCHEMA": "S", "TABLE_NAME": "T1"},
                               {"TABLE_ID": 2, "TABLE_CATALOG": "DB", "TABLE_SCHEMA": "R", "TABLE_NAME": "T1"}])
    found = stewardship.contacts_in_force(inventory, *stewardship.assignments_in_force(valid))
    assert {(r.TABLE_ID, r.PURPOSE): (r.CONTACT_NAME, r.EMAIL, r.SET_ON) for r in found.collect() if r.CONTACT_NAME} == {
        (1, "STEWARD"): ("NEXT", None, "TABLE"), (1, "SUPPORT"): ("DESK", None, "SCHEMA"), (2, "SUPPORT"): ("DESK", None, "DATABASE")}
    assert found.count() == 8


def test_exposure_includes_inherited_access_and_names_columns(spark):
    # Made-up grants: TOP holds MID, MID holds LOW, and only LOW was granted the table; OWNER owns it.
    def grant(role, on, name, privilege, deleted=None):
        area = (None, None) if on == "ROLE" else ("D", "S")
        return (None, None, privilege, on, name, *area, "ROLE", role, False, None, deleted)
    gone = datetime(2026, 1, 1)
    roles = spark.createDataFrame(
        [grant("TOP", "ROLE", "MID", "USAGE"), grant("MID", "ROLE", "LOW", "USAGE"), grant("OLD", "ROLE", "LOW", "USAGE", gone), grant("LOW", "TABLE", "T", "SELECT"),
         grant("LOW", "TABLE", "T", "SELECT"), grant("OWNER", "TABLE", "T", "OWNERSHIP"), grant("TOP", "TABLE", "T", "OWNERSHIP"), grant("LOW", "TABLE", "CLEAN", "SELECT")],
        schemas.ROLE_GRANTS)
    users = spark.createDataFrame([(None, None, r, "USER", u, None) for u, r in (("ANN", "TOP"), ("BOB", "MID"), ("BOB", "LOW"), ("CY", "OLD"))], schemas.USER_GRANTS)
    exposed = spark.createDataFrame([("D", "S", "T", "EMAIL", "Email"), ("D", "S", "T", "PHONE", "Phone")],
                                    "TABLE_CATALOG string, TABLE_SCHEMA string, TABLE_NAME string, COLUMN_NAME string, PII_CATEGORY string")
    got = {r.ROLE_NAME: (r.PRIVILEGES, r.DIRECT, r.COLUMN_NAMES, r.HOLDERS) for r in grants.pii_exposure_by_role(users, roles, exposed).collect()}
    names = "EMAIL, PHONE"
    assert got == {"TOP": ("OWNERSHIP,SELECT", True, names, 1), "MID": ("SELECT", False, names, 2), "LOW": ("SELECT", True, names, 2), "OWNER": ("OWNERSHIP", True, names, 0)}


def test_tables_of_a_powerful_role_are_listed_once_for_all_readers(spark, monkeypatch):
    # Made-up grants: every user holds ALL, which reads 30 tables, and one role that reads one of these.
    def read(role, table):
        return {"GRANTEE_NAME": role, "GRANTED_ON": "TABLE", "PRIVILEGE": "SELECT", "TABLE_CATALOG": "DB", "TABLE_SCHEMA": "S", "NAME": table}
    roles = role_grants(spark, [read("ALL", f"T{i}") for i in range(30)] + [read(f"R{i}", f"T{i}") for i in range(8)])
    users = user_grants(spark, [{"GRANTEE_NAME": f"U{i}", "ROLE": role} for i in range(8) for role in ("ALL", f"R{i}")])
    exposed = spark.createDataFrame([(2 * i + j, "DB", "S", f"T{i}", "EMAIL") for i in range(30) for j in range(2)],
                                    "COLUMN_ID long, TABLE_CATALOG string, TABLE_SCHEMA string, TABLE_NAME string, PII_CATEGORY string")
    listed = []

    def split(members, sets):
        parts, contents = disjoint_parts(members, sets)
        listed.append(contents.count())
        return parts, contents
    monkeypatch.setattr(grants, "disjoint_parts", split)
    assert _rows(grants.effective_pii_readers(users, roles, exposed)) == [(f"U{i}", "EMAIL", 60, 30) for i in range(8)]
    assert listed == [30]


@pytest.mark.parametrize("broadcast", [0, 1000])
def test_each_task_expands_a_limited_number_of_roles(spark, monkeypatch, broadcast):
    # Made-up grants: 40 users of a role that leads through ten others.
    monkeypatch.setattr(grants, "ROLES_PER_TASK", 50)
    monkeypatch.setattr(grants, "MAX_BROADCAST_ROLES", broadcast)
    roles = role_grants(spark, [{"GRANTEE_NAME": f"R{i}", "GRANTED_ON": "ROLE", "PRIVILEGE": "USAGE", "NAME": f"R{i + 1}"} for i in range(10)])
    users = user_grants(spark, [{"GRANTEE_NAME": f"U{i}", "ROLE": role} for i in range(40) for role in ("R0", "R5")])
    found = grants.effective_role_grants(users, roles).withColumn("TASK", F.spark_partition_id()).collect()
    assert {(r.USER_NAME, r.ROLE_NAME): r.DEPTH for r in found} == {(f"U{i}", f"R{k}"): k % 5 if k < 10 else 5 for i in range(40) for k in range(11)}
    assert len({r.TASK for r in found}) > 5
    assert len({(r.USER_NAME, r.TASK) for r in found}) == 40


def test_sensitivity_walks_start_at_columns_with_lineage(spark, monkeypatch):
    refs = frame(spark, schemas.TAG_REFS, [
        {"TAG_ID": 1, "OBJECT_ID": 1, "APPLY_METHOD": "MANUAL", "TAG_DATABASE": "GOVERNANCE_DB", "TAG_SCHEMA": "TAGS", "TAG_NAME": "SENSITIVITY",
         "TAG_VALUE": "RESTRICTED", "DOMAIN": "COLUMN", "OBJECT_DATABASE": "D", "OBJECT_SCHEMA": "S", "OBJECT_NAME": "T", "COLUMN_NAME": f"C{i}"}
        for i in range(20)])
    edges = frame(spark, schemas.LINEAGE_EDGES, [
        {"SOURCE_OBJECT_NAME": "D.S.T.C1", "TARGET_OBJECT_NAME": "D.S.T.X", "SOURCE_DOMAIN": "COLUMN", "TARGET_DOMAIN": "COLUMN",
         "SOURCE_STATUS": "ACTIVE", "TARGET_STATUS": "ACTIVE", "LAST_SEEN": DAY}])
    walked = []

    def walk(starts, steps):
        walked.append((starts.count(), dict(steps.dtypes)))
        return reachable_pairs(starts, steps)
    monkeypatch.setattr(lineage, "reachable_pairs", walk)
    assert _rows(lineage.propagate_sensitivity(edges, refs)) == [("D.S.T.X", None, "RESTRICTED")]
    assert walked == [(1, {"SRC": "bigint", "DST": "bigint"})]
