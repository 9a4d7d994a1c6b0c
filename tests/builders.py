"""Small relations built in tests, with the declared schemas of the exports."""

from __future__ import annotations

from datetime import datetime

from govlens import schemas

T0 = datetime(2026, 1, 1)


def _rows(schema, rows):
    names = [f.name for f in schema.fields]
    out = []
    for r in rows:
        unknown = set(r) - set(names)
        assert not unknown, unknown
        out.append(tuple(r.get(n) for n in names))
    return out


def frame(spark, schema, rows):
    return spark.createDataFrame(_rows(schema, rows), schema)


def tables(spark, rows):
    base = {"CREATED": T0, "TABLE_TYPE": "BASE TABLE"}
    return frame(spark, schemas.CATALOG_TABLES, [{**base, **r} for r in rows])


def columns(spark, rows):
    base = {"DATA_TYPE": "TEXT", "IS_NULLABLE": "YES", "ORDINAL_POSITION": 1}
    return frame(spark, schemas.CATALOG_COLUMNS, [{**base, **r} for r in rows])


def policies(spark, rows):
    base = {"POLICY_DB": "GOV", "POLICY_SCHEMA": "SEC", "POLICY_KIND": "MASKING_POLICY",
            "REF_ENTITY_DOMAIN": "TABLE", "POLICY_STATUS": "ACTIVE"}
    return frame(spark, schemas.POLICY_REFS, [{**base, **r} for r in rows])


def user_grants(spark, rows):
    base = {"CREATED_ON": T0, "GRANTED_TO": "USER", "GRANTED_BY": "SECURITYADMIN"}
    return frame(spark, schemas.USER_GRANTS, [{**base, **r} for r in rows])


def role_grants(spark, rows):
    base = {"CREATED_ON": T0, "MODIFIED_ON": T0, "GRANTED_TO": "ROLE", "GRANT_OPTION": False,
            "GRANTED_BY": "SECURITYADMIN"}
    return frame(spark, schemas.ROLE_GRANTS, [{**base, **r} for r in rows])


def scoring_fixture(spark, policy_rows=None, admins=4, public_grants=1):
    """Two base tables in DB.PUBLIC: CUSTOMERS (10 columns, 8 documented, USER_EMAIL and
    SSN) and ORDERS (4 columns, 1 documented, CARD_NUM); one masking policy on USER_EMAIL."""
    t = tables(spark, [
        {"TABLE_ID": 1, "TABLE_CATALOG": "DB", "TABLE_SCHEMA": "PUBLIC", "TABLE_NAME": "CUSTOMERS"},
        {"TABLE_ID": 2, "TABLE_CATALOG": "DB", "TABLE_SCHEMA": "PUBLIC", "TABLE_NAME": "ORDERS"},
    ])
    cust = ["USER_EMAIL", "SSN"] + [f"ATTR_{i}" for i in range(8)]
    cols = [{"COLUMN_ID": i, "TABLE_ID": 1, "TABLE_CATALOG": "DB", "TABLE_SCHEMA": "PUBLIC",
             "TABLE_NAME": "CUSTOMERS", "COLUMN_NAME": n, "COMMENT": "described" if i < 8 else None}
            for i, n in enumerate(cust)]
    orders = ["CARD_NUM", "ORDER_KEY", "QTY", "STATUS"]
    cols += [{"COLUMN_ID": 100 + i, "TABLE_ID": 2, "TABLE_CATALOG": "DB", "TABLE_SCHEMA": "PUBLIC",
              "TABLE_NAME": "ORDERS", "COLUMN_NAME": n, "COMMENT": "described" if i == 1 else ""}
             for i, n in enumerate(orders)]
    if policy_rows is None:
        policy_rows = [{"POLICY_NAME": "MASK_EMAIL", "REF_DATABASE_NAME": "DB", "REF_SCHEMA_NAME": "PUBLIC",
                        "REF_ENTITY_NAME": "CUSTOMERS", "REF_COLUMN_NAME": "USER_EMAIL"}]
    users = [{"GRANTEE_NAME": u, "ROLE": "ACCOUNTADMIN"} for u in "ABCDEFGH"[:admins]]
    users.append({"GRANTEE_NAME": "Z", "ROLE": "SYSADMIN"})
    grants = [{"PRIVILEGE": "USAGE", "GRANTED_ON": "DATABASE", "NAME": f"DB{i}", "GRANTEE_NAME": "PUBLIC"}
              for i in range(public_grants)]
    return (t, columns(spark, cols), policies(spark, policy_rows), user_grants(spark, users),
            role_grants(spark, grants))
