"""Policy attachments: coverage, masking references, grants and orphans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scope import in_scope
from ..rules import COVERAGE_POLICY_KINDS

COVERAGE_COLUMNS = ["TABLE_CATALOG", "TABLE_SCHEMA", "TABLE_NAME", "COLUMN_NAME", "POLICY_NAME",
                    "POLICY_KIND"]


def policy_coverage(policy_refs: DataFrame, database: str | None = None,
                    schema: str | None = None,
                    kinds: Sequence[str] = COVERAGE_POLICY_KINDS) -> DataFrame:
    """In-scope attachments of the governance policy kinds, repeats collapsed.

    Scope is matched on the referenced database and schema. Attachments to
    dropped objects are kept: the catalog may lag the policy view.
    """
    rows = in_scope(policy_refs.filter(F.col("POLICY_KIND").isin(list(kinds))),
                    "REF_DATABASE_NAME", "REF_SCHEMA_NAME", database, schema)
    return (rows.select(F.col("REF_DATABASE_NAME").alias("TABLE_CATALOG"),
                        F.col("REF_SCHEMA_NAME").alias("TABLE_SCHEMA"),
                        F.col("REF_ENTITY_NAME").alias("TABLE_NAME"),
                        F.col("REF_COLUMN_NAME").alias("COLUMN_NAME"),
                        "POLICY_NAME", "POLICY_KIND")
            .distinct())


POLICY_COVERAGE_SQL = """
SELECT DISTINCT REF_DATABASE_NAME AS TABLE_CATALOG, REF_SCHEMA_NAME AS TABLE_SCHEMA,
       REF_ENTITY_NAME AS TABLE_NAME, REF_COLUMN_NAME AS COLUMN_NAME, POLICY_NAME, POLICY_KIND
FROM policy_refs
WHERE POLICY_KIND IN ('MASKING_POLICY','ROW_ACCESS_POLICY','PROJECTION_POLICY',
                      'AGGREGATION_POLICY','JOIN_POLICY')
  AND REF_SCHEMA_NAME IS DISTINCT FROM 'INFORMATION_SCHEMA' AND REF_DATABASE_NAME IS NOT NULL
"""


def masking_policy_refs(policy_refs: DataFrame, policy_name: str | None = None,
                        database: str | None = None) -> DataFrame:
    """Where masking policies are attached: for one policy, one database, or all."""
    rows = policy_refs.filter(F.col("POLICY_KIND") == F.lit("MASKING_POLICY"))
    if policy_name is not None:
        rows = rows.filter(F.col("POLICY_NAME") == F.lit(policy_name))
    if database is not None:
        rows = rows.filter(F.col("REF_DATABASE_NAME") == F.lit(database))
    return (rows.select("POLICY_DB", "POLICY_SCHEMA", "POLICY_NAME", "REF_DATABASE_NAME",
                        "REF_SCHEMA_NAME", "REF_ENTITY_NAME", "REF_COLUMN_NAME", "POLICY_STATUS")
            .distinct())


MASKING_POLICY_REFS_SQL = """
SELECT DISTINCT POLICY_DB, POLICY_SCHEMA, POLICY_NAME, REF_DATABASE_NAME, REF_SCHEMA_NAME,
       REF_ENTITY_NAME, REF_COLUMN_NAME, POLICY_STATUS
FROM policy_refs WHERE POLICY_KIND = 'MASKING_POLICY'
"""


def policies_by_kind(coverage: DataFrame) -> DataFrame:
    """Attachment count per database and policy kind."""
    return (coverage.groupBy("TABLE_CATALOG", "POLICY_KIND")
            .agg(F.count(F.lit(1)).alias("ATTACHMENTS")))


POLICIES_BY_KIND_SQL = f"""
SELECT TABLE_CATALOG, POLICY_KIND, count(*) AS ATTACHMENTS FROM ({POLICY_COVERAGE_SQL}) GROUP BY ALL
"""


def policy_grants(role_grants: DataFrame, policy_name: str | None = None) -> DataFrame:
    """Roles that own or may apply each masking policy (direct grants only)."""
    rows = role_grants.filter(F.col("DELETED_ON").isNull()
                              & (F.col("GRANTED_ON") == F.lit("MASKING_POLICY"))
                              & F.col("PRIVILEGE").isin("OWNERSHIP", "APPLY"))
    if policy_name is not None:
        rows = rows.filter(F.col("NAME") == F.lit(policy_name))
    return (rows.select(F.col("TABLE_CATALOG").alias("POLICY_DATABASE"),
                        F.col("TABLE_SCHEMA").alias("POLICY_SCHEMA"),
                        F.col("NAME").alias("POLICY_NAME"), "PRIVILEGE",
                        F.col("GRANTEE_NAME").alias("ROLE_NAME"))
            .distinct())


POLICY_GRANTS_SQL = """
SELECT DISTINCT TABLE_CATALOG AS POLICY_DATABASE, TABLE_SCHEMA AS POLICY_SCHEMA, NAME AS POLICY_NAME,
       PRIVILEGE, GRANTEE_NAME AS ROLE_NAME
FROM role_grants
WHERE DELETED_ON IS NULL AND GRANTED_ON = 'MASKING_POLICY' AND PRIVILEGE IN ('OWNERSHIP', 'APPLY')
"""


def policy_orphans(policy_refs: DataFrame, tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Table and view attachments whose table, or column, is no longer live.

    REASON is ``table`` when no live table has the referenced three-part
    name, else ``column`` when the referenced column is not a live column of
    that table (ignoring case). Two anti-joins on distinct keys; no
    attachment is multiplied.
    """
    refs = (policy_refs.filter(F.col("REF_ENTITY_DOMAIN").isin("TABLE", "VIEW"))
            .select("POLICY_NAME", "POLICY_KIND", "REF_DATABASE_NAME", "REF_SCHEMA_NAME",
                    "REF_ENTITY_NAME", "REF_COLUMN_NAME")
            .distinct())
    live_tables = (tables.filter(F.col("DELETED").isNull())
                   .select(F.col("TABLE_CATALOG").alias("_DB"), F.col("TABLE_SCHEMA").alias("_S"),
                           F.col("TABLE_NAME").alias("_T"))
                   .distinct().withColumn("_TABLE_LIVE", F.lit(True)))
    live_cols = (columns.filter(F.col("DELETED").isNull())
                 .select(F.col("TABLE_CATALOG").alias("_CDB"), F.col("TABLE_SCHEMA").alias("_CS"),
                         F.col("TABLE_NAME").alias("_CT"), F.upper("COLUMN_NAME").alias("_CU"))
                 .distinct().withColumn("_COLUMN_LIVE", F.lit(True)))
    with_table = refs.join(live_tables, (refs["REF_DATABASE_NAME"] == live_tables["_DB"])
                           & (refs["REF_SCHEMA_NAME"] == live_tables["_S"])
                           & (refs["REF_ENTITY_NAME"] == live_tables["_T"]), "left")
    with_col = with_table.join(
        live_cols, (with_table["REF_DATABASE_NAME"] == live_cols["_CDB"])
        & (with_table["REF_SCHEMA_NAME"] == live_cols["_CS"])
        & (with_table["REF_ENTITY_NAME"] == live_cols["_CT"])
        & (F.upper(with_table["REF_COLUMN_NAME"]) == live_cols["_CU"]), "left")
    reason = (F.when(F.col("_TABLE_LIVE").isNull(), F.lit("table"))
              .when(F.col("REF_COLUMN_NAME").isNotNull() & F.col("_COLUMN_LIVE").isNull(),
                    F.lit("column")))
    return (with_col.withColumn("REASON", reason).filter(F.col("REASON").isNotNull())
            .select("POLICY_NAME", "POLICY_KIND", "REF_DATABASE_NAME", "REF_SCHEMA_NAME",
                    "REF_ENTITY_NAME", "REF_COLUMN_NAME", "REASON"))


POLICY_ORPHANS_SQL = """
WITH refs AS (SELECT DISTINCT POLICY_NAME, POLICY_KIND, REF_DATABASE_NAME, REF_SCHEMA_NAME,
                     REF_ENTITY_NAME, REF_COLUMN_NAME FROM policy_refs
              WHERE REF_ENTITY_DOMAIN IN ('TABLE', 'VIEW')),
r AS (
  SELECT refs.*, CASE
    WHEN NOT EXISTS (SELECT 1 FROM catalog_tables t WHERE t.DELETED IS NULL
                     AND t.TABLE_CATALOG = refs.REF_DATABASE_NAME AND t.TABLE_SCHEMA = refs.REF_SCHEMA_NAME
                     AND t.TABLE_NAME = refs.REF_ENTITY_NAME) THEN 'table'
    WHEN refs.REF_COLUMN_NAME IS NOT NULL AND NOT EXISTS (
         SELECT 1 FROM catalog_columns c WHERE c.DELETED IS NULL
           AND c.TABLE_CATALOG = refs.REF_DATABASE_NAME AND c.TABLE_SCHEMA = refs.REF_SCHEMA_NAME
           AND c.TABLE_NAME = refs.REF_ENTITY_NAME
           AND upper(c.COLUMN_NAME) = upper(refs.REF_COLUMN_NAME)) THEN 'column' END AS REASON
  FROM refs)
SELECT * FROM r WHERE REASON IS NOT NULL
"""
