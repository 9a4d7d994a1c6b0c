"""Plan every fix, apply chosen fixes to the metadata, and re-score."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog, grants, pii, remediation, scoring


def items_with_actions(tables: DataFrame, columns: DataFrame, policy_refs: DataFrame,
                       user_grants: DataFrame) -> DataFrame:
    """Every proposed fix (masking, documentation, privilege) with its action columns, unranked."""
    status = pii.pii_mask_status(pii.pii_columns(columns), policy_refs, match="name")
    masking = remediation.masking_fixes(pii.unmasked_pii(status))
    docs = remediation.documentation_fixes(
        catalog.underdocumented_tables(catalog.doc_coverage(columns)))
    priv = remediation.privilege_fixes(grants.privileged_users(user_grants))
    return remediation.plan_items(masking, docs, priv)


def plan_with_actions(tables: DataFrame, columns: DataFrame, policy_refs: DataFrame,
                      user_grants: DataFrame) -> DataFrame:
    """The ranked plan for every database plus the account-wide plan, with action columns."""
    return remediation.remediation_plan(items_with_actions(tables, columns, policy_refs, user_grants))


def apply_remediations(spark: SparkSession, items: DataFrame, tables: DataFrame,
                       policy_refs: DataFrame, user_grants: DataFrame, as_of: datetime,
                       output_dir: str) -> dict[str, DataFrame]:
    """Apply plan items in bulk and write the changed relations under ``output_dir``.

    Writes ``policy_refs``, ``catalog_tables`` and ``user_grants`` as new
    Parquet datasets (the sources are never modified) and returns them read
    back. Masking items add an attachment unless an identical one exists;
    documentation items set a placeholder table comment; privilege items
    revoke the admin grant and grant the limited role. Applying the same
    items to the output again changes nothing.
    """
    items = items.cache()
    outputs = {
        "policy_refs": remediation.apply_masking_items(policy_refs, items),
        "catalog_tables": remediation.apply_documentation_items(tables, items),
        "user_grants": remediation.apply_privilege_items(user_grants, items, as_of),
    }
    result = {}
    for name, df in outputs.items():
        path = os.path.join(output_dir, name)
        df.write.parquet(path)
        result[name] = spark.read.schema(df.schema).parquet(path)
    items.unpersist()
    return result


def fix_and_rescan(spark: SparkSession, tables: DataFrame, columns: DataFrame,
                   policy_refs: DataFrame, user_grants: DataFrame, role_grants: DataFrame,
                   as_of: datetime, output_dir: str) -> DataFrame:
    """Per database: score before, apply every fix, score after, and items applied.

    Privilege fixes are account-wide, so they are applied once and move every
    database's RBAC pillar alike.
    """
    items = items_with_actions(tables, columns, policy_refs, user_grants)
    plan = spark.read.parquet(_write(items, os.path.join(output_dir, "items")))
    before = scoring.governance_score(tables, columns, policy_refs, user_grants, role_grants) \
        .filter(F.col("SCHEMA_NAME") == F.lit("ALL"))
    changed = apply_remediations(spark, plan, tables, policy_refs, user_grants, as_of,
                                 os.path.join(output_dir, "changed"))
    after = scoring.governance_score(changed["catalog_tables"], columns, changed["policy_refs"],
                                     changed["user_grants"], role_grants) \
        .filter(F.col("SCHEMA_NAME") == F.lit("ALL"))
    applied = (plan.filter(F.col("SOURCE").isin("masking", "documentation"))
               .groupBy("DATABASE_NAME").agg(F.count(F.lit(1)).alias("ITEMS_APPLIED")))
    b = before.select("DATABASE_NAME", "SCHEMA_NAME", F.col("TOTAL").alias("SCORE_BEFORE"),
                      F.col("GRADE").alias("GRADE_BEFORE"))
    a = after.select("DATABASE_NAME", F.col("TOTAL").alias("SCORE_AFTER"),
                     F.col("GRADE").alias("GRADE_AFTER"))
    return (b.join(a, "DATABASE_NAME", "left").join(applied, "DATABASE_NAME", "left")
            .select("DATABASE_NAME", "SCHEMA_NAME", "SCORE_BEFORE", "GRADE_BEFORE", "SCORE_AFTER",
                    "GRADE_AFTER",
                    F.coalesce(F.col("ITEMS_APPLIED"), F.lit(0)).cast("long").alias("ITEMS_APPLIED")))


def _write(df: DataFrame, path: str) -> str:
    df.write.parquet(path)
    return path


def _fix_and_rescan_sql() -> str:
    import re

    from ..operators.remediation import APPLY_REMEDIATIONS_SQL, REMEDIATION_PLAN_SQL
    from ..operators.scoring import GOVERNANCE_SCORE_SQL
    before = f"SELECT * FROM ({GOVERNANCE_SCORE_SQL}) WHERE SCHEMA_NAME = 'ALL'"
    changed = GOVERNANCE_SCORE_SQL
    for old, new in {"policy_refs": "fixed_policy_refs", "user_grants": "fixed_user_grants"}.items():
        changed = re.sub(rf"\b{old}\b", new, changed)
    after = f"""
SELECT * FROM (
WITH fixed_policy_refs AS ({APPLY_REMEDIATIONS_SQL}),
admins AS (SELECT DISTINCT GRANTEE_NAME FROM user_grants WHERE DELETED_ON IS NULL AND ROLE = 'ACCOUNTADMIN'),
fixed_user_grants AS (
  SELECT CREATED_ON,
         CASE WHEN ROLE = 'ACCOUNTADMIN' AND DELETED_ON IS NULL AND (SELECT count(*) FROM admins) > 3
              THEN TIMESTAMP '2026-12-01 00:00:00' ELSE DELETED_ON END AS DELETED_ON,
         ROLE, GRANTED_TO, GRANTEE_NAME, GRANTED_BY FROM user_grants)
SELECT * FROM ({changed})) WHERE SCHEMA_NAME = 'ALL'"""
    return f"""
WITH b AS ({before}), a AS ({after}),
items AS (SELECT DATABASE_NAME, count(*) AS N FROM ({REMEDIATION_PLAN_SQL})
          WHERE SOURCE IN ('masking', 'documentation') GROUP BY DATABASE_NAME)
SELECT b.DATABASE_NAME, b.SCHEMA_NAME, b.TOTAL AS SCORE_BEFORE, b.GRADE AS GRADE_BEFORE, a.TOTAL AS SCORE_AFTER,
       a.GRADE AS GRADE_AFTER, coalesce(items.N, 0) AS ITEMS_APPLIED
FROM b LEFT JOIN a USING (DATABASE_NAME) LEFT JOIN items USING (DATABASE_NAME)
"""


FIX_AND_RESCAN_SQL = _fix_and_rescan_sql()
