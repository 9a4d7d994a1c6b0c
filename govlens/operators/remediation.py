"""Remediation: fixes proposed from the findings, a ranked plan, and applying it.

Fixes are rows with structured action columns (schema, table, column,
policy name, user, replacement role) rather than DDL text, so that
:func:`apply_remediations` can apply any chosen subset in bulk to the
metadata relations and a re-scan shows the new score.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.names import value_type_label
from ..functions.ranking import grouped_row_number
from ..functions.timeutil import ntz
from ..rules import (CATEGORY_PRIORITY, DEFAULT_PRIORITY, LIMITED_ROLE_SUFFIX,
                     MAX_HEALTHY_ADMINS, PRIORITY_ORDER)

TABLE_COMMENT_PLACEHOLDER = "(placeholder) Say what this table holds and who relies on it."
ADMIN_ROLE = "ACCOUNTADMIN"

PLAN_COLUMNS = ["DATABASE_NAME", "PLAN_RANK", "PRIORITY", "SOURCE", "TYPE", "TARGET", "PII_CATEGORY"]
ACTION_COLUMNS = ["TABLE_SCHEMA", "TABLE_NAME", "COLUMN_NAME", "POLICY_NAME", "USER_NAME",
                  "ROLE_NAME", "REPLACEMENT_ROLE"]


def category_priority(category: Column) -> Column:
    """Priority of an unmasked column by category; unknown categories are MEDIUM."""
    mapping = F.create_map(*[F.lit(x) for kv in CATEGORY_PRIORITY.items() for x in kv])
    return F.coalesce(mapping[category], F.lit(DEFAULT_PRIORITY))


def masking_fixes(unmasked: DataFrame) -> DataFrame:
    """One masking fix per unmasked personal-data column."""
    return unmasked.select(
        "COLUMN_ID", F.col("TABLE_CATALOG").alias("DATABASE_NAME"),
        category_priority(F.col("PII_CATEGORY")).alias("PRIORITY"),
        F.lit("Unmasked PII Column").alias("TYPE"),
        F.concat_ws(".", "TABLE_SCHEMA", "TABLE_NAME", "COLUMN_NAME").alias("TARGET"),
        "PII_CATEGORY",
        F.upper(F.concat(F.lit("MASK_"), F.col("TABLE_NAME"), F.lit("_"), F.col("COLUMN_NAME")))
        .alias("POLICY_NAME"),
        value_type_label(F.col("DATA_TYPE")).alias("VALUE_TYPE"),
        "TABLE_SCHEMA", "TABLE_NAME", "COLUMN_NAME")


def documentation_fixes(underdocumented: DataFrame) -> DataFrame:
    """A MEDIUM documentation fix per table under half documented."""
    return underdocumented.select(
        F.col("TABLE_CATALOG").alias("DATABASE_NAME"), "TABLE_SCHEMA", "TABLE_NAME",
        F.lit("MEDIUM").alias("PRIORITY"), F.lit("Undocumented Table").alias("TYPE"),
        F.concat_ws(".", "TABLE_SCHEMA", "TABLE_NAME").alias("TARGET"),
        F.lit(None).cast("string").alias("PII_CATEGORY"),
        (F.col("TOTAL_COLUMNS") - F.col("DOCUMENTED_COLUMNS")).alias("UNDOCUMENTED_COLUMNS"))


def privilege_fixes(privileged: DataFrame, max_admins: int = MAX_HEALTHY_ADMINS) -> DataFrame:
    """With more than ``max_admins`` ACCOUNTADMIN holders, a HIGH fix for each of them."""
    admins = privileged.filter(F.col("ROLE_NAME") == F.lit(ADMIN_ROLE))
    count = admins.agg(F.count(F.lit(1)).alias("_A"))
    return (admins.crossJoin(F.broadcast(count)).filter(F.col("_A") > F.lit(max_admins))
            .select("USER_NAME", "ROLE_NAME", F.lit("HIGH").alias("PRIORITY"),
                    F.lit("Overprivileged User").alias("TYPE"),
                    F.concat(F.col("USER_NAME"), F.lit(" → "), F.col("ROLE_NAME")).alias("TARGET"),
                    F.concat(F.col("ROLE_NAME"), F.lit(LIMITED_ROLE_SUFFIX)).alias("REPLACEMENT_ROLE"),
                    F.lit(None).cast("string").alias("PII_CATEGORY")))


def _null(name: str) -> Column:
    return F.lit(None).cast("string").alias(name)


def plan_items(masking: DataFrame, documentation: DataFrame, privilege: DataFrame) -> DataFrame:
    """All fixes in one frame with SOURCE and the action columns, not yet ranked."""
    m = masking.select("DATABASE_NAME", "PRIORITY", F.lit("masking").alias("SOURCE"), "TYPE",
                       "TARGET", "PII_CATEGORY", "TABLE_SCHEMA", "TABLE_NAME", "COLUMN_NAME",
                       "POLICY_NAME", _null("USER_NAME"), _null("ROLE_NAME"),
                       _null("REPLACEMENT_ROLE"))
    d = documentation.select("DATABASE_NAME", "PRIORITY", F.lit("documentation").alias("SOURCE"),
                             "TYPE", "TARGET", "PII_CATEGORY", "TABLE_SCHEMA", "TABLE_NAME",
                             _null("COLUMN_NAME"), _null("POLICY_NAME"), _null("USER_NAME"),
                             _null("ROLE_NAME"), _null("REPLACEMENT_ROLE"))
    p = privilege.select(_null("DATABASE_NAME"), "PRIORITY", F.lit("privilege").alias("SOURCE"),
                         "TYPE", "TARGET", "PII_CATEGORY", _null("TABLE_SCHEMA"),
                         _null("TABLE_NAME"), _null("COLUMN_NAME"), _null("POLICY_NAME"),
                         "USER_NAME", "ROLE_NAME", "REPLACEMENT_ROLE")
    return m.unionByName(d).unionByName(p)


def _rank_of(col: str, values: list[str]) -> Column:
    expr = None
    for i, v in enumerate(values):
        cond = F.col(col) == F.lit(v)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(values)))


def remediation_plan(items: DataFrame) -> DataFrame:
    """Rank fixes within each database's plan (null database = the account-wide plan).

    Order: priority HIGH, MEDIUM, LOW; then masking, documentation,
    privilege; then the item's own keys; then TARGET. Numbering is done with
    :func:`grouped_row_number`, so one very large database is still ranked
    by many tasks.
    """
    keyed = (items.withColumn("_P", _rank_of("PRIORITY", PRIORITY_ORDER))
             .withColumn("_S", _rank_of("SOURCE", ["masking", "documentation", "privilege"])))
    order = [F.col("_P").asc(), F.col("_S").asc(), F.col("TABLE_SCHEMA").asc_nulls_first(),
             F.col("TABLE_NAME").asc_nulls_first(), F.col("COLUMN_NAME").asc_nulls_first(),
             F.col("USER_NAME").asc_nulls_first(), F.col("TARGET").asc_nulls_first()]
    ranked = grouped_row_number(keyed, ["DATABASE_NAME"], order, "PLAN_RANK")
    return ranked.drop("_P", "_S")


def remediation_summary(items: DataFrame) -> DataFrame:
    """Items per priority for each plan, zeros included; they needn't be ranked."""
    return items.groupBy("DATABASE_NAME").agg(
        *[F.count_if(F.col("PRIORITY") == F.lit(p)).alias(p) for p in PRIORITY_ORDER])


def apply_masking_items(policy_refs: DataFrame, items: DataFrame) -> DataFrame:
    """policy_refs plus one MASKING_POLICY attachment per masking item not already present."""
    new = (items.filter(F.col("SOURCE") == F.lit("masking"))
           .select(F.lit(None).cast("long").alias("POLICY_ID"),
                   F.col("DATABASE_NAME").alias("POLICY_DB"),
                   F.col("TABLE_SCHEMA").alias("POLICY_SCHEMA"), "POLICY_NAME",
                   F.lit("MASKING_POLICY").alias("POLICY_KIND"),
                   F.col("DATABASE_NAME").alias("REF_DATABASE_NAME"),
                   F.col("TABLE_SCHEMA").alias("REF_SCHEMA_NAME"),
                   F.col("TABLE_NAME").alias("REF_ENTITY_NAME"),
                   F.lit("TABLE").alias("REF_ENTITY_DOMAIN"),
                   F.col("COLUMN_NAME").alias("REF_COLUMN_NAME"),
                   F.lit(None).cast("string").alias("REF_ARG_COLUMN_NAMES"),
                   F.lit("ACTIVE").alias("POLICY_STATUS"))
           .distinct())
    keys = ["POLICY_DB", "POLICY_SCHEMA", "POLICY_NAME", "POLICY_KIND", "REF_DATABASE_NAME",
            "REF_SCHEMA_NAME", "REF_ENTITY_NAME", "REF_ENTITY_DOMAIN", "REF_COLUMN_NAME"]
    existing = policy_refs.select(*keys).distinct()
    cond = None
    for k in keys:
        c = new[k].eqNullSafe(existing[k])
        cond = c if cond is None else cond & c
    missing = new.join(existing, cond, "left_anti")
    return policy_refs.unionByName(missing.select(*policy_refs.columns))


def apply_documentation_items(tables: DataFrame, items: DataFrame,
                              placeholder: str = TABLE_COMMENT_PLACEHOLDER) -> DataFrame:
    """catalog_tables with a placeholder comment on the live rows of each documentation item."""
    targets = (items.filter(F.col("SOURCE") == F.lit("documentation"))
               .select(F.col("DATABASE_NAME").alias("_DB"), F.col("TABLE_SCHEMA").alias("_S"),
                       F.col("TABLE_NAME").alias("_T"))
               .distinct().withColumn("_HIT", F.lit(True)))
    joined = tables.join(targets, (tables["TABLE_CATALOG"] == targets["_DB"])
                         & (tables["TABLE_SCHEMA"] == targets["_S"])
                         & (tables["TABLE_NAME"] == targets["_T"]), "left")
    comment = F.when(F.col("_HIT") & tables["DELETED"].isNull(), F.lit(placeholder)) \
        .otherwise(tables["COMMENT"])
    return joined.select(*[comment.alias(c) if c == "COMMENT" else tables[c]
                           for c in tables.columns])


def apply_privilege_items(user_grants: DataFrame, items: DataFrame, as_of: datetime,
                          granted_by: str = "SECURITYADMIN") -> DataFrame:
    """Revoke each item's live admin grant (DELETED_ON = as_of) and grant its limited role.

    A limited-role grant is added only if the user holds no live one, so
    applying twice changes nothing.
    """
    chosen = (items.filter(F.col("SOURCE") == F.lit("privilege"))
              .select(F.col("USER_NAME").alias("_U"), F.col("ROLE_NAME").alias("_R"),
                      F.col("REPLACEMENT_ROLE").alias("_NEW")).distinct())
    revoke = chosen.select("_U", "_R").distinct().withColumn("_REVOKE", F.lit(True))
    marked = user_grants.join(revoke, (user_grants["GRANTEE_NAME"] == revoke["_U"])
                              & (user_grants["ROLE"] == revoke["_R"]), "left")
    deleted = F.when(F.col("_REVOKE") & user_grants["DELETED_ON"].isNull(), ntz(as_of)) \
        .otherwise(user_grants["DELETED_ON"])
    revoked = marked.select(*[deleted.alias(c) if c == "DELETED_ON" else user_grants[c]
                              for c in user_grants.columns])
    live_new = (user_grants.filter(F.col("DELETED_ON").isNull())
                .select(F.col("GRANTEE_NAME").alias("_U"), F.col("ROLE").alias("_NEW")).distinct())
    grants = (chosen.join(live_new, ["_U", "_NEW"], "left_anti")
              .select(ntz(as_of).alias("CREATED_ON"), F.lit(None).cast("timestamp_ntz").alias("DELETED_ON"),
                      F.col("_NEW").alias("ROLE"), F.lit("USER").alias("GRANTED_TO"),
                      F.col("_U").alias("GRANTEE_NAME"), F.lit(granted_by).alias("GRANTED_BY"))
              .distinct())
    return revoked.unionByName(grants.select(*user_grants.columns))


def _fix_sql() -> dict[str, str]:
    from .catalog import UNDERDOCUMENTED_TABLES_SQL
    from .grants import PRIVILEGED_USERS_SQL
    from .pii import UNMASKED_PII_SQL
    prio = " ".join(f"WHEN '{c}' THEN '{p}'" for c, p in CATEGORY_PRIORITY.items())
    masking = f"""
SELECT COLUMN_ID, TABLE_CATALOG AS DATABASE_NAME, CASE PII_CATEGORY {prio} ELSE 'MEDIUM' END AS PRIORITY,
       'Unmasked PII Column' AS TYPE, TABLE_SCHEMA || '.' || TABLE_NAME || '.' || COLUMN_NAME AS TARGET,
       PII_CATEGORY, upper('MASK_' || TABLE_NAME || '_' || COLUMN_NAME) AS POLICY_NAME,
       CASE WHEN upper(DATA_TYPE) LIKE '%INT%' OR upper(DATA_TYPE) LIKE '%FLOAT%'
                 OR upper(DATA_TYPE) LIKE '%NUMBER%' OR upper(DATA_TYPE) LIKE '%DECIMAL%'
            THEN 'NUMBER' ELSE 'STRING' END AS VALUE_TYPE,
       TABLE_SCHEMA, TABLE_NAME, COLUMN_NAME
FROM ({UNMASKED_PII_SQL})"""
    docs = f"""
SELECT TABLE_CATALOG AS DATABASE_NAME, TABLE_SCHEMA, TABLE_NAME, 'MEDIUM' AS PRIORITY,
       'Undocumented Table' AS TYPE, TABLE_SCHEMA || '.' || TABLE_NAME AS TARGET,
       CAST(NULL AS VARCHAR) AS PII_CATEGORY, TOTAL_COLUMNS - DOCUMENTED_COLUMNS AS UNDOCUMENTED_COLUMNS
FROM ({UNDERDOCUMENTED_TABLES_SQL})"""
    priv = f"""
SELECT USER_NAME, ROLE_NAME, 'HIGH' AS PRIORITY, 'Overprivileged User' AS TYPE,
       USER_NAME || ' → ' || ROLE_NAME AS TARGET, ROLE_NAME || '_LIMITED' AS REPLACEMENT_ROLE,
       CAST(NULL AS VARCHAR) AS PII_CATEGORY
FROM ({PRIVILEGED_USERS_SQL}) WHERE ROLE_NAME = 'ACCOUNTADMIN'
  AND (SELECT count(*) FROM ({PRIVILEGED_USERS_SQL}) WHERE ROLE_NAME = 'ACCOUNTADMIN') > 3"""
    items = f"""
SELECT DATABASE_NAME, PRIORITY, 'masking' AS SOURCE, TYPE, TARGET, PII_CATEGORY, TABLE_SCHEMA,
       TABLE_NAME, COLUMN_NAME, CAST(NULL AS VARCHAR) AS USER_NAME FROM ({masking})
UNION ALL
SELECT DATABASE_NAME, PRIORITY, 'documentation', TYPE, TARGET, PII_CATEGORY, TABLE_SCHEMA, TABLE_NAME,
       NULL, NULL FROM ({docs})
UNION ALL
SELECT NULL, PRIORITY, 'privilege', TYPE, TARGET, PII_CATEGORY, NULL, NULL, NULL, USER_NAME FROM ({priv})"""
    plan = f"""
SELECT DATABASE_NAME,
       row_number() OVER (PARTITION BY DATABASE_NAME ORDER BY
         CASE PRIORITY WHEN 'HIGH' THEN 0 WHEN 'MEDIUM' THEN 1 WHEN 'LOW' THEN 2 ELSE 3 END,
         CASE SOURCE WHEN 'masking' THEN 0 WHEN 'documentation' THEN 1 ELSE 2 END,
         TABLE_SCHEMA NULLS FIRST, TABLE_NAME NULLS FIRST, COLUMN_NAME NULLS FIRST,
         USER_NAME NULLS FIRST, TARGET NULLS FIRST) AS PLAN_RANK,
       PRIORITY, SOURCE, TYPE, TARGET, PII_CATEGORY
FROM ({items})"""
    summary = f"""
SELECT DATABASE_NAME, count(*) FILTER (WHERE PRIORITY = 'HIGH') AS HIGH,
       count(*) FILTER (WHERE PRIORITY = 'MEDIUM') AS MEDIUM, count(*) FILTER (WHERE PRIORITY = 'LOW') AS LOW
FROM ({plan}) GROUP BY DATABASE_NAME"""
    masking_out = ("SELECT COLUMN_ID, DATABASE_NAME, PRIORITY, TYPE, TARGET, PII_CATEGORY, POLICY_NAME, "
                   f"VALUE_TYPE FROM ({masking})")
    return {"masking": masking_out, "docs": docs, "priv": priv, "plan": plan, "summary": summary}


_FIX_SQL = _fix_sql()
MASKING_FIXES_SQL = _FIX_SQL["masking"]
DOCUMENTATION_FIXES_SQL = _FIX_SQL["docs"]
PRIVILEGE_FIXES_SQL = _FIX_SQL["priv"]
REMEDIATION_PLAN_SQL = _FIX_SQL["plan"]
REMEDIATION_SUMMARY_SQL = _FIX_SQL["summary"]

APPLY_REMEDIATIONS_SQL = f"""
WITH n AS (SELECT DISTINCT DATABASE_NAME AS DB, TABLE_SCHEMA AS SCH, POLICY_NAME, TABLE_NAME AS TBL, COLUMN_NAME AS COL
           FROM ({_FIX_SQL["masking"].replace("SELECT COLUMN_ID, DATABASE_NAME, PRIORITY, TYPE, TARGET, PII_CATEGORY, POLICY_NAME, VALUE_TYPE FROM", "SELECT * FROM")}))
SELECT * FROM policy_refs
UNION ALL
SELECT CAST(NULL AS BIGINT), DB, SCH, POLICY_NAME, 'MASKING_POLICY', DB, SCH, TBL, 'TABLE', COL, CAST(NULL AS VARCHAR), 'ACTIVE'
FROM n WHERE NOT EXISTS (
  SELECT 1 FROM policy_refs p WHERE p.POLICY_DB IS NOT DISTINCT FROM n.DB AND p.POLICY_SCHEMA IS NOT DISTINCT FROM n.SCH
    AND p.POLICY_NAME IS NOT DISTINCT FROM n.POLICY_NAME AND p.POLICY_KIND = 'MASKING_POLICY'
    AND p.REF_DATABASE_NAME IS NOT DISTINCT FROM n.DB AND p.REF_SCHEMA_NAME IS NOT DISTINCT FROM n.SCH
    AND p.REF_ENTITY_NAME IS NOT DISTINCT FROM n.TBL AND p.REF_ENTITY_DOMAIN = 'TABLE'
    AND p.REF_COLUMN_NAME IS NOT DISTINCT FROM n.COL)
"""
