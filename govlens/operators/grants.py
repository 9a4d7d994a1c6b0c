"""Privilege audit: administrators, PUBLIC grants, principals and the role hierarchy."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.graph import reachable_pairs, stored
from ..functions.timeutil import days_before
from ..functions.unions import disjoint_parts
from ..rules import PRIVILEGED_ROLES, PUBLIC_GRANTS_LIMIT
from .access import in_window

#: The role that every user holds.
PUBLIC_ROLE = "PUBLIC"

#: Roles of users, repeats included, that one task expands.
ROLES_PER_TASK = 500_000

#: Rows of a role closure up to which every task gets all of it; a larger one is shuffled.
MAX_BROADCAST_ROLES = 1_000_000


def privileged_users(user_grants: DataFrame,
                     roles: Sequence[str] = PRIVILEGED_ROLES) -> DataFrame:
    """Distinct (USER_NAME, ROLE_NAME) for live grants of a privileged role, account-wide."""
    return (user_grants.filter(F.col("DELETED_ON").isNull() & F.col("ROLE").isin(list(roles)))
            .select(F.col("GRANTEE_NAME").alias("USER_NAME"), F.col("ROLE").alias("ROLE_NAME"))
            .distinct())


PRIVILEGED_USERS_SQL = """
SELECT DISTINCT GRANTEE_NAME AS USER_NAME, ROLE AS ROLE_NAME FROM user_grants
WHERE DELETED_ON IS NULL AND ROLE IN ('ACCOUNTADMIN', 'SECURITYADMIN', 'SYSADMIN', 'ORGADMIN')
"""


def public_grants(role_grants: DataFrame, limit: int | None = PUBLIC_GRANTS_LIMIT) -> DataFrame:
    """Live privileges granted to PUBLIC, object kinds in descending order, capped.

    Repeated source rows count once. Ties are broken by privilege and object
    name so that the capped list is deterministic.
    """
    rows = (role_grants.filter((F.col("GRANTEE_NAME") == F.lit("PUBLIC"))
                               & F.col("DELETED_ON").isNull())
            .distinct()
            .select("PRIVILEGE", F.col("NAME").alias("OBJECT_NAME"), "GRANTED_ON")
            .orderBy(F.col("GRANTED_ON").desc(), "PRIVILEGE", "OBJECT_NAME"))
    return rows.limit(limit) if limit is not None else rows


PUBLIC_GRANTS_SQL = """
SELECT PRIVILEGE, NAME AS OBJECT_NAME, GRANTED_ON
FROM (SELECT DISTINCT * FROM role_grants WHERE GRANTEE_NAME = 'PUBLIC' AND DELETED_ON IS NULL)
ORDER BY GRANTED_ON DESC, PRIVILEGE, OBJECT_NAME LIMIT 100
"""


def principal_counts(user_grants: DataFrame, role_grants: DataFrame,
                     roles: Sequence[str] = PRIVILEGED_ROLES) -> DataFrame:
    """Live users, live roles and privileged role assignments, account-wide.

    Users are the distinct grantees of live user grants. Roles are the
    distinct names among roles granted to users, grantee roles, and roles
    granted to roles. Privileged assignments count live rows, repeats
    included.
    """
    live_users = user_grants.filter(F.col("DELETED_ON").isNull())
    live_roles = role_grants.filter(F.col("DELETED_ON").isNull())
    user_side = live_users.agg(
        F.countDistinct("GRANTEE_NAME").alias("TOTAL_USERS"),
        F.count_if(F.col("ROLE").isin(list(roles))).alias("PRIVILEGED_ASSIGNMENTS"))
    role_names = (live_users.select(F.col("ROLE").alias("R"))
                  .unionByName(live_roles.select(F.col("GRANTEE_NAME").alias("R")))
                  .unionByName(live_roles.filter(F.col("GRANTED_ON") == F.lit("ROLE"))
                               .select(F.col("NAME").alias("R"))))
    role_side = role_names.agg(F.countDistinct("R").alias("TOTAL_ROLES"))
    return user_side.crossJoin(role_side).select("TOTAL_USERS", "TOTAL_ROLES",
                                                 "PRIVILEGED_ASSIGNMENTS")


PRINCIPAL_COUNTS_SQL = """
SELECT
  (SELECT count(DISTINCT GRANTEE_NAME) FROM user_grants WHERE DELETED_ON IS NULL) AS TOTAL_USERS,
  (SELECT count(DISTINCT R) FROM (
      SELECT ROLE AS R FROM user_grants WHERE DELETED_ON IS NULL
      UNION ALL SELECT GRANTEE_NAME FROM role_grants WHERE DELETED_ON IS NULL
      UNION ALL SELECT NAME FROM role_grants WHERE DELETED_ON IS NULL AND GRANTED_ON = 'ROLE')) AS TOTAL_ROLES,
  (SELECT count(*) FROM user_grants WHERE DELETED_ON IS NULL
     AND ROLE IN ('ACCOUNTADMIN', 'SECURITYADMIN', 'SYSADMIN', 'ORGADMIN')) AS PRIVILEGED_ASSIGNMENTS
"""


def privileged_by_role(privileged: DataFrame) -> DataFrame:
    """Distinct holders per privileged role."""
    return privileged.groupBy("ROLE_NAME").agg(F.count(F.lit(1)).alias("ASSIGNMENTS"))


PRIVILEGED_BY_ROLE_SQL = f"""
SELECT ROLE_NAME, count(*) AS ASSIGNMENTS FROM ({PRIVILEGED_USERS_SQL}) GROUP BY ROLE_NAME
"""


def role_closure(role_grants: DataFrame, role_names: DataFrame) -> DataFrame:
    """Every role each role effectively holds, with the fewest hops (0 for itself).

    Edges come from live role-to-role grants: a holder of GRANTEE_NAME also
    holds NAME. The walk runs over roles only, which are few compared with
    users, and ends on cycles.
    """
    edges = (role_grants.filter(F.col("DELETED_ON").isNull()
                                & (F.col("GRANTED_ON") == F.lit("ROLE")))
             .select(F.col("GRANTEE_NAME").alias("SRC"), F.col("NAME").alias("DST")))
    starts = role_names.select(F.col("ROLE").alias("START"), F.col("ROLE").alias("NODE"))
    return reachable_pairs(starts, edges)


def effective_role_grants(user_grants: DataFrame, role_grants: DataFrame,
                          roles: Sequence[str] = PRIVILEGED_ROLES) -> DataFrame:
    """Each user's live roles expanded through the hierarchy, with fewest hops.

    The role closure is computed once over roles, then joined to the users'
    direct grants; the minimum depth per (user, role) is kept. A few grants can
    open very many roles, so users are dealt to as many tasks as their roles
    need, and each task finishes its users.
    """
    direct = stored(user_grants.filter(F.col("DELETED_ON").isNull())
                    .select(F.col("GRANTEE_NAME").alias("USER_NAME"), "ROLE").distinct(), "direct_roles")
    closure = stored(role_closure(role_grants, direct.select("ROLE").distinct()), "role_closure")
    held = closure.groupBy(F.col("START").alias("ROLE")).agg(F.count(F.lit(1)).alias("ROLES"))
    tasks = (direct.join(held, "ROLE").agg(F.sum("ROLES")).first()[0] or 0) // ROLES_PER_TASK + 1
    if closure.count() <= MAX_BROADCAST_ROLES:
        joined = direct.repartition(tasks, "USER_NAME").join(F.broadcast(closure), F.col("ROLE") == F.col("START"))
    else:
        joined = direct.join(closure, F.col("ROLE") == F.col("START")).repartition(tasks, "USER_NAME")
    return (joined.groupBy("USER_NAME", F.col("NODE").alias("ROLE_NAME"))
            .agg(F.min("DEPTH").cast("int").alias("DEPTH"))
            .withColumn("PRIVILEGED", F.col("ROLE_NAME").isin(list(roles))))


EFFECTIVE_ROLE_GRANTS_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT GRANTEE_NAME AS SRC, NAME AS DST FROM role_grants
  WHERE DELETED_ON IS NULL AND GRANTED_ON = 'ROLE'),
direct AS (SELECT DISTINCT GRANTEE_NAME AS USER_NAME, ROLE FROM user_grants WHERE DELETED_ON IS NULL),
walk(USER_NAME, ROLE_NAME, DEPTH) AS (
  SELECT USER_NAME, ROLE, 0 FROM direct
  UNION
  SELECT w.USER_NAME, e.DST, w.DEPTH + 1 FROM walk w JOIN edges e ON e.SRC = w.ROLE_NAME
  WHERE w.DEPTH < 16)
SELECT USER_NAME, ROLE_NAME, min(DEPTH)::INTEGER AS DEPTH,
       ROLE_NAME IN ('ACCOUNTADMIN', 'SECURITYADMIN', 'SYSADMIN', 'ORGADMIN') AS PRIVILEGED
FROM walk GROUP BY USER_NAME, ROLE_NAME
"""


def grants_on_dropped_objects(role_grants: DataFrame, tables: DataFrame) -> DataFrame:
    """Live table and view privileges whose object has no live catalog row."""
    grants = role_grants.filter(F.col("DELETED_ON").isNull()
                                & F.col("GRANTED_ON").isin("TABLE", "VIEW"))
    live_tables = (tables.filter(F.col("DELETED").isNull())
                   .select("TABLE_CATALOG", "TABLE_SCHEMA", F.col("TABLE_NAME").alias("NAME"))
                   .distinct())
    return (grants.join(live_tables, ["TABLE_CATALOG", "TABLE_SCHEMA", "NAME"], "left_anti")
            .select("PRIVILEGE", "GRANTED_ON", "TABLE_CATALOG", "TABLE_SCHEMA", "NAME",
                    "GRANTEE_NAME")
            .distinct())


GRANTS_ON_DROPPED_OBJECTS_SQL = """
SELECT DISTINCT g.PRIVILEGE, g.GRANTED_ON, g.TABLE_CATALOG, g.TABLE_SCHEMA, g.NAME, g.GRANTEE_NAME
FROM role_grants g
WHERE g.DELETED_ON IS NULL AND g.GRANTED_ON IN ('TABLE', 'VIEW')
  AND NOT EXISTS (SELECT 1 FROM catalog_tables t WHERE t.DELETED IS NULL
                  AND t.TABLE_CATALOG = g.TABLE_CATALOG AND t.TABLE_SCHEMA = g.TABLE_SCHEMA
                  AND t.TABLE_NAME = g.NAME)
"""


def dormant_privileged_users(privileged: DataFrame, access_history: DataFrame,
                             as_of: datetime, days: int = 30) -> DataFrame:
    """Privileged holders who ran no query in the look-back window, with their last query ever.

    The access log is reduced to one row per user (latest query time) by a
    partially aggregated group-by before it meets the small privileged list.
    """
    start = days_before(as_of, days)
    last = (access_history.groupBy("USER_NAME")
            .agg(F.max("QUERY_START_TIME").alias("LAST_QUERY"),
                 F.max(F.when(F.col("QUERY_START_TIME") >= start, F.lit(1))).alias("_ACTIVE")))
    return (privileged.join(last, "USER_NAME", "left")
            .filter(F.col("_ACTIVE").isNull())
            .select("USER_NAME", "ROLE_NAME", "LAST_QUERY"))


READ_PRIVILEGES = ["SELECT", "OWNERSHIP"]


def pii_exposure_by_role(user_grants: DataFrame, role_grants: DataFrame, exposed: DataFrame) -> DataFrame:
    """Roles that can read tables holding unmasked personal columns, and how many users hold them.

    ``exposed`` lists unmasked personal-data columns (TABLE_CATALOG,
    TABLE_SCHEMA, TABLE_NAME, COLUMN_NAME, PII_CATEGORY). One row per table and
    role that has a live SELECT or OWNERSHIP grant on it or inherits one from
    a role it holds: the PRIVILEGES, whether any is the role's own (DIRECT),
    the unmasked columns and their categories, and HOLDERS, the users who hold
    the role directly or through the hierarchy. Exposure is reported per role,
    not per user, so the result never multiplies users by tables. Grants are
    limited to exposed tables before they meet the roles that inherit them.
    """
    per_table = (exposed.groupBy("TABLE_CATALOG", "TABLE_SCHEMA", "TABLE_NAME")
                 .agg(F.count(F.lit(1)).alias("UNMASKED_PII_COLUMNS"),
                      F.array_sort(F.collect_set("COLUMN_NAME")).alias("COLUMN_NAMES"),
                      F.array_sort(F.collect_set("PII_CATEGORY")).alias("PII_CATEGORIES")))
    live = role_grants.filter(F.col("DELETED_ON").isNull())
    reads = (live.filter(F.col("GRANTED_ON").isin("TABLE", "VIEW") & F.col("PRIVILEGE").isin(READ_PRIVILEGES))
             .select(F.col("GRANTEE_NAME").alias("_ROLE"), "TABLE_CATALOG", "TABLE_SCHEMA",
                     F.col("NAME").alias("TABLE_NAME"), "PRIVILEGE").distinct())
    direct = (user_grants.filter(F.col("DELETED_ON").isNull())
              .select(F.col("GRANTEE_NAME").alias("USER_NAME"), "ROLE").distinct())
    roles = direct.select("ROLE").union(live.select("GRANTEE_NAME")).distinct()
    closure = stored(role_closure(role_grants, roles), "role_closure")
    held = role_holders(direct, closure)
    closure = closure.select(F.col("START").alias("ROLE_NAME"), F.col("NODE").alias("_ROLE"))
    table = ["TABLE_CATALOG", "TABLE_SCHEMA", "TABLE_NAME"]
    readable = (reads.join(per_table.select(*table), table, "left_semi").join(closure, "_ROLE")
                .groupBy("ROLE_NAME", *table)
                .agg(F.array_sort(F.collect_set("PRIVILEGE")).alias("PRIVILEGES"),
                     F.bool_or(F.col("_ROLE") == F.col("ROLE_NAME")).alias("DIRECT")))
    return (readable.join(per_table, table).join(held, "ROLE_NAME", "left")
            .select("ROLE_NAME", *table, F.array_join("PRIVILEGES", ",").alias("PRIVILEGES"), "DIRECT",
                    "UNMASKED_PII_COLUMNS", F.array_join("COLUMN_NAMES", ", ").alias("COLUMN_NAMES"),
                    F.array_join("PII_CATEGORIES", ", ").alias("PII_CATEGORIES"),
                    F.coalesce(F.col("HOLDERS"), F.lit(0)).cast("long").alias("HOLDERS")))


def _exposure_by_role_sql() -> str:
    from .pii import PII_COLUMNS_SQL
    return f"""
WITH RECURSIVE pii AS ({PII_COLUMNS_SQL}),
exposed AS (SELECT * FROM pii WHERE NOT EXISTS (
    SELECT 1 FROM policy_refs p WHERE p.POLICY_KIND = 'MASKING_POLICY' AND p.REF_DATABASE_NAME = pii.TABLE_CATALOG
      AND p.REF_SCHEMA_NAME = pii.TABLE_SCHEMA AND p.REF_ENTITY_NAME = pii.TABLE_NAME
      AND upper(p.REF_COLUMN_NAME) = upper(pii.COLUMN_NAME))),
per_table AS (SELECT TABLE_CATALOG, TABLE_SCHEMA, TABLE_NAME, count(*) AS UNMASKED_PII_COLUMNS,
                     array_to_string(list_sort(list_distinct(list(COLUMN_NAME))), ', ') AS COLUMN_NAMES,
                     array_to_string(list_sort(list_distinct(list(PII_CATEGORY))), ', ') AS PII_CATEGORIES
              FROM exposed GROUP BY ALL),
closure(ROLE_NAME, HELD) AS (
  SELECT r, r FROM (SELECT ROLE AS r FROM user_grants WHERE DELETED_ON IS NULL
                    UNION SELECT GRANTEE_NAME FROM role_grants WHERE DELETED_ON IS NULL)
  UNION SELECT c.ROLE_NAME, g.NAME FROM closure c JOIN role_grants g ON g.GRANTEE_NAME = c.HELD
  WHERE g.DELETED_ON IS NULL AND g.GRANTED_ON = 'ROLE'),
reads AS (SELECT c.ROLE_NAME, TABLE_CATALOG, TABLE_SCHEMA, NAME AS TABLE_NAME,
                 array_to_string(list_sort(list_distinct(list(PRIVILEGE))), ',') AS PRIVILEGES,
                 bool_or(c.ROLE_NAME = GRANTEE_NAME) AS DIRECT
          FROM role_grants JOIN closure c ON c.HELD = GRANTEE_NAME
          WHERE DELETED_ON IS NULL AND GRANTED_ON IN ('TABLE', 'VIEW') AND PRIVILEGE IN ('SELECT', 'OWNERSHIP') GROUP BY ALL),
holders AS (SELECT c.HELD AS ROLE_NAME, count(DISTINCT GRANTEE_NAME) AS HOLDERS
            FROM user_grants u JOIN closure c ON c.ROLE_NAME = u.ROLE WHERE DELETED_ON IS NULL GROUP BY c.HELD)
SELECT r.ROLE_NAME, r.TABLE_CATALOG, r.TABLE_SCHEMA, r.TABLE_NAME, r.PRIVILEGES, r.DIRECT, t.UNMASKED_PII_COLUMNS,
       t.COLUMN_NAMES, t.PII_CATEGORIES, coalesce(h.HOLDERS, 0) AS HOLDERS
FROM reads r JOIN per_table t USING (TABLE_CATALOG, TABLE_SCHEMA, TABLE_NAME) LEFT JOIN holders h USING (ROLE_NAME)
"""


PII_EXPOSURE_BY_ROLE_SQL = _exposure_by_role_sql()


def direct_roles(user_grants: DataFrame) -> DataFrame:
    """(USER_NAME, ROLE) for every role that a user was granted, and PUBLIC for each such user."""
    return (user_grants.filter(F.col("DELETED_ON").isNull())
            .select(F.col("GRANTEE_NAME").alias("USER_NAME"), F.explode(F.array("ROLE", F.lit(PUBLIC_ROLE))).alias("ROLE")).distinct())


def role_holders(direct: DataFrame, closure: DataFrame) -> DataFrame:
    """How many users hold each role, directly or through the hierarchy: ROLE_NAME and HOLDERS.

    ``direct`` has USER_NAME and ROLE, ``closure`` comes from ``role_closure``. Users of powerful
    roles hold nearly every role, so they are counted without listing each user's roles.
    """
    parts, contents = disjoint_parts(direct.select(F.col("USER_NAME").alias("OWNER"), F.col("ROLE").alias("SET")),
                                     closure.select(F.col("START").alias("SET"), F.col("NODE").alias("ITEM")))
    users = parts.groupBy("PART").agg(F.count(F.lit(1)).alias("USERS"))
    return contents.join(users, "PART").groupBy(F.col("ITEM").alias("ROLE_NAME")).agg(F.sum("USERS").alias("HOLDERS"))


def effective_pii_readers(user_grants: DataFrame, role_grants: DataFrame, exposed: DataFrame) -> DataFrame:
    """How many unmasked personal-data columns each user can read, by category, through any role held.

    ``exposed`` lists the unmasked columns. They are counted per table first, and
    the tables that a role can read are listed per role, not per user. Each
    user's roles then split into parts that share no table, so that their
    counts add up; users with the same powerful roles share those parts.
    """
    table = ["TABLE_CATALOG", "TABLE_SCHEMA", "TABLE_NAME"]
    per_table = stored(exposed.groupBy(*table, "PII_CATEGORY").agg(F.countDistinct("COLUMN_ID").alias("COLUMNS"))
                       .groupBy(*table).agg(F.collect_list(F.struct("PII_CATEGORY", "COLUMNS")).alias("CATEGORIES"))
                       .withColumn("ITEM", F.monotonically_increasing_id()), "exposed_tables")
    direct = stored(direct_roles(user_grants), "direct_roles")
    closure = role_closure(role_grants, direct.select("ROLE").distinct())
    reads = (role_grants.filter(F.col("DELETED_ON").isNull() & F.col("GRANTED_ON").isin("TABLE", "VIEW")
                                & F.col("PRIVILEGE").isin(READ_PRIVILEGES))
             .select(F.col("GRANTEE_NAME").alias("NODE"), "TABLE_CATALOG", "TABLE_SCHEMA", F.col("NAME").alias("TABLE_NAME"))
             .join(per_table, table).select("NODE", "ITEM").distinct())
    readable = stored(reads.join(closure, "NODE").select(F.col("START").alias("SET"), "ITEM").distinct(), "readable_tables")
    parts, contents = disjoint_parts(direct.select(F.col("USER_NAME").alias("OWNER"), F.col("ROLE").alias("SET")), readable)
    counts = (contents.join(per_table.select("ITEM", F.inline("CATEGORIES")), "ITEM").groupBy("PART", "PII_CATEGORY")
              .agg(F.sum("COLUMNS").alias("COLUMNS"), F.count(F.lit(1)).alias("TABLES")))
    return (parts.join(counts, "PART").groupBy(F.col("OWNER").alias("USER_NAME"), "PII_CATEGORY")
            .agg(F.sum("COLUMNS").alias("READABLE_COLUMNS"), F.sum("TABLES").alias("READABLE_TABLES")))


def _pii_readers_sql() -> str:
    from .pii import PII_COLUMNS_SQL
    return f"""
WITH RECURSIVE pii AS ({PII_COLUMNS_SQL}),
exposed AS (SELECT * FROM pii WHERE NOT EXISTS (
    SELECT 1 FROM policy_refs p WHERE p.POLICY_KIND = 'MASKING_POLICY' AND p.REF_DATABASE_NAME = pii.TABLE_CATALOG
      AND p.REF_SCHEMA_NAME = pii.TABLE_SCHEMA AND p.REF_ENTITY_NAME = pii.TABLE_NAME
      AND upper(p.REF_COLUMN_NAME) = upper(pii.COLUMN_NAME))),
held(USER_NAME, ROLE_NAME) AS (
  SELECT GRANTEE_NAME, unnest([ROLE, 'PUBLIC']) FROM user_grants WHERE DELETED_ON IS NULL
  UNION SELECT h.USER_NAME, g.NAME FROM held h JOIN role_grants g ON g.GRANTEE_NAME = h.ROLE_NAME
  WHERE g.DELETED_ON IS NULL AND g.GRANTED_ON = 'ROLE')
SELECT h.USER_NAME, e.PII_CATEGORY, count(DISTINCT e.COLUMN_ID) AS READABLE_COLUMNS,
       count(DISTINCT (e.TABLE_CATALOG, e.TABLE_SCHEMA, e.TABLE_NAME)) AS READABLE_TABLES
FROM held h JOIN role_grants g ON g.GRANTEE_NAME = h.ROLE_NAME AND g.DELETED_ON IS NULL
  AND g.GRANTED_ON IN ('TABLE', 'VIEW') AND g.PRIVILEGE IN ('SELECT', 'OWNERSHIP')
JOIN exposed e ON e.TABLE_CATALOG = g.TABLE_CATALOG AND e.TABLE_SCHEMA = g.TABLE_SCHEMA AND e.TABLE_NAME = g.NAME
GROUP BY ALL
"""


EFFECTIVE_PII_READERS_SQL = _pii_readers_sql()

REVIEWED_PRIVILEGES = ["SELECT", "INSERT", "UPDATE", "DELETE"]


def access_recertification(role_grants: DataFrame, user_grants: DataFrame, tables: DataFrame,
                           access_history: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Every read and write privilege on a live table, with its holders and their use of it in the window.

    The log is reduced to the latest use per user, table and kind (read or
    write). Each grant is listed under the roles that lead to it, and a use
    meets it only under a role that its user was granted: neither all roles of
    a user nor all grants on a busy table are tried. A use counts for each
    privilege and role that permits it.
    """
    live = tables.filter(F.col("DELETED").isNull()).select("TABLE_ID", "TABLE_CATALOG", "TABLE_SCHEMA", "TABLE_NAME")
    reviewed = stored(
        role_grants.filter(F.col("DELETED_ON").isNull() & F.col("GRANTED_ON").isin("TABLE", "VIEW")
                           & F.col("PRIVILEGE").isin(REVIEWED_PRIVILEGES))
        .select("TABLE_CATALOG", "TABLE_SCHEMA", F.col("NAME").alias("TABLE_NAME"),
                F.col("GRANTEE_NAME").alias("ROLE_NAME"), "PRIVILEGE")
        .join(live, ["TABLE_CATALOG", "TABLE_SCHEMA", "TABLE_NAME"]).distinct()
        .withColumn("WRITES", F.col("PRIVILEGE") != F.lit("SELECT")), "reviewed_grants")
    direct = stored(direct_roles(user_grants), "direct_roles")
    closure = stored(role_closure(role_grants, direct.select("ROLE").distinct()), "role_closure")
    window = in_window(access_history, as_of, days)

    def uses(objects: str, writes: bool) -> Column:
        ids = F.coalesce(F.col(f"{objects}.objectId"), F.array().cast("array<bigint>"))
        return F.transform(ids, lambda x: F.struct(x.alias("TABLE_ID"), F.lit(writes).alias("WRITES")))

    each = F.inline(F.concat(uses("DIRECT_OBJECTS_ACCESSED", False), uses("OBJECTS_MODIFIED", True)))
    used = (window.select("USER_NAME", "QUERY_START_TIME", each).filter(F.col("TABLE_ID").isNotNull())
            .groupBy("USER_NAME", "TABLE_ID", "WRITES").agg(F.max("QUERY_START_TIME").alias("LAST_USED")))
    key = ["TABLE_ID", "ROLE_NAME", "WRITES"]
    permits = (reviewed.select(*key).distinct().join(closure, F.col("ROLE_NAME") == F.col("NODE"))
               .select(*key, F.col("START").alias("ROLE")))
    active = (used.join(reviewed.select("TABLE_ID", "WRITES").distinct(), ["TABLE_ID", "WRITES"], "left_semi")
              .join(direct, "USER_NAME").join(permits, ["TABLE_ID", "WRITES", "ROLE"])
              .groupBy(*key, "USER_NAME").agg(F.max("LAST_USED").alias("LAST_USED"))
              .groupBy(*key).agg(F.count(F.lit(1)).alias("ACTIVE_HOLDERS"), F.max("LAST_USED").alias("LAST_USED")))
    holders = role_holders(direct, closure)
    return (reviewed.join(holders, "ROLE_NAME", "left").join(active, key, "left")
            .select("TABLE_ID", "TABLE_CATALOG", "TABLE_SCHEMA", "TABLE_NAME", "ROLE_NAME", "PRIVILEGE",
                    F.coalesce("HOLDERS", F.lit(0)).alias("HOLDERS"),
                    F.coalesce("ACTIVE_HOLDERS", F.lit(0)).alias("ACTIVE_HOLDERS"), "LAST_USED"))


ACCESS_RECERTIFICATION_SQL = """
WITH RECURSIVE held(USER_NAME, ROLE_NAME) AS (
  SELECT GRANTEE_NAME, unnest([ROLE, 'PUBLIC']) FROM user_grants WHERE DELETED_ON IS NULL
  UNION SELECT h.USER_NAME, g.NAME FROM held h JOIN role_grants g ON g.GRANTEE_NAME = h.ROLE_NAME
  WHERE g.DELETED_ON IS NULL AND g.GRANTED_ON = 'ROLE'),
reviewed AS (SELECT DISTINCT t.TABLE_ID, t.TABLE_CATALOG, t.TABLE_SCHEMA, t.TABLE_NAME, g.GRANTEE_NAME AS ROLE_NAME, g.PRIVILEGE
  FROM role_grants g JOIN catalog_tables t ON t.DELETED IS NULL AND t.TABLE_CATALOG = g.TABLE_CATALOG
    AND t.TABLE_SCHEMA = g.TABLE_SCHEMA AND t.TABLE_NAME = g.NAME
  WHERE g.DELETED_ON IS NULL AND g.GRANTED_ON IN ('TABLE', 'VIEW') AND g.PRIVILEGE IN ('SELECT', 'INSERT', 'UPDATE', 'DELETE')),
w AS (SELECT * FROM access_history WHERE QUERY_START_TIME >= TIMESTAMP '2026-11-01 00:00:00'),
used AS (SELECT USER_NAME, QUERY_START_TIME, false AS WRITES, unnest(DIRECT_OBJECTS_ACCESSED).objectId AS TABLE_ID FROM w
  UNION ALL SELECT USER_NAME, QUERY_START_TIME, true, unnest(OBJECTS_MODIFIED).objectId FROM w)
SELECT r.*, (SELECT count(DISTINCT USER_NAME) FROM held h WHERE h.ROLE_NAME = r.ROLE_NAME) AS HOLDERS,
       count(DISTINCT u.USER_NAME) AS ACTIVE_HOLDERS, max(u.QUERY_START_TIME) AS LAST_USED
FROM reviewed r LEFT JOIN (SELECT used.*, h.ROLE_NAME FROM used JOIN held h USING (USER_NAME)) u
  ON u.TABLE_ID = r.TABLE_ID AND u.ROLE_NAME = r.ROLE_NAME AND u.WRITES = (r.PRIVILEGE <> 'SELECT')
GROUP BY ALL
"""
