"""Governance scoring: four 0-25 pillars and a 0-100 total with a letter grade, per scope.

Scopes are every database (schema label ALL) and every database-schema pair
that holds a live table outside INFORMATION_SCHEMA. All scopes are scored in
one job: inputs are expanded to the two scopes each row belongs to, then
aggregated by scope. Pillars are kept as whole tenths (half-even on the
exact ratio) so that totals add exactly. Scopes with no personal data, no
documentation rows or no tables are kept by starting from the list of
scopes and left-joining each pillar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rounding import half_even_tenths, tenths_to_double
from ..functions.scope import (SCOPE_DB, SCOPE_SCHEMA, expand_scopes, outside_information_schema,
                               schema_label)
from ..rules import (GRADE_BANDS, LOWEST_GRADE, LOWEST_PILLAR_STATUS, MAX_HEALTHY_ADMINS,
                     MAX_HEALTHY_PUBLIC_GRANTS, PILLAR_STATUS_BANDS, PRIVILEGED_ROLES)
from ..functions.names import pii_category
from .catalog import documented, live
from .grants import privileged_users, public_grants
from .policies import policy_coverage

PILLAR_POINTS = 25


def scope_table_counts(tables: DataFrame) -> DataFrame:
    """Every scope holding a live table outside INFORMATION_SCHEMA, with its base-table count POL_T.

    One aggregation per (database, schema) over the catalog, then a tiny
    expansion to whole-database scopes (SCOPE_SCHEMA null).
    """
    per_schema = (live(tables)
                  .filter(outside_information_schema(F.col("TABLE_SCHEMA"))
                          & F.col("TABLE_CATALOG").isNotNull())
                  .groupBy("TABLE_CATALOG", "TABLE_SCHEMA")
                  .agg(F.count_if(F.col("TABLE_TYPE") == F.lit("BASE TABLE")).alias("_BT")))
    return (expand_scopes(per_schema, "TABLE_CATALOG", "TABLE_SCHEMA")
            .groupBy(SCOPE_DB, SCOPE_SCHEMA).agg(F.sum("_BT").cast("long").alias("POL_T")))


def scope_list(tables: DataFrame) -> DataFrame:
    """Every scope holding a live table outside INFORMATION_SCHEMA (SCOPE_SCHEMA null = whole db)."""
    return scope_table_counts(tables).select(SCOPE_DB, SCOPE_SCHEMA)


def _keyed(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed(SCOPE_DB, "_KDB").withColumnRenamed(SCOPE_SCHEMA, "_KSCHEMA")


def _attach(scopes: DataFrame, part: DataFrame) -> DataFrame:
    """Left-join a per-scope aggregate onto the scope list (null-safe on the schema key)."""
    p = _keyed(part)
    joined = scopes.join(p, (scopes[SCOPE_DB] == p["_KDB"])
                         & scopes[SCOPE_SCHEMA].eqNullSafe(p["_KSCHEMA"]), "left")
    return joined.drop("_KDB", "_KSCHEMA")


def _output_scope(df: DataFrame) -> DataFrame:
    return (df.withColumn("DATABASE_NAME", F.col(SCOPE_DB))
            .withColumn("SCHEMA_NAME", schema_label(F.col(SCOPE_SCHEMA))))


def column_pillar_parts(columns: DataFrame, policy_refs: DataFrame, match: str = "name") -> DataFrame:
    """Per scope, from one pass over the live columns: PII rows n, masked m, documented d, total t.

    Each column is flagged once: its personal-data category, whether it is
    documented, and whether a policy covers it. With ``match="name"`` two
    flags are joined in (the upper-cased name is covered somewhere in the
    database / in the same schema) and the scope decides which one counts;
    m is then the number of distinct covered names. With
    ``match="qualified"`` a column counts as masked only under a masking
    policy on exactly that column, and m counts rows. The policy side is
    reduced to distinct keys first, so the joins never multiply columns.
    """
    rows = (live(columns)
            .filter(outside_information_schema(F.col("TABLE_SCHEMA")) & F.col("TABLE_CATALOG").isNotNull())
            .select("TABLE_CATALOG", "TABLE_SCHEMA", "TABLE_NAME", "COLUMN_NAME",
                    pii_category(F.col("COLUMN_NAME")).isNotNull().alias("_PII"),
                    documented().alias("_DOC"), F.upper("COLUMN_NAME").alias("_UNAME")))
    if match == "qualified":
        keys = (policy_refs.filter((F.col("POLICY_KIND") == F.lit("MASKING_POLICY"))
                                   & F.col("REF_COLUMN_NAME").isNotNull())
                .select(F.col("REF_DATABASE_NAME").alias("TABLE_CATALOG"),
                        F.col("REF_SCHEMA_NAME").alias("TABLE_SCHEMA"),
                        F.col("REF_ENTITY_NAME").alias("TABLE_NAME"),
                        F.upper("REF_COLUMN_NAME").alias("_UNAME"))
                .distinct().withColumn("_HIT", F.lit(True)))
        flagged = rows.join(keys, ["TABLE_CATALOG", "TABLE_SCHEMA", "TABLE_NAME", "_UNAME"], "left")
        exp = expand_scopes(flagged, "TABLE_CATALOG", "TABLE_SCHEMA")
        masked = F.count_if(F.col("_PII") & F.coalesce(F.col("_HIT"), F.lit(False)))
    else:
        # Per (database, name): the schemas whose policies name it. One join then tells
        # both whether the name is covered in the database and in the row's schema.
        named = (policy_coverage(policy_refs).filter(F.col("COLUMN_NAME").isNotNull())
                 .groupBy("TABLE_CATALOG", F.upper("COLUMN_NAME").alias("_UNAME"))
                 .agg(F.collect_set(F.coalesce(F.col("TABLE_SCHEMA"), F.lit(""))).alias("_SCHEMAS")))
        flagged = (rows.join(named, ["TABLE_CATALOG", "_UNAME"], "left")
                   .withColumn("_HIT_DB", F.col("_SCHEMAS").isNotNull())
                   .withColumn("_HIT_SCHEMA", F.coalesce(F.array_contains("_SCHEMAS", F.col("TABLE_SCHEMA")),
                                                         F.lit(False)))
                   .drop("_SCHEMAS"))
        exp = expand_scopes(flagged, "TABLE_CATALOG", "TABLE_SCHEMA")
        hit = F.when(F.col(SCOPE_SCHEMA).isNull(), F.col("_HIT_DB")).otherwise(F.col("_HIT_SCHEMA"))
        masked = F.countDistinct(F.when(F.col("_PII") & F.coalesce(hit, F.lit(False)), F.col("_UNAME")))
    return (exp.groupBy(SCOPE_DB, SCOPE_SCHEMA)
            .agg(F.count_if("_PII").alias("PII_N"), masked.alias("PII_M"),
                 F.count_if("_DOC").alias("DOC_D"), F.count(F.lit(1)).alias("DOC_T")))


def pii_pillar_parts(columns: DataFrame, policy_refs: DataFrame, match: str = "name") -> DataFrame:
    """Per scope: PII column count n and masked count m."""
    return column_pillar_parts(columns, policy_refs, match).select(SCOPE_DB, SCOPE_SCHEMA, "PII_N", "PII_M")


def doc_pillar_parts(columns: DataFrame) -> DataFrame:
    """Per scope: documented and total live columns (the sums over doc_coverage rows)."""
    rows = (live(columns).filter(outside_information_schema(F.col("TABLE_SCHEMA")) & F.col("TABLE_CATALOG").isNotNull())
            .select("TABLE_CATALOG", "TABLE_SCHEMA", documented().alias("_DOC")))
    return (expand_scopes(rows, "TABLE_CATALOG", "TABLE_SCHEMA").groupBy(SCOPE_DB, SCOPE_SCHEMA)
            .agg(F.count_if("_DOC").alias("DOC_D"), F.count(F.lit(1)).alias("DOC_T")))


def policy_pillar_parts(policy_refs: DataFrame) -> DataFrame:
    """Per scope: distinct policy-covered objects c and attachment rows (views and dropped included)."""
    cov = expand_scopes(policy_coverage(policy_refs), "TABLE_CATALOG", "TABLE_SCHEMA")
    return (cov.groupBy(SCOPE_DB, SCOPE_SCHEMA)
            .agg(F.count_distinct(F.struct("TABLE_SCHEMA", "TABLE_NAME")).alias("POL_C"),
                 F.count(F.lit(1)).alias("POLICIES_COUNT")))


def rbac_parts(user_grants: DataFrame | None, role_grants: DataFrame | None) -> DataFrame | None:
    """One row: ACCOUNTADMIN holders, capped PUBLIC grant rows and live privileged grants."""
    if user_grants is None or role_grants is None:
        return None
    priv = privileged_users(user_grants)
    admins = priv.agg(F.count_if(F.col("ROLE_NAME") == F.lit("ACCOUNTADMIN")).alias("ADMINS"))
    # The history keeps the number of live privileged grants (rows, repeats included).
    grants = (user_grants.filter(F.col("DELETED_ON").isNull() & F.col("ROLE").isin(PRIVILEGED_ROLES))
              .agg(F.count(F.lit(1)).alias("PRIVILEGED_USERS_COUNT")))
    pub = public_grants(role_grants).agg(F.count(F.lit(1)).alias("PUBLIC_GRANTS"))
    return admins.crossJoin(grants).crossJoin(pub)


def _rbac_tenths(admins, public):
    score = F.lit(250)
    score = score - F.when(admins > MAX_HEALTHY_ADMINS,
                           F.least(F.lit(150), (admins - MAX_HEALTHY_ADMINS) * 30)).otherwise(0)
    score = score - F.when(public > MAX_HEALTHY_PUBLIC_GRANTS, F.lit(50)).otherwise(0)
    return F.greatest(score, F.lit(0)).cast("long")


def _rbac_note(admins, public):
    parts = F.array_compact(F.array(
        F.when(admins > MAX_HEALTHY_ADMINS, F.format_string("%d ACCOUNTADMIN users", admins)),
        F.when(public > MAX_HEALTHY_PUBLIC_GRANTS, F.format_string("%d PUBLIC role grants", public))))
    return F.when(F.size(parts) > 0, F.array_join(parts, "; ")).otherwise(F.lit("RBAC looks healthy"))


def score_rbac(user_grants: DataFrame | None, role_grants: DataFrame | None,
               spark=None) -> DataFrame:
    """Account-wide privilege pillar (one row). Grants unavailable: 12.5 and a note."""
    parts = rbac_parts(user_grants, role_grants)
    if parts is None:
        return spark.createDataFrame([(12.5, "ACCOUNT_USAGE not accessible")],
                                     "SCORE double, NOTE string")
    a, p = F.col("ADMINS"), F.col("PUBLIC_GRANTS")
    return parts.select(tenths_to_double(_rbac_tenths(a, p)).alias("SCORE"),
                        _rbac_note(a, p).alias("NOTE"))


def _pillar_scores(scopes: DataFrame, columns: DataFrame, tables: DataFrame,
                   policy_refs: DataFrame, match: str) -> DataFrame:
    df = _attach(scopes, column_pillar_parts(columns, policy_refs, match))
    df = _attach(df, policy_pillar_parts(policy_refs))
    n, m = F.coalesce(F.col("PII_N"), F.lit(0)), F.coalesce(F.col("PII_M"), F.lit(0))
    d, t = F.col("DOC_D"), F.col("DOC_T")
    pt, pc = F.coalesce(F.col("POL_T"), F.lit(0)), F.coalesce(F.col("POL_C"), F.lit(0))
    return (df
            .withColumn("PII_N", n).withColumn("PII_M", m)
            .withColumn("POL_T", pt).withColumn("POL_C", pc)
            .withColumn("POLICIES_COUNT", F.coalesce(F.col("POLICIES_COUNT"), F.lit(0)))
            .withColumn("PII_T10", F.when(n == 0, F.lit(250))
                        .otherwise(half_even_tenths(m * PILLAR_POINTS, n)))
            .withColumn("PII_NOTE", F.when(n == 0, F.lit("No PII columns detected"))
                        .otherwise(F.format_string("%d/%d PII columns masked", m, n)))
            .withColumn("DOC_T10", F.when(t.isNull(), F.lit(0))
                        .otherwise(half_even_tenths(d * PILLAR_POINTS, F.greatest(t, F.lit(1)))))
            .withColumn("DOC_NOTE", F.when(t.isNull(), F.lit("No tables found"))
                        .otherwise(F.format_string("%d/%d columns documented", d, t)))
            .withColumn("POL_T10", F.when(pt == 0, F.lit(0))
                        .otherwise(half_even_tenths(F.least(pc, pt) * PILLAR_POINTS, pt)))
            .withColumn("POL_NOTE", F.when(pt == 0, F.lit("No tables found"))
                        .otherwise(F.format_string("%d/%d tables have policies", pc, pt))))


def score_pii(columns: DataFrame, policy_refs: DataFrame, tables: DataFrame,
              match: str = "name") -> DataFrame:
    """Personal-data pillar per scope with its note."""
    df = _attach(scope_list(tables), pii_pillar_parts(columns, policy_refs, match))
    n, m = F.coalesce(F.col("PII_N"), F.lit(0)), F.coalesce(F.col("PII_M"), F.lit(0))
    return (_output_scope(df)
            .select("DATABASE_NAME", "SCHEMA_NAME",
                    tenths_to_double(F.when(n == 0, F.lit(250))
                                     .otherwise(half_even_tenths(m * PILLAR_POINTS, n))).alias("SCORE"),
                    F.when(n == 0, F.lit("No PII columns detected"))
                    .otherwise(F.format_string("%d/%d PII columns masked", m, n)).alias("NOTE")))


def score_docs(columns: DataFrame, tables: DataFrame) -> DataFrame:
    """Documentation pillar per scope with its note."""
    df = _attach(scope_list(tables), doc_pillar_parts(columns))
    d, t = F.col("DOC_D"), F.col("DOC_T")
    return (_output_scope(df)
            .select("DATABASE_NAME", "SCHEMA_NAME",
                    tenths_to_double(F.when(t.isNull(), F.lit(0)).otherwise(
                        half_even_tenths(d * PILLAR_POINTS, F.greatest(t, F.lit(1))))).alias("SCORE"),
                    F.when(t.isNull(), F.lit("No tables found"))
                    .otherwise(F.format_string("%d/%d columns documented", d, t)).alias("NOTE")))


def score_policy(tables: DataFrame, policy_refs: DataFrame) -> DataFrame:
    """Policy pillar per scope with its note (c shown uncapped)."""
    df = _attach(scope_table_counts(tables), policy_pillar_parts(policy_refs))
    pt, pc = F.coalesce(F.col("POL_T"), F.lit(0)), F.coalesce(F.col("POL_C"), F.lit(0))
    return (_output_scope(df)
            .select("DATABASE_NAME", "SCHEMA_NAME",
                    tenths_to_double(F.when(pt == 0, F.lit(0)).otherwise(
                        half_even_tenths(F.least(pc, pt) * PILLAR_POINTS, pt))).alias("SCORE"),
                    F.when(pt == 0, F.lit("No tables found"))
                    .otherwise(F.format_string("%d/%d tables have policies", pc, pt)).alias("NOTE")))


def grade(total):
    """Letter grade of a total score."""
    expr = None
    for letter, floor in GRADE_BANDS:
        cond = total >= F.lit(floor)
        expr = F.when(cond, F.lit(letter)) if expr is None else expr.when(cond, F.lit(letter))
    return expr.otherwise(F.lit(LOWEST_GRADE))


def scored_scopes(tables: DataFrame, columns: DataFrame, policy_refs: DataFrame,
                  user_grants: DataFrame | None, role_grants: DataFrame | None,
                  match: str = "name") -> DataFrame:
    """All pillar parts and scores per scope, with the account-wide RBAC row attached.

    The RBAC side is a single aggregated row, so attaching it is a broadcast
    of one row.
    """
    df = _pillar_scores(scope_table_counts(tables), columns, tables, policy_refs, match)
    parts = rbac_parts(user_grants, role_grants)
    if parts is None:
        df = (df.withColumn("RBAC_T10", F.lit(125).cast("long"))
              .withColumn("PRIVILEGED_USERS_COUNT", F.lit(-1).cast("long")))
    else:
        df = (df.crossJoin(F.broadcast(parts))
              .withColumn("RBAC_T10", _rbac_tenths(F.col("ADMINS"), F.col("PUBLIC_GRANTS"))))
    total10 = F.col("PII_T10") + F.col("DOC_T10") + F.col("RBAC_T10") + F.col("POL_T10")
    return (_output_scope(df)
            .withColumn("TOTAL", tenths_to_double(total10))
            .withColumn("GRADE", grade(F.col("TOTAL")))
            .withColumn("PII_SCORE", tenths_to_double(F.col("PII_T10")))
            .withColumn("DOC_SCORE", tenths_to_double(F.col("DOC_T10")))
            .withColumn("RBAC_SCORE", tenths_to_double(F.col("RBAC_T10")))
            .withColumn("POLICY_SCORE", tenths_to_double(F.col("POL_T10"))))


def governance_score(tables: DataFrame, columns: DataFrame, policy_refs: DataFrame,
                     user_grants: DataFrame | None, role_grants: DataFrame | None,
                     match: str = "name") -> DataFrame:
    """0-100 score and letter grade for every database and database-schema scope."""
    return scored_scopes(tables, columns, policy_refs, user_grants, role_grants, match).select(
        "DATABASE_NAME", "SCHEMA_NAME", "PII_SCORE", "DOC_SCORE", "RBAC_SCORE", "POLICY_SCORE",
        "TOTAL", "GRADE")


def pillar_status(scores: DataFrame) -> DataFrame:
    """Four rows per scope, one per pillar, rated good, ok or bad."""
    long = scores.unpivot(["DATABASE_NAME", "SCHEMA_NAME"],
                          ["PII_SCORE", "DOC_SCORE", "RBAC_SCORE", "POLICY_SCORE"],
                          "_P", "SCORE")
    pillar = (F.when(F.col("_P") == "PII_SCORE", F.lit("pii"))
              .when(F.col("_P") == "DOC_SCORE", F.lit("docs"))
              .when(F.col("_P") == "RBAC_SCORE", F.lit("rbac")).otherwise(F.lit("policy")))
    status = None
    for label, floor in PILLAR_STATUS_BANDS:
        cond = F.col("SCORE") >= F.lit(floor)
        status = F.when(cond, F.lit(label)) if status is None else status.when(cond, F.lit(label))
    status = status.otherwise(F.lit(LOWEST_PILLAR_STATUS))
    return long.select("DATABASE_NAME", "SCHEMA_NAME", pillar.alias("PILLAR"), "SCORE",
                       status.alias("STATUS"))


def _scoring_sql() -> str:
    from .catalog import DOC_COVERAGE_SQL, TABLE_INVENTORY_SQL, half_even_sql
    from .grants import PRIVILEGED_USERS_SQL, PUBLIC_GRANTS_SQL
    from .pii import PII_COLUMNS_SQL
    from .policies import POLICY_COVERAGE_SQL
    inv = TABLE_INVENTORY_SQL.split("ORDER BY")[0]
    in_scope = "{t}.TABLE_CATALOG = s.DB AND (s.SCH IS NULL OR {t}.TABLE_SCHEMA = s.SCH)"
    return f"""
WITH live AS (SELECT * FROM catalog_tables WHERE DELETED IS NULL
              AND TABLE_SCHEMA <> 'INFORMATION_SCHEMA' AND TABLE_CATALOG IS NOT NULL),
scopes AS (SELECT DISTINCT TABLE_CATALOG AS DB, CAST(NULL AS VARCHAR) AS SCH FROM live
           UNION SELECT DISTINCT TABLE_CATALOG, TABLE_SCHEMA FROM live),
pii AS ({PII_COLUMNS_SQL}), cov AS ({POLICY_COVERAGE_SQL}), doc AS ({DOC_COVERAGE_SQL}),
inv AS ({inv}),
pii_names AS (SELECT s.DB, s.SCH, upper(p.COLUMN_NAME) AS U FROM scopes s JOIN pii p
              ON {in_scope.format(t="p")}),
cov_names AS (SELECT DISTINCT s.DB, s.SCH, upper(c.COLUMN_NAME) AS U FROM scopes s JOIN cov c
              ON {in_scope.format(t="c")} WHERE c.COLUMN_NAME IS NOT NULL),
pii_s AS (SELECT pn.DB, pn.SCH, count(*) AS N,
                 count(DISTINCT CASE WHEN cn.U IS NOT NULL THEN pn.U END) AS M
          FROM pii_names pn LEFT JOIN cov_names cn
            ON cn.DB = pn.DB AND cn.SCH IS NOT DISTINCT FROM pn.SCH AND cn.U = pn.U GROUP BY ALL),
doc_s AS (SELECT s.DB, s.SCH, sum(d.DOCUMENTED_COLUMNS)::BIGINT AS D, sum(d.TOTAL_COLUMNS)::BIGINT AS T
          FROM scopes s JOIN doc d ON {in_scope.format(t="d")} GROUP BY ALL),
pol_t AS (SELECT s.DB, s.SCH, count(*) FILTER (WHERE i.TABLE_TYPE = 'BASE TABLE') AS T
          FROM scopes s JOIN inv i ON {in_scope.format(t="i")} GROUP BY ALL),
pol_c AS (SELECT s.DB, s.SCH, count(DISTINCT (c.TABLE_SCHEMA, c.TABLE_NAME)) AS C, count(*) AS K
          FROM scopes s JOIN cov c ON {in_scope.format(t="c")} GROUP BY ALL),
rb AS (SELECT (SELECT count(*) FROM ({PRIVILEGED_USERS_SQL}) WHERE ROLE_NAME = 'ACCOUNTADMIN') AS A,
              (SELECT count(*) FROM ({PUBLIC_GRANTS_SQL})) AS P),
parts AS (
  SELECT s.DB, s.SCH, coalesce(pii_s.N, 0) AS N, coalesce(pii_s.M, 0) AS M, doc_s.D, doc_s.T AS DT,
         coalesce(pol_t.T, 0) AS PT, coalesce(pol_c.C, 0) AS PC, coalesce(pol_c.K, 0) AS PK,
         rb.A, rb.P
  FROM scopes s CROSS JOIN rb
  LEFT JOIN pii_s ON pii_s.DB = s.DB AND pii_s.SCH IS NOT DISTINCT FROM s.SCH
  LEFT JOIN doc_s ON doc_s.DB = s.DB AND doc_s.SCH IS NOT DISTINCT FROM s.SCH
  LEFT JOIN pol_t ON pol_t.DB = s.DB AND pol_t.SCH IS NOT DISTINCT FROM s.SCH
  LEFT JOIN pol_c ON pol_c.DB = s.DB AND pol_c.SCH IS NOT DISTINCT FROM s.SCH),
scored AS (
  SELECT DB AS DATABASE_NAME, coalesce(SCH, 'ALL') AS SCHEMA_NAME, N, M, D, DT, PT, PC, PK, A, P,
    CASE WHEN N = 0 THEN 25.0 ELSE {half_even_sql("M * 25", "N")} END AS PII_SCORE,
    CASE WHEN DT IS NULL THEN 0.0 ELSE {half_even_sql("D * 25", "greatest(DT, 1)")} END AS DOC_SCORE,
    greatest(250 - CASE WHEN A > 3 THEN least(150, (A - 3) * 30) ELSE 0 END
                 - CASE WHEN P > 5 THEN 50 ELSE 0 END, 0) / 10.0 AS RBAC_SCORE,
    CASE WHEN PT = 0 THEN 0.0 ELSE {half_even_sql("least(PC, PT) * 25", "PT")} END AS POLICY_SCORE
  FROM parts)
SELECT *, round(PII_SCORE * 10 + DOC_SCORE * 10 + RBAC_SCORE * 10 + POLICY_SCORE * 10) / 10.0 AS TOTAL
FROM scored
"""


SCORED_SCOPES_SQL = _scoring_sql()

GOVERNANCE_SCORE_SQL = f"""
SELECT DATABASE_NAME, SCHEMA_NAME, PII_SCORE, DOC_SCORE, RBAC_SCORE, POLICY_SCORE, TOTAL,
       CASE WHEN TOTAL >= 90 THEN 'A' WHEN TOTAL >= 75 THEN 'B' WHEN TOTAL >= 60 THEN 'C'
            WHEN TOTAL >= 40 THEN 'D' ELSE 'F' END AS GRADE
FROM ({SCORED_SCOPES_SQL})
"""

SCORE_PII_SQL = f"""
SELECT DATABASE_NAME, SCHEMA_NAME, PII_SCORE AS SCORE,
       CASE WHEN N = 0 THEN 'No PII columns detected' ELSE M || '/' || N || ' PII columns masked' END AS NOTE
FROM ({SCORED_SCOPES_SQL})
"""

SCORE_DOCS_SQL = f"""
SELECT DATABASE_NAME, SCHEMA_NAME, DOC_SCORE AS SCORE,
       CASE WHEN DT IS NULL THEN 'No tables found' ELSE D || '/' || DT || ' columns documented' END AS NOTE
FROM ({SCORED_SCOPES_SQL})
"""

SCORE_POLICY_SQL = f"""
SELECT DATABASE_NAME, SCHEMA_NAME, POLICY_SCORE AS SCORE,
       CASE WHEN PT = 0 THEN 'No tables found' ELSE PC || '/' || PT || ' tables have policies' END AS NOTE
FROM ({SCORED_SCOPES_SQL})
"""

SCORE_RBAC_SQL = f"""
SELECT DISTINCT RBAC_SCORE AS SCORE,
  CASE WHEN A > 3 AND P > 5 THEN A || ' ACCOUNTADMIN users; ' || P || ' PUBLIC role grants'
       WHEN A > 3 THEN A || ' ACCOUNTADMIN users' WHEN P > 5 THEN P || ' PUBLIC role grants'
       ELSE 'RBAC looks healthy' END AS NOTE
FROM ({SCORED_SCOPES_SQL})
"""

PILLAR_STATUS_SQL = f"""
WITH g AS ({GOVERNANCE_SCORE_SQL}),
l AS (SELECT DATABASE_NAME, SCHEMA_NAME, 'pii' AS PILLAR, PII_SCORE AS SCORE FROM g
      UNION ALL SELECT DATABASE_NAME, SCHEMA_NAME, 'docs', DOC_SCORE FROM g
      UNION ALL SELECT DATABASE_NAME, SCHEMA_NAME, 'rbac', RBAC_SCORE FROM g
      UNION ALL SELECT DATABASE_NAME, SCHEMA_NAME, 'policy', POLICY_SCORE FROM g)
SELECT *, CASE WHEN SCORE >= 20 THEN 'good' WHEN SCORE >= 12 THEN 'ok' ELSE 'bad' END AS STATUS FROM l
"""
