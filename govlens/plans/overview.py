"""Headline counts per database, assembled from the catalog, PII and policy operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scope import outside_information_schema
from ..operators.catalog import live, table_inventory
from ..operators.pii import pii_columns
from ..operators.policies import policy_coverage


def estate_overview(tables: DataFrame, columns: DataFrame, policy_refs: DataFrame) -> DataFrame:
    """Per database: base tables, views, personal-data columns, policy attachments, schemas.

    Each part is aggregated to one row per database before the joins, so the
    joins move only a handful of rows; databases come from the live catalog
    and missing parts count 0.
    """
    dbs = (live(tables).filter(outside_information_schema(F.col("TABLE_SCHEMA"))
                               & F.col("TABLE_CATALOG").isNotNull())
           .select(F.col("TABLE_CATALOG").alias("DATABASE_NAME")).distinct())
    inv = (table_inventory(tables).groupBy(F.col("TABLE_CATALOG").alias("DATABASE_NAME"))
           .agg(F.count_if(F.col("TABLE_TYPE") == "BASE TABLE").alias("BASE_TABLES"),
                F.count_if(F.col("TABLE_TYPE") == "VIEW").alias("VIEWS"),
                F.countDistinct("TABLE_SCHEMA").alias("SCHEMAS")))
    pii = (pii_columns(columns).groupBy(F.col("TABLE_CATALOG").alias("DATABASE_NAME"))
           .agg(F.count(F.lit(1)).alias("PII_COLUMNS")))
    pol = (policy_coverage(policy_refs).groupBy(F.col("TABLE_CATALOG").alias("DATABASE_NAME"))
           .agg(F.count(F.lit(1)).alias("POLICY_ATTACHMENTS")))
    out = dbs.join(inv, "DATABASE_NAME", "left").join(pii, "DATABASE_NAME", "left") \
        .join(pol, "DATABASE_NAME", "left")
    zero = F.lit(0).cast("long")
    return out.select("DATABASE_NAME",
                      *[F.coalesce(F.col(c), zero).alias(c)
                        for c in ("BASE_TABLES", "VIEWS", "PII_COLUMNS", "POLICY_ATTACHMENTS",
                                  "SCHEMAS")])


def _estate_overview_sql() -> str:
    from ..operators.catalog import TABLE_INVENTORY_SQL
    from ..operators.pii import PII_COLUMNS_SQL
    from ..operators.policies import POLICY_COVERAGE_SQL
    inv = TABLE_INVENTORY_SQL.split("ORDER BY")[0]
    return f"""
WITH dbs AS (SELECT DISTINCT TABLE_CATALOG AS DATABASE_NAME FROM catalog_tables
             WHERE DELETED IS NULL AND TABLE_SCHEMA <> 'INFORMATION_SCHEMA' AND TABLE_CATALOG IS NOT NULL),
i AS (SELECT TABLE_CATALOG AS DATABASE_NAME, count(*) FILTER (WHERE TABLE_TYPE = 'BASE TABLE') AS B,
             count(*) FILTER (WHERE TABLE_TYPE = 'VIEW') AS V, count(DISTINCT TABLE_SCHEMA) AS S
      FROM ({inv}) GROUP BY 1),
p AS (SELECT TABLE_CATALOG AS DATABASE_NAME, count(*) AS N FROM ({PII_COLUMNS_SQL}) GROUP BY 1),
c AS (SELECT TABLE_CATALOG AS DATABASE_NAME, count(*) AS N FROM ({POLICY_COVERAGE_SQL}) GROUP BY 1)
SELECT dbs.DATABASE_NAME, coalesce(i.B, 0) AS BASE_TABLES, coalesce(i.V, 0) AS VIEWS,
       coalesce(p.N, 0) AS PII_COLUMNS, coalesce(c.N, 0) AS POLICY_ATTACHMENTS, coalesce(i.S, 0) AS SCHEMAS
FROM dbs LEFT JOIN i USING (DATABASE_NAME) LEFT JOIN p USING (DATABASE_NAME) LEFT JOIN c USING (DATABASE_NAME)
"""


ESTATE_OVERVIEW_SQL = _estate_overview_sql()
