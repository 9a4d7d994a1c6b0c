"""Catalog listings: namespaces, table inventory, search and documentation coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rounding import round_ratio
from ..functions.scope import INFORMATION_SCHEMA, in_scope, outside_information_schema
from ..rules import UNDERDOCUMENTED_BELOW

INVENTORY_TYPES = ["BASE TABLE", "VIEW"]


def live(df: DataFrame, deleted_col: str = "DELETED") -> DataFrame:
    """Rows not soft-deleted."""
    return df.filter(F.col(deleted_col).isNull())


def _non_empty(col: str):
    return F.col(col).isNotNull() & (F.col(col) != F.lit(""))


def list_namespaces(tables: DataFrame) -> DataFrame:
    """Databases, schemas and tables that hold at least one live table.

    One row per distinct database (LEVEL DATABASE), database-schema pair
    outside INFORMATION_SCHEMA (LEVEL SCHEMA) and live table (LEVEL TABLE).
    Names are kept exactly as stored. A single pass explodes each live row
    into its three levels, then one distinct collapses them.
    """
    names = (live(tables)
             .filter(_non_empty("TABLE_CATALOG") & _non_empty("TABLE_SCHEMA")
                     & _non_empty("TABLE_NAME"))
             .select("TABLE_CATALOG", "TABLE_SCHEMA", "TABLE_NAME"))
    null = F.lit(None).cast("string")
    levels = F.array(
        F.struct(F.lit("DATABASE").alias("LEVEL"), F.col("TABLE_CATALOG").alias("DATABASE_NAME"),
                 null.alias("SCHEMA_NAME"), null.alias("TABLE_NAME")),
        F.struct(F.lit("SCHEMA").alias("LEVEL"), F.col("TABLE_CATALOG").alias("DATABASE_NAME"),
                 F.when(F.col("TABLE_SCHEMA") != F.lit(INFORMATION_SCHEMA), F.col("TABLE_SCHEMA"))
                 .alias("SCHEMA_NAME"), null.alias("TABLE_NAME")),
        F.struct(F.lit("TABLE").alias("LEVEL"), F.col("TABLE_CATALOG").alias("DATABASE_NAME"),
                 F.col("TABLE_SCHEMA").alias("SCHEMA_NAME"), F.col("TABLE_NAME").alias("TABLE_NAME")),
    )
    return (names.select(F.explode(levels).alias("n"))
            .select("n.*")
            .filter((F.col("LEVEL") != F.lit("SCHEMA")) | F.col("SCHEMA_NAME").isNotNull())
            .distinct())


def list_databases(tables: DataFrame) -> DataFrame:
    """Sorted names of databases holding a live table (for scope pickers)."""
    return (list_namespaces(tables).filter(F.col("LEVEL") == F.lit("DATABASE"))
            .select("DATABASE_NAME").orderBy("DATABASE_NAME"))


def list_schemas(tables: DataFrame, database: str) -> DataFrame:
    """Sorted schemas of one database holding a live table, INFORMATION_SCHEMA left out."""
    return (list_namespaces(tables).filter((F.col("LEVEL") == F.lit("SCHEMA"))
                                           & (F.col("DATABASE_NAME") == F.lit(database)))
            .select("SCHEMA_NAME").orderBy("SCHEMA_NAME"))


def list_tables(tables: DataFrame, database: str, schema: str) -> DataFrame:
    """Sorted live table names of one schema."""
    return (list_namespaces(tables).filter((F.col("LEVEL") == F.lit("TABLE"))
                                           & (F.col("DATABASE_NAME") == F.lit(database))
                                           & (F.col("SCHEMA_NAME") == F.lit(schema)))
            .select("TABLE_NAME").orderBy("TABLE_NAME"))


LIST_NAMESPACES_SQL = """
WITH live AS (
  SELECT TABLE_CATALOG, TABLE_SCHEMA, TABLE_NAME FROM catalog_tables
  WHERE DELETED IS NULL AND TABLE_CATALOG <> '' AND TABLE_SCHEMA <> '' AND TABLE_NAME <> '')
SELECT DISTINCT 'DATABASE' AS LEVEL, TABLE_CATALOG AS DATABASE_NAME,
       CAST(NULL AS VARCHAR) AS SCHEMA_NAME, CAST(NULL AS VARCHAR) AS TABLE_NAME FROM live
UNION ALL
SELECT DISTINCT 'SCHEMA', TABLE_CATALOG, TABLE_SCHEMA, CAST(NULL AS VARCHAR) FROM live
WHERE TABLE_SCHEMA <> 'INFORMATION_SCHEMA'
UNION ALL
SELECT DISTINCT 'TABLE', TABLE_CATALOG, TABLE_SCHEMA, TABLE_NAME FROM live
"""


def table_inventory(tables: DataFrame, database: str | None = None,
                    schema: str | None = None) -> DataFrame:
    """Live base tables and views in scope with size, last change and comment."""
    rows = in_scope(live(tables), "TABLE_CATALOG", "TABLE_SCHEMA", database, schema)
    return (rows.filter(F.col("TABLE_TYPE").isin(INVENTORY_TYPES))
            .select("TABLE_ID", "TABLE_CATALOG", "TABLE_SCHEMA", "TABLE_NAME", "TABLE_TYPE",
                    "ROW_COUNT", "BYTES", "LAST_ALTERED", "COMMENT"))


TABLE_INVENTORY_SQL = """
SELECT TABLE_ID, TABLE_CATALOG, TABLE_SCHEMA, TABLE_NAME, TABLE_TYPE, ROW_COUNT, BYTES,
       LAST_ALTERED, COMMENT
FROM catalog_tables
WHERE DELETED IS NULL AND TABLE_SCHEMA <> 'INFORMATION_SCHEMA'
  AND TABLE_TYPE IN ('BASE TABLE', 'VIEW') AND TABLE_CATALOG IS NOT NULL
ORDER BY TABLE_CATALOG, TABLE_SCHEMA, TABLE_NAME, TABLE_ID
"""


def _like_term(term: str) -> str | None:
    upper = term.upper() if term is not None else ""
    return None if upper == "" else f"%{upper}%"


def search_objects(tables: DataFrame, term: str, limit: int | None = 200) -> DataFrame:
    """Live tables whose name, schema or comment contains the term, newest change first.

    The term is upper-cased and matched with LIKE, so ``%`` and ``_`` in it
    stay wildcards. An empty term finds nothing.
    """
    pattern = _like_term(term)
    rows = live(tables)
    if pattern is None:
        rows = rows.filter(F.lit(False))
    else:
        rows = rows.filter(F.upper("TABLE_NAME").like(pattern)
                           | F.upper("TABLE_SCHEMA").like(pattern)
                           | F.coalesce(F.upper("COMMENT").like(pattern), F.lit(False)))
    out = (rows.select("TABLE_ID", F.col("TABLE_CATALOG").alias("DATABASE_NAME"),
                       F.col("TABLE_SCHEMA").alias("SCHEMA_NAME"), "TABLE_NAME", "TABLE_TYPE",
                       "ROW_COUNT", "BYTES", "LAST_ALTERED", "COMMENT")
           .orderBy(F.col("LAST_ALTERED").desc_nulls_last(), F.col("TABLE_ID").asc()))
    return out.limit(limit) if limit is not None else out


SEARCH_OBJECTS_SQL = """
SELECT TABLE_ID, TABLE_CATALOG AS DATABASE_NAME, TABLE_SCHEMA AS SCHEMA_NAME, TABLE_NAME,
       TABLE_TYPE, ROW_COUNT, BYTES, LAST_ALTERED, COMMENT
FROM catalog_tables
WHERE DELETED IS NULL
  AND (upper(TABLE_NAME) LIKE '%CUSTOMER%' OR upper(TABLE_SCHEMA) LIKE '%CUSTOMER%'
       OR upper(COMMENT) LIKE '%CUSTOMER%')
ORDER BY LAST_ALTERED DESC NULLS LAST, TABLE_ID
LIMIT 200
"""


def search_columns(columns: DataFrame, term: str, limit: int | None = 200) -> DataFrame:
    """Live columns whose name or comment contains the term, by four-part name."""
    pattern = _like_term(term)
    rows = live(columns)
    if pattern is None:
        rows = rows.filter(F.lit(False))
    else:
        rows = rows.filter(F.upper("COLUMN_NAME").like(pattern)
                           | F.coalesce(F.upper("COMMENT").like(pattern), F.lit(False)))
    out = (rows.select("COLUMN_ID", F.col("TABLE_CATALOG").alias("DATABASE_NAME"),
                       F.col("TABLE_SCHEMA").alias("SCHEMA_NAME"), "TABLE_NAME", "COLUMN_NAME",
                       "DATA_TYPE", "COMMENT")
           .orderBy("DATABASE_NAME", "SCHEMA_NAME", "TABLE_NAME", "COLUMN_NAME", "COLUMN_ID"))
    return out.limit(limit) if limit is not None else out


SEARCH_COLUMNS_SQL = """
SELECT COLUMN_ID, TABLE_CATALOG AS DATABASE_NAME, TABLE_SCHEMA AS SCHEMA_NAME, TABLE_NAME,
       COLUMN_NAME, DATA_TYPE, COMMENT
FROM catalog_columns
WHERE DELETED IS NULL AND (upper(COLUMN_NAME) LIKE '%EMAIL%' OR upper(COMMENT) LIKE '%EMAIL%')
ORDER BY DATABASE_NAME, SCHEMA_NAME, TABLE_NAME, COLUMN_NAME, COLUMN_ID
LIMIT 200
"""


def documented(comment_col: str = "COMMENT"):
    """A comment documents a column when it is non-null and not empty (blanks count)."""
    return F.col(comment_col).isNotNull() & (F.col(comment_col) != F.lit(""))


def doc_coverage(columns: DataFrame, database: str | None = None,
                 schema: str | None = None) -> DataFrame:
    """Per table in scope: total columns, documented columns and DOC_PCT.

    DOC_PCT is documented / max(total, 1) x 100, rounded half-even to one
    decimal on the exact ratio. Map-side partial aggregation keeps the
    shuffle to one row per table per partition.
    """
    rows = in_scope(live(columns), "TABLE_CATALOG", "TABLE_SCHEMA", database, schema)
    agg = (rows.groupBy("TABLE_CATALOG", "TABLE_SCHEMA", "TABLE_NAME")
           .agg(F.count(F.lit(1)).alias("TOTAL_COLUMNS"),
                F.count_if(documented()).alias("DOCUMENTED_COLUMNS")))
    return agg.withColumn("DOC_PCT", round_ratio(F.col("DOCUMENTED_COLUMNS") * 100,
                                                 F.greatest(F.col("TOTAL_COLUMNS"), F.lit(1))))


DOC_COVERAGE_SQL = """
WITH t AS (
  SELECT TABLE_CATALOG, TABLE_SCHEMA, TABLE_NAME, count(*) AS TOTAL_COLUMNS,
         count(*) FILTER (WHERE COMMENT IS NOT NULL AND COMMENT <> '') AS DOCUMENTED_COLUMNS
  FROM catalog_columns
  WHERE DELETED IS NULL AND TABLE_SCHEMA <> 'INFORMATION_SCHEMA' AND TABLE_CATALOG IS NOT NULL
  GROUP BY ALL)
SELECT *, {pct} AS DOC_PCT FROM t
"""


def half_even_sql(num: str, den: str) -> str:
    """DuckDB text rounding ``num/den`` to tenths, half-even, with integer arithmetic."""
    q = f"(({num}) * 10) // ({den})"
    r = f"((({num}) * 10) % ({den}))"
    return (f"(({q} + CASE WHEN 2 * {r} > ({den}) OR (2 * {r} = ({den}) AND {q} % 2 = 1) "
            f"THEN 1 ELSE 0 END) / 10.0)")


DOC_COVERAGE_SQL = DOC_COVERAGE_SQL.replace(
    "{pct}", half_even_sql("DOCUMENTED_COLUMNS * 100", "greatest(TOTAL_COLUMNS, 1)"))


def doc_summary(coverage: DataFrame) -> DataFrame:
    """Per database: column-weighted coverage %, tables scanned, fully documented, columns."""
    agg = (coverage.groupBy("TABLE_CATALOG")
           .agg(F.sum("DOCUMENTED_COLUMNS").alias("_DOC"),
                F.sum("TOTAL_COLUMNS").alias("TOTAL_COLUMNS"),
                F.count(F.lit(1)).alias("TABLES_SCANNED"),
                F.count_if(F.col("DOC_PCT") == F.lit(100.0)).alias("FULLY_DOCUMENTED")))
    return agg.select(
        "TABLE_CATALOG",
        round_ratio(F.col("_DOC") * 100, F.greatest(F.col("TOTAL_COLUMNS"), F.lit(1)))
        .alias("COVERAGE_PCT"),
        "TABLES_SCANNED", "FULLY_DOCUMENTED", "TOTAL_COLUMNS")


DOC_SUMMARY_SQL = """
WITH c AS ({coverage}),
s AS (SELECT TABLE_CATALOG, sum(DOCUMENTED_COLUMNS)::BIGINT AS D, sum(TOTAL_COLUMNS)::BIGINT AS T,
             count(*) AS TABLES_SCANNED, count(*) FILTER (WHERE DOC_PCT = 100.0) AS FULLY_DOCUMENTED
      FROM c GROUP BY TABLE_CATALOG)
SELECT TABLE_CATALOG, {pct} AS COVERAGE_PCT, TABLES_SCANNED, FULLY_DOCUMENTED, T AS TOTAL_COLUMNS
FROM s
""".replace("{coverage}", DOC_COVERAGE_SQL).replace("{pct}", half_even_sql("D * 100", "greatest(T, 1)"))


def underdocumented_tables(coverage: DataFrame,
                           below: float = UNDERDOCUMENTED_BELOW) -> DataFrame:
    """Tables whose rounded DOC_PCT is below the threshold, worst first."""
    return (coverage.filter(F.col("DOC_PCT") < F.lit(below))
            .orderBy("DOC_PCT", "TABLE_CATALOG", "TABLE_SCHEMA", "TABLE_NAME"))


UNDERDOCUMENTED_TABLES_SQL = (
    "SELECT * FROM (" + DOC_COVERAGE_SQL + ") WHERE DOC_PCT < 50 "
    "ORDER BY DOC_PCT, TABLE_CATALOG, TABLE_SCHEMA, TABLE_NAME")


def table_size_percentiles(tables: DataFrame, quantiles=(0.5, 0.9, 0.99),
                           accuracy: int = 10000) -> DataFrame:
    """Approximate P50/P90/P99 of BYTES over live base tables, per database.

    ``percentile_approx`` keeps a bounded sketch per group (its size set by
    ``accuracy``), so it scales with databases, not with tables; each
    returned value is a real BYTES value whose rank is within n/accuracy of
    the exact rank.
    """
    rows = (live(tables)
            .filter(outside_information_schema(F.col("TABLE_SCHEMA"))
                    & (F.col("TABLE_TYPE") == F.lit("BASE TABLE"))
                    & F.col("BYTES").isNotNull() & F.col("TABLE_CATALOG").isNotNull()))
    pct = F.percentile_approx("BYTES", list(quantiles), accuracy)
    agg = rows.groupBy(F.col("TABLE_CATALOG").alias("DATABASE_NAME")).agg(
        F.count(F.lit(1)).alias("TABLES"), pct.alias("_P"))
    return agg.select("DATABASE_NAME", "TABLES",
                      F.col("_P")[0].alias("P50_BYTES"), F.col("_P")[1].alias("P90_BYTES"),
                      F.col("_P")[2].alias("P99_BYTES"))
