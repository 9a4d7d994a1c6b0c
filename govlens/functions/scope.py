"""Scope filters and scope expansion.

A scope is one database, optionally narrowed to one schema. Matching is
exact and case-sensitive, and the INFORMATION_SCHEMA schema is never in
scope. For scoring every scope in one job, each row is expanded to the two
scopes it belongs to: its database as a whole (schema key null) and its
database-schema pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INFORMATION_SCHEMA = "INFORMATION_SCHEMA"
ALL_SCHEMAS = "ALL"
SCOPE_DB = "SCOPE_DB"
SCOPE_SCHEMA = "SCOPE_SCHEMA"


def outside_information_schema(schema_col: Column) -> Column:
    """True unless the schema is INFORMATION_SCHEMA (a null schema stays in)."""
    return ~F.coalesce(schema_col == F.lit(INFORMATION_SCHEMA), F.lit(False))


def scope_filter(database_col: str, schema_col: str, database: str | None = None,
                 schema: str | None = None) -> Column:
    """Predicate selecting rows of one scope, or of every database when unset."""
    db = F.col(database_col)
    cond = outside_information_schema(F.col(schema_col))
    cond = cond & (db == F.lit(database) if database is not None else db.isNotNull())
    if schema is not None:
        cond = cond & (F.col(schema_col) == F.lit(schema))
    return cond


def in_scope(df: DataFrame, database_col: str, schema_col: str,
             database: str | None = None, schema: str | None = None) -> DataFrame:
    """Rows of ``df`` within the scope (every database by default)."""
    return df.filter(scope_filter(database_col, schema_col, database, schema))


def expand_scopes(df: DataFrame, database_col: str, schema_col: str) -> DataFrame:
    """Add SCOPE_DB and SCOPE_SCHEMA, one row per scope the row belongs to.

    The whole-database scope has a null SCOPE_SCHEMA. Join on the pair with
    null-safe equality (:func:`scope_join_cond`).
    """
    return (df
            .withColumn(SCOPE_DB, F.col(database_col))
            .withColumn(SCOPE_SCHEMA, F.explode(F.array(F.lit(None).cast("string"),
                                                        F.col(schema_col)))))


def scope_join_cond(left: DataFrame, right: DataFrame) -> Column:
    """Null-safe equality of the scope keys of two frames."""
    return ((left[SCOPE_DB] == right[SCOPE_DB])
            & left[SCOPE_SCHEMA].eqNullSafe(right[SCOPE_SCHEMA]))


def schema_label(scope_schema: Column) -> Column:
    """Output label of a scope's schema: the schema, or ALL for a whole database."""
    return F.coalesce(scope_schema, F.lit(ALL_SCHEMAS))
