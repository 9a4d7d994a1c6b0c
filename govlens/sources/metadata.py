"""Loading raw catalog exports: normalise names, cast to declared types, validate, quarantine.

Exports from different tools name columns differently (quoted, lower case).
Loading unquotes and upper-cases every column name, casts each declared
column to its type (a value that cannot be cast becomes null and then fails
validation), and splits rows into validated rows and a quarantine with the
first failing reason. Every input row lands in exactly one of the two.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import schemas

TABLE_REQUIRED = ["TABLE_ID", "TABLE_CATALOG", "TABLE_SCHEMA", "TABLE_NAME", "TABLE_TYPE"]
COLUMN_REQUIRED = ["COLUMN_ID", "TABLE_ID", "TABLE_CATALOG", "TABLE_SCHEMA", "TABLE_NAME", "COLUMN_NAME"]


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Strip surrounding double quotes from column names and upper-case them."""
    return df.toDF(*[c.strip('"').upper() for c in df.columns])


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """The declared columns, each cast to its type (null when absent), and those with a value that can't be cast."""
    present = set(df.columns)
    bad = [F.when(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull(), F.lit(f.name))
           for f in schema.fields if f.name in present]
    cols = [F.array_compact(F.array(*bad)).alias("_UNREADABLE")] if bad else [F.array().cast("array<string>").alias("_UNREADABLE")]
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    expr = None
    for failed, reason in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def validate(df: DataFrame, required: list[str], extra: list[tuple[Column, str]] | None = None) -> DataFrame:
    """Add REASON: the first failed check (missing required value or an extra rule), else null."""
    checks = [(F.col(c).isNull(), f"missing {c}") for c in required] + list(extra or [])
    unreadable = F.when(F.size("_UNREADABLE") > 0, F.concat(F.lit("unreadable "), F.array_join("_UNREADABLE", ", ")))
    return df.withColumn("REASON", F.coalesce(unreadable, _first_failure(checks))).drop("_UNREADABLE")


def load_catalog(spark: SparkSession, tables_path: str, columns_path: str
                 ) -> dict[str, DataFrame]:
    """Validated tables and columns plus their quarantines (lazy frames).

    Columns fail when a required field is missing, ORDINAL_POSITION is
    missing or below 1, or their TABLE_ID is not a validated table.
    """
    raw_tables = cast_to_schema(normalize_column_names(spark.read.parquet(tables_path)),
                                schemas.CATALOG_TABLES)
    checked_tables = validate(raw_tables, TABLE_REQUIRED)
    good_tables = checked_tables.filter(F.col("REASON").isNull()).drop("REASON")
    raw_cols = cast_to_schema(normalize_column_names(spark.read.parquet(columns_path)),
                              schemas.CATALOG_COLUMNS)
    known = good_tables.select(F.col("TABLE_ID").alias("_TID")).distinct().withColumn("_KNOWN", F.lit(True))
    with_known = raw_cols.join(known, raw_cols["TABLE_ID"] == known["_TID"], "left").drop("_TID")
    checked_cols = validate(with_known, COLUMN_REQUIRED, [
        (F.col("ORDINAL_POSITION").isNull(), "missing ORDINAL_POSITION"),
        (F.col("ORDINAL_POSITION") < 1, "ORDINAL_POSITION below 1"),
        (F.col("_KNOWN").isNull(), "unknown TABLE_ID"),
    ]).drop("_KNOWN")
    return {
        "catalog_tables": good_tables,
        "catalog_tables_quarantine": checked_tables.filter(F.col("REASON").isNotNull()),
        "catalog_columns": checked_cols.filter(F.col("REASON").isNull()).drop("REASON"),
        "catalog_columns_quarantine": checked_cols.filter(F.col("REASON").isNotNull()),
    }


def load_metadata(spark: SparkSession, tables_path: str, columns_path: str,
                  output_dir: str) -> dict[str, DataFrame]:
    """Load, validate and write the catalog exports; returns the written datasets read back.

    Writes ``catalog_tables``, ``catalog_columns`` and their ``*_quarantine``
    datasets under ``output_dir`` (a new location).
    """
    frames = load_catalog(spark, tables_path, columns_path)
    out = {}
    for name, df in frames.items():
        path = os.path.join(output_dir, name)
        df.write.parquet(path)
        out[name] = spark.read.schema(df.schema).parquet(path)
    return out


LOAD_METADATA_SQL = """
WITH t AS (SELECT TABLE_ID FROM catalog_tables WHERE TABLE_ID IS NOT NULL AND TABLE_CATALOG IS NOT NULL
             AND TABLE_SCHEMA IS NOT NULL AND TABLE_NAME IS NOT NULL AND TABLE_TYPE IS NOT NULL)
SELECT COLUMN_ID, TABLE_ID, TABLE_CATALOG, TABLE_SCHEMA, TABLE_NAME, COLUMN_NAME, ORDINAL_POSITION, DATA_TYPE,
       IS_NULLABLE, COMMENT, DELETED
FROM catalog_columns c
WHERE COLUMN_ID IS NOT NULL AND TABLE_ID IS NOT NULL AND TABLE_CATALOG IS NOT NULL AND TABLE_SCHEMA IS NOT NULL
  AND TABLE_NAME IS NOT NULL AND COLUMN_NAME IS NOT NULL AND ORDINAL_POSITION IS NOT NULL
  AND ORDINAL_POSITION >= 1 AND TABLE_ID IN (SELECT TABLE_ID FROM t)
"""
