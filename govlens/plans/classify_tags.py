"""Automatic classification of a governed table, emitted as classification tags."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.graph import stored, union_in_batches
from ..functions.timeutil import ntz
from ..operators import classify
from ..sources import overlay

CLASSIFICATION_TAG_DATABASE = "SYSTEM"
CLASSIFICATION_TAG_SCHEMA = "CORE"


def table_old_enough(tables: DataFrame, database: str, schema: str, table: str, as_of: datetime,
                     min_age_days: int) -> DataFrame:
    """The live catalog row(s) of the table if created at least ``min_age_days`` before ``as_of``."""
    return tables.filter((F.col("TABLE_CATALOG") == F.lit(database)) & (F.col("TABLE_SCHEMA") == F.lit(schema))
                         & (F.col("TABLE_NAME") == F.lit(table)) & F.col("DELETED").isNull()
                         & (F.timestamp_diff("DAY", F.col("CREATED"), ntz(as_of)) >= F.lit(min_age_days)))


def classification_tag_rows(data: DataFrame, tables: DataFrame, database: str, schema: str, table: str,
                            as_of: datetime, min_age_days: int = 0) -> DataFrame:
    """Two CLASSIFIED tag rows (semantic and privacy category) per recognised column.

    Columns without a category produce nothing; a table younger than the
    minimum age produces nothing.
    """
    eligible = table_old_enough(tables, database, schema, table, as_of, min_age_days) \
        .select(F.col("TABLE_ID").alias("OBJECT_ID")).limit(1)
    found = classify.classify_values(data).filter(F.col("SEMANTIC_CATEGORY").isNotNull())
    pairs = F.array(F.struct(F.lit("SEMANTIC_CATEGORY").alias("TAG_NAME"),
                             F.col("SEMANTIC_CATEGORY").alias("TAG_VALUE")),
                    F.struct(F.lit("PRIVACY_CATEGORY").alias("TAG_NAME"),
                             F.col("PRIVACY_CATEGORY").alias("TAG_VALUE")))
    rows = found.crossJoin(F.broadcast(eligible)).select("OBJECT_ID", "COLUMN_NAME", F.explode(pairs).alias("t"))
    return rows.select(
        F.xxhash64("OBJECT_ID", "COLUMN_NAME", F.col("t.TAG_NAME")).alias("TAG_ID"),
        F.lit(CLASSIFICATION_TAG_DATABASE).alias("TAG_DATABASE"),
        F.lit(CLASSIFICATION_TAG_SCHEMA).alias("TAG_SCHEMA"), F.col("t.TAG_NAME").alias("TAG_NAME"),
        F.col("t.TAG_VALUE").alias("TAG_VALUE"), "OBJECT_ID",
        F.lit(database).alias("OBJECT_DATABASE"), F.lit(schema).alias("OBJECT_SCHEMA"),
        F.lit(table).alias("OBJECT_NAME"), "COLUMN_NAME", F.lit("COLUMN").alias("DOMAIN"),
        F.lit(None).cast("timestamp_ntz").alias("OBJECT_DELETED"), F.lit("CLASSIFIED").alias("APPLY_METHOD"))


def _classified_key() -> list[Column]:
    """One assignment per column and bare name of the tag; table-level assignments have no key and stay."""
    return [*map(F.col, ("OBJECT_DATABASE", "OBJECT_SCHEMA", "OBJECT_NAME", "TAG_NAME")), F.upper("COLUMN_NAME")]


def auto_classify_tables(data: dict[tuple[str, str, str], DataFrame], tables: DataFrame, tag_refs: DataFrame, log_path: str,
                         as_of: datetime, min_age_days: int = 0) -> DataFrame:
    """Classify every table whose data is given (keyed by database, schema, table); returns the tag rows.

    Each table is read once by its own aggregation. Rows that aren't set yet are logged in one upsert and
    replace those of the same column and tag name; ``classified_tags`` reads the assignments with the log.
    """
    parts = [classification_tag_rows(df, tables, database, schema, table, as_of, min_age_days)
             for (database, schema, table), df in data.items()]
    rows = stored(union_in_batches(parts) if parts else tag_refs.limit(0), "classification_tags")
    overlay.upsert(tag_refs, log_path, rows, _classified_key())
    return rows


def classified_tags(tag_refs: DataFrame, log_path: str) -> DataFrame:
    """The tag assignments with those that ``auto_classify_tables`` logged in their place."""
    return overlay.current(tag_refs, log_path, _classified_key())


def _auto_classify_sql() -> str:
    from ..operators.classify import CLASSIFY_VALUES_SQL
    return f"""
WITH c AS ({CLASSIFY_VALUES_SQL}),
ok AS (SELECT 1 FROM catalog_tables WHERE TABLE_CATALOG = 'CRM' AND TABLE_SCHEMA = 'CORE'
         AND TABLE_NAME = 'PERSON_RECORDS' AND DELETED IS NULL LIMIT 1)
SELECT 'CRM' AS OBJECT_DATABASE, 'CORE' AS OBJECT_SCHEMA, 'PERSON_RECORDS' AS OBJECT_NAME, COLUMN_NAME,
       'SYSTEM' AS TAG_DATABASE, 'CORE' AS TAG_SCHEMA, t.TAG_NAME, t.TAG_VALUE, 'COLUMN' AS DOMAIN,
       'CLASSIFIED' AS APPLY_METHOD
FROM c, ok, (SELECT 'SEMANTIC_CATEGORY' AS TAG_NAME UNION ALL SELECT 'PRIVACY_CATEGORY') n,
     LATERAL (SELECT n.TAG_NAME, CASE WHEN n.TAG_NAME = 'SEMANTIC_CATEGORY' THEN c.SEMANTIC_CATEGORY
                                      ELSE c.PRIVACY_CATEGORY END AS TAG_VALUE) t
WHERE c.SEMANTIC_CATEGORY IS NOT NULL
"""


AUTO_CLASSIFY_SQL = _auto_classify_sql()
