"""Column descriptions: suggest text for undocumented columns and write reviewed text back.

The default suggestion is a fixed template computed in generated code. A
caller may plug in any text generator (for example a hosted language
model); it is called on Arrow batches inside tasks, never per row on the
driver, and a failing call yields an empty suggestion.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import grouped_row_number
from ..sources import overlay
from .catalog import documented, live

Generator = Callable[[str, str, str], str]

SUGGESTION_COLUMNS = ["COLUMN_ID", "TABLE_CATALOG", "TABLE_SCHEMA", "TABLE_NAME", "COLUMN_NAME",
                      "DATA_TYPE"]


def first_line(text: Column) -> Column:
    """First line of the trimmed text ('' for null)."""
    return F.coalesce(F.split(F.trim(text), r"\r?\n", 2)[0], F.lit(""))


def template_description(table: Column, column: Column, data_type: Column) -> Column:
    """``COLUMN (TYPE) in TABLE``."""
    return F.concat(column, F.lit(" ("), data_type, F.lit(") in "), table)


def undocumented_columns(columns: DataFrame, table: tuple[str, str, str] | None = None) -> DataFrame:
    """Live columns with a null or empty comment, optionally of one table."""
    rows = live(columns).filter(~documented())
    if table is not None:
        db, schema, name = table
        rows = rows.filter((F.col("TABLE_CATALOG") == F.lit(db)) & (F.col("TABLE_SCHEMA") == F.lit(schema))
                           & (F.col("TABLE_NAME") == F.lit(name)))
    return rows.select(*SUGGESTION_COLUMNS)


def suggest_descriptions(columns: DataFrame, table: tuple[str, str, str] | None = None,
                         generator: Generator | None = None) -> DataFrame:
    """A suggested description per undocumented live column.

    Without a generator the template is used. With one, each batch of rows
    is passed through it inside a task; errors give ''.
    """
    rows = undocumented_columns(columns, table)
    if generator is None:
        text = template_description(F.col("TABLE_NAME"), F.col("COLUMN_NAME"), F.col("DATA_TYPE"))
        return rows.withColumn("SUGGESTED_DESCRIPTION", first_line(text))
    gen = generator

    def describe(batches):
        for pdf in batches:
            out = []
            for t, c, d in zip(pdf["TABLE_NAME"], pdf["COLUMN_NAME"], pdf["DATA_TYPE"]):
                try:
                    answer = gen(t, c, d)
                    answer = "" if answer is None else str(answer).strip().splitlines()
                    out.append(answer[0].strip() if answer else "")
                except Exception:
                    out.append("")
            pdf = pdf.copy()
            pdf["SUGGESTED_DESCRIPTION"] = out
            yield pdf

    schema = rows.schema.add("SUGGESTED_DESCRIPTION", "string")
    return rows.mapInPandas(describe, schema)


def apply_descriptions(columns: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Catalog columns with COMMENT replaced by a non-empty reviewed description.

    ``descriptions`` has COLUMN_ID and DESCRIPTION; empty ones are skipped.
    Applying the same descriptions twice changes nothing.
    """
    d = (descriptions.filter(F.col("DESCRIPTION").isNotNull() & (F.col("DESCRIPTION") != F.lit("")))
         .groupBy("COLUMN_ID").agg(F.max("DESCRIPTION").alias("_DESC")))
    joined = columns.join(d, "COLUMN_ID", "left")
    return joined.select(*[F.coalesce(F.col("_DESC"), F.col("COMMENT")).alias("COMMENT")
                           if c == "COMMENT" else F.col(c) for c in columns.columns])


#: What ``log_descriptions`` keeps of each column.
DESCRIPTIONS = "COLUMN_ID long, DESCRIPTION string"


def log_descriptions(columns: DataFrame, descriptions: DataFrame, log_path: str) -> None:
    """Log the non-empty ``descriptions`` (COLUMN_ID, DESCRIPTION) that change the comment of a column."""
    old = described_columns(columns, log_path).select(F.col("COLUMN_ID").alias("_ID"), "COMMENT")
    new = descriptions.filter(F.col("DESCRIPTION") != F.lit(""))
    changed = new.join(old, (F.col("COLUMN_ID") == F.col("_ID")) & ~F.col("DESCRIPTION").eqNullSafe(F.col("COMMENT")), "left_semi")
    overlay.upsert(columns.sparkSession.createDataFrame([], DESCRIPTIONS), log_path, changed, [F.col("COLUMN_ID")])


def described_columns(columns: DataFrame, log_path: str) -> DataFrame:
    """Catalog columns with the logged descriptions as their comments."""
    logged = overlay.current(columns.sparkSession.createDataFrame([], DESCRIPTIONS), log_path, [F.col("COLUMN_ID")])
    return apply_descriptions(columns, logged)


def apply_table_descriptions(tables: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Catalog tables with COMMENT replaced by a non-empty reviewed table description.

    ``descriptions`` has TABLE_ID and DESCRIPTION; empty ones are skipped.
    """
    d = (descriptions.filter(F.col("DESCRIPTION").isNotNull() & (F.col("DESCRIPTION") != F.lit("")))
         .groupBy("TABLE_ID").agg(F.max("DESCRIPTION").alias("_DESC")))
    joined = tables.join(d, "TABLE_ID", "left")
    return joined.select(*[F.coalesce(F.col("_DESC"), F.col("COMMENT")).alias("COMMENT")
                           if c == "COMMENT" else F.col(c) for c in tables.columns])


SUGGEST_DESCRIPTIONS_SQL = """
SELECT COLUMN_ID, TABLE_CATALOG, TABLE_SCHEMA, TABLE_NAME, COLUMN_NAME, DATA_TYPE,
       COLUMN_NAME || ' (' || DATA_TYPE || ') in ' || TABLE_NAME AS SUGGESTED_DESCRIPTION
FROM catalog_columns WHERE DELETED IS NULL AND (COMMENT IS NULL OR COMMENT = '')
"""

APPLY_DESCRIPTIONS_SQL = """
SELECT COLUMN_ID, TABLE_ID, TABLE_CATALOG, TABLE_SCHEMA, TABLE_NAME, COLUMN_NAME, ORDINAL_POSITION, DATA_TYPE,
       IS_NULLABLE,
       CASE WHEN DELETED IS NULL AND (COMMENT IS NULL OR COMMENT = '')
                 AND trim(COLUMN_NAME || ' (' || DATA_TYPE || ') in ' || TABLE_NAME) <> ''
            THEN trim(COLUMN_NAME || ' (' || DATA_TYPE || ') in ' || TABLE_NAME) ELSE COMMENT END AS COMMENT,
       DELETED
FROM catalog_columns
"""


def stale_documentation(inventory: DataFrame, comment_history: DataFrame, access_history: DataFrame) -> DataFrame:
    """Tables altered after their own comment was last written, ranked by how many queries read them.

    The access log is cut to stale tables before it is grouped. Comments on
    single columns don't count, and tables whose comment has no recorded
    change aren't judged.
    """
    commented = (comment_history.filter(F.col("COLUMN_ID").isNull())
                 .groupBy("TABLE_ID").agg(F.max("CHANGED_ON").alias("LAST_COMMENTED")))
    stale = (inventory.filter(documented()).join(commented, "TABLE_ID")
             .filter(F.col("LAST_ALTERED") > F.col("LAST_COMMENTED"))
             .select("TABLE_ID", "TABLE_CATALOG", "TABLE_SCHEMA", "TABLE_NAME", "LAST_COMMENTED", "LAST_ALTERED"))
    reads = (access_history.select("QUERY_ID", F.explode("DIRECT_OBJECTS_ACCESSED.objectId").alias("TABLE_ID"))
             .join(stale.select("TABLE_ID"), "TABLE_ID", "left_semi")
             .groupBy("TABLE_ID").agg(F.countDistinct("QUERY_ID").alias("READ_QUERIES")))
    counted = stale.join(reads, "TABLE_ID", "left").withColumn("READ_QUERIES", F.coalesce("READ_QUERIES", F.lit(0)))
    return grouped_row_number(counted, [], [F.col("READ_QUERIES").desc(), F.col("TABLE_ID").asc()], "READ_RANK")


STALE_DOCUMENTATION_SQL = """
WITH c AS (SELECT TABLE_ID, max(CHANGED_ON) AS LAST_COMMENTED FROM comment_history WHERE COLUMN_ID IS NULL GROUP BY TABLE_ID),
r AS (SELECT o.objectId AS TABLE_ID, count(DISTINCT QUERY_ID) AS N
      FROM (SELECT QUERY_ID, unnest(DIRECT_OBJECTS_ACCESSED) AS o FROM access_history) GROUP BY ALL)
SELECT t.TABLE_ID, t.TABLE_CATALOG, t.TABLE_SCHEMA, t.TABLE_NAME, c.LAST_COMMENTED, t.LAST_ALTERED,
       coalesce(r.N, 0) AS READ_QUERIES, row_number() OVER (ORDER BY coalesce(r.N, 0) DESC, t.TABLE_ID) AS READ_RANK
FROM catalog_tables t JOIN c USING (TABLE_ID) LEFT JOIN r USING (TABLE_ID)
WHERE t.DELETED IS NULL AND t.TABLE_SCHEMA <> 'INFORMATION_SCHEMA' AND t.TABLE_TYPE IN ('BASE TABLE', 'VIEW')
  AND t.TABLE_CATALOG IS NOT NULL AND t.COMMENT <> '' AND t.LAST_ALTERED > c.LAST_COMMENTED
"""
