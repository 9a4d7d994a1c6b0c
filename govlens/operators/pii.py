"""Personal-data discovery by column name, and whether policies cover it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.names import pii_category
from ..functions.scope import in_scope
from ..rules import MASKING_GAP_KEYWORDS, PII_NAME_PATTERNS, SENSITIVITY_TAG
from .catalog import live
from .policies import policy_coverage

PII_COLUMNS = ["COLUMN_ID", "TABLE_CATALOG", "TABLE_SCHEMA", "TABLE_NAME", "COLUMN_NAME",
               "DATA_TYPE", "PII_CATEGORY"]


def pii_columns(columns: DataFrame, database: str | None = None, schema: str | None = None,
                patterns: Sequence[tuple[str, str]] = PII_NAME_PATTERNS) -> DataFrame:
    """Live in-scope columns whose name matches a personal-data pattern.

    Each column gets the first matching category; unmatched columns are
    dropped. The match is one CASE chain of regex tests in generated code.
    """
    rows = in_scope(live(columns), "TABLE_CATALOG", "TABLE_SCHEMA", database, schema)
    return (rows.withColumn("PII_CATEGORY", pii_category(F.col("COLUMN_NAME"), patterns))
            .filter(F.col("PII_CATEGORY").isNotNull())
            .select(*PII_COLUMNS))


def _pii_case_sql() -> str:
    arms = " ".join(
        f"WHEN regexp_matches(lower(COLUMN_NAME), '{p}') THEN '{c}'" for c, p in PII_NAME_PATTERNS)
    return f"CASE {arms} END"


PII_COLUMNS_SQL = f"""
SELECT COLUMN_ID, TABLE_CATALOG, TABLE_SCHEMA, TABLE_NAME, COLUMN_NAME, DATA_TYPE, PII_CATEGORY
FROM (SELECT *, {_pii_case_sql()} AS PII_CATEGORY FROM catalog_columns
      WHERE DELETED IS NULL AND TABLE_SCHEMA <> 'INFORMATION_SCHEMA' AND TABLE_CATALOG IS NOT NULL)
WHERE PII_CATEGORY IS NOT NULL
"""


def _masked_names_by_database(coverage: DataFrame) -> DataFrame:
    return (coverage.filter(F.col("COLUMN_NAME").isNotNull())
            .select(F.col("TABLE_CATALOG").alias("_DB"),
                    F.upper("COLUMN_NAME").alias("_UNAME"))
            .distinct()
            .withColumn("_HIT", F.lit(True)))


def _masked_columns_qualified(policy_refs: DataFrame) -> DataFrame:
    return (policy_refs
            .filter((F.col("POLICY_KIND") == F.lit("MASKING_POLICY"))
                    & F.col("REF_COLUMN_NAME").isNotNull())
            .select(F.col("REF_DATABASE_NAME").alias("_DB"),
                    F.col("REF_SCHEMA_NAME").alias("_SCHEMA"),
                    F.col("REF_ENTITY_NAME").alias("_TABLE"),
                    F.upper("REF_COLUMN_NAME").alias("_UNAME"))
            .distinct()
            .withColumn("_HIT", F.lit(True)))


def pii_mask_status(pii: DataFrame, policy_refs: DataFrame, match: str = "name",
                    database: str | None = None, schema: str | None = None) -> DataFrame:
    """Every detected personal-data column with a MASKED flag.

    ``match="name"``: a column is masked when any in-scope policy attachment
    of any kind in the same database names a column with the same name,
    ignoring case; one policy on any EMAIL column marks every EMAIL column.
    ``match="qualified"``: only a masking policy on the same database,
    schema and table with the same column name (ignoring case) counts.

    The policy side is reduced to distinct keys before a left join, so the
    join never multiplies rows; at scale it is small and AQE broadcasts it.
    """
    if match == "qualified":
        keys = _masked_columns_qualified(policy_refs)
        cond = ((pii["TABLE_CATALOG"] == keys["_DB"]) & (pii["TABLE_SCHEMA"] == keys["_SCHEMA"])
                & (pii["TABLE_NAME"] == keys["_TABLE"])
                & (F.upper(pii["COLUMN_NAME"]) == keys["_UNAME"]))
    elif match == "name":
        keys = _masked_names_by_database(policy_coverage(policy_refs, database, schema))
        cond = ((pii["TABLE_CATALOG"] == keys["_DB"])
                & (F.upper(pii["COLUMN_NAME"]) == keys["_UNAME"]))
    else:
        raise ValueError(f"match must be 'name' or 'qualified', not {match!r}")
    joined = pii.join(keys, cond, "left")
    return joined.select(*[pii[c] for c in PII_COLUMNS],
                         F.coalesce(keys["_HIT"], F.lit(False)).alias("MASKED"))


PII_MASK_STATUS_SQL = f"""
WITH pii AS ({PII_COLUMNS_SQL}),
names AS (SELECT DISTINCT REF_DATABASE_NAME AS DB, upper(REF_COLUMN_NAME) AS UNAME FROM policy_refs
          WHERE POLICY_KIND IN ('MASKING_POLICY','ROW_ACCESS_POLICY','PROJECTION_POLICY',
                                'AGGREGATION_POLICY','JOIN_POLICY')
            AND REF_SCHEMA_NAME IS DISTINCT FROM 'INFORMATION_SCHEMA'
            AND REF_DATABASE_NAME IS NOT NULL AND REF_COLUMN_NAME IS NOT NULL)
SELECT pii.*, EXISTS (SELECT 1 FROM names WHERE names.DB = pii.TABLE_CATALOG
                                          AND names.UNAME = upper(pii.COLUMN_NAME)) AS MASKED
FROM pii
"""


def unmasked_pii(mask_status: DataFrame) -> DataFrame:
    """Detected personal-data columns that no policy covers."""
    return mask_status.filter(~F.col("MASKED")).drop("MASKED")


UNMASKED_PII_SQL = f"""
SELECT COLUMN_ID, TABLE_CATALOG, TABLE_SCHEMA, TABLE_NAME, COLUMN_NAME, DATA_TYPE, PII_CATEGORY
FROM ({PII_MASK_STATUS_SQL}) WHERE NOT MASKED
"""


def masking_gaps(columns: DataFrame, policy_refs: DataFrame, database: str | None = None,
                 keywords: Sequence[str] = MASKING_GAP_KEYWORDS) -> DataFrame:
    """Sensitive-looking live columns with no masking policy on the same table and column name.

    The policy match is exact on table and column name within the database
    and ignores the schema, so a policy on one schema's CUSTOMERS.EMAIL
    covers every schema's. Run per database, or for all at once.
    """
    rows = live(columns)
    if database is not None:
        rows = rows.filter(F.col("TABLE_CATALOG") == F.lit(database))
    upper_name = F.upper("COLUMN_NAME")
    cond = None
    for word in keywords:
        hit = upper_name.contains(word.upper())
        cond = hit if cond is None else cond | hit
    rows = rows.filter(cond)
    covered = (policy_refs.filter(F.col("POLICY_KIND") == F.lit("MASKING_POLICY"))
               .select(F.col("REF_DATABASE_NAME").alias("TABLE_CATALOG"),
                       F.col("REF_ENTITY_NAME").alias("TABLE_NAME"),
                       F.col("REF_COLUMN_NAME").alias("COLUMN_NAME"))
               .distinct())
    return (rows.join(covered, ["TABLE_CATALOG", "TABLE_NAME", "COLUMN_NAME"], "left_anti")
            .select("COLUMN_ID", "TABLE_CATALOG", "TABLE_SCHEMA", "TABLE_NAME", "COLUMN_NAME",
                    "DATA_TYPE"))


MASKING_GAPS_SQL = """
SELECT c.COLUMN_ID, c.TABLE_CATALOG, c.TABLE_SCHEMA, c.TABLE_NAME, c.COLUMN_NAME, c.DATA_TYPE
FROM catalog_columns c
WHERE c.DELETED IS NULL
  AND (c.COLUMN_NAME ILIKE '%SSN%' OR c.COLUMN_NAME ILIKE '%EMAIL%' OR c.COLUMN_NAME ILIKE '%PHONE%'
       OR c.COLUMN_NAME ILIKE '%SALARY%' OR c.COLUMN_NAME ILIKE '%PAN%' OR c.COLUMN_NAME ILIKE '%CARD%')
  AND NOT EXISTS (SELECT 1 FROM policy_refs p
                  WHERE p.POLICY_KIND = 'MASKING_POLICY' AND p.REF_DATABASE_NAME = c.TABLE_CATALOG
                    AND p.REF_ENTITY_NAME = c.TABLE_NAME AND p.REF_COLUMN_NAME = c.COLUMN_NAME)
"""


def pii_summary(mask_status: DataFrame) -> DataFrame:
    """Per database: personal-data columns, distinct bare table names, unmasked columns."""
    return (mask_status.groupBy("TABLE_CATALOG")
            .agg(F.count(F.lit(1)).alias("PII_COLUMNS"),
                 F.countDistinct("TABLE_NAME").alias("TABLES_AFFECTED"),
                 F.count_if(~F.col("MASKED")).alias("UNMASKED")))


PII_SUMMARY_SQL = f"""
SELECT TABLE_CATALOG, count(*) AS PII_COLUMNS, count(DISTINCT TABLE_NAME) AS TABLES_AFFECTED,
       count(*) FILTER (WHERE NOT MASKED) AS UNMASKED
FROM ({PII_MASK_STATUS_SQL}) GROUP BY TABLE_CATALOG
"""


def pii_by_category(pii: DataFrame) -> DataFrame:
    """Detected personal-data columns per database and category."""
    return pii.groupBy("TABLE_CATALOG", "PII_CATEGORY").agg(F.count(F.lit(1)).alias("COLUMN_COUNT"))


PII_BY_CATEGORY_SQL = f"""
SELECT TABLE_CATALOG, PII_CATEGORY, count(*) AS COLUMN_COUNT FROM ({PII_COLUMNS_SQL}) GROUP BY ALL
"""


def untagged_pii(pii: DataFrame, tag_refs: DataFrame,
                 tag: tuple[str, str, str] = SENSITIVITY_TAG) -> DataFrame:
    """Detected personal-data columns without a live sensitivity tag on the column."""
    tagged = (tag_refs
              .filter(F.col("OBJECT_DELETED").isNull()
                      & (F.col("TAG_DATABASE") == F.lit(tag[0]))
                      & (F.col("TAG_SCHEMA") == F.lit(tag[1]))
                      & (F.col("TAG_NAME") == F.lit(tag[2]))
                      & F.col("COLUMN_NAME").isNotNull())
              .select(F.col("OBJECT_ID").alias("_TID"), F.upper("COLUMN_NAME").alias("_UNAME"))
              .distinct())
    cond = ((pii["TABLE_ID"] == tagged["_TID"]) & (F.upper(pii["COLUMN_NAME"]) == tagged["_UNAME"]))
    return (pii.join(tagged, cond, "left_anti")
            .select("COLUMN_ID", "TABLE_CATALOG", "TABLE_SCHEMA", "TABLE_NAME", "COLUMN_NAME",
                    "PII_CATEGORY"))


def pii_columns_with_table_id(columns: DataFrame, database: str | None = None,
                              schema: str | None = None) -> DataFrame:
    """:func:`pii_columns` keeping TABLE_ID, for joins by table identity."""
    rows = in_scope(live(columns), "TABLE_CATALOG", "TABLE_SCHEMA", database, schema)
    return (rows.withColumn("PII_CATEGORY", pii_category(F.col("COLUMN_NAME")))
            .filter(F.col("PII_CATEGORY").isNotNull())
            .select("TABLE_ID", *PII_COLUMNS))


UNTAGGED_PII_SQL = f"""
WITH pii AS (SELECT c.TABLE_ID, p.* FROM ({PII_COLUMNS_SQL}) p JOIN catalog_columns c USING (COLUMN_ID))
SELECT COLUMN_ID, TABLE_CATALOG, TABLE_SCHEMA, TABLE_NAME, COLUMN_NAME, PII_CATEGORY FROM pii
WHERE NOT EXISTS (SELECT 1 FROM tag_refs t WHERE t.OBJECT_DELETED IS NULL
                    AND t.TAG_DATABASE = 'GOVERNANCE_DB' AND t.TAG_SCHEMA = 'TAGS'
                    AND t.TAG_NAME = 'SENSITIVITY' AND t.OBJECT_ID = pii.TABLE_ID
                    AND upper(t.COLUMN_NAME) = upper(pii.COLUMN_NAME))
"""


FREE_TEXT_EMAIL = r"[^@\s]+@[^@\s]+\.[A-Za-z]{2,}"
FREE_TEXT_PHONE = r"\+[0-9](?:[0-9 \-]*[0-9])?"


def pii_in_free_text(records: DataFrame, text_col: str = "NOTES",
                     key_col: str = "RECORD_ID") -> DataFrame:
    """Records whose free text embeds email addresses or phone numbers, with counts.

    Emails are non-overlapping matches of ``local@domain.tld``; phones are
    maximal runs that start with ``+`` and a digit, hold only digits, spaces
    and hyphens, end with a digit and contain 7-15 digits. Whole texts are
    scanned with built-in regex functions.
    """
    text = F.col(text_col)
    emails = F.size(F.regexp_extract_all(text, F.lit(FREE_TEXT_EMAIL), 0))
    runs = F.regexp_extract_all(text, F.lit(FREE_TEXT_PHONE), 0)
    phones = F.size(F.filter(runs, lambda r: F.length(F.regexp_replace(r, "[^0-9]", "")).between(7, 15)))
    return (records.filter(text.isNotNull())
            .select(key_col, emails.cast("long").alias("EMAILS"), phones.cast("long").alias("PHONES"))
            .filter((F.col("EMAILS") + F.col("PHONES")) > 0))


PII_IN_FREE_TEXT_SQL = f"""
SELECT RECORD_ID, EMAILS, PHONES FROM (
  SELECT RECORD_ID, len(regexp_extract_all(NOTES, '{FREE_TEXT_EMAIL}')) AS EMAILS,
         len(list_filter(regexp_extract_all(NOTES, '{FREE_TEXT_PHONE}'),
                         lambda r: length(regexp_replace(r, '[^0-9]', '', 'g')) BETWEEN 7 AND 15)) AS PHONES
  FROM person_records WHERE NOTES IS NOT NULL)
WHERE EMAILS + PHONES > 0
"""
