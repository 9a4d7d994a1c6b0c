"""Masking governed data: by name category, by attached policy, by tag, and masked views.

Masks are column expressions in one projection, so they run in generated
code and Catalyst applies them before any later filter, join or grouping:
a query over a masked frame or view only ever sees masked values. Only the
small list of a table's bindings (column -> policy or tag) is collected to
shape the projection.

A masked frame or view is not an access-control boundary: anyone who can
read the source files can read the raw values.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.masks import typed_category_mask
from ..functions.names import category_of_name, stripped
from ..rules import (CATEGORY_MASK_EXEMPT_ROLES, PII_NAME_PATTERNS, POLICY_ALLOWED_ROLES,
                     POLICY_ALLOWED_ROLES_DEFAULT, POLICY_STRING_MASK, SENSITIVITY_TAG,
                     TAG_MASK_EXEMPT_ROLES, TAG_REDACTION)


def column_categories(df: DataFrame, patterns=PII_NAME_PATTERNS) -> dict[str, str]:
    """Personal-data category of each column of ``df`` by its name (first match)."""
    out = {}
    for field in df.schema.fields:
        category = category_of_name(field.name, patterns)
        if category is not None:
            out[field.name] = category
    return out


def mask_by_category(df: DataFrame, role: str, categories: dict[str, str] | None = None,
                     exempt_roles: Sequence[str] = CATEGORY_MASK_EXEMPT_ROLES) -> DataFrame:
    """Mask each personal-data column with its category's mask unless ``role`` is exempt.

    ``categories`` maps column name to category (default: by column name).
    Types and rows are unchanged; text masks keep text, numbers become null.
    """
    if role in exempt_roles:
        return df
    categories = column_categories(df) if categories is None else categories
    upper_map = {k.upper(): v for k, v in categories.items()}
    cols = []
    for field in df.schema.fields:
        category = upper_map.get(field.name.upper())
        if category is None:
            cols.append(F.col(field.name))
        else:
            cols.append(typed_category_mask(F.col(field.name), category, field.dataType)
                        .alias(field.name))
    return df.select(*cols)


def table_policy_bindings(policy_refs: DataFrame, database: str, schema: str,
                          table: str) -> dict[str, list[str]]:
    """Masking policies attached to one table's columns: upper-cased column -> policy names."""
    rows = (policy_refs.filter((F.col("POLICY_KIND") == F.lit("MASKING_POLICY"))
                               & (F.col("REF_DATABASE_NAME") == F.lit(database))
                               & (F.col("REF_SCHEMA_NAME") == F.lit(schema))
                               & (F.col("REF_ENTITY_NAME") == F.lit(table))
                               & F.col("REF_COLUMN_NAME").isNotNull())
            .select(F.upper("REF_COLUMN_NAME").alias("C"), "POLICY_NAME").distinct().collect())
    out: dict[str, list[str]] = {}
    for r in rows:
        out.setdefault(r["C"], []).append(r["POLICY_NAME"])
    return out


def _null_or(field, text: str):
    if isinstance(field.dataType, StringType):
        return F.lit(text)
    return F.lit(None).cast(field.dataType)


def mask_by_policy(df: DataFrame, bindings: dict[str, list[str]], role: str,
                   allowed_roles: dict[str, list[str]] | None = None,
                   default_allowed: Sequence[str] = POLICY_ALLOWED_ROLES_DEFAULT,
                   bodies: dict[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """Apply attached masking policies for ``role``.

    A bound column is visible only if every policy bound to it allows the
    role (exact match, no inheritance). Otherwise text becomes
    ``***MASKED***`` (nulls too) and any other type becomes null, unless
    ``bodies`` gives the policy its own ``Column -> Column`` mask (the first
    bound policy with a body is used; it must keep the column's type).
    """
    allowed_roles = POLICY_ALLOWED_ROLES if allowed_roles is None else allowed_roles
    bodies = bodies or {}
    cols = []
    for field in df.schema.fields:
        policies = bindings.get(field.name.upper(), [])
        visible = all(role in allowed_roles.get(p, list(default_allowed)) for p in policies)
        if visible:
            cols.append(F.col(field.name))
            continue
        custom = next((bodies[p] for p in policies if p in bodies), None)
        mask = custom(F.col(field.name)).cast(field.dataType) if custom else _null_or(field, POLICY_STRING_MASK)
        cols.append(mask.alias(field.name))
    return df.select(*cols)


def table_tagged_columns(tag_refs: DataFrame, database: str, schema: str, table: str,
                         tag: tuple[str, str, str] = SENSITIVITY_TAG,
                         tag_values: Sequence[str] | None = None) -> set[str]:
    """Upper-cased names of a table's columns carrying a live tag (optionally some values)."""
    rows = tag_refs.filter(F.col("OBJECT_DELETED").isNull()
                           & (F.col("TAG_DATABASE") == F.lit(tag[0]))
                           & (F.col("TAG_SCHEMA") == F.lit(tag[1]))
                           & (F.col("TAG_NAME") == F.lit(tag[2]))
                           & (F.col("DOMAIN") == F.lit("COLUMN"))
                           & (F.col("OBJECT_DATABASE") == F.lit(database))
                           & (F.col("OBJECT_SCHEMA") == F.lit(schema))
                           & (F.col("OBJECT_NAME") == F.lit(table))
                           & F.col("COLUMN_NAME").isNotNull())
    if tag_values is not None:
        wanted = [v.strip().upper() for v in tag_values]
        rows = rows.filter(F.upper(F.trim("TAG_VALUE")).isin(wanted))
    return {r["C"] for r in rows.select(F.upper("COLUMN_NAME").alias("C")).distinct().collect()}


def mask_by_tag(df: DataFrame, tagged_columns: set[str], role: str,
                exempt_roles: Sequence[str] = TAG_MASK_EXEMPT_ROLES,
                redaction: str = TAG_REDACTION) -> DataFrame:
    """Redact tagged text columns (nulls included) unless the role is exempt."""
    if role in exempt_roles:
        return df
    cols = []
    for field in df.schema.fields:
        if field.name.upper() in tagged_columns and isinstance(field.dataType, StringType):
            cols.append(F.lit(redaction).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def register_masked_view(masked: DataFrame, view_name: str) -> str:
    """Register a masked frame as a session view; every query on it sees masked values only."""
    masked.createOrReplaceTempView(view_name)
    return view_name


def email_exposure_by_source(spark, view_name: str) -> DataFrame:
    """Rows, visible emails containing '@', and distinct visible emails per source system."""
    return spark.table(view_name).groupBy("SOURCE_SYSTEM").agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.count_if(F.col("EMAIL").contains("@")).alias("EMAILS_WITH_AT"),
        F.countDistinct("EMAIL").alias("DISTINCT_EMAILS"))


def _person_fields():
    from ..schemas import PERSON_RECORDS
    return PERSON_RECORDS.fields


def _category_mask_sql(col: str, category: str | None) -> str:
    masks = {
        "Email": f"regexp_replace({col}, '[^@]+@', '****@', 'g')",
        "Phone": f"regexp_replace({col}, '[0-9]', '*', 'g')",
        "SSN / SIN": "'***-**-****'", "Tax ID": "'***-**-****'",
        "Address": "'**** MASKED ****'",
        "Payment Card": f"'****-****-****-' || right({col}, 4)",
        "Government ID": "'***MASKED***'",
        "IP Address": f"regexp_replace({col}, '[0-9]+$', '***')",
        "Financial": "'*****'",
        "Bank Account": f"'****' || right({col}, 4)",
        "Health": "'REDACTED'",
    }
    return masks.get(category, "'****MASKED****'")


def _mask_by_category_sql() -> str:
    cols = []
    for f in _person_fields():
        cat = category_of_name(f.name)
        if cat is None:
            cols.append(f.name)
        elif isinstance(f.dataType, StringType):
            cols.append(f"{_category_mask_sql(f.name, cat)} AS {f.name}")
        else:
            cols.append(f"CAST(NULL AS {f.dataType.simpleString().upper()}) AS {f.name}")
    return "SELECT " + ", ".join(cols) + " FROM person_records"


MASK_BY_CATEGORY_SQL = _mask_by_category_sql()
PUBLISH_MASKED_COPY_SQL = MASK_BY_CATEGORY_SQL


def _bound_mask_sql(exists: str, text: str) -> str:
    cols = []
    for f in _person_fields():
        cond = exists.format(c=f.name)
        if isinstance(f.dataType, StringType):
            cols.append(f"CASE WHEN {cond} THEN '{text}' ELSE {f.name} END AS {f.name}")
        elif exists.startswith("EXISTS (SELECT 1 FROM tag_refs"):
            cols.append(f.name)
        else:
            t = f.dataType.simpleString().upper().replace("TIMESTAMP_NTZ", "TIMESTAMP")
            cols.append(f"CASE WHEN {cond} THEN CAST(NULL AS {t}) ELSE {f.name} END AS {f.name}")
    return "SELECT " + ", ".join(cols) + " FROM person_records"


MASK_BY_POLICY_SQL = _bound_mask_sql(
    "EXISTS (SELECT 1 FROM policy_refs WHERE POLICY_KIND = 'MASKING_POLICY' AND REF_DATABASE_NAME = 'CRM' "
    "AND REF_SCHEMA_NAME = 'CORE' AND REF_ENTITY_NAME = 'PERSON_RECORDS' AND upper(REF_COLUMN_NAME) = '{c}')",
    POLICY_STRING_MASK)
MASK_BY_TAG_SQL = _bound_mask_sql(
    "EXISTS (SELECT 1 FROM tag_refs WHERE OBJECT_DELETED IS NULL AND TAG_DATABASE = 'GOVERNANCE_DB' "
    "AND TAG_SCHEMA = 'TAGS' AND TAG_NAME = 'SENSITIVITY' AND DOMAIN = 'COLUMN' AND OBJECT_DATABASE = 'CRM' "
    "AND OBJECT_SCHEMA = 'CORE' AND OBJECT_NAME = 'PERSON_RECORDS' AND upper(COLUMN_NAME) = '{c}')",
    TAG_REDACTION)
MASKED_VIEW_SQL = f"""
SELECT SOURCE_SYSTEM, count(*) AS ROWS, count(*) FILTER (WHERE contains(EMAIL, '@')) AS EMAILS_WITH_AT,
       count(DISTINCT EMAIL) AS DISTINCT_EMAILS
FROM ({MASK_BY_POLICY_SQL}) GROUP BY SOURCE_SYSTEM
"""


#: Columns of the governed table whose values must not show in a masked copy.
PROTECTED_COLUMNS = ["EMAIL", "PHONE", "SSN", "STREET_ADDRESS", "POSTAL_CODE", "CARD_NUMBER", "IP_ADDRESS", "IBAN",
                     "TAX_ID", "DIAGNOSIS"]


def masked_copy_leaks(records: DataFrame, masked: DataFrame, key: str = "RECORD_ID",
                      protected: Sequence[str] = PROTECTED_COLUMNS) -> DataFrame:
    """Every protected value that the masked row of the same record still shows, ignoring case.

    One row per record, protected column and text column of ``masked`` that
    contains the value. Values are compared without white space around them;
    null and empty ones can't leak. Only finds are unfolded into rows.
    """
    texts = [f.name for f in masked.schema.fields if isinstance(f.dataType, StringType)]
    own = records.select(key, F.array(*(F.struct(
        F.lit(c).alias("name"), F.lower(stripped(c)).alias("value")) for c in protected)).alias("_OWN"))
    copy = masked.select(key, F.array(*(F.struct(
        F.lit(c).alias("name"), F.lower(c).alias("text")) for c in texts)).alias("_COPY"))
    found = F.flatten(F.transform(F.filter("_OWN", lambda v: v["value"] != ""), lambda v: F.transform(
        F.filter("_COPY", lambda t: F.contains(t["text"], v["value"])),
        lambda t: F.struct(v["name"].alias("PROTECTED_COLUMN"), t["name"].alias("FOUND_IN")))))
    return own.join(copy, key).select(key, F.inline(found)).distinct()
