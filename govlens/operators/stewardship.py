"""Stewardship: contacts responsible for objects, and their assignments.

The exports carry no contact tables, so contacts are derived from what the
catalog already records about responsibility:

* the ``DATA_OWNER`` tag on a table names its steward (purpose STEWARD);
* a table's owning role approves access to it (purpose ACCESS_APPROVAL).

A contact is identified by database, schema and name; the steward contacts
live in the tag's schema and the owner-role contacts in the table's
database under schema ``CONTACTS``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.names import stripped
from ..rules import CONTACT_PURPOSES, DEFAULT_CONTACT_PURPOSE

OWNER_TAG = "DATA_OWNER"
CONTACT_SCHEMA = "CONTACTS"
REF_COLUMNS = ["OBJECT_DATABASE", "OBJECT_SCHEMA", "OBJECT_NAME", "OBJECT_DOMAIN", "CONTACT_DATABASE",
               "CONTACT_SCHEMA", "CONTACT_NAME", "CONTACT_PURPOSE"]


def normalize_purpose(purpose: Column) -> Column:
    """Trim and upper-case; anything but the known purposes becomes STEWARD."""
    p = F.upper(F.trim(purpose))
    return F.when(p.isin(CONTACT_PURPOSES), p).otherwise(F.lit(DEFAULT_CONTACT_PURPOSE))


def contact_name(raw: Column) -> Column:
    """Contact identifier from a free-text owner: trimmed, upper-cased, blanks to underscores."""
    return F.regexp_replace(F.upper(F.trim(raw)), r"\s+", "_")


def _live_tables(tables: DataFrame) -> DataFrame:
    return (tables.filter(F.col("DELETED").isNull())
            .select(F.col("TABLE_CATALOG").alias("OBJECT_DATABASE"),
                    F.col("TABLE_SCHEMA").alias("OBJECT_SCHEMA"),
                    F.col("TABLE_NAME").alias("OBJECT_NAME"), "TABLE_OWNER").distinct())


def steward_references(tables: DataFrame, tag_refs: DataFrame) -> DataFrame:
    """STEWARD assignments from live DATA_OWNER tags on live tables."""
    tags = (tag_refs.filter((F.col("TAG_NAME") == F.lit(OWNER_TAG)) & F.col("OBJECT_DELETED").isNull()
                            & F.col("TAG_VALUE").isNotNull() & (F.trim("TAG_VALUE") != F.lit("")))
            .select("OBJECT_DATABASE", "OBJECT_SCHEMA", "OBJECT_NAME", "DOMAIN", "TAG_DATABASE",
                    "TAG_SCHEMA", "TAG_VALUE"))
    live = _live_tables(tables).drop("TABLE_OWNER").distinct()
    return (tags.join(live, ["OBJECT_DATABASE", "OBJECT_SCHEMA", "OBJECT_NAME"], "left_semi")
            .select("OBJECT_DATABASE", "OBJECT_SCHEMA", "OBJECT_NAME",
                    F.col("DOMAIN").alias("OBJECT_DOMAIN"),
                    F.col("TAG_DATABASE").alias("CONTACT_DATABASE"),
                    F.col("TAG_SCHEMA").alias("CONTACT_SCHEMA"),
                    contact_name(F.col("TAG_VALUE")).alias("CONTACT_NAME"),
                    F.lit(DEFAULT_CONTACT_PURPOSE).alias("CONTACT_PURPOSE"))
            .distinct())


def approver_references(tables: DataFrame) -> DataFrame:
    """ACCESS_APPROVAL assignments: each live table's owning role."""
    return (_live_tables(tables).filter(F.col("TABLE_OWNER").isNotNull())
            .select("OBJECT_DATABASE", "OBJECT_SCHEMA", "OBJECT_NAME", F.lit("TABLE").alias("OBJECT_DOMAIN"),
                    F.col("OBJECT_DATABASE").alias("CONTACT_DATABASE"),
                    F.lit(CONTACT_SCHEMA).alias("CONTACT_SCHEMA"),
                    contact_name(F.col("TABLE_OWNER")).alias("CONTACT_NAME"),
                    F.lit("ACCESS_APPROVAL").alias("CONTACT_PURPOSE"))
            .distinct())


def contact_references(tables: DataFrame, tag_refs: DataFrame, database: str | None = None,
                       limit: int | None = 500) -> DataFrame:
    """Contact assignments on live objects, optionally for one database, by object name."""
    refs = steward_references(tables, tag_refs).unionByName(approver_references(tables))
    if database is not None:
        refs = refs.filter(F.col("OBJECT_DATABASE") == F.lit(database))
    out = refs.orderBy(*REF_COLUMNS)
    return out.limit(limit) if limit is not None else out


def contacts_from_references(refs: DataFrame) -> DataFrame:
    """Distinct contacts with a distribution list address derived from the name."""
    return (refs.select("CONTACT_DATABASE", "CONTACT_SCHEMA", "CONTACT_NAME").distinct()
            .withColumn("EMAIL_DISTRIBUTION_LIST",
                        F.concat(F.lower(F.regexp_replace("CONTACT_NAME", r"[^A-Za-z0-9]+", "-")),
                                 F.lit("@lists.invalid"))))


def contact_inventory(tables: DataFrame, tag_refs: DataFrame, limit: int | None = 200) -> DataFrame:
    """Live contacts account-wide, by three-part name."""
    refs = steward_references(tables, tag_refs).unionByName(approver_references(tables))
    out = contacts_from_references(refs).orderBy("CONTACT_DATABASE", "CONTACT_SCHEMA", "CONTACT_NAME")
    return out.limit(limit) if limit is not None else out


def stewardship_summary(contacts: DataFrame, references: DataFrame) -> DataFrame:
    """Contacts, assignments and steward assignments (of the given, possibly capped, lists)."""
    c = contacts.agg(F.count(F.lit(1)).alias("CONTACTS"))
    r = references.agg(F.count(F.lit(1)).alias("ASSIGNMENTS"),
                       F.count_if(F.col("CONTACT_PURPOSE") == F.lit("STEWARD")).alias("STEWARD_ASSIGNMENTS"))
    return c.crossJoin(r)


def assign_contacts(existing_refs: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert one contact per object and purpose; returns (new references, contacts created).

    ``requests`` has OBJECT_DATABASE, OBJECT_SCHEMA, OBJECT_NAME,
    OBJECT_DOMAIN, CONTACT_DATABASE, CONTACT_SCHEMA, CONTACT_NAME and a raw
    PURPOSE, which is normalised. A request replaces the existing contact of
    the same object and purpose; contacts not yet known are created.
    """
    req = (requests.withColumn("CONTACT_PURPOSE", normalize_purpose(F.col("PURPOSE")))
           .withColumn("CONTACT_NAME", contact_name(F.col("CONTACT_NAME")))
           .select(*REF_COLUMNS))
    keyed = req.groupBy("OBJECT_DATABASE", "OBJECT_SCHEMA", "OBJECT_NAME", "OBJECT_DOMAIN",
                        "CONTACT_PURPOSE").agg(
        F.max(F.struct("CONTACT_NAME", "CONTACT_DATABASE", "CONTACT_SCHEMA")).alias("_C"))
    chosen = keyed.select("OBJECT_DATABASE", "OBJECT_SCHEMA", "OBJECT_NAME", "OBJECT_DOMAIN",
                          F.col("_C.CONTACT_DATABASE").alias("CONTACT_DATABASE"),
                          F.col("_C.CONTACT_SCHEMA").alias("CONTACT_SCHEMA"),
                          F.col("_C.CONTACT_NAME").alias("CONTACT_NAME"), "CONTACT_PURPOSE")
    keys = ["OBJECT_DATABASE", "OBJECT_SCHEMA", "OBJECT_NAME", "OBJECT_DOMAIN", "CONTACT_PURPOSE"]
    kept = existing_refs.select(*REF_COLUMNS).join(chosen.select(*keys), keys, "left_anti")
    new_refs = kept.unionByName(chosen).select(*REF_COLUMNS)
    known = contacts_from_references(existing_refs).select("CONTACT_DATABASE", "CONTACT_SCHEMA",
                                                           "CONTACT_NAME")
    created = contacts_from_references(chosen).join(
        known, ["CONTACT_DATABASE", "CONTACT_SCHEMA", "CONTACT_NAME"], "left_anti")
    return new_refs, created


#: The name columns that identify an object, by the kind that a request names.
_NAMED_BY = {"TABLE": 3, "VIEW": 3, "SCHEMA": 2, "DATABASE": 1}
_NAMES = ["OBJECT_DATABASE", "OBJECT_SCHEMA", "OBJECT_NAME"]


def valid_contact_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Contact requests in a common form, and those that name no object that can have a contact.

    Views count as tables, names that the kind of object doesn't need are
    cleared, and the purpose is one of the known ones.
    """
    kind = F.upper("OBJECT_DOMAIN")
    needed = F.coalesce(*(F.when(kind == k, F.lit(n)) for k, n in _NAMED_BY.items()), F.lit(0))
    given = F.when(F.col(_NAMES[0]).isNull(), 0).when(F.col(_NAMES[1]).isNull(), 1).when(F.col(_NAMES[2]).isNull(), 2).otherwise(3)
    valid = (needed > 0) & (given >= needed)
    purpose = F.upper(stripped("PURPOSE"))
    email = F.nullif(F.col("EMAIL"), F.lit(""))
    common = requests.filter(valid).select(
        "REQUESTED_ON", "REQUEST_ID", "CONTACT_NAME", email.alias("EMAIL"),
        F.when(purpose.isin(CONTACT_PURPOSES), purpose).otherwise(F.lit(DEFAULT_CONTACT_PURPOSE)).alias("PURPOSE"),
        F.when(kind == "VIEW", "TABLE").otherwise(kind).alias("OBJECT_DOMAIN"),
        *(F.when(needed > i, F.col(c)).alias(c) for i, c in enumerate(_NAMES)))
    return common, requests.filter(~valid)


def assignments_in_force(valid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(contacts with their email address, the last assignment per object and purpose).

    A contact keeps the address of the first request that names it.
    """
    when = F.struct("REQUESTED_ON", "REQUEST_ID")
    contacts = valid.groupBy("CONTACT_NAME").agg(F.min(F.struct(when.alias("at"), "EMAIL"))["EMAIL"].alias("EMAIL"))
    last = (valid.groupBy("OBJECT_DOMAIN", *_NAMES, "PURPOSE")
            .agg(F.max(F.struct(when.alias("at"), "CONTACT_NAME"))["CONTACT_NAME"].alias("CONTACT_NAME")))
    return contacts, last


def contacts_in_force(inventory: DataFrame, contacts: DataFrame, assignments: DataFrame) -> DataFrame:
    """For every table and purpose the contact set on the table, else on its schema, else on its database.

    Each object's contacts are gathered into one small map (at most one per
    purpose), so tables are joined once per kind of object and only then
    unfolded by purpose.
    """
    named = assignments.join(contacts, "CONTACT_NAME")
    rows = inventory.select("TABLE_ID", "TABLE_CATALOG", "TABLE_SCHEMA", "TABLE_NAME")
    table = ["TABLE_CATALOG", "TABLE_SCHEMA", "TABLE_NAME"]
    for kind in ("TABLE", "SCHEMA", "DATABASE"):
        keys = table[:_NAMED_BY[kind]]
        found = (named.filter(F.col("OBJECT_DOMAIN") == kind)
                 .groupBy(*(F.col(c).alias(k) for c, k in zip(_NAMES, keys)))
                 .agg(F.map_from_entries(F.collect_list(F.struct(
                     "PURPOSE", F.struct("CONTACT_NAME", "EMAIL", F.lit(kind).alias("SET_ON"))))).alias(f"_{kind}")))
        rows = rows.join(found, keys, "left")
    purposes = F.array(*map(F.lit, [*CONTACT_PURPOSES, DEFAULT_CONTACT_PURPOSE]))
    each = rows.withColumn("PURPOSE", F.explode(F.array_distinct(purposes)))
    chosen = F.coalesce(*(F.try_element_at(F.col(f"_{kind}"), F.col("PURPOSE")) for kind in ("TABLE", "SCHEMA", "DATABASE")))
    return each.select("TABLE_ID", *table, "PURPOSE", chosen.alias("_C")).select("TABLE_ID", *table, "PURPOSE", "_C.*")


CONTACTS_IN_FORCE_SQL = """
WITH r AS (SELECT * EXCLUDE (PURPOSE, OBJECT_DOMAIN, EMAIL), nullif(EMAIL, '') AS EMAIL,
    CASE WHEN upper(trim(PURPOSE)) IN ('ACCESS_APPROVAL', 'SECURITY_COMPLIANCE', 'SUPPORT') THEN upper(trim(PURPOSE)) ELSE 'STEWARD' END AS PURPOSE,
    replace(upper(OBJECT_DOMAIN), 'VIEW', 'TABLE') AS KIND FROM contact_requests),
v AS (SELECT * FROM r WHERE OBJECT_DATABASE IS NOT NULL AND (KIND = 'DATABASE' OR OBJECT_SCHEMA IS NOT NULL AND (
    KIND = 'SCHEMA' OR KIND = 'TABLE' AND OBJECT_NAME IS NOT NULL))),
mails AS (SELECT DISTINCT ON (CONTACT_NAME) CONTACT_NAME, EMAIL FROM v ORDER BY CONTACT_NAME, REQUESTED_ON, REQUEST_ID),
hits AS (SELECT t.TABLE_ID, v.*, row_number() OVER (PARTITION BY t.TABLE_ID, v.PURPOSE
    ORDER BY list_position(['TABLE', 'SCHEMA', 'DATABASE'], KIND), REQUESTED_ON DESC, REQUEST_ID DESC) AS n
  FROM catalog_tables t JOIN v ON v.OBJECT_DATABASE = t.TABLE_CATALOG AND (KIND = 'DATABASE' OR v.OBJECT_SCHEMA = t.TABLE_SCHEMA AND (
    KIND = 'SCHEMA' OR v.OBJECT_NAME = t.TABLE_NAME)))
SELECT t.TABLE_ID, t.TABLE_CATALOG, t.TABLE_SCHEMA, t.TABLE_NAME, p.PURPOSE, h.CONTACT_NAME, m.EMAIL, h.KIND AS SET_ON
FROM catalog_tables t CROSS JOIN (SELECT unnest(['STEWARD', 'ACCESS_APPROVAL', 'SECURITY_COMPLIANCE', 'SUPPORT']) AS PURPOSE) p
LEFT JOIN hits h ON h.TABLE_ID = t.TABLE_ID AND h.PURPOSE = p.PURPOSE AND h.n = 1
LEFT JOIN mails m ON m.CONTACT_NAME = h.CONTACT_NAME
WHERE t.DELETED IS NULL AND t.TABLE_SCHEMA <> 'INFORMATION_SCHEMA' AND t.TABLE_TYPE IN ('BASE TABLE', 'VIEW') AND t.TABLE_CATALOG IS NOT NULL
"""

_REFS_SQL = """
WITH live AS (SELECT DISTINCT TABLE_CATALOG, TABLE_SCHEMA, TABLE_NAME, TABLE_OWNER FROM catalog_tables
              WHERE DELETED IS NULL),
steward AS (
  SELECT DISTINCT t.OBJECT_DATABASE, t.OBJECT_SCHEMA, t.OBJECT_NAME, t.DOMAIN AS OBJECT_DOMAIN,
         t.TAG_DATABASE AS CONTACT_DATABASE, t.TAG_SCHEMA AS CONTACT_SCHEMA,
         regexp_replace(upper(trim(t.TAG_VALUE)), '\\s+', '_', 'g') AS CONTACT_NAME, 'STEWARD' AS CONTACT_PURPOSE
  FROM tag_refs t
  WHERE t.TAG_NAME = 'DATA_OWNER' AND t.OBJECT_DELETED IS NULL AND t.TAG_VALUE IS NOT NULL AND trim(t.TAG_VALUE) <> ''
    AND EXISTS (SELECT 1 FROM live l WHERE l.TABLE_CATALOG = t.OBJECT_DATABASE AND l.TABLE_SCHEMA = t.OBJECT_SCHEMA
                  AND l.TABLE_NAME = t.OBJECT_NAME)),
approver AS (
  SELECT DISTINCT TABLE_CATALOG, TABLE_SCHEMA, TABLE_NAME, 'TABLE', TABLE_CATALOG, 'CONTACTS',
         regexp_replace(upper(trim(TABLE_OWNER)), '\\s+', '_', 'g'), 'ACCESS_APPROVAL'
  FROM live WHERE TABLE_OWNER IS NOT NULL)
SELECT * FROM steward UNION ALL SELECT * FROM approver
"""

CONTACT_REFERENCES_SQL = f"""
SELECT * FROM ({_REFS_SQL}) ORDER BY OBJECT_DATABASE, OBJECT_SCHEMA, OBJECT_NAME, OBJECT_DOMAIN, CONTACT_DATABASE,
         CONTACT_SCHEMA, CONTACT_NAME, CONTACT_PURPOSE LIMIT 500
"""

CONTACT_INVENTORY_SQL = f"""
SELECT DISTINCT CONTACT_DATABASE, CONTACT_SCHEMA, CONTACT_NAME,
       lower(regexp_replace(CONTACT_NAME, '[^A-Za-z0-9]+', '-', 'g')) || '@lists.invalid' AS EMAIL_DISTRIBUTION_LIST
FROM ({_REFS_SQL}) ORDER BY CONTACT_DATABASE, CONTACT_SCHEMA, CONTACT_NAME LIMIT 200
"""

STEWARDSHIP_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM ({CONTACT_INVENTORY_SQL})) AS CONTACTS,
       (SELECT count(*) FROM ({CONTACT_REFERENCES_SQL})) AS ASSIGNMENTS,
       (SELECT count(*) FROM ({CONTACT_REFERENCES_SQL}) WHERE CONTACT_PURPOSE = 'STEWARD') AS STEWARD_ASSIGNMENTS
"""

ASSIGN_CONTACTS_SQL = f"""
WITH existing AS ({_REFS_SQL}),
req AS (SELECT TABLE_CATALOG AS OBJECT_DATABASE, TABLE_SCHEMA AS OBJECT_SCHEMA, TABLE_NAME AS OBJECT_NAME,
               'TABLE' AS OBJECT_DOMAIN, TABLE_CATALOG AS CONTACT_DATABASE, 'CONTACTS' AS CONTACT_SCHEMA,
               regexp_replace(upper(trim(TABLE_OWNER)), '\\\\s+', '_', 'g') AS CONTACT_NAME,
               CASE WHEN upper(trim(' support ')) IN ('ACCESS_APPROVAL', 'SECURITY_COMPLIANCE', 'SUPPORT')
                    THEN upper(trim(' support ')) ELSE 'STEWARD' END AS CONTACT_PURPOSE
        FROM catalog_tables WHERE DELETED IS NULL AND TABLE_OWNER IS NOT NULL),
chosen AS (SELECT OBJECT_DATABASE, OBJECT_SCHEMA, OBJECT_NAME, OBJECT_DOMAIN, CONTACT_PURPOSE,
                  max((CONTACT_NAME, CONTACT_DATABASE, CONTACT_SCHEMA)) AS C
           FROM req GROUP BY ALL)
SELECT OBJECT_DATABASE, OBJECT_SCHEMA, OBJECT_NAME, OBJECT_DOMAIN, CONTACT_DATABASE, CONTACT_SCHEMA, CONTACT_NAME,
       CONTACT_PURPOSE FROM existing e
WHERE NOT EXISTS (SELECT 1 FROM chosen c WHERE c.OBJECT_DATABASE = e.OBJECT_DATABASE AND c.OBJECT_SCHEMA = e.OBJECT_SCHEMA
                    AND c.OBJECT_NAME = e.OBJECT_NAME AND c.OBJECT_DOMAIN = e.OBJECT_DOMAIN
                    AND c.CONTACT_PURPOSE = e.CONTACT_PURPOSE)
UNION ALL
SELECT OBJECT_DATABASE, OBJECT_SCHEMA, OBJECT_NAME, OBJECT_DOMAIN, C[2], C[3], C[1], CONTACT_PURPOSE FROM chosen
"""
