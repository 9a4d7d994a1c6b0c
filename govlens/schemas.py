"""Declared schemas of the exported governance relations.

Reading with a declared schema skips footer inference over many files and
pins the types every operator relies on. Names are upper case, as the
warehouse views return them.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DecimalType, DoubleType, LongType,
                               StringType, StructField, StructType,
                               TimestampNTZType)


def _schema(spec: str) -> StructType:
    """Build a flat schema from ``NAME type, ...`` text (string, long, double, ts, bool, dec12)."""
    kinds = {"string": StringType(), "long": LongType(), "ts": TimestampNTZType(),
             "bool": BooleanType(), "dec12": DecimalType(12, 2),
             "double": DoubleType()}
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, kinds[kind], True))
    return StructType(fields)


ACCESSED_OBJECT = StructType([
    StructField("objectId", LongType()),
    StructField("objectName", StringType()),
    StructField("objectDomain", StringType()),
    StructField("columns", ArrayType(StructType([
        StructField("columnId", LongType()),
        StructField("columnName", StringType()),
    ]))),
])

CATALOG_TABLES = _schema(
    "TABLE_ID long, TABLE_CATALOG string, TABLE_SCHEMA string, TABLE_NAME string, "
    "TABLE_OWNER string, TABLE_TYPE string, ROW_COUNT long, BYTES long, CREATED ts, "
    "LAST_ALTERED ts, COMMENT string, DELETED ts")

CATALOG_COLUMNS = _schema(
    "COLUMN_ID long, TABLE_ID long, TABLE_CATALOG string, TABLE_SCHEMA string, "
    "TABLE_NAME string, COLUMN_NAME string, ORDINAL_POSITION long, DATA_TYPE string, "
    "IS_NULLABLE string, COMMENT string, DELETED ts")

POLICY_REFS = _schema(
    "POLICY_ID long, POLICY_DB string, POLICY_SCHEMA string, POLICY_NAME string, "
    "POLICY_KIND string, REF_DATABASE_NAME string, REF_SCHEMA_NAME string, "
    "REF_ENTITY_NAME string, REF_ENTITY_DOMAIN string, REF_COLUMN_NAME string, "
    "REF_ARG_COLUMN_NAMES string, POLICY_STATUS string")

USER_GRANTS = _schema(
    "CREATED_ON ts, DELETED_ON ts, ROLE string, GRANTED_TO string, GRANTEE_NAME string, "
    "GRANTED_BY string")

ROLE_GRANTS = _schema(
    "CREATED_ON ts, MODIFIED_ON ts, PRIVILEGE string, GRANTED_ON string, NAME string, "
    "TABLE_CATALOG string, TABLE_SCHEMA string, GRANTED_TO string, GRANTEE_NAME string, "
    "GRANT_OPTION bool, GRANTED_BY string, DELETED_ON ts")

ACCESS_HISTORY = StructType([
    StructField("QUERY_ID", StringType()),
    StructField("QUERY_START_TIME", TimestampNTZType()),
    StructField("USER_NAME", StringType()),
    StructField("DIRECT_OBJECTS_ACCESSED", ArrayType(ACCESSED_OBJECT)),
    StructField("OBJECTS_MODIFIED", ArrayType(ACCESSED_OBJECT)),
])

LINEAGE_EDGES = _schema(
    "SOURCE_OBJECT_NAME string, SOURCE_DOMAIN string, SOURCE_STATUS string, "
    "TARGET_OBJECT_NAME string, TARGET_DOMAIN string, TARGET_STATUS string, LAST_SEEN ts")

LOAD_HISTORY = _schema(
    "FILE_NAME string, STAGE_LOCATION string, LAST_LOAD_TIME ts, DATABASE_NAME string, "
    "SCHEMA_NAME string, TABLE_NAME string, ROW_COUNT long, ROW_PARSED long, "
    "FILE_SIZE long, ERROR_COUNT long, FIRST_ERROR_MESSAGE string, STATUS string, "
    "PIPE_NAME string")

CLASSIFICATION_LATEST = _schema(
    "TABLE_ID long, DATABASE_NAME string, SCHEMA_NAME string, TABLE_NAME string, "
    "STATUS string, RESULT string, LAST_CLASSIFIED_ON ts, TRIGGER_TYPE string")

TAG_REFS = _schema(
    "TAG_ID long, TAG_DATABASE string, TAG_SCHEMA string, TAG_NAME string, "
    "TAG_VALUE string, OBJECT_ID long, OBJECT_DATABASE string, OBJECT_SCHEMA string, "
    "OBJECT_NAME string, COLUMN_NAME string, DOMAIN string, OBJECT_DELETED ts, "
    "APPLY_METHOD string")

METRIC_REFS = _schema(
    "REF_ID string, METRIC_DATABASE_NAME string, METRIC_SCHEMA_NAME string, "
    "METRIC_NAME string, REF_DATABASE_NAME string, REF_SCHEMA_NAME string, "
    "REF_ENTITY_NAME string, REF_ENTITY_DOMAIN string, REF_COLUMN_NAME string, "
    "SCHEDULE string, SCHEDULE_STATUS string")

PERSON_RECORDS = _schema(
    "RECORD_ID long, FULL_NAME string, EMAIL string, PHONE string, SSN string, "
    "DATE_OF_BIRTH string, STREET_ADDRESS string, POSTAL_CODE string, "
    "COUNTRY_CODE string, CARD_NUMBER string, IP_ADDRESS string, SALARY dec12, "
    "IBAN string, TAX_ID string, DIAGNOSIS string, NOTES string, SOURCE_SYSTEM string, "
    "UPDATED_AT ts")

SCAN_HISTORY = _schema(
    "SCAN_ID string, SCAN_TS ts, DATABASE_NAME string, SCHEMA_NAME string, "
    "OVERALL_SCORE double, GRADE string, PII_SCORE double, DOC_SCORE double, "
    "RBAC_SCORE double, POLICY_SCORE double, STORAGE_SCORE double, "
    "PII_COLUMNS_COUNT long, TOTAL_TABLES long, POLICIES_COUNT long, "
    "PRIVILEGED_USERS_COUNT long")
