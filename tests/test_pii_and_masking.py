"""Name patterns, masks, masked views and remediation items on small inputs."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, StringType, StructField, StructType

from govlens.functions.masks import category_mask, typed_category_mask
from govlens.functions.names import category_of_name, pii_category
from govlens.operators import catalog, grants, masking, pii, remediation

from .builders import scoring_fixture

NAME_CASES = [
    ("USER_EMAIL", "Email"), ("HOME_PHONE", "Phone"), ("SSN", "SSN / SIN"), ("NOTES", None), ("ID", None),
    ("CREATED_AT", None), ("STATUS", None),
    # Underscores are word characters and patterns are unanchored.
    ("CANCELLED_AT", "Phone"), ("CLASSNAME", "SSN / SIN"), ("HOME_ADDRESS", None), ("CUSTOMER_DOB", None),
    ("CARD_PAN", None), ("DATE_OF_BIRTH", None), ("e-mail", None), ("DOB", "Date of Birth"),
    ("IP_ADDRESS", "IP Address"), ("TAX_ID", "Tax ID"), ("IBAN", "Bank Account"),
    ("DIAGNOSIS", "Health"), ("PASSPORT_NO", "Government ID"), ("SALARY", "Financial"),
]


def test_name_patterns_in_spark_and_python_agree(spark):
    df = spark.createDataFrame([(n,) for n, _ in NAME_CASES], "N string")
    got = dict(df.select("N", pii_category(F.col("N")).alias("C")).collect())
    for name, want in NAME_CASES:
        assert got[name] == want, name
        assert category_of_name(name) == want, name


def test_category_masks(spark):
    rows = [("a.b@x.com", "Email"), ("no-at-sign", "Email"), ("+1 (555) 010-2030", "Phone"),
            ("4111 1111 1111 1234", "Payment Card"), ("10.1.2.33", "IP Address"),
            ("ZZ12345678", "Bank Account"), ("anything", "Mystery")]
    df = spark.createDataFrame(rows, "V string, C string")
    got = [df.filter(F.col("V") == v).select(category_mask(F.col("V"), c)).first()[0] for v, c in rows]
    assert got == ["****@x.com", "no-at-sign", "+* (***) ***-****", "****-****-****-1234", "10.1.2.***",
                   "****5678", "****MASKED****"]


def test_masks_keep_types_and_nulls(spark):
    schema = StructType([StructField("EMAIL", StringType()), StructField("SSN", StringType()),
                         StructField("SALARY", DecimalType(12, 2)), StructField("DOB", DateType())])
    import datetime
    df = spark.createDataFrame([(None, None, Decimal("10.00"), datetime.date(1990, 5, 17))], schema)
    out = df.select(typed_category_mask(F.col("EMAIL"), "Email", StringType()).alias("EMAIL"),
                    typed_category_mask(F.col("SSN"), "SSN / SIN", StringType()).alias("SSN"),
                    typed_category_mask(F.col("SALARY"), "Financial", DecimalType(12, 2)).alias("SALARY"),
                    typed_category_mask(F.col("DOB"), "Date of Birth", DateType()).alias("DOB"))
    row = out.first()
    assert row["EMAIL"] is None            # computed mask keeps null
    assert row["SSN"] == "***-**-****"     # constant mask replaces null
    assert row["SALARY"] is None
    assert row["DOB"] == datetime.date(1990, 1, 1)
    assert out.schema["SALARY"].dataType == DecimalType(12, 2)


def _people(spark):
    # Invented records for the test.
    return spark.createDataFrame(
        [(1, "ann@example.com", "+1 555 0100", "CRM", Decimal("1.00")),
         (2, "bob@example.com", None, "WEB", None)],
        "RECORD_ID long, EMAIL string, PHONE string, SOURCE_SYSTEM string, SALARY decimal(12,2)")


def test_mask_by_category_roles(spark):
    df = _people(spark)
    assert masking.mask_by_category(df, "ACCOUNTADMIN").collect() == df.collect()
    masked = masking.mask_by_category(df, "DATA_ANALYST").orderBy("RECORD_ID").collect()
    assert masked[0]["EMAIL"] == "****@example.com" and masked[0]["PHONE"] == "+* *** ****"
    assert masked[1]["PHONE"] is None and masked[0]["SALARY"] is None


def test_mask_by_policy_allowed_roles(spark):
    df = _people(spark)
    bindings = {"EMAIL": ["MP_EMAIL_HR"], "SALARY": ["MP_SALARY"]}
    hr = masking.mask_by_policy(df, bindings, "HR_ADMIN").collect()
    analyst = masking.mask_by_policy(df, bindings, "DATA_ANALYST").orderBy("RECORD_ID").collect()
    assert hr == df.collect()
    assert [r["EMAIL"] for r in analyst] == ["***MASKED***", "***MASKED***"]
    assert analyst[0]["SALARY"] is None and analyst[0]["PHONE"] == "+1 555 0100"
    card_only = masking.mask_by_policy(df, {"EMAIL": ["MP_PAN_FIN"]}, "HR_ADMIN").first()
    assert card_only["EMAIL"] == "***MASKED***"


def test_masked_view_hides_values_from_filters(spark):
    view = masking.register_masked_view(
        masking.mask_by_policy(_people(spark), {"EMAIL": ["MP_EMAIL_HR"]}, "DATA_ANALYST"), "people_masked")
    assert spark.sql(f"SELECT * FROM {view} WHERE EMAIL = 'ann@example.com'").count() == 0
    stats = {r["SOURCE_SYSTEM"]: r for r in masking.email_exposure_by_source(spark, view).collect()}
    assert stats["CRM"]["EMAILS_WITH_AT"] == 0 and stats["CRM"]["DISTINCT_EMAILS"] == 1


def test_mask_by_tag_only_strings(spark):
    df = _people(spark)
    out = masking.mask_by_tag(df, {"EMAIL", "SALARY"}, "DATA_ANALYST").orderBy("RECORD_ID").collect()
    assert out[0]["EMAIL"] == "***REDACTED***" and out[0]["SALARY"] == Decimal("1.00")
    assert masking.mask_by_tag(df, {"EMAIL"}, "SECURITYADMIN").collect() == df.collect()


def test_mask_status_partitions_pii(spark):
    t, c, p, u, r = scoring_fixture(spark)
    found = pii.pii_columns(c)
    for match in ("name", "qualified"):
        status = pii.pii_mask_status(found, p, match=match)
        masked = status.filter("MASKED").count()
        assert masked + pii.unmasked_pii(status).count() == found.count() == 3
        assert masked == 1


@pytest.mark.parametrize("with_policy,expected", [(False, 3), (True, 2)])
def test_masking_fixes(spark, with_policy, expected):
    t, c, p, u, r = scoring_fixture(spark, policy_rows=None if with_policy else [])
    fixes = remediation.masking_fixes(pii.unmasked_pii(pii.pii_mask_status(pii.pii_columns(c), p)))
    assert fixes.count() == expected
    rows = {x["TARGET"]: x for x in fixes.collect()}
    assert rows["PUBLIC.ORDERS.CARD_NUM"]["PRIORITY"] == "HIGH"
    assert rows["PUBLIC.ORDERS.CARD_NUM"]["POLICY_NAME"] == "MASK_ORDERS_CARD_NUM"
    assert rows["PUBLIC.ORDERS.CARD_NUM"]["VALUE_TYPE"] == "STRING"


def test_documentation_and_privilege_fixes(spark):
    t, c, p, u, r = scoring_fixture(spark, admins=5)
    docs = remediation.documentation_fixes(catalog.underdocumented_tables(catalog.doc_coverage(c))).collect()
    assert [d["TARGET"] for d in docs] == ["PUBLIC.ORDERS"] and docs[0]["UNDOCUMENTED_COLUMNS"] == 3
    priv = remediation.privilege_fixes(grants.privileged_users(u)).collect()
    assert len(priv) == 5 and priv[0]["REPLACEMENT_ROLE"] == "ACCOUNTADMIN_LIMITED"
    assert all(x["TARGET"] == f"{x['USER_NAME']} → ACCOUNTADMIN" for x in priv)
    t, c, p, u, r = scoring_fixture(spark, admins=3)
    assert remediation.privilege_fixes(grants.privileged_users(u)).count() == 0


def test_unknown_category_priority(spark):
    df = spark.createDataFrame([("Mystery",)], "C string")
    assert df.select(remediation.category_priority(F.col("C"))).first()[0] == "MEDIUM"
