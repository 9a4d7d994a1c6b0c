"""Masking expressions for personal-data categories.

Each mask keeps the column's type: text masks produce text; numeric and
other non-text columns become null (dates keep their year). Constant masks
also replace nulls, while computed masks keep a null as null. An email with
no ``@`` has nothing to mask and passes through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType, TimestampNTZType, TimestampType

DEFAULT_CATEGORY_MASK = "****MASKED****"


def _constant(text: str) -> Column:
    return F.lit(text)


def category_mask(value: Column, category: str | None) -> Column:
    """Masked text for a string value of the given category."""
    if category == "Email":
        return F.regexp_replace(value, r"[^@]+@", "****@")
    if category == "Phone":
        return F.regexp_replace(value, r"[0-9]", "*")
    if category in ("SSN / SIN", "Tax ID"):
        return _constant("***-**-****")
    if category == "Date of Birth":
        return F.date_format(F.trunc(F.try_to_date(value), "year"), "yyyy-01-01")
    if category == "Address":
        return _constant("**** MASKED ****")
    if category == "Payment Card":
        return F.concat(F.lit("****-****-****-"), F.right(value, F.lit(4)))
    if category == "Government ID":
        return _constant("***MASKED***")
    if category == "IP Address":
        return F.regexp_replace(value, r"[0-9]+$", "***")
    if category == "Financial":
        return _constant("*****")
    if category == "Bank Account":
        return F.concat(F.lit("****"), F.right(value, F.lit(4)))
    if category == "Health":
        return _constant("REDACTED")
    return _constant(DEFAULT_CATEGORY_MASK)


def typed_category_mask(value: Column, category: str | None, data_type: DataType) -> Column:
    """Mask by category while keeping the column's Spark type.

    Text gets :func:`category_mask`. A date or timestamp birth date is
    truncated to its year. Any other non-text value becomes null.
    """
    if isinstance(data_type, StringType):
        return category_mask(value, category)
    if category == "Date of Birth" and isinstance(data_type, DateType):
        return F.trunc(value, "year")
    if category == "Date of Birth" and isinstance(data_type, (TimestampType, TimestampNTZType)):
        return F.date_trunc("year", value).cast(data_type)
    return F.lit(None).cast(data_type)
