"""Column-name classification: which personal-data category a name suggests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..rules import PII_NAME_PATTERNS


def pii_category(name: Column, patterns: Sequence[tuple[str, str]] = PII_NAME_PATTERNS) -> Column:
    """First category whose pattern occurs in the lower-cased name, else null.

    One ordered CASE chain evaluated in generated code; no Python per row.
    """
    lowered = F.lower(name)
    expr = None
    for category, pattern in patterns:
        cond = lowered.rlike(pattern)
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return expr if expr is not None else F.lit(None).cast("string")


def category_of_name(name: str, patterns: Sequence[tuple[str, str]] = PII_NAME_PATTERNS) -> str | None:
    """Python twin of :func:`pii_category`, for planning over a known schema."""
    import re
    lowered = name.lower()
    for category, pattern in patterns:
        if re.search(pattern, lowered):
            return category
    return None


def value_type_label(data_type: Column) -> Column:
    """NUMBER if the declared type name mentions a numeric kind, else STRING."""
    upper = F.upper(data_type)
    numeric = (upper.contains("INT") | upper.contains("FLOAT") | upper.contains("NUMBER")
               | upper.contains("DECIMAL"))
    return F.when(numeric, F.lit("NUMBER")).otherwise(F.lit("STRING"))


def stripped(name: str) -> Column:
    """A text column without white space of any kind around it."""
    return F.regexp_replace(name, r"^\s+|\s+$", "")
