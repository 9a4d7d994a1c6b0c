"""Small helpers that the corpus operators share."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed(df: DataFrame) -> Column:
    """All columns of ``df`` in one struct, so that added columns can't clash with them."""
    return F.struct(*(df[f"`{c}`"] for c in df.columns))


def row_ref(id_col: Column, text_col: Column) -> Column:
    """A 64-bit reference to a document, made of its id and text together.

    It tells apart rows that share an id (or have none) but hold different texts. Rows equal in
    both share a reference and get equal results.
    """
    return F.xxhash64(id_col, text_col)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it in a lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
