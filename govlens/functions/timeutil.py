"""Wall-clock time helpers for timestamps stored without a zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..rules import DEFAULT_LOOKBACK_DAYS, MAX_LOOKBACK_DAYS


def ntz(value: datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal for a wall-clock instant (no zone conversion)."""
    text = value.isoformat(sep=" ") if isinstance(value, datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def days_before(as_of: datetime | str, days: int) -> Column:
    """``as_of`` minus a whole number of days, as TIMESTAMP_NTZ."""
    return ntz(as_of) - F.make_dt_interval(days=F.lit(int(days)))


def normalize_lookback(days: int | None) -> int:
    """Look-back days; values outside 1..365 fall back to the default (not clamped)."""
    if days is None or not isinstance(days, int) or days < 1 or days > MAX_LOOKBACK_DAYS:
        return DEFAULT_LOOKBACK_DAYS
    return days
