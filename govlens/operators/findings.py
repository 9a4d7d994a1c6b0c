"""Findings of security scanners: the newest, their severities, and the scanners themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN_SEVERITY = "UNKNOWN"
RECENT_LIMIT = 500


def recent_findings(findings: DataFrame, limit: int | None = RECENT_LIMIT) -> DataFrame:
    """Findings in any state, newest first, each with all entities at risk; ``limit=None`` lists all."""
    rows = findings.orderBy(F.desc("CREATED_ON"), "FINDING_ID")
    return rows if limit is None else rows.limit(limit)


def findings_by_severity(findings: DataFrame) -> DataFrame:
    """Number of findings per severity as stored; a missing severity counts as UNKNOWN."""
    return (findings.groupBy(F.coalesce("SEVERITY", F.lit(UNKNOWN_SEVERITY)).alias("SEVERITY"))
            .agg(F.count(F.lit(1)).alias("COUNT")))


def scanner_inventory(findings: DataFrame) -> DataFrame:
    """Each scanner that has reported, with its findings in all, those still open and its last report."""
    return findings.groupBy("SCANNER_NAME", "SCANNER_TYPE").agg(
        F.count(F.lit(1)).alias("FINDINGS"),
        F.count_if(F.col("STATE") == F.lit("OPEN")).alias("OPEN_FINDINGS"),
        F.max("CREATED_ON").alias("LAST_FINDING_ON"))


RECENT_FINDINGS_SQL = f"SELECT * FROM security_findings ORDER BY CREATED_ON DESC, FINDING_ID LIMIT {RECENT_LIMIT}"
FINDINGS_BY_SEVERITY_SQL = """
SELECT coalesce(SEVERITY, 'UNKNOWN') AS SEVERITY, count(*) AS COUNT FROM security_findings GROUP BY 1
"""
SCANNER_INVENTORY_SQL = """
SELECT SCANNER_NAME, SCANNER_TYPE, count(*) AS FINDINGS, count(*) FILTER (STATE = 'OPEN') AS OPEN_FINDINGS,
       max(CREATED_ON) AS LAST_FINDING_ON
FROM security_findings GROUP BY 1, 2
"""
