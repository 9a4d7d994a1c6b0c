"""The complete access audit: one filtered window, four ranked lists and a summary row."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import access
from ..rules import OFF_HOURS_LIMIT, TOP_MODIFIED_LIMIT, TOP_OBJECTS_LIMIT, TOP_READERS_LIMIT


def prepared_window(access_history: DataFrame, as_of: datetime, days: int | None = 7) -> DataFrame:
    """The look-back window, narrowed and de-duplicated once.

    One row per QUERY_ID with the user, start time and the names and domains of
    the objects read (READS) and written (WRITES). Only these nested fields are
    read from storage.
    """
    window = access.in_window(access_history, as_of, days)
    return access.distinct_queries(window.select(
        "QUERY_ID", "USER_NAME", "QUERY_START_TIME",
        access._slim_objects("DIRECT_OBJECTS_ACCESSED").alias("READS"),
        access._slim_objects("OBJECTS_MODIFIED").alias("WRITES")))


def _objects(prepared: DataFrame, col: str) -> DataFrame:
    return (prepared.select("USER_NAME", F.explode(col).alias("o"))
            .select("USER_NAME", F.col("o.objectName").alias("OBJECT_NAME"),
                    F.col("o.objectDomain").alias("OBJECT_DOMAIN"))
            .filter(F.col("OBJECT_NAME").isNotNull()))


def report_lists(prepared: DataFrame) -> dict[str, DataFrame]:
    """The four ranked lists and the uncapped totals, all from one prepared window."""
    reads, writes = _objects(prepared, "READS"), _objects(prepared, "WRITES")
    is_off = access.off_hours(F.col("QUERY_START_TIME"))
    return {
        "top_readers": (prepared.groupBy("USER_NAME").agg(F.count(F.lit(1)).alias("QUERY_COUNT"))
                        .orderBy(F.col("QUERY_COUNT").desc(), F.col("USER_NAME").asc())
                        .limit(TOP_READERS_LIMIT)),
        "top_objects": (reads.groupBy("OBJECT_NAME", "OBJECT_DOMAIN")
                        .agg(F.count(F.lit(1)).alias("ACCESS_COUNT"),
                             F.countDistinct("USER_NAME").alias("DISTINCT_USERS"))
                        .orderBy(F.col("ACCESS_COUNT").desc(), F.col("OBJECT_NAME").asc(),
                                 F.col("OBJECT_DOMAIN").asc_nulls_last())
                        .limit(TOP_OBJECTS_LIMIT)),
        "top_modified_objects": (writes.groupBy("OBJECT_NAME")
                                 .agg(F.count(F.lit(1)).alias("MOD_COUNT"),
                                      F.countDistinct("USER_NAME").alias("DISTINCT_USERS"))
                                 .orderBy(F.col("MOD_COUNT").desc(), F.col("OBJECT_NAME").asc())
                                 .limit(TOP_MODIFIED_LIMIT)),
        "off_hours_access": (prepared.filter(is_off).select("USER_NAME", "QUERY_ID", "QUERY_START_TIME")
                             .orderBy(F.col("QUERY_START_TIME").desc(), F.col("QUERY_ID").asc())
                             .limit(OFF_HOURS_LIMIT)),
        "summary": (prepared.agg(F.count(F.lit(1)).alias("TOTAL_QUERIES"),
                                 F.countDistinct("USER_NAME").alias("READERS"),
                                 F.count_if(is_off).alias("OFF_HOURS"))
                    .crossJoin(reads.agg(F.count_distinct(F.struct("OBJECT_NAME", "OBJECT_DOMAIN"))
                                         .alias("OBJECTS")))
                    .crossJoin(writes.agg(F.countDistinct("OBJECT_NAME").alias("MODIFIED_OBJECTS")))
                    .select("TOTAL_QUERIES", "READERS", "OBJECTS", "MODIFIED_OBJECTS", "OFF_HOURS")),
    }


def access_audit_report(spark: SparkSession, access_history: DataFrame, as_of: datetime,
                        output_dir: str, days: int | None = 7) -> DataFrame:
    """Write top readers, top objects, top modified objects and off-hours queries; return totals.

    The window is filtered (the predicate reaches the scan), narrowed and
    de-duplicated once, kept (memory, spilling to disk) for the five results,
    and released. Each list is written as its own Parquet dataset under
    ``output_dir``; the returned row holds uncapped totals for the window.
    """
    prepared = prepared_window(access_history, as_of, days).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, df in report_lists(prepared).items():
            df.write.parquet(os.path.join(output_dir, name))
    finally:
        prepared.unpersist()
    return spark.read.parquet(os.path.join(output_dir, "summary"))


def _report_sql() -> str:
    from ..operators.access import ACCESS_COUNTS_SQL
    return ACCESS_COUNTS_SQL


ACCESS_AUDIT_REPORT_SQL = _report_sql()
