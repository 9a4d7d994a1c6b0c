"""Statistics of a dataset kept per data file, so that a later run reads new files only.

A file is told by its path, size and time of change. Files that are gone, or were written again, drop
out of the result, so it always stands for the files that are there now. What a caller measures must
add up over files: counts, greatest values, sketches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from . import journal

_FILE = "FILE string, BYTES long, MODIFIED timestamp"


def stats_by_file(spark: SparkSession, path: str, schema: StructType, store_path: str, measure: Callable[[DataFrame], DataFrame],
                  measured: str) -> DataFrame:
    """What ``measure`` finds in each file of the Parquet dataset ``path``, from ``store_path`` where it is known.

    ``measure`` gets the rows of new files with their FILE and returns FILE and the columns ``measured``
    (as in a table definition). The paths of new files pass through the driver, as those of all files
    do when Spark lists a dataset.
    """
    shape = f"{_FILE}, {measured}"
    there = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").load(path)
             .select(F.col("_metadata.file_path").alias("FILE"), F.col("length").alias("BYTES"), F.col("modificationTime").alias("MODIFIED"), "path"))
    identity = ["FILE", "BYTES", "MODIFIED"]
    new = there.join(journal.read(spark, store_path, shape).select(*identity), identity, "left_anti")
    if paths := [r.path for r in new.select("path").collect()]:
        rows = spark.read.schema(schema).parquet(*paths).withColumn("FILE", F.col("_metadata.file_path"))
        # A file without rows is listed too, so that it isn't read again.
        journal.append(new.select(*identity).join(measure(rows), "FILE", "left"), store_path, journal.last_change(spark, store_path) + 1)
        journal.merge(spark, store_path, shape, lambda stats: stats)
    return journal.read(spark, store_path, shape).join(there.select(*identity), identity, "left_semi")
