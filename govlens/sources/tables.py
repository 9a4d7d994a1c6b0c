"""Reading the exported governance relations with their declared schemas.

Each relation is a Parquet dataset (a file or a folder of files) named after
the relation under one data folder. Reading with the declared schema avoids
footer inference over many files, and lets filters and column pruning reach
the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from .. import schemas

RELATION_SCHEMAS: dict[str, StructType] = {
    "catalog_tables": schemas.CATALOG_TABLES,
    "catalog_columns": schemas.CATALOG_COLUMNS,
    "policy_refs": schemas.POLICY_REFS,
    "user_grants": schemas.USER_GRANTS,
    "role_grants": schemas.ROLE_GRANTS,
    "access_history": schemas.ACCESS_HISTORY,
    "lineage_edges": schemas.LINEAGE_EDGES,
    "load_history": schemas.LOAD_HISTORY,
    "classification_latest": schemas.CLASSIFICATION_LATEST,
    "tag_refs": schemas.TAG_REFS,
    "metric_refs": schemas.METRIC_REFS,
    "person_records": schemas.PERSON_RECORDS,
}

GOVERNANCE_RELATIONS: list[str] = list(RELATION_SCHEMAS)


def relation_path(data_dir: str, name: str) -> str:
    """Path of a relation's dataset: ``<dir>/<name>.parquet`` if present, else ``<dir>/<name>``."""
    candidate = os.path.join(data_dir, f"{name}.parquet")
    if "://" in data_dir or os.path.exists(candidate):
        return candidate
    return os.path.join(data_dir, name)


def read_relation(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one exported relation with its declared schema."""
    schema = RELATION_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(relation_path(data_dir, name))


def stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """The folder to stream a relation from, and the file name to keep if it is a single file there."""
    path = relation_path(data_dir, name)
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    if where.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(where).isDirectory():
        return path, None
    return data_dir, os.path.basename(path)


class Relations:
    """Lazy accessors for the relations under one data folder.

    ``Relations(spark, path).access_history`` reads on first use; nothing is
    scanned until an action runs.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_relation(self.spark, self.data_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RELATION_SCHEMAS:
            raise AttributeError(name)
        return self.get(name)
