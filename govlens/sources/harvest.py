"""Harvesting inventory rows from datasets stored as Parquet folders.

Where there is no warehouse catalog, the table and column inventories are
built from storage: file listings (size, modification time) come from the
``binaryFile`` source without reading file contents, row counts from Parquet
metadata, and column lists from Parquet footers read on executors. Datasets
are described by a list of (path, database, schema, table). However many
there are, one plan lists and reads the files of all of them; each file then
finds its dataset by the folders above it.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..functions.graph import cut_lineage

Dataset = tuple[str, str, str, str]


def _location(path: Column) -> Column:
    """A path as the file sources write it, with one slash after the scheme of local files."""
    return F.regexp_replace(path, "^file:/+", "file:/")


def _datasets_frame(spark: SparkSession, datasets: Sequence[Dataset]) -> DataFrame:
    """DS (its place in the list), the names, and LOCATION, the full path of each dataset."""
    conf, path_of = spark._jsc.hadoopConfiguration(), spark._jvm.org.apache.hadoop.fs.Path
    rows = []
    for i, (path, *names) in enumerate(datasets):
        where = path_of(path)
        rows.append((i, where.getFileSystem(conf).makeQualified(where).toUri().toString(), *names))
    found = spark.createDataFrame(rows, "DS long, LOCATION string, TABLE_CATALOG string, TABLE_SCHEMA string, TABLE_NAME string")
    return found.withColumn("LOCATION", _location(F.col("LOCATION")))


def _all_files(spark: SparkSession, source: str, schema: str | StructType | None, datasets: Sequence[Dataset]) -> DataFrame:
    """The Parquet files of all datasets, read by one plan; many paths are listed by a job of their own."""
    reader = spark.read.format(source).option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true")
    return (reader.schema(schema) if schema is not None else reader).load(sorted({d[0] for d in datasets}))


def _by_dataset(files: DataFrame, ds: DataFrame) -> DataFrame:
    """``files`` (FILE and more) with the DS of each dataset that the file lies in."""
    parts = F.split(_location(F.col("FILE")), "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    return files.withColumn("LOCATION", F.explode(above)).join(ds.select("DS", "LOCATION"), "LOCATION").drop("LOCATION")


def _files(spark: SparkSession, datasets: Sequence[Dataset]) -> DataFrame:
    """One row per data file: FILE, BYTES, MODIFIED (contents not read)."""
    return _all_files(spark, "binaryFile", None, datasets).select(
        F.col("_metadata.file_path").alias("FILE"), F.col("length").alias("BYTES"), F.col("modificationTime").alias("MODIFIED"))


def harvest_tables(spark: SparkSession, datasets: Sequence[Dataset]) -> DataFrame:
    """One catalog_tables-shaped row per dataset: rows, bytes and last change.

    Row counts use only Parquet metadata (no column data is decoded); an
    empty dataset reports 0 rows.
    """
    ds = _datasets_frame(spark, datasets)
    rows = (_all_files(spark, "parquet", StructType([]), datasets).groupBy(F.col("_metadata.file_path").alias("FILE"))
            .agg(F.count(F.lit(1)).alias("ROW_COUNT")))
    files = _files(spark, datasets).unionByName(rows, allowMissingColumns=True)
    sums = _by_dataset(files, ds).groupBy("DS").agg(
        F.sum("ROW_COUNT").alias("ROW_COUNT"), F.sum("BYTES").alias("BYTES"), F.max("MODIFIED").alias("LAST_ALTERED"))
    return (ds.join(sums, "DS", "left")
            .select("TABLE_CATALOG", "TABLE_SCHEMA", "TABLE_NAME", F.lit("BASE TABLE").alias("TABLE_TYPE"),
                    F.coalesce("ROW_COUNT", F.lit(0)).alias("ROW_COUNT"), "BYTES",
                    F.col("LAST_ALTERED").cast("timestamp_ntz").alias("LAST_ALTERED"),
                    F.lit(None).cast("string").alias("COMMENT"),
                    F.lit(None).cast("timestamp_ntz").alias("DELETED")))


_FOOTER_SCHEMA = StructType([
    StructField("DS", LongType()), StructField("FILE", StringType()),
    StructField("ORDINAL_POSITION", LongType()), StructField("COLUMN_NAME", StringType()),
    StructField("DATA_TYPE", StringType()), StructField("COMMENT", StringType()),
    StructField("SIGNATURE", StringType()),
])


def harvest_columns(spark: SparkSession, datasets: Sequence[Dataset]) -> DataFrame:
    """One catalog_columns-shaped row per top-level field of each dataset's stored schema.

    Footers are read on executors (file contents are not scanned). All files
    of a dataset must share one schema; datasets whose files differ raise
    an error naming them.
    """
    def read_footers(batches):
        # Runs inside tasks: read each file's Parquet footer and emit its top-level fields.
        import pandas as pd
        import pyarrow as pa
        import pyarrow.parquet as pq
        from pyarrow import fs as pafs

        def spark_sql_type(t) -> str:
            if pa.types.is_boolean(t):
                return "BOOLEAN"
            if pa.types.is_int8(t):
                return "TINYINT"
            if pa.types.is_int16(t):
                return "SMALLINT"
            if pa.types.is_int32(t):
                return "INT"
            if pa.types.is_int64(t):
                return "BIGINT"
            if pa.types.is_float32(t):
                return "FLOAT"
            if pa.types.is_float64(t):
                return "DOUBLE"
            if pa.types.is_string(t) or pa.types.is_large_string(t):
                return "STRING"
            if pa.types.is_binary(t) or pa.types.is_large_binary(t):
                return "BINARY"
            if pa.types.is_date(t):
                return "DATE"
            if pa.types.is_timestamp(t):
                return "TIMESTAMP" if t.tz is not None else "TIMESTAMP_NTZ"
            if pa.types.is_decimal(t):
                return f"DECIMAL({t.precision},{t.scale})"
            if pa.types.is_list(t) or pa.types.is_large_list(t):
                return f"ARRAY<{spark_sql_type(t.value_type)}>"
            if pa.types.is_map(t):
                return f"MAP<{spark_sql_type(t.key_type)}, {spark_sql_type(t.item_type)}>"
            if pa.types.is_struct(t):
                inner = ", ".join(f"{t.field(i).name}: {spark_sql_type(t.field(i).type)}"
                                  for i in range(t.num_fields))
                return f"STRUCT<{inner}>"
            return str(t).upper()

        for pdf in batches:
            out = []
            for ds, file in zip(pdf["DS"], pdf["FILE"]):
                filesystem, path = pafs.FileSystem.from_uri(file)
                schema = pq.read_schema(path, filesystem=filesystem)
                comments = {}
                meta = schema.metadata or {}
                row_meta = meta.get(b"org.apache.spark.sql.parquet.row.metadata")
                if row_meta:
                    for f in json.loads(row_meta).get("fields", []):
                        c = (f.get("metadata") or {}).get("comment")
                        if c is not None:
                            comments[f["name"]] = c
                fields = [(i + 1, f.name, spark_sql_type(f.type),
                           comments.get(f.name, (f.metadata or {}).get(b"comment", b"").decode() or None))
                          for i, f in enumerate(schema)]
                signature = json.dumps([[n, t] for _, n, t, _ in fields])
                for pos, name, dtype, comment in fields:
                    out.append((int(ds), file, pos, name, dtype, comment, signature))
            yield pd.DataFrame(out, columns=[f.name for f in _FOOTER_SCHEMA.fields])

    ds = _datasets_frame(spark, datasets)
    files = _by_dataset(_files(spark, datasets), ds).select("DS", "FILE").repartition("FILE")
    # Footer rows are few (one per field per file); materialise them once for the
    # schema check and the result.
    fields = cut_lineage(files.mapInPandas(read_footers, _FOOTER_SCHEMA))
    mixed = (fields.groupBy("DS").agg(F.countDistinct("SIGNATURE").alias("_N"))
             .filter(F.col("_N") > 1).select("DS").collect())
    if mixed:
        bad = [datasets[r["DS"]][0] for r in mixed]
        raise ValueError(f"files of these datasets have differing schemas: {bad}")
    one = fields.groupBy("DS", "ORDINAL_POSITION", "COLUMN_NAME", "DATA_TYPE").agg(
        F.max("COMMENT").alias("COMMENT"))
    return (one.join(ds, "DS")
            .select("TABLE_CATALOG", "TABLE_SCHEMA", "TABLE_NAME", "COLUMN_NAME", "ORDINAL_POSITION",
                    "DATA_TYPE", "COMMENT"))
