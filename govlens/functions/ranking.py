"""Row numbers within groups that stay parallel when one group is huge.

``row_number().over(Window.partitionBy(g))`` sorts each group inside one
task, so a group holding a third of all rows becomes one task. Here the
rows are range-partitioned on (group, order keys) instead, so a big group
spans many partitions; each partition numbers its own rows, and a small
table of per-partition group counts supplies each partition's offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .graph import cut_lineage


def grouped_row_number(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                       out_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = 1-based position of each row within its group, in ``order``.

    ``order`` must be a total order within each group (end it with unique
    keys) so the numbering is deterministic. After the range sort, each row's
    partition id and ``monotonically_increasing_id`` (increasing in row
    order within a partition) are stored by a checkpoint, so they never
    change if a stage is recomputed. A small table of (partition, group)
    counts and first ids then gives every row its rank without another
    shuffle of the data.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_sort = [F.col(c).asc_nulls_first() for c in group_cols]
    ranged = df.repartitionByRange(n, *group_sort, *order).sortWithinPartitions(*group_sort, *order)
    tagged = cut_lineage(ranged.withColumn("_PID", F.spark_partition_id())
                         .withColumn("_MID", F.monotonically_increasing_id()))
    counts = tagged.groupBy("_PID", *group_cols).agg(F.count(F.lit(1)).alias("_CNT"),
                                                     F.min("_MID").alias("_FIRST"))
    before = Window.partitionBy(*group_cols).orderBy("_PID").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_OFFSET", F.coalesce(F.sum("_CNT").over(before), F.lit(0)))
    keys = ["_PID", *group_cols]
    # Renamed copies of the keys: both sides descend from the same checkpoint.
    small = offsets.select(*[F.col(k).alias(f"_K{i}") for i, k in enumerate(keys)], "_OFFSET", "_FIRST")
    cond = None
    for i, k in enumerate(keys):
        c = F.col(k).eqNullSafe(F.col(f"_K{i}"))
        cond = c if cond is None else cond & c
    # The offsets table has at most (partitions + groups) rows; AQE broadcasts it when its
    # measured size is small and falls back to a sort-merge join otherwise.
    joined = tagged.join(small, cond)
    rank = F.col("_OFFSET") + (F.col("_MID") - F.col("_FIRST")) + F.lit(1)
    return joined.select(*df.columns, rank.cast("long").alias(out_col))
