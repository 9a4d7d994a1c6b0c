"""Distinct items of many overlapping sets, without listing the items of each owner."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .graph import stored

#: Sets of an owner that become parts of their own; the others form one more part.
SHARED_SETS = 4


def disjoint_parts(members: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the union of each owner's sets into parts without common items, shared between owners.

    ``members`` has OWNER and SET, ``sets`` has SET and ITEM, both without repeats. Returns (OWNER, PART)
    and (PART, ITEM): the items of an owner's parts are those of its sets, each once, so figures
    per part add up to figures per owner.

    Each owner's sets are put in one order, those first that would cost most if every owner listed
    them. A part holds what a set adds to those before it. Owners whose order begins alike share
    these parts, so a large set that many owners have is listed few times.
    """
    cost = (members.groupBy("SET").agg(F.count(F.lit(1)).alias("OWNERS"))
            .join(sets.groupBy("SET").agg(F.count(F.lit(1)).alias("ITEMS")), "SET")
            .select("SET", (-F.col("OWNERS") * F.col("ITEMS")).alias("COST")))
    ordered = (members.join(cost, "SET").groupBy("OWNER")
               .agg(F.array_sort(F.collect_list(F.struct("COST", "SET"))).getField("SET").alias("SETS")))
    size = F.size("SETS")
    split = F.transform(F.sequence(F.lit(1), F.least(size, F.lit(SHARED_SETS + 1))), lambda i: F.struct(
        F.slice("SETS", 1, i - 1).alias("BEFORE"),
        F.slice("SETS", i, F.when(i > SHARED_SETS, size).otherwise(1)).alias("ADDED")))
    owned = stored(ordered.select("OWNER", F.inline(split))
                   .withColumn("KEY", F.sha2(F.to_json(F.struct("BEFORE", "ADDED")), 256)), "owned_parts")
    parts = stored(owned.select("KEY", "BEFORE", "ADDED").dropDuplicates(["KEY"])
                   .withColumn("PART", F.monotonically_increasing_id()), "parts")
    found = (parts.select("PART", "BEFORE", F.explode("ADDED").alias("SET")).join(sets, "SET")
             .select("PART", "ITEM", F.explode_outer("BEFORE").alias("SET")))
    contents = (found.join(sets.withColumn("KNOWN", F.lit(True)), ["SET", "ITEM"], "left")
                .groupBy("PART", "ITEM").agg(F.max("KNOWN").alias("KNOWN")).filter(F.col("KNOWN").isNull()))
    return owned.join(parts.select("KEY", "PART"), "KEY").select("OWNER", "PART"), contents.select("PART", "ITEM")
