"""Lineage: bounded walks from one object or column, impact counts and ingestion edges.

Walks go one hop per iteration over the de-duplicated edge list; each hop's
edges are checkpointed to the shared checkpoint folder so a lost executor
recomputes one hop at most and the next hop's emptiness test is cheap.
Names are trimmed before matching and in the output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.graph import cut_lineage, node_ids, reachable_pairs, stored
from ..functions.names import stripped
from ..rules import LINEAGE_MAX_DISTANCE, LINEAGE_MIN_DISTANCE, SENSITIVITY_TAG, SENSITIVITY_VALUES

EDGE_KEY = ["SOURCE_OBJECT_NAME", "SOURCE_DOMAIN", "TARGET_OBJECT_NAME", "TARGET_DOMAIN"]


def normalize_direction(direction: str | None) -> str:
    """UPSTREAM if asked for (any case); anything else walks DOWNSTREAM."""
    return "UPSTREAM" if (direction or "").strip().upper() == "UPSTREAM" else "DOWNSTREAM"


def clamp_distance(distance: int | None) -> int:
    """Hop limit clamped to 1..5."""
    d = LINEAGE_MIN_DISTANCE if distance is None else int(distance)
    return max(LINEAGE_MIN_DISTANCE, min(LINEAGE_MAX_DISTANCE, d))


def trimmed_edges(edges: DataFrame) -> DataFrame:
    """Distinct edges by identity, with endpoint names trimmed of surrounding blanks."""
    return (edges.select(stripped("SOURCE_OBJECT_NAME").alias("SOURCE_OBJECT_NAME"),
                         F.col("SOURCE_DOMAIN"),
                         stripped("TARGET_OBJECT_NAME").alias("TARGET_OBJECT_NAME"),
                         F.col("TARGET_DOMAIN"))
            .distinct())


def object_lineage(edges: DataFrame, object_name: str, object_domain: str = "TABLE",
                   direction: str = "DOWNSTREAM", distance: int = 2) -> DataFrame:
    """Edges within ``distance`` hops of an object, each with its smallest hop number.

    DOWNSTREAM: hop 1 takes edges whose source is the start (in the given
    domain); hop k takes edges whose source is a node first reached at hop
    k-1. UPSTREAM mirrors this on targets. Each node is expanded once with
    no domain restriction (the start only once its name is reached again),
    so cycles and self-loops end the walk.
    """
    e = trimmed_edges(edges)
    return _walk(lambda nodes: e, edges.sparkSession, object_name, object_domain, direction, distance)


def _walk(edges_at: Callable[[DataFrame], DataFrame], spark: SparkSession, object_name: str, object_domain: str,
          direction: str, distance: int) -> DataFrame:
    """The walk of ``object_lineage``; ``edges_at`` gives edges among which are all at the given nodes (column _N)."""
    near, domain, far = ("TARGET_OBJECT_NAME", "TARGET_DOMAIN", "SOURCE_OBJECT_NAME") if normalize_direction(direction) == "UPSTREAM" else \
        ("SOURCE_OBJECT_NAME", "SOURCE_DOMAIN", "TARGET_OBJECT_NAME")
    start = object_name.strip()
    first = edges_at(spark.range(1).select(F.lit(start).alias("_N")))
    hop_edges = cut_lineage(first.filter((F.col(near) == F.lit(start)) & (F.col(domain) == F.lit(object_domain))).withColumn("DISTANCE", F.lit(1)))
    found = hop_edges
    expanded = None
    for hop in range(2, clamp_distance(distance) + 1):
        frontier = hop_edges.select(F.col(far).alias("_N")).distinct()
        if expanded is not None:
            frontier = frontier.join(expanded, "_N", "left_anti")
        frontier = cut_lineage(frontier)
        expanded = frontier if expanded is None else expanded.unionByName(frontier)
        e = edges_at(frontier)
        hop_edges = cut_lineage(e.join(frontier, e[near] == frontier["_N"], "left_semi").withColumn("DISTANCE", F.lit(hop)))
        if hop_edges.isEmpty():
            break
        found = found.unionByName(hop_edges)
    return found.groupBy(*EDGE_KEY).agg(F.min("DISTANCE").cast("int").alias("DISTANCE"))


#: Parts into which an index deals the nodes; a hop reads those of its nodes.
INDEX_BUCKETS = 256


def _bucket(name: str) -> Column:
    return F.pmod(F.xxhash64(name), F.lit(INDEX_BUCKETS)).cast("int")


def write_lineage_index(edges: DataFrame, path: str) -> None:
    """Store every edge under its source and its target, so that walks needn't scan all edges.

    Worth it where many walks follow, such as look-ups from a catalog page. The nodes are dealt to
    numbered folders by a hash of their name; a node with very many edges spreads over several files.
    """
    e = trimmed_edges(edges)
    both = e.select(*EDGE_KEY, F.lit("DOWNSTREAM").alias("DIRECTION"), _bucket("SOURCE_OBJECT_NAME").alias("BUCKET")).unionByName(
        e.select(*EDGE_KEY, F.lit("UPSTREAM").alias("DIRECTION"), _bucket("TARGET_OBJECT_NAME").alias("BUCKET")))
    both.hint("rebalance", "DIRECTION", "BUCKET").write.partitionBy("DIRECTION", "BUCKET").parquet(path)


def edges_of(index: DataFrame, nodes: DataFrame, direction: str) -> DataFrame:
    """The edges in the folders of ``nodes`` (column _N). The folders' numbers are collected, of which there are few."""
    buckets = [r[0] for r in nodes.select(_bucket("_N")).distinct().collect()]
    return index.where((F.col("DIRECTION") == normalize_direction(direction)) & F.col("BUCKET").isin(buckets)).select(*EDGE_KEY)


def indexed_lineage(spark: SparkSession, path: str, object_name: str, object_domain: str = "TABLE",
                    direction: str = "DOWNSTREAM", distance: int = 2) -> DataFrame:
    """What ``object_lineage`` returns, from an index: each hop reads only the folders of its nodes."""
    index = spark.read.parquet(path)
    return _walk(lambda nodes: edges_of(index, nodes, direction), spark, object_name, object_domain, direction, distance)


def column_lineage(edges: DataFrame, database: str, schema: str, table: str, column: str,
                   direction: str = "UPSTREAM", distance: int = 3) -> DataFrame:
    """The same walk from ``database.schema.table.column`` in the COLUMN domain."""
    name = ".".join([database, schema, table, column])
    return object_lineage(edges, name, "COLUMN", direction, distance)


def _walk_sql(start: str, domain: str, direction: str, distance: int) -> str:
    if direction == "UPSTREAM":
        near, near_dom, far = "TARGET_OBJECT_NAME", "TARGET_DOMAIN", "SOURCE_OBJECT_NAME"
    else:
        near, near_dom, far = "SOURCE_OBJECT_NAME", "SOURCE_DOMAIN", "TARGET_OBJECT_NAME"
    return f"""
WITH RECURSIVE e AS (SELECT DISTINCT trim(SOURCE_OBJECT_NAME) AS SOURCE_OBJECT_NAME, SOURCE_DOMAIN,
                            trim(TARGET_OBJECT_NAME) AS TARGET_OBJECT_NAME, TARGET_DOMAIN FROM lineage_edges),
walk(SOURCE_OBJECT_NAME, SOURCE_DOMAIN, TARGET_OBJECT_NAME, TARGET_DOMAIN, DISTANCE) AS (
  SELECT *, 1 FROM e WHERE {near} = '{start}' AND {near_dom} = '{domain}'
  UNION
  SELECT e.*, w.DISTANCE + 1 FROM walk w JOIN e ON e.{near} = w.{far} WHERE w.DISTANCE < {distance})
SELECT SOURCE_OBJECT_NAME, SOURCE_DOMAIN, TARGET_OBJECT_NAME, TARGET_DOMAIN, min(DISTANCE)::INTEGER AS DISTANCE
FROM walk GROUP BY ALL
"""


OBJECT_LINEAGE_SQL = _walk_sql("RAW.LANDING.EVENTS_RAW", "TABLE", "DOWNSTREAM", 2)
COLUMN_LINEAGE_SQL = _walk_sql("ANALYTICS.REPORTING.V_CUSTOMER_360.EMAIL", "COLUMN", "UPSTREAM", 3)
LINEAGE_AROUND_SQL = "\nUNION ALL\n".join(
    f"SELECT '{direction}' AS DIRECTION, * FROM ({_walk_sql('ANALYTICS.CORE.DIM_CUSTOMER', 'TABLE', direction, 2)})"
    for direction in ("UPSTREAM", "DOWNSTREAM"))


def _object_edges(edges: DataFrame) -> DataFrame:
    """Trimmed, distinct object-to-object edges (column edges and self-loops left out)."""
    return (trimmed_edges(edges.filter((F.col("SOURCE_DOMAIN") != F.lit("COLUMN"))
                                       & (F.col("TARGET_DOMAIN") != F.lit("COLUMN"))))
            .select(F.col("SOURCE_OBJECT_NAME").alias("SRC"), F.col("TARGET_OBJECT_NAME").alias("DST"))
            .filter(F.col("SRC") != F.col("DST"))
            .distinct())


def lineage_impact_counts(edges: DataFrame, max_hops: int = LINEAGE_MAX_DISTANCE,
                          approximate: bool = False, lg_config_k: int = 12) -> DataFrame:
    """Per object with dependants: distinct direct targets and distinct objects within five hops.

    Column-level edges are left out; self-loops are ignored and the object
    itself never counts, even on a cycle. The exact form walks from every
    source at once over (start, node) pairs, checkpointed per hop; its size
    is the number of reachable pairs. ``approximate=True`` instead carries one
    mergeable HyperLogLog sketch per object backwards along the edges, hop by
    hop, so each hop moves one sketch per edge whatever the fan-out of hub
    objects; it may count the object itself when it lies on a short cycle.
    """
    e = _object_edges(edges)
    direct = e.groupBy(F.col("SRC").alias("OBJECT_NAME")).agg(F.count(F.lit(1)).alias("DIRECT_TARGETS"))
    if approximate:
        reach = _sketched_reach(e, max_hops, lg_config_k)
        return direct.join(reach, "OBJECT_NAME", "left").select(
            "OBJECT_NAME", "DIRECT_TARGETS",
            F.coalesce(F.hll_sketch_estimate("_REACH"), F.lit(0)).cast("long").alias("DOWNSTREAM_OBJECTS"))
    nodes, id_of = node_ids(e.select("SRC"))
    reach = reachable_pairs(nodes.select(F.col("ID").alias("START"), F.col("ID").alias("NODE")),
                            e.select(id_of("SRC").alias("SRC"), id_of("DST").alias("DST")), max_hops)
    down = (reach.filter(F.col("DEPTH") > 0).groupBy(F.col("START").alias("ID"))
            .agg(F.count(F.lit(1)).alias("DOWNSTREAM_OBJECTS"))
            .join(nodes, "ID").select(F.col("NAME").alias("OBJECT_NAME"), "DOWNSTREAM_OBJECTS"))
    return direct.join(down, "OBJECT_NAME", "left").select(
        "OBJECT_NAME", "DIRECT_TARGETS",
        F.coalesce(F.col("DOWNSTREAM_OBJECTS"), F.lit(0)).cast("long").alias("DOWNSTREAM_OBJECTS"))


def _sketched_reach(e: DataFrame, max_hops: int, lg_config_k: int) -> DataFrame:
    """OBJECT_NAME and a sketch of the objects reachable from it within ``max_hops`` hops.

    reach_1(v) sketches v's direct targets; reach_k(v) is reach_1(v) merged with
    reach_(k-1)(w) for every edge v -> w. Each hop is checkpointed.
    """
    first = cut_lineage(e.groupBy(F.col("SRC").alias("OBJECT_NAME"))
                        .agg(F.hll_sketch_agg("DST", lg_config_k).alias("_REACH")))
    reach = first
    for _ in range(2, max_hops + 1):
        onward = (e.join(reach.withColumnRenamed("OBJECT_NAME", "DST"), "DST")
                  .select(F.col("SRC").alias("OBJECT_NAME"), "_REACH"))
        merged = (onward.unionByName(first)
                  .groupBy("OBJECT_NAME").agg(F.hll_union_agg("_REACH", True).alias("_REACH")))
        reach = cut_lineage(merged)
    return reach


LINEAGE_IMPACT_COUNTS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT trim(SOURCE_OBJECT_NAME) AS SRC, trim(TARGET_OBJECT_NAME) AS DST
                     FROM lineage_edges WHERE SOURCE_DOMAIN <> 'COLUMN' AND TARGET_DOMAIN <> 'COLUMN'),
e2 AS (SELECT * FROM e WHERE SRC <> DST),
walk(START, NODE, D) AS (
  SELECT SRC, DST, 1 FROM e2
  UNION
  SELECT w.START, e2.DST, w.D + 1 FROM walk w JOIN e2 ON e2.SRC = w.NODE WHERE w.D < 5)
SELECT d.OBJECT_NAME, d.DIRECT_TARGETS, coalesce(r.N, 0) AS DOWNSTREAM_OBJECTS
FROM (SELECT SRC AS OBJECT_NAME, count(*) AS DIRECT_TARGETS FROM e2 GROUP BY SRC) d
LEFT JOIN (SELECT START, count(DISTINCT NODE) FILTER (WHERE NODE <> START) AS N FROM walk GROUP BY START) r
  ON r.START = d.OBJECT_NAME
"""


def pii_lineage_propagation(pii: DataFrame, edges: DataFrame, policy_refs: DataFrame,
                            max_hops: int = LINEAGE_MAX_DISTANCE) -> DataFrame:
    """Personal-data columns traced downstream through column lineage, with mask status.

    Starts are the detected personal-data columns named
    ``db.schema.table.column``; the walk follows COLUMN-to-COLUMN edges up to
    five hops with the fewest-hops distance. DOWNSTREAM_MASKED tells whether
    a masking policy sits on the reached column's table with the same column
    name (ignoring case).
    """
    starts = (pii.select(F.concat_ws(".", "TABLE_CATALOG", "TABLE_SCHEMA", "TABLE_NAME",
                                     "COLUMN_NAME").alias("START"), "PII_CATEGORY")
              .groupBy("START").agg(F.min("PII_CATEGORY").alias("PII_CATEGORY")))
    e = (edges.filter((F.col("SOURCE_DOMAIN") == F.lit("COLUMN"))
                      & (F.col("TARGET_DOMAIN") == F.lit("COLUMN")))
         .select(stripped("SOURCE_OBJECT_NAME").alias("SRC"), stripped("TARGET_OBJECT_NAME").alias("DST")))
    starts = stored(starts, "personal_columns")
    names = starts.select("START").union(e.select("SRC")).union(e.select("DST"))
    nodes, id_of = node_ids(names)
    reach = reachable_pairs(starts.select(id_of("START").alias("START"), id_of("START").alias("NODE")),
                            e.select(id_of("SRC").alias("SRC"), id_of("DST").alias("DST")), max_hops)
    reached = (reach.filter((F.col("DEPTH") > 0) & (F.col("NODE") != F.col("START")))
               .join(nodes.select(F.col("ID").alias("NODE"), F.col("NAME").alias("_N")), "NODE")
               .join(starts.select(id_of("START").alias("START"), F.col("START").alias("_S")), "START")
               .select(F.col("_S").alias("START"), F.col("_N").alias("NODE"), "DEPTH"))
    parts = F.split(F.col("NODE"), r"\.", 4)
    with_parts = reached.select("START", "NODE", "DEPTH",
                                F.get(parts, F.lit(0)).alias("_DB"), F.get(parts, F.lit(1)).alias("_S"), F.get(parts, F.lit(2)).alias("_T"),
                                F.upper(F.get(parts, F.lit(3))).alias("_C"))
    masks = (policy_refs.filter((F.col("POLICY_KIND") == F.lit("MASKING_POLICY"))
                                & F.col("REF_COLUMN_NAME").isNotNull())
             .select(F.col("REF_DATABASE_NAME").alias("_DB"), F.col("REF_SCHEMA_NAME").alias("_S"),
                     F.col("REF_ENTITY_NAME").alias("_T"), F.upper("REF_COLUMN_NAME").alias("_C"))
             .distinct().withColumn("_M", F.lit(True)))
    flagged = with_parts.join(masks, ["_DB", "_S", "_T", "_C"], "left")
    return (flagged.join(starts, "START")
            .select(F.col("START").alias("SOURCE_COLUMN"), "PII_CATEGORY",
                    F.col("NODE").alias("DOWNSTREAM_COLUMN"), F.col("DEPTH").cast("int").alias("DISTANCE"),
                    F.coalesce(F.col("_M"), F.lit(False)).alias("DOWNSTREAM_MASKED")))


def load_edges(load_history: DataFrame, focus: str | None = None) -> DataFrame:
    """File loads per stage location and target table (exact repeats once, every status).

    Optionally only loads whose ``DB.SCHEMA.TABLE`` equals ``focus``.
    """
    rows = (load_history.filter(F.col("STAGE_LOCATION").isNotNull())
            .distinct()
            .withColumn("TARGET", F.concat_ws(".", "DATABASE_NAME", "SCHEMA_NAME", "TABLE_NAME")))
    if focus is not None:
        rows = rows.filter(F.col("TARGET") == F.lit(focus))
    return (rows.groupBy("STAGE_LOCATION", "DATABASE_NAME", "SCHEMA_NAME", "TABLE_NAME", "TARGET")
            .agg(F.count(F.lit(1)).alias("LOADS")))


INGESTION_EDGES_SQL = """
SELECT STAGE_LOCATION, DATABASE_NAME, SCHEMA_NAME, TABLE_NAME,
       DATABASE_NAME || '.' || SCHEMA_NAME || '.' || TABLE_NAME AS TARGET, count(*) AS LOADS
FROM (SELECT DISTINCT * FROM load_history WHERE STAGE_LOCATION IS NOT NULL) GROUP BY ALL
"""


def lineage_graph(edges: DataFrame, load_history: DataFrame, focus: str,
                  distance: int = 2) -> DataFrame:
    """Lineage around a focus table plus its ingestion edges, as one typed edge list.

    Endpoints are trimmed, edges with an empty endpoint dropped, and each
    (SOURCE, TARGET, EDGE_KIND) appears once. Node types are ``focus`` for the
    focus object, ``stage`` for a stage location and ``object`` otherwise.
    """
    focus = focus.strip()
    lin = (object_lineage(edges, focus, "TABLE", "DOWNSTREAM", distance)
           .select(F.col("SOURCE_OBJECT_NAME").alias("SOURCE"),
                   F.col("TARGET_OBJECT_NAME").alias("TARGET"),
                   F.lit("lineage").alias("EDGE_KIND"), F.lit(None).cast("long").alias("LOADS")))
    ing = (load_edges(load_history, focus)
           .select(F.col("STAGE_LOCATION").alias("SOURCE"), "TARGET",
                   F.lit("ingestion").alias("EDGE_KIND"), "LOADS"))
    both = (lin.unionByName(ing)
            .withColumn("SOURCE", stripped("SOURCE")).withColumn("TARGET", stripped("TARGET"))
            .filter((F.col("SOURCE") != F.lit("")) & (F.col("TARGET") != F.lit("")))
            .groupBy("SOURCE", "TARGET", "EDGE_KIND").agg(F.sum("LOADS").alias("LOADS")))

    def node_type(col, is_source):
        t = F.when(F.col(col) == F.lit(focus), F.lit("focus"))
        if is_source:
            t = t.when(F.col("EDGE_KIND") == F.lit("ingestion"), F.lit("stage"))
        return t.otherwise(F.lit("object"))

    return both.select("SOURCE", "TARGET", "EDGE_KIND", "LOADS",
                       node_type("SOURCE", True).alias("SOURCE_TYPE"),
                       node_type("TARGET", False).alias("TARGET_TYPE"))



LINEAGE_GRAPH_SQL = f"""
WITH lin AS ({OBJECT_LINEAGE_SQL}),
ing AS ({INGESTION_EDGES_SQL}),
edges AS (
  SELECT trim(SOURCE_OBJECT_NAME) AS SOURCE, trim(TARGET_OBJECT_NAME) AS TARGET, 'lineage' AS EDGE_KIND,
         CAST(NULL AS BIGINT) AS LOADS FROM lin
  UNION ALL
  SELECT trim(STAGE_LOCATION), trim(TARGET), 'ingestion', LOADS FROM ing WHERE TARGET = 'RAW.LANDING.EVENTS_RAW')
SELECT SOURCE, TARGET, EDGE_KIND, sum(LOADS)::BIGINT AS LOADS,
       CASE WHEN SOURCE = 'RAW.LANDING.EVENTS_RAW' THEN 'focus' WHEN EDGE_KIND = 'ingestion' THEN 'stage'
            ELSE 'object' END AS SOURCE_TYPE,
       CASE WHEN TARGET = 'RAW.LANDING.EVENTS_RAW' THEN 'focus' ELSE 'object' END AS TARGET_TYPE
FROM edges WHERE SOURCE <> '' AND TARGET <> '' GROUP BY SOURCE, TARGET, EDGE_KIND
"""


def _propagation_sql() -> str:
    from .pii import PII_COLUMNS_SQL
    return f"""
WITH RECURSIVE starts AS (
  SELECT TABLE_CATALOG || '.' || TABLE_SCHEMA || '.' || TABLE_NAME || '.' || COLUMN_NAME AS START,
         min(PII_CATEGORY) AS PII_CATEGORY
  FROM ({PII_COLUMNS_SQL}) GROUP BY 1),
e AS (SELECT DISTINCT trim(SOURCE_OBJECT_NAME) AS SRC, trim(TARGET_OBJECT_NAME) AS DST FROM lineage_edges
      WHERE SOURCE_DOMAIN = 'COLUMN' AND TARGET_DOMAIN = 'COLUMN'),
walk(START, NODE, D) AS (
  SELECT START, START, 0 FROM starts
  UNION
  SELECT w.START, e.DST, w.D + 1 FROM walk w JOIN e ON e.SRC = w.NODE WHERE w.D < 5),
best AS (SELECT START, NODE, min(D) AS D FROM walk GROUP BY 1, 2),
reached AS (SELECT * FROM best WHERE D > 0 AND NODE <> START),
parts AS (SELECT *, regexp_extract(NODE, '^([^.]*)\\.([^.]*)\\.([^.]*)\\.(.*)$', 1) AS DB,
                 regexp_extract(NODE, '^([^.]*)\\.([^.]*)\\.([^.]*)\\.(.*)$', 2) AS SCH,
                 regexp_extract(NODE, '^([^.]*)\\.([^.]*)\\.([^.]*)\\.(.*)$', 3) AS TBL,
                 regexp_extract(NODE, '^([^.]*)\\.([^.]*)\\.([^.]*)\\.(.*)$', 4) AS COL FROM reached)
SELECT parts.START AS SOURCE_COLUMN, starts.PII_CATEGORY, NODE AS DOWNSTREAM_COLUMN, CAST(D AS INTEGER) AS DISTANCE,
       EXISTS (SELECT 1 FROM policy_refs p WHERE p.POLICY_KIND = 'MASKING_POLICY' AND p.REF_DATABASE_NAME = parts.DB
                 AND p.REF_SCHEMA_NAME = parts.SCH AND p.REF_ENTITY_NAME = parts.TBL
                 AND upper(p.REF_COLUMN_NAME) = upper(parts.COL)) AS DOWNSTREAM_MASKED
FROM parts JOIN starts ON starts.START = parts.START
"""


PII_LINEAGE_PROPAGATION_SQL = _propagation_sql()


def propagate_sensitivity(edges: DataFrame, tag_refs: DataFrame) -> DataFrame:
    """Columns tagged lower than a column upstream of them, with the level they should have.

    Levels flow along column lineage of any length. The walk carries a
    column's level, not its name, so it visits each column at most once per
    level. It takes numeric ids and only the tagged columns that have lineage.
    OWN_LEVEL is null for untagged columns and for tags that name no known
    level.
    """
    level = F.array_position(F.array(*map(F.lit, SENSITIVITY_VALUES)), F.upper(stripped("TAG_VALUE")))
    database, schema, name = SENSITIVITY_TAG
    parts = ("OBJECT_DATABASE", "OBJECT_SCHEMA", "OBJECT_NAME", "COLUMN_NAME")
    tagged = (
        tag_refs.filter(F.col("OBJECT_DELETED").isNull() & (F.col("DOMAIN") == "COLUMN") & (F.col("TAG_DATABASE") == database)
                        & (F.col("TAG_SCHEMA") == schema) & (F.col("TAG_NAME") == name))
        .select(F.concat(*(x for p in parts for x in (F.lit("."), stripped(p)))).substr(F.lit(2), F.lit(1 << 30)).alias("NODE"),
                level.alias("START"))
        .filter((F.col("START") > 0) & F.col("NODE").isNotNull()).groupBy("NODE").agg(F.max("START").alias("START")))
    steps = (trimmed_edges(edges.filter((F.col("SOURCE_DOMAIN") == "COLUMN") & (F.col("TARGET_DOMAIN") == "COLUMN")))
             .select(F.col("SOURCE_OBJECT_NAME").alias("SRC"), F.col("TARGET_OBJECT_NAME").alias("DST")))
    nodes, id_of = node_ids(steps.select("SRC").union(steps.select("DST")))
    own = stored(tagged.join(nodes, F.col("NODE") == F.col("NAME")).select(F.col("ID").alias("NODE"), "START"), "own_levels")
    found = (reachable_pairs(own, steps.select(id_of("SRC").alias("SRC"), id_of("DST").alias("DST")))
             .groupBy("NODE").agg(F.max("START").alias("INHERITED")))

    def named(rank: str) -> Column:
        return F.get(F.array(*map(F.lit, SENSITIVITY_VALUES)), (F.col(rank) - 1).cast("int"))
    return (found.join(own, "NODE", "left").filter(F.col("START").isNull() | (F.col("INHERITED") > F.col("START")))
            .join(nodes, F.col("NODE") == F.col("ID"))
            .select(F.col("NAME").alias("COLUMN_FULL_NAME"), named("START").alias("OWN_LEVEL"),
                    named("INHERITED").alias("INHERITED_LEVEL")))


PROPAGATE_SENSITIVITY_SQL = """
WITH RECURSIVE own AS (
  SELECT concat_ws('.', trim(OBJECT_DATABASE), trim(OBJECT_SCHEMA), trim(OBJECT_NAME), trim(COLUMN_NAME)) AS NODE,
         max(list_position(['PUBLIC', 'INTERNAL', 'CONFIDENTIAL', 'RESTRICTED'], upper(trim(TAG_VALUE)))) AS LEVEL
  FROM tag_refs WHERE OBJECT_DELETED IS NULL AND DOMAIN = 'COLUMN' AND TAG_DATABASE = 'GOVERNANCE_DB' AND TAG_SCHEMA = 'TAGS'
    AND TAG_NAME = 'SENSITIVITY' AND upper(trim(TAG_VALUE)) IN ('PUBLIC', 'INTERNAL', 'CONFIDENTIAL', 'RESTRICTED') GROUP BY ALL),
edges AS (SELECT DISTINCT trim(SOURCE_OBJECT_NAME) AS SRC, trim(TARGET_OBJECT_NAME) AS DST FROM lineage_edges
          WHERE SOURCE_DOMAIN = 'COLUMN' AND TARGET_DOMAIN = 'COLUMN'),
walk(NODE, LEVEL) AS (SELECT e.DST, o.LEVEL FROM own o JOIN edges e ON e.SRC = o.NODE
  UNION SELECT e.DST, w.LEVEL FROM walk w JOIN edges e ON e.SRC = w.NODE),
inherited AS (SELECT NODE, max(LEVEL) AS LEVEL FROM walk GROUP BY NODE)
SELECT i.NODE AS COLUMN_FULL_NAME, ['PUBLIC', 'INTERNAL', 'CONFIDENTIAL', 'RESTRICTED'][o.LEVEL] AS OWN_LEVEL,
       ['PUBLIC', 'INTERNAL', 'CONFIDENTIAL', 'RESTRICTED'][i.LEVEL] AS INHERITED_LEVEL
FROM inherited i LEFT JOIN own o USING (NODE) WHERE o.LEVEL IS NULL OR i.LEVEL > o.LEVEL
"""
