"""Laws of the bulk operations: idempotent upserts, complete partitions, and rescans."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import functions as F

from govlens import jobs
from govlens.operators import catalog, descriptions
from govlens.plans import remediate
from govlens.sources import harvest, metadata
from govlens.sources.tables import Relations, relation_path

AS_OF = datetime(2026, 12, 1)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_apply_remediations_twice_changes_nothing(spark, small_dir, workdir):
    r = Relations(spark, small_dir)
    plan = remediate.plan_with_actions(r.catalog_tables, r.catalog_columns, r.policy_refs, r.user_grants)
    once = remediate.apply_remediations(spark, plan, r.catalog_tables, r.policy_refs, r.user_grants, AS_OF,
                                        os.path.join(workdir, "once"))
    twice = remediate.apply_remediations(spark, plan, once["catalog_tables"], once["policy_refs"],
                                         once["user_grants"], AS_OF, os.path.join(workdir, "twice"))
    for name in once:
        assert _rows(once[name]) == _rows(twice[name]), name
    added = once["policy_refs"].count() - r.policy_refs.count()
    assert added == plan.filter(F.col("SOURCE") == "masking").count()


def test_fix_then_rescan_never_lowers_scores(spark, small_dir, workdir):
    r = Relations(spark, small_dir)
    out = remediate.fix_and_rescan(spark, r.catalog_tables, r.catalog_columns, r.policy_refs, r.user_grants,
                                   r.role_grants, AS_OF, workdir).collect()
    assert out and all(x["SCORE_AFTER"] >= x["SCORE_BEFORE"] for x in out)


def test_apply_descriptions_documents_every_live_column(spark, small_dir):
    cols = Relations(spark, small_dir).catalog_columns
    suggested = descriptions.suggest_descriptions(cols).select(
        "COLUMN_ID", F.col("SUGGESTED_DESCRIPTION").alias("DESCRIPTION"))
    once = descriptions.apply_descriptions(cols, suggested)
    cov = catalog.doc_coverage(once).agg(F.sum("TOTAL_COLUMNS"), F.sum("DOCUMENTED_COLUMNS")).first()
    assert cov[0] == cov[1]
    assert _rows(descriptions.apply_descriptions(once, suggested)) == _rows(once)


def test_load_metadata_partitions_input(spark, small_dir, data_root):
    for folder in (small_dir, os.path.join(data_root, "odd")):
        frames = metadata.load_catalog(spark, relation_path(folder, "catalog_tables"),
                                       relation_path(folder, "catalog_columns"))
        raw = spark.read.parquet(relation_path(folder, "catalog_columns")).count()
        assert frames["catalog_columns"].count() + frames["catalog_columns_quarantine"].count() == raw


def test_load_metadata_normalises_names(spark, workdir):
    # Column names as another export tool might write them.
    t = spark.createDataFrame([(1, "DB", "S", "T", "BASE TABLE")],
                              '`"table_id"` long, `"table_catalog"` string, table_schema string, '
                              'TABLE_NAME string, table_type string')
    c = spark.createDataFrame([(10, 1, "DB", "S", "T", "A", 1), (11, 2, "DB", "S", "T", "B", 1),
                               (12, 1, "DB", "S", "T", None, 1), (13, 1, "DB", "S", "T", "C", 0)],
                              '`"COLUMN_ID"` long, table_id long, table_catalog string, table_schema string, '
                              'table_name string, column_name string, ordinal_position long')
    t.write.parquet(os.path.join(workdir, "t"))
    c.write.parquet(os.path.join(workdir, "c"))
    frames = metadata.load_catalog(spark, os.path.join(workdir, "t"), os.path.join(workdir, "c"))
    assert [r["COLUMN_ID"] for r in frames["catalog_columns"].collect()] == [10]
    reasons = {r["COLUMN_ID"]: r["REASON"] for r in frames["catalog_columns_quarantine"].collect()}
    assert reasons == {11: "unknown TABLE_ID", 12: "missing COLUMN_NAME", 13: "ORDINAL_POSITION below 1"}


def test_harvest_counts_rows_and_lists_columns(spark, small_dir, workdir):
    sets = [(relation_path(small_dir, "person_records"), "G", "RAW", "PERSON_RECORDS")]
    empty = os.path.join(workdir, "empty")
    spark.createDataFrame([], "A long").write.parquet(empty)
    sets.append((empty, "G", "RAW", "EMPTY"))
    rows = {r["TABLE_NAME"]: r for r in harvest.harvest_tables(spark, sets).collect()}
    assert rows["PERSON_RECORDS"]["ROW_COUNT"] == spark.read.parquet(sets[0][0]).count()
    assert rows["EMPTY"]["ROW_COUNT"] == 0
    cols = {r["COLUMN_NAME"]: r for r in harvest.harvest_columns(spark, sets[:1]).collect()}
    assert cols["SALARY"]["DATA_TYPE"] == "DECIMAL(12,2)" and cols["RECORD_ID"]["ORDINAL_POSITION"] == 1


def test_publish_masked_copy_keeps_rows(spark, small_dir):
    src = Relations(spark, small_dir).person_records
    out = jobs.publish_masked_copy(spark, small_dir)
    assert out.count() == src.count()
    assert _rows(out.select("RECORD_ID")) == _rows(src.select("RECORD_ID"))
    assert _rows(jobs.publish_masked_copy(spark, small_dir, role="ACCOUNTADMIN")) == _rows(src)


def test_harvest_reads_many_datasets_with_one_plan(spark, workdir):
    import pyarrow as pa
    import pyarrow.parquet as pq
    sets, want = [], {}
    for i in range(300):
        folder = os.path.join(workdir, f"area {i % 7}", f"t{i}", "DAY=1")
        os.makedirs(folder)
        for part in range(i % 3):
            pq.write_table(pa.table({f"c{i}": list(range(i + part))}), os.path.join(folder, f"{part}.parquet"))
        sets.append((os.path.dirname(folder), "G", "RAW", f"T{i}"))
        want[f"T{i}"] = sum(i + part for part in range(i % 3))
    sets.append((os.path.join(workdir, "area 3"), "G", "RAW", "AREA"))  # holds other datasets
    want["AREA"] = sum(want[f"T{i}"] for i in range(3, 300, 7))
    sc = spark.sparkContext
    sc.setJobGroup("harvest", "many datasets")
    rows = harvest.harvest_tables(spark, sets).collect()
    columns = harvest.harvest_columns(spark, sets[:-1]).collect()
    jobs_run = len(sc.statusTracker().getJobIdsForGroup("harvest"))
    sc.setJobGroup("", "")
    assert {r["TABLE_NAME"]: r["ROW_COUNT"] for r in rows} == want
    assert all((r["BYTES"] or 0) == sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(sets[i][0]) for f in files)
               for r in rows for i in [next(k for k, x in enumerate(sets) if x[3] == r["TABLE_NAME"])])
    assert {(r["TABLE_NAME"], r["COLUMN_NAME"]) for r in columns} == {(f"T{i}", f"c{i}") for i in range(300) if i % 3}
    assert jobs_run < 20


def test_harvested_types_match_spark(spark, small_dir):
    names = ["catalog_tables", "access_history", "person_records"]
    sets = [(relation_path(small_dir, n), "G", "RAW", n.upper()) for n in names]
    got = {(r["TABLE_NAME"], r["COLUMN_NAME"]): (r["ORDINAL_POSITION"], r["DATA_TYPE"])
           for r in harvest.harvest_columns(spark, sets).collect()}
    want = {}
    for n in names:
        for i, f in enumerate(spark.read.parquet(relation_path(small_dir, n))._jdf.schema().fields()):
            want[(n.upper(), f.name())] = (i + 1, f.dataType().sql())
    assert got == want
